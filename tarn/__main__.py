"""Entry point for `python -m tarn` and `spark-submit`."""

import sys

from tarn.cli import main

if __name__ == "__main__":
    sys.exit(main())
