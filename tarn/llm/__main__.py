"""Entry point for `python -m tarn.llm` and `spark-submit`."""

import sys

from tarn.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
