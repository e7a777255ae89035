import pytest

from tarn.storage.scratch import Scratch


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir
