import os
import tempfile

import pytest
from helpers import data_root

from riskloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[8]", shuffle_partitions=8,
                          extra={"spark.ui.showConsoleProgress": "false"})
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="riskloom-test-"))
    yield spark


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(data_root(), "sf0.01")
