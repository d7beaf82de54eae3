import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetalloc.session import apply_recommended_conf

INPUTS = ["task_records", "server_inventory", "submissions", "envelopes", "task_arrivals", "decisions"]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetalloc-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("fleetalloc-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    apply_recommended_conf(s)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
