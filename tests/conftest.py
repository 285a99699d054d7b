import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from arclake.session import apply_recommended_conf

    scratch = tempfile.mkdtemp(prefix="arclake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("arclake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.oracle import tables_dir

    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from tests.oracle import tables_dir

    return tables_dir("odd")
