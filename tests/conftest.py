import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="balancete-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("balancete-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from balancete.session import configure

    configure(session)
    yield session


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(test_data_dir) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = Path(test_data_dir) / "odd"
    if not path.exists():
        pytest.skip("no odd-rows copy of the tables")
    return str(path)
