import gzip
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_hour(lake: str, day: str, hour: int, lines: list[str], mtime: int | None = None) -> str:
    """Write one hourly gzip file of the lake and return its path."""
    folder = os.path.join(lake, "data", day)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{day}-{hour}.json.gz")
    with gzip.open(path, "wb") as f:
        for line in lines:
            f.write(line.encode("utf-8") + b"\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path
