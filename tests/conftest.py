import os
import tempfile

import pytest

from ludica.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[2]", app="ludica-tests", shuffle_partitions=4)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sample feeds (sf0.001, sf0.01, sf0.1)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work(spark):
    from ludica.sources.storage import new_work_dir
    return new_work_dir(spark, "test")
