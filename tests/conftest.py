import os
import tempfile
import zipfile

import pytest

from salesmart.session import build_session

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _zip_library() -> str:
    """A zip of the package for the Python workers (they do not share the test's sys.path)."""
    code = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "salesmart.zip")
    with zipfile.ZipFile(code, "w") as z:
        for folder, _, files in os.walk(os.path.join(ROOT, "salesmart")):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, ROOT))
    return code


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="salesmart-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.addPyFile(_zip_library())
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
