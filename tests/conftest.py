import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from fieldline.session import build_session

    scratch = tempfile.mkdtemp(prefix="fieldline-tests-")
    s = build_session(extra={
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.fieldline.jobsDir": os.path.join(scratch, "jobs"),
    })
    yield s
    s.stop()
