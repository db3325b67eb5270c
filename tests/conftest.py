import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from vitalspark.session import build_session, work_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("vitalspark-tests", "local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    work_dir(session)
    yield session
