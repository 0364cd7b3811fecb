from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))


@pytest.fixture(scope="session")
def spark():
    from tablemend.session import build_session
    scratch = tempfile.mkdtemp(prefix="tablemend-tests-")
    session = build_session("local[8]", app_name="tablemend-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
