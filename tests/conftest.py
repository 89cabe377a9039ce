import os
import tempfile
import uuid

import pytest

from tidewatch.session import NAMESPACE_KEY, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="tidewatch-tests-"),
                            extra={"spark.driver.memory": "4g"})
    # Job folders of this test session are kept apart from earlier runs.
    session.conf.set(NAMESPACE_KEY, f"tests-{uuid.uuid4().hex[:12]}")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
