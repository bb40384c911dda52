"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from tallyhouse.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tallyhouse-tests-")
    session = local_session("tallyhouse-tests", cores="*", shuffle_partitions=8,
                            checkpoint_dir=checkpoints,
                            extra={"spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()
