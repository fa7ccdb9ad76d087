"""Shared Spark session for the tests: local mode, 8 shuffle partitions, a private work folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
TESTS = os.path.dirname(os.path.abspath(__file__))
if TESTS not in sys.path:
    sys.path.insert(0, TESTS)


@pytest.fixture(scope="session")
def spark():
    from voltide.session import build_session

    work = tempfile.mkdtemp(prefix="voltide-test-")
    session = build_session("local[*]", app_name="voltide-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": work})
    yield session
    session.stop()
