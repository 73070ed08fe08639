from __future__ import annotations

from collections.abc import Callable

import pytest

from heatsieve import StreamJob
from tests.support.builders import GrowingTopic


@pytest.fixture
def topic(spark, tmp_path) -> GrowingTopic:
    return GrowingTopic(spark, tmp_path / "topic")


@pytest.fixture
def new_job(spark, tmp_path) -> Callable[[], StreamJob]:
    """Return a factory for jobs that share a checkpoint, to simulate process restarts."""
    return lambda: StreamJob(spark, str(tmp_path / "checkpoint"))


@pytest.fixture
def job(new_job) -> StreamJob:
    return new_job()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
