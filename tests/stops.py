"""Fault injection helper that simulates a job failing between two writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillcast.sources import files


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure after a version of ``table`` is written but before it is published, and assert the block raises."""
    original_create_marker = files.create_marker

    def failing_create_marker(spark, path):
        if f"/{table}/v" in path:
            raise InterruptedError("stopped for the test")
        original_create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "create_marker", failing_create_marker)
        yield
