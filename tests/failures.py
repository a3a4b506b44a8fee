"""Fault injection helpers for running jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.sources.releases import Draft, Release


@contextmanager
def power_cut_in_batch(number: int) -> Iterator[None]:
    """Fail batch `number` between writing and publishing its files; expect the stream to raise."""
    original_publish = Draft.publish

    def publish_or_fail(draft: Draft) -> Release:
        if number in draft.marks.values():
            raise OSError("power cut")
        return original_publish(draft)

    expected_failure = pytest.raises(StreamingQueryException, match="power cut")
    with pytest.MonkeyPatch.context() as monkeypatch, expected_failure:
        monkeypatch.setattr(Draft, "publish", publish_or_fail)
        yield
