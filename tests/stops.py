"""Fault injection for interrupting a job mid-run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from reelrate.storage import files


@contextmanager
def stopped_at(output: str, occurrence: int = 1) -> Iterator[None]:
    """Inject a failure just before the given occurrence of publishing a path containing `output`; assert it raises."""
    original_publishing = files.publishing
    match_counter = count(1)

    @contextmanager
    def fail_before_publish(spark, path):
        with original_publishing(spark, path) as staging_path:
            yield staging_path
            if f"/{output}" in path and next(match_counter) == occurrence:
                raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "publishing", fail_before_publish)
        yield
