"""Fault injection that fails a job after its rows are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from swingwatch.sources.versions import VersionLog


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Inject a failure at commit ``number`` (1-based) and assert that the block raises it."""
    original_commit = VersionLog.commit
    call_counter = count(1)

    def commit_or_fail(self, version):
        if next(call_counter) == number:
            raise InterruptedError("stopped by the test")
        original_commit(self, version)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionLog, "commit", commit_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
