"""Fault injection: fail a streaming job after a batch is written but before it is committed."""

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tonewatch.sources.store import Table

_CRASH_MESSAGE = "a crash made up for the test"


@dataclass(frozen=True)
class CrashAfterWriting:
    """Table wrapper that writes a batch and then raises to fail the job."""

    table: Table

    def write(self, df: DataFrame, batch_id: str) -> None:
        self.table.write(df, batch_id)
        raise RuntimeError(_CRASH_MESSAGE)


def expect_crash():
    """Return a context manager that expects the failure injected by :class:`CrashAfterWriting`."""
    return pytest.raises(StreamingQueryException, match=_CRASH_MESSAGE)
