"""Watermarking and deduplication helpers for stateful streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 1024


def apply_watermark(
    stream: DataFrame, time_col: str, max_disorder: int | None, slack: int = 0
) -> DataFrame:
    """Add a watermark to bound a stream's state, if its messages arrive roughly in order.

    ``max_disorder`` is how many seconds a message's ``sent_at`` can lag that of a message read
    earlier, and ``slack`` is the additional lag allowed for ``time_col``. If ``max_disorder`` is
    ``None``, no watermark is set, so state is never evicted and no row is dropped as late.
    """
    if max_disorder is None:
        return stream
    return stream.withWatermark(time_col, f"{max_disorder + slack} seconds")


def first_seen(
    stream: DataFrame, key_cols: Sequence[str], expiring: bool = False
) -> DataFrame:
    """Deduplicate a stream, keeping the first row to arrive for each key.

    With ``expiring``, keys are evicted from state as the watermark advances.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would land in
    one task. A first pass, salted by ``message_id``, spreads that work across the cluster.
    """
    salted = stream.withColumn(
        "_salt", F.pmod(F.xxhash64("message_id"), F.lit(_NUM_SALT_BUCKETS))
    )
    for columns in ([*key_cols, "_salt"], [*key_cols]):
        deduplicate = (
            salted.dropDuplicatesWithinWatermark if expiring else salted.dropDuplicates
        )
        salted = deduplicate(columns)
    return salted.drop("_salt")
