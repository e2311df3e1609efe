"""Ranking and row numbering that avoid sorting an entire group in a single task."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.ids import random_key

RANGE_BUCKET = "_slice"

_BUCKETS_PER_TASK = 8
_MAX_BUCKETS = 8192


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark applies the limit to each input partition before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, including any null values in that row."""
    version_desc = [F.desc(col_name) for col_name in version_cols]
    return top_per_group(df, key_cols, version_desc, 1, "_age").drop("_age")


def get_max_timestamp(df: DataFrame, timestamp_col: str) -> datetime | None:
    """Return a column's maximum as a timezone-aware datetime, or None if it has no values."""
    return df.agg(F.max(timestamp_col)).toArrow()[0][0].as_py()


def _get_bucket_count(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return min(num_tasks * _BUCKETS_PER_TASK, _MAX_BUCKETS)


def with_range_buckets(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add ``RANGE_BUCKET``, which splits rows into evenly sized buckets ordered by ``sort_key``.

    The boundaries are quantiles, so bursts and gaps do not skew the bucket sizes. They are fixed
    in the query plan, so a retried task assigns every row to the same bucket.
    """
    num_buckets = _get_bucket_count(df)
    keyed_df = df.withColumn("_number", sort_key.cast("double"))
    quantiles = keyed_df.approxQuantile(
        "_number", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [float("-inf"), *sorted(set(quantiles or [0.0])), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_number", outputCol=RANGE_BUCKET)
    return bucketizer.transform(keyed_df).drop("_number")


def with_sorted_positions(
    df: DataFrame, group_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Add ``group_size`` and a 0-based ``position`` per group, ordered by a unique numeric key."""
    return _with_positions(
        with_range_buckets(df, F.col(key_col)), group_cols, [key_col]
    )


def with_random_positions(
    df: DataFrame, group_cols: Sequence[str], key_col: str, seed: int, purpose: str
) -> DataFrame:
    """Like :func:`with_sorted_positions`, in a random order determined by the seed and keys."""
    bucket_bits = (_get_bucket_count(df) - 1).bit_length()
    keyed_df = df.withColumn("_draw", random_key(key_col, seed, purpose))
    bucketed_df = keyed_df.withColumn(
        RANGE_BUCKET, F.shiftright("_draw", 64 - bucket_bits)
    )
    return _with_positions(bucketed_df, group_cols, ["_draw", key_col]).drop("_draw")


def _with_positions(
    bucketed_df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number the rows within each bucket, then offset by the group's preceding bucket sizes."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("count").over(group_window.orderBy(RANGE_BUCKET))
    offsets_df = (
        bucketed_df.groupBy(*group_cols, RANGE_BUCKET)
        .count()
        .select(
            *group_cols,
            RANGE_BUCKET,
            (cumulative_count - F.col("count")).alias("_offset"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    position_in_bucket = (
        F.row_number().over(
            Window.partitionBy(*group_cols, RANGE_BUCKET).orderBy(*order_by)
        )
        - 1
    )
    return (
        bucketed_df.withColumn("position", position_in_bucket)
        .join(offsets_df, [*group_cols, RANGE_BUCKET])
        .withColumn("position", F.col("_offset") + F.col("position"))
        .drop(RANGE_BUCKET, "_offset")
    )
