"""Alerts on the stored time series of averages: threshold colours and low-sentiment episodes.

Both need each point's neighbour in time. The data is skewed (one subreddit may account for a third
of all points), so each series is split into time buckets that are processed in parallel, and only
the buckets' boundary values are sorted per subreddit.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.numbers import nan_to_null
from tonewatch.operators.ranking import RANGE_BUCKET, with_range_buckets

BASE_COLOUR = "green"
DEFAULT_THRESHOLDS = {80.0: "red"}

_TIME_COLUMN = "ingest_timestamp"


def threshold_colour(
    value: Column, thresholds: Mapping[float, str] = DEFAULT_THRESHOLDS
) -> Column:
    """Return the colour of the highest threshold that ``value`` meets, or null for null and NaN."""
    value = nan_to_null(value)
    colour_cases = [
        F.when(value >= bound, thresholds[bound])
        for bound in sorted(thresholds, reverse=True)
    ]
    return F.coalesce(*colour_cases, F.when(value.isNotNull(), BASE_COLOUR))


def detect_colour_changes(
    snapshots_df: DataFrame,
    metric_col: str,
    thresholds: Mapping[float, str] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each point's ``status`` colour and whether it ``changed`` from the last known one."""
    points_df = snapshots_df.select(
        "subreddit",
        _TIME_COLUMN,
        F.col(metric_col).cast("double").alias("metric_value"),
        threshold_colour(F.col(metric_col), thresholds).alias("status"),
    )
    has_changed = F.coalesce(F.col("status") != F.col("previous"), F.lit(False))
    with_previous_df = _with_nearest_non_null(
        points_df, F.col("status"), "previous", look_back=True
    )
    return with_previous_df.select(*points_df.columns, has_changed.alias("changed"))


def find_episodes_below(
    snapshots_df: DataFrame, metric_col: str, threshold: float = 0.0
) -> DataFrame:
    """Find runs of consecutive points below the threshold per subreddit, ignoring missing values.

    Points are grouped into episodes by the timestamp of the next point at or above the threshold.
    """
    value = nan_to_null(F.col(metric_col).cast("double")).alias("value")
    points_df = snapshots_df.select("subreddit", _TIME_COLUMN, value).filter(
        F.col("value").isNotNull()
    )
    is_below = F.col("value") < threshold
    return (
        _with_nearest_non_null(
            points_df,
            F.when(~is_below, F.col(_TIME_COLUMN)),
            "resolved_at",
            look_back=False,
        )
        .filter(is_below)
        .groupBy("subreddit", "resolved_at")
        .agg(
            F.min(_TIME_COLUMN).alias("started_at"),
            F.max(_TIME_COLUMN).alias("last_seen_at"),
            F.count("*").alias("n_points"),
            F.min("value").alias("lowest"),
        )
        .select(
            "subreddit",
            "started_at",
            "last_seen_at",
            "resolved_at",
            "n_points",
            "lowest",
        )
    )


def _with_nearest_non_null(
    points_df: DataFrame, value: Column, output_col: str, look_back: bool
) -> DataFrame:
    """Add the subreddit's previous non-null ``value``, or its next if ``look_back`` is false."""
    sort_key = F.unix_micros(_TIME_COLUMN) * (1 if look_back else -1)
    bucketed_df = with_range_buckets(
        points_df.withColumns({"_value": value, "_order": sort_key}), F.col("_order")
    )

    def previous_non_null(partition_cols: list[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.last("_value", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    non_null_sort_key = F.when(F.col("_value").isNotNull(), F.col("_order"))
    carryover_df = (
        bucketed_df.groupBy("subreddit", RANGE_BUCKET)
        .agg(F.max_by("_value", non_null_sort_key).alias("_value"))
        .select(
            "subreddit",
            RANGE_BUCKET,
            previous_non_null(["subreddit"], RANGE_BUCKET).alias("_carried"),
        )
    )
    return (
        bucketed_df.withColumn(
            output_col, previous_non_null(["subreddit", RANGE_BUCKET], "_order")
        )
        .join(carryover_df, ["subreddit", RANGE_BUCKET])
        .select(
            *points_df.columns, F.coalesce(output_col, "_carried").alias(output_col)
        )
    )
