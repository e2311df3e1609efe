"""Dashboard queries over the stored averages."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.numbers import nan_to_null
from tonewatch.operators.ranking import get_max_timestamp, top_per_group
from tonewatch.schemas import AVG_FIELDS
from tonewatch.sources.store import StoredTable

METRICS = ("compound", "polarity", "subjectivity")
PANEL_GROUPS = ("general", "countries")
DEFAULT_RANGE = timedelta(hours=6)

_MAX_LISTED_COMMUNITIES = 1000


def metric_column(metric: str) -> Column:
    """Return the stored average column for a panel metric, cast to double."""
    return F.col(f"sentiment_score_{metric}_avg").cast("double")


def panel_points(
    snapshots: DataFrame,
    communities: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    metrics: Sequence[str] = METRICS,
    groups: Sequence[str] = PANEL_GROUPS,
) -> DataFrame:
    """Return the data points for all panels (one per metric and community group) in one scan.

    Both bounds of the time range are exclusive. By default it covers the six hours before the
    latest snapshot. The time filter is pushed down to the scan, as is the community filter if there
    are no more communities than a dashboard can display.
    """
    start, end = _resolve_time_range(
        start, end or get_max_timestamp(snapshots, "ingest_timestamp")
    )
    panel_communities = communities.filter(F.col("panel_group").isin(*groups))
    names = [
        row.subreddit for row in panel_communities.take(_MAX_LISTED_COMMUNITIES + 1)
    ]
    if len(names) <= _MAX_LISTED_COMMUNITIES:
        snapshots, panel_communities = snapshots.filter(
            F.col("subreddit").isin(names)
        ), F.broadcast(panel_communities)
    ingest_time = F.col("ingest_timestamp")
    return (
        snapshots.filter((ingest_time > start) & (ingest_time < end))
        .join(panel_communities, "subreddit")
        .unpivot(
            ["panel_group", "subreddit", "ingest_timestamp"],
            [metric_column(metric).alias(metric) for metric in metrics],
            "metric",
            "metric_value",
        )
        .select(
            "panel_group", "metric", "subreddit", "ingest_timestamp", "metric_value"
        )
    )


def read_panel_points(
    table: StoredTable,
    communities: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    metrics: Sequence[str] = METRICS,
    groups: Sequence[str] = PANEL_GROUPS,
) -> DataFrame:
    """Compute :func:`panel_points` from a job's table, reading only the requested time range."""
    spark = communities.sparkSession
    start, end = _resolve_time_range(start, end or table.newest_time(spark))
    snapshots = table.read_between(spark, start, end)
    return panel_points(snapshots, communities, start, end, metrics, groups)


def _resolve_time_range(
    start: datetime | None, end: datetime | None
) -> tuple[datetime, datetime]:
    end = (end or datetime.now()).astimezone(UTC)
    return start or end - DEFAULT_RANGE, end


def legend_means(points: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each :func:`panel_points` series, ignoring null and NaN."""
    value = nan_to_null(F.col("metric_value"))
    return points.groupBy("panel_group", "metric", "subreddit").agg(
        F.count(value).alias("n_points"), F.avg(value).alias("series_mean")
    )


def pivot_by_community(
    snapshots: DataFrame, metric: str, communities: Sequence[str]
) -> DataFrame:
    """Pivot a metric's history to one lower-case column per community, without forward filling."""
    community = F.col("subreddit")
    value = metric_column(metric)
    columns = (
        F.max(F.when(community == name, value)).alias(name.lower())
        for name in communities
    )
    return (
        snapshots.filter(community.isin(*communities))
        .groupBy("ingest_timestamp")
        .agg(*columns)
    )


def get_latest_snapshots(snapshots: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most recent snapshots per community; ``recency`` 1 is the latest."""
    sort_keys = [F.desc("ingest_timestamp"), F.asc("uuid")]
    latest = top_per_group(snapshots, ["subreddit"], sort_keys, k, "recency")
    return latest.select(
        "subreddit", "recency", "uuid", "ingest_timestamp", *AVG_FIELDS
    )


def find_by_uuid(df: DataFrame, uuids: Iterable[str]) -> DataFrame:
    """Look up rows of any stored table by uuid. Unmatched uuids are returned with ``found`` false.

    The uuid filter is pushed down to the scan. Job and catalog tables have an index on uuid, which
    lets the scan skip nearly all row groups.
    """
    unique_uuids = sorted(set(uuids))
    uuid_col = F.explode(F.lit(unique_uuids).cast("array<string>")).alias("uuid")
    matches = df.filter(F.col("uuid").isin(unique_uuids)).select(
        F.lit(True).alias("found"), "*"
    )
    results = (
        df.sparkSession.range(0, 1, 1, 1).select(uuid_col).join(matches, "uuid", "left")
    )
    return results.withColumn("found", F.col("found").isNotNull())
