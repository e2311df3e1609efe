"""Per-community vote and sentiment averages over scored comments, in batch or streaming mode.

Every result is built from sums and counts that are partially aggregated before the shuffle, so
high-volume communities do not cause data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.ids import row_uuid
from tonewatch.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_end,
)
from tonewatch.operators.alerts import MOSTLY_NEGATIVE_THRESHOLD
from tonewatch.operators.messages import parse_comments
from tonewatch.operators.moderation import score_bodies
from tonewatch.operators.sentiment import SentimentScorer
from tonewatch.schemas import AVG_COLUMN_NAMES, COMPOUND, SNAPSHOT_KEY

REFRESH_SECONDS = 2 * MINUTE
LATE_AFTER_SECONDS = 2 * MINUTE
EXPIRED_AFTER_SECONDS = DAY
TRAILING_SECONDS = 6 * HOUR

AVERAGED_FIELDS = ("subreddit", "body", "upvotes")

_ADDITIVE_FIELDS = {
    "n_messages": "bigint",
    **{f"{column}_sum": "double" for column in AVG_COLUMN_NAMES},
    **{f"{column}_count": "bigint" for column in AVG_COLUMN_NAMES},
}
TOTALS_FIELDS = {
    "subreddit": "string",
    "ingest_timestamp": "timestamp",
    **_ADDITIVE_FIELDS,
}


def score_community_comments(
    messages_df: DataFrame, scorer: SentimentScorer
) -> DataFrame:
    """Return the votes and sentiment scores of comment messages with a non-null ``subreddit``."""
    comments_df = parse_comments(messages_df, AVERAGED_FIELDS).filter(
        F.col("subreddit").isNotNull()
    )
    return score_bodies(comments_df, scorer).drop("body")


def is_late_arrival(
    max_delay_seconds: int, event_time: Column | str = "api_timestamp"
) -> Column:
    """Check whether a message reached the broker over ``max_delay_seconds`` after its event time."""
    return micros_between(event_time, "sent_at") > max_delay_seconds * MICROS_PER_SECOND


def _mean_aggregates() -> list[Column]:
    means = (F.avg(column).alias(name) for column, name in AVG_COLUMN_NAMES.items())
    return [F.count("*").alias("n_messages"), *means]


def community_averages(scored_df: DataFrame) -> DataFrame:
    """Compute all-time averages per community."""
    return scored_df.groupBy("subreddit").agg(*_mean_aggregates())


def with_snapshot_uuid(averages_df: DataFrame) -> DataFrame:
    """Add a ``uuid`` derived from the snapshot key. The input must include ``ingest_timestamp``."""
    return averages_df.withColumn("uuid", row_uuid("averages", *SNAPSHOT_KEY))


def average_history(
    scored_df: DataFrame, refresh_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Compute cumulative averages as of the end of each period that has messages."""
    return compute_means_from_totals(running_totals(scored_df, None, refresh_seconds))


def running_totals(
    scored_df: DataFrame,
    previous_df: DataFrame | None,
    refresh_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """Compute cumulative ``TOTALS_FIELDS`` per community and period, with an ``is_changed`` flag.

    Totals continue from ``previous_df``, the latest row per community, which is included in the
    result. The running sums cover one row per community and period, regardless of message volume.
    """
    period = period_end("sent_at", refresh_seconds).alias("ingest_timestamp")
    totals_df = scored_df.groupBy("subreddit", period).agg(
        F.count("*").alias("n_messages"),
        *(
            F.sum(F.col(column).cast("double")).alias(f"{column}_sum")
            for column in AVG_COLUMN_NAMES
        ),
        *(F.count(column).alias(f"{column}_count") for column in AVG_COLUMN_NAMES),
        F.lit(True).alias("is_changed"),
    )
    community_window = Window.partitionBy("subreddit")
    if previous_df is not None:
        last_period = F.max(
            F.when(~F.col("is_changed"), F.col("ingest_timestamp"))
        ).over(community_window)
        totals_df = (
            totals_df.unionByName(previous_df.withColumn("is_changed", F.lit(False)))
            .withColumn("ingest_timestamp", F.greatest("ingest_timestamp", last_period))
            .groupBy(*SNAPSHOT_KEY)
            .agg(
                *(F.sum(column).alias(column) for column in _ADDITIVE_FIELDS),
                F.bool_or("is_changed").alias("is_changed"),
            )
        )
    running_window = community_window.orderBy("ingest_timestamp")
    return totals_df.withColumns(
        {column: F.sum(column).over(running_window) for column in _ADDITIVE_FIELDS}
    )


def compute_means_from_totals(totals_df: DataFrame) -> DataFrame:
    """Compute means from the sums and counts in ``TOTALS_FIELDS``."""
    means = (
        F.try_divide(f"{column}_sum", f"{column}_count").alias(name)
        for column, name in AVG_COLUMN_NAMES.items()
    )
    return totals_df.select(*SNAPSHOT_KEY, "n_messages", *means)


def window_averages(
    scored_df: DataFrame, window_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Compute averages per community over tumbling windows of arrival time."""
    return (
        scored_df.groupBy("subreddit", F.window("sent_at", f"{window_seconds} seconds"))
        .agg(*_mean_aggregates())
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )


def hourly_averages(scored_df: DataFrame) -> DataFrame:
    """Compute averages and late-arrival counts per community and event-time hour."""
    return (
        scored_df.groupBy("subreddit", F.window("api_timestamp", "1 hour"))
        .agg(
            *_mean_aggregates(),
            F.count_if(is_late_arrival(LATE_AFTER_SECONDS)).alias("n_late"),
        )
        .withColumn("hour_start", F.col("window.start"))
        .drop("window")
    )


def trailing_negative_share(
    scored_df: DataFrame, window_seconds: int = TRAILING_SECONDS
) -> DataFrame:
    """Each community's share of negative comments over the ``seconds`` before every full hour."""
    share = F.col("n_negative") / F.col("n_messages")
    return (
        scored_df.filter(F.col(COMPOUND).isNotNull())
        .groupBy(
            "subreddit", F.window("sent_at", f"{window_seconds} seconds", "1 hour")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col(COMPOUND) < 0).alias("n_negative"),
        )
        .withColumns(
            {
                "window_end": F.col("window.end"),
                "negative_share": share,
                "mostly_negative": share >= MOSTLY_NEGATIVE_THRESHOLD,
            }
        )
        .drop("window")
    )
