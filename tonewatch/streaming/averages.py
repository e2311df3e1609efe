"""Streaming jobs that maintain per-community averages over the comment topics.

Each job chains two queries. The first parses and scores every micro-batch once, with a lexicon of
any size, and logs only the columns needed for the averages. The second aggregates that log.

When ``watermark_delay_seconds`` is ``None``, late data is never dropped and window state grows
without bound. Set it for long-running jobs; see :func:`tonewatch.streaming.state.apply_watermark`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.time import event_time
from tonewatch.operators import averages
from tonewatch.operators.messages import (
    tag_rejections,
    validate_messages,
    split_valid_and_rejected,
)
from tonewatch.operators.moderation import score_bodies, with_ingest_time
from tonewatch.operators.ranking import latest_per_key
from tonewatch.operators.sentiment import SentimentScorer
from tonewatch.schemas import AVG_FIELDS, COMMENTS, SCORED_COMMENT_SCHEMA
from tonewatch.sources.store import KeyedTable, AppendOnlyTable, Table, write_if_any
from tonewatch.sources.topics import Subscription, Topics
from tonewatch.streaming.runner import ChainedQuery, Schedule
from tonewatch.streaming.state import apply_watermark
from tonewatch.workspace import cached

REFRESH_INTERVAL = f"{averages.REFRESH_SECONDS} seconds"


def _read_comment_stream(spark: SparkSession, source: Topics) -> DataFrame:
    return source.read_stream(spark, Subscription(COMMENTS.topic_prefix))


def _start_scoring(
    spark: SparkSession,
    source: Topics,
    scorer: SentimentScorer,
    schedule: Schedule,
    job_name: str,
) -> tuple[StreamingQuery, AppendOnlyTable]:
    """Start a job's comment scoring query and return it with the log table it writes to."""
    score_log = schedule.log(f"{job_name}_scores", SCORED_COMMENT_SCHEMA)

    def score_batch(messages: DataFrame, batch: str) -> None:
        score_log.write(averages.score_community_comments(messages, scorer), batch)

    return (
        schedule.start_batches(
            f"{job_name}_scoring", _read_comment_stream(spark, source), score_batch
        ),
        score_log,
    )


def _chain_downstream(
    spark: SparkSession,
    scoring_query: StreamingQuery,
    score_log: AppendOnlyTable,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> ChainedQuery:
    return ChainedQuery(
        scoring_query,
        lambda: start_query(
            score_log.follow(spark).filter(F.col("subreddit").isNotNull())
        ),
    )


def start_running_averages(
    spark: SparkSession,
    source: Topics,
    scorer: SentimentScorer,
    table: Table,
    schedule: Schedule,
) -> ChainedQuery:
    """On each trigger, write the cumulative averages of every community with new comments."""
    job_name = "running_averages"
    scoring_query, score_log = _start_scoring(spark, source, scorer, schedule, job_name)
    return chain_running_averages(
        spark, scoring_query, score_log, table, schedule, job_name
    )


def chain_running_averages(
    spark: SparkSession,
    scoring_query: StreamingQuery,
    score_log: AppendOnlyTable,
    table: Table,
    schedule: Schedule,
    job_name: str,
) -> ChainedQuery:
    """Maintain running averages of the comments that ``scoring_query`` writes to ``score_log``."""

    def start_aggregation(scored_df: DataFrame) -> StreamingQuery:
        averages_df = with_ingest_time(averages.community_averages(scored_df))
        snapshots_df = averages.with_snapshot_uuid(averages_df)
        return schedule.following().start_batches(
            job_name, snapshots_df, table.write, "update"
        )

    return _chain_downstream(spark, scoring_query, score_log, start_aggregation)


def start_average_history(
    spark: SparkSession,
    source: Topics,
    scorer: SentimentScorer,
    table: Table,
    schedule: Schedule,
) -> ChainedQuery:
    """Like :func:`start_running_averages`, but refresh by ``sent_at`` instead of processing time.

    Replaying a backlog in order therefore produces the same series as a live job. An out-of-order
    message is counted from its community's latest refresh onward.
    """
    job_name = "average_history"
    totals_log = schedule.log(f"{job_name}_totals", averages.TOTALS_FIELDS)

    def update_averages(scored_df: DataFrame, batch: str) -> None:
        previous_totals_df = totals_log.read_previous(scored_df.sparkSession, batch)
        with cached(
            averages.running_totals(scored_df, previous_totals_df)
        ) as totals_df:
            changed_df = averages.compute_means_from_totals(
                totals_df.filter("is_changed")
            )
            table.write(averages.with_snapshot_uuid(changed_df), batch)
            totals_log.write(
                latest_per_key(totals_df, ["subreddit"], ["ingest_timestamp"]), batch
            )

    def start_aggregation(scored_df: DataFrame) -> StreamingQuery:
        return schedule.following().start_batches(job_name, scored_df, update_averages)

    return _chain_downstream(
        spark,
        *_start_scoring(spark, source, scorer, schedule, job_name),
        start_aggregation,
    )


def get_latest_averages(snapshots_df: DataFrame) -> DataFrame:
    """Return each community's latest averages, from the snapshot with the highest message count."""
    return latest_per_key(snapshots_df, ["subreddit"], ["n_messages"]).select(
        "subreddit", *AVG_FIELDS
    )


def window_table(path: str) -> AppendOnlyTable:
    """Return the output table for :func:`start_window_averages`."""
    key_fields = {"subreddit": "string", "window_start": "timestamp"}
    return AppendOnlyTable(path, {**key_fields, "n_messages": "bigint", **AVG_FIELDS})


def start_window_averages(
    spark: SparkSession,
    source: Topics,
    scorer: SentimentScorer,
    table: Table,
    schedule: Schedule,
    watermark_delay_seconds: int = averages.LATE_AFTER_SECONDS,
) -> ChainedQuery:
    """Append the averages of each two-minute arrival-time window once, after it closes.

    A window closes when a message arrives ``watermark_delay_seconds`` after its end. Its state is
    then evicted, and any late messages for it are dropped.
    """
    job_name = "window_averages"

    def start_aggregation(scored_df: DataFrame) -> StreamingQuery:
        windowed_df = averages.window_averages(
            apply_watermark(scored_df, "sent_at", watermark_delay_seconds)
        )
        return schedule.following().start_batches(job_name, windowed_df, table.write)

    return _chain_downstream(
        spark,
        *_start_scoring(spark, source, scorer, schedule, job_name),
        start_aggregation,
    )


def hourly_table(path: str) -> KeyedTable:
    """Return the output table for :func:`start_hourly_averages`."""
    key_fields = {"subreddit": "string", "hour_start": "timestamp"}
    count_fields = {"n_messages": "bigint", "n_late": "bigint"}
    return KeyedTable(
        path,
        {**key_fields, **count_fields, **AVG_FIELDS},
        list(key_fields),
        ["n_messages"],
    )


def start_hourly_averages(
    spark: SparkSession,
    source: Topics,
    scorer: SentimentScorer,
    table: Table,
    quarantine: Table,
    schedule: Schedule,
    watermark_delay_seconds: int | None = None,
) -> ChainedQuery:
    """Maintain hourly averages by event time, updating past hours as late comments arrive.

    A message sent more than a day after its event time is written to ``quarantine`` as expired.
    If ``watermark_delay_seconds`` is set, a message dated more than a day in the future is also
    quarantined, because it would advance the watermark past all open windows.
    """
    job_name = "hourly_averages"
    expiry_seconds = averages.EXPIRED_AFTER_SECONDS
    score_log = schedule.log(f"{job_name}_scores", SCORED_COMMENT_SCHEMA)

    def get_rejection_reason(created_at: Column) -> Column:
        expired_reason = F.when(
            averages.is_late_arrival(expiry_seconds, created_at), "expired"
        )
        if watermark_delay_seconds is None:
            return expired_reason
        return expired_reason.when(
            ~averages.is_late_arrival(-expiry_seconds, created_at), "dated_ahead"
        )

    def score_batch(messages: DataFrame, batch: str) -> None:
        parsed_df = validate_messages(
            messages, COMMENTS, averages.AVERAGED_FIELDS
        ).filter(F.isnull("reason"))
        checked_df = parsed_df.withColumn(
            "reason", get_rejection_reason(event_time(F.col("timestamp")))
        )
        with cached(
            score_bodies(tag_rejections(checked_df, COMMENTS), scorer).drop("body")
        ) as scored_df:
            valid_df, rejected_df = split_valid_and_rejected(scored_df)
            write_if_any(quarantine, rejected_df, batch)
            score_log.write(valid_df, batch)

    def start_aggregation(scored_df: DataFrame) -> StreamingQuery:
        watermarked_df = apply_watermark(
            scored_df,
            "api_timestamp",
            watermark_delay_seconds,
            slack=2 * expiry_seconds,
        )
        hourly_df = averages.hourly_averages(watermarked_df)
        return schedule.following().start_batches(
            job_name, hourly_df, table.write, "update"
        )

    scoring_query = schedule.start_batches(
        f"{job_name}_scoring", _read_comment_stream(spark, source), score_batch
    )
    return _chain_downstream(spark, scoring_query, score_log, start_aggregation)


def negative_share_table(path: str) -> KeyedTable:
    """Return the output table for :func:`start_negative_share`."""
    key_fields = {"subreddit": "string", "window_end": "timestamp"}
    value_fields = {
        "n_messages": "bigint",
        "n_negative": "bigint",
        "negative_share": "double",
        "mostly_negative": "boolean",
    }
    return KeyedTable(
        path, {**key_fields, **value_fields}, list(key_fields), ["n_messages"]
    )


def start_negative_share(
    spark: SparkSession,
    source: Topics,
    scorer: SentimentScorer,
    table: Table,
    schedule: Schedule,
    watermark_delay_seconds: int | None = None,
) -> ChainedQuery:
    """Keep each community's share of negative comments over the six hours before every hour."""
    job_name = "negative_share"

    def start_aggregation(scored_df: DataFrame) -> StreamingQuery:
        windowed_df = averages.trailing_negative_share(
            apply_watermark(scored_df, "sent_at", watermark_delay_seconds)
        )
        return schedule.following().start_batches(
            job_name, windowed_df, table.write, "update"
        )

    return _chain_downstream(
        spark,
        *_start_scoring(spark, source, scorer, schedule, job_name),
        start_aggregation,
    )
