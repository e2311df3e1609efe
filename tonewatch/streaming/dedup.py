"""Deduplicate submissions, since the publisher resends its backlog after every restart."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonewatch.operators.messages import parse_submissions
from tonewatch.schemas import POST_KEY, SUBMISSIONS
from tonewatch.session import LARGE_STATE_CONF
from tonewatch.sources.store import AppendOnlyTable, Table
from tonewatch.sources.topics import Subscription, Topics
from tonewatch.streaming.runner import Schedule
from tonewatch.streaming.state import first_seen, apply_watermark

_DEDUPLICATED_SCHEMA = {
    "id": "string",
    "api_timestamp": "timestamp",
    "message_id": "bigint",
    "subreddit": "string",
    "title": "string",
    "upvotes": "int",
}


def deduplicated_table(path: str) -> AppendOnlyTable:
    """Return the output table for :func:`start_submission_dedup`."""
    return AppendOnlyTable(path, _DEDUPLICATED_SCHEMA)


def start_submission_dedup(
    spark: SparkSession,
    source: Topics,
    table: Table,
    schedule: Schedule,
    state_ttl_seconds: int | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each submission.

    Duplicates can arrive arbitrarily far apart, so by default state never expires. It holds only
    the keys. If ``state_ttl_seconds`` is set, a key is evicted that long after it was sent, and
    messages that arrive behind the watermark are dropped.
    """
    messages = source.read_stream(spark, Subscription(SUBMISSIONS.topic_prefix))
    submissions_df = apply_watermark(
        parse_submissions(messages, _DEDUPLICATED_SCHEMA), "sent_at", state_ttl_seconds
    )
    deduplicated_df = first_seen(
        submissions_df, POST_KEY, expiring=state_ttl_seconds is not None
    )
    return schedule.start_batches(
        "submission_dedup", deduplicated_df, table.write, "append", LARGE_STATE_CONF
    )
