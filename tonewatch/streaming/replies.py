"""Store the toxicity service's verdict for each comment, subject to a reply timeout.

A comment is stored immediately as unanswered and updated when its reply is read, regardless of
which stream is ahead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions import verdicts
from tonewatch.functions.time import MICROS_PER_SECOND, MINUTE, micros_between
from tonewatch.operators.messages import parse_comments
from tonewatch.schemas import COMMENTS
from tonewatch.session import LARGE_STATE_CONF, SMALL_ARROW_BATCH_CONF
from tonewatch.sources.store import KeyedTable, Table
from tonewatch.sources.topics import Subscription, Topics
from tonewatch.streaming.pairing import join_with_replies, stream_verdicts
from tonewatch.streaming.runner import Schedule

REPLY_TIMEOUT_SECONDS = 2 * MINUTE

_MATCH_SCHEMA = {
    "message_id": "bigint",
    "id": "string",
    "answered": "boolean",
    "latency_ms": "bigint",
    "verdict": "string",
    "is_toxic": "boolean",
}


def match_table(path: str) -> KeyedTable:
    """Return the output table for :func:`start_reply_matching`."""
    return KeyedTable(path, _MATCH_SCHEMA, ["message_id"], ["answered"])


def start_reply_matching(
    spark: SparkSession,
    source: Topics,
    replies_path: str,
    table: Table,
    schedule: Schedule,
    timeout_seconds: int = REPLY_TIMEOUT_SECONDS,
    max_disorder: int | None = None,
) -> StreamingQuery:
    """Upsert a verdict per comment, using only replies within ``timeout_seconds`` of sending."""
    messages = source.read_stream(spark, Subscription(COMMENTS.topic_prefix))
    comments = parse_comments(messages, only=()).select("message_id", "id", "sent_at")
    joined = join_with_replies(
        comments, stream_verdicts(spark, replies_path), max_disorder, timeout_seconds
    )
    matches = apply_reply_timeout(joined, timeout_seconds)
    settings = LARGE_STATE_CONF | SMALL_ARROW_BATCH_CONF
    return schedule.start_batches(
        "reply_matching", matches, table.write, settings=settings
    )


def apply_reply_timeout(joined: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return each comment's reply latency and verdict, marking late or missing replies failed."""
    latency_micros = micros_between("sent_at", "replied_at")
    is_answered = latency_micros.between(
        0, timeout_seconds * MICROS_PER_SECOND
    ).eqNullSafe(True)
    effective_verdict = F.when(is_answered, F.col("verdict")).otherwise(verdicts.FAILED)
    return joined.select(
        "message_id",
        "id",
        is_answered.alias("answered"),
        F.when(is_answered, F.floor(latency_micros / 1000)).alias("latency_ms"),
        effective_verdict.alias("verdict"),
        (effective_verdict == verdicts.TOXIC).alias("is_toxic"),
    )
