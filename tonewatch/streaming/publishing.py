"""Publish fetched posts to their communities' topics, and replay a topic for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonewatch.operators import publishing
from tonewatch.operators.messages import inspect_comments
from tonewatch.schemas import COMMENTS, SUBMISSIONS, Feed
from tonewatch.session import MANY_FILES_CONF, defaults_while
from tonewatch.sources.tables import TABLE_SCHEMAS
from tonewatch.sources.topics import Subscription, Topics, read_parquet_stream
from tonewatch.streaming.runner import Schedule

_MESSAGE_BUILDERS = {
    COMMENTS.name: publishing.comment_messages,
    SUBMISSIONS.name: publishing.submission_messages,
}


def start_publisher(
    spark: SparkSession,
    feed: Feed,
    fetched_path: str,
    topics: Topics,
    skipped_path: str,
    schedule: Schedule,
) -> list[StreamingQuery]:
    """Publish each post in ``fetched_path`` once, and write skipped posts to ``skipped_path``."""
    fetched = read_parquet_stream(
        spark, fetched_path, TABLE_SCHEMAS[f"api_{feed.name}"]
    )
    messages = _MESSAGE_BUILDERS[feed.name](fetched)
    topic_writer = topics.stream_writer(publishing.filter_publishable(messages))
    skipped_writer = (
        publishing.skipped(messages)
        .writeStream.format("parquet")
        .options(path=skipped_path)
    )
    with defaults_while(spark, MANY_FILES_CONF):
        return [
            schedule.start(f"publish_{feed.name}", topic_writer),
            schedule.start(f"skipped_{feed.name}", skipped_writer),
        ]


def read_replay_stream(spark: SparkSession, source: Topics, topic: str) -> DataFrame:
    """Stream every message on one comment topic, along with its parsed fields."""
    messages = source.read_stream(spark, Subscription(names=[topic])).drop(
        "topic", "alert_key"
    )
    return inspect_comments(messages).drop("is_object")


def start_replay(
    replay_stream: DataFrame, schedule: Schedule, path: str
) -> StreamingQuery:
    """Write a replayed topic to ``path`` as Parquet."""
    return schedule.start(
        "replay", replay_stream.writeStream.format("parquet").option("path", path)
    )


def start_console_sink(
    stream: DataFrame, schedule: Schedule, n_rows: int
) -> StreamingQuery:
    """Print the first ``n_rows`` of every micro-batch without truncating values.

    Spark's built-in console sink would collect the whole batch to the driver to print these rows.
    """
    return schedule.start_batches(
        "console", stream, lambda df, _: df.show(n_rows, False)
    )
