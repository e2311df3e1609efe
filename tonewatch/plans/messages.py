"""Queries that publish posts to topics and replay, parse and validate the messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.time import coarse_event_time, format_utc
from tonewatch.operators.layout import repartition_small_scan
from tonewatch.operators.messages import (
    filter_rejected,
    validate_messages,
    with_payload_fields,
)
from tonewatch.operators.moderation import with_uuid
from tonewatch.plans.inputs import QueryInputs
from tonewatch.schemas import COMMENTS, POST_KEY, SUBMISSIONS, Feed
from tonewatch.sources.store import new_batch_name, quarantine_table
from tonewatch.streaming import publishing
from tonewatch.streaming.applications import Site
from tonewatch.streaming.runner import Schedule, await_all
from tonewatch.workspace import new_scratch_path

_ATTRIBUTION_FIELDS = {"id": "string", "author": "string", "subreddit": "string"}


def comment_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fetched comments and return the resulting topic messages."""
    payload_fields = {
        **_ATTRIBUTION_FIELDS,
        "body": "string",
        "upvotes": "int",
        "timestamp": "bigint",
    }
    published = with_payload_fields(
        _publish_feed(spark, data_dir, COMMENTS), payload_fields
    )
    return published.select(
        "topic", *payload_fields, F.col("sent_at").alias("fetched_at"), "payload"
    )


def submission_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fetched submissions and return the resulting topic messages."""
    payload_fields = {
        **_ATTRIBUTION_FIELDS,
        "title": "string",
        "upvotes": "int",
        "timestamp": "bigint",
        "insertion_timestamp": "bigint",
        "comments": "array<string>",
    }
    published = with_payload_fields(
        _publish_feed(spark, data_dir, SUBMISSIONS), payload_fields
    )
    return published.select("topic", *payload_fields, "payload")


def _publish_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    layout = Site(new_scratch_path(spark, f"publish-{feed.name}"))
    source_path = QueryInputs(spark, data_dir).path(f"api_{feed.name}")
    topics = layout.topics(feed)
    skipped = layout.skipped(feed)
    await_all(
        publishing.start_publisher(
            spark, feed, source_path, topics, skipped, layout.schedule()
        )
    )
    return repartition_small_scan(topics.read(spark), "message_id")


def topic_replay_job(
    spark: SparkSession,
    data_dir: str,
    topic: str = f"{COMMENTS.topic_prefix}AskTheLantern",
) -> DataFrame:
    """Replay a comment topic from the beginning and return each message with its parsed fields."""
    scratch_dir = new_scratch_path(spark, "replay")
    source = QueryInputs(spark, data_dir).topics("comment_messages")
    replay_df = publishing.read_replay_stream(spark, source, topic)
    query = publishing.start_replay(
        replay_df, Schedule(f"{scratch_dir}/progress"), f"{scratch_dir}/rows"
    )
    query.awaitTermination()
    return spark.read.schema(replay_df.schema).parquet(f"{scratch_dir}/rows")


def parse_comment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the comment topics into typed rows, one per valid message."""
    return QueryInputs(spark, data_dir).comments().drop("topic")


def parse_submission_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the submission topics into typed rows, one per valid message."""
    submissions = QueryInputs(spark, data_dir).submissions().drop("topic")
    return submissions.withColumn(
        "insertion_timestamp", F.col("insertion_timestamp").cast("long")
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid comment and submission messages and return them with rejection reasons."""
    inputs = QueryInputs(spark, data_dir)
    comments = validate_messages(inputs.messages("comment_messages"), COMMENTS, only=())
    submissions = validate_messages(
        inputs.messages("submission_messages"), SUBMISSIONS, only=()
    )
    quarantine = quarantine_table(new_scratch_path(spark, "quarantine"))
    quarantine.write(
        filter_rejected(comments).union(filter_rejected(submissions)),
        new_batch_name("validation"),
    )
    return quarantine.read(spark).drop("partition_no", "alert_key")


def comment_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UUID used for each comment message in storage and alerts."""
    comments = QueryInputs(spark, data_dir).comments(only=())
    return with_uuid(comments, COMMENTS).select("message_id", *POST_KEY, "uuid")


def legacy_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each comment's exact event time with the legacy store's lower-precision time key."""
    legacy_time = coarse_event_time("api_timestamp")
    shift_seconds = F.unix_seconds(legacy_time) - F.unix_seconds("api_timestamp")
    comments = QueryInputs(spark, data_dir).comments(only=())
    return comments.select(
        "message_id",
        *POST_KEY,
        format_utc(legacy_time).alias("legacy_time"),
        shift_seconds.cast("int").alias("shift_seconds"),
    )
