"""Parse JSON messages into typed posts. Each message is accepted or rejected with a reason."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.json_fields import parse_json_object
from tonewatch.functions.time import event_time
from tonewatch.operators.layout import with_column_evaluated_once
from tonewatch.schemas import (
    COMMENTS,
    MARKS,
    QUARANTINE_SCHEMA,
    REJECTION,
    SUBMISSIONS,
    Feed,
    Schema,
)

_REQUIRED_FIELDS = ("id", "timestamp")

# Inspection includes downvotes, which the jobs ignore, and leaves the timestamp in epoch seconds.
_INSPECTED_FIELDS = {**COMMENTS.fields, "downvotes": "int"}
INSPECTED_COLUMNS = (
    "id",
    "name",
    "author",
    "body",
    "subreddit",
    "upvotes",
    "downvotes",
    "over_18",
    "timestamp",
    "permalink",
)


def with_payload_fields(messages: DataFrame, fields: Schema) -> DataFrame:
    """Parse the JSON ``payload`` once and add ``is_object`` and one column per field."""
    parsed = with_column_evaluated_once(
        messages, "_object", parse_json_object("payload", fields)
    )
    return parsed.selectExpr(
        "* EXCEPT (_object)", "_object IS NOT NULL AS is_object", "_object.*"
    )


def validate_messages(
    messages: DataFrame, feed: Feed, only: Collection[str] | None = None
) -> DataFrame:
    """Parse a feed's messages and add a rejection ``reason``, which is null for valid messages.

    ``only`` lists the fields to parse in addition to the key. Spark cannot prune the others
    itself, and skipping them makes parsing faster.
    """
    selected_names = feed.fields if only is None else {*_REQUIRED_FIELDS, *only}
    fields = {
        name: dtype for name, dtype in feed.fields.items() if name in selected_names
    }
    reason = (
        F.when(~F.col("topic").startswith(feed.topic_prefix), "other_topic")
        .when(~F.col("is_object"), parse_error_reason())
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("timestamp").isNull(), "no_timestamp")
    )
    parsed = with_payload_fields(messages, fields)
    return parsed.withColumns({"source": F.lit(feed.name), "reason": reason}).drop(
        "is_object"
    )


def parse_error_reason() -> Column:
    """Return the rejection reason for a ``payload`` that is not a JSON object."""
    return F.when(F.col("payload") != "", "not_an_object").otherwise("no_payload")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid messages as posts, with their event time as ``api_timestamp``."""
    return _to_posts(validated.filter(F.col("reason").isNull()))


def tag_rejections(validated: DataFrame, feed: Feed) -> DataFrame:
    """Convert all messages to posts, giving invalid ones null fields and a ``rejection`` struct."""
    is_valid = F.col("reason").isNull()
    fields = {
        name: F.when(is_valid, F.col(name))
        for name in feed.fields
        if name in validated.columns
    }
    rejection = {REJECTION: F.when(~is_valid, F.struct(*QUARANTINE_SCHEMA))}
    return _to_posts(validated.withColumns(fields | rejection))


def split_valid_and_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`tag_rejections` into valid posts and quarantine rows."""
    is_valid = F.col(REJECTION).isNull()
    return df.filter(is_valid).drop(*MARKS), df.filter(~is_valid).select(
        f"{REJECTION}.*"
    )


def _to_posts(validated: DataFrame) -> DataFrame:
    return (
        validated.drop("source", "reason", "partition_no", "alert_key", "payload")
        .withColumn("timestamp", event_time(F.col("timestamp")))
        .withColumnRenamed("timestamp", "api_timestamp")
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected messages unchanged, so that they can be replayed after a fix."""
    return validated.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA)


def parse_comments(
    messages: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Return one typed row per valid comment message. Re-sent comments are not deduplicated."""
    return accepted(validate_messages(messages, COMMENTS, only))


def parse_submissions(
    messages: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Return one typed row per valid submission message, including its array of comments."""
    return accepted(validate_messages(messages, SUBMISSIONS, only))


def inspect_comments(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the comment fields to every message, including malformed ones."""
    return (
        with_payload_fields(messages, _INSPECTED_FIELDS)
        .withColumn("timestamp", F.col("timestamp").cast("bigint"))
        .select(*messages.columns, "is_object", *INSPECTED_COLUMNS)
    )
