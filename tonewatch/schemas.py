"""Schemas for all messages and stored tables.

A schema is a mapping from column name to Spark SQL type, in column order.
"""

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


COMPOUND = "sentiment_score_compound"
POLARITY = "sentiment_score_polarity"
SUBJECTIVITY = "sentiment_score_subjectivity"
SCORES = (COMPOUND, POLARITY, SUBJECTIVITY)

# Message envelope shared by all topics. Only alerts have a key.
MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "topic": "string",
    "partition_no": "int",
    "sent_at": "timestamp",
    "alert_key": "string",
    "payload": "string",
}


@dataclass(frozen=True)
class Feed:
    """A feed of one post type, with one topic per community and a shared JSON schema."""

    name: str
    topic_prefix: str
    fields: Schema


COMMENTS = Feed(
    "comments",
    "Subreddit_Comments_",
    {
        "id": "string",
        "name": "string",
        "author": "string",
        "body": "string",
        "subreddit": "string",
        "upvotes": "int",
        "over_18": "boolean",
        "timestamp": "int",
        "permalink": "string",
    },
)

SUBMISSIONS = Feed(
    "submissions",
    "Subreddit_Submissions_",
    {
        "id": "string",
        "name": "string",
        "author": "string",
        "title": "string",
        "subreddit": "string",
        "upvotes": "int",
        "upvote_ratio": "double",
        "timestamp": "int",
        "permalink": "string",
        "submission_url": "string",
        "num_comments": "int",
        "num_reports": "int",
        "num_duplicates": "int",
        "insertion_timestamp": "int",
        "comments": "array<string>",
    },
)

NEGATIVE_COMMENTS = "Negative_Comments"
TOXIC_COMMENTS = "Toxic_Comments"
NEGATIVE_SUBMISSIONS = "Negative_Submissions"

# Maps each alert topic to its sheet in the moderator report.
ALERT_SHEETS = {
    NEGATIVE_SUBMISSIONS: "Submissions",
    NEGATIVE_COMMENTS: "Comments",
    TOXIC_COMMENTS: "Toxic_Comments",
}
ALERT_TOPICS = tuple(ALERT_SHEETS)

# Alert JSON fields: common fields first, then comment fields, then submission fields.
ALERT_FIELDS = {
    "uuid": "string",
    "id": "string",
    "name": "string",
    "author": "string",
    "subreddit": "string",
    "permalink": "string",
    "upvotes": "int",
    "api_timestamp": "string",
    "ingest_timestamp": "string",
    **dict.fromkeys(SCORES, "double"),
    "body": "string",
    "over_18": "boolean",
    "is_toxic": "boolean",
    "title": "string",
    "comments": "string",
    "submission_url": "string",
    "num_comments": "int",
    "upvote_ratio": "double",
    "negative_comment_rate": "double",
}

# Schema shared by all report sheets.
REPORT_LINE_SCHEMA = {"message_id": "bigint", **ALERT_FIELDS}

QUARANTINE_SCHEMA = {
    "source": "string",
    "message_id": "bigint",
    "topic": "string",
    "partition_no": "int",
    "sent_at": "timestamp",
    "reason": "string",
    "alert_key": "string",
    "payload": "string",
}

# Optional metadata columns carried through moderation: the quarantine record if the message is not
# a valid post, and a flag for messages that are re-emitted only because their reply arrived late.
REJECTION, IS_CORRECTION = MARKS = ("rejection", "is_correction")

# POST_KEY identifies a post. Its current version is the message with the greatest
# POST_VERSION_FIELDS values.
POST_KEY = ("id", "api_timestamp")
POST_VERSION_FIELDS = {"sent_at": "timestamp", "message_id": "bigint"}

STORED_COMMENT_SCHEMA = {
    "uuid": "string",
    "id": "string",
    "api_timestamp": "timestamp",
    "ingest_timestamp": "timestamp",
    "name": "string",
    "author": "string",
    "body": "string",
    "subreddit": "string",
    "upvotes": "int",
    "over_18": "boolean",
    "permalink": "string",
    **dict.fromkeys(SCORES, "double"),
    "is_toxic": "boolean",
}

STORED_SUBMISSION_SCHEMA = {
    "uuid": "string",
    "id": "string",
    "api_timestamp": "timestamp",
    "ingest_timestamp": "timestamp",
    "name": "string",
    "author": "string",
    "title": "string",
    "subreddit": "string",
    "submission_url": "string",
    "upvotes": "int",
    "upvote_ratio": "double",
    "permalink": "string",
    "num_comments": "int",
    **dict.fromkeys(SCORES, "double"),
    **{f"{score}_of_comments": "double" for score in SCORES},
    "negative_comment_rate": "double",
    "comments": "string",
}

# Maps each column that is averaged per community to its output column name.
AVG_COLUMN_NAMES = {column: f"{column}_avg" for column in ("upvotes", *SCORES)}
AVG_FIELDS = dict.fromkeys(AVG_COLUMN_NAMES.values(), "double")

# The subset of comment columns required by the streaming average aggregations.
SCORED_COMMENT_SCHEMA = {
    "subreddit": "string",
    "sent_at": "timestamp",
    "api_timestamp": "timestamp",
    "upvotes": "int",
    **dict.fromkeys(SCORES, "double"),
}

SNAPSHOT_KEY = ("subreddit", "ingest_timestamp")
STORED_SNAPSHOT_SCHEMA = {
    "uuid": "string",
    "subreddit": "string",
    "ingest_timestamp": "timestamp",
    **AVG_FIELDS,
}
