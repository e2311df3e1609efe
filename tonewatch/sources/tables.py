"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``.

Explicit schemas avoid schema inference, so opening a table reads no footers and triggers no job.
"""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.functions.verdicts import LABEL_SCORES_TYPE
from tonewatch.schemas import MESSAGE_SCHEMA, STORED_SNAPSHOT_SCHEMA, to_ddl

_AUTHOR_TYPE = "struct<name: string>"
_FETCHED_POST_FIELDS = {
    "id": "string",
    "name": "string",
    "author": _AUTHOR_TYPE,
    "subreddit": "struct<display_name: string>",
    "created_utc": "double",
    "permalink": "string",
    "fetched_at": "timestamp",
}

TABLE_SCHEMAS = {
    "comment_messages": MESSAGE_SCHEMA,
    "submission_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "classifier_replies": {
        "message_id": "bigint",
        "replied_at": "timestamp",
        "scores": LABEL_SCORES_TYPE,
        "error": "string",
    },
    "api_comments": {
        **_FETCHED_POST_FIELDS,
        "body": "string",
        "score": "int",
        "over_18": "boolean",
        "is_submitter": "boolean",
        "distinguished": "string",
        "edited": "double",
        "parent_id": "string",
        "saved": "boolean",
        "stickied": "boolean",
    },
    "api_submissions": {
        **_FETCHED_POST_FIELDS,
        "title": "string",
        "ups": "int",
        "upvote_ratio": "double",
        "url": "string",
        "num_comments": "int",
        "num_reports": "int",
        "num_duplicates": "int",
        "comments": f"array<struct<author: {_AUTHOR_TYPE}, body: string>>",
    },
    # Averages stored as 32-bit floats are widened losslessly on read.
    "community_snapshots": STORED_SNAPSHOT_SCHEMA,
    "toxicity_corpus": {"row_id": "bigint", "comment": "string", "label": "int"},
    "sentiment_corpus": {"row_id": "bigint", "comment": "string", "label": "double"},
    "lexicon": {
        "token": "string",
        "kind": "string",
        "valence": "double",
        "polarity": "double",
        "subjectivity": "double",
    },
    "stop_words": {"word": "string"},
    "communities": {"subreddit": "string", "panel_group": "string"},
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of the named table."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_with_table_schema(spark, table_path(data_dir, table_name), table_name)
