"""Test data builders. All posts, authors and communities are synthetic."""

import itertools
import json
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewatch.schemas import (
    AVG_FIELDS,
    COMMENTS,
    NEGATIVE_COMMENTS,
    SUBMISSIONS,
    to_ddl,
)
from tonewatch.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2024, 3, 9, tzinfo=timezone.utc)
EPOCH = int(START.timestamp())
NAN = float("nan")

LEXICON = [
    dict(zip(TABLE_SCHEMAS["lexicon"], entry))
    for entry in [
        ("good", "word", 1.9, 0.7, 0.6),
        ("great", "word", 3.1, 0.8, 0.75),
        ("bad", "word", -2.5, -0.7, 0.65),
        ("idiot", "word", -2.3, -0.8, None),
        ("sick", "word", 1.1, -0.3, 0.9),
        ("plain", "word", 0.0, 0.0, 0.1),
        ("vague", "word", NAN, NAN, 0.5),
        (":)", "word", 2.0, 0.5, 1.0),
        ("", "word", 1.0, 1.0, 1.0),
        ("very", "booster"),
        ("slightly", "dampener"),
        ("not", "negation"),
        ("never", "negation"),
    ]
]
STOP_WORDS = [{"word": word} for word in ("the", "a", "is", "not", "don't")]

_file_counter = itertools.count()


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def message(number: int, topic: str, payload: str | None, sent: float = 0) -> dict:
    return {
        "message_id": number,
        "topic": topic,
        "partition_no": number % 10,
        "sent_at": at(sent),
        "payload": payload,
    }


def comment(number: int, body: str | None = "plain", sent: float = 0, **fields) -> dict:
    """Build a comment message. ``fields`` override the payload defaults."""
    payload = {**_post_defaults(f"c{number}"), "body": body, **fields}
    topic = f"{COMMENTS.topic_prefix}{payload['subreddit']}"
    return message(number, topic, json.dumps(payload), sent)


def submission(number: int, comments=(), sent: float = 0, **fields) -> dict:
    """Build a submission message. ``fields`` override the payload defaults."""
    payload = {
        **_post_defaults(f"s{number}"),
        "title": "good news",
        "comments": comments,
        **fields,
    }
    topic = f"{SUBMISSIONS.topic_prefix}{payload['subreddit']}"
    return message(number, topic, json.dumps(payload), sent)


def alert(
    number: int, topic: str = NEGATIVE_COMMENTS, sent: float = 0, **fields
) -> dict:
    return {
        **message(number, topic, json.dumps(fields), sent),
        "alert_key": fields.get("uuid"),
    }


def reply(number: int, toxic: float = 0.9, replied: float = 1, **columns) -> dict:
    """Build the toxicity service's response to the message with ID ``number``."""
    scores = [
        [{"label": "LABEL_0", "score": 1 - toxic}, {"label": "LABEL_1", "score": toxic}]
    ]
    return {
        "message_id": number,
        "replied_at": at(replied),
        "scores": scores,
        **columns,
    }


def fetched_post(post_id: str, fetched_offset: float = 0, **columns) -> dict:
    """Build a raw post as fetched from the forum, with both comment and submission columns."""
    return {
        "id": post_id,
        "name": f"t1_{post_id}",
        "author": {"name": "ann"},
        "subreddit": {"display_name": "cats"},
        "created_utc": EPOCH + 0.75,
        "fetched_at": at(fetched_offset),
        "body": "plain",
        "parent_id": "t3_s1",
        "title": "good news",
        "num_comments": 0,
        **columns,
    }


def snapshot(community: str, seconds: float, value: float | None) -> dict:
    key = {
        "uuid": f"{community}-{seconds}",
        "subreddit": community,
        "ingest_timestamp": at(seconds),
    }
    return {**key, **dict.fromkeys(AVG_FIELDS, value)}


def _post_defaults(post_id: str) -> dict:
    return {
        "id": post_id,
        "author": "ann",
        "subreddit": "cats",
        "upvotes": 1,
        "timestamp": EPOCH,
    }


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table_name])))
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_input_file(
    directory: str | Path, rows: Iterable[dict], table_name: str = "comment_messages"
) -> str:
    """Add a Parquet file to a directory. Increasing mtimes make streams read in write order."""
    file_index = next(_file_counter)
    path = Path(directory) / f"{file_index}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)
    os.utime(path, (EPOCH + file_index, EPOCH + file_index))
    return str(directory)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write the tables to a data directory and return its path."""
    for table_name, rows in tables.items():
        write_input_file(table_path(str(data_dir), table_name), rows, table_name)
    return str(data_dir)


def collect_sorted(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts, sorted by ``sort_cols``. Timestamps stay timezone-aware."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [
        tuple(row.values()) for row in collect_sorted(df.select(*columns), *columns)
    ]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: Iterable, data_type="string"
) -> list:
    """Evaluate an expression over column ``x`` for each input, preserving input order."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, x {data_type}")
    return [
        row["y"]
        for row in collect_sorted(df.select("place", expression.alias("y")), "place")
    ]
