"""Tests for publishing fetched posts and for reading and writing topics."""

import json
from collections import Counter
from itertools import starmap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    alert,
    comment,
    write_input_file,
    fetched_post,
    create_df,
    collect_sorted,
    values,
)
from tests.comparison import run_sql
from tonewatch.plans import messages, messages_sql
from tonewatch.schemas import ALERT_TOPICS, COMMENTS, SUBMISSIONS
from tonewatch.sources import topics
from tonewatch.streaming.publishing import read_replay_stream, start_publisher
from tonewatch.streaming.runner import await_all


def to_multiset(payloads):
    def to_hashable(name, value):
        return name, tuple(value) if isinstance(value, list) else value

    return Counter(
        frozenset(starmap(to_hashable, payload.items())) for payload in payloads
    )


@pytest.mark.parametrize(
    ("job", "feed", "sql"),
    [
        (messages.comment_publish_job, COMMENTS, messages_sql.PUBLISHED_COMMENT_FIELDS),
        (
            messages.submission_publish_job,
            SUBMISSIONS,
            messages_sql.PUBLISHED_SUBMISSION_FIELDS,
        ),
    ],
    ids=["comments", "submissions"],
)
def test_payloads_preserve_all_fetched_values(spark, data_dir, job, feed, sql):
    expected = run_sql(sql, data_dir).to_pylist()
    if feed is COMMENTS:
        expected = [{**post, "edited": post["edited"] or False} for post in expected]

    published = collect_sorted(job(spark, data_dir))
    payloads = [json.loads(row["payload"]) for row in published]
    assert to_multiset(payloads) == to_multiset(expected)
    for row, payload in zip(published, payloads):
        assert row["topic"] == feed.topic_prefix + payload["subreddit"]
        assert all(row[name] == payload[name] for name in row.keys() & payload.keys())


def test_each_fetched_post_is_published_once_or_skipped_with_reason(
    spark, site, tmp_path
):
    sink = site.topics(SUBMISSIONS)
    skipped_path = site.skipped(SUBMISSIONS)
    deleted_comments = [{"author": None, "body": "gone"}]
    for posts in (
        [
            fetched_post("a"),
            fetched_post("b", author=None),
            fetched_post("c", subreddit={"display_name": None}),
        ],
        [
            fetched_post("d", num_comments=None),
            fetched_post("e", num_comments=1, comments=deleted_comments),
        ],
        [
            fetched_post(
                "f", subreddit={"display_name": "dogs"}, comments=deleted_comments
            )
        ],
    ):
        input_dir = write_input_file(tmp_path / "fetched", posts, "api_submissions")
        await_all(
            start_publisher(
                spark, SUBMISSIONS, input_dir, sink, skipped_path, site.schedule()
            )
        )

    topic_names = [
        f"{SUBMISSIONS.topic_prefix}{community}" for community in ("cats", "dogs")
    ]
    assert values(sink.read(spark), "topic", "alert_key") == [
        (name, None) for name in topic_names
    ]
    assert all((Path(sink.path) / f"name={name}").is_dir() for name in topic_names)
    assert dict(values(spark.read.parquet(skipped_path), "id", "reason")) == {
        "b": "no_author",
        "c": "no_community",
        "d": "no_comment_count",
        "e": "comment_without_author",
    }


def test_replay_returns_streaming_dataframe(spark, inbox):
    write_input_file(inbox.path, [comment(1)])
    assert read_replay_stream(spark, inbox, f"{COMMENTS.topic_prefix}cats").isStreaming


def test_kafka_subscriptions_match_full_topic_names():
    cluster = topics.open_topics(
        "kafka://broker.example:9092", {"startingOffsets": "latest"}
    )
    assert cluster.reader_options(topics.Subscription(COMMENTS.topic_prefix)) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribePattern": "Subreddit_Comments_.*",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": str(topics.MAX_BATCH_MESSAGES),
    }
    options_by_name = cluster.reader_options(topics.Subscription(names=ALERT_TOPICS))
    assert options_by_name["subscribe"].split(",") == list(ALERT_TOPICS)


def test_kafka_defaults_to_earliest_offsets_and_fail_on_data_loss(spark):
    cluster = topics.open_topics("kafka://broker.example:9092")
    subscription = topics.Subscription("x")
    default_options = cluster.reader_options(subscription)
    assert (
        default_options["startingOffsets"] == "earliest"
        and "failOnDataLoss" not in default_options
    )
    lenient_options = (
        cluster.from_latest(spark, "unused")
        .tolerating_loss()
        .reader_options(subscription)
    )
    assert lenient_options == {
        **default_options,
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def test_batch_size_limit_applies_with_custom_reader_options(
    spark, site, inbox, monkeypatch
):
    monkeypatch.setattr(topics, "MAX_BATCH_BYTES", 1)
    for message_id in (1, 2):
        write_input_file(inbox.path, [comment(message_id)])
    source = topics.open_topics(inbox.path, {"maxFileAge": "30d"})
    batch_sizes = []
    messages_df = source.read_stream(spark, topics.Subscription())
    stream = site.schedule().start_batches(
        "sizes", messages_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    stream.awaitTermination()
    assert batch_sizes == [1, 1]


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = create_df(
        spark, "alert_messages", [alert(1, uuid="u1", body="好"), alert(2)]
    )
    kafka_metadata = {
        "partition": F.lit(0),
        "offset": F.length("value"),
        "timestamp": F.now(),
    }
    received_df = topics.from_kafka_records(
        topics.to_kafka_records(sent_df).withColumns(kafka_metadata)
    )
    preserved_columns = ("topic", "alert_key", "payload")
    assert values(received_df, *preserved_columns) == values(
        sent_df, *preserved_columns
    )
    assert len(set(values(received_df, "message_id"))) == 2
