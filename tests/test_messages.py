"""Tests for message parsing. The payloads are synthetic, and malformed ones are intentional."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    EPOCH,
    evaluate_expression,
    at,
    comment,
    create_df,
    message,
    collect_sorted,
    values,
)
from tests.odd_rows import INVALID_PAYLOADS
from tonewatch.functions import time
from tonewatch.functions.json_fields import parse_json_object
from tonewatch.operators.messages import (
    accepted,
    parse_comments,
    filter_rejected,
    validate_messages,
)
from tonewatch.operators.moderation import with_uuid
from tonewatch.plans.messages import comment_row_ids
from tonewatch.schemas import COMMENTS


def test_returns_null_unless_payload_is_single_valid_json_object(spark):
    payloads = [
        *INVALID_PAYLOADS,
        '{"id": "x",}',
        '{"id": "x"},null',
        '{"id": "x"},null]}',
    ]
    assert evaluate_expression(
        spark, parse_json_object("x", {"id": "string"}), payloads
    ) == [None] * len(payloads)


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "int",
            {"-12": -12, '"12"': None, "2.0": None, "2147483648": None, "[1]": None},
        ),
        (
            "double",
            {"1": 1.0, "2.5e-1": 0.25, '"0.5"': None, '"NaN"': None, "true": None},
        ),
        ("boolean", {"true": True, "1": None, '"true"': None, "null": None}),
        (
            "string",
            {'" a\\n"': " a\n", "7": "7", '{"k": [1, 2]}': '{"k":[1,2]}', "null": None},
        ),
        (
            "array<string>",
            {'["a", null, 1]': ["a", None, "1"], "[]": [], '"[]"': None, "{}": None},
        ),
    ],
)
def test_type_mismatch_nulls_only_that_field_and_duplicate_keys_use_last_value(
    spark, kind, cases
):
    valid_value = next(iter(cases))
    for prefix in ("{", f'{{"value": {valid_value}, '):
        payloads = [f'{prefix}"value": {value}, "after": 1}}' for value in cases]
        parsed = evaluate_expression(
            spark, parse_json_object("x", {"value": kind, "after": "int"}), payloads
        )
        assert parsed == [{"value": value, "after": 1} for value in cases.values()]


def test_messages_are_accepted_or_rejected_with_first_failure_reason(spark):
    topic = f"{COMMENTS.topic_prefix}cats"
    messages = [
        comment(0, upvotes="many"),
        message(1, topic.lower(), None),
        message(2, topic, ""),
        message(3, topic, '{"id": "cut'),
        comment(4, id=None, timestamp=None),
        comment(5, timestamp=1.5),
    ]
    validated_df = validate_messages(
        create_df(spark, "comment_messages", messages), COMMENTS
    )
    assert values(accepted(validated_df), "id", "upvotes", "api_timestamp") == [
        ("c0", None, at(0))
    ]
    rejected_rows = collect_sorted(filter_rejected(validated_df), "message_id")
    reasons = ["other_topic", "no_payload", "not_an_object", "no_id", "no_timestamp"]
    assert [row["reason"] for row in rejected_rows] == reasons
    assert [row["payload"] for row in rejected_rows] == [
        row["payload"] for row in messages[1:]
    ]


def test_uuids_are_unique_per_post(spark, data_dir):
    rows = collect_sorted(comment_row_ids(spark, data_dir))
    post_keys = {(row["id"], row["api_timestamp"]) for row in rows}
    assert len({row["uuid"] for row in rows}) == len(post_keys)
    assert all(str(uuid.UUID(row["uuid"])) == row["uuid"] for row in rows)


def test_uuid_does_not_depend_on_other_messages(spark):
    def get_first_uuid(messages):
        parsed_df = parse_comments(create_df(spark, "comment_messages", messages))
        return collect_sorted(with_uuid(parsed_df, COMMENTS), "message_id")[0]["uuid"]

    assert get_first_uuid([comment(1)]) == get_first_uuid(
        [comment(3), comment(2), comment(1)]
    )


def test_time_functions_use_utc(spark):
    event_time = time.event_time(F.col("x"))
    coarse_time = time.format_utc(time.coarse_event_time(event_time))
    expected_times = ["2024-03-09 00:00:00", "2024-03-09 00:02:08"]
    assert (
        evaluate_expression(spark, coarse_time, [EPOCH + 63, EPOCH + 65], "int")
        == expected_times
    )
    dates = evaluate_expression(
        spark,
        time.to_utc_date(event_time).cast("string"),
        [-1, EPOCH - 1, EPOCH],
        "int",
    )
    assert dates == ["1969-12-31", "2024-03-08", "2024-03-09"]
    period_end = F.unix_seconds(time.period_end(event_time, 180))
    assert evaluate_expression(spark, period_end, [-1, 0, 179, 180], "int") == [
        0,
        180,
        180,
        360,
    ]
