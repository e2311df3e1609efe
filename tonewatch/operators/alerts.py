"""Build alerts for moderated posts and parse them back from their topics."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.time import MINUTE, period_end, format_utc
from tonewatch.operators.messages import parse_error_reason, with_payload_fields
from tonewatch.schemas import (
    ALERT_FIELDS,
    ALERT_SHEETS,
    ALERT_TOPICS,
    COMPOUND,
    NEGATIVE_COMMENTS,
    NEGATIVE_SUBMISSIONS,
    POST_KEY,
    POST_VERSION_FIELDS,
    REPORT_LINE_SCHEMA,
    TOXIC_COMMENTS,
)

NEGATIVE_THRESHOLD = 0.0
MOSTLY_NEGATIVE_THRESHOLD = 0.5
REPORT_INTERVAL_SECONDS = 3 * MINUTE


@dataclass(frozen=True)
class AlertRule:
    """A rule that raises an alert on ``topic`` for posts matching ``condition``."""

    topic: str
    condition: Column


def negative_comment_rule(threshold: float = NEGATIVE_THRESHOLD) -> AlertRule:
    """Match comments whose compound score is strictly below the threshold."""
    return AlertRule(NEGATIVE_COMMENTS, F.col(COMPOUND) < threshold)


def toxic_comment_rule() -> AlertRule:
    """Match comments classified as toxic, regardless of sentiment."""
    return AlertRule(TOXIC_COMMENTS, F.col("is_toxic"))


def negative_submission_rule(threshold: float = MOSTLY_NEGATIVE_THRESHOLD) -> AlertRule:
    """Submissions whose share of negative comments reaches the threshold."""
    return AlertRule(NEGATIVE_SUBMISSIONS, F.col("negative_comment_rate") >= threshold)


def build_alerts(posts_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Build one message per matching post, keyed by uuid, with the stored row as its JSON payload.

    Null fields are omitted. Each alert inherits the ID and timestamp of the post's message.
    """
    payload = F.struct(
        *(column for column in posts_df.columns if column not in POST_VERSION_FIELDS)
    )
    matched_df = posts_df.filter(rule.condition).withColumn(
        "api_timestamp", format_utc("api_timestamp")
    )
    return matched_df.select(
        "message_id",
        F.lit(rule.topic).alias("topic"),
        "sent_at",
        F.col("uuid").alias("alert_key"),
        F.to_json(payload, {"timeZone": "UTC", "ignoreNullFields": "true"}).alias(
            "payload"
        ),
    )


def validate_alerts(
    messages_df: DataFrame, only: Collection[str] = ALERT_FIELDS
) -> DataFrame:
    """Parse the messages on the three alert topics, setting ``reason`` on malformed ones."""
    alerts_df = messages_df.filter(F.col("topic").isin(*ALERT_TOPICS))
    reason = F.when(~F.col("is_object"), parse_error_reason())
    return (
        with_payload_fields(alerts_df, {name: ALERT_FIELDS[name] for name in only})
        .withColumns({"source": F.lit("alerts"), "reason": reason})
        .drop("is_object")
    )


def parse_alerts(
    messages_df: DataFrame, only: Collection[str] = ALERT_FIELDS
) -> DataFrame:
    """Parse comment and submission alerts into one schema. Fields that a topic lacks are null."""
    valid_df = validate_alerts(messages_df, only).filter(F.col("reason").isNull())
    return valid_df.select("message_id", "topic", "sent_at", "alert_key", *only)


def select_posts_for_review(*post_dfs: DataFrame) -> DataFrame:
    """Select the columns needed for moderator review, with the body or title as ``text``.

    ``post_dfs`` contain the stored comments and submissions, either separately or combined.
    """
    review_cols = [
        "uuid",
        *POST_KEY,
        "subreddit",
        "author",
        "permalink",
        "upvotes",
        COMPOUND,
    ]

    def select_review_columns(posts_df: DataFrame) -> DataFrame:
        text_cols = [name for name in ("body", "title") if name in posts_df.columns]
        return posts_df.select(*review_cols, F.coalesce(*text_cols).alias("text"))

    return reduce(lambda acc, df: acc.union(df), map(select_review_columns, post_dfs))


def trace_alerts(messages_df: DataFrame, *post_dfs: DataFrame) -> DataFrame:
    """Count alerts per topic and key, and left join the current row of the corresponding post.

    Payloads are not read. A uuid is derived partly from the table name, so it is unique across
    tables.
    """
    grouped = messages_df.filter(F.col("topic").isin(*ALERT_TOPICS)).groupBy(
        "topic", "alert_key"
    )
    counts_df = grouped.agg(F.count("*").alias("n_alerts")).withColumnRenamed(
        "alert_key", "uuid"
    )
    posts_df = select_posts_for_review(*post_dfs)
    return counts_df.join(posts_df, "uuid", "left").select(
        *counts_df.columns, *posts_df.drop("uuid").columns
    )


def report_lines(
    alerts_df: DataFrame, period_seconds: int = REPORT_INTERVAL_SECONDS
) -> DataFrame:
    """Assign each parsed alert to a sheet and to a report, identified by the end of its period."""
    sheet_by_topic = F.create_map(
        *(F.lit(name) for pair in ALERT_SHEETS.items() for name in pair)
    )
    return alerts_df.select(
        F.unix_seconds(period_end("sent_at", period_seconds)).alias("report_epoch"),
        sheet_by_topic[F.col("topic")].alias("sheet"),
        *REPORT_LINE_SCHEMA,
    )
