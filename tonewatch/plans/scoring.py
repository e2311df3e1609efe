"""Queries for the individual text cleaning and scoring steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions import text
from tonewatch.operators.alerts import MOSTLY_NEGATIVE_THRESHOLD
from tonewatch.operators.moderation import (
    score_bodies,
    score_discussions,
    score_joined_discussions,
)
from tonewatch.operators.raw_sentiment import score_raw_text
from tonewatch.operators.toxicity import with_verdicts
from tonewatch.plans.inputs import QueryInputs
from tonewatch.schemas import COMPOUND, POLARITY, SCORES, SUBJECTIVITY


def clean_stream_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's cleaned body, as used for scoring and storage."""
    comments = QueryInputs(spark, data_dir).comments(only=["body"])
    return comments.select(
        "message_id", text.clean_stream_text("body").alias("clean_body")
    )


def sentiment_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment's sentiment from -1 to 1, applying emphasis, negation and contrast rules."""
    inputs = QueryInputs(spark, data_dir)
    scored = score_bodies(inputs.comments(only=["body"]), inputs.scorer)
    return scored.select("message_id", COMPOUND)


def polarity_subjectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean polarity and subjectivity of each comment's words."""
    inputs = QueryInputs(spark, data_dir)
    scored = score_bodies(inputs.comments(only=["body"]), inputs.scorer)
    return scored.select("message_id", POLARITY, SUBJECTIVITY)


def raw_text_full_rule_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment's raw text, so that punctuation and emoticons affect the result."""
    inputs = QueryInputs(spark, data_dir)
    comments = inputs.comments(only=["body"])
    return score_raw_text(comments, "message_id", "body", inputs.table("lexicon"))


def classifier_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity service's verdict for each comment message."""
    inputs = QueryInputs(spark, data_dir)
    messages = inputs.table("comment_messages").select("message_id")
    return with_verdicts(messages, inputs.table("classifier_replies"))


def submission_comment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission message: the share of negative comments, and the comments' mean scores."""
    inputs = QueryInputs(spark, data_dir)
    return score_discussions(
        inputs.submissions(only=["comments"]), inputs.scorer
    ).select(
        "message_id",
        "id",
        "n_comments",
        "n_negative",
        "negative_comment_rate",
        *(f"{score}_of_comments" for score in SCORES),
    )


def legacy_negative_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy 0-or-1 negative rate with the true rate and flag alert mismatches."""
    inputs = QueryInputs(spark, data_dir)
    legacy_scored = score_joined_discussions(
        inputs.submissions(only=["comments"]), inputs.scorer
    )
    rate_columns = ("legacy_rate", "negative_comment_rate")
    legacy_alert, current_alert = (
        F.col(column) >= MOSTLY_NEGATIVE_THRESHOLD for column in rate_columns
    )
    return score_discussions(legacy_scored, inputs.scorer).select(
        "message_id",
        "joined_compound",
        *rate_columns,
        (legacy_alert != current_alert).alias("alert_differs"),
    )


def join_and_split_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate and re-split each submission's comments, and flag lossless round trips."""
    is_lossless = F.col("pieces").eqNullSafe(F.array_compact("comments"))
    return (
        QueryInputs(spark, data_dir)
        .submissions(only=["comments"])
        .withColumn("joined", text.join_comments("comments"))
        .withColumn("pieces", text.split_comments("joined"))
        .select("message_id", "joined", "pieces", is_lossless.alias("round_trip"))
    )


def strip_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove emoji from the fetched comments, preserving all other Unicode text."""
    comments = QueryInputs(spark, data_dir).table("api_comments")
    return comments.select(
        "id",
        "fetched_at",
        text.strip_emoji("body").alias("plain_body"),
        text.has_emoji("body").alias("had_emoji"),
    )


def preprocess_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove emoji, apostrophe suffixes and dollar amounts from the fetched submission titles."""
    submissions = QueryInputs(spark, data_dir).table("api_submissions")
    return submissions.select(
        "id",
        "fetched_at",
        text.clean_title("title").alias("clean_title"),
        text.has_emoji("title").alias("had_emoji"),
    )
