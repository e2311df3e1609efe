"""Analytics queries over moderated posts, reply trees and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.text import clean_training_text
from tonewatch.operators import insights, sketches, threads
from tonewatch.operators.alerts import parse_alerts
from tonewatch.operators.averages import score_community_comments
from tonewatch.operators.layout import repartition_small_scan
from tonewatch.operators.moderation import score_bodies
from tonewatch.operators.ranking import latest_per_key
from tonewatch.operators.toxicity import with_verdicts
from tonewatch.plans.inputs import QueryInputs
from tonewatch.schemas import COMPOUND, NEGATIVE_COMMENTS, TOXIC_COMMENTS


def late_comment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report comment arrival lag and duplicates per topic, to help choose a watermark delay."""
    return insights.lateness_by_topic(QueryInputs(spark, data_dir).comments(only=()))


def community_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily volume, negativity and toxicity per community from deduplicated comments."""
    return insights.daily_summary(QueryInputs(spark, data_dir).stored_comments())


def top_toxic_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most toxic comments in each community."""
    return insights.most_toxic_authors(
        QueryInputs(spark, data_dir).stored_comments(), k
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the signs of the two sentiment scores and the toxicity verdict."""
    inputs = QueryInputs(spark, data_dir)
    scored_df = score_bodies(inputs.comments(only=["body"]), inputs.scorer)
    return insights.agreement_table(
        with_verdicts(scored_df, inputs.table("classifier_replies"))
    )


def outdated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments that triggered a negative alert but whose latest version is not negative."""
    inputs = QueryInputs(spark, data_dir)
    scored_df = score_bodies(inputs.comments(only=["subreddit", "body"]), inputs.scorer)
    return insights.find_outdated_alerts(scored_df)


def toxicity_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly unclassified message counts and latency for the toxicity service."""
    inputs = QueryInputs(spark, data_dir)
    messages_df = inputs.table("comment_messages")
    replies_df = inputs.table("classifier_replies")
    return insights.service_health(messages_df, replies_df)


def title_versus_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate submission title sentiment with comment sentiment per community."""
    return insights.compare_title_and_comment_sentiment(
        QueryInputs(spark, data_dir).stored_submissions()
    )


def reply_thread_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the top-level comment, submission and depth of each fetched comment."""
    comments_df = QueryInputs(spark, data_dir).latest_fetched_comments()
    return threads.compute_thread_positions(comments_df.select("id", "parent_id"))


def reply_tree_negativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of negative descendants for each comment that has replies."""
    inputs = QueryInputs(spark, data_dir)
    scored_df = score_bodies(
        repartition_small_scan(inputs.table("api_comments")), inputs.scorer
    )
    latest_df = latest_per_key(scored_df, ["id"], ["fetched_at"])
    is_negative = (F.col(COMPOUND) < 0).alias("is_negative")
    return threads.compute_subtree_negativity(
        latest_df.select("id", "parent_id", is_negative)
    )


def approx_community_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct comment and submission authors per community."""
    inputs = QueryInputs(spark, data_dir)
    fields = ["subreddit", "author"]
    posts_df = (
        inputs.comments(fields)
        .select(fields)
        .union(inputs.submissions(fields).select(fields))
    )
    return sketches.estimate_distinct_authors(posts_df)


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment quantiles per community to show the spread that the mean hides."""
    inputs = QueryInputs(spark, data_dir)
    scored_df = score_community_comments(
        inputs.messages("comment_messages"), inputs.scorer
    )
    return sketches.sentiment_quantiles(scored_df)


def approx_alert_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter words in each of the two comment alert topics, excluding stop words."""
    inputs = QueryInputs(spark, data_dir)
    is_comment_alert = F.col("topic").isin(NEGATIVE_COMMENTS, TOXIC_COMMENTS)
    alerts_df = parse_alerts(
        inputs.messages("alert_messages").filter(is_comment_alert), only=["body"]
    )
    tokenized_df = inputs.stop_words.with_kept_words(
        alerts_df, clean_training_text("body"), "words"
    )
    # With a plain explode, Spark infers an empty-array filter that cleans each body two more times.
    tokens_df = tokenized_df.select(
        "topic", F.explode_outer("words").alias("word")
    ).dropna()
    return sketches.find_heavy_hitters(tokens_df, "topic")
