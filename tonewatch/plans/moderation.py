"""Queries for the moderation jobs, their alerts and the alert reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.operators import alerts
from tonewatch.operators.messages import parse_comments
from tonewatch.operators.moderation import to_stored_comments, score_bodies
from tonewatch.plans.inputs import QueryInputs
from tonewatch.schemas import COMMENTS, COMPOUND, POST_VERSION_FIELDS
from tonewatch.sources.store import new_batch_name, read_posts
from tonewatch.sources.topics import FolderTopics
from tonewatch.streaming import replies, reports
from tonewatch.streaming.applications import Site, run_whole_chain
from tonewatch.streaming.discussions import discussion_table, start_live_discussions
from tonewatch.streaming.mailing import MailJob, outbox_table
from tonewatch.streaming.moderation import (
    ModerationJob,
    comment_moderation_by_replies,
    send_alerts,
    submission_moderation,
)
from tonewatch.streaming.runner import await_all
from tonewatch.workspace import cached, new_scratch_path

_METADATA_COLUMNS = ("uuid", "ingest_timestamp", *POST_VERSION_FIELDS)


def comment_moderation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the moderation job on the comment topics and return the comments table."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "moderate-comments"))
    return run_moderation_job(inputs, layout, _build_comment_job(inputs, layout))


def submission_moderation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the moderation job on the submission topics and return the submissions table."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "moderate-submissions"))
    return run_moderation_job(inputs, layout, _build_submission_job(inputs, layout))


def alert_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both moderation jobs and trace each alert by UUID to the post's current row."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "trace-alerts"))
    await_all(
        _start_job(inputs, layout, build_job(inputs, layout))
        for build_job in (_build_comment_job, _build_submission_job)
    )
    posts = read_posts(spark, layout.comments, layout.submissions)
    return alerts.trace_alerts(layout.alerts.read(spark), posts)


def run_moderation_job(
    inputs: QueryInputs, site: Site, job: ModerationJob
) -> DataFrame:
    """Run a moderation job over all messages in its feed and return its output table."""
    _start_job(inputs, site, job).awaitTermination()
    return job.outputs.table.without_uuid().read(inputs.spark).drop(*_METADATA_COLUMNS)


def _build_comment_job(inputs: QueryInputs, site: Site) -> ModerationJob:
    replies_path = inputs.path("classifier_replies")
    return comment_moderation_by_replies(
        inputs.scorer, site.outputs(site.comments), replies_path
    )


def _build_submission_job(inputs: QueryInputs, site: Site) -> ModerationJob:
    return submission_moderation(inputs.scorer, site.outputs(site.submissions))


def _start_job(inputs: QueryInputs, site: Site, job: ModerationJob) -> StreamingQuery:
    source_name = "comment_messages" if job.feed is COMMENTS else "submission_messages"
    return job.start(inputs.spark, inputs.topics(source_name), site.schedule())


def negative_comment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send and return an alert for each comment message with negative sentiment."""
    comments = QueryInputs(spark, data_dir).moderated_comments()
    return _send(
        comments, alerts.negative_comment_rule(), shown=["id", "subreddit", COMPOUND]
    )


def toxic_comment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send an alert for each toxic comment message. Only toxic messages are parsed and scored."""
    inputs = QueryInputs(spark, data_dir)
    toxic_messages = inputs.flag_toxic(inputs.messages("comment_messages")).filter(
        "is_toxic"
    )
    comments = to_stored_comments(
        score_bodies(parse_comments(toxic_messages), inputs.scorer)
    )
    return _send(
        comments,
        alerts.toxic_comment_rule(),
        shown=["id", "author", "subreddit", "body"],
    )


def negative_submission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send an alert for each submission message where at least half the comments are negative."""
    submissions = QueryInputs(spark, data_dir).moderated_submissions()
    output_columns = ["id", "subreddit", "negative_comment_rate"]
    return _send(submissions, alerts.negative_submission_rule(), output_columns)


def _send(posts: DataFrame, rule: alerts.AlertRule, shown: list[str]) -> DataFrame:
    spark = posts.sparkSession
    topics = FolderTopics(new_scratch_path(spark, "alerts"))
    with cached(posts.filter(rule.condition)) as flagged_posts:
        send_alerts(flagged_posts, rule, topics, new_batch_name("backfill"))
    return alerts.validate_alerts(topics.read(spark), only=shown).select(
        "message_id",
        "topic",
        *shown,
        "alert_key",
        F.col("payload").alias("alert_value"),
    )


def stream_reply_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the comment stream to the classifier reply stream with a two-minute reply timeout."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "match-replies"))
    source = inputs.topics("comment_messages")
    replies_path = inputs.path("classifier_replies")
    table = replies.match_table(f"{layout.root}/matches")
    replies.start_reply_matching(
        spark, source, replies_path, table, layout.schedule()
    ).awaitTermination()
    return table.read(spark)


def live_discussion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs into each submission's live share of negative comments."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "live-discussions"))
    sources = inputs.topics("comment_messages"), inputs.topics("submission_messages")
    table = discussion_table(f"{layout.root}/discussions")
    query = start_live_discussions(
        spark, *sources, inputs.scorer, table, layout.schedule()
    )
    query.awaitTermination()
    return table.read(spark)


def union_alert_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three alert topics into a single typed DataFrame."""
    return alerts.parse_alerts(QueryInputs(spark, data_dir).messages("alert_messages"))


def alert_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert topics into three-minute reports and return the report rows."""
    layout = Site(new_scratch_path(spark, "reports"))
    source = QueryInputs(spark, data_dir).topics("alert_messages")
    job = reports.ReportJob(layout.reports, layout.quarantine, layout.schedule())
    job.start(spark, source).awaitTermination()
    return reports.read_reports(spark, layout.reports).select(
        "message_id",
        "report_epoch",
        "sheet",
        "uuid",
        "id",
        "author",
        "subreddit",
        "title",
        "body",
        "upvotes",
        COMPOUND,
        "negative_comment_rate",
        "is_toxic",
    )


def report_mail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert topics into reports, email each report and return the outbox."""
    layout = Site(new_scratch_path(spark, "mails"))
    source = QueryInputs(spark, data_dir).topics("alert_messages")
    outbox = outbox_table(f"{layout.root}/outbox")
    report_job = reports.ReportJob(layout.reports, layout.quarantine, layout.schedule())
    MailJob(report_job, outbox).run(spark, source)
    return outbox.read(spark).select(
        "report_epoch",
        "n_alerts",
        "subject",
        "text",
        F.col("attachments.name").alias("attachment_names"),
        F.col("attachments.content").alias("attachment_contents"),
    )


def stream_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the alert stream by topic and three-minute tumbling window."""
    layout = Site(new_scratch_path(spark, "digests"))
    source = QueryInputs(spark, data_dir).topics("alert_messages")
    table = reports.digest_table(f"{layout.root}/digests")
    reports.start_digests(spark, source, table, layout.schedule()).awaitTermination()
    return table.read(spark)


def source_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from fetched posts to reports and return counts per sheet."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "whole-chain"))
    source_paths = inputs.path("api_comments"), inputs.path("api_submissions")
    run_whole_chain(spark, *source_paths, inputs.scorer, layout, layout.schedule())
    return (
        reports.read_reports(spark, layout.reports)
        .groupBy("report_epoch", "sheet")
        .agg(
            F.count("*").alias("n_alerts"),
            F.count_distinct("id").alias("n_posts"),
            F.count_distinct("subreddit").alias("n_communities"),
        )
    )
