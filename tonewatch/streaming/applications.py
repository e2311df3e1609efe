"""Applications that run several jobs together and write all outputs under one root directory."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.alerts import parse_alerts
from tonewatch.operators.sentiment import SentimentScorer
from tonewatch.schemas import (
    AVG_COLUMN_NAMES,
    COMPOUND,
    NEGATIVE_COMMENTS,
    TOXIC_COMMENTS,
    Feed,
)
from tonewatch.session import defaults_while, file_listing_conf
from tonewatch.sources import store
from tonewatch.sources.folders import make_folder
from tonewatch.sources.topics import FolderTopics, Topics
from tonewatch.streaming.averages import (
    REFRESH_INTERVAL,
    chain_running_averages,
    get_latest_averages,
)
from tonewatch.streaming.moderation import (
    ModerationJob,
    ModerationOutputs,
    comment_moderation,
    submission_moderation,
)
from tonewatch.streaming.publishing import start_publisher
from tonewatch.streaming.reports import ReportJob
from tonewatch.streaming.runner import Schedule, Stream, await_all


@dataclass(frozen=True)
class Site:
    """The standard layout of topics, tables, reports and checkpoints under a ``root`` directory."""

    root: str

    def topics(self, feed: Feed) -> FolderTopics:
        """Return the community topics for ``feed``."""
        return FolderTopics(f"{self.root}/topics/{feed.name}")

    def skipped(self, feed: Feed) -> str:
        """Return the directory that records fetched posts that were not published."""
        return f"{self.root}/skipped/{feed.name}"

    def schedule(self, interval: str | None = None) -> Schedule:
        """Return a schedule that stores its checkpoints under ``root``."""
        return Schedule(f"{self.root}/progress", interval)

    def outputs(self, table: store.Table) -> ModerationOutputs:
        """Return the sinks for a moderation job that writes its posts to ``table``."""
        return ModerationOutputs(table, self.alerts, self.quarantine)

    @property
    def alerts(self) -> FolderTopics:
        """The three alert topics."""
        return FolderTopics(f"{self.root}/topics/alerts")

    @property
    def comments(self) -> store.KeyedTable:
        """The comments table."""
        return store.comments_table(f"{self.root}/comments")

    @property
    def submissions(self) -> store.KeyedTable:
        """The submissions table."""
        return store.submissions_table(f"{self.root}/submissions")

    @property
    def averages(self) -> store.KeyedTable:
        """The running averages table."""
        return store.averages_table(f"{self.root}/averages")

    @property
    def quarantine(self) -> store.AppendOnlyTable:
        """The table of rejected messages, shared by all jobs."""
        return store.quarantine_table(f"{self.root}/quarantine")

    @property
    def reports(self) -> str:
        """The output directory for moderator reports."""
        return f"{self.root}/reports"


def run_comment_application(
    spark: SparkSession,
    source: Topics,
    moderation_job: ModerationJob,
    averages_table: store.Table,
    schedule: Schedule,
    refresh_interval: str = REFRESH_INTERVAL,
) -> None:
    """Run comment moderation and running averages until both queries finish or either fails.

    Each comment is parsed and scored once for both queries. If ``schedule`` has a trigger
    interval, the averages query uses ``refresh_interval`` instead.
    """
    averages_schedule = (
        replace(schedule, interval=refresh_interval) if schedule.interval else schedule
    )
    query_and_log = moderation_job.start(
        spark, source, schedule
    ), moderation_job.score_log(schedule)
    query = chain_running_averages(
        spark, *query_and_log, averages_table, averages_schedule, "application_averages"
    )
    query.awaitTermination()


def reconcile(spark: SparkSession, site: Site) -> DataFrame:
    """Summarize the comment application's four outputs per community.

    The result matches that of an uninterrupted run after any number of restarts.
    """
    avg_column = AVG_COLUMN_NAMES[COMPOUND]
    comments_df = site.comments.without_uuid().read(spark)
    stored_df = comments_df.select("subreddit", F.lit(True).alias("stored"))
    alerts_df = parse_alerts(site.alerts.read(spark), only=["subreddit"]).select(
        "subreddit", "topic"
    )
    averages_df = get_latest_averages(site.averages.without_uuid().read(spark)).select(
        "subreddit", avg_column
    )
    return (
        stored_df.unionByName(alerts_df, allowMissingColumns=True)
        .unionByName(averages_df, allowMissingColumns=True)
        .groupBy("subreddit")
        .agg(
            F.count("stored").alias("n_stored"),
            F.count_if(F.col("topic") == NEGATIVE_COMMENTS).alias("n_negative_alerts"),
            F.count_if(F.col("topic") == TOXIC_COMMENTS).alias("n_toxic_alerts"),
            F.max(avg_column).alias(avg_column),
        )
    )


def run_whole_chain(
    spark: SparkSession,
    fetched_comments: str,
    fetched_submissions: str,
    scorer: SentimentScorer,
    site: Site,
    schedule: Schedule,
) -> None:
    """Run the end-to-end pipeline: publish fetched posts, moderate them and write reports.

    Each stage reads the output of the previous one. If ``schedule`` has a trigger interval, the
    stages run concurrently and continuously; otherwise each runs to completion in order.
    """
    jobs = [
        (fetched_comments, comment_moderation(scorer, site.outputs(site.comments))),
        (
            fetched_submissions,
            submission_moderation(scorer, site.outputs(site.submissions)),
        ),
    ]

    def start_publishing() -> Iterator[Stream]:
        for input_path, job in jobs:
            topics = site.topics(job.feed)
            skipped_path = site.skipped(job.feed)
            yield from start_publisher(
                spark, job.feed, input_path, topics, skipped_path, schedule
            )

    def start_moderation() -> Iterator[Stream]:
        for _, job in jobs:
            yield job.start(spark, site.topics(job.feed), schedule)

    def start_reporting() -> Iterator[Stream]:
        make_folder(spark, site.alerts.path)
        yield ReportJob(site.reports, site.quarantine, schedule).start(
            spark, site.alerts
        )

    stages = [start_publishing(), start_moderation(), start_reporting()]
    with defaults_while(spark, file_listing_conf(spark)):
        for streams in [chain(*stages)] if schedule.interval else stages:
            await_all(streams)
