"""Ingest posts from their topics before broker retention expires, and reconcile any losses."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.operators.layout import repartition_small_scan
from tonewatch.operators.messages import (
    tag_rejections,
    validate_messages,
    split_valid_and_rejected,
)
from tonewatch.schemas import QUARANTINE_SCHEMA, Feed
from tonewatch.sources.store import AppendOnlyTable, write_if_any
from tonewatch.sources.topics import Subscription, Topics
from tonewatch.streaming.runner import Schedule
from tonewatch.workspace import cached

_ENVELOPE_FIELDS = {"message_id": "bigint", "topic": "string", "sent_at": "timestamp"}


@dataclass(frozen=True)
class IngestionJob:
    """Writes each message read from a feed, valid or not, exactly once under ``root``."""

    feed: Feed
    root: str

    @property
    def parsed(self) -> AppendOnlyTable:
        """The table of valid messages, parsed into typed columns."""
        fields = {
            name: dtype
            for name, dtype in self.feed.fields.items()
            if name != "timestamp"
        }
        schema = {**_ENVELOPE_FIELDS, **fields, "api_timestamp": "timestamp"}
        return AppendOnlyTable(f"{self.root}/{self.feed.name}/parsed", schema)

    @property
    def quarantine(self) -> AppendOnlyTable:
        """The table of rejected messages and their rejection reasons."""
        return AppendOnlyTable(
            f"{self.root}/{self.feed.name}/quarantine", QUARANTINE_SCHEMA
        )

    def start(
        self, spark: SparkSession, source: Topics, schedule: Schedule
    ) -> StreamingQuery:
        """Start the query, or resume it from the schedule's checkpoint."""
        messages = source.read_stream(spark, Subscription(self.feed.topic_prefix))
        return schedule.start_batches(f"intake_{self.feed.name}", messages, self._write)

    def account(self, published: DataFrame, stopped_at: datetime) -> DataFrame:
        """Reconcile published and ingested counts per topic for a job that was restarted once.

        Ingested messages count toward the first or second run. Missing messages count as backlog
        skipped by the first run or, if sent at or after ``stopped_at``, as expired.
        """
        spark = published.sparkSession
        tables = (published, self.parsed.read(spark), self.quarantine.read(spark))
        sent, accepted, quarantined = (
            df.select("topic", "sent_at", F.lit(status).alias("fate"))
            for df, status in zip(tables, ("published", "accepted", "set aside"))
        )
        before_stop = F.col("sent_at") < stopped_at
        is_ingested = F.col("fate") != "published"
        n_first_run = F.count_if(is_ingested & before_stop)
        n_second_run = F.count_if(is_ingested & ~before_stop)
        return (
            sent.union(accepted)
            .union(quarantined)
            .filter(F.col("topic").startswith(self.feed.topic_prefix))
            .groupBy(F.lit(self.feed.name).alias("source"), "topic")
            .agg(
                (F.count_if(~is_ingested & before_stop) - n_first_run).alias(
                    "n_backlog"
                ),
                n_first_run.alias("n_first_run"),
                (F.count_if(~is_ingested & ~before_stop) - n_second_run).alias(
                    "n_expired"
                ),
                n_second_run.alias("n_second_run"),
                F.count_if(F.col("fate") == "accepted").alias("n_accepted"),
            )
        )

    def _write(self, messages: DataFrame, batch_name: str) -> None:
        with cached(
            tag_rejections(
                validate_messages(
                    repartition_small_scan(messages, "message_id"), self.feed
                ),
                self.feed,
            )
        ) as tagged:
            posts, rejections = split_valid_and_rejected(tagged)
            self.parsed.write(posts, batch_name)
            write_if_any(self.quarantine, rejections, batch_name)
