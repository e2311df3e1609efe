"""Build moderator reports and digests from the alert topics, every three minutes by default."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.time import period_start
from tonewatch.operators.alerts import (
    REPORT_INTERVAL_SECONDS,
    parse_alerts,
    report_lines,
    validate_alerts,
)
from tonewatch.operators.layout import run_concurrently
from tonewatch.operators.messages import filter_rejected
from tonewatch.schemas import ALERT_TOPICS, COMPOUND, REPORT_LINE_SCHEMA
from tonewatch.session import LARGE_STATE_CONF, MANY_FILES_CONF, defaults_while
from tonewatch.sources.files import CSV_OPTIONS, read_csv
from tonewatch.sources.store import KeyedTable, AppendOnlyTable, Table, write_if_any
from tonewatch.sources.topics import Subscription, Topics
from tonewatch.streaming.runner import ChainedQuery, Schedule
from tonewatch.streaming.state import first_seen, apply_watermark
from tonewatch.workspace import cached

_SHEET_PARTITION_FIELDS = {"report_epoch": "bigint", "sheet": "string"}
_DIGEST_KEY = {"topic": "string", "window_start": "timestamp"}


@dataclass(frozen=True)
class ReportJob:
    """Writes every alert as a line of ``<folder>/report_epoch=<end>/sheet=<sheet>/*.csv``.

    All sheets have a header and the same fixed columns. An alert's ``sent_at`` decides its report,
    so a late one is added to the report that it belongs to.
    """

    folder: str
    quarantine: Table
    schedule: Schedule
    period_seconds: int = REPORT_INTERVAL_SECONDS

    def start(self, spark: SparkSession, source: Topics) -> ChainedQuery:
        """Start one query that parses and routes the alerts, and one that writes the sheets."""
        messages = source.read_stream(spark, Subscription(names=ALERT_TOPICS))
        routing_query = self.schedule.start_batches(
            "alert_routing", messages, self._route
        )
        return ChainedQuery(routing_query, partial(self._start_sheets, spark))

    @property
    def lines(self) -> AppendOnlyTable:
        """The staging table of all report lines, from which the sheets are written."""
        return self.schedule.log(
            "report_lines", {**_SHEET_PARTITION_FIELDS, **REPORT_LINE_SCHEMA}
        )

    def sizes(self, spark: SparkSession) -> DataFrame:
        """Return the current ``n_alerts`` per ``report_epoch`` without scanning report lines."""
        batch_counts = self._tallies.read(spark)
        return batch_counts.groupBy("report_epoch").agg(
            F.sum("count").alias("n_alerts")
        )

    @property
    def _tallies(self) -> AppendOnlyTable:
        return self.schedule.log(
            "report_tallies", {"report_epoch": "bigint", "count": "bigint"}
        )

    def _route(self, messages: DataFrame, batch_name: str) -> None:
        is_valid = F.col("reason").isNull()
        validated = validate_alerts(messages)
        with cached(
            validated.withColumn("payload", F.when(~is_valid, F.col("payload")))
        ) as alerts:
            lines = report_lines(alerts.filter(is_valid), self.period_seconds)
            self.lines.write(lines, batch_name)
            write_counts = partial(
                self._tallies.write, lines.groupBy("report_epoch").count(), batch_name
            )
            write_quarantine = partial(
                write_if_any, self.quarantine, filter_rejected(alerts), batch_name
            )
            run_concurrently(messages.sparkSession, [write_counts, write_quarantine])

    def _start_sheets(self, spark: SparkSession) -> StreamingQuery:
        # Rebalance so small sheets get a single file per batch and skewed ones are split.
        lines = self.lines.follow(spark).hint("rebalance", *_SHEET_PARTITION_FIELDS)
        writer = lines.writeStream.format("csv").options(
            path=self.folder, **CSV_OPTIONS
        )
        with defaults_while(spark, MANY_FILES_CONF):
            return self.schedule.following().start(
                "reports", writer.partitionBy(*_SHEET_PARTITION_FIELDS)
            )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all written reports, with their ``report_epoch`` and ``sheet``."""
    return read_csv(spark, folder, {**REPORT_LINE_SCHEMA, **_SHEET_PARTITION_FIELDS})


def digest_table(path: str) -> KeyedTable:
    """Return the output table for :func:`start_digests`."""
    metric_fields = {
        **dict.fromkeys(("n_alerts", "n_posts", "n_communities"), "bigint"),
        "lowest_compound": "double",
        "worst_message_id": "bigint",
    }
    return KeyedTable(
        path, {**_DIGEST_KEY, **metric_fields}, list(_DIGEST_KEY), ["n_alerts"]
    )


def start_digests(
    spark: SparkSession,
    source: Topics,
    table: Table,
    schedule: Schedule,
    period_seconds: int = REPORT_INTERVAL_SECONDS,
    max_disorder: int | None = None,
) -> StreamingQuery:
    """Upsert alert, post and community counts and the most negative alert per topic and window.

    Streaming aggregations do not support exact distinct counts. Instead, the first occurrence of
    each post or community in a window becomes its own row, which is counted alongside the alerts.
    """
    messages = source.read_stream(spark, Subscription(names=ALERT_TOPICS))
    parsed = parse_alerts(messages, only=["id", "subreddit", COMPOUND])
    windowed = parsed.withColumn(
        "window_start", period_start("sent_at", period_seconds)
    )
    alerts = apply_watermark(
        windowed, "window_start", max_disorder, slack=period_seconds
    )

    unpivoted = alerts.unpivot(
        [*_DIGEST_KEY, "message_id"], ["id", "subreddit"], "new", "value"
    )
    distinct_values = first_seen(
        unpivoted.dropna(subset="value"), [*_DIGEST_KEY, "new", "value"]
    )
    most_negative = F.min(
        F.when(F.col(COMPOUND).isNotNull(), F.struct(COMPOUND, "message_id"))
    )
    digests = (
        alerts.unionByName(distinct_values, allowMissingColumns=True)
        .groupBy(*_DIGEST_KEY)
        .agg(
            F.count_if(F.isnull("new")).alias("n_alerts"),
            F.count_if(F.col("new") == "id").alias("n_posts"),
            F.count_if(F.col("new") == "subreddit").alias("n_communities"),
            most_negative[COMPOUND].alias("lowest_compound"),
            most_negative["message_id"].alias("worst_message_id"),
        )
    )
    return schedule.start_batches(
        "digests", digests, table.write, "update", LARGE_STATE_CONF
    )
