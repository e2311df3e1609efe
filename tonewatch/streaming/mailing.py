"""Email each report to the moderators once its period has closed and its sheets are written."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.mails import (
    MAIL_FIELDS,
    MAX_ATTACHED_BYTES,
    build_report_mails,
)
from tonewatch.sources.folders import list_child_names, make_folder
from tonewatch.sources.store import AppendOnlyTable, Table
from tonewatch.sources.topics import Topics
from tonewatch.streaming.reports import ReportJob
from tonewatch.workspace import cached

# Maximum expected delay between an alert being sent and being read.
GRACE_SECONDS = 30

_DUE_REPORT_SCHEMA = {
    "report_epoch": "bigint",
    "n_alerts": "bigint",
    "n_mailed": "bigint",
    "delivery": "int",
}


def outbox_table(path: str) -> AppendOnlyTable:
    """Return a table that receives the emails in place of a mail server."""
    return AppendOnlyTable(path, MAIL_FIELDS)


@dataclass(frozen=True)
class MailJob:
    """Writes the ``reports`` and sends one email per report, even if it spans micro-batches.

    Alerts that arrive after their report was sent trigger a follow-up email containing the running
    total and the full report.
    """

    reports: ReportJob
    outbox: Table
    max_attached_bytes: int = MAX_ATTACHED_BYTES

    def run(self, spark: SparkSession, source: Topics) -> None:
        """Write and email reports until the query terminates."""
        query = self.reports.start(spark, source)
        try:
            while not query.awaitTermination(self.reports.period_seconds):
                is_behind = query.leader.status["isDataAvailable"]
                alert_counts = self.reports.sizes(spark)
                query.follower.processAllAvailable()
                self._mail_closed(alert_counts, is_behind)
        finally:
            query.stop()
        if not self.reports.schedule.interval:
            self._mail_closed(self.reports.sizes(spark), is_behind=False)

    def _mail_closed(self, alert_counts: DataFrame, is_behind: bool) -> None:
        """Email the reports of closed periods that have unsent alerts.

        A period closes by wall-clock time. While the query has a backlog, alerts from a later
        period must also have arrived.
        """
        spark = alert_counts.sparkSession
        cutoff = time.time() - GRACE_SECONDS
        if is_behind:
            cutoff = min(
                cutoff, (alert_counts.agg(F.max("report_epoch")).first()[0] or 0) - 1
            )
        deliveries = self._deliveries.read(spark)
        mailed_counts = deliveries.groupBy("report_epoch").agg(
            F.max("n_alerts").alias("n_mailed")
        )
        due_reports = (
            alert_counts.filter(F.col("report_epoch") <= cutoff)
            .join(mailed_counts, "report_epoch", "left")
            .fillna(0)
            .filter(F.col("n_alerts") > F.col("n_mailed"))
        )
        # Log each delivery before sending it, so the same delivery is retried after a crash.
        last_delivery_id = deliveries.agg(F.max("delivery")).first()[0] or 0
        if not due_reports.isEmpty():
            last_delivery_id += 1
            self._deliveries.write(
                due_reports.withColumn("delivery", F.lit(last_delivery_id)),
                str(last_delivery_id),
            )
        marker_dir = f"{self._deliveries.path}_made"
        for delivery_id in range(
            len(list_child_names(spark, marker_dir)) + 1, last_delivery_id + 1
        ):
            self._deliver(spark, delivery_id)
            make_folder(spark, f"{marker_dir}/{delivery_id}")

    def _deliver(self, spark: SparkSession, delivery_id: int) -> None:
        due_reports = self._deliveries.read(spark).filter(
            F.col("delivery") == delivery_id
        )
        epoch_range = due_reports.agg(
            F.min("report_epoch"), F.max("report_epoch")
        ).first()
        lines = self.reports.lines.read(spark).filter(
            F.col("report_epoch").between(*epoch_range)
        )
        with cached(lines):
            mails = build_report_mails(
                lines, due_reports, self.reports.folder, self.max_attached_bytes
            )
            self.outbox.write(mails, f"delivery-{delivery_id:010d}")

    @property
    def _deliveries(self) -> AppendOnlyTable:
        return self.reports.schedule.log("mail_deliveries", _DUE_REPORT_SCHEMA)
