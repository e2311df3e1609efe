"""Build the emails that notify moderators of each report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.time import format_utc
from tonewatch.schemas import ALERT_SHEETS, REPORT_LINE_SCHEMA
from tonewatch.sources.files import CSV_OPTIONS

# After transfer encoding, this stays under the 10 MB limit of strict mail servers.
MAX_ATTACHED_BYTES = 7 * 10**6

MAIL_FIELDS = {
    "report_epoch": "bigint",
    "n_alerts": "bigint",
    "subject": "string",
    "text": "string",
    "attachments": "array<struct<name: string, content: string>>",
}


def build_report_mails(
    report_lines: DataFrame,
    due_reports: DataFrame,
    report_dir: str,
    max_attached_bytes: int = MAX_ATTACHED_BYTES,
) -> DataFrame:
    """Build one email per due report, including the path to its sheets under ``report_dir``.

    ``due_reports`` holds each ``report_epoch`` and ``n_mailed``, the number of alerts already sent;
    if that is positive, the email is marked as a supplement. The sheets are attached if together
    they fit in ``max_attached_bytes``. The size is checked before ``report_lines`` are collected
    into attachments, so no task has to hold an oversized report in memory.
    """
    csv_lines = report_lines.withColumn(
        "line", F.to_csv(F.struct(*REPORT_LINE_SCHEMA), CSV_OPTIONS)
    )
    sheet_counts = (
        F.format_string(f"{sheet}: %d", F.count_if(F.col("sheet") == sheet))
        for sheet in ALERT_SHEETS.values()
    )
    reports = csv_lines.groupBy("report_epoch").agg(
        F.count("*").alias("n_alerts"),
        F.concat_ws("\n", *sheet_counts).alias("summary"),
        (F.sum(F.octet_length("line") + 1) <= max_attached_bytes).alias("fits"),
    )
    reports = reports.join(
        due_reports.select("report_epoch", "n_mailed"), "report_epoch"
    )
    # Safe to broadcast: at one row per period, even a backlog of years is only a few megabytes.
    attachable_epochs = F.broadcast(reports.filter("fits").select("report_epoch"))
    attachments = _collect_attachments(
        csv_lines.join(attachable_epochs, "report_epoch", "left_semi")
    )

    period_end = format_utc(F.timestamp_seconds("report_epoch"))
    subject = F.format_string(
        "Moderation alerts until %s UTC: %d", period_end, "n_alerts"
    )
    supplement = F.format_string(
        " (supplement: %d new)", F.col("n_alerts") - F.col("n_mailed")
    )
    location_note = F.format_string(
        "The report lies in %s/report_epoch=%d", F.lit(report_dir), "report_epoch"
    )
    attachment_note = F.when(F.col("fits"), "It is also attached.").otherwise(
        "It is too large to attach."
    )
    return reports.join(attachments, "report_epoch", "left").select(
        "report_epoch",
        "n_alerts",
        F.concat_ws("", subject, F.when(F.col("n_mailed") > 0, supplement)).alias(
            "subject"
        ),
        F.concat_ws("\n\n", "summary", location_note, attachment_note).alias("text"),
        F.coalesce("attachments", F.array()).alias("attachments"),
    )


def _collect_attachments(csv_lines: DataFrame) -> DataFrame:
    sorted_lines = _collect_sorted_structs("message_id", "line")["line"]
    content = F.concat_ws(
        "\n", F.lit(",".join(REPORT_LINE_SCHEMA)), sorted_lines, F.lit("")
    )
    filename = F.format_string("%s_%d.csv", "sheet", "report_epoch")
    return (
        csv_lines.groupBy("report_epoch", filename.alias("name"))
        .agg(content.alias("content"))
        .groupBy("report_epoch")
        .agg(_collect_sorted_structs("name", "content").alias("attachments"))
    )


def _collect_sorted_structs(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))
