"""Tests for alert reports and emails. All alerts, addresses and credentials are fake."""

import csv
import email
import email.policy
import io
import json
import re
import time
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import (
    EPOCH,
    alert,
    write_input_file,
    message,
    collect_sorted,
    values,
)
from tests.comparison import run_sql
from tests.crashes import CrashAfterWriting
from tonewatch.plans import moderation, moderation_sql
from tonewatch.schemas import NEGATIVE_SUBMISSIONS, REPORT_LINE_SCHEMA, TOXIC_COMMENTS
from tonewatch.sources.mail import MailServer
from tonewatch.streaming.mailing import MailJob, outbox_table
from tonewatch.streaming.reports import ReportJob, read_reports

SPECIAL_CHARS_TEXT = ' "quoted", back\\slash\r\nand 好 '


def parse_csv(content: str) -> list[dict]:
    return list(csv.DictReader(io.StringIO(content, newline="")))


@pytest.fixture
def reports(site):
    return ReportJob(site.reports, site.quarantine, site.schedule())


@pytest.fixture
def outbox(site):
    return outbox_table(f"{site.root}/outbox")


def test_reports_have_one_sheet_per_topic_and_survive_restart(spark, site, inbox):
    for alerts in (
        [
            alert(1, body=SPECIAL_CHARS_TEXT),
            alert(2, TOXIC_COMMENTS, 59),
            message(3, TOXIC_COMMENTS, "{"),
        ],
        [
            alert(4, NEGATIVE_SUBMISSIONS, 60),
            alert(5, sent=1, body=""),
            alert(6, "Stray"),
        ],
    ):
        write_input_file(inbox.path, alerts)
        job = ReportJob(site.reports, site.quarantine, site.schedule(), 60)
        job.start(spark, inbox).awaitTermination()

    lines = values(
        read_reports(spark, site.reports), "message_id", "report_epoch", "sheet", "body"
    )
    assert lines == [
        (1, EPOCH + 60, "Comments", SPECIAL_CHARS_TEXT),
        (2, EPOCH + 60, "Toxic_Comments", None),
        (4, EPOCH + 120, "Submissions", None),
        (5, EPOCH + 60, "Comments", ""),
    ]
    (csv_path,) = Path(site.reports).glob(
        f"report_epoch={EPOCH + 60}/sheet=Toxic_Comments/*.csv"
    )
    assert list(parse_csv(csv_path.read_text())[0]) == list(REPORT_LINE_SCHEMA)
    assert values(site.quarantine.read(spark), "message_id") == [3]


def test_email_attachments_contain_all_report_lines(spark, data_dir):
    expected = run_sql(moderation_sql.REPORT_LINES, data_dir).to_pylist()
    mails = collect_sorted(moderation.report_mail_job(spark, data_dir))
    alert_counts = {mail["report_epoch"]: mail["n_alerts"] for mail in mails}
    assert alert_counts == Counter(line["report_epoch"] for line in expected)
    attached_lines = [
        (int(line["message_id"]), name, line["body"])
        for mail in mails
        for name, content in zip(mail["attachment_names"], mail["attachment_contents"])
        for line in parse_csv(content)
    ]
    assert sorted(attached_lines) == sorted(
        (
            line["message_id"],
            f"{line['sheet']}_{line['report_epoch']}.csv",
            line["body"] or "",
        )
        for line in expected
    )


def test_large_report_email_references_path_with_all_lines(
    spark, inbox, reports, outbox
):
    bulk_alerts = [alert(message_id, body="x" * 1000) for message_id in range(7500)]
    write_input_file(
        inbox.path, [*bulk_alerts, alert(7500, TOXIC_COMMENTS), alert(7501, sent=180)]
    )
    MailJob(reports, outbox).run(spark, inbox)

    large_mail, small_mail = collect_sorted(outbox.read(spark), "report_epoch")
    assert (
        large_mail["subject"] == "Moderation alerts until 2024-03-09 00:03:00 UTC: 7501"
    )
    assert large_mail["text"].startswith(
        "Submissions: 0\nComments: 7500\nToxic_Comments: 1"
    )
    assert (len(large_mail["attachments"]), len(small_mail["attachments"])) == (0, 1)
    for mail, expected_ids in ((large_mail, range(7501)), (small_mail, [7501])):
        csv_paths = Path(re.search("lies in (.*)", mail["text"])[1]).glob("*/*.csv")
        lines = [
            line for csv_path in csv_paths for line in parse_csv(csv_path.read_text())
        ]
        assert sorted(int(line["message_id"]) for line in lines) == list(expected_ids)


def test_batches_merge_into_one_email_and_late_alert_sends_supplement(
    spark, inbox, reports, outbox
):
    open_window_alert = alert(9, sent=time.time() - EPOCH + 3600)
    write_input_file(inbox.path, [alert(1, sent=1), open_window_alert])
    write_input_file(inbox.path, [alert(2, sent=2)])
    with pytest.raises(RuntimeError, match="crash"):
        MailJob(reports, CrashAfterWriting(outbox)).run(spark, inbox)
    write_input_file(inbox.path, [alert(3, sent=3)])
    for _ in range(2):
        MailJob(reports, outbox).run(spark, inbox)
    subjects = [
        subject.partition("UTC: ")[2]
        for subject in values(outbox.read(spark), "subject")
    ]
    assert subjects == ["2", "3 (supplement: 1 new)"]


def test_running_job_emails_last_report_without_new_alerts(spark, site, inbox, outbox):
    write_input_file(inbox.path, [alert(1)])
    job = MailJob(
        ReportJob(site.reports, site.quarantine, site.schedule("1 second"), 1), outbox
    )
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, spark, inbox)
        try:
            while not list(Path(outbox.path).glob("batch=*")):
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.2)
        finally:
            for stream in spark.streams.active:
                stream.stop()
        future.result()
    assert values(outbox.read(spark), "n_alerts") == [1]


def test_emails_are_sent_to_smtp_server_with_attachments(
    spark, inbox, reports, tmp_path
):
    def fake_connect(host, port):
        def login(*credentials):
            (tmp_path / "login.json").write_text(json.dumps([host, port, *credentials]))

        def send_message(mail):
            (tmp_path / f"{uuid.uuid4()}.eml").write_bytes(mail.as_bytes())

        return nullcontext(SimpleNamespace(login=login, send_message=send_message))

    recipients = ["a@forum.example", "b@forum.example"]
    server = MailServer(
        "mail.example", "bot@forum.example", recipients, "made-up", connect=fake_connect
    )
    write_input_file(inbox.path, [alert(1, body=SPECIAL_CHARS_TEXT)])
    MailJob(reports, server).run(spark, inbox)

    recorded_login = json.loads((tmp_path / "login.json").read_text())
    assert recorded_login == ["mail.example", 465, "bot@forum.example", "made-up"]
    (eml_path,) = tmp_path.glob("*.eml")
    received = email.message_from_bytes(
        eml_path.read_bytes(), policy=email.policy.default
    )
    assert received["To"] == ", ".join(recipients)
    (attachment,) = received.iter_attachments()
    assert attachment.get_filename() == f"Comments_{EPOCH + 180}.csv"
    assert [line["body"] for line in parse_csv(attachment.get_content())] == [
        SPECIAL_CHARS_TEXT
    ]
    assert "made-up" not in repr(server)
