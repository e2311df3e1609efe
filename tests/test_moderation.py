"""Tests for the moderation jobs and their alerts, using synthetic posts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    comment,
    write_input_file,
    fetched_post,
    create_df,
    message,
    collect_sorted,
    reply,
    submission,
    values,
)
from tests.comparison import assert_same_table, run_sql
from tests.crashes import CrashAfterWriting, expect_crash
from tonewatch import schemas
from tonewatch.operators.alerts import parse_alerts
from tonewatch.plans import moderation
from tonewatch.plans.moderation_sql import (
    NEGATIVE_COMMENT_ROWS,
    NEGATIVE_SUBMISSION_ROWS,
    TOXIC_COMMENT_ROWS,
    TRACED_ALERTS,
)
from tonewatch.schemas import NEGATIVE_COMMENTS, NEGATIVE_SUBMISSIONS, TOXIC_COMMENTS
from tonewatch.sources.topics import FolderTopics
from tonewatch.streaming.applications import (
    reconcile,
    run_comment_application,
    run_whole_chain,
)
from tonewatch.streaming.moderation import (
    comment_moderation,
    comment_moderation_by_replies,
    submission_moderation,
)
from tonewatch.streaming.runner import await_all

MALFORMED_MESSAGE = message(99, "Subreddit_Comments_cats", '{"id": "cut off on purpose')


@pytest.mark.parametrize(
    ("query", "topic", "sql"),
    [
        (moderation.negative_comment_alerts, NEGATIVE_COMMENTS, NEGATIVE_COMMENT_ROWS),
        (moderation.toxic_comment_alerts, TOXIC_COMMENTS, TOXIC_COMMENT_ROWS),
        (
            moderation.negative_submission_alerts,
            NEGATIVE_SUBMISSIONS,
            NEGATIVE_SUBMISSION_ROWS,
        ),
    ],
    ids=["negative comments", "toxic comments", "negative submissions"],
)
def test_alert_payload_contains_non_null_fields_of_stored_row(
    spark, data_dir, query, topic, sql
):
    schema = (
        schemas.STORED_SUBMISSION_SCHEMA
        if topic == NEGATIVE_SUBMISSIONS
        else schemas.STORED_COMMENT_SCHEMA
    )
    posts = run_sql(sql, data_dir).sort_by("message_id").to_pylist()
    alerts = collect_sorted(query(spark, data_dir), "message_id")

    assert (
        [row["message_id"] for row in alerts]
        == [post["message_id"] for post in posts]
        != []
    )
    for row, post in zip(alerts, posts):
        payload = json.loads(row["alert_value"])
        assert (row["topic"], row["id"]) == (topic, post["id"])
        assert payload.pop("uuid") == row["alert_key"]
        assert payload.pop("ingest_timestamp")
        post["api_timestamp"] = f"{post['api_timestamp']:%Y-%m-%d %H:%M:%S}"
        expected_fields = {
            name: post[name] for name in schema if post.get(name) is not None
        }
        assert payload == pytest.approx(expected_fields)


def test_crash_between_writes_causes_no_data_loss_or_duplicates(
    spark, scorer, site, inbox, tmp_path
):
    replies_path = write_input_file(
        tmp_path / "replies", [reply(1), reply(1)], "classifier_replies"
    )
    outputs = site.outputs(site.comments)

    def run_job(outputs):
        job = comment_moderation_by_replies(scorer, outputs, replies_path)
        job.start(spark, inbox, site.schedule()).awaitTermination()

    write_input_file(
        inbox.path,
        [comment(1, "bad!", sent=5), comment(2, "bad", sent=5), MALFORMED_MESSAGE],
    )
    with expect_crash():
        run_job(replace(outputs, quarantine=CrashAfterWriting(site.quarantine)))
    write_input_file(
        inbox.path,
        [comment(3, "bad old", id="c1", sent=4), comment(4, None, id="c2", sent=5)],
    )
    write_input_file(replies_path, [reply(4)], "classifier_replies")
    run_job(outputs)

    stored_df = site.comments.read(spark)
    assert values(stored_df, "id", "body", "is_toxic") == [
        ("c1", "bad ", True),
        ("c2", None, True),
    ]
    assert values(site.alerts.read(spark), "topic", "message_id") == [
        *((NEGATIVE_COMMENTS, message_id) for message_id in (1, 2, 3)),
        *((TOXIC_COMMENTS, message_id) for message_id in (1, 4)),
    ]
    assert values(site.quarantine.read(spark), "message_id", "reason") == [
        (99, "not_an_object")
    ]


@pytest.mark.parametrize("by_replies", [False, True])
def test_batch_written_to_all_outputs_is_not_reprocessed(
    spark, scorer, site, inbox, tmp_path, by_replies
):
    outputs = site.outputs(site.comments)
    moderated_batches = []
    replies_path = write_input_file(
        tmp_path / "replies", [reply(3), reply(3)], "classifier_replies"
    )
    job = comment_moderation(scorer, outputs)
    if by_replies:
        job = comment_moderation_by_replies(scorer, outputs, replies_path)

    def moderate(comments_df):
        moderated_batches.append(comments_df)
        return job.moderate(comments_df)

    def run_job(comments):
        write_input_file(inbox.path, comments)
        replace(job, moderate=moderate).start(
            spark, inbox, site.schedule()
        ).awaitTermination()

    run_job([comment(1, "bad"), comment(2, None, subreddit=None)])
    for commit_file in ("0", ".0.crc"):
        Path(site.schedule().checkpoint, job.name, "commits", commit_file).unlink()
    write_input_file(replies_path, [reply(1)], "classifier_replies")
    run_job([comment(3, "bad", id="c2"), MALFORMED_MESSAGE])

    assert len(moderated_batches) == 2
    stored_rows = values(site.comments.read(spark), "message_id", "is_toxic")
    assert stored_rows == [(1, by_replies), (3, by_replies)]
    topics = [NEGATIVE_COMMENTS, TOXIC_COMMENTS] if by_replies else [NEGATIVE_COMMENTS]
    alerts = values(site.alerts.read(spark), "topic", "message_id")
    assert alerts == [(topic, message_id) for topic in topics for message_id in (1, 3)]
    assert values(site.quarantine.read(spark), "message_id") == [99]
    assert job.score_log(site.schedule()).read(spark).count() == 3


def test_replies_match_comments_regardless_of_arrival_order(
    spark, scorer, site, inbox, tmp_path
):
    def run_job(comments, replies, table=site.comments):
        write_input_file(inbox.path, comments)
        replies_path = write_input_file(
            tmp_path / "replies", replies, "classifier_replies"
        )
        job = comment_moderation_by_replies(scorer, site.outputs(table), replies_path)
        stream = job.start(spark, inbox, site.schedule())
        stream.awaitTermination()
        return job, stream

    early = 1
    on_time = 2
    late = 2**40
    superseded = 4
    edited = 5
    non_toxic = 6
    first_batch = [
        comment(message_id, "bad")
        for message_id in (on_time, late, superseded, non_toxic)
    ]
    run_job([*first_batch, MALFORMED_MESSAGE], [reply(early), reply(on_time)])
    second_batch = [
        comment(early, "bad"),
        comment(edited, "good", sent=1, id=f"c{superseded}"),
    ]
    replies = [
        reply(late),
        reply(late),
        reply(superseded),
        reply(non_toxic, 0.1),
        reply(99),
    ]
    with expect_crash():
        run_job(second_batch, replies, CrashAfterWriting(site.comments))
    job, stream = run_job([], [reply(edited, 0.1)])

    toxic_flags = dict(values(site.comments.read(spark), "message_id", "is_toxic"))
    assert toxic_flags == {
        early: True,
        on_time: True,
        late: True,
        edited: False,
        non_toxic: False,
    }
    assert values(site.alerts.read(spark), "topic", "message_id") == [
        *(
            (NEGATIVE_COMMENTS, message_id)
            for message_id in (early, on_time, superseded, non_toxic, late)
        ),
        *(
            (TOXIC_COMMENTS, message_id)
            for message_id in (early, on_time, superseded, late)
        ),
    ]
    assert site.quarantine.read(spark).count() == 1
    assert job.score_log(site.schedule()).read(spark).count() == 6
    # The last micro-batch read only the new reply, and all matched pairs were evicted from state.
    assert stream.lastProgress.numInputRows == 1
    assert stream.lastProgress.stateOperators[0].numRowsRemoved == 1


def test_reply_timeout_evicts_state_without_dropping_comments(
    spark, scorer, site, inbox, tmp_path
):
    def run_job(comments, replies):
        write_input_file(inbox.path, comments)
        replies_path = write_input_file(
            tmp_path / "replies", replies, "classifier_replies"
        )
        outputs = site.outputs(site.comments)
        job = comment_moderation_by_replies(scorer, outputs, replies_path, reply_wait=1)
        job.start(spark, inbox, site.schedule()).awaitTermination()

    matched, timed_out, late = 1, 2**20, 2**40
    run_job(
        [comment(message_id, sent=90_000) for message_id in (matched, timed_out)], []
    )
    time.sleep(1)
    run_job([], [reply(matched)])
    run_job([comment(late, sent=0)], [reply(timed_out), reply(late)])

    toxic_flags = dict(values(site.comments.read(spark), "message_id", "is_toxic"))
    assert toxic_flags == {matched: True, timed_out: False, late: True}


def test_every_alert_is_traced_to_latest_post_version(spark, data_dir):
    traced = moderation.alert_trace_job(spark, data_dir).toArrow()
    assert_same_table(traced.drop_columns("uuid"), run_sql(TRACED_ALERTS, data_dir))


def test_retried_alert_reuses_stored_uuid_and_ingest_timestamp(
    spark, scorer, site, inbox
):
    write_input_file(inbox.path, [comment(1, "bad")])
    with expect_crash():
        job = comment_moderation(scorer, site.outputs(CrashAfterWriting(site.comments)))
        job.start(spark, inbox, site.schedule()).awaitTermination()
    job = comment_moderation(scorer, site.outputs(site.comments))
    job.start(spark, inbox, site.schedule()).awaitTermination()

    metadata_exprs = ("uuid", "timestamp(ingest_timestamp) AS ingest_timestamp")
    alerts_df = parse_alerts(site.alerts.read(spark)).selectExpr(*metadata_exprs)
    assert (
        collect_sorted(alerts_df)
        == collect_sorted(site.comments.read(spark).selectExpr(*metadata_exprs))
        != []
    )


def test_empty_alert_and_quarantine_outputs_are_not_written(spark, scorer, site):
    job = comment_moderation(scorer, site.outputs(site.comments), threshold=-0.9)
    job.write(
        create_df(spark, "comment_messages", [comment(1, "bad"), comment(2)]),
        "backfill",
    )
    assert [path.name for path in Path(site.root).iterdir()] == ["comments"]


def test_write_does_not_call_is_empty_per_output(spark, scorer, site, monkeypatch):
    duplicate = comment(1, "bad")
    missing_id = comment(3, "bad", id=None)
    messages_df = create_df(
        spark,
        "comment_messages",
        [duplicate, duplicate, comment(2, None), missing_id, MALFORMED_MESSAGE],
    )
    monkeypatch.setattr(
        type(messages_df), "isEmpty", lambda _: pytest.fail("another pass")
    )
    job = comment_moderation(scorer, site.outputs(site.comments))
    job.write(messages_df, "odd")
    job.write(messages_df.limit(0), "empty")

    assert values(site.comments.read(spark), "id", "body") == [
        ("c1", "bad"),
        ("c2", None),
    ]
    assert (
        values(site.alerts.read(spark), "topic", "message_id")
        == [(NEGATIVE_COMMENTS, 1)] * 2
    )
    assert values(site.quarantine.read(spark), "reason") == ["no_id", "not_an_object"]
    assert [path.name for path in Path(site.root).rglob("batch=*")] == ["batch=odd"] * 3


def test_late_replies_do_not_write_empty_batches_to_other_outputs(
    spark, scorer, site, inbox, tmp_path
):
    write_input_file(inbox.path, [comment(1, "bad"), MALFORMED_MESSAGE])
    for replies in ([], [reply(1), reply(99)]):
        replies_path = write_input_file(
            tmp_path / "replies", replies, "classifier_replies"
        )
        job = comment_moderation_by_replies(
            scorer, site.outputs(site.comments), replies_path
        )
        job.start(spark, inbox, site.schedule()).awaitTermination()

    assert values(site.alerts.read(spark), "topic") == [
        NEGATIVE_COMMENTS,
        TOXIC_COMMENTS,
    ]
    output_dirs = [Path(site.quarantine.path), *Path(site.alerts.path).iterdir()]
    assert [len(list(output_dir.iterdir())) for output_dir in output_dirs] == [1, 1, 1]


def test_submission_triggers_alert_when_half_of_comments_are_negative(
    spark, scorer, site
):
    posts = [
        submission(1, ["bad", "good"]),
        submission(2, ["bad", "", "good"]),
        submission(3),
    ]
    job = submission_moderation(scorer, site.outputs(site.submissions))
    job.write(create_df(spark, "submission_messages", posts), "backfill")
    assert values(site.alerts.read(spark), "topic", "message_id") == [
        (NEGATIVE_SUBMISSIONS, 1)
    ]


def test_quarantine_is_readable_as_topic_source(spark, scorer, site):
    job = comment_moderation(scorer, site.outputs(site.comments))
    job.write(
        create_df(spark, "comment_messages", [comment(1), MALFORMED_MESSAGE]),
        "backfill",
    )
    assert collect_sorted(
        FolderTopics(site.quarantine.path).read(spark).drop("alert_key")
    ) == [MALFORMED_MESSAGE]


def test_application_stops_on_stream_failure_and_resumes_on_restart(
    spark, scorer, site, inbox
):
    job = comment_moderation(scorer, site.outputs(site.comments))
    write_input_file(inbox.path, [comment(1, "bad"), comment(2, "bad", subreddit=None)])
    job.start(spark, inbox, site.schedule()).awaitTermination()
    with expect_crash():
        failing_sink = CrashAfterWriting(site.averages)
        run_comment_application(
            spark, inbox, job, failing_sink, site.schedule("1 second")
        )
    assert spark.streams.active == []

    write_input_file(inbox.path, [comment(3, "plain")])
    run_comment_application(spark, inbox, job, site.averages, site.schedule())
    reconciled_df = reconcile(spark, site)
    expected = [("cats", 2, 1, 0, pytest.approx(-0.5423 / 2)), (None, 1, 1, 0, None)]
    assert values(reconciled_df, *reconciled_df.columns) == expected


def test_reconcile_prunes_uuid_column(spark, scorer, site, inbox, capsys):
    updated_comment = comment(2, None, sent=5, id="c1", subreddit=None)
    write_input_file(
        inbox.path,
        [comment(1, "bad"), updated_comment, updated_comment, MALFORMED_MESSAGE],
    )
    job = comment_moderation(scorer, site.outputs(site.comments))
    run_comment_application(spark, inbox, job, site.averages, site.schedule())

    reconciled_df = reconcile(spark, site)
    expected = [("cats", 0, 1, 0, pytest.approx(-0.5423)), (None, 1, 0, 0, None)]
    assert values(reconciled_df, *reconciled_df.columns) == expected
    reconciled_df.explain()
    assert "uuid#" not in capsys.readouterr().out


def test_startup_failure_stops_already_started_streams(spark, scorer, site, inbox):
    write_input_file(inbox.path, [])
    sources = [inbox, FolderTopics(f"{site.root}/missing")]
    job = comment_moderation(scorer, site.outputs(site.comments))
    job.start(spark, inbox, site.schedule()).awaitTermination()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        await_all(
            job.start(spark, source, site.schedule("1 second")) for source in sources
        )
    assert spark.streams.active == []


def test_running_pipeline_writes_reports_as_posts_are_fetched(
    spark, scorer, site, tmp_path
):
    comments_path = write_input_file(tmp_path / "comments", [], "api_comments")
    submissions_path = write_input_file(tmp_path / "submissions", [], "api_submissions")
    schedule = site.schedule("1 second")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_whole_chain,
            spark,
            comments_path,
            submissions_path,
            scorer,
            site,
            schedule,
        )
        try:
            for n_reports in (1, 2):
                write_input_file(
                    comments_path,
                    [fetched_post("a", 180 * n_reports, body="bad")],
                    "api_comments",
                )
                while (
                    len(list(Path(site.reports).glob("*/sheet=Comments/*.csv")))
                    < n_reports
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for stream in spark.streams.active:
                stream.processAllAvailable()
                stream.stop()
        future.result()
