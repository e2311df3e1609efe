"""Check on synthetic input that stateful streams are unaffected by batching and restarts."""

from collections.abc import Callable

import pytest

from tests.builders import (
    EPOCH,
    alert,
    at,
    comment,
    write_input_file,
    reply,
    submission,
    values,
)
from tests.comparison import assert_same_table, run_sql
from tests.crashes import CrashAfterWriting, expect_crash
from tonewatch.functions.time import DAY, HOUR
from tonewatch.plans.averages import comments_to_dashboard, stream_window_averages
from tonewatch.plans.averages_sql import CLOSED_WINDOW_MEANS, RUNNING_MEAN_PANELS
from tonewatch.schemas import COMPOUND
from tonewatch.session import defaults_while
from tonewatch.streaming import averages, dedup, replies, reports
from tonewatch.streaming.discussions import discussion_table, start_live_discussions


def run_with_crash_and_restart(
    start_stream: Callable, table, inbox, first_batch: list, *later_batches: list
):
    """Crash after writing the first batch, add the rest, then restart and run to completion."""
    write_input_file(inbox.path, first_batch)
    with expect_crash():
        start_stream(CrashAfterWriting(table)).awaitTermination()
    for messages in later_batches:
        write_input_file(inbox.path, messages)
    stream = start_stream(table)
    stream.awaitTermination()
    return stream


def count_evicted_state_rows(stream) -> int:
    return sum(
        state.numRowsRemoved
        for p in stream.recentProgress
        for state in p.stateOperators
    )


def test_running_averages_store_only_changed_communities(spark, scorer, site, inbox):
    run_with_crash_and_restart(
        lambda sink: averages.start_running_averages(
            spark, inbox, scorer, sink, site.schedule()
        ),
        site.averages,
        inbox,
        [comment(1, sent=DAY, upvotes=2), comment(2, upvotes=7, subreddit="dogs")],
        [comment(3, upvotes=4), comment(4, upvotes=None), comment(5, subreddit=None)],
    )
    stored_df = site.averages.read(spark)
    expected_history = [("cats", 1, 2), ("cats", 3, 3), ("dogs", 1, 7)]
    assert (
        values(stored_df, "subreddit", "n_messages", "upvotes_avg") == expected_history
    )
    assert len(set(values(stored_df, "uuid"))) == 3
    latest_df = averages.get_latest_averages(stored_df)
    assert values(latest_df, "subreddit", "upvotes_avg") == [("cats", 3), ("dogs", 7)]


def test_average_history_by_send_time_accumulates_across_batches(
    spark, scorer, site, inbox
):
    run_with_crash_and_restart(
        lambda sink: averages.start_average_history(
            spark, inbox, scorer, sink, site.schedule()
        ),
        site.averages,
        inbox,
        [
            comment(1, upvotes=2),
            comment(2, sent=120, upvotes=4),
            comment(3, subreddit="dogs"),
        ],
        [
            comment(4, sent=239, upvotes=9),
            comment(5, upvotes=None),
            comment(6, sent=600, upvotes=1),
        ],
    )
    assert values(
        site.averages.read(spark),
        "subreddit",
        "ingest_timestamp",
        "n_messages",
        "upvotes_avg",
    ) == [
        ("cats", at(120), 1, 2),
        ("cats", at(240), 4, 5),
        ("cats", at(720), 5, 4),
        ("dogs", at(120), 1, 1),
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (stream_window_averages, CLOSED_WINDOW_MEANS),
        (comments_to_dashboard, RUNNING_MEAN_PANELS),
    ],
    ids=["windows", "panels"],
)
def test_out_of_order_input_in_multiple_batches_matches_reference_sql(
    spark, sample_dir, query, sql
):
    with defaults_while(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = query(spark, sample_dir, files_per_batch=3)
    assert_same_table(result_df.toArrow(), run_sql(sql, sample_dir))


def test_edits_update_comments_and_move_them_between_discussions(
    spark, scorer, site, inbox
):
    def comment_on(post_id: str, message_id: int, body: str | None, **fields) -> dict:
        return comment(
            message_id, body, permalink=f"/r/cats/comments/{post_id}/title/", **fields
        )

    table = discussion_table(f"{site.root}/discussions")
    run_with_crash_and_restart(
        lambda sink: start_live_discussions(
            spark, inbox, inbox, scorer, sink, site.schedule()
        ),
        table,
        inbox,
        [
            submission(1, ["bad"]),
            comment_on("s1", 11, "bad"),
            comment_on("s1", 12, "bad"),
            comment_on("s2", 13, "good"),
        ],
        [
            comment_on("s1", 14, "good", id="c11"),
            comment_on("s2", 15, "bad", id="c12"),
            comment_on("s1", 16, None),
        ],
        [
            submission(2),
            submission(3, ["good"], id="s1"),
            comment_on("s1", 10, "bad", id="c11"),
        ],
    )
    columns = ("id", "embedded_rate", "n_comments", "n_negative", "mostly_negative")
    assert values(table.read(spark), *columns) == [
        ("s1", 0, 1, 0, False),
        ("s2", 0, 2, 1, True),
    ]


def test_closed_windows_are_appended_once_and_evicted_from_state(
    spark, scorer, site, inbox
):
    table = averages.window_table(f"{site.root}/windows")
    stream = run_with_crash_and_restart(
        lambda sink: averages.start_window_averages(
            spark, inbox, scorer, sink, site.schedule()
        ),
        table,
        inbox,
        [comment(1, sent=0, upvotes=2)],
        [comment(2, sent=119, upvotes=4), comment(3, sent=120)],
        [comment(4, sent=240)],
    )
    assert values(table.read(spark), "window_start", "n_messages", "upvotes_avg") == [
        (at(0), 2, 3)
    ]
    assert count_evicted_state_rows(stream.follower) == 1


@pytest.mark.parametrize("max_disorder", [None, 60])
def test_late_comments_update_hourly_averages(spark, scorer, site, inbox, max_disorder):
    table = averages.hourly_table(f"{site.root}/hours")
    schedule = site.schedule()
    for messages in (
        [comment(1, sent=120, upvotes=2), comment(2, sent=DAY, timestamp=EPOCH + DAY)],
        [comment(3, sent=DAY, upvotes=4), comment(4, sent=DAY + 1)],
    ):
        write_input_file(inbox.path, messages)
        sinks = table, site.quarantine
        averages.start_hourly_averages(
            spark, inbox, scorer, *sinks, schedule, max_disorder
        ).awaitTermination()
    hourly_rows = values(
        table.read(spark), "hour_start", "n_messages", "n_late", "upvotes_avg"
    )
    assert hourly_rows == [(at(0), 2, 1, 3), (at(DAY), 1, 0, 1)]
    assert values(site.quarantine.read(spark), "message_id", "reason") == [
        (4, "expired")
    ]


def test_future_dated_comment_does_not_close_hourly_windows(spark, scorer, site, inbox):
    table = averages.hourly_table(f"{site.root}/hours")
    for message_id, event_time in enumerate([EPOCH + 100 * DAY, EPOCH, EPOCH]):
        write_input_file(inbox.path, [comment(message_id, timestamp=event_time)])
    sinks = table, site.quarantine
    stream = averages.start_hourly_averages(
        spark, inbox, scorer, *sinks, site.schedule(), 60
    )
    stream.awaitTermination()
    assert values(table.read(spark), "hour_start", "n_messages") == [(at(0), 2)]
    assert values(site.quarantine.read(spark), "reason") == ["dated_ahead"]


def test_trailing_negative_share_handles_out_of_order_messages(
    spark, scorer, site, inbox
):
    table = averages.negative_share_table(f"{site.root}/shares")
    run_with_crash_and_restart(
        lambda sink: averages.start_negative_share(
            spark, inbox, scorer, sink, site.schedule()
        ),
        table,
        inbox,
        [comment(1, "good", sent=5 * HOUR), comment(2, None)],
        [comment(3, "bad", sent=0)],
    )
    shares = [1] * 5 + [0.5] + [0] * 5
    expected = [
        (at(hour * HOUR), share, share >= 0.5) for hour, share in enumerate(shares, 1)
    ]
    assert (
        values(table.read(spark), "window_end", "negative_share", "mostly_negative")
        == expected
    )


@pytest.mark.parametrize(
    ("remember", "passed"), [(None, [1, 3, 4, 5]), (60, [1, 3, 4, 5, 6])]
)
def test_submissions_are_deduplicated_until_state_expires(
    spark, site, inbox, remember, passed
):
    table = dedup.deduplicated_table(f"{site.root}/passed")
    stream = run_with_crash_and_restart(
        lambda sink: dedup.start_submission_dedup(
            spark, inbox, sink, site.schedule(), remember
        ),
        table,
        inbox,
        [submission(1)],
        [
            submission(2, id="s1", title="edited"),
            submission(3, id="s1", timestamp=EPOCH + 1),
        ],
        [submission(4, sent=DAY)],
        [submission(5, sent=DAY)],
        [submission(6, id="s1", sent=DAY)],
    )
    assert values(table.read(spark), "message_id") == passed
    assert "rocksdbGetCount" in stream.lastProgress.stateOperators[0].customMetrics


@pytest.mark.parametrize("max_disorder", [None, 600])
def test_digests_count_distinct_values_across_batches(spark, site, inbox, max_disorder):
    table = reports.digest_table(f"{site.root}/digests")
    negative_score = {COMPOUND: -0.5}
    schedule = site.schedule()
    stream = run_with_crash_and_restart(
        lambda sink: reports.start_digests(
            spark, inbox, sink, schedule, 180, max_disorder
        ),
        table,
        inbox,
        [alert(5, id="a", subreddit="cats", **negative_score), alert(6, sent=180)],
        [
            alert(1, sent=179, id="b"),
            alert(2, id="a", subreddit="Cats", **negative_score),
        ],
        [alert(7, sent=DAY)],
    )
    digests_df = table.read(spark).drop("topic")
    assert values(digests_df, *digests_df.columns) == [
        (at(0), 3, 2, 2, -0.5, 2),
        (at(180), 1, 0, 0, None, None),
        (at(DAY), 1, 0, 0, None, None),
    ]
    assert (count_evicted_state_rows(stream) > 0) == (max_disorder is not None)


@pytest.mark.parametrize("max_disorder", [None, 600])
def test_replies_match_comments_regardless_of_arrival_order(
    spark, site, inbox, tmp_path, max_disorder
):
    table = replies.match_table(f"{site.root}/matches")
    for comment_batch, reply_batch in (
        (
            [comment(1, sent=100), comment(3), comment(5)],
            [reply(2, 0.1, 220), reply(4, replied=9)],
        ),
        ([comment(2, sent=100), comment(4, sent=10)], [reply(1, replied=130.0009)] * 2),
        ([], [reply(3, replied=120.000001), reply(2, 0.1, 220)]),
    ):
        write_input_file(inbox.path, comment_batch)
        replies_dir = write_input_file(
            tmp_path / "replies", reply_batch, "classifier_replies"
        )
        replies.start_reply_matching(
            spark, inbox, replies_dir, table, site.schedule(), max_disorder=max_disorder
        ).awaitTermination()
    assert values(
        table.read(spark), "message_id", "answered", "latency_ms", "verdict"
    ) == [
        (1, True, 30_000, "Toxic comment"),
        (2, True, 120_000, "Non-toxic comment"),
        *((message_id, False, None, "Error") for message_id in (3, 4, 5)),
    ]


@pytest.mark.parametrize(("max_disorder", "n_removed"), [(None, 1), (60, 2)])
def test_reply_matching_keeps_only_pending_records_in_state(
    spark, site, inbox, tmp_path, max_disorder, n_removed
):
    table = replies.match_table(f"{site.root}/matches")
    answered_id = 1
    unanswered_id = 2**20
    for comment_batch, reply_batch in (
        ([comment(answered_id), comment(unanswered_id)], []),
        ([comment(2**30, sent=DAY)], [reply(answered_id), reply(2**30, replied=DAY)]),
    ):
        write_input_file(inbox.path, comment_batch)
        replies_dir = write_input_file(
            tmp_path / "replies", reply_batch, "classifier_replies"
        )
        stream = replies.start_reply_matching(
            spark, inbox, replies_dir, table, site.schedule(), max_disorder=max_disorder
        )
        stream.awaitTermination()
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in stream.recentProgress
        )
        == 0
    )
    assert count_evicted_state_rows(stream) == n_removed
