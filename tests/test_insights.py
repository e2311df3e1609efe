"""Edge case tests for summary queries, using synthetic posts and hand-computed expected values."""

from datetime import date

import pytest

from tests.builders import (
    EPOCH,
    LEXICON,
    at,
    comment,
    collect_sorted,
    reply,
    submission,
    values,
    write_tables,
)
from tonewatch.functions.time import DAY, HOUR
from tonewatch.operators.metrics import threshold_sweep
from tonewatch.plans import corpus, insights
from tonewatch.sources.tables import TABLE_SCHEMAS

GOOD, BAD = 0.4404, -0.5423


@pytest.fixture
def rows_of(spark, tmp_path):
    """Run a query on the given tables and return its sorted rows.

    The lexicon defaults to ``LEXICON``; all other tables default to empty.
    """

    def run_query(query, **tables):
        input_tables = {
            **dict.fromkeys(TABLE_SCHEMAS, []),
            "lexicon": LEXICON,
            **tables,
        }
        result_df = query(spark, write_tables(tmp_path, input_tables))
        return values(result_df, *result_df.columns)

    return run_query


def test_two_minute_delay_is_not_late_and_duplicates_require_same_key(rows_of):
    messages = [
        comment(1, sent=120),
        comment(2, sent=120.5, id="c1"),
        comment(3, sent=-9.5, id="c1", timestamp=EPOCH + 3),
    ]
    audit = rows_of(insights.late_comment_audit, comment_messages=messages)
    assert audit == [
        ("Subreddit_Comments_cats", 3, 1, 1, (120 + 120.5 - 12.5) / 3, 120.5)
    ]


def test_daily_summary_groups_by_utc_date_and_counts_only_latest_versions(rows_of):
    messages = [
        comment(1, "good", id="edited"),
        comment(2, "bad", id="edited"),
        comment(3, None, author=None, timestamp=EPOCH + DAY - 1),
        comment(4, "plain", timestamp=EPOCH + DAY),
    ]
    replies = [reply(2), reply(3), reply(4, toxic=0.5)]
    daily_summary = rows_of(
        insights.community_daily_summary,
        comment_messages=messages,
        classifier_replies=replies,
    )
    assert daily_summary == [
        ("cats", date(2024, 3, 9), 2, 1, 1, 2, 1, BAD),
        ("cats", date(2024, 3, 10), 1, 1, 0, 0, 0, 0),
    ]


def test_top_toxic_authors_breaks_ties_by_negativity_then_name(rows_of):
    posts = [
        ("bob", "plain"),
        ("ann", "plain"),
        ("cy", "bad"),
        (None, "bad"),
        ("dee", "bad"),
    ]
    messages = [
        comment(n, body, author=author) for n, (author, body) in enumerate(posts)
    ]
    messages.append(comment(9, timestamp=EPOCH + 5))
    replies = [reply(message_id) for message_id in range(4)]
    assert rows_of(
        insights.top_toxic_authors,
        comment_messages=messages,
        classifier_replies=replies,
    ) == [
        ("cats", 1, "cy", 1, 1, 1, at(0)),
        ("cats", 2, "ann", 2, 1, 0, at(0)),
        ("cats", 3, "bob", 1, 1, 0, at(0)),
    ]


def test_scorer_agreement_handles_conflicting_scores_and_cancelling_polarities(rows_of):
    messages = [
        comment(n, body)
        for n, body in enumerate(["sick", "sick", "good bad", "", None])
    ]
    replies = [reply(0), reply(1), reply(2, toxic=0.1)]
    assert rows_of(
        insights.scorer_agreement, comment_messages=messages, classifier_replies=replies
    ) == [
        (-1, 0, "Non-toxic comment", 1, 0.25),
        (0, 0, "Error", 1, 0.25),
        (1, -1, "Toxic comment", 2, 0.5),
    ]


def test_correlation_requires_three_submissions_with_nonzero_variance(rows_of):
    posts = [
        ("cats", "good", ["bad"]),
        ("cats", "bad", ["good"]),
        ("cats", "bad", ["good"]),
    ]
    posts += [
        ("cats", "good", []),
        ("dogs", "good", ["good", "bad"]),
        ("dogs", "bad", ["bad"]),
    ]
    messages = [
        submission(message_id, comments, subreddit=community, title=title)
        for message_id, (community, title, comments) in enumerate(posts)
    ]
    cats, dogs = rows_of(insights.title_versus_comments, submission_messages=messages)
    assert cats == pytest.approx(
        ("cats", 3, 1, (GOOD + 2 * BAD) / 3, (BAD + 2 * GOOD) / 3, -1)
    )
    assert dogs == pytest.approx(
        ("dogs", 2, 2, (GOOD + BAD) / 2, (GOOD + 3 * BAD) / 4, None)
    )


def test_alert_is_outdated_when_latest_version_is_neutral_or_deleted(rows_of):
    versions = [
        ("a", "bad", 1),
        ("a", "bad", 1),
        ("a", "plain", 1),
        ("b", None, 9),
        ("b", "bad", 2),
    ]
    versions += [("c", "bad", 5), ("c", "good", 4), ("d", "good", 0)]
    messages = [
        comment(n, body, sent, id=post_id)
        for n, (post_id, body, sent) in enumerate(versions)
    ]
    assert rows_of(insights.outdated_alerts, comment_messages=messages) == [
        ("a", at(0), "cats", 2, BAD, 0, at(1)),
        ("b", at(0), "cats", 1, BAD, None, at(9)),
    ]


def test_service_health_is_grouped_by_hour_sent(rows_of):
    messages = [
        comment(1),
        comment(2, sent=HOUR - 1),
        comment(3),
        comment(4, sent=HOUR),
    ]
    replies = [reply(1), reply(1), reply(2, replied=HOUR + 4, scores=[[]]), reply(77)]
    health = rows_of(
        insights.toxicity_service_health,
        comment_messages=messages,
        classifier_replies=replies,
    )
    assert health == [(at(0), 3, 1, 1, 1 / 3, 3, 5), (at(HOUR), 1, 1, 0, 0, None, None)]


def test_score_equal_to_threshold_does_not_trigger_alert(spark):
    scores_df = spark.createDataFrame(
        [(-0.5, 1), (-0.5, 0), (0.0, 1), (0.5, 0)], ["score", "class_index"]
    )
    sweep_df = threshold_sweep(scores_df, "score", [-0.5, 0, 0.1])
    assert [tuple(row.values()) for row in collect_sorted(sweep_df, "threshold")] == [
        (-0.5, 0, 0, 0, 2, 0, 0, 0),
        (0, 2, 1, 1, 1, 0.5, 0.5, 0.5),
        (0.1, 3, 2, 1, 0, 2 / 3, 1, 0.8),
    ]


def make_labelled_rows(*lengths: int) -> list[dict]:
    return [
        {"row_id": i, "comment": "x" * n, "label": 1} for i, n in enumerate(lengths)
    ]


def test_histogram_bins_are_half_open_except_the_last(rows_of):
    corpora = {
        "toxicity_corpus": make_labelled_rows(10, 11, 12, 29, 30),
        "sentiment_corpus": make_labelled_rows(4, 4),
    }
    bins = rows_of(corpus.length_histogram, **corpora)
    assert len(bins) == 20
    assert [row for row in bins if row[-1]] == [
        ("sentiment", 5, 4, 4.1, 2),
        ("toxicity", 0, 10, 12, 2),
        ("toxicity", 1, 12, 14, 1),
        ("toxicity", 9, 28, 30, 2),
    ]


def test_short_length_histogram_excludes_200_character_comments(rows_of):
    bins = rows_of(
        corpus.short_length_histogram,
        toxicity_corpus=make_labelled_rows(19, 25, 199, 200),
    )
    assert len(bins) == 30
    assert [row for row in bins if row[-1]] == [
        (0, 19, 25, 1),
        (1, 25, 31, 1),
        (29, 193, 199, 1),
    ]
