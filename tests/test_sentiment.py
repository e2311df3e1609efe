"""Tests for the sentiment scorers, using synthetic texts with hand-computed expected scores."""

import math
import random
import tracemalloc

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.builders import LEXICON, create_df, collect_sorted
from tests.comparison import assert_same_table
from tests.odd_rows import random_edge_case_text
from tonewatch.functions.sentiment import list_scorer, text_scorer
from tonewatch.functions.text import clean_stream_text
from tonewatch.operators.moderation import score_discussions, score_joined_discussions
from tonewatch.operators.raw_sentiment import score_raw_text
from tonewatch.operators.sentiment import SentimentScorer, prepare_lexicon
from tonewatch.plans import scoring
from tonewatch.schemas import COMPOUND, POLARITY, SCORES, SUBJECTIVITY

GOOD, BAD = 1.9, -2.5

# Expected valence sum per text, for the rules that apply to both cleaned and raw text.
SHARED_RULE_CASES = {
    "": 0,
    "plain vague unknown": 0,
    "good good": 2 * GOOD,
    "GOOD day": GOOD + 0.733,
    "GOOD DAY": GOOD,
    "very bad": BAD - 0.293,
    "very x slightly good": GOOD + 0.293 * 0.9 - 0.293,
    "very x y z good": GOOD,
    "not very x good": (GOOD + 0.293 * 0.95) * -0.74,
    "never not bad": BAD * 0.74**2,
    "good But bad but good": GOOD * 0.5 + (BAD + GOOD) * 1.5,
    "x " * 5000 + "bad": BAD,
}


def compound(valence_sum: float) -> float:
    return round(valence_sum / math.sqrt(valence_sum * valence_sum + 15), 4)


def create_texts_df(spark, texts, data_type="string"):
    return spark.createDataFrame(
        list(enumerate(texts)), f"n int, comments {data_type}"
    ).coalesce(1)


@pytest.fixture(scope="module")
def joining_scorer(spark):
    return SentimentScorer(create_df(spark, "lexicon", LEXICON), max_shipped=3)


@pytest.fixture(params=["scorer", "joining_scorer"])
def any_scorer(request):
    return request.getfixturevalue(request.param)


def raw_scores(spark, texts):
    lexicon_df = create_df(spark, "lexicon", LEXICON)
    return collect_sorted(
        score_raw_text(create_texts_df(spark, texts), "n", "comments", lexicon_df), "n"
    )


def test_compound_rules(spark, any_scorer):
    valence_sums = {
        **SHARED_RULE_CASES,
        "very not": 0,
        "good": GOOD,
        "**good**": 0,
        "GOOD 42": GOOD + 0.733,
    }
    rows = collect_sorted(
        any_scorer.score(create_texts_df(spark, valence_sums), F.col("comments")), "n"
    )
    assert [row[COMPOUND] for row in rows] == [
        compound(total) for total in valence_sums.values()
    ]


def test_means_ignore_words_without_lexicon_value(spark, any_scorer):
    texts_df = create_texts_df(spark, ["not GOOD idiot vague", "unknown", None])
    matched_row, unmatched_row, null_row = collect_sorted(
        any_scorer.score(texts_df, F.col("comments")), "n"
    )
    assert (matched_row[POLARITY], matched_row[SUBJECTIVITY]) == pytest.approx(
        (-0.05, 0.55)
    )
    assert [unmatched_row[score] for score in SCORES] == [0, 0, 0]
    assert [null_row[score] for score in SCORES] == [None, None, None]


def test_joined_and_in_memory_lexicons_give_same_scores(spark, scorer, joining_scorer):
    rng = random.Random(2)
    texts_df = create_texts_df(spark, [random_edge_case_text(rng) for _ in range(500)])
    cleaned_col = clean_stream_text("comments")
    in_memory_df = scorer.score(texts_df, cleaned_col)
    joined_df = joining_scorer.score(texts_df, cleaned_col)
    assert_same_table(joined_df.toArrow(), in_memory_df.toArrow())


@pytest.mark.parametrize("as_one_list", [False, True])
def test_peak_memory_stays_below_input_size_for_large_batch(spark, as_one_list):
    lexicon_table = prepare_lexicon(create_df(spark, "lexicon", LEXICON)).toArrow()
    score_batch = (list_scorer if as_one_list else text_scorer)(lexicon_table).func
    longest_text = "good " + "filler " * 50_000 + "but"
    texts = ["good " + "x " * 1000 + "not", None, "bad"] * 5000 + [longest_text]
    batch = pa.array([texts] if as_one_list else texts)
    tracemalloc.start()
    try:
        scores = score_batch(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    actual = pc.struct_field(
        scores.values if as_one_list else scores, "compound"
    ).to_pylist()
    assert actual == [compound(GOOD), None, compound(BAD)] * 5000 + [
        compound(GOOD * 0.5)
    ]
    assert peak_bytes < batch.nbytes


def test_discussion_comments_are_scored_independently(spark, any_scorer):
    discussions = [["not", "good", "bad", None, "bad"], [""], [], [None], None]
    rows = collect_sorted(
        score_discussions(
            create_texts_df(spark, discussions, "array<string>"), any_scorer
        ),
        "n",
    )
    assert [row["n_comments"] for row in rows] == [4, 1, 0, 0, 0]
    assert [row["negative_comment_rate"] for row in rows] == [0.5, 0, 0, 0, 0]
    expected_mean = pytest.approx((compound(GOOD) + 2 * compound(BAD)) / 4)
    assert [row[f"{COMPOUND}_of_comments"] for row in rows] == [
        expected_mean,
        0,
        None,
        None,
        None,
    ]


def test_concatenated_discussion_rate_is_zero_or_one(spark, scorer):
    """Separator characters left after cleaning merge with adjacent words, which then score zero."""
    discussions = [
        ["a bad day", "a good day", "a plain day"],
        ["not", "good"],
        ["great", "bad"],
        None,
    ]
    submissions_df = create_texts_df(spark, discussions, "array<string>")
    rows = collect_sorted(score_joined_discussions(submissions_df, scorer), "n")
    assert [row["joined_compound"] for row in rows] == [compound(BAD + GOOD), 0, 0, 0]
    assert [row["legacy_rate"] for row in rows] == [1, 0, 0, 0]


def test_raw_text_rules(spark):
    valence_sums = {
        **SHARED_RULE_CASES,
        "(good)": GOOD,
        "good!!": GOOD + 2 * 0.292,
        "bad!!!!!!": BAD - 4 * 0.292,
        "good?": GOOD,
        "good??": GOOD + 2 * 0.18,
        "good?????": GOOD + 0.96,
        "plain!!!": 0,
        "fine :)": 2.0,
        "good:)": GOOD + 2.0,
        ":)good": 2.0 + GOOD,
        "bad...bad": 2 * BAD,
        "not,good": GOOD,
        "good/bad": GOOD + BAD,
        "isn't good": GOOD * -0.74,
        "isn’t\xa0good": GOOD * -0.74,
        "it is not. good": GOOD,
        "not\ngood": GOOD,
        "VERY good": GOOD + 0.293 + 0.733,
        "kind of good": GOOD - 0.293,
        "least good": GOOD * -0.74,
        "at least good": GOOD,
        "not only good": GOOD,
        "never so good": GOOD + 0.293,
        "a bad ass cat": 1.5,
        "Yeah right.": -2.0,
        "see https://x.example/bad?!": 0,
    }
    scores = [row[COMPOUND] for row in raw_scores(spark, valence_sums)]
    assert dict(zip(valence_sums, scores)) == {
        text: compound(total) for text, total in valence_sums.items()
    }


def test_raw_polarity_applies_boosters_and_negations(spark):
    rows = raw_scores(spark, ["very good", "not good", "very great", "", None])
    assert [row[POLARITY] for row in rows[:4]] == pytest.approx(
        [0.7 * 1.293, -0.35, 1, 0]
    )
    assert [rows[4][score] for score in SCORES] == [None, None, None]


def test_raw_scores_cover_every_comment_and_stay_in_range(spark, data_dir):
    raw_rows = collect_sorted(
        scoring.raw_text_full_rule_sentiment(spark, data_dir), "message_id"
    )
    cleaned_rows = collect_sorted(
        scoring.sentiment_compound(spark, data_dir), "message_id"
    )
    null_flags = [
        [(r["message_id"], r[COMPOUND] is None) for r in rows]
        for rows in (raw_rows, cleaned_rows)
    ]
    assert null_flags[0] == null_flags[1]
    assert all(abs(row[score] or 0) <= 1 for row in raw_rows for score in SCORES)
