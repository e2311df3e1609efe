"""Check that sketch estimates stay within their documented error bounds."""

import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted, values
from tests.comparison import run_sql
from tonewatch.operators import sketches
from tonewatch.plans import insights, insights_sql
from tonewatch.schemas import COMPOUND


def assert_quantiles(estimate: dict, sorted_scores: list[float]):
    n = len(sorted_scores)
    assert estimate["n_messages"] == n
    for name, quantile in sketches.QUANTILES.items():
        min_rank = bisect.bisect_left(sorted_scores, estimate[name]) + 1
        max_rank = bisect.bisect_right(sorted_scores, estimate[name])
        assert min_rank <= max_rank
        assert min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)


def assert_heavy_hitters(reported: list[dict], exact_counts: Counter):
    total = exact_counts.total()
    heavy_hitters = {word for word, n in exact_counts.items() if n >= 0.002 * total}
    assert heavy_hitters <= {row["word"] for row in reported}
    for row in reported:
        assert row["total_words"] == total
        assert exact_counts[row["word"]] >= 0.001 * total
        assert abs(row["approx_count"] - exact_counts[row["word"]]) <= 0.001 * total


def test_distinct_authors_across_comments_and_submissions(spark, data_dir):
    exact = run_sql(insights_sql.EXACT_AUTHOR_COUNTS, data_dir).to_pylist()
    estimates_df = insights.approx_community_authors(spark, data_dir)
    assert values(estimates_df, "subreddit", "n_messages", "approx_authors") == [
        (row["subreddit"], row["n_messages"], pytest.approx(row["n_authors"], rel=0.05))
        for row in exact
    ]


def test_distinct_authors_with_high_cardinality_and_nulls(spark):
    high_cardinality_df = spark.range(400_000).selectExpr(
        "'busy' AS subreddit", "string(id % 200000) AS author"
    )
    posts_df = high_cardinality_df.union(spark.sql("SELECT 'anonymous', NULL"))
    estimates = values(sketches.estimate_distinct_authors(posts_df), "approx_authors")
    assert estimates == [0, pytest.approx(200_000, rel=0.05)]


@pytest.mark.parametrize("n_authors", [1000, 3000, 50_000])
def test_author_estimate_is_independent_of_duplicates_and_partitioning(
    spark, n_authors
):
    posts_df = spark.range(n_authors).selectExpr(
        "'busy' AS subreddit", "string(id) AS author"
    )
    variants = [posts_df, posts_df.coalesce(1), posts_df.union(posts_df).repartition(5)]
    estimates = [
        values(sketches.estimate_distinct_authors(df), "approx_authors")
        for df in variants
    ]
    assert estimates[0] == estimates[1] == estimates[2]


def test_quantiles_per_community(spark, data_dir):
    estimates = collect_sorted(
        insights.approx_sentiment_quantiles(spark, data_dir), "subreddit"
    )
    exact = run_sql(insights_sql.SORTED_SCORES, data_dir)
    for estimate, scores in zip(estimates, exact["scores"], strict=True):
        assert_quantiles(estimate, scores.as_py())


def test_quantiles_on_large_input(spark):
    scored_df = spark.range(200_000).selectExpr(
        "'busy' AS subreddit", f"sin(id) AS {COMPOUND}"
    )
    (estimate,) = collect_sorted(sketches.sentiment_quantiles(scored_df))
    assert_quantiles(estimate, values(scored_df, COMPOUND))


@pytest.mark.parametrize("topic", ["Negative_Comments", "Toxic_Comments"])
def test_heavy_hitters_in_alert_words(spark, data_dir, topic):
    sql = f"{insights_sql.ALERT_WORDS} WHERE topic = '{topic}'"
    reported = collect_sorted(
        insights.approx_alert_words(spark, data_dir).filter(F.col("topic") == topic)
    )
    assert_heavy_hitters(reported, Counter(run_sql(sql, data_dir)["word"].to_pylist()))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    word_expr = "string(if(id % 2 = 0, -floor(exp(rand(1) * 8)), id)) AS word"
    words_df = spark.range(0, 600_000, 1, 3).selectExpr("'topic' AS topic", word_expr)
    reported = collect_sorted(sketches.find_heavy_hitters(words_df, "topic"))
    assert_heavy_hitters(reported, Counter(words_df.toArrow()["word"].to_pylist()))
