"""Approximate aggregations in fixed memory per group. Only sketches are shuffled, not raw rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.schemas import COMPOUND

# 2**14 registers give a standard error of 0.8%, and are nearly exact at low cardinalities.
_HLL_BITS = 14
# The quantile rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The frequent-items sketch's error is at most this factor * total count / sketch size.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_TASKS = 512


def estimate_distinct_authors(posts_df: DataFrame) -> DataFrame:
    """Return the exact post count and approximate distinct author count per subreddit."""
    # Hash the names because the sketch ignores empty strings.
    author_hash = F.when(F.col("author").isNotNull(), F.xxhash64("author"))
    sketch = F.hll_sketch_agg(author_hash, _HLL_BITS)
    # Union the sketch with itself so that the estimate does not depend on input order.
    estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return (
        posts_df.filter(F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(F.count("*").alias("n_messages"), estimate.alias("approx_authors"))
    )


def sentiment_quantiles(scored_df: DataFrame) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentile compound scores per subreddit."""
    quantiles = F.percentile_approx(
        COMPOUND, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        scored_df.filter(F.col(COMPOUND).isNotNull())
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_messages"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    words_df: DataFrame, group_col: str, min_support: float = 0.002
) -> DataFrame:
    """Find the ``word`` values whose relative frequency in their group is at least ``min_support``.

    All such words are returned, and none below ``min_support / 2``. The sketch is sized for a
    frequency error of at most ``min_support / 8``, and the cutoff is midway between the two bounds.
    The sketches are large and there are few groups, so they are merged in two stages.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR * 8 / min_support)
    max_candidates = math.ceil(2 / min_support)
    sketch = F.expr(f"approx_top_k_accumulate(word, {max_items_tracked})")
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    frequent_items = F.expr(f"approx_top_k_estimate({combine_sql}, {max_candidates})")
    return (
        words_df.withColumn("merger", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy(group_col, "merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_words"))
        .groupBy(group_col)
        .agg(frequent_items.alias("frequent"), F.sum("n_words").alias("total_words"))
        .select(
            group_col, F.inline("frequent").alias("word", "approx_count"), "total_words"
        )
        .filter(F.col("approx_count") >= 0.75 * min_support * F.col("total_words"))
    )
