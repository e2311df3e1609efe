"""Reply tree traversal: each comment's position in its thread and aggregates over its subtree.

Both operations use pointer jumping, which doubles the distance to the linked ancestor on every
iteration, so a chain of a million replies takes twenty iterations. Each comment has one row per
iteration; the transitive closure is never materialized. Each iteration is checkpointed to shared
storage, and only unresolved comments continue to the next. Many comments can share an ancestor,
which skews the join; adaptive query execution splits the skewed partitions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.alerts import MOSTLY_NEGATIVE_THRESHOLD
from tonewatch.session import SKEW_JOIN_CONF, defaults_while
from tonewatch.workspace import materialize

# Prefixes of parent_id that identify the parent as a comment or a submission.
COMMENT_PREFIX = "t1_"
SUBMISSION_PREFIX = "t3_"


def compute_thread_positions(comments_df: DataFrame) -> DataFrame:
    """Compute each comment's ``top_comment_id``, ``submission_id`` and ``depth``.

    ``comments_df`` has one row per ``id``, with its ``parent_id``. A comment whose parent is not in
    the input is a root (top comment). All three values are null if its ancestors form a cycle.
    """
    is_root = F.col("parent").isNull()
    links_df = _with_known_parent(comments_df).select(
        "id",
        F.coalesce("parent", "id").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("arrived"),
        _extract_parent_id(SUBMISSION_PREFIX).alias("submission_id"),
    )
    is_resolved = F.col("arrived")
    resolved_dfs: list[DataFrame] = []
    prev_active_count = None
    while True:
        links_df, active_count = _checkpoint_step(links_df, ~is_resolved)
        # Each open acyclic chain resolves at least one comment, so no progress means a cycle.
        if active_count in (0, prev_active_count):
            break
        prev_active_count = active_count
        ancestors_df = reduce(DataFrame.union, resolved_dfs, links_df).alias("above")
        resolved_dfs.append(links_df.filter(is_resolved))
        links_df = (
            links_df.filter(~is_resolved)
            .alias("below")
            .join(ancestors_df, F.col("below.ancestor") == F.col("above.id"))
            .select(
                "below.id",
                "above.ancestor",
                (F.col("below.depth") + F.col("above.depth")).alias("depth"),
                "above.arrived",
                "above.submission_id",
            )
        )
    return reduce(DataFrame.union, resolved_dfs, links_df).select(
        "id",
        F.when(is_resolved, F.col("ancestor")).alias("top_comment_id"),
        F.when(is_resolved, F.col("submission_id")).alias("submission_id"),
        F.when(is_resolved, F.col("depth")).cast("int").alias("depth"),
    )


def compute_subtree_negativity(comments_df: DataFrame) -> DataFrame:
    """Compute the descendant count, subtree height and negativity of each comment with replies.

    ``comments_df`` has one row per ``id``, with its ``parent_id`` and ``is_negative``. Comments
    whose parent links lead into a cycle are excluded.

    Each row holds the totals for the descendants within ``hops`` edges, and the ancestor exactly
    ``hops`` edges up. Merging its totals into that ancestor's doubles the distance both cover.
    """
    edges_df = materialize(
        _with_known_parent(comments_df).filter(F.col("parent").isNotNull()), "replies"
    )
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    negative_flag = F.col("is_negative").eqNullSafe(True).cast("bigint")
    totals_df = _merge_partial_aggregates(
        _totals(edges_df, "id", F.col("parent"), zero, zero, zero),
        _totals(edges_df, "parent", F.lit(None), one, negative_flag, one),
    )

    has_ancestor = F.col("ancestor").isNotNull()
    count_cols = (F.col("n_descendants"), F.col("n_negative"))
    height = F.col("height")
    resolved_dfs: list[DataFrame] = []
    hops, prev_active_count = 1, None
    while True:
        totals_df, active_count = _checkpoint_step(totals_df, has_ancestor)
        # If the count stops falling, the remaining comments are in or below a cycle.
        if active_count in (0, prev_active_count):
            break
        prev_active_count = active_count
        resolved_dfs.append(totals_df.filter(~has_ancestor))
        active_df = totals_df.filter(has_ancestor)
        next_ancestors_df = active_df.select(
            F.col("id").alias("ancestor"), F.col("ancestor").alias("farther")
        )
        joined_df = active_df.join(next_ancestors_df, "ancestor", "left")
        totals_df = _merge_partial_aggregates(
            _totals(joined_df, "id", F.col("farther"), *count_cols, height),
            _totals(
                active_df.filter(height > 0),
                "ancestor",
                F.lit(None),
                *count_cols,
                height + hops,
            ),
        )
        hops *= 2

    negative_rate = F.col("n_negative") / F.col("n_descendants")
    return (
        _merge_partial_aggregates(totals_df, *resolved_dfs)
        .filter(~has_ancestor & (height > 0))
        .select(
            "id",
            *count_cols,
            height.cast("int"),
            negative_rate.alias("negative_rate"),
            (negative_rate >= MOSTLY_NEGATIVE_THRESHOLD).alias("mostly_negative"),
        )
    )


def _extract_parent_id(prefix: str) -> Column:
    parent_id = F.col("parent_id")
    return F.when(
        parent_id.startswith(prefix), F.substr(parent_id, F.lit(len(prefix) + 1))
    )


def _with_known_parent(comments_df: DataFrame) -> DataFrame:
    """Add ``parent``: the parent comment's id if it exists in the input, otherwise null."""
    comments_df = materialize(comments_df, "comments")
    ids_df = comments_df.select(F.col("id").alias("known"))
    parent_comment_id = _extract_parent_id(COMMENT_PREFIX)
    # Replies to submissions join on their own id to avoid skew on a null join key.
    joined_df = comments_df.join(
        ids_df, F.coalesce(parent_comment_id, "id") == F.col("known"), "left"
    )
    return joined_df.withColumn(
        "parent", F.when(parent_comment_id.isNotNull(), F.col("known"))
    ).drop("known")


def _checkpoint_step(df: DataFrame, is_active: Column) -> tuple[DataFrame, int]:
    """Checkpoint one iteration to evenly sized files and count the rows matching ``is_active``."""
    with defaults_while(df.sparkSession, SKEW_JOIN_CONF):
        checkpoint_df = materialize(df.hint("rebalance"), "thread-step")
    return checkpoint_df, checkpoint_df.filter(is_active).count()


def _totals(df: DataFrame, id_col: str, ancestor: Column, *totals: Column) -> DataFrame:
    selected_df = df.select(id_col, ancestor.cast("string"), *totals)
    return selected_df.toDF("id", "ancestor", "n_descendants", "n_negative", "height")


def _merge_partial_aggregates(*partial_dfs: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, partial_dfs)
        .groupBy("id")
        .agg(
            F.max("ancestor").alias("ancestor"),
            F.sum("n_descendants").alias("n_descendants"),
            F.sum("n_negative").alias("n_negative"),
            F.max("height").alias("height"),
        )
    )
