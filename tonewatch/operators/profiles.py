"""Data profiling: completeness, category distribution and text lengths, each in one scan."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.numbers import nan_to_null


def _non_missing_conditions(df: DataFrame) -> dict[str, Column]:
    """Return a non-missing predicate per column. NaN counts as missing; empty strings do not."""
    return {
        name: F.isnotnull(
            nan_to_null(F.col(name)) if dtype in ("float", "double") else name
        )
        for name, dtype in df.dtypes
    }


def complete_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have no null or NaN in any column."""
    return df.filter(reduce(and_, _non_missing_conditions(df).values()))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, non-missing count and the table's totals."""
    non_missing = _non_missing_conditions(df)
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(non_missing[name]).alias("n_present"),
            F.count_if(reduce(and_, non_missing.values())).alias("n_complete_rows"),
        )
        for name, dtype in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def compute_category_shares(
    df: DataFrame,
    category_cols: Sequence[str],
    count_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Count the rows per category and add each count's ``share`` of its ``within`` group.

    The window that computes the totals runs over the aggregated counts, one row per category.
    """
    count = F.col(count_col)
    counts = df.groupBy(*within, *category_cols).agg(F.count("*").alias(count_col))
    return counts.withColumn(
        "share", count / F.sum(count).over(Window.partitionBy(*within))
    )


def text_length_histogram(
    df: DataFrame, text_col: str, group_col: str, bins: int
) -> DataFrame:
    """Compute a text length histogram per group, with equal-width bins from min to max length.

    The last bin includes its upper edge, and empty bins are returned. If all lengths are equal, the
    range is widened by 0.5 on each side. Lengths are doubled so that binning uses integer math.
    """
    group_window = Window.partitionBy(group_col)
    min_length = F.min("doubled").over(group_window)
    max_length = F.max("doubled").over(group_window)
    padding = (min_length == max_length).cast("bigint")
    length_counts = (
        df.groupBy(group_col, (2 * F.length(text_col).cast("bigint")).alias("doubled"))
        .count()
        .withColumns(
            {"low": min_length - padding, "span": max_length - min_length + 2 * padding}
        )
    )
    bin_index = F.expr(f"least((doubled - low) * {bins} div span, {bins - 1})").cast(
        "int"
    )
    all_bins = (
        length_counts.groupBy(group_col, "low", "span", bin_index.alias("bin"))
        .agg(F.sum("count").alias("count"))
        .groupBy(group_col, "low", "span")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    )

    def bin_edge(index: Column) -> Column:
        return (F.col("low") + index * F.col("span") / bins) / 2

    return all_bins.select(
        group_col,
        "bin",
        bin_edge(F.col("bin")).alias("bin_start"),
        bin_edge(F.col("bin") + 1).alias("bin_end"),
        F.zeroifnull(F.try_element_at("counts", "bin")).alias("n_texts"),
    )
