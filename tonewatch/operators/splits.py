"""Exact stratified splitting and reproducible shuffling of examples."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.operators.ranking import with_random_positions

SPLIT_SEED = 42
SHUFFLE_SEED = 25

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
HOLDOUT = "holdout"

# Each fraction applies to the rows remaining after the previous splits, giving 80/10/10 overall.
DEFAULT_SHARES = {TRAIN: Fraction(4, 5), VALIDATION: Fraction(1, 2), TEST: Fraction(1)}


def stratified_split(
    examples_df: DataFrame,
    seed: int = SPLIT_SEED,
    used: Fraction = Fraction(1),
    split_fractions: Mapping[str, Fraction] = DEFAULT_SHARES,
) -> DataFrame:
    """Add ``split``, dividing the ``used`` fraction of each class and holding out the rest.

    Split sizes are exact and rounded down, with any remainder going to the later split. The
    assignment depends only on the seed and the ``row_id`` values.
    """

    def floor_fraction(size: Column, fraction: Fraction) -> Column:
        return F.floor(size * fraction.numerator / fraction.denominator)

    n_used = floor_fraction(F.col("group_size"), used)
    upper_bound = F.lit(0)
    split_cases = []
    for name, fraction in split_fractions.items():
        upper_bound += floor_fraction(n_used - upper_bound, fraction)
        split_cases.append(F.when(F.col("position") < upper_bound, name))
    shuffled_df = with_random_positions(
        examples_df, ["class_index"], "row_id", seed, "split"
    )
    return shuffled_df.select(
        *examples_df.columns, F.coalesce(*split_cases, F.lit(HOLDOUT)).alias("split")
    )


def save_splits(examples_df: DataFrame, path: str) -> DataFrame:
    """Write the examples as Parquet partitioned by ``split`` and read them back."""
    examples_df.write.partitionBy("split").parquet(path)
    return examples_df.sparkSession.read.schema(examples_df.schema).parquet(path)


def split_balance(examples_df: DataFrame, assigned_df: DataFrame) -> DataFrame:
    """Return the size and class distribution of each split in ``assigned_df``.

    The query fails unless the splits contain each row of ``examples_df`` exactly once and no others.
    """
    expected_df = examples_df.select("row_id", F.lit(True).alias("expected"))
    assignment_counts_df = assigned_df.groupBy("row_id").agg(
        F.count("*").alias("n_places"),
        F.min("split").alias("split"),
        F.min("class_index").alias("class_index"),
    )
    error_message = F.concat(
        F.lit("the splits do not hold this row exactly once: "), "row_id"
    )
    is_valid = F.col("expected") & (F.col("n_places") == 1)
    validated_split = F.when(is_valid, F.col("split")).otherwise(
        F.raise_error(error_message)
    )
    split_rows = F.sum("n_examples").over(Window.partitionBy("split"))
    return (
        expected_df.join(assignment_counts_df, "row_id", "full")
        .groupBy(validated_split.alias("split"), "class_index")
        .agg(F.count("*").alias("n_examples"))
        .withColumns(
            {"split_rows": split_rows, "class_share": F.col("n_examples") / split_rows}
        )
    )


def shuffle_splits(examples_df: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Add a 0-based ``position`` that gives each split a reproducible random order."""
    shuffled_df = with_random_positions(
        examples_df, ["split"], "row_id", seed, "shuffle"
    )
    return shuffled_df.select(*examples_df.columns, "position")


def get_example_at(shuffled_df: DataFrame, split: str, position: int) -> DataFrame:
    """Return the example at ``position`` in a shuffled split, or no rows if it is out of range."""
    return shuffled_df.filter(
        (F.col("split") == split) & (F.col("position") == position)
    )
