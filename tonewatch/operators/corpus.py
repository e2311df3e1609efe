"""Build training examples from a labelled corpus (``row_id``, ``comment``, ``label``)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.ids import random_key
from tonewatch.functions.numbers import sentiment_class, sign
from tonewatch.functions.text import clean_training_text, words
from tonewatch.operators.layout import with_column_evaluated_once
from tonewatch.operators.profiles import complete_rows, compute_category_shares
from tonewatch.operators.ranking import with_sorted_positions
from tonewatch.operators.stop_words import StopWords

# The toxicity model is trained on preprocessed texts with fewer characters than this.
SHORT_TEXT_LIMIT = 200


def clean_corpus(corpus: DataFrame) -> DataFrame:
    """Drop rows with missing values and replace ``comment`` with ``clean_comment``."""
    cleaned = complete_rows(corpus).withColumn(
        "clean_comment", clean_training_text("comment")
    )
    return cleaned.drop("comment")


def without_stop_words(cleaned: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add ``text`` (the cleaned comment without stop words) and the ``n_removed`` word count."""
    comment = F.col("clean_comment")
    tokenized = stop_words.with_kept_words(cleaned, comment, "_kept")
    n_removed = F.size(words(comment)) - F.size("_kept")
    text = F.array_join("_kept", " ")
    return tokenized.withColumns({"text": text, "n_removed": n_removed}).drop("_kept")


def filter_short_texts(prepared: DataFrame, limit: int = SHORT_TEXT_LIMIT) -> DataFrame:
    """Return the rows whose ``text`` has fewer than ``limit`` characters."""
    return with_column_evaluated_once(prepared, "text", F.col("text")).filter(
        F.length("text") < limit
    )


def toxicity_examples(prepared: DataFrame) -> DataFrame:
    """Return the short preprocessed texts labelled 0 or 1, using the label as ``class_index``."""
    labelled = prepared.filter(F.col("label").isin(0, 1))
    return filter_short_texts(
        labelled.select("row_id", "text", F.col("label").alias("class_index"))
    )


def sentiment_examples(prepared: DataFrame) -> DataFrame:
    """Return all preprocessed texts, with ``class_index`` derived from the sign of the label."""
    return prepared.select(
        "row_id", "text", sentiment_class(F.col("label")).alias("class_index")
    )


def label_balance(prepared: DataFrame, limit: int = SHORT_TEXT_LIMIT) -> DataFrame:
    """Compute the label distribution for all ``complete`` rows and for the ``short`` subset."""
    stages = F.when(F.length("text") < limit, F.lit(["complete", "short"]))
    rows_by_stage = prepared.withColumn(
        "stage", F.explode(stages.otherwise(F.lit(["complete"])))
    )
    return compute_category_shares(
        rows_by_stage, ["label"], "n_examples", within=["stage"]
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Compute the distribution of negative, neutral and positive labels."""
    label = F.col("label")
    classes = labelled.select(sign(label), sentiment_class(label)).toDF(
        "sentiment", "class_index"
    )
    return compute_category_shares(classes, classes.columns, "n_examples")


def with_row_index(cleaned: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``row_index`` within each ``corpus``, ordered by ``row_id``."""
    indexed = with_sorted_positions(cleaned, ["corpus"], "row_id")
    return indexed.withColumnRenamed("position", "row_index").drop("group_size")


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample uniformly without replacement, regardless of row order, and number rows by ``draw``.

    Each task keeps only its ``size`` smallest random keys, so the window only sees the sample.
    """
    sort_keys = [random_key("row_id", seed, "sample"), "row_id"]
    sampled = df.orderBy(*sort_keys).limit(size)
    return sampled.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("draw"), "*"
    )
