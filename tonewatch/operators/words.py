"""Word statistics for cleaned corpora (``corpus``, ``row_id``, ``clean_comment``).

Counts use map-side partial aggregation, so each task shuffles one row per word regardless of
how frequent the word is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions.text import (
    clean_stream_text,
    clean_training_text,
    is_number,
    words,
)
from tonewatch.operators.lookup import join_lookup_table
from tonewatch.operators.ranking import top_per_group
from tonewatch.workspace import materialize

WORD_CLOUD_SIZE = 200
# A bigram counts as a phrase if its log-likelihood ratio (Dunning, 1993) exceeds this threshold.
PHRASE_THRESHOLD = 30.0


def _occurrences() -> Column:
    return F.count("*").alias("n_occurrences")


def word_counts(cleaned_df: DataFrame) -> DataFrame:
    """Count the occurrences of each word per corpus."""
    tokens_df = cleaned_df.select(
        "corpus", F.explode(words("clean_comment")).alias("word")
    )
    return tokens_df.groupBy("corpus", "word").agg(_occurrences())


def top_words(cleaned_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words per corpus, breaking ties by first occurrence."""
    # Pack the row ID and offset into one decimal: min() on a struct forces a sort-based aggregate.
    row_start = F.col("row_id").cast("decimal(20, 0)") * 2**31
    counts_df = (
        cleaned_df.select("corpus", "clean_comment", row_start.alias("row_start"))
        .select(
            "corpus",
            "row_start",
            F.posexplode(words("clean_comment")).alias("offset", "word"),
        )
        .groupBy("corpus", "word")
        .agg(
            _occurrences(),
            F.min(F.col("row_start") + F.col("offset")).alias("first_seen"),
        )
    )
    order_by = [F.desc("n_occurrences"), F.asc("first_seen")]
    ranked_df = top_per_group(counts_df, ["corpus"], order_by, k, "word_rank")
    return ranked_df.select("corpus", "word_rank", "word", "n_occurrences")


def cloud_words(
    cleaned_df: DataFrame, stop_words: DataFrame, size: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the top words, excluding stop words and numbers, weighted relative to the top count."""
    counts_df = word_counts(cleaned_df).filter(~is_number(F.col("word")))
    return _weight_top_terms(
        counts_df.join(stop_words, "word", "left_anti"), "word", size
    )


def word_cloud_term_weights(
    cleaned_df: DataFrame,
    stop_words: DataFrame,
    size: int = WORD_CLOUD_SIZE,
    threshold: float = PHRASE_THRESHOLD,
) -> DataFrame:
    """Compute weights like :func:`cloud_words`, with plural normalization and phrase detection.

    A word ending in a single "s" is counted as its singular if the singular is also in the corpus.
    A bigram that occurs significantly more often than chance becomes a phrase, and its count is
    subtracted from the counts of both words.
    """
    bigrams_df = materialize(
        _singularize_bigrams(_count_bigrams(cleaned_df, stop_words)), "word-pairs"
    )
    unigrams_df = materialize(
        bigrams_df.groupBy("corpus", "word").agg(F.sum("n").alias("n_word")), "words"
    )
    corpus_totals_df = F.broadcast(
        unigrams_df.groupBy("corpus").agg(F.sum("n_word").alias("n_all"))
    )
    n_bigram, n_first, n_second, n_total = (
        F.col(name).cast("double") for name in ("n", "n_word", "n_next", "n_all")
    )
    candidates_df = join_lookup_table(
        bigrams_df.filter(F.col("word") != F.col("next")),
        unigrams_df,
        ["corpus", "word"],
    )
    phrases_df = (
        join_lookup_table(
            candidates_df,
            unigrams_df.toDF("corpus", "next", "n_next"),
            ["corpus", "next"],
        )
        .join(corpus_totals_df, "corpus")
        .filter(n_bigram * n_total > n_first * n_second)
        .filter(_log_likelihood_ratio(n_bigram, n_first, n_second, n_total) > threshold)
    )

    def build_count_delta(term: Column, delta: Column) -> Column:
        return F.struct(term.alias("term"), delta.alias("n"))

    phrase_count = F.col("n")
    count_deltas = F.array(
        build_count_delta(F.concat_ws(" ", "word", "next"), phrase_count),
        build_count_delta(F.col("word"), -phrase_count),
        build_count_delta(F.col("next"), -phrase_count),
    )
    terms_df = (
        phrases_df.select("corpus", F.inline(count_deltas))
        .union(unigrams_df)
        .groupBy("corpus", "term")
        .agg(F.sum("n").alias("n_occurrences"))
        .filter(F.col("n_occurrences") > 0)
    )
    return _weight_top_terms(terms_df, "term", size).withColumn(
        "is_phrase", F.col("term").contains(" ")
    )


def compare_cleaner_word_counts(corpus_df: DataFrame) -> DataFrame:
    """Return the words in ``comment`` whose counts differ between the training and stream cleaners.

    These words cause training-serving skew for a model trained on one cleaner and served the other.
    """
    tokens_by_cleaner = F.array(
        words(clean_training_text("comment")),
        words(F.lower(clean_stream_text("comment"))),
    )
    return (
        corpus_df.select(F.posexplode(tokens_by_cleaner).alias("cleaner", "words"))
        .select("cleaner", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("cleaner") == 0).alias("n_training"),
            F.count_if(F.col("cleaner") == 1).alias("n_stream"),
        )
        .filter(F.col("n_training") != F.col("n_stream"))
    )


def _weight_top_terms(counts_df: DataFrame, term_col: str, size: int) -> DataFrame:
    top_terms_df = top_per_group(
        counts_df, ["corpus"], [F.desc("n_occurrences"), F.asc(term_col)], size, "rank"
    )
    max_count = F.max("n_occurrences").over(Window.partitionBy("corpus"))
    weight = F.col("n_occurrences") / max_count
    return top_terms_df.select(
        "corpus", term_col, "n_occurrences", weight.alias("weight")
    )


def _count_bigrams(cleaned_df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count bigrams of content words; ``next`` is null if no content word directly follows."""
    stop_words = stop_words.select(clean_training_text("word").alias("word")).distinct()
    tokens = F.col("words")
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    bigram_cols = F.inline(F.arrays_zip(tokens, next_tokens)).alias("word", "next")
    stop_word_flags_df = stop_words.select(
        F.col("word").alias("next"), F.lit(True).alias("stopped")
    )
    next_content_word = F.when(
        F.col("stopped").isNull() & ~is_number(F.col("next")), F.col("next")
    )
    counts_df = (
        cleaned_df.select("corpus", words("clean_comment").alias("words"))
        .select("corpus", bigram_cols)
        .groupBy("corpus", "word", "next")
        .agg(F.count("*").alias("n"))
        .filter(~is_number(F.col("word")))
        .join(stop_words, "word", "left_anti")
        .join(stop_word_flags_df, "next", "left")
        .select("corpus", "word", next_content_word.alias("next"), "n")
    )
    return materialize(counts_df, "neighbours")


def _singularize_bigrams(bigrams_df: DataFrame) -> DataFrame:
    plural_lookup_df = (
        bigrams_df.filter(~F.col("word").endswith("s"))
        .select("corpus", F.concat("word", F.lit("s")), "word")
        .distinct()
    )
    for column in ("word", "next"):
        joined_df = bigrams_df.join(
            plural_lookup_df.toDF("corpus", column, "singular"),
            ["corpus", column],
            "left",
        )
        bigrams_df = joined_df.withColumn(column, F.coalesce("singular", column)).drop(
            "singular"
        )
    return bigrams_df.groupBy("corpus", "word", "next").agg(F.sum("n").alias("n"))


def _log_likelihood_ratio(
    n_bigram: Column, n_first: Column, n_second: Column, n_total: Column
) -> Column:
    """Compute the G statistic for a bigram's 2x2 contingency table."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count)).otherwise(0.0) for count in counts
        )

    cell_terms = sum_xlogx(
        n_bigram,
        n_first - n_bigram,
        n_second - n_bigram,
        n_total - n_first - n_second + n_bigram,
    )
    marginal_terms = sum_xlogx(n_first, n_total - n_first, n_second, n_total - n_second)
    return 2 * (cell_terms - marginal_terms + sum_xlogx(n_total))
