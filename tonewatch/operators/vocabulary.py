"""Encode preprocessed texts as sequences of token ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.text import words
from tonewatch.operators.ranking import with_random_positions

# A word is frequent if it accounts for at least 1 / MAX_FREQUENT_WORDS of all tokens. This bounds
# the number of frequent words, and their length is capped, so they take a few megabytes at most.
MAX_FREQUENT_WORDS = 100_000
_MAX_FREQUENT_WORD_LENGTH = 64


def build_vocabulary(examples_df: DataFrame) -> DataFrame:
    """Return each word in ``text`` with its ``n_occurrences`` and a dense, 0-based ``token_id``.

    The ids depend only on the set of distinct words.
    """
    word_counts_df = (
        examples_df.select(F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_occurrences"))
    )
    indexed_df = with_random_positions(word_counts_df, [], "word", 0, "vocabulary")
    return indexed_df.select(
        "word", F.col("position").cast("int").alias("token_id"), "n_occurrences"
    )


def encode(
    examples_df: DataFrame,
    vocabulary_df: DataFrame,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Encode each example as ordered ``token_ids``, without truncation or padding.

    Out-of-vocabulary words map to null. Frequent words would skew a shuffle, so they use a
    broadcast join. Only rare words are shuffled to join with the rest of the vocabulary, which may
    be of any size.
    """
    total_tokens = vocabulary_df.agg(F.sum("n_occurrences")).first()[0] or 0
    is_short = F.length("word") <= _MAX_FREQUENT_WORD_LENGTH
    is_frequent = (
        F.col("n_occurrences") >= total_tokens / max_frequent_words
    ) & is_short
    frequent_vocab_df = vocabulary_df.filter(is_frequent).select("word", "token_id")
    rare_vocab_df = vocabulary_df.filter(~is_frequent).select("word", "token_id")

    tokens_df = examples_df.select(
        "row_id",
        "class_index",
        F.posexplode_outer(words("text")).alias("position", "word"),
    ).join(F.broadcast(frequent_vocab_df), "word", "left")
    is_rare = F.col("word").isNotNull() & F.col("token_id").isNull()
    rare_tokens_df = (
        tokens_df.filter(is_rare).drop("token_id").join(rare_vocab_df, "word", "left")
    )

    indexed_token = F.when(
        F.col("position").isNotNull(), F.struct("position", "token_id")
    )
    return (
        tokens_df.filter(~is_rare)
        .unionByName(rare_tokens_df)
        .groupBy("row_id", "class_index")
        .agg(F.sort_array(F.collect_list(indexed_token))["token_id"].alias("token_ids"))
        .select(
            "row_id", "token_ids", F.size("token_ids").alias("n_tokens"), "class_index"
        )
    )
