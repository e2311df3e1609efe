"""Stop word removal that scales to lists of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.text import clean_training_text, words
from tonewatch.operators.lookup import join_lookup_table, salted_text_key

MAX_INLINE_WORDS = 5_000


class StopWords:
    """Removes the stop words in a table's ``word`` column from cleaned texts.

    A list of up to ``max_inline`` words is inlined in the query plan, which avoids a shuffle and
    works on streams. A longer list is joined to the exploded tokens.
    """

    def __init__(self, table: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        self.table = table.select("word").dropna()
        collected_words = [row.word for row in self.table.take(max_inline + 1)]
        self._inline = collected_words if len(collected_words) <= max_inline else None

    def with_kept_words(
        self, df: DataFrame, cleaned_text: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: the tokens in order, without stop words. Null text yields null."""
        if self._inline is None:
            return self._kept_by_join(df, cleaned_text, output_col)
        return df.withColumn(
            output_col, F.filter(words(cleaned_text), lambda w: ~w.isin(self._inline))
        )

    def prepare(self, df: DataFrame, raw_text_col: str) -> DataFrame:
        """Add ``text``: the raw text preprocessed for classifier training and inference."""
        filtered_df = self.with_kept_words(
            df, clean_training_text(raw_text_col), "text"
        )
        return filtered_df.withColumn("text", F.array_join("text", " "))

    def _kept_by_join(
        self, df: DataFrame, cleaned_text: Column, output_col: str
    ) -> DataFrame:
        join_key = salted_text_key(df, "_text")
        keyed_df = df.withColumn("_text", cleaned_text).withColumn("_digest", join_key)
        texts_df = keyed_df.select("_digest", "_text").distinct()
        tokens_df = texts_df.select(
            "_digest", F.posexplode(words("_text")).alias("position", "word")
        )
        ordered_words = F.array_sort(F.collect_list(F.struct("position", "word")))[
            "word"
        ]
        filtered_df = (
            join_lookup_table(
                tokens_df,
                self.table.distinct().withColumn("stops", F.lit(True)),
                ["word"],
            )
            .filter(F.col("stops").isNull())
            .groupBy("_digest")
            .agg(ordered_words.alias(output_col))
        )
        empty_fallback = F.when(F.col("_text").isNotNull(), F.array())
        joined_df = keyed_df.join(filtered_df, "_digest", "left")
        return joined_df.select(
            *df.columns, F.coalesce(output_col, empty_fallback).alias(output_col)
        )
