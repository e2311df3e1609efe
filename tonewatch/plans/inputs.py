"""Loaders for the raw and preprocessed query inputs in a data directory."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.corpus import clean_corpus, without_stop_words
from tonewatch.operators.layout import has_low_parallelism, repartition_small_scan
from tonewatch.operators.messages import parse_comments, parse_submissions
from tonewatch.operators.moderation import (
    get_latest_posts,
    moderate_comments,
    moderate_submissions,
)
from tonewatch.operators.ranking import latest_per_key
from tonewatch.operators.sentiment import SentimentScorer
from tonewatch.operators.stop_words import StopWords
from tonewatch.operators.toxicity import flag_toxic_by_ids, get_toxic_message_ids
from tonewatch.sources.tables import read_table, table_path
from tonewatch.sources.topics import FolderTopics

CORPORA = ("toxicity", "sentiment")


class QueryInputs:
    """Loads the input tables in ``data_dir`` for a single query."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self._data_dir = spark, data_dir

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return table_path(self._data_dir, table_name)

    def table(self, table_name: str) -> DataFrame:
        """Read a table without transformations."""
        return read_table(self.spark, self._data_dir, table_name)

    def messages(self, table_name: str) -> DataFrame:
        """Read a message log, repartitioning if needed so parsing uses all cores."""
        return repartition_small_scan(self.table(table_name), "message_id")

    def topics(self, table_name: str) -> FolderTopics:
        """Return a message log as a streaming source, repartitioned if needed to use all cores."""
        default_parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = (
            default_parallelism if has_low_parallelism(self.table(table_name)) else None
        )
        return FolderTopics(self.path(table_name), partitions=num_partitions)

    @cached_property
    def scorer(self) -> SentimentScorer:
        """The sentiment scorer built from the ``lexicon`` table."""
        return SentimentScorer(self.table("lexicon"))

    @cached_property
    def stop_words(self) -> StopWords:
        """The stop words loaded from the ``stop_words`` table."""
        return StopWords(self.table("stop_words"))

    def comments(self, only: Collection[str] | None = None) -> DataFrame:
        """Parse the comment messages and return the valid ones."""
        return parse_comments(self.messages("comment_messages"), only)

    def submissions(self, only: Collection[str] | None = None) -> DataFrame:
        """Parse the submission messages and return the valid ones."""
        return parse_submissions(self.messages("submission_messages"), only)

    def flag_toxic(self, messages_df: DataFrame) -> DataFrame:
        """Add an ``is_toxic`` column based on the ``classifier_replies`` table."""
        return flag_toxic_by_ids(
            messages_df, get_toxic_message_ids(self.table("classifier_replies"))
        )

    def moderated_comments(self) -> DataFrame:
        """Return one moderated output row per valid comment message."""
        return moderate_comments(self.comments(), self.scorer, self.flag_toxic)

    def moderated_submissions(self) -> DataFrame:
        """Return one moderated output row per valid submission message."""
        return moderate_submissions(self.submissions(), self.scorer)

    def stored_comments(self) -> DataFrame:
        """Return the final state of the comments table after all messages are processed."""
        return get_latest_posts(self.moderated_comments())

    def stored_submissions(self) -> DataFrame:
        """Return the final state of the submissions table after all messages are processed."""
        return get_latest_posts(self.moderated_submissions())

    def latest_fetched_comments(self) -> DataFrame:
        """Deduplicate fetched comments by ``id``, keeping the latest version."""
        return latest_per_key(self.table("api_comments"), ["id"], ["fetched_at"])

    def corpus(self, name: str) -> DataFrame:
        """Read a raw labelled corpus, repartitioning if needed so cleaning uses all cores."""
        return repartition_small_scan(self.table(f"{name}_corpus"), "row_id")

    def cleaned_corpus(self, name: str) -> DataFrame:
        """Clean the complete rows of a corpus and add its name as the ``corpus`` column."""
        return clean_corpus(self.corpus(name)).withColumn("corpus", F.lit(name))

    def cleaned_corpora(self) -> DataFrame:
        """Return the union of both cleaned corpora, without the ``label`` column."""
        toxicity_df, sentiment_df = (
            self.cleaned_corpus(name).drop("label") for name in CORPORA
        )
        return toxicity_df.union(sentiment_df)

    def prepared_corpus(self, name: str) -> DataFrame:
        """Return a cleaned corpus with stop words removed in its ``text`` column."""
        return without_stop_words(self.cleaned_corpus(name), self.stop_words)
