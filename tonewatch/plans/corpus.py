"""Profiling and training-data preparation for the labelled corpora."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.models.training import SENTIMENT, TOXICITY, TrainingTask
from tonewatch.operators import corpus, profiles, splits, vocabulary, words
from tonewatch.operators.layout import run_concurrently
from tonewatch.plans.inputs import CORPORA, QueryInputs
from tonewatch.sources.files import export_texts
from tonewatch.workspace import materialize, new_scratch_path, write_and_read


def corpus_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each column in the raw corpora."""
    inputs = QueryInputs(spark, data_dir)
    return _union_corpora(
        {
            name: profiles.profile_columns(inputs.table(f"{name}_corpus"))
            for name in CORPORA
        }
    )


def clean_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows of both corpora with text normalized to lowercase ASCII words."""
    return (
        QueryInputs(spark, data_dir)
        .cleaned_corpora()
        .select("corpus", "row_id", "clean_comment")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from the cleaned texts and count the words removed per row."""
    inputs = QueryInputs(spark, data_dir)
    prepared_df = corpus.without_stop_words(inputs.cleaned_corpora(), inputs.stop_words)
    return prepared_df.select("corpus", "row_id", "text", "n_removed")


def toxicity_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity label distribution before and after filtering to short texts."""
    return corpus.label_balance(
        QueryInputs(spark, data_dir).prepared_corpus("toxicity")
    )


def sentiment_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution (negative, neutral, positive) of the sentiment corpus."""
    labelled_df = profiles.complete_rows(
        QueryInputs(spark, data_dir).table("sentiment_corpus")
    )
    return corpus.class_balance(labelled_df)


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per cleaned corpus."""
    return words.word_counts(QueryInputs(spark, data_dir).cleaned_corpora())


def corpus_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words per cleaned corpus."""
    return words.top_words(QueryInputs(spark, data_dir).cleaned_corpora(), k)


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigrams and their relative weights for each corpus's word cloud."""
    inputs = QueryInputs(spark, data_dir)
    return words.cloud_words(inputs.cleaned_corpora(), inputs.table("stop_words"))


def word_cloud_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word cloud terms per corpus, with plurals normalized and bigram phrases detected."""
    inputs = QueryInputs(spark, data_dir)
    return words.word_cloud_term_weights(
        inputs.cleaned_corpora(), inputs.table("stop_words")
    )


def cleaner_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity corpus words whose counts differ between the stream and training cleaners."""
    labelled_df = profiles.complete_rows(
        QueryInputs(spark, data_dir).corpus("toxicity")
    )
    return words.compare_cleaner_word_counts(labelled_df)


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a histogram of cleaned text lengths per corpus."""
    cleaned_df = QueryInputs(spark, data_dir).cleaned_corpora()
    return profiles.text_length_histogram(cleaned_df, "clean_comment", "corpus", bins)


def short_length_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a length histogram of the short texts used to train the toxicity model."""
    short_texts_df = corpus.filter_short_texts(
        QueryInputs(spark, data_dir).prepared_corpus("toxicity")
    )
    return profiles.text_length_histogram(short_texts_df, "text", "corpus", bins).drop(
        "corpus"
    )


def export_clean_corpus(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Add a zero-based row index per corpus and export the cleaned texts to ``folder`` as CSV."""
    indexed_df = corpus.with_row_index(QueryInputs(spark, data_dir).cleaned_corpora())
    materialized_df = materialize(indexed_df, "numbered")
    export_texts(materialized_df, folder or new_scratch_path(spark, "export"))
    return materialized_df.select("corpus", "row_index", "row_id", "clean_comment")


def sample_examples(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a random sample of the sentiment corpus. Only the sampled rows are cleaned."""
    complete_df = profiles.complete_rows(
        QueryInputs(spark, data_dir).table("sentiment_corpus")
    )
    sample_df = corpus.clean_corpus(corpus.sample_rows(complete_df, size, seed))
    return sample_df.select("draw", "row_id", "clean_comment", "label")


def toxicity_stratified_split(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    seed: int = splits.SPLIT_SEED,
) -> DataFrame:
    """Hold out half of the short toxicity examples, split the rest 80/10/10 and save all splits."""
    split_df = splits.stratified_split(
        _prepare_examples(spark, data_dir, TOXICITY), seed, TOXICITY.used
    )
    saved_df = splits.save_splits(
        split_df, folder or new_scratch_path(spark, "toxicity-splits")
    )
    return saved_df.withColumnRenamed("class_index", "label")


def sentiment_stratified_split(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    seed: int = splits.SPLIT_SEED,
) -> DataFrame:
    """Split the sentiment examples 80/10/10, stratified by class, and save the splits."""
    prepared_df = QueryInputs(spark, data_dir).prepared_corpus("sentiment")
    split_df = splits.stratified_split(corpus.sentiment_examples(prepared_df), seed)
    return splits.save_splits(
        split_df, folder or new_scratch_path(spark, "sentiment-splits")
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split sizes and class balance, validating that each example appears exactly once."""

    def compute_split_balance(task: TrainingTask) -> DataFrame:
        examples_df = _prepare_examples(spark, data_dir, task).drop("text")
        return splits.split_balance(
            examples_df, splits.stratified_split(examples_df, used=task.used)
        )

    tasks = (TOXICITY, SENTIMENT)
    balance_dfs = run_concurrently(
        spark, [partial(compute_split_balance, task) for task in tasks]
    )
    return _union_corpora({task.name: df for task, df in zip(tasks, balance_dfs)})


def shuffle_examples(
    spark: SparkSession,
    data_dir: str,
    seed: int = splits.SHUFFLE_SEED,
    at: tuple[str, int] | None = None,
) -> DataFrame:
    """Assign each sentiment example a random position within its split.

    Pass ``at`` as ``(split, position)`` to return only the example at that position.
    """
    shuffled_df = splits.shuffle_splits(
        sentiment_stratified_split(spark, data_dir), seed
    )
    return splits.get_example_at(shuffled_df, *at) if at else shuffled_df


def encode_examples(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode the sentiment examples as token ID sequences and save the vocabulary as Parquet."""
    examples_df = _prepare_examples(spark, data_dir, SENTIMENT)
    path = vocabulary_path or new_scratch_path(spark, "vocabulary")
    return vocabulary.encode(
        examples_df, write_and_read(vocabulary.build_vocabulary(examples_df), path)
    )


def _prepare_examples(
    spark: SparkSession, data_dir: str, task: TrainingTask
) -> DataFrame:
    """Clean and materialize a task's examples so later passes do not recompute them."""
    prepared_df = QueryInputs(spark, data_dir).prepared_corpus(task.name)
    return materialize(task.examples(prepared_df), "examples")


def _union_corpora(dfs_by_corpus: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("corpus"), "*")
        for name, df in dfs_by_corpus.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
