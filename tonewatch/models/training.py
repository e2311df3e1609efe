"""Train and save a classifier from a raw labelled corpus, with reports for every step.

A training run writes to a new output directory::

    clean_corpus/  the cleaned texts as CSV      splits/  one dataset per split
    reports/       one small CSV per report      model/   the selected classifier
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.models.classifier import N_FEATURES, ClassifierTrainer, TextClassifier
from tonewatch.operators import corpus as corpora
from tonewatch.operators import metrics, splits
from tonewatch.operators.layout import run_concurrently, repartition_small_scan
from tonewatch.operators.profiles import compute_category_shares, text_length_histogram
from tonewatch.operators.splits import TRAIN, VALIDATION
from tonewatch.operators.stop_words import StopWords
from tonewatch.operators.words import top_words
from tonewatch.sources.files import export_texts, write_csv
from tonewatch.workspace import materialize


@dataclass(frozen=True)
class TrainingTask:
    """Task-specific configuration for training a classifier."""

    name: str
    n_classes: int
    used: Fraction
    examples: Callable[[DataFrame], DataFrame]
    measures: Callable[[], list[Column]]


TOXICITY = TrainingTask(
    "toxicity", 2, Fraction(1, 2), corpora.toxicity_examples, metrics.binary_measures
)
SENTIMENT = TrainingTask(
    "sentiment",
    3,
    Fraction(1),
    corpora.sentiment_examples,
    partial(metrics.weighted_measures, 3),
)


class TrainingRun:
    """A single training run of a task on a corpus. Each step is computed lazily and cached."""

    def __init__(
        self,
        task: TrainingTask,
        corpus: DataFrame,
        stop_words: StopWords,
        output_dir: str,
        seed: int = splits.SPLIT_SEED,
        n_features: int = N_FEATURES,
    ):
        self._task = task
        self._folder = output_dir
        self._seed = seed
        self._n_features = n_features
        self._spark = corpus.sparkSession
        self._corpus = corpus
        self._stop_words = stop_words
        self.model_path = f"{output_dir}/model"

    @cached_property
    def examples(self) -> DataFrame:
        """The task's examples with their ``split``, read back from the saved datasets."""
        examples_df = self._task.examples(self._prepared)
        split_df = splits.stratified_split(examples_df, self._seed, self._task.used)
        return splits.save_splits(split_df, f"{self._folder}/splits")

    @cached_property
    def classifier(self) -> TextClassifier:
        """The candidate with the lowest loss on the validation split."""
        candidates = self._learner.naive_bayes()
        best = (
            candidates.compare(self._split(VALIDATION))
            .orderBy("loss", "candidate")
            .first()
        )
        return candidates.classifier(
            best.candidate if best else next(iter(candidates.models))
        )

    def run(self, n_epochs: int | None = None) -> DataFrame:
        """Profile and export the corpus, train, evaluate and save the model, and score all examples.

        If ``n_epochs`` is set, train with :meth:`train_by_epoch` and also write a per-epoch report.
        """
        profile_corpus = partial(self._describe_corpus, self._prepared)
        run_concurrently(
            self._spark, [profile_corpus, partial(self._train_and_evaluate, n_epochs)]
        )
        return self.classifier.predict(self.examples)

    def evaluation(self, *extra_metrics: Column) -> DataFrame:
        """Compute the classifier's metrics on each held-out split.

        ``baseline_accuracy`` is the accuracy of always predicting the majority class of the train
        split.
        """
        class_counts_df = self._split(TRAIN).groupBy("class_index").count()
        majority_class = class_counts_df.orderBy(F.desc("count"), "class_index").first()
        baseline = metrics.accuracy(
            F.lit(majority_class.class_index if majority_class else 0)
        )
        return (
            self.classifier.predict(self.examples.filter(F.col("split") != TRAIN))
            .groupBy("split")
            .agg(
                F.count("*").alias("n_examples"),
                *extra_metrics,
                baseline.alias("baseline_accuracy"),
                *self._task.measures(),
            )
        )

    def train_by_epoch(self, n_epochs: int) -> DataFrame:
        """Train a logistic regression, saving each epoch under ``epochs/`` and evaluating it.

        The epoch with the lowest validation loss, the earliest on ties, becomes the run's model.
        Returns one row per epoch, or no rows if the train or validation split is empty. The
        ``confusion`` matrix and the task's metrics are computed on the validation split.
        """
        epoch_models = zip(range(1, n_epochs + 1), self._learner.epochs())
        metrics_df = reduce(
            DataFrame.union, [self._finish_epoch(*epoch) for epoch in epoch_models]
        )

        def get_metrics(split: str) -> DataFrame:
            renames = {"n_examples": f"n_{split}", "loss": f"{split}_loss"}
            return (
                metrics_df.filter(F.col("split") == split)
                .drop("split")
                .withColumnsRenamed(renames)
            )

        best = get_metrics(VALIDATION).orderBy("validation_loss", "epoch").first()
        best_epoch = best.epoch if best else n_epochs
        self.classifier = TextClassifier.load(f"{self._folder}/epochs/{best_epoch}")
        self.classifier.save(self.model_path)
        leading_cols = [
            "epoch",
            "n_train",
            "n_validation",
            "train_loss",
            "validation_loss",
        ]
        epochs_df = (
            get_metrics(TRAIN)
            .select("epoch", "n_train", "train_loss")
            .join(get_metrics(VALIDATION), "epoch")
        )
        is_best = (F.col("epoch") == best_epoch).alias("is_best")
        return epochs_df.select(
            *leading_cols, *epochs_df.drop(*leading_cols).columns, is_best
        )

    @cached_property
    def _prepared(self) -> DataFrame:
        cleaned_df = corpora.clean_corpus(
            repartition_small_scan(self._corpus, "row_id")
        )
        prepared_df = corpora.without_stop_words(cleaned_df, self._stop_words)
        return materialize(
            prepared_df.withColumn("corpus", F.lit(self._task.name)), "prepared"
        )

    @cached_property
    def _learner(self) -> ClassifierTrainer:
        return ClassifierTrainer(
            self._split(TRAIN), self._task.n_classes, self._n_features
        )

    def _finish_epoch(self, epoch: int, classifier: TextClassifier) -> DataFrame:
        """Save the model and evaluate a reloaded copy.

        A freshly fitted model references the Spark session, so it is unsafe to ship in a task.
        """
        path = f"{self._folder}/epochs/{epoch}"
        classifier.save(path)
        predictions_df = TextClassifier.load(path).predict(
            self._split(TRAIN, VALIDATION)
        )
        metrics_df = predictions_df.groupBy("split").agg(
            F.lit(epoch).alias("epoch"),
            F.count("*").alias("n_examples"),
            metrics.log_loss().alias("loss"),
            metrics.confusion_matrix(self._task.n_classes).alias("confusion"),
            *self._task.measures(),
        )
        return materialize(metrics_df, "epoch")

    def _split(self, *names: str) -> DataFrame:
        return self.examples.filter(F.col("split").isin(*names))

    def _describe_corpus(self, prepared_df: DataFrame) -> None:
        examples_df = self._task.examples(prepared_df).withColumn(
            "corpus", F.lit(self._task.name)
        )
        writers = self._reports(
            label_counts=prepared_df.groupBy("label").agg(
                F.count("*").alias("n_examples")
            ),
            class_counts=compute_category_shares(
                examples_df, ["class_index"], "n_examples"
            ),
            top_words=top_words(prepared_df),
            lengths=text_length_histogram(prepared_df, "clean_comment", "corpus", 10),
            example_lengths=text_length_histogram(examples_df, "text", "corpus", 30),
        )
        export = partial(
            export_texts, corpora.with_row_index(prepared_df), self._folder
        )
        run_concurrently(self._spark, [*writers, export])

    def _train_and_evaluate(self, n_epochs: int | None) -> None:
        if n_epochs:
            writers = self._reports(
                epochs=self.train_by_epoch(n_epochs).drop("confusion")
            )
        else:
            writers = [partial(self.classifier.save, self.model_path)]
        writers += self._reports(
            split_sizes=compute_category_shares(
                self.examples, ["class_index"], "n_examples", within=["split"]
            ),
            evaluation=self.evaluation(),
        )
        run_concurrently(self._spark, writers)

    def _reports(self, **reports: DataFrame) -> list[Callable[[], None]]:
        reports_dir = f"{self._folder}/reports"
        return [
            partial(write_csv, df, f"{reports_dir}/{name}")
            for name, df in reports.items()
        ]
