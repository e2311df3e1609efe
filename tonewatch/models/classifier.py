"""MLlib text classifiers over the hashed unigrams and bigrams of a preprocessed ``text`` column."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.operators import metrics
from tonewatch.operators.layout import run_concurrently
from tonewatch.workspace import materialize

TOXIC_CLASS = 1

# Number of hash buckets. Feature hashing drops no terms, however large the corpus, and keeps the
# model shipped to each executor at a fixed size.
N_FEATURES = 2**18

_SMOOTHING_VALUES = (0.5, 2.0)
_STEPS_PER_EPOCH = 2

# Prepend a start token that never appears in cleaned text, so even an empty text has one term.
_TERMS_SQL = """
    SELECT * EXCEPT (_words), concat(
        _words,
        transform(slice(_words, 2, size(_words)), (word, i) -> concat(_words[i], ' ', word))
    ) AS _terms
    FROM (SELECT *, split(rtrim(concat_ws(' ', '^', text)), ' ') AS _words FROM __THIS__)
"""
_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "class_index",
    "probabilityCol": "_probability",
    "rawPredictionCol": "",
    "predictionCol": "",
}


@dataclass(frozen=True)
class TextClassifier:
    """A trained classifier that scores batch or streaming DataFrames without a shuffle."""

    model: PipelineModel

    @classmethod
    def load(cls, path: str) -> "TextClassifier":
        """Load a classifier written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory in MLlib format."""
        self.model.save(path)

    @property
    def identity(self) -> str:
        """An ID that is unique to this training run and stable across save and load."""
        return self.model.uid

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the class ``probabilities`` and the most likely class as ``prediction``.

        Ties resolve to the lowest class index. Both columns are null when ``text`` is null.
        """
        probabilities = F.when(
            F.col("text").isNotNull(), vector_to_array("_probability")
        )
        scored_df = self.model.transform(df).withColumn("probabilities", probabilities)
        return scored_df.select(
            *df.columns, "probabilities", _argmax_class().alias("prediction")
        )

    def with_toxic_score(self, df: DataFrame) -> DataFrame:
        """Add ``toxic_score``: the probability of the toxic class."""
        score = F.col("probabilities")[TOXIC_CLASS].alias("toxic_score")
        return self.predict(df).select(*df.columns, score)


class ClassifierTrainer:
    """Fits models on ``train_df``, computing the features once and reusing them for every model.

    An empty placeholder text is added per class, so models include classes with no examples.
    """

    def __init__(
        self, train_df: DataFrame, n_classes: int, n_features: int = N_FEATURES
    ):
        hashing_tf = HashingTF(inputCol="_terms", outputCol="_features", binary=True)
        stages = [
            SQLTransformer(statement=_TERMS_SQL),
            hashing_tf.setNumFeatures(n_features),
        ]
        self._featurizer = PipelineModel(stages)
        placeholder_df = train_df.sparkSession.range(0, n_classes, 1, 1).select(
            F.lit(""), "id"
        )
        examples_df = train_df.select("text", "class_index").union(placeholder_df)
        weighted_df = self._featurizer.transform(
            _aggregate_duplicates(examples_df, n_classes)
        )
        features_df = weighted_df.withColumn(
            "_n_terms", F.size(F.array_distinct("_terms"))
        )
        self._features = materialize(features_df.drop("text", "_terms"), "features")

    def naive_bayes(self) -> "Candidates":
        """Fit Naive Bayes candidates at two smoothing values, each in a single pass over the data.

        Duplicates are weighted by either their raw or log-damped count. With raw counts, a bot's
        repeated text can make every other word look unlikely in its class.
        """
        fit_tasks = {}
        for count_col in ("_damped_copies", "_copies"):
            balanced_df = self._balanced(count_col)
            for smoothing in _SMOOTHING_VALUES:
                estimator = NaiveBayes(
                    weightCol="_weight", smoothing=smoothing, **_COLUMN_PARAMS
                )
                fit_tasks[f"{count_col} {smoothing}"] = partial(
                    estimator.fit, balanced_df
                )
        models = run_concurrently(self._features.sparkSession, fit_tasks.values())
        return Candidates(self._featurizer, dict(zip(fit_tasks, models)))

    def epochs(self) -> Iterator[TextClassifier]:
        """Lazily train a logistic regression, yielding the classifier after each epoch.

        Each epoch warm-starts from the previous weights and makes at least one more pass over all
        examples. There is no regularization, so every epoch lowers the training loss; selecting an
        epoch on the validation split is what guards against overfitting.
        """
        params = {"weightCol": "_copies", "maxIter": _STEPS_PER_EPOCH, "tol": 0.0}
        estimator = LogisticRegression(**params, **_COLUMN_PARAMS)
        while True:
            model = estimator.fit(self._features)
            yield TextClassifier(PipelineModel([*self._featurizer.stages, model]))
            # MLlib only exposes warm start through the JVM API.
            estimator._java_obj.setInitialModel(model._java_obj)

    def _balanced(self, count_col: str) -> DataFrame:
        """Return the features with a ``_weight`` that equalizes term counts across classes.

        Smoothing adds a pseudo-count to every feature, used or not. In a small corpus these
        outweigh the real counts, so every known word would favor the class with the most text.
        One extra row per class, with no terms, restores the original class priors.
        """
        aggregates = F.sum(count_col), F.sum(F.col(count_col) * F.col("_n_terms"))
        class_totals = self._features.groupBy("class_index").agg(*aggregates).collect()
        _, n_examples, n_terms = np.array(sorted(class_totals), float).T
        factors = n_terms.mean() / n_terms
        weight = F.col(count_col) * F.get(F.lit(factors), "class_index")
        prior_corrections = F.posexplode(F.lit(n_examples * (factors.max() - factors)))
        empty_terms = F.array().cast("array<string>").alias("_terms")
        corrections_df = self._features.sparkSession.range(0, 1, 1, 1).select(
            prior_corrections.alias("class_index", "_weight"), empty_terms
        )
        weighted_df = self._features.select(
            "class_index", weight.alias("_weight"), "_features"
        )
        return weighted_df.union(
            self._featurizer.stages[-1].transform(corrections_df).drop("_terms")
        )


@dataclass(frozen=True)
class Candidates:
    """Candidate models for model selection, sharing one ``featurizer``."""

    featurizer: PipelineModel
    models: Mapping[str, Model]

    def classifier(self, name: str) -> TextClassifier:
        """Build a classifier from the featurizer and the named candidate."""
        return TextClassifier(
            PipelineModel([*self.featurizer.stages, self.models[name]])
        )

    def compare(self, examples_df: DataFrame) -> DataFrame:
        """Compute ``loss`` and ``accuracy`` per ``candidate`` and ``split`` in a single pass."""
        df = self.featurizer.transform(examples_df)
        map_args = []
        for index, (name, model) in enumerate(self.models.items()):
            df = model.transform(df).withColumnRenamed("_probability", f"_of_{index}")
            map_args += [F.lit(name), vector_to_array(f"_of_{index}")]
        exploded = F.explode(F.create_map(*map_args)).alias(
            "candidate", "probabilities"
        )
        return (
            df.select("split", "class_index", exploded)
            .groupBy("candidate", "split")
            .agg(
                F.count("*").alias("n_examples"),
                metrics.log_loss().alias("loss"),
                metrics.accuracy(_argmax_class()).alias("accuracy"),
            )
        )


def _argmax_class() -> Column:
    return (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast(
        "int"
    )


def _aggregate_duplicates(examples_df: DataFrame, n_classes: int) -> DataFrame:
    """Deduplicate to one row per text and class, with the occurrence count in ``_copies``.

    A text's ``_damped_copies`` sum to ``1 + log(n)``, where ``n`` is its total count, and preserve
    its label proportions.
    """
    class_counts = F.array(
        *(F.count_if(F.col("class_index") == index) for index in range(n_classes))
    )
    damping = (1 + F.log(F.count("*"))) / F.count("*")
    return (
        examples_df.groupBy("text")
        .agg(class_counts.alias("_by_class"), damping.alias("_damping"))
        .select(
            "text",
            "_damping",
            F.posexplode("_by_class").alias("class_index", "_copies"),
        )
        .filter(F.col("_copies") > 0)
        .withColumn("_damped_copies", F.col("_copies") * F.col("_damping"))
    )
