"""Flag toxic comments using either an external service's responses or a model."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.verdicts import TOXIC, top_prediction, is_toxic, verdict
from tonewatch.operators.stop_words import StopWords

TOXICITY_THRESHOLD = 0.5

# Adds ``is_toxic`` to comments that have a ``message_id`` and an uncleaned ``raw_body``.
ToxicityCheck = Callable[[DataFrame], DataFrame]


class ToxicityModel(Protocol):
    """Interface for models that score the toxicity of preprocessed text."""

    @property
    def identity(self) -> str:
        """An identifier that changes with the model and is safe to use as a directory name."""

    def with_toxic_score(self, df: DataFrame) -> DataFrame:
        """Add ``toxic_score`` in [0, 1] for ``text``; null if there is no text or no prediction."""


def with_verdicts(messages_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Add ``best_label``, ``best_score``, ``verdict`` and ``is_toxic``, joined on ``message_id``.

    A message without a valid response gets the verdict ``Error`` and is not flagged as toxic.
    Repeated responses are exact duplicates and are deduplicated before the shuffle.
    """
    predictions_df = responses_df.select(
        "message_id", top_prediction("scores").alias("_best")
    ).distinct()
    prediction = F.col("_best")
    return messages_df.join(predictions_df, "message_id", "left").select(
        *messages_df.columns,
        prediction["label"].alias("best_label"),
        prediction["score"].alias("best_score"),
        verdict(prediction).alias("verdict"),
        is_toxic(prediction).alias("is_toxic"),
    )


def flag_nothing(comments: DataFrame) -> DataFrame:
    """Mark every comment as non-toxic, for jobs without a toxicity classifier."""
    return comments.withColumn("is_toxic", F.lit(False))


def flag_by_verdict(comments: DataFrame) -> DataFrame:
    """Derive ``is_toxic`` from ``verdict``, for comments already joined to their responses."""
    return comments.withColumn("is_toxic", F.col("verdict").eqNullSafe(TOXIC))


def get_toxic_message_ids(responses_df: DataFrame) -> DataFrame:
    """Return the distinct toxic ``message_id`` values, the only response data a job needs."""
    return (
        responses_df.filter(is_toxic(top_prediction("scores")))
        .select("message_id")
        .distinct()
    )


def flag_toxic_by_ids(comments: DataFrame, toxic_ids_df: DataFrame) -> DataFrame:
    """Add ``is_toxic``, which is true for the ids returned by :func:`get_toxic_message_ids`."""
    flagged_df = comments.join(
        toxic_ids_df.withColumn("is_toxic", F.lit(True)), "message_id", "left"
    )
    return flagged_df.withColumn("is_toxic", F.isnotnull("is_toxic"))


def flag_by_model(
    comments: DataFrame, model: ToxicityModel, stop_words: StopWords
) -> DataFrame:
    """Add the model's ``toxic_score``, and set ``is_toxic`` where it exceeds the threshold.

    Bodies get the same preprocessing as the training data. Comments without a score are not flagged.
    """
    scored_df = model.with_toxic_score(stop_words.prepare(comments, "raw_body")).drop(
        "text"
    )
    return scored_df.withColumn(
        "is_toxic", (F.col("toxic_score") > TOXICITY_THRESHOLD).eqNullSafe(True)
    )
