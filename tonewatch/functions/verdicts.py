"""Convert a toxicity classifier's label scores to a verdict."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The classifier's label for the toxic class, and the three verdicts shown to moderators.
TOXIC_LABEL = "LABEL_1"
TOXIC = "Toxic comment"
NOT_TOXIC = "Non-toxic comment"
FAILED = "Error"

# Schema of the classifier's response for one text. Only the first inner array is used.
LABEL_SCORES_TYPE = "array<array<struct<label: string, score: double>>>"


def top_prediction(label_scores: Column | str) -> Column:
    """Return the ``(label, score)`` with the highest score, taking the first on ties.

    Returns null if the response is null or empty, or if any score is null or NaN.
    """
    predictions = F.get(label_scores, 0)
    scores = predictions["score"]
    max_score = F.array_max(scores)
    is_valid = ~F.exists(scores, lambda score: score.isNull()) & ~F.isnan(max_score)
    return F.when(
        is_valid,
        F.get(predictions, (F.array_position(scores, max_score) - 1).cast("int")),
    )


def is_toxic(prediction: Column) -> Column:
    """Return whether a :func:`top_prediction` has the toxic label. A failed call is not toxic."""
    return prediction["label"].eqNullSafe(TOXIC_LABEL)


def verdict(prediction: Column) -> Column:
    """Return the verdict for a :func:`top_prediction`."""
    return (
        F.when(prediction.isNull(), FAILED)
        .when(is_toxic(prediction), TOXIC)
        .otherwise(NOT_TOXIC)
    )
