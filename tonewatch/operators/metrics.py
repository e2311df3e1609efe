"""Classification metrics as aggregate expressions over ``class_index`` and ``prediction``.

All metrics are built from counts and means, so any combination takes one pass: ``df.agg(*metrics)``
or ``df.groupBy("split").agg(*metrics)``. A metric with a zero denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.numbers import ratio_or_zero

# Keeps the log loss finite when a model assigns zero probability to the true class.
_MIN_PROBABILITY = 1e-15


def _confusion_aggregates(positive_class: int) -> dict[str, Column]:
    actual = F.col("class_index") == positive_class
    predicted = F.col("prediction") == positive_class
    return {
        "tp": F.count_if(actual & predicted),
        "fp": F.count_if(~actual & predicted),
        "fn": F.count_if(actual & ~predicted),
        "tn": F.count_if(~actual & ~predicted),
    }


def _class_measures(positive_class: int) -> dict[str, Column]:
    tp, fp, fn, _ = _confusion_aggregates(positive_class).values()
    return _precision_recall_f1(tp, fp, fn)


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _alias_measures(metrics: dict[str, Column]) -> list[Column]:
    return [metric.alias(name) for name, metric in metrics.items()]


def accuracy(prediction: Column) -> Column:
    """Return the fraction of rows where ``prediction`` equals ``class_index``."""
    return ratio_or_zero(F.count_if(F.col("class_index") == prediction), F.count("*"))


def overall_measures() -> list[Column]:
    """Return ``accuracy`` and the ``rmse`` of the class indexes."""
    error = F.col("prediction") - F.col("class_index")
    rmse = F.sqrt(F.zeroifnull(F.avg(error * error)))
    return _alias_measures({"accuracy": accuracy(F.col("prediction")), "rmse": rmse})


def confusion_counts() -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn``, with class 1 as the positive class."""
    return _alias_measures(_confusion_aggregates(1))


def confusion_matrix(n_classes: int) -> Column:
    """Return the confusion matrix as a flat array indexed by ``n_classes * class + prediction``."""
    cell_index = n_classes * F.col("class_index") + F.col("prediction")
    return F.array(*(F.count_if(cell_index == index) for index in range(n_classes**2)))


def binary_measures() -> list[Column]:
    """Return the overall metrics plus ``precision``, ``recall`` and ``f1`` for class 1."""
    return overall_measures() + _alias_measures(_class_measures(1))


def weighted_measures(n_classes: int) -> list[Column]:
    """Return the overall metrics plus support-weighted averages of the per-class metrics."""
    class_metrics = [_class_measures(index) for index in range(n_classes)]
    support = [F.count_if(F.col("class_index") == index) for index in range(n_classes)]
    weighted = {
        f"weighted_{name}": ratio_or_zero(
            sum(n * metrics[name] for n, metrics in zip(support, class_metrics)),
            F.count("*"),
        )
        for name in class_metrics[0]
    }
    return overall_measures() + _alias_measures(weighted)


def log_loss() -> Column:
    """Return the mean negative log of the true class's entry in the ``probabilities`` array."""
    true_class_probability = F.get("probabilities", F.col("class_index"))
    return F.avg(-F.log(F.greatest(true_class_probability, F.lit(_MIN_PROBABILITY))))


def threshold_sweep(
    df: DataFrame, score_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """Compute metrics for each threshold, predicting class 1 when ``score_col`` is below it.

    All thresholds are evaluated in one pass, and each task emits a single row of partial counts.
    """
    is_positive = F.col("class_index") == 1

    def count_at_threshold(threshold: float) -> Column:
        is_alert = F.col(score_col) < threshold
        return F.struct(
            F.lit(float(threshold)),
            F.count_if(is_alert),
            F.count_if(is_alert & is_positive),
        )

    threshold_counts = F.array(*map(count_at_threshold, thresholds))
    totals = df.agg(threshold_counts.alias("each"), F.count_if(is_positive).alias("n"))
    tp = F.col("tp")
    fp, fn = F.col("n_alerts") - tp, F.col("n") - tp
    return totals.select(
        F.inline("each").alias("threshold", "n_alerts", "tp"), "n"
    ).select(
        "threshold",
        "n_alerts",
        *_alias_measures(
            {"tp": tp, "fp": fp, "fn": fn, **_precision_recall_f1(tp, fp, fn)}
        ),
    )
