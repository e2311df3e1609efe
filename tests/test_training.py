"""Tests for classifier training and accuracy on held-out data."""

import statistics
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tests.builders import create_df, collect_sorted, values
from tests.comparison import assert_same_table, run_sql
from tonewatch.models.classifier import TextClassifier
from tonewatch.models.training import SENTIMENT, TOXICITY, TrainingRun
from tonewatch.operators import metrics
from tonewatch.plans import models, moderation_sql, scoring_sql
from tonewatch.plans.inputs import QueryInputs
from tonewatch.schemas import COMPOUND


def make_toxicity_run(spark, data_dir: str, output_dir: Path) -> TrainingRun:
    inputs = QueryInputs(spark, data_dir)
    return TrainingRun(
        TOXICITY, inputs.corpus("toxicity"), inputs.stop_words, str(output_dir)
    )


def gain_over_baseline(rows: list[dict], label_col: str, splits: set[str]) -> float:
    majority_class = statistics.mode(
        row[label_col] for row in rows if row["split"] == "train"
    )
    eval_rows = [row for row in rows if row["split"] in splits]
    return statistics.mean(
        (r[label_col] == r["prediction"]) - (r[label_col] == majority_class)
        for r in eval_rows
    )


def mean_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: statistics.mean(group) for key, group in groups.items()}


def test_toxicity_model_beats_majority_class_baseline(spark, training_dir):
    rows = collect_sorted(models.toxicity_training_job(spark, training_dir))
    assert gain_over_baseline(rows, "label", {"test", "holdout"}) >= 0.08
    assert all(0 <= row["toxic_score"] <= 1 for row in rows)
    assert all(row["prediction"] == (row["toxic_score"] > 0.5) for row in rows)


def test_sentiment_model_beats_majority_class_baseline(spark, training_dir):
    rows = collect_sorted(models.sentiment_training_job(spark, training_dir))
    assert gain_over_baseline(rows, "class_index", {"validation", "test"}) >= 0.1
    assert {row["prediction"] for row in rows} == {0, 1, 2}


@pytest.mark.parametrize("task", [TOXICITY, SENTIMENT], ids=lambda task: task.name)
def test_model_is_robust_to_heavily_duplicated_text(
    spark, training_dir, tmp_path, task
):
    inputs = QueryInputs(spark, training_dir)
    corpus_df = inputs.table(f"{task.name}_corpus")
    # Simulate a bot that writes a third of all rows: the same 30 words, with some label noise.
    bot_text = " ".join(f"bot{n}" for n in range(30))
    label = (F.col("id") % 10 == 0).cast("int")
    bot_df = spark.range(-corpus_df.count() // 2, 0).select(
        "id", F.lit(bot_text), label
    )
    run = TrainingRun(task, corpus_df.union(bot_df), inputs.stop_words, str(tmp_path))
    rows = collect_sorted(run.classifier.predict(run.examples))
    bot_rows = [row for row in rows if row["text"] == bot_text]
    assert bot_rows[0]["prediction"] == statistics.mode(
        row["class_index"] for row in bot_rows
    )
    other_rows = [row for row in rows if row["text"] != bot_text]
    assert (
        gain_over_baseline(other_rows, "class_index", {"validation", "test", "holdout"})
        >= 0.1
    )


def test_baseline_comparison_covers_all_evaluation_splits(spark, training_dir):
    holdout, *other_splits = collect_sorted(
        models.toxicity_model_vs_baseline(spark, training_dir), "split"
    )
    assert [row["split"] for row in other_splits] == ["test", "validation"]
    toxic_rate = holdout["n_toxic"] / holdout["n_examples"]
    assert holdout["baseline_accuracy"] == pytest.approx(1 - toxic_rate)
    assert holdout["accuracy"] >= holdout["baseline_accuracy"] + 0.08
    assert holdout["rmse"] ** 2 == pytest.approx(1 - holdout["accuracy"])


def test_run_writes_reports_and_loadable_model(spark, odd_dir, tmp_path):
    run = make_toxicity_run(spark, odd_dir, tmp_path)
    predictions_df = run.run()
    assert {path.parent.name for path in tmp_path.glob("reports/*/*.csv")} == {
        *("label_counts", "class_counts", "top_words", "lengths", "example_lengths"),
        *("split_sizes", "evaluation"),
    }
    assert list(tmp_path.glob("clean_corpus/corpus=toxicity/*.csv"))
    loaded_model = TextClassifier.load(run.model_path)
    assert loaded_model.identity == run.classifier.identity
    assert collect_sorted(
        loaded_model.predict(run.examples), "row_id"
    ) == collect_sorted(predictions_df, "row_id")


def test_model_is_fit_only_on_train_split(spark, stop_words, tmp_path):
    corpus = [{"row_id": n, "comment": f"word{n}", "label": n % 2} for n in range(200)]
    run = TrainingRun(
        TOXICITY, create_df(spark, "toxicity_corpus", corpus), stop_words, str(tmp_path)
    )
    for row in collect_sorted(run.classifier.predict(run.examples)):
        # Even a word that occurs once is learned, but only if its example is in the train split.
        assert (row["probabilities"][row["class_index"]] > 0.51) == (
            row["split"] == "train"
        )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_best_epoch_is_saved_as_final_model(spark, training_dir, tmp_path, size):
    run = make_toxicity_run(spark, str(Path(training_dir).with_name(size)), tmp_path)
    epochs = collect_sorted(run.train_by_epoch(5), "epoch")
    assert sorted(path.name for path in tmp_path.glob("epochs/*")) == list("12345")
    losses = [row["train_loss"] for row in epochs]
    assert losses == sorted(set(losses), reverse=True) and losses[4] < 0.5
    (best,) = [row for row in epochs if row["is_best"]]
    assert best["validation_loss"] == min(row["validation_loss"] for row in epochs)
    validation_df = run.examples.filter("split = 'validation'")
    predictions_df = TextClassifier.load(run.model_path).predict(validation_df)
    assert predictions_df.agg(metrics.log_loss()).first()[0] == pytest.approx(
        best["validation_loss"]
    )


def test_multiclass_epoch_training_reduces_loss_and_beats_baseline(spark, training_dir):
    epochs = collect_sorted(models.sentiment_best_epoch(spark, training_dir), "epoch")
    losses = [row["train_loss"] for row in epochs]
    assert len(losses) == 4 and losses == sorted(set(losses), reverse=True)
    (best,) = [row for row in epochs if row["is_best"]]
    confusion = best["confusion"]
    n = best["n_validation"]
    assert (sum(confusion), sum(confusion[::4]) / n) == (
        n,
        pytest.approx(best["accuracy"]),
    )
    assert (
        best["accuracy"] >= max(sum(confusion[i : i + 3]) for i in (0, 3, 6)) / n + 0.1
    )


def test_each_epoch_is_checkpointed_before_next_fit_and_reported(
    spark, odd_dir, tmp_path, monkeypatch
):
    checkpoint_counts = []
    original_fit = LogisticRegression.fit

    def spy_fit(estimator, features_df):
        checkpoint_counts.append(len(list(tmp_path.glob("epochs/*"))))
        return original_fit(estimator, features_df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    make_toxicity_run(spark, odd_dir, tmp_path).run(n_epochs=2)
    assert checkpoint_counts == [0, 1]
    reports = {path.parent.name for path in tmp_path.glob("reports/*/*.csv")}
    assert reports >= {"epochs", "top_words", "evaluation"}
    assert list(tmp_path.glob("clean_corpus/corpus=toxicity/*.csv"))


@pytest.mark.parametrize("labels", [[], [1.0], [1.0] * 20], ids=len)
def test_training_handles_corpus_with_missing_classes(
    spark, stop_words, tmp_path, labels
):
    rows = [
        {"row_id": n, "comment": "", "label": label} for n, label in enumerate(labels)
    ]
    run = TrainingRun(
        SENTIMENT, create_df(spark, "sentiment_corpus", rows), stop_words, str(tmp_path)
    )
    texts_df = spark.createDataFrame([("unseen words",), (None,)], "text string")
    text_row, null_row = collect_sorted(run.classifier.predict(texts_df), "text")
    assert len(text_row["probabilities"]) == 3 and sum(
        text_row["probabilities"]
    ) == pytest.approx(1)
    assert null_row["prediction"] is None


def test_streaming_toxicity_flags_correlate_with_service_verdicts(spark, training_dir):
    verdicts = run_sql(scoring_sql.MESSAGE_VERDICTS, training_dir).to_pylist()
    verdict_by_id = {row["message_id"]: row["verdict"] for row in verdicts}
    flags = values(
        models.stream_model_toxicity(spark, training_dir), "message_id", "is_toxic"
    )
    accepted_ids = run_sql(scoring_sql.CLEAN_BODIES, training_dir)[
        "message_id"
    ].to_pylist()
    assert [message_id for message_id, _ in flags] == sorted(accepted_ids)
    flag_rates = mean_by_key(
        (verdict_by_id[message_id], is_toxic) for message_id, is_toxic in flags
    )
    assert (
        flag_rates["Toxic comment"] >= 0.35 and flag_rates["Non-toxic comment"] <= 0.2
    )


def test_model_moderation_differs_from_service_only_in_toxicity_flag(
    spark, training_dir
):
    model_table = models.model_moderation_job(spark, training_dir).toArrow()
    service_table = run_sql(moderation_sql.COMMENTS_TABLE, training_dir)
    assert_same_table(
        model_table.drop_columns("is_toxic"), service_table.drop_columns("is_toxic")
    )
    sort_keys = [("id", "ascending"), ("api_timestamp", "ascending")]
    flags = (
        table.sort_by(sort_keys)["is_toxic"].to_pylist()
        for table in (service_table, model_table)
    )
    flag_rates = mean_by_key(zip(*flags))
    assert flag_rates[True] >= 0.35 and flag_rates[False] <= 0.2


def test_predicted_sentiment_correlates_with_lexicon_score(spark, training_dir):
    predictions_df = models.sentiment_model_scoring(spark, training_dir).dropna(
        subset="prediction"
    )
    mean_scores = mean_by_key(values(predictions_df, "prediction", COMPOUND))
    assert (
        mean_scores[0] < mean_scores[1] < mean_scores[2]
        and mean_scores[2] - mean_scores[0] >= 0.3
    )


def test_weighted_metrics_match_mllib(spark):
    df = spark.range(200).selectExpr(
        "int(id * id % 7 % 3) class_index", "int(id % 2) prediction"
    )
    actual = df.agg(*metrics.weighted_measures(3)).first()
    double_df = df.select(*(F.col(name).cast("double") for name in df.columns))
    metric_names = {
        "weighted_f1": "f1",
        "weighted_precision": "weightedPrecision",
        "accuracy": "accuracy",
    }
    for name, mllib_name in metric_names.items():
        evaluator = MulticlassClassificationEvaluator(
            labelCol="class_index", metricName=mllib_name
        )
        assert actual[name] == pytest.approx(evaluator.evaluate(double_df))


def test_binary_metrics_are_zero_for_empty_input(spark):
    empty_df = spark.createDataFrame([], "class_index int, prediction int")
    assert set(empty_df.agg(*metrics.binary_measures()).first()) == {0}
