"""Queries for lexicon scorer evaluation and for classifier training and inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.numbers import sentiment_class
from tonewatch.functions.text import clean_stream_text
from tonewatch.models.classifier import TOXIC_CLASS, TextClassifier
from tonewatch.models.training import SENTIMENT, TOXICITY, TrainingTask, TrainingRun
from tonewatch.operators import metrics
from tonewatch.operators.alerts import negative_comment_rule
from tonewatch.operators.layout import repartition_small_scan
from tonewatch.operators.profiles import complete_rows
from tonewatch.operators.ranking import latest_per_key
from tonewatch.operators.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tonewatch.plans.inputs import QueryInputs
from tonewatch.plans.moderation import run_moderation_job
from tonewatch.schemas import COMPOUND
from tonewatch.streaming.applications import Site
from tonewatch.streaming.moderation import comment_moderation
from tonewatch.streaming.toxicity import (
    build_model_toxicity_check,
    flag_table,
    toxicity_flagging,
)
from tonewatch.workspace import new_scratch_path

CANDIDATE_THRESHOLDS = tuple(tenths / 10 for tenths in range(-9, 10))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the negative-sentiment alert rule against the toxicity labels."""
    return (
        _score_toxicity_corpus(QueryInputs(spark, data_dir))
        .withColumn("prediction", negative_comment_rule().condition.cast("int"))
        .agg(*metrics.confusion_counts(), *metrics.binary_measures())
    )


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """What each threshold for negative alerts would cost in alerts, and find in toxic comments."""
    scored = _score_toxicity_corpus(QueryInputs(spark, data_dir))
    return metrics.threshold_sweep(scored, COMPOUND, thresholds)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the sign of the compound score against the three-class sentiment labels."""
    inputs = QueryInputs(spark, data_dir)
    return (
        inputs.scorer.score(
            complete_rows(inputs.corpus("sentiment")), clean_stream_text("comment")
        )
        .select(
            sentiment_class(F.col("label")).alias("class_index"),
            sentiment_class(F.col(COMPOUND)).alias("prediction"),
        )
        .agg(F.count("*").alias("n_examples"), *SENTIMENT.measures())
    )


def toxicity_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the toxicity classifier, and return its score for each example."""
    toxic_score = F.col("probabilities")[TOXIC_CLASS]
    predictions = _build_training_run(QueryInputs(spark, data_dir), TOXICITY).run()
    return predictions.select(
        "row_id",
        F.col("class_index").alias("label"),
        "split",
        toxic_score.alias("toxic_score"),
        (toxic_score > TOXICITY_THRESHOLD).cast("int").alias("prediction"),
    )


def sentiment_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three-class sentiment classifier, and return per-example predictions."""
    predictions = _build_training_run(QueryInputs(spark, data_dir), SENTIMENT).run()
    return predictions.select("row_id", "class_index", "split", "prediction")


def toxicity_model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the toxicity classifier with a majority-class baseline on each held-out split."""
    n_toxic = F.count_if(F.col("class_index") == TOXIC_CLASS).alias("n_toxic")
    return _build_training_run(QueryInputs(spark, data_dir), TOXICITY).evaluation(
        n_toxic
    )


def toxicity_best_epoch(
    spark: SparkSession, data_dir: str, n_epochs: int = 5
) -> DataFrame:
    """Train a toxicity model for ``n_epochs`` and select the best epoch on the validation set."""
    epoch_metrics = _build_training_run(
        QueryInputs(spark, data_dir), TOXICITY
    ).train_by_epoch(n_epochs)
    accuracy = F.col("accuracy").alias("validation_accuracy")
    loss_columns = "train_loss", "validation_loss"
    return epoch_metrics.select(
        "epoch", "n_train", "n_validation", *loss_columns, accuracy, "is_best"
    )


def sentiment_best_epoch(
    spark: SparkSession, data_dir: str, n_epochs: int = 4
) -> DataFrame:
    """Train a sentiment model for ``n_epochs`` and select the best epoch on the validation set."""
    epoch_metrics = _build_training_run(
        QueryInputs(spark, data_dir), SENTIMENT
    ).train_by_epoch(n_epochs)
    return epoch_metrics.drop("weighted_precision", "weighted_recall")


def stream_model_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the toxicity classifier, then use it to flag the streamed comments."""
    inputs = QueryInputs(spark, data_dir)
    return flag_comments(inputs, _train_and_load_classifier(inputs, TOXICITY))


def flag_comments(inputs: QueryInputs, model: ToxicityModel) -> DataFrame:
    """Stream the comment topics through the given toxicity model and return per-message scores."""
    spark = inputs.spark
    layout = Site(new_scratch_path(inputs.spark, "toxicity-flags"))
    table = flag_table(f"{layout.root}/flags")
    toxicity_check = build_model_toxicity_check(
        spark, model, inputs.stop_words, layout.schedule()
    )
    job = toxicity_flagging(toxicity_check, layout.outputs(table))
    job.start(
        spark, inputs.topics("comment_messages"), layout.schedule()
    ).awaitTermination()
    return table.read(spark)


def model_moderation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run comment moderation with a newly trained classifier instead of the toxicity service."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "moderate-by-model"))
    model = _train_and_load_classifier(inputs, TOXICITY)
    toxicity_check = build_model_toxicity_check(
        spark, model, inputs.stop_words, layout.schedule()
    )
    job = comment_moderation(
        inputs.scorer, layout.outputs(layout.comments), toxicity_check
    )
    return run_moderation_job(inputs, layout, job)


def sentiment_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the sentiment classifier, then classify and score the fetched comments.

    Scoring runs before deduplication, so that only the results are shuffled.
    """
    inputs = QueryInputs(spark, data_dir)
    classifier = _train_and_load_classifier(inputs, SENTIMENT)
    comments = repartition_small_scan(inputs.table("api_comments")).select(
        "id", "fetched_at", F.col("subreddit.display_name").alias("subreddit"), "body"
    )
    scored = inputs.scorer.score(comments, clean_stream_text("body"))
    predictions = classifier.predict(inputs.stop_words.prepare(scored, "body"))
    latest = latest_per_key(predictions, ["id"], ["fetched_at"])
    return latest.select("id", "subreddit", COMPOUND, "prediction")


def _score_toxicity_corpus(inputs: QueryInputs) -> DataFrame:
    labelled = complete_rows(inputs.corpus("toxicity")).filter(
        F.col("label").isin(0, 1)
    )
    scored = inputs.scorer.score(labelled, clean_stream_text("comment"))
    return scored.withColumnRenamed("label", "class_index")


def _build_training_run(inputs: QueryInputs, task: TrainingTask) -> TrainingRun:
    scratch_dir = new_scratch_path(inputs.spark, f"train-{task.name}")
    return TrainingRun(
        task, inputs.table(f"{task.name}_corpus"), inputs.stop_words, scratch_dir
    )


def _train_and_load_classifier(
    inputs: QueryInputs, task: TrainingTask
) -> TextClassifier:
    run = _build_training_run(inputs, task)
    run.classifier.save(run.model_path)
    return TextClassifier.load(run.model_path)
