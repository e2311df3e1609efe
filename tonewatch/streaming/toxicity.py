"""Flag toxic comments in the live stream by a model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.text import clean_stream_text
from tonewatch.operators.alerts import toxic_comment_rule
from tonewatch.operators.moderation import with_uuid
from tonewatch.operators.stop_words import StopWords
from tonewatch.operators.toxicity import ToxicityCheck, ToxicityModel, flag_by_model
from tonewatch.schemas import COMMENTS
from tonewatch.sources.folders import exists, make_folder
from tonewatch.sources.store import AppendOnlyTable
from tonewatch.streaming.moderation import ModerationJob, ModerationOutputs
from tonewatch.streaming.runner import Schedule

_FLAG_SCHEMA = {
    "message_id": "bigint",
    "id": "string",
    "subreddit": "string",
    "toxic_score": "double",
    "is_toxic": "boolean",
}


def build_model_toxicity_check(
    spark: SparkSession, model: ToxicityModel, stop_words: StopWords, schedule: Schedule
) -> ToxicityCheck:
    """Build a toxicity check from ``model`` and record the model's identity in the checkpoint.

    A job cannot resume with a different model, since a replayed batch would give different results.
    """
    marker_dir = f"{schedule.checkpoint}/toxicity_model"
    if exists(spark, marker_dir) and not exists(
        spark, f"{marker_dir}/{model.identity}"
    ):
        raise ValueError(
            f"{schedule.checkpoint} was begun with another model; use a new one"
        )
    make_folder(spark, f"{marker_dir}/{model.identity}")
    return partial(flag_by_model, model=model, stop_words=stop_words)


def flag_table(path: str) -> AppendOnlyTable:
    """Return the output table for :func:`toxicity_flagging`."""
    return AppendOnlyTable(path, _FLAG_SCHEMA)


def toxicity_flagging(
    toxicity_check: ToxicityCheck, outputs: ModerationOutputs
) -> ModerationJob:
    """Build a job that stores a model's score for each comment message and alerts on toxic ones."""

    def flag_comments(comments: DataFrame) -> DataFrame:
        flagged = toxicity_check(comments.withColumnRenamed("body", "raw_body"))
        alert_body = F.when(F.col("is_toxic"), clean_stream_text("raw_body"))
        return with_uuid(flagged.withColumn("body", alert_body), COMMENTS).drop(
            "raw_body", "topic"
        )

    return ModerationJob(
        "toxicity", COMMENTS, flag_comments, [toxic_comment_rule()], outputs
    )
