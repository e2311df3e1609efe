"""Count the comments of each submission's discussion as changes that add up.

A new comment counts +1 for its submission. An edit counts -1 for what it replaces and +1 for
itself, so a discussion is a plain sum, which is combined before the shuffle however busy it is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.numbers import ratio_or_zero
from tonewatch.operators.messages import parse_comments, parse_submissions
from tonewatch.operators.moderation import score_bodies, score_discussions
from tonewatch.operators.ranking import latest_per_key
from tonewatch.operators.sentiment import SentimentScorer
from tonewatch.schemas import COMPOUND, POST_KEY, POST_VERSION_FIELDS, to_ddl

_KEY_FIELDS = {"id": "string", "api_timestamp": "timestamp"}
_COUNT_FIELDS = {"n_comments": "bigint", "n_negative": "bigint"}
_ATTRIBUTE_FIELDS = {"subreddit": "string", "embedded_rate": "double"}
_SUBMISSION_FIELDS = {
    "api_timestamp": "timestamp",
    **POST_VERSION_FIELDS,
    **_ATTRIBUTE_FIELDS,
}

COUNTED_COMMENT_FIELDS = {
    **_KEY_FIELDS,
    **POST_VERSION_FIELDS,
    "submission_id": "string",
    **_COUNT_FIELDS,
}
CHANGE_FIELDS = {
    "submission_id": "string",
    **_COUNT_FIELDS,
    "submission": f"struct<{to_ddl(_SUBMISSION_FIELDS)}>",
}
DISCUSSION_FIELDS = {
    **_KEY_FIELDS,
    **_ATTRIBUTE_FIELDS,
    **_COUNT_FIELDS,
    "live_rate": "double",
    "mostly_negative": "boolean",
}

_SUBMISSION_ID_PATTERN = "/comments/([^/]*)"


def counted_comments(messages: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Each comment's last version among the messages, and what it counts for which submission."""
    scored = score_bodies(parse_comments(messages, ["body", "permalink"]), scorer)
    named = F.regexp_extract("permalink", _SUBMISSION_ID_PATTERN, 1)
    counts = {
        "submission_id": F.when(
            F.col("permalink").rlike(_SUBMISSION_ID_PATTERN), named
        ),
        "n_comments": F.isnotnull("body").cast("bigint"),
        "n_negative": (F.col(COMPOUND) < 0).eqNullSafe(True).cast("bigint"),
    }
    versions = scored.withColumns(counts).select(*COUNTED_COMMENT_FIELDS)
    return latest_per_key(versions, POST_KEY, list(POST_VERSION_FIELDS))


def comment_changes(versions: DataFrame) -> DataFrame:
    """The changes that each micro-batch of counted comments makes, for a stream in update mode.

    A comment's state is its few versions, each with the time of the batch that brought it. So a
    batch touches only its own comments, however many came before.
    """

    def change(candidates: Column, sign: int) -> Column:
        last = F.array_max(candidates)
        counts = ((sign * last[count]).alias(count) for count in _COUNT_FIELDS)
        return F.struct(last["submission_id"].alias("submission_id"), *counts)

    version = F.struct(*POST_VERSION_FIELDS, "submission_id", *_COUNT_FIELDS, "read_at")
    earlier = F.filter("seen", lambda seen: seen["read_at"] != F.current_timestamp())
    return (
        versions.withColumn("read_at", F.current_timestamp())
        .groupBy(*POST_KEY)
        .agg(F.collect_list(version).alias("seen"))
        .select(F.inline(F.array(change(F.col("seen"), 1), change(earlier, -1))))
        .dropna()
    )


def extract_submission_changes(
    messages: DataFrame, scorer: SentimentScorer
) -> DataFrame:
    """The last version of each submission among the messages, as a change without counts."""
    scored = score_discussions(
        parse_submissions(messages, ["subreddit", "comments"]), scorer
    )
    versions = scored.withColumnRenamed("negative_comment_rate", "embedded_rate")
    last = latest_per_key(
        versions.select("id", *_SUBMISSION_FIELDS), POST_KEY, list(POST_VERSION_FIELDS)
    )
    submission = F.struct(*_SUBMISSION_FIELDS).alias("submission")
    return last.select(F.col("id").alias("submission_id"), submission)


def align_to_change_schema(rows: DataFrame) -> DataFrame:
    """Changes of either kind with all the columns of ``CHANGE``."""
    absent = {
        name: kind for name, kind in CHANGE_FIELDS.items() if name not in rows.columns
    }
    return rows.withColumns(
        {name: F.lit(None).cast(kind) for name, kind in absent.items()}
    )


def live_discussions(changes: DataFrame, threshold: float) -> DataFrame:
    """Add up a table or stream of changes to one ``DISCUSSION`` for every known submission."""

    def is_last(version: Column, place: Column) -> Column:
        following = F.get("versions", place + 1)
        return ~following["api_timestamp"].eqNullSafe(version["api_timestamp"])

    rate = ratio_or_zero(F.col("n_negative"), F.col("n_comments"))
    return (
        changes.groupBy(F.col("submission_id").alias("id"))
        .agg(
            *(F.zeroifnull(F.sum(count)).alias(count) for count in _COUNT_FIELDS),
            F.sort_array(F.collect_list("submission")).alias("versions"),
        )
        .select("id", F.inline(F.filter("versions", is_last)), *_COUNT_FIELDS)
        .withColumns({"live_rate": rate, "mostly_negative": rate >= threshold})
        .select(*DISCUSSION_FIELDS)
    )
