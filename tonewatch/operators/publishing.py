"""Serialize fetched forum posts as JSON messages for their subreddit's topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.time import event_time
from tonewatch.schemas import COMMENTS, SUBMISSIONS, Feed


def comment_messages(fetched: DataFrame) -> DataFrame:
    """Build one message per fetched comment, with ``reason`` set if it should be skipped."""
    # By forum convention, this is the edit timestamp, or false if the comment was never edited.
    edited = F.coalesce(F.col("edited").cast("variant"), F.lit(False).cast("variant"))
    fields = [
        "body",
        "over_18",
        F.col("score").alias("upvotes"),
        "is_submitter",
        "created_utc",
        "distinguished",
        edited.alias("edited"),
        "parent_id",
        "saved",
        "stickied",
    ]
    return _build_messages(fetched, COMMENTS, fields, _missing_attribution_reason())


def submission_messages(fetched: DataFrame) -> DataFrame:
    """Like :func:`comment_messages`, with nested comments serialized as an array of bodies."""
    has_comments = F.col("num_comments") > 0
    comment_bodies = F.coalesce(F.when(has_comments, F.col("comments.body")), F.array())
    has_anonymous_comment = F.exists(
        "comments", lambda comment: comment["author"]["name"].isNull()
    )
    skip_reason = (
        _missing_attribution_reason()
        .when(F.col("num_comments").isNull(), "no_comment_count")
        .when(has_comments & has_anonymous_comment, "comment_without_author")
    )
    fields = [
        "title",
        F.col("ups").alias("upvotes"),
        "upvote_ratio",
        F.col("url").alias("submission_url"),
        "num_comments",
        "num_reports",
        "num_duplicates",
        F.unix_seconds("fetched_at").alias("insertion_timestamp"),
        comment_bodies.alias("comments"),
    ]
    return _build_messages(fetched, SUBMISSIONS, fields, skip_reason)


def filter_publishable(messages_df: DataFrame) -> DataFrame:
    """Return the messages to publish. They are unkeyed, so they spread evenly across partitions."""
    return messages_df.filter(F.col("reason").isNull()).drop("id", "reason")


def skipped(messages_df: DataFrame) -> DataFrame:
    """Return the fetched records that are not published, with their skip reason."""
    skipped_df = messages_df.filter(F.col("reason").isNotNull())
    return skipped_df.select("id", F.col("sent_at").alias("fetched_at"), "reason")


def comment_versions(fetched: DataFrame) -> DataFrame:
    """Flatten fetched comments for upsert into a table that keeps the latest fetch per key."""
    return fetched.select(
        *_fetch_key(), *_attribution_columns(), "body", F.col("score").alias("upvotes")
    )


def submission_versions(fetched: DataFrame) -> DataFrame:
    """Flatten fetched submissions for upsert into a table that keeps the latest fetch per key."""
    upvotes = F.col("ups").alias("upvotes")
    return fetched.select(
        *_fetch_key(), "title", upvotes, "upvote_ratio", "num_comments"
    )


def _fetch_key() -> list[Column | str]:
    return ["id", event_time(F.col("created_utc")).alias("api_timestamp"), "fetched_at"]


def _attribution_columns() -> list[Column]:
    author = F.col("author.name")
    subreddit = F.col("subreddit.display_name")
    return [author.alias("author"), subreddit.alias("subreddit")]


def _missing_attribution_reason() -> Column:
    missing_author = F.isnull("author.name")
    missing_subreddit = F.isnull("subreddit.display_name")
    return F.when(missing_author, "no_author").when(missing_subreddit, "no_community")


def _build_messages(
    fetched: DataFrame, feed: Feed, fields: list[Column | str], skip_reason: Column
) -> DataFrame:
    timestamp = F.col("created_utc").try_cast("bigint").alias("timestamp")
    record = F.struct(
        "id", "name", *_attribution_columns(), timestamp, "permalink", *fields
    )
    return fetched.select(
        F.xxhash64("id", "fetched_at").alias("message_id"),
        F.concat(F.lit(feed.topic_prefix), "subreddit.display_name").alias("topic"),
        F.col("fetched_at").alias("sent_at"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("payload"),
        "id",
        skip_reason.alias("reason"),
    )
