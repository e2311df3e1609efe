"""Clean and score posts to produce the rows used for storage and alerting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.ids import row_uuid
from tonewatch.functions.numbers import array_mean, ratio_or_zero
from tonewatch.functions.sentiment import SCORE_FIELDS
from tonewatch.functions.text import clean_stream_text, join_comments
from tonewatch.operators.ranking import latest_per_key
from tonewatch.operators.sentiment import SentimentScorer
from tonewatch.operators.toxicity import ToxicityCheck
from tonewatch.schemas import (
    COMMENTS,
    COMPOUND,
    MARKS,
    POST_KEY,
    POST_VERSION_FIELDS,
    SCORES,
    STORED_COMMENT_SCHEMA,
    STORED_SUBMISSION_SCHEMA,
    SUBMISSIONS,
    Feed,
    Schema,
)


def with_uuid(posts: DataFrame, feed: Feed) -> DataFrame:
    """Add a deterministic ``uuid`` shared by all versions of a post."""
    return posts.withColumn("uuid", row_uuid(feed.name, *POST_KEY))


def with_ingest_time(df: DataFrame) -> DataFrame:
    """Add ``ingest_timestamp`` unless the column already exists.

    On a stream this is the micro-batch timestamp, which Spark preserves when it replays a batch.
    """
    if "ingest_timestamp" in df.columns:
        return df
    return df.withColumn("ingest_timestamp", F.current_timestamp())


def score_bodies(comments: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Replace ``body`` with its cleaned text and add its three sentiment scores."""
    return scorer.score(
        comments.withColumn("body", clean_stream_text("body")), F.col("body")
    )


def moderate_comments(
    comments: DataFrame, scorer: SentimentScorer, flag_toxic: ToxicityCheck
) -> DataFrame:
    """Score and flag parsed comments for storage, keeping each message's timestamp and id."""
    scored = score_bodies(comments.withColumn("raw_body", F.col("body")), scorer)
    return to_stored_comments(flag_toxic(scored))


def to_stored_comments(flagged: DataFrame) -> DataFrame:
    """Add ``uuid`` and ingest time to scored, flagged comments and select the stored columns."""
    return _to_stored_rows(flagged, COMMENTS, STORED_COMMENT_SCHEMA)


def _to_stored_rows(posts: DataFrame, feed: Feed, schema: Schema) -> DataFrame:
    marker_cols = [name for name in MARKS if name in posts.columns]
    return with_ingest_time(with_uuid(posts, feed)).select(
        *POST_VERSION_FIELDS, *schema, *marker_cols
    )


def score_discussions(
    submissions: DataFrame, scorer: SentimentScorer, title: Column | None = None
) -> DataFrame:
    """Score each of a submission's ``comments`` separately and aggregate the scores within the row.

    Adds ``n_comments``, ``n_negative``, ``negative_comment_rate`` (0 without comments) and the
    three ``*_of_comments`` means (null without comments). Null elements are ignored. If a cleaned
    ``title`` is given, its three scores are computed in the same step.
    """
    cleaned = F.transform(
        F.array_compact("comments"), lambda text: clean_stream_text(text)
    )
    comment_scores = F.col("_each")
    means = {
        f"{score}_of_comments": array_mean(comment_scores[field])
        for score, field in zip(SCORES, SCORE_FIELDS)
    }
    n_negative = F.size(
        F.filter(comment_scores["compound"], lambda compound: compound < 0)
    )
    counts = {
        "n_comments": F.size(comment_scores).cast("bigint"),
        "n_negative": n_negative.cast("bigint"),
    }
    negative_rate = ratio_or_zero(F.col("n_negative"), F.col("n_comments"))
    if title is None:
        scored = scorer.score_each(submissions, cleaned, "_each")
    else:
        scored = scorer.score_both(submissions, title, cleaned, "_each")
    return (
        scored.withColumns(counts)
        .withColumns({"negative_comment_rate": negative_rate, **means})
        .drop("_each")
    )


def score_joined_discussions(
    submissions: DataFrame, scorer: SentimentScorer
) -> DataFrame:
    """Add ``joined_compound`` and the binary (0 or 1) ``legacy_rate`` found in legacy stores.

    Those stores cleaned the concatenated comments once for storage and again for scoring. That
    strips the delimiters, so a whole discussion was scored as a single text.
    """
    text = clean_stream_text(clean_stream_text(join_comments("comments")))
    return scorer.score(submissions, text).select(
        *submissions.columns,
        F.col(COMPOUND).alias("joined_compound"),
        (F.col(COMPOUND) < 0).cast("double").alias("legacy_rate"),
    )


def moderate_submissions(submissions: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Clean and score parsed submissions for storage, keeping each message's timestamp and id."""
    cleaned = submissions.withColumn("title", clean_stream_text("title"))
    scored = score_discussions(cleaned, scorer, F.col("title"))
    concatenated = scored.withColumn(
        "comments", clean_stream_text(join_comments("comments"))
    )
    return _to_stored_rows(concatenated, SUBMISSIONS, STORED_SUBMISSION_SCHEMA)


def get_latest_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts, keeping the latest version of each."""
    return latest_per_key(posts, POST_KEY, list(POST_VERSION_FIELDS)).drop(
        *POST_VERSION_FIELDS
    )
