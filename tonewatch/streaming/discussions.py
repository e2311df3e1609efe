"""Keep each discussion's share of negative comments current, from the live comments.

The comments that a submission's message brings along show only the moment when it was fetched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.operators import discussions
from tonewatch.operators.alerts import MOSTLY_NEGATIVE_THRESHOLD
from tonewatch.operators.sentiment import SentimentScorer
from tonewatch.schemas import COMMENTS, POST_KEY, SUBMISSIONS, Feed
from tonewatch.session import LARGE_STATE_CONF
from tonewatch.sources.store import KeyedTable, Table
from tonewatch.sources.topics import Subscription, Topics
from tonewatch.streaming.runner import ChainedQuery, Schedule


def discussion_table(path: str) -> KeyedTable:
    """Return the output table for :func:`start_live_discussions`."""
    return KeyedTable(path, discussions.DISCUSSION_FIELDS, POST_KEY)


def start_live_discussions(
    spark: SparkSession,
    comment_topics: Topics,
    submission_topics: Topics,
    scorer: SentimentScorer,
    table: Table,
    schedule: Schedule,
    threshold: float = MOSTLY_NEGATIVE_THRESHOLD,
) -> ChainedQuery:
    """Upsert a submission's row whenever it or one of its comments arrives or is edited.

    Comments are matched to submissions by permalink, regardless of arrival order. Only the latest
    version of each post is counted, and state never expires.
    """
    version_log = schedule.log("counted_comments", discussions.COUNTED_COMMENT_FIELDS)
    change_log = schedule.log("discussion_changes", discussions.CHANGE_FIELDS)

    def read_feed(source: Topics, feed: Feed) -> DataFrame:
        messages = source.read_stream(spark, Subscription(feed.topic_prefix))
        return messages.withColumn("feed", F.lit(feed.name))

    def write_changes(changes_df: DataFrame, batch: str) -> None:
        change_log.write(discussions.align_to_change_schema(changes_df), batch)

    def score_batch(messages: DataFrame, batch: str) -> None:
        is_comment = F.col("feed") == COMMENTS.name
        version_log.write(
            discussions.counted_comments(messages.filter(is_comment), scorer), batch
        )
        write_changes(
            discussions.extract_submission_changes(
                messages.filter(~is_comment), scorer
            ),
            batch,
        )

    def start_change_tracking() -> StreamingQuery:
        changes_df = discussions.comment_changes(version_log.follow(spark))
        return downstream_schedule.start_batches(
            "comment_changes", changes_df, write_changes, "update", LARGE_STATE_CONF
        )

    def start_aggregation() -> StreamingQuery:
        discussions_df = discussions.live_discussions(
            change_log.follow(spark), threshold
        )
        return downstream_schedule.start_batches(
            "discussions", discussions_df, table.write, "update", LARGE_STATE_CONF
        )

    downstream_schedule = schedule.following()
    union_df = read_feed(comment_topics, COMMENTS).union(
        read_feed(submission_topics, SUBMISSIONS)
    )
    scoring_query = schedule.start_batches("discussed_posts", union_df, score_batch)
    return ChainedQuery(
        ChainedQuery(scoring_query, start_change_tracking), start_aggregation
    )
