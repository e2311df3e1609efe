"""Moderation jobs that validate, score, store and alert on posts as they arrive.

Each micro-batch is parsed and scored once, then written to all of its outputs. Writes are
idempotent per batch, so a crash between two writes causes no data loss or duplicates. A batch that
reached all outputs before a crash is not parsed and scored again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.verdicts import TOXIC
from tonewatch.operators import alerts
from tonewatch.operators.layout import run_concurrently, repartition_small_scan
from tonewatch.operators.messages import (
    tag_rejections,
    validate_messages,
    split_valid_and_rejected,
)
from tonewatch.operators.moderation import (
    moderate_comments,
    moderate_submissions,
    with_ingest_time,
)
from tonewatch.operators.sentiment import SentimentScorer
from tonewatch.operators.toxicity import ToxicityCheck, flag_by_verdict, flag_nothing
from tonewatch.schemas import (
    COMMENTS,
    IS_CORRECTION,
    REJECTION,
    SCORED_COMMENT_SCHEMA,
    SUBMISSIONS,
    TOXIC_COMMENTS,
    Feed,
)
from tonewatch.session import (
    UNCOMPRESSED_CACHE_CONF,
    LARGE_STATE_CONF,
    SMALL_ARROW_BATCH_CONF,
)
from tonewatch.sources.folders import exists, make_folder
from tonewatch.sources.store import AppendOnlyTable, Table, has_rows, write_if_any
from tonewatch.sources.topics import Subscription, Topics
from tonewatch.streaming.pairing import join_with_replies, stream_verdicts
from tonewatch.streaming.runner import Schedule
from tonewatch.workspace import cached


@dataclass(frozen=True)
class ModerationOutputs:
    """The sinks for a moderation job's posts, alerts and rejected messages."""

    table: Table
    alerts: Topics
    quarantine: Table


@dataclass(frozen=True)
class ModerationJob:
    """Applies a ``moderate`` transform, from parsed posts to output rows, to a feed's topics.

    If a ``replies`` folder is set, each message is first joined with its ``verdict``. Whichever
    side arrives first stays in state until matched: indefinitely by default, or for at least
    ``reply_wait`` seconds. With ``logs_scores``, the query also appends every valid message to its
    :meth:`score_log` exactly once.
    """

    name: str
    feed: Feed
    moderate: Callable[[DataFrame], DataFrame]
    rules: Sequence[alerts.AlertRule]
    outputs: ModerationOutputs
    replies: str | None = None
    reply_wait: int | None = None
    logs_scores: bool = False

    def score_log(self, schedule: Schedule) -> AppendOnlyTable:
        """Return the log of scores, which downstream queries can average without rescoring."""
        return schedule.log(f"{self.name}_scores", SCORED_COMMENT_SCHEMA)

    def start(
        self, spark: SparkSession, source: Topics, schedule: Schedule
    ) -> StreamingQuery:
        """Start the query, or resume it from the schedule's checkpoint."""
        messages = with_ingest_time(
            source.read_stream(spark, Subscription(self.feed.topic_prefix))
        )
        if self.replies:
            replies = stream_verdicts(spark, self.replies)
            joined = join_with_replies(
                messages, replies, self.reply_wait, by_reading=True
            )
            messages = joined.filter(
                ~F.col(IS_CORRECTION) | (F.col("verdict") == TOXIC)
            )
        write_batch = partial(self._write_once, schedule)
        settings = (
            UNCOMPRESSED_CACHE_CONF
            | LARGE_STATE_CONF
            | (SMALL_ARROW_BATCH_CONF if self.replies else {})
        )
        return schedule.start_batches(
            self.name, messages, write_batch, settings=settings
        )

    def write(
        self, messages: DataFrame, batch: str, score_table: Table | None = None
    ) -> None:
        """Moderate one batch of messages, from a stream or a backfill.

        Posts are stored before alerts are published, so an alert's uuid always refers to an
        existing row. A correction is stored with its message's version, so it replaces only that
        message's row. It raises the toxic alert without repeating the message's other side effects.
        """
        is_joined = IS_CORRECTION in messages.columns
        validated = validate_messages(
            messages if is_joined else repartition_small_scan(messages, "message_id"),
            self.feed,
        )
        with cached(self.moderate(tag_rejections(validated, self.feed))) as moderated:
            posts, _ = split_valid_and_rejected(moderated)
            is_new = ~F.col(IS_CORRECTION) if is_joined else F.lit(True)
            new_posts, rejections = split_valid_and_rejected(moderated.filter(is_new))
            n_rejected, *alert_counts = self._count_routed(moderated, is_new)
            self.outputs.table.write(posts, batch)

            writes = [
                partial(
                    write_if_any, self.outputs.quarantine, rejections, batch, n_rejected
                )
            ]
            if score_table:
                writes.append(partial(score_table.write, new_posts, batch))
            for rule, count in zip(self.rules, alert_counts):
                eligible_posts, _ = split_valid_and_rejected(
                    moderated.filter(_rule_applies(rule, is_new))
                )
                writes.append(
                    partial(
                        send_alerts,
                        eligible_posts,
                        rule,
                        self.outputs.alerts,
                        batch,
                        count,
                    )
                )
            run_concurrently(messages.sparkSession, writes)

    def _count_routed(self, df: DataFrame, is_new: Column) -> Row:
        """Count the rows to quarantine and the alerts per rule in a single pass."""
        is_valid = F.col(REJECTION).isNull()
        alert_conditions = (
            is_valid & _rule_applies(rule, is_new) & rule.condition
            for rule in self.rules
        )
        return df.agg(
            F.count_if(is_new & ~is_valid), *map(F.count_if, alert_conditions)
        ).first()

    def _write_once(self, schedule: Schedule, messages: DataFrame, batch: str) -> None:
        """Call :meth:`write` on a micro-batch, unless it is a replay of a fully written batch.

        A marker tracks completion, because an output that received no rows has no record of the
        batch.
        """
        spark = messages.sparkSession
        marker_path = f"{schedule.checkpoint}/{self.name}_written/{batch}"
        if not exists(spark, marker_path):
            self.write(
                messages, batch, self.score_log(schedule) if self.logs_scores else None
            )
            make_folder(spark, marker_path)
        elif self.replies:
            # Spark commits a batch only after the stateful join has run and saved its state.
            messages.write.format("noop").mode("append").save()


def _rule_applies(rule: alerts.AlertRule, is_new: Column) -> Column:
    """Return whether a rule applies to a row. A correction can only raise the toxic alert."""
    return F.lit(True) if rule.topic == TOXIC_COMMENTS else is_new


def send_alerts(
    posts: DataFrame,
    rule: alerts.AlertRule,
    topics: Topics,
    batch: str,
    count: int | None = None,
) -> None:
    """Publish alerts for the ``posts`` that match ``rule``, if any. ``posts`` should be cached."""
    if has_rows(posts.filter(rule.condition), count):
        topics.publish(alerts.build_alerts(posts, rule), rule.topic, batch)


def comment_moderation(
    scorer: SentimentScorer,
    outputs: ModerationOutputs,
    flag_toxic: ToxicityCheck = flag_nothing,
    threshold: float = alerts.NEGATIVE_THRESHOLD,
) -> ModerationJob:
    """Build a job that stores every comment and alerts on negative or toxic ones."""
    moderate = partial(moderate_comments, scorer=scorer, flag_toxic=flag_toxic)
    rules = [alerts.negative_comment_rule(threshold), alerts.toxic_comment_rule()]
    return ModerationJob(
        "comments", COMMENTS, moderate, rules, outputs, logs_scores=True
    )


def comment_moderation_by_replies(
    scorer: SentimentScorer,
    outputs: ModerationOutputs,
    replies_path: str,
    threshold: float = alerts.NEGATIVE_THRESHOLD,
    reply_wait: int | None = None,
) -> ModerationJob:
    """Build a :func:`comment_moderation` job that uses a toxicity service's replies.

    By default, replies apply however late they arrive, so unanswered comments stay in state. With
    ``reply_wait``, they are evicted once new data is read that many seconds after them. Eviction
    does not drop any comment from the output.
    """
    job = comment_moderation(scorer, outputs, flag_by_verdict, threshold)
    return replace(job, replies=replies_path, reply_wait=reply_wait)


def submission_moderation(
    scorer: SentimentScorer,
    outputs: ModerationOutputs,
    threshold: float = alerts.MOSTLY_NEGATIVE_THRESHOLD,
) -> ModerationJob:
    """Build a job that stores every submission and alerts on mostly negative discussions."""
    moderate = partial(moderate_submissions, scorer=scorer)
    rules = [alerts.negative_submission_rule(threshold)]
    return ModerationJob("submissions", SUBMISSIONS, moderate, rules, outputs)
