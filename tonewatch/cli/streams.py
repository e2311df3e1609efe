"""CLI commands for the streaming jobs. Each resumes from its checkpoint under ``--output``."""

import smtplib
from argparse import Namespace
from collections.abc import Iterator

from pyspark.sql import SparkSession

from tonewatch.cli.options import (
    FEED_OPTION,
    FEEDS,
    FETCHED_OPTION,
    CommandRegistry,
    Option,
    UsageError,
    read_secret,
    key_value_option,
)
from tonewatch.models.classifier import TextClassifier
from tonewatch.models.pretrained import OnnxToxicityModel, RemoteToxicityModel
from tonewatch.operators.alerts import (
    MOSTLY_NEGATIVE_THRESHOLD,
    NEGATIVE_THRESHOLD,
    REPORT_INTERVAL_SECONDS,
)
from tonewatch.operators.averages import LATE_AFTER_SECONDS
from tonewatch.operators.sentiment import SentimentScorer
from tonewatch.operators.stop_words import StopWords
from tonewatch.operators.toxicity import ToxicityCheck, ToxicityModel, flag_nothing
from tonewatch.sources.mail import MailServer
from tonewatch.sources.store import KeyedTable, Table, open_table
from tonewatch.sources.tables import read_with_table_schema
from tonewatch.sources.topics import Topics, open_topics
from tonewatch.streaming import averages, dedup, publishing, replies, reports, toxicity
from tonewatch.streaming.applications import (
    Site,
    run_comment_application,
    run_whole_chain,
)
from tonewatch.streaming.discussions import discussion_table, start_live_discussions
from tonewatch.streaming.intake import IngestionJob
from tonewatch.streaming.mailing import MailJob, outbox_table
from tonewatch.streaming.moderation import (
    ModerationJob,
    ModerationOutputs,
    comment_moderation,
    comment_moderation_by_replies,
    submission_moderation,
)
from tonewatch.streaming.runner import Schedule, Stream, await_all

COMMANDS = CommandRegistry()

_DEFAULT_TRIGGER_INTERVAL = "10 seconds"
_TOPIC_ADDRESS_HELP = "a folder, or kafka://HOST:PORT"
_TABLE_ADDRESS_HELP = "a folder, or connector:FORMAT?OPTION=VALUE&..."

_RUN_OPTIONS = (
    Option("--output", "the folder for the job's outputs and progress", required=True),
    Option("--once", "work off what has arrived, then end", action="store_true"),
    Option(
        "--interval",
        "how often to run, such as '30 seconds'; each job has a fitting default",
    ),
    key_value_option(
        "--topic-option", "an option for the Kafka connector or the file source"
    ),
)
_READ_OPTIONS = (
    Option(
        "--from-latest",
        "at the first start, skip what has arrived",
        action="store_true",
    ),
    Option(
        "--tolerate-loss", "go on if unread messages have expired", action="store_true"
    ),
    *_RUN_OPTIONS,
)
_CONSUMER_OPTIONS = (
    Option("--topics", f"the topics to read: {_TOPIC_ADDRESS_HELP}", required=True),
    *_READ_OPTIONS,
)
_DUAL_CONSUMER_OPTIONS = (
    Option("--comments", f"the comment topics: {_TOPIC_ADDRESS_HELP}", required=True),
    Option(
        "--submissions", f"the submission topics: {_TOPIC_ADDRESS_HELP}", required=True
    ),
    *_READ_OPTIONS,
)
_NEGATIVE_THRESHOLD_OPTION = Option(
    "--threshold",
    "the negative rate that is too high",
    type=float,
    default=MOSTLY_NEGATIVE_THRESHOLD,
)
_LEXICON_OPTION = Option("--lexicon", "the Parquet table of rated words", required=True)
_ALERTS_OPTION = Option(
    "--alerts", f"where alerts go instead of --output: {_TOPIC_ADDRESS_HELP}"
)
_TABLE_OPTION = Option(
    "--table", f"where posts go instead of --output: {_TABLE_ADDRESS_HELP}"
)
_AVERAGES_OPTION = Option(
    "--averages", f"where averages go instead of --output: {_TABLE_ADDRESS_HELP}"
)
_REFRESH_OPTION = Option(
    "--refresh", "how often averages are stored", default=averages.REFRESH_INTERVAL
)
_PERIOD_OPTION = Option(
    "--period",
    "the seconds that one report covers",
    type=int,
    default=REPORT_INTERVAL_SECONDS,
)
_MAX_DISORDER_OPTION = Option(
    "--max-disorder",
    "bound the state: messages are read at most this many seconds out of order",
    type=int,
)
_MODEL_OPTIONS = (
    Option("--model", "the folder of a classifier saved by the command train"),
    Option("--onnx-model", "a folder with a pretrained model.onnx and tokenizer.json"),
    Option("--service-url", "the address of a toxicity service to call"),
    Option("--service-token-file", "a local file with the service's bearer token"),
    Option("--stop-words", "the Parquet table of stop words, needed with any model"),
)
_COMMENT_MODERATION_OPTIONS = (
    *_CONSUMER_OPTIONS,
    _LEXICON_OPTION,
    _ALERTS_OPTION,
    _TABLE_OPTION,
    Option(
        "--threshold",
        "alert below this compound score",
        type=float,
        default=NEGATIVE_THRESHOLD,
    ),
    Option("--replies", "the Parquet folder of a toxicity service's stored replies"),
    Option(
        "--reply-wait", "seconds to wait for a reply; by default for good", type=int
    ),
    *_MODEL_OPTIONS,
)


@COMMANDS.taking(
    FEED_OPTION,
    FETCHED_OPTION,
    Option("--topics", f"where messages go instead of --output: {_TOPIC_ADDRESS_HELP}"),
    *_RUN_OPTIONS,
)
def publish(spark: SparkSession, given: Namespace) -> None:
    """Publish fetched posts as JSON messages, each to its community's topic."""
    layout = Site(given.output)
    feed = FEEDS[given.feed]
    topics = _open_topics(given, given.topics) if given.topics else layout.topics(feed)
    skipped = layout.skipped(feed)
    schedule = _build_schedule(given)
    await_all(
        publishing.start_publisher(
            spark, feed, given.fetched, topics, skipped, schedule
        )
    )


@COMMANDS.taking(
    *_CONSUMER_OPTIONS,
    Option("--topic", "the name of the comment topic", required=True),
    Option(
        "--console", "also print the start of every micro-batch", action="store_true"
    ),
    Option(
        "--rows", "how many messages to print per micro-batch", type=int, default=20
    ),
)
def replay(spark: SparkSession, given: Namespace) -> None:
    """Replay one comment topic, writing each raw message with its parsed fields."""
    replay_df = publishing.read_replay_stream(
        spark, _open_source_topics(spark, given), given.topic
    )

    def start_streams() -> Iterator[Stream]:
        yield publishing.start_replay(
            replay_df, _build_schedule(given), f"{given.output}/replayed"
        )
        if given.console:
            yield publishing.start_console_sink(
                replay_df, _build_schedule(given), given.rows
            )

    await_all(start_streams())


@COMMANDS.taking(*_COMMENT_MODERATION_OPTIONS)
def moderate_comments(spark: SparkSession, given: Namespace) -> None:
    """Score and store comments, and alert on negative or toxic ones."""
    job = _build_comment_job(spark, given)
    job.start(
        spark, _open_source_topics(spark, given), _build_schedule(given)
    ).awaitTermination()


@COMMANDS.taking(
    *_CONSUMER_OPTIONS,
    _LEXICON_OPTION,
    _AVERAGES_OPTION,
    _REFRESH_OPTION,
    Option(
        "--by-sent-at",
        "refresh by the messages' time, not by the clock",
        action="store_true",
    ),
)
def running_averages(spark: SparkSession, given: Namespace) -> None:
    """Periodically write each community's running averages of votes and sentiment."""
    start_query = (
        averages.start_average_history
        if given.by_sent_at
        else averages.start_running_averages
    )
    source = _open_source_topics(spark, given)
    table = _resolve_table(given.averages, Site(given.output).averages)
    schedule = _build_schedule(given, given.refresh)
    start_query(
        spark, source, _build_scorer(spark, given), table, schedule
    ).awaitTermination()


@COMMANDS.taking(*_COMMENT_MODERATION_OPTIONS, _AVERAGES_OPTION, _REFRESH_OPTION)
def comment_application(spark: SparkSession, given: Namespace) -> None:
    """Run moderate-comments and running-averages together, until either fails."""
    job = _build_comment_job(spark, given)
    source = _open_source_topics(spark, given)
    table = _resolve_table(given.averages, Site(given.output).averages)
    run_comment_application(
        spark, source, job, table, _build_schedule(given), given.refresh
    )


@COMMANDS.taking(
    *_CONSUMER_OPTIONS,
    _LEXICON_OPTION,
    _ALERTS_OPTION,
    _TABLE_OPTION,
    _NEGATIVE_THRESHOLD_OPTION,
)
def moderate_submissions(spark: SparkSession, given: Namespace) -> None:
    """Score and store submissions, and alert on mostly negative discussions."""
    outputs = _build_outputs(
        given, _resolve_table(given.table, Site(given.output).submissions)
    )
    job = submission_moderation(_build_scorer(spark, given), outputs, given.threshold)
    job.start(
        spark, _open_source_topics(spark, given), _build_schedule(given)
    ).awaitTermination()


@COMMANDS.taking(
    *_DUAL_CONSUMER_OPTIONS, _LEXICON_OPTION, _TABLE_OPTION, _NEGATIVE_THRESHOLD_OPTION
)
def live_discussions(spark: SparkSession, given: Namespace) -> None:
    """Keep each submission's share of negative comments current, from the live comments."""
    table = _resolve_table(given.table, discussion_table(f"{given.output}/discussions"))
    sources = _open_both_source_topics(spark, given)
    scorer = _build_scorer(spark, given)
    start_live_discussions(
        spark, *sources, scorer, table, _build_schedule(given), given.threshold
    ).awaitTermination()


@COMMANDS.taking(*_DUAL_CONSUMER_OPTIONS)
def intake(spark: SparkSession, given: Namespace) -> None:
    """Ingest comments and submissions from their topics, quarantining invalid messages."""
    jobs = (IngestionJob(feed, f"{given.output}/intake") for feed in FEEDS.values())
    sources = _open_both_source_topics(spark, given)
    schedule = _build_schedule(given)
    await_all(job.start(spark, source, schedule) for job, source in zip(jobs, sources))


@COMMANDS.taking(*_CONSUMER_OPTIONS, _ALERTS_OPTION, *_MODEL_OPTIONS)
def flag_toxic(spark: SparkSession, given: Namespace) -> None:
    """Store a model's toxicity score for every comment, and alert on the toxic ones."""
    outputs = _build_outputs(
        given, toxicity.flag_table(f"{given.output}/toxicity_flags")
    )
    job = toxicity.toxicity_flagging(_build_toxicity_check(spark, given), outputs)
    job.start(
        spark, _open_source_topics(spark, given), _build_schedule(given)
    ).awaitTermination()


@COMMANDS.taking(
    *_CONSUMER_OPTIONS,
    Option("--replies", "the Parquet folder in which replies arrive", required=True),
    Option(
        "--patience",
        "seconds to wait for a reply",
        type=int,
        default=replies.REPLY_TIMEOUT_SECONDS,
    ),
    _MAX_DISORDER_OPTION,
)
def match_replies(spark: SparkSession, given: Namespace) -> None:
    """Join comments with the toxicity service's replies, subject to a reply timeout."""
    table = replies.match_table(f"{given.output}/matched_replies")
    source = _open_source_topics(spark, given)
    schedule = _build_schedule(given)
    replies.start_reply_matching(
        spark,
        source,
        given.replies,
        table,
        schedule,
        given.patience,
        given.max_disorder,
    ).awaitTermination()


@COMMANDS.taking(
    *_CONSUMER_OPTIONS,
    Option("--remember", "forget a submission after this many seconds", type=int),
)
def dedup_submissions(spark: SparkSession, given: Namespace) -> None:
    """Deduplicate the submission stream."""
    table = dedup.deduplicated_table(f"{given.output}/passed_submissions")
    schedule = _build_schedule(given)
    source = _open_source_topics(spark, given)
    dedup.start_submission_dedup(
        spark, source, table, schedule, given.remember
    ).awaitTermination()


@COMMANDS.taking(
    *_CONSUMER_OPTIONS,
    _LEXICON_OPTION,
    Option(
        "--max-disorder",
        "seconds until a window closes",
        type=int,
        default=LATE_AFTER_SECONDS,
    ),
)
def window_averages(spark: SparkSession, given: Namespace) -> None:
    """Append each community's averages for every closed two-minute arrival-time window."""
    table = averages.window_table(f"{given.output}/window_averages")
    source = _open_source_topics(spark, given)
    scorer = _build_scorer(spark, given)
    averages.start_window_averages(
        spark, source, scorer, table, _build_schedule(given), given.max_disorder
    ).awaitTermination()


@COMMANDS.taking(*_CONSUMER_OPTIONS, _LEXICON_OPTION, _MAX_DISORDER_OPTION)
def hourly_averages(spark: SparkSession, given: Namespace) -> None:
    """Maintain each community's hourly averages by event time, updated as late comments arrive."""
    source = _open_source_topics(spark, given)
    scorer = _build_scorer(spark, given)
    schedule = _build_schedule(given)
    tables = (
        averages.hourly_table(f"{given.output}/hourly_averages"),
        Site(given.output).quarantine,
    )
    averages.start_hourly_averages(
        spark, source, scorer, *tables, schedule, given.max_disorder
    ).awaitTermination()


@COMMANDS.taking(*_CONSUMER_OPTIONS, _LEXICON_OPTION, _MAX_DISORDER_OPTION)
def negative_share(spark: SparkSession, given: Namespace) -> None:
    """Keep each community's share of negative comments over the trailing six hours."""
    table = averages.negative_share_table(f"{given.output}/negative_share")
    source = _open_source_topics(spark, given)
    scorer = _build_scorer(spark, given)
    averages.start_negative_share(
        spark, source, scorer, table, _build_schedule(given), given.max_disorder
    ).awaitTermination()


@COMMANDS.taking(*_CONSUMER_OPTIONS, _PERIOD_OPTION)
def report(spark: SparkSession, given: Namespace) -> None:
    """Collect the alert topics into one report per period, with a sheet per topic."""
    _build_report_job(given).start(
        spark, _open_source_topics(spark, given)
    ).awaitTermination()


@COMMANDS.taking(
    *_CONSUMER_OPTIONS,
    _PERIOD_OPTION,
    Option("--smtp-host", "the mail server; without one, mails go to the table outbox"),
    Option("--smtp-port", "its port for TLS", type=int, default=smtplib.SMTP_SSL_PORT),
    Option("--sender", "the address to send from, and to log in with"),
    Option("--password-file", "a local file with the sender's password"),
    Option("--recipients", "the moderators' addresses", nargs="+"),
)
def mail(spark: SparkSession, given: Namespace) -> None:
    """Write reports as the report command does, and email each one when its period closes."""
    MailJob(_build_report_job(given), _build_mail_sink(given)).run(
        spark, _open_source_topics(spark, given)
    )


@COMMANDS.taking(*_CONSUMER_OPTIONS, _PERIOD_OPTION, _MAX_DISORDER_OPTION)
def digest(spark: SparkSession, given: Namespace) -> None:
    """Maintain a summary of each alert topic per period."""
    table = reports.digest_table(f"{given.output}/digests")
    reports.start_digests(
        spark,
        _open_source_topics(spark, given),
        table,
        _build_schedule(given),
        given.period,
        given.max_disorder,
    ).awaitTermination()


@COMMANDS.taking(
    Option("--comments", "the Parquet folder of fetched comments", required=True),
    Option("--submissions", "the Parquet folder of fetched submissions", required=True),
    _LEXICON_OPTION,
    *_RUN_OPTIONS,
)
def whole_chain(spark: SparkSession, given: Namespace) -> None:
    """Run the end-to-end pipeline, from fetched posts through topics, tables and alerts to reports."""
    scorer = _build_scorer(spark, given)
    layout = Site(given.output)
    run_whole_chain(
        spark, given.comments, given.submissions, scorer, layout, _build_schedule(given)
    )


def _build_schedule(
    given: Namespace, default_interval: str = _DEFAULT_TRIGGER_INTERVAL
) -> Schedule:
    return Site(given.output).schedule(
        None if given.once else given.interval or default_interval
    )


def _open_topics(given: Namespace, address: str) -> Topics:
    return open_topics(address, dict(given.topic_option))


def _open_source_topics(
    spark: SparkSession, given: Namespace, address: str | None = None
) -> Topics:
    topics = _open_topics(given, address or given.topics)
    if given.from_latest:
        topics = topics.from_latest(spark, _build_schedule(given).checkpoint)
    return topics.tolerating_loss() if given.tolerate_loss else topics


def _open_both_source_topics(spark: SparkSession, given: Namespace) -> list[Topics]:
    return [
        _open_source_topics(spark, given, address)
        for address in (given.comments, given.submissions)
    ]


def _build_report_job(given: Namespace) -> reports.ReportJob:
    layout = Site(given.output)
    schedule = _build_schedule(given, f"{given.period} seconds")
    return reports.ReportJob(layout.reports, layout.quarantine, schedule, given.period)


def _build_scorer(spark: SparkSession, given: Namespace) -> SentimentScorer:
    return SentimentScorer(read_with_table_schema(spark, given.lexicon, "lexicon"))


def _resolve_table(address: str | None, default_table: KeyedTable) -> Table:
    return open_table(address, default_table) if address else default_table


def _build_outputs(given: Namespace, table: Table) -> ModerationOutputs:
    layout = Site(given.output)
    alerts = _open_topics(given, given.alerts) if given.alerts else layout.alerts
    return ModerationOutputs(table, alerts, layout.quarantine)


def _build_mail_sink(given: Namespace) -> Table:
    if not given.smtp_host:
        return outbox_table(f"{given.output}/outbox")
    if not (given.sender and given.recipients):
        raise UsageError("--smtp-host needs --sender and --recipients")
    password = read_secret(given.password_file)
    return MailServer(
        given.smtp_host, given.sender, given.recipients, password, given.smtp_port
    )


def _build_comment_job(spark: SparkSession, given: Namespace) -> ModerationJob:
    if given.replies and _count_model_options(given):
        raise UsageError("give either --replies or a model")
    scorer = _build_scorer(spark, given)
    outputs = _build_outputs(
        given, _resolve_table(given.table, Site(given.output).comments)
    )
    if given.replies:
        return comment_moderation_by_replies(
            scorer, outputs, given.replies, given.threshold, given.reply_wait
        )
    toxicity_check = (
        _build_toxicity_check(spark, given)
        if _count_model_options(given)
        else flag_nothing
    )
    return comment_moderation(scorer, outputs, toxicity_check, given.threshold)


def _count_model_options(given: Namespace) -> int:
    return sum(map(bool, (given.model, given.onnx_model, given.service_url)))


def _build_toxicity_check(spark: SparkSession, given: Namespace) -> ToxicityCheck:
    if _count_model_options(given) != 1 or not given.stop_words:
        raise UsageError(
            "give --stop-words and one of --model, --onnx-model and --service-url"
        )
    stop_words = StopWords(
        read_with_table_schema(spark, given.stop_words, "stop_words")
    )
    return toxicity.build_model_toxicity_check(
        spark, _load_model(spark, given), stop_words, _build_schedule(given)
    )


def _load_model(spark: SparkSession, given: Namespace) -> ToxicityModel:
    if given.model:
        return TextClassifier.load(given.model)
    if given.onnx_model:
        return OnnxToxicityModel(spark, given.onnx_model)
    token = read_secret(given.service_token_file)
    headers = {"Authorization": f"Bearer {token}"} if token else {}
    return RemoteToxicityModel(given.service_url, headers)
