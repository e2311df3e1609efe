"""Batch commands: training, dashboards, loading, table maintenance and predefined queries."""

import inspect
import json
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tonewatch.cli.options import (
    FEED_OPTION,
    FETCHED_OPTION,
    CommandRegistry,
    Option,
    UsageError,
    instant,
    key_value_option,
)
from tonewatch.models.classifier import N_FEATURES
from tonewatch.models.training import SENTIMENT, TOXICITY, TrainingRun
from tonewatch.operators import publishing
from tonewatch.operators.alerts import select_posts_for_review, trace_alerts
from tonewatch.operators.dashboard import (
    METRICS,
    PANEL_GROUPS,
    find_by_uuid,
    legend_means,
    read_panel_points,
)
from tonewatch.operators.merge import merge_into
from tonewatch.operators.splits import SPLIT_SEED
from tonewatch.operators.stop_words import StopWords
from tonewatch.plans import (
    averages,
    corpus,
    dashboard,
    insights,
    messages,
    models,
    moderation,
    scoring,
    store,
)
from tonewatch.sources.files import read_comment_lines, read_corpus_csv
from tonewatch.sources.store import (
    averages_table,
    comments_table,
    fetched_posts_table,
    open_table,
    read_posts,
    submissions_table,
)
from tonewatch.sources.tables import read_with_table_schema
from tonewatch.sources.topics import FolderTopics

COMMANDS = CommandRegistry()

_TASKS = {task.name: task for task in (TOXICITY, SENTIMENT)}
_TABLES = {
    "comments": comments_table,
    "submissions": submissions_table,
    "averages": averages_table,
}
_VERSIONS = {
    "comments": publishing.comment_versions,
    "submissions": publishing.submission_versions,
}
_QUERY_MODULES = (
    messages,
    scoring,
    moderation,
    averages,
    store,
    dashboard,
    insights,
    corpus,
    models,
)
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}

_OUTPUT_OPTION = Option(
    "--output", "a new folder for the result as Parquet; else its start is printed"
)


@COMMANDS.taking(
    Option("task", "the classifier to train", choices=_TASKS),
    Option("--corpus", "the labelled texts", required=True),
    Option(
        "--format",
        "the corpus's file format",
        choices=("parquet", "csv"),
        default="parquet",
    ),
    Option("--stop-words", "the Parquet table of stop words", required=True),
    Option(
        "--output",
        "a new folder for the model, the splits and the reports",
        required=True,
    ),
    Option("--seed", "the seed of the split", type=int, default=SPLIT_SEED),
    Option(
        "--epochs",
        "train a logistic regression this long, and keep its best epoch",
        type=int,
    ),
    Option(
        "--features",
        "how many features the terms are hashed to",
        type=int,
        default=N_FEATURES,
    ),
)
def train(spark: SparkSession, given: Namespace) -> None:
    """Clean, profile and split a labelled corpus, then train, evaluate and save a classifier."""
    if given.format == "csv":
        corpus_df = read_corpus_csv(spark, given.corpus, given.task)
    else:
        corpus_df = read_with_table_schema(spark, given.corpus, f"{given.task}_corpus")
    stop_words = StopWords(
        read_with_table_schema(spark, given.stop_words, "stop_words")
    )
    run_args = given.output, given.seed, given.features
    run = TrainingRun(_TASKS[given.task], corpus_df, stop_words, *run_args)
    run.run(given.epochs)
    run.evaluation().show()


@COMMANDS.taking(
    Option(
        "--averages",
        "the stored averages: a folder, or connector:FORMAT?...",
        required=True,
    ),
    Option(
        "--communities",
        "the Parquet table of communities and their groups",
        required=True,
    ),
    Option(
        "--start", "where the range starts; else six hours before its end", type=instant
    ),
    Option("--end", "where the range ends; else at the newest average", type=instant),
    Option(
        "--metrics", "one panel for each", nargs="+", choices=METRICS, default=METRICS
    ),
    Option(
        "--groups", "the groups of communities to show", nargs="+", default=PANEL_GROUPS
    ),
    Option(
        "--legend", "give each line's mean instead of its points", action="store_true"
    ),
    _OUTPUT_OPTION,
)
def panels(spark: SparkSession, given: Namespace) -> None:
    """Output the data points for the dashboard panels."""
    table = open_table(given.averages, like=averages_table(given.averages))
    communities_df = read_with_table_schema(spark, given.communities, "communities")
    filters = given.start, given.end, given.metrics, given.groups
    points_df = read_panel_points(table, communities_df, *filters)
    _deliver(legend_means(points_df) if given.legend else points_df, given.output)


@COMMANDS.taking(
    Option(
        "--comments",
        "the stored comments: a folder, or connector:FORMAT?...",
        required=True,
    ),
    Option("--submissions", "the stored submissions, likewise", required=True),
    Option("--alerts", "the folder of alert topics, all of whose alerts are traced"),
    Option("--uuids", "the keys of single alerts, instead of --alerts", nargs="+"),
    _OUTPUT_OPTION,
)
def trace(spark: SparkSession, given: Namespace) -> None:
    """Look up the current version of each post referenced by an alert."""
    if bool(given.alerts) == bool(given.uuids):
        raise UsageError("give either --alerts or --uuids")
    addresses = {comments_table: given.comments, submissions_table: given.submissions}
    tables = [
        open_table(address, table_factory(address))
        for table_factory, address in addresses.items()
    ]
    posts_df = read_posts(spark, *tables)
    if given.uuids:
        _deliver(
            find_by_uuid(select_posts_for_review(posts_df), given.uuids), given.output
        )
    else:
        _deliver(
            trace_alerts(FolderTopics(given.alerts).read(spark), posts_df), given.output
        )


@COMMANDS.taking(
    Option("--files", "the files with one JSON comment per line", required=True),
    Option("--quarantine", "the folder for lines that cannot be read", required=True),
    _OUTPUT_OPTION,
)
def load_comments(spark: SparkSession, given: Namespace) -> None:
    """Load comment records from line-delimited JSON files."""
    _deliver(read_comment_lines(spark, given.files, given.quarantine), given.output)


@COMMANDS.taking(
    FEED_OPTION,
    FETCHED_OPTION,
    Option("--table", "the keyed table's folder", required=True),
)
def merge_fetches(spark: SparkSession, given: Namespace) -> None:
    """Upsert fetched posts into a table, keeping the latest fetch of each post."""
    updates_df = _VERSIONS[given.feed](
        read_with_table_schema(spark, given.fetched, f"api_{given.feed}")
    )
    merge_into(fetched_posts_table(given.table, updates_df), updates_df).groupBy(
        "action"
    ).count().show()


@COMMANDS.taking(
    Option("--data", "the folder of input tables", required=True),
    Option("--namespace", "the namespace in the session's catalog", required=True),
    Option("--location", "the folder for its tables", required=True),
)
def create_store(spark: SparkSession, given: Namespace) -> None:
    """Create the three stored tables in the catalog, backfill them, and list them."""
    tables_df = store.create_and_load_store(
        spark, given.data, given.namespace, given.location
    )
    tables_df.show(truncate=False)


@COMMANDS.taking(
    Option("kind", "what the table holds", choices=_TABLES),
    Option("--table", "the table's folder", required=True),
    Option("--output", "the folder for the compacted table", required=True),
)
def compact(spark: SparkSession, given: Namespace) -> None:
    """Write a compacted copy of a stored table, dropping superseded row versions."""
    _TABLES[given.kind](given.table).compact_to(spark, given.output)


@COMMANDS.taking(
    Option("name", "one of: %(choices)s", choices=QUERIES, metavar="NAME"),
    Option("--data", "the folder of input tables", required=True),
    key_value_option(
        "--option", "an option of the query, with a value in JSON or as plain text"
    ),
    _OUTPUT_OPTION,
)
def query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    query_fn = QUERIES[given.name]
    options = {key: _value(raw_value) for key, raw_value in given.option}
    try:
        inspect.signature(query_fn).bind(spark, given.data, **options)
    except TypeError as error:
        raise UsageError(f"{given.name} {error}") from error
    _deliver(query_fn(spark, given.data, **options), given.output)


def _value(raw_value: str):
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value


def _deliver(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)
