"""Community averages over the comment log: all-time, windowed, hourly and trailing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import averages
from tonewatch.operators.dashboard import read_panel_points
from tonewatch.plans.inputs import QueryInputs
from tonewatch.schemas import AVG_FIELDS, SNAPSHOT_KEY
from tonewatch.sources.store import averages_table, new_batch_name
from tonewatch.sources.topics import FolderTopics
from tonewatch.streaming import averages as streams
from tonewatch.streaming.applications import Site
from tonewatch.workspace import new_scratch_path


def community_sentiment_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time average upvotes and sentiment per community in one scan and one shuffle."""
    inputs = QueryInputs(spark, data_dir)
    scored_df = averages.score_community_comments(
        inputs.messages("comment_messages"), inputs.scorer
    )
    return averages.community_averages(scored_df)


def community_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream comments into running averages and return the latest stored row per community."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "running-averages"))
    source = inputs.topics("comment_messages")
    table = layout.averages
    query = streams.start_running_averages(
        spark, source, inputs.scorer, table, layout.schedule()
    )
    query.awaitTermination()
    return streams.get_latest_averages(table.read(spark))


def running_average_history(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Backfill and upsert the running-average snapshots that a two-minute trigger would produce."""
    inputs = QueryInputs(spark, data_dir)
    scored_df = averages.score_community_comments(
        inputs.messages("comment_messages"), inputs.scorer
    )
    table = averages_table(table_path or new_scratch_path(spark, "average-history"))
    table.write(
        averages.with_snapshot_uuid(averages.average_history(scored_df)),
        new_batch_name("history"),
    )
    return table.read(spark).select(*SNAPSHOT_KEY, "n_messages", *AVG_FIELDS)


def comments_to_dashboard(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream comments in time order into the averages table and read the panel data from it."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "dashboard"))
    source = _time_ordered_topics(inputs, layout, files_per_batch)
    table = layout.averages
    query = streams.start_average_history(
        spark, source, inputs.scorer, table, layout.schedule()
    )
    query.awaitTermination()
    return read_panel_points(table, inputs.table("communities"))


def stream_window_averages(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream comments into per-community averages over closed two-minute arrival-time windows."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "window-averages"))
    source = _time_ordered_topics(inputs, layout, files_per_batch)
    table = streams.window_table(f"{layout.root}/windows")
    query = streams.start_window_averages(
        spark, source, inputs.scorer, table, layout.schedule()
    )
    query.awaitTermination()
    return table.read(spark)


def stream_event_time_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream comments into hourly event-time averages per community, including late arrivals."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "hourly-averages"))
    source = inputs.topics("comment_messages")
    table = streams.hourly_table(f"{layout.root}/hours")
    streams.start_hourly_averages(
        spark, source, inputs.scorer, table, layout.quarantine, layout.schedule()
    ).awaitTermination()
    return table.read(spark)


def stream_trailing_negative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream comments into each community's negative share over six-hour sliding windows."""
    inputs = QueryInputs(spark, data_dir)
    layout = Site(new_scratch_path(spark, "negative-share"))
    source = inputs.topics("comment_messages")
    table = streams.negative_share_table(f"{layout.root}/windows")
    query = streams.start_negative_share(
        spark, source, inputs.scorer, table, layout.schedule()
    )
    query.awaitTermination()
    return table.read(spark)


def _time_ordered_topics(
    inputs: QueryInputs, site: Site, files_per_batch: int | None
) -> FolderTopics:
    """Rewrite the comment log as time-ordered files, since the source files are unordered."""
    ordered_topics = inputs.topics("comment_messages").in_order_of_sending(
        inputs.spark, f"{site.root}/log"
    )
    rate_limit_options = (
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    )
    return replace(ordered_topics, options=rate_limit_options)
