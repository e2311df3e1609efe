"""Load and query the stored tables."""

import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.dashboard import find_by_uuid, get_latest_snapshots
from tonewatch.operators.layout import run_concurrently
from tonewatch.operators.ranking import latest_per_key
from tonewatch.plans.inputs import QueryInputs
from tonewatch.schemas import SNAPSHOT_KEY
from tonewatch.sources.catalog import CatalogNamespace
from tonewatch.streaming import dedup
from tonewatch.streaming.applications import Site
from tonewatch.workspace import new_scratch_path

NIL_UUID = str(uuid.UUID(int=0))


def create_and_load_store(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Create and backfill the three keyed tables in a namespace, and return per-table statistics.

    ``name`` defaults to a unique name, and ``location`` to a new path in the shared scratch
    directory.
    """
    inputs = QueryInputs(spark, data_dir)
    namespace = CatalogNamespace(spark, name or f"tonewatch_{uuid.uuid4().hex}")
    namespace.create(location or new_scratch_path(spark, "store"))
    snapshots_df = latest_per_key(
        inputs.table("community_snapshots"), SNAPSHOT_KEY, ["uuid"]
    )
    dfs_by_table = {
        "comments": inputs.stored_comments(),
        "submissions": inputs.stored_submissions(),
        "subreddit_sentiment_avg": snapshots_df,
    }
    run_concurrently(
        spark, [partial(namespace.backfill, *item) for item in dfs_by_table.items()]
    )
    namespace.check_keys()
    return namespace.inventory()


def stream_dedup_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the submission topics and return the deduplicated submissions."""
    storage = Site(new_scratch_path(spark, "dedup"))
    source = QueryInputs(spark, data_dir).topics("submission_messages")
    table = dedup.deduplicated_table(f"{storage.root}/passed")
    dedup.start_submission_dedup(
        spark, source, table, storage.schedule()
    ).awaitTermination()
    return table.read(spark)


def newest_averages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most recent stored averages for each community."""
    return get_latest_snapshots(
        QueryInputs(spark, data_dir).table("community_snapshots"), k
    )


def lookup_by_uuid(
    spark: SparkSession, data_dir: str, uuids: Iterable[str] | None = None
) -> DataFrame:
    """Look up stored averages by UUID, defaulting to the minimum, maximum and nil UUIDs."""
    snapshots_df = QueryInputs(spark, data_dir).table("community_snapshots")
    if uuids is None:
        uuid_bounds = snapshots_df.agg(F.min("uuid"), F.max("uuid")).first()
        uuids = [value for value in (*uuid_bounds, NIL_UUID) if value is not None]
    return find_by_uuid(snapshots_df, uuids)
