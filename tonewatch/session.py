"""Default Spark configuration for these jobs. User-provided settings always take precedence."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore"

# For streams with per-post state. RocksDB keeps state on disk, so it can exceed the executor heap,
# and changelog checkpointing saves only the changes.
LARGE_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# For streams that pass full messages through pandas. A Python worker holds several copies of each
# Arrow batch and does not release that memory afterwards.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}

# For writes to thousands of directories. File count dominates the cost, so adaptive execution must
# not coalesce small partitions into a single task.
MANY_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# For tables filtered by time. Spark's default Parquet timestamp type (INT96) has no statistics for
# data skipping.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# For DataFrames cached for a single micro-batch, where compression is not worth the overhead.
UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

# For joins with skewed keys: split skewed partitions even if that requires an extra shuffle.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def state_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Return the shuffle partition setting for stateful streams.

    The number of state partitions is fixed when a stream first starts. Every partition is
    checkpointed in every micro-batch, so one per core is best. A cluster may still be scaling up
    at that point, so it gets at least the session's current number of shuffle partitions.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    return {
        _SHUFFLE_PARTITIONS: str(
            num_cores if is_local(spark) else max(num_cores, num_partitions)
        )
    }


def file_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return a setting that caps file listing parallelism, avoiding one task per directory."""
    num_tasks = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


@contextmanager
def defaults_while(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session.

    A stream started inside the block copies the session configuration, so it keeps these settings
    after the block exits.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
