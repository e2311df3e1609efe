"""Helpers that tune how Spark executes a plan without changing its result."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

_FULL_SPLIT_BYTES = 128 * 2**20


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often downstream filters reference it.

    Predicate pushdown inlines a projection's expressions into the filter. Spark cannot do that
    with the output of ``explode``, so it acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether most of a scan's rows would be processed by only a few of the cluster's cores.

    This happens when the scan has few partitions. It also happens when many files hold little data,
    because Spark then packs all of the largest files into one partition.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions <= 2 * n_cores:
        return 2 * n_partitions <= n_cores
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) < n_cores * _FULL_SPLIT_BYTES


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan across all cores if it would otherwise leave some idle.

    Parsing and cleaning text costs far more than shuffling it, so this pays off for small inputs.
    Large inputs are returned unchanged. ``partition_cols`` should form a nearly unique key.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, *partition_cols) if has_low_parallelism(df) else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    The actions inherit the caller's job group. The first failure is raised after all have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
