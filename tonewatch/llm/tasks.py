"""How the operators run numpy code in Spark's tasks: on slices of bounded size."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tonewatch.llm.frames import unique_column_name
from tonewatch.schemas import to_ddl

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# Working arrays are some thirty times the size of their text. These still fit a core's cache.
SLICE_BYTES = 256 * 2**10

# Spark's own bound on Arrow batches suits short rows. A batch of documents is copied several times,
# all outside the heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def slice_batch(batch: Batch, max_bytes: int = SLICE_BYTES) -> Iterator[Batch]:
    """All rows of a batch in slices of at most ``max_bytes``. A larger row comes alone, whole."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slice_batch(batch[: len(batch) // 2], max_bytes)
        yield from slice_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def with_batch_columns(
    rows: DataFrame,
    source: Column | str,
    function: Callable[[pa.Array], Sequence],
    fields: Mapping[str, str],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns ``fields``, for which ``function`` gives one array each, without a shuffle.

    The function is broadcast with the model that it is bound to, whose size the caller has to
    bound. It is marked non-deterministic only so that a filter on a result never runs it twice.
    """
    _ensure_batch_size_limit(rows.sparkSession)
    schema = StructType.fromDDL(to_ddl(fields))
    result_type = to_arrow_type(schema)
    shipped = rows.sparkSession.sparkContext.broadcast(cloudpickle.dumps(function))

    def on_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = pickle.loads(shipped.value)
        for batch in batches:
            for values in slice_batch(batch, max_bytes):
                yield pa.StructArray.from_arrays(compute(values), schema.names).cast(
                    result_type
                )

    on_slices.__name__ = function.__name__
    packed = unique_column_name(rows, "results")
    rows = rows.withColumn(
        packed, F.arrow_udf(on_slices, schema).asNondeterministic()(source)
    )
    return rows.withColumns({name: F.col(packed)[name] for name in fields}).drop(packed)


def aggregate_to_array(
    rows: DataFrame,
    size: int,
    fill: Callable[[np.ndarray, pa.RecordBatch], None],
    combine: Callable[[str], Column] = F.sum,
) -> np.ndarray:
    """Reduce all rows to a table of ``size`` integers.

    Every task has ``fill`` enter its rows into a table of zeros. The tasks' tables are combined
    cell by cell on the cluster, so only one table is collected however many tasks there are.
    """

    def filled_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.int64)
        for batch in batches:
            for part in slice_batch(batch):
                fill(table, part)
        cells = np.flatnonzero(table)
        yield pa.record_batch({"cell": cells, "value": table[cells]})

    _ensure_batch_size_limit(rows.sparkSession)
    partial = rows.mapInArrow(filled_cells, "cell bigint, value bigint")
    combined = partial.groupBy("cell").agg(combine("value").alias("value")).toArrow()
    whole = np.zeros(size, np.int64)
    whole[combined["cell"].to_numpy()] = combined["value"].to_numpy()
    return whole


def _ensure_batch_size_limit(spark: SparkSession) -> None:
    """Unless the session has a bound of its own, set one for good, since results are lazy."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
