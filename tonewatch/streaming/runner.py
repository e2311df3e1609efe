"""Start, checkpoint and await streaming queries."""

import math
import time
import zlib
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonewatch.schemas import Schema
from tonewatch.session import defaults_while, state_partition_conf
from tonewatch.sources.store import AppendOnlyTable, stream_batch_name

_POLL_SECONDS = 1
_DOWNSTREAM_TRIGGER_INTERVAL = "100 milliseconds"


@dataclass(frozen=True)
class Schedule:
    """A job's checkpoint location and trigger interval.

    With an ``interval`` such as ``"2 minutes"``, the job keeps running. Without one, it processes
    the available data and terminates; the next run with the same ``checkpoint`` resumes from there.
    """

    checkpoint: str
    interval: str | None = None

    def log(self, name: str, schema: Schema) -> AppendOnlyTable:
        """Return a table stored under the checkpoint, e.g. to stage data between queries."""
        return AppendOnlyTable(f"{self.checkpoint}/{name}", schema)

    def following(self) -> "Schedule":
        """Return the schedule for the downstream query of a :class:`ChainedQuery`.

        It always has an interval, so the downstream query runs as long as the upstream one.
        """
        return (
            self
            if self.interval
            else replace(self, interval=_DOWNSTREAM_TRIGGER_INTERVAL)
        )

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query that checkpoints to the subfolder ``name`` of ``checkpoint``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.queryName(f"{name}_{zlib.crc32(self.checkpoint.encode()):08x}")
            .option("checkpointLocation", f"{self.checkpoint}/{name}")
            .trigger(**trigger)
            .start()
        )

    def start_batches(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its name.

        A replayed batch keeps its name. The name includes the query ID from the checkpoint, so a
        job with a new checkpoint is never mistaken for a replay. ``settings`` are defaults for the
        query and apply only to keys that the session has not set.
        """

        def write_named_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, stream_batch_name(query_id, batch_id))

        spark = stream.sparkSession
        with defaults_while(spark, {**state_partition_conf(spark), **(settings or {})}):
            return self.start(
                name,
                stream.writeStream.outputMode(output_mode).foreachBatch(
                    write_named_batch
                ),
            )


class ChainedQuery:
    """Two queries linked by a staging table, awaited and stopped together.

    ``foreachBatch`` allows arbitrary joins and multiple sinks, but Spark cannot continue streaming
    from it. The upstream query (``leader``) therefore writes a table that the downstream query
    (``follower``) reads. The downstream query keeps pace, so both have similar batch sizes.
    """

    def __init__(
        self, upstream: "Stream", start_downstream: Callable[[], StreamingQuery]
    ):
        self.leader = upstream
        with ExitStack() as on_failure:
            on_failure.callback(upstream.stop)
            self.follower = start_downstream()
            on_failure.pop_all()

    def awaitTermination(self, timeout: int | None = None) -> bool:
        """Wait until the upstream query has terminated and the downstream query has caught up.

        Return ``False`` if ``timeout`` seconds elapse first. If either query fails, stop the other
        and raise the error.
        """
        with ExitStack() as cleanup:
            cleanup.callback(self.stop)
            deadline = time.monotonic() + (timeout or math.inf)
            while (
                not self.leader.awaitTermination(_POLL_SECONDS)
                and self.follower.isActive
            ):
                if time.monotonic() >= deadline:
                    cleanup.pop_all()
                    return False
            self.follower.processAllAvailable()
        return True

    def stop(self) -> None:
        """Stop both queries."""
        self.leader.stop()
        self.follower.stop()


Stream = StreamingQuery | ChainedQuery


def await_all(queries: Iterable[Stream]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``queries`` may start them lazily; a failure to start one also stops those already running.
    """
    running: list[Stream] = []
    try:
        running.extend(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
