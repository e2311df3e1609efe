"""Output tables with idempotent batch writes, so a retried batch creates no duplicates."""

import uuid
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.time import DAY
from tonewatch.operators.ranking import get_max_timestamp, latest_per_key
from tonewatch.schemas import (
    POST_KEY,
    POST_VERSION_FIELDS,
    QUARANTINE_SCHEMA,
    SNAPSHOT_KEY,
    STORED_COMMENT_SCHEMA,
    STORED_SNAPSHOT_SCHEMA,
    STORED_SUBMISSION_SCHEMA,
    Schema,
    to_ddl,
)
from tonewatch.session import TIMESTAMP_PUSHDOWN_CONF, defaults_while
from tonewatch.sources.folders import (
    list_child_names,
    exists,
    new_hidden_path,
    make_folder,
    rename,
)
from tonewatch.workspace import cached

CONNECTOR_SCHEME = "connector:"

# UUIDs are random, so min/max statistics cannot prune row groups. Use a Bloom filter instead.
UUID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#uuid": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

_VERSION_COLUMNS = (*POST_VERSION_FIELDS, "n_messages")


class Table(Protocol):
    """A sink for a job's output batches."""

    def write(self, rows: DataFrame, batch: str) -> None:
        """Write ``rows``. A retried batch must have the same name and the same rows."""


def has_rows(rows: DataFrame, count: int | None = None) -> bool:
    """Return whether ``rows`` is non-empty. Triggers a Spark job unless ``count`` is given."""
    return not rows.isEmpty() if count is None else count > 0


def write_if_any(
    table: Table, rows: DataFrame, batch: str, count: int | None = None
) -> None:
    """Write ``rows`` only if non-empty, to avoid empty files. The input should be cached."""
    if has_rows(rows, count):
        table.write(rows, batch)


def stream_batch_name(stream_id: str, batch_id: int) -> str:
    """Return the batch name for a stream's micro-batch."""
    return f"{stream_id}-{batch_id:010d}"


def new_batch_name(prefix: str) -> str:
    """Generate a unique batch name for a non-streaming write."""
    return f"{prefix}-{uuid.uuid4().hex}"


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Write a batch to its own directory under ``path``, unless that directory already exists.

    Output is staged in a hidden directory and then renamed, so readers never see a partial write.
    A retried batch is still evaluated, because that is when a streaming query commits its state.
    """
    spark = rows.sparkSession
    batch_dir = f"{path}/batch={batch}"
    if exists(spark, batch_dir):
        rows.write.format("noop").mode("append").save()
    else:
        staging_dir = new_hidden_path(path, "attempt")
        rows.write.parquet(staging_dir)
        rename(spark, staging_dir, batch_dir)


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_columns = (
        F.lit(None).cast(sql_type).alias(name) for name, sql_type in schema.items()
    )
    return spark.range(0).select(*null_columns).limit(0)


def read_batches(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read all batches under ``path``, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(to_ddl(schema))
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table."""

    path: str
    schema: Schema

    def write(self, rows: DataFrame, batch: str) -> None:
        """Append one batch."""
        write_batch(rows.select(*self.schema), self.path, batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows written so far."""
        return read_batches(spark, self.path, self.schema)

    def read_previous(self, spark: SparkSession, batch: str) -> DataFrame:
        """Read the micro-batch that precedes ``batch`` in the same stream, if there is one."""
        stream_id, _, batch_id = batch.rpartition("-")
        previous_batch = stream_batch_name(stream_id, int(batch_id) - 1)
        return read_batches(spark, f"{self.path}/batch={previous_batch}", self.schema)

    def follow(self, spark: SparkSession) -> DataFrame:
        """Read the table as a stream. A written batch is never split across micro-batches."""
        make_folder(spark, self.path)
        reader = spark.readStream.schema(to_ddl(self.schema)).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.path)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table, upserted by ``key`` and stored as ``day=<n>/batch=<name>``.

    The current row for a key has the highest ``version``, with ties going to the latest write.
    Writes only append, so their cost does not grow with the table; reads deduplicate by key.

    ``day`` is the key's timestamp in days since the Unix epoch, so a time-range read lists only the
    matching partitions. Files are sorted by key and have a Bloom filter on ``uuid``, and filters on
    either are pushed down to the scan.
    """

    path: str
    schema: Schema
    key: Sequence[str]
    version: Sequence[str] = ()

    def write(self, rows: DataFrame, batch: str) -> None:
        """Upsert one batch. A retry adds only the day partitions that are not yet committed."""
        spark = rows.sparkSession
        staging_dir = new_hidden_path(f"{self.path}/_attempts", batch)
        metadata_columns = F.current_timestamp().alias("written_at"), self._day.alias(
            "day"
        )
        sorted_df = sort_for_storage(
            rows.select(*self.schema, *metadata_columns), self.key, "day"
        )
        with defaults_while(spark, TIMESTAMP_PUSHDOWN_CONF):
            sorted_df.write.options(**UUID_BLOOM_FILTER_OPTIONS).partitionBy(
                "day"
            ).parquet(staging_dir)
        for partition in list_child_names(spark, staging_dir):
            if not exists(spark, batch_dir := f"{self.path}/{partition}/batch={batch}"):
                make_folder(spark, f"{self.path}/{partition}")
                rename(spark, f"{staging_dir}/{partition}", batch_dir)

    def read(
        self, spark: SparkSession, beside: "KeyedTable | None" = None
    ) -> DataFrame:
        """Read the current row for each key, optionally unioned with the table ``beside``.

        Both tables must have the same version columns. The union is deduplicated by UUID alone,
        which is derived from a row's table and key, so a later join on UUID needs no second
        shuffle. Columns missing from either table are filled with nulls.
        """
        versions_df = self._versions(spark)
        if beside is None:
            return self._current(versions_df)
        union_df = versions_df.unionByName(
            beside._versions(spark), allowMissingColumns=True
        )
        return replace(
            self, schema={**self.schema, **beside.schema}, key=["uuid"]
        )._current(union_df)

    def without_uuid(self) -> "KeyedTable":
        """Return the table without ``uuid``. Spark cannot prune a column used for deduplication."""
        schema = {
            name: sql_type for name, sql_type in self.schema.items() if name != "uuid"
        }
        return replace(self, schema=schema)

    def read_between(
        self, spark: SparkSession, start: datetime, end: datetime
    ) -> DataFrame:
        """Read the current rows with a key timestamp from ``start`` to ``end``, inclusive."""
        first_day, last_day = (int(bound.timestamp() // DAY) for bound in (start, end))
        current_df = self._current(
            self._versions(spark, range(first_day, last_day + 1))
        )
        return current_df.filter(F.col(self.key[-1]).between(start, end))

    def read_before(self, rows: DataFrame, batch: str) -> DataFrame:
        """Read the current rows, ignoring ``batch``, in the day partitions touched by ``rows``."""
        days = {day for (day,) in rows.select(self._day).distinct().collect()}
        return self._current(
            self._versions(rows.sparkSession, days).filter(F.col("batch") != batch)
        )

    def newest_time(self, spark: SparkSession) -> datetime | None:
        """Return the maximum key timestamp, scanning only the latest day partition."""
        return get_max_timestamp(
            self._versions(spark, self._days(spark)[-1:]), self.key[-1]
        )

    def compact_to(self, spark: SparkSession, path: str) -> "KeyedTable":
        """Copy the current rows to a new table, range-partitioned so files have disjoint keys."""
        compacted_table = replace(self, path=path)
        clustered_df = self.read(spark).repartitionByRange(self._day, *self.key)
        compacted_table.write(clustered_df, new_batch_name("compacted"))
        return compacted_table

    @property
    def _day(self) -> Column:
        time_column = self.key[-1]
        seconds = (
            F.unix_seconds(time_column)
            if self.schema[time_column] == "timestamp"
            else F.lit(0)
        )
        return F.zeroifnull(F.floor(seconds / DAY))

    def _days(self, spark: SparkSession) -> list[int]:
        return sorted(
            int(name.removeprefix("day="))
            for name in list_child_names(spark, self.path)
        )

    def _versions(
        self, spark: SparkSession, days: Container[int] | None = None
    ) -> DataFrame:
        schema = {
            **self.schema,
            "written_at": "timestamp",
            "day": "bigint",
            "batch": "string",
        }
        selected_days = [
            day for day in self._days(spark) if days is None or day in days
        ]
        if not selected_days:
            return empty_dataframe(spark, schema)
        reader = spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/day={day}" for day in selected_days))

    def _current(self, versions_df: DataFrame) -> DataFrame:
        # The key determines the UUID. Including it lets Spark push UUID filters below the ranking.
        dedup_key = [*self.key, *(self.schema.keys() - self.key) & {"uuid"}]
        current_df = latest_per_key(
            versions_df, dedup_key, [*self.version, "written_at"]
        )
        return current_df.select(*self.schema)


@dataclass(frozen=True)
class ConnectorTable:
    """A table in an external store with native primary-key upserts, such as a wide-column database.

    The connector named by ``format`` must be on Spark's classpath, and ``options`` are passed to it
    unchanged. Such stores are last-write-wins, so for versioned rows the ``sent`` table tracks the
    latest version of each key and stale updates are skipped.
    """

    format: str
    schema: Schema
    key: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict)
    sent: KeyedTable | None = None

    def write(self, rows: DataFrame, batch: str) -> None:
        """Upsert one batch."""
        if not self.sent:
            self._send(rows)
            return
        version = F.struct(*self.sent.version)
        with cached(latest_per_key(rows, self.key, self.sent.version)) as updates_df:
            sent_df = self.sent.read_before(updates_df, batch).select(
                *self.key, version.alias("known")
            )
            is_stale = (version < F.col("known")).eqNullSafe(True)
            self._send(
                updates_df.join(sent_df, list(self.key), "left").filter(~is_stale)
            )
            self.sent.write(updates_df, batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows from the external store."""
        return (
            spark.read.format(self.format)
            .options(**self.options)
            .load()
            .select(*self.schema)
        )

    def read_between(
        self, spark: SparkSession, start: datetime, end: datetime
    ) -> DataFrame:
        """Read the rows with a key timestamp from ``start`` to ``end``, inclusive."""
        return self.read(spark).filter(F.col(self.key[-1]).between(start, end))

    def newest_time(self, spark: SparkSession) -> datetime | None:
        """Return the maximum key timestamp."""
        return get_max_timestamp(self.read(spark), self.key[-1])

    def _send(self, rows: DataFrame) -> None:
        writer = rows.select(*self.schema).write.format(self.format)
        writer.options(**self.options).mode("append").save()


StoredTable = KeyedTable | ConnectorTable


def open_table(uri: str, like: KeyedTable) -> StoredTable:
    """Open a table modeled on ``like``, at a directory path or ``connector:<format>?<options>``.

    Columns used only for versioning are not written to an external store. Versions are tracked in
    a Parquet table next to the directory of ``like``.
    """
    if not uri.startswith(CONNECTOR_SCHEME):
        return replace(like, path=uri)
    format_name, _, query_string = uri.removeprefix(CONNECTOR_SCHEME).partition("?")
    schema = {
        column: sql_type
        for column, sql_type in like.schema.items()
        if column not in _VERSION_COLUMNS
    }
    version_schema = {
        column: like.schema[column] for column in (*like.key, *like.version)
    }
    version_table = (
        replace(like, path=f"{like.path}_versions", schema=version_schema)
        if like.version
        else None
    )
    return ConnectorTable(
        format_name, schema, like.key, dict(parse_qsl(query_string)), version_table
    )


def read_posts(
    spark: SparkSession, comments: StoredTable, submissions: StoredTable
) -> DataFrame:
    """Return the union of the current comments and submissions, for lookups by UUID."""
    if isinstance(comments, KeyedTable) and isinstance(submissions, KeyedTable):
        return comments.read(spark, beside=submissions)
    return comments.read(spark).unionByName(
        submissions.read(spark), allowMissingColumns=True
    )


def sort_for_storage(
    rows: DataFrame, key: Sequence[str], *partition_columns: str
) -> DataFrame:
    """Sort within partitions by ``partition_columns``, ``key[0]``, then other keys descending."""
    return rows.sortWithinPartitions(
        *partition_columns, key[0], *(F.desc(column) for column in key[1:])
    )


def comments_table(path: str) -> KeyedTable:
    """Return the table of moderated comments, which keeps the latest message for each."""
    return KeyedTable(
        path,
        {**POST_VERSION_FIELDS, **STORED_COMMENT_SCHEMA},
        POST_KEY,
        tuple(POST_VERSION_FIELDS),
    )


def submissions_table(path: str) -> KeyedTable:
    """Return the table of moderated submissions, which keeps the latest message for each."""
    return KeyedTable(
        path,
        {**POST_VERSION_FIELDS, **STORED_SUBMISSION_SCHEMA},
        POST_KEY,
        tuple(POST_VERSION_FIELDS),
    )


def fetched_posts_table(path: str, versions_df: DataFrame) -> KeyedTable:
    """Return a table with the schema of ``versions_df`` that keeps each post's latest fetch."""
    return KeyedTable(path, dict(versions_df.dtypes), POST_KEY, ["fetched_at"])


def averages_table(path: str) -> KeyedTable:
    """Return the table of running averages and message counts per community and refresh."""
    return KeyedTable(
        path, {**STORED_SNAPSHOT_SCHEMA, "n_messages": "bigint"}, SNAPSHOT_KEY
    )


def quarantine_table(path: str) -> AppendOnlyTable:
    """Return the table of rejected messages. To replay them, read its directory as topics."""
    return AppendOnlyTable(path, QUARANTINE_SCHEMA)
