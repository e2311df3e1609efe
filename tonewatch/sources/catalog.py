"""Expose the three keyed tables in the Spark catalog for SQL users and dashboards."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.schemas import (
    POST_KEY,
    SNAPSHOT_KEY,
    STORED_COMMENT_SCHEMA,
    STORED_SNAPSHOT_SCHEMA,
    STORED_SUBMISSION_SCHEMA,
    to_ddl,
)
from tonewatch.sources.store import UUID_BLOOM_FILTER_OPTIONS, sort_for_storage

# Schema and primary key of each table. The second key column is always a timestamp.
STORE_TABLES = {
    "comments": (STORED_COMMENT_SCHEMA, POST_KEY),
    "submissions": (STORED_SUBMISSION_SCHEMA, POST_KEY),
    "subreddit_sentiment_avg": (STORED_SNAPSHOT_SCHEMA, SNAPSHOT_KEY),
}


@dataclass(frozen=True)
class CatalogNamespace:
    """A Spark catalog namespace that contains the stored tables."""

    spark: SparkSession
    name: str

    def __post_init__(self):
        if not self.name.isidentifier():
            raise ValueError(f"not a valid name for a namespace: {self.name!r}")

    def create(self, location: str) -> None:
        """Create the namespace at ``location`` and its tables if they do not already exist."""
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION '{escaped_location}'"
        )
        options = ", ".join(
            f"'{key}' = '{value}'" for key, value in UUID_BLOOM_FILTER_OPTIONS.items()
        )
        for table, (schema, _) in STORE_TABLES.items():
            definition = f"{self._of(table)} ({to_ddl(schema)}) USING parquet OPTIONS ({options})"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {definition}")

    def backfill(self, table: str, df: DataFrame) -> None:
        """Insert only the rows whose keys are not in the table, so reruns are idempotent."""
        schema, key_cols = STORE_TABLES[table]
        new_df = df.join(self.read(table), list(key_cols), "left_anti")
        sort_for_storage(new_df.select(*schema), key_cols).write.insertInto(
            self._of(table)
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from this namespace."""
        return self.spark.table(self._of(table))

    def table_names(self) -> list[str]:
        """Return the sorted names of the non-temporary tables in this namespace."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def check_keys(self) -> None:
        """Raise ``ValueError`` if any table contains a null or duplicate key."""
        violations_df = reduce(DataFrame.union, map(self._faulty_keys, STORE_TABLES))
        violation = violations_df.first()
        if violation:
            raise ValueError(
                f"{violation.table_name} holds a null or repeated key: {violation.key}"
            )

    def inventory(self) -> DataFrame:
        """Return each stored table's column, row and community counts and latest timestamp."""
        stored_tables = [table for table in self.table_names() if table in STORE_TABLES]
        return reduce(DataFrame.union, map(self._summary, stored_tables))

    def _faulty_keys(self, table: str) -> DataFrame:
        id_col, time_col = STORE_TABLES[table][1]
        return (
            self.read(table)
            .groupBy(id_col, time_col)
            .count()
            .filter((F.col("count") > 1) | F.isnull(id_col) | F.isnull(time_col))
            .select(
                F.lit(table).alias("table_name"),
                F.to_json(F.struct(id_col, time_col)).alias("key"),
            )
        )

    def _summary(self, table: str) -> DataFrame:
        df = self.read(table)
        _, time_col = STORE_TABLES[table][1]
        return df.agg(
            F.lit(table).alias("table_name"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count("*").alias("n_rows"),
            F.count_distinct("subreddit").alias("n_communities"),
            F.max(time_col).alias("newest"),
        )

    def _of(self, table: str) -> str:
        return f"{self.name}.{table}"
