"""Readers and writers for CSV and line-delimited JSON files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.operators.layout import repartition_small_scan
from tonewatch.operators.messages import INSPECTED_COLUMNS, inspect_comments
from tonewatch.schemas import Schema, to_ddl
from tonewatch.sources.folders import exists, new_hidden_path, rename
from tonewatch.sources.store import new_batch_name, write_batch
from tonewatch.sources.tables import TABLE_SCHEMAS
from tonewatch.workspace import materialize

# RFC 4180 quoting. A fixed line separator and no trimming let text round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with headers to a new directory. Empty strings are quoted; nulls are not."""
    rows.write.options(**CSV_OPTIONS).csv(path)


def export_texts(numbered: DataFrame, folder: str) -> None:
    """Write ``row_index`` and the cleaned ``comment`` to ``<folder>/clean_corpus/corpus=<name>``.

    A rerun replaces the previous export only after the new one is fully written. The previous
    export is kept as a hidden backup in the same directory.
    """
    spark = numbered.sparkSession
    export_path = f"{folder}/clean_corpus"
    staging_path = new_hidden_path(folder, "attempt")
    texts_df = numbered.select(
        "row_index", F.col("clean_comment").alias("comment"), "corpus"
    )
    texts_df.write.options(**CSV_OPTIONS).partitionBy("corpus").csv(staging_path)
    if exists(spark, export_path):
        rename(spark, export_path, new_hidden_path(folder, "backup"))
    rename(spark, staging_path, export_path)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, **options: str
) -> DataFrame:
    """Read CSV files written by :func:`write_csv`, preserving text exactly.

    Multiline CSV files are not splittable, so parallelism depends on the number of files.
    """
    read_options = {
        **CSV_OPTIONS,
        "multiLine": "true",
        # Spark reads a quoted empty string as null unless nullValue is set to another value.
        "nullValue": uuid.uuid4().hex,
        # This defaults to the NUL character, which would then be dropped from quoted strings.
        "charToEscapeQuoteEscaping": '"',
        **options,
    }
    return spark.read.schema(to_ddl(schema)).options(**read_options).csv(path)


def read_corpus_csv(spark: SparkSession, path: str, corpus: str) -> DataFrame:
    """Read the ``toxicity`` or ``sentiment`` corpus, converting empty comments to null.

    Columns are matched by header name and read with the corpus's declared types. If ``row_id`` is
    missing, monotonically increasing (but not consecutive) IDs are assigned in read order.
    """
    declared_schema = TABLE_SCHEMAS[f"{corpus}_corpus"]
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns or list(
        declared_schema
    )
    schema = {
        name: declared_schema.get(name, "string") for name in map(str.strip, header)
    }
    df = read_csv(
        spark, path, schema, lineSep="\r\n" if header[-1].endswith("\r") else "\n"
    )
    if "row_id" not in schema:
        df = materialize(
            df.withColumn("row_id", F.monotonically_increasing_id()), "numbered"
        )
    return df.withColumn("comment", F.nullif("comment", F.lit(""))).select(
        *declared_schema
    )


def read_comment_lines(
    spark: SparkSession, path: str, quarantine_path: str
) -> DataFrame:
    """Read comment records from line-delimited JSON files.

    Blank lines are skipped. Any other line that is not a JSON object is appended to
    ``quarantine_path`` along with its source file path.
    """
    lines_df = spark.read.text(path).select(
        F.col("value").alias("payload"), F.col("_metadata.file_path").alias("file")
    )
    parsed_df = inspect_comments(
        repartition_small_scan(lines_df.filter(F.col("payload").rlike(r"\S")))
    )
    malformed_df = parsed_df.filter(~F.col("is_object")).select(
        "file", F.col("payload").alias("line")
    )
    write_batch(malformed_df, quarantine_path, new_batch_name("load"))
    return parsed_df.filter("is_object").select(*INSPECTED_COLUMNS)
