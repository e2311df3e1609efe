"""Input tables for the training-data operators.

=============  ==========================================
documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality (1 good, 0 bad)
benchmark      item_id, text
embeddings     vec_id, embedding
conversations  conv_id, turn, role, text
=============  ==========================================
"""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.sources.tables import table_path

_MAX_REPARTITION_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named table from a data directory, keeping all columns in its files.

    A ``documents`` table stored as a single small file would be processed by one task, so it is
    repartitioned across all cores.
    """
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    if (
        table == "documents"
        and len(df.inputFiles()) == 1
        and _get_file_size(df) <= _MAX_REPARTITION_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return df


def _get_file_size(df: DataFrame) -> int:
    return max(
        (size for (size,) in df.select("_metadata.file_size").take(1)), default=0
    )
