"""Convert raw documents to training tokens in five stages, checkpointing each to Parquet.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return the retained documents with their input columns, regardless of column names.
Texts may be of any length, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.llm.decontamination import drop_contaminated
from tonewatch.llm.line_dedup import deduplicate_lines
from tonewatch.llm.near_dedup import drop_near_duplicates
from tonewatch.llm.quality import drop_low_quality
from tonewatch.llm.queries import tokenize_documents
from tonewatch.llm.tables import read_table
from tonewatch.sources.folders import exists, new_hidden_path, rename
from tonewatch.workspace import new_scratch_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled as high quality.

    Null, empty and blank texts are dropped. Duplicate rows are kept or dropped together, and rows
    with a null ID are kept.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document, and recompute ``n_chars``.

    Every row is kept, even if all its lines are removed. Null and empty texts and rows with a null
    ID are unchanged, and duplicate rows are not deduplicated against each other.
    """
    passthrough = F.struct("*").dropFields("text").alias("row")
    deduped_df = deduplicate_lines(docs.select("doc_id", "text", passthrough))
    updates = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    columns = [
        updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    ]
    return deduped_df.select(columns)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Texts without words and rows with a null ID are kept. Duplicate rows are kept or dropped
    together.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Only the text of each row is checked, so null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document, then decode it so that the round trip can be audited.

    Returns one row per input row. Null and empty texts produce no tokens.
    """
    return tokenize_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the output of the final stage.

    Each stage writes its table under ``output``, which defaults to a new shared scratch path.
    Passing the output path of an interrupted run resumes it after the last completed stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        if not exists(spark, stage_path):
            temp_path = new_hidden_path(output, name)
            stage(spark, docs, sf_dir).write.parquet(temp_path)
            rename(spark, temp_path, stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="where each stage's table is written")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.data_dir,
        args.output,
    )


if __name__ == "__main__":
    main()
