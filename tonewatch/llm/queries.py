"""Queries that run each operator on its full input table with production settings.

Every query takes ``(spark, data_dir)``. Texts, tokens and spans are reported as SHA-256 digests,
which makes two runs cheap to compare; the operators themselves return the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.llm.bpe import BytePairTokenizer, encode_and_decode
from tonewatch.llm.credential_formats import generate_fake_credentials
from tonewatch.llm.decontamination import mark_contamination
from tonewatch.llm.language import fit_language_filters, identify_languages
from tonewatch.llm.line_dedup import deduplicate_lines
from tonewatch.llm.near_dedup import find_near_duplicate_groups
from tonewatch.llm.quality import resample
from tonewatch.llm.search import quantize, top_inner_products
from tonewatch.llm.secret_scan import (
    RULES,
    find_secrets,
    learn_formats,
    extract_rule_credentials,
)
from tonewatch.llm.tables import read_table

LANGUAGE_FOLDS = 5
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer).drop(
        "token_ids"
    )


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return the :func:`token_round_trip` columns plus ``token_ids``."""
    return encode_and_decode(docs, BytePairTokenizer.from_file(tokenizer)).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        _digest("decoded").alias("decoded_sha256"),
        "token_ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantized inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_inner_products(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, detected by rules and learned formats.

    Formats are learned from rule matches in the corpus and from well-known credential formats.
    """
    docs = read_table(spark, data_dir, "documents")
    formats = learn_formats(
        extract_rule_credentials(docs).union(generate_fake_credentials(spark)), docs
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return find_secrets(docs, formats).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in RULES),
        _list_digest(format_spans(filter_by_kind(*RULES))).alias("base_sha256"),
        F.array_join(format_spans("secrets"), ",").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling keeps it."""
    return resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters fitted with one of five folds held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold == 0)
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the remaining text."""
    return deduplicate_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", _digest("text").alias("kept_sha256")
    )


def _count(values: Column | str) -> Column:
    return F.size(values).cast("bigint")


def _digest(text: Column | str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _list_digest(values: Column | str) -> Column:
    return _digest(F.array_join(values, ","))
