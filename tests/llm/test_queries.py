"""Tests for the predefined queries on the sample tables."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import collect_sorted_by_id, sha256
from tests.llm.test_bpe import reference_token_ids, tokenizer_file
from tests.llm.test_secret_scan import plain_matches
from tonewatch.llm import bpe, queries, queries_sql
from tonewatch.llm.tables import read_table

REFERENCE_SQL = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
    queries.nearest_embeddings: queries_sql.LARGEST_INNER_PRODUCTS,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.repeated_lines: queries_sql.DEDUPLICATED_LINES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    expected = run_sql(
        REFERENCE_SQL[query], sample_dir, ["documents", "benchmark", "embeddings"]
    )
    assert_same_table(query(spark, sample_dir).toArrow(), expected)


def test_language_prediction_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    joined = predictions.join(read_table(spark, sample_dir, "documents"), "doc_id")
    assert (
        joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        >= 0.95
    )


def test_quality_sample_agrees_with_labels(spark, sample_dir):
    joined = queries.quality_sample(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        joined.agg(
            F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))
        ).first()[0]
        >= 0.97
    )


def test_secret_spans_include_all_reference_regex_matches(spark, training_dir):
    docs = collect_sorted_by_id(read_table(spark, training_dir, "documents"))
    rows = collect_sorted_by_id(queries.secret_spans(spark, training_dir))
    for doc, row in zip(docs, rows, strict=True):
        matches = [match[:3] for match in plain_matches(doc.text)]
        serialized_spans, kinds = [":".join(map(str, span)) for span in matches], [
            m[0] for m in matches
        ]
        assert list(row[1:4]) == [
            kinds.count(kind) for kind in ("assign", "access", "hex")
        ]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert any(row.n_assign for row in rows)


def test_token_digests_match_tokenizers_library(spark, sample_dir):
    docs = collect_sorted_by_id(read_table(spark, sample_dir, "documents"))
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(bpe.DEFAULT_FILE))
    assert collect_sorted_by_id(queries.token_round_trip(spark, sample_dir)) == [
        (doc.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(doc.text))
        for doc, ids in zip(
            docs, reference_token_ids(reference_tokenizer, [doc.text for doc in docs])
        )
    ]
