"""Tests for the corpus pipeline, using synthetic documents with one injected case per stage."""

import hashlib
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
JUNK, FOOTED, COPY, NEAR_COPY, LEAK, NULL = range(200, 206)


def write_inputs(
    spark, data_dir, docs: list, labels: list, benchmark_items: list
) -> str:
    with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, docs), "n_lines", "kept"
    ).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(14)

    def generate_prose(n_words: int = 120) -> str:
        return " ".join(generate_words(rng, n_words))

    footer = generate_prose(8)
    question = generate_prose(15)
    body = generate_prose()
    texts = {
        i: generate_prose().replace(" ", " | ") if i < 20 else generate_prose()
        for i in range(120)
    }
    texts[20] += f"\n{footer}"
    texts |= {
        JUNK: generate_prose().replace(" ", " | "),
        FOOTED: f"{body}\n{footer}",
        COPY: texts[21],
        NEAR_COPY: f"{texts[22]} {generate_prose(2)}",
        LEAK: f"{generate_prose()} {question}",
        NULL: None,
    }
    docs = [(i, text, None, "forum", text and len(text)) for i, text in texts.items()]
    labels = [(i, int(i >= 20)) for i in range(80)]
    data_dir = write_inputs(spark, tmp_path, docs, labels, [(1, question)])
    output_dir = f"{tmp_path}/out"

    def failing_stage(*_):
        raise ConnectionError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    token_rows = collect_sorted_by_id(corpus_pipeline.run(spark, data_dir, output_dir))

    # Line deduplication keeps the duplicate's only line in the original, so the duplicate is empty.
    expected = {i: texts[i] for i in range(20, 120)} | {FOOTED: body, COPY: ""}
    final_docs = collect_sorted_by_id(
        spark.read.parquet(f"{output_dir}/decontamination")
    )
    assert {row.doc_id: row.text for row in final_docs} == expected
    assert all(
        row.n_chars == len(row.text) and row.n_lines == "mine" for row in final_docs
    )
    assert conflicting_columns_preserved(final_docs)
    assert [(row.doc_id, row.decoded_sha256, row.n_tokens) for row in token_rows] == [
        (i, hashlib.sha256(text.encode()).hexdigest(), len(row.token_ids))
        for (i, text), row in zip(expected.items(), token_rows)
    ]


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        ("quality", {0, 1, 2}),
        ("line_dedup", set()),
        ("near_dedup", {11}),
        ("decontamination", {3}),
        ("tokenization", set()),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, gone):
    long_text = "many words on a line\n" * 20_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (10, long_text),
        (11, long_text),
        (None, long_text),
        (None, None),
    ]
    data_dir = write_inputs(
        spark, tmp_path, rows, [(None, None)], [(None, None), (1, "X")]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir)
    assert [row.doc_id for row in collect_sorted_by_id(result)] == [
        i for i, _ in rows if i not in gone
    ]
    assert (result.dtypes == docs.dtypes) == (stage != "tokenization")


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], [])).collect()
        == []
    )
