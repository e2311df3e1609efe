"""Tests for quality filtering and weighted sampling via importance resampling."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_words,
    physical_plan,
    table,
    with_conflicting_columns,
)
from tonewatch.llm import quality

LABELS_SCHEMA = "doc_id bigint, quality int"
# Generate low-quality test documents by corrupting synthetic prose.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:8] for _ in range(12)),
]


def is_junk(doc_id: int) -> bool:
    return doc_id % 7 == 0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(10)
    word_lists = [
        generate_words(rng, 50_000 if i == 599 else rng.randint(20, 200))
        for i in range(600)
    ]
    return [
        TEXT_CORRUPTIONS[i % 3](words) if is_junk(i) else " ".join(words)
        for i, words in enumerate(word_lists)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(None, 1), (300, None), (9999, 1), (1, 1), (7, 1)]
    return table(
        spark,
        LABELS_SCHEMA,
        [*((i, int(not is_junk(i))) for i in range(200)), *edge_case_labels],
    )


def test_drops_unlabelled_junk_and_keeps_unlabelled_prose(spark, texts, labels):
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (700, None),
        (701, ""),
        (702, " \n"),
        (None, texts[0]),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "kept", "good"
    )
    expected = [
        r
        for r in collect_sorted_by_id(docs)
        if r.doc_id is None or r.doc_id < 600 and not is_junk(r.doc_id)
    ]
    assert collect_sorted_by_id(quality.drop_low_quality(docs, labels)) == expected


def test_fixed_size_sample_selects_largest_keys_regardless_of_partitioning(
    spark, texts, labels
):
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(
        quality.resample(docs, labels, size=100, max_labels=150)
    )
    assert [row.kept for row in sorted(rows, key=lambda row: -row.sample_key)] == [
        True
    ] * 100 + [False] * 500
    assert (
        collect_sorted_by_id(
            quality.resample(docs.repartition(5), labels, size=100, max_labels=150)
        )
        == rows
    )


def test_drop_low_quality_matches_sample_without_shuffle(spark, texts, labels):
    docs = documents(spark, texts)
    sampled = quality.resample(docs, labels, size=100).filter("kept").select("doc_id")
    filtered = quality.drop_low_quality(docs, labels, size=100)
    assert collect_sorted_by_id(filtered.select("doc_id")) == collect_sorted_by_id(
        sampled
    )
    assert "Exchange" not in physical_plan(filtered)


def test_gumbel_noise_samples_in_proportion_to_weights(spark):
    doc_id = F.col("doc_id")
    sample_key = F.when(doc_id % 2 == 0, math.log(3)).otherwise(
        0
    ) + quality._gumbel_noise(seed=0)
    pairs = spark.range(20_000).toDF("doc_id").groupBy(F.floor(doc_id / 2))
    selected = pairs.agg(F.max_by(doc_id % 2, sample_key).alias("lighter_won"))
    assert selected.agg(F.avg("lighter_won")).first()[0] == pytest.approx(
        1 / 4, abs=0.015
    )


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    values = [1e12, 5.0, 5.0, 5.0, 1.0 + 1e-9, 1.0, -3.0]
    df = table(spark, "value double", [(value,) for value in [*values, None]])
    assert [quality.kth_largest(df, "value", k) for k in (0, 1, 3, 5, 6, 99)] == [
        *(math.inf, 1e12, 5.0, 1.0 + 1e-9, 1.0, -3.0)
    ]


def test_empty_tables(spark):
    empty_labels = table(spark, LABELS_SCHEMA, [])
    assert quality.resample(documents(spark, []), empty_labels).collect() == []
    rows = collect_sorted_by_id(
        quality.resample(documents(spark, ["any text", "$$$", None]), empty_labels)
    )
    assert [(row.log_weight, row.kept) for row in rows] == [
        (0, True),
        (0, True),
        (None, False),
    ]
