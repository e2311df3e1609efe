"""Tests for line-level deduplication, against a brute-force reference."""

import random
import string

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    physical_plan,
    table,
    with_conflicting_columns,
)
from tonewatch.llm import line_dedup


def brute_force_line_dedup(rows: list) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(string.whitespace).encode().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for line in text.split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if doc_id is None
            or len(normalize(x)) < 10
            or first_doc_ids[normalize(x)] == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def test_matches_brute_force_on_edge_cases_and_skewed_lines(spark):
    rng = random.Random(2)
    line_pool = [
        "",
        "nine char",
        "ten chars!",
        " TEN CHARS!\r",
        "\x0bten chars!\x0c",
        "\u00a0ten chars!",
    ]
    line_pool += [
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "ééééé",
        *(f"line number {i}" for i in range(300)),
    ]
    line_pool += ["the footer of a third of all lines"] * 150
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=k)) for k in [1, 2, 63, 64, 65, 129] * 12),
    ]
    rows = [
        *zip(rng.sample(range(-50, 50), len(texts)), texts),
        (60, "\n".join(line_pool * 40)),
    ]
    rows += [
        (61, "ten chars!"),
        (None, "ten chars!"),
        rows[9],
        (-99, "only mine here"),
        (-99, "only mine here"),
    ]
    rows += [
        (62, "ten chars!\nits own first text"),
        (62, "its own second text\nten chars!"),
    ]

    docs = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "n_lines", "text_hash"
    )
    result = line_dedup.deduplicate_lines(docs).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result]
    assert sorted(actual, key=repr) == sorted(brute_force_line_dedup(rows), key=repr)
    assert conflicting_columns_preserved(result)


def test_bitmaps_omit_64_bit_words_without_dropped_lines(spark):
    lines = [f"a line of its own, {i}" for i in range(200)]
    lines[130] = "the shared line"
    bitmaps_df = line_dedup.build_keep_bitmaps(
        documents(spark, ["the shared line", "\n".join(lines)])
    )
    assert bitmaps_df.select("doc_id", "keep").collect() == [(1, {2: ~(1 << 2)})]


def test_plan_range_partitions_hashes_without_python_udfs(spark):
    plan = physical_plan(
        line_dedup.deduplicate_lines(documents(spark, ["a line long enough"]))
    )
    assert "rangepartitioning(hash_high" in plan
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.deduplicate_lines(documents(spark, [])).collect() == []
