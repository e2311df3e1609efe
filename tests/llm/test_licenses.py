"""Tests for stated and inherited license detection. Files and copyright holders are fictional."""

import math
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    conflicting_columns_preserved,
    physical_plan,
    table,
    with_conflicting_columns,
)
from tonewatch.llm import licenses
from tonewatch.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    built_in_templates,
    template_texts,
)

FILES_SCHEMA = "path string, text string"
GPL_HEADER = """/*
 * Copyright (C) 2031 Marmot Works. All rights reserved.
 *
 * Burrow is free software; you can redistribute it and/or modify it under
 * the terms of the GNU General Public Licence as published by the Free Software
 * Foundation; either version 2 of the Licence, or (at your option) any later version.
 */
int main() {}"""


def test_file_inherits_nearest_license_unless_it_states_its_own(spark):
    mit = "Released under the MIT License."
    apache = "Apache License\nVersion 2.0, January 2004"
    cases = [
        ("LICENSE", f"Copyright 2031 Marmot Works\n\n{mit}", "MIT", "LICENSE"),
        ("main.c", None, "MIT", "LICENSE"),
        ("lib/LICENSE.txt", apache, "Apache-2.0", "lib/LICENSE.txt"),
        ("lib/deep/er/a.c", "", "Apache-2.0", "lib/LICENSE.txt"),
        ("lib/deep/er/a.c", "", "Apache-2.0", "lib/LICENSE.txt"),
        ("lib/deep/gpl.c", GPL_HEADER, "GPL-2.0", "lib/deep/gpl.c"),
        (
            "lib/deep/tag.py",
            "# SPDX-License-Identifier: MPL-2.0\nx = 1",
            "MPL-2.0",
            "lib/deep/tag.py",
        ),
        ("library/a.c", "My driving licence ran out last week.", "MIT", "LICENSE"),
        ("odd/COPYING", "Ask the marmot first.", licenses.UNRECOGNISED, "odd/COPYING"),
        ("odd/below/a.c", "int a;", licenses.UNRECOGNISED, "odd/COPYING"),
        ("blank/LICENSE", " \n", "MIT", "LICENSE"),
        ("tools/license_check.py", "import marmot", "MIT", "LICENSE"),
        (
            "tie/LICENSE",
            "Take either of the two.",
            licenses.UNRECOGNISED,
            "tie/LICENSE",
        ),
        ("tie/LICENSE-A", "Licensed under CC BY 4.0.", "CC-BY-4.0", "tie/LICENSE-A"),
        (
            "tie/LICENSE-B",
            "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "tie/LICENSE-B",
        ),
        ("tie/é 🙂.md", "words", "CC-BY-4.0", "tie/LICENSE-A"),
        (
            "long.txt",
            "filler words\n" * 30_000 + "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "long.txt",
        ),
        (None, mit, None, None),
    ]
    files_df = with_conflicting_columns(
        table(spark, FILES_SCHEMA, cases), "license", "passage"
    )
    scanned_df = licenses.scan_licenses(files_df)
    rows = scanned_df.collect()
    actual = [(row.path, row.text, row.license, row.license_path) for row in rows]
    assert sorted(actual, key=repr) == sorted(cases, key=repr)
    assert all(
        row.inherited == (row.license and row.path != row.license_path) for row in rows
    )
    assert conflicting_columns_preserved(rows)
    assert not any(
        node in physical_plan(scanned_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_each_template_matches_its_own_license(spark):
    templates = template_texts()
    files_df = table(
        spark,
        FILES_SCHEMA,
        [(f"{i:03}.txt", text) for i, (_, text) in enumerate(templates)],
    )
    stated_df = licenses.stated_licenses(files_df)
    assert [(row.license, row.similarity) for row in sorted(stated_df.collect())] == [
        (license_id, 1.0) for license_id, _ in templates
    ]
    assert "Python" not in physical_plan(stated_df)


def test_similarity_is_tf_idf_cosine_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_TEMPLATE_BYTES", 0)
    templates = [
        ("A", "shared alpha"),
        ("A", "shared alpha"),
        ("B", "shared beta"),
        (None, "x"),
        ("C", None),
    ]
    files_df = table(spark, FILES_SCHEMA, [("LICENSE", "Alpha shared alpha unknown")])
    row = licenses.stated_licenses(
        files_df, table(spark, "license string, text string", templates), 0
    ).first()

    shared_idf, alpha_idf, unknown_idf = (
        1 + math.log(3 / (1 + doc_freq)) for doc_freq in (2, 1, 0)
    )
    alpha_tf_idf = (1 + math.log(2)) * alpha_idf
    cosine = (
        (shared_idf**2 + alpha_tf_idf * alpha_idf)
        / math.hypot(shared_idf, alpha_tf_idf, unknown_idf)
        / math.hypot(shared_idf, alpha_idf)
    )
    assert row == ("LICENSE", "A", pytest.approx(cosine, abs=1e-6))


def test_custom_template_matches_nonstandard_notice(spark):
    notice = "For the eyes of Marmot Works staff only."
    templates_df = table(spark, "license string, text string", [("Staff", notice)])
    files_df = table(
        spark, FILES_SCHEMA, [("a.py", f"# {notice}\n\nx = 1"), ("b.py", "x = 1")]
    )
    assert licenses.stated_licenses(files_df, templates_df).collect() == [
        ("a.py", "Staff", 1.0)
    ]


def source_file(paragraphs: list[str]) -> str:
    comments = (textwrap.indent(textwrap.fill(text, 72), " * ") for text in paragraphs)
    return "/*\n" + "\n *\n".join(comments) + "\n */\nint main() {}"


def test_multi_paragraph_header_is_matched_in_full(spark):
    bsd2_paragraphs, bsd3_paragraphs = (
        re.split(r"\s(?=\d\. |This software is)", text)
        for _, text in template_texts()
        if text.startswith("Redistribution")
    )
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("disclaimer.c", source_file(bsd2_paragraphs[-1:])),
        ("late.c", "x\n\n" * 215 + source_file(bsd3_paragraphs)),
        (
            "three.c",
            source_file(
                ["Copyright 2031 Marmot Works. All rights reserved.", *bsd3_paragraphs]
            ),
        ),
        ("two.c", source_file(bsd2_paragraphs)),
    ]
    scanned_df = licenses.scan_licenses(table(spark, FILES_SCHEMA, rows))
    assert sorted(
        scanned_df.select("path", "license", "similarity", "inherited").collect()
    ) == [
        ("LICENSE", "MIT", 1.0, False),
        ("disclaimer.c", "BSD-2-Clause", pytest.approx(0.85, abs=0.05), False),
        ("late.c", "BSD-3-Clause", 1.0, False),
        ("three.c", "BSD-3-Clause", 1.0, False),
        ("two.c", "BSD-2-Clause", 1.0, False),
    ]


def test_single_word_notice_requires_license_context(spark):
    rows = [
        ("LICENSE", "MIT"),
        ("README", "## License\n\nMIT"),
        ("de.txt", "Ohne Milch? Mit."),
    ]
    stated_df = licenses.stated_licenses(table(spark, FILES_SCHEMA, rows)).select(
        "path", "license"
    )
    assert sorted(stated_df.collect()) == [("LICENSE", "MIT"), ("README", "MIT")]


def test_upper_bound_pruning_does_not_change_results(spark, monkeypatch):
    # Synthetic template fragments, many of them near the similarity threshold.
    texts = [
        " ".join([*words[word_slice], "marmot" * (word_slice.start % 2)])
        for words in (text.split() for _, text in template_texts())
        for word_slice in (
            slice(-2, None),
            slice(-3, None),
            slice(0, None, 2),
            slice(1, -1),
        )
    ]
    files_df = table(
        spark, FILES_SCHEMA, [(str(i), text) for i, text in enumerate(texts)]
    )
    with_pruning = sorted(licenses.stated_licenses(files_df).collect())
    monkeypatch.setattr(licenses, "MAX_BROADCAST_TEMPLATE_BYTES", 0)
    monkeypatch.setattr(licenses, "_ceiling", lambda *_: F.lit(1))
    assert with_pruning == sorted(licenses.stated_licenses(files_df).collect())
    assert 0 < len(with_pruning) < len(texts)


def test_term_lookup_map_is_constant_folded(spark):
    index = licenses._TemplateIndex(built_in_templates(spark))
    terms = F.array(F.col("id").cast("string"))
    plan = physical_plan(
        spark.range(3).filter(index.may_reach(terms, licenses.MIN_SIMILARITY))
    )
    assert "keys: [" in plan and "map_from_arrays" not in plan


def test_sentences_and_paragraphs_are_extracted_in_single_scan(spark, tmp_path):
    files_path = str(tmp_path / "files")
    table(
        spark, FILES_SCHEMA, [("a.c", "All rights reserved. By\n\nint x, y, z;")]
    ).write.parquet(files_path)
    index = licenses._TemplateIndex(built_in_templates(spark))
    passages_df = licenses._candidate_passages(
        spark.read.parquet(files_path), index, licenses.MIN_SIMILARITY
    )
    # The second scan selects only the license files.
    assert physical_plan(passages_df).count("FileScan") == 2
    actual = sorted(" ".join(row.terms) for row in passages_df.collect())
    assert actual == ["all rights reserved", "all rights reserved by"]


def test_prefilter_finds_required_term_at_any_position(spark):
    templates = [("A", "alpha"), ("B", "2.1"), ("C", "été")]
    index = licenses._TemplateIndex(
        table(spark, "license string, text string", templates)
    )
    matching_texts = [
        "Alpha",
        "x\nalpha",
        "7alpha7",
        "🙂alpha",
        "2.1",
        "v2.1",
        "2.0.1",
        "Été",
    ]
    texts_df = table(
        spark,
        "text string",
        zip([*matching_texts, "", "alphabet", "xalpha", "2x1", "1.2"]),
    )
    assert sorted(texts_df.filter(index.may_hold("text", 0.7)).collect()) == sorted(
        zip(matching_texts)
    )


def test_empty_tables(spark):
    assert licenses.scan_licenses(table(spark, FILES_SCHEMA, [])).collect() == []
    empty_templates_df = table(spark, "license string, text string", [])
    scanned_df = licenses.scan_licenses(
        table(spark, FILES_SCHEMA, [("LICENSE", "MIT")]), empty_templates_df
    )
    assert scanned_df.select("license", "similarity").collect() == [
        (licenses.UNRECOGNISED, 0)
    ]
