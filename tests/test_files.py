"""Tests for CSV and JSON file I/O. The data is synthetic, and malformed lines are intentional."""

import csv
from pathlib import Path

from tests.builders import collect_sorted, values
from tests.comparison import run_sql
from tonewatch.plans import corpus_sql
from tonewatch.plans.corpus import export_clean_corpus
from tonewatch.sources import files
from tonewatch.sources.tables import read_table


def test_csv_round_trip_preserves_corpus_text(spark, data_dir, tmp_path):
    corpus_df = read_table(spark, data_dir, "toxicity_corpus")
    files.write_csv(corpus_df.repartition(3), str(tmp_path / "csv"))
    loaded_df = files.read_corpus_csv(spark, str(tmp_path / "csv"), "toxicity")
    expected = [
        {**row, "comment": row["comment"] or None}
        for row in collect_sorted(corpus_df, "row_id")
    ]
    assert collect_sorted(loaded_df, "row_id") == expected


def test_resolves_columns_by_header_and_generates_missing_row_ids(spark, tmp_path):
    (tmp_path / "corpus.csv").write_bytes(
        b'label,extra,comment\r\n-1,x,"a,\nb"\r\n0.5,y,NA\r\n'
    )
    loaded_df = files.read_corpus_csv(spark, str(tmp_path), "sentiment")
    assert values(loaded_df, "row_id", "comment", "label") == [
        (0, "a,\nb", -1.0),
        (1, "NA", 0.5),
    ]


def test_skips_blank_lines_and_quarantines_malformed_lines(spark, tmp_path):
    lines = [
        '{"id": "a", "downvotes": 2, "score": 9}',
        "",
        "  ",
        "{}",
        '{"id": "cut',
        "[1]",
    ]
    (tmp_path / "comments.json").write_text("\n".join(lines))
    quarantine_path = str(tmp_path / "quarantine")
    loaded_df = files.read_comment_lines(
        spark, str(tmp_path / "comments.json"), quarantine_path
    )
    assert values(loaded_df, "id", "downvotes") == [("a", 2), (None, None)]
    assert values(spark.read.parquet(quarantine_path), "line") == ["[1]", '{"id": "cut']


def test_export_has_contiguous_row_index_and_overwrites_previous_export(
    spark, sample_dir, odd_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    export_clean_corpus(spark, sample_dir, str(tmp_path))
    exported = collect_sorted(
        export_clean_corpus(spark, odd_dir, str(tmp_path)), "row_id"
    )
    cleaned = run_sql(f"{corpus_sql.CLEAN_TEXTS} ORDER BY row_id", odd_dir).to_pylist()

    for name in ("toxicity", "sentiment"):
        expected = list(
            enumerate(r["clean_comment"] for r in cleaned if r["corpus"] == name)
        )
        actual = [
            (r["row_index"], r["clean_comment"])
            for r in exported
            if r["corpus"] == name
        ]
        assert (
            actual
            == expected
            == read_export(tmp_path / "clean_corpus" / f"corpus={name}")
        )
    assert (tmp_path / "notes.txt").exists()


def read_export(partition_dir: Path) -> list[tuple[int, str]]:
    rows = []
    for path in partition_dir.glob("*.csv"):
        with path.open(newline="") as file:
            rows += [
                (int(row["row_index"]), row["comment"]) for row in csv.DictReader(file)
            ]
    return sorted(rows)
