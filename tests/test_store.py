"""Tests for the stored tables, using synthetic posts."""

import itertools
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    alert,
    at,
    comment,
    fetched_post,
    create_df,
    collect_sorted,
    snapshot,
    submission,
    values,
)
from tests.comparison import assert_same_table, run_sql
from tonewatch.functions.time import DAY, HOUR
from tonewatch.operators.alerts import select_posts_for_review, trace_alerts
from tonewatch.operators.dashboard import find_by_uuid, read_panel_points
from tonewatch.operators.merge import merge_into
from tonewatch.operators.publishing import comment_versions
from tonewatch.plans import averages
from tonewatch.plans.store import create_and_load_store, stream_dedup_submissions
from tonewatch.plans.store_sql import DEDUPLICATED_SUBMISSIONS
from tonewatch.schemas import STORED_COMMENT_SCHEMA
from tonewatch.session import defaults_while
from tonewatch.sources import store
from tonewatch.sources.catalog import CatalogNamespace
from tonewatch.sources.topics import from_kafka_records, to_kafka_records
from tonewatch.streaming.moderation import comment_moderation, submission_moderation


def versions(spark, *fetches):
    return comment_versions(create_df(spark, "api_comments", fetches))


def get_scan_node(df, capsys) -> str:
    with defaults_while(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.explain()
    (scan,) = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    return scan


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = store.AppendOnlyTable(str(tmp_path / "log"), {"id": "bigint"})
    assert table.read(spark).isEmpty()
    failing_col = F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.write(spark.range(4).select(failing_col.alias("id")), "first")
    assert table.read(spark).isEmpty()
    for _ in range(2):
        table.write(spark.range(4), "first")
    assert values(table.read(spark), "id") == [0, 1, 2, 3]


def test_latest_version_replaces_entire_row_regardless_of_batch_order(spark, tmp_path):
    fetches = [
        fetched_post("a", 1, score=1),
        fetched_post("a", 2, score=None, body="new"),
        fetched_post("A", score=5),
    ]
    for i, permutation in enumerate(itertools.permutations(fetches)):
        table = store.fetched_posts_table(str(tmp_path / str(i)), versions(spark))
        for row in permutation:
            table.write(versions(spark, row), store.new_batch_name("load"))
        expected = [("A", "plain", 5), ("a", "new", None)]
        assert values(table.read(spark), "id", "body", "upvotes") == expected


def test_compaction_keeps_only_current_rows(spark, tmp_path):
    table = store.fetched_posts_table(str(tmp_path / "old"), versions(spark))
    table.write(
        versions(
            spark, fetched_post("a", 1), fetched_post("a", 3), fetched_post("b", 1)
        ),
        "first",
    )
    compacted = table.compact_to(spark, str(tmp_path / "new"))
    assert spark.read.parquet(compacted.path).count() == 2
    compacted.write(
        versions(spark, fetched_post("a", 2), fetched_post("b", 2)), "second"
    )
    assert values(compacted.read(spark), "id", "fetched_at") == [
        ("a", at(3)),
        ("b", at(2)),
    ]


def test_written_compacted_and_catalog_tables_have_uuid_bloom_filter(spark, tmp_path):
    snapshots_df = create_df(
        spark, "community_snapshots", [snapshot("cats", n, 1.0) for n in range(500)]
    )
    table = store.averages_table(str(tmp_path / "old"))
    table.write(snapshots_df.withColumn("n_messages", F.lit(1).cast("bigint")), "first")
    table.compact_to(spark, str(tmp_path / "compacted"))
    namespace = CatalogNamespace(spark, f"test_{uuid.uuid4().hex}")
    namespace.create(str(tmp_path / "catalog"))
    namespace.backfill("subreddit_sentiment_avg", snapshots_df)
    for folder in ("old", "compacted", "catalog"):
        sql = f"""
            SELECT DISTINCT path_in_schema FROM parquet_metadata('{tmp_path}/{folder}/**/*.parquet')
            WHERE bloom_filter_offset IS NOT NULL"""
        assert run_sql(sql, str(tmp_path))["path_in_schema"].to_pylist() == ["uuid"]


def test_merge_reports_action_per_key_and_is_idempotent(spark, tmp_path):
    table = store.fetched_posts_table(str(tmp_path / "posts"), versions(spark))
    table.write(
        versions(spark, *(fetched_post(post_id, 5, score=1) for post_id in "abc")),
        "existing",
    )
    updates_df = versions(
        spark,
        *(
            fetched_post(post_id, t, score=2)
            for post_id, t in zip("bbcd", [6, 6, 4, 0])
        ),
    )

    assert values(merge_into(table, updates_df), "id", "action", "upvotes") == [
        ("a", "kept", 1),
        ("b", "updated", 2),
        ("c", "kept", 1),
        ("d", "inserted", 2),
    ]
    merged = table.read(spark).toArrow()
    assert values(merge_into(table, updates_df), "action") == ["kept"] * 4
    assert_same_table(table.read(spark).toArrow(), merged)


def test_connector_write_deduplicates_by_key_and_matches_stored_schema(
    spark, scorer, site
):
    table = store.open_table(
        f"connector:parquet?path={site.root}/outside", like=site.comments
    )
    messages_df = create_df(
        spark, "comment_messages", [comment(1, "old"), comment(2, "new", id="c1")]
    )
    comment_moderation(scorer, site.outputs(table)).write(messages_df, "backfill")
    assert spark.read.parquet(f"{site.root}/outside").columns == list(
        STORED_COMMENT_SCHEMA
    )
    assert values(table.read(spark), "id", "body") == [("c1", "new")]


def test_connector_write_skips_stale_message_in_later_batch(spark, scorer, site):
    table = store.open_table(
        f"connector:parquet?path={site.root}/outside", like=site.comments
    )
    job = comment_moderation(scorer, site.outputs(table))
    messages = [
        comment(2, "new", 5, id="c"),
        comment(1, "old", 5, id="c"),
        comment(0, "newest", 6, id="c"),
    ]
    for batch_id, message in enumerate(messages):
        job.write(create_df(spark, "comment_messages", [message]), str(batch_id))
    assert values(table.read(spark), "body") == ["new", "newest"]


def test_higher_kafka_offset_breaks_timestamp_ties(spark, scorer, site):
    messages = [
        comment(n, ["old", "new"][n % 2], id=f"c{n // 2}", upvotes=n)
        for n in range(100)
    ]
    offset = F.get_json_object(F.col("value").cast("string"), "$.upvotes").cast(
        "bigint"
    )
    kafka_metadata = {
        "partition": F.lit(3),
        "offset": offset,
        "timestamp": F.lit(at(0)),
    }
    records_df = to_kafka_records(
        create_df(spark, "comment_messages", messages)
    ).withColumns(kafka_metadata)
    comment_moderation(scorer, site.outputs(site.comments)).write(
        from_kafka_records(records_df), "all"
    )
    assert values(site.comments.read(spark), "body") == ["new"] * 50


def test_reading_without_uuid_returns_same_current_rows(spark, scorer, site):
    edit = comment(2, None, sent=5, id="c1", subreddit=None)
    other_messages = [
        comment(1),
        comment(3, id="c1", timestamp=0),
        comment(4, id=""),
        comment(5, id=None),
    ]
    job = comment_moderation(scorer, site.outputs(site.comments))
    no_uuid_table = site.comments.without_uuid()
    assert no_uuid_table.read(spark).isEmpty()
    for batch_id, batch in enumerate([[edit, edit], other_messages]):
        job.write(create_df(spark, "comment_messages", batch), str(batch_id))
    assert values(no_uuid_table.read(spark), "message_id") == [2, 3, 4]
    assert_same_table(
        no_uuid_table.read(spark).toArrow(),
        site.comments.read(spark).drop("uuid").toArrow(),
    )


def test_alert_key_lookup_finds_comment_with_predicate_pushdown(
    spark, scorer, site, capsys
):
    messages_df = create_df(spark, "comment_messages", [comment(1, "bad"), comment(2)])
    comment_moderation(scorer, site.outputs(site.comments)).write(
        messages_df, "backfill"
    )
    keys = values(site.alerts.read(spark), "alert_key")
    result_df = find_by_uuid(site.comments.read(spark), [*keys, *keys, "unknown"])
    assert "PushedFilters: [In(uuid" in get_scan_node(result_df, capsys)
    assert values(result_df, "found", "id") == [(False, None), (True, "c1")]


@pytest.mark.parametrize("address", ["{}", "connector:parquet?path={}"])
def test_trace_alerts_matches_for_combined_and_separate_reads(
    spark, scorer, site, capsys, address
):
    comments_table = site.comments
    submissions_table = store.open_table(
        address.format(f"{site.root}/elsewhere"), like=site.submissions
    )
    edit = comment(2, None, sent=5, id="same", author=None)
    batches = [
        [edit, edit],
        [comment(1, "bad", id="same"), comment(3, "bad", id="", timestamp=0)],
    ]
    for batch_id, batch in enumerate(batches):
        job = comment_moderation(scorer, site.outputs(comments_table))
        job.write(create_df(spark, "comment_messages", batch), str(batch_id))
    submission_rows = [
        submission(n, ["bad"], id="same", title=f"take {n}") for n in (1, 2)
    ]
    job = submission_moderation(scorer, site.outputs(submissions_table))
    job.write(create_df(spark, "submission_messages", submission_rows), "0")
    unmatched_df = create_df(
        spark, "alert_messages", [alert(8, uuid=None), alert(9, uuid="unknown")]
    )
    alerts_df = site.alerts.read(spark).union(unmatched_df)

    posts_df = store.read_posts(spark, comments_table, submissions_table)
    combined_df = trace_alerts(alerts_df, posts_df)
    separate_df = trace_alerts(
        alerts_df, comments_table.read(spark), submissions_table.read(spark)
    )
    assert_same_table(combined_df.toArrow(), separate_df.toArrow())
    expected_matches = [("", "bad", 1), ("same", "take 2", 2), ("same", None, 1)]
    assert values(combined_df, "id", "text", "n_alerts") == [
        *expected_matches,
        *[(None, None, 1)] * 2,
    ]
    with defaults_while(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        find_by_uuid(select_posts_for_review(posts_df), ["one", "another"]).explain()
    assert capsys.readouterr().out.count("PushedFilters: [In(uuid") == 2


@pytest.mark.parametrize("address", ["{}", "connector:parquet?path={}"])
def test_panel_read_pushes_down_community_and_time_filters(
    spark, site, capsys, address
):
    table = store.open_table(
        address.format(f"{site.root}/elsewhere"), like=site.averages
    )
    times = [0, DAY, 2 * DAY - 5 * HOUR, 2 * DAY - HOUR, 2 * DAY, 2 * DAY + HOUR]
    rows = [snapshot(name, time, 1.0) for name in ("cats", "dogs") for time in times]
    snapshots_df = create_df(spark, "community_snapshots", rows)
    table.write(snapshots_df.withColumn("n_messages", F.lit(1).cast("bigint")), "all")
    communities_df = create_df(
        spark, "communities", [{"subreddit": "cats", "panel_group": "general"}]
    )
    points_df = read_panel_points(table, communities_df, metrics=["compound"])

    scan = get_scan_node(points_df, capsys)
    assert "EqualTo(subreddit,cats)" in scan and "GreaterThan(ingest_timestamp" in scan
    assert not any(
        f"day={int(at(0).timestamp()) // DAY}" in file
        for file in points_df.inputFiles()
    )
    assert values(points_df, "ingest_timestamp") == [at(time) for time in times[3:5]]


def test_history_rebuild_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        averages.running_average_history(spark, odd_dir, str(tmp_path)).toArrow()
        for _ in range(2)
    )
    assert_same_table(second, first)


def test_namespace_load_is_idempotent(spark, odd_dir, tmp_path):
    namespace_args = f"test_{uuid.uuid4().hex}", str(tmp_path / "it's here")
    first, second = (
        create_and_load_store(spark, odd_dir, *namespace_args).toArrow()
        for _ in range(2)
    )
    assert_same_table(second, first)


def test_namespace_detects_duplicate_keys(spark, tmp_path):
    namespace = CatalogNamespace(spark, f"test_{uuid.uuid4().hex}")
    namespace.create(str(tmp_path))
    assert values(namespace.inventory(), "n_columns", "n_rows") == [
        (7, 0),
        (15, 0),
        (21, 0),
    ]
    duplicates_df = create_df(
        spark, "community_snapshots", [snapshot("cats", 0, 1.0)] * 2
    )
    namespace.backfill("subreddit_sentiment_avg", duplicates_df)
    with pytest.raises(ValueError, match="null or repeated key"):
        namespace.check_keys()


def test_stream_dedup_emits_one_intact_submission_per_key(spark, data_dir):
    deduplicated_df = stream_dedup_submissions(spark, data_dir)
    candidate_rows = run_sql(DEDUPLICATED_SUBMISSIONS, data_dir).to_pylist()
    keys = {(row["id"], row["api_timestamp"]) for row in candidate_rows}
    assert values(deduplicated_df, "id", "api_timestamp") == sorted(keys)
    assert all(row in candidate_rows for row in collect_sorted(deduplicated_df))
