"""Tests for physical plan properties that affect performance on large inputs."""

import pytest

from tonewatch.operators.layout import repartition_small_scan
from tonewatch.plans import (
    averages,
    corpus,
    dashboard,
    insights,
    moderation,
    scoring,
    store,
)
from tonewatch.session import defaults_while
from tonewatch.workspace import SHARED_FOLDER_CONF_KEY, materialize


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain_query(query) -> str:
        with defaults_while(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [scoring.clean_stream_text, corpus.remove_stop_words, corpus.corpus_top_words],
)
def test_text_cleaning_and_word_counts_use_no_python_udfs(plan, query):
    assert "Python" not in plan(query)


def test_community_averages_parse_and_score_once_and_partially_aggregate_before_shuffle(
    plan,
):
    plan_text = plan(averages.community_sentiment_avg)
    assert [
        plan_text.count(node) for node in ("FileScan", "Generate", "ArrowEvalPython")
    ] == [1, 1, 1]
    assert plan_text.index("Exchange hashpartitioning(subreddit") < plan_text.index(
        "partial_avg"
    )
    assert (
        "ReadSchema: struct<message_id:bigint,topic:string,payload:string>" in plan_text
    )


def test_title_and_comment_udfs_share_one_python_eval_node(plan):
    (node,) = (
        line
        for line in plan(insights.title_versus_comments).splitlines()
        if "Python" in line
    )
    assert "score_text" in node and "score_list" in node


@pytest.mark.parametrize("query", [store.newest_averages, insights.top_toxic_authors])
def test_top_k_queries_apply_window_group_limit_before_shuffle(plan, query):
    limit_nodes = [
        node for node in plan(query).splitlines() if "WindowGroupLimit" in node
    ]
    assert any(node.endswith("10, Partial") for node in limit_nodes)


def test_comment_moderation_job_prunes_uuid_column(plan):
    plan_text = plan(moderation.comment_moderation_job)
    assert "uuid#" not in plan_text and "1, Partial" in plan_text


def test_alert_trace_deduplicates_posts_before_single_shuffle(plan):
    _, _, posts_plan = plan(moderation.alert_trace_job).partition("FileScan")
    assert posts_plan.count("Exchange hashpartitioning") == 1
    assert posts_plan.index("Exchange hashpartitioning(uuid") < posts_plan.index(
        "1, Partial"
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (dashboard.dashboard_panels_job, "GreaterThan(ingest_timestamp"),
        (dashboard.dashboard_wide_series, "In(subreddit"),
        (store.lookup_by_uuid, "In(uuid"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, query, pushed):
    assert pushed in plan(query)


def test_repartitions_only_inputs_that_would_leave_cores_idle(spark):
    n_cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 100, 1, n_cores)
    large_df = spark.range(0, 2**40, 1, 9 * n_cores)
    assert (
        repartition_small_scan(balanced_df, "id") is balanced_df
        and repartition_small_scan(large_df, "id") is large_df
    )
    for n_partitions in (1, 9 * n_cores):
        assert (
            repartition_small_scan(
                spark.range(0, 100, 1, n_partitions), "id"
            ).rdd.getNumPartitions()
            == n_cores
        )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_CONF_KEY) in file for file in files
    )


def test_conf_defaults_do_not_override_session_and_are_reverted_on_exit(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with defaults_while(spark, {set_key: "3", unset_key: "3"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "0")
