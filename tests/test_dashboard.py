"""Tests for dashboard panels and time series alerts, using synthetic averages."""

from pyspark.sql import functions as F

from tests.builders import NAN, evaluate_expression, at, create_df, snapshot, values
from tonewatch.operators import dashboard, series


def create_snapshots_df(spark, metric_values):
    rows = [
        snapshot("cats", second, value) for second, value in enumerate(metric_values)
    ]
    return create_df(spark, "community_snapshots", rows)


def test_time_range_excludes_both_bounds(spark):
    communities_df = create_df(
        spark, "communities", [{"subreddit": "cats", "panel_group": "pets"}]
    )
    snapshots_df = create_snapshots_df(spark, [9.0, 1.0, None, NAN, 2.0, 9.0])
    points_df = dashboard.panel_points(
        snapshots_df, communities_df, at(0), at(5), ["polarity"], ["pets"]
    )
    assert values(points_df, "ingest_timestamp") == [
        at(second) for second in (1, 2, 3, 4)
    ]
    legend_df = dashboard.legend_means(points_df)
    assert values(legend_df, *legend_df.columns) == [
        ("pets", "polarity", "cats", 2, 1.5)
    ]


def test_threshold_colour_uses_highest_threshold_reached(spark):
    colour = series.threshold_colour(F.col("x"), {80.0: "red", 50.0: "amber"})
    metric_values = [49.9, 50.0, 80.0, NAN, None]
    assert evaluate_expression(spark, colour, metric_values, "double") == [
        "green",
        "amber",
        "red",
        None,
        None,
    ]


def test_colour_is_carried_forward_across_long_runs_of_missing_values(spark):
    metric_values = [None, 90.0, *[None] * 400, 1.0, *[NAN] * 400, 2.0, 80.0]
    changes_df = series.detect_colour_changes(
        create_snapshots_df(spark, metric_values), "upvotes_avg"
    ).filter("changed")
    assert values(changes_df, "ingest_timestamp", "status") == [
        (at(402), "green"),
        (at(804), "red"),
    ]


def test_episode_spans_multiple_time_buckets(spark):
    metric_values = [1.0, *[-1.0, None] * 300, -2.0, 0.0, -3.0]
    episodes_df = series.find_episodes_below(
        create_snapshots_df(spark, metric_values), "upvotes_avg"
    ).drop("subreddit")
    assert values(episodes_df, *episodes_df.columns) == [
        (at(1), at(601), at(602), 301, -2.0),
        (at(603), at(603), None, 1, -3.0),
    ]
