"""Dashboard panel queries and alerts on the underlying time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import dashboard, series
from tonewatch.plans.inputs import QueryInputs
from tonewatch.schemas import AVG_COLUMN_NAMES, COMPOUND

GENERAL_COMMUNITIES = (
    "AskTheLantern",
    "gigglewick",
    "pixelmoor",
    "snugpaws",
    "globewhirl",
)


def dashboard_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six hours of data for the six panels: three metrics for two community groups."""
    inputs = QueryInputs(spark, data_dir)
    return dashboard.panel_points(
        inputs.table("community_snapshots"), inputs.table("communities")
    )


def dashboard_legend_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each panel series for display in the legend."""
    return dashboard.legend_means(dashboard_panels_job(spark, data_dir))


def dashboard_wide_series(
    spark: SparkSession,
    data_dir: str,
    metric: str = "compound",
    communities: Sequence[str] = GENERAL_COMMUNITIES,
) -> DataFrame:
    """Return one panel's full history, pivoted to one column per community."""
    snapshots_df = QueryInputs(spark, data_dir).table("community_snapshots")
    return dashboard.pivot_by_community(snapshots_df, metric, communities)


def threshold_status(
    spark: SparkSession,
    data_dir: str,
    metric: str = AVG_COLUMN_NAMES["upvotes"],
    threshold: float = 80.0,
) -> DataFrame:
    """Assign each snapshot a status colour (red at or above the threshold) and flag transitions."""
    snapshots_df = QueryInputs(spark, data_dir).table("community_snapshots")
    return series.detect_colour_changes(snapshots_df, metric, {threshold: "red"})


def negative_mood_episodes(
    spark: SparkSession, data_dir: str, threshold: float = 0.0
) -> DataFrame:
    """Find the intervals in which a community's average sentiment stayed below the threshold."""
    snapshots_df = QueryInputs(spark, data_dir).table("community_snapshots")
    return series.find_episodes_below(
        snapshots_df, AVG_COLUMN_NAMES[COMPOUND], threshold
    )
