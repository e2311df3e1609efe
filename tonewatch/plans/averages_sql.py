"""DuckDB reference queries for :mod:`tonewatch.plans.averages`."""

from tonewatch.plans import shared_sql as shared
from tonewatch.plans.dashboard_sql import PANEL_POINTS

_FILTERED_COMMENTS = f"""{shared.SCORED_COMMENTS},
counted AS (SELECT * FROM scored_comments WHERE subreddit IS NOT NULL)"""

_AVG_COLUMNS_TEMPLATE = """
    avg(upvotes) {frame} AS upvotes_avg,
    avg(sentiment_score_compound) {frame} AS sentiment_score_compound_avg,
    avg(sentiment_score_polarity) {frame} AS sentiment_score_polarity_avg,
    avg(sentiment_score_subjectivity) {frame} AS sentiment_score_subjectivity_avg"""
_GROUP_AVG_COLUMNS = _AVG_COLUMNS_TEMPLATE.format(frame="")

COMMUNITY_MEANS = f"""
WITH {_FILTERED_COMMENTS}
SELECT subreddit, count(*) AS n_messages, {_GROUP_AVG_COLUMNS} FROM counted GROUP BY subreddit
"""

LATEST_RUNNING_MEANS = f"SELECT * EXCLUDE (n_messages) FROM ({COMMUNITY_MEANS})"

RUNNING_MEANS_BY_PERIOD = f"""
WITH {_FILTERED_COMMENTS},
periods AS (
    SELECT *, to_timestamp({shared.period_start("sent_at", 120)} + 120) AS ingest_timestamp
    FROM counted
)
SELECT DISTINCT ON (subreddit, ingest_timestamp)
       subreddit, ingest_timestamp, count(*) OVER so_far AS n_messages,
       {_AVG_COLUMNS_TEMPLATE.format(frame="OVER so_far")}
FROM periods
WINDOW so_far AS (PARTITION BY subreddit ORDER BY ingest_timestamp)
"""

RUNNING_MEAN_PANELS = f"""
WITH community_snapshots AS ({RUNNING_MEANS_BY_PERIOD}) FROM ({PANEL_POINTS})
"""

CLOSED_WINDOW_MEANS = f"""
WITH {_FILTERED_COMMENTS}
SELECT subreddit, to_timestamp({shared.period_start("sent_at", 120)}) AS window_start,
       count(*) AS n_messages, {_GROUP_AVG_COLUMNS}
FROM counted
WHERE window_start + INTERVAL 4 MINUTES <= (SELECT max(sent_at) FROM counted)
GROUP BY ALL
"""

HOURLY_MEANS = f"""
WITH {_FILTERED_COMMENTS},
lagged AS (SELECT *, epoch_us(sent_at) - epoch_us(api_timestamp) AS lag FROM counted)
SELECT subreddit, to_timestamp({shared.period_start("api_timestamp", 3600)}) AS hour_start,
       count(*) AS n_messages, count(*) FILTER (lag > 120e6) AS n_late, {_GROUP_AVG_COLUMNS}
FROM lagged WHERE lag <= 86400e6 GROUP BY ALL
"""

TRAILING_NEGATIVE_SHARES = f"""
WITH {_FILTERED_COMMENTS},
windowed AS (SELECT *, unnest(range(1, 7)) AS hours_on FROM counted WHERE body IS NOT NULL)
SELECT subreddit, to_timestamp({shared.period_start("sent_at", 3600)} + 3600 * hours_on) AS window_end,
       count(*) AS n_messages, count(*) FILTER (sentiment_score_compound < 0) AS n_negative,
       n_negative / n_messages AS negative_share, negative_share >= 0.5 AS mostly_negative
FROM windowed GROUP BY subreddit, window_end
"""
