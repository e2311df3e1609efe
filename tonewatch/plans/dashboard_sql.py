"""DuckDB reference queries for :mod:`tonewatch.plans.dashboard`."""

PANEL_POINTS = """
WITH ranged AS (SELECT *, max(ingest_timestamp) OVER () AS newest FROM community_snapshots)
SELECT panel_group, unnest(['compound', 'polarity', 'subjectivity']) AS metric, subreddit,
       ingest_timestamp,
       unnest([sentiment_score_compound_avg, sentiment_score_polarity_avg,
               sentiment_score_subjectivity_avg])::DOUBLE AS metric_value
FROM ranged JOIN communities USING (subreddit)
WHERE panel_group IN ('general', 'countries')
  AND ingest_timestamp > newest - INTERVAL 6 HOURS AND ingest_timestamp < newest
"""

LEGEND_MEANS = f"""
SELECT panel_group, metric, subreddit, count(*) FILTER (NOT isnan(metric_value)) AS n_points,
       avg(metric_value) FILTER (NOT isnan(metric_value)) AS series_mean
FROM ({PANEL_POINTS}) GROUP BY ALL
"""

WIDE_COMPOUND_SERIES = """
SELECT ingest_timestamp,
       max(value) FILTER (subreddit = 'AskTheLantern') AS askthelantern,
       max(value) FILTER (subreddit = 'gigglewick') AS gigglewick,
       max(value) FILTER (subreddit = 'pixelmoor') AS pixelmoor,
       max(value) FILTER (subreddit = 'snugpaws') AS snugpaws,
       max(value) FILTER (subreddit = 'globewhirl') AS globewhirl
FROM (SELECT *, sentiment_score_compound_avg::DOUBLE AS value FROM community_snapshots)
WHERE subreddit IN ('AskTheLantern', 'gigglewick', 'pixelmoor', 'snugpaws', 'globewhirl')
GROUP BY ingest_timestamp
"""

COLOUR_CHANGES = """
WITH coloured AS (
    SELECT subreddit, ingest_timestamp, upvotes_avg::DOUBLE AS metric_value,
           CASE WHEN isnan(upvotes_avg) THEN NULL
                WHEN upvotes_avg >= 80 THEN 'red' WHEN upvotes_avg < 80 THEN 'green' END AS status
    FROM community_snapshots
)
SELECT *, coalesce(status <> lag(status IGNORE NULLS) OVER series, false) AS changed
FROM coloured WINDOW series AS (PARTITION BY subreddit ORDER BY ingest_timestamp)
"""

NEGATIVE_EPISODES = """
WITH points AS (
    SELECT subreddit, ingest_timestamp, sentiment_score_compound_avg::DOUBLE AS value,
           count(*) FILTER (sentiment_score_compound_avg >= 0) OVER series AS run,
           lead(ingest_timestamp) OVER series AS next_at
    FROM community_snapshots WHERE NOT isnan(sentiment_score_compound_avg)
    WINDOW series AS (PARTITION BY subreddit ORDER BY ingest_timestamp)
)
SELECT subreddit, min(ingest_timestamp) AS started_at, max(ingest_timestamp) AS last_seen_at,
       last(next_at ORDER BY ingest_timestamp) AS resolved_at, count(*) AS n_points,
       min(value) AS lowest
FROM points WHERE value < 0 GROUP BY subreddit, run
"""
