"""DuckDB reference queries for :mod:`tonewatch.plans.store`."""

from tonewatch.plans import shared_sql as shared

_AVERAGES_AS_DOUBLE = """
    upvotes_avg::DOUBLE AS upvotes_avg,
    sentiment_score_compound_avg::DOUBLE AS sentiment_score_compound_avg,
    sentiment_score_polarity_avg::DOUBLE AS sentiment_score_polarity_avg,
    sentiment_score_subjectivity_avg::DOUBLE AS sentiment_score_subjectivity_avg"""

STORE_INVENTORY = f"""
WITH {shared.STORED_COMMENTS}, {shared.STORED_SUBMISSIONS}
SELECT 'comments' AS table_name, 15 AS n_columns, count(*) AS n_rows,
       count(DISTINCT subreddit) AS n_communities, max(api_timestamp) AS newest
FROM stored_comments
UNION ALL
SELECT 'submissions', 21, count(*), count(DISTINCT subreddit), max(api_timestamp)
FROM stored_submissions
UNION ALL
SELECT 'subreddit_sentiment_avg', 7, count(DISTINCT (subreddit, ingest_timestamp)),
       count(DISTINCT subreddit), max(ingest_timestamp)
FROM community_snapshots
"""

LATEST_SNAPSHOTS = f"""
SELECT subreddit,
       (row_number() OVER (PARTITION BY subreddit ORDER BY ingest_timestamp DESC))::INTEGER
           AS recency,
       uuid, ingest_timestamp, {_AVERAGES_AS_DOUBLE}
FROM community_snapshots QUALIFY recency <= 10
"""

SNAPSHOTS_BY_UUID = f"""
WITH wanted AS (
    SELECT unnest(list_distinct([min(uuid), max(uuid), '00000000-0000-0000-0000-000000000000']))
        AS uuid
    FROM community_snapshots
)
SELECT uuid, subreddit IS NOT NULL AS found, subreddit, ingest_timestamp, {_AVERAGES_AS_DOUBLE}
FROM wanted LEFT JOIN community_snapshots USING (uuid)
"""

# All candidate rows, including duplicates. Deduplication keeps one of them per submission.
DEDUPLICATED_SUBMISSIONS = f"""
WITH {shared.PARSED_SUBMISSIONS}
SELECT id, api_timestamp, message_id, subreddit, title, upvotes FROM parsed_submissions
"""
