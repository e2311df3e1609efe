"""DuckDB reference queries for :mod:`tonewatch.plans.moderation`."""

from tonewatch.plans import shared_sql as shared

COMMENTS_TABLE = f"""
WITH {shared.STORED_COMMENTS}
SELECT id, api_timestamp, name, author, body, subreddit, upvotes, over_18, permalink,
       {shared.SCORE_COLUMNS}, is_toxic
FROM stored_comments
"""

SUBMISSIONS_TABLE = f"""
WITH {shared.STORED_SUBMISSIONS}
SELECT id, api_timestamp, name, author, title, subreddit, submission_url, upvotes, upvote_ratio,
       permalink, num_comments, {shared.SCORE_COLUMNS}, sentiment_score_compound_of_comments,
       sentiment_score_polarity_of_comments, sentiment_score_subjectivity_of_comments,
       negative_comment_rate, comments
FROM stored_submissions
"""

TRACED_ALERTS = f"""
WITH {shared.STORED_COMMENTS}, {shared.STORED_SUBMISSIONS},
raised AS (
    SELECT 'Negative_Comments' AS topic, true AS is_comment, id, api_timestamp
    FROM moderated_comments WHERE sentiment_score_compound < 0
    UNION ALL SELECT 'Toxic_Comments', true, id, api_timestamp
    FROM moderated_comments WHERE is_toxic
    UNION ALL SELECT 'Negative_Submissions', false, id, api_timestamp
    FROM moderated_submissions WHERE negative_comment_rate >= 0.5
),
posts AS (
    SELECT true AS is_comment, body AS text, * EXCLUDE (topic) FROM stored_comments
    UNION ALL BY NAME
    SELECT false AS is_comment, title AS text, * EXCLUDE (topic) FROM stored_submissions
)
SELECT topic, count(*) AS n_alerts, id, api_timestamp, subreddit, author, permalink, upvotes,
       sentiment_score_compound, text
FROM raised JOIN posts USING (is_comment, id, api_timestamp) GROUP BY ALL
"""

LIVE_DISCUSSIONS = f"""
WITH {shared.SCORED_COMMENTS}, {shared.DISCUSSIONS},
live AS (
    SELECT regexp_extract(permalink, '/comments/([^/]*)', 1) AS id, count(body) AS n_live,
           count(*) FILTER (sentiment_score_compound < 0) AS n_bad
    FROM (FROM scored_comments {shared.LATEST_MESSAGE_FILTER}) WHERE contains(permalink, '/comments/')
    GROUP BY 1
)
SELECT id, api_timestamp, subreddit, negative_comment_rate AS embedded_rate,
       coalesce(n_live, 0) AS n_comments, coalesce(n_bad, 0) AS n_negative,
       coalesce(n_bad / nullif(n_live, 0), 0) AS live_rate, live_rate >= 0.5 AS mostly_negative
FROM (FROM parsed_submissions JOIN discussions USING (message_id) {shared.LATEST_MESSAGE_FILTER})
LEFT JOIN live USING (id)
"""

TIMELY_VERDICTS = f"""
WITH {shared.PARSED_COMMENTS}, {shared.VERDICTS},
timed AS (
    SELECT message_id, id, verdict AS given, epoch_us(replied_at) - epoch_us(sent_at) AS latency
    FROM parsed_comments JOIN verdicts USING (message_id)
    LEFT JOIN (SELECT DISTINCT message_id, replied_at FROM classifier_replies) USING (message_id)
)
SELECT message_id, id, coalesce(latency BETWEEN 0 AND 120000000, false) AS answered,
       CASE WHEN answered THEN latency // 1000 END AS latency_ms,
       CASE WHEN answered THEN given ELSE 'Error' END AS verdict,
       verdict = 'Toxic comment' AS is_toxic
FROM timed
"""

TYPED_ALERTS = f"WITH {shared.PARSED_ALERTS} SELECT * FROM parsed_alerts"

REPORT_LINES = f"""
WITH {shared.PARSED_ALERTS}
SELECT message_id, {shared.period_start("sent_at", 180)} + 180 AS report_epoch,
       replace(topic, 'Negative_', '') AS sheet, uuid, id, author, subreddit, title, body, upvotes,
       sentiment_score_compound, negative_comment_rate, is_toxic
FROM parsed_alerts
"""

ALERT_DIGESTS = f"""
WITH {shared.PARSED_ALERTS}
SELECT topic, to_timestamp({shared.period_start("sent_at", 180)}) AS window_start,
       count(*) AS n_alerts, count(DISTINCT id) AS n_posts,
       count(DISTINCT subreddit) AS n_communities, min(sentiment_score_compound) AS lowest_compound,
       first(message_id ORDER BY sentiment_score_compound, message_id)
           FILTER (sentiment_score_compound IS NOT NULL) AS worst_message_id
FROM parsed_alerts GROUP BY ALL
"""

SHEETS_FROM_FETCHED_POSTS = f"""
WITH {shared.PUBLISHED_POSTS}, {shared.build_discussions_cte("published_submissions")},
{shared.scored("scored_comments", "published_comments", shared.clean_stream_text("body"))},
lines AS (
    SELECT 'Comments' AS sheet, id, subreddit, fetched_at
    FROM scored_comments WHERE sentiment_score_compound < 0
    UNION ALL
    SELECT 'Submissions', id, subreddit, fetched_at
    FROM published_submissions JOIN discussions USING (message_id)
    WHERE negative_comment_rate >= 0.5
)
SELECT {shared.period_start("fetched_at", 180)} + 180 AS report_epoch, sheet, count(*) AS n_alerts,
       count(DISTINCT id) AS n_posts, count(DISTINCT subreddit) AS n_communities
FROM lines GROUP BY ALL
"""

# The moderated messages that trigger each alert type.
NEGATIVE_COMMENT_ROWS = f"""
WITH {shared.STORED_COMMENTS} FROM moderated_comments WHERE sentiment_score_compound < 0
"""

TOXIC_COMMENT_ROWS = (
    f"WITH {shared.STORED_COMMENTS} FROM moderated_comments WHERE is_toxic"
)

NEGATIVE_SUBMISSION_ROWS = f"""
WITH {shared.STORED_SUBMISSIONS} FROM moderated_submissions WHERE negative_comment_rate >= 0.5
"""
