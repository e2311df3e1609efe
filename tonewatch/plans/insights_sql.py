"""DuckDB reference queries for :mod:`tonewatch.plans.insights`."""

from tonewatch.plans import shared_sql as shared

LATENESS_BY_TOPIC = f"""
WITH {shared.PARSED_COMMENTS},
lagged AS (
    SELECT *, (epoch_us(sent_at) - epoch_us(api_timestamp)) / 1e6 AS lag FROM parsed_comments
)
SELECT topic, count(*) AS n_messages, count(*) - count(DISTINCT (id, api_timestamp)) AS n_repeats,
       count(*) FILTER (lag > 120) AS n_late, avg(lag) AS mean_lag_seconds,
       max(lag) AS max_lag_seconds
FROM lagged GROUP BY topic
"""

DAILY_SUMMARY = f"""
WITH {shared.STORED_COMMENTS}
SELECT subreddit, make_timestamp(epoch_us(api_timestamp))::DATE AS day, count(*) AS n_comments,
       count(DISTINCT author) AS n_authors,
       count(*) FILTER (sentiment_score_compound < 0) AS n_negative,
       count(*) FILTER (is_toxic) AS n_toxic,
       count(*) FILTER (is_toxic AND sentiment_score_compound < 0) AS n_both,
       avg(sentiment_score_compound) AS compound_avg
FROM stored_comments GROUP BY ALL
"""

MOST_TOXIC_AUTHORS = f"""
WITH {shared.STORED_COMMENTS},
authors AS (
    SELECT subreddit, author, count(*) AS n_comments, count(*) FILTER (is_toxic) AS n_toxic,
           count(*) FILTER (sentiment_score_compound < 0) AS n_negative,
           max(api_timestamp) FILTER (is_toxic) AS last_toxic_at
    FROM stored_comments WHERE subreddit IS NOT NULL AND author IS NOT NULL GROUP BY ALL
)
SELECT subreddit,
       (row_number() OVER (PARTITION BY subreddit ORDER BY n_toxic DESC, n_negative DESC, author)
       )::INTEGER AS author_rank,
       * EXCLUDE (subreddit)
FROM authors WHERE n_toxic > 0 QUALIFY author_rank <= 10
"""

AGREEMENT_CROSSTAB = f"""
WITH {shared.STORED_COMMENTS}
SELECT sign(sentiment_score_compound)::INTEGER AS compound_sign,
       CASE WHEN abs(sentiment_score_polarity) < 1e-9 THEN 0
            ELSE sign(sentiment_score_polarity)::INTEGER END AS polarity_sign,
       verdict, count(*) AS n_messages, count(*) / sum(count(*)) OVER () AS share
FROM moderated_comments WHERE body IS NOT NULL GROUP BY compound_sign, polarity_sign, verdict
"""

SUPERSEDED_ALERTS = f"""
WITH {shared.STORED_COMMENTS},
alerted AS (
    SELECT id, api_timestamp, count(*) AS n_alerts, min(sentiment_score_compound) AS lowest_compound
    FROM moderated_comments WHERE sentiment_score_compound < 0 GROUP BY ALL
)
SELECT id, api_timestamp, subreddit, n_alerts, lowest_compound,
       sentiment_score_compound AS last_compound, sent_at AS last_sent_at
FROM alerted JOIN stored_comments USING (id, api_timestamp)
WHERE last_compound >= 0 OR last_compound IS NULL
"""

HOURLY_SERVICE_HEALTH = f"""
WITH {shared.VERDICTS},
calls AS (
    SELECT sent_at, verdict, (epoch_us(replied_at) - epoch_us(sent_at)) / 1e6 AS latency
    FROM comment_messages JOIN verdicts USING (message_id)
    LEFT JOIN (SELECT DISTINCT message_id, replied_at FROM classifier_replies) USING (message_id)
)
SELECT to_timestamp({shared.period_start("sent_at", 3600)}) AS hour_start, count(*) AS n_messages,
       count(*) - count(latency) AS n_unanswered,
       count(latency) FILTER (verdict = 'Error') AS n_unusable,
       1 - (n_unanswered + n_unusable) / n_messages AS checked_share,
       avg(latency) AS mean_latency_seconds, max(latency) AS max_latency_seconds
FROM calls GROUP BY hour_start
"""

TITLE_VS_DISCUSSION_SENTIMENT = f"""
WITH {shared.STORED_SUBMISSIONS},
pairs AS (
    SELECT subreddit, negative_comment_rate, sentiment_score_compound AS x,
           sentiment_score_compound_of_comments AS y
    FROM stored_submissions
)
SELECT subreddit, count(*) AS n_submissions,
       count(*) FILTER (negative_comment_rate >= 0.5) AS n_mostly_negative,
       avg(x) AS title_avg, avg(y) AS comments_avg,
       CASE WHEN count(*) >= 3 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9
            THEN corr(x, y) END AS correlation
FROM pairs WHERE subreddit IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY subreddit
"""

# Recurses down from the top-level comments, so comments in a parent cycle are never reached.
_THREAD_HIERARCHY = """
latest AS (
    SELECT id, parent_id, body FROM api_comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
),
placed AS (
    SELECT id, id AS top_comment_id,
           CASE WHEN starts_with(parent_id, 't3_') THEN parent_id[4:] END AS submission_id,
           []::VARCHAR[] AS ancestors
    FROM latest child
    WHERE NOT EXISTS (FROM latest parent WHERE 't1_' || parent.id = child.parent_id)
    UNION ALL
    SELECT latest.id, top_comment_id, submission_id, list_prepend(placed.id, ancestors)
    FROM placed JOIN latest ON latest.parent_id = 't1_' || placed.id
)"""

THREAD_POSITIONS = f"""
WITH RECURSIVE {_THREAD_HIERARCHY}
SELECT id, top_comment_id, submission_id, len(ancestors)::INTEGER AS depth
FROM latest LEFT JOIN placed USING (id)
"""

SUBTREE_NEGATIVITY = f"""
WITH RECURSIVE {_THREAD_HIERARCHY}, {shared.scored("replies", "latest", shared.clean_stream_text("body"))},
beneath AS (
    SELECT unnest(ancestors) AS id, generate_subscripts(ancestors, 1) AS distance,
           sentiment_score_compound
    FROM placed JOIN replies USING (id)
)
SELECT id, count(*) AS n_descendants,
       count(*) FILTER (sentiment_score_compound < 0) AS n_negative,
       max(distance)::INTEGER AS height, n_negative / n_descendants AS negative_rate,
       negative_rate >= 0.5 AS mostly_negative
FROM beneath GROUP BY id
"""

# Exact baselines for the three approximate queries.
EXACT_AUTHOR_COUNTS = f"""
WITH {shared.PARSED_COMMENTS}, {shared.PARSED_SUBMISSIONS}
SELECT subreddit, count(*) AS n_messages, count(DISTINCT author) AS n_authors
FROM (
    SELECT subreddit, author FROM parsed_comments
    UNION ALL
    SELECT subreddit, author FROM parsed_submissions
)
WHERE subreddit IS NOT NULL GROUP BY subreddit ORDER BY subreddit
"""

SORTED_SCORES = f"""
WITH {shared.SCORED_COMMENTS}
SELECT subreddit, list_sort(list(sentiment_score_compound)) AS scores FROM scored_comments
WHERE subreddit IS NOT NULL AND body IS NOT NULL GROUP BY subreddit ORDER BY subreddit
"""

ALERT_WORDS = f"""
WITH {shared.PARSED_ALERTS},
words AS (
    SELECT topic, unnest({shared.split_words(shared.clean_training_text("body"))}) AS word
    FROM parsed_alerts
)
FROM words ANTI JOIN stop_words USING (word)
"""
