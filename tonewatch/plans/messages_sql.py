"""DuckDB reference queries for :mod:`tonewatch.plans.messages`."""

from tonewatch.plans import shared_sql as shared

REPLAYED_TOPIC = f"""
SELECT message_id, partition_no, sent_at, payload, {shared.INSPECTED_FIELDS}
FROM {shared.with_json_document("comment_messages")}
WHERE topic = 'Subreddit_Comments_AskTheLantern'
"""

TYPED_COMMENTS = f"""
WITH {shared.PARSED_COMMENTS}
SELECT message_id, sent_at, id, name, author, body, subreddit, upvotes, over_18, api_timestamp,
       permalink
FROM parsed_comments
"""

TYPED_SUBMISSIONS = f"""
WITH {shared.PARSED_SUBMISSIONS}
SELECT message_id, sent_at, id, name, author, title, subreddit, upvotes, upvote_ratio,
       api_timestamp, permalink, submission_url, num_comments, num_reports, num_duplicates,
       insertion_timestamp::BIGINT AS insertion_timestamp, comments
FROM parsed_submissions
"""

QUARANTINED_MESSAGES = f"""
WITH {shared.PARSED_COMMENTS}, {shared.PARSED_SUBMISSIONS}
SELECT 'comments' AS source, message_id, topic, sent_at, reason, payload
FROM screened_comments WHERE reason IS NOT NULL
UNION ALL
SELECT 'submissions', message_id, topic, sent_at, reason, payload
FROM screened_submissions WHERE reason IS NOT NULL
"""

COARSE_EVENT_TIMES = f"""
WITH {shared.PARSED_COMMENTS},
rounded AS (SELECT *, "timestamp"::FLOAT::BIGINT AS coarse FROM parsed_comments)
SELECT message_id, id, api_timestamp,
       strftime(make_timestamp(coarse * 1000000), '%Y-%m-%d %H:%M:%S') AS legacy_time,
       (coarse - "timestamp")::INTEGER AS shift_seconds
FROM rounded
"""

# Fields that must be recoverable from the published payloads, regardless of JSON formatting.
_POST_FIELDS = (
    "id, name, author, subreddit, permalink, trunc(created_utc)::BIGINT AS timestamp"
)

PUBLISHED_COMMENT_FIELDS = f"""
WITH {shared.PUBLISHED_POSTS}
SELECT {_POST_FIELDS}, body, over_18, score AS upvotes, is_submitter, created_utc, distinguished,
       edited, parent_id, saved, stickied
FROM published_comments
"""

PUBLISHED_SUBMISSION_FIELDS = f"""
WITH {shared.PUBLISHED_POSTS}
SELECT {_POST_FIELDS}, title, ups AS upvotes, upvote_ratio, url AS submission_url, num_comments,
       num_reports, num_duplicates, epoch_us(fetched_at) // 1000000 AS insertion_timestamp, comments
FROM published_submissions
"""
