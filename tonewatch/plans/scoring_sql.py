"""DuckDB reference queries for :mod:`tonewatch.plans.scoring`."""

from tonewatch.plans import shared_sql as shared

_EMOJI = (
    r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{E0020}-\x{E007F}\x{FE0F}\x{20E3}]"
    r"\x{200D}?"
)

CLEAN_BODIES = f"""
WITH {shared.PARSED_COMMENTS}
SELECT message_id, {shared.clean_stream_text("body")} AS clean_body FROM parsed_comments
"""

COMPOUND_SCORES = f"""
WITH {shared.SCORED_COMMENTS}
SELECT message_id, sentiment_score_compound FROM scored_comments
"""

POLARITY_AND_SUBJECTIVITY = f"""
WITH {shared.SCORED_COMMENTS}
SELECT message_id, sentiment_score_polarity, sentiment_score_subjectivity FROM scored_comments
"""

MESSAGE_VERDICTS = f"WITH {shared.VERDICTS} SELECT * FROM verdicts"

DISCUSSION_SCORES = f"""
WITH {shared.DISCUSSIONS}
SELECT message_id, id, discussions.* EXCLUDE (message_id)
FROM parsed_submissions JOIN discussions USING (message_id)
"""

_CLEANED_TWICE = shared.clean_stream_text(
    shared.clean_stream_text(shared.CONCATENATED_COMMENTS)
)

CONCATENATED_VS_PER_COMMENT_RATES = f"""
WITH {shared.DISCUSSIONS}, {shared.scored("joined", "parsed_submissions", _CLEANED_TWICE)}
SELECT message_id, sentiment_score_compound AS joined_compound,
       (joined_compound < 0)::DOUBLE AS legacy_rate, negative_comment_rate,
       (legacy_rate >= 0.5) <> (negative_comment_rate >= 0.5) AS alert_differs
FROM joined JOIN discussions USING (message_id)
"""

PACKED_AND_UNPACKED_COMMENTS = f"""
WITH {shared.PARSED_SUBMISSIONS}
SELECT message_id, {shared.CONCATENATED_COMMENTS} AS joined,
       string_split(joined, '|----------|') AS pieces,
       coalesce(pieces = [c FOR c IN comments IF c IS NOT NULL], false) AS round_trip
FROM parsed_submissions
"""

BODIES_WITHOUT_EMOJI = f"""
SELECT id, fetched_at, regexp_replace(body, '{_EMOJI}', '', 'g') AS plain_body,
       plain_body <> body AS had_emoji
FROM api_comments
"""

LIGHTLY_CLEANED_TITLES = rf"""
SELECT id, fetched_at,
       regexp_replace(plain, '''[\pL\pN_]+|\$[\p{{Nd}}.]+|http[{shared.WHITESPACE_CHARS}]+''', '', 'g')
           AS clean_title,
       plain <> title AS had_emoji
FROM (SELECT *, regexp_replace(title, '{_EMOJI}', '', 'g') AS plain FROM api_submissions)
"""
