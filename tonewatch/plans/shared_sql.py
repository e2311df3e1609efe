"""DuckDB SQL versions of parsing, cleaning and scoring, shared by the ``*_sql`` modules.

Patterns and weights are deliberately duplicated, step by step, so that a bug in the Spark code is
not masked by shared logic. Upper-case constants are lists of common table expressions (CTEs)
unless noted otherwise.
"""

from tonewatch.schemas import ALERT_FIELDS, COMMENTS, SUBMISSIONS, Feed, Schema

# Contents of the regex character class for whitespace, without the brackets.
WHITESPACE_CHARS = r"\p{Z}\t-\r\x{85}\x1c-\x1f"

# SQL expression: the payload if it is a single valid JSON object. For duplicate keys, DuckDB
# returns the first occurrence but the last must take precedence, so the field order is reversed.
JSON_DOCUMENT = """
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN
        concat('{', array_to_string(list_reverse([
            concat(to_json(field[1]), ':', coalesce(field[2], 'null'))
            FOR field IN list_zip(json_keys(payload), payload -> '$.*')]), ','), '}')
    END END"""

_JSON_TYPES = {
    "int": ("'BIGINT', 'UBIGINT'", "INTEGER"),
    "double": ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"),
    "boolean": ("'BOOLEAN'", "BOOLEAN"),
}


def _extract_json_field(name: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"(doc ->> '$.{name}')"
    if sql_type == "array<string>":
        return f"CASE WHEN json_type(doc, '$.{name}') = 'ARRAY' THEN (doc ->> '$.{name}[*]') END"
    accepted_types, target_type = _JSON_TYPES[sql_type]
    cast_expr = f"try_cast(doc ->> '$.{name}' AS {target_type})"
    return f"CASE WHEN json_type(doc, '$.{name}') IN ({accepted_types}) THEN {cast_expr} END"


def _extract_json_fields(fields: Schema) -> str:
    return ", ".join(
        f'{_extract_json_field(name, sql_type)} AS "{name}"'
        for name, sql_type in fields.items()
    )


def _chain_replacements(expr: str, replacements: list[tuple[str, str]]) -> str:
    for pattern, replacement in replacements:
        expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return expr


def with_json_document(table: str) -> str:
    """Return a subquery that adds ``doc``: the payload if it is a single valid JSON object."""
    return f"(SELECT *, {JSON_DOCUMENT} AS doc FROM {table})"


def clean_stream_text(text_expr: str) -> str:
    """Return a SQL expression that applies the streaming text cleaning rules."""
    replacements = [
        (f"http[^{WHITESPACE_CHARS}]+", ""),
        (r"[^\x00-\x7f]", ""),
        (r"[\n\r]", " "),
        (r"@\w+", ""),
        ("#", ""),
        ("RT", ""),
        (":", ""),
        ('<a href="', ""),
        (rf"\t|[^\w{WHITESPACE_CHARS}@$%^*()<>/|{{}}~]", " "),
        (" +", " "),
    ]
    return _chain_replacements(text_expr, replacements)


def clean_training_text(text_expr: str) -> str:
    """Return a SQL expression that applies the training text cleaning rules."""
    replacements = [
        (rf"(https?://|www\.)[^{WHITESPACE_CHARS}]+", ""),
        (r"[^A-Za-z0-9 \t\x0b-\x0d\x1c-\x1f]", ""),
        (r"[ \t]+", " "),
    ]
    return f"lower({_chain_replacements(text_expr, replacements)})"


def split_words(text_expr: str) -> str:
    """Return a SQL expression that splits text on whitespace into a list of words."""
    return f"regexp_extract_all({text_expr}, '[^{WHITESPACE_CHARS}]+')"


def period_start(timestamp_expr: str, seconds: int) -> str:
    """Return a SQL expression that floors a timestamp to its period start, in epoch seconds."""
    return f"(floor(epoch_us({timestamp_expr}) / {seconds}e6)::BIGINT * {seconds})"


def scored(name: str, source: str, cleaned_expr: str) -> str:
    """Build the CTE ``name``: ``source`` plus the three sentiment scores of ``cleaned_expr``."""
    return f"""
{name}_texts AS MATERIALIZED (SELECT *, {cleaned_expr} AS scored_text FROM {source}),
{name}_distinct AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, scored_text, {split_words("scored_text")} AS words
    FROM (SELECT DISTINCT scored_text FROM {name}_texts WHERE scored_text IS NOT NULL)
),
{name}_words AS (
    SELECT text_no, place, word,
           regexp_matches(word, '[A-Z]') AND NOT regexp_matches(word, '[a-z]') AS capitals,
           if(isnan(valence), NULL, valence) AS valence,
           if(isnan(polarity), NULL, polarity) AS polarity,
           if(isnan(subjectivity), NULL, subjectivity) AS subjectivity,
           CASE kind WHEN 'booster' THEN 0.293e0 WHEN 'dampener' THEN -0.293e0 ELSE 0 END AS boost,
           CASE kind WHEN 'negation' THEN -0.74e0 ELSE 1 END AS flip
    FROM (
        SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM {name}_distinct
    ) LEFT JOIN lexicon ON token = lower(word)
),
{name}_values AS (
    SELECT text_no, polarity, subjectivity,
           (valence + sign(valence) * (
               CASE WHEN capitals AND NOT bool_and(capitals) OVER whole THEN 0.733e0 ELSE 0 END
               + lag(boost, 1, 0) OVER reading
               + lag(boost, 2, 0) OVER reading * 0.95e0
               + lag(boost, 3, 0) OVER reading * 0.9e0))
           * lag(flip, 1, 1) OVER reading
           * lag(flip, 2, 1) OVER reading
           * lag(flip, 3, 1) OVER reading
           * CASE sign(place - min(place) FILTER (lower(word) = 'but') OVER whole)
                 WHEN -1 THEN 0.5e0 WHEN 1 THEN 1.5e0 ELSE 1 END AS value
    FROM {name}_words
    WINDOW whole AS (PARTITION BY text_no), reading AS (PARTITION BY text_no ORDER BY place)
),
{name}_totals AS (
    SELECT scored_text, coalesce(sum(value), 0) AS total,
           coalesce(avg(polarity), 0) AS polarity, coalesce(avg(subjectivity), 0) AS subjectivity
    FROM {name}_distinct LEFT JOIN {name}_values USING (text_no)
    GROUP BY scored_text
),
{name} AS (
    SELECT texts.*, round(total / sqrt(total * total + 15), 4) AS sentiment_score_compound,
           polarity AS sentiment_score_polarity, subjectivity AS sentiment_score_subjectivity
    FROM {name}_texts texts LEFT JOIN {name}_totals USING (scored_text)
)"""


def _build_parse_ctes(feed: Feed, table: str) -> str:
    return f"""
screened_{feed.name} AS (
    SELECT *, CASE WHEN NOT starts_with(topic, '{feed.topic_prefix}') THEN 'other_topic'
                   WHEN coalesce(payload, '') = '' THEN 'no_payload'
                   WHEN doc IS NULL THEN 'not_an_object'
                   WHEN id IS NULL THEN 'no_id'
                   WHEN "timestamp" IS NULL THEN 'no_timestamp' END AS reason
    FROM (SELECT *, {_extract_json_fields(feed.fields)} FROM {with_json_document(table)})
),
parsed_{feed.name} AS (
    SELECT * EXCLUDE (payload, doc), to_timestamp("timestamp") AS api_timestamp
    FROM screened_{feed.name} WHERE reason IS NULL
)"""


# Column lists for SELECT clauses.
INSPECTED_FIELDS = f"""
    {_extract_json_fields({name: "string" for name in ("id", "name", "author", "body", "subreddit")})},
    {_extract_json_fields({"upvotes": "int", "downvotes": "int", "over_18": "boolean"})},
    ({_extract_json_field("timestamp", "int")})::BIGINT AS "timestamp", {_extract_json_fields({"permalink": "string"})}"""
SCORE_COLUMNS = (
    "sentiment_score_compound, sentiment_score_polarity, sentiment_score_subjectivity"
)

PARSED_COMMENTS = _build_parse_ctes(COMMENTS, "comment_messages")
PARSED_SUBMISSIONS = _build_parse_ctes(SUBMISSIONS, "submission_messages")

PARSED_ALERTS = f"""
parsed_alerts AS (
    SELECT message_id, topic, sent_at, alert_key, {_extract_json_fields(ALERT_FIELDS)}
    FROM {with_json_document("alert_messages")}
    WHERE doc IS NOT NULL
      AND topic IN ('Negative_Submissions', 'Negative_Comments', 'Toxic_Comments')
)"""

SCORED_COMMENTS = f"""{PARSED_COMMENTS},
{scored("scored_comments", "parsed_comments", clean_stream_text("body"))}"""

VERDICTS = """
entries AS (
    SELECT message_id, unnest(scores[1]) AS entry, generate_subscripts(scores[1], 1) AS place
    FROM (SELECT DISTINCT message_id, scores FROM classifier_replies)
),
best AS (
    SELECT message_id, first(entry ORDER BY entry.score DESC, place) AS winner
    FROM entries GROUP BY message_id
    HAVING bool_and(coalesce(NOT isnan(entry.score), false))
),
verdicts AS (
    SELECT message_id, winner.label AS best_label, winner.score AS best_score,
           CASE WHEN winner.score IS NULL THEN 'Error'
                WHEN winner.label = 'LABEL_1' THEN 'Toxic comment'
                ELSE 'Non-toxic comment' END AS verdict,
           verdict = 'Toxic comment' AS is_toxic
    FROM comment_messages LEFT JOIN best USING (message_id)
)"""

# QUALIFY clause that keeps the latest message for each post.
LATEST_MESSAGE_FILTER = """
    QUALIFY row_number() OVER (
        PARTITION BY id, api_timestamp ORDER BY sent_at DESC, message_id DESC) = 1"""

STORED_COMMENTS = f"""{SCORED_COMMENTS}, {VERDICTS},
moderated_comments AS (
    SELECT scored_comments.* REPLACE (scored_text AS body), is_toxic, verdict
    FROM scored_comments JOIN verdicts USING (message_id)
),
stored_comments AS (SELECT * FROM moderated_comments {LATEST_MESSAGE_FILTER})"""


def build_discussions_cte(submissions_table: str) -> str:
    """Build the CTE ``discussions``, which aggregates ``comments`` per ``message_id``."""
    return f"""
elements AS (SELECT message_id, unnest(comments) AS element FROM {submissions_table}),
{scored("scored_elements", "elements", clean_stream_text("element"))},
discussions AS (
    SELECT message_id, count(element) AS n_comments,
           count(*) FILTER (sentiment_score_compound < 0) AS n_negative,
           n_negative / greatest(n_comments, 1) AS negative_comment_rate,
           avg(sentiment_score_compound) AS sentiment_score_compound_of_comments,
           avg(sentiment_score_polarity) AS sentiment_score_polarity_of_comments,
           avg(sentiment_score_subjectivity) AS sentiment_score_subjectivity_of_comments
    FROM {submissions_table} LEFT JOIN scored_elements USING (message_id)
    GROUP BY message_id
)"""


DISCUSSIONS = f"{PARSED_SUBMISSIONS}, {build_discussions_cte('parsed_submissions')}"

# SQL expression: a submission's comments concatenated into one string.
CONCATENATED_COMMENTS = "coalesce(array_to_string(comments, '|----------|'), '')"

STORED_SUBMISSIONS = f"""{DISCUSSIONS},
{scored("scored_titles", "parsed_submissions", clean_stream_text("title"))},
moderated_submissions AS (
    SELECT * REPLACE (scored_text AS title, {clean_stream_text(CONCATENATED_COMMENTS)} AS comments)
    FROM scored_titles JOIN discussions USING (message_id)
),
stored_submissions AS (SELECT * FROM moderated_submissions {LATEST_MESSAGE_FILTER})"""

PREPARED_CORPORA = f"""
complete_rows AS (
    SELECT * FROM (
        SELECT 'toxicity' AS corpus, row_id, comment, label::DOUBLE AS label FROM toxicity_corpus
        UNION ALL
        SELECT 'sentiment', row_id, comment, label FROM sentiment_corpus
    ) WHERE comment IS NOT NULL AND NOT isnan(label)
),
cleaned AS (
    SELECT *, {split_words("clean_comment")} AS words
    FROM (SELECT *, {clean_training_text("comment")} AS clean_comment FROM complete_rows)
),
corpus_words AS (
    SELECT corpus, row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM cleaned
),
kept AS (
    SELECT corpus, row_id, string_agg(word, ' ' ORDER BY place) AS kept_text, count(*) AS n_kept
    FROM corpus_words ANTI JOIN stop_words USING (word) GROUP BY corpus, row_id
),
prepared AS (
    SELECT corpus, row_id, label, coalesce(kept_text, '') AS text,
           (len(words) - coalesce(n_kept, 0))::INTEGER AS n_removed
    FROM cleaned LEFT JOIN kept USING (corpus, row_id)
)"""

PUBLISHED_POSTS = """
published_comments AS (
    SELECT * REPLACE (author.name AS author, subreddit.display_name AS subreddit)
    FROM api_comments WHERE author.name IS NOT NULL AND subreddit.display_name IS NOT NULL
),
published_submissions AS MATERIALIZED (
    SELECT row_number() OVER () AS message_id, * REPLACE (
        author.name AS author, subreddit.display_name AS subreddit,
        coalesce(CASE WHEN num_comments > 0 THEN [c.body FOR c IN comments] END, []) AS comments)
    FROM api_submissions
    WHERE author.name IS NOT NULL AND subreddit.display_name IS NOT NULL
      AND (num_comments <= 0
           OR num_comments > 0
              AND coalesce(len([1 FOR c IN comments IF c.author.name IS NULL]), 0) = 0)
)"""
