"""DuckDB reference queries for :mod:`tonewatch.plans.corpus`."""

from tonewatch.plans import shared_sql as shared

_WORD_COUNTS = f"""{shared.PREPARED_CORPORA},
word_counts AS (
    SELECT corpus, word, count(*) AS n_occurrences, min([row_id, place]) AS first_seen
    FROM corpus_words GROUP BY corpus, word
)"""


def _histogram_sql(lengths_sql: str, bins: int) -> str:
    return f"""
WITH {shared.PREPARED_CORPORA}, lengths AS ({lengths_sql}),
edges AS (
    SELECT corpus, unnest(range({bins}))::INTEGER AS bin,
           min(n) - (min(n) = max(n))::INTEGER * 0.5 AS low,
           max(n) + (min(n) = max(n))::INTEGER * 0.5 AS high
    FROM lengths GROUP BY corpus
)
SELECT edges.corpus, bin, low + bin * (high - low) / {bins} AS bin_start,
       low + (bin + 1) * (high - low) / {bins} AS bin_end, count(n) AS n_texts
FROM edges LEFT JOIN lengths
  ON edges.corpus = lengths.corpus AND (n - low) * {bins} >= bin * (high - low)
 AND ((n - low) * {bins} < (bin + 1) * (high - low) OR bin = {bins} - 1)
GROUP BY ALL
"""


COLUMN_PROFILE = """
WITH presence AS (
    SELECT 'toxicity' AS corpus, 'int' AS label_type, row_id, comment, label FROM toxicity_corpus
    UNION ALL
    SELECT 'sentiment', 'double', row_id, comment, if(isnan(label), NULL, label)
    FROM sentiment_corpus
)
SELECT corpus, unnest(['row_id', 'comment', 'label']) AS column_name,
       unnest(['bigint', 'string', label_type]) AS data_type, count(*) AS n_rows,
       unnest([count(row_id), count(comment), count(label)]) AS n_present,
       count(*) FILTER (comment IS NOT NULL AND label IS NOT NULL) AS n_complete_rows
FROM presence GROUP BY corpus, label_type
"""

CLEAN_TEXTS = (
    f"WITH {shared.PREPARED_CORPORA} SELECT corpus, row_id, clean_comment FROM cleaned"
)

TEXTS_WITHOUT_STOP_WORDS = f"""
WITH {shared.PREPARED_CORPORA} SELECT corpus, row_id, text, n_removed FROM prepared
"""

LABEL_BALANCE = f"""
WITH {shared.PREPARED_CORPORA},
staged AS (
    SELECT 'complete' AS stage, label FROM prepared WHERE corpus = 'toxicity'
    UNION ALL
    SELECT 'short', label FROM prepared WHERE corpus = 'toxicity' AND length(text) < 200
)
SELECT stage, label::INTEGER AS label, count(*) AS n_examples,
       count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
FROM staged GROUP BY stage, label
"""

CLASS_BALANCE = """
SELECT sign(label)::INTEGER AS sentiment, sentiment + 1 AS class_index, count(*) AS n_examples,
       count(*) / sum(count(*)) OVER () AS share
FROM sentiment_corpus WHERE comment IS NOT NULL AND NOT isnan(label) GROUP BY sentiment
"""

WORD_COUNTS = f"WITH {_WORD_COUNTS} SELECT corpus, word, n_occurrences FROM word_counts"

TOP_WORDS = f"""
WITH {_WORD_COUNTS}
SELECT corpus,
       (row_number() OVER (PARTITION BY corpus ORDER BY n_occurrences DESC, first_seen))::INTEGER
           AS word_rank,
       word, n_occurrences
FROM word_counts QUALIFY word_rank <= 10
"""

CLOUD_WORDS = f"""
WITH {_WORD_COUNTS}
SELECT corpus, word, n_occurrences,
       n_occurrences / max(n_occurrences) OVER (PARTITION BY corpus) AS weight
FROM word_counts ANTI JOIN stop_words USING (word)
WHERE NOT regexp_full_match(word, '[0-9]+')
QUALIFY row_number() OVER (PARTITION BY corpus ORDER BY n_occurrences DESC, word) <= 200
"""

CLEANER_DIFFERENCES = f"""
WITH {shared.PREPARED_CORPORA},
by_cleaner AS (
    SELECT true AS training, word FROM corpus_words WHERE corpus = 'toxicity'
    UNION ALL
    SELECT false, lower(unnest({shared.split_words(shared.clean_stream_text("comment"))}))
    FROM complete_rows WHERE corpus = 'toxicity'
)
SELECT word, count(*) FILTER (training) AS n_training, count(*) FILTER (NOT training) AS n_stream
FROM by_cleaner GROUP BY word HAVING n_training <> n_stream
"""

LENGTH_HISTOGRAM = _histogram_sql(
    "SELECT corpus, length(clean_comment) AS n FROM cleaned", 10
)

_SHORT_LENGTHS = """
SELECT corpus, length(text) AS n FROM prepared WHERE corpus = 'toxicity' AND n < 200"""
SHORT_LENGTH_HISTOGRAM = (
    f"SELECT * EXCLUDE (corpus) FROM ({_histogram_sql(_SHORT_LENGTHS, 30)})"
)

SPLIT_BALANCE = f"""
WITH {shared.PREPARED_CORPORA},
classes AS (
    SELECT corpus, label::INTEGER AS class_index, count(*) AS n, count(*) // 2 AS used
    FROM prepared WHERE corpus = 'toxicity' AND label IN (0, 1) AND length(text) < 200 GROUP BY ALL
    UNION ALL
    SELECT corpus, sign(label)::INTEGER + 1, count(*), count(*)
    FROM prepared WHERE corpus = 'sentiment' GROUP BY ALL
),
sizes AS (
    SELECT corpus, class_index, unnest(['train', 'validation', 'test', 'holdout']) AS split,
           unnest([used - rest, rest // 2, rest - rest // 2, n - used]) AS n_examples
    FROM (SELECT *, used - (4 * used) // 5 AS rest FROM classes)
)
SELECT corpus, split, class_index, n_examples,
       (sum(n_examples) OVER (PARTITION BY corpus, split))::BIGINT AS split_rows,
       n_examples / split_rows AS class_share
FROM sizes WHERE n_examples > 0
"""
