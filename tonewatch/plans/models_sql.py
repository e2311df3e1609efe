"""DuckDB reference queries for the :mod:`tonewatch.plans.models` results that need no model."""

from tonewatch.plans import shared_sql as shared

_SCORED_CORPORA = f"""{shared.PREPARED_CORPORA},
{shared.scored("scored", "complete_rows", shared.clean_stream_text("comment"))}"""

ALERT_RULE_METRICS = f"""
WITH {_SCORED_CORPORA},
confusion AS (
    SELECT count(*) FILTER (label = 1 AND sentiment_score_compound < 0) AS tp,
           count(*) FILTER (label = 0 AND sentiment_score_compound < 0) AS fp,
           count(*) FILTER (label = 1 AND sentiment_score_compound >= 0) AS fn,
           count(*) FILTER (label = 0 AND sentiment_score_compound >= 0) AS tn
    FROM scored WHERE corpus = 'toxicity'
)
SELECT *, (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
       sqrt((fp + fn) / greatest(tp + fp + fn + tn, 1)) AS rmse,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM confusion
"""

LEXICON_CLASS_METRICS = f"""
WITH {_SCORED_CORPORA},
pairs AS (
    SELECT sign(label) AS actual, sign(sentiment_score_compound) AS predicted
    FROM scored WHERE corpus = 'sentiment'
),
classes AS (
    SELECT count(*) AS support, count(*) FILTER (predicted = actual) AS hits,
           sum((predicted - actual) ** 2) AS squared_error,
           (SELECT count(*) FROM pairs other WHERE other.predicted = pairs.actual) AS guesses
    FROM pairs GROUP BY actual
)
SELECT sum(support)::BIGINT AS n_examples, sum(hits) / n_examples AS accuracy,
       sqrt(sum(squared_error) / n_examples) AS rmse,
       sum(support * hits / greatest(guesses, 1)) / n_examples AS weighted_precision,
       sum(hits) / n_examples AS weighted_recall,
       sum(support * 2 * hits / (support + guesses)) / n_examples AS weighted_f1
FROM classes
"""

ALERT_RULE_BY_THRESHOLD = f"""
WITH {_SCORED_CORPORA},
tried AS (
    SELECT label, sentiment_score_compound AS score, unnest(range(-9, 10)) / 10 AS threshold
    FROM scored WHERE corpus = 'toxicity' AND label IN (0, 1)
)
SELECT threshold, count(*) FILTER (score < threshold) AS n_alerts,
       count(*) FILTER (label = 1 AND score < threshold) AS tp,
       count(*) FILTER (label = 0 AND score < threshold) AS fp,
       count(*) FILTER (label = 1 AND score >= threshold) AS fn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM tried GROUP BY threshold
"""
