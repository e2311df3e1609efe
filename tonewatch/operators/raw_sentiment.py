"""Sentiment scoring for raw text, including rules that text cleaning would disable.

In addition to the rules of :class:`tonewatch.operators.sentiment.SentimentScorer`:

* emoticons in the lexicon are scored, and any word ending in "n't" is a negation;
* idioms and other fixed phrases are treated as single tokens;
* boosters and negations are scoped to their clause, and double negations cancel out;
* exclamation marks and repeated question marks amplify the score;
* boosters also apply to polarity and subjectivity, and negations also apply to polarity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.functions import sentiment as rules
from tonewatch.functions.text import WHITE_SPACE
from tonewatch.operators.lookup import join_lookup_table
from tonewatch.operators.sentiment import (
    is_all_caps,
    normalise_valence,
    sum_preceding,
    prepare_lexicon,
    with_weighted_valence,
)
from tonewatch.schemas import COMPOUND, POLARITY, SUBJECTIVITY

# Punctuation emphasis weights, from the same paper as the other rule weights.
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_BOOST = 0.18
MAX_QUESTIONS = 3
MANY_QUESTIONS_BOOST = 0.96
# A negation inverts and halves a word's polarity.
POLARITY_NEGATION = -0.5

# Idioms and their valences, on the lexicon's scale from -4 to 4.
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "get lost": -2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}
_MAX_VALENCE = 4.0

# Phrases that modify the following words. Those of kind "word" only prevent a false negation match.
_CONTRACTION = "n't"
PHRASE_KINDS = {
    _CONTRACTION: "negation",
    "least": "negation",
    "at least": "word",
    "very least": "word",
    "not only": "word",
    "never so": "booster",
    "never this": "booster",
    "no doubt": "booster",
    "without doubt": "booster",
    "without a doubt": "booster",
    "just enough": "dampener",
    "kind of": "dampener",
    "sort of": "dampener",
}

_PHRASE_PATTERN = "|".join(
    phrase for phrase in (*IDIOMS, *PHRASE_KINDS) if " " in phrase
)
# Captures a phrase or word without its surrounding punctuation. A token with fewer than two
# alphanumeric characters may be an emoticon, so it is captured whole.
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
_WORD_PATTERN = rf"{_ALPHANUMERIC_PATTERN}[^ ]*{_ALPHANUMERIC_PATTERN}"
_TOKEN_PATTERN = rf"(?=[^ ])(?:[^\p{{L}}\p{{N}} ]++(?={_WORD_PATTERN}))?((?i:{_PHRASE_PATTERN})\b|{_WORD_PATTERN}|[^ ]+)[^ ]*"
# Symbols attached to a word, as in "bad...bad" or "good:)". Hyphens and apostrophes are part of it.
_EMOTICON_PATTERN = r"[:;=][-'^]?(?:[()\[\]/|*]|[DPp]\b)|</?3\b"
_TRAILING_EMOTICON_PATTERN = (
    rf"(?<={_ALPHANUMERIC_PATTERN}{{2}})(?:{_EMOTICON_PATTERN})"
)
_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}\p{M}\s'_-]++"
_LEADING_SYMBOLS_PATTERN = rf"(?:(?<={_ALPHANUMERIC_PATTERN}){_PUNCTUATION_PATTERN}|{_EMOTICON_PATTERN})(?={_ALPHANUMERIC_PATTERN}{{2}})"
_CLAUSE_END_PATTERN = r"(?<![.!?,;])[.!?,;]++(?= |$)|\n"
# Position offset between clauses, large enough that no lookback window crosses a clause boundary.
_CLAUSE_STRIDE = 2**32


def score_raw_text(
    df: DataFrame, key_col: str, text_col: str, lexicon_df: DataFrame
) -> DataFrame:
    """Compute the three sentiment scores of ``text_col`` for each unique ``key_col``.

    Null text gets null scores. Only tokens that match the lexicon are shuffled, once, by key.
    """
    text_window = Window.partitionBy(key_col)
    token_window = text_window.orderBy("position")
    contrast_position = F.min(
        F.when(F.col("token") == rules.CONTRAST_WORD, F.col("position"))
    ).over(text_window)
    matches_df = _match_lexicon_words(df, key_col, text_col, lexicon_df).withColumns(
        {
            "turn": contrast_position,
            "intensity": 1 + sum_preceding(F.col("boost"), token_window, 1),
        }
    )
    boost = (
        F.col("boost")
        + F.signum("boost") * F.col("shouted").cast("int") * rules.CAPITALS_BOOST
    )
    weighted_df = with_weighted_valence(matches_df, token_window, boost)

    valence_sum = F.zeroifnull(F.sum("value"))
    polarity = _apply_booster("polarity") * F.pow(POLARITY_NEGATION, "negations")
    punctuation_boost = F.max("punctuation")
    scores = {
        COMPOUND: normalise_valence(
            valence_sum + F.signum(F.round(valence_sum, 9)) * punctuation_boost
        ),
        POLARITY: F.zeroifnull(F.avg(polarity)),
        SUBJECTIVITY: F.zeroifnull(F.avg(_apply_booster("subjectivity"))),
    }
    has_text = punctuation_boost.isNotNull()
    return weighted_df.groupBy(key_col).agg(
        *(F.when(has_text, score).alias(name) for name, score in scores.items())
    )


def _match_lexicon_words(
    df: DataFrame, key_col: str, text_col: str, lexicon_df: DataFrame
) -> DataFrame:
    """Return the tokens that affect scoring, with their lexicon entries.

    The first row of every text is always kept, so texts without a match are not dropped.
    """
    without_urls = F.regexp_replace(text_col, f"https?://[^{WHITE_SPACE}]+", " ")
    single_spaced = F.regexp_replace(without_urls, rf"[{WHITE_SPACE}&&[^\n]]+", " ")
    apostrophes_normalised = F.replace(single_spaced, F.lit("\u2019"), F.lit("'"))
    emoticons_separated = F.regexp_replace(
        apostrophes_normalised, _TRAILING_EMOTICON_PATTERN, " $0"
    )
    plain_text = F.col("plain")
    lowercased = F.lower("piece")
    token = F.when(lowercased.endswith(_CONTRACTION), _CONTRACTION).otherwise(
        lowercased
    )
    position = F.col("clause_no").cast("bigint") * _CLAUSE_STRIDE + F.zeroifnull(
        "piece_no"
    )
    affects_score = F.col("negates").isNotNull() | (
        F.col("token") == rules.CONTRAST_WORD
    )
    tokens_df = (
        df.select(
            key_col,
            F.regexp_replace(
                emoticons_separated, _LEADING_SYMBOLS_PATTERN, "$0 "
            ).alias("plain"),
        )
        .select(
            key_col,
            F.split(plain_text, _CLAUSE_END_PATTERN).alias("clauses"),
            (plain_text != F.upper(plain_text)).alias("mixed_case"),
            _punctuation_boost(plain_text).alias("punctuation"),
        )
        .select("*", F.posexplode_outer("clauses").alias("clause_no", "clause"))
        .withColumn("pieces", F.regexp_extract_all("clause", F.lit(_TOKEN_PATTERN), 1))
        .select("*", F.posexplode_outer("pieces").alias("piece_no", "piece"))
        .withColumns({"token": token, "position": F.zeroifnull(position)})
        .drop("clauses", "clause", "pieces")
    )
    return (
        join_lookup_table(tokens_df, _entries(lexicon_df), ["token"])
        .filter(affects_score | (F.col("position") == 0))
        .withColumn("shouted", F.col("mixed_case") & is_all_caps(F.col("piece")))
    )


def _entries(lexicon_df: DataFrame) -> DataFrame:
    """Return the prepared lexicon, with the built-in phrases and idioms added as overrides."""

    def build_entry(token: str, kind: str, *values: float | None) -> Column:
        return F.struct(
            F.lit(token), F.lit(kind), *(F.lit(v).cast("double") for v in values)
        )

    phrase_entries = [
        build_entry(token, kind, None, None, None)
        for token, kind in PHRASE_KINDS.items()
    ]
    for idiom, valence in IDIOMS.items():
        phrase_entries.append(
            build_entry(idiom, "word", valence, valence / _MAX_VALENCE, 1.0)
        )
    base_df = lexicon_df.filter(~F.col("token").isin(*PHRASE_KINDS, *IDIOMS))
    phrases_df = lexicon_df.sparkSession.range(0, 1, 1, 1).select(
        F.inline(F.array(*phrase_entries))
    )
    columns = ["token", "kind", "valence", "polarity", "subjectivity"]
    return prepare_lexicon(base_df.select(columns).union(phrases_df))


def _punctuation_boost(text: Column) -> Column:
    exclamation_count, question_count = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(mark)))
        for mark in "!?"
    )
    question_boost = (
        F.when(question_count > MAX_QUESTIONS, MANY_QUESTIONS_BOOST)
        .when(question_count > 1, question_count * QUESTION_BOOST)
        .when(question_count.isNotNull(), 0.0)
    )
    return (
        F.least(exclamation_count, F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_BOOST
        + question_boost
    )


def _apply_booster(score_col: str) -> Column:
    """Scale a word's score by the immediately preceding booster and clamp it to [-1, 1]."""
    scaled = F.col(score_col) * F.col("intensity")
    return F.signum(scaled) * F.least(F.abs(scaled), F.lit(1.0))
