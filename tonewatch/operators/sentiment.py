"""Score cleaned texts against a lexicon table of any size."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tonewatch.functions import sentiment as rules
from tonewatch.functions.numbers import nan_to_null
from tonewatch.functions.text import words
from tonewatch.operators.lookup import join_lookup_table, salted_text_key
from tonewatch.schemas import SCORES

# A lexicon of this size uses about 10 MB per executor.
MAX_BROADCAST_ENTRIES = 200_000


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """Null out unusable lexicon values and convert ``kind`` to ``boost`` and ``negates``."""
    kind = F.col("kind")
    valence = nan_to_null(F.col("valence"))
    boost_sign = F.when(kind == "booster", 1).when(kind == "dampener", -1).otherwise(0)
    return lexicon.filter(F.col("token") != "").select(
        "token",
        F.when(valence != 0, valence).alias("valence"),
        nan_to_null(F.col("polarity")).alias("polarity"),
        nan_to_null(F.col("subjectivity")).alias("subjectivity"),
        (boost_sign * rules.MODIFIER_BOOST).alias("boost"),
        (kind == "negation").cast("int").alias("negates"),
    )


def is_all_caps(word: Column) -> Column:
    """Check whether a word contains letters and none of them is lowercase."""
    return (word == F.upper(word)) & (word != F.lower(word))


def sum_preceding(
    value: Column, token_window: WindowSpec, max_distance: int, min_distance: int = 1
) -> Column:
    """Sum ``value`` over the tokens ``min_distance`` to ``max_distance`` positions earlier."""
    return F.zeroifnull(
        F.sum(value).over(token_window.rangeBetween(-max_distance, -min_distance))
    )


def with_weighted_valence(
    matches_df: DataFrame, token_window: WindowSpec, boost: Column
) -> DataFrame:
    """Apply the scoring rules to lexicon matches, adding ``negations`` and ``value``.

    ``token_window`` orders each text's tokens by ``position``. The input must also have
    ``shouted`` (the all-caps emphasis flag) and ``turn`` (the position of the text's first "but").
    """
    emphasis = F.col("shouted").cast("int") * rules.CAPITALS_BOOST
    for distance, weight in rules.WEIGHT_BY_DISTANCE.items():
        emphasis += weight * sum_preceding(boost, token_window, distance, distance)
    before_contrast = F.col("position") < F.col("turn")
    after_contrast = F.col("position") > F.col("turn")
    weighted_valence = (
        (F.col("valence") + F.signum("valence") * F.col("emphasis"))
        * F.pow(rules.NEGATION_FACTOR, "negations")
        * F.when(before_contrast, rules.BEFORE_CONTRAST)
        .when(after_contrast, rules.AFTER_CONTRAST)
        .otherwise(1.0)
    )
    negation_count = sum_preceding(
        F.col("negates"), token_window, max(rules.WEIGHT_BY_DISTANCE)
    )
    with_modifiers_df = matches_df.withColumns(
        {"emphasis": emphasis, "negations": negation_count}
    )
    return with_modifiers_df.withColumn("value", weighted_valence)


def normalise_valence(total: Column) -> Column:
    """Normalise a sum of valences to the range [-1, 1]."""
    return F.round(
        total / F.sqrt(total * total + rules.NORMALISATION_ALPHA),
        rules.COMPOUND_DECIMALS,
    )


class SentimentScorer:
    """Computes compound, polarity and subjectivity scores for cleaned texts.

    The compound score sums the valences of a text's words, adjusted for capitalisation, for
    boosters, dampeners and negations in the three preceding words, and for a contrastive "but".
    Polarity and subjectivity are unweighted means over the words that have a value. A text with no
    rated words scores 0, and a null text scores null.

    A lexicon of up to ``max_shipped`` entries is sent to the executors, so scoring is a simple
    projection. A larger lexicon is joined to the tokens instead. The join requires a shuffle, so
    streams are scored per micro-batch inside ``foreachBatch``.
    """

    def __init__(self, lexicon: DataFrame, max_shipped: int = MAX_BROADCAST_ENTRIES):
        self._entries = prepare_lexicon(lexicon)
        collected_entries = self._entries.limit(max_shipped + 1).toArrow()
        self._shipped = (
            collected_entries if len(collected_entries) <= max_shipped else None
        )

    def score(self, df: DataFrame, cleaned_text: Column) -> DataFrame:
        """Add the three ``sentiment_score_*`` columns for ``cleaned_text``."""
        if self._shipped is None:
            scored_df = _score_by_join(df, cleaned_text, self._entries, "_scores")
        else:
            scored_df = df.withColumn(
                "_scores", rules.text_scorer(self._shipped)(cleaned_text)
            )
        return _unpack_scores(scored_df)

    def score_each(
        self, df: DataFrame, cleaned_texts: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, an array with one score struct per element of ``cleaned_texts``."""
        if self._shipped is None:
            return _score_lists_by_join(df, cleaned_texts, self._entries, output_col)
        return df.withColumn(
            output_col, rules.list_scorer(self._shipped)(cleaned_texts)
        )

    def score_both(
        self,
        df: DataFrame,
        cleaned_text: Column,
        cleaned_texts: Column,
        output_col: str,
    ) -> DataFrame:
        """Apply :meth:`score` and :meth:`score_each` together, using one Python worker per task."""
        if self._shipped is None:
            return self.score_each(
                self.score(df, cleaned_text), cleaned_texts, output_col
            )
        score_cols = {
            "_scores": rules.text_scorer(self._shipped)(cleaned_text),
            output_col: rules.list_scorer(self._shipped)(cleaned_texts),
        }
        return _unpack_scores(df.withColumns(score_cols))


def _unpack_scores(scored_df: DataFrame) -> DataFrame:
    fields = (F.col(f"_scores.{name}") for name in rules.SCORE_FIELDS)
    return scored_df.withColumns(dict(zip(SCORES, fields))).drop("_scores")


def _score_by_join(
    df: DataFrame, text: Column, entries_df: DataFrame, output_col: str
) -> DataFrame:
    """Score texts by joining their tokens to the lexicon. Each window partition holds one text."""
    keyed_df = df.withColumn("_text", text).withColumn(
        "_digest", salted_text_key(df, "_text")
    )
    texts_df = (
        keyed_df.select("_digest", "_text")
        .distinct()
        .withColumn("words", words("_text"))
    )
    contrast_position = F.array_position(words(F.lower("_text")), rules.CONTRAST_WORD)
    tokens_df = texts_df.select(
        "_digest",
        "words",
        F.exists("words", lambda word: ~is_all_caps(word)).alias("mixed_case"),
        (F.nullif(contrast_position, F.lit(0)) - 1).alias("turn"),
    ).select(
        "_digest", "mixed_case", "turn", F.posexplode("words").alias("position", "word")
    )
    matches_df = (
        join_lookup_table(
            tokens_df.withColumn("token", F.lower("word")), entries_df, ["token"]
        )
        .filter(F.col("boost").isNotNull())
        .withColumn("shouted", F.col("mixed_case") & is_all_caps(F.col("word")))
    )

    token_window = Window.partitionBy("_digest").orderBy("position")
    agg_exprs = (
        normalise_valence(F.sum("value")),
        F.avg("polarity"),
        F.avg("subjectivity"),
    )
    scores_df = (
        with_weighted_valence(matches_df, token_window, F.col("boost"))
        .groupBy("_digest")
        .agg(_score_struct(*map(F.zeroifnull, agg_exprs)).alias(output_col))
    )
    neutral_scores = F.when(
        F.col("_text").isNotNull(), _score_struct(*[F.lit(0.0)] * len(agg_exprs))
    )
    return (
        keyed_df.join(scores_df, "_digest", "left")
        .withColumn(output_col, F.coalesce(output_col, neutral_scores))
        .select(*df.columns, output_col)
    )


def _score_struct(*scores: Column) -> Column:
    return F.struct(*scores).cast(rules.SCORE_TYPE)


def _score_lists_by_join(
    df: DataFrame, texts: Column, entries_df: DataFrame, output_col: str
) -> DataFrame:
    join_key = salted_text_key(df, F.to_json("_texts"))
    keyed_df = df.withColumn("_texts", texts).withColumn("_list", join_key)
    elements_df = (
        keyed_df.select("_list", "_texts")
        .dropDuplicates(["_list"])
        .select("_list", F.posexplode("_texts").alias("index", "element"))
    )
    scores_df = (
        _score_by_join(elements_df, F.col("element"), entries_df, "scores")
        .groupBy("_list")
        .agg(
            F.array_sort(F.collect_list(F.struct("index", "scores")))["scores"].alias(
                output_col
            )
        )
    )
    return (
        keyed_df.join(scores_df, "_list", "left")
        .withColumn(output_col, F.coalesce(output_col, F.array()))
        .select(*df.columns, output_col)
    )
