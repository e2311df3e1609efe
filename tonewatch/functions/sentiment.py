"""Lexicon-based sentiment scoring as Arrow UDFs, vectorised over batches.

A score depends on word order. Computing it per row needs no shuffle and no state, so it can feed
a streaming aggregation. Spark's higher-order array functions could express the same rules, but
they are interpreted and do linear map lookups, which makes them several times slower.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rule weights from Hutto and Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis of
# Social Media Text" (ICWSM 2014).
CAPITALS_BOOST = 0.733
MODIFIER_BOOST = 0.293
WEIGHT_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
NORMALISATION_ALPHA = 15.0
COMPOUND_DECIMALS = 4

SCORE_FIELDS = ("compound", "polarity", "subjectivity")
SCORE_TYPE = "struct<compound: double, polarity: double, subjectivity: double>"

# Intermediate arrays are many times larger than the input text, so batches are scored in slices.
SLICE_BYTES = 256 * 2**10


def text_scorer(lexicon: pa.Table) -> Callable[[Column], Column]:
    """Build a UDF that maps a cleaned text to its three scores, or to null for a null text.

    ``lexicon`` has the columns token, valence, polarity, subjectivity, boost and negates. The
    UDF is marked non-deterministic only so that filtering on a score never evaluates it twice.
    """

    def score_text(texts: pa.Array) -> pa.Array:
        return _score_batch(texts, lexicon)

    return F.arrow_udf(score_text, SCORE_TYPE).asNondeterministic()


def list_scorer(lexicon: pa.Table) -> Callable[[Column], Column]:
    """Like :func:`text_scorer`, but score each element of an array. Null gives an empty array."""

    def score_list(lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        offsets = pa.array(np.concatenate([[0], sizes.cumsum()]), pa.int32())
        return pa.ListArray.from_arrays(offsets, _score_batch(lists.flatten(), lexicon))

    return F.arrow_udf(score_list, f"array<{SCORE_TYPE}>").asNondeterministic()


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


class _TokenizedBatch:
    """The flattened tokens of a batch of texts, with each token's row index in the lexicon."""

    def __init__(self, texts: pa.Array, lexicon: pa.Table):
        token_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(texts.fill_null(""))
        )
        self.n_texts = len(texts)
        self.text = _to_numpy(pc.list_parent_indices(token_lists))
        self.written = token_lists.flatten()
        self.lowered = pc.ascii_lower(self.written)
        self._lexicon = lexicon
        self._entry = _to_numpy(
            pc.index_in(self.lowered, lexicon["token"]).fill_null(len(lexicon))
        )

    def lookup(self, column: str, default: float) -> np.ndarray:
        """Return each token's value in a lexicon column, or ``default`` if it has none."""
        values = self._lexicon[column].cast(pa.float64()).fill_null(default)
        return np.append(_to_numpy(values), default)[self._entry]

    def total(
        self, selection: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the selected tokens per text, or sum their ``values`` if given."""
        return np.bincount(self.text[selection], values, self.n_texts)


def _score_batch(texts: pa.Array, lexicon: pa.Table) -> pa.StructArray:
    # Each slice rehashes the lexicon, so the slice size limit grows to match a large lexicon.
    if len(texts) > 1 and texts.nbytes > max(SLICE_BYTES, lexicon["token"].nbytes):
        mid = len(texts) // 2
        return pa.concat_arrays(
            [_score_batch(texts[:mid], lexicon), _score_batch(texts[mid:], lexicon)]
        )
    tokens = _TokenizedBatch(texts, lexicon)
    scores = [
        _compound_score(tokens),
        _mean_rating(tokens, "polarity"),
        _mean_rating(tokens, "subjectivity"),
    ]
    return pa.StructArray.from_arrays(scores, SCORE_FIELDS, mask=texts.is_null())


def _mean_rating(tokens: _TokenizedBatch, column: str) -> np.ndarray:
    values = tokens.lookup(column, np.nan)
    rated_idx = np.flatnonzero(~np.isnan(values))
    return tokens.total(rated_idx, values[rated_idx]) / np.maximum(
        tokens.total(rated_idx), 1
    )


def _compound_score(tokens: _TokenizedBatch) -> np.ndarray:
    valences = tokens.lookup("valence", 0.0)
    rated_idx = np.flatnonzero(valences)
    text_ids = tokens.text[rated_idx]
    valence = valences[rated_idx]

    is_upper = _to_numpy(pc.ascii_is_upper(tokens.written))
    mixed_case = tokens.total(~is_upper) > 0
    emphasis = CAPITALS_BOOST * (is_upper[rated_idx] & mixed_case[text_ids])

    boosts = tokens.lookup("boost", 0.0)
    negates = tokens.lookup("negates", 0.0)
    negations = np.zeros(len(rated_idx))
    for distance, weight in WEIGHT_BY_DISTANCE.items():
        prev_idx = np.maximum(rated_idx - distance, 0)
        same_text = (rated_idx >= distance) & (tokens.text[prev_idx] == text_ids)
        emphasis += weight * boosts[prev_idx] * same_text
        negations += negates[prev_idx] * same_text

    adjusted_valence = (
        valence + np.sign(valence) * emphasis
    ) * NEGATION_FACTOR**negations
    total = tokens.total(
        rated_idx, adjusted_valence * _contrast_weights(tokens, rated_idx)
    )
    # A tiny negative total rounds to -0.0; adding zero normalises it to 0.0.
    return (
        np.round(
            total / np.sqrt(total * total + NORMALISATION_ALPHA), COMPOUND_DECIMALS
        )
        + 0.0
    )


def _contrast_weights(tokens: _TokenizedBatch, rated_idx: np.ndarray) -> np.ndarray:
    """Weight each rated token by whether it precedes or follows its text's first contrast word."""
    contrast_idx = np.flatnonzero(_to_numpy(pc.equal(tokens.lowered, CONTRAST_WORD)))
    first_contrast_idx = np.full(tokens.n_texts, np.nan)
    np.fmin.at(first_contrast_idx, tokens.text[contrast_idx], contrast_idx)
    pivot_idx = first_contrast_idx[tokens.text[rated_idx]]
    return np.select(
        [rated_idx < pivot_idx, rated_idx > pivot_idx],
        [BEFORE_CONTRAST, AFTER_CONTRAST],
        1.0,
    )
