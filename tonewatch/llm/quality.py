"""Select documents that resemble high-quality examples, using importance resampling.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
hashed bag-of-n-grams models are fitted, one on the good documents and one on the whole corpus. A
document's importance weight is the ratio of its probabilities under the two. Taking the top k by
log weight plus Gumbel noise gives a weighted sample without replacement.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.arrays import (
    TextBatch,
    WordBatch,
    alphabet,
    offsets_to_group_ids,
    to_numpy,
)
from tonewatch.llm.frames import stored
from tonewatch.llm.tasks import aggregate_to_array, with_batch_columns

MAX_LABELS = 200_000
NUM_HASH_BUCKETS = 2**14
# Log weights of longer documents are normalized to this many n-grams. Otherwise length, rather than
# quality, would dominate the weight.
MAX_WEIGHTED_NGRAMS = 256

_WORD_BYTES = alphabet(rb"[0-9A-Za-z\x80-\xff]")
_PUNCTUATION_BYTES = alphabet(rb"[^0-9A-Za-z\x80-\xff\s]")
# Smoothing pseudo-counts that shrink the otherwise noisy ratios of rare buckets towards 1.
_PRIOR_STRENGTH = 100
# Labelled documents are in the training data, so they get higher weights than similar unlabelled
# ones. Cap the fitted threshold so the sample size counts every document above this log weight.
_BORDERLINE_LOG_WEIGHT = math.log(0.01)
_SELECTION_BINS = 4096


def resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return ``doc_id``, ``n_ngrams``, ``log_weight``, ``sample_key`` and ``kept`` for every row.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. A random sample of up to
    ``max_labels`` labels is used; the corpus model is fitted on all documents. The ``size`` rows
    with the largest sample keys are kept. ``size`` defaults to the number of rows above the weight
    threshold that best separates good labels from bad, which approximates the number of good
    documents in the corpus.

    Null, empty and blank texts have a null weight and are never kept; other texts are never
    truncated. Null labels are ignored, and a document with conflicting labels counts as bad. If
    there are no good and bad labels to separate, the default keeps every text. Duplicate rows have
    the same key, and all rows tied at the cutoff are kept. Rows with a null id are treated as
    unlabelled. Empty input produces empty output.
    """
    sample = _ImportanceSample(docs, labels, size, seed, max_labels)
    return sample.scores.withColumn("kept", sample.is_kept)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options: int) -> DataFrame:
    """Return the rows of ``docs`` that :func:`resample` keeps or that have a null id, unchanged.

    Weights are recomputed within each partition, so no text is shuffled regardless of how many
    rows are rejected.
    """
    sample = _ImportanceSample(docs, labels, **options)
    scored = sample.with_keys(docs.select("doc_id", "text", F.struct("*").alias("row")))
    return scored.filter(sample.is_kept | F.col("doc_id").isNull()).select("row.*")


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the k-th largest value of ``column`` without sorting or collecting the values.

    Each pass builds an equal-width histogram and narrows the range to the bin containing that value.
    """
    value = F.col(column)
    n, low, high = df.agg(F.count(value), F.min(value), F.max(value)).first()
    if k <= 0 or n == 0:
        return math.inf
    while 1 < k < n and low < high:
        bin_index = F.floor((value - low) / (high - low) * _SELECTION_BINS)
        bins = df.filter(value.between(low, high)).groupBy(bin_index)
        histogram = bins.agg(F.count(value), F.min(value), F.max(value)).collect()
        for _, n, low, high in sorted(histogram, reverse=True):
            if k <= n:
                break
            k -= n
    return high if k == 1 else low


class _ImportanceSample:
    """Holds the materialized ``scores`` of all rows and the ``is_kept`` filter on ``sample_key``."""

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        size: int | None = None,
        seed: int = 0,
        max_labels: int = MAX_LABELS,
    ):
        sampled_labels = stored(
            _sample_labels(labels, max_labels, seed), "quality-labels"
        )
        docs = docs.select("doc_id", "text")
        self._log_ratios = _fit_log_ratios(
            docs.join(F.broadcast(sampled_labels), "doc_id", "left")
        )
        self._seed = seed
        self.scores = stored(self.with_keys(docs).drop("text"), "quality-weights")
        if size is None:
            meets_threshold = F.col("log_weight") >= _fit_log_weight_threshold(
                self.scores, sampled_labels
            )
            size = self.scores.filter(meets_threshold).count()
        cutoff_key = kth_largest(self.scores, "sample_key", size)
        self.is_kept = F.coalesce(F.col("sample_key") >= cutoff_key, F.lit(False))

    def with_keys(self, docs: DataFrame) -> DataFrame:
        """Add ``n_ngrams``, ``log_weight`` and ``sample_key``, computed independently per row."""
        log_ratios = self._log_ratios

        def compute_log_weights(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
            buckets, text_indices = _hash_ngrams(texts)
            n_ngrams = np.bincount(text_indices, minlength=len(texts))
            log_ratio_sums = np.bincount(text_indices, log_ratios[buckets], len(texts))
            length_norm = np.maximum(n_ngrams / MAX_WEIGHTED_NGRAMS, 1)
            return n_ngrams, pa.array(log_ratio_sums / length_norm, mask=n_ngrams == 0)

        weighted = with_batch_columns(
            docs,
            "text",
            compute_log_weights,
            {"n_ngrams": "bigint", "log_weight": "double"},
        )
        return weighted.withColumn(
            "sample_key", F.col("log_weight") + _gumbel_noise(self._seed)
        )


def _sample_labels(labels: DataFrame, max_labels: int, seed: int) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("good")
    )
    return doc_labels.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(
        max_labels
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram, bigram and punctuation run."""
    batch = TextBatch(texts)
    words = WordBatch(batch, _WORD_BYTES)
    punctuation = WordBatch(batch, _PUNCTUATION_BYTES)
    unigram_hashes = words.hashes()
    text_indices = offsets_to_group_ids(words.offsets)
    is_bigram = text_indices[1:] == text_indices[:-1]
    # Bigram hashes are differences of unigram hashes, so all repeated-word bigrams share a bucket
    # and repetition becomes a feature of its own.
    hashes = np.concatenate(
        [unigram_hashes, np.diff(unigram_hashes)[is_bigram], punctuation.hashes()]
    )
    ngram_text_indices = np.concatenate(
        [
            text_indices,
            text_indices[1:][is_bigram],
            offsets_to_group_ids(punctuation.offsets),
        ]
    )
    return hashes.view(np.int64) & (NUM_HASH_BUCKETS - 1), ngram_text_indices


def _fit_log_ratios(docs: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio between ``good`` texts and the whole corpus."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        buckets, text_indices = _hash_ngrams(batch["text"])
        is_good = to_numpy(batch["good"].fill_null(False))
        counts += np.bincount(
            buckets + (NUM_HASH_BUCKETS * is_good)[text_indices], minlength=len(counts)
        )

    other_counts, good_counts = aggregate_to_array(
        docs.select("text", "good"), 2 * NUM_HASH_BUCKETS, update_counts
    ).reshape(2, -1)
    corpus_counts = other_counts + good_counts
    expected_counts = corpus_counts * (good_counts.sum() / max(corpus_counts.sum(), 1))
    return np.log((good_counts + _PRIOR_STRENGTH) / (expected_counts + _PRIOR_STRENGTH))


def _gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise derived from the seed and id, so task retries are deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    return -F.log(-F.log(uniform))


def _fit_log_weight_threshold(scores: DataFrame, labels: DataFrame) -> float:
    """Return the log weight threshold that misclassifies the fewest labelled documents."""
    labelled_scores = scores.dropna(subset="log_weight").join(
        F.broadcast(labels), "doc_id"
    )
    doc_weights = labelled_scores.groupBy("doc_id", "good").agg(
        F.min("log_weight").alias("log_weight")
    )
    table = doc_weights.toArrow().sort_by(
        [("log_weight", "ascending"), ("good", "descending")]
    )
    log_weights = table["log_weight"].to_numpy()
    is_good = table["good"].to_numpy()
    # Net reduction in errors from rejecting each document and all those with lower weights. The
    # highest-weighted document is never rejected.
    gains = np.cumsum(np.where(is_good, -1, 1))[:-1]
    if not is_good.any() or gains.max(initial=0) <= 0:
        return -math.inf
    return min(float(log_weights[gains.argmax() :][:2].mean()), _BORDERLINE_LOG_WEIGHT)
