"""Identify the language of a text from the fraction of its n-grams known for each language.

Each language has a Bloom filter of its byte 4-grams. The filters are bit-sliced: a cell holds one
bit per language, so a single probe of an n-gram's cells tests membership for all languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm.arrays import (
    TextBatch,
    pack_byte_windows,
    offsets_to_group_ids,
    to_numpy,
)
from tonewatch.llm.frames import stored
from tonewatch.llm.tasks import aggregate_to_array, slice_batch, with_batch_columns

UNDETERMINED = "und"
# The filters take 2 MB for every eight languages.
CELL_BITS = 21
MAX_LANGUAGES = 512

_NGRAM_BYTES = 4
# Odd multipliers, one for each cell that an n-gram sets.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)
# Exclude an n-gram from a language if another uses it more than this many times as often.
# Otherwise, quotations and boilerplate in a large corpus would put every n-gram in every filter.
_MAX_RATE_RATIO = 4
# At most 500,000 n-grams per language can reach this rate, so a filter cannot saturate.
_MIN_RATE = 2e-6
_MAX_PENDING_COUNTS = 2**20
# Map non-letter ASCII bytes to spaces.
_BYTE_NORMALISATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. ``languages[i]`` uses bit ``i % 8`` across ``planes[i // 8]``."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and the estimated fraction of matching n-grams."""
        ngrams, text_idx = _extract_ngrams(texts)
        cells = _cells(ngrams, self.planes.shape[1])
        hits = np.zeros((len(texts), len(self.planes), 8))
        for plane_idx, plane in enumerate(self.planes):
            masks = np.bitwise_and.reduce(plane.take(cells))
            mask_counts = np.bincount(
                text_idx * 256 + masks, minlength=len(texts) * 256
            )
            hits[:, plane_idx] = mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
        ngram_counts = np.bincount(text_idx, minlength=len(texts)).clip(1)
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / ngram_counts[:, None]
        )

        # Correct the hit rates for each filter's false positive rate.
        fp_rates = self.false_positive_rates
        scores = np.zeros((len(texts), len(self.languages) + 1))
        scores[:, :-1] = ((hit_rates - fp_rates) / (1 - fp_rates).clip(1e-9)).clip(0, 1)
        has_letter = to_numpy(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        best_idx = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return labels.take(best_idx), scores[np.arange(len(texts)), best_idx]


def fit_language_filters(
    examples: DataFrame, cell_bits: int = CELL_BITS
) -> LanguageFilters:
    """Fit a filter of ``2**cell_bits`` cells per ``lang``, using the full ``text`` of each row.

    Rows with a null language or text are ignored. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labelled = examples.select("text", F.col("lang").cast("string")).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts = stored(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "language-grams",
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    ranked = totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

    ranked = ranked.append_column("number", pa.array(np.arange(len(ranked))))
    lang_lookup = F.broadcast(examples.sparkSession.createDataFrame(ranked))
    lang_ngrams = (
        counts.join(lang_lookup, "lang")
        .withColumn("rate", F.col("n") / F.col("total"))
        .filter(F.col("rate") >= _MIN_RATE)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") * _MAX_RATE_RATIO >= F.col("highest"))
        .select("number", "gram")
    )
    planes = _build_bit_planes(lang_ngrams, len(ranked) // 8 + 1, 2**cell_bits)
    n_set_bits = np.concatenate(
        [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in planes]
    )
    fp_rates = (n_set_bits[: len(ranked)] / 2**cell_bits) ** len(_HASH_MULTIPLIERS)
    return LanguageFilters(ranked["lang"].to_pylist(), planes, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if no language
    was fitted. Ties go to the language with the most training text, then to the first by name.
    Duplicate rows get the same prediction, and empty input produces empty output.
    """
    return with_batch_columns(
        docs, "text", filters.predict, {"lang_pred": "string", "score": "double"}
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of the lowercased texts as integers, and the text index of each."""
    lowercased = pc.utf8_lower(texts.cast(pa.string())).fill_null("")
    # Pad with spaces so that even a single letter produces an n-gram.
    padded = TextBatch(
        pc.binary_join_element_wise(" ", lowercased, " " * (_NGRAM_BYTES - 2), "")
    )
    in_bounds = np.ones(len(padded.data), bool)
    in_bounds[padded.offsets[1:, None] - np.arange(1, _NGRAM_BYTES)] = False
    ngrams = pack_byte_windows(
        padded.translated(_BYTE_NORMALISATION_TABLE), _NGRAM_BYTES
    )[in_bounds]
    return ngrams, offsets_to_group_ids(
        padded.offsets - (_NGRAM_BYTES - 1) * np.arange(len(texts) + 1)
    )


def _cells(ngrams: np.ndarray, n_cells: int) -> np.ndarray:
    """Return the cell index of every n-gram for each probe, using multiply-shift hashing."""
    return (_HASH_MULTIPLIERS[:, None] * (ngrams ^ (ngrams >> 15))) >> (
        33 - n_cells.bit_length()
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, pre-aggregating slices in a bounded buffer."""
    for batch in batches:
        for lang in batch["lang"].unique():
            pending, n_pending = [], 0
            for texts in slice_batch(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                if n_pending > _MAX_PENDING_COUNTS:
                    yield _merge_counts(lang, pending)
                    pending, n_pending = [], 0
                pending.append(np.unique_counts(_extract_ngrams(texts)[0]))
                n_pending += len(pending[-1].values)
            yield _merge_counts(lang, pending)


def _merge_counts(
    lang: pa.Scalar, partial_counts: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    distinct_ngrams, inverse_idx = np.unique_inverse(ngrams)
    totals = np.bincount(inverse_idx, counts, len(distinct_ngrams)).astype(np.int64)
    langs = pa.repeat(lang, len(distinct_ngrams))
    return pa.record_batch(
        {"lang": langs, "gram": distinct_ngrams.astype(np.int64), "n": totals}
    )


def _build_bit_planes(
    lang_ngrams: DataFrame, n_planes: int, n_cells: int
) -> np.ndarray:
    """Build the bit planes by inserting each ``gram`` into the filter for language ``number``."""

    def insert(table: np.ndarray, batch: pa.RecordBatch) -> None:
        plane_idx, bit_idx = np.divmod(to_numpy(batch["number"]), 8)
        for cells in _cells(to_numpy(batch["gram"]).astype(np.uint32), n_cells):
            np.bitwise_or.at(
                table.view(np.uint8),
                plane_idx * n_cells + cells,
                np.uint8(1 << bit_idx),
            )

    table = aggregate_to_array(lang_ngrams, n_planes * n_cells // 8, insert, F.bit_or)
    return table.view(np.uint8).reshape(n_planes, n_cells)
