"""Detect benchmark passages in training documents to prevent test data leakage.

The benchmark's word n-grams are broadcast as a hash index. Every window of every document is looked
up in it, and each hash match is verified against the actual words. Documents are not shuffled.

For a large benchmark, the n-grams stay distributed and only a Bloom filter of their hashes is
broadcast. The few candidate windows that pass the filter are verified with a join.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm.arrays import (
    TextBatch,
    WordWindows,
    WordBatch,
    alphabet,
    to_list_array,
    group_into_lists,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    to_numpy,
)
from tonewatch.llm.frames import unique_column_name, stored
from tonewatch.llm.tasks import aggregate_to_array, with_batch_columns

WINDOW_WORDS = 10
# The hash index is roughly 15 times the size of the benchmark text.
MAX_BROADCAST_BYTES = 4 * 2**20
# Overfilling a Bloom filter of this size only raises its false positive rate.
MAX_FILTER_BYTES = 64 * 2**20

# Digits, lowercase letters and all non-ASCII bytes.
_WORD_BYTES = alphabet(rb"[0-9a-z\x80-\xff]")
_SLOTS_PER_WINDOW = 32
_WINDOWS_PER_CELL, _BITS_PER_WINDOW = 2, 6
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPAN_TYPE = "struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>"
_CONTAMINATION_FIELDS = {
    "n_words": "bigint",
    "hit_spans": f"array<{_SPAN_TYPE}>",
    "item_ids": "array<string>",
}
_WINDOW_FIELDS = {
    "windows": "array<struct<hash: bigint, size: bigint, phrase: binary>>"
}
_CANDIDATE_FIELDS = {"candidates": f"array<struct<span: {_SPAN_TYPE}, phrase: binary>>"}


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it falls within an occurrence of a window. The added columns are:

    - ``n_words``, ``n_hit`` and ``contaminated``, which is true if any word is a hit;
    - ``hit_spans``: spans of consecutive hits, as end-exclusive word and code point offsets;
    - ``item_ids``: the ids of items with a window in the document, as sorted strings.

    If the benchmark exceeds ``max_broadcast_bytes``, only a Bloom filter is broadcast. This costs
    one extra document scan and a join regardless of benchmark size, and gives the same result.

    A null text has no words, and there is no limit on text length. Results depend only on a row's
    text, so duplicate rows and null ids need no special handling. Duplicate items count once, and
    a null item id is reported as an empty string. An empty benchmark produces no hits.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), "text").distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    if (n_bytes or 0) <= max_broadcast_bytes:
        index = WindowIndex(items.toArrow(), window_words)
        marked = with_batch_columns(docs, "text", index.find, _CONTAMINATION_FIELDS)
    else:
        marked = _mark_by_join(docs, items, window_words)
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return marked.withColumns({"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`mark_contamination` and return the rest unchanged."""
    marked = mark_contamination(_nest_original_row(docs), benchmark, **options)
    return marked.filter(~F.col("contaminated")).select("row.*")


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans found by :func:`mark_contamination` from each text, keeping all rows."""
    marked = mark_contamination(_nest_original_row(docs), benchmark, **options)
    contaminated_text = F.when(F.col("contaminated"), F.col("text"))
    text_with_spans = F.struct(contaminated_text, "hit_spans.start", "hit_spans.end")
    cleaned = with_batch_columns(
        marked, text_with_spans, _between_spans, {"rest": "string"}
    )
    row = F.col("row").withField("text", F.coalesce("rest", "text"))
    return cleaned.select(row.alias("row")).select("row.*")


class WindowIndex:
    """Hash index of distinct benchmark windows, storing each window's phrase and source items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _words(items["text"].combine_chunks())
        windows = WordWindows(words, window_words)
        self._item_ids = items["item_id"].unique().sort()
        item_idx = pc.index_in(items["item_id"], self._item_ids).to_numpy()
        occurrences = {
            "hash": windows.hashes(),
            "phrase": words.phrases(windows.first, windows.sizes),
            "item": item_idx[offsets_to_group_ids(windows.offsets)],
        }
        grouped = pa.table(occurrences).group_by(["hash", "phrase"])
        distinct_windows = grouped.aggregate([("item", "distinct")]).sort_by("hash")
        self._sizes = set(np.unique(windows.sizes).tolist()) or {window_words}
        self._hashes = distinct_windows["hash"].to_numpy()
        self._phrases = distinct_windows["phrase"].combine_chunks()
        self._items = distinct_windows["item_distinct"].combine_chunks()
        # A lookup table keyed on the leading hash bits rejects nearly all non-matching windows.
        prefix_bits = (_SLOTS_PER_WINDOW * len(distinct_windows) + 1).bit_length()
        self._shift = 64 - prefix_bits
        self._taken = np.zeros(2**prefix_bits, bool)
        self._taken[self._hashes >> self._shift] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the word count, hit spans and matching item ids for each text."""
        words = _words(texts)
        matches = [
            self._occurrences(words, size, hashes)
            for size, hashes in words.ngram_hashes(max(self._sizes))
            if size in self._sizes
        ]
        first, sizes, window_idx = map(np.concatenate, zip(*matches))
        item_ids = self._items_by_text(words.owners(first), window_idx, len(texts))
        return (
            np.diff(words.offsets),
            _covered_spans(words, first, first + sizes),
            item_ids,
        )

    def _occurrences(
        self, words: WordBatch, size: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first word index, size and window index of each match of ``size`` words."""
        first = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
        first = _filter_within_text_bounds(words, first, size)
        lower_bound = self._hashes.searchsorted(hashes[first])
        n_hash_matches = self._hashes.searchsorted(hashes[first], "right") - lower_bound
        first = np.repeat(first, n_hash_matches)
        window_idx = concat_ranges(lower_bound, n_hash_matches)
        sizes = np.full(len(first), size)
        is_match = to_numpy(
            pc.equal(words.phrases(first, sizes), self._phrases.take(window_idx))
        )
        return first[is_match], sizes[is_match], window_idx[is_match]

    def _items_by_text(
        self, text: np.ndarray, window_idx: np.ndarray, n_texts: int
    ) -> pa.Array:
        text, window_idx = np.unique([text, window_idx], axis=1)
        items = self._items.take(window_idx)
        text = text[to_numpy(items.value_parent_indices())]
        text, item_idx = np.unique([text, to_numpy(items.flatten())], axis=1)
        return group_into_lists(self._item_ids.take(item_idx), text, n_texts)


class WindowBloomFilter:
    """Blocked Bloom filter over a table of windows. All bits of a ``hash`` fall in one cell."""

    def __init__(self, windows: DataFrame):
        def insert(table: np.ndarray, batch: pa.RecordBatch) -> None:
            hashes = to_numpy(batch["hash"]).view(np.uint64)
            np.bitwise_or.at(table, *_cells_and_bits(hashes, len(table)))

        n_windows, sizes = windows.agg(F.count("*"), F.collect_set("size")).first()
        n_cells = min(n_windows // _WINDOWS_PER_CELL + 1, MAX_FILTER_BYTES // 8)
        self._sizes = set(sizes) or {1}
        self._cells = aggregate_to_array(
            windows.select("hash"), n_cells, insert, F.bit_or
        )

    def passing(self, texts: pa.Array) -> list[pa.Array]:
        """Return the ``span`` and ``phrase`` of every n-gram that passes the filter, per text."""
        words = _words(texts)
        candidate_ranges = [
            self._passing_of_size(words, size, hashes)
            for size, hashes in words.ngram_hashes(max(self._sizes))
            if size in self._sizes
        ]
        first, end = np.unique(np.hstack(candidate_ranges), axis=1)
        columns = [_to_text_spans(words, first, end), words.phrases(first, end - first)]
        candidates = pa.StructArray.from_arrays(columns, ["span", "phrase"])
        return [group_into_lists(candidates, words.owners(first), len(texts))]

    def _passing_of_size(
        self, words: WordBatch, size: int, hashes: np.ndarray
    ) -> np.ndarray:
        cells, masks = _cells_and_bits(hashes, len(self._cells))
        first = _filter_within_text_bounds(
            words, np.flatnonzero(self._cells[cells] & masks == masks), size
        )
        return np.array([first, first + size])


def _cells_and_bits(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's cell index and bitmask. Each 6-bit hash chunk selects one of 64 bits."""
    remaining_bits = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for _ in range(_BITS_PER_WINDOW):
        masks |= 1 << (remaining_bits & 63)
        remaining_bits >>= 6
    return remaining_bits.view(np.int64) % n_cells, masks.view(np.int64)


def _words(texts: pa.Array) -> WordBatch:
    return WordBatch(TextBatch(pc.ascii_lower(texts)), _WORD_BYTES)


def _filter_within_text_bounds(
    words: WordBatch, first: np.ndarray, size: int
) -> np.ndarray:
    """Keep the start indices in ``first`` whose ``size``-word window stays within one text."""
    return first[first + size <= words.offsets[words.owners(first) + 1]]


def _covered_spans(words: WordBatch, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """Merge overlapping or adjacent ``[first, end)`` word ranges into a list of spans per text."""
    order = np.argsort(first)
    first = first[order]
    max_end = np.maximum.accumulate(end[order])
    text_idx = words.owners(first)
    is_boundary = np.ones(len(first) + 1, bool)
    is_boundary[1:-1] = (first[1:] > max_end[:-1]) | (text_idx[1:] != text_idx[:-1])
    spans = _to_text_spans(words, first[is_boundary[:-1]], max_end[is_boundary[1:]])
    return group_into_lists(spans, text_idx[is_boundary[:-1]], len(words.texts))


def _to_text_spans(
    words: WordBatch, first: np.ndarray, end: np.ndarray
) -> pa.StructArray:
    """Convert batch-level word ranges to word and code point offsets within each text."""
    text_idx = words.owners(first)
    word_offsets = np.array([first, end]) - words.offsets[text_idx]
    byte_offsets = np.array([words.starts[first], words.ends[end - 1]])
    columns = [*word_offsets, *words.texts.code_points_before(byte_offsets, text_idx)]
    return pa.StructArray.from_arrays(columns, _SPAN_FIELDS)


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct so result columns cannot overwrite it."""
    return docs.select("text", F.struct("*").alias("row"))


def _between_spans(hits: pa.StructArray) -> list[pa.Array]:
    """Remove the spans with the given start and end offsets from each text."""
    cleaned_texts = [
        text
        and "".join(
            text[prev_end:next_start]
            for prev_end, next_start in zip([0, *ends], [*starts, None])
        )
        for text, starts, ends in zip(
            *(column.to_pylist() for column in hits.flatten())
        )
    ]
    return [pa.array(cleaned_texts, pa.string())]


def _mark_by_join(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Add the :meth:`WindowIndex.find` columns via joins, for benchmarks too large to broadcast."""
    windows = stored(_item_windows(items, window_words), "benchmark-windows")
    scanned = with_batch_columns(
        docs.select("text"),
        "text",
        WindowBloomFilter(windows).passing,
        _CANDIDATE_FIELDS,
    )
    candidate_docs = scanned.filter(F.size("candidates") > 0).withColumn(
        "digest", _text_digest()
    )
    # Deduplicate so that identical texts are verified only once.
    candidates = stored(
        candidate_docs.select("digest", F.inline("candidates")).distinct(), "candidates"
    )

    item_matches = (
        candidates.select("digest", "phrase").distinct().join(windows, "phrase")
    )
    item_ids = item_matches.groupBy("digest").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hit_spans = _merge_spans(
        candidates.join(windows, "phrase", "semi").select("digest", "span.*")
    )
    hits = stored(hit_spans.join(item_ids, "digest"), "benchmark-hits")

    digest_col, spans_col, ids_col = (
        unique_column_name(docs, name) for name in ("digest", "spans", "ids")
    )
    return (
        with_batch_columns(docs, "text", _count_words, {"n_words": "bigint"})
        .withColumn(digest_col, _text_digest())
        .join(hits.toDF(digest_col, spans_col, ids_col), digest_col, "left")
        .withColumn("hit_spans", F.coalesce(spans_col, F.array()))
        .withColumn("item_ids", F.coalesce(ids_col, F.array()))
        .drop(digest_col, spans_col, ids_col)
    )


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id``, ``hash``, ``size`` and ``phrase`` for each item's distinct windows."""

    def extract_windows(texts: pa.Array) -> list[pa.Array]:
        words = _words(texts)
        windows = WordWindows(words, window_words)
        phrases = words.phrases(windows.first, windows.sizes)
        columns = [windows.hashes().view(np.int64), windows.sizes, phrases]
        window_structs = pa.StructArray.from_arrays(columns, ["hash", "size", "phrase"])
        return [to_list_array(window_structs, windows.offsets)]

    items_with_windows = with_batch_columns(
        items, "text", extract_windows, _WINDOW_FIELDS
    )
    return items_with_windows.select("item_id", F.inline("windows")).distinct()


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into sorted ``hit_spans`` for each ``digest``."""
    window_spec = Window.partitionBy("digest").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = [
        agg_func(name).alias(name)
        for name, agg_func in zip(_SPAN_FIELDS, [F.min, F.max] * 2)
    ]
    return (
        hits.withColumn("after_gap", F.col("first_word") > prev_max_end)
        .withColumn("run", F.count(F.when(F.col("after_gap"), 1)).over(window_spec))
        .groupBy("digest", "run")
        .agg(F.struct(*bounds).alias("span"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("span")).alias("hit_spans"))
    )


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    return [np.diff(_words(texts).offsets)]


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))
