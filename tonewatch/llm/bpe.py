"""Encode and decode text with byte-level BPE, using the vocabulary from a tokenizer file.

Each task concatenates a batch's distinct words into one symbol array. Every round merges the
lowest-ranked pair in each word, so a batch needs about as many numpy rounds as a single word needs
merges. Ranks are looked up by binary search over the sorted pairs. No shuffle is required.
"""

import json
import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tonewatch.llm.arrays import (
    TextBatch,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_numpy,
)
from tonewatch.llm.pretokenizer import Pretokenizer
from tonewatch.llm.tasks import with_batch_columns

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
MAX_VOCABULARY = 2**21

# Larger slices benefit more from deduplication, since each distinct word is merged only once.
_SLICE_BYTES = 3 * 2**20
_NO_MERGE = np.iinfo(np.int32).max
_MERGED_SENTINEL = -1
# Vocabulary files store these bytes as is and map the rest to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BytePairTokenizer:
    """Byte-level BPE tokenizer defined by a vocabulary, rank-ordered merges and special tokens."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ):
        id_to_token = {
            token_id: token
            for token, token_id in (*vocabulary.items(), *special_tokens.items())
        }
        if max(id_to_token) >= MAX_VOCABULARY:
            raise ValueError(f"token ids must be below {MAX_VOCABULARY}")
        _validate_merge_order(merges)
        self._pretokenizer = Pretokenizer(special_tokens)
        self._special = pa.array(special_tokens.keys(), pa.large_binary())
        self._special_ids = np.array(list(special_tokens.values()), np.int32)
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array(
            [vocabulary[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int32)

        keys = np.array(
            [vocabulary[a] * MAX_VOCABULARY + vocabulary[b] for a, b in merges], int
        )
        # Append a sentinel larger than any key so binary search results stay in bounds.
        self._pair_keys = np.append(np.sort(keys), MAX_VOCABULARY**2)
        self._pair_ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[[a[-1] for a, _ in merges], [b[0] for _, b in merges]] = True

    @classmethod
    def from_file(cls, path: str | None = None) -> "BytePairTokenizer":
        """Load a ``tokenizer.json``, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        Only the driver needs the file. Truncation, padding and post-processing settings are
        ignored. Any other setting that would change the tokens raises ``ValueError``.
        """
        with open(
            path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE), "rb"
        ) as file:
            config = json.load(file)
        _validate_byte_level_config(config)
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(unprintable, 0x100))
        model = config["model"]
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        batch = TextBatch(texts)
        word_offsets = self._pretokenizer.word_offsets(batch)
        words = to_binary_array(batch.data, word_offsets).dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary)
        word_indices = to_numpy(words.indices)
        n_ids = np.diff(id_offsets)[word_indices]
        text_offsets = sizes_to_offsets(n_ids)[word_offsets.searchsorted(batch.offsets)]
        return to_list_array(
            ids[concat_ranges(id_offsets[word_indices], n_ids)], text_offsets
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._tokens) - 1
        ids = to_numpy(id_lists.flatten().fill_null(unknown_id))
        tokens = TextBatch(
            self._tokens.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        list_offsets = sizes_to_offsets(to_numpy(id_lists.value_lengths().fill_null(0)))
        encoded = to_binary_array(tokens.data, tokens.offsets[list_offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and each word's offset into them."""
        batch = TextBatch(words)
        # Split words between bytes that no merge can join, which keeps very long words cheap.
        is_word_end = np.ones(len(batch.data), bool)
        is_word_end[:-1] = ~self._joinable[batch.data[:-1], batch.data[1:]]
        is_word_end[batch.offsets[1:] - 1] = True
        ids = self._merge_rounds(self._byte_ids[batch.data], is_word_end)

        special_indices = to_numpy(pc.index_in(words, self._special).fill_null(-1))
        special_rows = np.flatnonzero(special_indices >= 0)
        ids[
            concat_ranges(
                batch.offsets[special_rows], np.diff(batch.offsets)[special_rows]
            )
        ] = _MERGED_SENTINEL
        ids[batch.offsets[special_rows]] = self._special_ids[
            special_indices[special_rows]
        ]
        token_starts = np.flatnonzero(ids != _MERGED_SENTINEL)
        return ids[token_starts], token_starts.searchsorted(batch.offsets)

    def _merge_rounds(self, symbols: np.ndarray, is_word_end: np.ndarray) -> np.ndarray:
        """Apply merges until none remain. Return each token's id at its first byte's position."""
        result = symbols.copy()
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, is_word_end, positions)
        while len(symbols):
            offsets = np.append(0, np.flatnonzero(is_word_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            active = min_ranks != _NO_MERGE
            left = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            result[positions[left]] = symbols[left] = self._merged_ids[ranks[left]]
            result[positions[left + 1]] = _MERGED_SENTINEL
            is_word_end[left] = is_word_end[left + 1]
            active[left + 1] = False

            stale = np.zeros(len(symbols), bool)
            stale[left] = stale[left - 1] = True
            active_idx = np.flatnonzero(active)
            symbols = symbols[active_idx]
            is_word_end = is_word_end[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            stale = np.flatnonzero(stale[active_idx])
            ranks[stale] = self._ranks(symbols, is_word_end, stale)
        return result

    def _ranks(
        self, symbols: np.ndarray, is_word_end: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the symbol pair starting at each index in ``left``."""
        keys = symbols[left].astype(np.int64) * MAX_VOCABULARY + symbols.take(
            left + 1, mode="clip"
        )
        key_indices = self._pair_keys.searchsorted(keys)
        mergeable = (self._pair_keys[key_indices] == keys) & ~is_word_end[left]
        return np.where(mergeable, self._pair_ranks[key_indices], _NO_MERGE)


def encode_texts(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add a ``token_ids`` column by encoding ``text`` without truncation.

    Special tokens in the text are recognized, but none are inserted. Null or empty text yields no
    tokens. Rows are encoded independently, duplicates are kept, and empty input gives empty output.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [tokenizer.encode(texts)]

    return with_batch_columns(
        docs, "text", encode_batch, {"token_ids": "array<int>"}, _SLICE_BYTES
    )


def decode_tokens(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add a ``decoded`` column by decoding ``token_ids``, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        return [tokenizer.decode(id_lists)]

    return with_batch_columns(
        df, "token_ids", decode_batch, {"decoded": "string"}, _SLICE_BYTES
    )


def encode_and_decode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in a single Python worker pass."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        id_lists = tokenizer.encode(texts)
        return [id_lists, tokenizer.decode(id_lists)]

    fields = {"token_ids": "array<int>", "decoded": "string"}
    return with_batch_columns(docs, "text", round_trip, fields, _SLICE_BYTES)


def _drop_overlapping_pairs(left: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (as in "aaaa"), starting with the first."""
    run_start = np.maximum.accumulate(np.where(np.diff(left, prepend=-2) > 1, left, 0))
    return left[(left - run_start) & 1 == 0]


def _validate_merge_order(merges: Sequence[tuple[bytes, bytes]]) -> None:
    """Reject merges that depend on a later one, as a round merges all occurrences of a pair at once."""
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        rank_by_token.get(token, -1) >= rank
        for rank, pair in enumerate(merges)
        for token in pair
    ):
        raise ValueError("a merge uses a token that a later merge makes")


def _validate_byte_level_config(config: Mapping) -> None:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
