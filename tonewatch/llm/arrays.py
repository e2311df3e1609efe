"""Text batches as flat NumPy arrays, for vectorised processing without per-word Python loops."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group ID of each element, given the group offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list per group. The input must be sorted by group ID."""
    return to_list_array(values, np.searchsorted(group_ids, np.arange(n_groups + 1)))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` bytes at each position into an unsigned integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def alphabet(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for bytes that match a character class, and 0 for the rest."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


class TextBatch:
    """The concatenated UTF-8 bytes of a batch of texts. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def code_points_before(
        self, positions: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[text_ids]
        n_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(starts)
        return positions - starts - n_continuations


class WordBatch:
    """The words of a text batch: maximal runs of an alphabet's bytes, indexed across all texts.

    Word ``i`` is ``texts.data[starts[i]:ends[i]]``. Text ``t`` has the words from ``offsets[t]``
    up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: TextBatch, alphabet_table: bytes):
        in_word = texts.translated(alphabet_table).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        self.texts = texts
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = self.starts.searchsorted(texts.offsets)

    def owners(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return self.offsets.searchsorted(word_idx, "right") - 1

    def strings(self, word_idx: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the given words as a binary array."""
        starts = self.starts[word_idx]
        sizes = self.ends[word_idx] - starts
        return to_binary_array(
            self.texts.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def phrases(self, start_idx: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return space-joined phrases of ``sizes`` words, starting at each of ``start_idx``."""
        words = to_list_array(
            self.strings(concat_ranges(start_idx, sizes)), sizes_to_offsets(sizes)
        )
        return pc.binary_join(words, pa.scalar(b" ", pa.large_binary()))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        chunks = pack_byte_windows(self.texts.data, 8)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                chunks[starts] << (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            )

        sizes = self.ends - self.starts
        hashes = hash_chunks(self.starts, sizes) + sizes.view(np.uint64) * GOLDEN_GAMMA
        long_word_idx = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        extra_hashes = hash_chunks(
            self.starts[word_idx] + chunk_offsets, sizes[word_idx] - chunk_offsets
        )
        np.add.at(hashes, word_idx, mix64(extra_hashes + chunk_offsets.view(np.uint64)))
        return mix64(hashes)

    def ngram_hashes(self, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n from 1 to ``max_n`` with the hashes of the n-grams starting at each word.

        This includes n-grams that cross text boundaries.
        """
        rolling_hashes = word_hashes = self.hashes()
        yield 1, rolling_hashes
        for n in range(2, max_n + 1):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA
            rolling_hashes += word_hashes[n - 1 :]
            yield n, rolling_hashes


class WordWindows:
    """Sliding windows of ``width`` words per text. A shorter text with any words is one window.

    Window ``i`` has ``sizes[i]`` words starting at ``first[i]``. Text ``t`` has the windows from
    ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, words: WordBatch, width: int):
        self._words, self._width = words, width
        self._n_words = np.diff(words.offsets)
        counts = np.maximum(self._n_words - width + 1, self._n_words > 0)
        self.first = concat_ranges(words.offsets[:-1], counts)
        self.sizes = np.repeat(np.minimum(self._n_words, width), counts)
        self.offsets = sizes_to_offsets(counts)

    def hashes(self) -> np.ndarray:
        """Return each window's hash, as computed by :meth:`WordBatch.ngram_hashes`."""
        hashes = np.zeros(len(self.first), np.uint64)
        sizes = set(np.minimum(self._n_words, self._width).tolist())
        for n, rolling_hashes in self._words.ngram_hashes(self._width):
            if n in sizes:
                mask = self.sizes == n
                hashes[mask] = rolling_hashes[self.first[mask]]
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the windows. Two windows share an ID only if their words are equal."""
        word_ids = to_numpy(self._words.strings().dictionary_encode().indices)
        window_word_ids = np.empty((len(self.first), self._width), np.int32)
        for position in range(self._width):
            ids_at_position = word_ids.take(self.first + position, mode="clip")
            window_word_ids[:, position] = np.where(
                position < self.sizes, ids_at_position, -1
            )
        offsets = (
            np.arange(len(window_word_ids) + 1) * window_word_ids.itemsize * self._width
        )
        encoded = to_binary_array(
            window_word_ids.ravel().view(np.uint8), offsets
        ).dictionary_encode()
        return to_numpy(encoded.indices).copy()


def distinct_per_group(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's distinct values and their offsets. Sorts each group in place."""
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first[:-1])
    return values[distinct_idx], distinct_idx.searchsorted(offsets)
