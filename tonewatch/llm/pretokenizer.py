r"""Pre-tokenize texts into the words within which byte-level BPE applies its merges.

Vectorized comparisons of adjacent bytes over whole batches produce the same matches as the
standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewatch.llm.arrays import (
    TextBatch,
    to_binary_array,
    pack_byte_windows,
    concat_ranges,
    to_numpy,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Unicode's White_Space property.
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
_MAX_CHARACTER_BYTES = 4
_NEVER_MATCH_PATTERN = rb"(?!)"


class Pretokenizer:
    """Finds word boundaries in a batch of texts. Each special token is treated as one word."""

    def __init__(self, special_tokens: Iterable[bytes]):
        self._classes = _build_code_point_classes()
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            b"|".join(map(re.escape, longest_first)) or _NEVER_MATCH_PATTERN
        )

    def word_offsets(self, texts: TextBatch) -> np.ndarray:
        """Return each word's start offset in ``texts.data``, followed by the last word's end."""
        special_starts, special_ends = self._special_spans(texts)
        # Words never cross the boundary of a text or a special token.
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[np.concatenate([texts.offsets, special_starts, special_ends])] = (
            True
        )

        classes = self._byte_classes(texts)
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]
        _split_last_spaces(texts.data, classes == _SPACE, is_boundary, is_word_start)
        _split_contractions(texts.data, is_boundary, is_word_start)
        is_word_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return np.flatnonzero(is_word_start)

    def _special_spans(self, texts: TextBatch) -> np.ndarray:
        spans = [
            match.span()
            for start, end in pairwise(texts.offsets.tolist())
            for match in self._special.finditer(texts.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _byte_classes(self, texts: TextBatch) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = texts.translated(self._classes[:256].tobytes()).copy()
        non_ascii = np.flatnonzero(texts.data >= 0x80)
        encoded = texts.data[non_ascii]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes[code_points][
            np.cumsum(_is_utf8_start_byte(encoded)) - 1
        ]
        return classes


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _build_code_point_classes() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(all_chars.encode(), np.uint8)
    offsets = np.append(np.flatnonzero(_is_utf8_start_byte(data)), len(data))
    characters = to_binary_array(data, offsets).cast(pa.large_string())
    classes = np.full(len(characters), _OTHER, np.uint8)
    classes[to_numpy(pc.utf8_is_alpha(characters))] = _LETTER
    classes[to_numpy(pc.utf8_is_numeric(characters))] = _NUMBER
    classes[to_numpy(pc.match_substring_regex(characters, _WHITE_SPACE))] = _SPACE
    return classes


def _split_last_spaces(
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_boundary: np.ndarray,
    is_word_start: np.ndarray,
) -> None:
    """Split off the last whitespace character before each word, updating ``is_word_start`` in place.

    An ASCII space becomes a prefix of the word; any other whitespace becomes a separate word.
    """
    word_starts = (
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]) + 1
    )
    last_whitespace = word_starts - 1
    is_ascii_space = data[last_whitespace] == ord(" ")
    is_word_start[word_starts] = ~is_ascii_space
    multibyte = np.flatnonzero(~is_ascii_space)
    for _ in range(_MAX_CHARACTER_BYTES - 1):
        multibyte = multibyte[~_is_utf8_start_byte(data[last_whitespace[multibyte]])]
        last_whitespace[multibyte] -= 1
    is_word_start[last_whitespace] = True


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    """Mark each contraction whose apostrophe starts a word as a single word, in place."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    byte_windows = pack_byte_windows(data, 4)[apostrophes]
    for contraction in _CONTRACTIONS:
        length = len(contraction)
        starts = apostrophes[
            byte_windows % 256**length == int.from_bytes(contraction, "little")
        ]
        letter_offsets = starts[:, None] + np.arange(1, length)
        within_bounds = ~is_boundary[letter_offsets].any(axis=1)
        is_word_start[letter_offsets[within_bounds]] = False
        is_word_start[starts[within_bounds] + length] = True
