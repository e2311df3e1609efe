"""Detect credentials in texts using three fixed rules and formats learned from labelled examples.

Each kind of labelled credential is modelled as a probabilistic automaton. The automata score the
tokens of every text, and a token is flagged as a secret if it is far more likely under one of them
than under a background model of the corpus. Token alphabets and lengths are derived from the
labelled credentials.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tonewatch.llm.arrays import TextBatch, WordBatch, group_into_lists, to_numpy
from tonewatch.llm.automata import (
    END,
    SYMBOLS,
    Automaton,
    bigram_automaton,
    infer_automaton,
)
from tonewatch.llm.tasks import aggregate_to_array, with_batch_columns

# Maps each kind to a regex whose capture group is the secret, and the minimum secret length.
RULES = {
    "assign": (
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (rb"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (rb"([0-9a-f]{24,})", 24),
}
MIN_EXAMPLES, MAX_EXAMPLES = 20, 500
MAX_KINDS = 200
MIN_LOG_ODDS = 12.0

_ANY_RULE_PATTERN = b"|".join(pattern for pattern, _ in RULES.values()).decode()
# Every format scores whole base64 tokens, their segments between "+", "/" and "=", and tokens in
# the alphabet of its own training examples.
_BASE64URL_BYTES = frozenset(f"{string.ascii_letters}{string.digits}_-".encode())
_BASE64_BYTES = _BASE64URL_BYTES | frozenset(b"+/=")
# Bytes without a dedicated symbol all map to the last symbol.
_BYTE_TO_SYMBOL = bytes(
    byte if END < byte < SYMBOLS else SYMBOLS - 1 for byte in range(256)
)
_SPAN_TYPE = "struct<kind: string, start: bigint, end: bigint, value_start: bigint>"
_SECRET_FIELDS = {"secrets": f"array<{_SPAN_TYPE}>"}
_CREDENTIAL_FIELDS = {"credentials": "array<struct<kind: string, secret: string>>"}


class _Finding(NamedTuple):
    """A match in the text at index ``text``. Positions are byte offsets into the batch."""

    text: int
    start: int
    end: int
    value_start: int
    kind: str


@dataclass(frozen=True)
class _CandidateScanner:
    """Tokenize texts into candidate spans for the formats in ``kinds``, using one alphabet.

    Non-base64 characters in the alphabet, such as the dot, are joiners. They can also appear next
    to a secret, so the candidates are all sub-spans of a token that contain as many joiners as
    some training example.
    """

    kinds: list[str]
    letters: frozenset[int]
    joiner_counts: list[int]
    shortest: int
    ordinary: Automaton

    def candidates(self, texts: TextBatch) -> np.ndarray:
        """Return candidate spans as a two-row array of start and end offsets."""
        tokens = WordBatch(texts, _build_byte_table(self.letters))
        spans = np.array([tokens.starts, tokens.ends])
        if self.joiner_counts:
            joiners = np.flatnonzero(
                texts.translated(_build_byte_table(self.letters - _BASE64_BYTES))
            )
            starts, ends = np.sort(np.hstack([spans, [joiners + 1, joiners]]))
            spans = np.hstack([[starts[:-n], ends[n:]] for n in self.joiner_counts])
            token_indices = tokens.starts.searchsorted(spans[0], "right") - 1
            spans = spans[:, spans[1] <= tokens.ends[token_indices]]
        return spans[:, spans[1] - spans[0] >= self.shortest]


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per credential kind, plus scanners (``searches``), widest alphabet first."""

    by_kind: dict[str, Automaton]
    searches: list[_CandidateScanner]
    min_log_odds: float = MIN_LOG_ODDS

    def matches(self, texts: TextBatch) -> Iterator[_Finding]:
        """Yield non-overlapping candidates that their most likely format accepts."""
        symbols = texts.translated(_BYTE_TO_SYMBOL)
        matched_mask = np.zeros(len(texts.data), bool)
        for scanner in self.searches:
            spans = scanner.candidates(texts)
            scores = [
                self.by_kind[kind].log_likelihoods(symbols, *spans)
                for kind in scanner.kinds
            ]
            best_kind = np.argmax(scores, axis=0)
            log_odds = np.max(scores, axis=0)
            finite = np.flatnonzero(np.isfinite(log_odds))
            log_odds[finite] -= scanner.ordinary.log_likelihoods(
                symbols, *spans[:, finite]
            )
            for i in sorted(
                np.flatnonzero(log_odds >= self.min_log_odds),
                key=log_odds.item,
                reverse=True,
            ):
                start, end = spans[:, i]
                if not matched_mask[start:end].any():
                    matched_mask[start:end] = True
                    text_index = texts.offsets.searchsorted(start, "right") - 1
                    yield _Finding(
                        text_index,
                        start,
                        end,
                        start,
                        f"like_{scanner.kinds[best_kind[i]]}",
                    )


def find_secrets(docs: DataFrame, formats: SecretFormats | None = None) -> DataFrame:
    """Add a ``secrets`` column of spans: ``kind``, ``start`` and exclusive ``end`` in code points.

    Each rule in ``RULES`` contributes its leftmost non-overlapping matches. ``formats`` adds the
    tokens it accepts as kind ``like_<kind>``, so one secret can be reported under several kinds.
    Spans are sorted by start; ties follow rule order, with formats last.

    A span covers the whole match, so for an assignment it includes the variable name. The secret
    itself runs from ``value_start`` to ``end``, and that is the part to redact.

    Null and empty texts have no secrets; all others are scanned in full. Rows are scanned
    independently, including duplicates, and an empty input gives an empty result.
    """

    def scan(texts: pa.Array) -> list[pa.Array]:
        text_batch = TextBatch(texts)
        format_matches = formats.matches(text_batch) if formats else ()
        return [
            _to_span_lists(
                text_batch, [*_find_rule_matches(texts, text_batch), *format_matches]
            )
        ]

    return with_batch_columns(docs, "text", scan, _SECRET_FIELDS)


def extract_rule_credentials(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``secret`` of every rule match, for use as labelled training data."""

    # Extract in the UDF because Spark's substring would rescan a long text for each secret in it.
    def extract_secrets(texts: pa.Array) -> list[pa.Array]:
        text_batch = TextBatch(texts)
        credentials = [[] for _ in range(len(texts))]
        for text_index, _, end, value_start, kind in _find_rule_matches(
            texts, text_batch
        ):
            credentials[text_index].append(
                (kind, text_batch.data[value_start:end].tobytes())
            )
        return [
            pa.array(
                credentials,
                pa.list_(pa.struct({"kind": pa.string(), "secret": pa.string()})),
            )
        ]

    return with_batch_columns(docs, "text", extract_secrets, _CREDENTIAL_FIELDS).select(
        F.inline("credentials")
    )


def learn_formats(
    credentials: DataFrame, docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SecretFormats:
    """Learn formats from ``kind`` and ``secret`` rows, and a background model from all ``docs``.

    Each kind is learned from a random sample of up to ``max_examples`` distinct secrets, and is
    skipped if there are fewer than ``MIN_EXAMPLES``. Secrets may have any length and characters.
    Rows with a null kind or a null or empty secret are ignored. A format is dropped if no string
    could reach ``MIN_LOG_ODDS`` under it, as with two-digit numbers.
    """
    samples = _sample_examples(credentials, max_examples)
    bigram_counts = aggregate_to_array(
        docs.select("text"), SYMBOLS**2, _count_symbol_pairs
    ).reshape(SYMBOLS, -1)
    by_kind = {}
    kinds_by_letters = defaultdict(list)
    joiner_counts = defaultdict(set)
    for kind, secrets in samples:
        examples = sorted(
            secret.encode().translate(_BYTE_TO_SYMBOL) for secret in secrets
        )
        automaton = infer_automaton(examples)
        kind_letters = _BASE64URL_BYTES.union(*examples)
        joiner_counts[kind_letters] |= {
            len(example.translate(None, bytes(_BASE64_BYTES))) for example in examples
        }
        for letters in {
            kind_letters,
            kind_letters & _BASE64_BYTES,
            _BASE64_BYTES,
            _BASE64URL_BYTES,
        }:
            if automaton.may_outweigh(
                _build_background_automaton(bigram_counts, letters), MIN_LOG_ODDS
            ):
                by_kind[kind] = automaton
                kinds_by_letters[letters].append(kind)

    scanners = []
    for letters in sorted(kinds_by_letters, key=_alphabet_sort_key):
        kinds, counts = kinds_by_letters[letters], sorted(joiner_counts[letters] - {0})
        min_length = max(min(by_kind[kind].shortest() for kind in kinds), 1)
        scanners.append(
            _CandidateScanner(
                kinds,
                letters,
                counts,
                min_length,
                _build_background_automaton(bigram_counts, letters),
            )
        )
    return SecretFormats(by_kind, scanners)


def _alphabet_sort_key(letters: frozenset[int]) -> tuple:
    return -len(letters - _BASE64_BYTES), -len(letters), sorted(letters)


def _build_byte_table(letters: frozenset[int]) -> bytes:
    return bytes(symbol in letters for symbol in _BYTE_TO_SYMBOL)


def _build_background_automaton(
    bigram_counts: np.ndarray, letters: frozenset[int]
) -> Automaton:
    """Build a bigram model of the corpus tokens made of base64 characters and ``letters``."""
    token_symbols = letters | _BASE64_BYTES
    symbols = [symbol if symbol in token_symbols else END for symbol in range(SYMBOLS)]
    counts = np.zeros_like(bigram_counts)
    np.add.at(counts, np.ix_(symbols, symbols), bigram_counts)
    counts[END, END] = 0
    return bigram_automaton(counts)


def _sample_examples(credentials: DataFrame, max_examples: int) -> list[Row]:
    sampling_window = Window.partitionBy("kind").orderBy(F.xxhash64("secret"), "secret")
    samples = (
        credentials.filter(F.col("kind").isNotNull() & (F.col("secret") != ""))
        .select("kind", "secret")
        .distinct()
        .withColumn("draw", F.row_number().over(sampling_window))
        .filter(F.col("draw") <= max_examples)
        .groupBy("kind")
        .agg(F.collect_list("secret").alias("secrets"))
        .filter(F.size("secrets") >= MIN_EXAMPLES)
        .orderBy("kind")
        .take(MAX_KINDS + 1)
    )
    if len(samples) > MAX_KINDS:
        raise ValueError(f"there are more than {MAX_KINDS} kinds of credentials")
    return samples


def _count_symbol_pairs(table: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add symbol bigram counts to ``table``, padding each text with ``END`` on both sides."""
    texts = TextBatch(batch["text"])
    symbols = np.insert(texts.translated(_BYTE_TO_SYMBOL), texts.offsets, END)
    table += np.bincount(
        symbols[:-1] * np.uint16(SYMBOLS) + symbols[1:], minlength=len(table)
    )


def _find_rule_matches(texts: pa.Array, text_batch: TextBatch) -> Iterator[_Finding]:
    # Prefilter the batch in one vectorized pass so that few texts reach Python's regex engine.
    has_match = pc.match_substring_regex(texts, _ANY_RULE_PATTERN).fill_null(False)
    for text_index in np.flatnonzero(to_numpy(has_match)):
        for kind, (pattern, min_length) in RULES.items():
            for match in re.compile(pattern).finditer(
                text_batch.data, *text_batch.offsets[text_index : text_index + 2]
            ):
                if match.end() - match.start(1) >= min_length:
                    yield _Finding(text_index, *match.span(), match.start(1), kind)


def _to_span_lists(text_batch: TextBatch, findings: list[_Finding]) -> pa.Array:
    findings = sorted(findings, key=lambda finding: (finding.text, finding.start))
    text_indices, *byte_offsets = (
        np.array([finding[:4] for finding in findings], np.int64).reshape(-1, 4).T
    )
    kinds = pa.array([finding.kind for finding in findings], pa.string())
    columns = [
        kinds,
        *text_batch.code_points_before(np.array(byte_offsets), text_indices),
    ]
    spans = pa.StructArray.from_arrays(columns, ["kind", "start", "end", "value_start"])
    return group_into_lists(spans, text_indices, len(text_batch))
