"""Tests for credential format learning and secret detection. All credentials here are fake."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    conflicting_columns_preserved,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)
from tonewatch.llm import secret_scan
from tonewatch.llm.arrays import TextBatch
from tonewatch.llm.automata import infer_automaton
from tonewatch.llm.credential_formats import (
    CREDENTIAL_FORMATS,
    generate_fake_credential,
    generate_fake_credentials,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def plain_matches(text: str | None) -> list[tuple[str, int, int, int]]:
    matches = (
        (kind, *match.span(), match.start(1))
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return sorted(matches, key=lambda span: span[1])


def accepts(automaton, *candidates: str) -> list[bool]:
    batch = TextBatch(pa.array(candidates))
    return np.isfinite(
        automaton.log_likelihoods(batch.data, batch.offsets[:-1], batch.offsets[1:])
    ).tolist()


def random_digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choices(string.digits, k=n))


def test_automaton_learns_prefixes_and_lengths_and_merges_common_suffixes():
    rng = random.Random(6)
    examples = [
        rng.choice(["live_", "test_"]) + random_digits(rng, 12) for _ in range(400)
    ]
    automaton = infer_automaton([example.encode() for example in examples])
    unseen_valid = ["live_" + random_digits(rng, 12), "test_" + random_digits(rng, 12)]
    invalid = [
        "lest_" + "1" * 12,
        "live_" + "1" * 11,
        "live_" + "1" * 13,
        "live_" + "x" * 12,
    ]
    assert accepts(automaton, *unseen_valid, *invalid) == [True] * 2 + [False] * 4
    assert len(automaton.next_states) == 1 + 2 * 3 + 1 + 13
    assert np.exp(automaton.log_probabilities).sum(axis=1) == pytest.approx(1)


def test_automaton_learns_variable_length_as_self_loop():
    rng = random.Random(7)
    examples = [
        f"k{random_digits(rng, int(rng.expovariate(0.2)))}".encode() for _ in range(500)
    ]
    automaton = infer_automaton(examples)
    assert len(automaton.next_states) == 2
    assert accepts(automaton, "k" + "7" * 1_000_000, "7k") == [True, False]


def test_batch_scores_match_individual_scores():
    rng = random.Random(16)
    examples = [f"k{random_digits(rng, rng.randint(0, 9))}" for _ in range(100)]
    automaton = infer_automaton([example.encode() for example in examples])
    batch = TextBatch(pa.array([*examples, "kx", ""]))
    starts = batch.offsets[:-1]
    ends = batch.offsets[1:]
    individual_scores = [
        automaton.log_likelihoods(batch.data, starts[[i]], ends[[i]])[0]
        for i in range(102)
    ]
    assert (
        automaton.log_likelihoods(batch.data, starts, ends).tolist()
        == individual_scores
    )


def test_rules_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        "abc12",
        "é🙂",
        " ",
        "\n",
    ]
    fragments += ["AKIA", "Q7" * 4, "0123456789ab", "secret=", "."]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    texts += [texts[-1], "é " * 300_000 + "f" * 100_000, "token=token:abcdefg"]
    rows = collect_sorted_by_id(
        secret_scan.find_secrets(
            with_conflicting_columns(documents(spark, texts), "secrets")
        )
    )

    assert [row.secrets for row in rows] == list(map(plain_matches, texts))
    assert {span.kind for row in rows for span in row.secrets} == set(secret_scan.RULES)
    assert conflicting_columns_preserved(rows)


def test_assignment_span_includes_name_and_value_offset(spark):
    docs = documents(spark, ["é Token = 'made-up' token=short"])
    assert secret_scan.find_secrets(docs).first().secrets == [("assign", 2, 18, 11)]


def test_learned_formats_detect_unseen_credentials_and_ignore_long_words(spark):
    rng = random.Random(9)
    injected = [
        (kind, generate_fake_credential(kind, rng))
        for kind in CREDENTIAL_FORMATS
        for _ in range(20)
    ]
    custom_secrets = [
        f"tw-{random_digits(rng, 6)}-" + "".join(rng.choices("XYZWQ", k=12))
        for _ in range(220)
    ]
    injected += [("assign", secret) for secret in custom_secrets[:20]]

    def generate_prose() -> str:
        return " ".join(
            [
                "".join(generate_words(rng, 6)),
                *generate_words(rng, 40),
                random_digits(rng, 16),
            ]
        )

    texts = [
        f"é {generate_prose()} key={secret}, {generate_prose().upper()}"
        for _, secret in injected
    ]
    docs = documents(
        spark,
        [*texts, *(f"password: {secret} " for secret in custom_secrets[20:]), None],
    )
    credentials = secret_scan.extract_rule_credentials(docs).union(
        generate_fake_credentials(spark)
    )
    rows = collect_sorted_by_id(
        secret_scan.find_secrets(docs, secret_scan.learn_formats(credentials, docs))
    )

    detected = [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]
    assert detected[: len(injected)] == [
        [(f"like_{kind}", secret)] for kind, secret in injected
    ]
    expected_assignments = [
        [("assign", f"password: {secret}"), ("like_assign", secret)]
        for secret in custom_secrets[20:]
    ]
    assert detected[len(injected) :] == [*expected_assignments, []]


def test_learns_and_detects_dotted_short_and_long_credentials(spark):
    rng = random.Random(17)

    def random_alphanumeric(n: int) -> str:
        return "".join(rng.choices(string.ascii_letters + string.digits, k=n))

    # Synthetic formats; none of these keys are real credentials.
    def generate_keys(n: int) -> list[tuple[str, str]]:
        return [
            *(
                (
                    "dotted",
                    f"eyJ{random_alphanumeric(17)}.eyJ{random_alphanumeric(90)}.{random_alphanumeric(43)}",
                )
                for _ in range(n)
            ),
            *(("short", f"k_{random_alphanumeric(8)}") for _ in range(n)),
            *(("long", f"big_{random_alphanumeric(200)}") for _ in range(n)),
            *(
                ("signs", f"§{random_alphanumeric(6)}:{random_alphanumeric(12)}!")
                for _ in range(n)
            ),
        ]

    injected = generate_keys(8)
    templates = ["{}", "é {}.", "v={}, so", "see.{}.Then"]
    texts = [templates[i % 4].format(secret) for i, (_, secret) in enumerate(injected)]
    prose = (
        " ".join(generate_words(rng, 5000)) + " www.example.org v1.2.3 k_means e.g. ..."
    )
    docs = documents(spark, [*texts, prose, None, "."])
    formats = secret_scan.learn_formats(
        table(spark, "kind string, secret string", generate_keys(200)), docs
    )
    rows = collect_sorted_by_id(secret_scan.find_secrets(docs, formats))

    detected = [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]
    assert detected == [
        *([(f"like_{kind}", secret)] for kind, secret in injected),
        [],
        [],
        [],
    ]


def test_learns_no_formats_from_insufficient_or_invalid_examples(spark):
    rows = [
        ("few", "a" * 20),
        (None, "b" * 20),
        ("null", None),
        *(("short", str(i)) for i in range(50)),
    ]
    empty_docs = documents(spark, [])
    formats = secret_scan.learn_formats(
        table(spark, "kind string, secret string", rows * 30), empty_docs
    )
    assert formats.by_kind == {}
    assert secret_scan.find_secrets(empty_docs, formats).collect() == []
    assert (
        secret_scan.find_secrets(documents(spark, ["a" * 20]), formats).first().secrets
        == []
    )


def test_extracts_and_labels_every_credential_in_large_document(spark):
    # Fake checksums: sequential integers formatted as hex.
    checksums = [f"{number:032x}" for number in range(50_000)]
    docs = documents(spark, [" für\n".join(checksums), None, "token = made-up"])
    extracted = (
        secret_scan.extract_rule_credentials(docs)
        .toArrow()
        .sort_by("secret")
        .to_pydict()
    )
    assert extracted == {
        "kind": ["hex"] * 50_000 + ["assign"],
        "secret": [*checksums, "made-up"],
    }
