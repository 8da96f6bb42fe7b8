"""All credentials, names, numbers and addresses here are made up for the tests."""

import hashlib
import random
import string
from pathlib import Path

import numpy as np
import pyspark
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shortlist.llm import label_model, queries, randomness, secret_scan
from shortlist.llm.personal_data import (
    GIVEN_NAMES,
    find_personal_data,
    scan_personal_data,
)
from shortlist.llm.secret_scan import find_secrets, scan_secrets
from shortlist.llm.spans import redact
from tests.llm import brute_force
from tests.llm.prose import generate_prose, words

SECRET_FRAGMENTS = [
    "token",
    "API_KEY",
    "toKen",
    '"',
    " ",
    "=",
    ":",
    "AKIA",
    "ABCDEFG",
    "deadbeef",
    "0123",
    ".",
    "-",
    "é",
]
PII_FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "1",
    "255",
    "256",
    "0",
    "+",
    " ",
    "-",
    "(",
    "4111 1111 ",
    "1111",
    "1.2.3",
    "😀",
]


def filter_baseline_spans(spans) -> list[tuple]:
    return [span[:3] for span in spans if span[3]]


@given(st.lists(st.sampled_from(SECRET_FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=1_500, deadline=None)
def test_baseline_secret_spans_match_reference_patterns(text):
    assert filter_baseline_spans(
        scan_secrets(text)
    ) == brute_force.find_baseline_secrets(text)


@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=1_500, deadline=None)
def test_baseline_pii_spans_match_reference_patterns(text):
    assert filter_baseline_spans(
        scan_personal_data(text)
    ) == brute_force.find_baseline_pii(text)


@pytest.mark.parametrize(
    "unit", ["a", "7", "999.", "a.", "+1", "Ab ", "token  ", "aB", "1 ", "a-"]
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = "(at) = @ 1 " + unit * 150_000 + "!"
    assert len(scan_secrets(text)) <= 1 and len(scan_personal_data(text)) <= 1


def test_chi_squared_tail():
    cases = [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63), (0, 5)]
    p_values = [randomness.chi_squared_tail(*case) for case in cases]
    assert p_values == pytest.approx([0.05, 0.05, 0.05, 0.05, 1], abs=1e-4)


def test_each_randomness_test_detects_its_target_pattern():
    tokens = ["0a1b0a1b0b1a1b0a0a1b1a0b", "3917460285" * 4, "0123456789abcdef" * 3]
    (p_symbols, *_), (_, p_classes, *_), (p_uniform, _, p_runs, p_serial) = (
        randomness.run_randomness_tests(token, "hex") for token in tokens
    )
    assert max(p_symbols, p_classes, p_runs, p_serial) < 0.001 and p_uniform > 0.9
    assert [
        randomness.infer_encoding(token)
        for token in ("0a", "0A", "Z2", "z0", "aZ", "a+", "a_", "+_")
    ] == [*("hex", "HEX", "base32", "base36", "base62", "base64", "base64url", None)]


def test_threshold_increases_when_most_tokens_are_nonrandom():
    random_counts = [1, 2, 7, 20, 70, 100, 150, 150, 500]
    nonrandom_counts = [5_000, 900, 700, 300, 0, 0, 0, 0, 0]
    counts = dict(enumerate(random_counts)) | {
        9 + k: a + b for k, (a, b) in enumerate(zip(random_counts, nonrandom_counts))
    }
    assert list(secret_scan.select_passing_patterns(counts, 0.1)) == [
        *range(1, 9),
        *range(13, 18),
    ]


def test_no_patterns_pass_when_token_and_decoy_distributions_match():
    level_counts = [40, 10, 10, 10, 10, 5, 5, 5, 5]
    counts = dict(enumerate(level_counts)) | {
        ~k: 10 * n for k, n in enumerate(level_counts)
    }
    assert list(secret_scan.select_passing_patterns(counts, 0.1)) == []


def test_false_discovery_rate_is_controlled_on_source_code_with_injected_keys(table):
    sources = [
        file.read_text()
        for package in ("ml", "sql")
        for file in Path(pyspark.__path__[0], package).rglob("*.py")
    ]
    rng = random.Random(0)
    alphabets = [
        "".join(randomness.ENCODINGS[name]) for name in ("base62", "base64", "base36")
    ]
    keys = {
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (20, 24, 32, 40, 64) * 12
    }
    texts = [
        *sources,
        *(f'client.connect("{key}")' for key in keys),
        generate_prose(0, 200_000),
    ]
    rows = find_secrets(table(list(enumerate(texts)))).collect()
    detected = {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if not span.is_base
    }
    print(
        f"{len(detected & keys)} of {len(keys)} keys found, and {len(detected - keys)} other tokens"
    )
    assert len(detected - keys) <= secret_scan.FALSE_DISCOVERY_RATE * len(
        detected
    ) and len(detected & keys) >= 0.85 * len(keys)


def test_detects_random_keys_and_ignores_identifiers(table):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=n))
        for n in (24, 32, 40, 64) * 50
    ]
    identifiers = [
        "getUserAccountByIdentifier",
        "internationalisation",
        "MAX_RETRY_COUNT_2024",
        "usr/local/lib/python3",
    ]
    docs = [
        (k, f"{generate_prose(k, 20)} {key} {identifiers[k % 4]}")
        for k, key in enumerate(keys)
    ]
    edge_cases = [
        (500, None),
        (501, ""),
        (None, "token = '0123456789abcdef'"),
        (None, "token = '0123456789abcdef'"),
    ]
    rows = find_secrets(table(docs + edge_cases)).collect()
    detected = [
        docs[row.doc_id][1][span.start : span.end]
        for row in rows
        for span in row.spans
        if not span.is_base
    ]
    assert len(set(detected) & set(keys)) >= 190 and set(detected) <= set(keys)
    assert [
        [tuple(span) for span in row.spans] for row in rows if row.doc_id is None
    ] == [[("assign", 0, 25, True), ("hex", 9, 25, True)]] * 2
    assert len(rows) == 204 and find_secrets(table([])).count() == 0


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], 20_000)[:, None]
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_accuracies, posteriors = label_model.fit_reliabilities(patterns, counts)
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.02)
    weights = label_model.fit_logistic(patterns.astype(float), posteriors, counts)
    assert weights == pytest.approx(np.log(accuracies / (1 - accuracies)), abs=0.3)


def test_weak_labelers_detect_pii_and_ignore_hard_negatives(table):
    expected_redactions = {
        "Please call (415) 555-0134 today": "Please call [phone] today",
        "Her SSN is 536-22-8726.": "Her SSN is [ssn].",
        "Amex card 378282246310005 expired": "Amex card [card] expired",
        "Ask Dr. Quillon Varda about it": "Ask Dr. [person] about it",
        "We met Maria Okafor there": "We met [person] there",
        "He lives at 42 Linden Grove Road now": "He lives at [address] now",
        "Write to kim [at] example [dot] com soon": "Write to [email] soon",
        "😀 kim@example.org, 10.0.0.1": "😀 [email], [ip]",
    }
    negatives = [
        "order 4929183746501 shipped",
        "part 000-12-3456",
        "the Apache License, Version 2.0.",
        "",
        None,
    ]
    negatives += [
        "At Thomas Street we turn",
        "in 1999 The Big Show began",
        "serial X9415-555-0134A",
        generate_prose(0, 50_000),
    ]
    negatives += ["pi is near 3141592653589793"]
    docs_df = table(list(enumerate([*expected_redactions, *negatives] * 3)))
    spans_df = find_personal_data(docs_df).join(
        docs_df.select("doc_id", "text"), "doc_id"
    )
    redacted = dict(
        spans_df.select("text", redact(col("text"), col("spans"))).collect()
    )
    assert redacted == expected_redactions | {text: text for text in negatives}
    assert find_personal_data(table([])).count() == 0
    assert (
        find_personal_data(table([(None, "a@b.c"), (None, "a@b.c")]))
        .filter("size(spans) = 1")
        .count()
        == 2
    )


def test_learns_unlisted_names_from_context(table):
    rng = random.Random(0)
    known_names = sorted(GIVEN_NAMES)
    synthetic_names = iter(
        word.capitalize() for word in words(1, 9_000) if len(word) > 4
    )
    person_templates = [
        "we met {} there",
        "a letter from {} arrived",
        "as {} told us",
        "thanks to {} for it",
        "ask {} first",
    ]
    place_templates = [
        "the {} river",
        "a map of {} shows",
        "we sailed to {} there",
        "made in {} by hand",
    ]
    person_names = [
        f"{rng.choice(known_names) if k % 2 else next(synthetic_names)} {next(synthetic_names)}"
        for k in range(600)
    ]
    person_names += ["Kwame Mensah", "Siobhan Murphy"]
    texts = [rng.choice(person_templates).format(name) for name in person_names]
    texts += [
        rng.choice(place_templates).format(
            f"{next(synthetic_names)} {next(synthetic_names)}"
        )
        for _ in range(600)
    ]
    detected_ids = {
        row.doc_id
        for row in find_personal_data(table(list(enumerate(texts)))).collect()
        if row.spans
    }
    unlisted_ids = {
        k for k, name in enumerate(person_names) if name.split()[0] not in GIVEN_NAMES
    }
    n_false_positives = sum(doc_id >= len(person_names) for doc_id in detected_ids)
    print(
        f"{len(detected_ids & unlisted_ids)} of {len(unlisted_ids)} unlisted names found, and {n_false_positives} of 600 other pairs"
    )
    assert (
        len(detected_ids & unlisted_ids) >= 0.9 * len(unlisted_ids)
        and n_false_positives <= 6
        and {600, 601} <= detected_ids
    )


@pytest.mark.parametrize(
    ("job", "plain"),
    [
        (queries.secret_spans, brute_force.find_baseline_secrets),
        (queries.personal_data_spans, brute_force.find_baseline_pii),
    ],
)
def test_baseline_spans_match_brute_force_on_generated_documents(
    spark, generated_dir, generated, job, plain
):
    rows_by_id = {row.doc_id: row for row in job(spark, generated_dir).collect()}
    for doc_id, text in generated:
        row, expected_spans = rows_by_id[doc_id], [
            ":".join(map(str, span)) for span in plain(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert sum(row[1:-2]) == len(expected_spans) and set(expected_spans) <= set(
            row.spans.split(",")
        )
        assert not row.spans or any(character.isdigit() for character in text)
