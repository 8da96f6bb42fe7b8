import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm import bwt, queries, repeated_passages
from shortlist.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.prose import replace_random_words, generate_prose

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes)


@given(small_alphabet_bytes, st.integers(1, 12))
@settings(deadline=None)
def test_lcp_array_matches_brute_force_up_to_limit(text, limit):
    symbols = np.array([byte + 1 for byte in text] + [0], np.uint16)
    suffix_array = bwt.suffix_array(symbols)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        max(k for k in range(min(limit, len(a)) + 1) if a[:k] == b[:k])
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert bwt.lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
    ]


def assert_matches_brute_force(table, docs, length):
    rows = remove_repeated_passages(table(docs), length).collect()
    actual = {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    }
    assert len(rows) == len(docs) and actual == brute_force.without_repeats(
        docs, length
    )


def test_passages_at_minimum_length_boundary(table):
    passage = generate_prose(0, 60)
    docs = [
        (10, f"<{passage}>"),
        (11, f"[{passage[:99]}]"),
        (12, f"({passage[:100]})"),
        (13, passage[50:151]),
    ]
    docs += [
        (-5, passage[200:]),
        (14, passage[:60]),
        (15, passage[60:120]),
        (16, None),
        (17, ""),
        (18, "é" * 51),
    ]
    docs += [
        (19, "a" * 100),
        (20, "a" * 150_000),
        (21, "ab " * 40_000),
        (22, generate_prose(1, 30_000) * 2),
    ]
    docs += [
        (30 + k, replace_random_words(generate_prose(2, 300), k, 4)) for k in range(12)
    ]
    assert_matches_brute_force(table, docs, 100)


@pytest.mark.parametrize("length", [1, 13])
def test_removal_matches_brute_force_on_binary_alphabet(table, length):
    rng = random.Random(length)
    assert_matches_brute_force(
        table,
        [(k, "".join(rng.choices("ab", k=rng.randrange(300)))) for k in range(40)],
        length,
    )


def test_skewed_anchor_is_partitioned_by_window(table, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD_RANGE", (3, 3))
    shared_line = generate_prose(0, 20)[:97]
    assert_matches_brute_force(
        table,
        [
            (
                k,
                f"{generate_prose(k, 20)}{k % 7}{k % 3}{shared_line}{k % 5}{generate_prose(-k, 20)}",
            )
            for k in range(150)
        ],
        100,
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(table):
    a = generate_prose(1)
    b = generate_prose(2)
    c = generate_prose(3)
    rows = remove_repeated_passages(
        table([(1, a), (1, a), (2, b), (2, c), (3, c), (None, a), (None, None)])
    ).collect()
    actual = sorted((row.doc_id or 9, row.kept.decode()) for row in rows)
    assert actual == sorted([(1, a), (1, a), (2, b), (2, c), (3, ""), (9, ""), (9, "")])
    assert remove_repeated_passages(table([])).count() == 0


def test_removal_matches_brute_force_on_generated_documents(
    spark, generated_dir, generated
):
    expected = {
        doc_id: (
            sum(end - start for start, end in removed_spans),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (removed_spans, retained_bytes) in brute_force.without_repeats(
            generated, 100
        ).items()
    }
    assert {
        row[0]: row[2:]
        for row in queries.passage_removal(spark, generated_dir).collect()
    } == expected
