from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, upper, when

from shortlist.llm import queries
from shortlist.llm.merkle import (
    LEAF_FIELDS,
    TreeShape,
    build_manifest,
    root_from_proof,
    leaf_digest,
    verify_documents,
)
from shortlist.workspace import materialize
from tests.llm import brute_force


def make_documents(table, rows: list[tuple]):
    return table(rows).withColumns(
        {"n_chars": length("text"), "start": lit("extra"), "proof": lit("extra")}
    )


def assert_matches_brute_force(docs, shape: TreeShape = TreeShape()):
    # Simulate tampering by uppercasing the text of every third document.
    docs = docs.withColumn(
        "seen", when(col("doc_id") % 3 == 0, upper("text")).otherwise(col("text"))
    )
    actual = queries.manifest_report(
        build_manifest(docs, {"text": "seen"}, shape)
    ).collect()
    expected = brute_force.manifest(
        docs.select(*LEAF_FIELDS, "seen").collect(), shape.arity
    )
    assert Counter(map(tuple, actual)) == Counter(expected)
    return actual


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 3)], ids=str
)
def test_manifest_handles_source_sizes_at_superblock_boundaries(table, shape):
    sources = [
        f"s{size}"
        for size in (1, 2, 3, 4, 8, 9, 10, 27, 28, 64, 65, 81, 82, 100)
        for _ in range(size)
    ]
    rows = [(k * 7 % 1_009, f"text {k}", source) for k, source in enumerate(sources)]
    actual = assert_matches_brute_force(make_documents(table, rows), shape)
    assert all(row.verified == (row.doc_id % 3 > 0) for row in actual)


def test_manifest_handles_nulls_duplicates_ties_and_long_text(table):
    rows = [
        (None, None, None),
        (None, "", None),
        (1, "a", ""),
        (1, "a", ""),
        (1, "b", ""),
    ]
    rows += [(2**63 - 1, "-", None, "en")]
    rows += [
        (3, "é" * 1_000_000, "～"),
        (-4, None, "\U0001f600"),
        (5, "1:a", "Z"),
        (6, None, "a"),
    ]
    assert_matches_brute_force(make_documents(table, rows))


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(table):
    [row] = assert_matches_brute_force(make_documents(table, [(1, "only", "a")]))
    assert row.leaf == row.subroot == row.root
    assert build_manifest(make_documents(table, [])).isEmpty()


def test_stored_proof_verifies_document_independently(table):
    docs = make_documents(
        table, [(k, f"text {k}", "ab"[k % 2]) for k in range(20)]
    ).select(*LEAF_FIELDS)
    subset_df = docs.filter("doc_id < 4").withColumn(
        "lang", when(col("doc_id") == 2, "changed")
    )
    docs_with_proofs = subset_df.join(
        build_manifest(docs).select("doc_id", "proof", "root"), "doc_id"
    )
    result_df = docs_with_proofs.select(
        "doc_id", root_from_proof(leaf_digest(), col("proof")) == col("root")
    )
    assert dict(result_df.collect()) == {0: True, 1: True, 2: False, 3: True}


def test_forged_proofs_yield_empty_root(spark, table):
    """The forgeries are made up for the test. The first three spell out the root's children without the leaf."""
    entry = build_manifest(
        make_documents(table, [(k, f"text {k}", "a") for k in range(3)])
    ).first()
    root_children = entry.proof.replace("*", entry.leaf)
    forged_proofs = [
        root_children,
        f"* {root_children}",
        f"{entry.proof}{root_children}",
        "*x ",
        "** ",
        None,
    ]
    cases = [(entry.leaf, entry.proof), *(("0" * 64, proof) for proof in forged_proofs)]
    roots_df = spark.createDataFrame(cases, "leaf string, proof string").select(
        root_from_proof(col("leaf"), col("proof"))
    )
    assert [root for (root,) in roots_df.collect()] == [entry.root] + [""] * len(
        forged_proofs
    )


def test_verify_documents_requires_valid_matching_proof(table):
    """The altered and the smuggled document, and the proof of the latter, are made up for the test."""
    rows = [
        (1, "a", "s"),
        (1, "a", "s"),
        (None, None, "s"),
        (3, "é" * 500_000, "s"),
        (4, "b", "s"),
        (5, "c", "s"),
    ]
    manifest = materialize(
        build_manifest(make_documents(table, rows), shape=TreeShape(arity=6)),
        "manifest",
    )
    entry = manifest.first()
    injected_rows = [(9, "smuggled", "s")]
    forged_proofs = make_documents(table, injected_rows).select(
        leaf_digest(), lit(entry.proof.replace("*", entry.leaf))
    )
    proofs = (
        manifest.filter("NOT doc_id <=> 5").select("leaf", "proof").union(forged_proofs)
    )

    def count_outcomes(received_rows: list[tuple], root: str) -> Counter:
        return Counter(
            map(
                tuple,
                verify_documents(make_documents(table, received_rows), proofs, root)
                .drop("leaf")
                .collect(),
            )
        )

    received_rows = [*rows[:4], (4, "altered", "s"), rows[5], *injected_rows]
    expected = [
        (1, True),
        (1, True),
        (None, True),
        (3, True),
        (4, False),
        (5, False),
        (9, False),
    ]
    assert count_outcomes(received_rows, entry.root) == Counter(expected)
    assert not any(
        verified for _, verified in count_outcomes(received_rows, "")
    ) and not count_outcomes([], entry.root)
