import random

import numpy as np
import pyarrow as pa
import pytest

from shortlist.llm import near_copies, queries, superminhash
from shortlist.llm.corpus import splitmix64
from shortlist.llm.near_copies import (
    SimilarityConfig,
    drop_near_copies,
    find_near_duplicates,
)
from shortlist.llm.union_find import find_roots
from tests.llm import brute_force
from tests.llm.prose import replace_random_words, generate_prose, words


def compute_full_signature(elements: np.ndarray, size: int) -> list[int]:
    """Compute a reference SuperMinHash signature without early termination."""
    signature = [2**64 - 1] * size
    for k in range(len(elements)):
        permutation = list(range(size))
        for rank in range(size):
            hash_value = int(splitmix64(elements[k : k + 1], rank)[0])
            swap_index = rank + ((hash_value & 0xFFFFFFFF) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]],
                rank << 48 | hash_value * 0xD6E8FEB86659FD93 % 2**64 >> 16,
            )
    return signature


def test_early_termination_preserves_signatures():
    sets = [splitmix64(np.arange(n, dtype=np.uint64), n) for n in (1, 0, 3, 40, 300)]
    assert superminhash.compute_signatures(sets, 16, block=50).tolist() == [
        compute_full_signature(elements, 16) for elements in sets
    ]


def test_superminhash_has_lower_variance_than_minhash():
    unions = splitmix64(np.arange(400 * 60, dtype=np.uint64)).reshape(400, 60)
    left, right = (
        superminhash.compute_signatures(list(subsets), 160)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01 and estimates.var() < 0.7 * 0.25 / 160


def test_shingling_uses_ascii_case_and_whitespace_rules():
    texts = ["", " \t", "One", "a B\x0bc a b", "É é x \x1c", "a b a b a b"]
    hashes = superminhash.hash_shingles(pa.array([text.encode() for text in texts]), 2)
    assert [len(doc_hashes) for doc_hashes in hashes] == [
        len(brute_force.shingles(text, 2)) for text in texts
    ]


def test_union_find_merges_long_chains_and_large_stars(spark):
    nodes = random.Random(0).sample(range(1_000), 400)
    edges = [
        *zip(nodes, nodes[1:]),
        *((2_000 + k, 5_000) for k in range(300)),
        (7_000, 7_000),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = session.createDataFrame(edges, "a bigint, b bigint")
    actual = dict(find_roots(edges_df, rows_per_task=50, links_per_task=250).collect())
    expected = dict.fromkeys(nodes, min(nodes)) | dict.fromkeys(
        [*range(2_000, 2_300), 5_000], 2_000
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_components_match_all_pairs_comparison(table, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_ROWS", 8)
    monkeypatch.setattr(near_copies, "ROWS_PER_TASK", 10)
    base_text = generate_prose(0, 200)
    chain_words = words(1, 400)
    # The variants are near-duplicates of the base text, which comes last, but mostly not of each other.
    texts = [
        *(replace_random_words(base_text, k, 9) for k in range(40)),
        base_text,
        base_text.upper(),
        base_text,
    ]
    texts += [" ".join(chain_words[k : k + 200]) for k in range(0, 200, 15)]
    texts += [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "solo",
        "SOLO",
        "",
        None,
        " ",
        generate_prose(2, 40_000),
    ]
    texts += [
        f"{generate_prose(3, 60)} {generate_prose(10 + k, 20)}" for k in range(30)
    ]
    docs = list(enumerate(texts))
    rows = find_near_duplicates(
        table(docs), SimilarityConfig(shingle_words=2)
    ).collect()
    assert {
        row.doc_id: row.component_id for row in rows
    } == brute_force.find_connected_components(docs, 2)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert {row.doc_id: row.n_shingles for row in rows} == {
        k: len(brute_force.shingles(text, 2)) for k, text in docs
    }


@pytest.mark.parametrize(
    ("width", "n_edits", "bitmap_bits"), [(2, 13, 8_192), (5, 6, 8_192), (2, 13, 64)]
)
def test_no_edges_are_missed_at_similarity_threshold(
    table, monkeypatch, width, n_edits, bitmap_bits
):
    """Few pairs meet the threshold. With tiny bitmaps, nearly all candidates fail, forcing the tiled comparison."""
    monkeypatch.setattr(near_copies, "TILE_ROWS", 30)
    docs = [
        (k, replace_random_words(generate_prose(0, 400), k, n_edits))
        for k in range(120)
    ]
    expected = brute_force.find_connected_components(docs, width)
    assert 1 < len(set(expected.values())) < 110
    components_df = find_near_duplicates(
        table(docs), SimilarityConfig(shingle_words=width, bitmap_bits=bitmap_bits)
    )
    assert dict(components_df.select("doc_id", "component_id").collect()) == expected


def test_candidate_pairs_scale_linearly_with_cluster_size(table, monkeypatch):
    original_verify = near_copies._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_copies, "_verified", count_and_verify)
    for n in (250, 500, 1_000):
        find_near_duplicates(
            table(
                [
                    (k, replace_random_words(generate_prose(0, 400), k, 13))
                    for k in range(n)
                ]
            ),
            SimilarityConfig(shingle_words=2),
        )
        n_representative_pairs, n_candidate_pairs = pair_counts[-2:]
        assert (
            n_representative_pairs <= SimilarityConfig().n_bands * n
            and n_candidate_pairs <= 2 * n
        )


def test_tile_emits_only_spanning_edges():
    ids = list(range(200))
    texts = [replace_random_words(generate_prose(0, 400), k, 2).encode() for k in ids]
    tile = pa.table(
        {"tile": [0] * 200, "side": [0] * 200, "id": ids, "group": ids, "data": texts}
    )
    assert len(near_copies._spanning_links(tile, SimilarityConfig())) == 199


def test_handles_duplicate_ids_and_max_int64_id(table):
    docs_df = table(
        [
            (1, generate_prose(1), "b"),
            (1, generate_prose(1), "a"),
            (1, generate_prose(1), "c"),
            (2**63 - 1, generate_prose(2), "a"),
        ],
        3,
    )
    assert sorted(drop_near_copies(docs_df).select("doc_id", "source").collect()) == [
        (1, "a"),
        (2**63 - 1, "a"),
    ]
    assert find_near_duplicates(docs_df).filter("doc_id = component_id").count() == 4


def test_deduplication_preserves_columns_and_handles_edge_cases(table):
    a = generate_prose(1, 300)
    b = generate_prose(2, 300)
    docs_df = table(
        [
            (1, a),
            (1, a),
            (2, replace_random_words(a, 0, 2)),
            (None, a),
            (3, b),
            (4, None),
            (5, None),
        ]
    )
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [1, 3, 4, 5]
    assert drop_near_copies(table([])).count() == 0


def test_components_match_brute_force_on_generated_documents(
    spark, generated_dir, generated
):
    actual = {
        row.doc_id: row.component_id
        for row in queries.near_copy_groups(spark, generated_dir).collect()
    }
    assert actual == brute_force.find_connected_components(generated, 2)
