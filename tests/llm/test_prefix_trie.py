"""All chat turns here are made up for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shortlist.llm import corpus, queries
from shortlist.llm.prefix_trie import ROOT, build_trie
from tests.llm import brute_force


@pytest.fixture(scope="module")
def turns_of(spark):
    def create_turns_df(rows: list[tuple]):
        column_types = {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
        columns = {
            name: pa.array([row[k] for row in rows], dtype)
            for k, (name, dtype) in enumerate(column_types.items())
        }
        colliding_columns = {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in ("digest", "size", "node", "depth")
        }
        return spark.createDataFrame(pa.table(columns | colliding_columns)).repartition(
            2
        )

    return create_turns_df


def collect_trie_report(trie) -> list[tuple]:
    return sorted(map(tuple, queries.trie_report(trie).collect()))


def test_small_trie_matches_hand_computed_result(turns_of):
    chats = {1: ["hi", "yes"], 2: ["hi", "yes"], 3: ["hi", "no"], 4: ["hi"], 5: ["bye"]}
    trie = build_trie(
        turns_of(
            [
                (conv_id, k, "user", text)
                for conv_id, turns in chats.items()
                for k, text in enumerate(turns)
            ]
        )
    )
    assert [row[:-1] for row in collect_trie_report(trie)] == [
        (1, 0, None, 5, 2, 3, 9),
        (1, 1, 1, 4, 2, 2, 9),
        (1, 2, 1, 2, 0, 1, 3),
        (3, 2, 1, 1, 0, 1, 0),
        (5, 1, 1, 1, 0, 1, 0),
    ]
    assert sorted(row.conv_ids for row in trie.ends.collect()) == [
        [1, 2],
        [3],
        [4],
        [5],
    ]
    parents = dict(trie.nodes.select("node", "parent").collect())
    assert parents.pop(ROOT) is None and set(parents.values()) <= {ROOT, *parents}


@pytest.mark.parametrize("shard_sizes", [(7, 50_000), (1_000, 1_000), (7, 2)], ids=str)
def test_trie_matches_brute_force_across_shard_and_segment_boundaries(
    spark, turns_of, shard_sizes
):
    rng = random.Random(0)
    sample_turns = [
        ("user", "a"),
        ("user", "bb"),
        ("assistant", "a"),
        ("use", "ra"),
        ("", "\U0001f600"),
    ]
    chats = {
        conv_id: rng.choices(sample_turns, [9, 3, 1, 1, 1], k=rng.randrange(6))
        for conv_id in range(-50, 400)
    }
    chats |= dict.fromkeys(range(1_000, 1_200), sample_turns) | {
        2**63 - 1: sample_turns * 600
    }
    rows = [
        (conv_id, 2 * k, *turn)
        for conv_id, turns in chats.items()
        for k, turn in enumerate(turns)
    ]
    conv_ids_df = spark.createDataFrame(pa.table({"conv_id": list(chats)}))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        actual = collect_trie_report(
            build_trie(turns_of(rows), conv_ids_df, None, *shard_sizes)
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == brute_force.build_trie_nodes(chats)


def test_handles_nulls_ties_duplicates_and_long_text(turns_of):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, -5, "", ""),
        (2, 9, "user", long_text),
        (None, 0, "user", "a"),
    ]
    rows += [(3, 0, "user", "a"), (3, 0, "user", "a")]
    shared_prefix = [("", ""), ("user", long_text)]
    chats = {1: shared_prefix, 2: shared_prefix, 3: [("user", "a")] * 2}
    assert collect_trie_report(
        build_trie(turns_of(rows))
    ) == brute_force.build_trie_nodes(chats)

    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes_df = build_trie(turns_of(tied_rows), size=lit(10)).nodes
    assert sorted(nodes_df.select("depth", "n_convs", "saved_tokens").collect()) == [
        (0, 2, 20),
        (1, 2, 20),
        (2, 2, 10),
    ]
    assert collect_trie_report(build_trie(turns_of([]))) == []


def test_trie_matches_brute_force_on_generated_conversations(spark, generated_dir):
    chats = {}
    for row in (
        pq.read_table(f"{generated_dir}/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        chats.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert collect_trie_report(
        build_trie(corpus.read_conversations(spark, generated_dir))
    ) == brute_force.build_trie_nodes(chats)
