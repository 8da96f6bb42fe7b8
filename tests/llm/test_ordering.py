"""Tests for row ordering in source mixing and sharding."""

import heapq
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, expr, lit, posexplode

from shortlist.llm import deadlines, queries
from shortlist.llm.mixing import Mixture, damped_mixture, interleave, mix, pfair_period
from shortlist.llm.sharding import fisher_yates, shard, write_shards

EDGE_CASE_ROWS = [
    (None, None, None),
    (None, None, None),
    (1, "", "a"),
    (1, "", "a"),
    (2, "x" * 1_000_000, "b"),
]


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def compute_pfair_schedule(spark, shares: list[int]) -> list[tuple[int, int, int]]:
    queues_df = spark.range(1).select(
        posexplode(lit(shares).cast("array<bigint>")).alias("queue", "share")
    )
    return sorted(pfair_period(queues_df, sum(shares)).collect())


def compute_reference_edf_schedule(shares: list[int]) -> list[tuple[int, int, int]]:
    period = sum(shares)
    blocks_by_release = {}
    ready_heap = []
    schedule = []
    for queue, share in enumerate(shares):
        for turn in range(share):
            blocks_by_release.setdefault(turn * period // share, []).append(
                (-(-(turn + 1) * period // share), queue, turn)
            )
    for slot in range(period):
        for block in blocks_by_release.get(slot, ()):
            heapq.heappush(ready_heap, block)
        schedule.append((slot, *heapq.heappop(ready_heap)[1:]))
    return schedule


@pytest.mark.parametrize(
    "shares", [[1], [0, 7, 2, 1], [97, 1, 1, 1, 1, 1, 1], [5, 13, 29, 2, 41, 3]]
)
def test_pfair_lag_stays_below_one_block(spark, shares):
    period, scheduled_counts = sum(shares), Counter()
    for slot, queue, turn in compute_pfair_schedule(spark, shares):
        assert turn == scheduled_counts[queue]
        scheduled_counts[queue] += 1
        assert all(
            abs(scheduled_counts[k] * period - share * (slot + 1)) < period
            for k, share in enumerate(shares)
        )
    assert [scheduled_counts[k] for k in range(len(shares))] == shares


def test_pfair_schedule_matches_reference_edf(spark, monkeypatch):
    monkeypatch.setattr(deadlines, "STRETCH_SLOTS", 100)
    rng = random.Random(0)
    shares = [5_000, *(int(rng.paretovariate(1.1)) for _ in range(900)), 1_777]
    assert compute_pfair_schedule(spark, shares) == compute_reference_edf_schedule(
        shares
    )


def test_every_mixture_prefix_is_within_one_document_of_targets(spark):
    docs_df = spark.range(120_000).selectExpr(
        "id AS doc_id", "concat('s', int(sqrt(pmod(xxhash64(id), 400)))) AS source"
    )
    mixture = damped_mixture(docs_df)
    output_sources = mix(docs_df, mixture).toArrow()["source"].to_numpy()
    for source, target in mixture.sources.collect():
        counts = np.cumsum(output_sources == source)
        assert counts[-1] == target
        assert np.abs(
            counts * len(output_sources)
            - target * np.arange(1, len(output_sources) + 1)
        ).max() < len(output_sources)


def test_blocks_are_scheduled_between_release_and_deadline_until_source_is_exhausted(
    table,
):
    sources = ["a"] * 400 + ["b"] * 100 + ["c"] * 31 + ["unweighted", None]
    docs_df = table([(k, None, source) for k, source in enumerate(sources)])
    rows = interleave(
        docs_df, Mixture({"a": 5, "b": 3, "c": 2}), block_size=3
    ).collect()
    scheduled_rows = [row for row in rows if row.slot is not None]
    assert (
        len(rows) == 533
        and len({row.position for row in scheduled_rows}) == len(scheduled_rows) == 531
    )
    assert all(
        row.release <= row.slot < row.deadline and row.position // 3 == row.slot
        for row in scheduled_rows
    )

    mixed_rows = sorted(
        (row for row in rows if row.in_mixture), key=lambda row: row.position
    )
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert Counter(row.source for row in mixed_rows)["c"] == 31
    for n in range(len(mixed_rows)):
        counts = Counter(row.source for row in mixed_rows[:n])
        assert all(
            abs(counts[source] - n * weight) < 3
            for source, weight in (("a", 0.5), ("b", 0.3), ("c", 0.2))
        )
    remixed_df = mix(
        docs_df.repartition(5), Mixture({"a": 5, "b": 3, "c": 2}), block_size=3
    )
    assert remixed_df.columns == docs_df.columns and [
        row.doc_id for row in remixed_df.collect()
    ] == [row.doc_id for row in mixed_rows]


def test_damping_downsamples_large_source_and_retains_small_sources(table):
    docs_df = table(
        [(k, None, "hot" if k < 1_600 else f"s{k % 8}") for k in range(2_400)]
    )
    counts = Counter(
        row.source for row in mix(docs_df, damped_mixture(docs_df)).collect()
    )
    assert (
        counts.pop("hot") == pytest.approx((1_600 * 2_400 / 9) ** 0.5, abs=6)
        and min(counts.values()) >= 96
    )


def test_high_cardinality_sources_get_individual_targets_and_schedules(table):
    sizes = {f"host{k}": 1 + k % 9 for k in range(2_000)} | {
        f"site{k}": 260 + 7 * k for k in range(12)
    }
    sizes |= {"hot": 9_000, None: 3, "": 2}
    docs_df = table(
        [(k, None, source) for k, source in enumerate(Counter(sizes).elements())]
    )
    mean_size = sum(sizes.values()) / len(sizes)
    targets = {
        source: min(size, math.ceil((size * mean_size) ** 0.5))
        for source, size in sizes.items()
    }
    for block_size in (1, 4):
        rows = interleave(docs_df, damped_mixture(docs_df), block_size).collect()
        assert Counter(row.source for row in rows if row.in_mixture) == targets
        assert len({row.position for row in rows}) == len(rows) == sum(sizes.values())
        assert len({(row.source, row.block) for row in rows}) == sum(
            -(-size // block_size) for size in sizes.values()
        )
        assert sum({row.source: row.weight for row in rows}.values()) == pytest.approx(
            1
        )
        for row in rows:
            assert row.release <= row.slot < row.deadline
            assert (
                row.block - 1e-9 < (row.slot + 1) * row.weight
                and row.slot * row.weight < row.block + 1 + 1e-9
            )


@pytest.mark.parametrize("n_hot", [0, 8_000])
def test_rounding_drops_no_rows_from_sources_up_to_mean_size(table, n_hot):
    sources = [f"s{k}" for k in range(401)] * 40 + ["hot"] * n_hot
    docs_df = table([(k, None, source) for k, source in enumerate(sources)])
    counts = Counter(
        row.source for row in mix(docs_df, damped_mixture(docs_df)).collect()
    )
    assert counts.pop("hot", 0) == math.ceil((n_hot * len(sources) / 402) ** 0.5)
    assert counts == {f"s{k}": 40 for k in range(401)}


def test_mixing_handles_edge_cases(table):
    docs_df = table(EDGE_CASE_ROWS)
    assert sorted(
        row.position
        for row in interleave(docs_df, Mixture({"a": 2, "b": 1}, 2), 1).collect()
    ) == [*range(5)]
    assert mix(table([]), damped_mixture(table([]))).count() == 0
    with pytest.raises(ValueError):
        Mixture({"a": 0})


def test_mixing_is_deterministic_with_duplicate_ids(table):
    rows = [(k % 3 or None, f"text {k}", "a") for k in range(30)]
    first, second = (
        mix(docs_df, Mixture({"a": 1})).collect()
        for docs_df in (table(rows), table(rows[::-1], 5))
    )
    assert len(first) == 30 and first == second


def test_fisher_yates_matches_in_place_shuffle(spark):
    cases_df = spark.range(1, 80).select(
        (col("id") ** 1.5).cast("long").alias("n"), col("id").alias("seed")
    )
    swap_indices_col = expr(
        "transform(sequence(0L, n - 1), step -> pmod(xxhash64(seed, step), step + 1))"
    )
    for swap_indices, actual in cases_df.select(
        swap_indices_col, fisher_yates(col("n"), col("seed"))
    ).collect():
        expected = list(range(len(swap_indices)))
        for step in reversed(range(len(swap_indices))):
            expected[step], expected[swap_indices[step]] = (
                expected[swap_indices[step]],
                expected[step],
            )
        assert actual == expected


def test_shards_are_balanced_contiguous_and_deterministic(table):
    docs = [(k, "the same text") for k in range(1_003)]

    def collect_assignments(df, seed=0):
        return {
            row.doc_id: (row.shard, row.slot)
            for row in shard(df, seed=seed, bucket_bytes=5_000).collect()
        }

    assignments = collect_assignments(table(docs))
    sizes = Counter(shard_id for shard_id, _ in assignments.values())
    assert sorted(sizes.values()) == [125] * 5 + [126] * 3
    assert set(assignments.values()) == {
        (shard_id, slot) for shard_id, size in sizes.items() for slot in range(size)
    }
    assert (
        assignments
        == collect_assignments(table(docs[::-1], 7))
        != collect_assignments(table(docs), seed=1)
    )
    assert len({assignments[k][0] for k in range(60)}) == 8


def test_shard_order_matches_concatenated_shuffled_buckets(spark, table):
    docs_df = table([(k, f"text {k % 7}") for k in range(500)])
    n_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_expr = "xxhash64(0, doc_id, text)"
    keyed_ids = sorted(docs_df.selectExpr(key_expr, "doc_id").collect())
    steps_df = spark.range(n_buckets * 500).selectExpr(
        "id div 500 AS bucket", "id % 500 AS step"
    )
    swap_indices = dict(
        steps_df.selectExpr(
            "(bucket, step)", "pmod(xxhash64(xxhash64(0, bucket), step), step + 1)"
        ).collect()
    )
    expected_order = []
    for bucket in range(n_buckets):
        ids = [doc_id for key, doc_id in keyed_ids if key % n_buckets == bucket]
        for step in reversed(range(len(ids))):
            ids[step], ids[swap_indices[bucket, step]] = (
                ids[swap_indices[bucket, step]],
                ids[step],
            )
        expected_order += ids
    assert [
        row.doc_id for row in shard(docs_df).sort("shard", "slot").collect()
    ] == expected_order


def test_sharding_is_deterministic_with_duplicate_id_and_text(table):
    rows = [(1, "same", f"source {k}") for k in range(30)]
    first, second = (
        shard(docs_df).sort("shard", "slot").collect()
        for docs_df in (table(rows), table(rows[::-1], 5))
    )
    assert len(first) == 30 and first == second


def test_write_shards_preserves_edge_case_rows(table, tmp_path):
    docs_df = table(EDGE_CASE_ROWS).withColumn("tags", create_map(lit("k"), lit(1)))
    rows = write_shards(docs_df, str(tmp_path / "odd"), n_shards=3).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert sorted((row.shard, row.slot) for row in rows) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
    ]
    assert write_shards(table([]), str(tmp_path / "empty")).count() == 0


def test_mixing_and_sharding_on_generated_documents(spark, generated_dir, generated):
    mixture_df = queries.source_mixture(spark, generated_dir)
    assert_native_plan(mixture_df)
    assert_native_plan(shard(spark.read.parquet(f"{generated_dir}/documents.parquet")))
    assert mixture_df.where("release <= slot AND slot < deadline").count() == len(
        generated
    )
    sizes = {
        row.doc_id: row["size"]
        for row in queries.shuffled_shards(spark, generated_dir).collect()
    }
    assert sizes == {doc_id: len(text.encode()) + 1 for doc_id, text in generated}


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark):
    unique_df = spark.range(2_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "map('k', 0L) AS extra"
    )
    duplicates_df = spark.range(24_000).selectExpr(
        "bigint(NULL) AS doc_id", "'same' AS text", "map('k', id % 2) AS extra"
    )
    docs_df = unique_df.union(duplicates_df)

    def collect_assignments(df):
        return sorted(
            (row.shard, row.slot, row.text, row.extra["k"])
            for row in shard(df).collect()
        )

    assignments = collect_assignments(docs_df)
    assert [entry[:2] for entry in assignments] == [
        (shard_id, slot) for shard_id in range(8) for slot in range(3_250)
    ]
    assert sorted(entry[2:] for entry in assignments) == sorted(
        (row.text, row.extra["k"]) for row in docs_df.collect()
    )
    # If the duplicates all hashed to one bucket, most shards would contain only duplicates.
    assert all(
        180
        < sum(entry[0] == shard_id and entry[2] != "same" for entry in assignments)
        < 320
        for shard_id in range(8)
    )
    assert collect_assignments(docs_df.repartition(5)) == assignments
