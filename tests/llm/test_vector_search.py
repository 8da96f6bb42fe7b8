import math
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm import bit_slices, queries, vector_search
from shortlist.llm.vector_search import BitSlicedIndex
from tests.llm import brute_force


@pytest.fixture(scope="module")
def vectors(spark):
    def create_vectors_df(rows: list[tuple]):
        columns = {
            "vec_id": pa.array([row[0] for row in rows], pa.int64()),
            "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
        }
        conflicting_columns = {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in ("score", "rank", "query_key")
        }
        return spark.createDataFrame(
            pa.table(columns | conflicting_columns)
        ).repartition(2)

    return create_vectors_df


@given(
    seed=st.integers(0, 999),
    n_rows=st.integers(1, 200),
    n_attributes=st.integers(0, 20),
    bound=st.sampled_from([1, 3, 1_000, 2**60]),
    k=st.integers(1, 9),
)
@settings(deadline=None)
def test_bit_sliced_sums_and_top_k_match_integer_arithmetic(
    seed, n_rows, n_attributes, bound, k
):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, bound, (n_attributes, n_rows))
    weights = rng.integers(-bound, bound, (3, n_attributes))
    is_candidate = rng.random((3, n_rows)) < 0.8
    totals, bias = bit_slices.weighted_sums(
        bit_slices.subset_sums(bit_slices.to_slices(values)), weights
    )
    top_k_mask = bit_slices.top_rows(totals, bit_slices.to_bitmaps(is_candidate), k)
    for query, scores in enumerate(
        (weights.astype(object) @ values.astype(object)).tolist()
    ):
        decoded = bit_slices.read_values(
            totals, np.full(n_rows, query), np.arange(n_rows)
        )
        assert [value - bias for value in decoded] == scores
        expected_top_k = sorted(
            np.flatnonzero(is_candidate[query]), key=lambda row: -scores[row]
        )[:k]
        assert np.flatnonzero(top_k_mask[query]).tolist() == sorted(expected_top_k)


def test_ties_break_by_smallest_id_across_blocks_stripes_and_batches(
    vectors, monkeypatch
):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BATCH", 20)
    rng = random.Random(0)
    repeated_vector = [0.5, -0.25, 0.0, 0.001]
    rows = [
        (
            i,
            (
                repeated_vector
                if i % 3 == 0
                else rng.choices([-0.5, -1e-9, 0.0, 0.5], k=4)
            ),
        )
        for i in range(-100, 500)
    ]
    result_df = BitSlicedIndex.build(vectors(rows), block_bytes=1_000).search(
        vectors(rows[::10])
    )
    assert sorted(result_df.collect()) == brute_force.top_k_inner_products(
        rows, rows[::10], 10
    )


def test_blocks_of_heavily_duplicated_row_are_spread_across_stripes(
    vectors, monkeypatch
):
    best_of_stripe = vector_search._best_of_stripe

    def checked_best_of_stripe(stripe: pa.Table, *args) -> pa.Table:
        assert stripe.num_rows < 40
        return best_of_stripe(stripe, *args)

    monkeypatch.setattr(vector_search, "_best_of_stripe", checked_best_of_stripe)
    monkeypatch.setattr(vector_search, "BLOCKS_PER_STRIPE", 10)
    rows = [(1, [0.5])] * 2_000 + [(2, [1.0])]
    query_rows = [(0, [1.0])]
    index = BitSlicedIndex.build(vectors(rows), block_bytes=200)
    assert index.blocks.count() > 150
    assert sorted(
        index.search(vectors(query_rows)).collect()
    ) == brute_force.top_k_inner_products(rows, query_rows, 10)


def test_search_handles_edge_case_vectors(vectors):
    rows = [
        (0, [1.0, 2.0]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 0.0]),
    ]
    rows += [
        (5, []),
        (6, [-1.0]),
        (7, [0.5] * 5_000),
        (8, [1e6, -1e6]),
        (9, [3.0, 1.0]),
        (9, [3.0, 1.0]),
    ]
    rows = [(None, [9.0, 9.0]), *rows, (2**63 - 1, [0.0, -0.0])]
    index = BitSlicedIndex.build(vectors(rows))
    assert sorted(
        index.search(vectors(rows)).collect()
    ) == brute_force.top_k_inner_products(rows, rows[:-2] + rows[-1:], 10)
    assert index.search(vectors([(8, [1e9, 0.0])]), k=1, skip_own=False).collect() == [
        (8, 1, 8, 2**63 - 1)
    ]
    assert (
        index.search(vectors([])).isEmpty()
        and BitSlicedIndex.build(vectors([])).search(vectors(rows)).isEmpty()
    )


def test_nearest_vectors_match_duckdb_on_generated_data(spark, generated_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{generated_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(connection.execute(queries.NEAREST_VECTORS_SQL).fetchall())
    assert (
        sorted(queries.nearest_vectors(spark, generated_dir).collect()) == expected
        and len(expected) == 50
    )
