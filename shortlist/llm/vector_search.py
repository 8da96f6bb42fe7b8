"""Exact maximum inner product search over quantised vectors, using a bit-sliced index.

The index is a table of *blocks*, each holding a few thousand vectors with every component stored as bit slices. It is
built per partition, without a shuffle, and uses only as many bits per component as its range in the block requires.

A search groups blocks into *stripes* and queries into *batches*, both of bounded size, and assigns each (stripe, batch)
tile to one task; nothing is broadcast. The task sums slices into scores and selects the top rows using only bitmap
operations (see ``bit_slices``). It emits only each query's top k hits for the whole stripe.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shortlist.llm import bit_slices, corpus
from shortlist.operators.ranking import top_k
from shortlist.workspace import materialize, add_package_to_worker_path

SCALE = 1_024
N_NEIGHBOURS = 10
# Vector bytes per block, blocks per stripe, queries per batch, and queries scored together in one vectorised step.
BLOCK_BYTES = 2 << 20
BLOCKS_PER_STRIPE = 64
QUERIES_PER_BATCH = 4_096
QUERY_BATCH_SIZE = 16

_MAX_COMPONENT = 2**61
_MAX_SCORE = 2**63 - 1
_BLOCK_DDL = "ids array<bigint>, lows array<bigint>, slices array<bigint>"
_HIT_COLUMNS = ("query_id", "query_key", "vec_id", "score")


@dataclass(frozen=True)
class BitSlicedIndex:
    """Vector index with each component ``x`` quantised to ``floor(scale * x)``. ``blocks`` can be saved and reloaded.

    Both indexed and query DataFrames need an integer ``vec_id`` and an array ``embedding``. A row is skipped if
    either is null, or if a component is null or not finite. Vectors may have any length, including zero, and shorter
    ones are treated as zero-padded. Components and scores are exact up to 2^61 and 2^63 respectively, and clipped
    beyond that. Other columns are ignored.
    """

    blocks: DataFrame
    scale: int = SCALE

    @classmethod
    def build(
        cls, vectors: DataFrame, scale: int = SCALE, block_bytes: int = BLOCK_BYTES
    ) -> "BitSlicedIndex":
        """Build an index from ``vectors``, keeping duplicate rows."""

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (
                part
                for batch in batches
                for part in corpus.split_batch(batch, block_bytes)
            )
            return (
                _pack_block(ids, values)
                for part in parts
                for ids, _, values in _quantise_vectors(part, scale)
            )

        add_package_to_worker_path(vectors.sparkSession)
        blocks = _select_non_null_vectors(vectors).mapInArrow(build_blocks, _BLOCK_DDL)
        # Heavily duplicated rows produce identical blocks, so a unique id is needed to spread them across stripes.
        return cls(
            materialize(
                blocks.withColumn("number", monotonically_increasing_id()), "bit-slices"
            ),
            scale,
        )

    def search(
        self, queries: DataFrame, k: int = N_NEIGHBOURS, skip_own: bool = True
    ) -> DataFrame:
        """Return up to ``k`` top hits per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the inner product, with ties broken by the smaller id. ``skip_own`` excludes rows with the same
        id as the query. Identical queries are deduplicated, while different vectors sharing an id are searched
        separately. The result is empty if there are no queries or no indexed rows.
        """
        if k < 1:
            raise ValueError("At least one row must be asked for.")
        spark, scale = queries.sparkSession, self.scale
        unique_queries = (
            _select_non_null_vectors(queries)
            .distinct()
            .withColumn("query_key", xxhash64("vec_id", "embedding"))
        )
        unique_queries = materialize(unique_queries, "queries")
        n_batches = unique_queries.count() // QUERIES_PER_BATCH + 1
        n_tasks = 2 * spark.sparkContext.defaultParallelism
        n_stripes = (
            max(self.blocks.count() // BLOCKS_PER_STRIPE, n_tasks // n_batches) + 1
        )

        def group_by_tile(df: DataFrame, stripe: Column, batch: Column) -> GroupedData:
            # Tiles are small but compute-heavy, so set the partition count explicitly instead of by data size.
            tiled = df.withColumn("stripe", stripe).withColumn("batch", batch)
            n_partitions = min(
                n_stripes * n_batches,
                max(n_tasks, corpus.shuffle_partitions(spark)) * 16,
            )
            return tiled.repartition(n_partitions, "stripe", "batch").groupBy(
                "stripe", "batch"
            )

        blocks = group_by_tile(
            self.blocks,
            pmod(xxhash64("number"), lit(n_stripes)),
            _explode_range(n_batches),
        )
        batches = group_by_tile(
            unique_queries, _explode_range(n_stripes), pmod("query_key", lit(n_batches))
        )
        hits = blocks.cogroup(batches).applyInArrow(
            lambda stripe, batch: _best_of_stripe(stripe, batch, scale, k, skip_own),
            ", ".join(f"{name} bigint" for name in _HIT_COLUMNS),
        )
        ranked = top_k(hits, ["query_id", "query_key"], [desc("score"), "vec_id"], k)
        return ranked.select(
            "query_id", col("rank_no").alias("rank"), "vec_id", "score"
        )


def _select_non_null_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).dropna()


def _explode_range(n: int) -> Column:
    return expr(f"explode(sequence(0L, {n - 1}L))")


def _quantise_vectors(
    batch: pa.RecordBatch, scale: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ids, row indices and quantised components of finite vectors, grouped by length and sorted by id."""
    ids = batch["vec_id"].to_numpy()
    lengths = batch["embedding"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        rows = rows[ids[rows].argsort()]
        values = (
            batch["embedding"]
            .take(rows)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(rows), length)
        )
        if (is_finite := np.isfinite(values).all(axis=1)).any():
            clipped = values[is_finite].clip(
                -_MAX_COMPONENT / scale, _MAX_COMPONENT / scale
            )
            yield ids[rows[is_finite]], rows[is_finite], np.floor(
                clipped * scale
            ).astype(np.int64)


def _pack_block(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Pack vectors into one block row, subtracting each dimension's minimum so that all values are non-negative."""
    mins = values.min(axis=0)
    slices = bit_slices.to_slices(np.ascontiguousarray((values - mins).T))
    columns = (
        pa.ListArray.from_arrays([0, arr.size], arr.view(np.int64).ravel())
        for arr in (ids, mins, slices)
    )
    return pa.record_batch(list(columns), ["ids", "lows", "slices"])


def _best_of_stripe(
    stripe: pa.Table, batch: pa.Table, scale: int, k: int, skip_own: bool
) -> pa.Table:
    """Return the top ``k`` hits in ``stripe`` for each query in ``batch``."""
    results = [np.zeros((len(_HIT_COLUMNS), 0), np.int64)]
    for queries in batch.combine_chunks().to_batches():
        for query_ids, rows, weights in _quantise_vectors(queries, scale):
            best = np.zeros((3, 0), np.int64)
            for block in zip(stripe["ids"], stripe["lows"], stripe["slices"]):
                ids, mins, words = (column.values.to_numpy() for column in block)
                hits = _search_block(
                    ids, mins, words, weights, query_ids if skip_own else None, k
                )
                best = _top_k_per_query(np.concatenate([best, *hits], axis=1), k)
            results.append(
                np.stack(
                    [
                        query_ids[best[0]],
                        queries["query_key"].to_numpy()[rows[best[0]]],
                        *best[1:],
                    ]
                )
            )
    return pa.table(list(np.concatenate(results, axis=1)), _HIT_COLUMNS)


def _search_block(
    ids: np.ndarray,
    mins: np.ndarray,
    words: np.ndarray,
    weights: np.ndarray,
    excluded_ids: np.ndarray | None,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` hits in a block, as arrays with one (query index, id, score) column per hit."""
    all_rows_mask = bit_slices.to_bitmaps(np.ones(len(ids), bool))
    slices = words.view(np.uint64).reshape(
        -1 if len(mins) else 1, len(mins), len(all_rows_mask)
    )
    n_shared_dims = min(len(mins), weights.shape[1])
    sums = bit_slices.subset_sums(slices[:, :n_shared_dims])
    for start in range(0, len(weights), QUERY_BATCH_SIZE):
        batch_weights = weights[start : start + QUERY_BATCH_SIZE, :n_shared_dims]
        candidates = np.tile(all_rows_mask, (len(batch_weights), 1))
        if excluded_ids is not None:
            candidates = bit_slices.to_bitmaps(
                ids != excluded_ids[start : start + len(batch_weights), None]
            )
        totals, bias = bit_slices.weighted_sums(sums, batch_weights)
        queries, rows = np.nonzero(bit_slices.top_rows(totals, candidates, k))
        # The minimums add the same offset to every row's score, so it is applied after top-k selection.
        offsets = (
            batch_weights.astype(object) @ mins[:n_shared_dims].astype(object) - bias
        )
        scores = (
            np.array(bit_slices.read_values(totals, queries, rows), object)
            + offsets[queries]
        )
        yield np.stack(
            [
                queries + start,
                ids[rows],
                scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64),
            ]
        )


def _top_k_per_query(hits: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` hits per query. Each column of ``hits`` is (query index, id, score)."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]
