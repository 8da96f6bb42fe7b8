"""Distributed union-find for graphs too large for one machine."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from shortlist.operators.joins import skew_join
from shortlist.workspace import materialize, add_package_to_worker_path

EDGES_PER_TASK = 100_000

_EDGES_DDL = "node bigint, root bigint"


def find_roots(
    edges: DataFrame, rows_per_task: int = 10_000, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``root``, the smallest id in its connected component.

    Roots themselves have no row. Each iteration partitions the edges by node and runs a local union-find per task;
    between iterations, a join performs path halving. Long chains therefore converge in a logarithmic number of
    iterations, and a large component is never collected in one task. More edges per task means fewer iterations, so
    each task gets about ``links_per_task``.
    """

    def union_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        while chunk := list(islice(pairs, 2 * links_per_task)):
            yield _run_union_find(chunk)

    add_package_to_worker_path(edges.sparkSession)
    forest = edges.filter("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    forest = materialize(forest, "links")
    n_tasks = forest.count() // links_per_task + 1
    while True:
        # Sort on both columns so a retried task produces identical trees.
        by_node = (
            forest.repartition("node")
            .coalesce(n_tasks)
            .sortWithinPartitions("node", "root")
        )
        forest = materialize(
            by_node.mapInArrow(union_edges, _EDGES_DDL).distinct().coalesce(n_tasks),
            "forest",
        )
        endpoints = forest.selectExpr(
            "stack(2, node, 1, root, 0) AS (node, is_child)"
        ).groupBy("node")
        if (
            endpoints.agg(F.sum("is_child").alias("up"), count("*").alias("n"))
            .filter("up > 0 AND n > 1")
            .isEmpty()
        ):
            return forest
        grandparents = forest.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        joined = skew_join(
            forest,
            grandparents,
            ["root"],
            "left",
            spread_by=["node"],
            rows_per_salt=rows_per_task,
        )
        forest = joined.select("node", coalesce("above", "root").alias("root"))


def _run_union_find(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    """Run union-find in memory, mapping each non-root node directly to the smallest node in its component."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        if low != high:
            parents[high] = low
    nodes = list(parents)
    return pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "root": pa.array(map(find, nodes), pa.int64()),
        }
    )
