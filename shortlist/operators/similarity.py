"""Exact similarity joins: names at edit distance 1, and sets by Jaccard similarity."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_intersect,
    array_size,
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    pmod,
    right,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from shortlist.operators.joins import skew_join
from shortlist.operators.ordered import Ordering
from shortlist.workspace import (
    repartition_for_parallelism,
    materialize,
    add_package_to_worker_path,
)

# Edit types of a query relative to a candidate. A substitution is keyed by its position instead.
_QUERY_MISSING_CHAR = -1
_QUERY_EXTRA_CHAR = -2
# Names are split into this many segments for blocking; each blocking key omits one.
N_NAME_PARTS = 4

# Each pair of sets is hash-partitioned by item into chunks with at most about this many items of the larger set.
ITEMS_PER_CHUNK = 1_000
# A group's sets are compared in a single task if their total size is within this limit.
MAX_GROUP_SIZE = 30_000


def _edit_keys(name: Column, full_tag: int, deletion_tag: int) -> Column:
    """Build join keys that a query and a candidate share exactly once at edit distance 1, and otherwise never.

    Deleting any character of a repeated run gives the same string, so only the run's first gets a deletion key. Edits
    cover the 1-based positions ``start + 1`` through ``end + 1``.
    """

    def hash_key(tag: Column | int, text: Column) -> Column:
        return unhex(sha2(concat_ws(":", lit(tag), text), 256))

    def build_keys_at(pos: Column) -> Column:
        without_char = concat(left(name, pos - 1), substr(name, pos + 1))
        starts_run = (pos == 1) | (
            substr(name, pos, lit(1)) != substr(name, pos - 1, lit(1))
        )
        return array(
            hash_key(pos, without_char),
            when(starts_run, hash_key(deletion_tag, without_char)),
        )

    first = col("start") + 1
    last = least(col("end") + 1, length(name))
    positions = when(first <= last, sequence(first, last)).otherwise(array())
    return array_append(
        array_compact(flatten(transform(positions, build_keys_at))),
        hash_key(full_tag, name),
    )


def _build_blocking_keys(names: DataFrame, *length_deltas: int) -> DataFrame:
    """Build a blocking key, ``outline``, per ``name``, query length and segment, hashing the text outside the segment.

    Query lengths are the name's length plus each of ``length_deltas``. A single edit falls within one segment, so a
    query shares a blocking key with every candidate that it matches.
    """
    size = col("size")
    start = col("start")
    end = col("end")
    boundaries = [
        floor(size * i / N_NAME_PARTS).cast("int") for i in range(N_NAME_PARTS + 1)
    ]
    segments = array(
        *(
            struct(low.alias("start"), high.alias("end"))
            for low, high in pairwise(boundaries)
        )
    )
    lengths = names.select(
        "name",
        explode(array(*(length("name") + delta for delta in length_deltas))).alias(
            "size"
        ),
    )
    blocking_key = xxhash64(
        size, start, end, left("name", start), right("name", size - end)
    )
    return (
        lengths.filter(size >= 0)
        .select("*", inline(segments))
        .select("name", start, end, blocking_key.alias("outline"))
    )


def _filter_by_blocking_keys(
    names: DataFrame, blocks: DataFrame, other_blocks: DataFrame
) -> DataFrame:
    """Keep names that share a blocking key with ``other_blocks``; ``start`` and ``end`` bound the possible edit."""
    other_keys = other_blocks.select("outline").distinct().hint("merge")
    matched = skew_join(
        blocks, other_keys, ["outline"], "left_semi", spread_by=["name"]
    )
    spans = matched.groupBy("name").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return repartition_for_parallelism(names.join(spans.hint("merge"), "name"), "name")


def find_one_edit_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``n_candidates`` at edit distance 1 per query ``name``, and the ``best`` by lowest ``cost``, then name.

    Names must be unique on each side, and the two sides disjoint. Candidates are aggregated by key before
    the join, so name pairs are never enumerated. Spark estimates the exploded key tables to be as small as their
    inputs, so merge hints prevent it from broadcasting them.
    """
    name = col("name")
    query_blocks = _build_blocking_keys(queries, 0)
    candidate_blocks = _build_blocking_keys(candidates, -1, 0, 1)
    candidate_keys = (
        _filter_by_blocking_keys(candidates, candidate_blocks, query_blocks)
        .select(
            explode(_edit_keys(name, _QUERY_EXTRA_CHAR, _QUERY_MISSING_CHAR)).alias(
                "key"
            ),
            "cost",
            "name",
        )
        .groupBy("key")
        .agg(count("*").alias("n"), F.min(struct("cost", "name")).alias("best"))
    )
    query_keys = _filter_by_blocking_keys(
        queries, query_blocks, candidate_blocks
    ).select(
        "name",
        explode(_edit_keys(name, _QUERY_MISSING_CHAR, _QUERY_EXTRA_CHAR)).alias("key"),
    )
    # The number of queries per key is bounded by the alphabet size, so this join has no skew.
    matches = query_keys.join(candidate_keys.hint("merge"), "key").groupBy("name")
    return matches.agg(
        F.sum("n").alias("n_candidates"), F.min("best")["name"].alias("best")
    )


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` has rows of ``name`` and ``item``. Returns ``name_a`` < ``name_b``, their sizes ``n_a`` and
    ``n_b``, and ``n_shared``. Identical sets are deduplicated to one representative before comparison.
    """
    members = materialize(members.select("name", "item").distinct(), "members")
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "item")).alias(f"hash{seed}") for seed in (1, 2))
    )
    sets = members.groupBy("name").agg(
        count("*").alias("n"), fingerprint.alias("content")
    )
    representatives = sets.groupBy("content", "n").agg(
        F.min("name").alias("leader"), count("*").alias("n_copies")
    )
    sets = materialize(
        skew_join(sets, representatives, ["content", "n"], "inner", spread_by=["name"]),
        "sets",
    )

    distinct_sets = sets.filter("name = leader")
    items = skew_join(
        members,
        distinct_sets.select("name", "n"),
        ["name"],
        "inner",
        spread_by=["item"],
    )
    similar_pairs = _verified(_candidates(items, threshold), members, threshold)
    identical_pairs = distinct_sets.filter("n_copies > 1").selectExpr(
        "name AS small",
        "name AS large",
        "n AS n_small",
        "n AS n_large",
        "n AS n_shared",
    )

    pairs = materialize(similar_pairs.unionByName(identical_pairs), "pairs")
    for side in ("small", "large"):
        copies = sets.select(
            col("leader").alias(side), col("name").alias(f"{side}_copy")
        )
        pairs = skew_join(
            pairs, copies, [side], "inner", spread_by=pairs.columns, rows_per_salt=100
        )
    sorted_pair = sort_array(
        expr(
            "array(struct(small_copy AS name, n_small AS n), struct(large_copy AS name, n_large AS n))"
        )
    )
    return (
        pairs.filter("small <> large OR small_copy < large_copy")
        .select(sorted_pair.alias("ends"), "n_shared")
        .selectExpr(
            "ends[0].name AS name_a",
            "ends[1].name AS name_b",
            "ends[0].n AS n_a",
            "ends[1].n AS n_b",
            "n_shared",
        )
    )


def find_similar_sets_by_group(
    sets: DataFrame, items: Column, threshold: Fraction
) -> DataFrame:
    """Find pairs ``name_a`` < ``name_b`` as in ``find_similar_sets``, once per ``group`` that contains both.

    ``sets`` has one row per ``group`` and ``name``, with the input columns of the ``items`` array expression and
    ``size``, an approximate upper bound on its length. Small groups are repartitioned before ``items`` is evaluated,
    so their items are never shuffled. Oversized groups are distributed across tasks by ``find_similar_sets``.
    """
    spark = sets.sparkSession
    group_sizes = sets.groupBy("group").agg(F.sum("size").alias("size"))
    oversized_groups = materialize(
        group_sizes.filter(col("size") > MAX_GROUP_SIZE).select("group"), "crowded"
    )

    @arrow_udf("array<struct<a:int,b:int>>")
    def compare_sets(groups: pa.Array) -> pa.Array:
        index_pairs = [
            _find_similar_index_pairs(group.values, threshold) for group in groups
        ]
        return pa.array(
            index_pairs, pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32()}))
        )

    add_package_to_worker_path(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small_groups = sets.join(oversized_groups, "group", "left_anti").repartition(
        n_partitions, "group"
    )
    member = struct(
        "name", transform(items, lambda item: xxhash64(item)).alias("items")
    )
    grouped = (
        small_groups.groupBy("group")
        .agg(collect_list(member).alias("members"))
        .filter(array_size("members") > 1)
    )
    compared = grouped.select(
        col("members.name").alias("names"),
        compare_sets("members.items").alias("places"),
    )
    pairs = compared.selectExpr(
        "inline(transform(places, place -> struct(names[place.a] AS a, names[place.b] AS b)))"
    )
    if not oversized_groups.isEmpty():
        members = sets.join(oversized_groups, "group", "left_semi").withColumn(
            "item", explode(items)
        )
        members = members.select(
            struct("name", "group").alias("name"),
            xxhash64("group", "item").alias("item"),
        )
        pairs = pairs.union(
            find_similar_sets(members, threshold).select("name_a.name", "name_b.name")
        )
    return pairs.select(
        least("a", "b").alias("name_a"), greatest("a", "b").alias("name_b")
    )


def _find_similar_index_pairs(
    sets: pa.ListArray, threshold: Fraction
) -> list[tuple[int, int]]:
    """Return the index pairs in a short list of sets whose Jaccard similarity is at least ``threshold``."""
    unique_items, item_indices = np.unique(
        sets.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(sets), len(unique_items)), bool)
    membership[
        np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy()), item_indices
    ] = True
    sizes = membership.sum(1)
    shared_membership = membership[:, membership.sum(0) > 1].astype(np.float32)
    overlap_matrix = shared_membership @ shared_membership.T
    a, b = np.nonzero(np.triu(overlap_matrix > 0, 1))
    n_shared = overlap_matrix[a, b].astype(np.int64)
    is_similar = (
        n_shared * threshold.denominator
        >= (sizes[a] + sizes[b] - n_shared) * threshold.numerator
    )
    return list(zip(a[is_similar].tolist(), b[is_similar].tolist()))


def _ceil_fraction_sql(share: Fraction, size: str) -> str:
    """SQL for ``ceil(share * size)`` in whole numbers."""
    return f"({size} * {share.numerator} + {share.denominator - 1}) DIV {share.denominator}"


def _candidates(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs by prefix filtering (Xiao et al., 2008).

    With items sorted rarest first, similar sets must share a prefix item. Frequent items sort last, so they
    generate no pairs.
    """
    item_counts = items.groupBy("item").agg(count("*").alias("n_sets"))
    with_counts = skew_join(
        items, item_counts, ["item"], "inner", spread_by=["name"]
    ).withColumn("mix", xxhash64("item"))
    rarest_first = Ordering(
        ["name"], ["n_sets", "mix", "item"], struct("n_sets", shiftright("mix", 56))
    )
    ranked = rarest_first.with_running_sum(with_counts, "place", lit(1)).filter(
        "n_sets > 1"
    )
    prefixes = materialize(
        ranked.filter(f"place <= n - {_ceil_fraction_sql(threshold, 'n')} + 1"),
        "prefixes",
    )

    overlap_ratio = threshold / (1 + threshold)
    small = prefixes.filter(
        f"place <= n - {_ceil_fraction_sql(2 * overlap_ratio, 'n')} + 1"
    ).selectExpr(
        "item", "name AS small", "n AS n_small", "n - place + 1 AS left_in_small"
    )
    large = prefixes.selectExpr(
        "item", "name AS large", "n AS n_large", "n - place + 1 AS left_in_large"
    )
    return (
        skew_join(
            large, small, ["item"], "inner", spread_by=["large"], rows_per_salt=1_000
        )
        .filter("n_small < n_large OR (n_small = n_large AND small < large)")
        .filter(
            f"least(left_in_small, left_in_large) >= {_ceil_fraction_sql(overlap_ratio, '(n_small + n_large)')}"
        )
        .select("small", "large", "n_small", "n_large")
        .distinct()
    )


def set_pieces(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Hash-partition each set into ``items`` per ``piece``, once for each ``n_pieces`` among its candidate pairs."""
    chunk_counts = candidates.select(
        explode(array("small", "large")).alias("name"), "n_pieces"
    ).distinct()
    joined = skew_join(members, chunk_counts, ["name"], "inner", spread_by=["item"])
    chunk_id = pmod(xxhash64("item"), "n_pieces").alias("piece")
    return joined.groupBy("name", "n_pieces", chunk_id).agg(
        collect_list("item").alias("items")
    )


def _verified(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs that meet ``threshold``, intersecting by chunk to avoid collecting large sets."""
    # Similar sets have similar sizes, so rounding to powers of two gives each set very few distinct chunk counts.
    n_chunks = expr(
        f"shiftleft(1L, int(ceil(log2(greatest(n_large / {ITEMS_PER_CHUNK}, 1)))))"
    )
    pair_cols = candidates.columns
    candidates = materialize(candidates.withColumn("n_pieces", n_chunks), "candidates")
    chunks = materialize(set_pieces(candidates, members), "pieces")
    small, large = (
        chunks.toDF(side, "n_pieces", "piece", f"{side}_items")
        for side in ("small", "large")
    )

    paired = skew_join(
        small,
        candidates,
        ["small", "n_pieces"],
        "inner",
        spread_by=["piece"],
        rows_per_salt=100,
    )
    n_shared = F.sum(F.size(array_intersect("small_items", "large_items"))).alias(
        "n_shared"
    )
    overlaps = (
        paired.join(large, ["large", "n_pieces", "piece"])
        .groupBy(*pair_cols)
        .agg(n_shared)
    )
    return overlaps.filter(
        f"n_shared >= {_ceil_fraction_sql(threshold, '(n_small + n_large - n_shared)')}"
    )
