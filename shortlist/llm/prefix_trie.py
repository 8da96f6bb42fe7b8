"""Build a trie of shared conversation prefixes using vertical bitmaps.

Conversations are partitioned by id into *shards* of bounded size, so a common prefix is spread across shards. Each
shard builds an inverted index from (position, turn) to the bitset of conversations with that turn at that position,
then traverses depth first. Intersecting a node's bitset with the next position's postings gives its children, the
popcount gives its member count, and the bits not in any child are the conversations that end at the node.

A node's id is a hash of its turns, so ids are consistent across shards without coordination. Each shard shuffles only
one row per node, and never any text. The shard with a node's smallest member *owns* the node. It also holds all of the
node's ancestors, so each shard computes partial subtree totals over the nodes it owns, and these are then summed.

A conversation large enough to fill a shard is split by depth into *segments*, each processed as its own shard.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shortlist.llm import corpus
from shortlist.operators.joins import broadcast_if_small, skew_join
from shortlist.operators.ordered import with_global_row_number
from shortlist.workspace import materialize, add_package_to_worker_path

# A shard is closed after the conversation that makes it reach either limit.
SHARD_CONVERSATIONS = 2_048
SHARD_TURNS = 50_000

_NODE_ID_BYTES = 16
ROOT = bytes(_NODE_ID_BYTES)

# One row per node per shard. ``number`` is the node's index in traversal order, and ``above`` is its parent's index.
# A shard is keyed by its smallest conversation id and by ``top``, the depth of its entry node.
_VISITED_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "top": pa.int64(),
        "number": pa.int32(),
        "above": pa.int32(),
        "node": pa.binary(),
        "depth": pa.int64(),
        "size": pa.int64(),
        "first_member": pa.int64(),
        "n_members": pa.int64(),
        "goes_on": pa.bool_(),
        "conv_ids": pa.list_(pa.int64()),
    }
)
_IDENTITY_COLUMNS = ("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs")
_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")


class _Shard(NamedTuple):
    """Conversations in ascending id order, each as the (digest, size) pairs of its turns below the ``entry`` node.

    A segment starts at depth ``top``. A full segment ends at the ``exit`` node, with ``is_cut`` set if more turns follow.
    """

    conversations: dict[int, list[tuple[bytes, int]]]
    top: int = 0
    entry: bytes = ROOT
    exit: bytes | None = None
    is_cut: bool = False


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct turn prefix. Conversations with that prefix are its *members*.

    ``node`` and ``parent`` are node ids, and ``depth`` is the prefix length in turns. ``conv_id`` is the smallest
    member, from which the prefix can be reconstructed, and ``parent_conv_id`` is the parent's smallest member.
    ``n_convs`` counts members, ``n_children`` children and ``n_leaves`` the leaves of the subtree, including the node
    itself if it is a leaf. ``saved_tokens`` is the number of tokens saved by processing each node of the subtree once
    instead of once per member.

    ``ends`` holds the sorted ``conv_ids`` that end at each ``node``, in chunks ordered by ``shard``.
    """

    nodes: DataFrame
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Return each terminal ``node`` with ``ends_sha256``, the hash of the sorted, comma-joined ids that end there.

        SHA-256 must be computed sequentially, so a node's chunks are streamed through it and never collected.
        """

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hashers = {}
            for batch in batches:
                for node, joined_ids in zip(*batch.to_pydict().values()):
                    separator = b"," * (node in hashers)
                    hashers.setdefault(node, hashlib.sha256()).update(
                        separator + joined_ids
                    )
                pending = dict([hashers.popitem()]) if hashers else {}
                yield _hex_digests(hashers)
                hashers = pending
            yield _hex_digests(hashers)

        sorted_ends = self.ends.repartition("node").sortWithinPartitions(
            "node", "shard"
        )
        id_chunks = sorted_ends.select(
            "node",
            array_join(col("conv_ids").cast("array<string>"), ",").cast("binary"),
        )
        return id_chunks.mapInArrow(hash_partition, "node binary, ends_sha256 string")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    shard_conversations: int = SHARD_CONVERSATIONS,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, matching turns on role and text.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. ``size`` is a
    turn's token count and defaults to the length of its text in code points.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. A duplicate row counts as another turn. A
    null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts and conversations may be
    of any length. Other columns are ignored. With no conversations, the trie has no nodes, not even the root.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    digest = unhex(
        sha2(concat_ws(":", octet_length(role), role, corpus.text_or_empty()), 256)
    )
    size = coalesce(F.length("text") if size is None else size, lit(0)).cast("long")
    hashed = turns.select(
        col("conv_id").cast("long"), "turn", digest.alias("digest"), size.alias("size")
    )
    if conversations is not None:
        hashed = hashed.unionByName(
            conversations.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    hashed = materialize(hashed.where("conv_id IS NOT NULL"), "turn-digests")

    turn_counts = hashed.groupBy("conv_id").agg(count("digest").alias("count"))
    long_ids = broadcast_if_small(
        materialize(
            turn_counts.where(col("count") >= shard_turns).drop("count"), "long-ids"
        )
    )

    add_package_to_worker_path(turns.sparkSession)
    schema = from_arrow_schema(_VISITED_SCHEMA)
    short_convs = hashed.join(long_ids, "conv_id", "left_anti").repartitionByRange(
        "conv_id"
    )
    short_convs = short_convs.sortWithinPartitions("conv_id", "turn", "digest").drop(
        "turn"
    )
    shard_nodes = short_convs.mapInArrow(
        lambda rows: map(
            _traverse_shard, _iter_shards(rows, shard_conversations, shard_turns)
        ),
        schema,
    )
    if has_long_convs := not long_ids.isEmpty():
        segments = _split_into_segments(
            hashed.where("digest IS NOT NULL").join(long_ids, "conv_id", "left_semi"),
            shard_turns,
        )
        shard_nodes = shard_nodes.union(
            segments.mapInArrow(
                lambda rows: map(_traverse_shard, _segment_shards(rows)), schema
            )
        )
    shard_nodes = materialize(shard_nodes, "shard-tries")

    node_stats = _with_totals(shard_nodes)
    columns = ("shard", "top", *_IDENTITY_COLUMNS, *_TOTAL_COLUMNS)
    totals_ddl = ", ".join(
        f"{name} {'binary' if name in ('node', 'parent') else 'bigint'}"
        for name in columns
    )
    shard_totals = node_stats.groupBy("shard", "top").applyInArrow(
        _sum_subtrees, totals_ddl
    )
    if has_long_convs:
        shard_totals = _propagate_segment_totals(
            materialize(shard_totals, "shard-totals")
        )
    # Identity columns match across shards, except that a segment's entry node has a null parent.
    aggregates = (
        (F.sum if name in _TOTAL_COLUMNS else F.max)(name).alias(name)
        for name in (*_IDENTITY_COLUMNS[1:], *_TOTAL_COLUMNS)
    )
    nodes = shard_totals.groupBy("node").agg(*aggregates)
    return PrefixTrie(
        nodes,
        shard_nodes.where(F.size("conv_ids") > 0).select("node", "shard", "conv_ids"),
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], max_conversations: int, max_turns: int
) -> Iterator[_Shard]:
    """Group sorted turns into shards without splitting a conversation."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    shard, n_turns = {}, 0
    for conv_id, conv_rows in groupby(rows, itemgetter(0)):
        shard[conv_id] = [
            (digest, size) for _, digest, size in conv_rows if digest is not None
        ]
        n_turns += len(shard[conv_id])
        if len(shard) >= max_conversations or n_turns >= max_turns:
            yield _Shard(shard)
            shard, n_turns = {}, 0
    if shard:
        yield _Shard(shard)


def _split_into_segments(turns: DataFrame, length: int) -> DataFrame:
    """Split long conversations into segments of up to ``length`` turns, one per row.

    The id of the boundary node between two segments is derived from the hashes of all preceding segments.
    """
    numbered = with_global_row_number(
        turns, "place", [col("conv_id"), col("turn"), col("digest")]
    )
    offsets = numbered.groupBy("conv_id").agg(
        F.min("place").alias("start"), count("*").alias("count")
    )
    with_offsets = skew_join(
        numbered, offsets, ["conv_id"], "inner", spread_by=["place"], counts=offsets
    )
    segments = with_offsets.groupBy(
        "conv_id", expr(f"(place - start) div {length} * {length} AS top")
    )
    sorted_turns = sort_array(collect_list(struct("place", "digest", "size"))).alias(
        "turns"
    )
    segments = materialize(segments.agg(sorted_turns), "segments")

    window = Window.partitionBy("conv_id").orderBy("top")
    hashes = segments.selectExpr(
        "conv_id",
        "top",
        "size(turns) AS n_turns",
        "sha2(to_json(turns.digest), 256) AS hash",
    )
    exit_id = unhex(sha2(array_join(collect_list("hash").over(window), ""), 256))
    boundaries = hashes.withColumn(
        "exit", when(col("n_turns") == length, exit_id)
    ).withColumns(
        {
            "entry": lag("exit").over(window),
            "is_cut": lead("top").over(window).isNotNull(),
        }
    )
    return segments.join(boundaries, ["conv_id", "top"]).select(
        "conv_id",
        "turns.digest",
        "turns.size",
        "top",
        coalesce("entry", lit(ROOT)),
        "exit",
        "is_cut",
    )


def _segment_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    for row in (row for batch in batches for row in zip(*batch.columns)):
        conv_id, digests, sizes, *segment_fields = (value.as_py() for value in row)
        yield _Shard({conv_id: list(zip(digests, sizes))}, *segment_fields)


def _lowest_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_bit(bitset)
        bitset &= bitset - 1


def _traverse_shard(shard: _Shard) -> pa.RecordBatch:
    """Return a shard's trie nodes in preorder. Bit ``k`` of a bitset represents the shard's conversation ``k``."""
    conv_ids, turns = zip(*shard.conversations.items())
    postings = defaultdict(int)
    convs_by_length = defaultdict(int)
    for k, conv_turns in enumerate(turns):
        convs_by_length[len(conv_turns)] |= 1 << k
        for position, (digest, _) in enumerate(conv_turns):
            postings[position, digest] |= 1 << k

    rows = []
    stack = [(None, shard.entry, 0, 0, (1 << len(conv_ids)) - 1)]
    while stack:
        parent_index, node, depth, size, members = stack.pop()
        remaining, node_index = members & ~convs_by_length[depth], len(rows)
        ending_ids = (
            []
            if shard.is_cut
            else [conv_ids[k] for k in _iter_set_bits(members ^ remaining)]
        )
        # Avoid double counting: the previous segment already counted the member of this segment's entry node.
        n_members = members.bit_count() if depth or not shard.top else 0
        member_stats = (
            conv_ids[_lowest_bit(members)],
            n_members,
            remaining > 0,
            ending_ids,
        )
        rows.append(
            (
                conv_ids[0],
                shard.top,
                node_index,
                parent_index,
                node,
                shard.top + depth,
                size,
                *member_stats,
            )
        )
        # Look up postings by a remaining member's next turn, so the intersection is never empty.
        while remaining:
            digest, size = turns[_lowest_bit(remaining)][depth]
            child_members = members & postings[depth, digest]
            is_exit = shard.exit and child_members & convs_by_length[depth + 1]
            child_id = (
                shard.exit
                if is_exit
                else hashlib.blake2b(node + digest, digest_size=_NODE_ID_BYTES).digest()
            )
            stack.append((node_index, child_id, depth + 1, size, child_members))
            remaining ^= child_members
    return pa.record_batch(list(zip(*rows)), schema=_VISITED_SCHEMA)


def _with_totals(shard_nodes: DataFrame) -> DataFrame:
    """Add cross-shard aggregates to each shard's nodes, along with each node's contribution to subtree totals."""
    global_stats = shard_nodes.groupBy("node").agg(
        count("*").alias("count"),
        F.min("first_member").alias("conv_id"),
        F.sum("n_members").alias("n_convs"),
        bool_or("goes_on").alias("has_children"),
    )
    shared_nodes = materialize(global_stats.where("count > 1"), "shared-nodes")
    joined = skew_join(
        shard_nodes.drop("conv_ids"),
        shared_nodes,
        ["node"],
        "left",
        spread_by=["shard"],
        counts=shared_nodes,
    )
    is_owner = "(n_members > 0 AND coalesce(conv_id, first_member) = first_member)"
    return joined.selectExpr(
        *("shard", "top", "number", "above", "node", "depth"),
        "coalesce(conv_id, first_member) AS conv_id",
        "coalesce(n_convs, n_members) AS n_convs",
        f"{is_owner} AS is_own",
        f"bigint({is_owner} AND NOT coalesce(has_children, goes_on)) AS n_leaves",
        f"IF({is_owner}, (coalesce(n_convs, n_members) - 1) * size, 0) AS saved_tokens",
    )


def _sum_subtrees(rows: pa.Table) -> pa.Table:
    """Compute one shard's partial totals for each node, bottom up."""
    rows = rows.sort_by("number")
    parent_indices, is_owner, n_leaves, saved_tokens = (
        rows[name].to_pylist()
        for name in ("above", "is_own", "n_leaves", "saved_tokens")
    )
    n_children = [0] * len(rows)
    for node_index in range(len(rows) - 1, 0, -1):
        n_children[parent_indices[node_index]] += is_owner[node_index]
        n_leaves[parent_indices[node_index]] += n_leaves[node_index]
        saved_tokens[parent_indices[node_index]] += saved_tokens[node_index]
    parents = rows.select(["node", "conv_id"]).take(rows["above"])
    rows = rows.append_column("parent", parents["node"]).append_column(
        "parent_conv_id", parents["conv_id"]
    )
    totals = [
        pa.array(values, pa.int64()) for values in (n_children, n_leaves, saved_tokens)
    ]
    identity_table = rows.select(["shard", "top", *_IDENTITY_COLUMNS])
    return pa.table(
        [*identity_table.columns, *totals],
        [*identity_table.column_names, *_TOTAL_COLUMNS],
    )


def _propagate_segment_totals(shard_totals: DataFrame) -> DataFrame:
    """Move the subtree totals at each segment's entry node to all nodes of the preceding segments."""
    deeper_segments = (
        Window.partitionBy("shard")
        .orderBy(desc("top"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    descendant_totals = (
        F.sum(name).over(deeper_segments).alias(f"{name}_below")
        for name in _TOTAL_COLUMNS[1:]
    )
    entry_totals = (
        shard_totals.where("depth = top")
        .select("shard", "top", *descendant_totals)
        .dropna()
    )
    return shard_totals.join(entry_totals, ["shard", "top"], "left").withColumns(
        {
            name: expr(
                f"IF(depth = top AND top > 0, 0, {name} + coalesce({name}_below, 0))"
            )
            for name in _TOTAL_COLUMNS[1:]
        }
    )


def _hex_digests(hashers: dict) -> pa.RecordBatch:
    digests = pa.array([hasher.hexdigest() for hasher in hashers.values()], pa.string())
    return pa.record_batch(
        {"node": pa.array(list(hashers), pa.binary()), "ends_sha256": digests}
    )
