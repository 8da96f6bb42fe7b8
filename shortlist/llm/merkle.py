"""Build a Merkle manifest of a corpus: a global root, a subroot per source, and an inclusion proof per document.

Each source's documents are the leaves of a tree, and the roots of those trees are the leaves of a top-level tree. No
task has to load a whole tree. Leaves are partitioned into *superblocks* of complete subtrees: one full subtree of a
large source, or several small sources. The subtree roots are partitioned the same way, tier by tier, until each tree
is reduced to one node.

In the top-down pass, each superblock is cogrouped with its *outer* nodes, which hold the proofs of its subtree roots.
One task then rebuilds the subtrees, prepends their inner proof steps to the outer proofs, and recomputes the root from
each proof.

A proof is a space-separated string with one step per level, from the leaf up. A step concatenates the digests of a
sibling group, with ``*`` in place of the node being proven. Digests are lowercase hexadecimal SHA-256.
"""

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    replace,
    sha2,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from shortlist.operators.joins import skew_join
from shortlist.operators.ordered import with_global_row_number
from shortlist.workspace import materialize, add_package_to_worker_path

# Columns hashed into a leaf digest, in this order.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_PLACEHOLDER = "*"
# Require exactly one placeholder per step: a step without one would verify any leaf.
_PROOF_STEP_PATTERN = r"\A(?:[0-9a-f]{64})*+\*(?:[0-9a-f]{64})*+\z"

# Leaves are indexed globally across all trees. ``first`` is the index of the first leaf in a node's tree, ``n_leaves``
# is that tree's leaf count, and ``start`` is the index of the first leaf under the node.
_NODE_COLUMNS = ("first", "n_leaves", "start", "digest")
_NODE_DDL = "first bigint, n_leaves bigint, start bigint, digest string"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout with up to ``arity`` children per node. ``superblock_levels`` only affects the work per task."""

    arity: int = 3
    superblock_levels: int = 7

    def __post_init__(self):
        if self.arity < 2 or self.superblock_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a superblock for one level."
            )

    def reach(self, tier: int) -> int:
        """Return the maximum number of leaves under a subtree in the given zero-based tier."""
        return self.arity ** (self.superblock_levels * (tier + 1))


def leaf_digest(column_overrides: Mapping[str, str] | None = None) -> Column:
    """Hash a document's fields into a leaf digest, encoding each as ``<UTF-8 length>:<value>``, or ``-`` if null.

    ``column_overrides`` maps field names to alternative columns to read them from.
    """
    values = (
        col((column_overrides or {}).get(field, field)).cast("string")
        for field in LEAF_FIELDS
    )
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. A null or malformed proof yields an empty string."""
    steps = array_remove(split(proof, " "), "")
    root = aggregate(
        steps,
        leaf,
        lambda digest, step: sha2(replace(step, lit(PROOF_PLACEHOLDER), digest), 256),
    )
    return when(
        forall(steps, lambda step: step.rlike(_PROOF_STEP_PATTERN)), root
    ).otherwise("")


def verify_documents(docs: DataFrame, proofs: DataFrame, root: str) -> DataFrame:
    """Check that each row belongs to the corpus with this ``root``, returning ``doc_id``, ``leaf`` and ``verified``.

    Any subset of a corpus can be verified independently, and only the root has to be trusted. ``proofs`` holds a
    manifest's ``leaf`` and ``proof`` columns. A row fails verification if it was modified or its proofs are missing,
    null or forged. Nulls and long texts are hashed as in ``build_manifest``, and no text is shuffled. Duplicate rows
    each get a result, other columns are ignored, and empty input gives an empty result.
    """
    valid_proofs = proofs.where(
        root_from_proof(col("leaf"), col("proof")) == nullif(lit(root), lit(""))
    )
    verified_leaves = valid_proofs.select(
        "leaf", lit(True).alias("verified")
    ).distinct()
    row_id = monotonically_increasing_id()
    leaves = docs.select(col("doc_id").cast("long"), leaf_digest(), row_id).toDF(
        "doc_id", "leaf", "place"
    )
    joined = skew_join(
        materialize(leaves, "leaves"),
        verified_leaves,
        ["leaf"],
        "left",
        spread_by=["place"],
    )
    return joined.select(
        "doc_id", "leaf", col("verified").isNotNull().alias("verified")
    )


def proof_siblings(proof: Column) -> Column:
    """Concatenate a proof's sibling digests, level by level and left to right, without separators."""
    return replace(replace(proof, lit(PROOF_PLACEHOLDER), lit("")), lit(" "), lit(""))


def build_manifest(
    docs: DataFrame,
    received: Mapping[str, str] | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``proof`` and verification result.

    ``folded_root`` is the root recomputed from the proof and the document as received, and ``verified`` is whether it
    matches ``root``. ``received`` maps fields to the columns holding their received values; by default the original
    values are used.

    A source's leaves are sorted by ``doc_id``, nulls first, with ties broken by leaf digest. Each group of ``arity``
    nodes, including a partial last group, is hashed into a parent until one node remains. Sources are sorted bytewise,
    nulls first. Null and empty fields hash differently, and texts of any length are hashed in full and never shuffled.
    Duplicate rows each get a leaf. Other columns are ignored, and empty input gives an empty result.
    """
    add_package_to_worker_path(docs.sparkSession)
    id_columns = col("doc_id").cast("long"), col("source").cast("string")
    leaves = docs.select(*id_columns, leaf_digest(), leaf_digest(received))
    leaves = materialize(
        leaves.toDF("doc_id", "source", "digest", "received"), "leaves"
    )
    tiers, subroots = _build_tiers(_index_leaves_by_source(leaves), shape)

    n_sources = subroots.count()
    sources = with_global_row_number(subroots, "number", [col("first")]).selectExpr(
        *("0L AS first", f"{n_sources}L AS n_leaves", "number - 1 AS start", "digest"),
        *("first AS source_start", "n_leaves AS source_size"),
    )
    top_tiers, root_node = _build_tiers(materialize(sources, "subroots"), shape)
    root = root_node.select(F.max("digest")).first()[0]

    top_proofs = _descend(
        top_tiers,
        root_node.selectExpr("start", "n_leaves", "'' AS proof", "digest AS top"),
        shape,
    )
    subroot_proofs = top_proofs.select(
        "source_start", "source_size", "proof", "digest"
    ).toDF("start", "n_leaves", "proof", "top")
    return _descend(tiers, materialize(subroot_proofs, "subroot-proofs"), shape).select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("digest").alias("leaf"),
        col("top").alias("subroot"),
        lit(root).cast("string").alias("root"),
        "proof",
        "folded_root",
        (col("folded_root") == lit(root)).alias("verified"),
    )


def _index_leaves_by_source(leaves: DataFrame) -> DataFrame:
    """Index the leaves as nodes of one tree per source. A range-partitioned sort spreads large sources across tasks."""
    indexed = with_global_row_number(
        leaves,
        "start",
        [col(name) for name in ("source", "doc_id", "digest", "received")],
    )
    indexed = indexed.withColumn("tree", coalesce(concat(lit(":"), "source"), lit("")))
    trees = indexed.groupBy("tree").agg(
        F.min("start").alias("first"), count("*").alias("count")
    )
    trees = materialize(trees, "trees")
    joined = skew_join(
        indexed, trees, ["tree"], "inner", spread_by=["start"], counts=trees
    )
    # Cast for pandas, which would lose id precision in a column with nulls and reject a source that isn't UTF-8.
    id_columns = "string(doc_id) AS doc_id", "binary(source) AS source"
    return joined.selectExpr(
        "first", "count AS n_leaves", "start", "digest", "received", *id_columns
    )


def _build_tiers(
    nodes: DataFrame, shape: TreeShape
) -> tuple[list[DataFrame], DataFrame]:
    """Return each tier's nodes with their ``subtree`` and ``superblock``, along with the root of every tree."""
    tiers, tree_roots = [], []
    while not tiers or not nodes.isEmpty():
        max_leaves = shape.reach(len(tiers))
        nodes = nodes.withColumn(
            "subtree", expr(f"start - (start - first) % {max_leaves}")
        )
        tiers.append(nodes.withColumn("superblock", expr(f"subtree div {max_leaves}")))
        subtree_roots = materialize(
            _subtree_roots(tiers[-1], max_leaves, shape), "subtree-tops"
        )
        tree_roots.append(subtree_roots.where(col("n_leaves") <= max_leaves))
        nodes = subtree_roots.where(col("n_leaves") > max_leaves)
    return tiers, reduce(lambda acc, df: acc.union(df), tree_roots)


def _subtree_roots(nodes: DataFrame, max_leaves: int, shape: TreeShape) -> DataFrame:
    def compute_roots(superblock: pd.DataFrame) -> pd.DataFrame:
        superblock = superblock.sort_values("start")
        first_nodes = superblock.drop_duplicates("subtree")[list(_NODE_COLUMNS)]
        return first_nodes.assign(
            digest=[
                levels[-1][0]
                for _, levels in _iter_subtree_levels(superblock, max_leaves, shape)
            ]
        )

    return (
        nodes.select(*_NODE_COLUMNS, "subtree", "superblock")
        .groupBy("superblock")
        .applyInPandas(compute_roots, _NODE_DDL)
    )


def _descend(
    tiers: list[DataFrame], root_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate ``root_proofs`` down and return the lowest tier with each node's ``proof`` and tree root (``top``)."""
    columns = ["start", "proof", "top"]
    tier_proofs = None
    for tier in reversed(range(len(tiers))):
        min_leaves = shape.reach(tier - 1) + 1 if tier else 1
        max_leaves = shape.reach(tier)
        outer_nodes = root_proofs.where(
            col("n_leaves").between(min_leaves, max_leaves)
        ).select(columns)
        # Materialize the outer nodes separately: Spark misresolves columns when both cogroup sides read the same table.
        outer_nodes = materialize(
            (
                outer_nodes
                if tier_proofs is None
                else outer_nodes.union(tier_proofs.select(columns))
            ),
            "outer-nodes",
        )
        tier_proofs = _propagate_proofs(tiers[tier], outer_nodes, max_leaves, shape)
    return tier_proofs


def _propagate_proofs(
    nodes: DataFrame, outer_nodes: DataFrame, max_leaves: int, shape: TreeShape
) -> DataFrame:
    """Extend subtree proofs to each superblock's nodes. Nodes with a ``received`` digest also get ``folded_root``."""
    has_received = "received" in nodes.columns

    def attach_proofs(
        superblock: pd.DataFrame, outer_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        superblock = superblock.sort_values("start")
        outer_by_subtree = {row.start: row for row in outer_pdf.itertuples()}
        proofs, tree_roots = [], []
        for subtree, levels in _iter_subtree_levels(superblock, max_leaves, shape):
            proofs += _build_proofs(
                levels, outer_by_subtree[subtree].proof, shape.arity
            )
            tree_roots += [outer_by_subtree[subtree].top] * len(levels[0])
        extra_columns = (
            {"folded_root": list(map(_compute_root, superblock["received"], proofs))}
            if has_received
            else {}
        )
        return superblock.assign(proof=proofs, top=tree_roots, **extra_columns)

    new_fields = [
        StructField(name, StringType())
        for name in ["proof", "top"] + ["folded_root"] * has_received
    ]
    outer_groups = outer_nodes.withColumn(
        "superblock", expr(f"start div {max_leaves}")
    ).groupBy("superblock")
    return (
        nodes.groupBy("superblock")
        .cogroup(outer_groups)
        .applyInPandas(attach_proofs, StructType(nodes.schema.fields + new_fields))
    )


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _iter_subtree_levels(
    superblock: pd.DataFrame, max_leaves: int, shape: TreeShape
) -> Iterator[tuple[int, list[list[str]]]]:
    """Yield each subtree of a sorted superblock with its levels of digests, from the bottom up.

    A partial last subtree of a larger tree has the same height as the others, since a single trailing node is also
    hashed.
    """
    subtrees, starts = np.unique(superblock["subtree"].to_numpy(), return_index=True)
    digests = superblock["digest"].tolist()
    tree_sizes = superblock["n_leaves"].to_numpy()
    for subtree, start, end in zip(
        subtrees.tolist(), starts, [*starts[1:], len(digests)]
    ):
        levels = [digests[start:end]]
        min_height = shape.superblock_levels * (tree_sizes[start] > max_leaves)
        while len(children := levels[-1]) > 1 or len(levels) <= min_height:
            levels.append(
                [
                    _hash("".join(children[k : k + shape.arity]))
                    for k in range(0, len(children), shape.arity)
                ]
            )
        yield subtree, levels


def _build_proofs(levels: list[list[str]], outer_proof: str, arity: int) -> list[str]:
    """Build proofs for a subtree's bottom-level nodes by prepending each node's step to its parent's proof."""
    proofs = [outer_proof]
    for level in reversed(levels[:-1]):
        sibling_groups = (level[k : k + arity] for k in range(0, len(level), arity))
        proofs = [
            "".join(
                [
                    *siblings[:k],
                    PROOF_PLACEHOLDER,
                    *siblings[k + 1 :],
                    " ",
                    parent_proof,
                ]
            )
            for siblings, parent_proof in zip(sibling_groups, proofs)
            for k in range(len(siblings))
        ]
    return proofs


def _compute_root(digest: str, proof: str) -> str:
    for step in proof.split():
        digest = _hash(step.replace(PROOF_PLACEHOLDER, digest))
    return digest
