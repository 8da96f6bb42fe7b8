"""Candidate pair generation for record linkage, using dynamic blocking to handle frequent keys.

Records that share a key form a *block*. An oversized block, such as that of a chain's phone number, is not selective,
so it is split by secondary keys (*subkeys*), and sub-blocks that are still oversized are split again. See McNeill,
Kardes and Borthwick, "Dynamic Record Blocking" (2012). This keeps the pairs per record low without a hard cap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from shortlist.operators.joins import skew_join
from shortlist.workspace import (
    repartition_for_parallelism,
    materialize,
    materialize_with_cleanup,
)

MAX_BLOCK_SIZE = 100


def generate_blocked_pairs(
    keys: DataFrame, subkeys: DataFrame, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return distinct id pairs ``a`` < ``b`` from hashed ``keys`` (``id``, ``key``) and ``subkeys`` (``id``, ``trait``).

    A pair is emitted if it shares a key and up to two subkeys whose combination occurs in at most ``max_block``
    records. Every record in an oversized block is also paired with the block's smallest id, so a block that
    represents a single entity stays connected.
    """
    is_oversized = col("count") > max_block

    def split_blocks(members: DataFrame) -> DataFrame:
        return _prune_blocks(
            members.select("id", xxhash64("block", "trait").alias("block"))
        )

    blocks = _prune_blocks(keys.select("id", col("key").alias("block")))
    if not blocks.filter(is_oversized).isEmpty():
        # Repartition by id so that deduplication and the join share one shuffle.
        distinct_subkeys = subkeys.select("id", "trait").repartition("id").distinct()
        sub_blocks = split_blocks(
            blocks.filter(is_oversized).join(distinct_subkeys.hint("merge"), "id")
        )
        # Combine two subkeys only if both sub-blocks are still oversized, and only once per unordered pair.
        oversized = sub_blocks.filter(is_oversized).select("id", "block")
        combined = oversized.join(
            oversized.toDF("id", "trait").hint("merge"), "id"
        ).filter("block < trait")
        blocks = blocks.union(sub_blocks).union(split_blocks(combined))

    star_pairs = blocks.filter(is_oversized).select("first", "id")
    # Group by content so that a block found at several levels is expanded only once.
    small_blocks = (
        blocks.filter(~is_oversized)
        .groupBy("content")
        .agg(collect_set("id").alias("ids"))
    )
    block_pairs = (
        repartition_for_parallelism(small_blocks, "content")
        .withColumn("a", explode("ids"))
        .select("a", explode("ids").alias("b"))
    )
    return block_pairs.union(star_pairs).filter("a < b").distinct()


def _prune_blocks(members: DataFrame) -> DataFrame:
    """Drop singleton and duplicate blocks, and add each block's size (``count``) and smallest id (``first``)."""
    return materialize_with_cleanup(
        members.sparkSession,
        lambda: _with_block_sizes(materialize(members, "blocks")),
        "blocks",
    )


def _with_block_sizes(members: DataFrame) -> DataFrame:
    content_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "id")).alias(f"hash{seed}") for seed in (1, 2))
    )
    blocks = (
        members.groupBy("block")
        .agg(count("*"), F.min("id"), content_hash)
        .toDF("block", "count", "first", "content")
    )
    blocks = (
        blocks.filter("count > 1")
        .groupBy("content", "count", "first")
        .agg(F.min("block").alias("block"))
    )
    blocks = materialize(blocks, "block-sizes")
    return skew_join(
        members, blocks, ["block"], "inner", spread_by=["id"], counts=blocks
    )
