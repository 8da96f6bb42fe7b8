"""Exact deduplication using a sharded digest index, with one cuckoo filter per shard.

A digest that misses the filter is guaranteed to be new, so its text needs no further checks. Only filter hits are
verified, by grouping them by digest and comparing the full texts.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sha2, unhex, when

from shortlist.llm import corpus
from shortlist.llm.cuckoo import CuckooFilter
from shortlist.operators.joins import broadcast_if_small, skew_join
from shortlist.workspace import materialize

DIGESTS_PER_SHARD = 200_000
# Approximate maximum number of duplicates of one text sent to a single task.
DUPLICATES_PER_TASK = 250

_SHARD_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "table": pa.binary(),
        "keys": pa.list_(pa.binary()),
        "hits": pa.list_(pa.binary()),
    }
)
_SHARD_DDL = "bucket bigint, table binary, keys array<binary>, hits array<binary>"


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the ``text`` column."""
    return unhex(sha2(corpus.text_bytes(), 256))


@dataclass(frozen=True)
class DigestIndex:
    """An index of the digests in a corpus. ``shards`` has one row per shard and can be saved to Parquet and reloaded.

    Methods take DataFrames with a binary ``digest`` column and ignore null digests. Updates write a new index and
    leave this one unchanged, so a failed step is safe to retry.
    """

    shards: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, capacity: int) -> "DigestIndex":
        """Create an empty index sized for ``capacity`` digests. This is not a hard limit, since the filters grow."""
        n_shards = max(
            4 * corpus.shuffle_partitions(spark), capacity // DIGESTS_PER_SHARD
        )
        return cls(
            spark.createDataFrame(_SHARD_SCHEMA.empty_table(), _SHARD_DDL), n_shards
        )

    def insert(self, digests: DataFrame) -> tuple["DigestIndex", DataFrame]:
        """Insert digests. Return the new index and the hits: existing or repeated digests, plus false positives."""
        shards = materialize(
            self._apply(digests, "insert", self.shards), "digest-index"
        )
        return DigestIndex(shards, self.n_shards), shards.select(
            explode("hits").alias("digest")
        )

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """Return a new index with the given digests removed."""
        return DigestIndex(
            materialize(self._apply(digests, "delete", self.shards), "digest-index"),
            self.n_shards,
        )

    def probe(self, digests: DataFrame) -> DataFrame:
        """Return the digests found in the index, plus false positives. Reads only the filters, not the stored keys."""
        filters = self.shards.select(
            "bucket", "table", lit(None).cast("array<binary>").alias("keys")
        )
        return self._apply(digests, "probe", filters).select(
            explode("hits").alias("digest")
        )

    def _apply(self, digests: DataFrame, action: str, shards: DataFrame) -> DataFrame:
        n_shards = self.n_shards

        def partition_by_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
            # Two occurrences of a digest are enough to produce a hit, so drop the rest before the shuffle.
            counts = Counter(batch["digest"].to_pylist())
            capped_digests = [
                digest for digest, n in counts.items() for _ in range(min(n, 2))
            ]
            buckets = np.array(
                [int.from_bytes(digest[:7]) % n_shards for digest in capped_digests],
                np.int64,
            )
            return corpus.pack_buckets(
                pa.table({"digest": pa.array(capped_digests, pa.binary())}), buckets
            )

        def process_shard(key: tuple, shard: pa.Table, incoming: pa.Table) -> pa.Table:
            state = (
                shard.to_pylist()[0]
                if shard.num_rows
                else {"table": None, "keys": None}
            )
            cuckoo = CuckooFilter(state["table"], state["keys"] or ())
            op = {
                "insert": cuckoo.insert,
                "delete": cuckoo.delete,
                "probe": cuckoo.__contains__,
            }[action]
            # Sort so the result is deterministic regardless of shuffle order.
            hits = {
                digest
                for digest in sorted(
                    corpus.unpack_buckets(incoming)["digest"].to_pylist()
                )
                if op(digest)
            }
            row = [
                key[0].as_py(),
                cuckoo.table.tobytes(),
                list(cuckoo.keys),
                sorted(hits),
            ]
            return pa.table([[value] for value in row], schema=_SHARD_SCHEMA)

        non_null_digests = digests.select("digest").dropna()
        incoming = corpus.map_batches(
            non_null_digests, partition_by_shard, "bucket bigint, digest array<binary>"
        )
        return (
            shards.groupBy("bucket")
            .cogroup(incoming.groupBy("bucket"))
            .applyInArrow(process_shard, _SHARD_DDL)
        )


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Group identical texts and return ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for each row.

    The largest id in each group is kept; a null id is kept only if the group has no other id. Null texts are treated
    as empty, and texts are compared in full regardless of length. Duplicate rows each count towards the group size
    and get the same result. Other columns are ignored, and empty input produces an empty result.
    """
    rows = docs.select(
        col("doc_id").cast("long"),
        corpus.doc_id_sort_key(),
        text_digest(),
        corpus.text_bytes(),
    )
    rows = rows.toDF("doc_id", "id", "digest", "data")
    digests = materialize(rows.drop("data"), "digests")
    _, hits = DigestIndex.empty(docs.sparkSession, digests.count()).insert(digests)

    candidates = skew_join(
        digests,
        hits,
        ["digest"],
        "left_semi",
        spread_by=["id"],
        rows_per_salt=DUPLICATES_PER_TASK,
    )
    candidates = materialize(candidates.select("id"), "suspects")
    contents = materialize(
        rows.join(broadcast_if_small(candidates), "id", "left_semi"), "contents"
    )
    groups = contents.groupBy("digest", "data").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("count")
    )
    groups = materialize(groups, "groups")
    verified = skew_join(
        contents,
        groups,
        ["digest", "data"],
        "inner",
        spread_by=["id"],
        rows_per_salt=DUPLICATES_PER_TASK,
        counts=groups,
    )

    keep_id = when(col("count").isNull(), col("doc_id")).otherwise(col("keep_id"))
    verdicts = verified.select("id", "digest", "keep_id", "count").distinct()
    return digests.join(verdicts, ["id", "digest"], "left").select(
        "doc_id",
        "digest",
        keep_id.alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, returning the rows selected by ``find_duplicates`` unchanged.

    Among rows with the same id and text, keep the one that sorts first when cast to a string.
    """
    return corpus.deduplicate_by_verdict(
        docs, find_duplicates(docs).withColumnRenamed("digest", "key"), text_digest()
    )
