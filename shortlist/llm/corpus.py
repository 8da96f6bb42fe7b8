"""Shared utilities for the corpus operators: table readers, column expressions and Arrow batch helpers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    transform,
)

from shortlist.operators.joins import broadcast_if_small
from shortlist.operators.ranking import top_k
from shortlist.workspace import materialize, add_package_to_worker_path

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Sentinel for null ids in join and sort keys, so those rows sort last.
MAX_DOC_ID = 2**63 - 1
BATCH_BYTES = 4 << 20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``tables_dir``."""
    return spark.read.schema(DOCUMENTS_DDL).parquet(
        f"{tables_dir.rstrip('/')}/documents.parquet"
    )


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``labels`` table, which has a ``quality`` of 0 or 1 for a subset of the documents."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select(
        "doc_id", "quality"
    )


def read_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``conversations`` table, which has one row per turn."""
    reader = spark.read.schema("conv_id bigint, turn bigint, role string, text string")
    return reader.parquet(f"{tables_dir.rstrip('/')}/conversations.parquet")


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``embeddings`` table from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty().cast("binary")


def doc_id_sort_key() -> Column:
    """Return the ``doc_id`` column with nulls replaced by ``MAX_DOC_ID``."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_verdict(
    docs: DataFrame, verdicts: DataFrame, key: Column
) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``verdicts``, which holds each row's ``doc_id`` and ``key`` value.

    Among rows with the same id and key, keep the one that sorts first when cast to a string. Only rows with
    duplicate ids need this tie-break. The rest avoid a shuffle as long as the affected ids can be broadcast.
    """
    verdicts = verdicts.select(doc_id_sort_key().alias("id"), "key", "kept")
    id_stats = verdicts.groupBy("id").agg(
        count("*").alias("n_rows"), bool_or("kept").alias("kept")
    )
    affected_ids = materialize(
        id_stats.filter("n_rows > 1 OR NOT kept"), "affected-ids"
    )
    keyed_docs = docs.select(
        doc_id_sort_key().alias("id"), key.alias("key"), struct("*").alias("row")
    )
    unaffected = keyed_docs.join(
        broadcast_if_small(affected_ids.select("id")), "id", "left_anti"
    ).select("row.*")
    duplicate_ids = affected_ids.filter("kept").select("id")
    if duplicate_ids.isEmpty():
        return unaffected
    candidates = keyed_docs.join(broadcast_if_small(duplicate_ids), "id", "left_semi")
    deduplicated = top_k(candidates, ["id", "key"], [col("row").cast("string")], 1)
    return unaffected.union(
        deduplicated.join(verdicts.filter("kept"), ["id", "key"], "left_semi").select(
            "row.*"
        )
    )


def split_batch(
    batch: pa.RecordBatch | pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split a batch into chunks of about ``max_bytes`` to bound memory use regardless of Spark's batch size."""
    n_rows = max(1, len(batch) * max_bytes // max(1, batch.nbytes))
    return (batch.slice(start, n_rows) for start in range(0, len(batch), n_rows))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at ``BATCH_BYTES``. This does not affect results.

    Spark's default is 16 times as large, and each task holds several copies of a batch outside the executor heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``df`` in non-empty Arrow batches of about ``max_bytes``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            func(chunk) for batch in batches for chunk in split_batch(batch, max_bytes)
        )
        # Workers are reused across tasks, and their memory pools would otherwise retain the peak allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def decoded(texts: pa.Array) -> Iterator[str]:
    """Lazily decode a batch of ``text_bytes`` to strings, replacing invalid UTF-8 with U+FFFD."""
    return (text.as_py().decode("utf-8", "replace") for text in texts)


def dictionary_encode_words(texts: pa.Array) -> tuple[list[np.ndarray], pa.Array]:
    """Split a batch of ``text_bytes`` on ASCII whitespace. Return each text's word indices and the shared dictionary."""
    word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
    words = word_lists.flatten().view(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    end_offsets = np.append(0, np.cumsum(is_word))[
        np.cumsum(word_lists.value_lengths().to_numpy())
    ]
    dict_array = words.filter(is_word).dictionary_encode()
    return (
        np.split(dict_array.indices.to_numpy(), end_offsets)[:-1],
        dict_array.dictionary,
    )


def pack_buckets(records: pa.Table, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row of list columns per ``bucket``. A few large rows shuffle faster than many small ones."""
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    lists = [
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in records.take(order).columns
    ]
    return pa.record_batch(
        [pa.array(bucket_ids, pa.int64()), *lists], ["bucket", *records.column_names]
    )


def unpack_buckets(packed: pa.Table) -> pa.Table:
    """Flatten the output of ``pack_buckets`` back into individual records."""
    return pa.table(
        {
            name: packed[name].combine_chunks().flatten()
            for name in packed.column_names[1:]
        }
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(seeds: np.ndarray, stream: int = 0) -> np.ndarray:
    """Return the SplitMix64 output at index ``stream`` for each unsigned 64-bit seed."""
    mixed = seeds + np.uint64(int(_GOLDEN_GAMMA) * (stream + 1) % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
