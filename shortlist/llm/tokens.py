"""Encode documents to token ids and decode them, distributing long texts across tasks.

Short texts are encoded without a shuffle. Long texts are repeatedly halved, ignoring word boundaries, until the parts
are small enough. The parts are repartitioned, encoded in parallel and combined by a tree merge (see ``bpe``), which
gives exactly the same ids as encoding the whole text.
"""

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, length, struct, xxhash64

from shortlist.llm import corpus
from shortlist.llm.bpe import Vocabulary, split_spelling
from shortlist.workspace import add_package_to_worker_path

PART_BYTES = 64 << 10


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame,
    vocab_path: str,
    with_decoded: bool = False,
    part_bytes: int = PART_BYTES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row with the ``tokenizer.json`` at ``vocab_path``, returning ``doc_id`` and ``ids``.

    No tokens are added or truncated. ``with_decoded`` adds the same ``decoded`` column as ``decode``, without a second
    round trip to Python. Only the driver needs the file. A null text has no ids. Every row produces a result,
    including duplicates and rows with a null id, and empty input gives empty output. Long texts are returned last,
    so include a sort column in ``keep`` if order matters. Other columns are ignored.
    """
    definition = _broadcast_vocabulary(docs, vocab_path)
    label = struct(col("doc_id").cast("long").alias("doc_id"), *keep).alias("label")
    texts = docs.select(label, corpus.text_bytes().alias("data"))
    label_ddl = f"label {texts.schema['label'].dataType.simpleString()}"
    part_ddl = f"{label_ddl}, text_hash bigint, n_rows bigint, part int"
    result_ddl = f"{label_ddl}, ids array<int>" + ", decoded string" * with_decoded

    def build_result(labels: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        decoded = (
            {"decoded": _load_vocabulary(definition.value).decode(ids)}
            if with_decoded
            else {}
        )
        return pa.record_batch({"label": labels, "ids": ids} | decoded)

    def encode_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        return build_result(
            batch["label"], _load_vocabulary(definition.value).encode(batch["data"])
        )

    def split_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [
            split_spelling(_load_vocabulary(definition.value).spell(text), part_bytes)
            for text in corpus.decoded(batch["data"])
        ]
        rows = batch.drop_columns("data").take(
            np.repeat(np.arange(len(parts)), [len(doc) for doc in parts])
        )
        rows = rows.append_column(
            "part", pa.array([k for doc in parts for k in range(len(doc))], pa.int32())
        )
        return rows.append_column(
            "spelling", pa.array([part for doc in parts for part in doc], pa.string())
        )

    def encode_parts(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _load_vocabulary(definition.value).encode_spellings(batch["spelling"])
        boundary_words = pa.array(
            map(_keep_boundary_words, batch["spelling"].to_pylist()), pa.string()
        )
        return (
            batch.drop_columns("spelling")
            .append_column("edges", boundary_words)
            .append_column("ids", ids)
        )

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (doc_label, _, n_rows), parts in groupby(rows, lambda row: row[:3]):
            encoded = [
                (boundary_words.as_py(), part_ids.values.to_numpy())
                for *_, boundary_words, part_ids in parts
            ]
            ids = _load_vocabulary(definition.value).concatenate(encoded)
            yield from [
                build_result(
                    pa.repeat(doc_label, 1), pa.array([ids], pa.list_(pa.int32()))
                )
            ] * n_rows.as_py()

    is_long = length("data") > part_bytes
    long_texts = (
        texts.filter(is_long).groupBy("label", "data").agg(count("*").alias("n_rows"))
    )
    long_texts = long_texts.select(
        "label", xxhash64("data").alias("text_hash"), "n_rows", "data"
    )
    parts = corpus.map_batches(long_texts, split_texts, f"{part_ddl}, spelling string")
    parts = parts.repartition("label", "text_hash", "part")
    parts = corpus.map_batches(
        parts, encode_parts, f"{part_ddl}, edges string, ids array<int>"
    )
    sorted_parts = parts.repartition("label", "text_hash").sortWithinPartitions(
        "label", "text_hash", "part"
    )
    short_docs = corpus.map_batches(texts.filter(~is_long), encode_texts, result_ddl)
    return short_docs.union(sorted_parts.mapInArrow(merge_parts, result_ddl)).select(
        "label.*", *short_docs.columns[1:]
    )


def decode(encoded: DataFrame, vocab_path: str) -> DataFrame:
    """Add or replace ``decoded``, the text of each row's ``ids``. Null lists and unknown ids produce no text."""
    definition = _broadcast_vocabulary(encoded, vocab_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _load_vocabulary(definition.value).decode(ids)

    add_package_to_worker_path(encoded.sparkSession)
    return encoded.withColumn("decoded", decode_ids(col("ids").cast("array<int>")))


def _broadcast_vocabulary(df: DataFrame, vocab_path: str) -> Broadcast:
    """Validate a vocabulary file on the driver and broadcast its contents, whose size is independent of the data."""
    definition = Path(vocab_path).read_text(encoding="utf-8")
    _load_vocabulary(definition)
    return df.sparkSession.sparkContext.broadcast(definition)


@lru_cache(1)
def _load_vocabulary(definition: str) -> Vocabulary:
    """Build the vocabulary and cache it per process."""
    return Vocabulary(definition)


def _keep_boundary_words(spelling: str) -> str:
    """Keep only the first and last words of a part, since merging parts cannot affect the interior words."""
    first, separator, rest = spelling.partition(" ")
    return first + separator + rest.rpartition(" ")[2]
