"""Byte-exact substring deduplication across a corpus, using a partitioned suffix array.

A *window* is a substring of the minimum length. A corpus has too many suffixes to sort on one machine, so they are
partitioned such that identical windows are always colocated:

1. A window's *anchor* is its minimizer: the smallest hash of any substring about a third of its length. Adjacent
   windows usually share an anchor and together form a *piece*. Anchors are shuffled without text to find candidates.
2. Candidate pieces are partitioned by anchor. Identical pieces are deduplicated, keeping the earliest, so that
   duplicates cannot overload a bucket. Pieces with a skewed anchor are partitioned by window instead.
3. Each bucket builds the Burrows-Wheeler transform of its pieces, and expands intervals until the minimum length
   is reached (see ``bwt``). Among windows that still share an interval, all but the earliest are removed.

Hashes only decide where bytes are compared, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct, xxhash64
from xxhash import xxh3_64_intdigest

from shortlist.llm import corpus
from shortlist.llm.bwt import prefix_classes
from shortlist.workspace import materialize

MIN_LENGTH = 100
# Longer anchors produce fewer chance matches, but also shorter pieces.
ANCHOR_SHARE = 0.32
# Target corpus bytes per bucket, and piece bytes per BWT block.
BUCKET_BYTES = 16 << 20
BLOCK_BYTES = 1 << 17
# An anchor with many distinct pieces, such as part of a common line, would overload one task, so its pieces are
# partitioned by window. Only the most skewed anchors are tracked (8 bytes each); no other can have a large share.
CROWD_RANGE = (1_000, 30_000)
MAX_SKEWED_ANCHORS = 1_000_000

_SCAN_BITS = 16
_PIECE_WINDOWS = 256
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_ANCHORS_DDL = (
    "bucket bigint, anchor array<bigint>, id array<bigint>, start array<int>, n_windows array<smallint>, "
    "variety array<int>, repeats array<boolean>"
)
_SHARED_DDL = "anchor bigint, id bigint, start int, n_windows smallint, variety bigint"
_PIECES_SCHEMA = pa.schema(
    {
        "anchor": "int64",
        "id": "int64",
        "version": "int64",
        "start": "int32",
        "end": "int32",
        "data": "binary",
    }
)
_PIECES_DDL = (
    "bucket bigint, anchor array<bigint>, id array<bigint>, version array<bigint>, start array<int>, end array<int>, "
    "data array<binary>"
)
_REMOVED_DDL = "id bigint, version bigint, start int, end int"
_SPANS_TYPE = pa.list_(pa.struct({"start": "int32", "end": "int32"}))

# A piece's start position: document id, content hash (to distinguish texts with the same id) and byte offset.
Position = tuple[int, int, int]
Piece = tuple[int, Position, bytes]


def remove_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then offset, and may overlap. For each row, returns ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans as byte offsets, and the ``kept`` bytes, which may split a multibyte
    character. Other columns are ignored.

    Null text is treated as empty, texts are never truncated, and null ids sort last. Duplicate rows count as one
    document and get the same result; different texts with the same id are ordered by hash. Empty input gives no rows.
    """
    if min_length < 1:
        raise ValueError("The minimum length must be positive.")
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"), corpus.doc_id_sort_key(), corpus.text_bytes()
    )
    texts = texts.toDF("doc_id", "id", "data")
    n_bytes = texts.select(F.sum(F.length("data"))).first()[0] or 0
    n_buckets = max(4 * corpus.shuffle_partitions(spark), n_bytes // BUCKET_BYTES)

    def group_by_bucket(rows: DataFrame) -> GroupedData:
        return rows.repartition(n_buckets // 4, "bucket").groupBy("bucket")

    anchors = corpus.map_batches(
        texts,
        partial(_extract_anchors, length=min_length, n_buckets=n_buckets),
        _ANCHORS_DDL,
        BUCKET_BYTES,
    )
    candidates = materialize(
        group_by_bucket(anchors).applyInArrow(_find_shared_anchors, _SHARED_DDL),
        "shared-anchors",
    )
    skewed_anchors = spark.sparkContext.broadcast(
        _find_skewed_anchors(candidates, n_buckets)
    )

    # Both joins reuse the same shuffle of the texts.
    slices = candidates.groupBy("id").agg(
        collect_list(struct("anchor", "start", "n_windows")).alias("cuts")
    )
    pieces = corpus.map_batches(
        texts.join(slices, "id").withColumn("version", xxhash64("data")),
        partial(
            _extract_pieces,
            length=min_length,
            n_buckets=n_buckets,
            crowded=skewed_anchors,
        ),
        _PIECES_DDL,
    )
    removed = group_by_bucket(pieces).applyInArrow(
        lambda rows: _find_spans_to_remove(rows, min_length), _REMOVED_DDL
    )
    spans = removed.groupBy("id").agg(
        collect_list(struct("version", "start", "end")).alias("spans")
    )
    annotated = texts.join(spans, "id", "left").select(
        "doc_id", "data", xxhash64("data").alias("version"), "spans"
    )
    result_ddl = "doc_id bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary"
    return corpus.map_batches(annotated, _remove_spans, result_ddl)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes starting at each offset."""
    hashes, covered = data.astype(np.uint64), 1
    if width >= 8:
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        covered = 8
    while covered < width:
        step = min(covered, width - covered)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        hashes = mixed + hashes[step:]
        covered = covered + step
    return hashes * _HASH_MULTIPLIER


def _scan(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Group consecutive windows of ``data`` into pieces by anchor, forcing splits at ``bounds``.

    Returns each piece's anchor, start offset, window count, a fingerprint of its prefix and suffix, and whether the
    anchor repeats within it.
    """
    width = max(1, round(length * ANCHOR_SHARE))
    hashes = _rolling_hashes(data, width)
    # Pack the offset into the low bits so that the sliding minimum also locates the leftmost smallest hash.
    offset_bits = np.uint64(len(hashes).bit_length())
    minima = hashes >> np.uint64(32) << offset_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered, hashes_per_window = 1, length - width + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    offsets = (minima & np.uint64((1 << int(offset_bits)) - 1)).view(np.int64)
    anchors = hashes[offsets]

    is_start = np.append(True, anchors[1:] != anchors[:-1])
    is_start[bounds[(bounds >= 0) & (bounds < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    n_parts = -(-np.diff(starts, append=len(anchors)) // _PIECE_WINDOWS)
    starts = np.repeat(starts, n_parts) + _PIECE_WINDOWS * corpus.concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    sizes = np.diff(starts, append=len(anchors))
    last_starts = starts + sizes - 1
    fingerprints = (
        hashes[starts] * _HASH_MULTIPLIER + hashes[last_starts + hashes_per_window - 1]
    )
    return (
        corpus.splitmix64(anchors[starts]),
        starts,
        sizes,
        fingerprints,
        offsets[starts] != offsets[last_starts],
    )


def _extract_anchors(
    batch: pa.RecordBatch, length: int, n_buckets: int
) -> pa.RecordBatch:
    """Emit one record per piece. Only each anchor's first record is bucketed by anchor; the rest are known repeats."""
    texts = batch["data"].to_pylist()
    offsets = np.cumsum([0, *map(len, texts)])
    # Pad so that a window starts at every byte, and even a batch of short texts can be scanned.
    data = np.frombuffer(b"".join([*texts, bytes(length)]), np.uint8)
    bounds = np.concatenate([offsets, offsets - length + 1])
    chunks = []
    for offset in range(0, offsets[-1] + 1, 1 << _SCAN_BITS):
        anchors, starts, *rest = _scan(
            data[offset : offset + (1 << _SCAN_BITS) + length - 1],
            bounds - offset,
            length,
        )
        chunks.append((anchors, starts + offset, *rest))
    anchors, starts, sizes, hashes, repeats = map(np.concatenate, zip(*chunks))
    docs = np.searchsorted(offsets[:-1], starts, "right") - 1
    valid = starts + length <= offsets[docs + 1]
    anchors, starts, sizes, hashes, repeats, docs = (
        x[valid] for x in (anchors, starts, sizes, hashes, repeats, docs)
    )

    _, first_idx, groups, counts = np.unique(
        anchors, return_index=True, return_inverse=True, return_counts=True
    )
    n_distinct = np.zeros(len(anchors), np.int32)
    n_distinct[first_idx] = np.bincount(
        groups[np.unique(anchors + hashes, return_index=True)[1]],
        minlength=len(first_idx),
    )
    ids = batch["id"].to_numpy()[docs]
    keys = corpus.splitmix64(
        ids.view(np.uint64) + (starts >> _SCAN_BITS).astype(np.uint64)
    )
    keys[first_idx] = anchors[first_idx]
    records = {
        "anchor": anchors.view(np.int64),
        "id": ids,
        "start": (starts - offsets[docs]).astype(np.int32),
        "n_windows": sizes.astype(np.int16),
        "variety": n_distinct,
        "repeats": repeats | (counts[groups] > 1),
    }
    return corpus.pack_buckets(
        pa.table(records), (keys % np.uint64(n_buckets)).astype(np.int64)
    )


def _find_shared_anchors(rows: pa.Table) -> pa.Table:
    """Return pieces whose anchor occurs more than once, with an approximate count of distinct pieces per anchor."""
    records = corpus.unpack_buckets(rows)
    _, groups, counts = np.unique(
        records["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    n_distinct = np.bincount(groups, records["variety"].to_numpy()).astype(np.int64)[
        groups
    ]
    is_shared = (counts[groups] > 1) | records["repeats"].to_numpy()
    return (
        records.drop_columns(["variety", "repeats"])
        .append_column("variety", pa.array(n_distinct))
        .filter(is_shared)
    )


def _find_skewed_anchors(candidates: DataFrame, n_buckets: int) -> np.ndarray:
    """Return anchors with more distinct pieces than twice the mean bucket size (clamped to ``CROWD_RANGE``)."""
    threshold = int(np.clip(2 * candidates.count() // n_buckets, *CROWD_RANGE))
    skewed = (
        candidates.filter(col("variety") > threshold)
        .groupBy("anchor")
        .agg(F.max("variety").alias("variety"))
    )
    return (
        skewed.orderBy(desc("variety"), "anchor")
        .limit(MAX_SKEWED_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _deduplicate_pieces(pieces: Iterable[Piece], removed: list[tuple]) -> list[Piece]:
    """Return the earliest occurrence of each piece, appending the spans of later duplicates to ``removed``."""
    earliest: dict[tuple[int, bytes], Position] = {}
    for anchor, position, data in pieces:
        existing = earliest.setdefault((anchor, data), position)
        if existing != position:
            earliest[anchor, data], duplicate = min(existing, position), max(
                existing, position
            )
            removed.append((*duplicate, duplicate[2] + len(data)))
    return [(anchor, position, data) for (anchor, data), position in earliest.items()]


def _extract_pieces(
    batch: pa.RecordBatch, length: int, n_buckets: int, crowded: Broadcast
) -> pa.RecordBatch:
    """Bucket a batch's distinct pieces. Spans already removed by deduplication are emitted with empty ``data``."""
    slices = batch["cuts"].flatten()
    texts = batch["data"].to_pylist()
    doc_indices = np.repeat(
        np.arange(len(texts)), batch["cuts"].value_lengths()
    ).tolist()
    ids = batch["id"].to_pylist()
    versions = batch["version"].to_pylist()
    anchors, starts, sizes = (
        slices.field(name).to_numpy() for name in ("anchor", "start", "n_windows")
    )
    candidates = (
        (
            anchor,
            (ids[doc], versions[doc], start),
            texts[doc][start : start + size + length - 1],
        )
        for doc, anchor, start, size in zip(
            doc_indices, anchors.tolist(), starts.tolist(), sizes.tolist()
        )
        if start + length <= len(texts[doc])
    )
    removed: list[tuple] = []
    pieces = _deduplicate_pieces(candidates, removed)
    if skewed_anchors := set(anchors[np.isin(anchors, crowded.value)].tolist()):
        windows = (
            window
            for piece in pieces
            if piece[0] in skewed_anchors
            for window in _iter_windows(piece, length)
        )
        pieces = [
            piece for piece in pieces if piece[0] not in skewed_anchors
        ] + _deduplicate_pieces(windows, removed)

    rows = [
        (anchor, *position, position[2] + len(data), data)
        for anchor, position, data in pieces
    ]
    rows += [
        (version, doc, version, start, end, b"")
        for doc, version, start, end in _merged(removed)
    ]
    records = (
        pa.table(list(zip(*rows)), schema=_PIECES_SCHEMA)
        if rows
        else _PIECES_SCHEMA.empty_table()
    )
    return corpus.pack_buckets(records, records["anchor"].to_numpy() % n_buckets)


def _iter_windows(piece: Piece, length: int) -> Iterator[Piece]:
    """Yield each window as a separate piece, using the hash of the whole window as its anchor."""
    _, (doc_id, version, start), data = piece
    for offset in range(len(data) - length + 1):
        window = data[offset : offset + length]
        yield xxh3_64_intdigest(window) >> 1, (doc_id, version, start + offset), window


def _merged(spans: list[tuple]) -> list[tuple]:
    """Merge overlapping or adjacent ``(*key, start, end)`` spans that have the same key."""
    merged: list[tuple] = []
    for span in sorted(spans):
        if merged and span[-2] <= merged[-1][-1] and span[:-2] == merged[-1][:-2]:
            merged[-1] = (*merged[-1][:-1], max(merged[-1][-1], span[-1]))
        else:
            merged.append(span)
    return merged


def _find_spans_to_remove(rows: pa.Table, length: int) -> pa.Table:
    """Find a bucket's duplicate spans. Single-window pieces, e.g. from skewed anchors, are deduplicated by the BWT."""
    records = list(
        zip(*(column.to_pylist() for column in corpus.unpack_buckets(rows).columns))
    )
    removed = [record[1:5] for record in records if not record[5]]
    candidates = [
        (record[0], record[1:4], record[5]) for record in records if record[5]
    ]
    pieces = _deduplicate_pieces(
        (piece for piece in candidates if len(piece[2]) > length), removed
    )
    pieces += (piece for piece in candidates if len(piece[2]) == length)
    block, n_bytes = [], 0
    for _, group in groupby(sorted(pieces, key=itemgetter(0)), itemgetter(0)):
        anchor_pieces = list(group)
        if len(anchor_pieces) > 1 or _may_have_duplicate_windows(
            anchor_pieces[0][2], length
        ):
            block += anchor_pieces
            n_bytes += sum(len(piece[2]) for piece in anchor_pieces)
        if n_bytes >= BLOCK_BYTES:
            removed += _find_duplicate_windows(block, length)
            block, n_bytes = [], 0
    if block:
        removed += _find_duplicate_windows(block, length)
    schema = pa.schema(list(_PIECES_SCHEMA)[1:5])
    return (
        pa.table(list(zip(*_merged(removed))), schema=schema)
        if removed
        else schema.empty_table()
    )


def _may_have_duplicate_windows(data: bytes, length: int) -> bool:
    """Return False only if all windows are distinct. Every window contains one of the half-windows searched for."""
    half = (length + 1) // 2
    return any(
        data.find(data[start : start + half], start + 1) > 0
        for start in range(0, len(data) - half, half)
    )


def _find_duplicate_windows(pieces: list[Piece], length: int) -> list[tuple]:
    """Return spans of consecutive windows that duplicate earlier windows in ``pieces``."""
    _, positions, texts = zip(*pieces)
    sizes = np.array([len(text) for text in texts])
    classes = prefix_classes(np.frombuffer(b"".join(texts), np.uint8), length)
    n_windows = sizes - length + 1
    classes = classes[corpus.concat_ranges(np.cumsum(sizes) - sizes, n_windows)]

    docs = sorted({pos[:2] for pos in positions})
    ranks = {doc: rank for rank, doc in enumerate(docs)}
    starts = corpus.concat_ranges(
        np.array([ranks[pos[:2]] << 32 | pos[2] for pos in positions]), n_windows
    )
    earliest = np.full(sizes.sum() + 2, starts.max())
    np.minimum.at(earliest, classes, starts)
    repeats = starts[starts > earliest[classes]]
    run_starts = repeats[np.diff(repeats, prepend=-2) != 1]
    run_ends = repeats[np.diff(repeats, append=-2) != 1]
    return [
        (*docs[first >> 32], first & 0xFFFFFFFF, (last & 0xFFFFFFFF) + length)
        for first, last in zip(run_starts.tolist(), run_ends.tolist())
    ]


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Remove the duplicate spans from each text in the batch."""
    texts = batch["data"].to_pylist()
    versions = batch["version"].to_numpy()
    spans = batch["spans"].flatten()
    doc_indices = np.repeat(
        np.arange(len(texts)), batch["spans"].value_lengths().fill_null(0)
    )
    columns = np.stack(
        [doc_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()],
        axis=1,
    )
    removed: list[list[tuple]] = [[] for _ in texts]
    matching_spans = columns[spans.field("version").to_numpy() == versions[doc_indices]]
    for doc, start, end in _merged(list(map(tuple, matching_spans.tolist()))):
        removed[doc].append((start, end))
    cleaned_texts = [
        b"".join(
            text[a[1] : b[0]]
            for a, b in zip([(0, 0), *doc_spans], [*doc_spans, (len(text), 0)])
        )
        for text, doc_spans in zip(texts, removed)
    ]
    n_bytes = pa.array(map(len, texts), pa.int64())
    columns = [
        batch["doc_id"],
        n_bytes,
        pa.array(removed, _SPANS_TYPE),
        pa.array(cleaned_texts, pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])
