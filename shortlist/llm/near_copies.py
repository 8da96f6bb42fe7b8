"""Near-duplicate detection with SuperMinHash signatures, LSH banding, full-text verification and union-find.

Documents with identical shingle sets are deduplicated first. The rest are candidates if their signatures match in any
band, but an LSH bucket is never expanded into all its pairs:

1. Each member is compared with the bucket's pivot (its smallest id). This resolves a group of near-duplicates in
   linear time.
2. If a bucket still contains several groups, their members are compared in tiles of bounded size, where a bitmap
   filter prunes nearly all pairs below the threshold. Two remaining pairs per group are verified, which merges most
   groups.
3. Members that still have a candidate match in another group are joined to their texts. Within each tile, a pair is
   verified only if its groups haven't merged yet, and only edges that merge two groups are emitted.

The result is the same as verifying every candidate pair, without materializing all pairs within a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shortlist.llm import corpus
from shortlist.llm.superminhash import (
    hash_shingles,
    build_shingle_set,
    compute_signatures,
)
from shortlist.llm.union_find import find_roots
from shortlist.operators.joins import broadcast_if_small, prefilter_by_keys, skew_join
from shortlist.workspace import materialize

# Approximate maximum rows per task for a hot key, and the side length of a tile.
ROWS_PER_TASK = 250
TILE_ROWS = 400
TILED_ROWS_PER_TASK = 20_000
# A long text counts as one extra tile row per this many shingles, which bounds a tile's size in bytes.
SHINGLES_PER_ROW = 4_096

_SIGNATURE_DDL = "doc_id bigint, id bigint, text_hash bigint, n_shingles bigint, set_digest binary, bands array<bigint>"
_BITMAP_DDL = "id bigint, n int, bitmap binary"
_SCREENED_DDL = "tile bigint, side int, id bigint, group bigint, distance double, nearest bigint, earliest bigint"
_LINKS_DDL = "a bigint, b bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: documents match if their ``shingle_words``-word shingle sets meet the Jaccard ``threshold``.

    With the default bands, the false negative probability is 3 in a million at a similarity of 0.8, and 7 in a billion
    at 0.85. A lower threshold needs shorter bands or more of them. ``bitmap_bits`` must be a multiple of 64 and only
    affects how many pairs are pruned before full-text verification.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    n_bands: int = 32
    band_size: int = 5
    bitmap_bits: int = 8_192

    @property
    def n_slots(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_size


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null texts and texts
    without words match nothing, and texts of any length are compared in full. Rows that share an id count as one
    document with the matches of all its texts. The same applies to rows with a null id, which sort last. Other columns
    are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long"), corpus.doc_id_sort_key(), corpus.text_bytes()
    )
    texts = texts.toDF("doc_id", "id", "data")
    hashed = texts.withColumn("text_hash", xxhash64("data"))
    signatures = materialize(
        corpus.map_batches(
            hashed, partial(_compute_signatures, similarity=similarity), _SIGNATURE_DDL
        ),
        "signatures",
    )

    non_empty = signatures.filter("n_shingles > 0")
    duplicate_sets = non_empty.groupBy("set_digest").agg(
        F.min("id").alias("first"), count("*").alias("count")
    )
    duplicate_sets = materialize(duplicate_sets.filter("count > 1"), "equal-sets")
    duplicates = _join(
        non_empty.select("id", "set_digest"),
        duplicate_sets,
        "set_digest",
        "id",
        duplicate_sets,
    ).filter("id <> first")
    duplicates = materialize(duplicates, "folded")
    deduplicated = non_empty.join(duplicates, ["id", "set_digest"], "left_anti")
    load = expr(f"int(1 + n_shingles div {SHINGLES_PER_ROW})").alias("load")
    deduplicated = materialize(deduplicated.select("id", load, "bands"), "bands")

    banded = deduplicated.select("id", "load", explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("id").alias("pivot"), count("*").alias("count")
    )
    buckets = materialize(buckets.filter("count > 1"), "buckets")
    prefiltered = prefilter_by_keys(banded, "xxhash64(band)", buckets.select("band"))
    members = materialize(_join(prefiltered, buckets, "band", "id", buckets), "members")
    contents = materialize(
        _filter_by_ids(texts.select("id", "data"), members), "contents"
    )

    pivot_pairs = members.filter("id <> pivot").select(
        col("pivot").alias("a"), col("id").alias("b")
    )
    groups = find_roots(
        _verified(pivot_pairs, contents, similarity).union(
            duplicates.select("first", "id")
        ),
        ROWS_PER_TASK,
    )
    tiles = _build_tiles(members.filter("count > 2 AND id <> pivot"), buckets, groups)
    groups = _merge_linked_groups(tiles, groups, contents, similarity)

    is_root = col("group") == col("id")
    component_id = (
        when(is_root, col("doc_id")).otherwise(col("group")).alias("component_id")
    )
    return _with_group(signatures, groups).select(
        "doc_id", "text_hash", "n_shingles", component_id, is_root.alias("kept")
    )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, unchanged.

    Among rows with the same id and text, keep the one whose columns sort first as strings.
    """
    verdicts = find_near_duplicates(docs, similarity).withColumnRenamed(
        "text_hash", "key"
    )
    return corpus.deduplicate_by_verdict(docs, verdicts, xxhash64(corpus.text_bytes()))


def _filter_by_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``texts`` to ``ids`` on ``id``. Texts are shuffled only if there are too many ids to broadcast."""
    return texts.join(
        broadcast_if_small(materialize(ids.select("id").distinct(), "ids")),
        "id",
        "left_semi",
    )


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = df.join(groups.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("group", coalesce("root", "id")).drop("root")


def _join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    return skew_join(
        facts,
        table,
        [key],
        "inner",
        spread_by=[spread_by],
        rows_per_salt=ROWS_PER_TASK,
        counts=counts,
    )


def _compute_signatures(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Compute each text's shingle count, shingle set digest and LSH band hashes."""
    shingle_sets = hash_shingles(batch["data"], similarity.shingle_words)
    signatures = compute_signatures(shingle_sets, similarity.n_slots)
    bands = np.tile(
        np.arange(similarity.n_bands, dtype=np.uint64), (len(shingle_sets), 1)
    )
    for row in range(similarity.band_size):
        bands = corpus.splitmix64(bands) ^ signatures[:, row :: similarity.band_size]
    offsets = np.arange(0, bands.size + 1, similarity.n_bands, np.int32)
    columns = {
        "doc_id": batch["doc_id"],
        "id": batch["id"],
        "text_hash": batch["text_hash"],
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "set_digest": pa.array(
            [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            pa.binary(),
        ),
        "bands": pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel()),
    }
    return pa.record_batch(columns)


def _meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    n_common = len(left & right)
    return n_common > 0 and n_common >= threshold * (len(left) + len(right) - n_common)


def _verified(
    pairs: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``a``, ``b``) pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        get_shingles = lru_cache(4)(
            partial(build_shingle_set, width=similarity.shingle_words)
        )
        set_pairs = zip(
            map(get_shingles, batch["left"].to_pylist()),
            map(get_shingles, batch["right"].to_pylist()),
        )
        is_match = [
            _meets_jaccard_threshold(left, right, similarity.threshold)
            for left, right in set_pairs
        ]
        return batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    pairs = materialize(pairs.distinct(), "pairs")
    with_left = _join(pairs, contents.toDF("a", "left"), "a", "b")
    with_texts = _join(
        with_left, contents.toDF("b", "right"), "b", "a", pairs.groupBy("b").count()
    )
    return corpus.map_batches(with_texts, verify_batch, _LINKS_DDL)


def _build_tiles(
    members: DataFrame, buckets: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return (``tile``, ``side``, ``id``) rows so that any two bucket members from different groups share a tile.

    Members are hash-partitioned into strips. A tile holds either two strips on sides 1 and -1, or one on side 0. The
    largest group in a large bucket gets dedicated strips, which don't need to be compared with each other.
    """
    grouped = _with_group(members.select("band", "id", "load"), groups)
    group_loads = (
        grouped.groupBy("band", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("band")
    )
    strip_counts = group_loads.agg(
        F.sum("load").alias("load"), F.max(struct("load", "group")).alias("main")
    ).selectExpr(
        "band",
        "main.group AS main",
        f"ceil((load - main.load) / {TILE_ROWS}) AS n_strips",
        f"IF(load > {TILE_ROWS}, ceil(main.load / {TILE_ROWS}), 0) AS n_main_strips",
    )
    in_main_strip = "group = main AND n_main_strips > 0"
    strips = _join(
        grouped, strip_counts.filter("n_strips > 0"), "band", "id", buckets
    ).selectExpr(
        "band",
        "id",
        f"IF({in_main_strip}, n_strips + pmod(xxhash64(id), n_main_strips), pmod(xxhash64(id), n_strips)) AS strip",
        f"n_strips + IF({in_main_strip}, 0, n_main_strips) AS n_met",
    )
    strip_pairs = materialize(strips, "strips").withColumn(
        "other", expr("explode(sequence(0L, n_met - 1))")
    )
    tile = xxhash64("band", least("strip", "other"), greatest("strip", "other"))
    return strip_pairs.select(
        tile.alias("tile"), expr("int(signum(strip - other)) AS side"), "id"
    )


def _merge_linked_groups(
    tiles: DataFrame,
    groups: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge all ``groups`` that are connected by a near-duplicate pair within a tile."""
    if tiles.isEmpty():
        return groups
    compute_bitmaps = partial(_compute_bitmaps, similarity=similarity)
    bitmaps = materialize(
        corpus.map_batches(
            _filter_by_ids(contents, tiles), compute_bitmaps, _BITMAP_DDL
        ),
        "bitmaps",
    )

    def find_candidates(members: DataFrame, current_groups: DataFrame) -> DataFrame:
        n_tasks = max(
            8 * corpus.shuffle_partitions(members.sparkSession),
            members.count() // TILED_ROWS_PER_TASK,
        )
        with_bitmaps = members.select("tile", "side", "id").join(
            _with_group(bitmaps, current_groups), "id"
        )
        by_task = with_bitmaps.withColumn("task", pmod("tile", lit(n_tasks))).groupBy(
            "task"
        )
        return materialize(
            by_task.applyInArrow(
                lambda rows: _screen_candidates(rows, similarity), _SCREENED_DDL
            ),
            "contested",
        )

    candidates = find_candidates(tiles, groups)
    if candidates.isEmpty():
        return groups
    groups = find_roots(
        _verified(_select_candidate_pairs(candidates), contents, similarity).union(
            groups
        ),
        ROWS_PER_TASK,
    )
    candidates = find_candidates(candidates, groups)
    if candidates.isEmpty():
        return groups
    with_texts = (
        candidates.select("tile", "side", "id", "group").distinct().join(contents, "id")
    )
    edges = with_texts.groupBy("tile").applyInArrow(
        lambda rows: _spanning_links(rows, similarity), _LINKS_DDL
    )
    return find_roots(edges.union(groups), ROWS_PER_TASK)


def _select_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Select two pairs per group: its nearest match and its smallest-id match, which many groups tend to share."""
    nearest = F.min(struct("distance", "nearest", "id")).alias("x")
    earliest = F.min(struct("earliest", "id")).alias("y")
    best_matches = candidates.dropna().groupBy("group").agg(nearest, earliest)
    pairs = best_matches.selectExpr(
        "stack(2, x.id, x.nearest, y.id, y.earliest) AS (id, partner)"
    )
    return pairs.select(
        least("id", "partner").alias("a"), greatest("id", "partner").alias("b")
    )


def _compute_bitmaps(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Compute each shingle set's size and XOR bitmap, in which every shingle toggles one bit."""
    shingle_sets = hash_shingles(batch["data"], similarity.shingle_words)
    n_bits = similarity.bitmap_bits
    bit_indices = (
        (corpus.splitmix64(shingles) % np.uint64(n_bits)).astype(np.int64)
        for shingles in shingle_sets
    )
    bitmaps = [
        np.packbits(np.bincount(indices, minlength=n_bits) & 1).tobytes()
        for indices in bit_indices
    ]
    return pa.record_batch(
        {
            "id": batch["id"],
            "n": pa.array(map(len, shingle_sets), pa.int32()),
            "bitmap": bitmaps,
        }
    )


def _iter_candidate_matches(
    rows: pa.Table, groups: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the index of each row outside its tile's largest group that has candidate matches in other groups, with
    their indices and estimated distances. ``rows`` must be sorted by tile, and ``groups`` may change during iteration.

    The bitmaps' Hamming distance and the difference in set sizes are both lower bounds on the size of the symmetric
    difference, so this filter has no false negatives. See Sandes, Teodoro and Melo, "Bitmap Filter" (2020).
    """
    tile_ids, sides, sizes = (
        rows[name].to_numpy().astype(np.int64) for name in ("tile", "side", "n")
    )
    bitmaps = np.frombuffer(b"".join(rows["bitmap"].to_pylist()), np.uint64).reshape(
        len(rows), -1
    )
    max_distance = (1 - threshold) / (1 + threshold)
    for members in np.split(
        np.arange(len(rows)), np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1
    ):
        group_ids, counts = np.unique(groups[members], return_counts=True)
        for i in members[groups[members] != group_ids[counts.argmax()]]:
            candidates = members[
                (sides[members] == -sides[i]) & (groups[members] != groups[i])
            ]
            hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            min_diff = np.maximum(hamming, np.abs(sizes[candidates] - sizes[i]))
            total_size = sizes[candidates] + sizes[i]
            may_match = (
                min_diff * max_distance.denominator
                <= total_size * max_distance.numerator
            ) & (total_size > 0)
            if may_match.any():
                yield i, candidates[may_match], min_diff[may_match] / total_size[
                    may_match
                ]


def _screen_candidates(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Keep rows with a candidate match in their tile, adding the ``nearest`` and smallest-id (``earliest``) match.

    These columns are null for a tile's largest group, since the other row in each pair already reports a match.
    """
    rows = rows.sort_by([("tile", "ascending"), ("id", "ascending")])
    ids = rows["id"].to_pylist()
    is_candidate = np.zeros(len(rows), bool)
    distance, nearest, earliest = ([None] * len(rows) for _ in range(3))
    for i, candidates, distances in _iter_candidate_matches(
        rows, rows["group"].to_numpy(), similarity.threshold
    ):
        is_candidate[i] = is_candidate[candidates] = True
        distance[i], nearest[i], earliest[i] = (
            distances.min(),
            ids[candidates[distances.argmin()]],
            ids[candidates[0]],
        )
    columns = {name: rows[name] for name in ("tile", "side", "id", "group")} | {
        "distance": pa.array(distance, pa.float64()),
        "nearest": pa.array(nearest, pa.int64()),
        "earliest": pa.array(earliest, pa.int64()),
    }
    return pa.table(columns).filter(is_candidate)


def _spanning_links(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the edges of a spanning forest over one tile's groups, verifying each edge against the full texts."""
    chunks = (
        chunk for batch in rows.to_batches() for chunk in corpus.split_batch(batch)
    )
    bitmaps = pa.Table.from_batches(
        [_compute_bitmaps(chunk, similarity) for chunk in chunks]
    )
    rows = rows.append_column("n", bitmaps["n"]).append_column(
        "bitmap", bitmaps["bitmap"]
    )
    get_shingles = lru_cache(8)(
        lambda k: build_shingle_set(rows["data"][k].as_py(), similarity.shingle_words)
    )
    groups = rows["group"].to_numpy().copy()
    edges = []
    for i, candidates, distances in _iter_candidate_matches(
        rows, groups, similarity.threshold
    ):
        for j in candidates[distances.argsort()]:
            if groups[i] != groups[j] and _meets_jaccard_threshold(
                get_shingles(i), get_shingles(j), similarity.threshold
            ):
                edges.append((groups[i], groups[j]))
                groups[groups == groups[j]] = groups[i]
    return pa.table(
        [pa.array([edge[k] for edge in edges], pa.int64()) for k in (0, 1)], ["a", "b"]
    )
