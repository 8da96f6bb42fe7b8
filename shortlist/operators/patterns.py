"""Glob matching for paths, where ``*`` matches any sequence of characters except ``/``.

Each pattern is compared only with the paths that share its rarest *anchor*: a literal substring at a known
position, such as a whole segment, a segment's eight-character prefix, or a short n-gram anywhere in a segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    asc_nulls_first,
    col,
    concat,
    explode,
    flatten,
    left,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    right,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from shortlist.operators.joins import prefilter_by_keys, skew_join
from shortlist.operators.ranking import top_k
from shortlist.workspace import repartition_for_parallelism, materialize

# A few fixed lengths limit the anchors per path; a pattern uses the lengths that fit its literal substrings.
ANCHOR_LENGTHS = (4, 8, 12, 16, 24, 32)
INNER_LENGTHS = (2, 4, 8)


def pattern_to_regex(pattern: Column) -> Column:
    """Convert a glob pattern to a regex. Inner wildcards match lazily and atomically, and never backtrack."""
    escaped = regexp_replace(pattern, r"([\p{Punct}&&[^*]])", r"\\$1")
    with_atomic_groups = regexp_replace(escaped, r"\*([^*]*)(?=\*)", "(?>[^/]{0,}?$1)")
    return concat(
        lit(r"\A"), replace(with_atomic_groups, lit("*"), lit("[^/]*")), lit(r"\z")
    )


def _anchor_hashes(text: Column, is_pattern: bool) -> Column:
    """Return the anchor hashes of a path or pattern. For patterns, substrings that contain a wildcard are skipped."""
    segments = split(text, "/")
    depth = size(segments)

    def hash_segment_anchors(segment: Column, index: Column) -> Column:
        substrings = [
            segment,
            *(
                slice_func(segment, lit(length))
                for length in ANCHOR_LENGTHS
                for slice_func in (left, right)
            ),
        ]
        anchors = []
        for kind, substring in enumerate(substrings):
            anchor = xxhash64(depth, index, lit(kind), substring)
            anchors.append(
                when(~substring.contains("*"), anchor) if is_pattern else anchor
            )
        return concat(
            array(*anchors),
            *(hash_ngrams(segment, index, length) for length in INNER_LENGTHS),
        )

    def hash_ngrams(segment: Column, index: Column, length: int) -> Column:
        ngrams = regexp_extract_all(
            segment, lit(f"(?s)(?=({'[^*]' if is_pattern else '.'}{{{length}}}))"), 1
        )
        return transform(ngrams, lambda ngram: xxhash64(depth, index, lit(-1), ngram))

    anchors = array_compact(flatten(transform(segments, hash_segment_anchors)))
    return array_distinct(array_append(anchors, xxhash64(depth)))


def match_patterns(patterns: DataFrame, paths: DataFrame) -> DataFrame:
    """Pair each ``pattern`` with every ``path`` that it fully matches. Both inputs must be deduplicated."""
    return (
        find_candidate_matches(patterns, paths)
        .filter(regexp_like("path", "regex"))
        .select("pattern", "path")
    )


def find_candidate_matches(patterns: DataFrame, paths: DataFrame) -> DataFrame:
    """Pair each ``pattern`` and its ``regex`` with every ``path`` that has the pattern's rarest anchor."""
    pattern_anchors = patterns.select(
        "pattern", explode(_anchor_hashes(col("pattern"), True)).alias("anchor")
    )
    pattern_anchors = materialize(pattern_anchors, "anchors")
    path_anchors = repartition_for_parallelism(paths, "path").select(
        "path", explode(_anchor_hashes(col("path"), False)).alias("anchor")
    )
    path_anchors = materialize(
        prefilter_by_keys(
            path_anchors, "xxhash64(anchor)", pattern_anchors.select("anchor")
        ),
        "anchors",
    )
    anchor_counts = path_anchors.groupBy("anchor").count()
    with_counts = skew_join(
        pattern_anchors, anchor_counts, ["anchor"], "left", spread_by=["pattern"]
    )
    rarest_anchors = top_k(
        with_counts, ["pattern"], [asc_nulls_first("count"), "anchor"], 1
    ).select("anchor", "pattern", pattern_to_regex(col("pattern")).alias("regex"))
    return skew_join(
        path_anchors,
        materialize(rarest_anchors, "patterns"),
        ["anchor"],
        "inner",
        spread_by=["path"],
    )
