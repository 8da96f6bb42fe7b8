"""Quality filters for text that is too short, repetitive or atypical for its language, using only the DataFrame API.

Each language has two reference distributions: one over character classes, and one over its most frequent words
plus a bin for all other words. Documents are compared with both using Jensen-Shannon distance. Short texts have more
sampling noise, so each comparison requires a minimum length and adjusts its threshold for sample size. The threshold
also accounts for the reference's sample size, so even rare languages get their own reference.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    grouping,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shortlist.llm import corpus
from shortlist.llm.corpus import let
from shortlist.operators.joins import skew_join
from shortlist.operators.ranking import top_k
from shortlist.workspace import materialize

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30

# A language's common words are its most frequent words of at most COMMON_WORD_LETTERS letters.
N_COMMON_WORDS = 20
COMMON_WORD_LETTERS = 5
# Broadcast up to this many references (under 1 KB each). Above that, use a shuffle join.
MAX_BROADCAST_REFERENCES = 20_000

_WORD = r"[^\x20\x09-\x0D]+"
# Classes are counted and stripped in order. Any remaining characters form one additional class.
_CHARACTER_CLASSES = {
    "space": r"[\x20\x09-\x0D]+",
    "lower": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "upper": r"[\p{Lu}\p{Lt}]+",
    "digit": r"\p{N}+",
    "symbol": r"[#*$%&|<>]+",
    "punctuation": r"\p{P}+",
}
_N_CLASSES = len(_CHARACTER_CLASSES) + 1


@dataclass(frozen=True)
class DistanceLimit:
    """The maximum ``distance`` for a long text, and the minimum word count for the check to apply."""

    distance: float
    min_words: int

    def is_exceeded(
        self, distance: Column, n_words: Column, n_reference_words: Column, n_bins: int
    ) -> Column:
        """Check whether a distance exceeds the limit, allowing for three times the expected sampling divergence."""
        size_term = 1 / greatest(n_words, lit(1)) + coalesce(
            try_divide(lit(1), n_reference_words), lit(0)
        )
        expected_divergence = (n_bins - 1) / (8 * math.log(2)) * size_term
        exceeds_limit = distance * distance > self.distance**2 + 3 * expected_divergence
        return coalesce((n_words >= self.min_words) & exceeds_limit, lit(False))


CHARACTER_LIMIT = DistanceLimit(distance=0.15, min_words=20)
WORD_LIMIT = DistanceLimit(distance=0.2, min_words=50)


def language_references(docs: DataFrame) -> DataFrame:
    """Build reference distributions for each ``lang`` with words in ``docs``, plus a global row with null ``lang``.

    ``characters`` holds the character class proportions. ``shares`` holds the frequencies of the common ``words``
    relative to ``n_reference_words``, followed by the combined frequency of all other words.
    """
    texts = docs.select(
        col("lang").cast("string"), corpus.text_or_empty().alias("text")
    )
    shares = transform("classes", lambda count: F.round(count / length("text"), 4))
    shares = _with_class_counts(texts.filter("text <> ''")).select(
        "lang", shares.alias("shares")
    )
    # Medians are robust to junk documents. Rounding limits cardinality, so exact medians use bounded memory.
    medians = array(*(median(col("shares")[k]) for k in range(_N_CLASSES))).alias(
        "medians"
    )
    lang_medians = shares.rollup("lang").agg(medians, grouping("lang").alias("is_all"))
    total = aggregate("medians", lit(0.0), _add)
    characters = transform(
        "medians", lambda share: coalesce(try_divide(share, total), lit(1 / _N_CLASSES))
    )

    words = texts.filter("lang IS NOT NULL").withColumn(
        "word", explode(_words(col("text")))
    )
    short_word = when(length("word") <= COMMON_WORD_LETTERS, col("word")).alias("word")
    counts = materialize(words.groupBy("lang", short_word).count(), "word-counts")
    word_totals = counts.groupBy("lang").agg(F.sum("count").alias("n_reference_words"))
    common = top_k(
        counts.filter(col("word").rlike(r"^\p{L}+\z")),
        ["lang"],
        [desc("count"), "word"],
        N_COMMON_WORDS,
    )
    common = common.groupBy("lang").agg(
        sort_array(collect_list(struct("word", "count"))).alias("common")
    )

    lang_stats = lang_medians.join(
        word_totals.join(common, "lang", "left"), "lang", "left"
    )
    lang_stats = lang_stats.filter("is_all = 1 OR n_reference_words > 0")
    n_words = col("n_reference_words")
    n_common = aggregate("common.count", lit(0).cast("long"), _add)
    word_shares = transform(
        array_append("common.count", n_words - n_common), lambda count: count / n_words
    )
    references = lang_stats.select(
        "lang", n_words, characters, "common.word", word_shares
    )
    return materialize(
        references.toDF("lang", "n_reference_words", "characters", "words", "shares"),
        "references",
    )


def _with_references(df: DataFrame, references: DataFrame) -> DataFrame:
    """Join references on ``lang``, hashing their words into ``common``. Unmatched rows get global ``characters``."""
    lang_refs = (
        references.withColumn("common", _hashes(col("words")))
        .drop("words")
        .filter("lang IS NOT NULL")
    )
    if lang_refs.count() <= MAX_BROADCAST_REFERENCES:
        joined = df.join(broadcast(lang_refs), "lang", "left")
    else:
        joined = skew_join(df, lang_refs, ["lang"], "left", spread_by=["string(row)"])
    global_characters = references.filter("lang IS NULL").select("characters").scalar()
    return joined.withColumn("characters", coalesce("characters", global_characters))


def apply_rules(
    docs: DataFrame,
    references: DataFrame,
    character_limit: DistanceLimit = CHARACTER_LIMIT,
    word_limit: DistanceLimit = WORD_LIMIT,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to every row of ``docs``, replacing columns with the same names.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words covered by a repeated 8-gram),
    ``character_distance`` and ``word_distance``. ``base_failed`` flags text that is too short or too repetitive.

    Null text has no words, fails the rules and gets null distances. A null or unknown ``lang`` skips the word
    distance check. Each row is evaluated independently and in full, so very long texts, null ids, duplicate rows and
    empty input need no special handling.
    """
    df = docs.select(
        struct("*").alias("row"),
        corpus.text_or_empty().alias("text"),
        col("lang").cast("string"),
    )
    df = _with_references(df, references)
    df = _with_class_counts(df).withColumn("words", _words(col("text")))
    df = df.withColumn("hashes", _hashes(col("words")))

    words, hashes, classes, common = map(col, ("words", "hashes", "classes", "common"))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD))
    df = df.withColumns(
        {
            "n_words": size(words).cast("long"),
            "word_chars": length("text")
            - classes[list(_CHARACTER_CLASSES).index("space")],
            "n_symbols": classes[list(_CHARACTER_CLASSES).index("symbol")],
            "n_dup_lines": let(lines, lambda x: size(x) - size(array_distinct(x))).cast(
                "long"
            ),
            "n_repeat_words": _count_repeated_words(words, hashes).cast("long"),
            "character_distance": jensen_shannon(classes, col("characters")),
            "word_distance": when(
                common.isNotNull(),
                jensen_shannon(_word_counts(hashes, common), col("shares")),
            ),
        }
    )
    n_words = col("n_words")
    n_ref_words = col("n_reference_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    characters_failed = character_limit.is_exceeded(
        col("character_distance"), n_words, n_ref_words, _N_CLASSES
    )
    words_failed = word_limit.is_exceeded(
        col("word_distance"), n_words, n_ref_words, N_COMMON_WORDS + 1
    )
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    distances = ["character_distance", "word_distance"]
    input_cols = [
        name
        for name in docs.columns
        if name.lower() not in (*metrics, "base_failed", "kept", *distances)
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols),
        *metrics,
        base_failed.alias("base_failed"),
        (~(base_failed | characters_failed | words_failed)).alias("kept"),
        *distances,
    )


def jensen_shannon(counts: Column, ref_probs: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) from a histogram to a distribution. Empty histograms give null."""

    def kl(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(histogram: Column) -> Column:
        total = aggregate(histogram, lit(0).cast("long"), _add)
        probs = let(
            total,
            lambda n_total: transform(histogram, lambda n: try_divide(n, n_total)),
        )
        divergence = (
            aggregate(
                zip_with(probs, ref_probs, lambda p, q: kl(p, q) + kl(q, p)),
                lit(0.0),
                _add,
            )
            / 2
        )
        return when(
            (total > 0) & ref_probs.isNotNull(), sqrt(greatest(divergence, lit(0.0)))
        )

    return let(counts, compute_distance)


def _add(a: Column, b: Column) -> Column:
    return a + b


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _with_class_counts(df: DataFrame) -> DataFrame:
    """Add a ``classes`` column with the number of ``text`` characters in each character class."""
    # Spaces and a-z dominate most texts, so strip them in one fast pass and add their counts back afterwards.
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" "), lit("")))
    df = df.withColumns(
        {"rest": regexp_replace("text", "[a-z ]+", ""), "n_blanks": n_spaces}
    )
    df = df.withColumn("left_0", length("rest"))
    for k, pattern in enumerate(_CHARACTER_CLASSES.values(), 1):
        df = df.withColumn("rest", regexp_replace("rest", pattern, "")).withColumn(
            f"left_{k}", length("rest")
        )
    length_cols = [f"left_{k}" for k in range(_N_CLASSES)]
    space, lower, *others = (
        col(a) - col(b) for a, b in zip(length_cols, length_cols[1:])
    )
    n_letters = length("text") - col("left_0") - col("n_blanks")
    classes = array(
        space + col("n_blanks"), lower + n_letters, *others, length_cols[-1]
    ).cast("array<bigint>")
    return df.withColumn("classes", classes).drop("rest", "n_blanks", *length_cols)


def _word_counts(words: Column, common_words: Column) -> Column:
    """Return the count of each word in ``common_words``, followed by the total count of all other words."""

    def build_histogram(vocabulary: Column) -> Column:
        def count_matches(matches: Column) -> Column:
            counts = transform(
                vocabulary,
                lambda word: size(matches) - size(array_remove(matches, word)),
            )
            return array_append(counts, size(words) - size(matches))

        return let(
            F.filter(words, lambda word: array_contains(vocabulary, word)),
            count_matches,
        )

    return let(common_words, build_histogram)


def _window_hashes(hashes: Column, width: int) -> Column:
    """Hash the ``width``-word window at each position by combining its two halves. Trailing windows are truncated."""
    if width == 1:
        return hashes

    def combine_halves(halves: Column) -> Column:
        return zip_with(
            halves,
            F.slice(halves, width // 2 + 1, size(halves)),
            lambda a, b: xxhash64(a, b),
        )

    return let(_window_hashes(hashes, width - width // 2), combine_halves)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count words covered by repeated windows. Hashes are only used to skip the sort for texts with no repeats."""
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)

    def window_at(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, WINDOW_WORDS), " ").alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(ordered: Column) -> Column:
        def is_repeated(window: Column, k: Column) -> Column:
            return (get(ordered, k - 1)["text"] == window["text"]) | (
                get(ordered, k + 1)["text"] == window["text"]
            )

        return sort_array(F.filter(ordered, is_repeated)["start"])

    def count_covered_words(repeated: Column) -> Column:
        gaps = transform(
            repeated,
            lambda start, k: least(get(repeated, k + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(gaps, lit(0), _add)

    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(
            size(array_distinct(_window_hashes(hashes, WINDOW_WORDS))) == size(words), 0
        )
        .otherwise(
            let(
                let(sort_array(transform(starts, window_at)), find_repeated_starts),
                count_covered_words,
            )
        )
    )
