"""Entity resolution for listings of the same business whose names, addresses and phones match only approximately.

A classifier learns feature weights from manually labelled pairs and then scores candidate pairs. Candidates come from
two sources: nearby listings with similar text, and listings at any distance that share a blocking key (phone, website,
address or name). In oversized blocks, such as those of a chain, a pair must also share tokens or a grid cell.
"""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    trim,
    unhex,
    when,
    xxhash64,
)

from shortlist.functions.geo import AXES, has_valid_coordinates, position
from shortlist.functions.text import digits, words
from shortlist.models.classifier import INTERCEPT, fit_probability
from shortlist.operators.blocking import MAX_BLOCK_SIZE, generate_blocked_pairs
from shortlist.operators.components import connected_components
from shortlist.operators.joins import skew_join
from shortlist.operators.ordered import with_global_row_number
from shortlist.operators.similarity import find_similar_sets_by_group
from shortlist.operators.spatial import grid_cell, explode_nearby_cells
from shortlist.sources.tables import Tables
from shortlist.workspace import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize,
    materialize_with_cleanup,
    temporary_spark_conf,
)

NEARBY_M = 150
COPY_CELL_SIZE_M = 50
MIN_TEXT_SIMILARITY = Fraction(2, 5)
MATCH_THRESHOLD = 0.8
# Compare only the last digits of a phone number, since the country or area code may be missing.
PHONE_DIGITS = 7
# Listings within each distance always share a grid cell at that scale, even across cell boundaries.
DISTRICTS_M = (150, 1_000)
# Pair features are computed in passes. The target pass size is the number of listings, with this lower bound.
MIN_PAIRS_PER_PASS = 500_000

# Prior log-odds weight of each feature, before training on any labels. Missing features default to 0.
PRIOR_WEIGHTS = {
    INTERCEPT: -1.0,
    "name_shared": 4.0,
    "name_contained": 4.0,
    "address_contained": 2.0,
    "same_number": 1.5,
    "other_number": -2.5,
    "same_phone": 2.5,
    "other_phone": -2.5,
    "same_site": 1.0,
    "other_site": -2.5,
    "same_type": 0.5,
    "other_type": -2.0,
    "remoteness": -1.0,
}


def _normalise_listings(businesses: DataFrame) -> DataFrame:
    """Normalise listings for comparison. Duplicates that have a name, address and location share an ``original``."""
    latitude = col("latitude")
    longitude = col("longitude")
    address = words(col("full_address"))

    def null_if_empty(value: Column) -> Column:
        return nullif(value, lit(""))

    has_location = has_valid_coordinates(latitude, longitude)
    coordinates = {
        axis: when(has_location, value)
        for axis, value in position(latitude, longitude).items()
    }
    listings = businesses.withColumns(coordinates).select(
        "place_link",
        *AXES,
        null_if_empty(array_join(words(col("name")), "")).alias("name"),
        null_if_empty(array_join(sort_array(address), " ")).alias("address"),
        get(F.filter(address, lambda word: word.rlike(r"^\d{1,4}$")), 0).alias(
            "number"
        ),
        null_if_empty(F.right(digits(col("phone_number")), lit(PHONE_DIGITS))).alias(
            "phone"
        ),
        null_if_empty(
            regexp_replace(lower(trim("website")), r"^(https?://)?(www\.)?|/+$", "")
        ).alias("site"),
        lower("type").alias("type"),
    )
    fields_json = to_json(
        struct("name", "address", "phone", "site", "type", grid_cell(COPY_CELL_SIZE_M))
    )
    is_complete = expr("name IS NOT NULL AND address IS NOT NULL AND x IS NOT NULL")
    dedup_key = unhex(
        sha2(
            when(is_complete, fields_json).otherwise(col("place_link").cast("string")),
            256,
        )
    )
    listings = materialize(listings, "listings").withColumn("copy", dedup_key)
    originals = listings.groupBy("copy").agg(
        F.min("place_link").alias("original"), count("*").alias("count")
    )
    originals = materialize(originals.filter("count > 1"), "originals")
    joined = skew_join(
        listings,
        originals.drop("count"),
        ["copy"],
        "left",
        spread_by=["place_link"],
        counts=originals,
    )
    return joined.withColumn("original", coalesce("original", "place_link")).drop(
        "copy"
    )


def _trigrams_sql(text: str) -> str:
    return f"array_distinct(transform(sequence(1, length({text})), k -> substr(concat(' ', {text}, ' '), k, 3)))"


def find_candidate_pairs(
    listings: DataFrame,
    probability: Column | None = None,
    labelled_pairs: DataFrame | None = None,
    max_block: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return candidate pairs ``link_a`` < ``link_b``, excluding ``labelled_pairs``.

    Text is compared only within a small grid cell; listings near a boundary are replicated to adjacent cells. Pairs
    from ``find_shared_key_pairs`` are scored with ``probability`` (based on ``PRIOR_WEIGHTS`` by default) and kept if
    they reach ``MATCH_THRESHOLD`` or are the best match for their ``link_a`` or ``link_b``.
    """
    spark = listings.sparkSession
    nearby_pairs = materialize_with_cleanup(
        spark, lambda: _find_similar_nearby_pairs(listings), "nearby"
    )
    if probability is None:
        log_odds = sum(
            weight if name == INTERCEPT else weight * col(name)
            for name, weight in PRIOR_WEIGHTS.items()
        )
        probability = 1 / (1 + exp(-log_odds))

    def score_shared_key_pairs() -> DataFrame:
        pairs = materialize_with_cleanup(
            spark, lambda: find_shared_key_pairs(listings, max_block), "pairs"
        )
        return _with_features(pairs, listings, probability)

    shared_key_pairs = materialize_with_cleanup(
        spark, score_shared_key_pairs, "sharing"
    )
    if labelled_pairs is not None:
        nearby_pairs, shared_key_pairs = (
            pairs.join(labelled_pairs, ["link_a", "link_b"], "left_anti")
            for pairs in (nearby_pairs, shared_key_pairs)
        )
    # Rank pairs per listing. A pair that reaches the threshold gets a group of its own, so it is always kept.
    group_keys = expr(
        f"stack(2, IF(probability >= {MATCH_THRESHOLD}d, link_a, NULL), link_b, link_a, NULL) AS (a, b)"
    )
    keyed_pairs = shared_key_pairs.withColumn(
        "pair", struct("probability", "link_a", "link_b")
    ).select("pair", group_keys)
    best_pairs = keyed_pairs.groupBy("a", "b").agg(F.max("pair").alias("pair"))
    return nearby_pairs.union(
        best_pairs.select("pair.link_a", "pair.link_b")
    ).distinct()


def _find_similar_nearby_pairs(listings: DataFrame) -> DataFrame:
    """Return pairs ``link_a`` < ``link_b`` in the same grid cell with similar name trigrams and address tokens."""
    listing_cells = explode_nearby_cells(
        listings.filter("x IS NOT NULL AND name IS NOT NULL"),
        4 * NEARBY_M,
        NEARBY_M / 2,
    )
    address_tokens = "coalesce(split(address, ' '), array())"
    sets = listing_cells.selectExpr(
        "cell AS group",
        "place_link AS name",
        "name AS title",
        "address",
        f"length(name) + array_size({address_tokens}) AS size",
    )
    tokens = expr(f"concat({_trigrams_sql('title')}, {address_tokens})")
    return (
        find_similar_sets_by_group(sets, tokens, MIN_TEXT_SIMILARITY)
        .toDF("link_a", "link_b")
        .distinct()
    )


def find_shared_key_pairs(
    listings: DataFrame, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return pairs ``link_a`` < ``link_b`` found by blocking on phone, site, address and name.

    ``generate_blocked_pairs`` splits oversized blocks by the listings' other keys, grid cells, address tokens, and
    name prefixes and suffixes.
    """
    keys_sql = ", ".join(
        f"concat('{field}:', {field})" for field in ("phone", "site", "address", "name")
    )
    subkeys_sql = f"concat(array({keys_sql}, left(name, 5), right(name, 5)), coalesce(split(address, ' '), array()))"

    def explode_and_hash(array_sql: str, output_col: str) -> DataFrame:
        exploded = listings.selectExpr(
            "place_link AS id", f"explode(array_compact({array_sql})) AS value"
        )
        return exploded.select("id", xxhash64("value").alias(output_col))

    subkeys = explode_and_hash(subkeys_sql, "trait")
    for distance in DISTRICTS_M:
        listing_cells = explode_nearby_cells(
            listings.filter("x IS NOT NULL"), 3 * distance, distance / 2
        )
        subkeys = subkeys.union(
            listing_cells.select("place_link", xxhash64(lit(distance), "cell"))
        )
    return generate_blocked_pairs(
        explode_and_hash(f"array({keys_sql})", "key"), subkeys, max_block
    ).toDF("link_a", "link_b")


def _with_features(
    pairs: DataFrame, listings: DataFrame, probability: Column | None = None
) -> DataFrame:
    """Add the ``PRIOR_WEIGHTS`` features, or only ``probability`` if given, to pairs with both links in ``listings``.

    ``pairs`` should be materialized. Listing text is shuffled with every pair, so large inputs take several passes.
    """
    pair_columns = pairs.columns
    n_passes = max(ceil(pairs.count() / max(listings.count(), MIN_PAIRS_PER_PASS)), 1)
    details = struct(
        *(
            column
            for column in listings.columns
            if column not in ("place_link", "original")
        )
    )
    a, b = (
        listings.select(col("place_link").alias(f"link_{side}"), details.alias(side))
        for side in "ab"
    )
    trigrams = {
        f"{side}_{field}": expr(_trigrams_sql(f"{side}.{field}"))
        for side in "ab"
        for field in ("name", "address")
    }
    pass_results = []
    for pass_index in range(n_passes):
        is_in_pass = pmod(xxhash64("link_a"), lit(n_passes)) == pass_index
        pass_pairs = pairs.filter(is_in_pass)
        joined = skew_join(
            pass_pairs, a.filter(is_in_pass), ["link_a"], "inner", spread_by=["link_b"]
        )
        joined = skew_join(
            joined,
            b,
            ["link_b"],
            "inner",
            spread_by=["link_a"],
            counts=pass_pairs.groupBy("link_b").count(),
        )
        result = joined.withColumns(trigrams).selectExpr(
            *pair_columns, *_features_sql(listings)
        )
        if probability is not None:
            result = result.select(*pair_columns, probability.alias("probability"))
        pass_results.append(materialize(result, "features"))
    return reduce(lambda left, right: left.union(right), pass_results)


def _features_sql(listings: DataFrame) -> list[str]:
    """Build SQL for the ``PRIOR_WEIGHTS`` features from listings ``a`` and ``b`` and their trigrams. Missing fields yield 0."""

    def overlap_sql(field: str, size_func: str) -> str:
        a, b = f"a_{field}", f"b_{field}"
        return f"array_size(array_intersect({a}, {b})) / {size_func}(array_size({a}), array_size({b})) - 0.5d"

    distance = f"sqrt({' + '.join(f'pow(a.{axis} - b.{axis}, 2)' for axis in AXES)})"
    features = {
        "name_shared": overlap_sql("name", "greatest"),
        "name_contained": overlap_sql("name", "least"),
        "address_contained": overlap_sql("address", "least"),
        "remoteness": f"log(({distance} + 20) / 100)",
    }
    for field in ("number", "phone", "site", "type"):
        is_same = (
            f"a.{field} = b.{field}" if field in listings.columns else "boolean(NULL)"
        )
        features |= {f"same_{field}": is_same, f"other_{field}": f"NOT ({is_same})"}
    return [
        f"coalesce(double({value}), 0d) AS {name}" for name, value in features.items()
    ]


def link_relistings(
    businesses: DataFrame, reviews: DataFrame, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return each ``place_link`` with the smallest link of its business and the ``probability`` of its best match.

    ``reviews`` has ``link_a``, ``link_b`` and ``same_business``. A pair's manual label overrides the model's score.
    """
    spark = businesses.sparkSession
    with temporary_spark_conf(spark, SHUFFLE_CLEANUP_SETTINGS):
        # Use integer surrogate keys, which sort like the links but are much smaller.
        numbered = with_global_row_number(businesses, "link_no", [col("place_link")])
        pairs = materialize_with_cleanup(
            spark, lambda: _score_pairs(numbered, reviews, max_block), "judged"
        )
        matches = pairs.filter(col("probability") >= MATCH_THRESHOLD)
        components = materialize_with_cleanup(
            spark, lambda: connected_components(matches), "groups"
        )
    group_links = numbered.selectExpr(
        "link_no AS component", "place_link AS group_link"
    )
    components = skew_join(
        components, group_links, ["component"], "inner", spread_by=["node"]
    )
    scores_by_link = pairs.select(
        explode(array("a", "b")).alias("link_no"), "probability"
    ).groupBy("link_no")
    return (
        numbered.select("link_no", "place_link", "name")
        .join(components.withColumnRenamed("node", "link_no"), "link_no", "left")
        .join(
            scores_by_link.agg(F.max("probability").alias("probability")).hint("merge"),
            "link_no",
            "left",
        )
        .select(
            "place_link",
            "name",
            coalesce("group_link", "place_link").alias("group_link"),
            "probability",
        )
    )


def _score_pairs(numbered: DataFrame, reviews: DataFrame, max_block: int) -> DataFrame:
    """Return duplicate, labelled and candidate pairs as ``link_no`` values ``a`` and ``b`` with a ``probability``."""
    spark = numbered.sparkSession
    rekeyed = numbered.withColumn("place_link", col("link_no"))
    listings = materialize_with_cleanup(
        spark, lambda: _normalise_listings(rekeyed), "listings"
    )
    ordered_links = least("link_a", "link_b").alias("link_a"), greatest(
        "link_a", "link_b"
    ).alias("link_b")
    votes = reviews.select(*ordered_links, "same_business").groupBy("link_a", "link_b")
    labels = votes.agg(avg(col("same_business").cast("int")).alias("share")).filter(
        "share <> 0.5"
    )
    for side in "ab":
        link_numbers = numbered.selectExpr(
            f"place_link AS link_{side}", f"link_no AS no_{side}"
        )
        labels = labels.join(link_numbers.hint("merge"), f"link_{side}")
    labels = materialize(
        labels.selectExpr("no_a AS link_a", "no_b AS link_b", "share > 0.5 AS label"),
        "verdicts",
    )
    training_data = _with_features(labels, listings)
    probability = fit_probability(training_data, PRIOR_WEIGHTS)
    labelled_pairs = training_data.select(
        "link_a", "link_b", col("label").cast("double")
    )
    originals = listings.filter("place_link = original")
    candidates = materialize_with_cleanup(
        spark,
        lambda: find_candidate_pairs(originals, probability, labelled_pairs, max_block),
        "pairs",
    )
    duplicates = listings.filter("place_link <> original").selectExpr(
        "place_link", "original", "1d"
    )
    return (
        duplicates.union(labelled_pairs)
        .union(_with_features(candidates, listings, probability))
        .toDF("a", "b", "probability")
    )


def match_relisted_businesses(
    spark: SparkSession, tables_dir: str, max_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Fuzzy-match listings of the same business across the archive and the directory.

    Returns one row per link; ``probability`` is null if it has no candidate match. Held-out labels are excluded so
    that they give an unbiased evaluation. All pairs are compared in blocks of up to ``max_block`` listings.
    """
    tables = Tables(spark, tables_dir)
    directory = tables.directory()
    archived = tables.businesses(*directory.columns).select(directory.columns)
    directory_only = directory.join(archived, "place_link", "left_anti")
    with temporary_spark_conf(spark, SHUFFLE_CLEANUP_SETTINGS):
        businesses = materialize(archived.unionByName(directory_only), "businesses")
    return link_relistings(
        businesses, tables.reviews().filter("NOT held_out"), max_block
    )
