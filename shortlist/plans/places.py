"""Geospatial proximity queries over each business's latest archived record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from shortlist.functions.geo import AXES
from shortlist.functions.records import DEFAULT_TOP_K, is_valid_rating
from shortlist.functions.text import ascii_lower, digits, strip_whitespace
from shortlist.operators.joins import skew_join
from shortlist.operators.ranking import rating_order, top_k
from shortlist.operators.spatial import (
    PointIndex,
    with_cartesian_position,
    group_by_proximity,
)
from shortlist.sources.tables import Tables
from shortlist.workspace import materialize

NEARBY_RADIUS_M = 2_000
COMPETITOR_RADIUS_M = 5_000
DUPLICATE_RADIUS_M = 100
HOTSPOT_RADIUS_M = 400
HOTSPOT_RATINGS = (4.5, 5)
HOTSPOT_MIN_NEIGHBOURS = 4


def _load_rated_places(tables: Tables, *fields: str) -> DataFrame:
    businesses = tables.businesses("rating", "latitude", "longitude", *fields)
    return with_cartesian_position(
        businesses.filter(is_valid_rating(col("rating")))
    ).select("place_link", "rating", *fields, *AXES)


def top_rated_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five top-rated businesses within 2 km of each search location, across the whole archive.

    Ties are broken by distance, nearest first. ``n_in_range`` counts all businesses in range with a valid rating.
    """
    tables = Tables(spark, tables_dir)
    places = materialize(
        _load_rated_places(tables, "name").withColumnRenamed("rating", "score"),
        "places",
    )
    searches = with_cartesian_position(
        tables.snapshots(), "parameters.lat", "parameters.lng"
    ).select("snapshot_id", struct(*AXES).alias("centre"))
    # Deduplicate search locations so that each is queried only once.
    centres = searches.select("centre").distinct().select("centre", "centre.*")
    index = PointIndex(places, NEARBY_RADIUS_M)
    top_places = materialize(
        index.best(centres, DEFAULT_TOP_K, by_score=True).join(
            index.count(centres), "centre"
        ),
        "nearby",
    )
    with_names = skew_join(
        top_places,
        places.select("place_link", "name"),
        ["place_link"],
        "inner",
        spread_by=["centre"],
    )
    return skew_join(
        searches, with_names, ["centre"], "inner", spread_by=["snapshot_id"]
    ).selectExpr(
        "snapshot_id",
        "rank_no",
        "place_link",
        "name",
        "score AS rating",
        "distance_m",
        "n AS n_in_range",
    )


def nearest_better_rival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each business, find the nearest higher-rated competitor of the same type within 5 km.

    ``n_rivals`` counts all such competitors. Businesses with none are kept, with null competitor columns.
    """
    places = materialize(
        _load_rated_places(Tables(spark, tables_dir), "type").filter(
            "type IS NOT NULL"
        ),
        "places",
    )
    centres = places.withColumnsRenamed(
        {"place_link": "centre", "rating": "score_above"}
    )
    index = PointIndex(
        places.withColumnRenamed("rating", "score"), COMPETITOR_RADIUS_M, ["type"]
    )
    competitors = index.best(centres, 1).join(index.count(centres), "centre")
    return centres.join(competitors, "centre", "left").selectExpr(
        "centre AS place_link",
        "score_above AS rating",
        "coalesce(n, 0) AS n_rivals",
        "place_link AS rival_link",
        "score AS rival_rating",
        "distance_m",
    )


def group_duplicates(businesses: DataFrame) -> DataFrame:
    """Add ``group_link``, the smallest ``place_link`` among the listings of the same business.

    Listings match if they are at most 100 m apart and share a name or phone number. Matching is transitive.
    """
    match_keys = (
        with_cartesian_position(businesses)
        .withColumns(
            {
                "name": ascii_lower(strip_whitespace(col("name"))),
                "phone": digits(col("phone_number")),
            }
        )
        .unpivot(["place_link", *AXES], ["name", "phone"], "kind", "identity")
        .filter("identity <> ''")
    )
    components = group_by_proximity(
        match_keys, DUPLICATE_RADIUS_M, ["kind", "identity"]
    )
    with_component = businesses.join(
        components.withColumnRenamed("node", "place_link"), "place_link", "left"
    )
    return with_component.withColumn(
        "group_link", coalesce("component", "place_link")
    ).drop("component")


def _find_duplicate_groups(tables: Tables) -> DataFrame:
    businesses = tables.businesses("name", "phone_number", "latitude", "longitude")
    return group_duplicates(materialize(businesses, "businesses")).select(
        "place_link", "group_link"
    )


def duplicate_business_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group duplicate listings of the same business, so that it appears only once in a top five.

    Return one row per link with its group's smallest link and size. See ``group_duplicates`` for the matching rules.
    """
    duplicate_groups = _find_duplicate_groups(Tables(spark, tables_dir))
    group_sizes = duplicate_groups.groupBy("group_link").agg(
        count("*").alias("group_size")
    )
    return skew_join(
        duplicate_groups, group_sizes, ["group_link"], "inner", spread_by=["place_link"]
    ).select("place_link", "group_link", "group_size")


def top_rated_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each search's top five after deduplicating businesses listed under multiple links.

    Each business is represented by its top-rated record in the snapshot. Records without a link are excluded.
    """
    tables = Tables(spark, tables_dir)
    sort_order = rating_order("record_pos")
    records = tables.archived_records("place_link", "name", "rating").filter(
        "place_link IS NOT NULL"
    )
    with_group = skew_join(
        records,
        _find_duplicate_groups(tables),
        ["place_link"],
        "inner",
        spread_by=["snapshot_id"],
    )
    # Each snapshot is a single archive row, so partitioning by it is balanced and both steps share one shuffle.
    businesses = top_k(
        with_group.repartition("snapshot_id"),
        ["snapshot_id", "group_link"],
        sort_order,
        1,
    )
    return top_k(businesses, ["snapshot_id"], sort_order).select(
        "snapshot_id", "rank_no", "group_link", "place_link", "name", "rating"
    )


def top_rated_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hotspots of highly rated businesses using density-based clustering (DBSCAN).

    A business with enough neighbours is a core point, and neighbouring core points form a hotspot. Any other
    business is a border point of the in-range hotspot with the smallest label, or noise if there is none.
    """
    highly_rated = _load_rated_places(Tables(spark, tables_dir)).filter(
        col("rating").between(*HOTSPOT_RATINGS)
    )
    places = materialize(highly_rated.withColumn("centre", col("place_link")), "places")
    with_counts = materialize(
        places.join(PointIndex(places, HOTSPOT_RADIUS_M).count(places), "centre"),
        "counted",
    )
    is_core = col("n") >= HOTSPOT_MIN_NEIGHBOURS

    components = group_by_proximity(
        with_counts.filter(is_core), HOTSPOT_RADIUS_M
    ).withColumnRenamed("node", "place_link")
    core_points = with_counts.filter(is_core).join(components, "place_link", "left")
    core_points = materialize(
        core_points.withColumn("label", coalesce("component", "place_link")), "cores"
    )

    nearby_clusters = PointIndex(core_points, HOTSPOT_RADIUS_M).count(
        with_counts.filter(~is_core), per_label=True
    )
    border_labels = nearby_clusters.groupBy("centre").agg(F.min("label").alias("label"))
    non_core_points = with_counts.filter(~is_core).join(border_labels, "centre", "left")
    role = (
        when(is_core, "core")
        .when(col("label").isNotNull(), "border")
        .otherwise("noise")
    )
    return core_points.unionByName(non_core_points, allowMissingColumns=True).select(
        "place_link",
        col("n").alias("n_neighbours"),
        role.alias("role"),
        col("label").alias("hotspot"),
    )
