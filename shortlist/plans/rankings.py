"""Global, per-group and weighted rankings of the archived businesses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from shortlist.functions.geo import has_valid_coordinates
from shortlist.functions.records import is_valid_rating
from shortlist.functions.text import website_host
from shortlist.operators.joins import skew_join
from shortlist.operators.ordered import with_global_row_number
from shortlist.operators.ranking import (
    rating_order,
    rating_and_reviews_order,
    last_per_key,
    top_k,
)
from shortlist.sources.tables import Tables
from shortlist.workspace import materialize

# Weight of the prior (the global mean rating) in the Bayesian average, as a number of reviews.
PRIOR_REVIEWS = 20
CELLS_PER_DEGREE = (1, 8, 64)


def rank_all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every archived record a global row number and rank by rating.

    ``overall_pos`` is unique, while tied ratings have the same ``shared_rank``. Unrated records sort last.
    """
    records = (
        Tables(spark, tables_dir)
        .archived_records("place_link", "rating")
        .drop("fetched_at")
    )
    numbered_records = with_global_row_number(
        records, "overall_pos", rating_order("snapshot_id", "record_pos")
    )
    # Wrap the rating in a struct for a null-safe join key, so that unrated records also share a rank.
    numbered_records = numbered_records.withColumn("tie", struct("rating"))
    ranks = numbered_records.groupBy("tie").agg(
        F.min("overall_pos").alias("shared_rank")
    )
    return skew_join(
        numbered_records, ranks, ["tie"], "inner", spread_by=["overall_pos"]
    ).select(
        "snapshot_id",
        "record_pos",
        "overall_pos",
        "shared_rank",
        "place_link",
        "rating",
    )


def chain_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group businesses by website host, to compare chains and find the top-rated branch of each.

    A chain is a host with at least two businesses. Each business's latest record is used; invalid ratings are ignored.
    """
    businesses = Tables(spark, tables_dir).businesses("website", "rating")
    rating = when(is_valid_rating(col("rating")), col("rating"))
    sort_key = when(rating.isNotNull(), struct(-rating, "place_link"))
    return (
        businesses.withColumn("host", website_host(col("website")))
        .filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("n_businesses"),
            count(rating).alias("n_rated"),
            avg(rating).alias("mean_rating"),
            min_by("place_link", sort_key).alias("best_place_link"),
        )
        .filter("n_businesses > 1")
    )


def _top_rated_per_group(
    businesses: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Return the five top-rated businesses per group, with the group size in the column named by ``size``."""
    with_group = businesses.withColumn("grp", struct(*keys))
    group_sizes = with_group.groupBy("grp").agg(count("*").alias(size))
    return top_k(with_group, ["grp"], rating_and_reviews_order()).join(
        group_sizes, "grp"
    )


def top_rated_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the five top-rated distinct businesses of each type across all searches.

    Each business is ranked by its latest record, if that has a valid rating. Ties go to the higher review count.
    """
    businesses = Tables(spark, tables_dir).businesses(
        "name", "type", "rating", "review_count"
    )
    rated = materialize(businesses.filter(is_valid_rating(col("rating"))), "rated")
    return _top_rated_per_group(rated, ["type"], "n_in_type").select(
        "type", "rank_no", "place_link", "name", "rating", "review_count", "n_in_type"
    )


def top_rated_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each search's top five by Bayesian average, which shrinks ratings toward the global mean.

    This keeps a perfect rating with few reviews from outranking a high rating with many.
    """
    tables = Tables(spark, tables_dir)
    rating = col("rating")
    global_mean = (
        tables.archived_records("rating")
        .filter(is_valid_rating(rating))
        .select(avg(rating))
        .scalar()
    )
    review_count = greatest("review_count", lit(0)).cast("double")
    score = (review_count * rating + PRIOR_REVIEWS * global_mean) / (
        review_count + PRIOR_REVIEWS
    )
    # Each snapshot is a single archive row, so partitioning by it is balanced and both steps share one shuffle.
    records = tables.archived_records(
        "place_link", "name", "rating", "review_count"
    ).repartition("snapshot_id")
    businesses = last_per_key(
        records.filter("place_link IS NOT NULL"),
        ["snapshot_id", "place_link"],
        ["record_pos"],
    )
    scored = businesses.filter(is_valid_rating(rating)).withColumn("score", score)
    return top_k(scored, ["snapshot_id"], [desc("score"), "record_pos"]).select(
        "snapshot_id",
        "rank_no",
        "place_link",
        "name",
        "rating",
        "review_count",
        "score",
    )


def top_rated_per_map_cell(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the five top-rated businesses in each map cell at three zoom levels.

    Cells are 1, 1/8 and 1/64 of a degree wide. Cells with no rated business are omitted.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    zoom = col("cells_per_degree")
    businesses = Tables(spark, tables_dir).businesses(
        "rating", "review_count", "latitude", "longitude"
    )
    valid_businesses = materialize(
        businesses.filter(
            is_valid_rating(col("rating")) & has_valid_coordinates(latitude, longitude)
        ),
        "shown",
    )
    with_cells = valid_businesses.withColumn(
        "cells_per_degree", explode(lit(list(CELLS_PER_DEGREE)))
    ).withColumns(
        {
            "cell_y": floor(latitude * zoom).cast("int"),
            "cell_x": floor(longitude * zoom).cast("int"),
        }
    )
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    top_rated = _top_rated_per_group(with_cells, cell_keys, "n_in_cell").select(
        *cell_keys, "rank_no", "place_link", "rating", "n_in_cell"
    )
    return materialize(
        top_rated.sortWithinPartitions(*cell_keys, "rank_no"), "map-cells", folder
    )
