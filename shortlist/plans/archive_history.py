"""Reports on how searches and businesses change between consecutive archived snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    every,
    expr,
    floor,
    get,
    inline,
    struct,
    to_date,
    trunc,
    when,
)

from shortlist.functions.records import FIELDS, is_valid_rating
from shortlist.operators.joins import skew_join
from shortlist.operators.ordered import Ordering
from shortlist.operators.ranking import explode_records, last_per_key, with_best
from shortlist.sources.tables import Tables
from shortlist.workspace import materialize

SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")
# The cumulative count used for medians is partitioned into buckets of 1/16 of a rating point.
RATING_BUCKETS_PER_POINT = 16


def _with_adjacent_snapshots(snapshots: DataFrame, value: Column) -> DataFrame:
    """Add the ``previous`` and ``next`` value within each search, dropping snapshots with a null name or data."""
    valid_snapshots = snapshots.filter("dataset_name IS NOT NULL AND data IS NOT NULL")
    return Ordering.by_time(
        ["dataset_name"], SNAPSHOT_ORDER, snapshots
    ).with_neighbours(valid_snapshots, value)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the businesses added, removed or changed between consecutive snapshots of a search.

    Each snapshot is the new side of one comparison and the old side of the next. An aggregation
    then pairs the old and new records of each business.
    """
    tables = Tables(spark, tables_dir)
    comparisons = _with_adjacent_snapshots(
        tables.snapshots(["rating"]), col("snapshot_id")
    ).selectExpr(
        "snapshot_id",
        """filter(
            array(
                named_struct('new_id', snapshot_id, 'previous_id', previous),
                named_struct('new_id', next, 'previous_id', snapshot_id)
            ),
            comparison -> comparison.new_id IS NOT NULL AND comparison.previous_id IS NOT NULL
        ) AS comparisons""",
    )
    non_empty_comparisons = comparisons.filter("size(comparisons) > 0")
    snapshots = (
        tables.snapshots()
        .select("snapshot_id", "data")
        .join(non_empty_comparisons, "snapshot_id")
    )
    records = (
        explode_records(snapshots)
        .filter("place_link IS NOT NULL")
        .select("*", inline("comparisons"))
    )

    def get_last_record(id_column: str) -> Column:
        return F.max(
            when(col("snapshot_id") == col(id_column), struct("record_pos", *FIELDS))
        )

    record_pairs = records.groupBy("new_id", "previous_id", "place_link").agg(
        get_last_record("previous_id").alias("old"),
        get_last_record("new_id").alias("new"),
    )
    old, new = col("old"), col("new")
    changed_fields = array_compact(
        array(*(when(~old[field].eqNullSafe(new[field]), field) for field in FIELDS))
    )
    changes = record_pairs.select(
        col("new_id").alias("snapshot_id"),
        "place_link",
        "previous_id",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        when(old.isNotNull() & new.isNotNull(), changed_fields)
        .otherwise(array())
        .alias("changed_fields"),
        old["rating"].alias("old_rating"),
        new["rating"].alias("new_rating"),
    )
    return changes.filter("change <> 'changed' OR size(changed_fields) > 0")


def top_five_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure turnover in each search's top five between snapshots, to show how quickly results go stale.

    For every snapshot after a search's first, count the businesses that stayed in, entered and left the top five.
    """
    links = col("best")["place_link"]
    top_five = with_best(
        Tables(spark, tables_dir).snapshots(["place_link", "rating"]), ["place_link"]
    ).withColumns(
        {"members": array_distinct(array_compact(links)), "leader": get(links, 0)}
    )
    with_adjacent = _with_adjacent_snapshots(
        top_five, struct("snapshot_id", "members", "leader")
    )
    return with_adjacent.filter("previous IS NOT NULL").selectExpr(
        "snapshot_id",
        "previous.snapshot_id AS previous_id",
        "dataset_name",
        "size(array_intersect(members, previous.members)) AS n_stayed",
        "size(array_except(members, previous.members)) AS n_entered",
        "size(array_except(previous.members, members)) AS n_left",
        "NOT leader <=> previous.leader AS leader_changed",
    )


def business_rating_history(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each business's archived rating history as SCD Type 2 periods of constant rating.

    Each period ends when the next one begins, so the current period has a null ``valid_to``.
    """
    tables = Tables(spark, tables_dir)
    records = tables.archived_records("place_link", "rating").filter(
        "place_link IS NOT NULL"
    )
    observations = last_per_key(records, ["place_link", "snapshot_id"], ["record_pos"])
    ordering = Ordering.by_time(["place_link"], SNAPSHOT_ORDER, tables.snapshots())
    with_adjacent = ordering.with_neighbours(
        observations, struct("rating", "fetched_at")
    )
    is_period_start = expr("previous IS NULL OR NOT rating <=> previous.rating").cast(
        "long"
    )
    periods = (
        ordering.with_running_sum(with_adjacent, "period_no", is_period_start)
        .groupBy("place_link", "period_no", "rating")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            when(every(col("next").isNotNull()), F.max("next.fetched_at")).alias(
                "valid_to"
            ),
            count("*").alias("n_sightings"),
        )
    )
    return materialize(periods, "rating-history", folder)


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise archived ratings by business type and month, with subtotals and a grand total.

    Medians are exact. They are computed from a cumulative count over each group's distinct ratings, so no
    single task has to hold all of a group's ratings.
    """
    records = Tables(spark, tables_dir).archived_records("type", "place_link", "rating")
    rating = col("rating")
    records = records.withColumns(
        {
            "fetch_month": trunc(to_date("fetched_at"), "month"),
            "rating": when(is_valid_rating(rating), rating),
        }
    )

    def count_values_per_group(column: str) -> DataFrame:
        """Count the records (``n``) per group and value of ``column``, at all four aggregation levels."""
        base_counts = records.groupBy("type", "fetch_month", column).count()
        grouping_sets = expr("""explode(array(
                named_struct('level', 'type_month', 'type', type, 'fetch_month', fetch_month),
                named_struct('level', 'type', 'type', type, 'fetch_month', NULL),
                named_struct('level', 'month', 'type', NULL, 'fetch_month', fetch_month),
                named_struct('level', 'all', 'type', NULL, 'fetch_month', NULL)
            ))""")
        return (
            base_counts.withColumn("grp", grouping_sets)
            .groupBy("grp", column)
            .agg(F.sum("count").alias("n"))
        )

    totals = (
        count_values_per_group("place_link")
        .groupBy("grp")
        .agg(F.sum("n").alias("n_records"), count("place_link").alias("n_businesses"))
    )
    histogram = materialize(
        count_values_per_group("rating").filter(rating.isNotNull()), "histogram"
    )
    means = histogram.groupBy("grp").agg(
        F.sum("n").alias("n_rated"),
        (F.sum(rating * col("n")) / F.sum("n")).alias("mean_rating"),
    )
    ordering = Ordering(["grp"], ["rating"], floor(rating * RATING_BUCKETS_PER_POINT))
    cumulative_counts = ordering.with_running_sum(histogram, "n_so_far", col("n"))
    lower_median, upper_median = (
        F.min(when(expr(f"2 * n_so_far {op} n_rated"), rating)) for op in (">=", ">")
    )
    rating_stats = (
        skew_join(cumulative_counts, means, ["grp"], "inner", spread_by=["rating"])
        .groupBy("grp", "n_rated", "mean_rating")
        .agg(((lower_median + upper_median) / 2).alias("median_rating"))
    )
    summary = totals.join(rating_stats, "grp", "left").fillna(0, "n_rated")
    return summary.select(
        "grp.*", "n_records", "n_businesses", "n_rated", "mean_rating", "median_rating"
    )
