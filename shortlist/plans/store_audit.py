"""Audit reports on the store's folders, dataset names and duplicate content."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from shortlist.functions.names import clean_name, folder_key, normalise_name, object_key
from shortlist.functions.text import ascii_lower
from shortlist.functions.times import descending_time_key
from shortlist.operators.inventory import dataset_folders, usage_by_prefix
from shortlist.operators.joins import skew_join
from shortlist.operators.ranking import explode_records
from shortlist.operators.similarity import find_similar_sets
from shortlist.sources.tables import Tables
from shortlist.workspace import materialize

MIN_JACCARD_SIMILARITY = Fraction(1, 2)


def store_catalog(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a catalog of the dataset folders in the object listing, with their size, age and write status.

    ``state`` is ``complete`` with a ``_SUCCESS`` marker, ``unmarked`` without one, or ``no_data``.
    """
    return materialize(
        dataset_folders(Tables(spark, tables_dir).objects()), "catalog", folder
    )


def store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the object listing with the stored rows and return missing, invalid or empty datasets.

    ``problem`` is ``debris`` for a folder with no readable data, ``unlisted`` for rows without files,
    ``no_rows`` for files without rows, and ``no_data`` for rows without any data array.
    """
    tables = Tables(spark, tables_dir)
    row_stats_df = (
        tables.stored_payloads()
        .groupBy("dataset_name")
        .agg(
            count("*").alias("n_rows"),
            bool_or(col("data").isNotNull()).alias("has_data"),
        )
    )
    joined_df = (
        dataset_folders(tables.objects())
        .join(row_stats_df, "dataset_name", "full")
        .fillna(0, ["n_data_files", "n_rows"])
    )
    no_files = col("n_data_files") == 0
    no_rows = col("n_rows") == 0
    problem = (
        when(no_files & no_rows, "debris")
        .when(no_files, "unlisted")
        .when(no_rows, "no_rows")
        .when(~col("has_data"), "no_data")
    )
    return joined_df.select(
        "dataset_name", problem.alias("problem"), "n_data_files", "n_rows"
    ).dropna(subset="problem")


def store_usage_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate storage usage at every prefix level to locate large folders and small-file buildup."""
    return usage_by_prefix(Tables(spark, tables_dir).objects())


def _get_written_names(tables: Tables) -> DataFrame:
    """Return every stored or ingested dataset name, with ``last_written`` and ``n_ingests``."""
    stored_df = tables.stored_payloads().select(
        "dataset_name", "written_at", lit(False).alias("is_ingest")
    )
    ingested_df = tables.ingests().select("dataset_name", "appended_at", lit(True))
    writes_by_name = stored_df.union(ingested_df).groupBy("dataset_name")
    return materialize(
        writes_by_name.agg(
            F.max("written_at").alias("last_written"),
            count_if("is_ingest").alias("n_ingests"),
        ),
        "names",
    )


def unreachable_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find datasets that a probe can't locate by name, because probes clean names and writers don't.

    A dataset is ``shadowed`` if its cleaned name resolves to a different dataset.
    """
    names_df = _get_written_names(Tables(spark, tables_dir))
    name = col("dataset_name")
    probe_keys_df = names_df.withColumn("clean_name", clean_name(name)).withColumn(
        "probe_key", object_key(col("clean_name"))
    )
    unreachable_df = probe_keys_df.filter(
        ~folder_key(name).startswith(col("probe_key")).eqNullSafe(True)
    )
    existing_names_df = names_df.select(
        name.alias("clean_name"), lit(True).alias("shadowed")
    )
    joined_df = skew_join(
        unreachable_df,
        existing_names_df,
        ["clean_name"],
        "left",
        spread_by=["dataset_name"],
    )
    return joined_df.select(
        name, "probe_key", col("shadowed").isNotNull().alias("shadowed"), "n_ingests"
    )


def dataset_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find dataset names that differ only in case, padding, quotes or suffix.

    Colliding names share a normalised ``folded_name``. ``is_newest`` flags the latest one, which should be kept.
    """
    name = col("dataset_name")
    names_df = _get_written_names(Tables(spark, tables_dir)).withColumn(
        "folded_name", ascii_lower(normalise_name(name))
    )
    latest_name = min_by(name, struct(descending_time_key(col("last_written")), name))
    groups_df = names_df.groupBy("folded_name").agg(
        count("*").alias("n_names"), latest_name.alias("newest")
    )
    collisions_df = skew_join(
        names_df,
        groups_df.filter("n_names > 1"),
        ["folded_name"],
        "inner",
        spread_by=["dataset_name"],
    )
    is_newest = (name == col("newest")).alias("is_newest")
    return collisions_df.select(
        name, "folded_name", "n_names", "last_written", is_newest
    )


def dataset_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of datasets that share at least half of their businesses and could be consolidated.

    ``jaccard`` is the Jaccard similarity of their place links: intersection size divided by union size.
    """
    links_df = explode_records(
        Tables(spark, tables_dir).stored_payloads().select("dataset_name", "data"),
        ["place_link"],
    )
    members_df = links_df.selectExpr(
        "dataset_name AS name", "place_link AS item"
    ).dropna()
    return find_similar_sets(members_df, MIN_JACCARD_SIMILARITY).withColumn(
        "jaccard", expr("n_shared / (n_a + n_b - n_shared)")
    )
