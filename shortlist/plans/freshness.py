"""Data freshness reports for the store, used to decide which datasets to refresh and when."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from shortlist.functions.names import name_in_path
from shortlist.functions.records import is_valid_rating
from shortlist.functions.times import seconds_between
from shortlist.operators.answers import with_source_ingest
from shortlist.operators.joins import skew_join
from shortlist.operators.messages import ARRIVAL_ORDER, MESSAGE_ID, deduplicate_messages
from shortlist.operators.ranking import explode_records, last_per_key, top_k
from shortlist.operators.requests import with_records
from shortlist.sources.tables import Tables
from shortlist.workspace import materialize

STALE_AFTER = timedelta(days=7)
# Candidate cache TTLs to evaluate.
MAX_AGE_HOURS = (1, 6, 24, 72, 168, 336, 720)


def _get_served_replays(tables: Tables) -> DataFrame:
    """Return the ``dataset_name`` and data ``age`` in seconds for each replay that the store served."""
    store_requests = tables.routed_requests().filter(
        col("is_valid") | name_in_path(col("path")).isNotNull()
    )
    deduplicated = deduplicate_messages(store_requests).select(
        *ARRIVAL_ORDER, "is_valid", "dataset_name", "path"
    )
    with_source = with_source_ingest(deduplicated, tables.requests())
    replays = with_source.filter(~col("is_valid")).select(
        *ARRIVAL_ORDER,
        name_in_path(col("path")).alias("dataset_name"),
        col("source.appended_at").alias("ingested_at")
    )
    initial_writes = (
        tables.stored_payloads()
        .groupBy("dataset_name")
        .agg(
            when(bool_or(col("data").isNotNull()), F.max("written_at")).alias(
                "written_at"
            )
        )
    )
    joined = skew_join(
        materialize(replays, "replays"),
        initial_writes,
        ["dataset_name"],
        "left",
        spread_by=MESSAGE_ID,
    )
    age = seconds_between(coalesce("ingested_at", "written_at"), col("appended_at"))
    return joined.select("dataset_name", age.alias("age")).filter("age IS NOT NULL")


def replay_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the age of the data served by replays, per dataset.

    Age is measured from the ingest or initial write that supplied the data. ``n_stale`` counts ages over a week.
    """
    age = col("age")
    return (
        _get_served_replays(Tables(spark, tables_dir))
        .groupBy("dataset_name")
        .agg(
            count("*").alias("n_replays"),
            (F.sum(age.cast("decimal(28,6)")).cast("double") / count("*")).alias(
                "mean_age_s"
            ),
            F.max(age).cast("double").alias("max_age_s"),
            count_if(age > int(STALE_AFTER.total_seconds())).alias("n_stale"),
        )
    )


def expiry_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each candidate TTL, count the replays that served data older than the TTL and the datasets affected.

    The replay count is an upper bound on the cache hits that would have been lost with that TTL.
    """
    ttl_hours = explode(lit(list(MAX_AGE_HOURS))).alias("max_age_hours")
    per_dataset = (
        _get_served_replays(Tables(spark, tables_dir))
        .select("*", ttl_hours)
        .groupBy("max_age_hours", "dataset_name")
        .agg(
            count("*").alias("n_replays"),
            count_if(expr("age > 3600 * max_age_hours")).alias("n_older"),
        )
    )
    totals = per_dataset.groupBy("max_age_hours").agg(
        F.sum("n_replays").alias("n_replays"),
        F.sum("n_older").alias("n_older"),
        count_if(col("n_older") > 0).alias("n_datasets"),
    )
    return totals.withColumn("older_share", col("n_older") / col("n_replays"))


def outdated_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stored datasets whose top five would change given the newer ratings ingested by other searches.

    Each record is rescored with the latest valid rating ingested for its business. Re-ingested datasets are
    already up to date and are excluded. The result lists the old and new top-five links in rank order.
    """
    tables = Tables(spark, tables_dir)
    fields = ("place_link", "rating")
    ingests = with_records(tables.routed_requests().filter("is_valid"), fields)
    ingests = materialize(
        ingests.select(*ARRIVAL_ORDER, "dataset_name", "data"), "ingests"
    )
    rated = explode_records(ingests, fields).filter(
        col("place_link").isNotNull() & is_valid_rating(col("rating"))
    )
    latest_ratings = last_per_key(
        rated, ["place_link"], [*ARRIVAL_ORDER, "record_pos"]
    ).selectExpr("place_link", "rating AS latest")

    stored_records = explode_records(
        tables.stored_payloads().select("dataset_name", "row_pos", "data"), fields
    )
    records = skew_join(
        stored_records,
        latest_ratings,
        ["place_link"],
        "left",
        spread_by=["row_pos", "record_pos"],
    )
    versions = records.select(
        "*",
        expr(
            "stack(2, false, rating, true, coalesce(latest, rating)) AS (is_new, score)"
        ),
    )
    ranked = top_k(
        versions,
        ["dataset_name", "is_new"],
        [desc_nulls_last("score"), "row_pos", "record_pos"],
    )

    def collect_links(condition: Column) -> Column:
        return sort_array(
            collect_list(when(condition, struct("rank_no", "place_link")))
        )["place_link"]

    top_links = ranked.groupBy("dataset_name").agg(
        collect_links(~col("is_new")).alias("old_links"),
        collect_links(col("is_new")).alias("new_links"),
    )
    refreshed_datasets = ingests.select("dataset_name").distinct()
    return top_links.filter("old_links <> new_links").join(
        refreshed_datasets, "dataset_name", "left_anti"
    )
