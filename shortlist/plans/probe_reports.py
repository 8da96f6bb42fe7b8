"""Reports on the probe topic: requested dataset names, cache hits and misses, and outage impact."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)

from shortlist.functions.names import object_key
from shortlist.functions.replies import failure_status
from shortlist.functions.times import descending_time_key, week_starting
from shortlist.operators import probing
from shortlist.operators.messages import MESSAGE_ID, deduplicate_messages
from shortlist.operators.outages import join_covering_periods, split_outages_by_hour
from shortlist.operators.similarity import find_one_edit_matches
from shortlist.operators.sketches import BloomFilter
from shortlist.sources.tables import Tables
from shortlist.workspace import materialize, new_scratch_folder

N_MISSED_NAMES = 100
# A HyperLogLog sketch with 2^14 registers has an average error below 1%.
SKETCH_LOG_SIZE = 14
PREFILTER_BYTES_PER_OBJECT = 4
PREFILTER_BASE_BYTES = 1024


def _count_probes_by_name(tables: Tables) -> DataFrame:
    return (
        probing.select_named_probes(tables.probes())
        .groupBy("clean_name")
        .agg(count("*").alias("n_probes"))
    )


def _load_dated_probes(tables: Tables) -> DataFrame:
    probes = probing.with_clean_name(deduplicate_messages(tables.probes()))
    return probes.withColumn("probe_date", to_date("appended_at"))


def _load_ingested_names(tables: Tables) -> DataFrame:
    return probing.get_ingested_names(tables.routed_requests().filter("is_valid"))


def _with_trailing_week_aggregates(days: DataFrame, *aggregates: Column) -> DataFrame:
    """Add aggregates over a trailing window of each ``probe_date`` and the six preceding days."""
    windows = days.withColumn("probe_date", explode(week_starting(col("probe_date"))))
    return days.join(windows.groupBy("probe_date").agg(*aggregates), "probe_date")


def probe_key_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the probes and distinct client spellings for each object key.

    Probes without text are grouped under a null key.
    """
    probes = probing.with_clean_name(
        deduplicate_messages(Tables(spark, tables_dir).probes())
    )
    spelling_counts = probes.groupBy(
        object_key(col("clean_name")).alias("probe_key"), "text"
    ).count()
    text = col("text")
    return spelling_counts.groupBy("probe_key").agg(
        F.sum("count").alias("n_probes"),
        count(text).alias("n_spellings"),
        min_by(text, when(text.isNotNull(), struct(-col("count"), text))).alias(
            "usual_spelling"
        ),
    )


def cache_hit_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the daily and trailing-week cache hit rate of probes as ingests populate the store.

    A probe is a hit if its name is in the object listing or a strictly earlier ingest. Outages are ignored.
    """
    tables = Tables(spark, tables_dir)
    probes = probing.with_live_status(
        _load_dated_probes(tables), tables.objects(), _load_ingested_names(tables)
    )
    daily_stats = probes.groupBy("probe_date").agg(
        count("*").alias("n_probes"),
        count_if("is_hit").alias("n_hits"),
        count_distinct("clean_name").alias("n_names"),
    )
    daily_stats = materialize(
        daily_stats.withColumn("hit_rate", col("n_hits") / col("n_probes")), "days"
    )
    return _with_trailing_week_aggregates(
        daily_stats, (F.sum("n_hits") / F.sum("n_probes")).alias("week_hit_rate")
    )


def most_missed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the 100 most frequently probed names that were never stored, as prefetch candidates.

    Ingested names are excluded, even if the ingest came after their last probe.
    """
    tables = Tables(spark, tables_dir)
    probed_names = (
        probing.select_named_probes(tables.probes())
        .groupBy("clean_name")
        .agg(
            count("*").alias("n_probes"),
            count_distinct("client_id").alias("n_clients"),
            F.max("appended_at").alias("last_probed"),
        )
    )
    stored_names = probing.get_listed_names(tables.objects()).union(
        _load_ingested_names(tables).select("clean_name")
    )
    sort_order = (desc("n_probes"), "clean_name")
    top_misses = (
        probed_names.join(stored_names, "clean_name", "left_anti")
        .orderBy(*sort_order)
        .limit(N_MISSED_NAMES)
    )
    return top_misses.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*"
    )


def probe_false_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find names that probes report as stored but that cannot be replayed, such as backups and corrupt writes.

    ``n_keys`` counts the object keys that match the name, and ``first_key`` is the smallest of them.
    """
    tables = Tables(spark, tables_dir)
    key_stats = (
        probing.explode_key_names(tables.objects())
        .groupBy("clean_name")
        .agg(count("*").alias("n_keys"), F.min("object_key").alias("first_key"))
    )
    readable_names = (
        tables.stored_payloads()
        .filter("data IS NOT NULL")
        .select(col("dataset_name").alias("clean_name"))
    )
    return (
        _count_probes_by_name(tables)
        .join(key_stats, "clean_name")
        .join(readable_names.distinct(), "clean_name", "left_anti")
    )


def suggest_stored_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each probed name that isn't stored, suggest the most recently written name at edit distance 1.

    An edit is a single-character insertion, deletion or substitution. ``n_candidates`` counts all such matches.
    """
    tables = Tables(spark, tables_dir)
    stored_names = (
        tables.stored_payloads()
        .groupBy(col("dataset_name").alias("name"))
        .agg(descending_time_key(F.max("written_at")).alias("cost"))
    )
    stored_names = materialize(stored_names, "stored")
    probed_names = _count_probes_by_name(tables).withColumnRenamed("clean_name", "name")
    # Use sort-merge joins to prevent a broadcast: names are many times larger in memory than compressed on disk.
    missing_names = materialize(
        probed_names.join(stored_names.hint("merge"), "name", "left_anti"), "missing"
    )
    return missing_names.join(
        find_one_edit_matches(missing_names, stored_names).hint("merge"), "name"
    ).selectExpr("name AS clean_name", "n_probes", "n_candidates", "best AS suggestion")


def outage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the probes and clients affected by each outage, and how many of those probes were for listed datasets.

    A probe that falls within overlapping outages is counted in each of them.
    """
    tables = Tables(spark, tables_dir)
    # Deduplicate after the join, when only the few probes affected by an outage remain.
    affected_probes = join_covering_periods(
        tables.probes().filter(length("msg_value") > 0),
        split_outages_by_hour(tables.outages(), tables.probes()),
        "inner",
    ).dropDuplicates(["outage_id", *MESSAGE_ID])
    metric_columns = ("n_probes", "n_clients", "n_hidden")
    impact = (
        probing.with_is_listed(
            probing.with_clean_name(affected_probes), tables.objects()
        )
        .groupBy("outage_id")
        .agg(count("*"), count_distinct("client_id"), count_if("is_listed"))
        .toDF("outage_id", *metric_columns)
    )
    outages = tables.outages().select(
        "outage_id", failure_status(col("error_code")).alias("answered_as")
    )
    return outages.join(impact, "outage_id", "left").fillna(0, list(metric_columns))


def approx_distinct_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct probed names and clients per day, and names per trailing week, for cache sizing.

    Weekly estimates merge the daily HyperLogLog sketches to avoid rescanning the probes.
    """
    # Prefix the names because the sketch ignores empty strings.
    prefixed_name = concat(lit("/"), "clean_name")
    daily_sketches = (
        _load_dated_probes(Tables(spark, tables_dir))
        .groupBy("probe_date")
        .agg(
            count("*").alias("n_probes"),
            hll_sketch_agg(prefixed_name, SKETCH_LOG_SIZE).alias("names"),
            hll_sketch_agg("client_id", SKETCH_LOG_SIZE).alias("clients"),
        )
    )
    sketches = _with_trailing_week_aggregates(
        materialize(daily_sketches, "sketches"),
        hll_union_agg("names").alias("week_names"),
    )
    sketch_columns = ("names", "clients", "week_names")
    estimates = (
        hll_sketch_estimate(column).alias(f"approx_{column}")
        for column in sketch_columns
    )
    return sketches.select("probe_date", "n_probes", *estimates)


def probe_prefilter(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect most cache misses with a small Bloom filter of the object listing, which has no false negatives.

    The filter is saved to ``folder`` and can be read back with ``BloomFilter.load``.
    """
    tables = Tables(spark, tables_dir)
    max_bytes = (
        PREFILTER_BYTES_PER_OBJECT * tables.objects().count() + PREFILTER_BASE_BYTES
    )
    bloom_filter = BloomFilter.build(
        probing.get_listed_names(tables.objects()),
        "clean_name",
        max_bytes,
        folder or new_scratch_folder(spark, "prefilter"),
    )
    results = bloom_filter.with_verdict(
        _count_probes_by_name(tables), "clean_name", "maybe_stored"
    )
    return results.withColumn("summary_bytes", lit(bloom_filter.n_bytes).cast("long"))
