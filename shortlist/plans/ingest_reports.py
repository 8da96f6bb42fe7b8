"""Reports on the request topic: dataset versions, redundant ingests, offset gaps and payload sizes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    to_date,
)

from shortlist.functions.records import records_digest
from shortlist.functions.times import time_slot
from shortlist.operators.joins import skew_join
from shortlist.operators.messages import (
    ARRIVAL_ORDER,
    MESSAGE_ID,
    union_topics,
    deduplicate_messages,
)
from shortlist.operators.ordered import Ordering, sessionise_slots
from shortlist.operators.ranking import count_records, get_record_schema
from shortlist.operators.requests import with_records
from shortlist.sources.tables import Tables
from shortlist.workspace import materialize

BURST_GAP = timedelta(seconds=60)
OFFSETS_PER_BUCKET = 16_384
PERCENTILES = (50, 90, 99)
# The rank error of an approximate percentile is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 10_000


def dataset_version_history(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every version of each dataset with its validity period, including versions since overwritten.

    Version 0 is the store's initial state, and each dataset's ingests are numbered from 1.
    """
    tables = Tables(spark, tables_dir)
    stored_by_dataset = tables.stored_payloads().groupBy("dataset_name")
    initial_versions = stored_by_dataset.agg(
        F.max("written_at").alias("valid_from"), count_records()
    )
    ingested_versions = tables.ingests().selectExpr(
        "dataset_name",
        "appended_at AS valid_from",
        "msg_partition AS source_partition",
        "msg_offset AS source_offset",
        "n_records",
    )
    versions = ingested_versions.unionByName(
        initial_versions, allowMissingColumns=True
    ).withColumn("is_ingest", col("source_offset").isNotNull())
    ordering = Ordering(
        ["dataset_name"],
        ["is_ingest", "valid_from", "source_partition", "source_offset"],
        struct("is_ingest", time_slot(col("valid_from"))),
    )
    numbered_versions = ordering.with_running_sum(
        versions, "version_no", col("is_ingest").cast("long")
    )
    history = ordering.with_neighbours(numbered_versions, col("valid_from")).selectExpr(
        "dataset_name",
        "version_no",
        "valid_from",
        "next AS valid_to",
        "source_partition",
        "source_offset",
        "n_records",
    )
    return materialize(history, "versions", folder)


def redundant_ingests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ingests whose records match the dataset's previous ingest, making the fetch and write redundant.

    Records are compared by digest to avoid shuffling payloads.
    """
    tables = Tables(spark, tables_dir)
    parsed = with_records(tables.routed_requests().filter("is_valid"))
    ingests = deduplicate_messages(
        parsed.withColumn(
            "digest", records_digest(col("data"), get_record_schema(parsed))
        )
    )
    ordering = Ordering.by_time(["dataset_name"], ARRIVAL_ORDER, tables.requests())
    with_adjacent = ordering.with_neighbours(ingests, struct(*MESSAGE_ID, "digest"))
    return with_adjacent.filter("digest = previous.digest").selectExpr(
        *MESSAGE_ID,
        "dataset_name",
        "previous.msg_partition AS previous_partition",
        "previous.msg_offset AS previous_offset",
        "n_records",
    )


def ingest_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect cache stampedes: bursts of ingests for one dataset, each within a minute of the previous one.

    Return one row per burst of at least two ingests, with its time range, distinct client count and total bytes.
    """
    ingests = (
        Tables(spark, tables_dir)
        .ingests()
        .select(*ARRIVAL_ORDER, "dataset_name", "client_id", "n_bytes")
    )
    ingests = materialize(ingests, "ingests")
    slots = sessionise_slots(ingests, ["dataset_name"], "appended_at", BURST_GAP)
    session_starts = slots.select("dataset_name", "slot", "started_at")
    ingests_with_slot = ingests.withColumn(
        "slot", time_slot(col("appended_at"), BURST_GAP)
    )
    return (
        skew_join(
            ingests_with_slot,
            session_starts,
            ["dataset_name", "slot"],
            "inner",
            spread_by=MESSAGE_ID,
        )
        .groupBy("dataset_name", "started_at")
        .agg(
            F.max("appended_at").alias("ended_at"),
            count("*").alias("n_ingests"),
            count_distinct("client_id").alias("n_clients"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .filter("n_ingests > 1")
    )


def topic_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the offset ranges missing from either topic, which the streams skip silently.

    Return one row per gap in a partition, with the timestamps of the messages before and after it.
    """
    tables = Tables(spark, tables_dir)
    messages = (
        union_topics(tables.requests(), tables.probes())
        .select("topic", *ARRIVAL_ORDER)
        .distinct()
    )
    ordering = Ordering(
        ["topic", "msg_partition"],
        ["msg_offset"],
        expr(f"msg_offset DIV {OFFSETS_PER_BUCKET}"),
    )
    return (
        ordering.with_neighbours(messages, struct("msg_offset", "appended_at"))
        .selectExpr(
            "topic",
            "msg_partition",
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous.msg_offset - 1 AS n_missing",
            "previous.appended_at AS before_at",
            "appended_at AS after_at",
        )
        .filter("n_missing > 0")
    )


def approx_payload_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate percentiles of payload size per day and overall, to set message limits and batch sizes.

    Size is measured in ``bytes`` and in ``records``. The overall rows have a null ``ingest_date``.
    """
    ingests = Tables(spark, tables_dir).ingests()
    sizes = ingests.select(
        to_date("appended_at").alias("ingest_date"),
        expr("stack(2, 'bytes', n_bytes, 'records', n_records) AS (measure, size)"),
    )
    estimates = percentile_approx(
        "size", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    size_stats = sizes.groupingSets(
        [["ingest_date", "measure"], ["measure"]], "ingest_date", "measure"
    ).agg(
        count("*").alias("n_ingests"),
        map_from_arrays(lit(list(PERCENTILES)), estimates).alias("estimates"),
    )
    return size_stats.select(
        "*", explode("estimates").alias("percent", "approx_value")
    ).select("ingest_date", "measure", "percent", "n_ingests", "approx_value")
