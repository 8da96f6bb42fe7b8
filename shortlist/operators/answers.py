"""Responses to ingest and replay requests.

A *target* is a dataset or snapshot that a replay can reference. Target rows have ``path``, ``has_data``,
``n_records`` and ``best``; those from the store also have ``source_partition`` and ``source_offset``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    encode,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from shortlist.functions import replies
from shortlist.functions.names import STORE_ROOT, dataset_path
from shortlist.functions.records import FIELDS_DDL
from shortlist.operators.joins import skew_join
from shortlist.operators.messages import ARRIVAL_ORDER, MESSAGE_ID
from shortlist.operators.ordered import Ordering
from shortlist.operators.ranking import summarise_payloads, top_k, with_best
from shortlist.operators.requests import INGEST, REJECT, REPLAY

ANSWER_DDL = f"has_data boolean, n_records bigint, best array<struct<{FIELDS_DDL}>>"

# Columns needed to validate a routed request and record it if rejected.
REQUEST_COLUMNS = (
    *ARRIVAL_ORDER,
    "route",
    "is_valid",
    "path",
    "dataset_name",
    "msg_value",
)

INGESTED = "ingested"
REPLAYED = "replayed"
REJECTED = "rejected"


def best_without_positions() -> Column:
    """Return ``best`` with ``record_pos`` dropped from each record."""
    return transform("best", lambda record: record.dropFields("record_pos")).alias(
        "best"
    )


def dataset_targets(payloads: DataFrame) -> DataFrame:
    """Aggregate stored payload rows into one target per dataset."""
    with_path = payloads.withColumn("path", dataset_path(col("dataset_name")))
    return summarise_payloads(with_path, "path", ["row_pos"])


def snapshot_targets(snapshots: DataFrame) -> DataFrame:
    """Return one target per archived snapshot."""
    return with_best(snapshots).select(
        col("file_path").alias("path"),
        col("data").isNotNull().alias("has_data"),
        coalesce(array_size("data"), lit(0)).cast("long").alias("n_records"),
        best_without_positions(),
    )


def deduplicate_targets(*targets: DataFrame) -> DataFrame:
    """Deduplicate targets by path, giving precedence to earlier inputs."""
    with_priority = [
        df.withColumn("_table", lit(priority)) for priority, df in enumerate(targets)
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        with_priority,
    )
    return top_k(combined, ["path"], ["_table"], 1).drop("_table", "rank_no")


def with_source_ingest(
    requests: DataFrame, arrival_times: DataFrame, path_root: str = STORE_ROOT
) -> DataFrame:
    """Add ``source``: the timestamp and message id of the ingest whose payload answers a request.

    A valid ingest is its own source, and a replay uses the latest preceding valid ingest of its path; otherwise
    the source is null. Valid ingests also get their output ``path``. ``arrival_times`` holds the requests'
    ``appended_at`` and should be cheap to scan.
    """
    is_valid = col("is_valid")
    output_path = when(is_valid, dataset_path(col("dataset_name"), path_root))
    with_path = requests.withColumn("path", coalesce(output_path, "path"))
    # Requests with a null path are independent, so give each its own partition key.
    with_path = with_path.withColumn(
        "_alone", when(col("path").isNull(), xxhash64(*MESSAGE_ID))
    )
    ordering = Ordering.by_time(["path", "_alone"], ARRIVAL_ORDER, arrival_times)
    return ordering.with_latest(
        with_path, "source", when(is_valid, struct(*ARRIVAL_ORDER))
    ).drop("_alone")


def replay_failure_reason(has_data: Column) -> Column:
    """Return a replay's failure reason, or null. ``has_data`` comes from the target and is null if none exists."""
    return when(has_data.isNull(), "not_found").when(~has_data, "unreadable")


def rejection_reason(has_data: Column) -> Column:
    """Return a routed request's rejection reason, or null. See ``replay_failure_reason`` for ``has_data``."""
    route = col("route")
    return (
        when(route == REJECT, "empty")
        .when((route == INGEST) & col("dataset_name").isNull(), "no_name")
        .when((route == INGEST) & ~col("is_valid"), "no_data")
        .when(route == REPLAY, replay_failure_reason(has_data))
    )


def trace_requests(
    requests: DataFrame, arrival_times: DataFrame, path_root: str = STORE_ROOT
) -> DataFrame:
    """Add ``source`` to routed requests, dropping their payloads first to keep the sort cheap."""
    return with_source_ingest(
        requests.select(*REQUEST_COLUMNS), arrival_times, path_root
    )


def _initial_version() -> Column:
    """Return a path's version key before the first request. Later versions use their ingest's message key."""
    return concat(lit("before "), "path")


def answer_requests(
    traced_requests: DataFrame, ingests: DataFrame, targets: DataFrame
) -> DataFrame:
    """Answer all requests in one batch, with the same results as sequential processing.

    ``traced_requests`` comes from ``trace_requests``, ``ingests`` holds the valid ingests with their answers, and
    ``targets`` is the state before the first request. Adds ``outcome``, ``reason``, ``reply``, and the source
    payload's ``source_partition``, ``source_offset`` and ``n_records``.
    """
    ingest_versions = ingests.select(
        replies.message_key(*MESSAGE_ID).alias("version"),
        col("msg_partition").alias("source_partition"),
        col("msg_offset").alias("source_offset"),
        lit(True).alias("has_data"),
        "n_records",
        best_without_positions(),
    )
    versions = (
        ingest_versions.unionByName(
            targets.withColumn("version", _initial_version()), allowMissingColumns=True
        )
        .withColumn("rows", replies.records_to_json(col("best")))
        .drop("best", "path")
    )
    source_key = replies.message_key("source.msg_partition", "source.msg_offset")
    versioned_requests = traced_requests.withColumn(
        "version",
        when(col("source").isNull(), _initial_version()).otherwise(source_key),
    )
    joined = skew_join(
        versioned_requests, versions, ["version"], "left", spread_by=MESSAGE_ID
    )

    reason = col("reason")
    rows = col("rows")
    is_valid = col("is_valid")
    reply = when(is_valid, replies.ingest_response(col("dataset_name"), rows)).when(
        reason.isNull(), replies.replay_response(col("path"), rows)
    )
    outcome = (
        when(is_valid, INGESTED).when(reason.isNull(), REPLAYED).otherwise(REJECTED)
    )
    return (
        joined.withColumn("reason", rejection_reason(col("has_data")))
        .withColumns({"outcome": outcome, "reply": reply})
        .drop("version", "source", "rows", "has_data")
    )


def to_reply_messages(
    answered_requests: DataFrame, value: Column | str, *extra_cols: Column | str
) -> DataFrame:
    """Format replies for publishing: UTF-8 ``key`` and ``value``, followed by the message id and ``extra_cols``."""
    return answered_requests.select(
        encode(replies.message_key(*MESSAGE_ID), "UTF-8").alias("key"),
        encode(value, "UTF-8").alias("value"),
        *MESSAGE_ID,
        *extra_cols,
    )


def to_rejects(answered_requests: DataFrame) -> DataFrame:
    """Return rejected requests with their ``reason`` and raw message bytes."""
    return answered_requests.filter(col("reason").isNotNull()).select(
        *ARRIVAL_ORDER, "reason", "msg_value"
    )
