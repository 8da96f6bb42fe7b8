"""Range joins between probes and store outages, using the hour and a salt as join keys."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from shortlist.functions.replies import ERROR, NOT_EXIST, failure_status
from shortlist.functions.times import slot_start, time_slot
from shortlist.operators.messages import MESSAGE_ID
from shortlist.operators.ordered import Ordering


def split_outages_by_hour(outages: DataFrame, probes: DataFrame) -> DataFrame:
    """Split outages at hour boundaries and add ``failure``, the status that each causes.

    Only hours within the time range of ``probes`` are kept, which also bounds open-ended outages.
    """
    failure = failure_status(col("error_code")).alias("failure")
    return _split_by_hour(
        outages.select("outage_id", "started_at", "ended_at", failure), probes
    )


def _split_by_hour(periods: DataFrame, probes: DataFrame) -> DataFrame:
    probe_hour = time_slot(col("appended_at"))
    min_probe_hour, max_probe_hour = probes.agg(
        F.min(probe_hour), F.max(probe_hour)
    ).first()
    if min_probe_hour is None:
        min_probe_hour, max_probe_hour = 1, 0
    first_hour = greatest(time_slot(col("started_at")), lit(min_probe_hour))
    last_hour = least(time_slot(col("ended_at")), lit(max_probe_hour))
    hour = col("hour")
    return (
        periods.withColumn(
            "hour",
            explode(when(first_hour <= last_hour, sequence(first_hour, last_hour))),
        )
        .withColumn("started_at", greatest("started_at", slot_start(hour)))
        .withColumn("ended_at", least("ended_at", slot_start(hour + 1)))
        .filter("started_at < ended_at")
    )


def join_covering_periods(probes: DataFrame, periods: DataFrame, how: str) -> DataFrame:
    """Join probes to the periods that contain their ``appended_at``. Each period must lie within one ``hour``.

    All probes in a batch may share an hour, so they are salted and the few periods are replicated once per salt.
    """
    appended_at = col("appended_at")
    n_salts = 4 * int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = periods.withColumn("salt", explode(sequence(lit(0), lit(n_salts - 1))))
    keys_match = (time_slot(appended_at) == col("hour")) & (
        pmod(F.hash(*MESSAGE_ID), lit(n_salts)) == col("salt")
    )
    join_condition = (
        keys_match
        & (appended_at >= col("started_at"))
        & (appended_at < col("ended_at"))
    )
    return probes.join(replicated, join_condition, how).drop(
        "hour", "salt", "started_at", "ended_at"
    )


def with_failure_status(probes: DataFrame, outages: DataFrame) -> DataFrame:
    """Add ``failure``: a probe's failure status during an outage, or null otherwise.

    Where outages overlap, ``error`` takes precedence over ``not exist``. Outages are first converted to
    non-overlapping periods so that the join doesn't duplicate probes.
    """
    events = split_outages_by_hour(outages, probes).select(
        "hour",
        (col("failure") == ERROR).cast("int").alias("is_error"),
        expr("stack(2, started_at, 1, ended_at, -1) AS (started_at, step)"),
    )
    window = Window.partitionBy("hour").orderBy("started_at")
    failure = (
        when(F.sum(col("step") * col("is_error")).over(window) > 0, ERROR)
        .when(F.sum("step").over(window) > 0, NOT_EXIST)
        .alias("failure")
    )
    periods = events.select(
        "hour", "started_at", lead("started_at").over(window).alias("ended_at"), failure
    )
    return join_covering_periods(
        probes, periods.filter("failure IS NOT NULL AND started_at < ended_at"), "left"
    )


def merge_error_outages(outages: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent outages in which lookups fail with an error into continuous downtime periods."""
    error_outages = outages.filter(failure_status(col("error_code")) == ERROR)
    events = error_outages.filter("ended_at IS NULL OR ended_at > started_at")
    events = events.selectExpr(
        "stack(2, started_at, 1, ended_at, -1) AS (time, step)"
    ).dropna()
    # Convert zoned timestamps to session-local time. Otherwise Python would receive them in the system time zone.
    events = events.withColumn("time", col("time").cast("timestamp_ntz"))
    deltas = events.groupBy("time").agg(F.sum("step").alias("step")).filter("step <> 0")
    ordering = Ordering([], ["time"], time_slot(col("time"), timedelta(days=1)))
    transitions = ordering.with_running_sum(deltas, "n_open", col("step")).filter(
        "n_open IN (0, step)"
    )
    starts = ordering.with_neighbours(transitions, col("time")).filter("n_open > 0")
    return starts.selectExpr("time AS started_at", "next AS ended_at")


def join_downtimes(
    probes: DataFrame, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join probes to the covering ``merge_error_outages`` period and add its end as ``due_at`` (null if ongoing)."""
    return join_covering_periods(
        probes,
        _split_by_hour(periods.withColumn("due_at", col("ended_at")), probes),
        how,
    )
