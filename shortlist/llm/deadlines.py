"""Earliest-deadline-first scheduling over any number of slots, using window functions instead of a sequential loop.

Each job takes one slot, and jobs are ranked by urgency. A sequential scheduler would assign each slot to the most
urgent job that is released and still pending. A job is never delayed by a less urgent one, so the set of slots used
by the ``n`` most urgent jobs depends only on their release times. In a running sum of +1 per release and -1 per slot,
a slot is free for the other jobs exactly when the sum reaches a new minimum.

Each pass evaluates several values of ``n`` at once, partitioning both jobs and slots into urgency *tiers*. The next
pass subdivides each tier in the same way, until every tier holds a single job and its slot.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shortlist.workspace import materialize

TIERS_PER_PASS = 16
# Tiers with more slots than this are partitioned into time ranges (``stretch``), which are summed in parallel.
STRETCH_SLOTS = 4_096

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def assign_slots(jobs: DataFrame, n_jobs: int) -> DataFrame:
    """Assign a ``slot`` to each ``urgency``, given materialized jobs with ``release`` and ``urgency`` columns.

    Urgencies must be unique and consecutive, starting at 0 for the most urgent. At least one job must be pending at
    each of the first ``n_jobs`` slots, which holds when the weights sum to 1.
    """
    range_size = max(STRETCH_SLOTS, isqrt(n_jobs))
    tier_size = 1
    while tier_size < n_jobs:
        tier_size *= TIERS_PER_PASS
    slots = jobs.sparkSession.range(n_jobs).selectExpr(
        f"id div {tier_size} AS tier", "id AS time"
    )
    while tier_size > 1:
        is_large = tier_size > range_size
        slots = _split_tiers(slots, jobs, tier_size, range_size if is_large else None)
        if is_large:
            slots = materialize(slots, "tiers")
        tier_size //= TIERS_PER_PASS
    return slots.toDF("urgency", "slot")


def _expand_per_boundary(template: str) -> list[str]:
    """Expand a SQL template once per sub-tier boundary, replacing ``#`` with the boundary number."""
    return [
        template.replace("#", str(boundary)) for boundary in range(1, TIERS_PER_PASS)
    ]


def _split_tiers(
    slots: DataFrame, jobs: DataFrame, tier_size: int, range_size: int | None
) -> DataFrame:
    """Subdivide the tiers, returning each slot's ``tier`` for the next pass and its ``time``."""
    part_expr = f"urgency % {tier_size} div {tier_size // TIERS_PER_PASS} AS part"
    releases = jobs.selectExpr(
        f"urgency div {tier_size} AS tier", "release AS time", part_expr, "1L AS n"
    )
    if range_size:
        # Pre-aggregate, since any number of jobs may share a release time.
        releases = releases.groupBy("tier", "time", "part").agg(F.sum("n").alias("n"))
    events = releases.union(slots.selectExpr("tier", "time", "-1L AS part", "-1L AS n"))
    keys = ["tier"]
    if range_size:
        events = events.withColumn("stretch", expr(f"time div {range_size}"))
        keys = ["tier", "stretch"]

    window = f"PARTITION BY {', '.join(keys)} ORDER BY time, part DESC"
    sums = events.selectExpr(
        "*",
        *_expand_per_boundary(
            f"sum(IF(part < #, n, 0)) OVER ({window} {_CUMULATIVE_FRAME}) AS sum#"
        ),
    )
    mins = sums.selectExpr(
        "*",
        *_expand_per_boundary(f"min(sum#) OVER ({window} {_PRECEDING_FRAME}) AS low#"),
    ).filter("part < 0")
    if range_size:
        mins = mins.join(_preceding_minimums(sums), keys)
    n_new_mins = " + ".join(
        _expand_per_boundary(
            f"int(sum# < least(low#, {'earlier#' if range_size else 0}))"
        )
    )
    return mins.selectExpr(f"tier * {TIERS_PER_PASS} + {n_new_mins} AS tier", "time")


def _preceding_minimums(sums: DataFrame) -> DataFrame:
    """For each time range of a tier, return each running sum's prior minimum, relative to the start of the range."""
    agg_exprs = _expand_per_boundary(
        "sum(IF(part < #, n, 0)) AS total#"
    ) + _expand_per_boundary("min(sum#) AS low#")
    over_preceding = f"OVER (PARTITION BY tier ORDER BY stretch {_PRECEDING_FRAME})"
    range_stats = sums.groupBy("tier", "stretch").agg(*map(expr, agg_exprs))
    offsets = range_stats.selectExpr(
        "*",
        *_expand_per_boundary(f"coalesce(sum(total#) {over_preceding}, 0) AS start#"),
    )
    min_exprs = _expand_per_boundary(
        f"least(min(start# + low#) {over_preceding}, 0) - start# AS earlier#"
    )
    return offsets.selectExpr("tier", "stretch", *min_exprs)
