"""Window functions for skewed keys with too many rows for a single task.

A regular window sends all rows of a key to one task. Here each key's rows are split into range buckets of similar
size. Windows run within each bucket, and only the first and last row of each are combined across buckets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    to_json,
    unix_micros,
    when,
)

from shortlist.functions.times import time_slot, to_timestamp
from shortlist.workspace import materialize

# Time range buckets per shuffle partition. The total is capped to keep the list of boundaries short.
RANGE_BUCKETS_PER_TASK = 8
MAX_RANGE_BUCKETS = 8_192

_HELPER_COLUMNS = ("_stretch", "_value", "_is_first", "_is_last", "_carry")


def time_range_bucket(df: DataFrame, time_col: str) -> Column:
    """Return a bucket index that increases with ``time_col`` and splits ``df`` about evenly. Reads only that column."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(RANGE_BUCKETS_PER_TASK * n_partitions, MAX_RANGE_BUCKETS)
    micros = unix_micros(to_timestamp(col(time_col)))
    probabilities = from_json(
        lit(str([k / n_buckets for k in range(1, n_buckets)])), "array<double>"
    )
    quantiles = df.select(
        to_json(percentile_approx(micros, probabilities, 10 * n_buckets))
    ).first()[0]
    boundaries = from_json(lit(quantiles or "[]"), "array<bigint>")
    # Binary search for the number of boundaries before the timestamp.
    steps = lit([1 << bit for bit in reversed(range(n_buckets.bit_length()))])
    return F.aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundaries, acc + step - 1) < micros, acc + step
        ).otherwise(acc),
    )


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order``, which must have no ties within a key.

    ``stretch`` is the range bucket. It must be non-null, and each bucket's rows must be contiguous in that order.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    stretch: Column

    @classmethod
    def by_time(
        cls, keys: Sequence[str], order: Sequence[str], df: DataFrame
    ) -> "Ordering":
        """Create an ordering bucketed by the quantiles in ``df`` of timestamp ``order[0]``, to suit any time span."""
        return cls(keys, order, time_range_bucket(df, order[0]))

    def with_neighbours(self, df: DataFrame, value: Column) -> DataFrame:
        """Add ``previous`` and ``next``: the lag and lead of ``value``, null where the key has no such row."""
        bucket_window = self._inside()
        boundary_window = self._across()
        bucketed = self._marked(df, value).withColumns(
            {
                "previous": lag("_value").over(bucket_window),
                "next": lead("_value").over(bucket_window),
            }
        )
        return bucketed.withColumns(
            {
                "previous": when(
                    col("_is_first"), lag("_value").over(boundary_window)
                ).otherwise(col("previous")),
                "next": when(
                    col("_is_last"), lead("_value").over(boundary_window)
                ).otherwise(col("next")),
            }
        ).drop(*_HELPER_COLUMNS)

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of ``value`` per key, including the current row. ``value`` must be non-null."""
        return self._running(
            df,
            output_col,
            value,
            F.sum,
            lambda carry, local: coalesce(carry + local, local),
        )

    def with_latest(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Forward-fill ``value`` per key: add the last non-null value up to and including the current row."""
        return self._running(
            df,
            output_col,
            value,
            lambda column: last(column, True),
            lambda carry, local: coalesce(local, carry),
        )

    def _running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        running_window = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carry_window = self._across().rowsBetween(Window.unboundedPreceding, -1)
        bucket_total = when(col("_is_last"), col(output_col))
        return (
            self._marked(df, value)
            .withColumn(output_col, aggregate(col("_value")).over(running_window))
            .withColumn(
                "_carry",
                when(col("_is_first"), aggregate(bucket_total).over(carry_window)),
            )
            .withColumn(
                output_col,
                combine(first("_carry").over(running_window), col(output_col)),
            )
            .drop(*_HELPER_COLUMNS)
        )

    def _marked(self, df: DataFrame, value: Column) -> DataFrame:
        bucket_window = self._inside()
        return df.withColumns({"_stretch": self.stretch, "_value": value}).withColumns(
            {
                "_is_first": lag("_stretch").over(bucket_window).isNull(),
                "_is_last": lead("_stretch").over(bucket_window).isNull(),
            }
        )

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_stretch").orderBy(*self.order)

    def _across(self) -> WindowSpec:
        """Return a window with a key's bucket boundary rows in one partition; other rows stay partitioned by bucket."""
        return Window.partitionBy(
            *self.keys, expr("IF(_is_first OR _is_last, NULL, _stretch)")
        ).orderBy(*self.order)


def with_global_row_number(
    df: DataFrame, output_col: str, order: Sequence[Column]
) -> DataFrame:
    """Number all rows from 1 by ``order``, which must have no ties, without a single-partition sort.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of the preceding
    partitions. Range boundaries are sampled, so the partitions are materialized rather than computed twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        "ranges",
    )
    # One row per shuffle partition, regardless of data size.
    offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("n_rows"), F.max("_id").alias("last_id"))
        .select(
            "_range",
            (F.sum("n_rows").over(Window.orderBy("_range")) - col("last_id")).alias(
                "_shift"
            ),
        )
    )
    numbered = partitioned.join(broadcast(offsets), "_range").withColumn(
        output_col, col("_id") + col("_shift")
    )
    return numbered.drop("_range", "_id", "_shift")


def sessionise_slots(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Split each key's rows into sessions wherever consecutive rows are more than ``gap`` apart.

    Rows in the same ``time_slot`` of width ``gap`` always share a session, so they are pre-aggregated
    and the window processes one row per slot, even for hot keys. Returns ``keys``, ``slot``, ``first_at``,
    ``last_at``, the ``aggregates`` and ``started_at``, the start of the slot's session.
    """
    slots = df.groupBy(*keys, time_slot(col(time_col), gap).alias("slot")).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *aggregates
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    is_same_session = col("first_at") <= lag("last_at").over(window) + lit(gap)
    return slots.withColumn(
        "started_at", when(is_same_session, None).otherwise(col("first_at"))
    ).withColumn("started_at", F.max("started_at").over(window))
