"""Compute start offsets for consecutive row ranges, to convert per-range row numbers into global ones."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    shiftright,
    struct,
    xxhash64,
)

from shortlist.operators.joins import broadcast_if_small
from shortlist.operators.ordered import Ordering
from shortlist.workspace import materialize


def with_offsets(counts: DataFrame, keys: Sequence[str], range_col: str) -> DataFrame:
    """Replace ``count`` with ``offset``, its exclusive prefix sum partitioned by ``keys`` and ordered by ``range_col``."""
    ordering = Ordering(keys, [range_col], shiftright(range_col, 10))
    running_totals = ordering.with_running_sum(counts, "offset", col("count"))
    return running_totals.select(
        *keys, range_col, (col("offset") - col("count")).alias("offset")
    )


def with_stored_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a Parquet table and add each row's zero-based ``position`` in write order.

    Spark numbers a sorted table's part files in order but may read them in any order. If ``df`` isn't read directly
    from files, it has no write order and ``position`` is null.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.select(*columns, lit(None).cast("long").alias("position"))
    rows = df.select(
        struct(*columns), metadata["file_name"], metadata["row_index"]
    ).toDF("row", "name", "k")
    part_number = coalesce(
        regexp_extract("name", r"^part-(\d+)", 1).try_cast("long"), lit(0)
    )
    files = rows.groupBy("name").count().withColumn("number", part_number)
    files = Ordering([], ["number", "name"], shiftright("number", 10)).with_running_sum(
        files, "end", col("count")
    )
    offsets = materialize(
        files.selectExpr("xxhash64(name) AS file", "end - count AS offset"),
        "file-offsets",
    )
    joined = rows.withColumn("file", xxhash64("name")).join(
        broadcast_if_small(offsets), "file"
    )
    return joined.selectExpr("row.*", "offset + k AS position")
