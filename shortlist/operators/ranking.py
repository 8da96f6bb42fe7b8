"""Flattening and ranking of payload rows: tables with a ``data`` array of records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    collect_list,
    desc,
    desc_nulls_last,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType

from shortlist.functions.records import (
    DEFAULT_TOP_K,
    FIELDS,
    top_rated_records,
    project_business,
    raw_field,
)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered in ``rank_no``.

    Spark limits each key to ``k`` rows per task before the shuffle, so skewed keys are safe.
    """
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank_no") <= k)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key according to ``order_by``, with all its columns."""
    return top_k(df, keys, [desc(column) for column in order_by], 1).drop("rank_no")


def rating_order(*tiebreakers: Column | str) -> list[Column]:
    """Return the sort order for responses: rating descending, nulls last, then ``tiebreakers``."""
    return [
        desc_nulls_last("rating"),
        *(F.col(col) if isinstance(col, str) else col for col in tiebreakers),
    ]


def rating_and_reviews_order() -> list[Column]:
    """Return the sort order for distinct businesses: highest rating, then most reviews, then ``place_link``."""
    return rating_order(desc_nulls_last("review_count"), "place_link")


def get_record_schema(payloads: DataFrame) -> DataType:
    """Return the element type of the ``data`` array."""
    return payloads.schema["data"].dataType.elementType


def explode_records(payloads: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Explode ``data`` into one row per record, with ``record_pos`` and typed ``fields``.

    A null or empty array produces no rows, and a null record produces a row of nulls.
    """
    other_cols = [column for column in payloads.columns if column != "data"]
    records = payloads.select(
        *other_cols, posexplode("data").alias("record_pos", "record")
    )
    return records.select(
        *other_cols,
        "record_pos",
        *project_business(F.col("record"), get_record_schema(payloads), fields)
    )


def with_best(
    payloads: DataFrame, fields: Sequence[str] = FIELDS, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Add ``best``, the ``k`` top-rated records within each payload row."""
    return payloads.withColumn(
        "best", top_rated_records(F.col("data"), get_record_schema(payloads), fields, k)
    )


def explode_best(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode ``best`` into one row per record, with ``keep_cols`` and ``rank_no``."""
    keep_names = df.select(*keep_cols).columns
    records = df.select(*keep_cols, posexplode("best").alias("index", "record"))
    return records.select(
        *keep_names, (F.col("index") + 1).alias("rank_no"), "record.*"
    )


def top_rated(
    payloads: DataFrame,
    keys: Sequence[str],
    row_order: Sequence[str],
    fields: Sequence[str] = FIELDS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` top-rated records per key across all its payload rows; ``row_order`` breaks ties.

    Only the top ``k`` of each payload row can qualify, so the rest are never exploded.
    """
    candidates = with_best(payloads, fields, k).select(
        *keys, *row_order, inline("best")
    )
    return top_k(candidates, keys, rating_order(*row_order, "record_pos"), k)


def top_rated_as_text(
    payloads: DataFrame,
    keys: Sequence[str],
    row_order: Sequence[str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Rank like ``top_rated``, but with string fields and lexicographic rating order, as legacy clients expect."""
    schema = get_record_schema(payloads)
    records = payloads.select(
        *keys, *row_order, posexplode("data").alias("record_pos", "record")
    )
    string_cols = (
        raw_field(F.col("record"), schema, field).cast("string").alias(field)
        for field in FIELDS
    )
    return top_k(
        records.select(*keys, *row_order, "record_pos", *string_cols),
        keys,
        rating_order(*row_order, "record_pos"),
        k,
    )


def collect_ranked(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the output of ``top_rated`` into one ``best`` array per key, sorted by rank."""
    sorted_records = sort_array(
        collect_list(struct("rank_no", struct(*FIELDS).alias("record")))
    )
    return ranked.groupBy(*keys).agg(sorted_records["record"].alias("best"))


def count_records(size: Column | None = None) -> Column:
    """Build the ``n_records`` aggregate: the sum of ``size`` if given, otherwise of the ``data`` array sizes."""
    return coalesce(F.sum(array_size("data") if size is None else size), lit(0)).alias(
        "n_records"
    )


def summarise_payloads(
    payloads: DataFrame,
    key: str,
    row_order: Sequence[str],
    *aggregates: Column,
    size: Column | None = None
) -> DataFrame:
    """Aggregate to one row per key for replays, with ``has_data``, ``n_records``, ``best`` and ``aggregates``.

    ``size`` is a row's record count, or null if it has no ``data``. If given, only the ranking reads the records.
    """
    size = array_size("data") if size is None else size
    totals = payloads.groupBy(key).agg(
        bool_or(size.isNotNull()).alias("has_data"), count_records(size), *aggregates
    )
    top_records = collect_ranked(top_rated(payloads, [key], row_order), [key])
    return totals.join(top_records, key, "left").withColumn(
        "best", coalesce("best", array())
    )
