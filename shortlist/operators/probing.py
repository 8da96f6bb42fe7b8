"""Existence checks of dataset names against a listing: a table with an ``object_key`` column."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    length,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from shortlist.functions.names import (
    SUFFIX,
    clean_name,
    folder_key,
    names_matching,
    object_key,
)
from shortlist.functions.replies import classify_status
from shortlist.functions.text import decode_message
from shortlist.operators.joins import prefilter_by_keys, skew_join
from shortlist.operators.messages import MESSAGE_ID, deduplicate_messages

MAX_PREFIX_FILTERS = 50


def with_clean_name(probes: DataFrame, where: Column | None = None) -> DataFrame:
    """Add each probe's decoded ``text`` and its ``clean_name``, which is null if there is no text.

    If the input mixes both topics, ``where`` identifies the probes; other rows get nulls.
    """
    text = decode_message(col("msg_value"))
    decoded = probes.withColumn("text", text if where is None else when(where, text))
    return decoded.withColumn("clean_name", clean_name(col("text")))


def select_named_probes(probes: DataFrame) -> DataFrame:
    """Return the deduplicated, non-empty probes with ``clean_name`` added."""
    return with_clean_name(deduplicate_messages(probes.filter(length("msg_value") > 0)))


def explode_key_names(listing: DataFrame) -> DataFrame:
    """Explode each ``object_key`` into one row per ``clean_name`` that matches it."""
    return listing.select(
        "object_key", explode(names_matching(col("object_key"))).alias("clean_name")
    )


def get_listed_names(listing: DataFrame) -> DataFrame:
    """Return the distinct clean names for which a probe would report ``exists``."""
    return explode_key_names(listing).select("clean_name").distinct()


def keys_for(listing: DataFrame, probes: DataFrame) -> DataFrame:
    """Prefilter the listing at scan time if ``probes`` request few names, without changing their results.

    Very few names are pushed down as prefix filters, which lets a listing sorted by key skip all other pages. Otherwise
    only stem hashes are compared: a key and any probed prefix of it are identical up to the first ``.parquet``.
    """
    probe_keys = probes.select(object_key(col("clean_name")).alias("object_key"))
    prefixes = probe_keys.dropna().distinct().take(MAX_PREFIX_FILTERS + 1)
    if len(prefixes) <= MAX_PREFIX_FILTERS:
        predicates = (col("object_key").startswith(prefix) for (prefix,) in prefixes)
        return listing.select("object_key").filter(reduce(or_, predicates, lit(False)))
    stem = f"substring_index(object_key, '{SUFFIX}', 1)"
    return prefilter_by_keys(
        listing.select("object_key"),
        f"xxhash64({stem})",
        probe_keys.selectExpr(f"{stem} AS stem"),
    )


def get_ingested_names(ingests: DataFrame) -> DataFrame:
    """Return the clean names created by valid ingests, with the earliest ingest time as ``stored_since``."""
    names = explode(names_matching(folder_key(col("dataset_name")))).alias("clean_name")
    return (
        ingests.select(names, "appended_at")
        .groupBy("clean_name")
        .agg(F.min("appended_at").alias("stored_since"))
    )


def with_is_listed(
    df: DataFrame, listing: DataFrame, spread_by: Sequence[str] = MESSAGE_ID
) -> DataFrame:
    """Add ``is_listed``: whether any key in the listing starts with the object key of the row's ``clean_name``."""
    listed_names = get_listed_names(listing).withColumn("is_listed", lit(True))
    joined = skew_join(df, listed_names, ["clean_name"], "left", spread_by=spread_by)
    return joined.withColumn("is_listed", col("is_listed").isNotNull())


def with_live_status(
    probes: DataFrame, listing: DataFrame, ingested_names: DataFrame
) -> DataFrame:
    """Add ``is_hit`` and ``stored_since`` using a point-in-time lookup of each probe.

    A probe hits if its name is in the listing or was ingested strictly earlier (see ``get_ingested_names``).
    ``stored_since`` is null on a miss and for names in the initial listing.
    """
    stored_names = (
        explode_key_names(listing)
        .select("clean_name")
        .unionByName(ingested_names, allowMissingColumns=True)
        .groupBy("clean_name")
        .agg(
            bool_or(col("stored_since").isNull()).alias("is_listed"),
            F.min("stored_since").alias("since"),
        )
    )
    stored_since = when(
        ~col("is_listed") & (col("since") < col("appended_at")), col("since")
    )
    return (
        skew_join(probes, stored_names, ["clean_name"], "left", spread_by=MESSAGE_ID)
        .withColumn("stored_since", stored_since)
        .withColumn(
            "is_hit",
            col("is_listed").eqNullSafe(True) | col("stored_since").isNotNull(),
        )
        .drop("is_listed", "since")
    )


def with_file_status(
    df: DataFrame,
    name_col: Column | str,
    listing: DataFrame,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``file_status`` (``exists`` or ``not exist``) to any table of dataset names.

    All other columns are preserved. The ``spread_by`` columns salt the join and should vary across the rows of a
    skewed name; the default is a hash of the whole row.
    """
    raw_name = col(name_col) if isinstance(name_col, str) else name_col
    salt_hash = xxhash64(*spread_by) if spread_by else xxhash64(to_json(struct("*")))
    packed = df.select(
        struct("*").alias("row"),
        clean_name(raw_name).alias("clean_name"),
        salt_hash.alias("spread"),
    )
    status = classify_status(col("clean_name"), col("is_listed"), lit(None))
    classified = with_is_listed(packed, listing, ["spread"]).select(
        status.alias("_status"), "row.*"
    )
    return classified.withColumn("file_status", col("_status")).drop("_status")
