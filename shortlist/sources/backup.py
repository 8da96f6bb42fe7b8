"""Back up and restore a dataset store as UTF-8 JSON Lines, with one ingest envelope per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    from_json,
    inline,
    left,
    lit,
    posexplode,
    regexp_count,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
)

from shortlist.functions.envelopes import NAME_KEY, PAYLOAD_KEY
from shortlist.functions.times import to_clock_time
from shortlist.operators.ranking import count_records
from shortlist.sources.files import escape_glob
from shortlist.sources.store import DatasetStore
from shortlist.workspace import materialize


def export_envelopes(store: DatasetStore, path: str) -> DataFrame:
    """Write one envelope per dataset to a new folder, preserving JSON types and nesting.

    Returns each ``dataset_name`` with its ``envelope``, ``n_rows``, ``n_records`` and counts of numeric and string
    ratings. Rows are serialized before the shuffle and then concatenated per dataset, since each envelope is a
    single value, limited to 2 GB.
    """
    ratings = try_variant_get("payload", "$.data", "array<struct<rating:variant>>")[
        "rating"
    ]
    # The first character of a JSON value identifies its type.
    first_chars = array_join(
        transform(ratings, lambda rating: left(to_json(rating), lit(1))), ""
    )
    row_json = coalesce(to_json("payload"), lit("null")).alias("text")
    serialized_df = store.payloads().select(
        "dataset_name", "row_pos", "size", row_json, first_chars.alias("initials")
    )

    ordered_rows_json = array_join(
        sort_array(collect_list(struct("row_pos", "text")))["text"], ","
    )
    name_json = to_json(col("dataset_name").cast("variant"))
    envelope = concat(
        lit(f'{{"{NAME_KEY}":'),
        name_json,
        lit(f',"{PAYLOAD_KEY}":['),
        ordered_rows_json,
        lit("]}"),
    )
    rating_type_counts = (
        coalesce(F.sum(regexp_count("initials", lit(pattern))), lit(0)).alias(
            f"n_{json_type}_ratings"
        )
        for json_type, pattern in (("number", "[-0-9]"), ("string", '"'))
    )
    # Repartition first so scan tasks don't buffer JSON strings for partial aggregation.
    rows_by_dataset = serialized_df.repartition("dataset_name").groupBy("dataset_name")
    count_cols = count("*").alias("n_rows"), count_records(col("size"))
    envelopes_df = materialize(
        rows_by_dataset.agg(
            envelope.alias("envelope"), *count_cols, *rating_type_counts
        ),
        "envelopes",
    )
    envelopes_df.select("envelope").write.text(path)
    return envelopes_df


def restore_envelopes(spark: SparkSession, path: str, store: DatasetStore) -> None:
    """Restore all exported datasets, including those with no records. A malformed line fails the whole restore."""
    lines_df = spark.read.text(escape_glob(path))
    written_at = to_clock_time(col("_metadata.file_modification_time")).alias(
        "written_at"
    )
    # Parse each row into a separate variant, since a whole envelope may exceed the variant size limit.
    envelope = from_json(
        "value",
        f"{NAME_KEY} string, {PAYLOAD_KEY} array<variant>",
        {"mode": "FAILFAST"},
    )
    parsed_df = lines_df.select(
        written_at, inline(array(envelope)).alias("dataset_name", "rows")
    )
    store.put(
        parsed_df.select(
            "dataset_name", "written_at", posexplode("rows").alias("row_pos", "payload")
        )
    )
