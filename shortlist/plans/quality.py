"""Data quality and schema drift reports for the schemaless records."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
)

from shortlist.functions.envelopes import json_type, payload_rows
from shortlist.functions.records import (
    FIELDS,
    NUMBER_FIELDS,
    VALID_RANGE,
    raw_field,
    read_field,
)
from shortlist.functions.text import strip_whitespace
from shortlist.operators.messages import ARRIVAL_ORDER, MESSAGE_ID, deduplicate_messages
from shortlist.operators.ranking import get_record_schema
from shortlist.operators.requests import with_records
from shortlist.sources.tables import Tables

TEN_POINT_SCALE_MAX = 10


def profile_field_quality(payloads: DataFrame) -> DataFrame:
    """Return one row for each of the nine fields, with counts of missing, malformed and out-of-range values."""
    schema = get_record_schema(payloads)
    record = col("record")
    records = payloads.select(explode("data").alias("record")).select(
        *(raw_field(record, schema, field).alias(field) for field in FIELDS),
        *(
            read_field(record, schema, field).alias(f"{field}_number")
            for field in NUMBER_FIELDS
        ),
    )

    def build_field_metrics(field: str) -> Column:
        raw_value = col(field)
        if field in NUMBER_FIELDS:
            number = col(f"{field}_number")
            is_malformed = raw_value.isNotNull() & number.isNull()
            is_out_of_range = ~number.between(*VALID_RANGE[field])
        else:
            is_malformed = strip_whitespace(raw_value) == ""
            is_out_of_range = lit(False)
        return struct(
            lit(field).alias("field"),
            count("*").alias("n_records"),
            count_if(raw_value.isNull()).alias("n_missing"),
            count_if(is_malformed).alias("n_malformed"),
            count_if(is_out_of_range).alias("n_out_of_range"),
        )

    return records.agg(array(*map(build_field_metrics, FIELDS)).alias("fields")).select(
        inline("fields")
    )


def record_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing, malformed and out-of-range values per field in the ingests, the store and the archive.

    A text value is malformed if it is blank, and a numeric value if it is present but not a finite number.
    """
    tables = Tables(spark, tables_dir)
    sources = {
        "ingest": with_records(tables.ingests()),
        "store": tables.stored_payloads(),
        "archive": tables.snapshots(),
    }
    reports = (
        profile_field_quality(payloads).select(lit(name).alias("source"), "*")
        for name, payloads in sources.items()
    )
    return reduce(DataFrame.union, reports)


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the fields and JSON types found in ingested records, and when each was first and last seen.

    A field with multiple types, such as a rating sent as both a number and a string, has one row per type.
    """
    pages = payload_rows(col("envelope"), "struct<data:array<map<string,variant>>>")[
        "data"
    ]
    fields = (
        Tables(spark, tables_dir)
        .ingests()
        .select(*ARRIVAL_ORDER, explode(pages).alias("data"))
        .select(*ARRIVAL_ORDER, explode("data").alias("record"))
        .select(*ARRIVAL_ORDER, explode("record").alias("field", "value"))
    )
    per_message = fields.groupBy(
        *ARRIVAL_ORDER, "field", json_type(col("value")).alias("json_type")
    ).count()
    return per_message.groupBy("field", "json_type").agg(
        F.sum("count").alias("n_records"),
        count("*").alias("n_messages"),
        F.min("appended_at").alias("first_seen"),
        F.max("appended_at").alias("last_seen"),
    )


def rating_scale_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ingests that use a ten-point rating scale, whose businesses would dominate any combined ranking.

    An ingest is flagged if more than half of its ratings are above 5 and none is above 10.
    """
    parsed = with_records(
        Tables(spark, tables_dir).routed_requests().filter("is_valid"), ["rating"]
    )
    schema = get_record_schema(parsed)
    ratings = col("ratings")
    with_ratings = parsed.withColumn(
        "ratings",
        transform("data", lambda record: read_field(record, schema, "rating")),
    )
    rating_stats = with_ratings.select(
        *MESSAGE_ID,
        "dataset_name",
        "client_id",
        size(array_compact(ratings)).alias("n_rated"),
        size(F.filter(ratings, lambda rating: rating > VALID_RANGE["rating"][1])).alias(
            "n_above_five"
        ),
        array_max(ratings).alias("max_rating"),
    )
    return deduplicate_messages(rating_stats).filter(
        f"2 * n_above_five > n_rated AND max_rating <= {TEN_POINT_SCALE_MAX}"
    )
