"""Expressions for business records: field access, numeric parsing and top-k ranking.

Records are string maps in the store and structs elsewhere. These functions take ``record_type``,
the data type of one record, and return the same values for either representation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import DataType, DoubleType, MapType, StructType

# The result fields, in reply order, and the maximum number of records per result.
TEXT_FIELDS = ("name", "full_address", "website", "reviews_link", "type", "place_link")
NUMBER_FIELDS = ("rating", "latitude", "longitude")
FIELDS = TEXT_FIELDS + NUMBER_FIELDS
DEFAULT_TOP_K = 5

VALID_RANGE = {"rating": (1, 5), "latitude": (-90, 90), "longitude": (-180, 180)}
FIELDS_DDL = ", ".join(
    f"{field} {'double' if field in NUMBER_FIELDS else 'string'}" for field in FIELDS
)

# A cast alone would also accept "NaN", "Infinity", "4.5f" and hexadecimal.
_DECIMAL = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def is_valid_rating(rating: Column) -> Column:
    """Check whether a rating is between 1 and 5, inclusive."""
    return rating.between(*VALID_RANGE["rating"])


def _field_type(record_type: DataType, field: str) -> DataType | None:
    if isinstance(record_type, MapType):
        return record_type.valueType
    if isinstance(record_type, StructType) and field in record_type.names:
        return record_type[field].dataType
    return None


def raw_field(record: Column, record_type: DataType, field: str) -> Column:
    """Return a field's raw value, or null if the field is missing from ``record_type``."""
    return (
        lit(None).cast("string")
        if _field_type(record_type, field) is None
        else record[field]
    )


def read_field(record: Column, record_type: DataType, field: str) -> Column:
    """Read a field as a string or a finite double. Fields not in ``FIELDS`` keep their type."""
    value = raw_field(record, record_type, field)
    if field in NUMBER_FIELDS:
        is_double = isinstance(_field_type(record_type, field), DoubleType)
        return (
            finite_or_null(value) if is_double else parse_number(value.cast("string"))
        )
    return value.cast("string") if field in TEXT_FIELDS else value


def project_business(
    record: Column, record_type: DataType, fields: Sequence[str] = FIELDS
) -> list[Column]:
    """Project a record into one typed column per field."""
    return [read_field(record, record_type, field).alias(field) for field in fields]


def top_rated_records(
    data: Column,
    record_type: DataType,
    fields: Sequence[str] = FIELDS,
    k: int = DEFAULT_TOP_K,
) -> Column:
    """Return the top ``k`` records of an array as structs of ``record_pos`` and ``fields``, without a shuffle.

    Records are sorted by rating descending, nulls last, and ties keep their input order. The other fields
    are converted only for the selected records.
    """

    def sort_key(record: Column, position: Column) -> Column:
        rating = read_field(record, record_type, "rating")
        return struct(
            coalesce(-rating, lit(math.inf)).alias("cost"), position.alias("record_pos")
        )

    def project_record(key: Column) -> Column:
        position = key["record_pos"]
        return struct(
            position.alias("record_pos"),
            *project_business(data[position], record_type, fields),
        )

    return transform(
        F.slice(sort_array(transform(data, sort_key)), 1, k), project_record
    )


def as_text_maps(data: Column) -> Column:
    """Convert struct records to string maps, preserving all fields and full numeric precision."""
    return from_json(to_json(data), "array<map<string,string>>")


def records_digest(data: Column, record_type: DataType) -> Column:
    """Compute an order-sensitive SHA-256 digest over the ``FIELDS`` values of an array of records."""

    def normalise_record(record: Column) -> Column:
        # Adding zero normalises -0.0 to 0.0; the two compare equal but serialise differently.
        numbers = (
            read_field(record, record_type, field) + 0.0 for field in NUMBER_FIELDS
        )
        return struct(
            *project_business(record, record_type, TEXT_FIELDS),
            array(*numbers).alias("numbers"),
        )

    return unhex(sha2(to_json(transform(data, normalise_record)), 256))
