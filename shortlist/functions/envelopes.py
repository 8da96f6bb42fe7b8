"""Expressions for JSON ingest envelopes, which are parsed once into a variant and then queried by path."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    create_map,
    from_json,
    left,
    lit,
    map_filter,
    regexp_extract_all,
    schema_of_variant,
    size,
    substring,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

# The two top-level keys that identify a JSON object as an envelope.
NAME_KEY = "additional_info"
PAYLOAD_KEY = "api_data"

_NAME_AS_NUMBER = rf'"{NAME_KEY}"\s*:\s*(-?\d[\d.eE+-]*)'


def parse_json_object(text: Column) -> Column:
    """Parse exactly one JSON object into a variant. Any other input returns null or a variant with no keys.

    The parser stops after the first value. Appending a sentinel value forces it to continue and reject any
    trailing content after the object.
    """
    values = from_json(
        concat(lit("["), text, lit(",0]")),
        "array<variant>",
        {"allowSingleQuotes": "false"},
    )
    # Bind the array to a lambda variable so that the JSON is parsed only once.
    single_value = transform(
        array(values), lambda parsed: when(size(parsed) == 2, parsed[0])
    )[0]
    return when(left(text, lit(1)).isin("{", " ", "\t", "\r", "\n"), single_value)


def has_key(document: Column, key: str) -> Column:
    """Check whether a JSON object contains ``key``, even if its value is null."""
    return try_variant_get(document, f"$.{key}", "variant").isNotNull()


def envelope_name(envelope: Column, raw_json: Column) -> Column:
    """Extract the dataset name from an envelope without normalising it.

    Parsing turns the number ``1.50`` into ``1.5``, so numeric names are read from the raw JSON instead.
    """
    name = try_variant_get(envelope, f"$.{NAME_KEY}", "string")
    is_number = (
        json_type(try_variant_get(envelope, f"$.{NAME_KEY}", "variant")) == "number"
    )
    matching_literals = F.filter(
        regexp_extract_all(raw_json, lit(_NAME_AS_NUMBER)),
        lambda literal: literal.try_cast("double") == name.try_cast("double"),
    )
    return coalesce(when(is_number, try_element_at(matching_literals, lit(-1))), name)


def payload_rows(envelope: Column, row_type: str) -> Column:
    """Extract an envelope's payload rows, cast to ``row_type`` (a struct, map or variant type).

    An object yields one row, an array one row per element, and anything else null. Values that can't be
    cast to their target type become null.
    """
    single_row = try_variant_get(envelope, f"$.{PAYLOAD_KEY}", row_type)
    return coalesce(
        try_variant_get(envelope, f"$.{PAYLOAD_KEY}", f"array<{row_type}>"),
        when(is_object_payload(envelope), array(single_row)),
    )


def is_object_payload(envelope: Column) -> Column:
    """Check whether the payload is a single JSON object."""
    return try_variant_get(
        envelope, f"$.{PAYLOAD_KEY}", "struct<data:boolean>"
    ).isNotNull()


def payload_pages(envelope: Column, fields: Sequence[str]) -> Column:
    """Extract each payload row's ``data`` array as structs of strings, or null if the row has none."""
    record_type = ",".join(f"{field}:string" for field in fields)
    return payload_rows(envelope, f"struct<data:array<struct<{record_type}>>>")["data"]


def page_sizes(envelope: Column) -> Column:
    """Return each payload row's record count, or null if the row has no ``data`` array."""
    return transform(
        payload_rows(envelope, "struct<data:array<boolean>>")["data"], array_size
    )


def as_text_columns(payload: Column) -> dict[str, Column]:
    """Split a variant payload row into ``data`` (its records) and ``fields`` (the rest), with values as strings.

    A ``data`` value that is not an array stays in ``fields``.
    """
    row = payload.try_cast("map<string,variant>")
    fields = map_filter(
        row,
        lambda key, value: (key != "data") | value.try_cast("array<boolean>").isNull(),
    )
    return {
        "fields": fields.try_cast("map<string,string>"),
        "data": try_variant_get(payload, "$.data", "array<map<string,string>>"),
    }


def text_records(payload: Column, fields: Sequence[str]) -> Column:
    """Extract a variant payload row's ``data`` array as structs of strings, or null if it has none."""
    return try_variant_get(
        payload,
        "$.data",
        f"array<struct<{','.join(f'{field}:string' for field in fields)}>>",
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_names = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = create_map(
        *(lit(item) for pair in type_names.items() for item in pair)
    )
    return when(
        value.isNotNull(),
        coalesce(
            type_by_prefix[substring(schema_of_variant(value), 1, 4)], lit("number")
        ),
    )
