"""Expressions for building and parsing the services' reply messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    from_json,
    struct,
    to_json,
    transform,
    when,
)

from shortlist.functions.envelopes import NAME_KEY, PAYLOAD_KEY
from shortlist.functions.records import FIELDS, FIELDS_DDL

# Protocol strings that clients depend on: the probe statuses, the store's error code for a missing key,
# and the keys and message template of a replay reply.
EXISTS = "exists"
NOT_EXIST = "not exist"
ERROR = "error"
NOT_FOUND_CODE = "404"
REPLAY_INFO_KEY = "processed_info"
REPLAY_ROWS_KEY = "processed_data"
REPLAY_INFO = "Data from %s processed successfully"

_OMIT_NULLS = {"ignoreNullFields": "true"}


def row_to_json(record: Column) -> Column:
    """Serialise a record's ``FIELDS`` to a JSON object, omitting nulls."""
    return to_json(
        struct(*(record[field].alias(field) for field in FIELDS)), _OMIT_NULLS
    )


def records_to_json(records: Column) -> Column:
    """Serialise records to the reply format: an array of strings, each containing one JSON object."""
    return transform(records, row_to_json)


def ingest_response(name: Column, rows: Column) -> Column:
    """Build the JSON reply to an ingest request."""
    return to_json(struct(rows.alias(PAYLOAD_KEY), name.alias(NAME_KEY)))


def replay_response(path: Column, rows: Column) -> Column:
    """Build the JSON reply to a replay request."""
    info = format_string(REPLAY_INFO, path)
    return to_json(struct(info.alias(REPLAY_INFO_KEY), rows.alias(REPLAY_ROWS_KEY)))


def parse_reply_records(reply: Column) -> Column:
    """Parse the records from an ingest or replay reply, as a client would."""
    parsed = from_json(
        reply, f"{PAYLOAD_KEY} array<string>, {REPLAY_ROWS_KEY} array<string>"
    )
    rows = coalesce(parsed[PAYLOAD_KEY], parsed[REPLAY_ROWS_KEY])
    return transform(rows, lambda row: from_json(row, FIELDS_DDL))


def failure_status(error_code: Column) -> Column:
    """Map a failed lookup's error code to a probe status. Timeouts have no error code."""
    return when(error_code == NOT_FOUND_CODE, NOT_EXIST).otherwise(ERROR)


def classify_status(name: Column, is_stored: Column, error_status: Column) -> Column:
    """Derive a probe's status from its normalised name, the lookup result and any ``failure_status``."""
    return (
        when(name.isNull(), NOT_EXIST)
        .when(error_status.isNotNull(), error_status)
        .when(is_stored, EXISTS)
        .otherwise(NOT_EXIST)
    )


def message_key(partition: Column, offset: Column) -> Column:
    """Build a reply's key: the ``PARTITION:OFFSET`` of the request message."""
    return concat_ws(":", partition, offset)
