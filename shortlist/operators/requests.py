"""Routing of request topic messages and extraction of ingest payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    inline,
    isnotnull,
    length,
    posexplode,
    struct,
    when,
)

from shortlist.functions import envelopes
from shortlist.functions.records import FIELDS
from shortlist.functions.text import decode_message
from shortlist.operators.messages import ARRIVAL_ORDER, MESSAGE_ID
from shortlist.operators.ranking import explode_records, last_per_key, with_best

INGEST = "ingest"
REPLAY = "replay"
REJECT = "reject"


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so that downstream filters don't re-evaluate them."""
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Parse each message once and add its routing columns.

    ``route`` is ``reject`` if there is no text, ``ingest`` for an envelope and otherwise ``replay``, with the
    text as ``path``. Ingests get ``envelope``, ``dataset_name``, ``payload_shape``, ``n_rows`` and
    ``n_records``. ``is_valid`` flags ingests that have a name and at least one data array. Their
    ``msg_value`` is set to null, since it duplicates the envelope, but every message keeps its ``n_bytes``.
    Requires the settings applied by ``session.configure_session``.
    """
    text = col("text")
    envelope = col("envelope")
    page_sizes = col("page_sizes")

    parsed = _with_columns_evaluated_once(
        messages.withColumn("text", decode_message(col("msg_value"))),
        envelope=envelopes.parse_json_object(text),
    )
    with_page_sizes = _with_columns_evaluated_once(
        parsed, page_sizes=envelopes.page_sizes(envelope)
    )
    has_payload = page_sizes.isNotNull() | envelopes.has_key(
        envelope, envelopes.PAYLOAD_KEY
    )
    is_envelope = has_payload & envelopes.has_key(envelope, envelopes.NAME_KEY)
    routed = _with_columns_evaluated_once(
        with_page_sizes,
        route=when(is_envelope, INGEST).when(text != "", REPLAY).otherwise(REJECT),
        dataset_name=when(has_payload, envelopes.envelope_name(envelope, text)),
    )

    is_ingest = col("route") == INGEST
    shape = when(envelopes.is_object_payload(envelope), "object").when(
        page_sizes.isNotNull(), "array"
    )
    is_valid = F.expr("dataset_name IS NOT NULL AND array_max(page_sizes) IS NOT NULL")
    return routed.withColumns(
        {
            "path": when(col("route") == REPLAY, text),
            "payload_shape": when(is_ingest, shape.otherwise("other")),
            "n_rows": when(
                is_ingest, F.expr("bigint(coalesce(array_size(page_sizes), 0))")
            ),
            "n_records": when(
                is_ingest,
                F.expr(
                    "coalesce(aggregate(page_sizes, 0L, (sum, size) -> sum + coalesce(size, 0)), 0)"
                ),
            ),
            "is_valid": is_valid,
            "n_bytes": length("msg_value").cast("long"),
            "msg_value": when(~is_valid, col("msg_value")),
        }
    ).drop("text", "page_sizes")


def with_records(requests: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add ``data``: all records of a valid ingest in payload order, as structs of strings."""
    pages = envelopes.payload_pages(col("envelope"), fields)
    return requests.withColumn(
        "data", when(col("is_valid"), flatten(F.filter(pages, isnotnull)))
    )


def with_answer(requests: DataFrame) -> DataFrame:
    """Add ``best``, the top-rated records of a valid ingest. Each message is one row, so no shuffle is needed."""
    return with_best(with_records(requests)).drop("data")


def explode_payload_rows(
    ingests: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Explode ingests into payload rows, with ``row_pos`` and ``data`` as structs of strings."""
    pages = envelopes.payload_pages(col("envelope"), fields)
    return ingests.select(
        *ARRIVAL_ORDER, "dataset_name", posexplode(pages).alias("row_pos", "data")
    )


def explode_ingest_records(
    ingests: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Explode ingests into one row per record, with ``row_pos``, ``record_pos`` and typed ``fields``."""
    return explode_records(explode_payload_rows(ingests, fields), fields)


def get_latest_payloads(ingests: DataFrame) -> DataFrame:
    """Return the full payload of the latest ingest per dataset name, as dataset store rows."""
    return get_all_payloads(
        last_per_key(
            ingests.select(*ARRIVAL_ORDER, "dataset_name", "envelope"),
            ["dataset_name"],
            ARRIVAL_ORDER,
        )
    )


def get_all_payloads(ingests: DataFrame) -> DataFrame:
    """Return the full payload of every ingest as dataset store rows, including each row's text representation."""
    payload_rows = ingests.select(
        "dataset_name",
        col("appended_at").alias("written_at"),
        *(
            col(column).alias(column.replace("msg_", "source_"))
            for column in MESSAGE_ID
        ),
        posexplode(envelopes.payload_rows(col("envelope"), "variant")).alias(
            "row_pos", "payload"
        ),
    )
    return payload_rows.withColumns(envelopes.as_text_columns(col("payload")))
