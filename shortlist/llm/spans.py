"""Two-tier detection of sensitive spans: base spans that are always accepted, and candidates scored on the corpus.

The texts are read once. Each candidate is reduced to one of a bounded number of *patterns* and a few hashed
*features*. A rule fitted to these across all documents then determines which candidates are accepted.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from shortlist.llm import corpus
from shortlist.workspace import materialize

# (kind, start, end, is_base, pattern, features). Offsets are in code points; pattern and features are optional.
Span = tuple[str, int, int, bool, int | None, list[int] | None]

_SPAN = pa.struct(
    {
        "kind": "string",
        "start": "int32",
        "end": "int32",
        "is_base": "bool",
        "pattern": "int32",
    }
    | {"features": pa.list_(pa.int64())}
)
_SPAN_DDL = "struct<kind:string,start:int,end:int,is_base:boolean,pattern:int,features:array<bigint>>"


def scan_texts(docs: DataFrame, scan: Callable[[str], list[Span]]) -> DataFrame:
    """Apply ``scan`` to each document and return a materialized DataFrame of ``doc_id`` and ``spans``."""

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = pa.array(
            [scan(text) for text in corpus.decoded(batch["data"])], pa.list_(_SPAN)
        )
        return pa.record_batch([batch["doc_id"], spans], ["doc_id", "spans"])

    texts = docs.select(col("doc_id").cast("long"), corpus.text_bytes().alias("data"))
    return materialize(
        corpus.map_batches(
            texts, scan_batch, f"doc_id bigint, spans array<{_SPAN_DDL}>"
        ),
        "spans",
    )


def explode_pattern_spans(scanned: DataFrame) -> DataFrame:
    """Return one row per span with a non-null pattern."""
    return scanned.select(inline("spans")).filter("pattern IS NOT NULL")


def filter_accepted_spans(
    scanned: DataFrame, is_accepted: Callable[[Column], Column]
) -> DataFrame:
    """Keep base spans and those matching ``is_accepted``, in order, and drop their pattern and features fields."""
    accepted = F.filter("spans", lambda span: span["is_base"] | is_accepted(span))
    pruned = transform(accepted, lambda span: span.dropFields("pattern", "features"))
    return scanned.select("doc_id", pruned.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[kind]``. Overlapping spans are merged and use the first span's kind."""

    def replace_spans(ordered: Column) -> Column:
        def append(acc: Column, span: Column) -> Column:
            gap = substr(text, acc["end"] + 1, span["start"] - acc["end"])
            segment = when(
                span["start"] >= acc["end"],
                concat(gap, lit("["), span["kind"], lit("]")),
            )
            return struct(
                concat_ws("", acc["text"], segment).alias("text"),
                greatest(acc["end"], span["end"]).alias("end"),
            )

        initial = struct(lit("").alias("text"), lit(0).alias("end"))
        return aggregate(
            ordered,
            initial,
            append,
            lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
        )

    return replace_spans(
        sort_array(transform(spans, lambda x: struct(x["start"], x["end"], x["kind"])))
    )


def summarise_spans(doc_spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each document's base span counts by kind, a SHA-256 of its base spans, and all spans as one string."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    counts = [
        (size(base_spans) - size(array_remove(base_spans["kind"], kind))).cast("long")
        for kind in kinds
    ]
    return doc_spans.select(
        "doc_id",
        *(count.alias(f"n_{kind}") for kind, count in zip(kinds, counts)),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
