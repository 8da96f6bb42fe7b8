"""Corpus preparation pipeline: quality filtering, exact and near deduplication, source mixing and tokenisation.

Each stage consumes the previous stage's output. All but the last preserve the input schema, including any extra
columns. Text is never truncated, and an empty input produces an empty output.
Stages that send text to Python workers lower the session's Arrow batch size to bound executor memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from shortlist.llm import (
    corpus,
    exact_copies,
    mixing,
    near_copies,
    quality_classifier,
    queries,
    tokens,
)
from shortlist.llm.numbering import with_stored_position
from shortlist.workspace import new_scratch_folder, scratch_dir_scope, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the trusted documents in ``sf_dir``.

    Rows are scored on text alone, with null treated as empty, so duplicate rows are kept or dropped together.
    """
    corpus.limit_arrow_batch_size(spark)
    return quality_classifier.fit_quality(
        docs, queries.trusted_documents(spark, sf_dir)
    ).accepted(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Ties go to the row that sorts first as a string.

    Null text is treated as empty. A row with a null id is kept only if none of its duplicates has an id.
    """
    corpus.limit_arrow_batch_size(spark)
    return exact_copies.drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near duplicates, which share 80% of their five-word shingles.

    The smallest id is kept, nulls last, and ties go to the row that sorts first as a string. Documents with null
    text or no words are not clustered and are always kept.
    """
    corpus.limit_arrow_batch_size(spark)
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources in order, capping large sources at their target weight.

    Null is treated as a regular source, and each duplicate row gets its own position.
    """
    return mixing.mix(docs, mixing.damped_mixture(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, its token count and the SHA-256 of the decoded text.

    ``position`` is the row's position in the stored mixture, which defines the training order. Every input row,
    including duplicates, produces an output row. Null text produces no ids.
    """
    corpus.limit_arrow_batch_size(spark)
    indexed = with_stored_position(docs, "doc_id", "text")
    vocab_path = tokens.resolve_vocabulary_path(queries.VOCABULARY)
    encoded = tokens.encode(indexed, vocab_path, with_decoded=True, keep=["position"])
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id",
        "ids",
        n_tokens,
        sha2("decoded", 256).alias("decoded_sha256"),
        "position",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet and read by the next. Its temporary tables are deleted when it finishes.
    """
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_dir = new_scratch_folder(spark, name)
        with scratch_dir_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_dir)
    return docs
