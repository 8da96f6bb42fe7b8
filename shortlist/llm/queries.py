"""Jobs that run each corpus operator on a directory of tables with standard settings.

The operators return texts, spans, ids and files; these jobs reduce them to counts and digests for easy comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
)

from shortlist.llm import (
    corpus,
    exact_copies,
    merkle,
    mixing,
    near_copies,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    sharding,
    tokens,
)
from shortlist.llm.prefix_trie import PrefixTrie
from shortlist.llm.spans import summarise_spans
from shortlist.llm.vector_search import BitSlicedIndex
from shortlist.workspace import new_scratch_folder

VOCABULARY = "word_bpe_49k.json"

# DuckDB reference query for ``exact_copy_groups``.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# Reference query for ``nearest_vectors``, assuming all vectors have the same dimension.
NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.components, v.components)::BIGINT AS score
    FROM quantised q JOIN quantised v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
)
QUALIFY rank <= 10
"""


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are reserved for evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ids of positively labelled documents outside the holdout set."""
    return (
        corpus.read_labels(spark, tables_dir)
        .filter((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained only on positive and unlabelled examples."""
    docs = corpus.read_documents(spark, tables_dir)
    scored = quality_classifier.fit_quality(
        docs, trusted_documents(spark, tables_dir)
    ).score(docs)
    predicted = (col("score") >= quality_classifier.ACCEPT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 100 bytes or more that occurred earlier, and report removal statistics per document."""
    cleaned = repeated_passages.remove_repeated_passages(
        corpus.read_documents(spark, tables_dir)
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% word-bigram similarity, and keep the first of each group."""
    similarity = near_copies.SimilarityConfig(shingle_words=2)
    return near_copies.find_near_duplicates(
        corpus.read_documents(spark, tables_dir), similarity
    ).drop("text_hash")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the credentials in each document."""
    return summarise_spans(
        secret_scan.find_secrets(corpus.read_documents(spark, tables_dir)),
        secret_scan.BASE_KINDS,
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a position in an evenly interleaved mixture that downweights large sources."""
    docs = corpus.read_documents(spark, tables_dir).select("doc_id", "source")
    return mixing.interleave(docs, mixing.damped_mixture(docs))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the personal data (PII) in each document."""
    pii_spans = personal_data.find_personal_data(
        corpus.read_documents(spark, tables_dir)
    )
    return summarise_spans(pii_spans, personal_data.BASE_KINDS)


def token_digests(
    spark: SparkSession, tables_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded text."""
    docs = corpus.read_documents(spark, tables_dir)
    encoded = tokens.encode(
        docs,
        vocabulary or tokens.resolve_vocabulary_path(VOCABULARY),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with identical texts, and keep the last of each group."""
    groups = exact_copies.find_duplicates(corpus.read_documents(spark, tables_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute quality metrics and flag texts that are too short, repetitive or atypical for their language."""
    docs = corpus.read_documents(spark, tables_dir)
    evaluated = quality_rules.apply_rules(docs, quality_rules.language_references(docs))
    return evaluated.drop("text", "lang", "source", "n_chars")


def shuffled_shards(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Shuffle documents into eight shards with equal row counts under ``folder``, and return the shard assignments."""
    written = sharding.write_shards(
        corpus.read_documents(spark, tables_dir),
        folder or new_scratch_folder(spark, "shards"),
    )
    return written.select(
        "doc_id",
        (length(corpus.text_bytes()).cast("long") + 1).alias("size"),
        crc32(corpus.text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return trie nodes keyed by smallest member and depth, with a digest of the conversations ending at each node."""
    nodes = trie.nodes.join(trie.end_digests(), "node", "left").drop("node", "parent")
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def manifest_report(manifest: DataFrame) -> DataFrame:
    """Return the manifest with each Merkle proof replaced by a digest."""
    proof = sha2(merkle.proof_siblings(col("proof")), 256).alias("proof_sha256")
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for each vector whose id is a multiple of 100."""
    vectors = corpus.read_embeddings(spark, tables_dir)
    return BitSlicedIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0)
    )
