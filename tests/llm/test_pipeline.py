import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, rpad

import corpus_pipeline
from shortlist.llm import corpus, mixing
from shortlist.workspace import materialize
from tests.llm import brute_force
from tests.llm.prose import generate_prose


def test_each_stage_processes_previous_stage_output(spark, generated_dir, quality):
    docs_df, stage_outputs = corpus.read_documents(spark, generated_dir), []
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, generated_dir), name)
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
    filtered, exact_deduped, near_deduped, mixed, encoded = stage_outputs

    assert sum(
        (doc_id in filtered) == bool(label) for doc_id, label in quality.items()
    ) >= 0.97 * len(quality)
    assert set(exact_deduped) == set(
        {row.text: doc_id for doc_id, row in sorted(filtered.items())}.values()
    )
    assert set(near_deduped) == set(
        brute_force.find_connected_components(
            [(k, row.text) for k, row in exact_deduped.items()], 5
        ).values()
    )
    assert (
        len(filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(mixed)
        > 0.85 * len(near_deduped)
    )
    assert set(encoded) == set(mixed) and all(
        row.n_tokens == len(row.ids) > 0 for row in encoded.values()
    )


def test_pipeline_handles_edge_case_rows_without_labels(spark, tmp_path):
    rows = [
        (1, generate_prose(1), "a"),
        (1, generate_prose(1), "a"),
        (2, None, None),
        (3, "", "a"),
        (None, generate_prose(2, 30_000), None),
    ]
    ids, texts, sources = zip(*rows)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "source": sources}),
        tmp_path / "documents.parquet",
    )
    empty_array = pa.array([], pa.int64())
    pq.write_table(
        pa.table({"doc_id": empty_array, "quality": empty_array}),
        tmp_path / "labels.parquet",
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {1, None}


def test_tokenization_preserves_mixture_order(spark, table, generated_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (k, generate_prose(k, 20_000 if k % 100 == 7 else 10 + k % 50), "abcab"[k % 5])
        for k in range(300)
    ]
    docs_df = session.createDataFrame(table(rows).toArrow())
    mixed_df = materialize(
        corpus_pipeline.mix_sources(session, docs_df, generated_dir), "mixed"
    )
    encoded_df = corpus_pipeline.encode_tokens(session, mixed_df, generated_dir)
    expected_df = mixing.interleave(docs_df, mixing.damped_mixture(docs_df)).filter(
        "in_mixture"
    )
    assert (
        len(mixed_df.inputFiles()) > 1
        and not mixed_df.filter("length(text) > 65536").isEmpty()
    )
    assert dict(encoded_df.select("doc_id", "position").collect()) == dict(
        expected_df.select("doc_id", "position").collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_column_name_collisions_and_empty_input(
    spark, table, generated_dir, generated, name, stage
):
    docs_df = table(
        [(doc_id, text, "a", "en") for doc_id, text in generated[:200]]
    ).withColumn("position", lit("extra"))
    result_df = stage(spark, docs_df, generated_dir)
    empty_result_df = stage(spark, materialize(docs_df.limit(0), name), generated_dir)
    assert (
        result_df.count() > 100
        and empty_result_df.isEmpty()
        and empty_result_df.dtypes == result_df.dtypes
    )
    if name != corpus_pipeline.STAGES[-1][0]:
        assert (
            result_df.columns == docs_df.columns
            and result_df.exceptAll(docs_df).isEmpty()
        )


def test_arrow_batch_size_is_bounded(spark):
    session, text_bytes = spark.newSession(), 100_000
    corpus.limit_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).select(
        rpad(col("id").cast("string"), text_bytes, "x")
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    batch_sizes = [row.n for row in batch_sizes_df.collect()]
    assert (
        sum(batch_sizes) == 200
        and max(batch_sizes) <= corpus.BATCH_BYTES // text_bytes + 1
    )
