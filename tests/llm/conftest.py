import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# Input columns that collide with the operators' intermediate and output column names. They must not affect results.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "row",
    "rows",
    "data",
    "bucket",
    "count",
    "score",
    "kept",
    "slot",
    "words",
    "digest",
    "rank",
)


@pytest.fixture(scope="session")
def table(spark):
    """Factory that builds a DataFrame from (doc_id, text[, source[, lang]]) tuples and adds the conflicting columns."""

    def make_table(rows: list[tuple], n_partitions: int = 2):
        column_types = {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "lang": pa.string(),
        }
        padded_rows = [(*row, None, None) for row in rows]
        columns = {
            name: pa.array([row[k] for row in padded_rows], dtype)
            for k, (name, dtype) in enumerate(column_types.items())
        }
        columns |= {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        }
        return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)

    return make_table


@pytest.fixture(scope="session")
def generated_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def generated(generated_dir) -> list[tuple[int, str]]:
    """The generated documents as (doc_id, text) pairs."""
    documents = pq.read_table(f"{generated_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture(scope="session")
def quality(generated_dir) -> dict[int, int]:
    """Quality labels for the generated documents, keyed by document ID."""
    labels = pq.read_table(f"{generated_dir}/labels.parquet")
    return dict(zip(labels["doc_id"].to_pylist(), labels["quality"].to_pylist()))


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
