"""Tests for commit tables, the dataset store and externally written Parquet files."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from shortlist.functions.names import clean_name
from shortlist.operators.probing import keys_for
from shortlist.plans.serving import replay_folders
from shortlist.sources import commits
from shortlist.sources.commits import INITIAL_LOAD, CommitTable
from shortlist.sources.keyed import KeyedTable
from shortlist.workspace import new_scratch_folder
from tests import sample


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def payloads(spark, **record_names_by_dataset: list[str]):
    """Build a DataFrame with one payload row per record name in each dataset."""
    rows = [
        (dataset, position, sample.START, [{"name": name}])
        for dataset, record_names in record_names_by_dataset.items()
        for position, name in enumerate(record_names)
    ]
    schema = "dataset_name string, row_pos long, written_at timestamp_ntz, data array<map<string,string>>"
    return spark.createDataFrame(rows, schema)


def test_tagged_commits_are_idempotent_and_support_time_travel(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path / "odd [name]*"), "id bigint")
    assert ids(table.read()) == []
    table.append(spark.range(2), "one")
    table.append(spark.range(10, 11), "two")
    table.append(spark.range(99), "one")
    table.replace(spark.range(20, 21), "three")
    table.append(spark.range(30, 31), "four")
    assert [
        ids(table.read(before_tag))
        for before_tag in ("one", "two", "three", "four", "five")
    ] == [*([], [0, 1], [0, 1, 10], [20], [20, 30])]
    assert len(table.superseded_folders()) == 2


def test_long_commit_history_retains_all_tags(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "COMMITS_PER_PARENT", 2)
    table = CommitTable(spark, str(tmp_path), "id bigint")
    tags = [INITIAL_LOAD, *(f"batch-{batch_id}" for batch_id in range(1, 7))]
    for batch_id, tag in enumerate(tags):
        table.append(spark.range(batch_id, batch_id + 1), tag)
    for retried_tag in tags:
        table.append(spark.range(99, 100), retried_tag)
    assert ids(table.read()) == list(range(7))
    assert ids(table.read(before="batch-5")) == list(range(5))
    assert ids(table.read(before="batch-1")) == [0]
    assert len(list(tmp_path.glob("[0-9]*"))) == 4


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(8).filter(assert_true(col("id") < 7).isNull()), "batch"
        )
    assert ids(table.read()) == []
    table.append(spark.range(2), "batch")
    assert ids(table.read()) == [0, 1]


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, v string", "id", compact_after=3
    )
    table.upsert(spark.range(4).withColumn("v", lit("old")))
    table.delete(spark.range(1))
    table.upsert(spark.range(3, 5).withColumn("v", lit("new")), "last")
    assert len(table.log.commits()) == 3
    table.tidy()
    assert len(table.log.commits()) == 1
    assert dict(table.read().collect()) == {1: "old", 2: "old", 3: "new", 4: "new"}
    assert dict(table.read(spark.range(2, 5), before="last").collect()) == {
        2: "old",
        3: "old",
    }


def write_file(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_replay_folders_handles_varied_schemas_and_rejects_invalid_paths(
    spark, tmp_path
):
    root = tmp_path / "root"
    records = [{"name": "low", "rating": 9.5}, {"name": "high", "rating": 10.0}]
    string_records = [
        {key: str(value) for key, value in record.items()} for record in records
    ]
    map_array = pa.array([string_records], pa.list_(pa.map_(pa.string(), pa.string())))
    write_file(root / "structs" / "0.parquet", data=[records])
    write_file(root / "50% a+b" / "0.parquet", data=map_array)
    write_file(
        root / "whole numbers" / "0.parquet", data=[[{"name": "low", "rating": 9}]]
    )
    write_file(
        root / "whole numbers" / "1.parquet", data=[[{"name": "high", "rating": 10}]]
    )
    write_file(root / "no data" / "0.parquet", status=["ERROR"])
    write_file(tmp_path / "outside" / "0.parquet", data=[records])
    (root / "link").mkdir()
    (root / "text.parquet").write_text(
        "This file is made up for the test and isn't Parquet."
    )

    readable_paths = [
        f"{root}/{name}"
        for name in ("structs", "50% a+b", "whole numbers", "whole*/*.parquet")
    ]
    expected_rejects = {
        **{
            f"{root}/{name}": "not_found"
            for name in ("missing", "link", "../outside", "{.,x}{.,x}/outside", "a{b")
        },
        **{f"{root}/{name}": "unreadable" for name in ("no data", "text.parquet")},
        f"{tmp_path}/outside": "not_found",
    }
    paths_df = spark.createDataFrame(
        pa.table({"path": [*readable_paths, *readable_paths, *expected_rejects]})
    )
    results = replay_folders(paths_df, [str(root)], str(tmp_path / "rejects")).collect()
    top_records = [
        [(record.name, record.website) for record in row.best] for row in results
    ]
    assert top_records == [[("high", None), ("low", None)]] * 4
    assert sorted(row.path for row in results) == sorted(readable_paths)
    assert (
        dict(spark.read.parquet(str(tmp_path / "rejects")).collect())
        == expected_rejects
    )


def test_scratch_folders_are_unique_and_under_shared_checkpoint_dir(spark):
    first = new_scratch_folder(spark, "x")
    second = new_scratch_folder(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)
