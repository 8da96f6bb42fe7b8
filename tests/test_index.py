"""Lookup and update costs of hash-partitioned tables scale with the number of keys, not with table size."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.readwriter import DataFrameWriter

from shortlist.sources import keyed
from shortlist.sources.keyed import KeyedTable
from shortlist.sources.listing import IndexedListing
from shortlist.streaming.probing import probe_service
from tests import sample
from tests.test_state import inject_commit_failure


def get_scanned_partition_files(df) -> list[Path]:
    return [
        Path(file.removeprefix("file://"))
        for file in df.inputFiles()
        if "/partitions/" in file
    ]


def get_stored_partition_files(root: Path) -> set[Path]:
    return set(root.glob("partitions/*/part=*/*.parquet"))


def test_lookup_bytes_scanned_plateau_as_table_grows(spark, tmp_path):
    keys_df = spark.range(10_000).select((col("id") % 20 * 7).alias("id"))
    n_bytes = []
    for n_rows in (1_600, 12_800, 51_200):
        table = KeyedTable(
            spark,
            str(tmp_path / str(n_rows)),
            "id bigint",
            "id",
            rows_per_partition=100,
        )
        table.load(spark.range(n_rows))
        result_df = table.read(keys_df)
        assert result_df.count() == 20 >= len(get_scanned_partition_files(result_df))
        n_bytes.append(
            sum(file.stat().st_size for file in get_scanned_partition_files(result_df))
        )
    assert n_bytes[2] < 1.15 * n_bytes[1] and n_bytes[2] < 2.5 * n_bytes[0]


def test_scanned_partition_count_is_bounded_by_distinct_key_count(
    spark, tmp_path, monkeypatch
):
    """These tables have up to a million partitions, so only their partition metadata is written."""
    n_scanned = []
    original_write = DataFrameWriter.parquet

    def write_metadata_only(writer, path: str, **options) -> None:
        if "/partitions/" not in path:
            original_write(writer, path, **options)

    def record_partition_count(table, directory):
        n_scanned.append(directory.count())
        return table._scan_updates([])

    monkeypatch.setattr(DataFrameWriter, "parquet", write_metadata_only)
    monkeypatch.setattr(KeyedTable, "_scan", record_partition_count)
    for n_partitions in (2**14, 2**17, 2**20):
        table = KeyedTable(
            spark,
            str(tmp_path / str(n_partitions)),
            "id bigint",
            "id",
            rows_per_partition=1,
        )
        table.load(spark.range(n_partitions))
        table.read(spark.range(10_000))
    assert 7_000 < n_scanned[0] < 9_500 < n_scanned[1] < n_scanned[2] <= 10_000


def test_lookup_with_many_distinct_keys_prunes_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint", "id", rows_per_partition=2_000
    )
    table.load(spark.range(128_000))
    keys_df = spark.range(200_000).filter(
        "shiftrightunsigned(xxhash64(id), 58) % 16 = 3"
    )
    result_df = table.read(keys_df)
    assert (
        keys_df.count() > 10_000
        and result_df.count() == keys_df.filter("id < 128000").count()
    )
    assert (
        len(get_scanned_partition_files(result_df)) == 4
        and len(get_stored_partition_files(tmp_path)) == 64
    )


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, v string", "id", rows_per_partition=50
    )
    table.load(spark.range(2_000).withColumn("v", lit("old")))
    initial_files = get_stored_partition_files(tmp_path)

    reopened = KeyedTable(
        spark, str(tmp_path), "id bigint, v string", "id", rows_per_partition=50
    )
    reopened.upsert(spark.range(2).withColumn("v", lit("new")))
    reopened.delete(spark.range(2, 3))
    reopened.compact()
    active_files = set(get_scanned_partition_files(reopened.read()))
    assert (
        len(initial_files) == len(active_files) == 64
        and len(get_stored_partition_files(tmp_path) - initial_files) == 3
    )
    assert dict(reopened.read(spark.range(4)).collect()) == {
        0: "new",
        1: "new",
        3: "old",
    }
    reported_dirs = {
        Path(folder) for folder in reopened.release() if "/partitions/" in folder
    }
    assert reported_dirs == {
        file.parent for file in initial_files - active_files
    } and initial_files <= get_stored_partition_files(tmp_path)


def test_growing_table_splits_partitions_and_deletes_stale_files(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, v bigint",
        "id",
        compact_after=2,
        rows_per_partition=20,
    )
    rng, expected = random.Random(0), {}
    for step, n_keys in enumerate((30, 10, 400)):
        updates = dict.fromkeys(rng.sample(range(500), n_keys), step)
        table.upsert(
            spark.createDataFrame(
                pa.table({"id": list(updates), "v": list(updates.values())})
            )
        )
        expected |= updates
        deleted_keys = rng.sample(sorted(expected), 5)
        table.delete(
            spark.createDataFrame(pa.table({"id": deleted_keys})), f"batch-{step}"
        )
        table.tidy(f"batch-{step}")
        assert (
            dict(table.read(spark.range(500), before=f"batch-{step}").collect())
            == expected
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        }
    assert dict(table.read().collect()) == expected and table.release() == []
    assert get_stored_partition_files(tmp_path) == set(
        get_scanned_partition_files(table.read())
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in get_stored_partition_files(tmp_path)
        )
        <= 30
    )


def test_skewed_key_prefix_does_not_trigger_repeated_splits(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint",
        "id",
        rows_per_partition=20,
        stem="least(id, 100)",
    )
    table.load(spark.range(400))
    n_partitions = []
    for new_id in range(400, 403):
        table.upsert(spark.range(new_id, new_id + 1))
        table.compact()
        n_partitions.append(len(get_scanned_partition_files(table.read())))
    assert n_partitions == [32] * 3 and table.read(spark.range(90, 500)).count() == 313


def test_bulk_upsert_triggers_early_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LOG_BYTES", 100_000)
    table = KeyedTable(spark, str(tmp_path), "id bigint", "id")
    for n_rows, expected_kinds in ((10, ["append"]), (40_000, ["replace"])):
        table.upsert(spark.range(n_rows))
        table.tidy()
        assert [commit.kind for commit in table.log.commits()] == expected_kinds
    assert (
        len(get_scanned_partition_files(table.read(spark.range(1))))
        == 1
        < len(get_stored_partition_files(tmp_path))
    )


@pytest.fixture
def found(spark, tmp_path, monkeypatch):
    """Provide a helper that writes single-key files (None deletes) and returns the matched names and opened files."""
    listing_dir = tmp_path / "a 100% listing"
    names_df = spark.sql("VALUES 'a', 'b', 'c', NULL AS (clean_name)")
    listing_dir.mkdir()
    opened_files = []
    original_entries_in = IndexedListing._entries_in
    monkeypatch.setattr(
        IndexedListing,
        "_entries_in",
        lambda *args: opened_files.extend(args[1]) or original_entries_in(*args),
    )

    def update_and_look_up(**files: str | None) -> tuple[str, list[str]]:
        opened_files.clear()
        for name, key in files.items():
            if key:
                pq.write_table(pa.table({"object_key": [key]}), listing_dir / name)
            else:
                (listing_dir / name).unlink()
        keys = (
            IndexedListing(spark, str(listing_dir), str(tmp_path / "index"))
            .keys_for(names_df)
            .collect()
        )
        return "".join(sorted({row.object_key[6] for row in keys})), sorted(
            Path(file).name for file in opened_files
        )

    return update_and_look_up


def test_index_syncs_with_listing_and_reads_only_changed_files(found):
    assert found() == ("", [])
    assert found(one="files/a.parquet.bak") == ("a", ["one"])
    assert found() == ("a", [])
    new_files = dict.fromkeys(("two", "three", "four"), "files/b.parquet/_SUCCESS")
    assert found(**new_files) == ("ab", sorted(new_files))
    assert found(one="files/c.parquet/") == ("bc", ["one"])
    assert found(two=None) == ("bc", [])
    # After these deletes, more than half of the index is stale.
    assert found(three=None, four=None) == ("c", ["one"])
    assert found(one=None) == ("", [])


def test_file_deleted_after_failed_index_update_leaves_no_false_positive(
    found, monkeypatch
):
    assert found(one="files/a.parquet/") == ("a", ["one"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        inject_commit_failure(patch, "stamps")
        found(two="files/b.parquet/")
    assert found(two=None) == ("a", [])


def test_probe_service_uses_index_and_survives_index_corruption(spark, tmp_path):
    def run_probe(offset: int, **tables) -> list[str]:
        tables_dir = sample.write_tables(
            tmp_path / "tables",
            probe_requests=sample.make_messages(["a"], offset),
            **tables,
        )
        replies_df = probe_service(spark, tables_dir, str(tmp_path / "work"))
        return [row.status for row in replies_df.sort("msg_offset").collect()]

    assert run_probe(0) == ["not exist"]
    assert run_probe(1, store_objects=[{"object_key": "files/a.parquet/part-0"}]) == [
        "not exist",
        "exists",
    ]
    for file in get_stored_partition_files(tmp_path / "work" / "index" / "names"):
        file.write_text("This file is damaged on purpose for the test.")
    assert run_probe(2) == ["not exist", "exists", "error"]
