"""Interrupted writes can be retried without data loss, and their orphaned files are deleted or reported."""

from pathlib import Path

import pytest

from shortlist.sources import commits
from shortlist.sources.commits import CommitTable
from shortlist.sources.keyed import KeyedTable
from shortlist.sources.queue import Span, TimePartitionedQueue
from tests.test_state import inject_commit_failure


def inject_commit_marker_failure(patch) -> None:
    """Make commits fail after writing their data but before creating the commit marker."""
    original_touch = commits.touch

    def failing_touch(spark, path: str) -> None:
        if path.endswith(".done"):
            raise OSError("a failure made up for the test")
        original_touch(spark, path)

    patch.setattr(commits, "touch", failing_touch)


def to_local_paths(paths: list[str]) -> set[Path]:
    return {Path(path.removeprefix("file:")) for path in paths}


def payloads(spark, day: int, **ratings: int):
    values_sql = ", ".join(f"('{name}', {rating})" for name, rating in ratings.items())
    return spark.sql(f"VALUES {values_sql} AS (dataset_name, rating)").selectExpr(
        "dataset_name",
        f"timestamp_ntz'2025-03-{day:02d} 00:00:00' AS written_at",
        "0L AS row_pos",
        "array(map('rating', string(rating))) AS data",
    )


@pytest.mark.parametrize(
    "clean_up", [CommitTable.release, CommitTable.tidy], ids=["release", "tidy"]
)
def test_failed_commit_is_deleted_by_its_writer_and_reported_by_other_writers(
    spark, tmp_path, monkeypatch, clean_up
):
    failed_writer, retry_writer = (
        CommitTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        inject_commit_marker_failure(patch)
        failed_writer.append(spark.range(3), "batch")
    orphaned_paths = set(tmp_path.rglob("0*.append.batch.*"))
    # Until a later commit exists, the write might still be in progress.
    assert len(orphaned_paths) == 2 and clean_up(retry_writer) == []

    commit = retry_writer.append(spark.range(5), "batch")
    assert to_local_paths(clean_up(retry_writer)) == orphaned_paths and all(
        path.exists() for path in orphaned_paths
    )
    assert clean_up(failed_writer) == [] == clean_up(retry_writer) and not any(
        path.exists() for path in orphaned_paths
    )
    assert (
        retry_writer.find("batch").number == commit.number
        and retry_writer.read().count() == 5
    )


def test_queue_reports_orphaned_files_from_failed_write(spark, tmp_path, monkeypatch):
    df = spark.sql("SELECT timestamp_ntz'2025-03-01 00:00:00' AS due_at")
    failed_writer, retry_writer = (
        TimePartitionedQueue(spark, str(tmp_path), "due_at timestamp_ntz", "due_at")
        for _ in range(2)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        inject_commit_marker_failure(patch)
        failed_writer.hold(df, Span(), "batch")
    orphaned_paths = set(tmp_path.rglob("0*.append.batch.*"))
    retry_writer.hold(df, Span(), "batch")
    assert (
        to_local_paths(retry_writer.tidy("batch")) == orphaned_paths
        and retry_writer.within(Span().rest()).count() == 1
    )


def test_partitions_orphaned_by_failed_compaction_are_released(
    spark, tmp_path, monkeypatch
):
    failed_writer, other_writer = (
        KeyedTable(spark, f"{tmp_path}/keys", "id bigint", "id", rows_per_partition=10)
        for _ in range(2)
    )
    other_writer.load(spark.range(30))
    initial_dirs = set(tmp_path.glob("keys/partitions/*"))
    failed_writer.upsert(spark.range(30, 40))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        inject_commit_failure(patch, "keys")
        failed_writer.compact()
    [orphaned_dir] = set(tmp_path.glob("keys/partitions/*")) - initial_dirs
    assert (
        to_local_paths(other_writer.release()) == {orphaned_dir}
        and orphaned_dir.exists()
    )
    assert (
        failed_writer.release() == []
        and not orphaned_dir.exists()
        and other_writer.read().count() == 40
    )
