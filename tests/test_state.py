"""Tests for streaming job state: watermark progress, bounded state size, and exactly-once reply delivery."""

import os
import random
import shutil
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from shortlist.cli import main
from shortlist.operators.messages import PROBES, REQUESTS
from shortlist.sources.commits import CommitTable
from shortlist.sources.outbox import ReplyFolder
from shortlist.sources.tables import MESSAGE_DDL, Tables
from shortlist.sources.topics import EndOffsets, FileTopic
from shortlist.streaming.clients import RetryDeduplicator
from shortlist.streaming.drills import failed_probe_redrive
from shortlist.streaming.job import read_probe_stream
from shortlist.streaming.probing import ProbeService, make_scan_lookup, probe_live_store
from shortlist.streaming.redrive import ProbeRedrive
from shortlist.streaming.traffic import ClientSessions, TrafficWindows
from tests import sample
from tests.test_stream_cases import (
    INGEST_ENVELOPE,
    MICROSECOND_IN_MINUTES,
    timestamp_at,
    make_message,
)


def append_topic_files(tables_dir: Path, topic: str, *batches: list[dict]) -> FileTopic:
    """Append one file per batch to a topic, setting modification times so that a stream reads them in order."""
    for rows in batches:
        sample.write_tables(tables_dir, **{topic: rows})
    for file in (tables_dir / f"{topic}.parquet").iterdir():
        os.utime(file, (0, 1_700_000_000 + int(file.stem.removeprefix("part-"))))
    return FileTopic(str(tables_dir / f"{topic}.parquet"))


def cleaned(spark, work_dir: Path) -> list[tuple[int, int]]:
    cleaned_df = CommitTable(spark, f"{work_dir}/cleaned", MESSAGE_DDL).read()
    return sorted(cleaned_df.select("msg_partition", "msg_offset").collect())


def inject_commit_failure(patch, table_name: str) -> None:
    original_commit = CommitTable._commit

    def failing_commit(table, *args):
        if table.root.endswith(table_name):
            raise OSError("a failure made up for the test")
        return original_commit(table, *args)

    patch.setattr(CommitTable, "_commit", failing_commit)


@dataclass
class RecordingSink:
    sent: list[tuple[int, str]] = field(default_factory=list)

    def publish(self, replies_df, batch_tag: str) -> None:
        self.sent += sorted(
            replies_df.selectExpr("msg_offset", "string(value)").collect()
        )


@dataclass(frozen=True)
class FakeClockTopic(FileTopic):
    """File topic with a simulated broker clock. A stream without a checkpoint starts at ``now``."""

    now: datetime = datetime.min

    def start_time(self, start: str | None = None) -> datetime:
        return self.now

    def ends(self, spark, since: datetime) -> EndOffsets:
        return super().ends(spark, since)._replace(time=self.now)


@dataclass
class StorageMetricsRecorder:
    """Records, per batch, the bytes written under ``work`` and the directory count of each of ``tables``."""

    work: Path
    tables: tuple[str, ...] = ()
    n_bytes: list[int] = field(default_factory=list)
    n_folders: list[list[int]] = field(default_factory=list)
    seen: set[Path] = field(default_factory=set)

    def tidy(self, batch_tag: str | None = None) -> list[str]:
        files = set(self.work.rglob("*.parquet"))
        self.n_bytes.append(sum(file.stat().st_size for file in files - self.seen))
        self.seen |= files
        self.n_folders.append(
            [sum(1 for _ in (self.work / table).rglob("*/")) for table in self.tables]
        )
        return []


def test_watermark_waits_for_unread_partition_but_not_idle_partition(spark, tmp_path):
    leading = [make_message(0, 1), make_message(1, 30, "b")]
    topic = append_topic_files(
        tmp_path / "tables",
        REQUESTS,
        leading,
        [make_message(0, 0.5, partition=1)],
        [make_message(2, 90, "c")],
    )
    main(
        [
            "follow",
            "resends",
            "--requests",
            topic.path,
            "--folder",
            str(tmp_path),
            "--batch-size",
            "1",
            "--drain",
        ]
    )
    assert cleaned(spark, tmp_path) == [(0, 1), (1, 0)]


def test_job_starting_from_latest_waits_for_backlog_after_restart(spark, tmp_path):
    def run_job(now_minutes: float, *batches: list[dict]) -> None:
        topic = FakeClockTopic(
            append_topic_files(tmp_path / "tables", REQUESTS, *batches).path,
            now=timestamp_at(now_minutes),
        )
        job = RetryDeduplicator(spark, str(tmp_path))
        job.catch_up(job.subscribe({REQUESTS: topic}, batch_size=1))

    run_job(0, [make_message(0, 1)])
    run_job(
        200,
        [make_message(1, 30, "b"), make_message(2, 100, "c")],
        [make_message(0, 29.5, "b", partition=1)],
    )
    assert cleaned(spark, tmp_path) == [(0, 0), (0, 2), (1, 0)]


def test_idle_request_partition_does_not_block_probes(spark, tmp_path):
    requests = [
        make_message(0, 0, "idle", partition=1),
        make_message(0, 5, INGEST_ENVELOPE),
        make_message(1, 20, "store/a.parquet"),
    ]
    probes = [
        make_message(0, 10),
        make_message(1, 20, "b"),
        make_message(2, 20 + MICROSECOND_IN_MINUTES, "b"),
    ]
    tables_dir = sample.write_tables(
        tmp_path / "tables", probe_requests=probes, listing_requests=requests
    )
    assert (
        probe_live_store(spark, tables_dir, str(tmp_path), max_lag=timedelta(0)).count()
        == 3
    )
    replies_df = FileTopic(f"{tmp_path}/replies").published(
        spark, "stored_since timestamp_ntz"
    )
    assert sorted(replies_df.selectExpr("msg_offset", "string(value)").collect()) == [
        (0, "exists"),
        (1, "not exist"),
    ]


def test_retried_batch_finalizes_same_messages_after_topic_grows(
    spark, tmp_path, monkeypatch
):
    topic = append_topic_files(
        tmp_path / "tables",
        REQUESTS,
        [
            make_message(0, 0, "a", 1),
            make_message(0, 10, "b"),
            make_message(1, 20, "c"),
        ],
    )
    job = RetryDeduplicator(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        inject_commit_failure(patch, "cleaned")
        job.catch_up(job.subscribe({REQUESTS: topic}))
    append_topic_files(tmp_path / "tables", REQUESTS, [make_message(1, 30, "d", 1)])
    job = RetryDeduplicator(spark, str(tmp_path))
    job.catch_up(job.subscribe({REQUESTS: topic}))
    assert (
        cleaned(spark, tmp_path) == [(0, 0), (0, 1), (1, 0)] and job.kept().count() == 4
    )


@pytest.mark.parametrize(
    "max_lag", [timedelta(0), timedelta(days=9)], ids=["flowing", "held back"]
)
def test_state_size_and_bytes_per_batch_stay_bounded(spark, tmp_path, max_lag):
    batches = [
        [
            make_message(20 * k + n, 120 * k + n, os.urandom(500).hex())
            for n in range(20)
        ]
        for k in range(8)
    ]
    topic_path = append_topic_files(
        tmp_path / "tables", REQUESTS, [make_message(0, -1, partition=1)], *batches
    ).path
    work_dir = tmp_path / "work"
    job = RetryDeduplicator(spark, str(work_dir))
    metrics = job.keep(
        StorageMetricsRecorder(
            work_dir, ("recent", "checkpoint/marks", "checkpoint/spans", "held")
        )
    )
    n_bytes = metrics.n_bytes
    n_folders = metrics.n_folders
    job.catch_up(
        job.subscribe({REQUESTS: FileTopic(topic_path, max_lag)}, batch_size=1)
    )
    assert max(n_bytes[2:9]) < 1.1 * n_bytes[2] and job.kept().count() == 161
    assert len(cleaned(spark, work_dir)) == (0 if max_lag else 160)
    # The message buffer grows while the watermark is stalled; all other state tables keep a constant directory count.
    n_tables = 3 if max_lag else 4
    assert all(
        counts[:n_tables] == n_folders[3][:n_tables] for counts in n_folders[3:9]
    )


def make_new_client_messages(number: int, n_clients: int = 1_000) -> list[dict]:
    """Build batch ``number`` with one message per new client. Consecutive batches are two hours apart."""
    client_ids = random.Random(number).sample(range(2**60), n_clients)
    timestamps = dict.fromkeys(("appended_at", "sent_at"), timestamp_at(120 * number))
    return [
        make_message(number * n_clients + k, 0) | timestamps | {"client_id": client_id}
        for k, client_id in enumerate(client_ids)
    ]


@pytest.mark.parametrize(
    ("kind", "report", "n_rows"),
    [
        (ClientSessions, ClientSessions.sessions, 5_000),
        (TrafficWindows, TrafficWindows.windows, 24),
    ],
    ids=["sessions", "windows"],
)
def test_buffered_traffic_is_written_once_and_deleted_when_finalized(
    spark, tmp_path, kind, report, n_rows
):
    first_batch = make_new_client_messages(0)
    requests = append_topic_files(tmp_path / "tables", REQUESTS, first_batch[:1])
    # An idle partition stalls the watermark for up to the maximum lag.
    probes = append_topic_files(
        tmp_path / "tables",
        PROBES,
        [first_batch[0] | {"msg_partition": 1}, *first_batch],
        *map(make_new_client_messages, range(1, 5)),
    )
    work_dir = tmp_path / "work"
    job = kind(spark, str(work_dir))
    max_lag = timedelta(days=9)
    n_bytes = job.keep(StorageMetricsRecorder(work_dir)).n_bytes
    topics = {
        REQUESTS: FileTopic(requests.path, max_lag),
        PROBES: FileTopic(probes.path, max_lag),
    }
    job.catch_up(job.subscribe(topics, batch_size=1))
    assert max(n_bytes[1:5]) < 1.1 * n_bytes[1]
    rows_before_finish = sorted(report(job).collect())
    job.finish()
    assert (
        len(rows_before_finish) == n_rows
        and sorted(report(job).collect()) == rows_before_finish
    )
    assert not list((work_dir / "held").rglob("*.parquet"))


def test_repeated_runs_report_obsolete_state_paths(spark, tmp_path, capsys):
    work_dir, n_paths = tmp_path / "work", []
    for run in range(4):
        # Each run's last message stays buffered until the next run, whose first message is a retry of it.
        timed_bodies = (
            (0, f"last {run - 1}"),
            (60, f"middle {run}"),
            (120 - MICROSECOND_IN_MINUTES, f"last {run}"),
        )
        messages = [
            make_message(3 * run + k, 120 * run + minutes, body)
            for k, (minutes, body) in enumerate(timed_bodies)
        ]
        topic = append_topic_files(tmp_path / "tables", REQUESTS, messages)
        existing_paths = set(work_dir.rglob("*"))
        main(
            [
                "follow",
                "resends",
                "--requests",
                topic.path,
                "--folder",
                str(work_dir),
                "--drain",
            ]
        )
        obsolete_paths = [
            Path(line.removeprefix("file:"))
            for line in capsys.readouterr().out.splitlines()
        ]
        assert bool(obsolete_paths) == bool(run) and set(
            obsolete_paths
        ) <= existing_paths <= set(work_dir.rglob("*"))
        for path in obsolete_paths:
            (shutil.rmtree if path.is_dir() else Path.unlink)(path)
        state_dirs = (
            work_dir / name
            for name in ("recent", "checkpoint/marks", "checkpoint/spans", "held")
        )
        n_paths.append(
            [sum(1 for _ in state_dir.rglob("[!.]*")) for state_dir in state_dirs]
        )
    assert n_paths == n_paths[:1] * 4
    assert [offset for _, offset in cleaned(spark, work_dir)] == [
        0,
        1,
        2,
        4,
        5,
        7,
        8,
        10,
    ]


def test_finish_flushes_buffered_rows_and_is_idempotent(spark, tmp_path):
    topic = append_topic_files(
        tmp_path / "tables", REQUESTS, [make_message(0, 0), make_message(1, 90, "b")]
    )
    job = RetryDeduplicator(spark, str(tmp_path))
    job.catch_up(job.subscribe({REQUESTS: topic}))
    for job_instance in (job, RetryDeduplicator(spark, str(tmp_path))):
        job_instance.finish()
        assert cleaned(spark, tmp_path) == [(0, 0), (0, 1)] and not list(
            (tmp_path / "held").rglob("*.parquet")
        )


def test_batch_failure_after_publish_does_not_duplicate_replies(
    spark, tmp_path, monkeypatch
):
    topic = append_topic_files(tmp_path, PROBES, sample.make_messages(["a", "b"]))
    sink = RecordingSink()

    def run_service() -> None:
        lookup = make_scan_lookup(Tables(spark, str(tmp_path)).objects)
        service = ProbeService(
            spark, lookup=lookup, replies=sink, checkpoint=f"{tmp_path}/ck"
        )
        service.catch_up(topic.stream(spark, batch_size=1))

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        inject_commit_failure(patch, "marks")
        run_service()
    assert sink.sent == [(0, "not exist"), (1, "not exist")]
    append_topic_files(
        tmp_path, PROBES, *(sample.make_messages(["c"], offset) for offset in (2, 3, 4))
    )
    run_service()
    assert [offset for offset, _ in sink.sent] == [0, 1, 2, 3, 4]
    assert len(list((tmp_path / "ck" / "outbox").rglob("_SENT"))) == 2


def test_retry_after_partial_publish_sends_only_remaining_replies_unchanged(
    spark, tmp_path, monkeypatch
):
    topic = append_topic_files(tmp_path, PROBES, sample.make_messages(["a"] * 4))
    sink = ReplyFolder(f"{tmp_path}/replies")
    original_publish = ReplyFolder.publish

    def run_service() -> None:
        lookup = make_scan_lookup(Tables(spark, str(tmp_path)).objects)
        ProbeService(
            spark, lookup=lookup, replies=sink, checkpoint=f"{tmp_path}/ck"
        ).catch_up(topic.stream(spark))

    def publish_half_then_fail(reply_folder, replies_df, batch_tag):
        original_publish(reply_folder, replies_df.filter("msg_offset < 2"), batch_tag)
        raise ConnectionError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(ReplyFolder, "publish", publish_half_then_fail)
        run_service()
    sample.write_tables(tmp_path, store_objects=[{"object_key": "files/a.parquet/"}])
    run_service()
    published = (
        sink.published(spark).selectExpr("msg_offset", "string(value)").collect()
    )
    assert sorted(published) == [(offset, "not exist") for offset in range(4)]


def make_outage(
    start: float, end: float | None, error_code: str | None = "503"
) -> dict:
    return {
        "outage_id": int(start),
        "started_at": timestamp_at(start),
        "ended_at": end and timestamp_at(end),
        "error_code": error_code,
    }


def test_failed_probes_are_retried_once_any_partition_passes_adjacent_outages(
    spark, tmp_path
):
    outages = [
        make_outage(10, 20),
        make_outage(20, 30, None),
        make_outage(25, 50, "404"),
        make_outage(100, 200),
        make_outage(300, None),
    ]
    probe_minutes = [9, 10, 29, 30, 40, 100]
    probes = [
        *(
            make_message(k, minutes, "ab"[k % 2])
            for k, minutes in enumerate(probe_minutes)
        ),
        make_message(0, 15, "", partition=1),
    ]
    objects = [{"object_key": "files/a.parquet.bak"}]

    def run_redrive(**tables) -> list[tuple]:
        tables_dir = sample.write_tables(tmp_path / "tables", **tables)
        return sorted(
            failed_probe_redrive(spark, tables_dir, str(tmp_path / "work")).collect()
        )

    answered = [
        (0, 1, timestamp_at(30), "not exist", 1),
        (0, 2, timestamp_at(30), "exists", 1),
    ]
    first_result = run_redrive(
        probe_requests=probes, store_outages=outages, store_objects=objects
    )
    assert first_result == [*answered, (0, 5, timestamp_at(200), "pending", 0)]
    second_result = run_redrive(
        probe_requests=[make_message(1, 300, partition=1), probes[5]]
    )
    assert second_result == [
        *answered,
        (0, 5, timestamp_at(200), "not exist", 1),
        (1, 1, None, "pending", 0),
    ]


def test_ending_open_outage_redrives_probes_and_deletes_queue_files(spark, tmp_path):
    outages = [make_outage(0, None)]
    sink = RecordingSink()

    def load_outages():
        return spark.createDataFrame(
            pa.Table.from_pylist(outages, pa.schema(sample.SCHEMAS["store_outages"]))
        )

    append_topic_files(tmp_path, PROBES, [make_message(0, 1), make_message(1, 100)])
    tables = Tables(spark, str(tmp_path))
    lookup = make_scan_lookup(tables.objects)
    job = ProbeRedrive(
        spark,
        lookup=lookup,
        outages=load_outages,
        replies=sink,
        checkpoint=f"{tmp_path}/ck",
    )
    job.catch_up(read_probe_stream(tables))
    assert (
        sink.sent == []
        and len(list((tmp_path / "ck" / "queue").rglob("*.parquet"))) == 2
    )

    outages[0] = make_outage(0, 180)
    append_topic_files(tmp_path, PROBES, [make_message(0, 180, "", partition=1)])
    job.catch_up(read_probe_stream(tables))
    assert sink.sent == [(0, "not exist"), (1, "not exist")] and job.pending().isEmpty()
    assert not list((tmp_path / "ck" / "queue").rglob("*.parquet"))
