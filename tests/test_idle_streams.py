"""Test that idle streams emit buffered rows once they are due, even if no new messages arrive."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from time import sleep

import pyarrow as pa
import pytest

from shortlist.cli import main
from shortlist.operators.messages import PROBES, REQUESTS
from shortlist.sources import topics
from shortlist.sources.tables import Tables
from shortlist.sources.topics import FileTopic
from shortlist.streaming.clients import FollowUpMatcher, RetryDeduplicator
from shortlist.streaming.probing import make_scan_lookup
from shortlist.streaming.redrive import ProbeRedrive
from shortlist.streaming.traffic import ClientSessions
from tests import sample
from tests.test_state import (
    RecordingSink,
    cleaned,
    append_topic_files,
    inject_commit_failure,
    make_outage,
)
from tests.test_stream_cases import timestamp_at, make_message

LAG = timedelta(minutes=1)


@pytest.fixture
def set_clock(monkeypatch):
    """Return a function that mocks the current time for live topics, given in minutes."""
    return lambda minutes: monkeypatch.setattr(
        topics, "_now", lambda: timestamp_at(minutes)
    )


def live(tmp_path, topic: str, *rows: dict) -> dict[str, FileTopic]:
    return {
        topic: FileTopic(
            append_topic_files(tmp_path / "tables", topic, list(rows)).path,
            LAG,
            is_live=True,
        )
    }


@contextmanager
def run_until_caught_up(job, subscribed: dict[str, FileTopic]):
    query = job.start(job.subscribe(subscribed))
    try:
        query.processAllAvailable()
        yield query
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("kind", "table", "due"),
    [(ClientSessions, "sessions", 40), (FollowUpMatcher, "follow_ups", 20)],
    ids=["sessions", "follow-ups"],
)
def test_sessions_and_follow_ups_close_after_inactivity_timeout(
    spark, tmp_path, set_clock, kind, table, due
):
    sources = live(tmp_path, REQUESTS, make_message(0, 0, "store/b.parquet")) | live(
        tmp_path, PROBES, make_message(0, 10)
    )
    job = kind(spark, str(tmp_path))
    set_clock(10)
    with run_until_caught_up(job, sources) as query:
        for minutes, n_closed in ((due + 1, 0), (due + 2, 1)):
            set_clock(minutes)
            assert job.settle_if_idle(query)
            assert (
                spark.read.parquet(f"{tmp_path}/{table}/0*/*/*.parquet").count()
                == n_closed
            )
        assert not job.is_waiting()


@pytest.mark.parametrize("then", ["another step", "a message", "a restart", "the end"])
def test_failed_idle_step_is_recovered_by_next_operation(
    spark, tmp_path, monkeypatch, set_clock, then
):
    requests = live(tmp_path, REQUESTS, make_message(0, 10), make_message(1, 10.5))
    job = RetryDeduplicator(spark, str(tmp_path))
    set_clock(10.5)
    with run_until_caught_up(job, requests) as query:
        set_clock(20)
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            inject_commit_failure(patch, "cleaned")
            job.settle_if_idle(query)
        assert cleaned(spark, tmp_path) == []
        if then == "another step":
            assert job.settle_if_idle(query)
        elif then == "a message":
            # Publish the file atomically so the running query never reads a partial write.
            [staged_file] = Path(
                append_topic_files(
                    tmp_path / "staged", REQUESTS, [make_message(2, 20, "b")]
                ).path
            ).iterdir()
            Path(requests[REQUESTS].path, "part-9.parquet").hardlink_to(staged_file)
            query.processAllAvailable()

    job = RetryDeduplicator(spark, str(tmp_path))
    if then == "a restart":
        job.catch_up(job.subscribe(requests))
    elif then == "the end":
        job.finish()
    assert cleaned(spark, tmp_path) == [(0, 0)]


def test_closing_an_outage_redrives_its_probes_without_new_messages(spark, tmp_path):
    outage_rows = [make_outage(0, None)]
    sink = RecordingSink()

    def load_outages():
        return spark.createDataFrame(
            pa.Table.from_pylist(
                outage_rows, pa.schema(sample.SCHEMAS["store_outages"])
            )
        )

    probes = live(tmp_path, PROBES, make_message(0, 1), make_message(1, 100, ""))
    lookup = make_scan_lookup(Tables(spark, f"{tmp_path}/tables").objects)
    job = ProbeRedrive(
        spark,
        lookup=lookup,
        outages=load_outages,
        replies=sink,
        checkpoint=f"{tmp_path}/ck",
    )
    with run_until_caught_up(job, probes) as query:
        assert not job.settle_if_idle(query) and sink.sent == []
        outage_rows[0] = make_outage(0, 50)
        assert job.settle_if_idle(query) and sink.sent == [(0, "not exist")]


def test_job_waits_up_to_max_lag_for_an_empty_partition(spark, tmp_path, set_clock):
    job = RetryDeduplicator(spark, str(tmp_path))
    set_clock(10.5)
    job.catch_up(
        job.subscribe(
            live(tmp_path, REQUESTS, make_message(0, 10), make_message(1, 10.5, "b"))
        )
    )
    set_clock(12)
    job.catch_up(
        job.subscribe(live(tmp_path, REQUESTS, make_message(0, 9.75, partition=1)))
    )
    assert cleaned(spark, tmp_path) == [(0, 1), (1, 0)]


def test_serve_runs_idle_steps_automatically(spark, tmp_path, set_clock):
    requests = live(tmp_path, REQUESTS, make_message(0, 10))
    job = RetryDeduplicator(spark, str(tmp_path))
    set_clock(10)
    job.catch_up(job.subscribe(requests))
    assert cleaned(spark, tmp_path) == []
    set_clock(20)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.serve, job.subscribe(requests), timedelta(seconds=0.2))
        deadline = datetime.now() + timedelta(minutes=2)
        while not (
            future.done() or cleaned(spark, tmp_path) or datetime.now() > deadline
        ):
            sleep(0.5)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert cleaned(spark, tmp_path) == [(0, 0)]


def test_cli_live_mode_requires_max_lag_and_uses_wall_clock(spark, tmp_path):
    topic = append_topic_files(tmp_path / "tables", REQUESTS, [make_message(0, 10)])
    command = [
        "follow",
        "resends",
        "--requests",
        topic.path,
        "--folder",
        str(tmp_path),
        "--drain",
        "--live",
    ]
    with pytest.raises(SystemExit):
        main(command)
    main([*command, "--max-lag", "60"])
    assert cleaned(spark, tmp_path) == [(0, 0)]
