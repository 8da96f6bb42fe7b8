"""Boundary tests for streaming jobs with a lagging topic or partition, checked against hand-computed results."""

from datetime import timedelta

import pytest

from shortlist.jobs import JOBS
from shortlist.sources.commits import CommitTable
from shortlist.sources.tables import MESSAGE_DDL
from shortlist.sources.topics import FileTopic
from tests import sample

MICROSECOND_IN_MINUTES = 1 / 60e6
INGEST_ENVELOPE = sample.make_envelope("a", {"name": "x"})


def timestamp_at(minutes: float):
    return sample.START + timedelta(minutes=minutes)


def make_message(
    offset: int, minutes: float, body: str = "a", partition: int = 0, **overrides
) -> dict:
    metadata = {
        "msg_partition": partition,
        "msg_offset": offset,
        "appended_at": timestamp_at(minutes),
    }
    return {**metadata, "client_id": 1, "msg_value": body.encode(), **overrides}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job once per (probes, requests) batch and returns the last result, sorted."""

    def run_job(job_name: str, *batches: tuple[list[dict], list[dict]]) -> list[tuple]:
        for probes, requests in batches:
            tables_dir = sample.write_tables(
                tmp_path / "tables", probe_requests=probes, listing_requests=requests
            )
            result_df = JOBS[job_name](spark, tables_dir, folder=str(tmp_path / "work"))
        return sorted(map(tuple, result_df.collect()))

    return run_job


def test_session_spans_exact_30_minute_gap_and_merges_lagging_topic(run):
    probes = [
        make_message(0, 0),
        make_message(1, 60),
        make_message(2, 90 + MICROSECOND_IN_MINUTES),
        make_message(3, 300),
    ]
    probes.append(make_message(4, 301, client_id=None))
    rows = run(
        "client_sessions",
        (probes, [make_message(0, -100)]),
        ([], [make_message(1, 30), make_message(2, 400)]),
    )
    assert rows == [
        (1, timestamp_at(-100), timestamp_at(-100), 0, 1),
        (1, timestamp_at(0), timestamp_at(60), 2, 1),
        (
            1,
            timestamp_at(90 + MICROSECOND_IN_MINUTES),
            timestamp_at(90 + MICROSECOND_IN_MINUTES),
            1,
            0,
        ),
        (1, timestamp_at(300), timestamp_at(300), 1, 0),
        (1, timestamp_at(400), timestamp_at(400), 0, 1),
    ]


def test_window_accepts_messages_up_to_10_minutes_late_from_lagging_partition(run):
    first_batch = [
        make_message(0, 14, "abc"),
        make_message(1, 600, sent_at=timestamp_at(0)),
        make_message(0, 20, partition=1, sent_at=timestamp_at(0)),
    ]
    on_time = make_message(
        1, 24, "de", partition=1, sent_at=timestamp_at(14), client_id=2
    )
    late = make_message(
        2, 24 + MICROSECOND_IN_MINUTES, partition=1, sent_at=timestamp_at(14)
    )
    rows = run(
        "request_traffic_windows",
        (first_batch, []),
        ([on_time, late], [make_message(0, 15, sent_at=timestamp_at(99))]),
    )
    assert rows == [
        *(
            ("listing_requests", timestamp_at(start), 1, 1, 1)
            for start in (-30, -15, 0, 15)
        ),
        *(
            ("probe_requests", timestamp_at(start), 2, 2, 5)
            for start in (-45, -30, -15, 0)
        ),
    ]


def test_follow_up_is_first_request_within_10_minutes_across_partitions(run):
    probes = [
        make_message(0, 0),
        make_message(1, 100),
        make_message(2, 200),
        make_message(3, 900),
    ]
    early = [
        make_message(0, 5, "store/a.parquet"),
        make_message(1, 110, INGEST_ENVELOPE),
        make_message(0, -50, "other", partition=1),
    ]
    lagging = [
        make_message(1, 0, INGEST_ENVELOPE, partition=1),
        make_message(2, 210 + MICROSECOND_IN_MINUTES, INGEST_ENVELOPE, partition=1),
    ]
    assert run("probe_follow_up", (probes, early), ([], lagging)) == [
        (0, 0, "ingest", 1, 1),
        (0, 1, "ingest", 0, 1),
        (0, 2, "none", None, None),
        (0, 3, "none", None, None),
    ]


def test_probe_waits_for_earlier_ingests_and_gets_exactly_one_reply(
    run, spark, tmp_path
):
    probes = [
        make_message(0, 5),
        make_message(1, 5 + MICROSECOND_IN_MINUTES),
        make_message(2, 500, "b"),
    ]
    rows = run(
        "probe_live_store",
        (probes, []),
        (
            [],
            [
                make_message(0, 5, INGEST_ENVELOPE),
                make_message(1, 9, "store/b.parquet"),
            ],
        ),
    )
    assert rows == [
        (0, 0, "not exist", None),
        (0, 1, "exists", timestamp_at(5)),
        (0, 2, "not exist", None),
    ]
    replies_df = FileTopic(f"{tmp_path}/work/replies").published(
        spark, "stored_since timestamp_ntz"
    )
    assert sorted(row.msg_offset for row in replies_df.collect()) == [0, 1]


def test_deduplication_keeps_original_from_lagging_partition(run, spark, tmp_path):
    leading = [
        make_message(0, 1),
        make_message(1, 2),
        make_message(2, 3 + MICROSECOND_IN_MINUTES),
        make_message(3, 600, "b"),
        make_message(0, -9, "c", 1),
    ]
    rows = run(
        "drop_resent_requests",
        ([], leading),
        ([], [make_message(1, 0, partition=1), make_message(2, 700, "d", 1)]),
    )
    assert [row[:2] for row in rows] == [(0, 2), (0, 3), (1, 0), (1, 1), (1, 2)]
    cleaned_df = CommitTable(spark, f"{tmp_path}/work/cleaned", MESSAGE_DDL).read()
    assert sorted(bytes(row.msg_value) for row in cleaned_df.collect()) == [
        b"a",
        b"a",
        b"c",
    ]


def test_index_counts_each_key_once_across_batches(run, tmp_path):
    object_keys = [
        "files/a.parquet/",
        "files/a.parquet.bak",
        "files/b.parquet.parquet/x",
        "archive/a.parquet",
    ]
    objects = [
        {"object_key": key, "last_modified": timestamp_at(1)} for key in object_keys
    ]
    sample.write_tables(tmp_path / "tables", store_objects=objects)
    new_envelope = sample.make_envelope("c", {})
    probes = [
        make_message(0, 0, " 'a'.parquet"),
        make_message(1, 0, "c"),
        make_message(2, 0, "A"),
    ]
    later_requests = [
        make_message(1, 3, new_envelope),
        make_message(2, 4, INGEST_ENVELOPE),
    ]
    assert run(
        "probe_key_index",
        (probes, [make_message(0, 2, new_envelope)]),
        ([], later_requests),
    ) == [
        ("files/a.parquet", 2, timestamp_at(4), 1),
        ("files/b.parquet", 1, timestamp_at(1), 0),
        ("files/b.parquet.parquet", 1, timestamp_at(1), 0),
        ("files/c.parquet", 1, timestamp_at(3), 1),
    ]
