"""Boundary cases for batch reports, checked against hand-computed results instead of reference SQL."""

import json
import math

import pytest

from shortlist.jobs import JOBS
from tests import sample
from tests.test_stream_cases import (
    INGEST_ENVELOPE,
    MICROSECOND_IN_MINUTES,
    timestamp_at,
    make_message,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def report(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns its sorted rows."""

    def run(job: str, **tables: list[dict]) -> list[tuple]:
        return sorted(
            map(
                tuple,
                JOBS[job](spark, sample.write_tables(tmp_path, **tables)).collect(),
            )
        )

    return run


def make_stored_payloads(*datasets: tuple) -> list[dict]:
    """Build one payload row per (name, write time in minutes, records) tuple."""
    return [
        {
            "row_id": k,
            "dataset_name": name,
            "written_at": timestamp_at(minutes),
            "data": data,
        }
        for k, (name, minutes, data) in enumerate(datasets)
    ]


def make_store_objects(*keys: str) -> list[dict]:
    """Build one object row per key, with size and modification time incrementing from 0."""
    return [
        {
            "object_key": f"files/{key}",
            "size_bytes": k,
            "last_modified": timestamp_at(k),
        }
        for k, key in enumerate(keys)
    ]


def make_rated_records(**ratings: float | None) -> list[dict]:
    return [{"place_link": link, "rating": rating} for link, rating in ratings.items()]


def test_burst_continues_across_gap_of_exactly_one_minute(report):
    ingests = [
        make_message(0, 0, INGEST_ENVELOPE),
        make_message(1, 1, INGEST_ENVELOPE, client_id=None),
        make_message(2, 2 + MICROSECOND_IN_MINUTES, INGEST_ENVELOPE),
    ]
    assert report("ingest_bursts", listing_requests=ingests * 2) == [
        ("a", timestamp_at(0), timestamp_at(1), 2, 1, 2 * len(INGEST_ENVELOPE))
    ]


def test_offset_gaps_are_detected_per_partition(report):
    probes = [
        make_message(5, 0),
        make_message(6, 1, ""),
        make_message(9, 2),
        make_message(7, 3, partition=1),
        make_message(9, 2),
    ]
    assert report("topic_gap_audit", probe_requests=probes) == [
        ("probe_requests", 0, 7, 8, 2, timestamp_at(1), timestamp_at(2))
    ]


def test_redundant_ingests_compares_parsed_values_not_raw_json(report):
    pages = [{"data": [{"rating": "4", "about": "x"}]}, {"data": [{}]}]
    paginated_body = json.dumps({"additional_info": "a", "api_data": pages})
    bodies = [
        sample.make_envelope("a", {"rating": 4.0}, None),
        paginated_body,
        sample.make_envelope("a", None, {"rating": 4.0}),
    ]
    assert report(
        "redundant_ingests", listing_requests=sample.make_messages(bodies)
    ) == [(0, 1, "a", 0, 0, 2)]


def test_cache_hit_requires_prior_ingest_and_rolling_window_is_seven_days(report):
    probes = [
        make_message(0, 0),
        make_message(1, 6 * MINUTES_PER_DAY),
        make_message(2, 7 * MINUTES_PER_DAY, ""),
        make_message(3, 7 * MINUTES_PER_DAY, " a"),
    ]
    rows = report(
        "cache_hit_rate_daily",
        probe_requests=probes,
        listing_requests=[make_message(0, 0, INGEST_ENVELOPE)],
    )
    assert [row[1:] for row in rows] == [
        (1, 0, 1, 0.0, 0.0),
        (1, 1, 1, 1.0, 0.5),
        (2, 1, 1, 0.5, 2 / 3),
    ]


def test_outage_interval_includes_start_and_excludes_end(report):
    outages = [
        {
            "outage_id": 1,
            "started_at": timestamp_at(10),
            "ended_at": timestamp_at(20),
            "error_code": "404",
        },
        {"outage_id": 2, "started_at": timestamp_at(20)},
        {
            "outage_id": 3,
            "started_at": timestamp_at(10),
            "ended_at": timestamp_at(10),
            "error_code": "503",
        },
    ]
    probes = [
        make_message(0, 10),
        make_message(1, 15, ""),
        make_message(2, 20, "b", client_id=None),
    ]
    rows = report(
        "outage_impact",
        store_outages=outages,
        probe_requests=probes,
        store_objects=make_store_objects("a.parquet.bak"),
    )
    assert rows == [
        (1, "not exist", 1, 1, 1),
        (2, "error", 1, 0, 0),
        (3, "error", 0, 0, 0),
    ]


def test_data_is_stale_only_after_more_than_a_week(report):
    replays = [
        make_message(k, minutes, "store/a.parquet")
        for k, minutes in enumerate((7 * MINUTES_PER_DAY, 7 * MINUTES_PER_DAY + 1))
    ]
    week_seconds = 7 * MINUTES_PER_DAY * 60.0
    rows = report(
        "replay_staleness",
        listing_requests=replays,
        stored_payloads=make_stored_payloads(("a", 0, []), ("a", -9, None)),
    )
    assert rows == [("a", 2, week_seconds + 30, week_seconds + 60, 1)]


def test_versions_follow_arrival_order_despite_out_of_order_timestamps(report):
    ingests = [
        make_message(0, 0, INGEST_ENVELOPE, partition=1),
        make_message(7, 0, sample.make_envelope("a")),
    ]
    datasets = make_stored_payloads(("a", 5, [None, {}]))
    assert report(
        "dataset_version_history", listing_requests=ingests, stored_payloads=datasets
    ) == [
        ("a", 0, timestamp_at(5), timestamp_at(0), None, None, 2),
        ("a", 1, timestamp_at(0), timestamp_at(0), 0, 7, 0),
        ("a", 2, timestamp_at(0), None, 1, 0, 1),
    ]


def test_object_keys_are_split_at_first_parquet_suffix_and_reconciled_with_payloads(
    report,
):
    keys = (
        "a.parquet/",
        "a.parquet/part-0",
        "a.parquet/_SUCCESS",
        "b.parquet/c.parquet/0",
        "b.parquet/_temporary/0",
    )
    objects = make_store_objects(*keys, "d/e.parquet/0", "f.parquet.bak")
    assert report(
        "store_catalog",
        store_objects=objects,
        stored_payloads=make_stored_payloads(("a", 0, None), ("f", 0, [])),
    ) == [
        ("a", 3, 1, 1, timestamp_at(2), "complete", False),
        ("b", 2, 0, 0, timestamp_at(4), "no_data", True),
        ("d/e", 1, 1, 5, timestamp_at(5), "unmarked", False),
    ]
    assert report("store_reconciliation") == [
        *(
            ("a", "no_data", 1, 1),
            ("b", "debris", 0, 0),
            ("d/e", "no_rows", 1, 0),
            ("f", "unlisted", 0, 1),
        )
    ]
    probes = sample.make_messages(["a", "'a'", "f", "g"])
    assert report("probe_false_hits", probe_requests=probes) == [
        ("a", 2, 3, "files/a.parquet/")
    ]


def test_reports_unreachable_and_colliding_names_after_normalization(report):
    datasets = make_stored_payloads(
        *((name, 0, []) for name in ("joe's", "joes", "a.parquet", "", "É", "é"))
    )
    assert report("unreachable_datasets", stored_payloads=datasets) == [
        ("", None, False, 0),
        ("joe's", "files/joes.parquet", True, 0),
    ]
    assert report("dataset_name_collisions") == [
        ("joe's", "joes", 2, timestamp_at(0), True),
        ("joes", "joes", 2, timestamp_at(0), False),
    ]


def test_dataset_overlap_includes_jaccard_similarity_of_exactly_half(report):
    sets = {"a": "123", "b": "2344", "c": "34567", "d": ""}
    datasets = make_stored_payloads(
        *(
            (name, 0, [{"place_link": link} for link in links])
            for name, links in sets.items()
        )
    )
    assert report("dataset_overlap", stored_payloads=datasets) == [
        ("a", "b", 3, 3, 2, 0.5)
    ]


def test_snapshot_comparison_uses_last_record_per_link_and_skips_null_snapshots(report):
    updated_records = [
        *make_rated_records(a=1.0),
        *make_rated_records(c=3.0, b=None, a=5.0),
    ]
    snapshots = sample.snapshots(
        make_rated_records(a=4.0, b=math.nan, d=2.0),
        None,
        updated_records,
        make_rated_records(a=4.0),
    )
    assert report("snapshot_diff", archived_payloads=snapshots)[:3] == [
        (2, "a", 0, "changed", ["rating"], 4.0, 5.0),
        (2, "c", 0, "added", [], None, 3.0),
        (2, "d", 0, "removed", [], 2.0, None),
    ]
    assert report("top_five_turnover") == [
        (2, 0, "search", 2, 1, 1, False),
        (3, 2, "search", 1, 0, 2, False),
    ]
    assert report("business_rating_history")[:4] == [
        ("a", 1, 4.0, timestamp_at(0), timestamp_at(2 * MINUTES_PER_DAY), 1),
        (
            "a",
            2,
            5.0,
            timestamp_at(2 * MINUTES_PER_DAY),
            timestamp_at(3 * MINUTES_PER_DAY),
            1,
        ),
        ("a", 3, 4.0, timestamp_at(3 * MINUTES_PER_DAY), None, 1),
        ("b", 1, None, timestamp_at(0), None, 2),
    ]


def test_chain_ratings_groups_by_host_and_counts_only_valid_ratings(report):
    sites = (
        "HTTP://WWW.x.example/a",
        " x.example:80",
        "x.example?",
        "www.www.x.example",
    )
    records = [
        {**record, "website": site}
        for record, site in zip(make_rated_records(b=5.0, a=5.0, c=9.5, d=1.0), sites)
    ]
    assert report("chain_ratings", archived_payloads=sample.snapshots(records)) == [
        ("x.example", 3, 2, 5.0, "a")
    ]
