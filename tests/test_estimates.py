"""Test approximate results against exact counts, and model predictions against held-out rows."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from shortlist.jobs import JOBS, with_shared_definitions
from shortlist.models.listings import predict_ratings, predict_types
from shortlist.operators.sketches import BloomFilter
from shortlist.sources.tables import ARCHIVED_FIELDS, Tables
from shortlist.streaming.clients import HotNameTracker
from shortlist.streaming.job import read_probe_stream
from tests import sample
from tests.compare import connect


@pytest.fixture(scope="module")
def generated_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["generated_dir", "odd_dir"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(tables_dir: str, statement: str) -> list[tuple]:
    with connect(tables_dir) as connection:
        return connection.execute(with_shared_definitions(statement)).fetchall()


def test_approx_distinct_counts_are_within_tolerance(spark, tables_dir):
    probes = run_reference_query(
        tables_dir, "SELECT appended_at::DATE, clean_name, client_id FROM probes"
    )
    daily_rows = JOBS["approx_distinct_daily"](spark, tables_dir).collect()
    assert {day.probe_date: day.n_probes for day in daily_rows} == Counter(
        date for date, _, _ in probes
    )
    for day in daily_rows:
        estimates = (
            (day.approx_names, 1, 1),
            (day.approx_clients, 2, 1),
            (day.approx_week_names, 1, 7),
        )
        for estimate, column, n_days in estimates:
            exact_count = len(
                {
                    row[column]
                    for row in probes
                    if 0 <= (day.probe_date - row[0]).days < n_days
                }
                - {None}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_percentile_rank_error_is_within_one_percent(spark, tables_dir):
    groups = defaultdict(list)
    for date, n_bytes, n_records in run_reference_query(
        tables_dir, "SELECT appended_at::DATE, n_bytes, n_records FROM ingests"
    ):
        for day in (date, None):
            groups[day, "bytes"].append(n_bytes)
            groups[day, "records"].append(n_records)
    rows = JOBS["approx_payload_quantiles"](spark, tables_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*group, percent) for group in groups for percent in (50, 90, 99)
    )
    for row in rows:
        sizes = groups[row.ingest_date, row.measure]
        assert row.n_ingests == len(sizes) and row.approx_value in sizes
        assert 100 * sum(size < row.approx_value for size in sizes) <= (
            row.percent + 1
        ) * len(sizes)
        assert 100 * sum(size <= row.approx_value for size in sizes) >= (
            row.percent - 1
        ) * len(sizes)


def assert_heavy_hitters(
    rows: list, exact_counts: dict[str, int], threshold_divisor: int
):
    total = sum(exact_counts.values())
    estimates = {row.clean_name: row.approx_probes for row in rows}
    assert {row.n_total for row in rows} == {total}
    assert {
        name for name, n in exact_counts.items() if n > 2 * total / threshold_divisor
    } <= set(estimates)
    assert all(
        exact_counts[name] >= total / threshold_divisor >= exact_counts[name] - n >= 0
        for name, n in estimates.items()
    )


def test_hot_names_meet_error_bounds(spark, tables_dir):
    exact_counts = dict(
        run_reference_query(
            tables_dir,
            "SELECT clean_name, count(*) FROM probes WHERE text <> '' GROUP BY ALL",
        )
    )
    assert_heavy_hitters(
        JOBS["approx_hot_names"](spark, tables_dir).collect(), exact_counts, 1_000
    )


def test_hot_names_with_far_fewer_counters_than_names(spark, tmp_path):
    rng = random.Random(0)
    job = HotNameTracker(spark, f"{tmp_path}/hot", n_counters=40)
    names = [f"name {int(rng.paretovariate(0.4))}" for _ in range(3_000)] + [
        "latecomer"
    ] * 400
    for start in range(0, len(names), 1_200):
        probes = sample.make_messages(names[start : start + 1_200], start)
        tables_dir = sample.write_tables(tmp_path / "tables", probe_requests=probes)
        job.catch_up(read_probe_stream(Tables(spark, tables_dir)))
    assert_heavy_hitters(job.hot_names(share=20).collect(), Counter(names), 20)


def test_prefilter_has_no_false_negatives_and_can_be_reloaded(
    spark, tables_dir, tmp_path
):
    expected = run_reference_query(
        tables_dir,
        "SELECT clean_name, count(*), bool_or(is_listed) FROM probes WHERE text <> '' GROUP BY ALL",
    )
    result_df = JOBS["probe_prefilter"](spark, tables_dir, folder=str(tmp_path))
    rows_by_name = {row.clean_name: row for row in result_df.collect()}
    assert {name: row.n_probes for name, row in rows_by_name.items()} == {
        name: n for name, n, _ in expected
    }
    assert all(
        rows_by_name[name].maybe_stored for name, _, is_listed in expected if is_listed
    )
    false_positive_flags = [
        rows_by_name[name].maybe_stored
        for name, _, is_listed in expected
        if not is_listed
    ]
    assert sum(false_positive_flags) <= max(3, len(false_positive_flags) / 100)

    loaded_filter = BloomFilter.load(spark, str(tmp_path))
    assert (
        loaded_filter.n_bytes <= 4 * Tables(spark, tables_dir).objects().count() + 1_024
    )
    assert (
        loaded_filter.with_verdict(result_df, "clean_name", "again")
        .where("again <> maybe_stored")
        .isEmpty()
    )


def test_bloom_filter_false_positive_rate_is_under_one_percent_at_capacity(
    spark, tmp_path
):
    bloom_filter = BloomFilter.build(
        spark.range(20_000), "id", 4 * 20_000, str(tmp_path)
    )
    positives_df = bloom_filter.with_verdict(
        spark.range(120_000), "id", "passes"
    ).where("passes")
    assert positives_df.where("id < 20000").count() == 20_000
    assert positives_df.where("id >= 20000").count() < 500


def test_type_predictions_beat_majority_class_baseline(spark, generated_dir):
    predictions = JOBS["predict_missing_type"](spark, generated_dir).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert set(predictions.predicted_type) <= set(train.type)
    assert (test.predicted_type == test.type).mean() >= (
        test.type == train.type.mode()[0]
    ).mean() + 0.4


def test_rating_predictions_beat_mean_baseline(spark, generated_dir):
    predictions = JOBS["predict_missing_rating"](spark, generated_dir).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert predictions.predicted_rating.between(1, 5).all()
    baseline_error = math.dist(test.rating, [train.rating.mean()] * len(test))
    assert math.dist(test.rating, test.predicted_rating) <= 0.97 * baseline_error


@pytest.mark.parametrize(
    ("predict", "label", "other"),
    [(predict_types, "type", "Inn"), (predict_ratings, "rating", 1.0)],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_dir, predict, label, other
):
    businesses_df = Tables(spark, odd_dir).businesses(*ARCHIVED_FIELDS)
    relabeled_df = businesses_df.withColumn(
        label, when(col("place_link").rlike("[012]$"), other).otherwise(col(label))
    )
    before, after = (
        dict(predict(df).select("place_link", f"predicted_{label}").collect())
        for df in (businesses_df, relabeled_df)
    )
    assert None not in before.values()
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    ("link", "expected"), [("link/9", ("Bar", 4.0)), ("link/0", (None, None))]
)
def test_predictions_with_one_or_zero_training_rows(spark, tmp_path, link, expected):
    records = [
        {"place_link": link, "type": "Bar", "rating": 4.0},
        {"place_link": "link/8"},
    ]
    tables_dir = sample.write_tables(
        tmp_path, archived_payloads=sample.snapshots(records)
    )
    for job, value in zip(("predict_missing_type", "predict_missing_rating"), expected):
        assert [row[-1] for row in JOBS[job](spark, tables_dir).collect()] == [
            value
        ] * 2


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def test_repeat_probe_predictions_meet_auc_and_brier_score_thresholds(
    spark, generated_dir
):
    predictions = JOBS["predict_repeat_probes"](spark, generated_dir).toPandas()
    baseline_auc = area_under_curve(predictions.n_past, predictions.probed_again)
    assert (
        area_under_curve(predictions.probability, predictions.probed_again)
        >= baseline_auc - 0.03
    )
    assert (
        (predictions.probability - predictions.probed_again) ** 2
    ).mean() < predictions.probed_again.var(ddof=0)


def test_repeat_probe_counts_are_exact_and_holdout_week_does_not_leak(
    spark, odd_dir, tmp_path
):
    probes = sample.generate_edge_case_tables(seed=1)["probe_requests"]
    cutoff = max(probe["appended_at"] for probe in probes) - timedelta(days=7)
    rows = JOBS["predict_repeat_probes"](spark, odd_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        run_reference_query(
            odd_dir,
            f"""SELECT clean_name, count(*) FILTER (appended_at <= '{cutoff}') AS n, max(appended_at) > '{cutoff}'
            FROM probes WHERE text <> '' GROUP BY ALL HAVING n > 0""",
        )
    )
    masked_probes = [
        probe if probe["appended_at"] <= cutoff else {**probe, "msg_value": None}
        for probe in probes
    ]
    masked_rows = JOBS["predict_repeat_probes"](
        spark, sample.write_tables(tmp_path, probe_requests=masked_probes)
    ).collect()
    assert {row[0]: row.probability for row in masked_rows} == pytest.approx(
        {row[0]: row.probability for row in rows}
    )


def test_relistings_are_matched_when_phone_numbers_are_missing(spark, tmp_path):
    """Each synthetic street has a business, its renamed relisting, and a similar neighbour that must not match."""
    rng = random.Random(0)
    records = []
    expected_groups = {}
    for street in range(60):
        word = "".join(rng.choices("abcdefghiklmnoprstuv", k=8))
        new_name = rng.choice([f"New {word} Bakery", f"THE {word[:-1]} BAKERY"])
        variants = {
            "first": (f"The {word} Bakery", f"{street + 1} Mill Road, Town", "Bakery"),
            "relisted": (new_name, f"{street + 1} Mill Rd, Town", "Bakery"),
            "neighbour": (
                f"The {word} Garage",
                f"{street + 100} Mill Road, Town",
                "Garage",
            ),
        }
        for variant, (name, address, business_type) in variants.items():
            business_id = 2 * street + (variant == "neighbour")
            contact = (
                {
                    "phone_number": f"+999 555 {business_id:04d}",
                    "website": f"site{business_id}.example",
                }
                if street % 2
                else {}
            )
            coordinates = {
                "latitude": 20 + street / 10 + rng.uniform(0, 0.001),
                "longitude": 179.9999,
            }
            listing = {
                "place_link": f"{street}/{variant}",
                "name": name,
                "full_address": address,
                "type": business_type,
            }
            records.append({**listing, **contact, **coordinates})
            expected_groups[f"{street}/{variant}"] = re.sub(
                "relisted", "first", f"{street}/{variant}"
            )
    records += [
        {"place_link": "nameless"},
        {**records[0], "place_link": "copy"},
        {**records[0], "place_link": "far", "latitude": 5.0},
    ]
    expected_groups |= {"nameless": "nameless", "copy": "0/first", "far": "far"}

    tables_dir = sample.write_tables(
        tmp_path, archived_payloads=sample.snapshots(records)
    )
    result_df = JOBS["match_relisted_businesses"](spark, tables_dir)
    assert (
        dict(result_df.select("place_link", "group_link").collect()) == expected_groups
    )
