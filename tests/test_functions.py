"""Test column expressions against their plain Python equivalents."""

import json
import sys
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, from_json, lit, posexplode

from shortlist.functions import names, records, replies, text, times
from tests.sample import DATASET_NAMES

NAME_FRAGMENTS = [*"a'\" \t\n\xa0\x1f\u200b", ".parquet"]
UTF8_FRAGMENTS = list(b"a\x80\x9f\xa0\xc2\xe0\xed\xf0\xf4\xff")

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, column_fn, values, dtype="string") -> list:
    df = spark.range(1).select(
        posexplode(array(*(lit(value).cast(dtype) for value in values)))
    )
    return [row[0] for row in df.select(column_fn(col("col"))).collect()]


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from(NAME_FRAGMENTS), max_size=6).map("".join), min_size=20
    )
)
def test_clean_name_trims_then_unquotes_then_drops_the_suffix(spark, texts):
    expected = [
        (
            "".join(c for c in t.strip() if c not in "'\"").removesuffix(".parquet")
            if t
            else None
        )
        for t in texts
    ]
    assert evaluate(spark, names.clean_name, texts) == expected


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from(UTF8_FRAGMENTS), max_size=5).map(bytes), min_size=20
    )
)
def test_invalid_utf8_is_replaced(spark, bodies):
    assert evaluate(spark, text.decode_message, bodies, "binary") == [
        body.decode(errors="replace") for body in bodies
    ]


def test_dataset_names_round_trip_through_paths(spark):
    assert evaluate(
        spark, lambda name: names.name_in_path(names.dataset_path(name)), DATASET_NAMES
    ) == list(DATASET_NAMES)
    assert (
        evaluate(
            spark,
            names.name_in_path,
            ["store/a", "a.parquet", "store/a.parquet\n", None],
        )
        == [None] * 4
    )


def test_names_matching_lists_every_prefix_of_a_key(spark):
    keys = [
        "files/a.parquet.parquet/b.parquet.bak",
        "files/.parquet",
        "files/a.csv",
        "other/files/a.parquet",
    ]
    expected = [["a", "a.parquet", "a.parquet.parquet/b"], [""], None, None]
    assert evaluate(spark, names.names_matching, keys) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"4.5": 4.5, " 4 ": 4.0, "1e-05": 0.00001, "-.5": -0.5, "+3.": 3.0}
    invalid = [
        "n/a",
        "4,5",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "4.5f",
        "0x10",
        "4.5 stars",
        "1_0",
        ".",
        None,
    ]
    assert evaluate(spark, records.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_website_host(spark):
    hosts = {
        " HTTPS://WWW.A.example:8/x": "a.example",
        "www.www.b": "www.b",
        "b?q": "b",
        "http://": None,
        "": None,
    }
    assert evaluate(spark, text.website_host, list(hosts)) == list(hosts.values())


@pytest.mark.parametrize(
    "time", [datetime(2025, 3, 9, 2, 30, 0, 1), datetime(2025, 11, 2, 1, 30)]
)
def test_clock_times_are_unaffected_by_dst_in_session_time_zone(spark, time):
    time_col = times.clock_time(time)
    result_df = spark.range(1).select(
        times.to_clock_time(times.to_timestamp(time_col)),
        times.slot_start(times.time_slot(time_col)),
        times.seconds_between(time_col, times.clock_time(time + timedelta(hours=2))),
    )
    assert tuple(result_df.first()) == (
        time,
        time.replace(minute=0, microsecond=0),
        7200,
    )


def test_replies_serialize_rows_as_json_strings_without_null_fields(spark):
    records_json = lit('[{"name": "x", "website": null, "rating": 4.5}, {}]')
    top_records = from_json(records_json, f"array<struct<{records.FIELDS_DDL}>>")
    json_rows = replies.records_to_json(top_records)
    ingest, replay = (
        spark.range(1)
        .select(
            replies.ingest_response(lit("a"), json_rows),
            replies.replay_response(lit("store/50%s.parquet"), json_rows),
        )
        .first()
    )
    expected_rows = ['{"name":"x","rating":4.5}', "{}"]
    assert json.loads(ingest) == {"api_data": expected_rows, "additional_info": "a"}
    assert json.loads(replay) == {
        "processed_info": "Data from store/50%s.parquet processed successfully",
        "processed_data": expected_rows,
    }
