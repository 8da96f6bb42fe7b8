"""Routing and ranking of single requests. The broken messages are made up for the tests."""

import json

import pytest

from shortlist.operators import requests
from shortlist.operators.ranking import explode_best, top_rated, top_rated_as_text
from shortlist.sources.tables import Tables
from tests import sample

ENVELOPE = '{"additional_info": "a", "api_data": {"data": [{"rating": 4}]}}'

# Message body -> expected (route, dataset name, payload shape, payload row count, record count, validity).
ROUTING_CASES = {
    ENVELOPE: ("ingest", "a", "object", 1, 1, True),
    f"\r\n\t {ENVELOPE} \n": ("ingest", "a", "object", 1, 1, True),
    '{"api_data": [null, {"data": [null, 3]}, {}], "x": 1, "additional_info": ""}': (
        "ingest",
        "",
        "array",
        3,
        2,
        True,
    ),
    '{"additional_info": "a", "api_data": {"data": []}}': (
        "ingest",
        "a",
        "object",
        1,
        0,
        True,
    ),
    '{"additional_info": "a", "api_data": {"data": [{"rating": NaN}]}}': (
        "ingest",
        "a",
        "object",
        1,
        1,
        True,
    ),
    '{"additional_info": "a", "additional_info": "b", "api_data": {"data": []}}': (
        "ingest",
        "b",
        "object",
        1,
        0,
        True,
    ),
    '{"additional_info": 1.50, "api_data": {"data": [], "additional_info": 2}}': (
        ("ingest", "1.50", "object", 1, 0, True)
    ),
    '{"additional_info": 1e3, "api_data": []}': ("ingest", "1e3", "array", 0, 0, False),
    '{"additional_info": "a", "api_data": {"Data": []}}': (
        "ingest",
        "a",
        "object",
        1,
        0,
        False,
    ),
    '{"additional_info": "a", "api_data": {"data": "[]"}}': (
        "ingest",
        "a",
        "object",
        1,
        0,
        False,
    ),
    '{"additional_info": "a", "api_data": "{\\"data\\": []}"}': (
        "ingest",
        "a",
        "other",
        0,
        0,
        False,
    ),
    '{"additional_info": null, "api_data": null}': (
        "ingest",
        None,
        "other",
        0,
        0,
        False,
    ),
    **dict.fromkeys(
        (
            *(
                "store/a.parquet",
                '"store/a.parquet"',
                " ",
                "42",
                "null",
                '{"api_data": {}}',
                f" [{ENVELOPE}]",
            ),
            *(
                ENVELOPE[:-1],
                f"{ENVELOPE} x",
                f"{ENVELOPE},{ENVELOPE}",
                f"{ENVELOPE}]",
                ENVELOPE.replace('"', "'"),
            ),
            *(
                ENVELOPE.replace("additional", "Additional"),
                f'{{"body": {ENVELOPE}}}',
                '{"a": ' * 5_000,
            ),
        ),
        ("replay", None, None, None, None, False),
    ),
    **dict.fromkeys(("", None), ("reject", None, None, None, None, False)),
}

# Case name -> (ratings per payload row, numeric ranking, lexicographic ranking) for records named a, b, c, ...
RANKING_CASES = {
    "more than five": ([[3.1, 4.9, 2.0, 4.2, 5.0, 1.0, 3.7]], "ebdga", "ebdga"),
    "tie at the cut": ([[4.0] * 6], "abcde", "abcde"),
    "nulls last": ([[None, 1.5, 4.5]], "cba", "cba"),
    "several rows": ([[1.0, 4.0, 2.5], None, [5.0, 3.0, 2.0]], "dbecf", "dbecf"),
    "two digits": ([[9.5, 10]], "ba", "ab"),
    "mixed types": ([["n/a", "4.7", 5]], "cba", "acb"),
}


def test_routes_requests(spark, tmp_path):
    tables = Tables(
        spark,
        sample.write_tables(
            tmp_path, listing_requests=sample.make_messages(list(ROUTING_CASES))
        ),
    )
    routed_df = tables.routed_requests().orderBy("msg_offset")
    rows = routed_df.select(
        "route",
        "dataset_name",
        "payload_shape",
        "n_rows",
        "n_records",
        "is_valid",
        "path",
    ).collect()
    for (body, expected), row in zip(ROUTING_CASES.items(), rows, strict=True):
        assert tuple(row) == (
            *expected,
            body if expected[0] == "replay" else None,
        ), body


@pytest.fixture(scope="module")
def ingests(spark, tmp_path_factory):
    def make_body(case: str, pages: list) -> str:
        letters = iter("abcdefg")
        rows = [
            {
                "data": page
                and [{"name": next(letters), "rating": rating} for rating in page]
            }
            for page in pages
        ]
        return json.dumps({"additional_info": case, "api_data": rows})

    bodies = [make_body(case, pages) for case, (pages, _, _) in RANKING_CASES.items()]
    tables_dir = sample.write_tables(
        tmp_path_factory.mktemp("rankings"),
        listing_requests=sample.make_messages(bodies),
    )
    return Tables(spark, tables_dir).ingests()


def get_ranked_names(ranked_df) -> dict[str, str]:
    names_by_case = dict.fromkeys(RANKING_CASES, "")
    for row in ranked_df.orderBy("rank_no").collect():
        names_by_case[row.dataset_name] += row.name
    return names_by_case


def test_ranking_within_a_message_and_across_rows_agree(ingests):
    expected = {
        case: numeric_order for case, (_, numeric_order, _) in RANKING_CASES.items()
    }
    assert (
        get_ranked_names(explode_best(requests.with_answer(ingests), "dataset_name"))
        == expected
    )
    assert (
        get_ranked_names(
            top_rated(
                requests.explode_payload_rows(ingests), ["dataset_name"], ["row_pos"]
            )
        )
        == expected
    )


def test_ranking_as_text(ingests):
    ranked_df = top_rated_as_text(
        requests.explode_payload_rows(ingests), ["dataset_name"], ["row_pos"]
    )
    assert get_ranked_names(ranked_df) == {
        case: text_order for case, (_, _, text_order) in RANKING_CASES.items()
    }


def test_stored_rows_preserve_full_payload(spark, tmp_path):
    record = {"name": "x", "hours": {"mon": [9, 17]}, "verified": True, "website": None}
    rows = [
        {"status": "OK", "parameters": {"query": "q"}, "data": [record, None]},
        None,
        {"data": {"code": 5}},
    ]
    bodies = [
        sample.make_envelope("a", {"name": "old"}),
        json.dumps({"additional_info": "a", "api_data": rows}),
    ]
    tables = Tables(
        spark,
        sample.write_tables(tmp_path, listing_requests=sample.make_messages(bodies)),
    )
    stored_df = (
        requests.get_latest_payloads(tables.ingests())
        .orderBy("row_pos")
        .select("source_offset", "fields", "data")
    )
    text_record = {
        "name": "x",
        "hours": '{"mon":[9,17]}',
        "verified": "true",
        "website": None,
    }
    assert list(map(tuple, stored_df.collect())) == [
        (1, {"status": "OK", "parameters": '{"query":"q"}'}, [text_record, None]),
        (1, None, None),
        (1, {"data": '{"code":5}'}, None),
    ]
