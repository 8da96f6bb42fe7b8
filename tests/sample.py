"""Builders for small input tables. All names, phone numbers and malformed messages are synthetic test data."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# One hour before daylight saving time starts in New York, the test session's time zone.
START = datetime(2025, 3, 9, 1)

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_MAP = pa.map_(pa.string(), pa.string())
_MESSAGE_FIELDS = {
    "msg_offset": pa.int64(),
    "msg_partition": pa.int64(),
    "appended_at": _TIME,
    "sent_at": _TIME,
    "client_id": pa.int64(),
    "msg_value": pa.binary(),
}
RECORD_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ("name", "full_address", "website", "reviews_link", "type", "place_link"),
            _TEXT,
        ),
        **dict.fromkeys(("rating", "latitude", "longitude"), pa.float64()),
        "review_count": pa.int64(),
        "phone_number": _TEXT,
        "verified": pa.bool_(),
        "subtypes": pa.list_(_TEXT),
        "about": _TEXT,
    }
)
SCHEMAS = {
    "listing_requests": _MESSAGE_FIELDS,
    "probe_requests": _MESSAGE_FIELDS,
    "stored_payloads": {
        "row_id": pa.int64(),
        "dataset_name": _TEXT,
        "written_at": _TIME,
        "status": _TEXT,
        "parameters": _MAP,
        "data": pa.list_(_MAP),
    },
    "archived_payloads": {
        "snapshot_id": pa.int64(),
        "file_path": _TEXT,
        "dataset_name": _TEXT,
        "fetched_at": _TIME,
        "parameters": pa.struct(
            {"query": _TEXT, "lat": pa.float64(), "lng": pa.float64()}
        ),
        "data": pa.list_(RECORD_TYPE),
    },
    "store_objects": {
        "object_key": _TEXT,
        "size_bytes": pa.int64(),
        "last_modified": _TIME,
        "etag": _TEXT,
    },
    "store_outages": {
        "outage_id": pa.int64(),
        "started_at": _TIME,
        "ended_at": _TIME,
        "error_code": _TEXT,
    },
    "directory_listings": {
        **dict.fromkeys(
            ("place_link", "name", "full_address", "website", "type", "phone_number"),
            _TEXT,
        ),
        **dict.fromkeys(("latitude", "longitude"), pa.float64()),
        "listing_id": pa.int64(),
    },
    "reviewed_pairs": {
        "link_a": _TEXT,
        "link_b": _TEXT,
        "same_business": pa.bool_(),
        "held_out": pa.bool_(),
    },
}

DATASET_NAMES = (
    *(
        "a",
        "A",
        " a",
        "a.parquet",
        "a.parquet/b",
        "ab",
        "abb",
        "joe's",
        "joes",
        '"a"',
        "007",
        "c/d",
        "a b",
        "a+b",
    ),
    *(
        "50%",
        "q=x",
        "_x",
        "",
        "../up",
        "café",
        "café",
        "霧",
        "\U0001f600x",
        "a[1]",
        "line\nbreak",
    ),
)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table, and create any other missing table with an empty file."""
    for name, columns in SCHEMAS.items():
        table_dir = Path(folder) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
            pq.write_table(
                arrow_table,
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(folder)


def make_messages(
    bodies: list[str | bytes | None], first_offset: int = 0
) -> list[dict]:
    """Build messages one second apart for a single partition and client."""
    return [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "appended_at": START + timedelta(seconds=offset),
            "client_id": 1,
            "msg_value": body.encode() if isinstance(body, str) else body,
        }
        for offset, body in enumerate(bodies, first_offset)
    ]


def make_envelope(dataset_name: str | int | None, *records: dict | None) -> str:
    """Build the JSON envelope for an ingest request with one payload row."""
    return json.dumps(
        {"additional_info": dataset_name, "api_data": {"data": list(records)}}
    )


def snapshots(*payloads: list[dict]) -> list[dict]:
    """Build archived snapshots of a single search, one day apart."""
    return [
        {
            "snapshot_id": snapshot_id,
            "file_path": f"archive/{snapshot_id}.parquet",
            "dataset_name": "search",
            "fetched_at": START + timedelta(days=snapshot_id),
            "data": data,
        }
        for snapshot_id, data in enumerate(payloads)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate six input tables from low-cardinality values so ties, duplicates and boundary cases are common."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    STEPS = [
        timedelta(seconds=s)
        for s in (
            0,
            0,
            0,
            1e-6,
            5,
            30,
            60,
            60.000001,
            540,
            600,
            1800,
            1800.000001,
            3600,
        )
    ]
    WEBSITES = (
        "HTTP://WWW.One.example/x",
        " one.example:80",
        "www.www.two.example",
        "/x",
        "",
        None,
    )
    SPOTS = ((10.0, 179.9995), (89.999, 0.0), (-0.004, -0.004))

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.places = [self.place(place_id) for place_id in range(45)]

    def place(self, place_id: int) -> dict:
        latitude, longitude = self.pick(self.SPOTS)
        jitter = self.pick([0, 0.0006, 0.0006, 0.003, 0.03])
        return {
            "place_link": f"link/{place_id}",
            "name": self.pick(
                ["Wok", " wok ", "WOK", 'Café "Q"\\', f"Shop {place_id}", "", " ", None]
            ),
            "website": self.pick(self.WEBSITES),
            "type": self.pick(["Bar", "Bar", "bar", None]),
            "phone_number": self.pick(
                ["+999 1", "9991", "n/a", f"+999 2{place_id}", None]
            ),
            "latitude": min(90.0, latitude + self.random.uniform(-jitter, jitter)),
            "longitude": (longitude + self.random.uniform(-jitter, jitter) + 180) % 360
            - 180,
        }

    def record(self, as_text: bool) -> dict | None:
        record = dict(
            self.pick(self.places), review_count=self.pick([0, 3, 3, 500, -1, None])
        )
        record["rating"] = self.pick(
            [5.0, 5.0, 4.6, 4.5, 4.5, 4.1, 4.0, 3.6, 1.0, 0.0, 9.5, 10.0, None]
        )
        for field, value in (
            ("place_link", None),
            ("latitude", 91.0),
            ("longitude", None),
            ("type", "Inn"),
        ):
            if self.random.random() < 0.04:
                record[field] = value
        if self.random.random() < 0.25:
            raw_ratings = [
                "4",
                "4.0",
                " 4.5 ",
                "45e-1",
                ".5",
                "n/a",
                "4,5",
                "",
                "NaN",
                "Infinity",
                "4.5f",
                "0x4",
                "1e999",
            ]
            record["rating"] = self.pick(
                raw_ratings if as_text else [math.nan, math.inf, 4.7]
            )
        return self.pick([record] * 20 + [None, {}])

    def records(self, as_text: bool) -> list[dict | None]:
        return [self.record(as_text) for _ in range(self.pick([0, 1, 2, 4, 7, 12]))]

    def request(self, name: str, recent_bodies: list[bytes | None]) -> bytes | None:
        def make_page():
            return self.pick(
                [{"data": self.records(True)}] * 6
                + [None, {}, {"data": None}, {"data": {"a": 1}}, 7]
            )

        payload = self.pick(
            [
                make_page(),
                make_page(),
                make_page(),
                [make_page(), make_page(), make_page()],
                [],
                json.dumps({"data": []}),
            ]
        )
        ingest = json.dumps(
            {
                "api_data": payload,
                "extra": 1,
                "additional_info": self.pick([name] * 12 + [None, 42]),
            }
        )
        malformed = [
            None,
            "",
            " ",
            "42",
            "null",
            ingest[:-1],
            ingest + "x",
            ingest.replace('"', "'"),
            '{"api_data": {}}',
        ]
        patterns = [
            "store/*.parquet",
            "store/a*b*.parquet",
            "*/*/*",
            "archive/*/a.parquet",
            "store/a[*",
            "*",
        ]
        text = self.pick(
            [ingest] * 4
            + [
                f"\n {ingest}\n",
                self.pick(malformed),
                self.pick(patterns),
                f"archive/{self.random.randrange(9)}/a.parquet",
            ]
            + [f"store/{name}.parquet"] * 4
        )
        return (
            self.pick(recent_bodies)
            if recent_bodies and self.random.random() < 0.1
            else text if text is None else text.encode()
        )

    def probe(self, name: str) -> bytes | None:
        variant = self.pick(
            [
                name,
                name,
                f"{name}.parquet",
                f" '{name}'\x1f",
                f"' {name}'",
                f"{name}x",
                name[1:],
            ]
        )
        return self.pick(
            [variant.encode()] * 12
            + [None, b"", b"  ", b"caf\xe9", b"\xf0\x9f\x98", b"\xe2\x80\x8ba"]
        )

    def topics(self) -> tuple[list[dict], list[dict]]:
        requests = []
        probes = []
        offsets = {}
        timestamp = START
        name = "a"
        client_id = 1
        for index in range(700):
            timestamp += (
                timedelta(days=1) if index % 40 == 39 else self.pick(self.STEPS)
            )
            if self.random.random() < 0.3:
                name = self.pick(DATASET_NAMES + ("a",) * 8)
                client_id = self.pick([1, 1, 2, 3, None])
            topic = self.pick([requests, probes])
            partition = self.random.randrange(3)
            topic_partition = (topic is probes, partition)
            offsets[topic_partition] = offsets.get(topic_partition, 16_300) + self.pick(
                [1] * 15 + [2, 40]
            )
            recent_bodies = [message["msg_value"] for message in requests[-3:]]
            message = {
                "sent_at": self.pick(
                    [
                        None,
                        timestamp - self.pick(self.STEPS),
                        timestamp + timedelta(hours=1),
                    ]
                ),
                "client_id": client_id,
                "msg_value": (
                    self.probe(name)
                    if topic is probes
                    else self.request(name, recent_bodies)
                ),
            }
            if topic and self.random.random() < 0.15:
                message = topic[-1]
            topic.append(
                {
                    **message,
                    "msg_partition": partition,
                    "msg_offset": offsets[topic_partition],
                    "appended_at": timestamp,
                }
            )
        return requests, probes

    def tables(self) -> dict[str, list[dict]]:
        def pick_timestamp() -> datetime:
            return START - timedelta(days=self.pick([-3, 0, 0, 1, 9, 40, 70]))

        def to_string_map(record: dict | None) -> dict | None:
            return record and {
                key: value if value is None else str(value)
                for key, value in record.items()
            }

        requests, probes = self.topics()
        shared_records = [to_string_map(record) for record in self.places[:6]]
        stored_payloads = [
            {
                "row_id": row_id,
                "dataset_name": self.pick(DATASET_NAMES[:20]),
                "written_at": pick_timestamp(),
                "data": self.pick(
                    [
                        None,
                        shared_records,
                        shared_records[1:],
                        shared_records[:3],
                        [to_string_map(r) for r in self.records(True)],
                    ]
                ),
            }
            for row_id in self.random.sample(range(-50, 50), 28)
        ]
        store_prefixed_paths = {50: "store/a.parquet", 51: "store/line\nbreak.parquet"}
        archived_payloads = [
            {
                "snapshot_id": snapshot_id,
                "file_path": store_prefixed_paths.get(
                    snapshot_id, f"archive/{snapshot_id}/a.parquet"
                ),
                "dataset_name": self.pick(
                    ["a", "a", "a", self.pick(DATASET_NAMES), None]
                ),
                "fetched_at": pick_timestamp(),
                "parameters": self.pick(
                    [
                        None,
                        {},
                        *(
                            {"lat": lat, "lng": lng}
                            for lat, lng in (*self.SPOTS, (0, 0))
                        ),
                    ]
                ),
                "data": self.pick([self.records(False)] * 8 + [None]),
            }
            for snapshot_id in range(60)
        ]
        suffixes = [
            "/part-0",
            "/part-1",
            "/_SUCCESS",
            "/",
            "/.crc",
            "/_temporary/0/part-0",
            ".bak",
            "/x.parquet/y",
        ]
        keys = {
            f"files/{self.pick(DATASET_NAMES[3:])}.parquet{self.pick(suffixes)}"
            for _ in range(30)
        }
        objects = [
            {
                "object_key": key,
                "size_bytes": self.pick([0, 10, 2**40]),
                "last_modified": pick_timestamp(),
                "etag": "e",
            }
            for key in sorted(
                keys | {"top", "tmp//x", "/", "files/x.csv", "other/files/a.parquet"}
            )
        ]
        probe_times = [probe["appended_at"] for probe in probes]
        outages = [
            {
                "outage_id": outage_id,
                "started_at": probe_times[start],
                "ended_at": (
                    probe_times[start + self.pick([-2, 0, 3, 25])]
                    if start < len(probe_times) - 30
                    else None
                ),
                "error_code": self.pick(["404", "404", "503", None]),
            }
            for outage_id, start in enumerate(
                [
                    *(self.random.randrange(5, 120) for _ in range(12)),
                    len(probe_times) - 9,
                ]
            )
        ]
        return {
            "listing_requests": requests + self.random.sample(requests, 25),
            "probe_requests": probes + self.random.sample(probes, 25),
            "stored_payloads": stored_payloads,
            "archived_payloads": archived_payloads,
            "store_objects": objects,
            "store_outages": outages,
        }


def split_into_batches(
    tables: dict[str, list[dict]], n_batches: int, seed: int = 0
) -> list[dict[str, list[dict]]]:
    """Batch both topics in arrival order, splitting at timestamp ties and adding redelivered rows to each batch."""
    topics = ("listing_requests", "probe_requests")
    keyed_rows = sorted(
        ((row["appended_at"], topic, row["msg_partition"], row["msg_offset"]), row)
        for topic in topics
        for row in _deduplicate_messages(tables[topic])
    )
    ties = [
        index
        for index in range(1, len(keyed_rows))
        if keyed_rows[index][0][0] == keyed_rows[index - 1][0][0]
    ]
    boundaries = [
        0,
        *(
            ties[len(ties) * batch_index // n_batches]
            for batch_index in range(1, n_batches)
        ),
        len(keyed_rows),
    ]
    rng, batches = random.Random(seed), []
    for start, end in zip(boundaries, boundaries[1:]):
        rows = (
            keyed_rows[start:end]
            + rng.sample(keyed_rows[:end], 30)
            + keyed_rows[max(0, start - 5) : start]
        )
        batches.append(
            {topic: [row for key, row in rows if key[1] == topic] for topic in topics}
        )
    return batches


def split_into_lagging_batches(
    tables: dict[str, list[dict]], leading_topic: str
) -> list[dict[str, list[dict]]]:
    """Split both topics into three batches. The first has only ``leading_topic``; the other topic lags by days."""
    batches = [{}, {}, {}]
    for topic in ("listing_requests", "probe_requests"):
        rows = sorted(
            tables[topic],
            key=lambda row: (
                row["appended_at"],
                row["msg_partition"],
                row["msg_offset"],
            ),
        )
        boundaries = [
            len(rows) * decile // 10
            for decile in ((0, 5, 10, 10) if topic == leading_topic else (0, 0, 3, 10))
        ]
        for batch, start, end in zip(batches, boundaries, boundaries[1:]):
            batch[topic] = rows[start:end]
    return batches


def _deduplicate_messages(rows: list[dict]) -> list[dict]:
    return list(
        {(row["msg_partition"], row["msg_offset"]): row for row in rows}.values()
    )
