"""Test the streaming jobs across micro-batches, failures and restarts."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import array, col, expr, lit, when

from shortlist.jobs import expected_sql
from shortlist.operators.probing import with_file_status
from shortlist.sources.tables import Tables
from shortlist.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from shortlist.streaming.businesses import Leaderboard
from shortlist.streaming.job import (
    read_combined_stream,
    read_probe_stream,
    read_request_stream,
)
from shortlist.streaming.probing import ProbeService, make_scan_lookup
from shortlist.streaming.traffic import TrafficWindows
from tests import sample
from tests.compare import assert_matches_sql

REPLAY_PATH = "store/a.parquet"


def make_versioned_envelope(version: int) -> str:
    return sample.make_envelope("a", {"name": f"v{version}"})


def published(spark, topic: FileTopic) -> list[tuple[str, str]]:
    replies = topic.published(spark, "outcome string").orderBy("msg_offset").collect()
    return [
        (bytes(reply.key).decode(), bytes(reply.value).decode()) for reply in replies
    ]


def test_probe_name_normalization(spark):
    keys = [
        "a.parquet/part-0",
        "a.parquet/part-1",
        "b.parquet.bak",
        "c/d.parquet/_SUCCESS",
        "joe's.parquet/part-0",
    ]
    hits = ["a", "a.parquet", "\ta \n", '"a.parquet"', "b", "c/d"]
    misses = [
        None,
        "",
        "  ",
        "' a '",
        "A",
        "a.PARQUET",
        "a.parquet.parquet",
        "c",
        "joe's",
        "%",
        "'a.parquet\n'",
    ]
    schema = "clean_name string, row map<string,int>"
    names_df = spark.createDataFrame(
        [(name, {"kept": 1}) for name in hits + misses], schema
    )
    listing_df = spark.createDataFrame(
        [(f"files/{key}",) for key in keys], "object_key string"
    )
    result_df = with_file_status(names_df, "clean_name", listing_df)
    assert result_df.columns == ["clean_name", "row", "file_status"]
    statuses = [(row.clean_name, row.file_status) for row in result_df.collect()]
    assert len(statuses) == len(hits + misses)
    assert dict(statuses) == {
        **dict.fromkeys(hits, "exists"),
        **dict.fromkeys(misses, "not exist"),
    }


def test_probe_service_reads_current_listing_and_survives_read_failures(
    spark, tmp_path
):
    def raise_timeout():
        raise TimeoutError("a failure made up for the test")

    def read_listing():
        return Tables(spark, str(tmp_path)).objects()

    tables = Tables(spark, sample.write_tables(tmp_path))
    reply_topic = FileTopic(f"{tmp_path}/replies")
    readers = iter(
        [
            read_listing,
            read_listing,
            raise_timeout,
            lambda: spark.read.parquet(f"{tmp_path}/missing"),
        ]
    )
    lookup = make_scan_lookup(lambda: next(readers)())
    service = ProbeService(
        spark, lookup=lookup, replies=reply_topic, checkpoint=f"{tmp_path}/ck"
    )
    sample.write_tables(tmp_path, probe_requests=sample.make_messages(["a", ""]))
    query = service.start(read_probe_stream(tables))
    try:
        query.processAllAvailable()
        sample.write_tables(
            tmp_path, store_objects=[{"object_key": "files/a.parquet/part-0"}]
        )
        for first_offset in (10, 20, 30):
            sample.write_tables(
                tmp_path, probe_requests=sample.make_messages(["a", ""], first_offset)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    statuses = [status for _, status in published(spark, reply_topic)]
    assert statuses[0::2] == ["not exist", "exists", "error", "not exist"]
    assert statuses[1::2] == ["not exist"] * 4


def test_leaderboard_refills_when_reserve_is_exhausted(spark, tmp_path):
    rng = random.Random(0)
    tables_dir = sample.write_tables(tmp_path / "tables")
    leaderboard = Leaderboard(spark, f"{tmp_path}/board", reserve_size=2)
    batches = [
        {link: 5 - link / 10 for link in range(20)},
        {0: 1.0, 15: 4.95, 7: 4.3},
        {link: rng.choice([None, 2.0]) for link in range(1, 8)},
    ]
    for offset, ratings in enumerate(batches):
        records = (
            {"place_link": f"link/{link}", "rating": rating}
            for link, rating in ratings.items()
        )
        ingests = sample.make_messages([sample.make_envelope("a", *records)], offset)
        sample.write_tables(tmp_path / "tables", listing_requests=ingests)
        leaderboard.catch_up(read_request_stream(Tables(spark, tables_dir)))
        assert (
            assert_matches_sql(
                leaderboard.leaders(), expected_sql("live_leaderboard"), tables_dir
            )
            == 5
        )


def test_late_messages_are_deduplicated_and_written_to_separate_table(spark, tmp_path):
    on_time, late = sample.make_messages(["on time", "late"])
    on_time["sent_at"] = on_time["appended_at"] - timedelta(minutes=10)
    late["sent_at"] = late["appended_at"] - timedelta(minutes=10, microseconds=1)
    tables = Tables(
        spark,
        sample.write_tables(tmp_path / "tables", probe_requests=[on_time, late, late]),
    )
    job = TrafficWindows(spark, f"{tmp_path}/traffic")
    job.catch_up(read_combined_stream(tables))
    assert [bytes(row.msg_value) for row in job.late_messages().collect()] == [b"late"]
    assert [row.n_messages for row in job.windows().collect()] == [1] * 4


def test_kafka_settings():
    topic = open_topic("kafka://one:9092,two:9092/requests")
    assert topic == KafkaTopic("one:9092,two:9092", "requests")
    assert open_topic("s3a://bucket/requests") == FileTopic("s3a://bucket/requests")
    assert (
        topic.reader_options().items()
        >= {"startingOffsets": "latest", "failOnDataLoss": "false"}.items()
    )
    timestamp_options = topic.reader_options("1970-01-01T01:00:01+01:00", batch_size=7)
    assert (
        timestamp_options.items()
        >= {"startingTimestamp": "1000", "maxOffsetsPerTrigger": "7"}.items()
    )


def test_converts_kafka_records_to_message_schema(spark, odd_dir):
    header = expr("struct('sent_at' AS key, binary('2025-03-09 01:00:00') AS value)")
    records_df = spark.range(2).select(
        when(col("id") == 0, lit(b"17")).otherwise(lit(b"anon")).alias("key"),
        lit(b"body").alias("value"),
        lit(3).alias("partition"),
        col("id").alias("offset"),
        expr("TIMESTAMP '2025-03-09 02:30:00Z'").alias("timestamp"),
        when(col("id") == 0, array(header)).alias("headers"),
    )
    messages_df = from_kafka_records(records_df)
    appended_at = sample.START + timedelta(minutes=90)
    assert messages_df.dtypes == Tables(spark, odd_dir).probes().dtypes
    assert list(map(tuple, messages_df.collect())) == [
        (0, 3, appended_at, sample.START, 17, b"body"),
        (1, 3, appended_at, None, None, b"body"),
    ]
