"""Recovery drills that deliberately stop the services to check that no reply is lost or duplicated."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit

from shortlist.functions.replies import parse_reply_records
from shortlist.operators.messages import MESSAGE_ID
from shortlist.plans.store_upkeep import load_store
from shortlist.sources.outbox import ReplyFolder
from shortlist.sources.tables import Tables
from shortlist.sources.topics import FileTopic, ReplySink
from shortlist.streaming.job import read_probe_stream, read_request_stream
from shortlist.streaming.probing import ProbeService, make_indexed_lookup
from shortlist.streaming.ranking import RankingService
from shortlist.streaming.redrive import ProbeRedrive
from shortlist.workspace import new_scratch_folder

FIRST_RUN_CUTOFF = "2025-03-17 00:00:00"
PENDING = "pending"


@dataclass
class _RunTaggingSink:
    """Tags replies with their run number before publishing them."""

    sink: ReplySink
    run_no: int

    def publish(self, replies: DataFrame, batch: str) -> None:
        self.sink.publish(replies.withColumn("run_no", lit(self.run_no)), batch)


@dataclass
class _FailingSink:
    """Raises ``ConnectionError`` instead of publishing."""

    was_reached: bool = False

    def publish(self, replies: DataFrame, batch: str) -> None:
        self.was_reached = True
        raise ConnectionError(f"The drill cuts off the replies of batch {batch}.")


@dataclass
class _LostAckSink:
    """Publishes to a folder, but raises right after the first publish to simulate a lost acknowledgement."""

    folder: ReplyFolder
    was_reached: bool = False

    def publish(self, replies: DataFrame, batch: str) -> None:
        self.folder.publish(replies, batch)
        if not self.was_reached:
            self.was_reached = True
            raise ConnectionError(
                f"The drill loses the receipt for the replies of batch {batch}."
            )

    def delivered(self, spark: SparkSession, since: datetime) -> DataFrame:
        return self.folder.delivered(spark, since)


@contextmanager
def _expect_sink_failure(sink: _FailingSink | _LostAckSink) -> Iterator[None]:
    """Suppress the failure injected by ``sink``, but re-raise any failure that occurs before it."""
    try:
        yield
    except StreamingQueryException:
        if not sink.was_reached:
            raise


def probe_service_restart(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    first_stop: str = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Serve the probes in three runs that share a checkpoint, and return the replies with their run numbers.

    The first run sees the messages before ``first_stop``, the second sees all of them, and the third has no new input.
    """
    tables = Tables(spark, tables_dir)
    folder = folder or new_scratch_folder(spark, "probe-drill")
    topic = FileTopic(f"{folder}/topic")
    replies = FileTopic(f"{folder}/replies")
    is_before_cutoff = col("appended_at") < lit(first_stop).cast("timestamp_ntz")
    for run_no, input_filter in enumerate(
        (is_before_cutoff, ~is_before_cutoff, None), start=1
    ):
        if input_filter is not None:
            tables.probes().filter(input_filter).write.mode("append").parquet(
                topic.path
            )
        service = ProbeService(
            spark,
            lookup=make_indexed_lookup(tables, folder),
            replies=_RunTaggingSink(replies, run_no),
            checkpoint=f"{folder}/checkpoint",
        )
        service.catch_up(topic.stream(spark))
    return replies.published(spark, "run_no int").selectExpr(
        *MESSAGE_ID, "string(value) AS status", "run_no"
    )


def ranking_service_restart(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Fail the ranking service between writing to the store and publishing, restart it and return the replies.

    Each reply identifies its source ingest, which shows that no retried replay read a later ingest.
    """
    tables, folder = Tables(spark, tables_dir), folder or new_scratch_folder(
        spark, "ranking-drill"
    )
    store = load_store(tables, f"{folder}/store")
    replies = FileTopic(f"{folder}/replies")

    def run_service(sink: ReplySink) -> None:
        service = RankingService(
            spark,
            store=store,
            replies=sink,
            quarantine=f"{folder}/quarantine",
            checkpoint=f"{folder}/checkpoint",
        )
        service.catch_up(read_request_stream(tables))

    with _expect_sink_failure(failing_sink := _FailingSink()):
        run_service(failing_sink)
    run_service(replies)

    provenance_schema = "dataset_name string, source_partition bigint, source_offset bigint, n_records bigint"
    best_rating = get(parse_reply_records(col("value").cast("string")), 0)["rating"]
    return (
        replies.published(spark, provenance_schema)
        .withColumn("best_rating", best_rating)
        .drop("key", "value")
    )


def failed_probe_redrive(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Queue the probes whose lookup failed, and answer each exactly once when the store recovers.

    A failure is injected right after the first publish, and the job restarts from its checkpoint. Returns each queued
    probe with its ``due_at``, its ``status`` (``pending`` until answered) and its reply count in the output, which
    does not deduplicate. Rerunning with the same ``folder`` resumes the job.
    """
    tables = Tables(spark, tables_dir)
    folder = folder or new_scratch_folder(spark, "redrive")
    sink = _LostAckSink(ReplyFolder(f"{folder}/replies"))
    lookup = make_indexed_lookup(tables, folder)
    job = ProbeRedrive(
        spark,
        lookup=lookup,
        outages=tables.outages,
        replies=sink,
        checkpoint=f"{folder}/checkpoint",
    )
    with _expect_sink_failure(sink):
        job.catch_up(read_probe_stream(tables))
    job.catch_up(read_probe_stream(tables))

    replies = sink.folder.published(spark, "due_at timestamp_ntz").withColumn(
        "status", col("value").cast("string")
    )
    reply_counts = replies.groupBy(*MESSAGE_ID, "due_at", "status").agg(
        count("*").alias("n_replies")
    )
    return reply_counts.union(
        job.pending().select(*MESSAGE_ID, "due_at", lit(PENDING), lit(0))
    )
