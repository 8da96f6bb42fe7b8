"""Base classes and helpers for streaming jobs: startup, deduplication, idempotent retries and bounded state."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime, timedelta
from threading import Lock
from typing import Protocol, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from shortlist.operators.messages import (
    PROBES,
    REQUESTS,
    union_topics,
    deduplicate_messages,
)
from shortlist.session import configure_session
from shortlist.sources.commits import CommitTable, new_tag
from shortlist.sources.files import exists
from shortlist.sources.outbox import Outbox
from shortlist.sources.queue import Span, TimePartitionedQueue
from shortlist.sources.tables import MESSAGE_DDL, Tables
from shortlist.sources.topics import EndOffsets, FileTopic, ReplySink, Topic
from shortlist.workspace import cached, scratch_dir_scope

log = logging.getLogger(__name__)

# Topic name used when a job reads a single topic.
DEFAULT_TOPIC = ""
# The time range a batch finalises for each topic. All of the topic's messages before the range's end have been read.
Progress = Mapping[str, Span]
# Maximum lateness of an out-of-order message added to a captured topic.
CAPTURE_LAG = timedelta(days=1)
# How often an idle job checks whether buffered rows have become due.
IDLE_INTERVAL = timedelta(seconds=30)

# Tag prefix for idle steps, which finalise rows between batches.
_IDLE_PREFIX = "idle-"
_TOPICS = (REQUESTS, PROBES, DEFAULT_TOPIC)
_PARTITION_KEYS = ["topic", "msg_partition"]
_HIGH_WATER_MARKS_DDL = "topic string, msg_partition bigint, top_offset bigint, last struct<time:timestamp_ntz,offset:bigint>"


class State(Protocol):
    """State that a job persists between batches."""

    def tidy(self, batch: str | None = None) -> list[str]:
        """Clean up state that is not needed even to retry ``batch``. ``None`` means no batch can be retried.

        Obsolete state written by an earlier run is not deleted; its paths are returned instead.
        """


Kept = TypeVar("Kept", bound=State)


def open_captured_topics(
    tables: Tables, max_lag: timedelta, *names: str
) -> dict[str, FileTopic]:
    """Return the captured topics, keyed by name."""
    return {name: FileTopic(tables.path(name), max_lag) for name in names}


def read_request_stream(tables: Tables) -> DataFrame:
    """Read the captured request topic as a stream."""
    return FileTopic(tables.path(REQUESTS)).stream(tables.spark)


def read_probe_stream(tables: Tables) -> DataFrame:
    """Read the captured probe topic as a stream."""
    return FileTopic(tables.path(PROBES)).stream(tables.spark)


def read_combined_stream(tables: Tables) -> DataFrame:
    """Read both captured topics as one stream, with a ``topic`` column."""
    return union_topics(read_request_stream(tables), read_probe_stream(tables))


class MicroBatchJob(ABC):
    """A ``foreachBatch`` job that processes each message in only one micro-batch and resumes from a checkpoint.

    Each partition delivers messages in order, so a row at or below its high-water mark is a duplicate, however
    late it arrives. Deduplication therefore needs one high-water mark per partition and no per-message state.

    A failed batch is retried with the same tag. Jobs read their state as it was before that tag and commit
    under it, so retries are idempotent: they complete the failed attempt without repeating its writes.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = configure_session(spark)
        self.checkpoint = checkpoint
        self._kept: list[State] = []
        self._leftovers: set[str] = set()
        self._topics: dict[str, tuple[Topic, datetime]] = {}
        self._marks = self.keep(
            CommitTable(spark, f"{checkpoint}/marks", _HIGH_WATER_MARKS_DDL)
        )

    def keep(self, state: Kept) -> Kept:
        """Register state for cleanup between batches, when it won't delay replies."""
        self._kept.append(state)
        return state

    def sending_once(self, sink: ReplySink) -> ReplySink:
        """Wrap a sink so that a retried batch publishes no duplicates. A ``FileTopic`` is already idempotent."""
        is_idempotent = isinstance(sink, FileTopic)
        return (
            sink
            if is_idempotent
            else self.keep(Outbox(self.spark, sink, f"{self.checkpoint}/outbox"))
        )

    def subscribe(
        self,
        topics: Mapping[str, Topic],
        start: str | None = None,
        batch_size: int | None = None,
    ) -> DataFrame:
        """Return a stream of one topic, or of both keyed by name, and register them for end offset lookups."""
        topics_by_name = (
            topics
            if len(topics) > 1
            else {DEFAULT_TOPIC: topic for topic in topics.values()}
        )
        self._topics = {
            name: (topic, topic.start_time(start))
            for name, topic in topics_by_name.items()
        }
        streams = {
            name: topic.stream(self.spark, start, batch_size)
            for name, topic in topics_by_name.items()
        }
        return (
            union_topics(streams[REQUESTS], streams[PROBES])
            if len(topics) > 1
            else streams[DEFAULT_TOPIC]
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Select the rows and columns that ``handle`` needs. The result is cached and must keep the arrival columns."""
        return messages

    @abstractmethod
    def handle(self, messages: DataFrame, batch: str) -> None:
        """Process the new, prepared messages of the micro-batch tagged ``batch``."""

    def start(self, messages: DataFrame, drain: bool = False) -> StreamingQuery:
        """Start or resume the job. With ``drain``, it stops after processing the currently available data."""
        writer = messages.writeStream.foreachBatch(self._on_batch)
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/query")
        return (writer.trigger(availableNow=True) if drain else writer).start()

    def serve(self, messages: DataFrame) -> None:
        """Run the job until it fails or its query is stopped."""
        self.start(messages).awaitTermination()

    def catch_up(self, messages: DataFrame) -> None:
        """Process all currently available messages, then stop."""
        query = self.start(messages, drain=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        # A batch reports progress only once it is committed. A batch interrupted before that will be retried.
        if (
            query.lastProgress
            and self._marks.commits()[-1].tag
            == f"{query.id}-{query.lastProgress.batchId}"
        ):
            self._tidy(None)

    def leftovers(self) -> list[str]:
        """Return the paths of earlier runs' state that this run found obsolete. They can be deleted at any time."""
        return sorted(
            path for path in self._leftovers.copy() if exists(self.spark, path)
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, but the query ID changes too, so the tag stays unique.
        self._step(
            batch_df,
            f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
        )

    def _step(self, batch_df: DataFrame, batch: str) -> None:
        is_duplicate = (col("msg_offset") <= col("top_offset")) & (
            _message_position() <= col("last")
        )
        # Safe to broadcast: there is one high-water mark per partition, regardless of traffic.
        high_water_marks = broadcast(self._marks.read(before=batch).drop("commit_no"))
        unseen = (
            _with_topic(batch_df)
            .join(high_water_marks, _PARTITION_KEYS, "left")
            .filter(~is_duplicate.eqNullSafe(True))
        )
        prepared = self.prepare(deduplicate_messages(unseen.select(*batch_df.columns)))
        with scratch_dir_scope(self.spark), cached(prepared) as messages:
            self.handle(messages, batch)
            self._marks.replace(self._marks_after(messages, batch), batch)
            self._tidy(batch)

    def _tidy(self, batch: str | None) -> None:
        obsolete_paths = {
            path for state in self._kept for path in state.tidy(batch)
        } - self._leftovers
        if obsolete_paths:
            log.warning(
                "State of an earlier run is no longer needed and may be removed: %s",
                sorted(obsolete_paths),
            )
            self._leftovers |= obsolete_paths

    def _marks_after(self, messages: DataFrame, batch: str) -> DataFrame:
        positions = _with_topic(messages).select(
            *_PARTITION_KEYS, "msg_offset", _message_position()
        )
        by_partition = (
            self._marks.read(before=batch)
            .drop("commit_no")
            .union(positions)
            .groupBy(*_PARTITION_KEYS)
        )
        return by_partition.agg(
            F.max("top_offset").alias("top_offset"), F.max("last").alias("last")
        )


class WatermarkedJob(MicroBatchJob):
    """A job that waits for lagging topics and partitions, because their messages can still change its results.

    A topic's watermark is the minimum over its partitions. Subscribed topics report their end offsets: a fully consumed
    partition does not block the watermark, however long it has been idle, while one with unread messages does, even
    before its first message is read. For any other stream the end offsets are unknown, so idle partitions also block
    the watermark. ``prepare`` must retain every message, so that each one counts towards the watermark.

    Spark does not trigger a batch without new messages, so while the topics are idle, ``serve`` runs *idle steps*:
    empty batches that emit the rows that have become due. A failed idle step is completed before any other work.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        super().__init__(spark, checkpoint)
        self._spans = self.keep(
            CommitTable(
                spark, f"{checkpoint}/spans", "topic string, span array<string>"
            )
        )
        self._turn, self._n_batches = Lock(), 0

    @abstractmethod
    def advance(self, messages: DataFrame, progress: Progress, batch: str) -> None:
        """Process a batch's new messages and finalise results up to ``progress``, which already includes them."""

    def reached(
        self, topic_name: str, high_water_marks: Mapping[int, Row], since: datetime
    ) -> datetime:
        """Compute a topic's watermark from its partitions' high-water marks. All earlier messages have been read."""
        topic, start_time = self._topics.get(topic_name, (None, since))
        # The checkpoint overrides a later run's start time, because there may be a backlog from before that time.
        since = since if self._spans.commits() else start_time
        end_offsets = (
            topic.ends(self.spark, since) if topic else EndOffsets(datetime.min, {})
        )
        if end_offsets.last_offsets.keys() - high_water_marks.keys():
            return since

        def get_partition_watermark(partition: int, mark: Row) -> datetime:
            is_lagging = mark.top_offset < end_offsets.last_offsets.get(
                partition, mark.top_offset
            )
            return (
                mark.last.time if is_lagging else max(mark.last.time, end_offsets.time)
            )

        watermarks = [
            get_partition_watermark(*item) for item in high_water_marks.items()
        ]
        # An empty partition's first message may still be in flight.
        if (
            end_offsets.partitions is None
            or end_offsets.partitions - high_water_marks.keys()
        ):
            watermarks.append(end_offsets.time)
        return min(watermarks, default=end_offsets.time)

    def progress(self) -> Progress:
        """Return the time range that the last batch finalised for each topic."""
        rows = self._spans.read().collect() if self._spans.commits() else []
        spans = {
            row.topic: Span(*map(datetime.fromisoformat, row.span)) for row in rows
        }
        return dict.fromkeys(_TOPICS, Span()) | spans

    def progress_after(self, messages: DataFrame, batch: str) -> Progress:
        """Return the time ranges that a batch of these prepared messages would finalise now."""
        high_water_marks = self._marks_after(messages, batch).collect()
        progress = {}
        for name, (_, since) in self.progress().items():
            topic_marks = {
                mark.msg_partition: mark
                for mark in high_water_marks
                if mark.topic == name
            }
            progress[name] = Span(
                since, max(since, self.reached(name, topic_marks, since))
            )
        return progress

    def is_waiting(self) -> bool:
        """Return whether any result is waiting on the watermark. By default, true if a registered queue has rows."""
        return any(
            state.has_rows()
            for state in self._kept
            if isinstance(state, TimePartitionedQueue)
        )

    def handle(self, messages: DataFrame, batch: str) -> None:
        self._settle(messages, self.progress_after(messages, batch), batch)

    def start(self, messages: DataFrame, drain: bool = False) -> StreamingQuery:
        self._resume_idle_step()
        return super().start(messages, drain)

    def serve(
        self, messages: DataFrame, idle_interval: timedelta = IDLE_INTERVAL
    ) -> None:
        """Run the job until it fails or its query is stopped, emitting due rows even while no messages arrive."""
        query = self.start(messages)
        try:
            while not query.awaitTermination(idle_interval.total_seconds()):
                self.settle_if_idle(query)
        finally:
            query.stop()

    def settle_if_idle(self, query: StreamingQuery) -> bool:
        """Wait until the query is idle, then run an idle step. Return whether a step ran.

        The step is skipped, with no writes, if a batch ran in the meantime, nothing is pending or no watermark advanced.
        """
        n_batches_before = self._n_batches
        # After this call, every started batch is committed, so none can be retried and need its earlier state.
        query.processAllAvailable()
        with self._turn, scratch_dir_scope(self.spark):
            if not query.isActive or n_batches_before != self._n_batches:
                return False
            if self._resume_idle_step():
                return True
            idle_tag = _IDLE_PREFIX + new_tag()
            empty_df = self._no_messages()
            spans = (
                self.progress_after(self.prepare(empty_df), idle_tag).values()
                if self.is_waiting()
                else ()
            )
            if has_advanced := any(span.since < span.until for span in spans):
                self._step(empty_df, idle_tag)
            return has_advanced

    def finish(self) -> None:
        """Finalise all pending results once the topics have ended."""
        with scratch_dir_scope(self.spark):
            self._resume_idle_step()
            remaining_spans = {
                name: span.rest() for name, span in self.progress().items()
            }
            self._settle(self.prepare(self._no_messages()), remaining_spans, "end")
            self._tidy(None)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._turn:
            self._n_batches += 1
            self._resume_idle_step()
            super()._on_batch(batch_df, batch_id)

    def _resume_idle_step(self) -> bool:
        """Complete an idle step that failed after committing its spans, if any. Spark only retries its own batches."""
        commits = self._spans.commits()
        if (
            is_unfinished := bool(commits)
            and commits[-1].tag.startswith(_IDLE_PREFIX)
            and not self._marks.find(commits[-1].tag)
        ):
            self._step(self._no_messages(), commits[-1].tag)
        return is_unfinished

    def _no_messages(self) -> DataFrame:
        return self.spark.read.schema(f"topic string, {MESSAGE_DDL}").parquet().limit(0)

    def _settle(self, messages: DataFrame, progress: Progress, batch: str) -> None:
        """Call ``advance`` with the spans of the batch's first attempt, as the topics may have grown before a retry."""
        if self._spans.find(batch):
            progress = self.progress()
        else:
            spans = [
                [bound.isoformat() for bound in span] for span in progress.values()
            ]
            spans_df = self.spark.createDataFrame(
                pa.table({"topic": list(progress), "span": spans})
            )
            self._spans.replace(spans_df.coalesce(1), batch)
        self.advance(messages, progress, batch)


def _message_position() -> Column:
    return struct(col("appended_at").alias("time"), col("msg_offset").alias("offset"))


def _with_topic(df: DataFrame) -> DataFrame:
    return df if "topic" in df.columns else df.withColumn("topic", lit(DEFAULT_TOPIC))
