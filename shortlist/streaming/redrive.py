"""Redrive probes that failed during an outage, so that clients don't have to retry."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shortlist.functions.replies import classify_status
from shortlist.functions.times import clock_time
from shortlist.operators import probing
from shortlist.operators.answers import to_reply_messages
from shortlist.operators.messages import ARRIVAL_ORDER
from shortlist.operators.outages import merge_error_outages, join_downtimes
from shortlist.sources.queue import TimePartitionedQueue
from shortlist.sources.topics import ReplySink
from shortlist.streaming.job import DEFAULT_TOPIC, Progress, WatermarkedJob
from shortlist.streaming.probing import Lookup, Reader
from shortlist.workspace import cached, materialize

_PROBE_DDL = "appended_at timestamp_ntz, msg_partition bigint, msg_offset bigint, clean_name string"


class ProbeRedrive(WatermarkedJob):
    """Queues probes whose lookup failed with an error and publishes their status once the store recovers.

    The watermark is the latest message time across all partitions, or the start of the outage if the store is still
    down at that time. Queued probes older than the watermark are due. The queue is keyed by probe time, so an
    ongoing outage doesn't need a known end time. Each reply includes ``due_at``, the end of the probe's downtime.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        lookup: Lookup,
        outages: Reader,
        replies: ReplySink,
        checkpoint: str,
    ):
        super().__init__(spark, checkpoint)
        self.lookup, self.outages, self.replies = (
            lookup,
            outages,
            self.sending_once(replies),
        )
        self._queue = self.keep(
            TimePartitionedQueue(
                spark, f"{checkpoint}/queue", _PROBE_DDL, "appended_at"
            )
        )
        self._downtimes: DataFrame | None = None

    def prepare(self, messages: DataFrame) -> DataFrame:
        return probing.with_clean_name(messages).select(*ARRIVAL_ORDER, "clean_name")

    def progress_after(self, messages: DataFrame, batch_id: str) -> Progress:
        self._downtimes = materialize(merge_error_outages(self.outages()), "downtimes")
        return super().progress_after(messages, batch_id)

    def finish(self) -> None:
        """Do nothing, since reaching the end of the topic doesn't mean the store has recovered."""

    def reached(
        self,
        topic: str,
        partition_marks: Mapping[int, Row],
        previous_watermark: datetime,
    ) -> datetime:
        if not partition_marks:
            return previous_watermark
        latest_time = max(mark.last.time for mark in partition_marks.values())
        has_ended = (col("ended_at") <= clock_time(latest_time)).eqNullSafe(True)
        return min(
            latest_time,
            self._downtimes.filter(~has_ended).agg(F.min("started_at")).first()[0]
            or latest_time,
        )

    def advance(self, messages: DataFrame, progress: Progress, batch_id: str) -> None:
        span = progress[DEFAULT_TOPIC]
        named_probes = messages.filter("clean_name IS NOT NULL")
        with cached(join_downtimes(named_probes, self._downtimes)) as failed_probes:
            self._queue.hold(failed_probes, span, batch_id)
            queued_probes = join_downtimes(
                self._queue.within(span), self._downtimes, "left"
            )
            with cached(
                failed_probes.filter(col("appended_at") < span.end).unionByName(
                    queued_probes
                )
            ) as due_probes:
                checked_probes = probing.with_is_listed(
                    due_probes, self.lookup(due_probes)
                )
                status = classify_status(col("clean_name"), col("is_listed"), lit(None))
                self.replies.publish(
                    to_reply_messages(checked_probes, status, "due_at"), batch_id
                )

    def pending(self) -> DataFrame:
        """Return the probes still queued, with a ``due_at`` that is null until the outage's end time is known."""
        return join_downtimes(
            self._queue.within(self.progress()[DEFAULT_TOPIC].rest()),
            merge_error_outages(self.outages()),
            "left",
        )
