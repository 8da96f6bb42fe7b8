"""Sessionization and sliding-window aggregation over the request and probe topics.

A session or window is appended to its table once it is final. Until then, each batch's partial counts are buffered
in a write-once queue, so the cost of a batch doesn't grow with the lag between the topics. Reports include the
buffered counts and are therefore always complete.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    length,
    lit,
    sequence,
    when,
)

from shortlist.functions.times import slot_start, time_slot
from shortlist.operators.messages import ARRIVAL_ORDER, PROBES, REQUESTS
from shortlist.sources.commits import CommitTable
from shortlist.sources.queue import Span, TimePartitionedQueue
from shortlist.sources.tables import MESSAGE_DDL, Tables
from shortlist.streaming.job import (
    CAPTURE_LAG,
    Progress,
    WatermarkedJob,
    open_captured_topics,
)
from shortlist.workspace import cached, new_scratch_folder

SESSION_GAP = timedelta(minutes=30)
WINDOW_LENGTH = timedelta(hours=1)
WINDOW_SLIDE = timedelta(minutes=15)
LATE_AFTER = timedelta(minutes=10)


class ClientSessions(WatermarkedJob):
    """Sessionizes each client's messages across both topics and appends closed sessions to ``folder``.

    Partial sessions are buffered until both topics' watermarks pass their start time. Only sessions still open at
    that point, at most one per client, are carried as state between batches.
    """

    SCHEMA = "client_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_probes bigint, n_requests bigint"

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, f"{folder}/checkpoint")
        self.gap = gap
        self._held = self.keep(
            TimePartitionedQueue(spark, f"{folder}/held", self.SCHEMA, "started_at")
        )
        self._open = self.keep(CommitTable(spark, f"{folder}/open", self.SCHEMA))
        self._closed = CommitTable(spark, f"{folder}/sessions", self.SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select("topic", *ARRIVAL_ORDER, "client_id")

    def advance(self, messages: DataFrame, progress: Progress, batch_id: str) -> None:
        # Messages in a gap-sized slot always share a session, so pre-aggregate to limit window skew from busy clients.
        appended_at = col("appended_at")
        topic = col("topic")
        by_slot = messages.filter("client_id IS NOT NULL").groupBy(
            "client_id", time_slot(appended_at, self.gap).alias("slot")
        )
        partial_sessions = by_slot.agg(
            F.min(appended_at).alias("started_at"),
            F.max(appended_at).alias("ended_at"),
            count_if(topic == PROBES).alias("n_probes"),
            count_if(topic == REQUESTS).alias("n_requests"),
        )
        span = _combine_progress(progress)
        with cached(partial_sessions.drop("slot")) as partial_sessions:
            self._held.hold(partial_sessions, span, batch_id)
            ready_df = partial_sessions.filter(col("started_at") < span.end).union(
                self._held.within(span)
            )
            is_closed = col("ended_at") + lit(self.gap) < span.end
            with cached(
                self._joined(
                    ready_df.union(self._open.read(batch_id).drop("commit_no"))
                )
            ) as sessions:
                self._closed.append(sessions.filter(is_closed), batch_id)
                self._open.replace(sessions.filter(~is_closed), batch_id)

    def is_waiting(self) -> bool:
        return super().is_waiting() or not self._open.read().isEmpty()

    def sessions(self) -> DataFrame:
        """Return all sessions so far, both closed and open."""
        pending_df = (
            self._open.read()
            .drop("commit_no")
            .union(self._held.within(_combine_progress(self.progress()).rest()))
        )
        return self._closed.read().drop("commit_no").union(self._joined(pending_df))

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge each client's partial sessions that overlap or are within the session gap of each other."""
        client_window = Window.partitionBy("client_id").orderBy(
            "started_at", "ended_at"
        )
        previous_end = F.max("ended_at").over(
            client_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = when(
            col("started_at") <= previous_end + lit(self.gap), None
        ).otherwise(col("started_at"))
        return (
            partial_sessions.withColumn("start", session_start)
            .withColumn("start", F.max("start").over(client_window))
            .groupBy("client_id", col("start").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                *(F.sum(name).alias(name) for name in ("n_probes", "n_requests")),
            )
        )


def _combine_progress(progress: Progress) -> Span:
    """Return the time span a batch finalizes across both topics, taking the minimum of each bound."""
    return Span(*map(min, progress[REQUESTS], progress[PROBES]))


def client_sessions(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each client's traffic and count the probes and requests per session.

    A session ends after more than 30 minutes of inactivity. Messages without a client ID are excluded.
    """
    job = ClientSessions(spark, folder or new_scratch_folder(spark, "sessions"))
    job.catch_up(
        job.subscribe(
            open_captured_topics(
                Tables(spark, tables_dir), CAPTURE_LAG, REQUESTS, PROBES
            )
        )
    )
    return job.sessions()


class TrafficWindows(WatermarkedJob):
    """Aggregates both topics over sliding event-time windows and appends closed windows to ``folder``.

    Lateness depends only on ``sent_at`` and ``appended_at``, not processing time, so batch boundaries don't matter.
    Late messages are written to a separate table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/checkpoint")
        window_ddl = "topic string, window_start timestamp_ntz, n_messages bigint"
        # Count open windows per client to get exact distinct counts without collecting a set into a single row.
        counts_ddl = (
            f"{window_ddl}, client_id bigint, n_bytes bigint, open_until timestamp_ntz"
        )
        self._held = {
            topic: self.keep(
                TimePartitionedQueue(
                    spark, f"{folder}/held/{topic}", counts_ddl, "open_until"
                )
            )
            for topic in (REQUESTS, PROBES)
        }
        self._closed = CommitTable(
            spark,
            f"{folder}/windows",
            f"{window_ddl}, n_clients bigint, n_bytes bigint",
        )
        self._late = CommitTable(
            spark, f"{folder}/late", f"topic string, {MESSAGE_DDL}"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Fall back to the broker timestamp if the producer timestamp is missing or later.
        event_time = least("sent_at", "appended_at")
        is_late = col("appended_at") > event_time + lit(LATE_AFTER)
        return messages.withColumns(
            {
                "slot": when(~is_late, time_slot(event_time, WINDOW_SLIDE)),
                "n_bytes": coalesce(length("msg_value"), lit(0)).cast("long"),
                "msg_value": when(is_late, col("msg_value")),
            }
        )

    def advance(self, messages: DataFrame, progress: Progress, batch_id: str) -> None:
        slot = col("slot")
        self._late.append(messages.filter(slot.isNull()), batch_id)
        start_slots = explode(
            sequence(slot - (WINDOW_LENGTH // WINDOW_SLIDE - 1), slot)
        )
        windowed_df = messages.withColumn("slot", start_slots).withColumn(
            "window_start", slot_start(slot, WINDOW_SLIDE)
        )
        per_client = windowed_df.groupBy("topic", "window_start", "client_id")
        per_client = per_client.agg(
            count("*").alias("n_messages"), F.sum("n_bytes").alias("n_bytes")
        )
        open_until = col("window_start") + lit(
            WINDOW_LENGTH + LATE_AFTER - timedelta.resolution
        )
        with cached(per_client.withColumn("open_until", open_until)) as counts:
            finalized_counts = []
            for topic, queue in self._held.items():
                topic_counts, span = (
                    counts.filter(col("topic") == topic),
                    progress[topic],
                )
                queue.hold(topic_counts, span, batch_id)
                finalized_counts += [
                    topic_counts.filter(col("open_until") < span.end),
                    queue.within(span),
                ]
            self._closed.append(_aggregate_by_window(finalized_counts), batch_id)

    def windows(self) -> DataFrame:
        """Return all windows so far, both closed and open."""
        progress = self.progress()
        pending_counts = [
            queue.within(progress[topic].rest()) for topic, queue in self._held.items()
        ]
        return (
            self._closed.read()
            .drop("commit_no")
            .unionByName(_aggregate_by_window(pending_counts))
        )

    def late_messages(self) -> DataFrame:
        """Return the messages that arrived too late to be counted in any window."""
        return self._late.read().drop("commit_no")


def _aggregate_by_window(counts: list[DataFrame]) -> DataFrame:
    """Roll up partial per-client counts, possibly from several batches, into totals per topic and window."""
    per_client = reduce(lambda left, right: left.unionByName(right), counts)
    return per_client.groupBy("topic", "window_start").agg(
        F.sum("n_messages").alias("n_messages"),
        count_distinct("client_id").alias("n_clients"),
        F.sum("n_bytes").alias("n_bytes"),
    )


def request_traffic_windows(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Count traffic on both topics in one-hour windows sliding every 15 minutes, excluding late messages.

    A message is late if the broker appended it more than ten minutes after it was sent.
    """
    job = TrafficWindows(spark, folder or new_scratch_folder(spark, "traffic"))
    job.catch_up(
        job.subscribe(
            open_captured_topics(
                Tables(spark, tables_dir), CAPTURE_LAG, REQUESTS, PROBES
            )
        )
    )
    return job.windows()
