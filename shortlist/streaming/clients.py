"""Streaming jobs that analyse client behaviour: retries, follow-up requests and the most probed dataset names."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from shortlist.functions.names import name_in_path
from shortlist.operators.messages import ARRIVAL_ORDER, MESSAGE_ID, PROBES, REQUESTS
from shortlist.operators.ordered import Ordering, sessionise_slots, time_range_bucket
from shortlist.operators.probing import with_clean_name
from shortlist.operators.requests import route_messages
from shortlist.operators.sketches import merge_frequent_items
from shortlist.sources.commits import CommitTable
from shortlist.sources.queue import Span, TimePartitionedQueue
from shortlist.sources.tables import MESSAGE_DDL, Tables
from shortlist.streaming.job import (
    CAPTURE_LAG,
    DEFAULT_TOPIC,
    MicroBatchJob,
    Progress,
    WatermarkedJob,
    open_captured_topics,
    read_probe_stream,
)
from shortlist.workspace import cached, new_scratch_folder

RETRY_WINDOW = timedelta(seconds=60)
FOLLOW_UP_WINDOW = timedelta(minutes=10)
# Report names with at least 0.1% of all probes. The number of counters bounds the error at half that threshold.
HOT_NAME_SHARE = 1_000
N_NAME_COUNTERS = 2_000


class RetryDeduplicator(WatermarkedJob):
    """Copies a topic to ``folder``, dropping producer retries.

    A retry has the same client, send time and body as a message at most a minute earlier, which may itself be
    a retry. Duplicates of a request therefore form a session, and only its first message is kept. A message is buffered
    until every partition has passed its timestamp, because the original may be in a lagging partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/checkpoint")
        self._recent = self.keep(
            CommitTable(
                spark, f"{folder}/recent", "digest binary, appended_at timestamp_ntz"
            )
        )
        self._held = self.keep(
            TimePartitionedQueue(
                spark, f"{folder}/held", f"{MESSAGE_DDL}, digest binary", "appended_at"
            )
        )
        self.cleaned = CommitTable(spark, f"{folder}/cleaned", MESSAGE_DDL)

    def prepare(self, messages: DataFrame) -> DataFrame:
        dedup_key = to_json(
            struct("client_id", col("sent_at").cast("string"), sha2("msg_value", 256))
        )
        return messages.drop("topic").withColumn("digest", unhex(sha2(dedup_key, 256)))

    def advance(self, messages: DataFrame, progress: Progress, batch: str) -> None:
        span = progress[DEFAULT_TOPIC]
        event_time = col("appended_at")
        self._held.hold(messages, span, batch)
        ready = messages.filter(event_time < span.end).unionByName(
            self._held.within(span)
        )
        recent = self._recent.read(batch)
        self.cleaned.append(_drop_retries(ready, recent), batch)
        last_seen = (
            recent.select("digest", event_time)
            .union(ready.select("digest", event_time))
            .groupBy("digest")
        )
        last_seen = last_seen.agg(F.max(event_time).alias("appended_at"))
        self._recent.replace(
            last_seen.filter(event_time + lit(RETRY_WINDOW) >= span.end), batch
        )

    def kept(self) -> DataFrame:
        """Return the deduplicated messages, plus buffered messages not identified as retries so far."""
        cleaned = self.cleaned.read().drop("commit_no")
        buffered = self._held.within(self.progress()[DEFAULT_TOPIC].rest())
        return cleaned.union(
            _drop_retries(buffered, self._recent.read()).select(cleaned.columns)
        )


def _drop_retries(messages: DataFrame, recent: DataFrame) -> DataFrame:
    """Drop messages that are retries of another row in ``messages`` or of a ``digest`` in ``recent``."""
    # Previously finalised rows have a null message ID, so they also sort first on timestamp ties.
    attempts = messages.select("digest", *ARRIVAL_ORDER).unionByName(
        recent, allowMissingColumns=True
    )
    slots = sessionise_slots(
        attempts,
        ["digest"],
        "appended_at",
        RETRY_WINDOW,
        F.min(struct(*ARRIVAL_ORDER)).alias("first"),
    )
    first_attempt_ids = slots.filter("first_at = started_at").select(
        "first.msg_partition", "first.msg_offset"
    )
    return messages.join(first_attempt_ids, list(MESSAGE_ID), "left_semi")


def drop_resent_requests(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    max_lag: timedelta = CAPTURE_LAG,
) -> DataFrame:
    """Remove producer retries from the request stream, so that each request is stored and answered once.

    Returns the retained messages; their bodies are written to the ``cleaned`` table in ``folder``. If ``folder`` is
    given, the job is resumable and the latest messages stay buffered; see ``FileTopic`` for ``max_lag``.
    Otherwise the capture is treated as complete.
    """
    job = RetryDeduplicator(spark, folder or new_scratch_folder(spark, "resends"))
    job.catch_up(
        job.subscribe(
            open_captured_topics(Tables(spark, tables_dir), max_lag, REQUESTS)
        )
    )
    if not folder:
        job.finish()
    n_bytes = length("msg_value").cast("long").alias("n_bytes")
    return job.kept().select(*MESSAGE_ID, "appended_at", "client_id", n_bytes)


class FollowUpMatcher(WatermarkedJob):
    """Matches each probe with its client's first request for that dataset in the next ten minutes.

    An interval join would pair every probe from a busy client with all of its requests. Scanning both topics in
    reverse time order and carrying the last seen request gives each probe only its first match. Messages are buffered
    until both topics' watermarks pass them. After that, only unmatched probes stay in state, until they time out.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/checkpoint")
        id_schema = "msg_partition bigint, msg_offset bigint"
        result_schema = f"{id_schema}, follow_up string, request_partition bigint, request_offset bigint"
        event_schema = f"topic string, appended_at timestamp_ntz, {id_schema}, client_id bigint, name string, route string"
        self._held = self.keep(
            TimePartitionedQueue(spark, f"{folder}/held", event_schema, "appended_at")
        )
        self._waiting = self.keep(CommitTable(spark, f"{folder}/waiting", event_schema))
        self._settled = CommitTable(spark, f"{folder}/follow_ups", result_schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_probe = col("topic") == PROBES
        routed = route_messages(with_clean_name(messages, where=is_probe))
        name = (
            when(is_probe, col("clean_name"))
            .when(col("is_valid"), col("dataset_name"))
            .otherwise(name_in_path(col("path")))
        )
        route = when(~is_probe, col("route"))
        return routed.select(
            "topic",
            *ARRIVAL_ORDER,
            "client_id",
            name.alias("name"),
            route.alias("route"),
        )

    def advance(self, messages: DataFrame, progress: Progress, batch: str) -> None:
        span = _combine_progress(progress)
        events = messages.dropna(subset=["client_id", "name"])
        self._held.hold(events, span, batch)
        ready = events.filter(col("appended_at") < span.end).union(
            self._held.within(span)
        )
        is_pending = col("request").isNull() & (
            col("appended_at") + lit(FOLLOW_UP_WINDOW) >= span.end
        )
        with cached(
            _match_probes_to_requests(
                ready.union(self._waiting.read(batch).drop("commit_no"))
            )
        ) as probes:
            self._settled.append(probes.filter(~is_pending), batch)
            self._waiting.replace(probes.filter(is_pending), batch)

    def is_waiting(self) -> bool:
        return super().is_waiting() or not self._waiting.read().isEmpty()

    def results(self) -> DataFrame:
        """Return one row per probe. Pending probes get a provisional match from the messages read so far."""
        finalised = self._settled.read().drop("commit_no")
        buffered = self._held.within(_combine_progress(self.progress()).rest())
        pending = _match_probes_to_requests(
            buffered.union(self._waiting.read().drop("commit_no"))
        )
        return finalised.union(pending.select(finalised.columns))


def _combine_progress(progress: Progress) -> Span:
    return Span(*map(min, progress[REQUESTS], progress[PROBES]))


def _match_probes_to_requests(events: DataFrame) -> DataFrame:
    """Return the probes in ``events``, each with the first matching ``request`` in its follow-up window."""
    event_time = col("appended_at")
    is_probe = col("topic") == PROBES
    request = col("request")
    sort_cols = [event_time.desc(), is_probe, *map(desc, MESSAGE_ID)]
    reverse_order = Ordering(
        ["client_id", "name"], sort_cols, time_range_bucket(events, "appended_at")
    )
    return (
        reverse_order.with_latest(
            events, "request", when(~is_probe, struct(*ARRIVAL_ORDER, "route"))
        )
        .filter(is_probe)
        .withColumn(
            "request",
            when(request["appended_at"] <= event_time + lit(FOLLOW_UP_WINDOW), request),
        )
        .withColumns(
            {
                "follow_up": coalesce(request["route"], lit("none")),
                "request_partition": request["msg_partition"],
                "request_offset": request["msg_offset"],
            }
        )
    )


def probe_follow_up(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Match each probe with its client's next request for the dataset, to check which clients follow the protocol.

    ``follow_up`` is ``ingest``, ``replay`` or ``none``. Probes without a client or a name are excluded.
    """
    job = FollowUpMatcher(spark, folder or new_scratch_folder(spark, "follow-ups"))
    job.catch_up(
        job.subscribe(
            open_captured_topics(
                Tables(spark, tables_dir), CAPTURE_LAG, REQUESTS, PROBES
            )
        )
    )
    return job.results()


class HotNameTracker(MicroBatchJob):
    """Tracks the most probed names, persisting a fixed number of counters in ``folder`` between batches."""

    def __init__(
        self, spark: SparkSession, folder: str, n_counters: int = N_NAME_COUNTERS
    ):
        super().__init__(spark, f"{folder}/checkpoint")
        self.n_counters = n_counters
        self._counters = self.keep(
            CommitTable(spark, f"{folder}/counters", "clean_name string, n bigint")
        )
        self._total = self.keep(CommitTable(spark, f"{folder}/total", "n bigint"))

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            with_clean_name(messages)
            .filter("clean_name IS NOT NULL")
            .select(*ARRIVAL_ORDER, "clean_name")
        )

    def handle(self, messages: DataFrame, batch: str) -> None:
        probes = messages.select("clean_name", lit(1).alias("n"))
        counts = self._counters.read(batch).drop("commit_no").union(probes)
        self._counters.replace(
            merge_frequent_items(counts, "clean_name", self.n_counters), batch
        )
        total = (
            self._total.read(batch)
            .select("n")
            .union(probes.select("n"))
            .agg(F.sum("n").alias("n"))
        )
        self._total.replace(total, batch)

    def hot_names(self, share: int = HOT_NAME_SHARE) -> DataFrame:
        """Return names whose count is at least ``1 / share`` of all probes. Counts are lower bounds."""
        counts = self._counters.read().select(
            "clean_name",
            col("n").alias("approx_probes"),
            self._total.read().select("n").scalar().alias("n_total"),
        )
        return counts.filter(col("approx_probes") * share >= col("n_total"))


def approx_hot_names(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the most probed dataset names on the stream without keeping a count for every name.

    ``approx_probes`` underestimates the true count by at most ``n_total / 2000``.
    """
    job = HotNameTracker(spark, folder or new_scratch_folder(spark, "hot-names"))
    job.catch_up(read_probe_stream(Tables(spark, tables_dir)))
    return job.hot_names()
