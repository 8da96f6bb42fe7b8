"""The probe service, which reports whether each dataset name exists in the store."""

import logging
from collections.abc import Callable
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shortlist.functions.names import object_key
from shortlist.functions.replies import (
    EXISTS,
    NOT_EXIST,
    NOT_FOUND_CODE,
    classify_status,
    failure_status,
)
from shortlist.operators import probing, requests
from shortlist.operators.answers import to_reply_messages
from shortlist.operators.messages import ARRIVAL_ORDER, MESSAGE_ID, PROBES, REQUESTS
from shortlist.operators.outages import with_failure_status
from shortlist.sources.keyed import KeyedTable
from shortlist.sources.listing import IndexedListing
from shortlist.sources.queue import TimePartitionedQueue
from shortlist.sources.store import DatasetStore
from shortlist.sources.tables import Tables
from shortlist.sources.topics import FileTopic, ReplySink
from shortlist.streaming.job import (
    CAPTURE_LAG,
    MicroBatchJob,
    Progress,
    WatermarkedJob,
    open_captured_topics,
    read_probe_stream,
)
from shortlist.workspace import (
    cached,
    materialize,
    run_in_background,
    new_scratch_folder,
)

log = logging.getLogger(__name__)

# Re-reads a table on each call; a DataFrame would keep using its initial file listing.
Reader = Callable[[], DataFrame]
# Maps probes to the current keys that may match them, such as ``DatasetStore.keys_for``.
Lookup = Callable[[DataFrame], DataFrame]


def make_scan_lookup(read_listing: Reader) -> Lookup:
    """Build a lookup that scans a table with an ``object_key`` column. For a persisted table, an index is cheaper."""
    return lambda probes: probing.keys_for(read_listing(), probes)


def make_indexed_lookup(tables: Tables, folder: str) -> Lookup:
    """Build a lookup backed by an index in ``folder`` that stays in sync with the ``store_objects`` table."""
    return IndexedListing(
        tables.spark, tables.path("store_objects"), f"{folder}/index"
    ).keys_for


class ProbeService(MicroBatchJob):
    """Replies ``exists``, ``not exist`` or ``error`` to each probe, using one ``lookup`` call per batch.

    If listing the store fails, the batch's replies report the failure and the stream keeps running. ``outages``
    supplies known periods during which lookups are treated as failed.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        lookup: Lookup,
        replies: ReplySink,
        checkpoint: str,
        outages: Reader | None = None,
    ):
        super().__init__(spark, checkpoint)
        self.lookup, self.outages, self.replies = (
            lookup,
            outages,
            self.sending_once(replies),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return probing.with_clean_name(messages).select(*ARRIVAL_ORDER, "clean_name")

    def handle(self, messages: DataFrame, batch: str) -> None:
        try:
            # Evaluate the listing eagerly so that read failures are also caught here.
            keys = materialize(self.lookup(messages).select("object_key"), "found-keys")
        except (PySparkException, Py4JJavaError, OSError) as error:
            log.warning("Listing the store failed in batch %s: %s", batch, error)
            failure = failure_status(
                lit(NOT_FOUND_CODE if _is_not_found(error) else None)
            )
            probes = messages.withColumns({"is_listed": lit(False), "failure": failure})
        else:
            probes = messages.withColumn("failure", lit(None))
            if self.outages:
                probes = with_failure_status(messages, self.outages())
            probes = probing.with_is_listed(probes, keys)

        name = col("clean_name")
        status = classify_status(name, col("is_listed"), col("failure"))
        self.replies.publish(
            to_reply_messages(probes, status, object_key(name).alias("probe_key")),
            batch,
        )


def _is_not_found(error: Exception) -> bool:
    is_missing_path = (
        isinstance(error, PySparkException) and error.getCondition() == "PATH_NOT_FOUND"
    )
    return is_missing_path or isinstance(error, FileNotFoundError)


def probe_service(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Serve the captured probe stream and return each message's key and status.

    The replies, checkpoint and listing index are written to ``folder``. Rerunning with the same folder resumes the job.
    """
    tables = Tables(spark, tables_dir)
    folder = folder or new_scratch_folder(spark, "probes")
    replies = FileTopic(f"{folder}/replies")
    service = ProbeService(
        spark,
        lookup=make_indexed_lookup(tables, folder),
        outages=tables.outages,
        replies=replies,
        checkpoint=f"{folder}/checkpoint",
    )
    service.catch_up(read_probe_stream(tables))
    return replies.published(spark, "probe_key string").selectExpr(
        *MESSAGE_ID, "probe_key", "string(value) AS status"
    )


class LiveCache(WatermarkedJob):
    """Stores ingests and answers probes from the combined stream, so that each probe sees every earlier ingest.

    ``lookup`` finds the keys that existed before the first ingest. A probe is answered immediately if no unread ingest
    could change its result. Otherwise it is buffered until the request topic's watermark reaches its timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        store: DatasetStore,
        lookup: Lookup,
        replies: ReplySink,
        checkpoint: str,
    ):
        super().__init__(spark, checkpoint)
        self.store, self.lookup, self.replies = (
            self.keep(store),
            lookup,
            self.sending_once(replies),
        )
        name_schema = "clean_name string, stored_since timestamp_ntz"
        self._names = self.keep(
            KeyedTable(spark, f"{checkpoint}/names", name_schema, "clean_name")
        )
        probe_schema = "appended_at timestamp_ntz, msg_partition bigint, msg_offset bigint, clean_name string"
        pending_queue = TimePartitionedQueue(
            spark,
            f"{checkpoint}/waiting",
            f"{probe_schema}, sees_up_to timestamp_ntz",
            "sees_up_to",
        )
        self._waiting = self.keep(pending_queue)

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_probe = col("topic") == PROBES
        routed = requests.route_messages(
            probing.with_clean_name(messages, where=is_probe)
        )
        envelope = when(~is_probe & col("is_valid"), col("envelope")).alias("envelope")
        return routed.select(
            "topic", *ARRIVAL_ORDER, "clean_name", "dataset_name", envelope
        )

    def advance(self, messages: DataFrame, progress: Progress, batch: str) -> None:
        span = progress[REQUESTS]
        ingests = messages.filter(col("envelope").isNotNull())
        probes = messages.filter(col("topic") == PROBES).select(
            *ARRIVAL_ORDER, "clean_name"
        )
        with run_in_background(
            self.spark,
            lambda: self.store.put(requests.get_latest_payloads(ingests), batch),
        ):
            ingested_names = probing.get_ingested_names(ingests)
            by_name = ingested_names.union(
                self._names.read(ingested_names, before=batch)
            ).groupBy("clean_name")
            self._names.upsert(
                by_name.agg(F.min("stored_since").alias("stored_since")), batch
            )
            probes_with_status = self._with_status(
                probes.union(self._waiting.within(span).select(probes.columns))
            )

        stored_since = col("stored_since")
        is_ingest_independent = col("clean_name").isNull() | (
            col("is_hit") & stored_since.isNull()
        )
        is_final = is_ingest_independent | (
            coalesce(stored_since, "appended_at") <= span.end
        )
        with cached(
            probes_with_status.withColumn(
                "sees_up_to", expr("appended_at - INTERVAL 1 MICROSECOND")
            )
        ) as results:
            self._waiting.hold(results.filter(~is_final), span, batch)
            self.replies.publish(
                to_reply_messages(results.filter(is_final), "status", "stored_since"),
                batch,
            )

    def waiting(self) -> DataFrame:
        """Return the unanswered probes, with a provisional ``status`` based on the messages read so far."""
        return self._with_status(self._waiting.within(self.progress()[REQUESTS].rest()))

    def _with_status(self, probes: DataFrame) -> DataFrame:
        lookup_results = probing.with_live_status(
            probes, self.lookup(probes), self._names.read(probes)
        )
        return lookup_results.withColumn(
            "status", when(col("is_hit"), EXISTS).otherwise(NOT_EXIST)
        )


def probe_live_store(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    max_lag: timedelta = CAPTURE_LAG,
) -> DataFrame:
    """Run the captured ingests and probes through one cache, in which a dataset exists once it has been stored.

    Returns each probe's ``status``. ``stored_since`` is the timestamp of the ingest that made it a hit, if any.
    If ``folder`` is given, the job is resumable: probes ahead of the request watermark get a provisional status but no
    reply yet (see ``FileTopic`` for ``max_lag``). Otherwise the capture is treated as complete and all are answered.
    """
    tables = Tables(spark, tables_dir)
    work_folder = folder or new_scratch_folder(spark, "cache")
    store = DatasetStore(spark, f"{work_folder}/store")
    replies = FileTopic(f"{work_folder}/replies")
    lookup = make_indexed_lookup(tables, work_folder)
    cache = LiveCache(
        spark,
        store=store,
        lookup=lookup,
        replies=replies,
        checkpoint=f"{work_folder}/checkpoint",
    )
    cache.catch_up(
        cache.subscribe(open_captured_topics(tables, max_lag, REQUESTS, PROBES))
    )
    if not folder:
        cache.finish()
    published = replies.published(spark, "stored_since timestamp_ntz")
    answered = published.selectExpr(
        *MESSAGE_ID, "string(value) AS status", "stored_since"
    )
    return (
        answered.union(cache.waiting().select(answered.columns)) if folder else answered
    )
