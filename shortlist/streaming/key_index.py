"""An index of every key prefix a probe can match, which keeps lookup cost independent of the store's size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from shortlist.functions.names import SUFFIX, folder_key, names_matching, object_key
from shortlist.functions.replies import EXISTS
from shortlist.operators.messages import ARRIVAL_ORDER
from shortlist.operators.requests import route_messages
from shortlist.sources.commits import INITIAL_LOAD
from shortlist.sources.keyed import ROWS_PER_PARTITION, KeyedTable
from shortlist.sources.tables import Tables
from shortlist.sources.topics import FileTopic
from shortlist.streaming.job import (
    MicroBatchJob,
    read_probe_stream,
    read_request_stream,
)
from shortlist.streaming.probing import ProbeService
from shortlist.workspace import new_scratch_folder


class KeyIndex(MicroBatchJob):
    """Maintains one row per stored key prefix that a probe can look up, updated from the ingest stream.

    Rows are hash partitioned, about ``rows_per_partition`` each, and a lookup reads only the partitions for its names.
    Each batch writes its changed rows as a small commit, which is later compacted into only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rows_per_partition: int = ROWS_PER_PARTITION,
    ):
        super().__init__(spark, f"{folder}/checkpoint")

        def register_table(name: str, schema: str, key_col: str) -> KeyedTable:
            return self.keep(
                KeyedTable(
                    spark,
                    f"{folder}/{name}",
                    schema,
                    key_col,
                    rows_per_partition=rows_per_partition,
                )
            )

        self.entries = register_table(
            "entries",
            "probe_key string, n_keys bigint, last_written timestamp_ntz",
            "probe_key",
        )
        # Track the stored keys that an ingest could write again, to avoid double counting them.
        self._folders = register_table("folders", "object_key string", "object_key")

    def load(self, objects: DataFrame) -> None:
        """Bootstrap the index from an object listing. Later calls are no-ops."""
        keys = objects.select(
            "object_key",
            lit(1).alias("n_keys"),
            col("last_modified").alias("last_written"),
        )
        self.entries.load(_aggregate_entries(_build_index_entries(keys)), INITIAL_LOAD)
        self._folders.load(
            keys.select("object_key").filter(col("object_key").endswith(f"{SUFFIX}/")),
            INITIAL_LOAD,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        ingests = route_messages(messages).filter("is_valid")
        return ingests.select(
            *ARRIVAL_ORDER, folder_key(col("dataset_name")).alias("object_key")
        )

    def handle(self, messages: DataFrame, batch: str) -> None:
        written_keys = messages.groupBy("object_key").agg(
            F.max("appended_at").alias("last_written")
        )
        existing_keys = self._folders.read(written_keys, before=batch).withColumn(
            "n_keys", lit(0)
        )
        keys = written_keys.join(existing_keys, "object_key", "left").fillna(
            1, "n_keys"
        )
        updates = _build_index_entries(keys)
        self.entries.upsert(
            _aggregate_entries(
                updates.unionByName(self.entries.read(updates, before=batch))
            ),
            batch,
        )
        self._folders.upsert(keys.filter("n_keys = 1").select("object_key"), batch)

    def keys_for(self, probes: DataFrame) -> DataFrame:
        """Return a listing that gives the same results as the full store for the probes' ``clean_name`` values."""
        probe_keys = probes.select(object_key(col("clean_name")).alias("probe_key"))
        return self.entries.read_stems(probe_keys).select(
            col("probe_key").alias("object_key")
        )


def _build_index_entries(keys: DataFrame) -> DataFrame:
    names = keys.withColumn("name", explode(names_matching(col("object_key"))))
    return names.select(
        object_key(col("name")).alias("probe_key"), "n_keys", "last_written"
    )


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("probe_key")
        .agg(F.sum("n_keys"), F.max("last_written"))
        .toDF(*entries.columns)
    )


def probe_key_index(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Index the listing and the ingests by probe key, and serve the captured probes from the index.

    Returns each entry with the number of stored keys it prefixes, their latest write time and its probe hit count.
    """
    tables = Tables(spark, tables_dir)
    index = KeyIndex(spark, folder or new_scratch_folder(spark, "key-index"))
    index.load(tables.objects())
    index.catch_up(read_request_stream(tables))

    # Reprocess all probes, since the index may have grown since the last run.
    service_folder = new_scratch_folder(spark, "probes")
    replies = FileTopic(f"{service_folder}/replies")
    service = ProbeService(
        spark,
        lookup=index.keys_for,
        replies=replies,
        checkpoint=f"{service_folder}/checkpoint",
    )
    service.catch_up(read_probe_stream(tables))
    hits = replies.published(spark, "probe_key string").filter(
        col("value").cast("string") == EXISTS
    )
    hit_counts = hits.groupBy("probe_key").agg(count("*").alias("n_probes"))
    return (
        index.entries.read().join(hit_counts, "probe_key", "left").fillna(0, "n_probes")
    )
