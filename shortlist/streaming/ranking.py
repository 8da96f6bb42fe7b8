"""Ranking service that stores ingested payloads, replays stored ones, and replies with the top five records."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shortlist.functions.names import name_in_path
from shortlist.functions.replies import parse_reply_records
from shortlist.operators import answers, requests
from shortlist.operators.messages import MESSAGE_ID
from shortlist.plans.store_upkeep import load_store
from shortlist.sources.commits import INITIAL_LOAD, CommitTable
from shortlist.sources.store import ArchiveIndex, DatasetStore
from shortlist.sources.tables import Tables
from shortlist.sources.topics import FileTopic, ReplySink
from shortlist.streaming.job import MicroBatchJob, read_request_stream
from shortlist.workspace import (
    cached,
    run_in_background,
    prefetched,
    new_scratch_folder,
)

QUARANTINE_DDL = "appended_at timestamp_ntz, msg_partition bigint, msg_offset bigint, reason string, msg_value binary"


class Archive(Protocol):
    """Fallback source for replay targets that are not in the store."""

    def targets(self, paths: DataFrame) -> DataFrame:
        """Return the replay targets matching the given ``path`` values."""


class RankingService(MicroBatchJob):
    """Serves the request topic with one query plan per batch, giving the same results as sequential processing.

    Replay targets are looked up in ``store`` first, then in each of the ``archives``. The store is written before
    replies are published, so a client can replay a dataset as soon as it receives its reply. Requests that can't be
    answered are written to the ``quarantine`` table with a reason and don't stop the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        store: DatasetStore,
        replies: ReplySink,
        quarantine: str,
        checkpoint: str,
        archives: Sequence[Archive] = (),
    ):
        super().__init__(spark, checkpoint)
        self.store, self.replies, self.archives = (
            self.keep(store),
            self.sending_once(replies),
            archives,
        )
        self.quarantine = CommitTable(spark, quarantine, QUARANTINE_DDL)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return requests.route_messages(messages).select(
            *answers.REQUEST_COLUMNS, "n_records", "envelope"
        )

    def handle(self, messages: DataFrame, batch_id: str) -> None:
        valid_ingests = messages.filter("is_valid")
        paths = messages.select("path").dropna()
        targets = answers.deduplicate_targets(
            self.store.targets(paths, before=batch_id),
            *(archive.targets(paths) for archive in self.archives),
        )
        with (
            run_in_background(
                self.spark,
                lambda: self.store.put(
                    requests.get_latest_payloads(valid_ingests), batch_id
                ),
            ) as write_future,
            prefetched(
                requests.with_answer(valid_ingests).select(
                    *MESSAGE_ID, "n_records", "best"
                )
            ) as ranked_df,
            cached(
                answers.trace_requests(messages, messages, self.store.path_root)
            ) as traced_df,
            cached(
                answers.answer_requests(traced_df, ranked_df, targets)
            ) as answered_df,
        ):
            self.quarantine.append(answers.to_rejects(answered_df), batch_id)
            dataset_name = name_in_path(col("path"), self.store.path_root)
            served_df = answered_df.filter("reason IS NULL").withColumn(
                "dataset_name", dataset_name
            )
            provenance_columns = (
                "outcome",
                "dataset_name",
                "source_partition",
                "source_offset",
                "n_records",
            )
            write_future.result()
            self.replies.publish(
                answers.to_reply_messages(served_df, "reply", *provenance_columns),
                batch_id,
            )


def ranking_service(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Process the captured request stream and return each message's outcome and answer.

    The store, replies, quarantine table and checkpoint are written under ``folder``. Rerunning with the same
    folder resumes from the checkpoint and processes only the files added to the topic since the last run.
    """
    tables = Tables(spark, tables_dir)
    folder = folder or new_scratch_folder(spark, "ranking")
    archive = ArchiveIndex(spark, f"{folder}/archive")
    replies = FileTopic(f"{folder}/replies")
    with run_in_background(
        spark, lambda: archive.add(tables.snapshots(), INITIAL_LOAD)
    ):
        store = load_store(tables, f"{folder}/store")
    service = RankingService(
        spark,
        store=store,
        archives=[archive],
        replies=replies,
        quarantine=f"{folder}/quarantine",
        checkpoint=f"{folder}/checkpoint",
    )
    service.catch_up(read_request_stream(tables))

    top_records = parse_reply_records(col("value").cast("string"))
    answered_df = replies.published(spark, "outcome string").withColumn(
        "best", top_records
    )
    rejected_df = service.quarantine.read().select(
        *MESSAGE_ID, lit(answers.REJECTED).alias("outcome")
    )
    return answered_df.selectExpr(
        *MESSAGE_ID,
        "outcome",
        "best.place_link AS place_links",
        "best.rating AS ratings",
    ).unionByName(rejected_df, allowMissingColumns=True)
