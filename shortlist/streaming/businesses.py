"""Business tables that are updated incrementally from the ingest stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from shortlist.functions.records import (
    DEFAULT_TOP_K,
    FIELDS,
    FIELDS_DDL,
    is_valid_rating,
    parse_number,
)
from shortlist.operators.messages import ARRIVAL_ORDER, MESSAGE_ID
from shortlist.operators.ordered import Ordering
from shortlist.operators.ranking import rating_and_reviews_order, last_per_key, top_k
from shortlist.operators.requests import explode_ingest_records, route_messages
from shortlist.sources.commits import INITIAL_LOAD, CommitTable
from shortlist.sources.keyed import KeyedTable
from shortlist.sources.tables import Tables
from shortlist.streaming.job import MicroBatchJob, read_request_stream
from shortlist.workspace import cached, new_scratch_folder

RATING_DROP_THRESHOLD = 0.5
RESERVE_SIZE = 100

_RECORD_ORDER = (*ARRIVAL_ORDER, "row_pos", "record_pos")
_ARRIVAL_DDL = "appended_at timestamp_ntz, msg_partition bigint, msg_offset bigint"


def _extract_business_records(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract the records with a non-null ``place_link`` from valid ingests."""
    return explode_ingest_records(
        route_messages(messages).filter("is_valid"), fields
    ).filter("place_link IS NOT NULL")


def _select_newer_records(
    records: DataFrame, table: KeyedTable, batch: str
) -> DataFrame:
    """Return each business's latest record if it is newer than the table's. ``known`` holds any existing row."""
    existing = table.read(records, before=batch).select(
        "place_link", struct("*").alias("known")
    )
    is_newer = struct(*ARRIVAL_ORDER) > struct(
        *(col("known")[column].alias(column) for column in ARRIVAL_ORDER)
    )
    return (
        last_per_key(records, ["place_link"], _RECORD_ORDER)
        .join(existing, "place_link", "left")
        .filter(is_newer)
    )


class BusinessMaster(MicroBatchJob):
    """Maintains one current row per business in ``folder``. An ingested record replaces the whole row."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/checkpoint")
        schema = f"{FIELDS_DDL}, seen_at timestamp_ntz, origin string, {_ARRIVAL_DDL}"
        self.table = self.keep(
            KeyedTable(spark, f"{folder}/master", schema, "place_link")
        )

    def load(self, archived: DataFrame) -> None:
        """Initialize the table from the latest archived records. Subsequent calls are no-ops."""
        df = archived.select(
            *FIELDS, col("fetched_at").alias("seen_at"), lit("archive").alias("origin")
        )
        self.table.load(df, INITIAL_LOAD)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _extract_business_records(messages, FIELDS).drop("dataset_name")

    def handle(self, messages: DataFrame, batch: str) -> None:
        origin = when(col("known.origin") != "ingest", "both").otherwise("ingest")
        updates = _select_newer_records(messages, self.table, batch)
        self.table.upsert(
            updates.withColumns({"seen_at": col("appended_at"), "origin": origin}),
            batch,
        )


def business_master_upsert(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain one current row per business by upserting streamed ingests into a table initialized from the archive.

    ``origin`` indicates whether a business was seen in the ``archive``, in an ``ingest`` or in ``both``.
    """
    tables = Tables(spark, tables_dir)
    master = BusinessMaster(spark, folder or new_scratch_folder(spark, "master"))
    master.load(tables.businesses(*FIELDS))
    master.catch_up(read_request_stream(tables))
    return master.table.read().drop(*ARRIVAL_ORDER)


class Leaderboard(MicroBatchJob):
    """Maintains the top five businesses of each type in ``folder`` as ratings change.

    The leaderboard also stores a reserve of runners-up, so a business that drops out can be replaced without a full
    scan. The reserve ends with a cutoff marker: a copy of the first excluded business. Every business ranked above
    the marker is on the leaderboard, which is rebuilt only when a marker reaches the top five.
    """

    def __init__(
        self, spark: SparkSession, folder: str, reserve_size: int = RESERVE_SIZE
    ):
        super().__init__(spark, f"{folder}/checkpoint")
        self.n_kept = DEFAULT_TOP_K + reserve_size
        schema = f"type string, place_link string, name string, rating double, review_count double, {_ARRIVAL_DDL}"
        self._businesses = self.keep(
            KeyedTable(spark, f"{folder}/businesses", schema, "place_link")
        )
        self._board = self.keep(
            CommitTable(
                spark,
                f"{folder}/leaderboard",
                f"{schema}, rank_no int, is_marker boolean",
            )
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        records = _extract_business_records(
            messages, ("type", "place_link", "name", "rating", "review_count")
        )
        return records.drop("dataset_name").withColumn(
            "review_count", parse_number(col("review_count"))
        )

    def handle(self, messages: DataFrame, batch: str) -> None:
        newer_records = _select_newer_records(messages, self._businesses, batch)
        with cached(newer_records.drop("known", "row_pos", "record_pos")) as updates:
            self._businesses.upsert(updates, batch)
            previous_board = self._board.read(before=batch).drop("rank_no", "commit_no")
            unchanged = previous_board.filter("NOT is_marker").join(
                updates, "place_link", "left_anti"
            )
            candidates = unchanged.unionByName(
                previous_board.filter("is_marker")
            ).unionByName(_select_leaderboard_candidates(updates))
            with cached(self._cut(candidates)) as board:
                needs_rebuild = not board.filter(
                    col("is_marker") & (col("rank_no") <= DEFAULT_TOP_K)
                ).isEmpty()
                self._board.replace(
                    (
                        self._cut(
                            _select_leaderboard_candidates(self._businesses.read())
                        )
                        if needs_rebuild
                        else board
                    ),
                    batch,
                )

    def leaders(self) -> DataFrame:
        """Return the current top five businesses of each type."""
        top = self._board.read().filter(col("rank_no") <= DEFAULT_TOP_K)
        return top.select(
            "type",
            "rank_no",
            "place_link",
            "name",
            "rating",
            col("appended_at").alias("seen_at"),
        )

    def _cut(self, candidates: DataFrame) -> DataFrame:
        """Rank candidates per type and truncate at the existing cutoff marker, or a new one after ``n_kept`` rows."""
        rank_no = col("rank_no")
        ranked = top_k(
            candidates,
            ["type"],
            [*rating_and_reviews_order(), desc("is_marker")],
            self.n_kept + 1,
        )
        marked = ranked.withColumn(
            "is_marker", col("is_marker") | (rank_no > self.n_kept)
        )
        cutoff_rank = F.min(when(col("is_marker"), rank_no)).over(
            Window.partitionBy("type")
        )
        return (
            marked.withColumn("end", cutoff_rank)
            .filter(rank_no <= coalesce("end", rank_no))
            .drop("end")
        )


def _select_leaderboard_candidates(businesses: DataFrame) -> DataFrame:
    return businesses.filter(is_valid_rating(col("rating"))).withColumn(
        "is_marker", lit(False)
    )


def live_leaderboard(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a running top five per business type from the ingest stream, and return the current ranking.

    Each business is ranked by its latest ingested record, and is excluded if that record has no valid rating.
    """
    board = Leaderboard(spark, folder or new_scratch_folder(spark, "leaderboard"))
    board.catch_up(read_request_stream(Tables(spark, tables_dir)))
    return board.leaders()


class RatingDropAlerts(MicroBatchJob):
    """Appends an alert to ``folder`` when an ingested rating is at least ``drop`` below the business's previous one."""

    def __init__(
        self, spark: SparkSession, folder: str, drop: float = RATING_DROP_THRESHOLD
    ):
        super().__init__(spark, f"{folder}/checkpoint")
        self.drop = drop
        last_seen_schema = f"place_link string, rating double, {_ARRIVAL_DDL}"
        self._last_seen = self.keep(
            KeyedTable(spark, f"{folder}/last_seen", last_seen_schema, "place_link")
        )
        self.alerts = CommitTable(
            spark,
            f"{folder}/alerts",
            "msg_partition bigint, msg_offset bigint, place_link string, old_rating double, new_rating double, "
            "old_seen_at timestamp_ntz",
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        rated = _extract_business_records(messages, ("place_link", "rating")).filter(
            is_valid_rating(col("rating"))
        )
        return last_per_key(rated, [*MESSAGE_ID, "place_link"], _RECORD_ORDER).select(
            "place_link", "rating", *ARRIVAL_ORDER
        )

    def handle(self, messages: DataFrame, batch: str) -> None:
        previous_ratings = self._last_seen.read(messages, before=batch)
        ratings = messages.withColumn("is_new", lit(True)).unionByName(
            previous_ratings, allowMissingColumns=True
        )
        ordering = Ordering.by_time(["place_link"], ARRIVAL_ORDER, messages)
        with_neighbours = ordering.with_neighbours(
            ratings, struct("rating", "appended_at")
        )
        with cached(with_neighbours.filter("is_new")) as new_ratings:
            alerts = new_ratings.filter(
                F.round(col("previous.rating") - col("rating"), 6) >= self.drop
            ).selectExpr(
                *MESSAGE_ID,
                "place_link",
                "previous.rating AS old_rating",
                "rating AS new_rating",
                "previous.appended_at AS old_seen_at",
            )
            self.alerts.append(alerts, batch)
            self._last_seen.upsert(new_ratings.filter("next IS NULL"), batch)


def rating_drop_alerts(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert whenever an ingest lowers a business's rating by half a point or more.

    Each alert includes the ingest's message id and both ratings. Only valid ratings are compared, with no time limit.
    """
    job = RatingDropAlerts(spark, folder or new_scratch_folder(spark, "alerts"))
    job.catch_up(read_request_stream(Tables(spark, tables_dir)))
    return job.alerts.read().drop("commit_no")
