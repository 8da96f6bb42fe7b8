"""The input tables, read from one folder with explicit schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shortlist.functions.records import FIELDS, NUMBER_FIELDS, TEXT_FIELDS
from shortlist.operators.messages import deduplicate_messages, repartition_messages
from shortlist.operators.ranking import explode_records, last_per_key
from shortlist.operators.requests import route_messages
from shortlist.session import configure_session

MESSAGE_DDL = (
    "msg_offset bigint, msg_partition bigint, appended_at timestamp_ntz, sent_at timestamp_ntz, "
    "client_id bigint, msg_value binary"
)
STORED_DDL = (
    "row_id bigint, dataset_name string, written_at timestamp_ntz, status string, "
    "parameters map<string,string>, data array<map<string,string>>"
)
OBJECT_DDL = (
    "object_key string, size_bytes bigint, last_modified timestamp_ntz, etag string"
)
OUTAGE_DDL = "outage_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, error_code string"
DIRECTORY_DDL = (
    "place_link string, name string, full_address string, website string, type string, phone_number string, "
    "latitude double, longitude double, listing_id bigint"
)
REVIEW_DDL = "link_a string, link_b string, same_business boolean, held_out boolean"
ARCHIVED_FIELD_TYPES = {
    **dict.fromkeys(TEXT_FIELDS, "string"),
    **dict.fromkeys(NUMBER_FIELDS, "double"),
    "review_count": "bigint",
    "phone_number": "string",
    "verified": "boolean",
    "subtypes": "array<string>",
    "about": "string",
}
ARCHIVED_FIELDS = tuple(ARCHIVED_FIELD_TYPES)
ARCHIVE_ORDER = ("fetched_at", "snapshot_id", "record_pos")


def snapshot_ddl(fields: Sequence[str] = ARCHIVED_FIELDS) -> str:
    """Build the archive's DDL schema, with the record struct limited to ``fields``."""
    record_ddl = ",".join(f"{field}:{ARCHIVED_FIELD_TYPES[field]}" for field in fields)
    return (
        "snapshot_id bigint, file_path string, dataset_name string, fetched_at timestamp_ntz, "
        f"parameters struct<query:string,lat:double,lng:double>, data array<struct<{record_ddl}>>"
    )


@dataclass(frozen=True)
class Tables:
    """Reads the input tables from ``folder``, where each is a Parquet file or folder named ``TABLE.parquet``."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        configure_session(self.spark)

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def requests(self) -> DataFrame:
        """Read the captured request topic. May contain duplicate messages."""
        return self._read("listing_requests", MESSAGE_DDL)

    def routed_requests(self) -> DataFrame:
        """Read the request topic and parse it with ``route_messages``. May contain duplicate messages."""
        return route_messages(repartition_messages(self.requests()))

    def ingests(self) -> DataFrame:
        """Return the valid ingests from ``routed_requests``, deduplicated."""
        return deduplicate_messages(self.routed_requests().filter("is_valid"))

    def probes(self) -> DataFrame:
        """Read the captured probe topic. May contain duplicate messages."""
        return self._read("probe_requests", MESSAGE_DDL)

    def objects(self) -> DataFrame:
        """Read the object listing of the store's bucket."""
        return self._read("store_objects", OBJECT_DDL)

    def outages(self) -> DataFrame:
        """Read the periods during which listing the store failed."""
        return self._read("store_outages", OUTAGE_DDL)

    def stored_payloads(self) -> DataFrame:
        """Read the store's state before the first message, one row per payload row. ``row_pos`` gives the order."""
        return self._read("stored_payloads", STORED_DDL).withColumnRenamed(
            "row_id", "row_pos"
        )

    def snapshots(self, fields: Sequence[str] = FIELDS) -> DataFrame:
        """Read the archive, one row per snapshot.

        Spark can't prune nested fields of records that are exploded or sorted, so pass only the ``fields`` you need.
        """
        return self._read("archived_payloads", snapshot_ddl(fields))

    def archived_records(self, *fields: str) -> DataFrame:
        """Return one row per archived record, with the ``ARCHIVE_ORDER`` columns and typed ``fields``."""
        return explode_records(
            self.snapshots(fields).select("snapshot_id", "fetched_at", "data"), fields
        )

    def businesses(self, *fields: str) -> DataFrame:
        """Return the latest archived record for each ``place_link``, with ``fields``."""
        records = self.archived_records(
            "place_link", *(field for field in fields if field != "place_link")
        )
        return last_per_key(
            records.filter(col("place_link").isNotNull()), ["place_link"], ARCHIVE_ORDER
        )

    def directory(self) -> DataFrame:
        """Return the latest directory listing per link. Listings are entered by third parties, with their own links."""
        listings = self._read("directory_listings", DIRECTORY_DDL).filter(
            "place_link IS NOT NULL"
        )
        return last_per_key(listings, ["place_link"], ["listing_id"]).drop("listing_id")

    def reviews(self) -> DataFrame:
        """Read the link pairs labeled as the same business or not. ``held_out`` pairs are for evaluation only."""
        return self._read("reviewed_pairs", REVIEW_DDL)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
