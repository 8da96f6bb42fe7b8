"""Topics for reading messages and publishing replies, backed by Kafka or a folder of Parquet files."""

from contextlib import closing
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_element_at

from shortlist.functions.times import clock_time, to_clock_time
from shortlist.sources.commits import CommitTable
from shortlist.sources.files import escape_glob
from shortlist.sources.tables import MESSAGE_DDL

EARLIEST = "earliest"
LATEST = "latest"
REPLY_DDL = "key binary, value binary, msg_partition bigint, msg_offset bigint"


class ReplySink(Protocol):
    """A destination for replies."""

    def publish(self, replies: DataFrame, batch: str) -> None:
        """Publish one batch of replies, given as rows with a binary ``key`` and ``value``."""


class EndOffsets(NamedTuple):
    """A topic's end offsets. Every message appended before ``time`` is at or before its partition's last offset.

    ``partitions`` holds the partitions known to exist even if empty, or None if new ones may still appear.
    """

    time: datetime
    last_offsets: dict[int, int]
    partitions: frozenset[int] | None = frozenset()


class Topic(Protocol):
    """A source of messages."""

    def stream(
        self,
        spark: SparkSession,
        start: str | None = None,
        batch_size: int | None = None,
    ) -> DataFrame:
        """Stream messages beginning at ``start``."""

    def start_time(self, start: str | None = None) -> datetime:
        """Resolve ``start`` to the timestamp before which the stream skips all messages."""

    def ends(self, spark: SparkSession, since: datetime) -> EndOffsets:
        """Return the current end offsets, omitting partitions with no message at or after ``since``."""


def _to_utc(start: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no time zone."""
    time = datetime.fromisoformat(start)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _to_epoch_millis(time: datetime) -> int:
    return (time.replace(tzinfo=None) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. The key is the client id; the ``sent_at`` header is the client time."""
    sent_at_header = try_element_at(
        F.filter("headers", lambda header: header["key"] == "sent_at"), lit(-1)
    )
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        to_clock_time(col("timestamp")).alias("appended_at"),
        sent_at_header["value"]
        .cast("string")
        .try_cast("timestamp_ntz")
        .alias("sent_at"),
        col("key").cast("string").try_cast("long").alias("client_id"),
        col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with broker-assigned timestamps. Requires Spark's Kafka connector.

    ``max_lag`` is the maximum delay before a message becomes readable, plus the maximum lag of a broker's clock.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)
    max_lag: timedelta = timedelta(seconds=30)

    def reader_options(
        self, start: str | None = None, batch_size: int | None = None
    ) -> dict[str, str]:
        """Build the connector options. Offsets that the broker no longer has are skipped without failing the stream."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
        }
        if start in (None, EARLIEST, LATEST):
            options["startingOffsets"] = start or LATEST
        else:
            options["startingTimestamp"] = str(_to_epoch_millis(_to_utc(start)))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return {**options, **self.options}

    def stream(
        self,
        spark: SparkSession,
        start: str | None = None,
        batch_size: int | None = None,
    ) -> DataFrame:
        """Stream messages beginning at ``start``, at most ``batch_size`` per batch.

        ``start`` is ``earliest``, ``latest`` (the default) or a UTC timestamp. A checkpoint overrides it.
        """
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(start, batch_size)
        )
        return from_kafka_records(reader.load())

    def start_time(self, start: str | None = None) -> datetime:
        """Resolve ``start`` to the timestamp before which the stream skips all messages."""
        return (
            _now()
            if start in (None, LATEST)
            else datetime.min if start == EARLIEST else _to_utc(start)
        )

    def ends(self, spark: SparkSession, since: datetime) -> EndOffsets:
        """Fetch the partitions and their end offsets from the brokers, using the connector's Kafka client."""
        kafka = spark._jvm.org.apache.kafka
        options = self.reader_options()
        config = {
            key.removeprefix("kafka."): value
            for key, value in options.items()
            if key.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
        ) as consumer:
            watermark = _now() - self.max_lag
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            partitions = {
                part_id: kafka.common.TopicPartition(self.name, part_id)
                for part_id in partition_ids
            }
            end_offsets = consumer.endOffsets(list(partitions.values()))
            # Py4J would pass a value below 2**31 to the JVM as an int instead of a long.
            since_offsets = consumer.offsetsForTimes(
                dict.fromkeys(partitions.values(), max(_to_epoch_millis(since), 2**31))
            )
            last_offsets = {
                part_id: end_offsets[tp] - 1
                for part_id, tp in partitions.items()
                if since_offsets[tp] is not None
            }
            return EndOffsets(watermark, last_offsets, frozenset(partition_ids))

    def publish(self, replies: DataFrame, batch: str) -> None:
        """Publish replies from the executors. A retried task may send duplicates with the same key and value."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        replies.select("key", "value").write.format("kafka").options(**options).save()

    def delivered(self, spark: SparkSession, since: datetime) -> DataFrame:
        """Read the ``key`` and ``value`` of the replies published at or after ``since``."""
        options = self.reader_options(since.isoformat())
        return (
            spark.read.format("kafka").options(**options).load().select("key", "value")
        )


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file, or by a folder to which files are added in message order.

    Order must be preserved within a partition. Across partitions, messages may arrive up to ``max_lag`` out of order.
    If ``is_live`` is set, messages arrive within ``max_lag`` of their timestamp, so the watermark advances while idle.
    """

    path: str
    max_lag: timedelta = timedelta(0)
    is_live: bool = False

    def stream(
        self,
        spark: SparkSession,
        start: str | None = None,
        batch_size: int | None = None,
    ) -> DataFrame:
        """Stream messages beginning at ``start``, which is ``earliest`` (the default) or a UTC timestamp.

        Each batch reads at most ``batch_size`` files.
        """
        if start == LATEST:
            raise ValueError(
                "A folder has no latest offset; start from 'earliest' or from a time."
            )
        reader = spark.readStream.schema(MESSAGE_DDL)
        if batch_size:
            reader = reader.option("maxFilesPerTrigger", batch_size)
        # The file source accepts a single file only as a glob, so wrap the name in braces.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        messages = reader.parquet(
            f"{escape_glob(parent)}{slash}{{{escape_glob(name)}}}"
        )
        if start in (None, EARLIEST):
            return messages
        return messages.filter(col("appended_at") >= clock_time(_to_utc(start)))

    def start_time(self, start: str | None = None) -> datetime:
        """Resolve ``start`` to the timestamp before which the stream skips all messages."""
        return datetime.min if start in (None, EARLIEST, LATEST) else _to_utc(start)

    def ends(self, spark: SparkSession, since: datetime) -> EndOffsets:
        """Compute end offsets from the current files, consumed or not. Row groups older than ``since`` are skipped."""
        listing_started_at = _now()
        messages = spark.read.schema(MESSAGE_DDL).parquet(escape_glob(self.path))
        recent_by_partition = messages.filter(
            col("appended_at") >= clock_time(since)
        ).groupBy("msg_partition")
        partition_ends = recent_by_partition.agg(
            F.max("msg_offset"), F.max("appended_at")
        ).collect()
        offsets = {partition: offset for partition, offset, _ in partition_ends}
        if self.is_live:
            return EndOffsets(
                listing_started_at - self.max_lag, offsets, partitions=None
            )
        return EndOffsets(
            max(
                (max_ts - self.max_lag for *_, max_ts in partition_ends),
                default=datetime.min,
            ),
            offsets,
        )

    def publish(self, replies: DataFrame, batch: str) -> None:
        """Append replies with all their columns, exactly once per batch."""
        CommitTable(replies.sparkSession, self.path).append(replies, batch)

    def published(self, spark: SparkSession, details: str) -> DataFrame:
        """Read all published replies: key, value, message id and the extra columns in the ``details`` DDL."""
        return (
            CommitTable(spark, self.path, f"{REPLY_DDL}, {details}")
            .read()
            .drop("commit_no")
        )


def open_topic(location: str) -> KafkaTopic | FileTopic:
    """Return a ``KafkaTopic`` for ``kafka://SERVERS/TOPIC``, or a ``FileTopic`` for any other location."""
    parts = urlsplit(location)
    return (
        KafkaTopic(parts.netloc, parts.path.lstrip("/"))
        if parts.scheme == "kafka"
        else FileTopic(location)
    )
