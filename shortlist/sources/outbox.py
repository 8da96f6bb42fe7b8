"""An outbox that avoids sending duplicate replies to an append-only sink when a failed batch is retried."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shortlist.sources.commits import CommitTable
from shortlist.sources.files import escape_glob, exists, get_modification_time, touch
from shortlist.sources.topics import REPLY_DDL, ReplySink
from shortlist.workspace import materialize

# How far the sink's clock may lag behind the outbox storage's clock.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=10)

_SENDING_MARKER = "_SENDING"
_SENT = "_SENT"


@runtime_checkable
class ReadableSink(Protocol):
    """A sink whose delivered replies can be read back."""

    def delivered(self, spark: SparkSession, since: datetime) -> DataFrame:
        """Return the ``key`` and ``value`` of all replies published at or after ``since``. May include older ones."""


class Outbox:
    """Stages a batch's replies in ``folder``, publishes them from there, and marks them as sent.

    A retried batch that is already marked as sent publishes nothing. If it failed while sending, a ``ReadableSink`` is
    read back and only the undelivered replies are sent. Any other sink receives all staged replies again, byte for
    byte, even if recomputing them would now give different results.
    """

    def __init__(self, spark: SparkSession, sink: ReplySink, folder: str):
        self.spark, self.sink = spark, sink
        self._staged = CommitTable(spark, folder)

    def publish(self, replies: DataFrame, batch: str) -> None:
        """Stage a batch's replies and publish those not yet sent."""
        folder = self._staged.replace(replies, batch).folder
        sending_marker = f"{folder}/{_SENDING_MARKER}"
        sent_marker = f"{folder}/{_SENT}"
        if exists(self.spark, sent_marker):
            return
        unsent = self.spark.read.schema(replies.schema).parquet(escape_glob(folder))
        if not exists(self.spark, sending_marker):
            touch(self.spark, sending_marker)
        elif isinstance(self.sink, ReadableSink):
            delivered = self.sink.delivered(
                self.spark,
                get_modification_time(self.spark, sending_marker)
                - CLOCK_SKEW_TOLERANCE,
            )
            unsent = materialize(
                unsent.join(delivered, ["key", "value"], "left_anti"), "unsent"
            )
        self.sink.publish(unsent, batch)
        touch(self.spark, sent_marker)

    def tidy(self, batch: str | None = None) -> list[str]:
        """Delete the replies of batches that can no longer be retried, and return those staged by an earlier run."""
        return self._staged.tidy(batch)


@dataclass(frozen=True)
class ReplyFolder:
    """A plain Parquet folder that any program can read. Like a broker, it does not deduplicate writes."""

    path: str

    def publish(self, replies: DataFrame, batch: str) -> None:
        """Append replies with all their columns."""
        replies.write.mode("append").parquet(self.path)

    def published(self, spark: SparkSession, *details: str) -> DataFrame:
        """Read all published replies: key, value, message id and the extra columns in the ``details`` DDL."""
        reader = spark.read.schema(", ".join((REPLY_DDL, *details)))
        return reader.parquet(*[escape_glob(self.path)] * exists(spark, self.path))

    def delivered(self, spark: SparkSession, since: datetime) -> DataFrame:
        """Read the replies in files modified at or after ``since``. Older files are not opened."""
        return (
            self.published(spark)
            .filter(col("_metadata.file_modification_time") >= since)
            .select("key", "value")
        )
