"""Buffer a streaming job's rows until its input topics have advanced past the rows' timestamps."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shortlist.functions.times import HOUR, clock_time, time_slot
from shortlist.sources.commits import CommitTable
from shortlist.sources.files import escape_glob


class Span(NamedTuple):
    """The half-open time range ``[since, until)`` that a batch finalizes. It starts where the previous batch ended."""

    since: datetime = datetime.min
    until: datetime = datetime.min

    @property
    def end(self) -> Column:
        """``until`` as a column."""
        return clock_time(self.until)

    def rest(self) -> "Span":
        """Return the open-ended span that follows this one."""
        return Span(self.until, datetime.max)


class TimePartitionedQueue:
    """Writes each row once, partitioned by the slot of its ``time`` column, and reads it when a span reaches that slot.

    A batch's I/O therefore doesn't grow with the size or age of the backlog. Expired partitions are deleted whole.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        time: str,
        slot_width: timedelta = HOUR,
    ):
        self.spark = spark
        self.schema = schema
        self.time = time
        self.slot_width = slot_width
        self._log = CommitTable(
            spark, root, f"{schema}, slot bigint", partition_by=["slot"]
        )
        self._last_span = Span()

    def hold(self, df: DataFrame, span: Span, batch: str) -> None:
        """Enqueue the rows timestamped at or after the end of the batch's span. Writes only once per batch."""
        time_col = col(self.time)
        pending = df.filter(time_col >= span.end).withColumn(
            "slot", time_slot(time_col, self.slot_width)
        )
        self._log.append(pending.hint("rebalance", "slot"), batch)
        self._last_span = span

    def within(self, span: Span) -> DataFrame:
        """Return the buffered rows whose timestamp falls within ``span``."""
        slots = (
            range(self._slot_at(span.since), self._slot_at(span.until) + 1)
            if span.since < span.until
            else ()
        )
        folders = (
            folder
            for commit in self._log.commits()
            for folder in self._log.parts(commit)
        )
        df = self.spark.read.schema(self.schema).parquet(
            *(escape_glob(x) for x in folders if _parse_slot(x) in slots)
        )
        return df.filter(
            (col(self.time) >= clock_time(span.since)) & (col(self.time) < span.end)
        )

    def has_rows(self) -> bool:
        """Check for rows pending after the last batch's span. Before this instance's first batch, any row counts."""
        return not self.within(self._last_span.rest()).isEmpty()

    def tidy(self, batch: str | None = None) -> list[str]:
        """Delete partitions that expired before ``batch`` (by now if omitted), and return those of other writers."""
        first_active_slot = self._slot_at(
            self._last_span.since if batch else self._last_span.until
        )
        unowned_paths = self._log.release_abandoned()
        for commit in self._log.commits(before=batch):
            expired = self._log.release_parts(
                commit, lambda name: _parse_slot(name) < first_active_slot
            )
            unowned_paths += (
                self._log.forget(commit)
                if expired == self._log.parts(commit)
                else expired
            )
        return unowned_paths

    def _slot_at(self, time: datetime) -> int:
        return (time - datetime(1970, 1, 1)) // self.slot_width


def _parse_slot(folder: str) -> int:
    return int(folder.rpartition("=")[2])
