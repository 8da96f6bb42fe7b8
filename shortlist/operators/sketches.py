"""Data sketches that are built, stored and queried as DataFrames."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from shortlist.workspace import write_table

BITS_PER_VALUE = 6
# Each word is stored with its index; the header holds the word count.
BYTES_PER_WORD = 16
HEADER_BYTES = 8


def _bloom_word_and_mask(column: str, n_words: int) -> tuple[Column, Column]:
    """Return the word index and bit mask that a value hashes to."""
    bit_positions = (
        f"int(shiftright(xxhash64('bits', `{column}`), {6 * i}) & 63)"
        for i in range(BITS_PER_VALUE)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {pos})" for pos in bit_positions))
    return pmod(xxhash64(column), lit(n_words)), mask


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each value sets a few bits of one 64-bit word.

    The words are rows of a table, so the filter is built with an aggregation and queried with a join, and
    never has to fit on a single machine.
    """

    words: DataFrame
    n_words: int

    @classmethod
    def build(
        cls, df: DataFrame, column: str, max_bytes: int, path: str
    ) -> "BloomFilter":
        """Build a filter of at most ``max_bytes`` from distinct values and save it to a new directory.

        Allocates one word per two values if the budget allows, for a false positive rate of about 0.03%.
        At four values per word the rate is about 0.3%.
        """
        n_words = max(
            1, min((max_bytes - HEADER_BYTES) // BYTES_PER_WORD, df.count() // 2 + 32)
        )
        word_index, mask = _bloom_word_and_mask(column, n_words)
        words = df.groupBy(word_index.alias("word_no")).agg(bit_or(mask).alias("bits"))
        df.sparkSession.sql("SELECT bigint(?) AS n_words", [n_words]).write.parquet(
            f"{path}/size"
        )
        return cls(write_table(words, f"{path}/words"), n_words)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        """Load a filter saved by ``build``."""
        return cls(
            spark.read.parquet(f"{path}/words"),
            spark.read.parquet(f"{path}/size").first().n_words,
        )

    @property
    def n_bytes(self) -> int:
        """The uncompressed size of the filter in bytes."""
        return HEADER_BYTES + BYTES_PER_WORD * self.n_words

    def with_verdict(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a membership flag with no false negatives and rare false positives. Expects distinct values."""
        word_index, mask = _bloom_word_and_mask(column, self.n_words)
        joined = df.withColumn("word_no", word_index).join(
            self.words, "word_no", "left"
        )
        return joined.select(
            *df.columns, col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(output_col)
        )


def merge_frequent_items(counts: DataFrame, item_col: str, capacity: int) -> DataFrame:
    """Sum ``n`` by ``item_col`` into a Misra-Gries summary of at most ``capacity`` counters.

    The largest evicted count is subtracted from every counter. After any number of merges, a count is
    underestimated by at most the total divided by ``capacity + 1`` (Agarwal et al., "Mergeable Summaries").
    """
    top_counts = (
        counts.groupBy(item_col)
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), item_col)
        .limit(capacity + 1)
    )
    window = Window.partitionBy()
    decrement = when(
        count("*").over(window) > capacity, F.min("n").over(window)
    ).otherwise(0)
    return top_counts.withColumn("n", col("n") - decrement).filter("n > 0")
