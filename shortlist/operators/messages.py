"""Operators for topic messages. A message is identified by partition and offset, and may be captured more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

MESSAGE_ID = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("appended_at", *MESSAGE_ID)

# Values of the ``topic`` column when both topics are read together.
REQUESTS = "listing_requests"
PROBES = "probe_requests"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per message. Only the columns used downstream are shuffled."""
    return messages.dropDuplicates(
        [column for column in ("topic", *MESSAGE_ID) if column in messages.columns]
    )


def repartition_messages(messages: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-message work if there are fewer partitions than cores.

    Otherwise the input is unchanged. The shuffle is by message id, so ``deduplicate_messages`` doesn't need another.
    """
    n_cores = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages
        if messages.rdd.getNumPartitions() >= n_cores
        else messages.repartition(n_cores, *MESSAGE_ID)
    )


def union_topics(requests: DataFrame, probes: DataFrame) -> DataFrame:
    """Union the messages of both topics, adding a ``topic`` column to identify the source."""
    return requests.withColumn("topic", lit(REQUESTS)).unionByName(
        probes.withColumn("topic", lit(PROBES))
    )
