"""Interleave sources to match target weights with Pfair scheduling, using only DataFrame operations.

Each source is split into blocks. For a source with share ``w``, block ``k`` is released at slot ``floor(k / w)`` and
has deadline ``ceil((k + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, so no
source is ever a full block ahead of or behind its share. See Baruah, Cohen, Plaxton and Varvel, "Proportionate
Progress" (1996).

Weights are integers and are never rounded. The schedule's period is the sum of the weights, which may span the whole
corpus. One period is computed in parallel (see ``deadlines``) for any number of sources, and blocks are joined to it
to look up their slots.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shortlist.llm import corpus
from shortlist.llm.deadlines import assign_slots
from shortlist.llm.numbering import with_offsets
from shortlist.operators.joins import broadcast_if_small
from shortlist.operators.ordered import with_global_row_number
from shortlist.workspace import repartition_for_parallelism, materialize

BLOCK_SIZE = 1
ROWS_PER_STRETCH = 100_000
# Chunk size for generating a large source's turns.
TURNS_PER_RUN = 10_000
# Broadcast schedules with up to this many slots. Longer periods have no hot join keys.
MAX_BROADCAST_PERIOD = 20_000


@dataclass(frozen=True)
class Mixture:
    """Integer ``weights`` for named sources, plus an ``others`` weight shared by all remaining sources, including null.

    Each source contributes its share of ``n_documents``, rounded up and capped at its size. If ``n_documents`` is None,
    the mixture ends just before the first position that a source can't fill. Deadline ties go to ``others`` first, then
    to the named sources in order.
    """

    weights: Mapping[str, int]
    others: int = 0
    n_documents: int | None = None

    def __post_init__(self):
        if min(self._shares) < 0 or not sum(self._shares):
            raise ValueError("Weights can't be negative, and one must be positive.")

    @property
    def _shares(self) -> list[int]:
        return [self.others, *self.weights.values()]

    def queue(self) -> Column:
        """Return a row's queue key: the one-based index of its ``source`` in ``weights``, or 0 if it isn't listed."""
        source_names = array(*map(lit, self.weights)).cast("array<string>")
        return coalesce(
            array_position(source_names, col("source").cast("string")), lit(0)
        ).cast("int")

    def queues(self, spark: SparkSession, block_size: int) -> DataFrame:
        """Return each ``queue`` with its ``share`` of slots per period and its ``target`` row count, if any."""
        period, n = sum(self._shares), self.n_documents
        targets = [
            "NULL" if n is None else -(-share * n // period) for share in self._shares
        ]
        rows = (
            f"({k}, {share}L, bigint({target}))"
            for k, (share, target) in enumerate(zip(self._shares, targets))
        )
        return spark.sql(f"VALUES {', '.join(rows)} AS (queue, share, target)")


@dataclass(frozen=True)
class TargetMixture:
    """A mixture defined by a DataFrame of any number of ``sources``, each with a ``target`` row count.

    The targets act as weights, so all sources finish together. Deadline ties are broken by source name, nulls first.
    """

    sources: DataFrame

    @staticmethod
    def queue() -> Column:
        """Return a row's ``source`` as a non-null queue key."""
        return coalesce(concat(lit(":"), col("source").cast("string")), lit(""))

    def queues(self, spark: SparkSession, block_size: int) -> DataFrame:
        """Return each ``queue`` with its ``target`` and ``share`` of slots per period: one per full or partial block."""
        share = expr(f"(target + {block_size - 1}) div {block_size}")
        return self.sources.select(
            self.queue().alias("queue"), share.alias("share"), "target"
        )


def damped_mixture(docs: DataFrame, power: float = 0.5) -> TargetMixture:
    """Compute targets that downsample large sources without repeating any document.

    Sources up to the mean size are kept in full. Larger ones get a target of ``mean * (size / mean) ** power``,
    rounded up. A null source is treated like any other.
    """
    source_sizes = materialize(docs.groupBy("source").count(), "source-sizes")
    count = col("count")
    mean = source_sizes.select(avg(count)).first()[0] or 1.0
    damped = least(count, ceil(mean * F.pow(count / mean, power) - 1e-9))
    return TargetMixture(
        source_sizes.select(
            "source", when(count <= mean, count).otherwise(damped).alias("target")
        )
    )


def interleave(
    docs: DataFrame,
    mixture: Mixture | TargetMixture,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Annotate every row of ``docs`` with its position in the mixture.

    Adds or replaces ``weight`` (the source's share), ``block`` (the index within the source of a block of
    ``block_size`` documents, in seeded order), the block's ``release``, ``deadline`` and ``slot``, the row's
    ``position``, and ``in_mixture``, which is false beyond the end of the mixture or the source's target. A source with
    weight 0 gets null scheduling columns and is never in the mixture. A source that is exhausted early or mid-block
    leaves gaps in the positions.

    Rows with null ids or texts are treated like any other, and text length is ignored. Duplicate rows each get a
    position, and rows that share an id are ordered by a hash of all their columns. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    queues = mixture.queues(spark, block_size)
    period, n_targets = (
        queues.select(F.sum("share"), F.count("target")).na.fill(0).first()
    )
    schedule = materialize(pfair_period(queues, period), "turns")

    keyed = docs.select(
        mixture.queue(), xxhash64(lit(seed), "doc_id"), struct("*")
    ).toDF("queue", "key", "row")
    # Rank each queue by key range (``stretch``) to spread large queues across tasks.
    n_ranges = max(
        4 * corpus.shuffle_partitions(spark), docs.count() // ROWS_PER_STRETCH
    )
    keyed = keyed.withColumn("stretch", shiftright("key", 64 - n_ranges.bit_length()))
    offsets = with_offsets(
        keyed.groupBy("queue", "stretch").count(), ["queue"], "stretch"
    )
    offsets = offsets.join(queues, "queue", "left").fillna(0, "share")
    rank_window = Window.partitionBy("queue", "stretch").orderBy(
        "key", xxhash64(col("row").cast("string"))
    )
    ranked = keyed.withColumn("rank", row_number().over(rank_window) - 1).join(
        offsets, ["queue", "stretch"]
    )
    ranked = ranked.withColumn("rank", expr("offset + rank"))

    blocks = ranked.withColumn(
        "block", expr(f"IF(share > 0, rank div {block_size}, NULL)")
    )
    # Give rows without a block distinct negative turns, which match nothing and avoid skew from null join keys.
    blocks = blocks.withColumn("turn", expr("coalesce(block % share, -1 - rank)"))
    scheduled = blocks.join(
        broadcast(schedule) if period <= MAX_BROADCAST_PERIOD else schedule,
        ["queue", "turn"],
        "left",
    )
    slot = expr(f"block div share * {period} + slot")
    position = slot * block_size + col("rank") % block_size
    if n_targets or not period:
        is_selected = col("rank") < col("target")
    else:
        queue_sizes = queues.join(
            keyed.groupBy("queue").count(), "queue", "left"
        ).fillna(0, "count")
        is_selected = position < _first_exhausted_position(
            schedule, queue_sizes, period, block_size
        )
    new_columns = {
        "weight": col("share") / max(period, 1),
        "block": col("block"),
        **_scheduling_window("block", period),
        "slot": slot,
        "position": position,
        "in_mixture": coalesce(is_selected, lit(False)),
    }
    input_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    return scheduled.select(
        *input_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def mix(
    docs: DataFrame,
    mixture: Mixture | TargetMixture,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` selected by ``interleave``, unchanged and in mixture order.

    Positions are computed from ids and hashes alone, which keeps the texts out of ranking and scheduling.
    """
    row_hash = xxhash64(struct("*").cast("string"))
    hashed = materialize(
        docs.select("doc_id", "source", row_hash.alias("key"), lit(True).alias("kept")),
        "rows",
    )
    selected = interleave(hashed, mixture, block_size, seed).filter("in_mixture")
    positions = materialize(
        selected.select(corpus.doc_id_sort_key().alias("id"), "key", "position"),
        "places",
    )
    # Deduplicate before the join, which restores one copy of a duplicate row for each of its positions.
    unique_rows = corpus.deduplicate_by_verdict(docs, hashed, row_hash).select(
        corpus.doc_id_sort_key(), row_hash, struct("*")
    )
    mixed = unique_rows.toDF("id", "key", "row").join(
        broadcast_if_small(positions), ["id", "key"]
    )
    return mixed.orderBy("position").select("row.*")


def pfair_period(queues: DataFrame, period: int) -> DataFrame:
    """Assign a ``slot`` to each (``queue``, ``turn``) pair, given shares that sum to ``period``.

    Deadline ties go to the smaller queue key.
    """
    chunk_starts = expr(f"explode(sequence(0L, share - 1, {TURNS_PER_RUN}L))")
    chunks = repartition_for_parallelism(
        queues.filter("share > 0").withColumn("first", chunk_starts), "queue", "first"
    )
    turns = chunks.withColumn(
        "turn",
        expr(f"explode(sequence(first, least(first + {TURNS_PER_RUN}, share) - 1))"),
    )
    with_deadlines = turns.withColumns(_scheduling_window("turn", period)).select(
        "queue", "turn", "release", "deadline"
    )
    jobs = with_global_row_number(
        with_deadlines, "urgency", [col("deadline"), col("queue")]
    )
    jobs = materialize(jobs.withColumn("urgency", col("urgency") - 1), "jobs")
    return jobs.join(assign_slots(jobs, period), "urgency").select(
        "slot", "queue", "turn"
    )


def _scheduling_window(block_col: str, period: int) -> dict[str, Column]:
    """Return a block's ``release`` and ``deadline`` columns. Uses decimals since the products can overflow 64 bits."""
    start = f"CAST({block_col} AS decimal(19)) * {period}"
    return {
        "release": expr(f"{start} div share"),
        "deadline": expr(f"({start} + {period - 1} + share) div share"),
    }


def _first_exhausted_position(
    schedule: DataFrame, queue_sizes: DataFrame, period: int, block_size: int
) -> int:
    """Return the first position whose queue has already used all ``count`` of its documents."""
    exhausted_turns = schedule.join(
        queue_sizes.withColumn("turn", expr(f"try_mod(count div {block_size}, share)")),
        ["queue", "turn"],
    )
    position_sql = f"(count div {block_size} div share * {period} + slot) * {block_size} + count % {block_size}"
    return exhausted_turns.select(F.min(expr(position_sql))).first()[0]
