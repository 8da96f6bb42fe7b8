"""Shuffle a corpus into shards in two passes, with DataFrame operations only.

The first pass scatters rows by a seeded hash into buckets that fit in memory. The second gives each bucket a
Fisher-Yates shuffle. Laid end to end, the buckets are a uniformly random order of the corpus, which is cut into
shards whose row counts differ by at most one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shortlist.llm import corpus
from shortlist.llm.corpus import let
from shortlist.llm.numbering import with_offsets
from shortlist.workspace import repartition_for_parallelism, materialize

N_SHARDS = 8
BUCKET_BYTES = 2 << 20
BUCKETS_PER_TASK = 32
# What a row is taken to need in memory beside its text.
ROW_OVERHEAD = 200
# Copies of a much repeated row are written out again in runs of this many.
COPIES_PER_RUN = 10_000


def shard(
    docs: DataFrame,
    n_shards: int = N_SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its ``slot`` there, counted from 0. Both replace such columns.

    The order depends on the seed, the rows and the number of buckets, and not on how rows are partitioned or tasks
    retried. Equal texts are scattered like any others. Null ids and texts count like any other, and repeated rows
    take a slot each; where they would overfill a bucket, each copy is scattered by itself. Rows that tie in id and text
    are ordered by a hash of their other columns. A text of any length stays whole, and an empty table stays empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = octet_length(corpus.text_or_empty()).cast("long") + ROW_OVERHEAD
    keyed = docs.select(
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        size.alias("size"),
        struct("*").alias("row"),
    )
    totals = materialize(
        keyed.groupBy("key").agg(count("*").alias("n"), F.sum("size").alias("size")),
        "key-sizes",
    )
    is_crowded = (col("n") > 1) & (col("size") > bucket_bytes)
    n_rows, n_bytes, has_crowds = (
        totals.select(F.sum("n"), F.sum("size"), F.max(is_crowded)).na.fill(0).first()
    )
    n_buckets = max(
        4 * corpus.shuffle_partitions(docs.sparkSession), n_bytes // bucket_bytes
    )
    if has_crowds:
        keyed = _rekey_hot_rows(
            keyed, materialize(totals.filter(is_crowded).select("key"), "crowded-keys")
        )

    scattered = keyed.select(pmod("key", lit(n_buckets)).alias("bucket"), "key", "row")
    offsets = with_offsets(scattered.groupBy("bucket").count(), [], "bucket")
    others = [
        col("row")[name].cast("string")
        for name in docs.columns
        if name.lower() != "text"
    ]
    entry = struct(
        struct("key", xxhash64(array(*others).cast("string"))).alias("key"), "row"
    )
    n_tasks = max(
        corpus.shuffle_partitions(docs.sparkSession), n_buckets // BUCKETS_PER_TASK
    )
    # Shuffling first keeps the scanning tasks from holding rows for a partial aggregate.
    buckets = (
        scattered.repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .agg(collect_list(entry).alias("rows"))
    )

    def shuffled(rows: Column) -> Column:
        # Rows arrive in any order, so the shuffle starts from that of their keys.
        by_key = sort_array(
            transform(
                rows, lambda row, k: struct(row["key"].alias("key"), k.alias("k"))
            )
        )["k"]
        order = fisher_yates(F.size(rows).cast("long"), xxhash64(lit(seed), "bucket"))
        return let(
            by_key, lambda start: transform(order, lambda k: rows[start[k]]["row"])
        )

    placed = buckets.join(offsets, "bucket").select(
        "offset", posexplode(shuffled(col("rows"))).alias("k", "row")
    )
    placed = placed.withColumn(
        "shard", expr(f"int((offset + k) * {n_shards} div {max(n_rows, 1)})")
    )
    slot = expr(
        f"offset + k - (bigint(shard) * {n_rows} + {n_shards - 1}) div {n_shards}"
    )
    own = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return placed.select(*own, "shard", slot.alias("slot"))


def _rekey_hot_rows(keyed: DataFrame, crowded: DataFrame) -> DataFrame:
    """The rows with their ``key``, of which those with a ``crowded`` one get a new one each.

    Equal rows are counted and written out again with their numbers. Numbering them as they come would differ when a
    task is retried.
    """
    folded = keyed.join(crowded, "key", "left_semi").groupBy("key", "row").count()
    folded = folded.withColumn("key", xxhash64("key", col("row").cast("string")))
    runs = folded.withColumn(
        "first", expr(f"explode(sequence(0L, count - 1, {COPIES_PER_RUN}L))")
    )
    numbers = expr(
        f"explode(sequence(first, least(first + {COPIES_PER_RUN}, count) - 1))"
    )
    copies = repartition_for_parallelism(runs, "key", "first").withColumn(
        "copy", numbers
    )
    others = keyed.join(crowded, "key", "left_anti").select("key", "row")
    return others.union(copies.select(xxhash64("key", "copy"), "row"))


def write_shards(
    docs: DataFrame, path: str, n_shards: int = N_SHARDS, seed: int = 0
) -> DataFrame:
    """Write ``shard``'s result as Parquet in a folder for each shard, and return it as read back.

    Each file is in slot order. An existing ``path`` is an error.
    """
    sharded = shard(docs, n_shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(n: Column, seed: Column) -> Column:
    """The numbers below ``n`` after step ``i``, from ``n - 1`` down, has swapped place ``i`` with a drawn one up to it.

    Arrays can't be changed in place, so the outcome is traced instead. A step leaves at ``i`` what its drawn place
    held: that place's own number, or what the last step to draw it brought there. And what a step brings is in turn
    what the last step before it brought to its place. Those chains are followed by doubling, in ``n log n`` work.
    """
    steps = sequence(lit(0).cast("long"), n - 1)

    def draw(step: Column) -> Column:
        return pmod(xxhash64(seed, step), step + 1)

    def visit(visits: Column, k: Column) -> Column:
        """A step's visit to a place, with the step that was there just before it, if any."""
        step, before = visits[k] % n, get(visits, k + 1)
        place = call_function("div", visits[k], n)
        return struct(
            step.alias("step"),
            place.alias("place"),
            when(before < (place + 1) * n, before % n).alias("before"),
        )

    def outcome(visits: Column) -> Column:
        own_places = F.filter(visits, lambda x: x["place"] == x["step"])
        hops = transform(own_places, lambda x: coalesce(x["before"], x["step"]))
        doublings = sequence(lit(0), log2(n).cast("int"))
        brought = aggregate(
            doublings, hops, lambda to, _: transform(to, lambda step: to[step])
        )
        drawn = sort_array(F.filter(visits, lambda x: x["place"] == draw(x["step"])))
        return let(
            brought,
            lambda to: transform(
                drawn, lambda x: coalesce(to[x["before"]], x["place"])
            ),
        )

    # Every step visits its own place and the drawn one. Sorted by place and step, each visit has its forerunner next.
    visits = array_union(
        transform(steps, lambda i: draw(i) * n + i),
        transform(steps, lambda i: i * n + i),
    )
    traced = let(
        sort_array(visits),
        lambda ordered: transform(ordered, lambda _, k: visit(ordered, k)),
    )
    return let(traced, outcome)
