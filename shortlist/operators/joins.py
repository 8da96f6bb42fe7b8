"""Join helpers for skewed keys and for selective key lookups in large tables."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

# Maximum number of keys to salt, which bounds the list of 8-byte hashes in the query plan.
# Any other key holds less than 1 / MAX_HOT_KEYS of the rows, too few to cause skew.
MAX_HOT_KEYS = 10_000
# Salts are hash-partitioned, so balancing the load takes many per task. This caps how often one row is replicated.
MAX_SALTS = 100_000

# Maximum numbers of 8-byte key hashes to inline in an IN filter and to broadcast, respectively.
MAX_LISTED_KEYS = 2_000
MAX_BROADCAST_KEYS = 2_000_000


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    rows_per_salt: int = 10_000,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to ``lookup`` by salting hot keys. The result equals that of a regular join.

    Fact rows with a hot key are salted by the ``spread_by`` columns, and the matching ``lookup`` rows are replicated
    once per salt; other keys are unaffected. Adaptive query execution can't do this when either side comes
    directly from an aggregation. ``how`` must be inner, left, left_semi or left_anti, and the join keys must
    have the same types on both sides.

    The keys of ``facts`` are counted eagerly, and a regular join is used if none is hot. Cache or materialize
    ``facts`` if it is expensive to compute, or pass ``counts``, which has one row per key with its ``count``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"Copying rows of the table would change the result of a {how} join."
        )
    key_hash = xxhash64(*on).alias("_key_hash")
    key_counts = (
        facts.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    hot_keys = key_counts.filter(col("count") > rows_per_salt).orderBy(
        desc("count"), "_key_hash"
    )
    # Round salt counts up to powers of two, so that finding a row's salt count takes only a few set lookups.
    keys_by_salt_count = defaultdict(list)
    for hot_hash, count in hot_keys.take(MAX_HOT_KEYS):
        keys_by_salt_count[
            min(1 << ((count - 1) // rows_per_salt).bit_length(), MAX_SALTS)
        ].append(f"{hot_hash}L")
    if not keys_by_salt_count:
        return facts.join(lookup, list(on), how)
    cases = " ".join(
        f"WHEN _key_hash IN ({', '.join(keys)}) THEN {n}"
        for n, keys in keys_by_salt_count.items()
    )
    n_salts_sql = f"CASE {cases} ELSE 1 END"

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.select("*", key_hash)
            .withColumn("_salt", expr(salt_sql))
            .drop("_key_hash")
        )

    salted = with_salt(
        facts, f"int(pmod(xxhash64({', '.join(spread_by)}), {n_salts_sql}))"
    )
    replicated = with_salt(lookup, f"explode(sequence(0, {n_salts_sql} - 1))")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of numeric keys if it is small enough. Triggers a count."""
    return (
        broadcast(keys)
        if keys.count() * len(keys.columns) <= MAX_BROADCAST_KEYS
        else keys
    )


def prefilter_by_keys(df: DataFrame, key_hash_sql: str, keys: DataFrame) -> DataFrame:
    """Drop rows that can't match the single-column ``keys``, without shuffling ``df``. False positives may remain.

    ``key_hash_sql`` is SQL for the ``xxhash64`` of a row's key. If it is a stored column and there are few keys, the
    filter is pushed down to Parquet to skip pages. If there are too many keys to broadcast, no rows are dropped.
    """
    return build_key_filter(keys)(df, key_hash_sql)


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Build a reusable ``prefilter_by_keys`` filter, inspecting ``keys`` only once for several tables."""
    hashes = keys.dropna().select(xxhash64(*keys.columns).alias("_key_hash")).distinct()
    hash_literals = [f"{row[0]}L" for row in hashes.take(MAX_LISTED_KEYS + 1)]
    if not hash_literals:
        return lambda df, key_hash_sql: df.limit(0)
    if len(hash_literals) <= MAX_LISTED_KEYS:
        return lambda df, key_hash_sql: df.filter(
            f"{key_hash_sql} IN ({', '.join(hash_literals)})"
        )
    if hashes.count() <= MAX_BROADCAST_KEYS:
        return lambda df, key_hash_sql: df.join(
            broadcast(hashes), expr(f"{key_hash_sql} = _key_hash"), "left_semi"
        )
    return lambda df, key_hash_sql: df
