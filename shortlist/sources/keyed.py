"""A table with one row per key, whose lookup and update costs don't grow with table size.

Rows are stored in Parquet, partitioned by the leading bits of the key hash. Oversized partitions are split on
additional bits to keep them small, and a *directory* maps each partition to the write that contains it. A lookup
joins its keys to the directory and scans only the matching partitions: at most one per key.

Updates are appended to a log and merged on read. Compaction merges the log into the affected partitions without
rewriting the others. The new directory then replaces the log in a single commit.
"""

from functools import lru_cache, partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    xxhash64,
)

from shortlist.operators.joins import broadcast_if_small, prefilter_by_keys
from shortlist.operators.ranking import last_per_key
from shortlist.sources.commits import Commit, CommitTable, new_tag
from shortlist.sources.files import (
    escape_glob,
    exists,
    glob_descending,
    delete_own_path,
    get_total_bytes,
)
from shortlist.workspace import cached

ROWS_PER_PARTITION = 10_000
# Every lookup reads the log, so compact early if a bulk update pushes it past this size.
MAX_LOG_BYTES = 64 << 20

# A partition ID is a 1 bit followed by the partition's hash prefix, so partition 1 covers all hashes.
_DIRECTORY_COLUMNS = ["part", "written_by"]
_DEPTH_SQL = "length(bin(part)) - 1"


def _hash_partition(depth: int | str) -> Column:
    """Compute a row's partition ID from the leading ``depth`` bits of its ``key_hash``."""
    return expr(
        f"shiftright(shiftrightunsigned(key_hash, 2) | {1 << 62}L, int(62 - ({depth})))"
    )


class KeyedTable:
    """A merge-on-read table indexed by ``key``. Upserts write only their input rows; reads return the latest per key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: str,
        compact_after: int = 100,
        rows_per_partition: int = ROWS_PER_PARTITION,
        stem: str | None = None,
    ):
        """Initialize the table. ``tidy`` compacts it once the log has ``compact_after`` updates.

        ``stem`` is a SQL expression for the part of the key to hash, by default the whole key. Rows with the
        same stem are colocated.
        """
        self.spark = spark
        self.key = key
        self.stem = stem or key
        self.compact_after = compact_after
        self.rows_per_partition = rows_per_partition
        self._row_ddl = f"{schema}, key_hash bigint, is_deleted boolean"
        self.log = CommitTable(
            spark, root, f"{self._row_ddl}, part bigint, written_by string"
        )
        self._own_writes: set[str] = set()
        self._depths = lru_cache(2)(self._read_depths)
        self._bytes_in = lru_cache(compact_after)(partial(get_total_bytes, spark))

    def read(
        self, keys: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current rows, or those just before the commit tagged ``before``, optionally filtered to ``keys``."""
        df = self.read_stems(keys, before)
        return (
            df
            if keys is None
            else df.join(keys.select(self.key).distinct(), self.key, "left_semi")
        )

    def read_stems(
        self, keys: DataFrame | None, before: str | None = None
    ) -> DataFrame:
        """Like ``read``, but return every row that shares a stem with ``keys``. May include false positives."""
        base_commit, updates = self._state(before)
        df = self._scan_updates(updates)
        if base_commit:
            df = df.union(
                self._scan(
                    self._directory(base_commit)
                    if keys is None
                    else self._holding(base_commit, keys)
                )
            )
        if keys is not None and (base_commit or updates):
            df = prefilter_by_keys(
                df, "key_hash", keys.selectExpr(f"{self.stem} AS stem")
            )
        return self._current(df, bool(base_commit) + len(updates)).drop(
            "key_hash", "is_deleted"
        )

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Insert or replace rows. ``df`` must contain at most one row per key."""
        self.log.append(
            self._marked(df, is_deleted=False).sortWithinPartitions("key_hash"), tag
        )

    def delete(self, keys: DataFrame, tag: str | None = None) -> None:
        """Delete rows by appending tombstones for ``keys``, which must be distinct."""
        self.log.append(self._marked(keys.select(self.key), is_deleted=True), tag)

    def load(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with ``df``, unless ``tag`` was already committed."""
        if tag and self.log.find(tag):
            return
        with cached(self._marked(df, is_deleted=False)) as hashed_df:
            n_bits_sql = self._split_bits(hashed_df.count())
            root_split_df = self.spark.range(1, numPartitions=1).selectExpr(
                "1L AS part", f"{n_bits_sql} AS n_bits"
            )
            self.log.replace(
                self._write(
                    hashed_df.withColumn("part", _hash_partition(n_bits_sql)),
                    root_split_df,
                ),
                tag,
            )

    def compact(self) -> None:
        """Merge the log into the affected partitions and split any that have grown too large."""
        base_commit, updates = self._state()
        if not base_commit:
            self.load(self.read())
        elif updates:
            changes_df = self._scan_updates(updates)
            with cached(self._holding(base_commit, changes_df)) as affected_df:
                merged_df = self._current(
                    changes_df.union(self._scan(affected_df)), 2
                ).withColumn("part", self._candidates(base_commit))
                with cached(
                    merged_df.join(
                        broadcast_if_small(affected_df.select("part")), "part"
                    )
                ) as assigned_df:
                    sizes_df = affected_df.join(
                        self._splittable_rows(assigned_df), "part", "left"
                    )
                    splits_df = sizes_df.selectExpr(
                        "part", f"{self._split_bits('count')} AS n_bits"
                    )
                    assigned_df = assigned_df.join(
                        broadcast_if_small(splits_df), "part"
                    )
                    new_entries_df = self._write(
                        assigned_df.withColumn(
                            "part", _hash_partition(f"{_DEPTH_SQL} + n_bits")
                        ),
                        splits_df,
                    )
                    self.log.replace(
                        new_entries_df.union(
                            self._directory(base_commit).join(
                                affected_df, "part", "left_anti"
                            )
                        )
                    )

    def tidy(self, batch_tag: str | None = None) -> list[str]:
        """Compact the table if needed. Call this off the critical path, such as between batches.

        Data superseded by the previous compaction is deleted only now, when no retry or reader still needs it.
        Given a streaming ``batch_tag``, superseded tags are purged too, since earlier batches are never retried.
        Returns the superseded paths owned by other writers.
        """
        _, updates = self._state()
        if (
            len(updates) < self.compact_after
            and sum(self._bytes_in(commit.folder) for commit in updates)
            <= MAX_LOG_BYTES
        ):
            return []
        unowned_paths = self.release() + (self.log.tidy() if batch_tag else [])
        self.compact()
        return unowned_paths

    def release(self) -> list[str]:
        """Delete this instance's superseded and abandoned folders, and return those of other writers."""
        return self._release_partitions() + self.log.release()

    def _state(self, before: str | None = None) -> tuple[Commit | None, list[Commit]]:
        """Return the base commit containing the directory, if any, and the subsequent update commits."""
        commits = self.log.commits(before)
        return (
            (commits[0], commits[1:])
            if commits and commits[0].kind == "replace"
            else (None, commits)
        )

    def _directory(self, *base_commits: Commit) -> DataFrame:
        return self.log.scan(list(base_commits)).select(_DIRECTORY_COLUMNS)

    def _read_depths(self, base_commit: Commit) -> list[int]:
        return (
            self._directory(base_commit)
            .selectExpr(f"collect_set({_DEPTH_SQL})")
            .first()[0]
        )

    def _candidates(self, base_commit: Commit) -> Column:
        """Explode a row's candidate partition IDs, one per directory depth. Exactly one exists in the directory."""
        return explode(array(*map(_hash_partition, self._depths(base_commit))))

    def _holding(self, base_commit: Commit, keys: DataFrame) -> DataFrame:
        """Return the directory entries for the partitions that ``keys`` hash to."""
        if self._depths(base_commit) == [0]:
            return self._directory(base_commit)
        candidates_df = keys.selectExpr(f"xxhash64({self.stem}) AS key_hash").select(
            self._candidates(base_commit).alias("part")
        )
        return self._directory(base_commit).join(
            candidates_df.distinct(), "part", "left_semi"
        )

    def _folder(self, write_id: str, partition_id: int | None = None) -> str:
        return f"{self.log.root}/partitions/{write_id}" + (
            "" if partition_id is None else f"/part={partition_id}"
        )

    def _scan(self, directory_df: DataFrame) -> DataFrame:
        """Read the given partitions by explicit path, so Spark doesn't have to list the others."""
        folders = (
            escape_glob(self._folder(write_id, partition_id))
            for partition_id, write_id in directory_df.collect()
        )
        df = self.spark.read.schema(self._row_ddl).parquet(*folders)
        return df.filter("NOT is_deleted").withColumn("commit_no", lit(-1).cast("long"))

    def _scan_updates(self, updates: list[Commit]) -> DataFrame:
        return self.log.scan(updates).drop(*_DIRECTORY_COLUMNS)

    def _current(self, df: DataFrame, n_layers: int) -> DataFrame:
        latest_df = last_per_key(df, [self.key], ["commit_no"]) if n_layers > 1 else df
        return latest_df.filter("NOT is_deleted").drop("commit_no")

    def _marked(self, df: DataFrame, is_deleted: bool) -> DataFrame:
        return df.withColumns(
            {"key_hash": xxhash64(expr(self.stem)), "is_deleted": lit(is_deleted)}
        )

    def _splittable_rows(self, assigned_df: DataFrame) -> DataFrame:
        """Count rows per ``part``. A stem can't be split, so its count is capped at half the target partition size."""
        stem_counts_df = assigned_df.groupBy("part", "key_hash").count()
        capped_count = least("count", lit(max(self.rows_per_partition // 2, 1)))
        return stem_counts_df.groupBy("part").agg(F.sum(capped_count).alias("count"))

    def _split_bits(self, n_rows: int | str) -> str:
        """Build SQL for the number of extra hash bits needed to split ``n_rows`` into target-sized partitions."""
        return f"int(ceil(log2(greatest({n_rows} / {self.rows_per_partition}, 1))))"

    def _write(self, df: DataFrame, splits_df: DataFrame) -> DataFrame:
        """Write the partitions produced by splitting each ``part`` by ``n_bits``, and return their directory entries."""
        partitions_df = splits_df.selectExpr(
            "explode(sequence(shiftleft(part, n_bits), shiftleft(part + 1, n_bits) - 1)) part"
        )
        # Add a placeholder tombstone to each partition so that empty partitions also get a folder.
        padded_df = df.unionByName(
            partitions_df.withColumn("is_deleted", lit(True)), allowMissingColumns=True
        )
        padded_df = padded_df.to(
            self.log.scan([]).drop("written_by", "commit_no").schema
        )
        write_id = new_tag()
        sorted_df = padded_df.repartition("part").sortWithinPartitions(
            "part", "key_hash"
        )
        self._own_writes.add(write_id)
        sorted_df.write.partitionBy("part").parquet(self._folder(write_id))
        return partitions_df.withColumn("written_by", lit(write_id))

    def _release_partitions(self) -> list[str]:
        """Delete this instance's superseded or uncommitted partitions, and return those of other writers."""
        base_commit, _ = self._state()
        old_base_commits = [
            commit
            for commit in self.log.superseded()
            if commit.kind == "replace" and exists(self.spark, commit.folder)
        ]
        folders = glob_descending(self.spark, f"{escape_glob(self._folder(''))}*")
        write_ids = {folder.rpartition("/")[2] for folder in folders}
        if not old_base_commits and len(write_ids) <= bool(base_commit):
            return []
        directory_df = (
            self._directory(base_commit) if base_commit else self._directory()
        )
        active_write_ids = directory_df.select(collect_set("written_by")).first()[0]
        # If none of a write's partitions are referenced, delete its entire folder.
        unused_writes = [
            (write_id, None)
            for write_id in sorted(write_ids.difference(active_write_ids))
        ]
        superseded_df = (
            self._directory(*old_base_commits)
            .filter(col("written_by").isin(active_write_ids))
            .subtract(directory_df)
        )
        unowned_paths = []
        for write_id, partition_id in chain(
            unused_writes, superseded_df.select("written_by", "part").toLocalIterator()
        ):
            if write_id in self._own_writes:
                delete_own_path(self.spark, self._folder(write_id, partition_id))
            elif exists(self.spark, self._folder(write_id, partition_id)):
                unowned_paths.append(self._folder(write_id, partition_id))
        return unowned_paths
