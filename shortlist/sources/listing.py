"""List a bucket's objects with Spark's file source, or look them up in an index of a stored listing.

Spark lists with the session's file systems and credentials, and parallelizes the listing when a level has many folders.
It skips empty files, empty folders and names that start with ``_`` or a dot, so these come from a manifest.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct, substr, xxhash64

from shortlist.functions.names import SUFFIX, names_matching, object_key
from shortlist.functions.times import to_clock_time
from shortlist.sources.commits import CommitTable
from shortlist.sources.files import escape_glob, exists, glob_descending, qualify_path
from shortlist.sources.keyed import ROWS_PER_PARTITION, KeyedTable
from shortlist.workspace import run_in_background


def list_files(spark: SparkSession, *patterns: str) -> DataFrame:
    """Recursively list the files under the given glob patterns. Each pattern must match at least one path.

    The columns are ``file`` (formatted as by ``qualify_path``), ``uri`` (as reported by Spark scans), ``size_bytes``,
    ``last_modified`` and ``content``. A file is opened only if its content is used.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(patterns))
    )
    return files.select(
        col("path").alias("file"),
        col("_metadata.file_path").alias("uri"),
        col("length").alias("size_bytes"),
        to_clock_time(col("modificationTime")).alias("last_modified"),
        "content",
    )


def build_folder_globs(spark: SparkSession, folder: str) -> list[str]:
    """Return globs for a folder and any datasets in it that Spark treats as hidden, or none if it doesn't exist."""
    hidden_glob = f"{escape_glob(folder)}/{{,[_.]*}}{SUFFIX}"
    return (
        [escape_glob(folder), *[hidden_glob] * any(glob_descending(spark, hidden_glob))]
        if exists(spark, folder)
        else []
    )


def list_objects(
    spark: SparkSession,
    bucket: str,
    prefix: str = "",
    manifest: DataFrame | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """List the bucket-relative ``object_key``, ``size_bytes`` and ``last_modified`` of the objects under a prefix.

    ``manifest`` is a table of the bucket's keys, such as an inventory report. It supplies the objects that Spark can't
    list, with their size and modification time where available, and may be stale for all other objects. Pass ``files``
    to reuse an existing listing of the folder.
    """
    root = qualify_path(spark, bucket).rstrip("/") + "/"
    if files is None:
        files = list_files(
            spark, *build_folder_globs(spark, (root + prefix).rstrip("/"))
        )
    listed = files.select(
        substr("file", lit(len(root) + 1)).alias("object_key"),
        "size_bytes",
        "last_modified",
    )
    if manifest is None:
        return listed
    key = col("object_key")
    is_hidden_or_empty = key.rlike(r"(^|/)[_.]|/\z") | (col("size_bytes") == 0)
    manifest_objects = manifest.to(listed.schema.toNullable()).filter(
        key.startswith(prefix) & is_hidden_or_empty
    )
    return listed.union(
        manifest_objects.join(
            listed.filter(is_hidden_or_empty), "object_key", "left_anti"
        )
    )


def _file_fingerprint(
    uri: Column | str, size_bytes: Column | str, last_modified: Column | str
) -> Column:
    """Hash a file's URI, size and modification time to identify one version of the file."""
    return xxhash64(uri, size_bytes, last_modified).alias("stamp")


class IndexedListing:
    """Answers probes using an index, stored in ``folder``, of the Parquet table of ``object_key`` values at ``path``.

    Each entry pairs a name with the fingerprint (``stamp``) of a file that lists it: a hash of the file's path, size
    and modification time. Each lookup first fingerprints the table's files and reads only the unindexed ones. Entries
    with stale fingerprints are ignored, so a deleted file needs no index update and a modified file is indexed as new.
    The index is rebuilt once stale files account for at least half of the indexed bytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folder: str,
        rows_per_partition: int = ROWS_PER_PARTITION,
    ):
        self.spark, self.path = spark, path
        self.names = KeyedTable(
            spark,
            f"{folder}/names",
            "entry struct<clean_name:string,stamp:bigint>",
            "entry",
            rows_per_partition=rows_per_partition,
            stem="entry.clean_name",
        )
        self._files = CommitTable(
            spark, f"{folder}/stamps", "stamp bigint, size_bytes bigint"
        )
        self._indexed_sizes: dict[int, int] | None = None

    def keys_for(self, probes: DataFrame) -> DataFrame:
        """Return a listing that is equivalent to the full current one for the probed ``clean_name`` values."""
        # A batch's probes are cached, so they can be read from their topic while the index is refreshed.
        with run_in_background(self.spark, probes.count):
            fingerprints_sql = ", ".join(
                f"{fingerprint}L" for fingerprint in self.refresh()
            )
        entries = self.names.read_stems(
            probes.select(struct("clean_name").alias("entry"))
        )
        current_entries = entries.filter(
            f"entry.stamp IN ({fingerprints_sql})" if fingerprints_sql else "false"
        )
        return current_entries.select(
            object_key(col("entry.clean_name")).alias("object_key")
        )

    def refresh(self) -> list[int]:
        """Update the index and return the fingerprints of the table's current files."""
        files = list_files(self.spark, escape_glob(self.path))
        files = files.select(
            "file",
            "size_bytes",
            _file_fingerprint("uri", "size_bytes", "last_modified"),
        ).collect()
        current_sizes = {file.stamp: file.size_bytes for file in files}
        indexed_sizes = self._indexed()
        new_paths = {file.file for file in files if file.stamp not in indexed_sizes}
        stale_bytes = sum(
            size
            for fingerprint, size in indexed_sizes.items()
            if fingerprint not in current_sizes
        )
        if (new_paths or stale_bytes) and 2 * stale_bytes >= sum(
            indexed_sizes.values()
        ):
            # Whichever write fails, a file must never be recorded as indexed while its entries are missing.
            if indexed_sizes:
                self._note_indexed({})
            self.names.load(self._entries_in({file.file for file in files}))
            self._note_indexed(current_sizes)
            self.names.release()
        elif new_paths:
            self.names.upsert(self._entries_in(new_paths))
            self._note_indexed(indexed_sizes | current_sizes)
            self.names.tidy()
        return list(current_sizes)

    def _indexed(self) -> dict[int, int]:
        """Return the sizes of all indexed files, including stale ones, keyed by fingerprint."""
        if self._indexed_sizes is None:
            rows = (
                self._files.read().select("stamp", "size_bytes").collect()
                if self._files.commits()
                else []
            )
            self._indexed_sizes = dict(rows)
        return self._indexed_sizes

    def _note_indexed(self, sizes: dict[int, int]) -> None:
        columns = {
            "stamp": pa.array(list(sizes), pa.int64()),
            "size_bytes": pa.array(sizes.values(), pa.int64()),
        }
        self._files.replace(self.spark.createDataFrame(pa.table(columns)).coalesce(1))
        self._indexed_sizes = sizes
        self._files.tidy()

    def _entries_in(self, paths: set[str]) -> DataFrame:
        keys = self.spark.read.schema("object_key string").parquet(
            *map(escape_glob, sorted(paths))
        )
        meta = col("_metadata")
        fingerprint = _file_fingerprint(
            meta["file_path"],
            meta["file_size"],
            to_clock_time(meta["file_modification_time"]),
        )
        names = keys.select(
            explode(names_matching(col("object_key"))).alias("clean_name"), fingerprint
        )
        return names.distinct().select(struct("clean_name", "stamp").alias("entry"))
