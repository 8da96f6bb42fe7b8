"""Utilities for intermediate results: scratch tables, caching, partitioning and concurrent writes."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from shortlist.sources.files import delete_own_path

# Make Spark delete shuffle files as soon as an action ends, instead of waiting for garbage collection on the driver.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_owner: ContextVar[list[str] | None] = ContextVar("scratch_owner", default=None)


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``.

    Without that setting a local session falls back to a temporary folder. A cluster can't, because its
    machines share no disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shortlist-"))
        root = sc.getCheckpointDir()
    folder = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    if (tracked_folders := _scratch_owner.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_dir_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders allocated inside the block and delete them on exit.

    Any DataFrame that reads from one of them must be written or collected inside the block.
    """
    tracked_folders: list[str] = []
    token = _scratch_owner.set(tracked_folders)
    try:
        yield
    finally:
        _scratch_owner.reset(token)
        for folder in tracked_folders:
            delete_own_path(spark, folder)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``rows`` to ``path`` (a scratch folder by default) and read them back to truncate the lineage."""
    return write_table(rows, path or new_scratch_folder(rows.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate scratch tables it created."""
    path = new_scratch_folder(spark, label)
    with scratch_dir_scope(spark):
        return write_table(build_df(), path)


@contextmanager
def temporary_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override session config values inside the block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def run_in_background(
    spark: SparkSession, action: Callable[[], object]
) -> Iterator[Future]:
    """Run ``action`` in a background thread while the block does independent work, to avoid idle cores.

    The action's Spark jobs inherit the caller's job group. On exit, the block waits for the action and re-raises
    its exception if it failed.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield future
        future.result()


@contextmanager
def prefetched(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block and warm the cache in the background."""
    with cached(rows), run_in_background(rows.sparkSession, rows.count):
        yield rows


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package's parent folder to the workers' ``PYTHONPATH``, in case the package isn't installed."""
    root = str(Path(__file__).resolve().parents[1])
    worker_env = spark.sparkContext.environment
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


def repartition_for_parallelism(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition rows that are small but expensive to expand, which Spark would otherwise coalesce into few tasks."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hash the keys, since Spark would skip the shuffle if the rows had just been grouped by the same columns.
    return rows.repartition(n_partitions, xxhash64(*key_columns))
