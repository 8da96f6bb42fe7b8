"""Test listing and reading externally written directories with Spark's built-in sources. Corruption is deliberate."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shortlist.plans.serving import replay_folders
from shortlist.sources.listing import list_objects


def collect_replay_results(
    spark, root: Path | str, scratch_dir: Path, *names: str
) -> dict[str, list[float] | str]:
    """Replay the named directories and map each name to its response's ratings or its rejection reason."""
    paths_df = spark.createDataFrame(
        pa.table({"path": [f"{root}/{name}" for name in names]})
    )
    responses = (
        replay_folders(paths_df, [str(root)], str(scratch_dir / "rejects"))
        .selectExpr("path", "best.rating")
        .collect()
    )
    rejects = spark.read.parquet(str(scratch_dir / "rejects")).collect()
    return {
        path.removeprefix(f"{root}/"): outcome for path, outcome in responses + rejects
    }


def corrupt_data_pages(path: Path, offset: int = 4) -> None:
    """Overwrite 40 bytes of a Parquet file at ``offset`` (the first page by default), leaving the footer intact."""
    content = path.read_bytes()
    path.write_bytes(content[:offset] + b"\xff" * 40 + content[offset + 40 :])


def test_manifest_adds_only_objects_skipped_by_file_source(spark, tmp_path):
    objects = {
        "a.parquet/part-0": "x",
        "b.parquet/_SUCCESS": "",
        "c.parquet": "",
        "_d.parquet/0": "x",
    }
    for key, content in objects.items():
        (tmp_path / "files" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / key).write_text(content)
    sizes = {
        "b.parquet/_SUCCESS": 0,
        "c.parquet": 0,
        "_d.parquet/0": 1,
        "deleted.parquet/0": 1,
    }
    sizes = {f"files/{key}": size for key, size in sizes.items()} | {"tmp/_x": 0}
    manifest = pa.table({"object_key": list(sizes), "size_bytes": list(sizes.values())})

    def list_keys(*args) -> list[str]:
        return sorted(
            row.object_key[6:]
            for row in list_objects(spark, str(tmp_path), *args).collect()
        )

    assert (
        list_keys("files/") == ["_d.parquet/0", "a.parquet/part-0"]
        and list_keys("missing/") == []
    )
    assert list_keys("files/", spark.createDataFrame(manifest)) == [
        *list_keys("files/"),
        "b.parquet/_SUCCESS",
        "c.parquet",
    ]
