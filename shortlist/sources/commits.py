"""Parquet tables with atomic commits, so batch retries are idempotent.

Each commit is a new folder that becomes visible once an empty ``.done`` marker exists next to it. Nothing is
overwritten: folders from failed writes are ignored, and the table can be read as it was before any commit.
``release`` and ``tidy`` remove both the failed writes and that history. A table supports one writer at a time,
and a writer deletes only what it wrote.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shortlist.sources.files import (
    escape_glob,
    exists,
    glob_descending,
    delete_own_path,
    touch,
)

# Tag for a table's initial load, so a resumed job doesn't repeat it.
INITIAL_LOAD = "initial"

# Commits are grouped into numbered parent folders to keep listings small for long-running jobs.
COMMITS_PER_PARENT = 500

_DONE = ".done"
_TAGS = "_tags"


class Commit(NamedTuple):
    """Metadata for one commit folder. ``tag`` identifies the unit of work that wrote it, such as a micro-batch."""

    number: int
    kind: str
    tag: str
    folder: str


def new_tag() -> str:
    """Generate a unique tag for work that is never retried under the same tag."""
    return uuid.uuid4().hex


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]


def _parse_commit(folder: str) -> Commit:
    number, kind, tag, _ = _basename(folder).split(".")
    return Commit(int(number), kind, tag, folder)


class CommitTable:
    """A table whose append and replace operations are idempotent per tag."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        """Initialize the table. Without a ``schema``, it accepts any columns but can't be read while empty.

        With ``partition_by``, each commit has one folder per partition value and is read through ``parts``.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._written: set[str] = set()

    def commits(self, before: str | None = None) -> list[Commit]:
        """Return the active commits, either now or just before the commit tagged ``before``."""
        cutoff_commit = self.find(before) if before else None
        active_commits = []
        for commit in self._newest_first():
            if cutoff_commit is None or commit.number < cutoff_commit.number:
                active_commits.append(commit)
                if commit.kind == "replace":
                    break
        return active_commits[::-1]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table, including the ``commit_no`` that wrote each row."""
        return self.scan(self.commits(before))

    def scan(self, commits: list[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        reader = (
            self.spark.read.schema(f"{self.schema}, commit_no bigint")
            if self.schema
            else self.spark.read
        )
        df = reader.parquet(*(escape_glob(commit.folder) for commit in commits))
        return df if commits else df.limit(0)

    def append(self, df: DataFrame, tag: str | None = None) -> Commit:
        """Append ``df``, unless ``tag`` was already committed."""
        return self._commit(df, "append", tag or new_tag())

    def replace(self, df: DataFrame, tag: str | None = None) -> Commit:
        """Replace the table's contents with ``df``, unless ``tag`` was already committed."""
        return self._commit(df, "replace", tag or new_tag())

    def superseded(self) -> list[Commit]:
        """Return the commits that are no longer active."""
        active_commits = set(self.commits())
        return [
            commit for commit in self._newest_first() if commit not in active_commits
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders of superseded commits. Delete them only once no reader or retry can need them."""
        return [commit.folder for commit in self.superseded()]

    def release(self) -> list[str]:
        """Delete this instance's superseded and abandoned folders, and return those of other writers.

        Commit markers are retained, so writes stay idempotent per tag. Reading a deleted version fails.
        """
        superseded_folders = self.superseded_folders()
        for folder in superseded_folders:
            if _basename(folder) in self._written:
                delete_own_path(self.spark, folder)
        return [
            folder for folder in superseded_folders if exists(self.spark, folder)
        ] + self.release_abandoned()

    def release_abandoned(self) -> list[str]:
        """Delete the paths left by this instance's failed writes, and return those left by other writers.

        A write is known to have failed once another write has committed with the same number.
        """
        paths = set(
            glob_descending(self.spark, f"{escape_glob(self.root)}/[0-9]*/[0-9]*.*.*.*")
        )
        committed_folders = {
            path.removesuffix(_DONE) for path in paths if path.endswith(_DONE)
        }
        latest_number = max(
            (_parse_commit(folder).number for folder in committed_folders), default=-1
        )
        unowned_paths = []
        for attempt in sorted(
            _parse_commit(path)
            for path in paths - committed_folders
            if not path.endswith(_DONE)
        ):
            if attempt.number <= latest_number:
                tag_marker = self._note_of(attempt)
                unowned_paths += self._dispose(
                    attempt,
                    [*[tag_marker] * exists(self.spark, tag_marker), attempt.folder],
                )
        return unowned_paths

    def tidy(self, batch_tag: str | None = None) -> list[str]:
        """Purge abandoned writes and commits superseded before ``batch_tag`` (by default, all superseded commits).

        Intended for state tables, where earlier batches are never retried.
        """
        retained_commits = self.commits(before=batch_tag)
        expired_commits = [
            commit
            for commit in self._newest_first()
            if retained_commits and commit.number < retained_commits[0].number
        ]
        return self.release_abandoned() + [
            path for commit in expired_commits for path in self.forget(commit)
        ]

    def forget(self, commit: Commit) -> list[str]:
        """Delete a commit's data and, unless it is the initial load, its commit and tag markers.

        If another writer created the commit, return its paths instead of deleting them.
        """
        paths = [commit.folder]
        if commit.tag != INITIAL_LOAD:
            tag_folder = f"{self.root}/{_TAGS}/{commit.tag}"
            is_only_attempt = (
                len(list(glob_descending(self.spark, f"{escape_glob(tag_folder)}/*")))
                == 1
            )
            paths = [
                commit.folder + _DONE,
                tag_folder if is_only_attempt else self._note_of(commit),
                *paths,
            ]
        return self._dispose(commit, paths)

    def parts(self, commit: Commit) -> list[str]:
        """List a commit's data files or partition folders."""
        return list(glob_descending(self.spark, f"{escape_glob(commit.folder)}/[^_.]*"))

    def release_parts(
        self, commit: Commit, is_unused: Callable[[str], bool]
    ) -> list[str]:
        """Delete ``parts`` whose names satisfy ``is_unused`` if this instance wrote them; otherwise return them."""
        unused_parts = [
            part for part in self.parts(commit) if is_unused(_basename(part))
        ]
        if _basename(commit.folder) not in self._written:
            return unused_parts
        for part in unused_parts:
            delete_own_path(self.spark, part)
        return []

    def _dispose(self, commit: Commit, paths: list[str]) -> list[str]:
        """Delete ``paths`` if this instance wrote the commit; otherwise return them."""
        if _basename(commit.folder) not in self._written:
            return paths
        for path in paths:
            delete_own_path(self.spark, path)
        self._written.remove(_basename(commit.folder))
        return []

    def _note_of(self, commit: Commit) -> str:
        return f"{self.root}/{_TAGS}/{commit.tag}/{_basename(commit.folder)}"

    def _parent_of(self, number: int) -> str:
        return f"{self.root}/{number // COMMITS_PER_PARENT:08d}"

    def _parents(self) -> Iterator[str]:
        return glob_descending(self.spark, f"{escape_glob(self.root)}/[0-9]*")

    def _newest_first(
        self, parents: Iterable[str] | None = None, tag: str = "*"
    ) -> Iterator[Commit]:
        for parent in self._parents() if parents is None else parents:
            for marker in glob_descending(
                self.spark, f"{escape_glob(parent)}/*.*.{tag}.*{_DONE}"
            ):
                yield _parse_commit(marker.removesuffix(_DONE))

    def find(self, tag: str) -> Commit | None:
        """Look up a commit of any age by tag. Each attempt's tag marker identifies the parent folder to search."""
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(f"A tag holds only letters, digits, - and _, not {tag!r}.")
        tag_markers = glob_descending(
            self.spark, f"{escape_glob(self.root)}/{_TAGS}/{tag}/*"
        )
        parents = (
            self._parent_of(int(_basename(tag_marker).split(".")[0]))
            for tag_marker in tag_markers
        )
        return next(self._newest_first(parents, tag), None)

    def _commit(self, df: DataFrame, kind: str, tag: str) -> Commit:
        if existing_commit := self.find(tag):
            return existing_commit
        latest_commit = next(self._newest_first(), None)
        number = latest_commit.number + 1 if latest_commit else 0
        folder = f"{self._parent_of(number)}/{number:010d}.{kind}.{tag}.{uuid.uuid4().hex[:8]}"
        commit_df = df.withColumn("commit_no", lit(number).cast("long"))
        if self.schema:
            commit_df = commit_df.to(self.scan([]).schema)
        self._written.add(_basename(folder))
        commit_df.write.parquet(folder, partitionBy=list(self.partition_by))
        commit = Commit(number, kind, tag, folder)
        touch(self.spark, self._note_of(commit))
        touch(self.spark, folder + _DONE)
        return commit
