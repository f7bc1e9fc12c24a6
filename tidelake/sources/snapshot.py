"""The latest-record snapshot, stored as numbered complete versions.

A snapshot root holds ``version=<n>`` directories. A version is complete once its ``_SUCCESS``
marker exists; readers take the highest complete version, so a reader never sees a partial write
and a writer never overwrites the version being read. A new version always takes a number above
every existing directory, complete or not.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidelake.sources.fs import list_child_dirs, list_files, path_exists, remove_tree, write_marker

_PREFIX = "version="
_WIDTH = 8
#: Folders of marker files, each named by its version: held by a reader, or about to be removed.
_HELD, _LEAVING = "_held", "_leaving"

#: Versions written by this process, and those being written.
_own: set[str] = set()
_unfinished: set[str] = set()


@dataclass(frozen=True)
class SnapshotRead:
    """A snapshot scan: ``version`` is None when the root holds no complete version."""

    version: int | None
    data: DataFrame | None

    @property
    def exists(self) -> bool:
        return self.version is not None


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_child_dirs(spark, root):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:0{_WIDTH}d}"


def latest_complete_version(spark: SparkSession, root: str) -> int | None:
    """Highest version whose completion marker exists, or None."""
    for v in reversed(_versions(spark, root)):
        if path_exists(spark, f"{version_path(root, v)}/_SUCCESS"):
            return v
    return None


def read_snapshot(spark: SparkSession, root: str) -> SnapshotRead:
    """Scan the latest complete version with its stored schema, or report that there is none.

    A root that does not exist means no snapshot; any other read error propagates.
    """
    version = latest_complete_version(spark, root)
    if version is None:
        return SnapshotRead(None, None)
    return SnapshotRead(version, spark.read.parquet(version_path(root, version)))


def write_snapshot(
    df: DataFrame, root: str, schema: StructType | None = None, known_non_empty: bool = False
) -> int | None:
    """Write ``df`` as a new complete version, unless it is empty; returns the new version number.

    ``schema`` optionally casts and orders the columns before writing. ``known_non_empty`` skips
    the emptiness check when the caller has established it (a merge with new rows), so the
    merge is not run once just to find a first row.

    The first version is dealt out evenly to as many files as tasks can run at once. A merge writes stored
    rows in the tasks that read them, so later versions keep that layout without a shuffle.
    """
    if not known_non_empty and df.isEmpty():
        return None
    spark = df.sparkSession
    existing = _versions(spark, root)
    version = (existing[-1] + 1) if existing else 1
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if not existing:
        df = df.repartition(spark.sparkContext.defaultParallelism)
    path = version_path(root, version)
    _own.add(path)
    _unfinished.add(path)
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        _unfinished.discard(path)
    return version


@contextmanager
def hold_snapshot(spark: SparkSession, root: str) -> Iterator[SnapshotRead]:
    """The latest complete version, kept in storage until the block ends, however many follow it.

    The version is marked as held before it is checked that nobody is removing it, and a remover marks it
    before looking for holders, so at least one of both sees the other.
    """
    root = root.rstrip("/")
    while True:
        found = read_snapshot(spark, root)
        if not found.exists:
            yield found
            return
        marker = f"{root}/{_HELD}/{found.version}-{uuid.uuid4().hex}"
        write_marker(spark, marker)
        try:
            if path_exists(spark, version_path(root, found.version)) and not path_exists(spark, f"{root}/{_LEAVING}/{found.version}"):
                yield found
                return
        finally:
            remove_tree(spark, marker)


def expire_versions(spark: SparkSession, root: str) -> list[int]:
    """Remove this process's versions that are neither current nor held; returns the removed ones.

    What an interrupted write left behind goes too; a version still being written stays.
    """
    root, removed = root.rstrip("/"), []
    current = latest_complete_version(spark, root)
    for version in _versions(spark, root):
        path = version_path(root, version)
        if version == current or path not in _own or path in _unfinished:
            continue
        leaving = f"{root}/{_LEAVING}/{version}"
        write_marker(spark, leaving)
        if not any(name.startswith(f"{version}-") for name in list_files(spark, f"{root}/{_HELD}")):
            remove_tree(spark, path)
            _own.discard(path)
            removed.append(version)
        remove_tree(spark, leaving)
    return removed


def stored_versions(spark: SparkSession, root: str) -> list[int]:
    """All versions in storage, complete or not, in order."""
    return _versions(spark, root)
