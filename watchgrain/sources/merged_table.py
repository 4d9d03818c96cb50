"""Parquet tables with exactly-once merge semantics.

A merge reads the table it modifies, which plain Parquet cannot do safely in place. Instead, each
load writes its rows to a new folder and then adds a small commit file::

    load-00000002-<unique>/partition=202206/part-*.parquet
    commits/00000002.json      committed load IDs and the folders for each partition

The latest commit defines the table state. Partial loads are therefore never visible, replayed
loads are detected by ID, and opening the table takes one listing and one small read. Streaming
batch IDs increase monotonically, so only the latest is stored.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchgrain.sources import filesystem
from watchgrain.sources.filesystem import MissingInputError
from watchgrain.sources.parquet_tables import create_empty_df

_PARTITION = "partition"

# A caller-defined name, a streaming batch ID, or None for a rewrite of existing data.
LoadId = str | int | None


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: str = ""
    partition_by: str | None = None
    loads: list[str] = field(default_factory=list)
    last_batch: int = -1
    replaced: list[str] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)

    def holds(self, load_id: LoadId) -> bool:
        return (
            load_id <= self.last_batch
            if isinstance(load_id, int)
            else load_id in self.loads
        )


@dataclass(frozen=True)
class MergedTable:
    """A table stored in ``folder``. Supports one writer at a time and any number of readers."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: str | None = None
    _made: set[str] = field(default_factory=set, init=False, repr=False, compare=False)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> MergedTable:
        """Open an existing table using its stored schema and partitioning."""
        commit = cls(spark, folder, schema="")._newest()
        if not commit.number:
            raise MissingInputError(f"{folder} holds no stored table")
        return cls(spark, folder, commit.schema, commit.partition_by)

    def loads(self) -> list[str]:
        """Return the names of committed loads, oldest first."""
        return self._newest().loads

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition value (as a string) to its folders, in ascending order of value."""
        entries = sorted(self._newest().folders.items())
        return {
            value: [f"{self.folder}/{path}" for path in paths]
            for value, paths in entries
        }

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        folders = self.partitions()
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(str, partitions)
        )
        return self._scan(
            [path for value in sorted(selected) for path in folders[value]]
        )

    def commit(
        self, load_id: LoadId, df: DataFrame, cleared: Iterable = ()
    ) -> list[str]:
        """Overwrite the partitions present in ``df``, unless the load is already committed.

        Partitions in ``cleared`` are also replaced, even if ``df`` has no rows for them. Returns
        the partitions replaced by this load, in this or an earlier attempt. If other loads have
        been committed since, returns all partitions.
        """
        snapshot = self._newest()
        if snapshot.holds(load_id):
            is_last = load_id in (snapshot.last_batch, *snapshot.loads[-1:])
            return (
                snapshot.replaced
                if is_last
                else sorted({*snapshot.folders, *map(str, cleared)})
            )
        staged = self.stage(df)
        replaced = {*staged, *map(str, cleared)}
        retained = {
            value: paths
            for value, paths in snapshot.folders.items()
            if value not in replaced
        }
        self._record(snapshot, load_id, sorted(replaced), retained | staged)
        return sorted(replaced)

    def append(self, load_id: LoadId, df: DataFrame) -> None:
        """Append ``df`` without reading existing rows, unless the load is already committed."""
        snapshot = self._newest()
        if not snapshot.holds(load_id):
            self._record_added(snapshot, load_id, self.stage(df))

    @contextmanager
    def appending(self, load_id: LoadId, df: DataFrame) -> Iterator[DataFrame]:
        """Stage an :meth:`append` and commit it only if the block exits without an error.

        Yields the rows read back from the staged files, or an empty DataFrame if the load is
        already committed.
        """
        snapshot = self._newest()
        staged = {} if snapshot.holds(load_id) else self.stage(df)
        yield self._scan(
            [f"{self.folder}/{path}" for paths in staged.values() for path in paths]
        )
        if not snapshot.holds(load_id):
            self._record_added(snapshot, load_id, staged)

    def stage(self, df: DataFrame) -> dict[str, list[str]]:
        """Write ``df`` to a new load folder that is invisible to readers until committed."""
        name = f"load-{self._newest_number() + 1:08d}-{uuid.uuid4().hex}"
        prefix = f"{_PARTITION}="
        folder = f"{self.folder}/{name}"
        typed_df = df.to(StructType.fromDDL(self.schema))
        self._made.add(name)
        if self.partition_by is None:
            typed_df.write.parquet(f"{folder}/{prefix}all")
        else:
            output_df = typed_df.withColumn(_PARTITION, F.col(self.partition_by))
            output_df.write.partitionBy(_PARTITION).parquet(folder)
        paths = self._partition_folders(name)
        self._made.update(paths)
        return {path.removeprefix(f"{name}/{prefix}"): [path] for path in paths}

    def expire(self, keep: int = 1) -> list[str]:
        """Delete paths written by this instance that the latest ``keep`` commits no longer need.

        Paths from earlier runs are never deleted. The obsolete ones are returned for a retention
        job to clean up: replaced folders, folders from aborted loads and old commits.
        """
        if keep < 1:
            raise ValueError(f"at least one commit must be kept, not {keep}")
        commit_numbers = self._numbers()
        retained = (
            self._commit(number).folders.values() for number in commit_numbers[-keep:]
        )
        referenced = {
            path for folders in retained for paths in folders for path in paths
        }
        obsolete = list(map(_get_commit_path, commit_numbers[:-keep]))
        for name in filesystem.list_names(self.spark, self.folder):
            if name.startswith("load-"):
                paths = set(self._partition_folders(name))
                obsolete += sorted(paths - referenced) if paths & referenced else [name]

        owned = self._made.intersection(obsolete)
        for path in owned:
            filesystem.delete_path(self.spark, f"{self.folder}/{path}")
        self._made.difference_update(
            owned, [p for p in self._made if p.partition("/")[0] in owned]
        )
        return [f"{self.folder}/{path}" for path in obsolete if path not in owned]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _record_added(self, snapshot: _Commit, load_id: LoadId, staged: dict) -> None:
        merged = {
            value: snapshot.folders.get(value, []) + paths
            for value, paths in staged.items()
        }
        self._record(snapshot, load_id, [], snapshot.folders | merged)

    def _record(
        self, snapshot: _Commit, load_id: LoadId, replaced: list[str], folders: dict
    ) -> None:
        new_commit = _Commit(
            snapshot.number + 1,
            self.schema,
            self.partition_by,
            [*snapshot.loads, load_id] if isinstance(load_id, str) else snapshot.loads,
            load_id if isinstance(load_id, int) else snapshot.last_batch,
            snapshot.replaced if load_id is None else replaced,
            folders,
        )
        path = _get_commit_path(new_commit.number)
        filesystem.write_text(
            self.spark, f"{self.folder}/{path}", json.dumps(asdict(new_commit))
        )
        self._made.add(path)

    def _partition_folders(self, load_name: str) -> list[str]:
        children = filesystem.list_names(self.spark, f"{self.folder}/{load_name}")
        return [
            f"{load_name}/{child}"
            for child in children
            if child.startswith(f"{_PARTITION}=")
        ]

    def _numbers(self) -> list[int]:
        names = filesystem.list_names(self.spark, f"{self.folder}/commits")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _newest_number(self) -> int:
        return max(self._numbers(), default=0)

    def _newest(self) -> _Commit:
        number = self._newest_number()
        return self._commit(number) if number else _Commit()

    def _commit(self, number: int) -> _Commit:
        path = f"{self.folder}/{_get_commit_path(number)}"
        commit = _Commit(**json.loads(filesystem.read_text(self.spark, path)))
        if commit.number != number:
            raise ValueError(f"{path} was written by version 0.1; load the table anew")
        return commit


def _get_commit_path(number: int) -> str:
    return f"commits/{number:08d}.json"
