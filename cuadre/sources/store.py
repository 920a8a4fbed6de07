"""Versioned table storage with atomic commits.

Spark's overwrite mode clears its target before writing, so a failed job would lose the last good
table. Here, jobs only write to new folders. Once all writes finish, the job commits by adding one
small version file that lists the active folders of every table at the location::

    <location>/ventas-4f0c.../part-*.parquet
    <location>/_versions/0000000007.json

Readers use the latest version, and an existing DataFrame keeps reading the snapshot it was created
from. Files from earlier runs are never deleted; :meth:`Store.superseded` lists them for the owner
to clean up. A long-running job can purge its own files with :class:`Retention`. Each location
supports one writer at a time.
"""

import copy
import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.errors import ConcurrentWriteError, MissingInputError
from cuadre.operators.ingest import select_columns
from cuadre.sources.filesystem import Folder, OwnPath
from cuadre.sources.formats import read_files, write_files

KEY_HASH = "key_hash"

_PARTITION = "part"
# Small pages let Parquet's page index skip individual days within a sorted file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and storage layout.

    ``partition`` computes each row's partition value; partitions can be read and replaced
    independently. For tables with many partitions, ``cluster`` gives a finer key to rebalance by
    before writing, which avoids one small file per task and partition. Spark splits skewed keys.

    ``keys`` identify a row when checking for existing records. The first key is never null and
    determines the partition and cluster values. Files are sorted by it and store a hash of all
    keys. ``trace`` declares extra lineage columns; regular reads omit both these and the hash.
    Set ``presorted`` to skip the sort when each task's rows are already in that order.
    """

    name: str
    schema: str
    file_format: str = "parquet"
    partition: Callable[[], Column] | None = None
    cluster: Callable[[], Column] | None = None
    keys: tuple[str, ...] = ()
    trace: str = ""
    presorted: bool = False

    @property
    def stored_schema(self) -> str:
        return ", ".join(
            filter(None, [self.schema, self.trace, self.keys and f"{KEY_HASH} int"])
        )

    def key_hash(self) -> Column:
        schema = StructType.fromDDL(self.schema)
        typed_keys = (F.col(key).cast(schema[key].dataType) for key in self.keys)
        return F.hash(*typed_keys).alias(KEY_HASH)


class Store:
    """A snapshot of the tables at a location, as last published when this object was created."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.location
        self.version = _latest_version(self._root)
        self._state = {"tables": {}, "notes": {}}
        if self.version:
            self._state = json.loads(self._root.read_text(_version_file(self.version)))

    @property
    def notes(self) -> dict:
        """Small JSON metadata published together with the tables, such as job progress."""
        return self._state["notes"]

    def tables(self) -> list[Table]:
        """List the stored tables, for readers that don't have the table definitions."""
        entries = self._state["tables"].items()
        return [
            Table(name, entry["schema"], entry["format"]) for name, entry in entries
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        paths = self.paths(table, partitions)
        return read_files(self.spark, paths, table.file_format, table.schema)

    def read_stored(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the ``trace`` columns and the key hash."""
        return self._read(table, self._folders(table, partitions))

    def has_layout(self, table: Table) -> bool:
        """Return whether all of the table's stored rows were written with its declared keys."""
        return self._state["tables"].get(table.name, {}).get("keys", []) == list(
            table.keys
        )

    def partitions(self, table: Table) -> list[str]:
        """List the partition values for which a partitioned table has rows."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._folders(table)}
        )

    def paths(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the table's active data folders, for tools that read them without this library."""
        return [self._root.path(folder) for folder in self._folders(table, partitions)]

    def superseded(self) -> list[str]:
        """List older version files and data folders that the current version doesn't reference.

        They are safe to delete when no job is writing here and no reader uses an older version.
        """
        stale_paths = [
            f"_versions/{name}" for name in self._root.names("_versions/*.json")
        ]
        stale_paths = [
            name for name in stale_paths if name < _version_file(self.version)
        ]
        for table in self.tables():
            active_folders = set(self._folders(table))
            active_roots = {folder.partition("/")[0] for folder in active_folders}
            for name in self._root.names(f"{table.name}-{'?' * 32}"):
                if name not in active_roots:
                    stale_paths.append(name)
                elif name not in active_folders:
                    stale_paths.extend(
                        set(self._partition_folders(name)) - active_folders
                    )
        return sorted(self._root.path(folder) for folder in stale_paths)

    def _folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        if table.name not in self._state["tables"]:
            raise MissingInputError(f"no table {table.name} at {self.location}")
        folders = self._state["tables"][table.name]["folders"]
        if partitions is None:
            return folders
        if not all(map(_parse_partition_value, folders)):
            raise ValueError(
                f"table {table.name} at {self.location} isn't stored by partition"
            )
        partition_values = set(partitions)
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _partition_folders(self, parent: str) -> list[str]:
        return [
            f"{parent}/{name}" for name in self._root.names(f"{parent}/{_PARTITION}=*")
        ]

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        paths = [self._root.path(folder) for folder in folders]
        return read_files(self.spark, paths, table.file_format, table.stored_schema)


class Draft(Store):
    """The staged next version of a location. Until published, only the draft sees its changes."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._base = copy.deepcopy(self._state)
        self._made: list[OwnPath] = []
        # File names in each copy created by :meth:`mirror`, and the previous copies it replaced.
        self._mirrored: list[list[str]] = []
        self._displaced: list[OwnPath] = []

    @property
    def has_changes(self) -> bool:
        return self._state != self._base

    def create(self, *tables: Table) -> None:
        """Create the tables if they don't exist. Existing tables keep their rows.

        Data that another job wrote without the declared ``keys`` is rewritten once in that layout.
        """
        for table in tables:
            self._declare(table)
            if table.keys and not self.has_layout(table):
                self.replace(table, self.read_stored(table))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as read from storage, so reuse doesn't recompute them."""
        self.create(table)
        return self._write(table, df, superseding=[])

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`append`, but overwrite the whole table or only the given partitions."""
        self._declare(table)
        if partitions is not None:
            self.create(table)
        return self._write(table, df, superseding=self._folders(table, partitions))

    def compact(self, table: Table, max_folders: int) -> None:
        """Rewrite each partition, or the unpartitioned table, that exceeds ``max_folders``."""
        folder_counts = Counter(
            _parse_partition_value(folder) for folder in self._folders(table)
        )
        if fragmented := [
            value for value, count in folder_counts.items() if count > max_folders
        ]:
            partitions = fragmented if table.partition else None
            self.replace(table, self.read_stored(table, partitions), partitions)

    def publish(self) -> None:
        """Commit the staged changes, if any, as a new version."""
        if self.has_changes:
            self._add_version(self._state)

    def withdraw(self) -> None:
        """Roll back :meth:`publish` by committing the previous state as a new version."""
        if self.has_changes:
            self._add_version(self._base)

    def discard(self) -> None:
        """Delete the folders written by this unpublished draft."""
        for folder in self._made:
            folder.remove()

    def mirror(self, table: Table, name: str) -> None:
        """Copy a small table that was just fully overwritten to the folder ``name``.

        This is for tools that need a stable path. The previous copy is retained as another
        superseded folder.
        """
        (active_folder,) = self._folders(table)
        staging_folder = self._root.new_subfolder(table.name)
        self._made.append(staging_folder)
        self._root.copy(active_folder, staging_folder.name)
        self._mirrored.append(self._root.names(f"{staging_folder.name}/*"))
        if self._root.names(name):
            self._displaced.append(self._root.new_subfolder(table.name))
            self._root.rename(name, self._displaced[-1].name)
        self._root.rename(staging_folder.name, name)

    def _declare(self, table: Table) -> None:
        entry = {
            "schema": table.schema,
            "format": table.file_format,
            "keys": list(table.keys),
        }
        self._state["tables"].setdefault(table.name, entry | {"folders": []})

    def _write(self, table: Table, df: DataFrame, superseding: list[str]) -> DataFrame:
        select_columns(df, StructType.fromDDL(table.schema).names)
        # Missing trace columns are filled with nulls.
        df = df.to(StructType.fromDDL(table.stored_schema))
        target = self._root.new_subfolder(table.name)
        self._made.append(target)
        if table.partition is None:
            write_files(df, target.location, table.file_format)
            new_folders = [target.name]
        else:
            df = _apply_layout(table, df)
            options = _SMALL_PAGE_OPTIONS if table.keys else {}
            write_files(df, target.location, table.file_format, [_PARTITION], **options)
            new_folders = self._partition_folders(target.name)
        retained_folders = set(self._folders(table)) - set(superseding)
        entry = self._state["tables"][table.name]
        entry.update(
            folders=sorted(retained_folders) + new_folders, keys=list(table.keys)
        )
        return self._read(table, new_folders)

    def _add_version(self, state: dict) -> None:
        state_json = json.dumps(state, ensure_ascii=False, indent=1)
        if not (
            version_path := self._root.create_text(
                _version_file(self.version + 1), state_json
            )
        ):
            raise ConcurrentWriteError(f"another run has published to {self.location}")
        self._made.append(version_path)
        self.version += 1


class Retention:
    """Deletes a long-running job's files at a location once no retained version references them.

    The current version and the ``keep`` versions before it are retained. Only drafts registered
    with :meth:`watch` are tracked, so files from other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, location: str, keep: int):
        if keep < 0:
            raise ValueError("keep must not be negative")
        self._root = Folder(spark, location)
        self._keep = keep
        self._drafts: list[Draft] = []
        self._made: list[OwnPath] = []
        self._mirrored: list[list[str]] = []
        self._needed_by = lru_cache(keep + 1)(self._read_needs)

    def watch(self, draft: Draft) -> None:
        """Track the files written by a draft of this location, whether or not it is published."""
        if draft.location == self._root.location and draft not in self._drafts:
            self._drafts.append(draft)

    def purge(self) -> list[str]:
        """Delete expired files and folders and return their paths. No draft may be open."""
        while self._drafts:
            self._adopt(self._drafts.pop(0))
        latest = _latest_version(self._root)
        referenced = set().union(
            *map(self._needed_by, range(max(latest - self._keep, 1), latest + 1))
        )
        deleted_paths = []
        # Go newest first, so a version file is deleted before the folders it references.
        for path in [
            path for path in reversed(self._made) if path.name not in referenced
        ]:
            if path.remove():
                deleted_paths.append(path.location)
            self._made.remove(path)
        return deleted_paths

    def _adopt(self, draft: Draft) -> None:
        self._made += draft._made
        # Spark's file names are unique per write, so they identify the copies made by this run.
        for folder in draft._displaced:
            if (file_names := self._root.names(f"{folder.name}/*")) in self._mirrored:
                self._mirrored.remove(file_names)
                self._made.append(folder)
        self._mirrored += draft._mirrored

    def _read_needs(self, version: int) -> set[str]:
        if not self._root.names(name := _version_file(version)):
            return set()
        entries = json.loads(self._root.read_text(name))["tables"].values()
        return {name} | {
            folder.partition("/")[0] for entry in entries for folder in entry["folders"]
        }


def _apply_layout(table: Table, df: DataFrame) -> DataFrame:
    df = df.withColumn(_PARTITION, table.partition())
    if table.cluster:
        df = (
            df.withColumn("_key", table.cluster())
            .hint("rebalance", "_key")
            .drop("_key")
        )
    if table.keys:
        df = df.withColumn(KEY_HASH, table.key_hash())
        if not table.presorted:
            df = df.sortWithinPartitions(_PARTITION, table.keys[0])
    return df


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _latest_version(root: Folder) -> int:
    return int((root.last_name("_versions/*.json") or "0").removesuffix(".json"))


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


@contextmanager
def publishing(spark: SparkSession, location: str) -> Iterator[Draft]:
    """Yield a draft that is published if the block succeeds and discarded if it raises."""
    with publishing_together(spark, location) as (draft,):
        yield draft


@contextmanager
def publishing_together(spark: SparkSession, *locations: str) -> Iterator[list[Draft]]:
    """Yield one draft per location, and publish them only after all data has been written.

    If publishing a location fails, those already published are rolled back. A process killed
    between two commits leaves each location internally consistent, and the next run syncs them.
    """
    drafts_by_location: dict[str, Draft] = {}
    drafts = [Draft(spark, location) for location in locations]
    try:
        yield [drafts_by_location.setdefault(draft.location, draft) for draft in drafts]
    except BaseException:
        for draft in drafts_by_location.values():
            draft.discard()
        raise
    published = []
    try:
        for draft in drafts_by_location.values():
            draft.publish()
            published.append(draft)
    except BaseException:
        for draft in published:
            draft.withdraw()
        raise
