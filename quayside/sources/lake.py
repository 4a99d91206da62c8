"""Versioned Parquet tables under one root directory, with atomic multi-table commits.

Plain ``mode("overwrite")`` deletes a table before its replacement exists. Instead, every write goes to a new
directory, called a *part*, and a versioned catalog file maps each table to its parts::

    <root>/gold/obt/<part>/*.parquet
    <root>/silver/orders/<part>/month=202403/*.parquet
    <root>/_catalog/7.json

A job that fails before committing publishes nothing, so readers still see the previous version. Upserts are
merge-on-read: only changed rows are written, and rows in newer parts supersede older rows with the same key.
A lake supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.functions.frames import with_columns, keep_first_per_key, union_all
from quayside.functions.joins import lookup_join, prefiltered_anti_join
from quayside.functions.periods import month_number
from quayside.functions.sizing import read_parquet
from quayside.schemas import SITE_KEY
from quayside.session import new_scratch_path
from quayside.sources.files import COMPRESSION, Folder

# Exceeding this many parts triggers compaction of a table's newest parts.
MAX_PARTS = 12

_PART_NAME = re.compile(r"v(?P<version>\d+)-[0-9a-f]{12}")


def _catalog_file_path(version: int) -> str:
    return f"_catalog/{version}.json"


def _new_part_path(name: str, version: int) -> str:
    return f"{name}/v{version}-{uuid.uuid4().hex[:12]}"


def _build_table_entry(df: DataFrame, months_of: str | None) -> dict[str, Any]:
    return {"schema": df.schema.jsonValue(), "months_of": months_of, "parts": []}


def _filter_month_partitions(
    entry: dict[str, Any], df: DataFrame, month_filter: str
) -> DataFrame:
    return df.filter(month_filter).drop("month") if entry.get("months_of") else df


class Snapshot:
    """A view of the lake's tables at one catalog version, isolated from later commits."""

    def __init__(
        self, spark: SparkSession, folder: Folder, catalog: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.version: int = catalog["version"]
        self.notes: dict[str, Any] = catalog["notes"]
        self._entries: dict[str, dict[str, Any]] = catalog["entries"]
        self._folder = folder

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise LookupError(f"{name} has not been published in {self._folder.root}")
        return self._entries[name]

    def tables(self) -> list[str]:
        """List all table names, excluding documents."""
        return sorted(
            name for name, entry in self._entries.items() if "schema" in entry
        )

    def written_at(self, name: str) -> int:
        """Return the catalog version that last modified a table or document, or 0 if it does not exist."""
        return self._entries[name]["version"] if name in self else 0

    def paths(self, name: str | None = None) -> list[str]:
        """List the part directories of a table or document, oldest first, or of all entries if ``name`` is omitted."""
        entries = self._entries.values() if name is None else [self._entry(name)]
        return [self._folder.path(part) for entry in entries for part in entry["parts"]]

    def read(self, name: str, month_filter: str = "true") -> DataFrame:
        """Read a table's current rows, applying ``month_filter`` (e.g. ``month >= 202403``) if it is partitioned."""
        entry = self._entry(name)
        return self._combine(entry, entry["parts"], month_filter)

    def read_versions(self, name: str, month_filter: str = "true") -> DataFrame:
        """Read all stored rows of a table, including superseded ones, with their part index in ``_part``.

        No merge is needed, so filters on the result are pushed down to the Parquet scans.
        """
        entry = self._entry(name)
        return _filter_month_partitions(
            entry, self._scan_numbered(entry, entry["parts"]), month_filter
        )

    def read_document(self, name: str) -> str:
        """Return the text of a stored document."""
        [part] = self._entry(name)["parts"]
        return self._folder.read_text(f"{part}/{posixpath.basename(name)}")

    def _scan(self, entry: dict[str, Any], parts: Sequence[str]) -> DataFrame:
        """Read the given parts, including the ``month`` column if the table is partitioned."""
        schema = StructType.fromJson(entry["schema"])
        paths = map(self._folder.path, parts)
        if entry.get("months_of"):
            schema.add("month", "integer")
            return union_all(read_parquet(self.spark, schema, path) for path in paths)
        return read_parquet(self.spark, schema, *paths)

    def _scan_numbered(self, entry: dict[str, Any], parts: Sequence[str]) -> DataFrame:
        return union_all(
            with_columns(self._scan(entry, [part]), _part=str(index))
            for index, part in enumerate(parts)
        )

    def _combine(
        self, entry: dict[str, Any], parts: Sequence[str], month_filter: str = "true"
    ) -> DataFrame:
        """Merge consecutive parts, with newer rows superseding older rows that have the same key."""
        key = entry.get("key")
        if not key or len(parts) == 1:
            return _filter_month_partitions(
                entry, self._scan(entry, parts), month_filter
            )
        base = self._scan(entry, parts[:1])
        deltas = self._scan_numbered(entry, parts[1:])
        # Pruning the deltas is safe only if the date is in the key. Otherwise an update can move a row
        # out of the selected months.
        if entry.get("months_of") in key:
            deltas = deltas.filter(month_filter)
        changes = (
            keep_first_per_key(deltas, key, "_part DESC") if len(parts) > 2 else deltas
        ).drop("_part")
        if entry["repeated_keys"]:
            unchanged = lookup_join(
                _filter_month_partitions(entry, base, month_filter),
                changes.select(*key),
                key,
                "left_anti",
            )
        else:
            unchanged = prefiltered_anti_join(
                _filter_month_partitions(entry, base, month_filter),
                deltas.select(*key),
                key,
            )
        return _filter_month_partitions(entry, changes, month_filter).unionByName(
            unchanged
        )


class Commit(Snapshot):
    """A set of changes published atomically. Reads through the commit see its pending writes.

    Every write returns the written rows, read back from storage, so downstream steps
    do not recompute them.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, catalog: dict[str, Any]
    ) -> None:
        super().__init__(spark, folder, catalog)
        self.new_folders: list[str] = []

    def _new_folder(self, name: str) -> str:
        folder = _new_part_path(name, self.version)
        self.new_folders.append(folder)
        return folder

    def _write(
        self,
        name: str,
        df: DataFrame,
        months_of: str | None,
        rows_per_file: int | None = None,
        gather: bool = True,
    ) -> str:
        part, writer = self._new_folder(name), df.write
        if months_of:
            with_month = with_columns(df, month=month_number(months_of))
            if gather:
                # Rebalance to limit the files per month while still splitting large months across tasks.
                with_month = with_month.hint("rebalance", "month")
            sort_columns = [column for column in SITE_KEY if column in df.columns]
            writer = with_month.sortWithinPartitions(
                "month", *sort_columns, months_of
            ).write.partitionBy("month")
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(self._folder.path(part), compression=COMPRESSION)
        return part

    def replace(
        self,
        name: str,
        df: DataFrame,
        rows_per_file: int | None = None,
        months_of: str | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite a table with ``df``, partitioned by the month of the ``months_of`` column if given.

        With ``gather=False`` there is no shuffle, and each task writes a file for every month it holds.
        """
        part = self._write(name, df, months_of, rows_per_file, gather)
        self._entries[name] = _build_table_entry(df, months_of) | {
            "parts": [part],
            "version": self.version,
        }
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, months_of: str | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed. ``months_of`` applies only on creation."""
        return self._extend(name, df, None, False, months_of)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        repeated_keys: bool = False,
        months_of: str | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with matching keys. ``df`` must have at most one row per key.

        Key matching is null-safe. Set ``repeated_keys`` if the table's base part may contain
        a heavily duplicated non-null key, so that reads guard against the skew.
        """
        return self._extend(name, df, list(key), repeated_keys, months_of)

    def _extend(
        self,
        name: str,
        df: DataFrame,
        key: list[str] | None,
        repeated_keys: bool,
        months_of: str | None,
    ) -> DataFrame:
        entry = self._entries.setdefault(name, _build_table_entry(df, months_of))
        if entry.setdefault("key", key) != key:
            raise ValueError(f"{name} is kept by key {entry['key']}, not {key}")
        stored_schema = StructType.fromJson(entry["schema"]).simpleString()
        if df.schema.simpleString() != stored_schema:
            raise ValueError(
                f"{name} holds {stored_schema}, not {df.schema.simpleString()}"
            )
        part = self._write(name, df, entry.get("months_of"))
        entry.update(
            parts=[*entry["parts"], part],
            repeated_keys=repeated_keys,
            version=self.version,
        )
        if len(entry["parts"]) > MAX_PARTS:
            self._fold_newest_parts(name)
        return self._combine(entry, [part])

    def _fold_newest_parts(self, name: str) -> None:
        """Compact the newest parts, including an older part only if it is at most twice their combined size."""
        parts = self._entry(name)["parts"]
        sizes = [self._folder.size(part) for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self.compact(name, keep=start)

    def compact(self, name: str, keep: int = 0) -> None:
        """Compact all but the oldest ``keep`` parts into one, without changing the table's contents."""
        entry = self._entry(name)
        retained = entry["parts"][:keep]
        to_compact = entry["parts"][keep:]
        if len(to_compact) > 1:
            entry["parts"] = [
                *retained,
                self._write(
                    name, self._combine(entry, to_compact), entry.get("months_of")
                ),
            ]

    def put_document(self, name: str, text: str) -> None:
        """Store a small text file, such as ``bronze/quality_report.json``."""
        part = self._new_folder(posixpath.splitext(name)[0])
        self._folder.create_text(f"{part}/{posixpath.basename(name)}", text)
        self._entries[name] = {"parts": [part], "version": self.version}

    def forget(self, name: str) -> None:
        """Drop a table from the catalog if it exists, without deleting its files."""
        self._entries.pop(name, None)

    def abandon(self) -> None:
        """Roll back by deleting the directories this commit created. They were never visible to other readers."""
        for folder in self.new_folders:
            self._folder.remove(folder)


class Lake:
    """A collection of versioned tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.root
        self._catalog: dict[str, Any] = {"version": 0, "notes": {}, "entries": {}}
        self._own_folders: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Open the lake at ``root``, or a new lake at a shared scratch path if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "lake"))

    def _load(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_catalog_file_path(version)))

    def _latest_catalog(self) -> dict[str, Any]:
        """Return a copy of the latest catalog.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, step = self._catalog["version"], 1
        while step:
            if self._folder.exists(_catalog_file_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._catalog["version"]:
            self._catalog = self._load(version)
        return copy.deepcopy(self._catalog)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at the given catalog version, defaulting to the latest."""
        return Snapshot(
            self.spark,
            self._folder,
            self._latest_catalog() if version is None else self._load(version),
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` in a single commit and return the stored table."""
        with self.commit() as commit:
            return commit.replace(name, df)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit all writes in the block atomically on exit, or roll them back if the block fails.

        Raises FileExistsError if another writer has committed in the meantime.
        """
        catalog = self._latest_catalog()
        catalog["version"] += 1
        initial_catalog = copy.deepcopy(catalog)
        commit = Commit(self.spark, self._folder, catalog)
        try:
            yield commit
        except Exception:
            commit.abandon()
            raise
        if catalog == initial_catalog:
            return
        try:
            self._folder.create_text(
                _catalog_file_path(commit.version), json.dumps(catalog)
            )
        except FileExistsError:
            commit.abandon()
            raise
        self._catalog = copy.deepcopy(catalog)
        self._own_folders.update(commit.new_folders)

    def export(
        self, name: str, df: DataFrame, partition_column: str | None = None
    ) -> str:
        """Export ``df`` as a plain Parquet table at ``<root>/<name>.parquet`` and return that path.

        Data is written to a staging directory first. Two renames then move the previous export to a superseded
        directory and swap in the new one. Between the renames readers find no table, but never a mix of versions.
        Each value of the string column ``partition_column`` gets its own files, numbered in sorted value order.
        The column itself is not exported.
        """
        path = f"{name}.parquet"
        version = self.snapshot().version
        staging_dir = _new_part_path(name, version + 1)
        backup_dir = _new_part_path(name, version)
        df.write.parquet(
            self._folder.path(staging_dir),
            partitionBy=partition_column,
            compression=COMPRESSION,
        )
        self._flatten(staging_dir)
        if self._folder.exists(path):
            self._folder.move(path, backup_dir)
            if path in self._own_folders:
                self._own_folders.add(backup_dir)
        self._folder.move(staging_dir, path)
        self._own_folders.add(path)
        return self._folder.path(path)

    def _flatten(self, staging_dir: str) -> None:
        """Move files from partition subdirectories up into ``staging_dir``, numbering them in partition order."""
        for index, subfolder in enumerate(sorted(self._folder.subfolders(staging_dir))):
            for file_name in self._folder.files(f"{staging_dir}/{subfolder}"):
                target_name = f"part-{index:07d}{file_name.removeprefix('part')}"
                self._folder.move(
                    f"{staging_dir}/{subfolder}/{file_name}",
                    f"{staging_dir}/{target_name}",
                )
            self._folder.remove(f"{staging_dir}/{subfolder}")

    def _parts_below(self, prefix: str, max_version: int) -> Iterator[str]:
        for name in self._folder.subfolders(prefix):
            if part_match := _PART_NAME.fullmatch(name):
                if int(part_match["version"]) <= max_version:
                    yield self._folder.path(prefix + name)
            elif not name.startswith("_"):
                yield from self._parts_below(f"{prefix}{name}/", max_version)

    def superseded_paths(self) -> list[str]:
        """List directories not used by current tables or a running job: superseded data and orphans from crashes.

        A retention job can delete them once no reader needs the older versions.
        """
        current = self.snapshot()
        return sorted(
            set(self._parts_below("", current.version)) - set(current.paths())
        )

    def remove_replaced(self) -> list[str]:
        """Delete the superseded directories written by this instance and return their paths.

        This invalidates DataFrames read from the replaced versions. Data from earlier runs is never deleted,
        only listed by ``superseded_paths``.
        """
        superseded = set(self.superseded_paths())
        removable = sorted(
            folder
            for folder in self._own_folders
            if self._folder.path(folder) in superseded
        )
        for folder in removable:
            self._folder.remove(folder)
        self._own_folders.difference_update(removable)
        return list(map(self._folder.path, removable))
