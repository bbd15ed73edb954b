"""Versioned Parquet tables with atomic multi-table commits.

Files are immutable. A job writes its changes to new folders and then publishes a small JSON
manifest that lists the folders of every table. Readers see published versions only, so a job that
fails before publishing leaves only orphaned folders::

    <root>/versions/<number>.json
    <root>/tables/<table>/<folder>/*.parquet

Updates and deletes are written as merge-on-read patches of just the affected rows, so a deploy's
write volume scales with its changes rather than with the size of the live tables.
"""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.operators.keyed import apply_patch, keep_latest_per_key
from planledger.sources import files
from planledger.sources.scratch import new_output_folder
from planledger.sources.tables import (
    SCHEMAS,
    Tables,
    get_column_types,
    read_folder,
    table_path,
)

log = logging.getLogger(__name__)

# Compact a table once it has this many patches, to bound read amplification.
MAX_PATCHES = 32


class StoreError(RuntimeError):
    """Raised when a store operation can't be completed."""


class ConcurrentUpdate(StoreError):
    """Raised when another job published first. No writes are visible, so it is safe to retry."""


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append rows with new keys. Schemas are merged, and missing columns read as null."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Upsert one row per key, or delete it if its ``removed`` column is true."""

    table: str
    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class _TableMetadata:
    columns: dict[str, str]
    parts: list[str]
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


class Store:
    """A folder of versioned tables. ``root`` defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_output_folder(spark, "store")

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Load a published version, by default the latest. Version 0 is the empty store."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(files.read_text(self.spark, self.version_path(version)))
        contents = {
            name: _TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, contents, manifest["marks"])

    def begin(self) -> "Draft":
        """Begin a transaction for the next version."""
        return Draft(self.snapshot())

    def latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        version, stride = 0, 1
        while stride:
            if files.exists(self.spark, self.version_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def write_folder(self, table: str, rows: DataFrame) -> str:
        """Write rows to a new, unpublished folder and return its relative path."""
        folder = f"tables/{table}/{uuid4().hex}"
        rows.write.parquet(self.resolve(folder), compression="zstd")
        return folder

    def resolve(self, folder: str) -> str:
        """Return a folder's full path. Internal paths are root-relative so the store can move."""
        return folder if ":" in folder else f"{self.root}/{folder}"


class Snapshot:
    """The tables at one version. ``marks`` holds the progress markers recorded by jobs."""

    def __init__(
        self,
        store: Store,
        version: int,
        contents: dict[str, _TableMetadata],
        marks: dict,
    ):
        self.store = store
        self.version = version
        self.marks = marks
        self._contents = contents

    def __contains__(self, name: str) -> bool:
        return name in self._contents

    @property
    def table_names(self) -> list[str]:
        return sorted(self._contents)

    @property
    def tables(self) -> Tables:
        """A point-in-time view of the tables, isolated from later writes to a draft."""
        return Tables(self._frozen().read)

    def read(self, name: str) -> DataFrame:
        """Read any stored table with its patches applied."""
        if name not in self:
            raise StoreError(
                f"{self.store.root} has no table {name}, only {self.table_names}."
            )
        table = self._contents[name]
        base_df = self._scan(table.columns, table.parts)
        if not table.patches:
            return base_df
        patch_df = self._scan(
            {**table.columns, "removed": "boolean", "_patch": "int"}, table.patches
        )
        if len(table.patches) > 1:
            patch_df = keep_latest_per_key(patch_df, table.key, "_patch")
        return apply_patch(base_df, patch_df.drop("_patch"), table.key)

    def agrees_with(self, other: "Snapshot", names: Iterable[str]) -> bool:
        """Return whether the named tables had no writes between the two versions."""
        return all(
            self._contents.get(name) == other._contents.get(name) for name in names
        )

    def _frozen(self) -> "Snapshot":
        return Snapshot(
            self.store, self.version, dict(self._contents), dict(self.marks)
        )

    def _scan(self, columns: dict[str, str], folders: list[str]) -> DataFrame:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        return self.store.spark.read.schema(schema).parquet(
            *map(self.store.resolve, folders)
        )


class Draft(Snapshot):
    """An open transaction for the next version. Its writes are visible only to it until published."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.store, base.version + 1, dict(base._contents), dict(base.marks)
        )

    def link(self, location: str, names: Mapping[str, str]) -> None:
        """Shallow-clone tables from a folder or another store, without copying their data.

        ``names`` maps source to target table names. Tables missing from a source store are skipped.
        """
        spark = self.store.spark
        source = Store(spark, files.qualify_path(spark, location))
        source_tables = source.snapshot()._contents or {
            name: _TableMetadata(
                get_column_types(name), [table_path(source.root, name)]
            )
            for name in names
        }
        for name in names.keys() & source_tables.keys():
            table = source_tables[name]
            parts = [source.resolve(folder) for folder in table.parts]
            patches = [source.resolve(folder) for folder in table.patches]
            self._contents[names[name]] = _TableMetadata(
                table.columns, parts, patches, table.key
            )

    def write(self, *edits: Replace | Append | Merge) -> list[DataFrame]:
        """Apply edits to distinct tables concurrently and return the rows written by each."""
        if len({edit.table for edit in edits}) < len(edits):
            raise StoreError("Edits of one table must be written one after the other.")
        write_one = inheritable_thread_target(self.store.spark)(self._write_one)
        with ThreadPoolExecutor(len(edits)) as pool:
            futures = [pool.submit(write_one, edit) for edit in edits]
        return [future.result() for future in futures]

    def compact(self, name: str) -> None:
        """Rewrite a table into one folder without patches."""
        self._write_one(Replace(name, self.read(name)))

    def publish(self) -> Snapshot:
        """Atomically commit all writes made so far."""
        tables = {name: asdict(table) for name, table in self._contents.items()}
        manifest = json.dumps({"tables": tables, "marks": self.marks}, indent=1)
        try:
            files.create_text_file(
                self.store.spark, self.store.version_path(self.version), manifest
            )
        except FileExistsError as error:
            raise ConcurrentUpdate(f"Version {self.version} exists already.") from error
        log.info("Published version %d of %s", self.version, self.store.root)
        return self._frozen()

    def _write_one(self, edit: Replace | Append | Merge) -> DataFrame:
        existing = None if isinstance(edit, Replace) else self._contents.get(edit.table)
        df, columns = edit.rows, dict(edit.rows.dtypes)
        if isinstance(edit, Merge):
            columns.pop("removed", None)
            if existing:
                df = df.withColumn("_patch", F.lit(len(existing.patches)))
            elif "removed" in df.columns:
                df = df.where("removed IS NOT TRUE")
        folder = self.store.write_folder(edit.table, df)

        if not existing:
            updated = _TableMetadata(columns, [folder])
        elif isinstance(edit, Append):
            updated = _TableMetadata(
                existing.columns | columns,
                [*existing.parts, folder],
                existing.patches,
                existing.key,
            )
        else:
            updated = _TableMetadata(
                existing.columns | columns,
                existing.parts,
                [*existing.patches, folder],
                list(edit.key),
            )
        if existing and not existing.columns.items() <= updated.columns.items():
            raise StoreError(
                f"The rows for {edit.table} change the type of a stored column."
            )
        self._contents[edit.table] = updated
        if len(updated.patches) >= MAX_PATCHES:
            self.compact(edit.table)
        return self._scan(dict(edit.rows.dtypes), [folder])


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables in a store's latest version or in a plain Parquet folder."""
    snapshot = Store(spark, location).snapshot()
    return snapshot.tables if snapshot.version else read_folder(spark, location)


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> Store:
    """Open a job's output store, initializing a new one with the twelve tables in ``data_dir``.

    Without ``store_dir``, the store is created in the shared folder. ``data_dir`` is never written
    to. If it is a store, its log tables aren't linked, since they refer to its version numbers.
    """
    store = Store(spark, store_dir)
    if not store.latest_version():
        draft = store.begin()
        draft.link(data_dir, {name: name for name in SCHEMAS})
        draft.publish()
    return store


def publish_table(
    rows: DataFrame, table: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite a store table with ``rows``, publish it, and read it back."""
    draft = Store(rows.sparkSession, store_dir).begin()
    draft.write(Replace(table, rows))
    return draft.publish().read(table)
