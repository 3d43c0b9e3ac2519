"""Named tables with atomic multi-table commits.

Spark's `overwrite` deletes the old files before it writes the new ones, so a failed job loses the table.
Here every write goes to a new folder, and a small manifest, written last, lists the folders that make
up each table:

    <root>/<table>/<part>/...           data, written once by Spark
    <root>/_commits/0000000007.json     the latest manifest is the current state

A table is the union of the rows in its folders. Nothing is overwritten or deleted, so readers of an earlier
snapshot are isolated from later writes.
"""

from __future__ import annotations

import bisect
import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgeline.errors import CommitConflictError, LodgelineError, MissingTableError
from lodgeline.operators.skew import estimated_bytes
from lodgeline.session import run_concurrently
from lodgeline.storage.buckets import (
    BUCKET,
    FOLDER_PREFIX,
    SALT,
    Bucketing,
    buckets_for,
)
from lodgeline.storage.files import Folder
from lodgeline.storage.scratch import materialize, scratch_path

# Reader and writer options that make each format round-trip without loss.
FORMAT_OPTIONS: dict[str, dict[str, Any]] = {
    "parquet": {},
    "text": {},
    "json": {"ignoreNullFields": False},
}

# When an append-only table reaches this many parts, the smaller half of them are compacted into one.
MAX_APPENDED_PARTS = 64
# An upserted table is rebucketed when its size requires this many times its current bucket count.
_REBUCKET_GROWTH_FACTOR = 4

_commit_lock = threading.Lock()


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"


class WarehouseSnapshot:
    """A point-in-time view of a warehouse's tables and commit metadata (notes)."""

    def __init__(self, spark: SparkSession, root: str, manifest: Mapping[str, dict]):
        self.spark = spark
        self._root = root
        self._tables = dict(manifest["tables"])
        self._notes = dict(manifest["notes"])

    def names(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def note(self, key: str) -> Any:
        """Return the metadata value committed under `key`, or None."""
        return self._notes.get(key)

    def folders(self, name: str) -> list[str]:
        """Return the folders that hold the table's data files."""
        if not self.has(name):
            raise MissingTableError(
                f"There is no table '{name}' in {self._root}; run the job that writes it."
            )
        return [f"{self._root}/{name}/{part}" for part in self._tables[name]["parts"]]

    def read(self, name: str) -> DataFrame:
        """Read the table with the schema it was written with."""
        return self._load(name, self.folders(name)).drop(SALT)

    def bucketing(self, name: str) -> Bucketing:
        """Return the bucketing spec of an upserted table."""
        return Bucketing(*self._tables[name]["bucketing"])

    def read_buckets(self, name: str, buckets: Iterable[int]) -> DataFrame:
        """Read the given buckets of an upserted table, adding the `key_bucket` column."""
        df = self._load(name, list(self._bucket_folders(name, buckets).values()))
        return df.withColumn(BUCKET, self.bucketing(name).bucket()).drop(SALT)

    def look_up(
        self, name: str, keys_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Return `columns` for the rows of an upserted table whose key is in `keys_df`.

        Only the matching buckets are read. `columns` may include `key_bucket`.
        """
        bucketing, table_df = self._bucketed(name)
        _, join_keys_df, affected_buckets = bucketing.locate(
            keys_df.select(bucketing.key), table_df
        )
        with bucketing.opened(
            self.spark, table_df.schema, self._bucket_folders(name, affected_buckets)
        ) as stored_df:
            df = stored_df.join(
                join_keys_df, bucketing.columns, "left_semi"
            ).withColumn(BUCKET, bucketing.bucket())
            return materialize(df.select(*columns), "found-rows")

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name in this session."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def _bucketed(self, name: str) -> tuple[Bucketing, DataFrame]:
        return self.bucketing(name), self._load(name, self.folders(name))

    def _bucket_folders(self, name: str, buckets: Iterable[int]) -> dict[int, str]:
        folders = {
            int(folder.rpartition(FOLDER_PREFIX)[2]): folder
            for folder in self.folders(name)
        }
        return {bucket: folders[bucket] for bucket in buckets if bucket in folders}

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        metadata = self._tables[name]
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.options(**FORMAT_OPTIONS[metadata["format"]]).load(
            folders, metadata["format"]
        )


class Transaction(WarehouseSnapshot):
    """Pending writes, visible only to this transaction until commit. Each write returns the rows it wrote."""

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the table's contents with `df`."""
        return self._write(name, df, file_format, kept_parts=[])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables, writing them concurrently."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Append `df` to the table, creating the table if needed."""
        if not self.has(name):
            return self.replace(name, df, file_format)
        self._check_extension(name, df, file_format, key=None)
        if len(self.folders(name)) >= MAX_APPENDED_PARTS:
            self._merge_smaller_parts(name)
        return self._write(name, df, file_format, self._tables[name]["parts"])

    def upsert(
        self, name: str, df: DataFrame, key: str, unique: bool = False
    ) -> DataFrame:
        """Upsert `df`, replacing all existing rows with the same non-null `key` and creating the table if needed.

        The table is bucketed by the key. Only the buckets that `df` affects are rewritten, and none is shuffled.
        Set `unique` to skip hot key detection when the keys in `df` are known to be unique.
        """
        if not self.has(name):
            self._deal_out(name, df, key, unique)
            return self.read(name)
        self._check_extension(name, df, "parquet", key)
        bucketing, table_df = self._bucketed(name)
        df, join_keys_df, affected_buckets = bucketing.locate(df, table_df)
        salted_df, bucketing = bucketing.salted(df, unique)
        if bucketing.has_hot_keys and not unique:
            affected_buckets += [
                row[0]
                for row in salted_df.select(bucketing.bucket()).distinct().collect()
            ]
        affected_folders = self._bucket_folders(name, affected_buckets)
        unchanged = set(self.folders(name)).difference(affected_folders.values())
        kept_parts = [
            part
            for part in self._tables[name]["parts"]
            if f"{self._root}/{name}/{part}" in unchanged
        ]
        with bucketing.opened(
            self.spark, table_df.schema, affected_folders
        ) as stored_df:
            unmatched_df = stored_df.join(join_keys_df, bucketing.columns, "left_anti")
            self._write_buckets(
                name, salted_df.unionByName(unmatched_df), bucketing, kept_parts
            )
        if buckets_for(table_df) >= _REBUCKET_GROWTH_FACTOR * bucketing.count:
            self._deal_out(name, self.read(name), key, unique=False)
        return df

    def set_note(self, key: str, value: Any) -> None:
        """Set a small JSON metadata value to commit with the tables, such as the run or batch they reflect."""
        self._notes[key] = value

    def _write(
        self, name: str, df: DataFrame, file_format: str, kept_parts: list[str]
    ) -> DataFrame:
        part = uuid.uuid4().hex
        folder = f"{self._root}/{name}/{part}"
        df.write.options(**FORMAT_OPTIONS[file_format]).save(folder, file_format)
        self._tables[name] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "parts": [*kept_parts, part],
        }
        return self._load(name, [folder])

    def _merge_smaller_parts(self, name: str) -> None:
        metadata = self._tables[name]
        folders = dict(zip(metadata["parts"], self.folders(name)))
        parts_by_size = sorted(
            folders, key=lambda part: estimated_bytes(self._load(name, [folders[part]]))
        )
        folders_to_compact = [
            folders.pop(part) for part in parts_by_size[: len(parts_by_size) // 2]
        ]
        self._write(
            name,
            self._load(name, folders_to_compact),
            metadata["format"],
            kept_parts=list(folders),
        )

    def _deal_out(self, name: str, df: DataFrame, key: str, unique: bool) -> None:
        self._write_buckets(
            name, *Bucketing(key, buckets_for(df)).salted(df, unique), kept_parts=[]
        )

    def _write_buckets(
        self, name: str, df: DataFrame, bucketing: Bucketing, kept_parts: list[str]
    ) -> None:
        part = uuid.uuid4().hex
        bucketing.write(df, f"{self._root}/{name}/{part}")
        entries = Folder(self.spark, f"{self._root}/{name}").names(part)
        self._tables[name] = {
            "format": "parquet",
            "schema": df.schema.jsonValue(),
            "bucketing": list(bucketing),
            "parts": [
                *kept_parts,
                *[
                    f"{part}/{bucket}"
                    for bucket in entries
                    if bucket.startswith(FOLDER_PREFIX)
                ],
            ],
        }

    def _check_extension(
        self, name: str, df: DataFrame, file_format: str, key: str | None
    ) -> None:
        metadata = self._tables[name]
        table_schema = self._load(name, []).drop(SALT).schema.simpleString()
        expected = (
            metadata["format"],
            metadata.get("bucketing", [None])[0],
            table_schema,
        )
        if (file_format, key, df.schema.simpleString()) != expected:
            raise LodgelineError(
                "Rows added to '{}' must match it: {}, key {}, {}.".format(
                    name, *expected
                )
            )

    def manifest(self) -> dict[str, dict]:
        """Return the manifest, including the pending writes."""
        return {"tables": self._tables, "notes": self._notes}


class Warehouse:
    """A folder of named tables, shared by all sessions that use the same root.

    Without a root, the tables are stored in a new scratch folder for the lifetime of the Spark application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or scratch_path(spark, "warehouse"))
        self.root = self._folder.path

    def tables(self) -> WarehouseSnapshot:
        """Return a consistent snapshot of the current tables, unaffected by later commits."""
        return WarehouseSnapshot(self.spark, self.root, self._newest_commit()[1])

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.tables().read(name)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits. Nothing is committed if the block raises."""
        _, base_manifest = self._newest_commit()
        txn = Transaction(self.spark, self.root, base_manifest)
        yield txn
        if txn.manifest() != base_manifest:
            self._commit(base_manifest, txn.manifest())

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Atomically replace one table and return it. If the write fails, the previous version is preserved."""
        with self.update() as txn:
            txn.replace(name, df, file_format)
        return self.read(name)

    def superseded_folders(self) -> list[str]:
        """List data folders that no current table references. Apply retention to them only while no job runs."""
        snapshot = self.tables()
        referenced_folders = {
            folder for name in snapshot.names() for folder in snapshot.folders(name)
        }
        all_folders = []
        for part in [
            f"{name}/{part}"
            for name in snapshot.names()
            for part in self._folder.names(name)
        ]:
            buckets = [
                f"{part}/{bucket}"
                for bucket in self._folder.names(part)
                if bucket.startswith(FOLDER_PREFIX)
            ]
            all_folders += [f"{self.root}/{folder}" for folder in buckets or [part]]
        return [folder for folder in all_folders if folder not in referenced_folders]

    def _newest_commit(self) -> tuple[int, dict[str, dict]]:
        """Return the latest version and its manifest. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect.bisect_left(range(1, upper_bound), True, key=is_missing)
        if latest_version == 0:
            return 0, {"tables": {}, "notes": {}}
        return latest_version, json.loads(
            self._folder.read_text(_commit_file(latest_version))
        )

    def _commit(self, before: Mapping[str, dict], after: Mapping[str, dict]) -> None:
        """Apply the changed entries to the latest manifest, so that jobs on separate tables can share a root."""
        with _commit_lock:
            version, manifest = self._newest_commit()
            for section, entries in after.items():
                for name in [
                    name
                    for name in entries
                    if entries[name] != before[section].get(name)
                ]:
                    if manifest[section].get(name) != before[section].get(name):
                        raise CommitConflictError(
                            f"Another job changed '{name}' in {self.root} meanwhile."
                        )
                    manifest[section][name] = entries[name]
            if not self._folder.create_text(
                _commit_file(version + 1), json.dumps(manifest)
            ):
                raise CommitConflictError(
                    f"Another job committed to {self.root} at the same moment."
                )
