"""Planning tables stored as immutable Parquet folders.

Spark can't update Parquet in place or commit several tables atomically, so every write goes to a new
folder, and a small versioned manifest lists the folders that make up each table:

    <root>/work_items/rows-<id>/stored_part=<number>/...
    <root>/_versions/<number>/manifest.json

Tables are partitioned by id range or code hash, and a change rewrites only the affected partitions.
A transaction commits by publishing the next manifest. Unreferenced folders, such as those left by a failed
run, are never read. The file system must support atomic folder renames, as HDFS and POSIX systems do.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import filterfalse
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from planwright.operators.joins import anti_join
from planwright.operators.merge import upsert_rows
from planwright.operators.number_sets import BitmapSet
from planwright.schemas import BIGINT, PLANNING_TABLES, TEXT, Table
from planwright.sources.files import StoragePath, make_unique_path
from planwright.sources.parquet import ParquetTables, read_parquet, get_stored_schema
from planwright.sources.scratch import observe_metrics
from planwright.sources.targets import ManifestEntries, Targets, Transaction

IDS_PER_PARTITION = 1_000_000
MAX_ID_PARTITIONS = 4096
_PARTITION_COLUMN = "stored_part"


class PartitionSpec(NamedTuple):
    """Partitioning settings: the range size for ids and the number of hash partitions for codes."""

    ids_per_part: int
    code_parts: int

    def of(self, table: Table) -> Column:
        if table.columns[table.split_by] == TEXT:
            return pmod(xxhash64(table.split_by), lit(self.code_parts))
        return pmod(
            floor(coalesce(table.split_by, lit(0)) / self.ids_per_part),
            lit(MAX_ID_PARTITIONS),
        )


class FolderTargets(Targets):
    """Planning tables under one root folder. The first commit fixes the partition spec (`parts`).

    The number of hash partitions defaults to the session's shuffle partition count.
    """

    splits_tables = True

    def __init__(
        self, spark: SparkSession, root: str, parts: PartitionSpec | None = None
    ):
        self.spark = spark
        self.root = root
        self.parts = parts or PartitionSpec(
            IDS_PER_PARTITION, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._known_version = 0

    def begin(self) -> FolderTransaction:
        return FolderTransaction(self)

    def adopt(
        self, source: ParquetTables, tables: Iterable[Table] = PLANNING_TABLES
    ) -> FolderTargets:
        """Register external Parquet tables without copying or modifying them. Skip tables that already exist."""
        paths = {
            table: StoragePath(self.spark, source.path(table)).qualified()
            for table in tables
            if source.has(table)
        }

        def register_paths(transaction: FolderTransaction) -> None:
            for table, path in paths.items():
                transaction.start_from(table, path)

        self.transact(register_paths)
        return self

    def compact(self, table: Table) -> None:
        """Rewrite a table into one folder per partition. Run this periodically, since every append adds folders."""
        self.transact(
            lambda transaction: transaction.replace(table, transaction.read(table))
        )

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded and orphaned folders. The library never deletes them; only do so while no job is running."""
        active_folders = set(self.begin().folders(table))
        table_path = f"{self.root}/{table.name}"
        all_folders = set()
        for folder in (
            f"{table_path}/{name}"
            for name in StoragePath(self.spark, table_path).children()
        ):
            all_folders.update(
                [
                    f"{folder}/{partition}"
                    for partition in _list_partitions(self.spark, folder)
                ]
                or [folder]
            )
        return sorted(all_folders - active_folders)

    def latest(self) -> tuple[int, ManifestEntries]:
        """Return the latest manifest's version and entries. Versions are contiguous, so no listing is needed."""
        version, step = self._known_version, 1
        while step:
            if self._manifest(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version, (
            json.loads(self._manifest(version).read_text())["entries"]
            if version
            else {}
        )

    def publish(self, version: int, entries: ManifestEntries) -> bool:
        """Try to publish `entries` as `version`. Return False if another writer published that version first."""
        writer_id = uuid.uuid4().hex
        staging_path = f"{self.root}/_versions/draft-{writer_id}"
        content = json.dumps({"writer": writer_id, "entries": entries})
        StoragePath(self.spark, f"{staging_path}/manifest.json").create_text(content)
        # Renaming a folder onto an existing one fails or nests it, but never overwrites the existing manifest.
        StoragePath(self.spark, staging_path).rename(
            StoragePath(self.spark, f"{self.root}/_versions/{version}")
        )
        return json.loads(self._manifest(version).read_text())["writer"] == writer_id

    def _manifest(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/_versions/{version}/manifest.json")


class FolderTransaction(Transaction):
    """A transaction in which each table's manifest entry is a list of folders."""

    def __init__(self, targets: FolderTargets):
        _, entries = targets.latest()
        super().__init__(targets.spark, entries)
        self._targets = targets
        self._parts = PartitionSpec(*entries.get("parts", targets.parts))
        self._appended: dict[str, list[str]] = defaultdict(list)

    def folders(self, table: Table) -> list[str]:
        """Return a table's data paths, for readers that don't use this library."""
        return [self._full_path(folder) for folder in self._before.get(table.name, [])]

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        folders = self._before.get(table.name, [])
        return self._read_folders(
            table, folders if near is None else self._touched(table, folders, near)
        )

    def start_from(self, table: Table, path: str) -> None:
        """Initialize a table from the Parquet data at a fully qualified path, unless the table already exists."""
        if table.name not in self._before:
            self._changed[table.name] = [path]
            self._changed[f"columns:{table.name}"] = get_stored_schema(
                self.spark, path
            ).jsonValue()

    def append(self, table: Table, df: DataFrame) -> int:
        new_folders, row_count = self._exchange(table, [], df)
        self._appended[table.name] += new_folders
        return row_count

    def appended(self, table: Table) -> DataFrame:
        return self._read_folders(table, self._appended[table.name])

    def merge(self, table: Table, df: DataFrame) -> None:
        affected_folders = self._touched(table, self._current(table), df)
        existing_df = self._read_folders(table, affected_folders)
        if unmatched_dfs := self._sieved(
            table, affected_folders, df.select(*table.key)
        ):
            external_df, managed_df = unmatched_dfs
            self._exchange(
                table,
                affected_folders,
                external_df.unionByName(df.select(*existing_df.columns)),
                managed_df,
            )
        else:
            self._exchange(
                table, affected_folders, upsert_rows(existing_df, df, table.key)
            )

    def delete(self, table: Table, keys_df: DataFrame) -> int:
        affected_folders = self._touched(table, self._current(table), keys_df)
        existing_df = self._read_folders(table, affected_folders)
        remaining_dfs = self._sieved(table, affected_folders, keys_df) or [
            anti_join(existing_df, keys_df, keys_df.columns)
        ]
        _, remaining_count = self._exchange(table, affected_folders, *remaining_dfs)
        return existing_df.count() - remaining_count

    def replace(self, table: Table, df: DataFrame) -> int:
        return self._exchange(table, self._current(table), df)[1]

    def commit(self) -> None:
        while self._changed:
            version, entries = self._targets.latest()
            self._require_unchanged(entries)
            if self._targets.publish(
                version + 1, {"parts": self._parts} | entries | self._changed
            ):
                return

    def _current(self, table: Table) -> list[str]:
        return (self._before | self._changed).get(table.name, [])

    def _as_stored(self, table: Table) -> Table:
        external_schema = self._before.get(f"columns:{table.name}")
        return (
            table.extended(StructType.fromJson(external_schema))
            if external_schema
            else table
        )

    def _full_path(self, folder: str) -> str:
        return folder if _is_external_path(folder) else f"{self._targets.root}/{folder}"

    def _touched(self, table: Table, folders: list[str], df: DataFrame) -> list[str]:
        """Prune `folders` to the partitions that `df` maps to, keeping unpartitioned folders such as external ones."""
        partition_by_folder = {
            folder: folder.partition(f"/{_PARTITION_COLUMN}=")[2] for folder in folders
        }
        if not any(partition_by_folder.values()):
            return folders
        affected = {
            str(partition)
            for (partition,) in df.select(self._parts.of(table)).distinct().collect()
        }
        return [
            folder
            for folder, partition in partition_by_folder.items()
            if not partition or partition in affected
        ]

    def _sieved(
        self, table: Table, folders: list[str], keys_df: DataFrame
    ) -> list[DataFrame] | None:
        """Return the external and the managed rows that don't match `keys_df`, without shuffling them.

        Return None unless the keys are a single BIGINT column that can be broadcast as a bitmap.
        """
        if [column.dataType for column in keys_df.schema] != [BIGINT]:
            return None
        id_bitmap = BitmapSet(keys_df, *keys_df.columns)
        if not id_bitmap.is_broadcast:
            return None
        folder_groups = [*filter(_is_external_path, folders)], [
            *filterfalse(_is_external_path, folders)
        ]
        return [
            id_bitmap.outside(self._read_folders(table, group), *keys_df.columns)
            for group in folder_groups
        ]

    def _exchange(
        self,
        table: Table,
        old_folders: list[str],
        df: DataFrame,
        partitioned_df: DataFrame | None = None,
    ) -> tuple[list[str], int]:
        """Replace `old_folders` with the contents of `df` and return the new folders and the row count.

        `partitioned_df` holds additional rows that are still partitioned as read. They are written without a shuffle.
        """
        new_folders, row_count = self._write(
            table,
            df,
            self._targets.splits_tables and table.split_by is not None,
            partitioned_df,
        )
        replaced_folders = set(old_folders)
        retained_folders = [
            folder for folder in self._current(table) if folder not in replaced_folders
        ]
        if row_count:
            self._changed[table.name] = retained_folders + new_folders
        elif not retained_folders:
            # An empty table has no partitions, but still needs a file to store its schema.
            self._changed[table.name] = (
                new_folders
                or self._write(table, table.empty(self.spark), split=False)[0]
            )
        elif old_folders:
            self._changed[table.name] = retained_folders
        return new_folders, row_count

    def _write(
        self,
        table: Table,
        df: DataFrame,
        split: bool,
        partitioned_df: DataFrame | None = None,
    ) -> tuple[list[str], int]:
        def prepare_for_write(input_df: DataFrame) -> DataFrame:
            input_df = self._as_stored(table).conform(input_df)
            return (
                input_df.withColumn(_PARTITION_COLUMN, self._parts.of(table))
                if split
                else input_df
            )

        folder = make_unique_path(table.name, "rows")
        df = prepare_for_write(df)
        partition_columns = [table.partition_by] if table.partition_by else []
        if split:
            partition_columns = [_PARTITION_COLUMN]
        if partition_columns:
            # Rebalance so that small partitions produce few files and large ones are spread across tasks.
            df = df.hint("rebalance", *partition_columns)
        if partitioned_df is not None:
            df = df.union(prepare_for_write(partitioned_df))
        df, observation = observe_metrics(df, size=count("*"))
        df.write.partitionBy(*partition_columns).parquet(self._full_path(folder))
        new_folders = (
            [
                f"{folder}/{partition}"
                for partition in _list_partitions(self.spark, self._full_path(folder))
            ]
            if split
            else [folder]
        )
        return new_folders, observation.get["size"]

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        table = self._as_stored(table)
        dfs = [
            read_parquet(self.spark, folder, table)
            for folder in folders
            if _is_external_path(folder)
        ]
        managed_paths = [
            self._full_path(folder)
            for folder in folders
            if not _is_external_path(folder)
        ]
        if table.partition_by:
            # Spark's partition discovery supports only one root path per read.
            dfs += [
                self.spark.read.schema(table.schema)
                .parquet(path)
                .select(*table.columns)
                for path in managed_paths
            ]
        elif managed_paths:
            dfs.append(self.spark.read.schema(table.schema).parquet(*managed_paths))
        return reduce(DataFrame.unionByName, dfs) if dfs else table.empty(self.spark)


def _list_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in StoragePath(spark, folder).children()
        if name.startswith(f"{_PARTITION_COLUMN}=")
    ]


def _is_external_path(folder: str) -> bool:
    """Check whether a path is external. External paths are fully qualified; managed ones are relative to the root."""
    return ":/" in folder
