"""Planning tables registered in the Spark catalog for SQL access."""

from __future__ import annotations

from pyspark.sql import SparkSession

from planwright.schemas import PLANNING_TABLES, Table
from planwright.sources.files import StoragePath
from planwright.sources.folders import FolderTargets, FolderTransaction


class CatalogTargets(FolderTargets):
    """Folder targets that also register the planning tables as external tables in a Spark catalog database.

    A catalog table has a single location, so every change rewrites the table. Locations are updated
    sequentially after a commit is published; if this is interrupted, the next commit completes it. Work items
    are updated last, so readers never see status or history rows orphaned by a purge.

    Dropping the database deletes its folder, which is `root` unless a separate `database_folder` is given.
    """

    splits_tables = False

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        database_folder: str | None = None,
    ):
        super().__init__(spark, StoragePath(spark, root).qualified())
        self.database = database
        location = StoragePath(spark, database_folder or root).qualified()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
        )

    def begin(self) -> FolderTransaction:
        return _CatalogTransaction(self)

    def table_name(self, table: Table) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table.name)}"

    def register_tables(self) -> None:
        """Create missing catalog tables with their schemas and defaults, and point all tables at the latest commit."""
        snapshot = self.begin()
        for table in reversed(PLANNING_TABLES):
            folders = snapshot.folders(table)
            if len(folders) > 1:
                self.compact(table)
            elif folders:
                name = self.table_name(table)
                location = _quote_literal(folders[0])
                columns = _build_column_ddl(table.extended(snapshot.read(table).schema))
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {location}"
                )
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")


class _CatalogTransaction(FolderTransaction):
    _targets: CatalogTargets

    def commit(self) -> None:
        super().commit()
        self._targets.register_tables()


def _build_column_ddl(table: Table) -> str:
    return ", ".join(
        f"{_quote_identifier(name)} {data_type.simpleString()}"
        + (
            f" DEFAULT {_quote_literal(table.defaults[name])}"
            if name in table.defaults
            else ""
        )
        for name, data_type in table.columns.items()
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
