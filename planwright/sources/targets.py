"""Storage interfaces for atomic writes to the planning tables.

Jobs that share a table are expected to run sequentially. If two overlap, the second one to commit fails.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from planwright.schemas import Table

Result = TypeVar("Result")
# The committed state: maps each table to a reference to its data, and each marker to its value.
ManifestEntries = dict[str, Any]


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer modified an entry that this transaction also modifies. Nothing is committed."""


class Transaction(ABC):
    """Reads from the snapshot taken at its start and stages changes that become visible only after `commit`."""

    def __init__(self, spark: SparkSession, before: ManifestEntries):
        self.spark = spark
        self._before = before
        self._changed: ManifestEntries = {}

    @abstractmethod
    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table without this transaction's changes. The result is empty if the table doesn't exist.

        `near` is a pruning hint: rows whose `split_by` value doesn't appear in it may be skipped.
        """

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> int:
        """Append `df` and return its row count, creating the table if needed. Missing columns take their defaults."""

    @abstractmethod
    def appended(self, table: Table) -> DataFrame:
        """Return the rows appended so far in this transaction."""

    @abstractmethod
    def merge(self, table: Table, df: DataFrame) -> None:
        """Upsert `df` by the table's key. It may be evaluated more than once, so it should be cheap to recompute."""

    @abstractmethod
    def delete(self, table: Table, keys_df: DataFrame) -> int:
        """Delete the rows that match `keys_df` on its column and return their count. The keys must be distinct."""

    @abstractmethod
    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the row count, creating the table if needed."""

    @abstractmethod
    def commit(self) -> None:
        """Commit all changes atomically, or raise `WriteConflictError` and commit nothing."""

    def mark(self, name: str) -> int | None:
        """Return a numeric marker stored alongside the tables, such as the high-water mark of issued ids."""
        return self._before.get(f"mark:{name}")

    def set_mark(self, name: str, value: int) -> None:
        """Set a marker, to be committed atomically with the table changes."""
        self._changed[f"mark:{name}"] = value

    def _require_unchanged(self, latest_entries: ManifestEntries) -> None:
        conflicts = sorted(
            name
            for name in self._changed
            if latest_entries.get(name) != self._before.get(name)
        )
        if conflicts:
            raise WriteConflictError(
                f"changed by another writer: {', '.join(conflicts)}"
            )


class Targets(ABC):
    """A storage backend for the planning tables."""

    spark: SparkSession

    @abstractmethod
    def begin(self) -> Transaction:
        """Start a transaction on the latest committed state."""

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of the table."""
        return self.begin().read(table)

    def transact(self, operation: Callable[[Transaction], Result]) -> Result:
        """Run `operation` in a new transaction, commit, and return its result."""
        transaction = self.begin()
        result = operation(transaction)
        transaction.commit()
        return result
