"""Keyed result tables that a stream updates incrementally, at a cost that scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log1p, signum
from pyspark.sql.types import DataType

from planwright.operators.dedupe import last_per_key
from planwright.operators.joins import semi_join
from planwright.operators.number_sets import BitmapSet
from planwright.schemas import BIGINT, TEXT, Table, Tables
from planwright.sources.scratch import materialize_with_metrics
from planwright.sources.targets import Transaction

MAX_RANGES = 32
# A gap in the keys smaller than this is too narrow to prune any files.
MIN_GAP = 100_000


class BatchLookup:
    """Materializes a batch and looks up the stored rows that match it on a key column."""

    def __init__(self, df: DataFrame, key_column: str):
        self._column = key_column
        self._type = df.schema[key_column].dataType
        # Collect the bounds as strings to avoid time zone conversion of timestamp keys.
        self.rows, self._span = materialize_with_metrics(
            df,
            low=F.min(key_column).cast("string"),
            high=F.max(key_column).cast("string"),
        )

    def among(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows of `stored_df` whose key is in the batch. Range predicates enable statistics-based file skipping."""
        predicates = [
            col(self._column).between(
                *[lit(bound).cast(self._type) for bound in bounds]
            )
            for bounds in self._ranges
        ]
        pruned_df = stored_df.filter(reduce(or_, predicates))
        if self._type == BIGINT:
            return self._numbers.inside(pruned_df, self._column).select(
                self._column, *pruned_df.drop(self._column).columns
            )
        return semi_join(
            pruned_df, self.rows.select(self._column).distinct(), self._column
        )

    @cached_property
    def _numbers(self) -> BitmapSet:
        return BitmapSet(self.rows, self._column)

    @cached_property
    def _ranges(self) -> list[tuple]:
        """Return ranges covering all keys. Integer keys are split at their widest gaps so outliers don't widen a range."""
        low, high = self._span["low"], self._span["high"]
        if self._type != BIGINT or low is None or int(high) - int(low) <= MIN_GAP:
            return [(low, high)]
        # Log-scale buckets about 1% wide. Fewer than 10,000 of them cover all 64-bit integers.
        bucket = floor(
            signum(self._column) * log1p(F.abs(col(self._column).cast("double"))) * 100
        )
        buckets = self.rows.dropna(subset=self._column).groupBy(bucket)
        bounds = sorted(
            row[1:]
            for row in buckets.agg(F.min(self._column), F.max(self._column)).collect()
        )
        indices_by_gap = sorted(
            range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
        )
        splits = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(bounds)]
        return [
            (bounds[start][0], bounds[end - 1][1])
            for start, end in zip(splits, splits[1:])
        ]


class MergeOnReadTable:
    """A versioned table that resolves each key to its latest revision at read time.

    An upsert appends only the changed rows. Every `fold_every` revisions, compaction removes the superseded rows.
    """

    def __init__(
        self,
        name: str,
        columns: Mapping[str, DataType],
        key: Sequence[str],
        fold_every: int = 100,
    ):
        # Numeric and time keys arrive nearly sorted, so range predicates prune their files. String keys need partitioning.
        split_by = key[0] if columns[key[0]] == TEXT else None
        self.table = Table(name, {**columns, "revision": BIGINT}, split_by=split_by)
        self._columns = list(columns)
        self._key = list(key)
        self._fold_every = fold_every

    def current(self, source: Tables) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(source.read(self.table)).select(self._columns)

    def touched_by(self, transaction: Transaction, lookup: BatchLookup) -> DataFrame:
        """Return the current rows that match the batch on its lookup column."""
        return self._latest(
            lookup.among(transaction.read(self.table, near=lookup.rows))
        ).select(self._columns)

    def exists(self, transaction: Transaction) -> bool:
        return self._revision(transaction) > 0

    def upsert(self, transaction: Transaction, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key. Call this at most once per transaction."""
        revision = self._revision(transaction) + 1
        df = self.table.conform(df.withColumn("revision", lit(revision)))
        if revision % self._fold_every:
            transaction.append(self.table, df)
        else:
            transaction.replace(
                self.table, self._latest(transaction.read(self.table).unionByName(df))
            )
        transaction.set_mark(f"{self.table.name}_revision", revision)

    def accumulate(
        self, transaction: Transaction, df: DataFrame, **aggregations: Column
    ) -> None:
        """Merge a batch into the stored aggregates. Each aggregation must also be valid over partial results, as a sum is."""

        def aggregate_by_key(partial_df: DataFrame) -> DataFrame:
            return partial_df.groupBy(self._key).agg(
                *[expr.alias(name) for name, expr in aggregations.items()]
            )

        lookup = BatchLookup(aggregate_by_key(df), self._key[0])
        self.upsert(
            transaction,
            aggregate_by_key(
                lookup.rows.unionByName(self.touched_by(transaction, lookup))
            ),
        )

    def _revision(self, transaction: Transaction) -> int:
        return transaction.mark(f"{self.table.name}_revision") or 0

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        return last_per_key(revisions_df, self._key, ["revision"])
