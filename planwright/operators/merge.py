"""Upserts as DataFrame transformations: compare incoming rows with existing ones and apply the changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
RETAINED = "retained"


def classify_changes(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    normalisers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Classify the changes from upserting `incoming` into `existing`. Both must have unique, non-null keys.

    Returns one row per key from either side, with its `action`, the `value_cols` to store, the structs
    `old` and `new` (each side's non-key columns, or null) and the struct `changed` (a flag per value column).
    `normalisers` are applied for comparison only, and comparisons are null-safe. If any value
    changed, the row takes all incoming values; otherwise it keeps all existing ones.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*[column for column in df.columns if column not in keys]).alias(
                name
            ),
        )

    def has_changed(name: str) -> Column:
        normalise = (normalisers or {}).get(name, lambda column: column)
        return ~normalise(col(f"old.{name}")).eqNullSafe(normalise(col(f"new.{name}")))

    changed = {name: has_changed(name) for name in value_cols}
    action = (
        when(isnull("old"), INSERT)
        .when(isnull("new"), RETAINED)
        .when(reduce(or_, changed.values()), UPDATE)
        .otherwise(UNCHANGED)
    )
    merged_cols = {
        name: when(is_change(), col(f"new.{name}")).otherwise(col(f"old.{name}"))
        for name in value_cols
    }
    return (
        pack_values(existing, "old")
        .join(pack_values(incoming, "new"), list(keys), "full")
        .withColumns(
            {
                "action": action,
                "changed": struct(
                    *[flag.alias(name) for name, flag in changed.items()]
                ),
            }
        )
        .withColumns(merged_cols)
    )


def is_change() -> Column:
    """Check whether a row from `classify_changes` is an insert or an update."""
    return col("action").isin(INSERT, UPDATE)


def upsert_rows(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `changes` into `existing`, replacing rows with matching keys and inserting the rest."""
    return existing.join(changes, list(keys), "left_anti").unionByName(
        changes.select(*existing.columns)
    )
