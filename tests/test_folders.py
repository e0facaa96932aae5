"""Tests for Parquet sources, shared scratch storage, and folder- and catalog-backed planning tables."""

from contextlib import suppress
from pathlib import Path
from unittest.mock import Mock

import pyarrow
import pyarrow.parquet
import pytest

from planwright.schemas import CUSTOMERS, RECIPES, WORK_STATUS, MissingColumnsError
from planwright.session import run_in_parallel
from planwright.sources.catalog import CatalogTargets
from planwright.sources.folders import FolderTargets
from planwright.sources.parquet import ParquetTables
from planwright.sources.scratch import materialize, scratch_scope, get_shared_folder
from planwright.sources.targets import WriteConflictError
from tests.support import collect_sorted


def test_missing_column_raises_instead_of_returning_nulls(spark, tmp_path):
    pyarrow.parquet.write_table(
        pyarrow.table({"customer_code": ["C1"]}), tmp_path / "customers.parquet"
    )
    with pytest.raises(MissingColumnsError, match="customer_name"):
        ParquetTables(spark, str(tmp_path)).read(CUSTOMERS)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert get_shared_folder(cluster_session) == "hdfs:///shared"


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    def write_scratch_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        [scoped_path] = run_in_parallel(spark, write_scratch_file)
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()


def test_writes_are_visible_only_after_commit_and_omitted_columns_use_defaults(
    spark, targets
):
    transaction = targets.begin()
    assert transaction.append(WORK_STATUS, spark.range(2)) == 2
    transaction.set_mark("progress", 7)
    assert (targets.read(WORK_STATUS).count(), targets.begin().mark("progress")) == (
        0,
        None,
    )
    transaction.commit()
    assert collect_sorted(targets.read(WORK_STATUS), "state", "notes") == [
        ("PENDIENTE", None),
        ("PENDIENTE", None),
    ]
    assert targets.begin().mark("progress") == 7


def test_writing_empty_table_preserves_schema(spark, targets):
    targets.transact(
        lambda transaction: transaction.append(RECIPES, RECIPES.empty(spark))
    )
    assert (
        spark.read.parquet(*targets.begin().folders(RECIPES)).schema == RECIPES.schema
    )


def test_transactions_conflict_only_when_writing_same_table(spark, targets):
    first_txn = targets.begin()
    unrelated_txn = targets.begin()
    conflicting_txn = targets.begin()
    first_txn.append(WORK_STATUS, spark.range(1))
    unrelated_txn.set_mark("other", 1)
    conflicting_txn.append(WORK_STATUS, spark.range(1))
    first_txn.commit()
    unrelated_txn.commit()
    with pytest.raises(WriteConflictError, match="work_status"):
        conflicting_txn.commit()
    assert (targets.read(WORK_STATUS).count(), targets.begin().mark("other")) == (1, 1)


def test_concurrent_writers_do_not_lose_updates(spark, targets):
    def increment_five_times():
        writer = FolderTargets(spark, targets.root)
        commit_count = 0
        while commit_count < 5:
            with suppress(WriteConflictError):
                writer.transact(
                    lambda transaction: transaction.set_mark(
                        "count", (transaction.mark("count") or 0) + 1
                    )
                )
                commit_count += 1

    run_in_parallel(spark, *[increment_five_times] * 4)
    assert targets.begin().mark("count") == 20


def test_compaction_leaves_one_folder_per_partition(spark, targets):
    for start in range(5):
        targets.transact(
            lambda transaction: transaction.append(
                WORK_STATUS, spark.range(start, start + 1)
            )
        )
    appended_folders = targets.begin().folders(WORK_STATUS)
    assert len(appended_folders) == 5

    targets.compact(WORK_STATUS)
    [compacted_folder] = targets.begin().folders(WORK_STATUS)
    assert collect_sorted(targets.read(WORK_STATUS), "id") == [
        (item_id,) for item_id in range(5)
    ]
    unused_folders = set(targets.unused_folders(WORK_STATUS))
    assert (
        unused_folders >= set(appended_folders)
        and compacted_folder not in unused_folders
    )


def test_catalog_tables_declare_defaults_and_reflect_each_commit(spark, tmp_path):
    for row_count in (1, 2):
        targets = CatalogTargets(spark, str(tmp_path / "plan ning"), "named_planning")
        targets.transact(
            lambda transaction: transaction.append(
                WORK_STATUS, spark.range(row_count, row_count + 1)
            )
        )
        assert (
            spark.sql("SELECT count(*) FROM named_planning.work_status").first()[0]
            == row_count
        )
    assert (
        "state STRING DEFAULT 'PENDIENTE'"
        in spark.sql("SHOW CREATE TABLE named_planning.work_status").first()[0]
    )
