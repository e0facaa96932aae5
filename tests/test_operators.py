"""Tests comparing joins, deduplication, upserts, ordered windows and medians with reference results."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, trim, when, xxhash64

from planwright.operators.dedupe import first_per_key, last_per_key
from planwright.operators.joins import (
    left_join_by_id_range,
    semi_join,
    anti_join,
    skew_join,
    with_exists_flag,
)
from planwright.operators.merge import upsert_rows, classify_changes
from planwright.operators.ordered import (
    MAX_UNSLICED_ROWS_CONF,
    OrderedGroups,
    assign_ids,
)
from planwright.operators.quantiles import exact_medians
from tests.support import get_executed_plan, create_df, collect_sorted, settings

# Makes a few hundred thousand rows behave like a large table.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_window(request, spark):
    with settings(
        spark, {MAX_UNSLICED_ROWS_CONF: "0"} if request.param == "sliced groups" else {}
    ):
        yield


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows share the hot key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(240_000, numPartitions=16).select(
        "id", key.alias("key"), xxhash64("id").alias("noise")
    )


def compute_max_task_share(df):
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(xxhash64(*df.columns)))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def nulls_first(values):
    return [(value is not None, value) for value in values]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = create_df(
        spark,
        "a int, b string, x int",
        [(1, "u", 1), (1, "u", 1), (1, None, 2), (None, "u", 3), (2, "v", 4)],
    )
    right_df = create_df(
        spark,
        "a bigint, b string, y int",
        [(1, "u", 5), (1, "u", 6), (1, None, 7), (None, "u", 8)],
    )
    assert collect_sorted(
        skew_join(left_df, right_df, ["a", "b"], how)
    ) == collect_sorted(left_df.join(right_df, ["a", "b"], how))


def test_skew_join_splits_hot_key_when_aqe_cannot(spark):
    with settings(spark, SCALED_DOWN_CONF):
        skewed_df = make_skewed_df(spark)
        counts_df = skewed_df.groupBy("key").count()
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(counts_df, "key").agg(F.max("noise"), F.max("count"))
        )
        assert compute_max_task_share(skew_join(skewed_df, counts_df, "key")) < 0.1


@pytest.mark.parametrize("size", [0, 1_000_000])
def test_left_join_by_id_range_matches_standard_join(spark, size):
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 1, 63, 64, 2**63 - 1]
    wide_df = create_df(
        spark, "id bigint, text string", [(key, str(key)) for key in [*ids, 2, 1000]]
    )
    narrow_df = create_df(spark, "place int, id bigint", enumerate([*ids, 3, 2000]))
    assert collect_sorted(
        left_join_by_id_range(wide_df, narrow_df, "id", size)
    ) == collect_sorted(wide_df.join(narrow_df, "id", "left"))


def test_existence_joins_do_not_match_null_keys_or_duplicate_rows(spark):
    left_df = create_df(spark, "id int", [(1,), (2,), (None,)])
    right_df = create_df(spark, "id int", [(1,), (1,), (None,)])
    assert collect_sorted(semi_join(left_df, right_df, "id")) == [(1,)]
    assert collect_sorted(anti_join(left_df, right_df, "id")) == [(None,), (2,)]
    assert collect_sorted(with_exists_flag(left_df, right_df, "id", "found")) == [
        (None, False),
        (1, True),
        (2, False),
    ]


def test_deduplication_keeps_one_row_per_key_and_breaks_ties(spark):
    df = create_df(
        spark,
        "key int, turn int, text string",
        [(1, 2, "b"), (1, 2, "c"), (1, None, "z"), (None, 5, None)],
    )
    assert collect_sorted(first_per_key(df, ["key"], ["turn"], "rows")) == [
        (None, 5, None, 1),
        (1, None, "z", 3),
    ]
    assert collect_sorted(last_per_key(df, ["key"], ["turn"])) == [
        (None, 5, None),
        (1, 2, "c"),
    ]


def test_change_detection_is_null_safe_and_upsert_merges_by_key(spark):
    existing_df = create_df(
        spark, "key int, text string", [(1, "a "), (2, None), (3, None), (4, "old")]
    )
    incoming_df = create_df(
        spark, "key int, text string", [(1, "a"), (2, None), (3, ""), (5, None)]
    )
    changes_df = classify_changes(
        existing_df, incoming_df, ["key"], ["text"], {"text": trim}
    )
    assert collect_sorted(changes_df, "key", "text", "action") == [
        (1, "a ", "unchanged"),
        (2, None, "unchanged"),
        (3, "", "update"),
        (4, "old", "retained"),
        (5, None, "insert"),
    ]
    assert collect_sorted(upsert_rows(existing_df, incoming_df, ["key"])) == [
        (1, "a"),
        (2, None),
        (3, ""),
        (4, "old"),
        (5, None),
    ]


def test_running_totals_lag_and_lead_match_reference(spark, either_window):
    rng = random.Random(3)
    keys = [None] * 6 + ["hot"] * 9 + [*"abcdefgh"]
    labels = [None, "", 'a"b', "é", "z"]
    rows = [
        (rng.choice(keys), rng.choice(labels), row_id, rng.choice([None, 1, 5]))
        for row_id in range(3000)
    ]
    expected = []
    for _, group in groupby(sorted(rows, key=nulls_first), key=lambda row: row[0]):
        group = list(group)
        padded_ids = [None, *[row[2] for row in group], None]
        for index, row in enumerate(group):
            expected.append(
                (
                    row[2],
                    sum(prev_row[3] or 0 for prev_row in group[:index]),
                    padded_ids[index],
                    padded_ids[index + 2],
                )
            )

    df = create_df(spark, "key string, label string, turn int, amount int", rows)
    groups = OrderedGroups(df, ["key"], ["label", "turn"])
    result_df = groups.with_neighbours(
        groups.with_totals_before(df, before=col("amount")), "turn"
    )
    assert collect_sorted(
        result_df.select("turn", "before", "previous.turn", "next.turn").toDF(*"abcd")
    ) == sorted(expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_large_group_is_distributed_across_partitions(spark, keys):
    with settings(spark, SCALED_DOWN_CONF):
        skewed_df = make_skewed_df(spark)
        assert (
            compute_max_task_share(
                OrderedGroups(skewed_df, keys, ["noise"]).with_numbers(
                    skewed_df, "number"
                )
            )
            < 0.12
        )


def test_row_numbers_are_consecutive_at_max_slice_count(spark):
    df = spark.range(140_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "100000"}):
        groups = OrderedGroups(df, [], ["id"])
    assert (
        groups.with_numbers(df, "number", start=0).filter("number = id").count()
        == 140_000
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_consecutive_regardless_of_partitioning(
    spark, either_window, partitions
):
    df = spark.range(500).select((-col("id")).alias("value")).repartition(partitions)
    assert collect_sorted(assign_ids(df, ["value"], start_after=40)) == [
        (value, value + 540) for value in range(-499, 1)
    ]


def test_medians_are_exact(spark, either_window):
    rng = random.Random(4)
    groups = {
        key: [float(rng.randrange(1 + key * 9)) for _ in range(1 + key**2)]
        for key in range(14)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_medians(
        create_df(spark, "key int, value double", rows), ["key"], "value"
    )
    assert collect_sorted(medians_df) == [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
