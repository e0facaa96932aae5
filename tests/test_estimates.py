"""Tests comparing sketch-based approximations with exact results."""

import math

import pytest

from planwright.plans.estimates import estimate_frequent_products
from planwright.queries import estimates, sql
from tests.support import collect_sorted, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated, exact):
    """Assert that the key and first count match exactly, and the other counts are within 10% or within 2."""
    for actual, expected in zip(
        collect_sorted(estimated), collect_sorted(exact), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.1, abs=2)


def test_approx_backlog_profile(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(category, 'ALL'), count(*), count(DISTINCT order_no),
               count(DISTINCT coalesce(product_code, '')), count(DISTINCT line_seq)
        FROM ({sql.build_statement("pending_work")}) GROUP BY ROLLUP (category) HAVING count(*) > 0"""
    assert_counts_are_close(
        estimates.approx_backlog_profile(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_approx_active_products(spark, data_dir):
    exact_sql = """
        WITH dated AS (SELECT order_ts::DATE AS day, * FROM order_lines JOIN sales_orders USING (order_no))
        SELECT last_day, count(*), count(DISTINCT rtrim(product_code, ' ')), count(DISTINCT rtrim(customer_code, ' '))
        FROM (SELECT DISTINCT day AS last_day FROM dated) JOIN dated ON day BETWEEN last_day - 89 AND last_day
        GROUP BY 1"""
    assert_counts_are_close(
        estimates.approx_active_products(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_approx_unit_time_quantiles(spark, data_dir):
    exact_sql = """
        SELECT coalesce(category, ''), list_sort(list(total_time::DOUBLE * 60 / produced_qty))
        FROM work_items JOIN work_status USING (id) WHERE state = 'LISTO' AND total_time > 0 AND produced_qty > 0
        GROUP BY 1"""
    estimated = collect_sorted(estimates.approx_unit_time_quantiles(spark, data_dir))
    unit_times = dict(collect_sorted(run_sql(data_dir, exact_sql)))
    assert [row[:2] for row in estimated] == [
        (category, len(values)) for category, values in unit_times.items()
    ]
    for category, row_count, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * row_count), 1)
            max_rank = min(math.ceil((probability + 0.005) * row_count + 1), row_count)
            assert (
                unit_times[category][min_rank - 1]
                <= quantile
                <= unit_times[category][max_rank - 1]
            )


def assert_frequent_products(estimated, exact_counts):
    line_count = sum(exact_counts.values())
    assert {
        product
        for product, count in exact_counts.items()
        if count >= 0.001 * line_count
    } <= {row[0] for row in estimated}
    for product, estimate, total_lines in estimated:
        assert total_lines == line_count
        assert (
            exact_counts[product]
            >= 0.0005 * line_count
            >= abs(estimate - exact_counts[product])
        )


def test_approx_frequent_products(spark, data_dir):
    exact_sql = "SELECT rtrim(product_code, ' '), count(*) FROM order_lines WHERE product_code IS NOT NULL GROUP BY 1"
    estimated = collect_sorted(estimates.approx_frequent_products(spark, data_dir))
    assert_frequent_products(
        estimated, dict(collect_sorted(run_sql(data_dir, exact_sql)))
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(900_000).selectExpr(
        "string(if(id % 3 = 0, -floor(sqrt(id / 3)), id)) AS product_code"
    )
    estimated = collect_sorted(estimate_frequent_products(lines_df))
    assert len(estimated) > 50
    assert_frequent_products(
        estimated, dict(collect_sorted(lines_df.groupBy("product_code").count()))
    )
