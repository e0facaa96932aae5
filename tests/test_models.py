"""Tests for model accuracy on held-out data and behaviour on minimal or edge-case inputs."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import to_date

from planwright.models.sheet_usage import forecast_sheet_usage
from planwright.queries import predictions, sql
from planwright.schemas import BILLING_DOCS, BILLING_LINES, RECIPES
from planwright.sources.parquet import ParquetTables
from tests.support import (
    assert_df_equal,
    make_records,
    collect_sorted,
    run_queries_concurrently,
    run_sql,
)

# Each model's numeric prediction column and its upper bound.
PREDICTION_SPECS = {
    "step_category_model": ("confidence", 1),
    "production_time_model": ("predicted_minutes", 1e9),
    "late_work_risk_model": ("late_probability", 1),
    "routing_suggestion_model": ("probability", 1),
    "sheet_usage_forecast": ("forecast_sheets", 1e12),
}
MODELS = {name: getattr(predictions, name) for name in PREDICTION_SPECS}


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    return {
        name: future.result().to_pandas()
        for name, future in run_queries_concurrently(spark, MODELS, medium_dir).items()
    }


def split(df):
    return df[df.data_role == "train"], df[df.data_role == "test"]


def test_step_category_accuracy_on_unseen_codes(trained):
    _, test_df = split(trained["step_category_model"])
    assert (test_df.predicted_category == test_df.rule_category).mean() >= 0.85


def test_production_time_mae_beats_median_baseline(trained):
    train_df, test_df = split(
        trained["production_time_model"].astype({"actual_minutes": float})
    )
    mae = (test_df.actual_minutes - test_df.predicted_minutes).abs().mean()
    assert (
        mae
        <= 0.6
        * (test_df.actual_minutes - train_df.actual_minutes.median()).abs().mean()
    )


def test_late_work_risk_auc_meets_threshold(trained):
    _, test_df = split(trained["late_work_risk_model"])
    late_scores, on_time_scores = (
        test_df.late_probability[test_df.is_late == label].to_numpy()
        for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(late_scores, on_time_scores)).mean() + 1
    ) / 2 >= 0.7


def test_routing_suggestion_brier_score_beats_category_frequency_baseline(trained):
    train_df, test_df = split(
        trained["routing_suggestion_model"].astype({"has_step": float})
    )
    baseline = test_df.category.map(train_df.groupby("category").has_step.mean())
    assert ((test_df.has_step - test_df.probability) ** 2).mean() <= 0.7 * (
        (test_df.has_step - baseline) ** 2
    ).mean()


def test_forecast_beats_previous_month_baseline(trained, medium_dir):
    forecast_df = trained["sheet_usage_forecast"]
    may_usage_sql = f"SELECT material_code, sheets FROM ({sql.build_statement('monthly_sheet_usage')}) WHERE month = '2025-05'"
    baseline = forecast_df.material_code.map(
        dict(collect_sorted(run_sql(medium_dir, may_usage_sql)))
    ).fillna(0)
    actual = forecast_df.actual_sheets
    assert (actual - forecast_df.forecast_sheets).abs().sum() <= (
        actual - baseline
    ).abs().sum()
    assert 0.5 <= forecast_df.forecast_sheets.sum() / actual.sum() <= 2


def test_future_billing_does_not_leak_into_forecast(spark, small_dir):
    source = ParquetTables(spark, small_dir)
    lines_df = source.read(BILLING_LINES)
    recipes_df = source.read(RECIPES)

    def run_forecast(docs_df):
        return forecast_sheet_usage(
            docs_df, lines_df, recipes_df, date(2023, 1, 1), date(2025, 6, 1)
        ).drop("actual_sheets")

    docs_df = source.read(BILLING_DOCS)
    assert_df_equal(
        run_forecast(docs_df),
        run_forecast(docs_df.where(to_date("doc_ts") < date(2025, 6, 1))),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_row_has_expected_split_and_label_and_prediction_in_range(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    for name, future in run_queries_concurrently(spark, MODELS, data_dir).items():
        examples = run_sql(data_dir, sql.build_statement(f"{name}_examples"))
        assert_df_equal(future.result().select(examples.column_names), examples)
        column, upper_bound = PREDICTION_SPECS[name]
        assert all(
            0 <= value <= upper_bound for value in future.result()[column].to_pylist()
        )


def test_misspelt_steps_are_classified_regardless_of_case_and_padding(spark, tables):
    # These misspellings are synthetic test data.
    descriptions = [
        "TROQUELADO PLANO",
        "IMPRESION FLEXO",
        "PEGADO LINEAL",
        "TROKELADO",
        "\t trokelado\xa0",
        "Inpresion",
    ]
    source = tables(
        catalog_entries=make_records(
            "code kind description", *zip("ABCDEF", ["PROCESS"] * 6, descriptions)
        )
    )
    scored_rows = collect_sorted(predictions.step_category_model(spark, source.folder))[
        3:
    ]
    assert {row[1:3] for row in scored_rows} == {("OTRO", "score")}
    assert [row[3] for row in scored_rows] == ["TROQUELADO", "TROQUELADO", "IMPRESION"]
    assert scored_rows[0][4] == scored_rows[1][4]


@pytest.mark.parametrize(
    "ending, day, learns", [("A", "2025-01-10", True), ("1", "2025-07-10", False)]
)
def test_models_fit_single_row_and_predict_null_without_training_data(
    spark, tables, ending, day, learns
):
    product_code = f"P{ending}"
    process_code = f"R{ending}"
    source = tables(
        catalog_entries=make_records(
            "code kind description",
            (product_code, "ITEM", None),
            (process_code, "PROCESS", "pegar"),
        ),
        order_lines=make_records("line_seq product_code", (1, product_code)),
        routings=make_records("product_code process_code", (product_code, "unlisted")),
        work_items=make_records("id order_no order_date due_date", (1, 1, day, day)),
        work_status=make_records("id state total_time", (1, "LISTO", Decimal(30))),
        work_history=make_records(
            "history_id work_item_id event_ts state",
            (1, 1, datetime(2025, 1, 1), "LISTO"),
        ),
    )
    models = {name: model for name, model in MODELS.items() if name.endswith("_model")}
    for name, future in run_queries_concurrently(spark, models, source.folder).items():
        column, upper_bound = PREDICTION_SPECS[name]
        values = future.result()[column].to_pylist()
        assert values and all(
            0 <= value <= upper_bound if learns else value is None for value in values
        )
