"""Estimate the actual production time of work items, in minutes."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, isnull, lit, when

from planwright.models.features import (
    one_hot_categories,
    data_role,
    assemble_features,
    is_training,
    standard_minutes,
)
from planwright.rules import DONE, DEFAULT_RULES, Rules
from planwright.sources.scratch import materialize_with_metrics

TYPICAL_SETUP_MINUTES = 20


def estimate_production_times(
    items: DataFrame, status: DataFrame, test_from: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on finished items ordered before `test_from`, and predict production minutes for every item.

    Each category gets a set-up time and a coefficient on the standard minutes. Items without a standard
    time are estimated from their quantity. The fit is a single weighted least-squares pass. Errors grow
    with job size, so larger jobs get lower weights, which also limits the influence of mistyped times.
    """
    completed = status.filter((col("state") == DONE) & (col("total_time") > 0))
    input_df, metrics = materialize_with_metrics(
        items.join(completed, "id", "left").select(
            "id",
            data_role(isnull("total_time"), col("order_date") >= test_from.isoformat()),
            col("total_time").alias("actual_minutes"),
            "category",
            "ordered_qty",
            standard_minutes().alias("standard"),
        ),
        training_rows=count_if(is_training()),
    )
    output_cols = ["id", "data_role", "actual_minutes"]
    if not metrics["training_rows"]:
        return input_df.select(
            *output_cols, lit(None).cast("double").alias("predicted_minutes")
        )

    standard = col("standard")
    flags = one_hot_categories(rules)
    fallback_qty = when(standard == 0, greatest("ordered_qty", lit(0))).otherwise(0)
    features = [
        standard,
        fallback_qty,
        isnull("ordered_qty"),
        *flags,
        *[flag * standard for flag in flags],
    ]
    examples = input_df.select(*output_cols, "standard", assemble_features(features))
    actual_minutes = col("actual_minutes").cast("double")
    weight = 1 / (
        (actual_minutes + TYPICAL_SETUP_MINUTES) * (standard + TYPICAL_SETUP_MINUTES)
    )
    train_df = examples.filter(is_training()).withColumns(
        {"label": actual_minutes, "weight": weight}
    )
    model = LinearRegression(weightCol="weight", solver="normal", regParam=0.01).fit(
        train_df
    )
    return model.transform(examples).select(
        *output_cols, greatest("prediction", lit(0)).alias("predicted_minutes")
    )
