"""Predict which work items will miss their due date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    greatest,
    isnull,
    lit,
    log1p,
    when,
)

from planwright.functions.dates import UNKNOWN_DATE, parse_date
from planwright.models.features import (
    one_hot_categories,
    data_role,
    assemble_features,
    standard_minutes,
    fit_predict_probability,
)
from planwright.plans.shop_floor import with_finish_date
from planwright.rules import DEFAULT_RULES, Rules
from planwright.sources.scratch import materialize

# Knots for the piecewise-linear effect of lead time (days from order date to due date).
ALLOWANCE_KNOTS = (3, 7, 14, 21, 35)


def predict_late_work(
    items: DataFrame,
    history: DataFrame,
    test_from: date,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on items due before `test_from`, and predict the probability of being late for every item with known dates.

    Uses logistic regression on features available at load time: lead time, category and job size.
    Identical examples are aggregated first, so the fit iterates over a small table at any scale.
    """
    dated_items = items.withColumns(
        {"ordered_on": parse_date("order_date"), "due_on": parse_date("due_date")}
    ).filter((col("ordered_on") > UNKNOWN_DATE) & (col("due_on") > UNKNOWN_DATE))
    not_yet_due = col("due_on") >= run_date
    is_late = isnull("finished_on") | (col("finished_on") > col("due_on"))
    examples = materialize(
        with_finish_date(dated_items, history).select(
            "id",
            data_role(not_yet_due, col("due_on") >= test_from),
            when(~not_yet_due, is_late).alias("is_late"),
            "category",
            greatest(datediff("due_on", "ordered_on"), lit(0)).alias("allowance"),
            floor(log1p(standard_minutes())).alias("size"),
        )
    )
    hinge_features = [
        greatest(knot - col("allowance"), lit(0)) for knot in ALLOWANCE_KNOTS
    ]
    features = assemble_features(
        [*hinge_features, col("size"), *one_hot_categories(rules)]
    )
    predictions = fit_predict_probability(
        examples,
        answer="is_late",
        inputs=["category", "allowance", "size"],
        with_features=lambda df: df.select("*", features),
        regression=LogisticRegression(regParam=0.005, tol=1e-4),
    )
    return predictions.select(
        "id", "data_role", "is_late", col("probability").alias("late_probability")
    )
