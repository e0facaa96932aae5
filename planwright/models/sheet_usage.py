"""Forecast sheet material usage from billing history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
)

from planwright.functions.dates import (
    format_year_month,
    month_offset,
    calendar_months_between,
)
from planwright.functions.numbers import total
from planwright.operators.joins import skew_join
from planwright.plans.billing import get_billing_details
from planwright.plans.recipes import dedupe_recipes
from planwright.rules import DEFAULT_RULES, Rules
from planwright.sources.scratch import materialize

MONTHS_PER_YEAR = 12


def forecast_sheet_usage(
    docs: DataFrame,
    lines: DataFrame,
    recipes: DataFrame,
    train_from: date,
    forecast_from: date,
    horizon: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return forecast and actual usage per material for `horizon` months, starting with the month of `forecast_from`.

    The forecast is the material's mean monthly usage over the last year, times a seasonal factor.
    Most materials are used too rarely to estimate their own seasonality, so the factors are pooled
    across all billing. Billing from the first forecast month onwards never leaks into a forecast.
    """
    lookback = calendar_months_between(train_from, forecast_from)
    month = col("month")
    # Month 0 is the first forecast month.
    period_docs = docs.withColumn(
        "month", month_offset("doc_ts", forecast_from)
    ).filter(month.between(-lookback, horizon - 1))
    billing = materialize(
        get_billing_details(period_docs, lines, rules)
        .groupBy("product_code", "month")
        .agg(total("billed_qty").alias("units"))
    )

    sheets = col("units") * col("material_qty")
    usage = (
        skew_join(
            dedupe_recipes(recipes),
            billing.filter(month >= -MONTHS_PER_YEAR),
            "product_code",
            "left",
        )
        .groupBy("material_code")
        .agg(
            (total(when(month < 0, sheets)) / min(lookback, MONTHS_PER_YEAR)).alias(
                "level"
            ),
            array(
                *[total(when(month == offset, sheets)) for offset in range(horizon)]
            ).alias("actuals"),
        )
        .select(
            "material_code",
            "level",
            posexplode("actuals").alias("month", "actual_sheets"),
        )
    )
    factors = _compute_seasonal_factors(
        billing.filter(
            month.between(-(lookback // MONTHS_PER_YEAR) * MONTHS_PER_YEAR, -1)
        )
    )
    forecast = greatest(col("level") * coalesce("factor", lit(1)), lit(0))
    # Safe to broadcast: there are at most twelve seasonal factors.
    return (
        usage.withColumn("season", month % MONTHS_PER_YEAR)
        .join(broadcast(factors), "season", "left")
        .select(
            "material_code",
            format_year_month(add_months(lit(forecast_from), month)).alias(
                "forecast_month"
            ),
            "actual_sheets",
            forecast.alias("forecast_sheets"),
        )
    )


def _compute_seasonal_factors(billing: DataFrame) -> DataFrame:
    """Compute each month's volume relative to its year's monthly mean, averaged by month of year over whole years."""
    volumes = billing.groupBy("month").agg(
        greatest(F.sum("units"), lit(0)).alias("units")
    )
    year_mean = (
        F.sum("units").over(Window.partitionBy(floor(col("month") / MONTHS_PER_YEAR)))
        / MONTHS_PER_YEAR
    )
    return (
        volumes.withColumn("factor", try_divide("units", year_mean))
        .groupBy(pmod("month", lit(MONTHS_PER_YEAR)).alias("season"))
        .agg(avg("factor").alias("factor"))
    )
