"""Suggest step categories for products that have no routing."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    collect_set,
    concat_ws,
    explode,
    isnull,
    lit,
    transform,
)

from planwright.functions.text import code
from planwright.models.features import (
    data_role,
    ends_in_digit,
    fit_predict_probability,
    words,
)
from planwright.plans.backlog import build_routing_steps
from planwright.plans.recipes import get_catalog_items
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import CATALOG_ENTRIES, ORDER_LINES, Tables
from planwright.sources.scratch import materialize


def suggest_routings(erp: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predict the probability that each ordered product needs a step of each category, based on its description.

    A single logistic regression covers all categories, using category-word feature crosses.
    Products with the same description tokens are aggregated into weighted training examples.
    """
    ordered_products = erp.read(ORDER_LINES).select(code("product_code")).distinct()
    descriptions = (
        get_catalog_items(erp.read(CATALOG_ENTRIES))
        .groupBy(col("code").alias("product_code"))
        .agg(F.min("description").alias("description"))
    )
    # The size of each collected set is bounded by the number of categories in the rules.
    routings = (
        build_routing_steps(erp, rules)
        .groupBy("product_code")
        .agg(collect_set("category").alias("steps"))
    )
    products = materialize(
        descriptions.join(ordered_products, "product_code")
        .join(routings, "product_code", "left")
        .select("product_code", "steps", words("description").alias("words"))
    )
    examples = (
        products.withColumn("category", explode(lit(rules.named_categories)))
        .select("*", data_role(isnull("steps"), ends_in_digit("product_code")))
        .withColumn("has_step", array_contains("steps", col("category")))
    )
    predictions = fit_predict_probability(
        examples,
        answer="has_step",
        inputs=["words", "category"],
        with_features=_with_features,
        regression=LogisticRegression(regParam=1e-4, standardization=False, tol=1e-4),
    )
    return predictions.select(
        "product_code", "category", "data_role", "has_step", "probability"
    )


def _with_features(rows: DataFrame) -> DataFrame:
    # The empty token acts as a per-category intercept.
    terms = transform(
        array_append("words", ""), lambda word: concat_ws(":", "category", word)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1 << 15, binary=True
    )
    return hashing_tf.transform(rows.withColumn("terms", terms))
