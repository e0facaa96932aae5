"""Suggest categories for steps that the keyword rules miss, mostly because of misspellings."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    collect_set,
    concat,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
)

from planwright.models.features import data_role, ends_in_digit, is_training, words
from planwright.plans.backlog import classify_step
from planwright.rules import DEFAULT_RULES, Rules


def suggest_step_categories(
    catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on the descriptions labelled by the keyword rules, and predict a category for every process.

    Uses naive Bayes over character trigrams, which are robust to typos.
    """
    processes = (
        catalog.filter((col("kind") == "PROCESS") & isnotnull("description"))
        .select(
            "code",
            "description",
            classify_step("description", rules).alias("rule_category"),
        )
        .select(
            "*",
            data_role(
                col("rule_category") == rules.default_category, ends_in_digit("code")
            ),
        )
    )
    output_cols = ["code", "rule_category", "data_role"]
    # Safe to collect: there are no more categories than keyword rules.
    categories = sorted(
        processes.filter(is_training()).agg(collect_set("rule_category")).first()[0]
    )
    if not categories:
        null_col = lit(None)
        return processes.select(
            *output_cols, null_col.cast("string"), null_col.cast("double")
        ).toDF(*output_cols, "predicted_category", "confidence")

    padded_text = concat(lit(" "), array_join(words("description"), " "), lit(" "))
    trigrams = processes.withColumn(
        "trigrams", regexp_extract_all(padded_text, lit("(?=(...))"), 1)
    )
    examples = HashingTF(
        inputCol="trigrams", outputCol="features", numFeatures=1 << 14
    ).transform(trigrams)
    label = array_position(lit(categories), col("rule_category")) - 1
    model = NaiveBayes(smoothing=0.01).fit(
        examples.filter(is_training()).withColumn("label", label)
    )
    # Overlapping trigrams are highly correlated. L1-normalise the counts to avoid overconfidence on unfamiliar text.
    normalised = Normalizer(p=1, inputCol="features", outputCol="shares").transform(
        examples
    )
    predictions = model.setFeaturesCol("shares").transform(normalised)
    return predictions.select(
        *output_cols,
        get(lit(categories), col("prediction").cast("int")).alias("predicted_category"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
