"""Feature engineering and training helpers shared by the models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    greatest,
    lit,
    regexp_extract_all,
    rtrim,
    sort_array,
    upper,
    when,
)

from planwright.functions.text import to_string_or_empty
from planwright.rules import Rules
from planwright.sources.scratch import materialize_with_count

# Dataset splits: training rows, held-out test rows and unlabelled rows to score.
TRAIN = "train"
TEST = "test"
SCORE = "score"


def data_role(is_unlabelled: Column, is_held_out: Column) -> Column:
    """Build the `data_role` column, which assigns each row to the train, test or score split."""
    return (
        when(is_unlabelled, SCORE)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
        .alias("data_role")
    )


def is_training() -> Column:
    return col("data_role") == TRAIN


def ends_in_digit(code_col: str) -> Column:
    """Check whether a code ends in a digit, giving a deterministic split independent of what the code describes."""
    return rtrim(code_col).rlike(r"[0-9]\z")


def words(text_col: str) -> Column:
    """Tokenise text into sorted, distinct, upper-case words, dropping numbers such as sizes and machine numbers."""
    tokens = regexp_extract_all(upper(to_string_or_empty(text_col)), lit(r"\p{L}+"), 0)
    return sort_array(array_distinct(tokens))


def standard_minutes() -> Column:
    """Return a work item's ordered quantity times its standard run time, in minutes, or 0 if either is null."""
    return (
        greatest("ordered_qty", lit(0)).cast("double")
        * greatest("run_time", lit(0))
        / 60
    )


def one_hot_categories(rules: Rules) -> list[Column]:
    """One-hot encode `category`. Unknown categories encode as all zeros, so only the model's shared terms apply."""
    categories = [*rules.named_categories, rules.default_category]
    return [
        col("category").eqNullSafe(category).cast("double") for category in categories
    ]


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble non-null numeric columns into the `features` vector that MLlib expects."""
    return array_to_vector(
        array(*[feature.cast("double") for feature in features])
    ).alias("features")


def fit_predict_probability(
    df: DataFrame,
    answer: str,
    inputs: Sequence[str],
    with_features: Callable[[DataFrame], DataFrame],
    regression: LogisticRegression,
) -> DataFrame:
    """Fit on the training rows to predict the boolean label `answer` from `inputs`, and add `probability` to all rows.

    Identical examples are deduplicated and weighted by count, so the fit iterates over distinct ones only.
    The probability is null if there are no training rows.
    """
    label = col(answer).cast("double").alias("label")
    train_df, train_count = materialize_with_count(
        df.filter(is_training()).groupBy(*inputs, label).count()
    )
    if not train_count:
        return df.withColumn("probability", lit(None).cast("double"))
    # Fit in a new session: the model references its session, and Spark 4.1 can't serialise one with observed metrics.
    isolated_df = (
        df.sparkSession.newSession()
        .read.schema(train_df.schema)
        .parquet(*train_df.inputFiles())
    )
    model = regression.setWeightCol("count").fit(with_features(isolated_df))
    return model.transform(with_features(df)).withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )
