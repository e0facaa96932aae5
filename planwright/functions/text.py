"""Column expressions for cleaning, matching and classifying text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    create_map,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    rtrim,
    sort_array,
    try_element_at,
    upper,
    when,
)
from pyspark.sql.types import StringType

# The characters with Unicode's White_Space property. Spark's plain `trim` removes only U+0020.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def code(col_name: str, alias: str | None = None) -> Column:
    """Right-trim a code column to match ERP comparisons, which ignore trailing spaces but are case-sensitive."""
    return rtrim(col_name).alias(alias or col_name)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def blank_to_null(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return nullif(strip(text), lit(""))


def to_string_or_empty(value: Column | str) -> Column:
    """Cast to string, replacing null with an empty string."""
    column = col(value) if isinstance(value, str) else value
    return coalesce(column.cast("string"), lit(""))


def key_label(key_cols: Sequence[str], separator: str = ":") -> Column:
    """Concatenate key columns into a display label. Labels can collide, so never use one as a join key."""
    return concat_ws(
        separator, *[to_string_or_empty(col_name) for col_name in key_cols]
    )


def concat_distinct(text: Column | str) -> Column:
    """Aggregate distinct non-null values into a comma-separated string, sorted by code point."""
    return array_join(sort_array(collect_set(text)), ",")


def match_keywords(
    text: Column | str, include: Sequence[str], exclude: Sequence[str] = ()
) -> Column:
    """Check whether the text contains any of `include` and none of `exclude`, ignoring case. Null never matches."""
    upper_text = upper(text)

    def contains_any(keywords: Sequence[str]) -> Column:
        return reduce(
            or_,
            [upper_text.contains(keyword.upper()) for keyword in keywords],
            lit(False),
        )

    return upper_text.isNotNull() & contains_any(include) & ~contains_any(exclude)


def classify_by_keywords(
    text: Column | str, keywords: Sequence[tuple[str, str]], default: str
) -> Column:
    """Return the label of the first listed keyword found in the text, ignoring case, or `default` if none match."""
    upper_text = upper(text)
    matches = [
        when(upper_text.contains(keyword.upper()), label) for keyword, label in keywords
    ]
    return coalesce(*matches, lit(default))


def map_values(value: Column, replacements: Mapping[str, str]) -> Column:
    """Look up the value in a static mapping, returning null if it has no entry."""
    if not replacements:
        return lit(None).cast("string")
    map_literals = [lit(item) for pair in replacements.items() for item in pair]
    return try_element_at(create_map(*map_literals), value)


def name_key(name: Column | str) -> Column:
    """Normalise a name to lowercase ASCII letters and digits, so matching ignores case, accents and punctuation."""

    # Spark has no built-in Unicode normalisation. The UDF is nested so that it is pickled by value for executors.
    @pandas_udf(StringType())
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKD")

    return regexp_replace(lower(decompose(name)), "[^a-z0-9]+", "")
