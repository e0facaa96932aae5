"""License detection with prioritized regex rules, using only DataFrame operations.

Each text is tokenized into words: runs of digits, letters and non-ASCII characters, with A-Z lowercased.
A rule is evaluated only if one of its keywords is among those words. A detection contained in another is
suppressed, so "lesser general public license" does not also count as the GPL. When two adjacent detections
partially overlap or cover the same span, the rule listed first takes precedence.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    inline_outer,
    isnotnull,
    lag,
    lead,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from planwright.llm.batches import select_id_and_text
from planwright.llm.license_rules import RULES, LicenseRule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_RULE_SCHEMA = "priority int, label string, keywords array<string>, pattern string, confidence double, base boolean"
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_ROW_KEY = [*_DOCUMENT_KEY, "copy"]


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return `doc_id`, `n_words` and the license `detections`, sorted by position, for each input row.

    A detection has zero-based word offsets `start` and `end` (exclusive), and its rule's `label`, `confidence` and
    `base`. Base rule detections are included even if `suppressed`. Null or empty texts have no words or detections.
    IDs may be null or duplicated; each row is scanned independently.
    """
    match_window = Window.partitionBy(_ROW_KEY).orderBy(
        "start", desc("end"), "priority"
    )
    overlap_window = Window.partitionBy(*_ROW_KEY, "contained").orderBy("start")
    start = col("start")
    end = col("end")
    priority = col("priority")
    is_contained = (
        F.max(end).over(match_window.rowsBetween(Window.unboundedPreceding, -1)) >= end
    )
    suppressed_by_prev = (lag(end).over(overlap_window) > start) & (
        lag(priority).over(overlap_window) < priority
    )
    suppressed_by_next = (lead(start).over(overlap_window) < end) & (
        lead(priority).over(overlap_window) < priority
    )
    should_report = (
        isnotnull("start") & isnotnull("label") & (col("base") | ~col("suppressed"))
    )
    detection = struct("start", "end", "label", "confidence", "base", "suppressed")
    return (
        _find_rule_matches(select_id_and_text(docs), rules)
        .withColumn("contained", coalesce(is_contained, lit(False)))
        .withColumn(
            "suppressed",
            coalesce(
                col("contained") | suppressed_by_prev | suppressed_by_next, lit(False)
            ),
        )
        .groupBy(*_ROW_KEY, "n_words")
        .agg(
            sort_array(collect_list(when(should_report, detection))).alias("detections")
        )
        .drop("text_hash", "copy")
    )


def _find_rule_matches(texts: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per rule match, or a row with null match fields if a text has none. Text is never shuffled."""
    rule_dicts = [
        rule._asdict()
        | {"priority": priority, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
        for priority, rule in enumerate(rules)
    ]
    all_rules = from_json(lit(json.dumps(rule_dicts)), f"array<struct<{_RULE_SCHEMA}>>")
    all_keywords = split(
        lit(" ".join(sorted({keyword for rule in rules for keyword in rule.keywords}))),
        " ",
    )
    candidate_rules = F.filter(
        all_rules, lambda rule: arrays_overlap(rule["keywords"], "keywords")
    )

    def evaluate_rule(rule: Column) -> Column:
        """Count the spaces inside and before each match, which are used to derive word offsets."""
        spaces_inside = transform(
            regexp_extract_all("line", rule["pattern"], 0), _count_spaces
        ).alias("inside")
        spaces_before = transform(split("line", rule["pattern"]), _count_spaces).alias(
            "before"
        )
        fields = [
            rule[name].alias(name)
            for name in ("priority", "label", "confidence", "base")
        ]
        return struct(*fields, arrays_zip(spaces_inside, spaces_before).alias("spaces"))

    words = regexp_extract_all(
        translate("text", _ALPHABET.upper(), _ALPHABET), lit(WORD_PATTERN), 0
    )
    # Exploding a single-element array makes Spark evaluate the expression once instead of at every reference.
    tokenized_df = texts.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        explode(array(words)).alias("words"),
    )
    scanned_df = (
        tokenized_df.select(
            "*",
            explode(array(array_intersect("words", all_keywords))).alias("keywords"),
        )
        .select(
            *_DOCUMENT_KEY,
            size("words").cast("bigint").alias("n_words"),
            "keywords",
            _join_words_if_keyword_found(),
        )
        .withColumn(
            "matching",
            F.filter(
                candidate_rules, lambda rule: regexp_like("line", rule["pattern"])
            ),
        )
        .select(
            *_DOCUMENT_KEY,
            "n_words",
            when(isnotnull("line"), transform("matching", evaluate_rule)).alias(
                "outcomes"
            ),
        )
    )
    copy_number = row_number().over(
        Window.partitionBy(_DOCUMENT_KEY).orderBy("n_words")
    )
    running_window = (
        Window.partitionBy(*_ROW_KEY, "priority")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        scanned_df.withColumn("copy", copy_number)
        .select(*_ROW_KEY, "n_words", inline_outer("outcomes"))
        .select(
            "*",
            posexplode_outer(F.slice("spaces", 1, size("spaces") - 1)).alias(
                "number", "match"
            ),
        )
        .withColumn(
            "end",
            F.sum(col("match.before") + col("match.inside")).over(running_window) + 1,
        )
        .withColumn("start", col("end") - col("match.inside") - 1)
        .drop("spaces", "number", "match")
    )


def _join_words_if_keyword_found() -> Column:
    return explode(array(when(size("keywords") > 0, array_join("words", " ")))).alias(
        "line"
    )


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))
