"""Tests for license detection, using hand-written notices and a rule-by-rule reference implementation."""

import re

import pytest

from planwright.llm.license_rules import RULES, LicenseRule
from planwright.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_sorted

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT Licence": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License,"
    " or (at your option) any later version": ["gpl-3.0-or-later"],
    "CC BY-NC-SA 4.0, CC BY and cc-by-nd": ["cc-by-nc-sa", "cc-by", "cc-by-nd"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Dual: LGPLv3 / BSD 3-Clause": ["lgpl-3.0", "bsd-3-clause"],
    "Tous droits réservés. ALL RIGHTS\nRESERVED": ["reserved", "reserved"],
    "This is not licensed under the GPL v3": [],
    "Er kam mit dem Zug, acc by, cc bye, cc byé, all rights reserved, in general": [],
    "cc by " * 3000: ["cc-by"] * 3000,
}
ROWS = [*enumerate(NOTICES), *EDGE_CASE_ROWS, (9100, "x cc by"), (9100, "x cc by")]


def normalize_text(text):
    return " ".join(re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))


@pytest.fixture(scope="module")
def scanned(spark):
    rows = scan_licenses(documents(spark, ROWS)).collect()
    assert len(rows) == len(ROWS)
    return {row.doc_id: row for row in rows}


@pytest.mark.parametrize("doc_id", range(len(NOTICES)))
def test_only_most_specific_detections_are_unsuppressed(scanned, doc_id):
    assert [
        match.label for match in scanned[doc_id].detections if not match.suppressed
    ] == NOTICES[ROWS[doc_id][1]]


def test_word_counts_and_base_phrases_match_reference(scanned):
    for doc_id, text in ROWS:
        words = normalize_text(text).split(" ") if normalize_text(text) else []
        phrases = [(rule.label, rule.pattern.split()) for rule in RULES if rule.base]
        expected_spans = [
            (start, start + len(phrase), label)
            for start in range(len(words))
            for label, phrase in phrases
            if words[start : start + len(phrase)] == phrase
        ]
        assert scanned[doc_id].n_words == len(words)
        assert [
            match[:3] for match in scanned[doc_id].detections if match.base
        ] == expected_spans


def test_overlapping_rules_apply_in_order_and_require_keywords(spark):
    rules = [
        LicenseRule("first", ("c",), "b c", 1),
        LicenseRule("second", ("a",), "a b|c d", 1),
        LicenseRule("gated", ("z",), "e", 1),
    ]
    [row] = scan_licenses(documents(spark, [(1, "a b c d e a b")]), rules).collect()
    assert [match[:3] for match in row.detections] == [
        (1, 3, "first"),
        (5, 7, "second"),
    ]


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(spark):
    rows = [
        (1, "x cc by"),
        (1, "x cc by"),
        (1, "cc by"),
        (None, "x y cc by"),
        (None, "x y cc by"),
        (None, None),
    ]
    scanned_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "n_words", "detections.start"
    )
    assert collect_sorted(scanned_df) == [
        (None, 0, []),
        (None, 4, [2]),
        (None, 4, [2]),
        (1, 2, [0]),
        (1, 3, [1]),
        (1, 3, [1]),
    ]


def test_plan_has_no_python_udfs(spark):
    plan = (
        scan_licenses(documents(spark, ROWS))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert not re.search("EvalPython|InArrow|InPandas", plan)


def test_empty_input_returns_no_detections(spark):
    assert collect_sorted(scan_licenses(documents(spark, []))) == []
