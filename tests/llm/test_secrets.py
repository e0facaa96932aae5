"""Tests for secret scanning and redaction on hand-written documents. All credentials are fake."""

import pytest

from planwright.llm.secrets import EXAMPLE, LIVE, UNLIKELY, redact_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_sorted

SCHEMA = "doc_id long, text string, source string"
COPIED_TOKEN = "npm_madeUpForTheTest1234567"
OWN_TOKEN = "npm_madeUpForTheTest7654321"
DUPLICATED_KEY = "AKIAMADEUPFORTEST1"
ROWS = [
    (1, '😀 API_KEY" : "0123456789abcdef01", token=short', "ann"),
    (2, f"use {OWN_TOKEN}!", "ann"),
    (3, OWN_TOKEN, "ann"),
    (3, OWN_TOKEN, "ann"),
    (4, f"{DUPLICATED_KEY} {COPIED_TOKEN} in a guide", "ann"),
    (5, f"{DUPLICATED_KEY} {COPIED_TOKEN} in a question", "bo"),
    (6, f"{DUPLICATED_KEY} {COPIED_TOKEN} in a script", None),
    (7, "password=your_password_here 4000123456789010", "bo"),
    (
        8,
        "AKIAMADEUPFORTEST 0123456789abcde toKen=madeUpForTheTest secret=token: madeUpForTheTest",
        "bo",
    ),
    (9, "passwd=918273645501", "bo"),
    (None, "db://admin:madeUp4Test@host", "bo"),
    *[(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS if doc_id],
]


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_secrets(documents(spark, ROWS, SCHEMA))


def test_owner_count_distinguishes_live_credentials_from_examples(scanned):
    rows = scanned.collect()
    findings_by_doc = {
        row.doc_id: [
            (f.kind, f.start, f.end, f.n_repositories, f.n_owners, f.verdict)
            for f in row.findings
        ]
        for row in rows
        if row.findings
    }
    assert len(rows) == len(ROWS)
    assert findings_by_doc == {
        1: [("assign", 2, 32, 1, 1, LIVE), ("hex", 14, 32, 1, 1, LIVE)],
        2: [("vendor", 4, 31, 2, 1, LIVE)],
        3: [("vendor", 0, 27, 2, 1, LIVE)],
        **{
            doc_id: [
                ("access", 0, 18, 3, 3, EXAMPLE),
                ("vendor", 19, 46, 3, 3, EXAMPLE),
            ]
            for doc_id in (4, 5, 6)
        },
        7: [("assign", 0, 27, 1, 1, UNLIKELY), ("hex", 28, 44, 1, 1, UNLIKELY)],
        9: [("assign", 0, 19, 1, 1, LIVE)],
        None: [("url_password", 2, 23, 1, 1, LIVE)],
    }


def test_secret_stays_live_when_document_is_duplicated_across_owners(spark):
    # These credentials are fake.
    duplicates = [
        (doc_id, f"{DUPLICATED_KEY} {OWN_TOKEN}", owner)
        for doc_id, owner in [(1, "ann"), (2, "bo"), (None, "cy")]
    ]
    docs_df = documents(
        spark, [*duplicates, (4, f"{DUPLICATED_KEY}, {OWN_TOKEN}", "ann")], SCHEMA
    )
    scanned_df = scan_secrets(docs_df)
    rows = scanned_df.collect()
    findings = [
        [(f.kind, f.n_repositories, f.n_owners, f.verdict) for f in row.findings]
        for row in rows
    ]
    assert findings == 4 * [[("access", 4, 1, LIVE), ("vendor", 4, 1, LIVE)]]
    assert collect_sorted(redact_secrets(docs_df, scanned_df), "text") == 3 * [
        ("[SECRET] [SECRET]",)
    ] + [("[SECRET], [SECRET]",)]


def test_placeholder_is_reported_as_unlikely(spark):
    # This connection URL is fake.
    (row,) = scan_secrets(
        documents(spark, [(1, "db://admin:your_password@host", "ann")], SCHEMA)
    ).collect()
    assert [(f.kind, f.verdict) for f in row.findings] == [("url_password", UNLIKELY)]


def test_redacts_only_live_secrets(spark, scanned):
    redacted = {
        1: '😀 API_KEY" : "[SECRET]", token=short',
        2: "use [SECRET]!",
        3: "[SECRET]",
        9: "passwd=[SECRET]",
        None: "db://admin:[SECRET]@host",
    }
    expected_df = documents(
        spark,
        [(doc_id, redacted.get(doc_id, text), owner) for doc_id, text, owner in ROWS],
        SCHEMA,
    )
    assert collect_sorted(
        redact_secrets(documents(spark, ROWS, SCHEMA), scanned)
    ) == collect_sorted(expected_df)


def test_redacts_keys_and_tokens_when_no_other_pattern_matches(spark):
    fake_secret = "madeUpForTheTest0123"
    templates = {
        "-----BEGIN PRIVATE KEY-----{}-----END": f"\n{fake_secret}\n{fake_secret}\n",
        "cookie {}": f"eyJ{fake_secret}.eyJ{fake_secret}.{fake_secret}",
        "Authorization: BEARER {}": fake_secret,
    }
    docs_df = documents(
        spark,
        [(1, template.format(secret), "ann") for template, secret in templates.items()],
        SCHEMA,
    )
    redacted = collect_sorted(redact_secrets(docs_df, scan_secrets(docs_df)), "text")
    assert redacted == sorted((template.format("[SECRET]"),) for template in templates)


def test_empty_input_returns_no_findings(spark):
    assert collect_sorted(scan_secrets(documents(spark, [], SCHEMA))) == []
