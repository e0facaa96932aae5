"""Tests for Merkle tree fingerprints: checking equality by root hash and locating edits by diffing subtrees."""

from hypothesis import given, settings, strategies

from planwright.llm.fingerprints import (
    compare_versions,
    diff_leaves,
    fingerprint_documents,
    merkle_tree,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted

TEXTS = strategies.text("ab .!\n😀", max_size=12)
SCHEMA = "doc_id long, text string, revised string"


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS)
def test_root_hashes_match_iff_texts_match_and_leaves_cover_text(text, other_text):
    assert (merkle_tree(text).digest == merkle_tree(other_text).digest) == (
        text == other_text
    )
    leaves, _ = diff_leaves(merkle_tree(text), merkle_tree("unrelated"))
    assert "".join(text[leaf.start : leaf.end] for leaf in leaves) == text


def test_compare_versions_locates_edited_spans(spark):
    prefix, suffix = (
        "".join(f"{generate_text(seed + line, 9)}.\n" for line in range(40))
        for seed in (0, 100)
    )
    rows = [
        (
            1,
            f"{prefix}Same. Old one. Same again.\n{suffix}",
            f"{prefix}Same. A new one. Same again.\n{suffix}",
        ),
        (2, "One.\nTwo.\n", "Two.\nOne.\n"),
        (3, None, ""),
        (4, "Gone.", None),
    ]
    edited, reordered, empty, deleted = sorted(
        compare_versions(documents(spark, rows, SCHEMA), ["revised"]).collect()
    )
    start = len(prefix) + len("Same. ")
    assert (edited.revised.removed, edited.revised.added) == (
        [(start, start + 9)],
        [(start, start + 11)],
    )
    assert edited.revised.likeness == 1 - 20 / (len(rows[0][1]) + len(rows[0][2]))
    assert (
        reordered.revised.likeness == 1
        and reordered.revised.fingerprint != reordered.fingerprint
    )
    assert empty.revised == (empty.fingerprint, 1, [], [])
    assert deleted.revised[1:] == (0, [(0, 5)], [])


def test_builds_merkle_tree_for_every_row(spark):
    rows = [(1, "Title\n\nFirst line\n"), *EDGE_CASE_ROWS]
    fingerprinted_rows = fingerprint_documents(documents(spark, rows)).collect()
    assert len(fingerprinted_rows) == len(rows)
    for row in fingerprinted_rows:
        text = dict(rows)[row.doc_id] or ""
        paragraphs = [
            text[span.start : span.end]
            for section in row.sections
            for span in section.paragraphs
        ]
        assert (row.fingerprint, "".join(paragraphs)) == (
            merkle_tree(text).digest.hex(),
            text,
        )


def test_empty_input_returns_no_fingerprints(spark):
    assert collect_sorted(fingerprint_documents(documents(spark, []))) == []
