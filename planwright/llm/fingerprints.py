"""Merkle tree fingerprints: equal root hashes mean equal texts, and differing subtrees locate the edits.

The root hashes a text's sections, a section its paragraphs (lines), and a paragraph its sentences. A
section ends at a blank line, or at a content-defined boundary chosen by the paragraph's hash (about one
paragraph in eight). This splits texts without blank lines too, and an insertion does not shift the other
boundaries.

Each row is processed independently, regardless of its id, and there is no shuffle. Null texts are treated
as empty, and an empty text has a root with no sections.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct

from planwright.llm.batches import Columns, select_id_and_text, map_chunks

DIGEST_BYTES = 16
PARAGRAPHS_PER_SECTION = 8

_PARAGRAPH_PATTERN = re.compile(r"[^\n]*\n|[^\n]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?]*[.!?]+\s*|[^.!?]+")

_SPAN_SCHEMA = "start int, end int"
_SECTION_SCHEMA = f"digest binary, {_SPAN_SCHEMA}, paragraphs array<struct<digest binary, {_SPAN_SCHEMA}>>"
_COMPARISON_SCHEMA = f"fingerprint string, likeness double, removed array<struct<{_SPAN_SCHEMA}>>, added array<struct<{_SPAN_SCHEMA}>>"


class MerkleNode(NamedTuple):
    """A tree node whose digest covers the code points from `start` (inclusive) to `end` (exclusive)."""

    digest: bytes
    start: int
    end: int
    children: Sequence[MerkleNode] = ()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, its root hash as `fingerprint`, and its `sections` with their paragraphs."""

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        roots = [merkle_tree(text) for text in chunk["text"].to_pylist()]
        sections = [
            [
                (*section[:3], [paragraph[:3] for paragraph in section.children])
                for section in root.children
            ]
            for root in roots
        ]
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": [root.digest.hex() for root in roots],
            "sections": sections,
        }

    schema = (
        f"doc_id long, fingerprint string, sections array<struct<{_SECTION_SCHEMA}>>"
    )
    return map_chunks(select_id_and_text(docs), fingerprint_chunk, schema)


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Diff each row's `text` against the texts in `version_cols`.

    Returns `keep_cols`, the text's `fingerprint`, and a struct in place of each version column. The struct holds
    the version's `fingerprint`, the spans `removed` from the text and `added` in the version, and the similarity
    score `likeness`: the fraction of both texts covered by shared subtrees. A subtree that only moved counts as
    shared.
    """
    text_cols = [coalesce(name, lit("")) for name in ("text", *version_cols)]
    input_df = docs.select(
        struct(*keep_cols).alias("kept"),
        text_cols[0].alias("text"),
        array(*text_cols[1:]).alias("versions"),
    )

    def compare_chunk(chunk: pa.RecordBatch) -> Columns:
        # Cache recent trees: in a revision history, one row's version is often the next row's text.
        cached_merkle_tree = lru_cache(maxsize=len(version_cols) + 1)(merkle_tree)
        fingerprints, comparisons = [], []
        for text, versions in zip(chunk["text"], chunk["versions"]):
            root = cached_merkle_tree(text.as_py())
            fingerprints.append(root.digest.hex())
            comparisons.append(
                [
                    _compare_trees(root, cached_merkle_tree(version))
                    for version in versions.as_py()
                ]
            )
        return {
            "kept": chunk["kept"],
            "fingerprint": fingerprints,
            "versions": comparisons,
        }

    passthrough_type = input_df.schema["kept"].dataType.simpleString()
    compared_df = map_chunks(
        input_df,
        compare_chunk,
        f"kept {passthrough_type}, fingerprint string, versions array<struct<{_COMPARISON_SCHEMA}>>",
    )
    comparison_cols = [
        col("versions")[i].alias(name) for i, name in enumerate(version_cols)
    ]
    return compared_df.select("kept.*", "fingerprint", *comparison_cols)


def merkle_tree(text: str) -> MerkleNode:
    """Build the Merkle tree for `text`. Its leaves cover every code point."""
    sections, paragraphs = [], []
    for line in _PARAGRAPH_PATTERN.finditer(text):
        sentences = _SENTENCE_PATTERN.finditer(text, *line.span())
        leaves = [
            MerkleNode(_compute_digest(b"sentence", match[0].encode()), *match.span())
            for match in sentences
        ]
        paragraphs.append(_build_parent_node(b"paragraph", leaves))
        if (
            line[0].isspace()
            or paragraphs[-1].digest[0] % PARAGRAPHS_PER_SECTION == 0
            or line.end() == len(text)
        ):
            sections.append(_build_parent_node(b"section", paragraphs))
            paragraphs = []
    return _build_parent_node(b"document", sections)


def diff_leaves(
    old: MerkleNode, new: MerkleNode
) -> tuple[list[MerkleNode], list[MerkleNode]]:
    """Return the leaves found only in `old` and only in `new`, without traversing shared subtrees."""
    old_nodes, new_nodes = [old], [new]
    while True:
        old_nodes, new_nodes = _find_unmatched_nodes(
            old_nodes, new_nodes
        ), _find_unmatched_nodes(new_nodes, old_nodes)
        if not any(node.children for node in (*old_nodes, *new_nodes)):
            return old_nodes, new_nodes
        old_nodes, new_nodes = (
            [child for node in nodes for child in node.children]
            for nodes in (old_nodes, new_nodes)
        )


def _compute_digest(level: bytes, content: bytes) -> bytes:
    return blake2b(content, digest_size=DIGEST_BYTES, person=level).digest()


def _build_parent_node(level: bytes, children: list[MerkleNode]) -> MerkleNode:
    start, end = (children[0].start, children[-1].end) if children else (0, 0)
    return MerkleNode(
        _compute_digest(level, b"".join([child.digest for child in children])),
        start,
        end,
        children,
    )


def _find_unmatched_nodes(
    nodes: list[MerkleNode], other_nodes: list[MerkleNode]
) -> list[MerkleNode]:
    """Return the multiset difference of `nodes` minus `other_nodes`, comparing by digest."""
    digest_counts = Counter([other.digest for other in other_nodes])
    unmatched = []
    for node in nodes:
        if digest_counts.get(node.digest):
            digest_counts[node.digest] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _compare_trees(old: MerkleNode, new: MerkleNode) -> tuple:
    removed, added = map(_merge_leaf_spans, diff_leaves(old, new))
    changed_length = sum(end - start for start, end in (*removed, *added))
    return (
        new.digest.hex(),
        1 - changed_length / max(1, old.end + new.end),
        removed,
        added,
    )


def _merge_leaf_spans(leaves: list[MerkleNode]) -> list[tuple[int, int]]:
    """Merge adjacent leaves into contiguous spans. `leaves` must be sorted by offset."""
    spans = []
    for leaf in leaves:
        start = spans.pop()[0] if spans and spans[-1][1] == leaf.start else leaf.start
        spans.append((start, leaf.end))
    return spans
