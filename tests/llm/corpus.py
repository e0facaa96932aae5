"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Document = tuple[int | None, str | None]

# Extra input columns whose names collide with columns that the operators create.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "row",
    "start",
    "draw",
    "text_hash",
    "kept",
    "copies",
    "label",
    "spans",
    "node",
    "block",
)
_SYLLABLES = ("ta", "ri", "on", "é", "ßa", "Lu", "ke", "字")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text in which a few words are frequent and most are rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


EDGE_CASE_ROWS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "ONE"),
    (9005, "😀 KK İ a b\x00c"),
    (-9006, generate_text(9006, 20_000)),
    (9007, generate_text(9007, 90)),
    (9007, generate_text(9007, 90)),
    (None, generate_text(9008, 90)),
]


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_conflicting_columns(create_df(spark, schema, list(rows))).coalesce(3)


def compute_component_ids(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the minimum ID in its connected component."""
    component_ids = {node: node for node in node_ids}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids
