"""Cluster near-duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwright.llm.batches import Columns, map_batches
from planwright.llm.storage import MaterializedFrame
from planwright.operators.graphs import contract_graph, resolve_final_labels
from planwright.operators.joins import skew_join

FINISHING_LINKS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` connected to another node, with a representative of its component as the `label`.

    Joins contract the graph until at most `FINISHING_LINKS` edges remain. A single-task union-find then labels
    the rest, which avoids many small join iterations.
    """
    merges, remaining_edges = contract_graph(edges, FINISHING_LINKS)
    return MaterializedFrame(
        resolve_final_labels(
            [
                *merges,
                map_batches(
                    remaining_edges.coalesce(1),
                    _label_with_union_find,
                    "node long, label long",
                ),
            ]
        )
    ).rows


def min_per_component(components: DataFrame, value: str) -> DataFrame:
    """Return each `node` with the minimum of the `value` column over its component (`label`), as `least`."""
    min_by_label = components.groupBy("label").agg(F.min(value).alias("least"))
    return skew_join(components, min_by_label, "label").select("node", "least")


def union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the sets of each index pair in place, within a task. `roots` maps each index to the lowest in its set."""
    while len(src):
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _label_with_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edges:
        nodes, endpoint_indices = np.unique(np.hstack(edges), return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *endpoint_indices.reshape(2, -1))
        yield {"node": nodes, "label": nodes[roots]}
