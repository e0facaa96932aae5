"""Path aggregations (sum, count, min, max) over a directed acyclic graph.

A graph is an edge DataFrame with `source` and `target` columns. Paths are never enumerated: they are
aggregated by endpoint pair after every hop, so the cost does not depend on the number of distinct
paths between two nodes.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from planwright.functions.numbers import total
from planwright.operators.joins import skew_join
from planwright.sources.scratch import materialize, materialize_with_count

# Traversal starts at one hop per iteration. Path doubling pays off for graphs deeper than this.
SINGLE_STEP_PASSES = 7
# Path doubling may grow the edge count by this factor, plus an allowance small enough for a single task.
MAX_EDGE_GROWTH = 3
EDGE_GROWTH_ALLOWANCE = 100_000


@dataclass(frozen=True)
class PathMeasure:
    """Defines how a value is combined `along` a path and aggregated `across` paths with the same endpoints."""

    along: Callable[[Column, Column], Column]
    across: Callable[[Column | str], Column]


SUM_OF_PRODUCTS = PathMeasure(mul, F.sum)
SHORTEST = PathMeasure(add, F.min)
LONGEST = PathMeasure(add, F.max)

Measures = Mapping[str, PathMeasure]


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the `source` and `target` of every edge."""
    return edges.withColumns({"source": col("target"), "target": col("source")})


def traverse_paths(
    seed_paths: DataFrame, edges: DataFrame, measures: Measures
) -> DataFrame:
    """Extend `seed_paths` by zero or more edges, returning one row per `source` and `target`.

    Both inputs must contain the measure columns and should be materialized, as they are read repeatedly.
    `edges` must be acyclic. Each iteration processes only the paths extended by the previous one.
    """
    frontier = seed_paths.select("source", "target", *measures)
    frontiers = []
    for iteration in itertools.count(1):
        two_hop_edges = (
            build_two_hop_edges(edges, measures)
            if iteration > SINGLE_STEP_PASSES
            else None
        )
        if two_hop_edges is not None:
            # Two-hop edges skip every other path length, so the frontier must cover two consecutive lengths.
            frontier = materialize(
                _aggregate_paths(
                    frontier.unionByName(extend(frontier, edges, measures)), measures
                )
            )
            edges = two_hop_edges
        frontiers.append(frontier)
        frontier, row_count = materialize_with_count(extend(frontier, edges, measures))
        if not row_count:
            return _aggregate_paths(reduce(DataFrame.unionByName, frontiers), measures)


def extend(paths: DataFrame, edges: DataFrame, measures: Measures) -> DataFrame:
    """Extend each path by one hop along every outgoing edge and aggregate by endpoints."""
    next_edges = edges.select(
        col("source").alias("via"),
        "target",
        *[col(name).alias(f"_{name}") for name in measures],
    )
    joined = skew_join(
        paths.select("source", col("target").alias("via"), *measures), next_edges, "via"
    )
    combined_measures = {
        name: measure.along(col(name), col(f"_{name}"))
        for name, measure in measures.items()
    }
    return _aggregate_paths(joined.withColumns(combined_measures), measures)


def build_two_hop_edges(edges: DataFrame, measures: Measures) -> DataFrame | None:
    """Return the two-hop edges, or None if high-degree nodes would push them past the edge growth limit."""
    endpoints = edges.select(
        inline(
            array(
                struct(
                    col("source").alias("node"),
                    lit(0.0).alias("inward"),
                    lit(1.0).alias("outward"),
                ),
                struct(
                    col("target").alias("node"),
                    lit(1.0).alias("inward"),
                    lit(0.0).alias("outward"),
                ),
            )
        )
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("inward").alias("inward"), F.sum("outward").alias("outward")
    )
    edge_count, two_hop_count = degrees.agg(
        total("outward"), total(col("inward") * col("outward"))
    ).first()
    if two_hop_count > MAX_EDGE_GROWTH * edge_count + EDGE_GROWTH_ALLOWANCE:
        return None
    return materialize(extend(edges, edges, measures))


def _aggregate_paths(paths: DataFrame, measures: Measures) -> DataFrame:
    if not measures:
        return paths.select("source", "target").distinct()
    return paths.groupBy("source", "target").agg(
        *[measure.across(name).alias(name) for name, measure in measures.items()]
    )
