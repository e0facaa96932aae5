"""Cycle detection, connected components and chain resolution on distinct edges with non-null `source` and `target`.

Each algorithm iterates joins and aggregations until convergence, with no depth limit.
Every pass is materialized to shared storage, and only row counts are returned to the driver.
"""

from __future__ import annotations

import itertools
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from planwright.operators.joins import semi_join, skew_join, with_exists_flag
from planwright.operators.paths import (
    SINGLE_STEP_PASSES,
    build_two_hop_edges,
    reverse_edges,
)
from planwright.session import run_in_parallel
from planwright.sources.scratch import (
    MaterializedResult,
    materialize_with_count,
    materialize_with_metrics,
)

PASSES_PER_ORDER = 4


def find_cycle_edges(links: DataFrame) -> DataFrame:
    """Return the edges that lie on a cycle, with `group` set to the minimum node of their strongly connected component.

    Nodes in one component have the same descendants and ancestors. So an edge whose endpoints differ in
    their minimum descendant or minimum ancestor is not on a cycle, and an edge whose endpoints have the
    same node as both minimums is in that node's component. The process repeats on the remaining edges.
    """
    cycle_edges = [
        links.select("source", "target", col("source").alias("group")).limit(0)
    ]
    links, edge_count = _prune_dead_ends(links.select("source", "target"))
    while edge_count:
        forward_labels, backward_labels = run_in_parallel(
            links.sparkSession,
            partial(_label_min_reachable, links),
            partial(_label_min_reachable, reverse_edges(links)),
        )
        labels = (
            forward_labels.withColumnRenamed("label", "ahead")
            .join(backward_labels.withColumnRenamed("label", "behind"), "node")
            .select("node", struct("ahead", "behind").alias("label"))
        )
        candidates = _with_endpoint_labels(links, labels).filter(
            col("source_label") == col("target_label")
        )
        is_resolved = col("source_label.ahead") == col("source_label.behind")
        candidates, metrics = materialize_with_metrics(
            candidates, unsettled=count_if(~is_resolved)
        )
        cycle_edges.append(
            candidates.filter(is_resolved).select(
                "source", "target", col("source_label.ahead").alias("group")
            )
        )
        if not metrics["unsettled"]:
            break
        links, edge_count = _prune_dead_ends(
            candidates.filter(~is_resolved).select("source", "target")
        )
    return reduce(DataFrame.unionByName, cycle_edges)


def label_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each `node` with a `label` that identifies its connected component, ignoring edge direction."""
    label_mappings, _ = contract_graph(links, max_links=0)
    return resolve_final_labels(
        [nodes.select("node", col("node").alias("label")), *label_mappings]
    )


def contract_graph(
    links: DataFrame, max_links: int
) -> tuple[list[DataFrame], DataFrame]:
    """Merge adjacent nodes until at most `max_links` edges remain.

    Returns the `node` to `label` mapping from each pass, and the remaining edges.

    In each pass every node merges into the first of itself and its neighbours in hash order. That removes
    a constant fraction of the nodes on average, even from one long chain (randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis"). Each hash seed is reused for a
    few passes, because two passes with the same ordering collapse a star of any size.
    """
    label_mappings = []
    links, edge_count = _to_simple_edges(links)
    while edge_count > max_links:
        undirected = links.unionByName(reverse_edges(links))
        seed = lit(len(label_mappings) // PASSES_PER_ORDER)
        ranks = [
            struct(xxhash64(seed, endpoint), col(endpoint).alias("node"))
            for endpoint in undirected.columns
        ]
        labels = undirected.groupBy(col("source").alias("node")).agg(
            F.min(least(*ranks))["node"].alias("label")
        )
        label_mappings.append(labels)
        relabelled = _with_endpoint_labels(links, labels)
        links, edge_count = _to_simple_edges(
            relabelled.select("source_label", "target_label").toDF("source", "target")
        )
    return label_mappings, links


def resolve_final_labels(label_mappings: list[DataFrame]) -> DataFrame:
    """Compose the mappings to return the final `label` for each `node` in the first one."""

    def relabel(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = skew_join(earlier, later.toDF("label", "final"), "label", "left")
        return joined.select("node", coalesce("final", "label").alias("label"))

    # Work backwards from the last and smallest mapping, so the largest is joined only once.
    return reduce(relabel, reversed(label_mappings))


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Add each chain's terminal node as `end` and its distance as `hops`, both null if the chain enters a cycle.

    Sources must be unique. Uses pointer jumping, so every pass doubles the distance covered.
    If a pass resolves no chains, all remaining chains lead into cycles.
    """
    first_hops = links.withColumns(
        {"end": col("target"), "hops": lit(1).cast("bigint")}
    )
    chains = with_exists_flag(
        first_hops, links.select(col("source").alias("end")), "end", "going"
    )
    prev_active_count = None
    while True:
        chains, metrics = materialize_with_metrics(chains, going=count_if("going"))
        if metrics["going"] in (0, prev_active_count):
            resolved_cols = {
                name: when(~col("going"), col(name)) for name in ("end", "hops")
            }
            return chains.withColumns(resolved_cols).select(
                "source", "target", "end", "hops"
            )
        prev_active_count = metrics["going"]
        successors = chains.select(
            col("source").alias("end"), struct("end", "hops", "going").alias("onward")
        )
        extended_chains = skew_join(chains.filter("going"), successors, "end").select(
            "source",
            "target",
            "onward.end",
            "onward.going",
            (col("hops") + col("onward.hops")).alias("hops"),
        )
        chains = chains.filter(~col("going")).unionByName(extended_chains)


def _with_endpoint_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `source_label` and `target_label` from a `node` to `label` mapping."""
    for endpoint in ("source", "target"):
        links = skew_join(links, labels.toDF(endpoint, f"{endpoint}_label"), endpoint)
    return links


def _to_simple_edges(links: DataFrame) -> MaterializedResult:
    """Drop self-loops and deduplicate edges, ignoring direction."""
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    return materialize_with_count(
        links.filter(col("source") != col("target")).select(*endpoints).distinct()
    )


def _prune_dead_ends(links: DataFrame) -> MaterializedResult:
    """Repeatedly remove nodes with zero in-degree or out-degree, until only cycles and paths between them remain."""
    remaining, edge_count = materialize_with_count(_filter_interior_edges(links, links))
    prev_edge_count, uses_shortcuts = None, False
    for iteration in itertools.count(1):
        if edge_count in (0, prev_edge_count):
            break
        # A node is on a cycle in the two-hop graph if and only if it is on one in the original graph.
        shortcuts = (
            build_two_hop_edges(remaining, {})
            if iteration > SINGLE_STEP_PASSES
            else None
        )
        if shortcuts is None:
            prev_edge_count = edge_count
        else:
            remaining = shortcuts
            prev_edge_count = shortcuts.count()
            uses_shortcuts = True
        remaining, edge_count = materialize_with_count(
            _filter_interior_edges(remaining, remaining)
        )
    return (
        materialize_with_count(_filter_interior_edges(links, remaining))
        if uses_shortcuts
        else MaterializedResult(remaining, edge_count)
    )


def _filter_interior_edges(links: DataFrame, graph: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints each have both incoming and outgoing edges in `graph`."""
    endpoints = graph.select(
        posexplode(array("source", "target")).alias("side", "node")
    )
    interior = (
        endpoints.groupBy("node")
        .agg((F.min("side") < F.max("side")).alias("inner"))
        .filter("inner")
        .select("node")
    )
    return semi_join(
        semi_join(links, interior.toDF("source"), "source"),
        interior.toDF("target"),
        "target",
    )


def _label_min_reachable(links: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node it can reach, including itself. Every node must have an outgoing edge."""
    labels = links.groupBy(col("source").alias("node")).agg(
        F.min(least("source", "target")).alias("label")
    )
    for iteration in itertools.count(1):
        propagated = skew_join(links, labels.toDF("target", "label"), "target").select(
            "source", "label", lit(None)
        )
        updated = (
            labels.withColumn("before", col("label"))
            .union(propagated)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("before").alias("before"))
        )
        updated, metrics = materialize_with_metrics(
            updated, changes=count_if(col("label") < col("before"))
        )
        labels = updated.drop("before")
        if not metrics["changes"]:
            return labels
        shortcuts = (
            build_two_hop_edges(links, {}) if iteration > SINGLE_STEP_PASSES else None
        )
        links = links if shortcuts is None else shortcuts
