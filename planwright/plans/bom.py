"""The bill of materials (BOM) as a directed graph with an edge from each product to its materials.

Most edges end at a raw material, which is a leaf node. The iterative traversals exclude those and run
over the much smaller set of product-to-product edges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    max_by,
    when,
)

from planwright.functions.dates import to_date_or_default, week_start
from planwright.functions.numbers import null_to_zero, total
from planwright.operators.graphs import label_connected_components, find_cycle_edges
from planwright.operators.joins import semi_join, anti_join, skew_join, with_exists_flag
from planwright.operators.paths import (
    LONGEST,
    SHORTEST,
    SUM_OF_PRODUCTS,
    extend,
    traverse_paths,
    reverse_edges,
)
from planwright.operators.similarity import equal_sets, find_similar_sets
from planwright.plans.recipes import RECIPE_KEY, normalize_bom_entries
from planwright.session import run_in_parallel
from planwright.sources.scratch import materialize

EDGE_COLUMNS = ["source", "target"]


def get_current_bom(bom: DataFrame) -> DataFrame:
    """Return the latest entry and the entry count for each (product, material) pair."""
    return (
        normalize_bom_entries(bom)
        .filter(isnotnull("product_code") & isnotnull("material_code"))
        .groupBy(RECIPE_KEY)
        .agg(
            max_by("material_qty", "src_seq").alias("material_qty"),
            F.max("src_seq").alias("src_seq"),
            count("*").alias("entry_count"),
        )
    )


class ProductStructure:
    """Multi-level queries over a BOM. Edges and cycles are computed once and reused across queries.

    Quantities and times are undefined on a cycle, so their calculations exclude cyclic edges.
    """

    def __init__(self, bom: DataFrame):
        edges = (
            get_current_bom(bom)
            .select(*RECIPE_KEY, null_to_zero("material_qty"))
            .toDF(*EDGE_COLUMNS, "qty")
        )
        products = edges.select(col("source").alias("target"))
        self._links = materialize(
            with_exists_flag(edges, products, "target", "to_product")
        )
        self._to_products = self._links.filter(col("to_product")).select(
            *EDGE_COLUMNS, "qty"
        )
        self._to_raw = self._links.filter(~col("to_product")).select(
            *EDGE_COLUMNS, "qty"
        )

    @cached_property
    def _cyclic(self) -> DataFrame:
        return find_cycle_edges(self._to_products)

    @cached_property
    def _cycle_members(self) -> DataFrame:
        return self._cyclic.select(
            col("source").alias("code"), col("group").alias("cycle_id")
        ).distinct()

    @cached_property
    def _acyclic(self) -> DataFrame:
        """The product-to-product edges that are not part of any cycle."""
        return materialize(
            self._to_products.join(self._cyclic, EDGE_COLUMNS, "left_anti")
        )

    def usage(self) -> DataFrame:
        """Return the acyclic edges, with the `qty` of `target` used directly per unit of `source`."""
        return self._acyclic.unionByName(self._to_raw)

    def cycles(self) -> DataFrame:
        """Return every code on a cycle, with the minimum code and size of its strongly connected component."""
        cycle_sizes = self._cycle_members.groupBy("cycle_id").agg(
            count("*").alias("cycle_size")
        )
        return skew_join(self._cycle_members, cycle_sizes, "cycle_id").select(
            "code", "cycle_id", "cycle_size"
        )

    def explosion(self) -> DataFrame:
        """Explode the BOM into raw material per product unit, summed over all paths, with path counts and depths."""
        measures = {
            "qty": SUM_OF_PRODUCTS,
            "paths": SUM_OF_PRODUCTS,
            "min_depth": SHORTEST,
            "max_depth": LONGEST,
        }
        edge_weights = {
            "paths": lit(1).cast("bigint"),
            "min_depth": lit(1),
            "max_depth": lit(1),
        }
        # A product whose outgoing edges are all cyclic is treated as a raw material.
        non_leaf_nodes = (
            self._acyclic.union(self._to_raw)
            .select(col("source").alias("target"))
            .distinct()
        )
        leaf_edges = self._to_raw.unionByName(
            materialize(anti_join(self._acyclic, non_leaf_nodes, "target"))
        )
        # Traversing bottom-up from the raw materials generates only pairs that belong in the result.
        paths = traverse_paths(
            *[
                reverse_edges(edges).withColumns(edge_weights)
                for edges in (leaf_edges, self._acyclic)
            ],
            measures,
        )
        return paths.select("target", "source", *measures).toDF(
            "product_code",
            "material_code",
            "total_qty",
            "path_count",
            "min_depth",
            "max_depth",
        )

    def requirements(self, backlog: DataFrame) -> DataFrame:
        """Compute the gross requirement of every code by propagating backlog demand down one level at a time.

        Demand is aggregated per code at each level, which avoids generating (product, material) pairs.
        """
        measures = {"qty": SUM_OF_PRODUCTS, "level": LONGEST}
        direct_demand = self._alongside_cycles(
            backlog.filter(isnotnull("product_code"))
            .groupBy(
                lit("backlog").alias("source"), col("product_code").alias("target")
            )
            .agg(F.sum("pending_qty").alias("qty"), lit(0).alias("level"))
        )
        product_edges, raw_edges = (
            edges.withColumn("level", lit(1)) for edges in (self._acyclic, self._to_raw)
        )
        dependent_demand = extend(
            traverse_paths(direct_demand, product_edges, measures),
            product_edges.union(raw_edges),
            measures,
        )
        return (
            direct_demand.withColumnRenamed("qty", "ordered")
            .unionByName(dependent_demand, allowMissingColumns=True)
            .groupBy(col("target").alias("code"))
            .agg(
                total("ordered").alias("direct_qty"),
                total("qty").alias("dependent_qty"),
                (total("ordered") + total("qty")).alias("gross_qty"),
                F.max("level").alias("planning_level"),
            )
        )

    def weekly_purchases(self, backlog: DataFrame) -> DataFrame:
        """Compute backlog demand for each raw material (one with no BOM of its own) by order due week.

        The due week is propagated with the demand, so sub-assembly materials fall in their order's week.
        Raw materials that are ordered directly are included.
        """
        measures = {"qty": SUM_OF_PRODUCTS}
        weekly_demand = self._alongside_cycles(
            backlog.groupBy(
                week_start(to_date_or_default("due_ts")).alias("source"),
                col("product_code").alias("target"),
            )
            .agg(F.sum("pending_qty").alias("qty"))
            .dropna()
        )
        resale_demand = anti_join(
            weekly_demand,
            self._links.select(col("source").alias("target")).distinct(),
            "target",
        )
        dependent_demand = extend(
            traverse_paths(weekly_demand, self._acyclic, measures),
            self._to_raw,
            measures,
        )
        total_demand = (
            dependent_demand.unionByName(resale_demand)
            .groupBy(EDGE_COLUMNS)
            .agg(F.sum("qty").alias("qty"))
        )
        # Window partitions stay small: each material has one row per week.
        cumulative_qty = F.sum("qty").over(
            Window.partitionBy("target").orderBy("source")
        )
        return total_demand.select("target", "source", "qty", cumulative_qty).toDF(
            "material_code", "due_week", "required_qty", "cumulative_qty"
        )

    def critical_paths(self, steps: DataFrame) -> DataFrame:
        """Compute seconds per unit of each product: its own routing time plus its slowest sub-assembly chain."""
        routings = (
            steps.filter(isnotnull("product_code"))
            .select("product_code", "process_code", "run_time")
            .distinct()
        )
        contributions = routings.select(
            "product_code", greatest("run_time", lit(0)), lit(0)
        ).union(
            self._links.select("source", lit(0.0), (~col("to_product")).cast("int"))
        )
        node_weights = self._alongside_cycles(
            contributions.toDF("target", "seconds", "depth")
            .groupBy("target")
            .agg(F.sum("seconds").alias("seconds"), F.max("depth").alias("depth"))
        )
        # A material with no BOM of its own still adds time if it has a routing.
        timed_edges = self._acyclic.unionByName(
            semi_join(self._to_raw, node_weights, "target")
        )
        reversed_edges = skew_join(
            reverse_edges(timed_edges),
            node_weights.withColumn("depth", lit(1)),
            "target",
        )
        measures = {"seconds": LONGEST, "depth": LONGEST}
        longest_paths = traverse_paths(
            node_weights.withColumn("source", lit("any")),
            materialize(reversed_edges),
            measures,
        )
        return (
            node_weights.select("target", col("seconds").alias("own_seconds"))
            .join(longest_paths.drop("source"), "target")
            .toDF("product_code", "own_seconds", "path_seconds", "bom_depth")
        )

    def where_used(self, backlog: DataFrame) -> DataFrame:
        """For each material, count the other codes that use it at any depth, and their open lines and orders.

        Codes in a cycle all use each other, so they are collapsed into one node (`unit`) and counted without
        enumerating pairs. Each code's contribution to its own unit is subtracted at the end.
        """
        line_counts = backlog.groupBy(
            col("product_code").alias("code"), "order_no"
        ).agg(count("*").alias("lines"))
        products = self._links.select(
            col("source").alias("code"), lit(1).alias("users")
        ).distinct()
        contributions = self._alongside_cycles(
            line_counts.unionByName(products, allowMissingColumns=True)
        )
        usage_counts = materialize(
            self._exposure(self._with_unit(contributions, "code", "user"))
        )

        count_cols = ("users", "lines", "orders")
        unit_counts = usage_counts.groupBy("unit").agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
        own_counts = (
            semi_join(contributions, self._cycle_members, "code")
            .unionByName(
                usage_counts.select("code", "orders"), allowMissingColumns=True
            )
            .groupBy("code")
            .agg(*[F.sum(name).alias(f"own_{name}") for name in count_cols])
        )
        materials = self._links.groupBy(col("target").alias("code")).agg(
            count_if(col("source") != col("target")).alias("direct_users")
        )
        return (
            skew_join(
                self._with_unit(
                    materials.join(own_counts, "code", "left"), "code", "unit"
                ),
                unit_counts,
                "unit",
            )
            .select(
                "code",
                "direct_users",
                *[
                    null_to_zero(name) - null_to_zero(f"own_{name}")
                    for name in count_cols
                ],
            )
            .toDF(
                "material_code",
                "direct_users",
                "all_users",
                "open_lines",
                "open_orders",
            )
        )

    def families(self) -> DataFrame:
        """Label each product with the minimum code and size of its connected component in the sub-assembly graph."""
        products = self._links.select(col("source").alias("node")).distinct()
        labelled = materialize(label_connected_components(products, self._to_products))
        families = labelled.groupBy("label").agg(
            F.min("node").alias("family_id"), count("*").alias("family_size")
        )
        return (
            skew_join(labelled, families, "label")
            .drop("label")
            .withColumnRenamed("node", "product_code")
        )

    def _alongside_cycles(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in parallel with cycle detection, whose small iterations leave most of the cluster idle."""
        materialized, _ = run_in_parallel(
            df.sparkSession, lambda: materialize(df), lambda: self._cyclic
        )
        return materialized

    def _with_unit(self, df: DataFrame, code_col: str, unit_col: str) -> DataFrame:
        """Add `unit_col`, holding the cycle ID for a code on a cycle and the code itself otherwise."""
        joined = skew_join(
            df,
            self._cycle_members.withColumnRenamed("code", code_col),
            code_col,
            "left",
        )
        return joined.withColumn(unit_col, coalesce("cycle_id", code_col)).drop(
            "cycle_id"
        )

    def _exposure(self, contributions: DataFrame) -> DataFrame:
        """Count each unit's ancestor codes, lines and orders. Orders for only one of its own codes are keyed by `code`."""
        edges = self._with_unit(
            self._with_unit(self._links, "source", "source"), "target", "target"
        )
        reversed_edges = materialize(
            reverse_edges(edges).select(*EDGE_COLUMNS, "to_product").distinct()
        )
        # A collapsed cycle has a self-loop. It starts a path, making the unit its own ancestor, but never extends one.
        cross_unit_edges = reversed_edges.filter(
            col("to_product") & (col("source") != col("target"))
        )
        ancestors = traverse_paths(reversed_edges, cross_unit_edges, {}).toDF(
            "unit", "user"
        )

        sum_exprs = [F.sum("users").alias("users"), F.sum("lines").alias("lines")]
        unit_totals = (
            skew_join(contributions.groupBy("user").agg(*sum_exprs), ancestors, "user")
            .groupBy("unit")
            .agg(*sum_exprs)
        )

        # Only orders need deduplicating, because one order can reach a unit through several of its products.
        unique_code = when(
            (count("code") == count("*")) & (F.min("code") == F.max("code")),
            F.min("code"),
        )
        per_order = (
            contributions.filter(isnotnull("order_no"))
            .groupBy("user", "order_no")
            .agg(unique_code.alias("code"))
        )
        order_counts = (
            skew_join(per_order, ancestors, "user")
            .withColumn("code", when(col("user") == col("unit"), col("code")))
            .groupBy("unit", "order_no")
            .agg(unique_code.alias("code"))
            .groupBy("unit", "code")
            .agg(count("*").alias("orders"))
        )
        return unit_totals.unionByName(order_counts, allowMissingColumns=True)


def find_similar_products(
    bom: DataFrame, threshold: float = 0.8, min_materials: int = 3
) -> DataFrame:
    """Return product pairs whose material sets have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(
        materialize(_get_material_sets(bom)), threshold, min_materials
    )
    return pairs.toDF("product_a", "product_b", "shared_materials", "similarity")


def find_identical_products(bom: DataFrame) -> DataFrame:
    """Return one row per product with the same material set as another, using the minimum code as the group ID."""
    duplicate_sets = equal_sets(_get_material_sets(bom)).filter(col("copies") > 1)
    return duplicate_sets.select("owner", "leader", "copies", "size").toDF(
        "product_code", "group_id", "group_size", "materials"
    )


def _get_material_sets(bom: DataFrame) -> DataFrame:
    return get_current_bom(bom).select(RECIPE_KEY).toDF("owner", "member")
