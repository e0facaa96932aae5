"""Weighted source mixing with capped water-filling, using only DataFrame operations.

A word budget is allocated to sources in proportion to their weights. Each source is capped at a maximum
number of epochs, and any excess is redistributed to the others by weight. Every document is then emitted
once per full epoch of its source, and a seeded sample of documents covers the fractional epoch.

A null source is treated like any other. Sources with no words get no allocation, and empty input yields an
empty mixture. IDs may be null or duplicated: every row counts, and identical rows are sampled equally often.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from planwright.llm.storage import MaterializedFrame
from planwright.operators.joins import skew_join
from planwright.operators.ordered import OrderedGroups

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Return a transform that looks up weights by source name."""
    lookup = create_map(
        *[
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(lookup[col("source")], lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Return a transform that assigns weights round-robin to sources in code-point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged_df = sources.withColumn("unnamed", isnull("source"))
        ranked_df = OrderedGroups(flagged_df, [], ["unnamed", "source"]).with_numbers(
            flagged_df, "place", start=0
        )
        weight = lit([float(weight) for weight in weights])[col("place") % len(weights)]
        return ranked_df.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a `target` word count to a DataFrame of `source`, `source_size` and `weight`.

    Sources saturate in order of their cap-to-weight ratio. Capping each in turn and redistributing the
    remaining budget raises the water level (words per unit of weight) while the next source exceeds its
    cap, and lowers it afterwards. Redistribution therefore converges at the maximum level. If the caps sum
    to less than the budget, every source gets its cap. Sources with non-positive weights get a target of 0.
    """
    cap = col("source_size") * float(max_epochs)
    weight = greatest("weight", lit(0.0))
    active_sources = MaterializedFrame(
        sources.filter(weight > 0).withColumn("full_at", cap / weight), weight=weight
    )
    by_saturation = OrderedGroups(
        active_sources.rows, [], ["full_at", "source"], active_sources.size
    )
    cumulative_df = by_saturation.with_totals_before(
        active_sources.rows, capped_words=cap, capped_weight=weight
    )
    candidate_level = try_divide(
        budget - col("capped_words"),
        active_sources.totals["weight"] - col("capped_weight"),
    )
    water_level = cumulative_df.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, weight * water_level))


class DataMixture:
    """A sampling plan for `docs`, weighted by their `source`. The budget is `budget_ratio` times their word count."""

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget_ratio: float = 1.0,
        max_epochs: float = 3.0,
        seed: int = 0,
    ):
        self._docs = docs
        self._draw = xxhash64(lit(seed), "doc_id", "text").alias("draw")
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "bigint"
        )
        doc_sizes = MaterializedFrame(
            docs.select("doc_id", "source", word_count.alias("size"), self._draw),
            words="size",
        )
        self._sizes = doc_sizes.rows
        sources = MaterializedFrame(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        ).rows
        targets = allocate_source_targets(
            MaterializedFrame(weights(sources)).rows,
            float(budget_ratio * doc_sizes.totals["words"]),
            max_epochs,
        )
        self._quotas = MaterializedFrame(self._with_epochs(targets)).rows

    def plan(self) -> DataFrame:
        """Return each document's `size`, `copies` and total words `taken`, with its source's size and `target`."""
        joined_df = skew_join(
            self._sizes.select("*", _null_safe_source_key()), self._quotas, "source_key"
        )
        return joined_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_num_copies() * col("size")).alias("taken"),
            "source",
            _num_copies().alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row emitted unchanged once per planned copy."""
        keyed_df = self._docs.select(
            struct("*").alias("row"), _null_safe_source_key(), self._draw
        )
        sampled_df = skew_join(keyed_df, self._quotas, "source_key").filter(
            _num_copies() > 0
        )
        return sampled_df.select(
            "row", explode(sequence(lit(1), _num_copies()))
        ).select("row.*")

    def _with_epochs(self, targets: DataFrame) -> DataFrame:
        """Compute each source's full `epochs` and `last_draw`, the inclusive hash cutoff for its fractional epoch.

        Documents are added to the fractional epoch in sampling hash (`draw`) order as long as that moves the
        source closer to its target, so the total is off by at most half a document.
        """
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        quotas = targets.select(
            _null_safe_source_key(), "source_size", "target", epochs.alias("epochs")
        )
        sizes_by_hash = MaterializedFrame(
            self._sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
        )
        sampling_order = OrderedGroups(
            sizes_by_hash.rows, ["source"], ["draw"], sizes_by_hash.size
        )
        cumulative_df = sampling_order.with_totals_before(
            sizes_by_hash.rows, ahead=col("size")
        ).select("*", _null_safe_source_key())
        cutoffs = (
            skew_join(cumulative_df, quotas, "source_key")
            .filter(
                col("ahead") + col("size") / 2
                < col("target") - col("epochs") * col("source_size")
            )
            .groupBy("source_key")
            .agg(F.max("draw").alias("last_draw"))
        )
        return quotas.join(cutoffs, "source_key", "left")


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("source_key")


def _num_copies() -> Column:
    return col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
