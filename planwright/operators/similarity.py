"""Duplicate detection and similarity joins for sets stored as distinct (`owner`, `member`) rows.

Sets are never collected into arrays. Each is summarised by a 128-bit fingerprint, the XOR of its
member hashes, which can be computed with a regular aggregation and updated incrementally to remove
a member.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from planwright.operators.joins import semi_join, skew_join
from planwright.operators.ordered import OrderedGroups
from planwright.sources.scratch import materialize, materialize_with_count

HASH_HALVES = ("high", "low")
FINGERPRINT_COLUMNS = ("size", *HASH_HALVES)
OWNERS_PER_BLOCK = 1024


def fingerprint_sets(members: DataFrame) -> DataFrame:
    """Compute the `FINGERPRINT_COLUMNS` of each `owner`'s set."""
    hash_aggs = [bit_xor(_member_hash(half)).alias(half) for half in HASH_HALVES]
    return members.groupBy("owner").agg(count("*").alias("size"), *hash_aggs)


def equal_sets(members: DataFrame, min_size: int = 1) -> DataFrame:
    """Return each `owner`'s fingerprint, with the count (`copies`) and minimum (`leader`) of the owners sharing it."""
    fingerprints = fingerprint_sets(members).filter(col("size") >= min_size)
    leaders = fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("owner").alias("leader"), count("*").alias("copies")
    )
    return skew_join(fingerprints, leaders, FINGERPRINT_COLUMNS)


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all owner pairs `a` < `b` with Jaccard `similarity` >= `threshold`, and their `shared` member count.

    Identical sets are deduplicated before matching, so duplicates add output rows but no search cost.
    `members` is read more than once.
    """
    if not 0 < threshold < 1:
        raise ValueError(
            "The threshold must lie between 0 and 1; use equal_sets for 1."
        )
    min_similarity = Fraction(str(threshold))
    # Up to this size, a set can have at most one member that a similar set lacks.
    max_small_size = math.ceil(2 / (1 - min_similarity)) - 1

    sets = materialize(equal_sets(members, min_size))
    leaders = sets.filter(col("owner") == col("leader"))
    leader_members = materialize(
        skew_join(members, leaders.select("owner", *FINGERPRINT_COLUMNS), "owner")
    )
    self_pairs = leaders.filter(col("copies") > 1).select(
        "leader", "size", "leader", "size", "size"
    )
    pairs = (
        _match_by_deletion(leader_members, min_similarity, max_small_size)
        .union(_match_by_prefix_filter(leader_members, min_similarity, max_small_size))
        .union(self_pairs)
    )
    similarity = col("shared") / (col("a_size") + col("b_size") - col("shared"))
    return _expand_duplicate_sets(
        pairs.select("a", "b", "shared", similarity.alias("similarity")), sets
    )


def _member_hash(half: str) -> Column:
    return xxhash64(lit(half), "member")


def _meets_threshold(
    overlap: Column, union_size: Column, min_similarity: Fraction
) -> Column:
    return overlap * min_similarity.denominator >= union_size * min_similarity.numerator


def _match_by_deletion(
    members: DataFrame, min_similarity: Fraction, max_small_size: int
) -> DataFrame:
    """Find similar small sets whose fingerprints match after deleting one member from either or both.

    The join produces only true matches, regardless of member frequency.
    """
    members = members.filter(col("size") <= max_small_size)
    join_keys = ["shared", *HASH_HALVES]
    overlap = col("shared")
    full_sets = members.select(
        "owner", "size", col("size").alias("shared"), *HASH_HALVES
    ).distinct()
    deletion_variants = members.select(
        "owner",
        "size",
        (col("size") - 1).alias("shared"),
        *[col(half).bitwiseXOR(_member_hash(half)).alias(half) for half in HASH_HALVES],
    ).filter(_meets_threshold(overlap, overlap + 1, min_similarity))
    candidates = full_sets.unionByName(
        deletion_variants.filter(_meets_threshold(overlap, overlap + 2, min_similarity))
    )
    return (
        skew_join(
            deletion_variants.toDF("a", "a_size", *join_keys),
            candidates.toDF("b", "b_size", *join_keys),
            join_keys,
        )
        .filter(_is_canonical_pair())
        .select("a", "a_size", "b", "b_size", "shared")
    )


def _match_by_prefix_filter(
    members: DataFrame, min_similarity: Fraction, max_small_size: int
) -> DataFrame:
    """Find similar pairs involving a large set by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).

    With members sorted by ascending frequency, similar sets must have overlapping prefixes. Joining only
    the prefixes keeps frequent members from generating candidates. Each candidate is then verified exactly.
    """
    members = members.filter(
        col("size") >= math.ceil(min_similarity * (max_small_size + 1))
    ).select("owner", "size", "member")
    frequencies = members.groupBy("member").agg(count("*").alias("frequency"))
    members_with_freq, row_count = materialize_with_count(
        skew_join(members, frequencies, "member")
    )
    ranked = OrderedGroups(
        members_with_freq, ["owner"], ["frequency", "member"], row_count
    ).with_numbers(members_with_freq, "rarer", start=0)
    prefixes = ranked.select(
        "member", "owner", "size", (col("size") - col("rarer")).alias("rest")
    ).filter(_meets_threshold(col("rest"), col("size"), min_similarity))

    def is_similar(overlap: Column) -> Column:
        return _meets_threshold(
            overlap, col("a_size") + col("b_size") - overlap, min_similarity
        )

    large_set_prefixes = prefixes.filter(col("size") > max_small_size).toDF(
        "member", "a", "a_size", "a_rest"
    )
    candidates = (
        skew_join(
            large_set_prefixes,
            prefixes.toDF("member", "b", "b_size", "b_rest"),
            "member",
        )
        .filter(_is_canonical_pair() & is_similar(least("a_rest", "b_rest")))
        .select("a", "a_size", "b", "b_size")
        .distinct()
    )
    memberships = members_with_freq.select("owner", "member")
    a_members = skew_join(candidates, memberships.toDF("a", "member"), "a")
    shared_members = semi_join(
        a_members, memberships.toDF("b", "member"), ["b", "member"]
    )
    return (
        shared_members.groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .filter(is_similar(col("shared")))
    )


def _is_canonical_pair() -> Column:
    """Return a predicate that deduplicates symmetric pairs: larger set first, with ties broken by owner."""
    return (col("a_size") > col("b_size")) | (
        (col("a_size") == col("b_size")) & (col("a") < col("b"))
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand leader pairs into owner pairs, salting the join to spread heavily duplicated sets across tasks."""
    owners = sets.select(
        "owner", "leader", ceil(col("copies") / OWNERS_PER_BLOCK).alias("blocks")
    )
    blocks = owners.filter(col("owner") == col("leader")).select(
        col("leader").alias("b"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
    )
    a_owners = owners.select(col("leader").alias("a"), col("owner").alias("first"))
    b_owners = owners.select(
        col("leader").alias("b"),
        pmod(xxhash64("owner"), "blocks").alias("block"),
        col("owner").alias("second"),
    )
    return (
        skew_join(
            skew_join(skew_join(pairs, a_owners, "a"), blocks, "b"),
            b_owners,
            ["b", "block"],
        )
        .filter((col("a") != col("b")) | (col("first") < col("second")))
        .select(
            least("first", "second").alias("a"),
            greatest("first", "second").alias("b"),
            "shared",
            "similarity",
        )
    )
