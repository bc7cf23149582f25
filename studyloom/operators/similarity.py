"""A Jaccard similarity join whose cost scales with the sets rather than with all pairs of sets.

MinHash banding (Broder, 1997) generates candidate pairs in the same way for sets of any size, and
each candidate is then verified exactly. Identical sets are compared once, through a representative,
and always match each other. No set is ever collected into a single row.
"""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.runtime import settings
from studyloom.runtime.joins import Measured, lookup, measure
from studyloom.runtime.lineage import pin
from studyloom.runtime.skew import repartition_for_parallelism

# False negative rate for a pair exactly at the threshold. It drops steeply above the threshold.
MISS_RATE = 1e-4

# Use the longest band on which a pair at the threshold collides with at least this probability.
_BAND_HIT_RATE = 0.25
_MAX_BAND_LENGTH = 16

_SUMMARY_COLUMNS = ("owner", "size", "parity")


def _summarize_sets(members: DataFrame) -> DataFrame:
    """Compute the `size` and two digests of each set.

    `fingerprint` is a 128-bit hash that identifies equal sets. `parity` has one bit flipped per
    item, so the Hamming distance of two parities is a lower bound on the number of differing items.
    """
    hash_halves = (F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (0, 1))
    parity_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.hash(F.lit(2), "item")
    )
    return members.groupBy("owner").agg(
        F.count("*").alias("size"),
        F.struct(*hash_halves).alias("fingerprint"),
        F.bit_xor(parity_bit).alias("parity"),
    )


def _choose_band_params(threshold: Fraction) -> tuple[int, int]:
    """Return the number of bands and the number of MinHash values per band."""
    lengths = range(1, _MAX_BAND_LENGTH + 1)
    band_length = max((n for n in lengths if threshold**n >= _BAND_HIT_RATE), default=1)
    return (
        ceil(log(MISS_RATE) / log(max(MISS_RATE, 1 - threshold**band_length))),
        band_length,
    )


def compute_signatures(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute a MinHash `signature` per set and band. More similar sets collide more often."""
    n_bands, band_length = _choose_band_params(threshold)
    hashed = items.select(*_SUMMARY_COLUMNS, F.xxhash64("item").alias("hash"))
    # Partition by set, salting large sets, so bands are partially aggregated before the shuffle.
    n_salts = F.ceil(F.col("size") / settings.get_max_task_rows(items.sparkSession))
    min_hashes = (
        F.min(F.xxhash64("hash", F.col("band") * band_length + n))
        for n in range(band_length)
    )
    return (
        repartition_for_parallelism(hashed, "owner", F.pmod("hash", n_salts))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .groupBy(*_SUMMARY_COLUMNS, "band")
        .agg(F.xxhash64(*min_hashes).alias("signature"))
        .drop("band")
    )


def _suffix_columns(suffix: str, *names: str) -> list[Column]:
    return [F.col(name).alias(f"{name}_{suffix}") for name in names]


def _find_similar_distinct_sets(items: Measured, threshold: Fraction) -> DataFrame:
    """Find similar pairs among distinct sets, given one row per set and item."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    signatures = pin(compute_signatures(items.frame, threshold))
    shared_signatures = (
        signatures.groupBy("signature").count().where("count > 1").drop("count")
    )
    collisions = measure(
        lookup(
            signatures,
            shared_signatures,
            ["signature"],
            spread_by=["owner"],
            how="left_semi",
        )
    )
    colliding_pairs = lookup(
        repartition_for_parallelism(collisions.frame, "owner").select(
            "signature", *_suffix_columns("a", *_SUMMARY_COLUMNS)
        ),
        collisions.select("signature", *_suffix_columns("b", *_SUMMARY_COLUMNS)),
        ["signature"],
        spread_by=["owner_a"],
    )
    total_size = F.col("size_a") + F.col("size_b")
    min_distance = F.greatest(
        F.abs(F.col("size_a") - F.col("size_b")),
        F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))),
    )
    could_match = min_distance * (denominator + numerator) <= total_size * (
        denominator - numerator
    )
    pair_columns = ["owner_a", "owner_b", "size_a", "size_b"]
    candidates = colliding_pairs.where(
        (F.col("owner_a") < F.col("owner_b")) & could_match
    )
    candidates = candidates.select(*pair_columns).distinct()

    items_a = items.frame.select("item", *_suffix_columns("a", "owner"))
    probes = lookup(items_a, candidates, ["owner_a"], spread_by=["item"])
    items_b = items.select("item", *_suffix_columns("b", "owner"))
    shared_items = lookup(
        probes, items_b, ["owner_b", "item"], spread_by=["owner_a"], how="left_semi"
    )
    pair_counts = shared_items.groupBy(*pair_columns).agg(
        F.count("*").alias("n_shared")
    )
    pair_counts = pair_counts.withColumn("n_either", total_size - F.col("n_shared"))
    similar_pairs = pair_counts.where(
        F.col("n_shared") * denominator >= F.col("n_either") * numerator
    )
    return similar_pairs.drop("size_a", "size_b")


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find pairs of sets with at least `min_size` items each and Jaccard similarity >= `threshold`.

    `members` has `owner` and `item` columns and may contain duplicates. The result has `owner_a` <
    `owner_b`, with their exact `n_shared` and `similarity`. A pair of non-identical sets is missed
    with probability at most `MISS_RATE`; misses are deterministic across runs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1.")
    members = pin(members.select("owner", "item").distinct())
    summaries = pin(_summarize_sets(members).where(F.col("size") >= min_size))
    set_key = ["fingerprint", "size"]
    representatives = summaries.groupBy(*set_key).agg(F.min("owner").alias("leader"))
    sets = measure(
        lookup(summaries, representatives, set_key, spread_by=["owner"]).drop(
            "fingerprint"
        )
    )
    distinct_sets = sets.where(F.col("owner") == F.col("leader"))

    items = measure(
        lookup(
            members,
            distinct_sets.select(*_SUMMARY_COLUMNS),
            ["owner"],
            spread_by=["item"],
        )
    )
    self_pairs = distinct_sets.frame.select("owner", "owner", "size", "size")
    pairs = _find_similar_distinct_sets(items, threshold).union(self_pairs)
    pairs = pairs.toDF("leader_a", "leader_b", "n_shared", "n_either")

    # Fan-out is bounded: every row these two joins add is a result pair or its reverse.
    owners_a, owners_b = (
        sets.select(*_suffix_columns(side, "leader", "owner")) for side in "ab"
    )
    pairs = lookup(owners_a.frame, pairs, ["leader_a"], spread_by=["owner_a"])
    pairs = lookup(
        repartition_for_parallelism(pairs, "owner_a"),
        owners_b,
        ["leader_b"],
        spread_by=["owner_a"],
    )
    a, b = F.col("owner_a"), F.col("owner_b")
    return pairs.where((F.col("leader_a") != F.col("leader_b")) | (a < b)).select(
        F.least(a, b).alias("owner_a"),
        F.greatest(a, b).alias("owner_b"),
        "n_shared",
        (F.col("n_shared") / F.col("n_either")).alias("similarity"),
    )
