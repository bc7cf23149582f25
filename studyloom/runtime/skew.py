"""Hot key detection and repartitioning for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.runtime import settings

# Caps the number of hot keys. A key beyond the cap holds under 0.01% of the total weight;
# it is still fully processed, just not split.
MAX_HOT_KEYS = 10_000


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the key columns. A collision only causes an unneeded split."""
    return F.xxhash64(*keys)


def key_weights(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return `key_hash` and `weight` per key: its row count, or the sum of the `weight` column."""
    total = F.count("*") if weight is None else F.sum(weight)
    return rows.groupBy(key_hash(keys).alias("key_hash")).agg(total.alias("weight"))


def filter_hot_key_weights(weights: DataFrame) -> DataFrame:
    """Return the `key_weights` rows above the per-task limit, capped at the top `MAX_HOT_KEYS`."""
    hot_keys = weights.where(
        F.col("weight") > settings.get_max_task_rows(weights.sparkSession)
    )
    return hot_keys.orderBy(F.desc("weight"), "key_hash").limit(MAX_HOT_KEYS)


def collect_hot_keys(weights: DataFrame) -> list[int]:
    """Collect the `key_hash` values of the keys selected by `filter_hot_key_weights`."""
    return [row.key_hash for row in filter_hot_key_weights(weights).collect()]


def repartition_for_parallelism(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition across all cores for an expensive step with a small input.

    Adaptive query execution sizes tasks by input size and would run such a step in a single task.
    """
    return rows.repartition(settings.get_parallelism(rows.sparkSession), *columns)


def repartition_by_row_count(
    rows: DataFrame, n_rows: int, *columns: Column | str
) -> DataFrame:
    """Repartition about `n_rows` rows into partitions of bounded size for a sort or aggregation.

    Adaptive query execution sizes tasks by compressed bytes, but narrow rows take many times that
    in memory.
    """
    return rows.repartition(
        settings.estimate_partition_count(rows.sparkSession, n_rows), *columns
    )
