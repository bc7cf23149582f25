"""Skew-aware equi-join for inputs where one file, study or sample may hold a third of all rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from threading import Lock, Thread
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from studyloom.runtime import settings
from studyloom.runtime.lineage import pin, pin_as_table
from studyloom.runtime.skew import (
    filter_hot_key_weights,
    key_hash,
    key_weights,
    repartition_for_parallelism,
)

# Memory overhead per field or array element, excluding its text.
_OVERHEAD_BYTES = 16

# If a key has more matches than this, repartition the rows before a broadcast join multiplies them.
_MAX_LOCAL_FAN_OUT = 256

_SALTS_PER_PARTITION = 8
_METRICS_TIMEOUT_SECONDS = 20

_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

# Per-session stack of config values saved by open contexts. The last to exit restores the original.
_SAVED_CONF_VALUES: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_CONF_LOCK = Lock()


def _estimate_row_bytes(schema: StructType) -> Column:
    terms = [f"{_OVERHEAD_BYTES * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, ArrayType, StructType)):
            terms.append(f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)")
        if isinstance(field.dataType, ArrayType):
            terms.append(
                f"{_OVERHEAD_BYTES}L * coalesce(array_size(`{field.name}`), 0)"
            )
    return F.expr(" + ".join(terms))


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with size statistics taken from its data rather than its plan.

    For a `narrowed` (projected or filtered) view, the size is an upper bound.
    """

    frame: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any]
    narrowed: bool = False

    def select(self, *columns: Column | str) -> "Measured":
        """Return a projected view. `columns` must not increase the row size."""
        return replace(self, frame=self.frame.select(*columns), narrowed=True)

    def where(self, condition: Column | str) -> "Measured":
        """Return a filtered view."""
        return replace(self, frame=self.frame.where(condition), narrowed=True)


def _get_observed_metrics(observation: Observation) -> dict[str, Any] | None:
    """Return the observed metrics, or None on timeout: a busy application can drop their events."""
    results = []
    thread = Thread(target=lambda: results.append(observation.get), daemon=True)
    thread.start()
    thread.join(_METRICS_TIMEOUT_SECONDS)
    return results[0] if results else None


def measure(
    table: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = pin,
    **metrics: Column,
) -> Measured:
    """Materialize `table`, collecting its size and any additional `metrics` in the same pass."""
    aggs = {
        "n_rows": F.count("*"),
        "n_bytes": F.sum(_estimate_row_bytes(table.schema)),
        **metrics,
    }
    observation = Observation()
    agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
    frame = materialize(table.observe(observation, *agg_exprs))
    stats = _get_observed_metrics(observation) or frame.agg(*agg_exprs).first().asDict()
    return Measured(frame, stats.pop("n_rows"), stats.pop("n_bytes") or 0, stats)


def approx_max_fan_out(join_keys: Sequence[str]) -> Column:
    """Return an aggregate estimating the most frequent key's row count, a metric `lookup` uses."""
    most_frequent = F.call_function("approx_top_k", key_hash(join_keys), F.lit(1))
    return F.get(most_frequent, 0)["count"]


def lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    weights: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Join `rows` to `table` without shuffling all rows of a hot key to a single task.

    If its measured size is within the threshold, `table` is broadcast to avoid shuffling `rows`.
    Otherwise a shuffle join is used, with hot keys salted. `spread_by` names columns of `rows` that
    vary within a join key; they are hashed to form the salt, so task retries are deterministic.
    `how` is inner, left, left_semi or left_anti.

    Salting needs the `key_weights` of `rows`. Unless `weights` provides them cheaply, `rows` is
    materialized first, so that counting keys does not recompute its lineage.
    """
    threshold = settings.get_broadcast_threshold(rows.sparkSession)
    if isinstance(table, Measured) and table.narrowed and table.n_bytes > threshold > 0:
        table = table.frame
    if isinstance(table, DataFrame):
        table = measure(table, fan_out=approx_max_fan_out(on))
    if table.n_bytes > threshold:
        rows = rows if weights else pin_as_table(rows)
        salt_counts = _compute_salt_counts(
            weights() if weights else key_weights(rows, on), table.frame, on
        )
        return _salted_join(rows, table.frame, salt_counts, on, spread_by, how)
    if (table.metrics.get("fan_out") or 0) > _MAX_LOCAL_FAN_OUT:
        rows = repartition_for_parallelism(rows, *on, *spread_by)
    return rows.join(F.broadcast(table.frame), list(on), how)


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Allow inputs co-partitioned on a subset of the join keys to be joined without a shuffle."""
    with _CONF_LOCK:
        _SAVED_CONF_VALUES.setdefault(spark, []).append(
            spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF)
        )
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
    try:
        yield
    finally:
        with _CONF_LOCK:
            spark.conf.set(
                _REQUIRE_ALL_CLUSTER_KEYS_CONF, _SAVED_CONF_VALUES[spark].pop()
            )


def is_copartitioned_join_enabled(spark: SparkSession) -> bool:
    """Return whether the setting applied by `joining_in_place` is active in the session."""
    return spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF) == "false"


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union `frames` by column name, filling missing columns with null.

    Grouping the result can replace an outer join of the inputs, using a single shuffle with
    map-side partial aggregation.
    """
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def _compute_salt_counts(
    weights: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Compute the number of salts for each key whose join output is too large for one task."""
    spark = table.sparkSession
    left = weights.withColumnRenamed("weight", "n_rows")
    right = key_weights(table, on).withColumnRenamed("weight", "n_matches")
    n_output = F.col("n_rows").cast("double") * F.coalesce("n_matches", F.lit(1))
    hot_keys = filter_hot_key_weights(
        left.join(right, "key_hash", "left").withColumn("weight", n_output)
    )
    n_tasks = F.ceil(F.col("weight") / settings.get_max_task_rows(spark))
    # More salts would not improve the distribution, and each one replicates the key's matches.
    max_salts = F.lit(_SALTS_PER_PARTITION * settings.get_shuffle_partitions(spark))
    return pin(
        hot_keys.select(
            "key_hash", F.least(n_tasks, "n_rows", max_salts).alias("n_salts")
        )
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    salt_counts: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    # Safe to broadcast: at most MAX_HOT_KEYS rows with two numeric columns.
    salt_counts = F.broadcast(salt_counts)
    n_salts = F.coalesce("n_salts", F.lit(1))

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        joined = frame.withColumn("key_hash", key_hash(on)).join(
            salt_counts, "key_hash", "left"
        )
        return joined.select(*frame.columns, salt.alias("salt"))

    left = add_salt(rows, F.pmod(F.xxhash64(*spread_by), n_salts))
    right = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right.hint("merge"), [*on, "salt"], how).drop("salt")
