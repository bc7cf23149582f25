"""Skew-aware ordered operations within groups: first row per key and running aggregates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.runtime.lineage import pin_as_table
from studyloom.runtime.skew import (
    collect_hot_keys,
    repartition_by_row_count,
    key_hash,
    key_weights,
)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row for each key, plus any `aggregates` over all of the key's rows.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    # This runs as a sort-based aggregation, which is fastest with the key's hash as first column.
    groups = rows.groupBy(key_hash(keys), *keys)
    first_rows = groups.agg(
        F.min(F.struct(*order_by, *other_columns)).alias("first"), *agg_exprs
    )
    return first_rows.select(*keys, "first.*", *aggregates)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    weights: DataFrame | None = None,
    n_rows: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    `order_by` must be unique within a group. For a group's first row, sums are 0 and maxima null.
    Regular groups use a single window. Hot groups are range-partitioned and scanned in parallel,
    and each range is then combined with the totals of the preceding ranges.

    `weights` can supply the groups' `key_weights` when that is cheaper than counting `rows`.
    `n_rows` determines the window's partition count and defaults to the sum of the weights.
    `prepare` can pre-aggregate within groups; for regular groups it reuses the window's shuffle.
    """
    maxima = maxima or {}
    if n_rows is None:
        n_rows = (
            rows.count()
            if weights is None
            else weights.agg(F.sum("weight")).first()[0] or 0
        )
    hot_hashes = collect_hot_keys(
        key_weights(rows, group) if weights is None else weights
    )
    is_hot = key_hash(group).isin(hot_hashes)
    repartitioned = repartition_by_row_count(rows.where(~is_hot), n_rows, *group)
    regular = _prefix_scan(prepare(repartitioned), group, order_by, sums, maxima)
    if not hot_hashes:
        return regular
    hot = _range_partitioned_prefix_scan(
        prepare(rows.where(is_hot)), group, order_by, sums, maxima
    )
    return regular.unionByName(hot)


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    name: str,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based `row_number` within each group, splitting hot groups across tasks."""
    counted = with_running_aggregates(
        rows, group, order_by, sums={name: F.lit(1)}, weights=weights
    )
    return counted.withColumn(name, F.col(name) + 1)


def _prefix_scan(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: F.coalesce(F.sum(value).over(window), F.lit(0))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(window) for name, value in maxima.items()}
    )


def _range_partitioned_prefix_scan(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    partitioned = rows.repartitionByRange(*group, *order_by)
    partitioned = pin_as_table(partitioned.withColumn("part", F.spark_partition_id()))
    range_key = [*group, "part"]
    totals = partitioned.groupBy(*range_key).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    offsets = _prefix_scan(
        totals,
        group,
        ["part"],
        {name: F.col(name) for name in sums},
        {name: F.col(name) for name in maxima},
    ).select(*range_key, F.struct(*sums, *maxima).alias("carried"))
    # No range is skewed, and the window has already shuffled the rows by the join key.
    joined = _prefix_scan(partitioned, range_key, order_by, sums, maxima).join(
        offsets.hint("shuffle_hash"), range_key
    )
    return joined.withColumns(
        {name: F.col(name) + F.col("carried")[name] for name in sums}
        | {name: F.greatest(name, F.col("carried")[name]) for name in maxima}
    ).drop("part", "carried")
