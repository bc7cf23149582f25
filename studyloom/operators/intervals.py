"""Interval overlap and coverage queries that avoid pairwise joins within a group.

Intervals have inclusive bounds `loc_start` and `loc_end`, both in the range [0, 2**40).
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.runtime.joins import lookup, measure, union_by_name
from studyloom.runtime.lineage import pin_as_table
from studyloom.runtime.ordering import with_running_aggregates
from studyloom.runtime.skew import key_hash, key_weights

# Maximum number of intervals in a group for points to be compared with each interval directly.
MAX_DIRECT_INTERVALS = 64


def _compute_depth_changes(intervals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count the intervals that open and close at each position (`at`).

    `open_since` is the earliest start among the intervals that close there.
    """

    def build_event(position: Column, opens: int, closes: int) -> Column:
        return F.struct(
            position.alias("at"), F.lit(opens).alias("up"), F.lit(closes).alias("down")
        )

    events = F.array(
        build_event(F.col("loc_start"), 1, 0), build_event(F.col("loc_end") + 1, 0, 1)
    )
    return (
        intervals.select(*group, "loc_start", F.inline(events))
        .groupBy(*group, "at")
        .agg(
            F.sum("up").alias("opens"),
            F.sum("down").alias("closes"),
            F.min(F.when(F.col("down") == 1, F.col("loc_start"))).alias("open_since"),
        )
    )


def summarize_overlaps(
    intervals: DataFrame,
    group: Sequence[str],
    weights: DataFrame | None = None,
    n_intervals: int | None = None,
) -> DataFrame:
    """Compute `n_segments`, `n_overlapping` and `overlap_bases` (depth of 2 or more) per group.

    Runs a sweep line over the positions where coverage depth changes. Skewed groups, detected by
    row count or from the given `key_weights`, are split into ranges. If `weights` omits any groups,
    `n_intervals` must give the approximate total number of intervals.
    """
    depths = with_running_aggregates(
        intervals,
        group,
        ["at"],
        sums={"depth": F.col("opens") - F.col("closes")},
        maxima={"previous": F.col("at")},
        weights=weights,
        n_rows=n_intervals,
        prepare=partial(_compute_depth_changes, group=group),
    )
    # An interval is isolated if it is the only one open when it closes, with no event in between.
    is_isolated = (F.col("depth") == 1) & (F.col("open_since") == F.col("previous"))
    overlap_length = F.when(
        F.col("depth") > 1, F.col("at") - F.col("previous")
    ).otherwise(0)
    return depths.groupBy(*group).agg(
        F.sum("opens").alias("n_segments"),
        (F.sum("opens") - F.count_if(is_isolated)).alias("n_overlapping"),
        F.sum(overlap_length).alias("overlap_bases"),
    )


def _sweep_line(
    events: DataFrame,
    group: Sequence[str],
    delta_columns: Sequence[str],
    weights: DataFrame,
    n_rows: int,
) -> DataFrame:
    """Return net deltas and prior running totals (`<name>_before`) per position (`at`).

    Positions with no net change are omitted. `previous` is the group's preceding change position.
    """

    def sum_deltas(df: DataFrame) -> DataFrame:
        net_deltas = df.groupBy(*group, "at").agg(
            *(F.sum(name).alias(name) for name in delta_columns)
        )
        return net_deltas.where(" OR ".join(f"{name} != 0" for name in delta_columns))

    sums = {f"{name}_before": F.col(name) for name in delta_columns}
    maxima = {"previous": F.col("at")}
    return with_running_aggregates(
        events,
        group,
        ["at"],
        sums=sums,
        maxima=maxima,
        weights=weights,
        n_rows=n_rows,
        prepare=sum_deltas,
    )


def compute_member_depths(
    intervals: DataFrame,
    group: Sequence[str],
    member_column: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return each group's maximal ranges over which coverage depths are constant and not all 0.

    Each entry in `conditions` defines a depth: the number of distinct members that cover a position
    with a matching interval. A sweep per member merges its overlapping intervals, and a sweep per
    group sums the resulting events. Skewed members and groups are split into ranges.
    """

    def build_event(position: Column, sign: int) -> Column:
        deltas = ((sign * F.col(name)).alias(name) for name in conditions)
        return F.struct(position.alias("at"), *deltas)

    member_key = [*group, member_column]
    names = list(conditions)
    flags = (
        condition.cast("int").alias(name) for name, condition in conditions.items()
    )
    intervals = pin_as_table(
        intervals.select(*member_key, "loc_start", "loc_end", *flags)
    )
    n_events = 2 * intervals.count()
    endpoints = F.inline(
        F.array(
            build_event(F.col("loc_start"), 1), build_event(F.col("loc_end") + 1, -1)
        )
    )
    depths = _sweep_line(
        intervals.select(*member_key, endpoints),
        member_key,
        names,
        key_weights(intervals, member_key),
        n_events,
    )
    delta_exprs = (
        f"int({n}_before + {n} > 0) - int({n}_before > 0) AS {n}" for n in names
    )
    events = depths.selectExpr(*group, "at", *delta_exprs).where(
        " OR ".join(f"{n} != 0" for n in names)
    )
    ranges = _sweep_line(
        events, group, names, key_weights(intervals, group), n_events
    ).selectExpr(
        *group,
        "previous AS loc_start",
        "at - 1 AS loc_end",
        *(f"{name}_before AS {name}" for name in names),
    )
    return ranges.where(F.greatest(F.lit(0), *names) > 0)


def _block_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("level"))


def _block_id(index: Column) -> Column:
    return index * 64 + F.col("level")


def _explode_levels(df: DataFrame, max_level: Column) -> DataFrame:
    return df.withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))


def _max_block_level(length: Column) -> Column:
    """Return the level of the largest block that can fit in an interval of this length."""
    return F.length(F.bin(length)) - 1


def _find_covering_by_blocks(positions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute `n_covering` and `first` for each covered `position` in a large group (`crowd`).

    As in a segment tree, each interval is decomposed into the fewest aligned power-of-two blocks,
    and intervals are aggregated per block. Each position then probes its block at every level.
    """
    start, end = F.col("loc_start"), F.col("loc_end")
    low = _block_index(start - 1) + 1
    high = _block_index(end + 1)
    left = F.when((low < high) & (low % 2 == 1), _block_id(low))
    right = F.when((low < high) & (high % 2 == 1), _block_id(high - 1))
    blocks = (
        _explode_levels(intervals, _max_block_level(end - start + 1))
        .withColumn("block", F.explode(F.array(left, right)))
        .dropna(subset="block")
        .groupBy("block", "crowd")
        .agg(F.count("*").alias("n"), F.min("first").alias("first"))
    )
    containing_block = _block_id(_block_index(F.col("position")))
    probes = _explode_levels(positions, F.col("top")).withColumn(
        "block", containing_block
    )
    return (
        probes.join(blocks.hint("merge"), ["block", "crowd"])
        .groupBy("position", "crowd")
        .agg(F.sum("n").alias("n_covering"), F.min("first").alias("first"))
    )


def _find_covering_directly(
    points: DataFrame, intervals: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Join each point to its group's small array of intervals and filter to those covering it."""
    interval_list = F.collect_list(F.struct("loc_start", "loc_end", "first")).alias(
        "intervals"
    )
    # Adding the hash to the grouping keys forces a separate shuffle for the join, which lets
    # adaptive query execution split a skewed group with many points.
    grouped = (
        intervals.groupBy(key_hash(group), *group)
        .agg(interval_list)
        .select(*group, "intervals")
    )
    position = F.col("position")
    matches = F.filter(
        "intervals", lambda i: position.between(i["loc_start"], i["loc_end"])
    )
    joined = points.join(grouped.hint("merge"), list(group), "left").withColumn(
        "hits", matches
    )
    n_covering = F.array_size("hits").cast("bigint")
    return joined.withColumns(
        {"n_covering": n_covering, "first": F.array_min("hits.first")}
    )


def find_covering_intervals(
    points: DataFrame, intervals: DataFrame, group: Sequence[str], sort_key: Column
) -> DataFrame:
    """Count the intervals in each point's group that cover it, as `n_covering`.

    `first` is the minimum `sort_key` among those intervals. `points` must have a `position`, which
    may be null. The cost is linear in points and intervals regardless of overlap depth, and each
    input is evaluated only once.
    """
    pinned_intervals = pin_as_table(
        intervals.select(*group, "loc_start", "loc_end", sort_key.alias("first"))
    )
    max_level = _max_block_level(
        F.max(F.col("loc_end") - F.col("loc_start") + 1)
    ).alias("top")
    group_sizes = pinned_intervals.groupBy(*group).agg(
        F.count("*").alias("n"), max_level
    )
    large_groups = group_sizes.where(F.col("n") > MAX_DIRECT_INTERVALS).drop("n")
    large_groups = measure(
        large_groups.withColumn("crowd", F.monotonically_increasing_id())
    )
    if large_groups.n_rows:
        points = pin_as_table(points)
        join_large_groups = partial(lookup, table=large_groups, on=group)
        large_group_points = join_large_groups(points, spread_by=points.columns)
        coverage = _find_covering_by_blocks(
            large_group_points.select("crowd", "top", "position").distinct(),
            join_large_groups(pinned_intervals, spread_by=["first"]),
        )
        small_group_points = _find_covering_directly(
            join_large_groups(points, spread_by=points.columns, how="left_anti"),
            join_large_groups(pinned_intervals, spread_by=["first"], how="left_anti"),
            group,
        )
        join_keys = ["crowd", "position"]
        large_group_points = lookup(
            large_group_points,
            coverage,
            join_keys,
            spread_by=points.columns,
            how="left",
        )
        result = union_by_name(small_group_points, large_group_points)
    else:
        result = _find_covering_directly(points, pinned_intervals, group)
    return result.select(*points.columns, "n_covering", "first").fillna(
        0, ["n_covering"]
    )
