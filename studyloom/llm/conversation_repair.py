"""Minimum-cost structural repair for conversations of any length.

Spark sorts the rows, flags their faults and groups them into segments of bounded length. The search
(`edit_search`) receives only a role initial and a fault code per row, and Spark applies the
resulting edits to the texts.

Most conversations fit in a single segment and need one shuffle. For longer ones, each segment is
searched for every possible pair of entry and goal states. The results are merged bottom-up in a
tree, and the optimal states are then propagated top-down. This produces exactly the same edits as
a single search over the whole conversation.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.llm import edit_search as E
from studyloom.llm.batches import Batches, Columns, map_batches, ship_package
from studyloom.llm.edit_search import EditCosts, cheapest_script
from studyloom.runtime.joins import Measured, lookup, measure, union_by_name
from studyloom.runtime.lineage import Scratch, pin_as_table
from studyloom.runtime.ordering import with_running_aggregates
from studyloom.runtime.skew import key_weights, repartition_for_parallelism

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_TERMINAL_PUNCTUATION = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_ROW_ORDER = ("turn", "role", "text")
_COPIES_AT_ONCE = 1 << 16
_EDIT_SCRIPT_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<row: int, role: string>>>"
)

# The minimum-cost transition across a range of rows for each state pair, sorted by audit string.
_TRANSITIONS_SCHEMA = "conv_id long, segment long, passages array<struct<entry: int, goal: int, cost: long>>"

# A path through consecutive row ranges: (total cost, transition rank per range, states visited).
_BestPath = tuple[int, tuple[int, ...], tuple[int, ...]]


def repair_conversations(
    rows: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 32
) -> DataFrame:
    """Repair conversations so that their role initials match `(s?(ua)+)?`.

    `rows` has columns `conv_id`, `turn`, `role` and `text`. Each row is flagged with the first
    fault that applies: `blank` (only whitespace), `duplicate` (same role and text as an earlier
    row) or `truncated` (does not end in `.`, `!` or `?`). Blank and duplicate rows are always
    deleted. Other rows are kept, deleted or assigned another role, and empty turns may be inserted.

    Returns one row per `conv_id` and `segment` of up to `segment_rows` input rows, with
    `n_segments`, the repaired `turns` (`role` and `text`), one-letter edit codes in `audit`, and
    counts that are additive across segments: `gaps` (skipped turn numbers), the three faults,
    `illegal` (invalid role transitions between adjacent rows) and `cost`. Cost ties are broken by
    the lexicographically smallest audit string. `segment_rows` does not affect the edits, but the
    search cost per segment is quadratic in it.

    Null turns sort first, and rows with the same turn are ordered by role and text. A null role is
    illegal, a null text is blank, and a repeated row is a duplicate. Extra columns and rows with a
    null `conv_id` are ignored, and empty input produces an empty result. Text length is limited
    only in that each segment must fit in a single Spark row.
    """
    if segment_rows < 2:
        raise ValueError("segment_rows must be at least 2.")
    string_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    rows = rows.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *string_cols
    )
    rows = rows.toDF("conv_id", *_ROW_ORDER).dropna(subset="conv_id")
    row_counts = rows.groupBy("conv_id").agg(F.count("*").alias("n_rows"))
    long_convs = measure(row_counts.where(F.col("n_rows") > segment_rows))
    if not long_convs.n_rows:
        return _apply_edits(_segment_short_conversations(rows), costs)

    def get_weights() -> DataFrame:
        return key_weights(long_convs.frame, ["conv_id"], "n_rows")

    short_conv_rows, long_conv_rows = (
        lookup(
            rows,
            long_convs,
            ["conv_id"],
            spread_by=_ROW_ORDER,
            how=how,
            weights=get_weights,
        )
        for how in ("left_anti", "inner")
    )
    with Scratch(rows.sparkSession) as scratch:
        segments = pin_as_table(
            _segment_long_conversations(long_conv_rows, get_weights(), segment_rows)
        )
        scratch.keep_only(segments)
    boundary_states = _resolve_boundary_states(
        _compute_transitions(segments, costs), segment_rows
    )
    resolved = segments.join(boundary_states.hint("merge"), ["conv_id", "segment"])
    return _apply_edits(
        _segment_short_conversations(short_conv_rows).unionByName(resolved), costs
    )


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Aggregate `repairs` per conversation: `COUNT_COLUMNS`, full `audit` and `repaired_sha256`.

    The digest covers the repaired turns as `role:text`, joined by newlines. Partial digests cannot
    be merged, so a long conversation streams through one task, which buffers only its audit string.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    text = F.array_join(lines, "\n").cast("binary")
    single_segment = repairs.where("n_segments = 1").select(
        "conv_id", *COUNT_COLUMNS, "audit", F.sha2(text, 256).alias("repaired_sha256")
    )
    multi_segment = (
        repairs.where("n_segments > 1").withColumn("text", text).drop("turns")
    )
    multi_segment = multi_segment.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return single_segment.unionByName(
        map_batches(multi_segment, _aggregate_segments, single_segment.schema)
    )


def _aggregate_segments(batches: Batches) -> Iterator[Columns]:
    segments = (row for batch in batches for row in batch.to_pylist())
    for conv_id, conv_segments in groupby(segments, key=lambda row: row["conv_id"]):
        counts, audits, digest, separator = (
            [0] * len(COUNT_COLUMNS),
            [],
            hashlib.sha256(),
            b"",
        )
        for row in conv_segments:
            counts = [
                count + row[name]
                for count, name in zip(counts, COUNT_COLUMNS, strict=True)
            ]
            audits.append(row["audit"])
            if row["text"]:
                digest.update(separator + row["text"])
                separator = b"\n"
        yield [
            [value] for value in (conv_id, *counts, "".join(audits), digest.hexdigest())
        ]


def _segment_short_conversations(rows: DataFrame) -> DataFrame:
    """Build one segment per short conversation. All steps share a single shuffle."""
    window = Window.partitionBy("conv_id").orderBy(*_ROW_ORDER)
    previous = F.lag(F.struct("turn", "role")).over(window)
    rows = rows.withColumns(
        {"position": F.row_number().over(window), "previous": previous}
    )
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    constants = {"segment": 0, "n_segments": 1, "entry": E.START, "goal": E.FINISHED}
    segments = _group_by_segment(rows.withColumn("first_position", first_position))
    return segments.withColumns(
        {name: F.lit(n).cast("long") for name, n in constants.items()}
    )


def _segment_long_conversations(
    rows: DataFrame, weights: DataFrame, segment_rows: int
) -> DataFrame:
    """Segment long conversations, avoiding skew from their size or from heavily duplicated rows."""
    numbered = with_running_aggregates(
        rows,
        ["conv_id"],
        _ROW_ORDER,
        sums={"position": F.col("n_equal")},
        maxima={"previous": F.struct("turn", "role")},
        weights=weights,
        prepare=lambda df: df.groupBy(*rows.columns).agg(F.count("*").alias("n_equal")),
    )
    content = F.concat_ws(":", F.length("role"), "role", "text")
    numbered = pin_as_table(
        numbered.withColumn("content", F.unhex(F.sha2(content, 256)))
    )
    content_key = ["conv_id", "content"]
    duplicates = numbered.groupBy(*content_key).agg(
        F.min("position").alias("first_position"), F.count("*").alias("n_times")
    )
    duplicates = measure(duplicates.where("n_times > 1"))
    with_first_position = lookup(
        numbered,
        duplicates,
        content_key,
        spread_by=["position"],
        how="left",
        weights=lambda: key_weights(duplicates.frame, content_key, "n_times"),
    )
    return _group_by_segment(
        union_by_name(with_first_position, _expand_duplicates(numbered)),
        F.expr(f"position div {segment_rows}").alias("segment"),
        F.expr(f"(n_rows - 1) div {segment_rows} + 1").alias("n_segments"),
    )


def _expand_duplicates(numbered: DataFrame) -> DataFrame:
    """Restore the exact duplicates that were collapsed into `n_equal`, each at its own position."""
    batches = F.expr(f"explode(sequence(1, n_equal - 1, {_COPIES_AT_ONCE}))")
    copy_offsets = F.expr(
        f"explode(sequence(batch, least(batch + {_COPIES_AT_ONCE}, n_equal) - 1))"
    )
    duplicates = numbered.where("n_equal > 1").withColumn("batch", batches)
    duplicates = repartition_for_parallelism(
        duplicates, "conv_id", "position", "batch"
    ).withColumn("copy", copy_offsets)
    with_first_position = duplicates.withColumnRenamed("position", "first_position")
    return with_first_position.withColumns(
        {
            "position": F.expr("first_position + copy"),
            "previous": F.struct("turn", "role"),
        }
    )


def _role_initial(role: str) -> Column:
    return F.rpad(F.make_valid_utf8(role), 1, " ")


def _group_by_segment(rows: DataFrame, *segment: Column) -> DataFrame:
    """Aggregate by conversation and `segment` into `rows`, `initials`, `faults` and counts."""
    trimmed = F.rtrim("text", F.lit(_WHITE_SPACE))
    fault = (
        F.when(trimmed == "", E.BLANK)
        .when(F.col("first_position") < F.col("position"), E.DUPLICATE)
        .when(F.right(trimmed, F.lit(1)).isin(*_TERMINAL_PUNCTUATION), E.SOUND)
        .otherwise(E.TRUNCATED)
    )
    skipped_turns = F.try_subtract("turn", "previous.turn") - 1
    is_valid_transition = F.concat(_role_initial("previous.role"), "initial").isin(
        *_VALID_ROLE_TRANSITIONS
    )
    row = F.struct("position", "initial", "fault", "role", "text")
    sorted_rows = F.sort_array(F.collect_list(row))
    fault_codes = {"blank": E.BLANK, "duplicate": E.DUPLICATE, "truncated": E.TRUNCATED}
    return (
        rows.withColumns({"fault": fault, "initial": _role_initial("role")})
        .groupBy("conv_id", *segment)
        .agg(
            F.try_sum(F.greatest(skipped_turns, F.lit(0))).alias("gaps"),
            *(
                F.count_if(F.col("fault") == code).alias(name)
                for name, code in fault_codes.items()
            ),
            F.count_if(~is_valid_transition).alias("illegal"),
            F.array_join(sorted_rows["initial"], "").alias("initials"),
            F.array_join(sorted_rows["fault"], "").alias("faults"),
            sorted_rows.alias("rows"),
        )
    )


def _apply_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Find each segment's minimum-cost edit script from `entry` to `goal` and apply it."""
    ship_package(segments.sparkSession)

    @F.arrow_udf(_EDIT_SCRIPT_SCHEMA)
    def find_edits(
        initials: pa.Array, faults: pa.Array, entry: pa.Array, goal: pa.Array
    ) -> pa.Array:
        inputs = zip(
            *(array.to_pylist() for array in (initials, faults, entry, goal)),
            strict=True,
        )
        scripts = (
            cheapest_script(roles, fault_codes, costs, *states)
            for roles, fault_codes, *states in inputs
        )
        turn_type = pa.struct({"row": pa.int32(), "role": pa.string()})
        script_type = pa.struct(
            {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(turn_type)}
        )
        return pa.array(map(vars, scripts), script_type)

    def build_repaired_turn(turn: Column) -> Column:
        row = F.get("rows", turn["row"])
        role = F.coalesce(turn["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    return segments.withColumn(
        "script", find_edits("initials", "faults", "entry", "goal")
    ).select(
        "conv_id",
        "segment",
        "n_segments",
        *COUNT_COLUMNS[:-1],
        "script.cost",
        "script.audit",
        F.transform("script.turns", build_repaired_turn).alias("turns"),
    )


def _compute_transitions(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each segment's state transitions, returning rows of `_TRANSITIONS_SCHEMA`.

    No audit string is a prefix of another, so their ranks can be compared in place of the strings.
    """

    def get_segment_transitions(row: dict) -> list[tuple[int, int, int]]:
        transitions = [
            (script.audit, entry, goal, script.cost)
            for entry in (E.STATES if row["segment"] else [E.START])
            for goal in (
                E.STATES if row["segment"] < row["n_segments"] - 1 else [E.FINISHED]
            )
            if (
                script := cheapest_script(
                    row["initials"], row["faults"], costs, entry, goal
                )
            )
        ]
        return [transition[1:] for transition in sorted(transitions)]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["conv_id"], batch["segment"], list(
                map(get_segment_transitions, batch.to_pylist())
            )

    search_inputs = segments.select(
        "conv_id", "segment", "n_segments", "initials", "faults"
    )
    return map_batches(
        repartition_for_parallelism(search_inputs, "conv_id", "segment"),
        process_partition,
        _TRANSITIONS_SCHEMA,
    )


def _find_best_paths(stretches: list[list[dict]], entry: int) -> dict[int, _BestPath]:
    """Return the minimum-cost path from `entry` through consecutive row ranges, by final state."""
    best_paths = {entry: (0, (), (entry,))}
    for transitions in stretches:
        candidates = [
            (
                path[0] + transition["cost"],
                (*path[1], rank),
                (*path[2], transition["goal"]),
            )
            for rank, transition in enumerate(transitions)
            if (path := best_paths.get(transition["entry"]))
        ]
        best_paths = {path[2][-1]: path for path in sorted(candidates, reverse=True)}
    return best_paths


def _compose_transitions(batches: Batches) -> Iterator[Columns]:
    def compose(stretches: list[list[dict]]) -> list[tuple[int, int, int]]:
        paths = [
            path
            for entry in E.STATES
            for path in _find_best_paths(stretches, entry).values()
        ]
        paths.sort(key=lambda path: path[1])
        return [(states[0], states[-1], cost) for cost, _, states in paths]

    for batch in batches:
        yield batch["conv_id"], batch["segment"], list(
            map(compose, batch["stretches"].to_pylist())
        )


def _build_parent_level(transitions: DataFrame, fan_in: int) -> Measured:
    """Build the next tree level, collecting `fan_in` adjacent nodes' transitions as `stretches`."""
    children = F.sort_array(F.collect_list(F.struct("segment", "passages")))
    parents = transitions.groupBy("conv_id", F.expr(f"segment div {fan_in}")).agg(
        children["passages"]
    )
    return measure(
        parents.toDF("conv_id", "segment", "stretches"), last=F.max("segment")
    )


def _resolve_boundary_states(transitions: DataFrame, fan_in: int) -> DataFrame:
    """Return each segment's `entry` and `goal` states on its conversation's minimum-cost path."""
    parents = _build_parent_level(transitions, fan_in)
    if parents.metrics["last"]:
        parent_states = _resolve_boundary_states(
            map_batches(parents.frame, _compose_transitions, _TRANSITIONS_SCHEMA),
            fan_in,
        )
        resolved = parents.frame.join(
            parent_states.hint("merge"), ["conv_id", "segment"]
        )
    else:
        resolved = parents.frame.withColumns(
            {"entry": F.lit(E.START), "goal": F.lit(E.FINISHED)}
        )

    def propagate_states(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows = []
            for parent in batch.to_pylist():
                *_, states = _find_best_paths(parent["stretches"], parent["entry"])[
                    parent["goal"]
                ]
                children = enumerate(pairwise(states), parent["segment"] * fan_in)
                rows += [
                    (parent["conv_id"], segment, *state_pair)
                    for segment, state_pair in children
                ]
            yield list(zip(*rows, strict=True))

    return map_batches(
        resolved, propagate_states, "conv_id long, segment long, entry long, goal long"
    )
