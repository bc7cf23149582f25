"""Best-fit bin packing of documents into training sequences, in bulk-synchronous steps.

Each step range-sorts the pending pieces together with the gaps (free space in open sequences) by
descending size. In that order, each gap is pushed onto a stack and each piece pops the top one,
which is the smallest free gap that fits it. The stack height is a prefix sum, so all range
partitions are processed in parallel, and pieces competing for the same gap get different heights
in rank order. The step then shrinks the gaps, and unplaced pieces carry over to the next step.

Sequences opened in the same step each receive one long piece before any receives a second. Short
pieces compensate by filling the remaining space. If there are too few of them, sequences are opened
in waves, which takes more steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.llm import tokens
from studyloom.llm.batches import Columns, map_texts
from studyloom.llm.documents import select_texts
from studyloom.llm.ranges import with_exclusive_prefix_sum
from studyloom.runtime.joins import union_by_name
from studyloom.runtime.lineage import Scratch, pin_as_table

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Use waves unless pieces up to _FILLER_PART of the capacity hold _FILLER_SHARE of the tokens.
_FILLER_PART, _FILLER_SHARE = 1 / 8, 0.05
_N_WAVES = 12


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` as little-endian unsigned 32-bit integers. A null or empty text produces one piece holding
    only `end_id`. Extra columns and rows with a null id are ignored, rows are deduplicated by id,
    and empty input returns an empty result. A very long text needs tens of times its size in task
    memory.
    """
    encoder = tokens.broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    id_bytes = tokens.ID_TYPE.itemsize

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        encoded = encoder.value.encode(batch["text"]).to_pylist()
        rows = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            for piece, start in enumerate(range(0, len(ids) // id_bytes, capacity)):
                piece_bytes = ids[start * id_bytes : (start + capacity) * id_bytes]
                rows.append(
                    (doc_id, piece, start, len(piece_bytes) // id_bytes, piece_bytes)
                )
        return list(zip(*rows, strict=True))

    return map_texts(
        select_texts(docs), tokenize_batch, _PIECES_SCHEMA, tokens.BATCH_BYTES
    )


def pack_best_fit(
    pieces: DataFrame, capacity: int, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to `pieces`, which need a unique `key` and a `length`.

    No sequence exceeds `capacity`, and its pieces are contiguous from offset 0. Ties in length are
    broken by `key`, so the result does not depend on partitioning. A piece whose length is null or
    outside 1 to `capacity` stays unplaced, with null in both columns. Existing columns with those
    two names are replaced, and all others are preserved. Empty input returns an empty result.
    """
    pieces = pin_as_table(pieces.drop("sequence_id", "offset"))
    keyed = pieces.select(F.struct(*key).alias("piece"), F.struct("*").alias("row"))
    null_long = F.lit(None).cast("long")
    pending = keyed.select(
        "piece",
        null_long.alias("sequence_id"),
        F.col("row.length").cast("long").alias("size"),
    ).where(F.col("size").between(1, capacity))
    placed = [pending.withColumn("offset", null_long).limit(0)]
    n_sequences = 0
    spark = pieces.sparkSession
    is_placed = F.col("offset").isNotNull()
    while step := _plan_step(pending, capacity, n_sequences):
        new_sequences = spark.range(n_sequences, n_sequences + step.n_new).toDF(
            "sequence_id"
        )
        pending = union_by_name(
            pending, new_sequences.withColumn("size", F.lit(capacity))
        )
        with Scratch(spark) as scratch:
            result = pin_as_table(
                _fill_gaps(
                    _match_pieces_to_slots(_split_gaps_into_slots(pending, step)),
                    capacity,
                )
            )
            scratch.keep_only(result)
        placed.append(result.where(is_placed))
        pending = result.where(~is_placed).drop("offset")
        n_sequences += step.n_new
    return keyed.join(union_by_name(*placed), "piece", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training rows: `sequence_id`, `ids`, and the pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class _PackingStep:
    """Plan for one step: min and max pending piece length, sequences to open, max slots per gap."""

    shortest: int
    longest: int
    n_new: int
    max_slots: int


def _plan_step(
    pending: DataFrame, capacity: int, n_sequences: int
) -> _PackingStep | None:
    """Plan the next step from size histograms of the pieces and gaps (rows with a null `piece`).

    New sequences are limited to a lower bound that holds for any packing: for some size, the pieces
    at least that long exceed the gaps that could fit them, in either total length or count. Returns
    None if no pieces are pending.
    """
    gaps, pieces = counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in (
        pending.groupBy(F.isnotnull("piece"), "size").count().collect()
    ):
        counts[int(is_piece), size] = count
    if not (lengths := np.flatnonzero(pieces).tolist()):
        return None
    sizes = np.arange(capacity + 1)
    cum_gaps, cum_pieces, cum_excess = (
        np.cumsum(hist[::-1])[::-1] for hist in (gaps, pieces, (pieces - gaps) * sizes)
    )
    volume_bound = -(-cum_excess[lengths].max() // capacity)
    count_bounds = (
        -((cum_gaps[n::n].sum() - cum_pieces[n]) // (capacity // n)) for n in lengths
    )
    n_new = int(max(0, volume_bound, *count_bounds))
    max_slots = 1
    volumes = pieces * sizes
    has_fillers = (
        volumes[sizes <= _FILLER_PART * capacity].sum() >= _FILLER_SHARE * volumes.sum()
    )
    if len(lengths) > 1 and not has_fillers:
        n_over_half = int(pieces[2 * sizes > capacity].sum())
        n_new = min(n_new, max(n_over_half, (n_sequences + n_new) // _N_WAVES + 1))
    gaps[capacity] += n_new
    slots_per_gap = sizes // lengths[-1]
    while (
        max_slots < capacity
        and gaps @ np.minimum(slots_per_gap, max_slots) < pieces.sum()
    ):
        max_slots *= 2
    return _PackingStep(lengths[0], lengths[-1], n_new, max_slots)


def _split_gaps_into_slots(pending: DataFrame, step: _PackingStep) -> DataFrame:
    """Split gaps that fit the longest piece several times into slots, so one step can fill them."""
    size, longest = F.col("size"), F.lit(step.longest)
    n_slots = F.least(
        F.greatest(F.floor(size / longest), F.lit(1)), F.lit(step.max_slots)
    )
    n_fixed = (n_slots - 1).cast("int")
    slots = F.array_append(
        F.array_repeat(longest.cast("long"), n_fixed), size - n_fixed * longest
    )
    usable = pending.where(size >= step.shortest)
    return usable.select(
        "piece", "sequence_id", F.posexplode(slots).alias("slot", "size")
    )


def _match_pieces_to_slots(candidates: DataFrame) -> DataFrame:
    """Assign each piece the `sequence_id` of the smallest free slot that fits it, if any.

    At each stack height, slots alternate with their matched pieces, with at most one of each per
    size. Window partitions therefore stay small even when many pieces have the same length.
    """
    is_slot = F.col("piece").isNull()
    order = [F.desc("size"), F.desc(is_slot), "sequence_id", "slot", "piece"]
    with_height = with_exclusive_prefix_sum(
        candidates, order, F.when(is_slot, 1).otherwise(-1), "height"
    )
    height_window = Window.partitionBy(F.col("height") + is_slot.cast("int")).orderBy(
        *order[:2]
    )
    matched_sequence_id = F.coalesce(
        "sequence_id", F.lag("sequence_id").over(height_window)
    )
    return with_height.select("piece", matched_sequence_id.alias("sequence_id"), "size")


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign each matched piece an `offset` and merge each sequence's free space into one gap."""
    sequence_id = F.col("sequence_id")
    size = F.col("size")
    is_slot = F.col("piece").isNull()
    sequence_window = Window.partitionBy(
        sequence_id, F.when(sequence_id.isNull(), F.col("piece"))
    )
    ordered_window = sequence_window.orderBy(F.desc(is_slot), F.desc("size"), "piece")
    preceding_rows = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    free = F.sum(F.when(is_slot, size).otherwise(-size))
    remaining_gap = F.when(
        F.row_number().over(ordered_window) == 1, free.over(all_rows)
    )
    return matched.select(
        "piece",
        sequence_id,
        F.when(is_slot, remaining_gap).otherwise(size).alias("size"),
        F.when(
            ~is_slot & sequence_id.isNotNull(), capacity - free.over(preceding_rows)
        ).alias("offset"),
    ).where(size > 0)
