"""Bundle adjacent lines of a file into one row, for jobs that process all its lines the same way.

Joins, shuffles and sorts have a per-row cost, and the file metadata attached to a line can be
larger than the line itself. Bundling amortizes both, and lets Arrow vectorize cell operations.

A bundle holds `lines` and their `line_nos`, all from one line number range that ends at `line_no`.
Lines may arrive in any order; a range then spans several bundles, which sort next to each other.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.runtime import settings

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLE_COLUMNS = ("line_nos", "lines")

_CHUNK_LINES = 1024
_CELLS_PER_BATCH = 1 << 18

# Same cell syntax as `functions.cells`: either fully quoted, or any text up to the next tab.
_CELL_AND_TAB_PATTERN = re.compile(rb'(?:"([^"]*(?:""[^"]*)*)"|([^\t]*))\t')


def bundle_lines(lines: DataFrame) -> DataFrame:
    """Bundle consecutive rows that differ only in `line_no` and `line`."""
    bundle_size = min(_CHUNK_LINES, settings.get_max_task_rows(lines.sparkSession))
    range_end = F.col("line_no") + F.pmod(-F.col("line_no"), bundle_size)
    keys = lines.drop("line").columns
    df = lines.withColumns(
        {"line_no": range_end, "own_no": F.col("line_no").cast("long")}
    )

    def bundle_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = _find_run_bounds(batch, keys)
            list_arrays = [
                pa.ListArray.from_arrays(bounds, batch[name])
                for name in ("own_no", "line")
            ]
            run_keys = batch.select(keys).take(bounds[:-1])
            yield pa.record_batch(
                [*run_keys.columns, *list_arrays], names=[*keys, *BUNDLE_COLUMNS]
            )

    bundle_schema = StructType.fromDDL("line_nos array<bigint>, lines array<string>")
    return df.mapInArrow(
        bundle_partition, StructType([*df.select(keys).schema, *bundle_schema])
    )


def render_bundles(
    df: DataFrame, file_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Render a sorted DataFrame of bundles or pre-rendered rows to `file_keys` and `text` columns.

    For each line after `rows_after`, `text` contains the cells at the indices in `slots`, quoted
    as in genomic files. Lines with more than `n_columns` cells are dropped.
    """
    keys = [*file_keys, *order_by]

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches, keys):
            text = pc.coalesce(
                batch["text"], _render_batch(batch, keys).view(pa.string())
            )
            yield pa.record_batch(
                [*batch.select(file_keys).columns, text], names=[*file_keys, "text"]
            )

    slots = F.coalesce("slots", F.sequence(F.lit(0), F.col("n_columns") - 1)).alias(
        "slots"
    )
    df = df.select(*keys, "text", *BUNDLE_COLUMNS, "rows_after", "n_columns", slots)
    schema = StructType(
        [*df.select(*file_keys).schema, *StructType.fromDDL("text string")]
    )
    return df.mapInArrow(render_partition, schema)


def _find_run_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal `keys`, plus the final end offset."""
    run_ends = (pc.run_end_encode(batch[name]).run_ends.to_numpy() for name in keys)
    return np.unique(np.concatenate([[0], *run_ends])).astype(np.int32)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that consecutive rows with equal `keys` are never split across batches."""
    buffer = []
    for batch in filter(len, batches):
        [batch] = pa.Table.from_batches([*buffer, batch]).combine_chunks().to_batches()
        if last_run_start := _find_run_bounds(batch, keys)[-2]:
            yield batch.slice(0, last_run_start)
        buffer = [batch.slice(last_run_start)]
    yield from buffer


def _render_batch(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.Array:
    """Return the rendered text per row, merging bundles of the same range in line number order."""
    n_lines = pc.list_value_length(batch["lines"]).fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(batch)), n_lines)
    run_ids = np.searchsorted(_find_run_bounds(batch, keys), row_indices, side="right")
    line_nos = batch["line_nos"].flatten().to_numpy()
    sort_indices = np.lexsort((line_nos, run_ids))
    is_data_line = (
        line_nos[sort_indices]
        > batch["rows_after"].fill_null(0).to_numpy()[row_indices]
    )
    sort_indices = sort_indices[is_data_line]
    row_indices = row_indices[is_data_line]

    lines = batch["lines"].flatten().cast(pa.binary())
    n_columns = batch["n_columns"].fill_null(0).to_numpy()
    cumulative_cells = np.cumsum(
        pc.list_value_length(batch["slots"]).fill_null(0).to_numpy()[row_indices]
    )
    split_points = np.flatnonzero(np.diff(cumulative_cells // _CELLS_PER_BATCH)) + 1
    texts = []
    for start, end in pairwise([0, *split_points, len(row_indices)]):
        chunk_lines = lines.take(sort_indices[start:end])
        chunk_rows = row_indices[start:end]
        texts.append(
            _reorder_cells(
                chunk_lines, n_columns[chunk_rows], batch["slots"].take(chunk_rows)
            )
        )
    bounds = np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, pa.concat_arrays(texts)), b""
    )


def _reorder_cells(
    lines: pa.Array, n_columns: np.ndarray, slots: pa.ListArray
) -> pa.Array:
    """Render each line as its cells at `slots` plus a newline; empty if it has too many cells."""
    raw_cells = pc.split_pattern(lines, b"\t")
    quoted_indices = np.flatnonzero(pc.match_substring(lines, b'"'))
    quoted_cells = pa.array(
        map(_split_and_quote_cells, lines.take(quoted_indices).to_pylist()),
        raw_cells.type,
    )
    cells = pa.concat_arrays([raw_cells.values, quoted_cells.values, pa.array([b""])])
    starts = raw_cells.offsets.to_numpy()[:-1].copy()
    n_cells = np.diff(raw_cells.offsets)
    starts[quoted_indices] = (
        len(raw_cells.values) + quoted_cells.offsets.to_numpy()[:-1]
    )
    n_cells[quoted_indices] = np.diff(quoted_cells.offsets)

    column_indices = slots.values.fill_null(-1).to_numpy()
    widths = np.diff(slots.offsets)
    in_bounds = (column_indices >= 0) & (column_indices < np.repeat(n_cells, widths))
    selected_cells = cells.take(
        np.where(in_bounds, np.repeat(starts, widths) + column_indices, len(cells) - 1)
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(slots.offsets, selected_cells), b"\t"
    )
    return pc.if_else(
        n_cells <= n_columns, pc.binary_join_element_wise(joined, b"", b"\n"), b""
    )


def _split_and_quote_cells(line: bytes) -> list[bytes]:
    """Split a line containing quotes into cells, quoting those with a tab or a double quote."""
    matches = _CELL_AND_TAB_PATTERN.findall(line + b"\t")
    escaped = (quoted or unquoted.replace(b'"', b'""') for quoted, unquoted in matches)
    return [
        b'"%b"' % cell if b'"' in cell or b"\t" in cell else cell for cell in escaped
    ]
