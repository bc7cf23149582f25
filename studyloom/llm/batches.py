"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyloom.runtime import settings, storage
from studyloom.runtime.lineage import get_shared_folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]

_ARCHIVE = "studyloom-tasks.zip"
_SHIP_LOCK = Lock()

# Several copies of each batch are held off-heap, so Spark's 64 MB default is too large for text.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20

# Small enough that a batch's per-character arrays fit in one core's CPU cache.
_BATCH_BYTES = 256 << 10

# Per-row overhead, so that empty texts also count toward the batch size limit.
_ROW_BYTES = 64

_TASKS_PER_CORE = 16


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was loaded from an archive they have."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        uri = f"{get_shared_folder(spark)}/{_ARCHIVE}"
        file_system, path = storage.locate(uri)
        with file_system.open_output_stream(path) as stream:
            stream.write(buffer.getvalue())
        sc.addPyFile(uri)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `work` to each partition's batches. It must yield columns in `schema` order.

    Sets a small Arrow batch size on the session if none is configured.
    """
    ship_package(rows.sparkSession)
    if rows.sparkSession.conf.get(_TRANSFER_SETTING, None) is None:
        rows.sparkSession.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    arrow_schema = to_arrow_schema(_to_struct_type(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        non_empty = (batch for batch in batches if batch.num_rows)
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in work(non_empty)
        )

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    n_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Apply `work` to batches of up to `n_bytes` of `text`. Oversized rows get their own batch."""
    return map_batches(
        rows, lambda batches: map(work, text_batches(batches, n_bytes)), schema
    )


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    work: Callable[[pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Group by `key` and apply `work` to each group. The caller must bound the group size."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    return rows.groupBy(*key).applyInArrow(
        lambda group: pa.table(list(work(group)), schema=arrow_schema), schema
    )


def get_task_count(spark: SparkSession, n_groups: int) -> int:
    """Return a task count: one per group, at least one per core, capped to limit shuffle cost."""
    n_cores = settings.get_parallelism(spark)
    return min(max(n_groups, n_cores), _TASKS_PER_CORE * n_cores)


def text_batches(
    batches: Batches, n_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `n_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        yield from (batch[row_slice] for row_slice in stretches(sizes, n_bytes))


def stretches(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `limit`, or that hold one element."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        cutoff = np.searchsorted(
            cumulative_sizes,
            cumulative_sizes[start] - sizes[start] + limit,
            side="right",
        )
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_starts(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run."""
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]
