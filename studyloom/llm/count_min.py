"""A count-min sketch sized to its input and sharded so that no single machine holds all of it.

A shard is a table of lines, each with a few short rows of counters. An item's hash selects a
shard and an address within it: a line and one counter in each of that line's rows. The item's
estimated count is the minimum of those counters, and is never below its true count.

A single partition's sketch is sparse, so it is stored as its nonzero addresses and their counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studyloom.llm.batches import Columns, run_start_mask, map_groups, get_task_count

# One row per partition and shard: its partial counts, and its addresses estimated to repeat.
PARTIAL_COUNTS_SCHEMA = "partition int, shard int, addresses binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "partition int, shard int, addresses binary"

_N_ROWS, _SLOT_BITS = 3, 4
_ADDRESS, _COUNT = np.dtype("<u4"), np.dtype("u1")
_MAX_LINE_BITS = 32 - _N_ROWS * _SLOT_BITS


@dataclass(frozen=True)
class Sketch:
    """Sketch dimensions shared by all partitions: `n_shards` shards of `2 ** line_bits` lines."""

    n_shards: int
    line_bits: int

    def __post_init__(self) -> None:
        if self.n_shards < 1 or not 0 <= self.line_bits <= _MAX_LINE_BITS:
            raise ValueError(
                f"A sketch needs a shard, and 0 to {_MAX_LINE_BITS} line bits."
            )

    @classmethod
    def sized_for(cls, n_items: int, n_tasks: int, items_per_line: int = 3) -> "Sketch":
        """Size a sketch so that about 1% of unique items are falsely reported as repeated."""
        n_lines = n_items // items_per_line + 1
        line_bits = min(_MAX_LINE_BITS, (n_lines // n_tasks).bit_length())
        return cls(max(n_tasks, (n_lines >> line_bits) + 1), line_bits)

    def locate(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to locations: shard in the high 32 bits, address in the low 32."""
        shards = (hashes >> 32) * np.uint64(self.n_shards) >> 32
        return shards << 32 | hashes & np.uint64(
            (1 << self.line_bits + _N_ROWS * _SLOT_BITS) - 1
        )

    def of_partition(self, partition: int, hashes: np.ndarray) -> Columns:
        """Build the `PARTIAL_COUNTS_SCHEMA` columns for one partition. Counts saturate at 255."""
        locations, counts = np.unique(self.locate(hashes), return_counts=True)
        starts = np.flatnonzero(run_start_mask(locations >> 32))
        columns = locations.astype(_ADDRESS), np.minimum(counts, 255).astype(_COUNT)
        packed = (
            [chunk.tobytes() for chunk in np.split(column, starts)[1:]]
            for column in columns
        )
        return (
            [partition] * len(starts),
            (locations[starts] >> 32).astype(np.int32),
            *packed,
        )

    def estimates(self, addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum one shard's entries into each counter row and return each entry's estimated count."""
        line_offsets = addresses >> _N_ROWS * _SLOT_BITS << _SLOT_BITS
        counts = counts.astype(np.uint32)
        min_counts = np.full(len(addresses), ~np.uint32(0))
        for row in range(_N_ROWS):
            indices = line_offsets | (addresses >> row * _SLOT_BITS) % (1 << _SLOT_BITS)
            counters = np.zeros(1 << self.line_bits + _SLOT_BITS, np.uint32)
            np.add.at(counters, indices, counts)
            np.minimum(min_counts, counters[indices], out=min_counts)
        return min_counts

    def repeated(self, partial_counts: DataFrame) -> DataFrame:
        """Merge partial counts and return, per `partition`, the addresses estimated above 1.

        The input has `PARTIAL_COUNTS_SCHEMA`. Distinct items are spread evenly across shards, and
        even the most frequent item contributes only one entry per partition, which limits skew.
        """

        def merge_shard(shard: pa.Table) -> Columns:
            addresses, sizes = _unpack_binary_column(shard["addresses"], _ADDRESS)
            estimates = self.estimates(
                addresses, _unpack_binary_column(shard["counts"], _COUNT)[0]
            )
            repeats = np.flatnonzero(estimates > 1)
            results = np.split(
                addresses[repeats], np.searchsorted(repeats, np.cumsum(sizes)[:-1])
            )
            return (
                shard["partition"],
                shard["shard"],
                [result.tobytes() for result in results],
            )

        partitioned = partial_counts.repartitionById(
            get_task_count(partial_counts.sparkSession, self.n_shards), "shard"
        )
        return map_groups(partitioned, ["shard"], merge_shard, _LOOKUP_RESULT_SCHEMA)

    def among(self, hashes: np.ndarray, locations: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that map to `locations` from `decode_repeated_addresses`."""
        if not len(locations):
            return np.zeros(len(hashes), bool)
        keys = self.locate(hashes)
        is_match = np.empty(len(hashes), bool)
        # Searching in ascending order avoids most cache misses.
        keys = keys[order := np.argsort(keys)]
        is_match[order] = (
            locations.take(np.searchsorted(locations, keys), mode="clip") == keys
        )
        return is_match


def decode_repeated_addresses(results: pa.Table) -> np.ndarray:
    """Decode one partition's rows of `Sketch.repeated` into sorted `Sketch.locate` values."""
    results = results.sort_by("shard")
    addresses, sizes = _unpack_binary_column(results["addresses"], _ADDRESS)
    return (
        np.repeat(results["shard"].to_numpy().astype(np.uint64), sizes) << 32
        | addresses
    )


def _unpack_binary_column(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat `dtype` array and the element count of each row."""
    values = column.to_pylist()
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // dtype.itemsize
    return np.frombuffer(b"".join(values), dtype), sizes
