"""Detect benchmark contamination by approximate string matching with a pigeonhole filter.

Tasks index the benchmark in blocks of bounded size (`piece_index`) and write them to shared
storage. The documents are scanned once and never shuffled: each task buffers a few megabytes of
text and searches it with one block at a time, so no process has to load the whole benchmark.
"""

import pickle
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    text_batches,
)
from studyloom.llm.documents import select_texts, exclude_by_id
from studyloom.llm.piece_index import CHUNK_CHARS, PieceIndex
from studyloom.runtime import storage
from studyloom.runtime.lineage import pin_as_table

_MATCHES_SCHEMA = (
    "doc_id long, item_id long, start long, end long, distance int, max_distance int"
)

# Bytes of text that a task searches with one index block before loading the next.
_MAX_BUFFER_BYTES = 16 << 20

# Per-item overhead, in characters, added to the text length when sizing blocks.
_ITEM_CHARS = 16


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = 4 << 20,
) -> DataFrame:
    """Find the benchmark `items` (`item_id`, `text`) that occur in `docs` (`doc_id`, `text`).

    Texts are normalized to lowercase alphanumeric words joined by single spaces. An item matches
    if a substring of a document is within `error_rate` edits per item character, so very short
    items must match exactly. To avoid flagging common phrases, filter `items` by length.

    Returns one row per matching document and item: `doc_id`, `item_id`, `start` and exclusive `end`
    in code points of the original text, `distance` and the item's `max_distance`. The row describes
    the match with the lowest edit distance, with ties going to the earliest.

    Texts with no letters or digits, including null and empty ones, never match. Duplicate items
    count once, and a null `item_id` is passed through. Documents are deduplicated by id; those
    with a null id are ignored, as are extra columns. Empty input returns no rows. A very long text
    needs about 80 times its size in task memory, and an index block about 20 times `block_chars`.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1.")
    index_files = [
        unquote(uri)
        for uri in _build_index_table(items, error_rate, block_chars).inputFiles()
    ]

    def find_matches(batches: Batches) -> Iterator[Columns]:
        for buffer in text_batches(batches, _MAX_BUFFER_BYTES):
            for index in (
                index for file in index_files for index in _load_indexes(file)
            ):
                for batch in text_batches([buffer], CHUNK_CHARS):
                    if matches := list(index.matches(batch["text"].to_pylist())):
                        row_indices, *columns = zip(*matches, strict=True)
                        yield batch["doc_id"].take(row_indices), *columns

    return map_batches(select_texts(docs), find_matches, _MATCHES_SCHEMA).distinct()


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Drop the documents matched by `find_benchmark_items`, preserving all columns."""
    return exclude_by_id(
        docs, find_benchmark_items(docs, items, **options).select("doc_id").distinct()
    )


def _build_index_table(
    items: DataFrame, error_rate: float, block_chars: int
) -> DataFrame:
    """Materialize a table with one `PieceIndex` per block of about `block_chars` characters."""
    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    items = items.select(F.col("item_id").cast("long"), text).where("text != ''")
    n_blocks = (
        items.agg(F.sum(F.length("text") + _ITEM_CHARS)).first()[0] or 0
    ) // block_chars + 1

    def build_index(block: pa.Table) -> Columns:
        rows = zip(block["item_id"].to_pylist(), block["text"].to_pylist(), strict=True)
        return [[pickle.dumps(PieceIndex(rows, error_rate))]]

    block_id = F.pmod(F.xxhash64("*"), F.lit(n_blocks)).cast("int")
    partitioned = (
        items.distinct()
        .withColumn("block", block_id)
        .repartitionById(n_blocks, "block")
    )
    return pin_as_table(map_groups(partitioned, ["block"], build_index, "index binary"))


@lru_cache(maxsize=1)
def _load_indexes(uri: str) -> list[PieceIndex]:
    file_system, path = storage.locate(uri)
    with file_system.open_input_file(path) as stream:
        blocks = pq.ParquetFile(stream).read(use_threads=False)["index"]
    return [pickle.loads(block.as_buffer()) for block in blocks]
