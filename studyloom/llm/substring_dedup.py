"""Word-level substring deduplication across documents, with a count-min sketch prefilter.

1. Each corpus partition builds a sketch of its word windows. The sketches are merged per shard,
   shuffling four bytes per window, and each partition is told which of its windows have an
   estimated count of at least two. The sketch never underestimates, so no duplicate is missed.
2. A second pass groups only those candidate windows by their exact text. Adjacent windows usually
   share an anchor (their minimizer, the smallest n-gram hash), so they are shuffled to that
   anchor's task as one excerpt rather than individually.

Hashes only filter and partition windows, so collisions add work but never change the result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.llm.batches import (
    Columns,
    run_start_mask,
    map_groups,
    map_texts,
    get_task_count,
    text_batches,
)
from studyloom.llm.count_min import (
    PARTIAL_COUNTS_SCHEMA,
    Sketch,
    decode_repeated_addresses,
)
from studyloom.llm.documents import join_by_id, select_texts
from studyloom.llm.hashing import RollingHash
from studyloom.runtime import settings
from studyloom.runtime.joins import Measured, measure, union_by_name
from studyloom.runtime.lineage import Scratch, pin_as_table, releasing_shuffles
from studyloom.runtime.skew import collect_hot_keys, key_hash, key_weights

_EXCERPTS_SCHEMA = "anchor long, doc_id long, start long, text string"
_SHUFFLE_KEYS = ("anchor", "salt")
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept string"
)

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_ANCHOR_WORDS = 4

# Used to size the sketch. Shorter words only send more false positives to the exact pass.
_BYTES_PER_WORD = 6

# Windows are flagged in bitmap pages, one bit each. An excerpt never crosses a page boundary.
_WINDOWS_PER_PAGE = 64

# Excerpts expand to several times their size when a task explodes them into windows.
_EXCERPT_BYTES_PER_TASK = 16 << 20


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 13,
    partition_bytes: int = 16 << 20,
    sketch: Sketch | None = None,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are taken from the original
    input and never cross documents. Returns one row per document: `doc_id`, `n_words`, `n_removed`,
    `spans` (the maximal removed spans as `start` and exclusive `end` word offsets) and `kept` (the
    remaining words joined by single spaces).

    Null or empty texts have no words, and texts shorter than `window` keep all their words. Among
    identical texts, the one with the smallest id is kept. Text repeated only within one document is
    also kept. Rows with a null id and extra columns are ignored, rows are deduplicated by id, and
    empty input produces empty output.

    Each task holds about `partition_bytes` of text, and a very long text needs about 50 times its
    size in memory. `partition_bytes` and the dimensions of `sketch`, which is sized for the corpus
    by default, affect only performance.
    """
    if window < 1:
        raise ValueError("window must be at least one word.")
    spark = docs.sparkSession
    docs = select_texts(docs)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = settings.get_parallelism(spark)
    sketch = sketch or Sketch.sized_for(n_bytes // _BYTES_PER_WORD, n_tasks)
    n_partitions = max(n_tasks, n_bytes // partition_bytes + 1)
    with releasing_shuffles(spark), Scratch(spark) as scratch:
        excerpts = measure(
            _find_candidate_excerpts(docs, window, sketch, n_partitions), pin_as_table
        )
        flagged_docs = join_by_id(
            docs,
            _collect_page_bitmaps(_find_repeated_windows(excerpts, window)),
            "left",
        )
        scratch.keep_only(flagged_docs)
    return map_texts(
        flagged_docs, partial(_remove_spans, window=window), _RESULT_SCHEMA
    )


class _Words:
    """The flattened words of a batch of texts, with each text's start offset in `first`."""

    def __init__(self, batch: pa.RecordBatch):
        tokens = pc.ascii_split_whitespace(batch["text"].cast(pa.string()))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        self.words = tokens.values.filter(is_word)
        self.first = np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()]
        self.rows = np.repeat(np.arange(batch.num_rows), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        lengths = pc.binary_length(self.words).to_numpy()
        word_bytes = np.frombuffer(
            self.words.buffers()[2] or b"", np.uint8, lengths.sum()
        )
        hashes = RollingHash(word_bytes).at(np.cumsum(lengths) - lengths, lengths)
        return hashes ^ hashes >> 32

    def window_starts(self, window: int) -> np.ndarray:
        """Return the start index of every sequence of `window` words within a single text."""
        end_rows = self.rows[window - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at `word_indices` with spaces, producing one string per offset range."""
        word_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.words.take(word_indices)
        )
        return pc.binary_join(word_lists, " ")


def _ngram_hashes(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return the hash of every complete n-gram of `n_words` words."""
    ngram_hashes = np.zeros(len(hashes[n_words - 1 :]), np.uint64)
    for offset in range(n_words):
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
    return ngram_hashes ^ ngram_hashes >> 29


def _find_candidate_excerpts(
    docs: DataFrame, window: int, sketch: Sketch, n_partitions: int
) -> DataFrame:
    """Return candidate duplicate windows as `_EXCERPTS_SCHEMA` rows. Both passes share a shuffle."""

    def sketch_partition(partition: pa.Table) -> Columns:
        batches = map(_Words, text_batches(partition.to_batches()))
        hashes = [
            _ngram_hashes(b.hashes(), window)[b.window_starts(window)] for b in batches
        ]
        return sketch.of_partition(
            partition["partition"][0].as_py(), np.concatenate(hashes)
        )

    def extract_candidates(partition: pa.Table, sketch_hits: pa.Table) -> pa.Table:
        addresses = decode_repeated_addresses(sketch_hits)
        batches = text_batches(partition.to_batches())
        return pa.concat_tables(
            _extract_excerpts(batch, window, sketch, addresses) for batch in batches
        )

    partition_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_partitions)).cast("int")
    n_tasks = get_task_count(docs.sparkSession, n_partitions)
    partitioned_df = docs.withColumn("partition", partition_id).repartitionById(
        n_tasks, "partition"
    )
    sketch_hits = sketch.repeated(
        map_groups(
            partitioned_df, ["partition"], sketch_partition, PARTIAL_COUNTS_SCHEMA
        )
    )
    sketch_hits = sketch_hits.repartitionById(n_tasks, "partition").groupBy("partition")
    return (
        partitioned_df.groupBy("partition")
        .cogroup(sketch_hits)
        .applyInArrow(extract_candidates, _EXCERPTS_SCHEMA)
    )


def _extract_excerpts(
    batch: pa.RecordBatch, window: int, sketch: Sketch, addresses: np.ndarray
) -> pa.Table:
    words = _Words(batch)
    n_anchor_words = min(window, _ANCHOR_WORDS)
    hashes = words.hashes()
    starts = words.window_starts(window)
    starts = starts[sketch.among(_ngram_hashes(hashes, window)[starts], addresses)]
    ngram_hashes = _ngram_hashes(hashes, n_anchor_words)
    anchors = ngram_hashes[starts]
    for shift in range(1, window - n_anchor_words + 1):
        np.minimum(anchors, ngram_hashes[starts + shift], out=anchors)
    rows = words.rows[starts]
    positions = starts - words.first[rows]
    run_keys = (
        rows,
        anchors,
        positions // _WINDOWS_PER_PAGE,
        starts - np.arange(len(starts)),
    )
    run_offsets = np.flatnonzero(
        np.any([run_start_mask(key) for key in run_keys], axis=0)
    )
    sizes = np.diff(run_offsets, append=len(starts)) + window - 1
    offsets = np.append(0, np.cumsum(sizes))
    word_indices = np.repeat(starts[run_offsets] - offsets[:-1], sizes) + np.arange(
        offsets[-1]
    )
    return pa.table(
        {
            "anchor": anchors[run_offsets].view(np.int64),
            "doc_id": batch["doc_id"].take(rows[run_offsets]),
            "start": positions[run_offsets],
            "text": words.joined(word_indices, offsets),
        }
    )


def _windows(excerpts: DataFrame, window: int) -> DataFrame:
    """Explode excerpts into one row per window, with its `text`, `page` and one-bit mask `bits`."""
    tokenized = excerpts.withColumn("words", F.split("text", " "))
    exploded = tokenized.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - window))
    )
    return exploded.select(
        *_SHUFFLE_KEYS,
        "doc_id",
        F.concat_ws(" ", F.slice("words", F.col("shift") + 1, window)).alias("text"),
        F.expr(f"start div {_WINDOWS_PER_PAGE}").alias("page"),
        F.expr(f"shiftleft(1L, int(start % {_WINDOWS_PER_PAGE}) + shift)").alias(
            "bits"
        ),
    )


def _flag_duplicate_windows(windows: DataFrame, *partition_cols: str) -> DataFrame:
    """Add `is_repeat`, true if a smaller `doc_id` has the same text and `partition_cols` values."""
    min_doc_id = F.min("doc_id").over(Window.partitionBy(*partition_cols, "text"))
    return windows.withColumn("is_repeat", F.col("doc_id") > min_doc_id)


def _find_repeated_windows(excerpts: Measured, window: int) -> DataFrame:
    """Return the windows whose text also occurs in a document with a smaller id.

    Hot anchors are salted by document to spread them across all tasks. Only each task's earliest
    occurrence of a window goes on to a second, cross-task comparison.
    """
    weighted_df = excerpts.frame.withColumn("n_windows", F.lit(_WINDOWS_PER_PAGE))
    hot_key_hashes = collect_hot_keys(key_weights(weighted_df, ["anchor"], "n_windows"))
    n_tasks = get_task_count(
        excerpts.frame.sparkSession, excerpts.n_bytes // _EXCERPT_BYTES_PER_TASK
    )
    salt = F.when(
        key_hash(["anchor"]).isin(hot_key_hashes),
        F.pmod(F.xxhash64("doc_id"), F.lit(n_tasks)),
    )
    salted_df = excerpts.frame.withColumn("salt", salt).repartition(
        n_tasks, *_SHUFFLE_KEYS
    )
    flagged = _flag_duplicate_windows(_windows(salted_df, window), *_SHUFFLE_KEYS)
    if hot_key_hashes:
        unresolved = flagged.where("salt IS NOT NULL AND NOT is_repeat")
        flagged = union_by_name(
            flagged,
            _flag_duplicate_windows(
                _merge_page_bitmaps(unresolved, *_SHUFFLE_KEYS, "text")
            ),
        )
    return flagged.where("is_repeat")


def _merge_page_bitmaps(windows: DataFrame, *group_cols: str) -> DataFrame:
    return windows.groupBy(*group_cols, "doc_id", "page").agg(
        F.bit_or("bits").alias("bits")
    )


def _collect_page_bitmaps(duplicate_windows: DataFrame) -> DataFrame:
    """Aggregate each document's duplicate window starts into bitmap `pages`, one bit per window."""
    pages = _merge_page_bitmaps(duplicate_windows)
    return pages.groupBy("doc_id").agg(
        F.collect_list(F.struct("page", "bits")).alias("pages")
    )


def _remove_spans(batch: pa.RecordBatch, window: int) -> Columns:
    words, (pages, bits) = _Words(batch), batch["pages"].flatten().flatten()
    page_doc_starts = np.repeat(
        words.first[:-1], batch["pages"].value_lengths().fill_null(0).to_numpy()
    )
    set_bits = np.flatnonzero(
        np.unpackbits(bits.to_numpy().view(np.uint8), bitorder="little")
    )
    starts = np.sort(
        (page_doc_starts + pages.to_numpy() * _WINDOWS_PER_PAGE)[
            set_bits // _WINDOWS_PER_PAGE
        ]
        + set_bits % _WINDOWS_PER_PAGE
    )
    rows = words.rows[starts]
    is_span_start = run_start_mask(rows) | (np.diff(starts, prepend=0) > window)
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window
    rows = rows[is_span_start]
    coverage_deltas = np.zeros(len(words.rows) + 1, np.int8)
    coverage_deltas[span_starts] += 1
    coverage_deltas[span_ends] -= 1
    retained_indices = np.flatnonzero(
        np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0
    )
    offsets = np.searchsorted(retained_indices, words.first)
    span_doc_starts = words.first[rows]
    spans = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32),
        pa.StructArray.from_arrays(
            [span_starts - span_doc_starts, span_ends - span_doc_starts],
            ["start", "end"],
        ),
    )
    n_words = np.diff(words.first)
    return (
        batch["doc_id"],
        n_words,
        n_words - np.diff(offsets),
        spans,
        words.joined(retained_indices, offsets),
    )
