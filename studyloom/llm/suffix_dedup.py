"""Removing repeated passages with a suffix array that is built bucket by bucket.

A suffix array of a whole corpus is many times its size, and all that matters here is which suffixes
agree on their first bytes, their window. So the array is built only where it can find something:

1. Windows fall into buckets by an anchor q-gram that they contain. A bucket whose q-gram occurs
   once is finished, and only hashes and offsets have moved to learn that.
2. The text of the other windows goes to their buckets as excerpts, equal excerpts only once. A
   bucket too large for a task is split by longer q-grams, which halve its runs step by step.
3. Tasks sort the suffixes of their buckets by bucket-pointer refinement (`suffix_buckets`), which
   compares the bytes themselves. The earliest suffix of each final bucket is an original. A bucket
   that is left with one occurrence of its q-gram has nothing to refine.

Every window that is neither finished nor an original is a repeat. Hashes only route windows, so a
collision costs work and never changes the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.batches import Batches, Columns, map_batches, map_texts, text_batches
from studyloom.llm.documents import join_by_id, select_text_bytes
from studyloom.llm.suffix_buckets import (
    MAX_BLOCK_BYTES,
    find_anchor_runs,
    first_occurrences,
)
from studyloom.runtime.joins import lookup, measure, union_by_name
from studyloom.runtime.lineage import Scratch, pin_as_table, releasing_shuffles
from studyloom.runtime.skew import repartition_for_parallelism

# A stretch of a document, given by its text or by the starts of its windows.
_EXCERPTS_SCHEMA = "doc_id long, start int, text binary"
_WINDOWS_SCHEMA = "doc_id long, start int, end int"
_BOUNDARIES_SCHEMA = "doc_id long, edges array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_BLOCK_BYTES = 64 << 10

# A q-gram that lacks no more than this of a window grows into the whole window.
_LAST_STEP_BYTES = 8

Excerpt = tuple[int, int, bytes]


def remove_repeats(
    docs: DataFrame, window: int = 100, gram: int = 32, bucket_bytes: int = 256 << 10
) -> DataFrame:
    """Remove each byte that a string of `window` bytes covers which also starts earlier.

    Earlier means in a document with a smaller `doc_id`, or further up in the same one, overlapping
    or not. Strings are those of the input's UTF-8 and never cross documents. Returns per document
    `doc_id`, `n_bytes`, `spans` (the maximal removed runs by `start` and exclusive `end`) and
    `kept`, the other bytes, which may begin or end inside a character.

    A null text is empty, a text shorter than `window` stays whole, and a very long one is searched
    in blocks. Rows without an id and other columns are ignored, rows that share an id count once,
    and no rows give no rows. `gram`, the anchors' length, and `bucket_bytes`, the size from which a
    bucket is split, affect only the cost.
    """
    if not 2 <= window <= MAX_BLOCK_BYTES // 4 or gram < 1:
        raise ValueError(
            f"window must be 2 to {MAX_BLOCK_BYTES // 4} bytes, and gram positive."
        )
    gram = min(gram, window)
    docs = select_text_bytes(docs)
    with releasing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        suspects = pin_as_table(_find_candidate_excerpts(docs, window, gram))
        buckets = _build_bounded_buckets(
            _deduplicate_excerpts(suspects), window, gram, bucket_bytes
        )
        by_anchor = buckets.repartition("anchor").sortWithinPartitions("anchor")
        originals = map_batches(
            by_anchor, partial(_find_first_occurrences, window=window), _WINDOWS_SCHEMA
        )
        edges = _collect_boundaries(union_by_name(suspects.drop("text"), originals))
        marked = join_by_id(
            docs, map_batches(edges, _repeat_boundaries, _BOUNDARIES_SCHEMA), "left"
        )
        scratch.keep_only(marked)
    return map_texts(marked, partial(_remove_spans, window=window), _RESULT_SCHEMA)


def _collect_boundaries(windows: DataFrame) -> DataFrame:
    """Per document, the starts and ends of its runs of windows, all in one list."""
    edges = F.concat(F.collect_list("start"), F.collect_list("end"))
    # The larger the corpus, the fewer runs of a document a task has, so partial lists do not pay.
    return windows.repartition("doc_id").groupBy("doc_id").agg(edges.alias("edges"))


def _subtract_runs(edges: np.ndarray) -> np.ndarray:
    """From the edges of some runs and of runs inside them: what the inner ones leave uncovered."""
    pairs = np.sort(edges).reshape(-1, 2)
    return pairs[pairs[:, 0] < pairs[:, 1]]


def _boundary_lists(batch: pa.RecordBatch) -> list[np.ndarray]:
    counts = batch["edges"].value_lengths().fill_null(0).to_numpy()
    return np.split(batch["edges"].flatten().to_numpy(), np.cumsum(counts)[:-1])


def _repeat_boundaries(batches: Batches) -> Iterator[Columns]:
    """Only the edges of repeats. They are so few that the texts can often stay where they are."""
    for batch in batches:
        left = [_subtract_runs(edges).ravel() for edges in _boundary_lists(batch)]
        rows = np.flatnonzero(list(map(len, left)))
        yield batch["doc_id"].take(rows), [left[row] for row in rows]


def _iter_texts_with_boundaries(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, bytes, np.ndarray]]:
    columns = (
        batch["doc_id"].to_pylist(),
        batch["text"].to_pylist(),
        _boundary_lists(batch),
    )
    return zip(*columns, strict=True)


def _find_candidate_excerpts(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """The stretches of windows whose anchor serves more than once, with their text."""

    def anchor(batches: Batches) -> Iterator[Columns]:
        for doc_ids, origins, texts in _iter_blocks(batches, window):
            anchors, rows, starts, n_windows, n_occurrences = find_anchor_runs(
                texts, window, gram
            )
            # One number for both keeps this shuffle, the one with the most rows, narrow.
            run = (origins[rows] + starts) << 32 | n_windows
            yield anchors, doc_ids[rows], np.where(n_occurrences == 1, run, 0)

    def leave_out(batch: pa.RecordBatch) -> Columns:
        rows = [
            (doc_id, start, text[start : end + window - 1], end)
            for doc_id, text, edges in _iter_texts_with_boundaries(batch)
            for start, end in _subtract_runs(
                np.append(edges, [0, len(text) - window + 1])
            ).tolist()
        ]
        return list(zip(*rows, strict=True)) or [()] * 4

    docs = docs.where(F.length("text") >= window)
    whole = docs.select("doc_id", F.lit(0).alias("start"), "text")
    buckets = (
        map_batches(whole, anchor, "anchor long, doc_id long, run long")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n_runs"),
            F.min("doc_id").alias("doc_id"),
            F.min("run").alias("run"),
        )
    )
    start = F.shiftright("run", 32)
    n_windows = F.col("run") % (1 << 32)
    finished = buckets.where("n_runs = 1 AND run != 0").select(
        "doc_id",
        start.cast("int").alias("start"),
        (start + n_windows).cast("int").alias("end"),
    )
    return map_texts(
        docs.join(_collect_boundaries(finished), "doc_id", "left"),
        leave_out,
        f"{_EXCERPTS_SCHEMA}, end int",
    )


def _deduplicate_excerpts(excerpts: DataFrame, *facts: str) -> DataFrame:
    """The earliest of the excerpts that have the same text, with `facts` that follow from it."""
    # A single number for a place lets the aggregate hash its input instead of sorting it.
    place = F.col("doc_id").cast("decimal(20)") * (1 << 31) + F.col("start")
    start = F.pmod("place", F.lit(1 << 31))
    return (
        excerpts.groupBy(*facts, "text")
        .agg(F.min("doc_id").alias("doc_id"), F.min(place).alias("place"))
        .select(*facts, "doc_id", start.cast("int").alias("start"), "text")
    )


def _next_gram_length(gram: int, window: int) -> int:
    """The q-gram that halves the runs. Each run carries a whole window, so short ones are dear."""
    return window if window - gram <= _LAST_STEP_BYTES else (gram + window + 1) // 2


def _build_bounded_buckets(
    excerpts: DataFrame, window: int, gram: int, bucket_bytes: int
) -> DataFrame:
    """Cut excerpts into runs by `anchor`, keep the earliest of equal ones, and split large buckets.

    Once the anchor is the whole window, a bucket has only a few distinct runs.
    """

    def cut(batches: Batches) -> Iterator[Columns]:
        for doc_ids, origins, texts in _iter_blocks(batches, window):
            anchors, rows, starts, n_windows, n_occurrences = find_anchor_runs(
                texts, window, gram
            )
            bounds = np.column_stack(
                [rows, starts, starts + n_windows + window - 1]
            ).tolist()
            runs = [texts[row][start:end] for row, start, end in bounds]
            yield anchors, n_occurrences == 1, doc_ids[rows], origins[
                rows
            ] + starts, runs

    runs = map_batches(
        excerpts, cut, f"anchor long, anchored_once boolean, {_EXCERPTS_SCHEMA}"
    )
    distinct = pin_as_table(_deduplicate_excerpts(runs, "anchor", "anchored_once"))
    if gram == window:
        return distinct
    sizes = distinct.groupBy("anchor").agg(F.sum(F.length("text")).alias("size"))
    large = measure(
        sizes.where(F.col("size") > bucket_bytes).select("anchor"), pin_as_table
    )
    if not large.n_rows:
        return distinct
    fitting, crowded = (
        lookup(distinct, large, ["anchor"], spread_by=["doc_id", "start"], how=how)
        for how in ("left_anti", "left_semi")
    )
    crowded = repartition_for_parallelism(
        crowded.select("doc_id", "start", "text"), "doc_id", "start"
    )
    split = _build_bounded_buckets(
        crowded, window, _next_gram_length(gram, window), bucket_bytes
    )
    return fitting.unionByName(split)


def _iter_rows(batches: Batches, *names: str) -> Iterator[tuple]:
    for batch in text_batches(batches):
        yield from zip(*(batch[name].to_pylist() for name in names), strict=True)


def _to_columns(
    excerpts: Iterable[Excerpt],
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    doc_ids, starts, texts = zip(*excerpts, strict=True)
    return np.array(doc_ids), np.array(starts), list(texts)


def _iter_blocks(
    batches: Batches, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Excerpts in blocks of bounded size. Long ones are cut so that each window is in one part."""
    block, size = [], 0
    for doc_id, start, text in _iter_rows(batches, "doc_id", "start", "text"):
        for offset in range(0, len(text) - window + 1, _BLOCK_BYTES):
            block.append(
                (
                    doc_id,
                    start + offset,
                    text[offset : offset + _BLOCK_BYTES + window - 1],
                )
            )
            size += len(block[-1][2])
            if size >= _BLOCK_BYTES:
                yield _to_columns(block)
                block, size = [], 0
    if block:
        yield _to_columns(block)


def _find_first_occurrences(batches: Batches, window: int) -> Iterator[Columns]:
    """The runs of windows that occur nowhere earlier, from excerpts that are sorted by anchor."""

    def refine(block: list[Excerpt]) -> Columns:
        doc_ids, origins, texts = _to_columns(sorted(block))
        rows, starts, ends = first_occurrences(texts, window)
        return doc_ids[rows], origins[rows] + starts, origins[rows] + ends

    def finish(alone: list[Excerpt], in_company: list[Excerpt]) -> Iterator[Columns]:
        if alone:
            doc_ids, starts, texts = _to_columns(alone)
            yield doc_ids, starts, starts + np.fromiter(
                map(len, texts), int
            ) - window + 1
        if in_company:
            yield refine(in_company)

    alone, in_company, size = [], [], 0
    rows = _iter_rows(batches, "anchor", "anchored_once", "doc_id", "start", "text")
    for _, (first, *others) in groupby(rows, itemgetter(0)):
        if first[1] and not others:
            alone.append(first[2:])
            size += 1
        else:
            for row in (first, *others):
                in_company.append(row[2:])
                size += len(row[-1])
        if size >= _BLOCK_BYTES:
            yield from finish(alone, in_company)
            alone, in_company, size = [], [], 0
    yield from finish(alone, in_company)


def _remove_spans(batch: pa.RecordBatch, window: int) -> Columns:
    rows = []
    for doc_id, text, edges in _iter_texts_with_boundaries(batch):
        spans: list[tuple[int, int]] = []
        for start, end in _subtract_runs(edges).tolist():
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end + window - 1))
        clear = zip([(0, 0), *spans], [*spans, (None, None)], strict=True)
        kept = b"".join(text[before[1] : after[0]] for before, after in clear)
        rows.append((doc_id, len(text), spans, kept))
    return list(zip(*rows, strict=True))
