"""Token alignment between two vocabularies for cross-tokenizer distillation.

Two tokenizations of a text can be split wherever both have a token ending at the same byte offset.
Binary search finds such a shared boundary near the middle, then each half is searched recursively.
A span with no interior shared boundary forms an alignment group, whose tokens decode to the same
bytes in both vocabularies. Each recursion level is vectorized over all spans in a batch of texts.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.llm.batches import Batches, Columns, map_batches, stretches, text_batches
from studyloom.llm.documents import select_texts
from studyloom.llm.tokenizer_pair import TokenizerPair, Vocabulary
from studyloom.runtime.joins import measure, union_by_name
from studyloom.runtime.lineage import pin_as_table

_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<long>, occurrences array<int>"
)

# Token ID pairs are packed into one integer, with B's ID in this many low bits.
ID_BITS = 20

# Encode in large batches to benefit from repeated words, then align in cache-sized chunks.
_ENCODE_BATCH_BYTES = 4 << 20
_ALIGN_BATCH_TOKENS = 96 << 10


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Encode each full text with `tokenizers` A and B and align the tokens without shuffling text.

    Returns one row per document with `doc_id`, token counts `n_a` and `n_b`, `n_groups`, `n_links`
    (pairs of A and B tokens with overlapping bytes), `groups` (token IDs formatted as
    `a1,a2|b1;a3|b2,b3`; see `parse_groups`), the distinct linked ID `pairs` and their `occurrences`.

    Text that is null, empty or does not round-trip through both vocabularies produces zero counts
    and empty values. Identical texts have identical alignments. Null IDs and extra columns are
    ignored, rows are deduplicated by ID, and empty input produces empty output. A very long text
    needs about 100 times its size in task memory.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align_partition(batches: Batches) -> Iterator[Columns]:
        for batch in text_batches(batches, _ENCODE_BATCH_BYTES):
            encoded = tokenizers_bc.value.encode(batch["text"])
            for chunk in stretches(
                encoded[0].value_lengths().to_numpy() + 1, _ALIGN_BATCH_TOKENS
            ):
                sides = zip(tokenizers_bc.value.vocabularies, encoded, strict=True)
                a, b = (
                    _Tokens(vocabulary, id_lists[chunk])
                    for vocabulary, id_lists in sides
                )
                yield batch["doc_id"][chunk], *_align_batch(a, b)

    return map_batches(select_texts(docs), align_partition, _ALIGNMENT_SCHEMA)


def parse_groups(groups: Column | str) -> Column:
    """Parse a `groups` string into an array of structs with token ID arrays `a` and `b`."""

    def parse_group(group: Column) -> Column:
        a, b = (
            F.split(F.substring_index(group, "|", n), ",").cast("array<int>")
            for n in (1, -1)
        )
        return F.struct(a.alias("a"), b.alias("b"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def count_links(aligned: DataFrame) -> DataFrame:
    """Compute the document frequency (`n_docs`) of each linked `pair` of `a_id` and `b_id`.

    `is_best` flags the most frequent pairs for each `a_id`, including ties. The result maps one
    vocabulary to the other, so the row count per ID is bounded by the other vocabulary's size.
    """
    pairs = aligned.select(F.explode("pairs").alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count("*").alias("n_docs"))
    id_cols = {
        "a_id": F.shiftright("pair", ID_BITS),
        "b_id": F.col("pair") % (1 << ID_BITS),
    }
    max_docs = F.max("n_docs").over(Window.partitionBy("a_id"))
    return counts.withColumns(id_cols).withColumn(
        "is_best", F.col("n_docs") == max_docs
    )


def score_links(aligned: DataFrame, n_broadcast_pairs: int = 1 << 20) -> DataFrame:
    """Count `is_best` links (`n_best`) and sum `n_docs` over all links (`count_sum`) per `doc_id`.

    `aligned` is scanned more than once, so it should be materialized. The `n_broadcast_pairs` most
    frequent pairs are broadcast. Only links with rarer pairs are shuffled, which avoids hot join
    keys. Documents without links score zero.
    """
    counts = measure(count_links(aligned).drop("a_id", "b_id"), pin_as_table)
    exploded_pairs = F.inline_outer(F.arrays_zip("pairs", "occurrences")).alias(
        "pair", "n_times"
    )
    top_pairs = counts.frame
    has_rare_pairs = counts.n_rows > n_broadcast_pairs
    if has_rare_pairs:
        top_pairs = pin_as_table(
            top_pairs.orderBy(F.desc("n_docs"), "pair").limit(n_broadcast_pairs)
        )
    links = aligned.select("doc_id", exploded_pairs).join(
        F.broadcast(top_pairs), "pair", "left"
    )
    if has_rare_pairs:
        unmatched_links = links.where("n_docs IS NULL").drop("n_docs", "is_best")
        links = union_by_name(
            links, unmatched_links.join(counts.frame.hint("merge"), "pair")
        )
    totals = links.groupBy("doc_id").agg(
        F.sum(F.when(F.col("is_best"), F.col("n_times"))).alias("n_best"),
        F.sum(F.col("n_docs") * F.col("n_times")).alias("count_sum"),
    )
    return totals.fillna(0, ["n_best", "count_sum"])


def find_shared_boundaries(
    a_offsets: np.ndarray, b_offsets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[np.ndarray]:
    """Find indices of `a_offsets` values also in `b_offsets`, strictly between each `low` and `high`.

    Both arrays hold ascending byte offsets of token boundaries. Yields one array per recursion level.
    """
    splittable = np.flatnonzero(high - low > 1)
    low, high = low[splittable], high[splittable]
    splits = _find_middle_boundary(a_offsets, b_offsets, low, high)
    found = np.flatnonzero(splits)
    if len(found):
        low, splits, high = low[found], splits[found], high[found]
        yield splits
        halves = (
            np.column_stack(bounds).ravel()
            for bounds in ((low, splits), (splits, high))
        )
        yield from find_shared_boundaries(a_offsets, b_offsets, *halves)


def _find_middle_boundary(
    a_offsets: np.ndarray, b_offsets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the index of the shared boundary nearest each span's midpoint, or 0 if there is none.

    The search radius doubles on each pass.
    """
    splits = np.zeros_like(low)
    pending = np.arange(len(low))
    n_probed = 0
    while len(pending):
        ranks = np.arange(n_probed, 2 * n_probed + 1)[:, None]
        steps = np.where(ranks % 2, (ranks + 1) // 2, -ranks // 2)
        probes = np.clip((low + high >> 1) + steps, low + 1, high - 1)
        offsets = a_offsets[probes]
        is_shared = b_offsets[np.searchsorted(b_offsets, offsets)] == offsets
        has_split = is_shared.any(axis=0)
        n_probed = 2 * n_probed + 1
        found = np.flatnonzero(has_split)
        splits[pending[found]] = probes[is_shared[:, found].argmax(axis=0), found]
        remaining = np.flatnonzero(~has_split & (high - low - 1 > n_probed))
        pending = pending[remaining]
        low = low[remaining]
        high = high[remaining]
    return splits


class _Tokens:
    """Flattened tokens of a text batch for one vocabulary, with per-text offsets in `bounds`."""

    def __init__(self, vocabulary: Vocabulary, id_lists: pa.ListArray):
        if len(vocabulary.lengths) > 1 << ID_BITS:
            raise ValueError(f"Ids must fit into {ID_BITS} bits.")
        self.n_ids = len(vocabulary.lengths)
        self.ids = id_lists.flatten().to_numpy().astype(np.intp)
        self.bounds = np.append(
            0, np.cumsum(id_lists.value_lengths().to_numpy(), dtype=np.intp)
        )
        self.edges = np.append(
            0, np.cumsum(vocabulary.lengths[self.ids], dtype=np.intp)
        )


def _align_batch(a: _Tokens, b: _Tokens) -> Columns:
    inner_splits = find_shared_boundaries(a.edges, b.edges, a.bounds[:-1], a.bounds[1:])
    a_splits = np.sort(np.concatenate([np.unique(a.bounds), *inner_splits]))
    # Count the B tokens starting before each A boundary, and assign each A token to its group.
    n_b_before = np.searchsorted(b.edges, a.edges)
    group_ids = np.repeat(np.arange(len(a_splits) - 1), np.diff(a_splits))
    n_a, n_b, n_groups = map(
        np.diff, (a.bounds, b.bounds, np.searchsorted(a_splits, a.bounds))
    )
    n_links = n_a + n_b - n_groups

    # Each successive link advances one side by a token, or both sides at a group boundary.
    last_links = np.arange(len(a.ids)) + (n_b_before[1:] - 1) - group_ids
    linked_a = np.repeat(np.arange(len(a.ids)), np.diff(last_links, prepend=-1))
    linked_b = np.arange(len(linked_a)) - linked_a + group_ids[linked_a]
    pairs = a.ids[linked_a] << ID_BITS | b.ids[linked_b]
    formatted_groups = _format_groups(a, b, a_splits, n_b_before[a_splits])
    return n_a, n_b, n_groups, n_links, formatted_groups, *_count_pairs(pairs, n_links)


def _count_pairs(pairs: np.ndarray, n_links: np.ndarray) -> Iterator[pa.ListArray]:
    """Yield each text's distinct `pairs`, then their counts. `n_links` is the link count per text."""
    key_prefixes = np.arange(len(n_links) + 1) << 2 * ID_BITS
    keys, counts = np.unique(
        np.repeat(key_prefixes[:-1], n_links) | pairs, return_counts=True
    )
    offsets = np.searchsorted(keys, key_prefixes).astype(np.int32)
    for values in (keys & (1 << 2 * ID_BITS) - 1, counts.astype(np.int32)):
        yield pa.ListArray.from_arrays(offsets, values)


# Separators after an ID: within a side, between sides, between groups, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


@cache
def _build_id_strings(n_ids: int) -> pa.Array:
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(n_ids) for sep in _SEPARATORS]
    )


def _format_groups(
    a: _Tokens, b: _Tokens, a_splits: np.ndarray, b_splits: np.ndarray
) -> pa.Array:
    """Serialize each text's alignment groups in the format `a1,a2|b1;a3|b2,b3`."""
    side_lengths = np.column_stack([np.diff(a_splits), np.diff(b_splits)]).ravel()
    is_b = np.repeat(np.arange(len(side_lengths)) % 2 == 1, side_lengths)
    token_ids = np.empty(len(is_b), np.intp)
    token_ids[np.flatnonzero(~is_b)], token_ids[np.flatnonzero(is_b)] = a.ids, b.ids
    sep_codes = np.zeros_like(token_ids)
    ends = np.cumsum(side_lengths) - 1
    bounds = a.bounds + b.bounds
    for sep, positions in (
        ("|", ends[0::2]),
        (";", ends[1::2]),
        ("", bounds[bounds > 0] - 1),
    ):
        sep_codes[positions] = _SEPARATORS.index(sep)
    id_strings = _build_id_strings(max(a.n_ids, b.n_ids)).take(
        token_ids * len(_SEPARATORS) + sep_codes
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds.astype(np.int32), id_strings), ""
    )
