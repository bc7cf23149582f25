"""SimHash near-duplicate clustering using a hierarchical index in Gray code order.

Neighbours in Gray code order share many bits. Distinct fingerprints are sorted by Gray rank and
indexed in a tree whose nodes store the bits common to all their fingerprints. Two nodes whose
common bits already exceed the Hamming distance threshold cannot contain a near-duplicate pair, so
a top-down self-join prunes whole subtrees. Levels above the fingerprint pages use DataFrame joins;
levels within each remaining pair of pages are traversed inside a task.

The index is built for several sort orders, each using a different subset of bits as its prefix.
The distance budget is split across the prefixes so that every near-duplicate pair is within the
budget of at least one. This allows aggressive pruning at the upper levels with no false negatives.
A tree over more fingerprints discriminates on more bits, so a larger corpus uses more sort orders
with longer prefixes, which yields the same groups at lower cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from studyloom.llm.batches import Batches, Columns, map_batches, map_texts
from studyloom.llm.clusters import UnionFind, connected_components
from studyloom.llm.documents import select_text_bytes, exclude_by_id
from studyloom.llm.ranges import with_exclusive_prefix_sum
from studyloom.runtime.joins import lookup, measure
from studyloom.runtime.lineage import pin_as_table
from studyloom.runtime.skew import key_weights

_BITS = 64
_SEED = 42
_MIN_SORT_ORDERS = 3
_SHINGLES_PER_BATCH = (1 << 16) - 1

# Approximate cost of adding a fingerprint to one more sort order, in fingerprint comparisons.
_SORTING_COST = 128

# Tree fanout above the page level (log2) and within a page.
_UPPER_FANOUT_BITS = 4
_LOWER_FANOUT = 4
_NODE_PAIRS_PER_BATCH = 1 << 12


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` of each document's full text.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles, counting repeats; ties leave it unset. A text shorter than
    one shingle is treated as a single shingle. Null texts and texts with no words hash to zero.

    Rows with a null id and extra columns are ignored, rows are deduplicated by id, and empty input
    produces empty output. A very long text needs tens of times its size in task memory.
    """

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        digests = b"".join(
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        )
        return batch["doc_id"], np.frombuffer(digests, "<i8")

    return map_texts(
        select_text_bytes(docs), hash_batch, "doc_id long, fingerprint long"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 1 << 14,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every document.

    See `compute_fingerprints` for input edge cases and `group_fingerprints` for clustering.
    """
    return group_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance, page_size
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    return exclude_by_id(docs, groups.where("doc_id != component_id"))


def group_fingerprints(
    df: DataFrame, max_distance: int, page_size: int = 1 << 14
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each document's connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. The search is
    exact. Fingerprints, including zero, are deduplicated before indexing, and each task emits a
    spanning forest instead of all its edges.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be 0 to {_BITS - 1}.")
    df = pin_as_table(df.select("doc_id", F.col("fingerprint").alias("node")))
    aggregations = F.min("doc_id").alias("id"), F.count("*").alias("n_docs")
    measured = measure(df.dropna().groupBy("node").agg(*aggregations), pin_as_table)
    distinct_df = measured.frame
    orders = plan_sort_orders(max_distance, measured.n_rows)
    edges = _find_edges(distinct_df, orders, max_distance, page_size)
    components = connected_components(edges, distinct_df.drop("n_docs"))
    duplicate_groups = (
        distinct_df.join(components, "node", "left")
        .where("n_docs > 1 OR component_id IS NOT NULL")
        .select("node", F.coalesce("component_id", "id").alias("component_id"))
    )
    labelled = lookup(
        df,
        duplicate_groups,
        ["node"],
        spread_by=["doc_id"],
        how="left",
        weights=lambda: key_weights(distinct_df, ["node"], "n_docs"),
    )
    return labelled.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    hashes = np.fromiter(hashes, "<u8")
    counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * counts > len(hashes)).tobytes()


@dataclass(frozen=True)
class SortOrder:
    """A sort order's prefix bitmask (`front`) and the prefix's Hamming distance budget (`share`)."""

    front: int
    share: int

    def parts_behind(self, n_blocks: int) -> list[int]:
        """Split the non-prefix bits into roughly equal blocks and return their bitmasks."""
        suffix_bits = [
            1 << bit for bit in reversed(range(_BITS)) if not self.front >> bit & 1
        ]
        boundaries = [len(suffix_bits) * i // n_blocks for i in range(n_blocks + 1)]
        return [sum(suffix_bits[start:end]) for start, end in pairwise(boundaries)]

    def cost(self, max_distance: int, n_fingerprints: int) -> int:
        """Estimate the cost per fingerprint: sorting plus the leaves that cannot be pruned."""
        depth = n_fingerprints.bit_length()
        n_prefix_bits = min(depth, self.front.bit_count())
        return _SORTING_COST + sum(
            comb(n_prefix_bits, prefix_distance)
            * comb(depth - n_prefix_bits, suffix_distance)
            for prefix_distance in range(self.share + 1)
            for suffix_distance in range(max_distance - prefix_distance + 1)
        )


def plan_sort_orders(max_distance: int, n_fingerprints: int) -> list[SortOrder]:
    """Choose sort orders for the index size so every near-duplicate pair fits some order's budget.

    A pair exceeding all the initial budgets would differ in at least `max_distance + 1` bits. When
    it lowers the cost, an order is replaced by several that each extend its prefix with one block
    of the remaining bits. There are enough blocks that a pair within the original budget cannot
    exceed it in all the extended orders.
    """

    def total_cost(orders: list[SortOrder]) -> int:
        return sum(order.cost(max_distance, n_fingerprints) for order in orders)

    def extend_prefix(order: SortOrder) -> list[SortOrder]:
        blocks = order.parts_behind(max_distance - order.share + 1)
        extended = [SortOrder(order.front | block, order.share) for block in blocks]
        return (
            sum(map(extend_prefix, extended), [])
            if total_cost(extended) < total_cost([order])
            else [order]
        )

    masks = SortOrder(0, 0).parts_behind(min(_MIN_SORT_ORDERS, max_distance + 1))
    initial_orders = (
        SortOrder(mask, (max_distance - i) // len(masks))
        for i, mask in enumerate(masks)
    )
    return sum(map(extend_prefix, initial_orders), [])


def _value_for_order(values: list[int]) -> Column:
    """Look up each row's `order` in `values`, which holds one unsigned value per sort order."""
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    return F.array(*(F.lit(value).cast("long") for value in signed))[F.col("order")]


def _gray_rank(df: DataFrame, col_name: str) -> DataFrame:
    """Replace a column of Gray codes with their ranks, offset to sort as signed integers."""
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            col_name, F.col(col_name).bitwiseXOR(F.shiftrightunsigned(col_name, shift))
        )
    return df.withColumn(col_name, F.col(col_name).bitwiseXOR(F.lit(-1 << _BITS - 1)))


def _build_pages(
    distinct_df: DataFrame, orders: list[SortOrder], page_size: int
) -> DataFrame:
    """Split each sort order into fingerprint pages with their bitwise AND (`all`) and OR (`any`)."""
    node = F.col("node")
    prefix_mask = _value_for_order([order.front for order in orders])
    # As in any reflected Gray code, the suffix order is reversed when the prefix has odd parity.
    reflection = F.shiftleft(
        F.bit_count(node.bitwiseAND(prefix_mask)).cast("long"), _BITS - 1
    )
    suffix = node.bitwiseAND(F.bitwise_not(prefix_mask)).bitwiseXOR(reflection)
    codes = distinct_df.select(
        node, F.explode(F.lit(list(range(len(orders))))).alias("order")
    )
    codes = codes.withColumns(
        {"in_front": node.bitwiseAND(prefix_mask), "behind": suffix}
    )
    ranks = _gray_rank(_gray_rank(codes, "in_front"), "behind")
    ranked = with_exclusive_prefix_sum(
        ranks, ["order", "in_front", "behind"], F.lit(1), "position"
    )
    return ranked.groupBy(
        "order", F.expr(f"position div {page_size}").alias("page")
    ).agg(
        F.bit_and("node").alias("all"),
        F.bit_or("node").alias("any"),
        F.sort_array(F.collect_list(F.struct("position", "node")))["node"].alias(
            "members"
        ),
    )


def _candidate_page_pairs(
    pages: DataFrame, n_pages: int, orders: list[SortOrder], max_distance: int
) -> DataFrame:
    """Return the page pairs (`order`, `a`, `b`) that the upper tree levels cannot prune."""
    diff_bits = F.expr("all_a & ~any_b | all_b & ~any_a")
    prefix_diff_bits = diff_bits.bitwiseAND(
        _value_for_order([order.front for order in orders])
    )
    is_candidate = (F.bit_count(diff_bits) <= max_distance) & (
        F.bit_count(prefix_diff_bits)
        <= _value_for_order([order.share for order in orders])
    )
    pairs = pages.sparkSession.range(len(orders)).selectExpr(
        "int(id) AS order", "0L AS a", "0L AS b"
    )
    for shift in reversed(
        range(0, max(1, n_pages - 1).bit_length(), _UPPER_FANOUT_BITS)
    ):
        nodes = pages.groupBy("order", F.shiftright("page", shift).alias("child"))
        nodes = nodes.agg(
            F.bit_and("all"), F.bit_or("any"), F.shiftright("child", _UPPER_FANOUT_BITS)
        )
        for side in "ab":
            side_nodes = nodes.toDF(
                "order", f"child_{side}", f"all_{side}", f"any_{side}", side
            )
            pairs = pairs.join(side_nodes, ["order", side])
        pairs = pairs.where(F.expr("child_a <= child_b") & is_candidate)
        pairs = pairs.selectExpr("order", "child_a AS a", "child_b AS b")
    return pairs


def _find_edges(
    distinct_df: DataFrame, orders: list[SortOrder], max_distance: int, page_size: int
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as the near-duplicate graph."""
    pages = measure(
        _build_pages(distinct_df, orders, page_size), pin_as_table, last=F.max("page")
    )
    pairs = _candidate_page_pairs(
        pages.frame, (pages.metrics["last"] or 0) + 1, orders, max_distance
    )
    for side in "ab":
        members = pages.frame.selectExpr(
            "order", f"page AS {side}", f"members AS members_{side}"
        )
        pairs = pairs.join(members.hint("merge"), ["order", side])

    def search_page_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for order_id, *sides in zip(*batch.columns, strict=True):
                left, right = (side.values.to_numpy() for side in sides)
                forest = UnionFind(len(left) + len(right))
                fingerprints = np.append(left, right)
                for left_indices, right_indices in _find_near_pairs(
                    left, right, orders[order_id.as_py()], max_distance
                ):
                    forest.link(
                        left_indices, right_indices + len(left) * (left[0] != right[0])
                    )
                is_non_root = fingerprints[forest.roots] != fingerprints
                yield fingerprints[is_non_root], fingerprints[forest.roots[is_non_root]]

    return map_batches(
        pairs.select("order", "members_a", "members_b"),
        search_page_pairs,
        "node long, other long",
    )


def _build_tree_levels(
    members: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, per level from the root down, masks of each child subtree's common ones and zeros.

    Padding sets every bit in both masks, so it neither affects its parent nor matches anything.
    """
    padding = (0, _LOWER_FANOUT**depth - len(members))
    ones, zeros = (
        np.pad(bits, padding, constant_values=-1) for bits in (members, ~members)
    )
    levels = []
    for _ in range(depth):
        levels.append(
            tuple(
                bits.view(np.uint64).reshape(-1, _LOWER_FANOUT)
                for bits in (ones, zeros)
            )
        )
        ones, zeros = (np.bitwise_and.reduce(bits, axis=1) for bits in levels[-1])
    return levels[::-1]


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, order: SortOrder, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of near-duplicate index pairs across two pages, or within a single page."""
    depth, same_page = 1, left[0] == right[0]
    while _LOWER_FANOUT**depth < max(len(left), len(right)):
        depth += 1
    trees = list(
        zip(
            _build_tree_levels(left, depth),
            _build_tree_levels(right, depth),
            strict=True,
        )
    )
    prefix_mask = np.uint64(order.front)
    root = np.zeros(1, np.intp)
    stack = [(0, root, root)]
    while stack:
        level, a, b = stack.pop()
        if level == depth:
            yield a, b
            continue
        (ones_a, zeros_a), (ones_b, zeros_b) = trees[level]
        diff_bits = ones_a[a, :, None] & zeros_b[b, None, :]
        diff_bits |= zeros_a[a, :, None] & ones_b[b, None, :]
        within_distance = np.bitwise_count(diff_bits) <= max_distance
        pair, child_a, child_b = np.nonzero(
            within_distance & (np.bitwise_count(diff_bits & prefix_mask) <= order.share)
        )
        a = a[pair] * _LOWER_FANOUT + child_a
        b = b[pair] * _LOWER_FANOUT + child_b
        if same_page:
            a, b = a[a <= b], b[a <= b]
        for start in range(0, len(a), _NODE_PAIRS_PER_BATCH):
            batch_slice = slice(start, start + _NODE_PAIRS_PER_BATCH)
            stack.append((level + 1, a[batch_slice], b[batch_slice]))
