"""Approximate string matching index for benchmark items, with lookups independent of item count.

An item with an error budget of k edits is split into k + 1 pieces, so by the pigeonhole principle
at least one piece of any occurrence matches exactly. Moreover, if every exact piece were followed
by one with two errors, the item would exceed its budget. Some exact piece is therefore either last
or followed by a piece with at most one error. In that next piece, either the first half matches
exactly in place, or the second half matches exactly, shifted by at most one character.

Each text is hashed once. Each exact piece hit costs four probes for those halves, regardless of how
many items share the piece. Candidates are verified with Myers' algorithm: first in 64-character
lanes, vectorised over thousands of positions, and then against the full item. Until that last step,
long items are split into sections of several pieces, one of which must have fewer errors than
pieces. No step produces false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np

from studyloom.llm import letters
from studyloom.llm.batches import run_start_mask, stretches
from studyloom.llm.edit_distance import LANE_BITS, best_match, min_distances
from studyloom.llm.hashing import BASE, RollingHash

# Number of characters processed per chunk.
CHUNK_CHARS = 512 << 10

# Maximum characters hashed per piece. Hashing more would not improve selectivity.
_HASHED_CHARS = 16

# Sections have 1x to 2x _SECTION_PIECES pieces and are checked in at most _SECTION_LANES lanes.
_SECTION_PIECES = 16
_SECTION_LANES = 8

# Lanes bucket characters into this many classes. Collisions can only lower the edit distance.
_N_CLASSES = 32

_POSITIONS_PER_BATCH = 1 << 20
_LANES_PER_BATCH = 1 << 13

# Below this many candidates, it is faster to verify them individually.
_MIN_LANES = 24

# (text row, item id, start offset, end offset, edit distance, error budget)
Match = tuple[int, int | None, int, int, int, int]


class NormalisedTexts:
    """Concatenated texts normalised to single-spaced words, with a map to the original offsets."""

    def __init__(self, texts: list[str]):
        codes, self._origins = letters.fold_texts(texts, letters.LETTERS_AND_DIGITS)
        in_word = codes != letters.SPACE
        self._sources = np.flatnonzero(in_word | np.roll(in_word, 1))
        self.codes = codes[self._sources]
        self.starts = np.searchsorted(self._sources, self._origins)
        self.ends = np.maximum(self.starts[:-1], self.starts[1:] - 1)

    def text(self, start: int, end: int) -> str:
        """Return the normalised text in the range [`start`, `end`)."""
        return (
            self.codes[start:end]
            .astype("<u4", copy=False)
            .tobytes()
            .decode("utf-32-le")
        )

    def original(self, row: int, position: int) -> int:
        """Map a normalised `position` to its offset in the original text of `row`."""
        return int(self._sources[position] - self._origins[row])


def _hash_key(
    piece_hashes: np.ndarray, half_hashes: np.ndarray, is_second: bool
) -> np.ndarray:
    return ((piece_hashes ^ piece_hashes >> 31) + is_second) * np.uint64(
        BASE
    ) + half_hashes


class _HashFilter:
    """A single-hash Bloom filter that rejects most non-members with one lookup."""

    def __init__(self, hashes: np.ndarray):
        n_bits = max(19, (8 * len(hashes)).bit_length())
        self._shift = 64 - n_bits
        self._seen = np.zeros(1 << n_bits, bool)
        self._seen[hashes >> self._shift] = True

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self._seen.take((hashes >> self._shift).view(np.int64)))


def _expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


class PieceIndex:
    """A search index over (`item_id`, `text`) pairs. Skips items with no letters or digits."""

    def __init__(self, items: Iterable[tuple[int | None, str]], error_rate: float):
        items, ids_by_pattern = list(items), defaultdict(set)
        for chunk in stretches(np.array([len(text) for _, text in items]), CHUNK_CHARS):
            normalised = NormalisedTexts([text for _, text in items[chunk]])
            for (item_id, _), *bounds in zip(
                items[chunk], normalised.starts, normalised.ends, strict=False
            ):
                ids_by_pattern[normalised.text(*bounds)].add(item_id)
        ids_by_pattern.pop("", None)
        self._patterns = list(ids_by_pattern)
        self._ids = list(map(tuple, ids_by_pattern.values()))
        self._item_lengths = np.array(list(map(len, self._patterns)), np.int64)
        self._item_budgets = (self._item_lengths * error_rate).astype(np.int64)
        if not self._patterns:
            return
        sections = list(self._sections())
        self._owners, self._origins, self._lengths, self._budgets = np.array(
            sections
        ).T.copy()
        # The last piece has no following piece to probe, so it is 1.5x as long to compensate.
        self._piece_chars = np.maximum(1, 2 * self._lengths // (2 * self._budgets + 3))
        self._first_lane = np.append(0, np.cumsum(-(-self._lengths // LANE_BITS)))
        texts = [
            self._patterns[i][offset : offset + length]
            for i, offset, length, _ in sections
        ]
        tables = (
            self._tables(texts, chunk)
            for chunk in stretches(self._lengths, CHUNK_CHARS)
        )
        piece_hashes, keys, postings, self._equalities = map(
            np.concatenate, zip(*tables, strict=True)
        )
        order = np.argsort(keys)
        self._piece_filter = _HashFilter(piece_hashes)
        self._key_filter = _HashFilter(keys)
        self._keys = keys[order]
        self._uses = postings[order]

    def _sections(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield the pattern index, offset, length and error budget of each section."""
        for pattern_idx, pattern in enumerate(self._patterns):
            n_pieces = int(self._item_budgets[pattern_idx]) + 1
            n_sections = max(1, n_pieces // _SECTION_PIECES)
            for first, last in pairwise(
                n_pieces * i // n_sections for i in range(n_sections + 1)
            ):
                start = len(pattern) * first // n_pieces
                end = len(pattern) * last // n_pieces
                yield pattern_idx, start, end - start, last - first - 1

    def _tables(self, texts: list[str], chunk: slice) -> tuple[np.ndarray, ...]:
        """Build piece hashes, keys, (section, offset) postings and lane masks for one chunk."""
        codes = np.frombuffer("".join(texts[chunk]).encode("utf-32-le"), "<u4")
        hashes = RollingHash(codes, _HASHED_CHARS)
        lengths = self._lengths[chunk]
        sections, piece_idx = _expand_group_indices(self._budgets[chunk] + 1)
        sizes = self._piece_chars[chunk][sections]
        width = np.minimum(sizes, _HASHED_CHARS)
        offsets = (piece_idx + 1) * sizes
        ends = (np.cumsum(lengths) - lengths)[sections] + offsets
        half = width // 2
        piece_hashes = hashes.at(ends - width, width)
        has_next = piece_idx < self._budgets[chunk][sections]
        first_keys = _hash_key(piece_hashes, hashes.at(ends, half), False)
        second_keys = _hash_key(piece_hashes, hashes.at(ends + half, half), True)[
            has_next
        ]
        postings = np.column_stack([sections + chunk.start, offsets]).astype(np.int32)

        char_sections, positions = _expand_group_indices(lengths)
        lanes = (
            self._first_lane[chunk][char_sections]
            - self._first_lane[chunk.start]
            + positions // LANE_BITS
        )
        masks = np.zeros((lanes[-1] + 1) * _N_CLASSES, np.uint64)
        bits = np.uint64(1) << (positions % LANE_BITS).astype(np.uint64)
        np.add.at(masks, lanes * _N_CLASSES + codes % _N_CLASSES, bits)
        return (
            piece_hashes,
            np.append(first_keys, second_keys),
            np.concatenate([postings, postings[has_next]]),
            masks,
        )

    @cached_property
    def _widths(self) -> list[int]:
        return np.unique(np.minimum(self._piece_chars, _HASHED_CHARS)).tolist()

    def matches(self, texts: list[str]) -> Iterator[Match]:
        """Yield the match with the lowest edit distance per item and text, the earliest on ties."""
        if not self._patterns:
            return
        docs = NormalisedTexts(texts)
        windows = zip(*(column.tolist() for column in self._windows(docs)), strict=True)
        for (pattern_idx, row), group in groupby(
            windows, key=lambda window: window[:2]
        ):
            budget, best = int(self._item_budgets[pattern_idx]), None
            for *_, low, high in group:
                distance, start, end = best_match(
                    self._patterns[pattern_idx], docs.text(low, high)
                )
                if distance < (best[-1] if best else budget + 1):
                    last_offset = docs.original(row, low + end - 1)
                    best = docs.original(row, low + start), last_offset + 1, distance
                if not distance:
                    break
            if best:
                yield from (
                    (row, item_id, *best, budget) for item_id in self._ids[pattern_idx]
                )

    def _windows(self, docs: NormalisedTexts) -> tuple[np.ndarray, ...]:
        """Return the pattern index, row and bounds of each candidate window to verify."""
        max_len = self._item_lengths.max()
        classes = (docs.codes % _N_CLASSES).astype(np.uint8)
        shape = len(self._owners), len(docs.ends), len(docs.codes) + max_len + 1
        candidates = np.empty(0, np.int64)
        for sections, ends, offsets in self._hits(
            RollingHash(docs.codes, _HASHED_CHARS + 1)
        ):
            rows = np.searchsorted(docs.starts, ends) - 1
            hits = np.sort(
                np.ravel_multi_index((sections, rows, ends - offsets + max_len), shape)
            )
            sections, rows, starts = np.unravel_index(hits[run_start_mask(hits)], shape)
            item_coords = self._owners[sections], rows, starts - self._origins[sections]
            may_match = self._may_match(sections, starts - max_len, classes)
            candidates = np.union1d(
                candidates, np.ravel_multi_index(item_coords, shape)[may_match]
            )
        patterns, rows, starts = np.unravel_index(candidates, shape)
        starts = starts - max_len
        budgets = self._item_budgets[patterns]
        low = np.maximum(starts - budgets, docs.starts[rows])
        high = np.minimum(
            starts + self._item_lengths[patterns] + budgets, docs.ends[rows]
        )
        is_start = (
            run_start_mask(patterns) | run_start_mask(rows) | (low > np.roll(high, 1))
        )
        return (
            patterns[is_start],
            rows[is_start],
            low[is_start],
            high[np.roll(is_start, -1)],
        )

    def _hits(
        self, hashes: RollingHash
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of piece hits as (section, end offset in text, end offset in section)."""
        ends, keys = [], []
        for width in self._widths:
            piece_hashes = hashes.everywhere(width)
            half = width // 2
            hits = self._piece_filter.passing(piece_hashes)
            piece_hashes = piece_hashes[hits]
            hits = hits + width
            for is_second, gap in (
                (False, 0),
                (True, half - 1),
                (True, half),
                (True, half + 1),
            ):
                probes = _hash_key(piece_hashes, hashes.at(hits + gap, half), is_second)
                candidates = self._key_filter.passing(probes)
                ends.append(hits[candidates])
                keys.append(probes[candidates])
        order = np.argsort(keys := np.concatenate(keys))
        left, right = (
            np.searchsorted(self._keys, keys[order], side) for side in ("left", "right")
        )
        ends = np.concatenate(ends)[order]
        for batch in stretches(right - left, _POSITIONS_PER_BATCH):
            probes, posting_idx = _expand_group_indices(right[batch] - left[batch])
            sections, offsets = self._uses.take(
                left[batch][probes] + posting_idx, axis=0
            ).T
            yield sections, ends[batch][probes], offsets

    def _may_match(
        self, sections: np.ndarray, starts: np.ndarray, text: np.ndarray
    ) -> np.ndarray:
        """Check whether each section's per-lane minimum edit distances sum to within its budget."""
        budgets = self._budgets[sections]
        lengths = self._lengths[sections]
        # Sort by budget, since each batch runs for as many steps as its largest budget requires.
        remaining = budgets.copy()
        active = np.argsort(budgets)
        for lane in range(_SECTION_LANES):
            active = active[
                (remaining[active] >= 0) & (lengths[active] > lane * LANE_BITS)
            ]
            if len(active) < _MIN_LANES:
                break
            for batch_start in range(0, len(active), _LANES_PER_BATCH):
                batch = active[batch_start : batch_start + _LANES_PER_BATCH]
                sizes = np.minimum(lengths[batch] - lane * LANE_BITS, LANE_BITS)
                mask_offsets = (self._first_lane[sections[batch]] + lane) * _N_CLASSES
                scan_starts = starts[batch] + lane * LANE_BITS - budgets[batch]
                eq_masks = (
                    self._equalities.take(
                        mask_offsets + text.take(scan_starts + step, mode="clip")
                    )
                    for step in range((sizes + 2 * budgets[batch]).max())
                )
                remaining[batch] -= min_distances(eq_masks, sizes).astype(np.int64)
        return remaining >= 0
