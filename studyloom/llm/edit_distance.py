"""Myers' bit-parallel edit distance between a pattern and its best-matching substring of a text.

Bit vectors with one bit per pattern character encode the vertical deltas of an edit matrix column
(Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming",
1999).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import TypeVar

import numpy as np

# Bit vectors: one Python integer of any width, or an array of 64-bit lanes.
Bits = TypeVar("Bits", int, np.ndarray)

LANE_BITS = 64

# Duplicate documents repeat the same search, so cache recent results for inputs up to this size.
_MAX_CACHED_CHARS = 2048


def _iter_distances(
    match_masks: Iterable[Bits], length: Bits, all_ones: Bits
) -> Iterator[Bits]:
    """Yield the pattern's minimum edit distance to a substring ending at each text character.

    `match_masks` holds, per text character, a bitmask of the pattern positions that match it.
    `vp`/`vn` and `hp`/`hn` are the positive/negative vertical and horizontal deltas, and `d0`
    marks the zero diagonal deltas.
    """
    vp = all_ones
    vn = all_ones ^ all_ones
    distance = length
    last_bit = length - 1
    for eq in match_masks:
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance = distance + ((hp >> last_bit) & 1) - ((hn >> last_bit) & 1)
        hp, hn = hp << 1, hn << 1
        vp = (hn | ~(d0 | hp)) & all_ones
        vn = hp & d0 & all_ones
        yield distance


def min_distances(match_masks: Iterable[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """Return the minimum distance per pattern-text pair, for patterns up to `LANE_BITS` long."""
    lengths = lengths.astype(np.uint64)
    best_distances = lengths.copy()
    for distances in _iter_distances(match_masks, lengths, ~np.zeros_like(lengths)):
        np.minimum(best_distances, distances, out=best_distances)
    return best_distances


def _first_best_end(pattern: str, text: str) -> tuple[int, int]:
    masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    scores = _iter_distances(
        map(masks.__getitem__, text), len(pattern), (1 << len(pattern)) - 1
    )
    distances = [len(pattern), *scores]
    best_distance = min(distances)
    return best_distance, distances.index(best_distance)


def best_match(pattern: str, text: str) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the substring of `text` closest to `pattern`.

    The pattern may have any length. Ties go to the earliest end, then to the shortest substring.
    """
    is_cacheable = len(pattern) + len(text) <= _MAX_CACHED_CHARS
    return (_cached_match if is_cacheable else _match)(pattern, text)


def _match(pattern: str, text: str) -> tuple[int, int, int]:
    distance, end = _first_best_end(pattern, text)
    window = text[max(0, end - len(pattern) - distance) : end]
    length = (
        _first_best_end(pattern[::-1], window[::-1])[1] if distance else len(pattern)
    )
    return distance, end - length, end


_cached_match = lru_cache(maxsize=1 << 13)(_match)
