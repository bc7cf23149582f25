"""Task-local routines for finding duplicate windows: minimizer anchoring and suffix sorting."""

import numpy as np

from studyloom.llm.batches import run_start_mask, run_starts

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maximum amount of text that can be anchored in one call.
MAX_BLOCK_BYTES = 1 << 24
_POSITION_BITS = np.uint64(MAX_BLOCK_BYTES - 1)

# Maximum anchor occurrences per run. This bounds the run length and splits long periodic texts
# into identical runs.
_OCCURRENCES_PER_RUN = 32

# The q-gram keys of the initial buckets reserve one byte of a machine word for their length.
_BUCKET_GRAM = _WORD_BYTES - 1

# Buckets are refined in this many passes, each reusing the results of earlier passes.
_N_WAVES = 4

_COMPARED_BYTES = 256 << 10


def _pack_qgrams(data: bytes, length: int) -> np.ndarray:
    """Pack the `length` bytes (at most 8) at each position into an order-preserving integer."""
    words = np.ndarray(len(data), ">u8", data + bytes(_WORD_BYTES), strides=1)
    return words.astype(np.uint64) >> 8 * (_WORD_BYTES - length)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values ^= values >> 29
    values *= _HASH_MULTIPLIER
    return values


def _doubling_offsets(length: int, target_length: int) -> list[int]:
    """Return the offsets that extend `length` to `target_length`, at most doubling it per step."""
    offsets = []
    while length < target_length:
        offsets.append(min(length, target_length - length))
        length += offsets[-1]
    return offsets


def _starts_and_suffix_lengths(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's offset once concatenated, and each position's suffix length in its text."""
    lengths = np.fromiter(map(len, texts), np.int32)
    ends = np.cumsum(lengths, dtype=np.int32)
    return ends - lengths, np.repeat(ends, lengths) - np.arange(
        ends[-1], dtype=np.int32
    )


def find_anchor_runs(
    texts: list[bytes], window: int, qgram_size: int
) -> tuple[np.ndarray, ...]:
    """Group the windows of `texts` into consecutive runs with the same anchor.

    Every text must be at least `window` bytes long. A window's anchor is its minimizer, the
    smallest hash among its q-grams of `qgram_size` bytes, so identical windows have the same anchor
    regardless of position. Returns each run's anchor, text index, first window offset, window count
    and number of anchor occurrences.
    """
    text_starts, suffix_lengths = _starts_and_suffix_lengths(texts)
    packed_length = min(qgram_size, _WORD_BYTES)
    hashes = _mix_hash(_pack_qgrams(b"".join(texts), packed_length))
    for offset in _doubling_offsets(packed_length, qgram_size):
        hashes = _mix_hash(
            _mix_hash(hashes[:-offset] + _HASH_MULTIPLIER) + hashes[offset:]
        )
    # Store each hash's position in its low bits so the window minimum also gives the argmin.
    minimizers = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    for offset in _doubling_offsets(1, window - qgram_size + 1):
        minimizers = np.minimum(minimizers[:-offset], minimizers[offset:])
    is_new_minimizer = run_start_mask(minimizers)
    is_new_minimizer[text_starts] = True
    first_windows = np.flatnonzero(
        is_new_minimizer & (suffix_lengths[: len(minimizers)] >= window)
    )
    anchors = hashes[minimizers[first_windows] & _POSITION_BITS]
    rows = np.searchsorted(text_starts, first_windows, side="right") - 1
    occurrence_indices = np.arange(len(first_windows)) - run_starts(
        run_start_mask(anchors) | run_start_mask(rows)
    )
    run_offsets = np.flatnonzero(occurrence_indices % _OCCURRENCES_PER_RUN == 0)
    n_occurrences = np.diff(run_offsets, append=len(first_windows))
    first_windows = first_windows[run_offsets]
    rows = rows[run_offsets]
    n_windows = np.minimum(
        np.diff(first_windows, append=len(suffix_lengths)),
        suffix_lengths[first_windows] - window + 1,
    )
    return (
        anchors[run_offsets].view(np.int64),
        rows,
        first_windows - text_starts[rows],
        n_windows,
        n_occurrences,
    )


def _initial_keys(data: bytes, suffix_lengths: np.ndarray) -> np.ndarray:
    """Pack each suffix's q-gram, truncated at the end of its text, and that length into a sort key."""
    lengths = np.minimum(suffix_lengths, _BUCKET_GRAM).astype(np.uint64)
    padding_bits = 8 * (_BUCKET_GRAM - lengths)
    return (
        _pack_qgrams(data, _BUCKET_GRAM) >> padding_bits << padding_bits + 8 | lengths
    )


def _in_shared_bucket(is_bucket_start: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes in non-singleton buckets, given a mask of bucket starts."""
    return ~(is_bucket_start & np.append(is_bucket_start[1:], True))


def build_suffix_array(
    data: bytes, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Build the suffix array of `data`, sorted by at least the first `depth` bytes.

    Suffixes are truncated to `suffix_lengths` and initially bucketed by q-gram. A suffix's bucket
    pointer is the index where its bucket starts. A bucket with an n-byte common prefix is sorted by
    the pointers of the suffixes n bytes later, and its sub-buckets are refined until they are
    singletons or reach `depth`. Pointers are updated immediately, so a bucket sorted by fully
    refined pointers is itself fully refined in one step (Schürmann and Stoye, "An incomplex
    algorithm for fast suffix array construction", 2007).
    """
    keys = _initial_keys(data, suffix_lengths)
    suffixes = np.argsort(keys)
    is_bucket_start = run_start_mask(keys[suffixes])
    # Both arrays end with a sentinel for the empty suffix, which sorts first and is fully refined.
    pointers = np.full(len(data) + 1, -1)
    prefix_lengths = np.append(np.full(len(data), _BUCKET_GRAM), depth)
    pointers[suffixes] = run_starts(is_bucket_start)

    def refine_buckets(indices: np.ndarray) -> np.ndarray:
        """Split the buckets at these suffix array indices and return the indices left to refine."""
        members = suffixes[indices]
        offsets = prefix_lengths[indices]
        next_pointers = pointers[
            np.where(offsets < suffix_lengths[members], members + offsets, -1)
        ]
        keys = (pointers[members] << 32) + next_pointers
        order = np.argsort(keys)
        members = members[order]
        is_bucket_start = run_start_mask(keys[order])
        new_prefix_lengths = offsets + prefix_lengths[next_pointers[order]]
        suffixes[indices], prefix_lengths[indices] = members, new_prefix_lengths
        pointers[members] = indices[run_starts(is_bucket_start)]
        return indices[
            _in_shared_bucket(is_bucket_start) & (new_prefix_lengths < depth)
        ]

    pass_ids = pointers[suffixes] * _N_WAVES // len(pointers)
    needs_refinement = _in_shared_bucket(is_bucket_start)
    for pass_id in range(_N_WAVES):
        indices = np.flatnonzero(needs_refinement & (pass_ids == pass_id))
        while len(indices):
            indices = refine_buckets(indices)
    return suffixes


def bucket_pointers(data: bytes, suffix_lengths: np.ndarray, depth: int) -> np.ndarray:
    """Rank suffixes by their first `depth` bytes. Only valid for suffixes at least that long.

    Pointer reuse can separate suffixes by bytes beyond `depth`. Suffixes with equal prefixes are
    still adjacent in the suffix array, so their buckets are merged by comparing the bytes.
    """
    suffixes = build_suffix_array(data, suffix_lengths, depth)
    suffixes = suffixes[suffix_lengths[suffixes] >= depth]
    prefixes = np.ndarray(len(data), f"S{depth}", data + bytes(depth), strides=1)
    is_bucket_start = np.ones(len(suffixes), bool)
    batch_size = max(1, _COMPARED_BYTES // depth)
    for start in range(1, len(suffixes), batch_size):
        is_bucket_start[start : start + batch_size] = run_start_mask(
            prefixes[suffixes[start - 1 : start + batch_size]]
        )[1:]
    pointers = np.zeros(len(data), np.int64)
    pointers[suffixes] = run_starts(is_bucket_start)
    return pointers


def first_occurrences(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each run of windows not seen earlier in `texts`."""
    text_starts, suffix_lengths = _starts_and_suffix_lengths(texts)
    windows = np.flatnonzero(suffix_lengths >= window)
    buckets = bucket_pointers(b"".join(texts), suffix_lengths, window)[windows]
    min_positions = np.full(len(suffix_lengths), len(suffix_lengths))
    np.minimum.at(min_positions, buckets, windows)
    distinct_windows = windows[min_positions[buckets] == windows]
    is_run_start = run_start_mask(distinct_windows - np.arange(len(distinct_windows)))
    first_windows = distinct_windows[is_run_start]
    last_windows = distinct_windows[np.roll(is_run_start, -1)]
    rows = np.searchsorted(text_starts, first_windows, side="right") - 1
    return rows, first_windows - text_starts[rows], last_windows + 1 - text_starts[rows]
