"""Test suffix-array deduplication against a reference that tracks every previously seen window."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyloom.llm import suffix_dedup
from studyloom.llm.queries import repeat_removal
from studyloom.llm.suffix_buckets import (
    find_anchor_runs,
    bucket_pointers,
    build_suffix_array,
)
from studyloom.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text


def reference_dedup(texts, window):
    """Return each document's size in bytes, removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        deduped_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=True)
            if not is_removed
        )
        result[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"\1+", removed)],
            deduped_bytes,
        )
    return result


def collect_by_doc_id(df):
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in df.collect()
    }


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"abababab"]), min_size=1),
    st.integers(1, 40),
)
def test_bucket_pointers_sort_suffixes_by_prefix(parts, depth):
    data = b"".join(parts)
    pointers = bucket_pointers(data, np.arange(len(data), 0, -1), depth)
    pairs = sorted(
        {(data[n : n + depth], pointers[n]) for n in range(len(data) - depth + 1)}
    )
    assert len({prefix for prefix, _ in pairs}) == len(pairs)
    assert (np.diff([pointer for _, pointer in pairs]) > 0).all()


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9])).map(b"".join))
)
def test_suffix_array_sorts_suffixes_of_multiple_texts(texts):
    suffix_lengths = np.array(
        [length for text in texts for length in range(len(text), 0, -1)], int
    )
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    suffix_array = build_suffix_array(
        b"".join(texts), suffix_lengths, len(suffix_lengths)
    )
    assert [suffixes[n] for n in suffix_array] == sorted(suffixes)


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", min_size=12, max_size=120).map(str.encode), min_size=1),
    st.integers(1, 12),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts, gram):
    anchors, covered = {}, []
    for anchor, row, start, n_windows, _ in zip(
        *find_anchor_runs(texts, 12, gram), strict=True
    ):
        for offset in range(start, start + n_windows):
            covered.append((row, offset))
            assert (
                anchors.setdefault(texts[row][offset : offset + 12], anchor) == anchor
            )
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]


@pytest.mark.parametrize(
    ("window", "gram", "bucket_bytes"), [(100, 32, 1 << 18), (100, 32, 400), (9, 4, 60)]
)
def test_dedup_matches_reference_regardless_of_bucket_size(
    spark, window, gram, bucket_bytes
):
    rng = random.Random(0)
    passage = generate_text(-1, 60, "é ü ka to 😀")
    shared_parts = {
        n: passage[rng.randrange(90) :][: rng.randrange(150)] for n in range(2, 120)
    }
    texts = {
        n: generate_text(n, 20) + part + generate_text(-n, 9)
        for n, part in shared_parts.items()
    }
    long_text = generate_text(7, 30_000)
    texts |= {
        -(2**63): passage,
        -5: passage,
        2**63 - 1: passage,
        200: "a" * 5000,
        201: "a" * 100,
    }
    texts |= {
        202: "ab " * 700,
        203: long_text + long_text[65_400:65_700],
        204: long_text[:99],
        205: long_text[99:199],
    }
    result_df = remove_repeats(
        create_documents_df(spark, texts, odd=True), window, gram, bucket_bytes
    )
    assert collect_by_doc_id(result_df) == reference_dedup(
        texts | EDGE_CASE_TEXTS, window
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, {})).count() == 0


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    expected = {
        doc_id: (
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (size, spans, deduped_bytes) in reference_dedup(
            sample_texts, 100
        ).items()
    }
    assert {
        row.doc_id: tuple(row[1:])
        for row in repeat_removal(spark, sample_dir).collect()
    } == expected


def test_common_line_is_not_split_into_single_windows(spark, monkeypatch):
    line = generate_text(-1, 60)[:80]
    original_pin_as_table = suffix_dedup.pin_as_table
    row_counts = []
    texts = {
        n: generate_text(n, 30) + line + generate_text(1000 + n, 30) for n in range(300)
    }

    def spy_pin_as_table(df):
        row_counts.append((pinned_df := original_pin_as_table(df)).count())
        return pinned_df

    monkeypatch.setattr(suffix_dedup, "pin_as_table", spy_pin_as_table)
    result_df = remove_repeats(create_documents_df(spark, texts), bucket_bytes=4000)
    assert collect_by_doc_id(result_df) == reference_dedup(texts, 100)
    assert sum(row_counts) < 15 * len(texts)


def test_sorts_only_buckets_that_may_contain_duplicates(monkeypatch):
    original_first_occurrences = suffix_dedup.first_occurrences
    captured_texts = []

    def spy_first_occurrences(texts, window):
        captured_texts.extend(texts)
        return original_first_occurrences(texts, window)

    monkeypatch.setattr(suffix_dedup, "first_occurrences", spy_first_occurrences)
    runs = {
        "anchor": [1, 2, 3, 3],
        "anchored_once": [True, False, True, True],
        "doc_id": [1, 2, 3, 4],
        "start": [5, 0, 0, 0],
        "text": [b"wxyz", b"aaaa", b"bcde", b"cdef"],
    }
    batches = suffix_dedup._find_first_occurrences([pa.record_batch(runs)], 3)
    actual = sorted(row for columns in batches for row in zip(*columns, strict=True))
    assert actual == [(1, 5, 7), (2, 0, 1), (3, 0, 2), (4, 1, 2)]
    assert captured_texts == [b"aaaa", b"bcde", b"cdef"]
