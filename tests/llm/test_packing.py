"""Test bulk best-fit packing against the sequential algorithm, and document round trips."""

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import pytest

from studyloom.llm.packing import assemble_sequences, tokenize_and_split, pack_best_fit
from studyloom.llm.queries import END_ID, packed_pieces, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    plain_ids,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import session_settings

PIECES_SCHEMA = "doc_id long, piece int, length long"


def count_best_fit_sequences(lengths, capacity):
    """Return the number of sequences used by sequential best-fit decreasing."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length)
    return len(gaps)


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packing_skewed_lengths_is_close_to_sequential_best_fit(spark):
    rng = random.Random(0)
    lengths = [min(512, int(rng.lognormvariate(4.5, 1)) + 1) for _ in range(2000)] + [
        90
    ] * 1000
    pieces_df = table(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed = pack_best_fit(pieces_df, 512).collect()
    assert [row.length for row in sorted(packed)] == lengths
    assert validate_and_count_sequences(packed, 512) <= 1.01 * count_best_fit_sequences(
        lengths, 512
    )


def test_packing_without_short_pieces_is_close_to_sequential_best_fit(spark):
    rng = random.Random(0)
    lengths = [rng.randint(700, 2100) for _ in range(20_000)]
    pieces_df = table(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packed = pack_best_fit(pieces_df, 4096).collect()
    assert [row.length for row in sorted(packed)] == lengths
    assert validate_and_count_sequences(
        packed, 4096
    ) <= 1.005 * count_best_fit_sequences(lengths, 4096)


@pytest.mark.parametrize(
    ("length", "n_sequences"), [(1, 6), (34, 300), (51, 600), (100, 600)]
)
def test_equal_lengths_are_packed_optimally(spark, length, n_sequences):
    pieces_df = table(spark, [(n, 0, length) for n in range(600)], PIECES_SCHEMA)
    assert (
        validate_and_count_sequences(pack_best_fit(pieces_df, 100).collect(), 100)
        == n_sequences
    )


def test_uses_smallest_fitting_gap_and_breaks_ties_by_key(spark):
    lengths = [7, 6, 8, 3, 3, 2, None, 0, 11]
    pieces_df = table(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packed = sorted(pack_best_fit(with_conflicting_columns(pieces_df), 10).collect())
    placements = [(row.sequence_id, row.offset) for row in packed]
    assert placements == [
        (1, 0),
        (0, 0),
        (2, 0),
        (1, 7),
        (0, 6),
        (2, 8),
        *[(None, None)] * 3,
    ]
    assert {row.size for row in packed} == {"x"}


def test_documents_round_trip_through_packing(spark):
    texts = {
        1: generate_text(1, 20_000),
        2: "a " * 63,
        3: "a " * 64,
        4: generate_text(4, 9),
        5: generate_text(5, 15),
    }
    pieces_df = tokenize_and_split(
        create_documents_df(spark, texts, odd=True), vocabulary_path(), 64, END_ID
    )
    packed_df = pack_best_fit(pieces_df, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = sorted(packed_df.collect())
    restored = defaultdict(bytes)
    for row in rows:
        assert row.start == 64 * row.piece == len(restored[row.doc_id]) // 4
        restored[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert restored == {
        doc_id: plain_ids(text) for doc_id, text in (texts | EDGE_CASE_TEXTS).items()
    }
    assert [(row.doc_id, row.length) for row in rows if row.doc_id in (2, 3)] == [
        (2, 64),
        (3, 64),
        (3, 1),
    ]
    assert validate_and_count_sequences(rows, 64) == len(sequences)


def test_query_packs_every_piece_of_sample_corpus(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = plain_ids(text)
        pieces = enumerate(
            ids[start : start + 4 * 4096] for start in range(0, len(ids), 4 * 4096)
        )
        expected += [
            (doc_id, n, 4096 * n, len(piece) // 4, zlib.crc32(piece))
            for n, piece in pieces
        ]
    rows = sorted(packed_pieces(spark, sample_dir).collect())
    assert [row[:5] for row in rows] == expected
    baseline_count = count_best_fit_sequences([row.length for row in rows], 4096)
    assert validate_and_count_sequences(rows, 4096) <= 1.01 * baseline_count


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_and_split(
        create_documents_df(spark, {}), vocabulary_path(), 64, END_ID
    )
    assert pack_best_fit(pieces_df, 64).select("sequence_id", "offset").collect() == []
