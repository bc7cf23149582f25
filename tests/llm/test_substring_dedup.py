"""Test that substring deduplication matches an exact reference despite sketch false positives."""

import random
import re
from collections import Counter
from itertools import groupby

import duckdb
import numpy as np
import pytest

from studyloom.llm import queries
from studyloom.llm.count_min import Sketch
from studyloom.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import to_multiset


def reference_dedup(texts, window):
    first_doc_ids, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        )
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result[doc_id] = (
            len(words),
            len(removed),
            [(run[0], run[-1] + 1) for run in runs],
            deduped_text,
        )
    return result


def run_dedup(docs_df, window, **options):
    rows = remove_repeated_windows(docs_df, window, **options).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row[1:] for row in rows}


def generate_overlapping_documents(n_docs):
    """Generate texts with shared and unique passages, mixed whitespace, duplicates and internal repeats."""
    rng = random.Random(5)
    passages = [generate_text(n, 3 + 4 * n) for n in range(25)]
    texts = {}
    for doc_id in range(-5, n_docs):
        parts = [
            *rng.choices(passages, k=3),
            generate_text(1000 + doc_id, rng.randint(0, 30)),
        ]
        texts[doc_id] = (
            rng.choice([" ", "\t\n", " \x0b\x0c\r", "\xa0"]).join(parts) + " "
        )
    unshared_passage = generate_text(77, 40)
    return texts | {
        500: texts[3],
        501: texts[3].upper(),
        502: f"{unshared_passage} {unshared_passage}",
        503: " \n ",
    }


@pytest.mark.parametrize("window", [1, 2, 5, 13, 70])
def test_dedup_matches_reference(spark, window):
    texts = generate_overlapping_documents(60) | {
        600: "la " * 300,
        601: "la " * 90 + "end",
        2**62: "said twice",
    }
    actual = run_dedup(
        create_documents_df(spark, texts, odd=True), window, partition_bytes=8000
    )
    assert actual == reference_dedup(texts | EDGE_CASE_TEXTS, window)


def test_saturated_sketch_does_not_change_result(spark):
    texts = generate_overlapping_documents(40)
    assert run_dedup(
        create_documents_df(spark, texts), 13, sketch=Sketch(1, 0)
    ) == reference_dedup(texts, 13)


def test_handles_skew_from_passage_shared_by_all_documents(spark, tight_limits):
    shared_passages = generate_text(-1, 6), generate_text(-1, 26)
    texts = {
        n: f"{generate_text(n, 20)} {shared_passages[n % 2]} {generate_text(n + 99, 9)}"
        for n in range(60)
    }
    assert run_dedup(create_documents_df(spark, texts), 13) == reference_dedup(
        texts, 13
    )


def test_very_long_texts_are_fully_scanned(spark):
    long_text = generate_text(1, 120_000)
    texts = {
        1: long_text,
        2: f"{generate_text(2, 70_000)} {long_text[-500:]}",
        3: long_text,
    }
    assert run_dedup(create_documents_df(spark, texts), 13) == reference_dedup(
        texts, 13
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: "too short"}, {1: generate_text(1, 50), 2: generate_text(2, 50)}]
)
def test_handles_input_without_duplicates(spark, texts):
    assert run_dedup(create_documents_df(spark, texts), 13) == reference_dedup(
        texts, 13
    )


def test_sketch_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    unique_hashes = rng.integers(0, 2**64, 60_000, np.uint64)
    hashes = rng.permutation(
        np.concatenate(
            [unique_hashes, unique_hashes[:900], unique_hashes[:1].repeat(2000)]
        )
    )
    sketch = Sketch.sized_for(len(hashes), n_tasks=3)
    exact_counts = Counter(sketch.locate(hashes).tolist())
    shards = {}
    for partition, partition_hashes in enumerate(np.array_split(hashes, 5)):
        for _, shard, *entries in zip(
            *sketch.of_partition(partition, partition_hashes), strict=True
        ):
            shards.setdefault(int(shard), []).append(entries)
    candidates = set()
    for shard, parts in shards.items():
        addresses, counts = map(b"".join, zip(*parts, strict=True))
        addresses = np.frombuffer(addresses, "<u4")
        estimates = sketch.estimates(addresses, np.frombuffer(counts, "u1"))
        candidates.update(
            shard << 32 | address for address in addresses[estimates > 1].tolist()
        )
    duplicates = {location for location, count in exact_counts.items() if count > 1}
    assert duplicates <= candidates and 0 < len(candidates - duplicates) < 0.02 * len(
        unique_hashes
    )


def test_sketch_scales_by_adding_shards_of_bounded_size():
    small, large = (Sketch.sized_for(n_items, n_tasks=8) for n_items in (10**9, 10**13))
    assert small.line_bits == large.line_bits and large.n_shards > 9000 * small.n_shards


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.WINDOW_REMOVAL_SQL)
        columns = expected.columns
        rows = expected.fetchall()
    result_df = queries.window_removal(spark, sample_dir)
    assert result_df.columns == columns and to_multiset(result_df) == to_multiset(rows)
    assert any(row[2] for row in rows)
