"""Test interval operators against brute-force implementations."""

import random
from collections import Counter

from pyspark.sql import functions as F

from studyloom.operators.intervals import (
    MAX_DIRECT_INTERVALS,
    find_covering_intervals,
    summarize_overlaps,
)
from tests.support import to_multiset

SCHEMA = "key string, id int, loc_start bigint, loc_end bigint"
MAX_POSITION = 999_999_999_999


def random_intervals(group_sizes: dict[str, int], longest: int) -> list[tuple]:
    rng = random.Random(5)
    starts = [
        (key, rng.randrange(300))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    return [
        (key, n, start, start + rng.randrange(longest))
        for n, (key, start) in enumerate(starts)
    ]


def test_overlap_summary_matches_brute_force(spark):
    intervals = random_intervals({"dense": 80, "sparse": 12, "single": 1}, longest=12)
    intervals += [
        ("adjoining", 0, 1, 5),
        ("adjoining", 1, 6, 9),
        ("twins", 0, 0, 0),
        ("twins", 1, 0, 0),
    ]
    expected = []
    for key in {row[0] for row in intervals}:
        spans = [range(start, end + 1) for k, _, start, end in intervals if k == key]
        depth = Counter(position for span in spans for position in span)
        n_overlapping = sum(
            any(depth[position] > 1 for position in span) for span in spans
        )
        expected.append(
            (key, len(spans), n_overlapping, sum(n > 1 for n in depth.values()))
        )
    assert to_multiset(
        summarize_overlaps(spark.createDataFrame(intervals, SCHEMA), ["key"])
    ) == to_multiset(expected)


def test_covering_intervals_match_range_join_with_and_without_skew(spark):
    intervals = random_intervals(
        {"crowded": 4 * MAX_DIRECT_INTERVALS, "ordinary": 9}, longest=70
    )
    intervals += [
        ("crowded", 900, 0, 0),
        ("crowded", 901, 200, MAX_POSITION),
        ("crowded", 902, MAX_POSITION, MAX_POSITION),
    ]
    positions = [*range(380), MAX_POSITION - 1, MAX_POSITION, None]
    points = [
        (key, pos) for key in ("crowded", "ordinary", "bare") for pos in positions
    ]
    expected = []
    for key, pos in points:
        ids = [
            n
            for k, n, start, end in intervals
            if k == key and pos is not None and start <= pos <= end
        ]
        expected.append((key, pos, len(ids), min(ids, default=None)))
    result_df = find_covering_intervals(
        spark.createDataFrame(points, "key string, position bigint"),
        spark.createDataFrame(intervals, SCHEMA),
        ["key"],
        F.col("id"),
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_covering_intervals_do_not_recompute_inputs_for_skewed_keys(spark):
    n_udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_calls(key):
        n_udf_calls.add(1)
        return key

    intervals = random_intervals(
        {"crowded": 2 * MAX_DIRECT_INTERVALS, "ordinary": 9}, longest=70
    )
    points = [("crowded", 50), ("ordinary", 50)]
    result_df = find_covering_intervals(
        spark.createDataFrame(points, "k string, position bigint").withColumn(
            "key", count_calls("k")
        ),
        spark.createDataFrame(intervals, SCHEMA).withColumn("key", count_calls("key")),
        ["key"],
        F.col("id"),
    )
    assert len(result_df.collect()) == len(points)
    assert n_udf_calls.value == len(points) + len(intervals)
