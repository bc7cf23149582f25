"""Test connected components, set similarity, the tissue classifier and attribute matching."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import log

import pytest

from studyloom.operators.classifier import predict_leave_one_out
from studyloom.operators.graph import with_component
from studyloom.operators.similarity import compute_signatures, find_similar_sets
from studyloom.plans.clinical import suggest_attribute_matches
from studyloom.plans.identity import predict_sample_tissue
from studyloom.sinks.stored_table import StoredTable
from tests.support import (
    to_multiset,
    build_project_tables,
    run_with_shared_ctes,
    write_tables,
)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        (node, f"link {n + offset}")
        for n, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "hub") for node in range(1000, 1100)] + [
        (-1, "own"),
        (-2, "other"),
    ]
    components_df = with_component(
        spark.createDataFrame(edges, "node bigint, key string"), ["key"]
    )
    components: dict[int, set[int]] = {}
    for row in components_df.collect():
        components.setdefault(row.component, set()).add(row.node)
    assert sorted(components.values(), key=min) == [
        {-2},
        {-1},
        set(chain),
        set(range(1000, 1100)),
    ]


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(4, 5), 5), (Fraction(1, 2), 1), (Fraction(1), 1)],
)
def test_similar_sets_match_brute_force(spark, threshold, min_size):
    rng = random.Random(2)
    sets = {
        f"small {n}": set(rng.sample(range(11), rng.randint(3, 10))) for n in range(150)
    }
    for n in range(20):
        shared_items = set(rng.sample(range(100, 160), 60 - n))
        sets[f"large {n}"] = shared_items | {
            1000 * (n + 1) + offset for offset in range(n % 7)
        }
    sets |= {f"copy {n}": {1, 2, 3, 4, 500} for n in range(6)} | {
        "one": {7},
        "two": {7, 8},
    }
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if min(len(x), len(y)) >= min_size
        and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    members = [(set_id, str(item)) for set_id, items in sets.items() for item in items]
    members_df = spark.createDataFrame(
        members + members[:50], "owner string, item string"
    )
    assert to_multiset(
        find_similar_sets(members_df, threshold, min_size)
    ) == to_multiset(expected)


@pytest.mark.parametrize("size", [170, 500])
def test_candidate_pairs_scale_linearly_for_unrelated_large_sets(spark, size):
    def count_candidate_pairs(n_sets):
        items_df = spark.range(n_sets * size).selectExpr(
            f"id div {size} AS owner",
            f"{size} AS size",
            "0 AS parity",
            "pmod(hash(id), 3000) AS item",
        )
        signature_counts_df = (
            compute_signatures(items_df, Fraction(4, 5)).groupBy("signature").count()
        )
        return signature_counts_df.selectExpr("sum(count * count)").first()[0]

    assert count_candidate_pairs(1000) < 2.1 * count_candidate_pairs(500)


def classify(spark, examples):
    label_rows = [(example_id, label) for example_id, (label, _) in examples.items()]
    feature_rows = [
        (example_id, feature)
        for example_id, (_, features) in examples.items()
        for feature in features
    ]
    predictions_df = predict_leave_one_out(
        spark.createDataFrame(label_rows, "example int, label string"),
        spark.createDataFrame(feature_rows, "example int, feature string"),
    )
    return {row.example: row.predicted for row in predictions_df.collect()}


def test_predictions_match_leave_one_out_naive_bayes(spark):
    rng = random.Random(3)
    features_by_label = {"lung": "abcdx", "skin": "cdefx", None: "abcdefg"}
    examples = {
        n: (label, set(rng.choices(features_by_label[label], k=n % 5)))
        for n, label in enumerate(rng.choices(list(features_by_label), k=40))
    }
    examples[99] = ("rare", {"y", "z"})
    n_features = len(set().union(*(features for _, features in examples.values())))

    def compute_log_score(example_id: int, label: str) -> float:
        train_features = [
            features
            for n, (true_label, features) in examples.items()
            if true_label == label and n != example_id
        ]
        smoothed_total = sum(map(len, train_features)) + n_features
        likelihoods = (
            (sum(feature in features for features in train_features) + 1)
            / smoothed_total
            for feature in examples[example_id][1]
        )
        return (
            log(len(train_features)) + sum(map(log, likelihoods))
            if train_features
            else float("-inf")
        )

    predictions = classify(spark, examples)
    assert predictions.keys() == examples.keys()
    for example_id, label in predictions.items():
        best_score = max(
            compute_log_score(example_id, candidate)
            for candidate in ("lung", "skin", "rare")
        )
        assert compute_log_score(example_id, label) == pytest.approx(
            best_score, abs=1e-4
        )


def test_classifier_supports_high_cardinality_labels(spark):
    examples = {n: (f"label {n // 2}", {f"gene {n // 2}"}) for n in range(2 * 1001)}
    examples |= {-n: (None, {f"gene {n}"}) for n in (1, 500, 1000)}
    predictions = classify(spark, examples)
    assert [predictions[-n] for n in (1, 500, 1000)] == [
        "label 1",
        "label 500",
        "label 1000",
    ]


def test_prediction_is_null_without_other_labeled_examples(spark):
    assert classify(spark, {1: (None, {"a"})}) == {1: None}
    assert classify(spark, {1: ("lung", {"a"}), 2: (None, set())}) == {
        1: None,
        2: "lung",
    }


def test_predicts_known_tissue_for_every_merged_sample_with_mutations(
    spark, mixed_data
):
    rows = predict_sample_tissue(spark, mixed_data).collect()
    expected = run_with_shared_ctes(
        """SELECT study_id, sample_id, arg_min(ancestor, distance) FILTER (ancestor_level = 1)
           FROM coded_samples JOIN paths USING (code) SEMI JOIN called USING (study_id, sample_id)
           WHERE sample_id <> '' GROUP BY ALL""",
        mixed_data,
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert {row.predicted_tissue for row in rows} <= {
        row.known_tissue for row in rows
    } - {None}


def test_held_out_tissue_predictions_beat_majority_class_baseline(
    spark, data_root, tmp_path
):
    rows = predict_sample_tissue(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    ).collect()
    label_counts = Counter(row.known_tissue for row in rows if row.known_tissue)
    n_errors = sum(row.known_tissue not in (None, row.predicted_tissue) for row in rows)
    assert n_errors <= 0.8 * (label_counts.total() - max(label_counts.values()))
    assert {row.predicted_tissue for row in rows} <= label_counts.keys()
    overall_df = (
        StoredTable(spark, f"{tmp_path}/tissue_accuracy").read().where("label IS NULL")
    )
    assert overall_df.first().accuracy == pytest.approx(
        1 - n_errors / label_counts.total(), abs=0.05
    )


def test_suggests_synonyms_but_not_sibling_columns_or_dissimilar_values(
    spark, tmp_path
):
    def build_sample_file(source_id: int, columns: dict[str, tuple[str, str]]) -> str:
        descriptions = "|".join(
            ["Sample", *(description for description, _ in columns.values())]
        )
        values = "|".join(value for _, value in columns.values())
        rows = [f"S{source_id}-{n}|{values}" for n in range(3)] + [
            f"S{source_id}|NA",
            "||",
        ]
        return "\n".join(
            ["#", f"#{descriptions}", "|".join(["SAMPLE_ID", *columns]), *rows]
        )

    common_columns = {
        "PURITY": ("Share of tumour cells", "0.6"),
        "DRUG_1": ("Drug given", "none"),
        "LEFT_SIZE": ("Size of the lobe", "12"),
        "RIGHT_SIZE": ("Size of the lobe", "12"),
        "READ_DEPTH": ("Mean read depth", "300"),
        "PROJECT_LEAD": ("Lead to contact", "nobody"),
    }
    rare_columns = {
        "TUMOR_CONTENT": ("Tumor cell share", "0.65"),
        "DRUG_2": ("Drug given", "none"),
        "Left size": ("", "small"),
        "CELL_SHARE_METHOD": ("Share of tumour cells: method", "by eye"),
        "COVERAGE": ("Mean read depth", "310"),
        "ORDER_LEAD": ("Lead to contact", "nobody"),
    }
    columns_by_source = {1: common_columns, 2: common_columns, 3: rare_columns}
    files = {
        (n, "data_clinical_sample.txt"): build_sample_file(n, columns)
        for n, columns in columns_by_source.items()
    }
    tables = build_project_tables({"both": [1, 3], "one": [1, 2]}, files)
    dictionary_attributes = ["COVERAGE", "PROJECT_LEAD", "ORDER_LEAD"]
    tables["attribute_dictionary"] = [
        (a, a, (common_columns | rare_columns)[a][0], "STRING", 1)
        for a in dictionary_attributes
    ]
    matches_df = suggest_attribute_matches(spark, write_tables(tmp_path, tables))
    assert to_multiset(
        matches_df.select("study_id", "attribute", "suggested_attribute", "reason")
    ) == to_multiset(
        [
            ("both", "TUMOR_CONTENT", "PURITY", "meaning"),
            ("both", "Left size", "LEFT_SIZE", "spelling"),
            ("both", "READ_DEPTH", "COVERAGE", "meaning"),
        ]
    )
