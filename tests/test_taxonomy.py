"""Tests for study cancer type assignment and ancestor closure of deep or cyclic hierarchies."""

import json

from studyloom.plans.taxonomy import ancestor_closure, study_cancer_type
from tests.small_study import TAXONOMY
from tests.support import to_multiset, build_project_tables, write_tables


def test_study_cancer_type_is_lowest_common_ancestor_of_sample_types(spark, tmp_path):
    expected = {
        "LUAD,LUAD": "luad",
        "LUAD,lusc": "nsclc",
        "LUAD,LUNG": "lung",
        "LUAD,LUAD,IDC": "mixed",
        "LUAD,NOPE": "mixed",
        "LUAD,": "mixed",
        "LUAD, LUAD": "mixed",
    }
    files = {
        (source_id, "data_clinical_sample.txt"): "SAMPLE_ID|ONCOTREE_CODE\n"
        + "\n".join(f"S{index}|{code}" for index, code in enumerate(codes.split(",")))
        for source_id, codes in enumerate(expected)
    }
    studies = {codes: [source_id] for source_id, codes in enumerate(expected)} | {
        "no samples": []
    }
    input_dir = write_tables(tmp_path, build_project_tables(studies, files))
    (tmp_path / "tree.json").write_text(json.dumps(TAXONOMY, indent=1))
    result_df = study_cancer_type(
        spark, input_dir, tumor_types=str(tmp_path / "tree.json")
    )
    assert dict(row[:2] for row in result_df.collect()) == expected | {
        "no samples": "mixed"
    }


def test_ancestor_closure_stops_at_cycle_in_deep_hierarchy_and_logs_it(
    spark, tmp_path, caplog
):
    parents = {n: n - 1 for n in range(1, 150)} | {0: 70}
    rows = [(f"N{n}", "", n, f"n{parent}") for n, parent in parents.items()]
    expected = []
    for code in parents:
        path = [code]
        while parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (f"N{code}", f"N{n}", distance, n) for distance, n in enumerate(path)
        ]
    closure_df = ancestor_closure(spark, write_tables(tmp_path, {"tumor_types": rows}))
    assert to_multiset(closure_df) == to_multiset(expected)
    assert "cycle through N0" in caplog.text
