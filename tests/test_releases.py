"""Test release diffs against two independent merges, and tissue folders against a manual split."""

import re
from datetime import datetime
from pathlib import Path
from studyloom.plans.releases import study_release_diff
from tests.support import (
    to_multiset,
    read_tables,
    run_with_shared_ctes,
    write_tables,
)

ENTRIES_SQL = """
SELECT study_id, entity, entity_id, unnest(kept_names), unnest(kept_cells) FROM merged_rows
UNION ALL
SELECT study_id, kind, sample_id, gene, value FROM study_cells
WHERE used AND sample_id <> 'Entrez_Gene_Id'
UNION ALL
SELECT study_id, kind, coalesce(cell[CASE kind WHEN 'sv' THEN 'Sample_Id' WHEN 'seg' THEN 'ID'
                                     ELSE 'Tumor_Sample_Barcode' END], ''), 'rows', count(*)::TEXT
FROM study_rows
WHERE kind IN ('mutations', 'uncalled', 'fusions', 'sv', 'seg') AND n_columns > 1
GROUP BY ALL
UNION ALL
SELECT study_id, 'cases_' || case_type, sample_id, 'member', 'true' FROM study_members
"""
TISSUES_SQL = """
SELECT study_id, coalesce(arg_min(ancestor, distance) FILTER (ancestor_level = 1), 'TISSUE'),
       sample_id, patient_id
FROM coded_samples JOIN paths USING (code)
WHERE sample_id <> ''
GROUP BY study_id, sample_id, patient_id
"""


def test_release_diff_matches_diff_of_independent_merges(spark, mixed_data, tmp_path):
    old_tables = read_tables(mixed_data)
    old_tables["study_sources"] = [
        row
        for row in old_tables["study_sources"]
        if not row[4] or row[4] < datetime(2024, 7, 1)
    ]
    old, new = (
        {row[:4]: row[4] for row in run_with_shared_ctes(ENTRIES_SQL, data_dir)}
        for data_dir in (write_tables(tmp_path / "earlier", old_tables), mixed_data)
    )
    expected = [(*key, "added", None, new[key]) for key in new.keys() - old.keys()]
    expected += [(*key, "removed", old[key], None) for key in old.keys() - new.keys()]
    expected += [
        (*key, "changed", old[key], new[key])
        for key in old
        if new.get(key, old[key]) != old[key]
    ]
    assert {row[4] for row in expected} == {"added", "removed", "changed"}
    assert to_multiset(study_release_diff(spark, mixed_data)) == to_multiset(expected)
