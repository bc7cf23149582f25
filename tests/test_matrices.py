"""Test matrices that are very wide or have annotation columns."""

from studyloom.plans.genomic import fill_missing
from tests.support import to_multiset, build_project_tables, write_tables


def test_fills_only_missing_cells_and_excludes_annotation_columns(spark, tmp_path):
    files = {
        (1, "data_CNA.txt"): "Gene|Cytoband|S1|S2\nGA|1p|NA\nGA|1p|2|2",
        (2, "data_CNA.txt"): "Gene|Cytoband\nGB|2q",
    }
    data_dir = write_tables(tmp_path, build_project_tables({"s": [1, 2]}, files))
    cells_df = fill_missing(spark, data_dir, annotation_columns=["Cytoband"]).drop(
        "study_id", "kind"
    )
    assert to_multiset(cells_df) == to_multiset(
        [
            ("GA", "S1", "NA", False),
            ("GA", "S2", "", False),
            ("GB", "S1", "NA", True),
            ("GB", "S2", "NA", True),
        ]
    )
