"""Test that approximate results stay within their documented error bounds."""

import pytest

from studyloom.operators.sketches import estimate_study_sizes
from studyloom.plans.analyses import (
    approx_allele_fraction_quantiles,
    approx_study_sizes,
)
from studyloom.sinks.stored_table import StoredTable
from tests.support import build_project_tables, run_with_shared_ctes, write_tables


@pytest.fixture(params=["mixed", "sf0.01"])
def data(request, mixed_data, data_root):
    return mixed_data if request.param == "mixed" else str(data_root / request.param)


def test_approx_study_sizes_are_close_to_exact_counts(spark, data):
    exact_rows = run_with_shared_ctes(
        """SELECT study_id, count(*), count(DISTINCT sample_id), count(DISTINCT variant),
                  count(DISTINCT (sample_id, variant))
           FROM called GROUP BY ALL""",
        data,
    )
    estimates = {row.study_id: row for row in approx_study_sizes(spark, data).collect()}
    assert len(estimates) == len(exact_rows)
    for study_id, n_rows, *distinct_counts in exact_rows:
        assert estimates[study_id].n_rows == n_rows
        assert list(estimates[study_id][2:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_stored_sketches_estimate_size_of_ad_hoc_merge(spark, tmp_path):
    header = "Tumor_Sample_Barcode|Start_Position\n"
    files = {
        (1, "data_mutations_extended.txt"): header + "S1|5\nS1|5\n|6",
        (2, "data_mutations_extended.txt"): header + "S1|5\nS2|5",
    }
    data_dir = write_tables(tmp_path / "in", build_project_tables({}, files))
    assert approx_study_sizes(spark, data_dir, str(tmp_path)).isEmpty()
    sketches_df = StoredTable(spark, f"{tmp_path}/project_sketches").read()
    sources_df = spark.createDataFrame(
        [("new", 1), ("new", 2)], "study_id string, source_id bigint"
    )
    assert tuple(estimate_study_sizes(sketches_df, sources_df).first()) == (
        "new",
        5,
        3,
        2,
        3,
    )


def test_quantile_rank_error_is_within_one_percent(spark, data):
    exact_rows = run_with_shared_ctes(
        """SELECT study_id, kind, list(allele_fraction) FROM study_mutations
           WHERE allele_fraction IS NOT NULL GROUP BY ALL""",
        data,
    )
    estimates = {
        row[:2]: row for row in approx_allele_fraction_quantiles(spark, data).collect()
    }
    assert len(estimates) == len(exact_rows)
    for study_id, kind, fractions in exact_rows:
        row = estimates[study_id, kind]
        assert row.n_rows == len(fractions)
        for probability, value in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert value in fractions
            assert (
                sum(x < value for x in fractions) / len(fractions) <= probability + 0.01
            )
            assert (
                sum(x <= value for x in fractions) / len(fractions)
                >= probability - 0.01
            )
