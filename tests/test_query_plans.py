"""Test the physical plans of the jobs that process the most data."""

import pytest

from studyloom.catalog import get_jobs
from studyloom.functions.kinds import FILE_NAMES
from studyloom.operators.mutations import deduplicate_full_rows
from studyloom.runtime import settings
from studyloom.sources.tables import Tables
from tests.support import (
    get_physical_plan,
    build_project_tables,
    session_settings,
    write_tables,
)


@pytest.mark.parametrize(
    "name", ["scan_records", "scan_matrix", "merge_segments", "merge_matrices"]
)
def test_rows_are_read_without_shuffles_or_python_udfs(spark, mixed_data, name):
    plan = get_physical_plan(get_jobs()[name](spark, mixed_data))
    assert "partitioning(" not in plan.replace("UnknownPartitioning(", "")
    assert "Python" not in plan
    assert "Arrow" not in plan


def test_merge_samples_shuffles_once_with_partial_aggregation_and_filter_pushdown(
    spark, mixed_data
):
    plan = get_physical_plan(get_jobs()["merge_samples"](spark, mixed_data))
    assert plan.count("hashpartitioning(") == 1
    assert "partial_min(" in plan
    assert "EqualTo(file_name,data_clinical_sample.txt)" in plan


@pytest.mark.parametrize("kind", ["sample", "mutations"])
def test_deduplicated_rows_are_not_reshuffled_when_headers_exceed_broadcast_limit(
    spark, tmp_path, kind
):
    files = {
        (n, FILE_NAMES[kind]): f"SAMPLE_ID|Chromosome\n{n % 7}|{n % 7}"
        for n in range(100)
    }
    data_dir = write_tables(
        tmp_path, build_project_tables({"s": list(range(100))}, files)
    )
    with session_settings(spark, {settings.BROADCAST_BYTES_CONF: "2000"}):
        if kind == "sample":
            deduped_df = get_jobs()["merge_samples"](spark, data_dir)
        else:
            deduped_df = deduplicate_full_rows(
                Tables.open(spark, data_dir).study_files(kind)
            )
    post_dedup_plan, _, pre_dedup_plan = get_physical_plan(deduped_df).partition(
        "Aggregate"
    )
    assert "SortMergeJoin" in pre_dedup_plan
    assert "BroadcastHashJoin" in post_dedup_plan and "Exchange" not in post_dedup_plan
    assert sorted(row.cells for row in deduped_df.collect()) == [
        [str(n)] * 2 for n in range(7)
    ]


@pytest.mark.parametrize(
    "name", ["scan_attributes", "merge_study_meta", "top_genes_by_tumor_type"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, mixed_data, name):
    assert ", Partial" in get_physical_plan(get_jobs()[name](spark, mixed_data))


@pytest.mark.parametrize(
    "name", ["fill_missing", "segment_overlaps", "mutation_copy_state"]
)
def test_plan_has_no_cross_joins(spark, mixed_data, name):
    plan = get_physical_plan(get_jobs()[name](spark, mixed_data))
    assert "CartesianProduct" not in plan
    assert "NestedLoop" not in plan


@pytest.mark.parametrize(
    "name", ["similar_samples", "linked_projects", "stream_file_intake"]
)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert get_jobs()[name](spark, write_tables(tmp_path, {})).collect() == []
