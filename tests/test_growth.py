"""Test that larger inputs add partitions without increasing partition size or input scans."""

import re

import pytest
from pyspark.sql import functions as F

from studyloom.catalog import get_jobs
from studyloom.functions.kinds import FILE_NAMES
from studyloom.operators.mutations import deduplicate_full_rows
from studyloom.plans import releases
from studyloom.runtime import settings
from studyloom.runtime.joins import joining_in_place, is_copartitioned_join_enabled
from studyloom.sources.tables import Tables
from tests.support import (
    to_multiset,
    get_physical_plan,
    build_project_tables,
    session_settings,
    write_tables,
)

# These limits allow study sources to be broadcast, but not their headers or samples.
LIMITS_CONF = {
    settings.BROADCAST_BYTES_CONF: "1500",
    settings.PARTITION_ROWS_CONF: "10",
}
N_STUDIES = 20
MUTATION_HEADER = "Tumor_Sample_Barcode|Chromosome|Start_Position|End_Position|Reference_Allele|Tumor_Seq_Allele2"


@pytest.fixture
def data(spark, tmp_path):
    files = {}
    for n in range(N_STUDIES):
        mutations = [f"{sample}|1|7|7|A|C" for sample in (f"S{n}", f"S{n}", "stray")]
        segments = [f"S{n}|1|1|10|0.5", f"S{n}|1|6|20|-0.5"]
        files[n, FILE_NAMES["sample"]] = f"SAMPLE_ID|PATIENT_ID\nS{n}|P{n}\nT{n}|P{n}"
        files[n, FILE_NAMES["mutations"]] = "\n".join([MUTATION_HEADER, *mutations])
        files[n, FILE_NAMES["cna"]] = f"Hugo_Symbol|S{n}\nG1|2\nG2|0"
        files[n, "data.seg"] = "\n".join(
            ["ID|chrom|loc.start|loc.end|seg.mean", *segments]
        )
    tables = build_project_tables({f"s{n}": [n] for n in range(N_STUDIES)}, files)
    tables["tumor_types"] = [("TISSUE", "Tissue", 0, None)]
    with session_settings(spark, LIMITS_CONF):
        yield write_tables(tmp_path, tables)


def get_shuffle_task_counts(df, *columns):
    """Return the partition count of each shuffle whose input includes all the given columns."""
    exchanges = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: .*, (\d+)\), ", get_physical_plan(df)
    )
    return [
        int(n_tasks)
        for input_cols, n_tasks in exchanges
        if {*columns} <= {*re.findall(r"\w+", input_cols)}
    ]


def test_overlap_partitions_scale_with_segment_count(spark, data):
    overlaps_df = get_jobs()["segment_overlaps"](spark, data)
    assert get_shuffle_task_counts(overlaps_df, "loc_start")[-1] == 6
    assert to_multiset(overlaps_df) == to_multiset(
        (f"s{n}", f"S{n}", "1", 2, 2, 5) for n in range(N_STUDIES)
    )


def test_mutation_deduplication_shuffles_raw_lines_once(spark, data):
    with joining_in_place(spark):
        deduped_df = deduplicate_full_rows(
            Tables.open(spark, data).study_files("mutations")
        )
        assert (
            get_shuffle_task_counts(deduped_df, "line"),
            get_shuffle_task_counts(deduped_df, "line", "chromosome"),
        ) == ([8], [])
        assert to_multiset(deduped_df.select("n_rows")) == to_multiset(
            [(1,), (2,)] * N_STUDIES
        )


def test_landscape_partitions_scale_with_event_count_in_both_sweeps(spark, data):
    landscape_df = get_jobs()["copy_number_landscape"](spark, data)
    assert get_shuffle_task_counts(landscape_df, "at") == [8, 8]
    expected_per_study = [(1, 5, 1, 0), (6, 10, 1, 1), (11, 20, 0, 1)]
    assert to_multiset(
        landscape_df.select("loc_start", "loc_end", "n_gained", "n_lost")
    ) == to_multiset(expected_per_study * N_STUDIES)


def test_release_diff_and_sort_partitions_scale_with_cell_count(
    spark, data, monkeypatch
):
    monkeypatch.setattr(
        releases, "store", lambda df, _, sort_key: df.orderBy(*sort_key)
    )
    tables = Tables.open(spark, data)
    late_sources_df = tables["study_sources"].withColumn(
        "added_at", F.expr("timestamp_ntz '2024-08-01'")
    )
    diff_df = releases.study_release_diff(
        spark, tables.using(study_sources=late_sources_df)
    )
    assert get_shuffle_task_counts(diff_df, "item") == [36]
    cna_diff_df = diff_df.where("study_id = 's3' AND kind = 'cna'").select(
        "item", "change", "new_value"
    )
    assert to_multiset(cna_diff_df) == to_multiset(
        [("G1", "added", "2"), ("G2", "added", "0")]
    )


def test_recurrent_variants_partitions_scale_without_expanding_rows(spark, data):
    variants_df = get_jobs()["recurrent_variants"](spark, data)
    assert "Expand" not in get_physical_plan(variants_df)
    assert (
        get_shuffle_task_counts(variants_df, "source_id")
        == get_shuffle_task_counts(variants_df, "study_id")
        == [8]
    )
    assert to_multiset(variants_df) == to_multiset(
        [("1", "7", "7", "A", "C", None, 21, 20, 20)]
    )


def test_overlapping_jobs_restore_session_config(spark):
    first_context = joining_in_place(spark)
    second_context = joining_in_place(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert is_copartitioned_join_enabled(spark)
    assert not is_copartitioned_join_enabled(spark)
