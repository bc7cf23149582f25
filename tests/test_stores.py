"""Stored table updates are atomic, idempotent and incremental."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from studyloom.plans import genomic, scans, stores
from studyloom.sinks import stored_table
from studyloom.sinks.stored_table import StoredTable
from tests.support import (
    to_multiset,
    get_physical_plan,
    build_project_tables,
    run_with_shared_ctes,
    session_settings,
    write_tables,
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "key string, place int")


def read_stored_table(spark, output_dir, table_name):
    return StoredTable(spark, f"{output_dir}/{table_name}").read()


def test_keep_first_uses_sort_order_not_arrival_order(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_CHANGES", 2)
    table = StoredTable(spark, str(tmp_path))
    table.keep_first(rows(("a", 5), ("a", 6), ("b", 1)), ["key"], ["place"])
    snapshot_df = table.read()
    for _ in range(2):
        table.keep_first(rows(("a", 4), ("b", 2), ("", 9)), ["key"], ["place"])
        assert table.versions() == ["00000001-full", "00000002-change"]
    table.keep_first(rows(("a", 3)), ["key"], ["place"])
    assert table.versions() == ["00000004-full"]
    assert to_multiset(StoredTable(spark, str(tmp_path)).read()) == to_multiset(
        [("a", 3), ("b", 1), ("", 9)]
    )
    assert to_multiset(snapshot_df) == to_multiset([("a", 5), ("b", 1)])


def test_small_upsert_avoids_full_scan_shuffle_and_rewrite(
    spark, tmp_path, rows, monkeypatch
):
    table = StoredTable(spark, str(tmp_path))
    original_read = StoredTable.read
    captured_dfs = []
    large_df = spark.range(1_000_000).selectExpr("string(id) AS key", "9 AS place")
    table.keep_first(large_df, ["key"], ["place"])

    def spy_read(*args):
        captured_dfs.append(original_read(*args))
        return captured_dfs[-1]

    with monkeypatch.context() as patched:
        patched.setattr(stored_table, "MAX_CHANGES", 3)
        patched.setattr(StoredTable, "read", spy_read)
        for row in [("5", 8), ("new", 1), ("5", 7)]:
            table.keep_first(rows(row), ["key"], ["place"])
    assert table.versions() == ["00000001-full", "00000005-since-00000002"]
    assert to_multiset(table.read().groupBy("place").count()) == to_multiset(
        [(9, 999_999), (7, 1), (1, 1)]
    )
    assert len(captured_dfs) == 3
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (captured_df.select("*") for captured_df in captured_dfs):
            assert len(
                df.collect()
            ) <= 1 and "hashpartitioning" not in get_physical_plan(df)
            leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
            leaves = map(leaves.apply, range(leaves.size()))
            metrics = (
                leaf.metrics() for leaf in leaves if leaf.nodeName() != "ReusedExchange"
            )
            assert (
                sum(
                    leaf_metrics.apply("numOutputRows").value()
                    for leaf_metrics in metrics
                )
                < 50_000
            )


def test_partially_written_change_is_not_visible(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path)).write(rows(("a", 1), ("b", 2)))
    failing_df = rows(("a", 0)).select(
        F.raise_error("made-up failure").cast("string").alias("key")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.change(rows(("a", 7)), replaces=failing_df)
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])
    table.change(rows(), replaces=rows(("a", 0)).select("key"))
    assert to_multiset(table.read()) == to_multiset([("b", 2)])


def test_upsert_samples_is_idempotent(spark, mixed_data, tmp_path):
    initial_rows = stores.upsert_samples(spark, mixed_data, str(tmp_path)).collect()
    versions = StoredTable(spark, f"{tmp_path}/samples").versions()
    rerun_df = stores.upsert_samples(spark, mixed_data, str(tmp_path))
    assert {row.action for row in initial_rows} == {"insert", "update", "keep"}
    assert to_multiset(rerun_df) == to_multiset(
        (*row[:-1], "keep") for row in initial_rows
    )
    assert StoredTable(spark, f"{tmp_path}/samples").versions() == versions


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, mixed_data, tmp_path):
    expected = run_with_shared_ctes(
        """SELECT study_id, source_id, line_no, names, cells FROM study_rows
           WHERE kind = 'mutations'""",
        mixed_data,
    )
    result_df = stores.refresh_changed_studies(spark, mixed_data, str(tmp_path))
    files = sorted(tmp_path.rglob("*"))
    rerun_df = stores.refresh_changed_studies(spark, mixed_data, str(tmp_path))
    assert to_multiset(rerun_df) == to_multiset(
        (row[0], 0, False, row[4], row[4]) for row in result_df.collect()
    )
    assert sorted(tmp_path.rglob("*")) == files
    assert to_multiset(
        read_stored_table(spark, tmp_path, "study_mutations")
    ) == to_multiset(expected)
    written_df = spark.read.parquet(f"{tmp_path}/study_mutations/00000002-change/rows")
    assert (
        written_df[["study_id"]]
        .subtract(result_df.where("rebuilt")[["study_id"]])
        .isEmpty()
    )


def test_refresh_detects_updated_and_removed_sources(spark, tmp_path):
    file_name = "data_mutations_extended.txt"
    output_dir = str(tmp_path / "out")
    files = {
        (source_id, file_name): "Hugo_Symbol|Chromosome\nGA|1"
        for source_id in (1, 2, 3)
    }
    initial_tables = build_project_tables(
        {"same": [1], "resent": [2], "shrunk": [1, 3], "gone": [3]}, files
    )
    stores.refresh_changed_studies(
        spark, write_tables(tmp_path / "first", initial_tables), output_dir
    )
    files[2, file_name] += "\nGB|2"
    updated_tables = build_project_tables(
        {"same": [1], "resent": [2], "shrunk": [1]}, files
    )
    updated_tables["source_files"][1] = (2, file_name, 9, None, datetime(2024, 2, 1))
    result_df = stores.refresh_changed_studies(
        spark, write_tables(tmp_path / "second", updated_tables), output_dir
    )
    assert to_multiset(result_df) == to_multiset(
        [("same", 0, False, 1, 1), ("resent", 1, True, 1, 2), ("shrunk", 0, True, 2, 1)]
    )
    assert read_stored_table(spark, output_dir, "study_mutations").count() == 4


def test_invalid_clinical_cells_are_quarantined_with_provenance(spark, tmp_path):
    file_name = "data_clinical_sample.txt"
    output_dir = str(tmp_path / "out")
    files = {(7, file_name): "#\n#\n#STRING|NUMBER\nSAMPLE_ID|AGE\nA|1e1\nB|old\nC|NA"}
    input_dir = write_tables(tmp_path / "in", build_project_tables({"s": [7]}, files))
    for _ in range(2):
        loaded_df = stores.load_clinical_table(spark, input_dir, output_dir).where(
            "attribute = 'AGE'"
        )
    assert to_multiset(loaded_df.select("sample_id", "number_value")) == to_multiset(
        [("A", 10.0)]
    )
    quarantined_df = read_stored_table(spark, output_dir, "clinical_cells").where(
        "status = 'quarantined'"
    )
    provenance_df = quarantined_df.select("source_id", "file_name", "line_no", "reason")
    assert to_multiset(provenance_df) == to_multiset(
        [(7, file_name, 6, "'old' is no NUMBER")]
    )


def test_loaded_and_quarantined_rows_account_for_every_line(
    spark, mixed_data, tmp_path
):
    key_columns = ["study_id", "kind", "source_id", "line_no"]
    for _ in range(2):
        loaded_df = stores.load_mutation_table(spark, mixed_data, str(tmp_path))
    quarantined_df = read_stored_table(spark, tmp_path, "mutations").where(
        "status = 'quarantined'"
    )
    lines = run_with_shared_ctes(
        f"""SELECT {", ".join(key_columns)} FROM body_lines JOIN projects USING (source_id)
            WHERE kind IN ('mutations', 'uncalled')""",
        mixed_data,
    )
    assert to_multiset(loaded_df[key_columns]) + to_multiset(
        quarantined_df[key_columns]
    ) == to_multiset(lines)
    reasons = {row.reason for row in quarantined_df.collect()}
    assert {
        "more cells than columns",
        "start is above end",
        "Chromosome is blank",
    } <= reasons
    study_id = loaded_df.first().study_id
    study_df = stores.read_loaded_mutations(
        StoredTable(spark, f"{tmp_path}/mutations"), study_id
    )
    assert f"EqualTo(study_id,{study_id})" in get_physical_plan(study_df)
    assert to_multiset(study_df) == to_multiset(
        row for row in loaded_df.collect() if row.study_id == study_id
    )


def test_dedup_mutations_stores_full_records(spark, mixed_data, tmp_path):
    genomic.dedup_mutations(spark, mixed_data, str(tmp_path))
    expected = run_with_shared_ctes(
        """SELECT study_id, names, cells
           FROM kept_mutations JOIN file_rows USING (kind, source_id, line_no)""",
        mixed_data,
    )
    stored_df = read_stored_table(spark, tmp_path, "kept_mutations")
    assert to_multiset(stored_df.select("study_id", "names", "cells")) == to_multiset(
        expected
    )


def test_merge_records_stores_column_names(spark, mixed_data, tmp_path):
    genomic.merge_records(spark, mixed_data, str(tmp_path))
    expected = run_with_shared_ctes(
        "SELECT * FROM record_columns WHERE kind <> 'seg'", mixed_data
    )
    assert to_multiset(
        read_stored_table(spark, tmp_path, "record_columns")
    ) == to_multiset(expected)


def test_lines_with_extra_cells_are_quarantined_unchanged(spark, mixed_data, tmp_path):
    scans.quarantine_ragged_rows(spark, mixed_data, str(tmp_path))
    expected = run_with_shared_ctes(
        """SELECT kind, source_id, file_name, line_no, line
           FROM body_lines NATURAL JOIN all_lines WHERE n_cells > n_columns""",
        mixed_data,
    )
    assert expected
    assert to_multiset(read_stored_table(spark, tmp_path, "quarantine")) == to_multiset(
        expected
    )


def test_merge_records_fills_missing_columns_and_deduplicates(spark, tmp_path):
    files = {
        (1, "data_mutations_extended.txt"): "Chromosome|Note\n1|first\n2",
        (2, "data_mutations_extended.txt"): "Depth|Chromosome\n80|1\n35|X",
    }
    input_dir = write_tables(tmp_path, build_project_tables({"s": [1, 2]}, files))
    merged_df = genomic.merge_records(spark, input_dir, fill="NA", dedup_mutations=True)
    assert to_multiset(merged_df.select("row_no", "cells")) == to_multiset(
        [(1, ["1", "first", "NA"]), (2, ["2", "", "NA"]), (3, ["X", "NA", "35"])]
    )
