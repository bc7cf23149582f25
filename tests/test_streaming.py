"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from studyloom import StoredTable, Tables
from studyloom.catalog import get_jobs
from studyloom.sources.tables import read_input_stream
from studyloom.statements import load_statements
from studyloom.streaming.writers import mutations_writer
from tests.dirty_tables import generate_dirty_tables
from tests.support import (
    assert_matches_statement,
    build_project_tables,
    write_table,
    write_tables,
)

STREAM_SOURCE_BY_JOB = {
    "stream_merge_samples": "study_sources",
    "stream_dedup_mutations": "mutation_lines",
    "stream_case_members": "descriptor_lines",
    "stream_file_intake": "source_files",
}


@pytest.mark.parametrize(("name", "table"), STREAM_SOURCE_BY_JOB.items())
def test_stream_resumes_after_crash(spark, tmp_path, monkeypatch, name, table):
    tables = generate_dirty_tables(seed=4)
    rows, tables[table] = tables[table], tables[table][0::3]
    input_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    for part in (1, 2):
        write_table(
            tmp_path / f"in/{table}.parquet/part-{part}.parquet", table, rows[part::3]
        )

    original_change = StoredTable.change

    def commit_then_crash(*args, **kwargs):
        original_change(*args, **kwargs)
        raise OSError("made-up crash")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patched.setattr(StoredTable, "change", commit_then_crash)
        get_jobs()[name](spark, input_dir, output_dir, files_per_batch=1)
    resumed_df = get_jobs()[name](spark, input_dir, output_dir, files_per_batch=1)
    assert assert_matches_statement(resumed_df, load_statements()[name], input_dir) > 0


def test_rerun_processes_only_new_data(spark, tmp_path):
    file_name = "case_lists/cases_all.txt"
    tables = build_project_tables({"s": [1, 2]}, {(1, file_name): "case_list_ids: A,B"})
    input_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    get_jobs()["stream_case_members"](spark, input_dir, output_dir)
    late_rows = [(2, file_name, 1, "case_list_ids: B, C")]
    write_table(
        tmp_path / "in/descriptor_lines.parquet/late.parquet",
        "descriptor_lines",
        late_rows,
    )
    members_df = get_jobs()["stream_case_members"](spark, input_dir, output_dir)
    assert sorted(row.sample_id for row in members_df.collect()) == ["A", "B", "C"]
    assert (
        spark.read.parquet(f"{output_dir}/case_members/00000002-change/rows").count()
        == 1
    )


def test_late_header_corrects_earlier_rows_in_running_stream(spark, tmp_path):
    file_name = "data_mutations_extended.txt"
    files = {
        (
            1,
            file_name,
        ): "Hugo_Symbol|Chromosome|Note\nGA|1\nGB|2|x\nGC|3\nGD|4|x|surplus"
    }
    files |= {(2, file_name): "Hugo_Symbol|Chromosome\nloses|1\nwins|"}
    tables = build_project_tables({"s": [1, 2]}, files)
    header = tables["mutation_lines"].pop(0)
    input_dir = write_tables(tmp_path / "in", tables)
    table_path = f"{tmp_path}/table"
    quarantine_path = f"{tmp_path}/quarantine"
    lines_df = read_input_stream(spark, input_dir, "mutation_lines")
    query = mutations_writer(
        lines_df, Tables.open(spark, input_dir), table_path, quarantine_path
    ).start()
    try:
        query.processAllAvailable()
        write_table(tmp_path / "late.parquet", "mutation_lines", [header])
        (tmp_path / "late.parquet").rename(
            tmp_path / "in/mutation_lines.parquet/late.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    deduplicated_rows = StoredTable(spark, table_path).read().collect()
    assert sorted(row.gene for row in deduplicated_rows) == ["GA", "GB", "GC", "wins"]
    assert [
        row.line_no for row in StoredTable(spark, quarantine_path).read().collect()
    ] == [5]


def test_new_mutation_file_adds_only_its_own_header(spark, tmp_path):
    file_name = "data_mutations_extended.txt"
    output_dir = str(tmp_path / "out")
    tables = build_project_tables(
        {"s": [1, 2]}, {(1, file_name): "Hugo_Symbol|Chromosome\nGA|1"}
    )
    input_dir = write_tables(tmp_path / "in", tables)
    get_jobs()["stream_dedup_mutations"](spark, input_dir, output_dir)
    late_rows = [
        (2, file_name, 1, "Chromosome\tHugo_Symbol"),
        (2, file_name, 2, "2\tGB"),
    ]
    write_table(
        tmp_path / "in/mutation_lines.parquet/late.parquet", "mutation_lines", late_rows
    )
    deduplicated_rows = get_jobs()["stream_dedup_mutations"](
        spark, input_dir, output_dir
    ).collect()
    assert sorted(row.gene for row in deduplicated_rows) == ["GA", "GB"]
    headers_df = spark.read.parquet(
        f"{output_dir}/distinct_mutations/_headers/00000002-change/rows"
    )
    assert [row.source_id for row in headers_df.collect()] == [2]


def test_missing_header_fails_stream_without_data_loss(spark, tmp_path):
    files = {(1, "data_mutations_extended.txt"): "Hugo_Symbol|Chromosome\nGA|1"}
    input_dir = write_tables(tmp_path / "in", build_project_tables({"s": [1]}, files))
    table_path = f"{tmp_path}/table"
    quarantine_path = f"{tmp_path}/quarantine"

    def run_stream(static_tables: Tables) -> None:
        writer = mutations_writer(
            read_input_stream(spark, input_dir, "mutation_lines"),
            static_tables,
            table_path,
            quarantine_path,
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    with pytest.raises(StreamingQueryException, match="No header for 1/"):
        run_stream(Tables.of(spark))
    run_stream(Tables.open(spark, input_dir))
    assert [row.gene for row in StoredTable(spark, table_path).read().collect()] == [
        "GA"
    ]
