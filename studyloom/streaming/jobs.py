"""Streaming jobs that process all available input and then stop.

Rerun a job with the same `out` to process data that has arrived since. `files_per_batch` limits the
micro-batch size. For a long-running stream, start one of the `writers` with a different trigger.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from studyloom.runtime.lineage import resolve_output_folder
from studyloom.sinks.stored_table import StoredTable
from studyloom.sources.tables import Tables, read_input_stream
from studyloom.streaming import writers


def _run_stream_and_read(
    spark: SparkSession, writer: DataStreamWriter, table: str, schema: str
) -> DataFrame:
    writer.trigger(availableNow=True).start().awaitTermination()
    return StoredTable(spark, table, schema).read()


def stream_merge_samples(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep `<out>/samples` consistent with the batch merge as sources are added to studies."""
    table = f"{resolve_output_folder(spark, out)}/samples"
    stream = read_input_stream(spark, data_dir, "study_sources", files_per_batch)
    writer = writers.merged_samples_writer(stream, Tables.open(spark, data_dir), table)
    return _run_stream_and_read(spark, writer, table, writers.SAMPLES_SCHEMA)


def stream_dedup_mutations(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate into `<out>/distinct_mutations`, keeping the first row per sample and variant.

    Overlong lines are quarantined in `<out>/overlong_mutations`. Headers may arrive after rows.
    """
    out = resolve_output_folder(spark, out)
    table = f"{out}/distinct_mutations"
    quarantine_path = f"{out}/overlong_mutations"
    stream = read_input_stream(spark, data_dir, "mutation_lines", files_per_batch)
    writer = writers.mutations_writer(
        stream, Tables.open(spark, data_dir), table, quarantine_path
    )
    return _run_stream_and_read(spark, writer, table, writers.MUTATIONS_SCHEMA)


def stream_case_members(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new case-list member to `<out>/case_members` as descriptor lines arrive."""
    table = f"{resolve_output_folder(spark, out)}/case_members"
    stream = read_input_stream(spark, data_dir, "descriptor_lines", files_per_batch)
    writer = writers.case_members_writer(stream, Tables.open(spark, data_dir), table)
    return _run_stream_and_read(spark, writer, table, writers.MEMBERS_SCHEMA)


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each study's received files in `<out>/file_intake`, including late or ambiguous ones."""
    out = resolve_output_folder(spark, out)
    table = f"{out}/file_intake"
    received_path = f"{out}/received_files"
    stream = read_input_stream(spark, data_dir, "source_files", files_per_batch)
    writer = writers.file_intake_writer(
        stream, Tables.open(spark, data_dir), table, received_path
    )
    return _run_stream_and_read(spark, writer, table, writers.INTAKE_SCHEMA)
