"""Stream writers that maintain stored tables. The caller sets the trigger and starts the query."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from studyloom.functions.kinds import CASE_KINDS
from studyloom.operators import descriptors, manifest
from studyloom.operators.records import STUDY_KIND_KEY
from studyloom.plans.stores import upsert_source_samples
from studyloom.runtime.joins import measure
from studyloom.runtime.selection import SemiJoinFilter
from studyloom.sinks.stored_table import StoredTable
from studyloom.sources.tables import Tables
from studyloom.streaming.mutation_table import MutationTable

SAMPLES_SCHEMA = (
    "study_id string, sample_id string, patient_id string, oncotree_code string, "
    "source_rank bigint, source_id bigint, line_no bigint"
)
MUTATIONS_SCHEMA = (
    "study_id string, sample_id string, chromosome string, start_position string, "
    "end_position string, reference_allele string, tumor_seq_allele2 string, gene string, "
    "source_id bigint, line_no bigint"
)
MEMBERS_SCHEMA = "study_id string, case_type string, sample_id string"
INTAKE_SCHEMA = (
    "study_id string, kind string, n_files bigint, total_bytes bigint, last_day date, "
    "n_late bigint, ambiguous boolean"
)


def _build_stream_writer(
    stream: DataFrame, table: str, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return writer.option("checkpointLocation", f"{table}/_stream")


def merged_samples_writer(
    study_sources: DataFrame, tables: Tables, table: str
) -> DataStreamWriter:
    """Upsert the samples of each incoming listing, using the static clinical lines in `tables`."""
    target_table = StoredTable(tables.spark, table)
    return _build_stream_writer(
        study_sources,
        table,
        lambda batch_df: upsert_source_samples(target_table, tables, batch_df),
    )


def mutations_writer(
    mutation_lines: DataFrame, tables: Tables, table: str, quarantine_path: str
) -> DataStreamWriter:
    """Upsert incoming mutation rows by sample and variant, and quarantine overlong lines."""
    return _build_stream_writer(
        mutation_lines, table, MutationTable(tables, table, quarantine_path).apply
    )


def case_members_writer(
    lines: DataFrame, tables: Tables, table: str
) -> DataStreamWriter:
    """Append each member of a study's case lists when it first appears in a descriptor line."""
    target_table = StoredTable(tables.spark, table)

    def process_batch(batch_df: DataFrame) -> None:
        fields = descriptors.get_study_fields(
            tables.using(descriptor_lines=batch_df), *CASE_KINDS
        )
        members = descriptors.get_distinct_members(fields)
        target_table.keep_first(members, members.columns)

    return _build_stream_writer(lines, table, process_batch)


def file_intake_writer(
    source_files: DataFrame, tables: Tables, table: str, received_path: str
) -> DataStreamWriter:
    """Update each study's file intake status, with a deduplicated file list at `received_path`."""
    spark = tables.spark
    listings = measure(tables.listings())
    status_table = StoredTable(spark, table)
    files_table = StoredTable(spark, received_path)

    def process_batch(batch_df: DataFrame) -> None:
        incoming_files = manifest.recognised_files(
            manifest.delivered_files(batch_df), listings
        )
        files_table.keep_first(incoming_files, ["study_id", "source_rank", "file_name"])
        # Recompute every key in the batch, new or not, to recover from a failure between the writes.
        affected_keys = measure(incoming_files.select(*STUDY_KIND_KEY).distinct())
        affected_files = files_table.read(SemiJoinFilter(affected_keys))
        status_table.change(
            manifest.intake_status(affected_files), replaces=affected_keys.frame
        )

    return _build_stream_writer(source_files, table, process_batch)
