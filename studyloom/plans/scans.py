"""Raw files as tables, before any merging."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.functions import kinds as K
from studyloom.functions.cells import count_cells, is_content
from studyloom.functions.text import concat_distinct
from studyloom.operators import (
    attributes,
    clinical,
    descriptors,
    manifest,
    matrices,
    records,
)
from studyloom.runtime.lineage import resolve_output_folder, pin
from studyloom.sinks.stored_table import StoredTable, store
from studyloom.sources import folders
from studyloom.sources.table_files import FILE_KEY
from studyloom.sources.tables import Data, Tables
from studyloom.sources.text_files import scan_lines


def ingest_folders(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    *,
    windows_text: bool = False,
) -> DataFrame:
    """Ingest the project folders `<root>/<source_id>` into the table `<out>/lines`.

    The lines of each recognised file are stored verbatim and numbered from 1. A rerun
    overwrites the table.
    """
    out = resolve_output_folder(spark, out)
    files = folders.list_files(folders.numbered_projects(spark, root))
    scans = scan_lines(files.drop("modified_at"), windows_text=windows_text)
    return StoredTable(spark, f"{out}/lines").write(scans).read()


def scan_manifest(spark: SparkSession, data: Data) -> DataFrame:
    """List the recognised, non-empty files of each study's projects and sheets."""
    tables = Tables.open(spark, data)
    files = tables["source_files"].select("source_id", "file_name", "size_bytes")
    study_files = manifest.recognised_files(
        manifest.delivered_files(files), tables.listings()
    )
    return study_files.select(
        "study_id", "source_rank", "source_id", "file_name", "kind", "size_bytes"
    )


def ambiguous_sources(spark: SparkSession, data: Data) -> DataFrame:
    """Find projects with multiple segment files or segment descriptors, which block their study."""
    tables = Tables.open(spark, data)
    conflicting_files = manifest.competing_files(
        tables["source_files"], tables.projects()
    )
    return conflicting_files.groupBy("study_id", "source_id", "kind").agg(
        F.count("*").alias("n_files"), concat_distinct("file_name").alias("file_names")
    )


def scan_clinical(spark: SparkSession, data: Data) -> DataFrame:
    """Return all cells of the sample files, patient files and sheets as raw text."""
    rows = Tables.open(spark, data).files(*K.ENTITIES, "sheet").records()
    return rows.select(*FILE_KEY, "line_no", clinical.explode_cells())


def scan_attributes(spark: SparkSession, data: Data) -> DataFrame:
    """Return each clinical file's column definitions, with defaults for missing fields."""
    definitions = attributes.parse_file_definitions(
        Tables.open(spark, data).lines(*K.ENTITIES)
    )
    entity = F.col("kind").alias("entity")
    return definitions.select(
        "source_id", entity, "attribute", "position", "definition.*", "defaulted"
    )


def scan_records(spark: SparkSession, data: Data) -> DataFrame:
    """Return each mutation, fusion, SV and segment row with its source file's column names."""
    rows = Tables.open(spark, data).files(*K.RECORD_KINDS, "seg").records()
    return rows.select(*FILE_KEY, "line_no", "names", "cells")


def scan_matrix(spark: SparkSession, data: Data) -> DataFrame:
    """Return all copy-number matrix cells in long format."""
    rows = matrices.parse_gene_rows(Tables.open(spark, data).files(*K.MATRIX_KINDS))
    return rows.select(
        "kind", "source_id", "line_no", "gene", matrices.explode_values()
    )


def scan_descriptors(spark: SparkSession, data: Data) -> DataFrame:
    """Return all fields of the study descriptors, segment descriptors and case lists."""
    return descriptors.parse_fields(Tables.open(spark, data).lines(*K.DESCRIPTOR_KINDS))


def scan_case_lists(spark: SparkSession, data: Data) -> DataFrame:
    """Return the samples in each case list with their occurrence counts."""
    members = descriptors.explode_case_list_members(
        descriptors.parse_fields(Tables.open(spark, data).lines(*K.CASE_KINDS))
    )
    return members.groupBy("source_id", "case_type", "sample_id").agg(
        F.count("*").alias("n_listed")
    )


def column_census(spark: SparkSession, data: Data) -> DataFrame:
    """List the distinct column names per study and kind in first-seen order, with file counts."""
    files = Tables.open(spark, data).study_files(
        *K.ENTITIES, "sheet", *K.RECORD_KINDS, "seg"
    )
    first_seen_window = Window.partitionBy(*records.STUDY_KIND_KEY).orderBy(
        *records.COLUMN_ORDER
    )
    return records.get_first_seen_columns(files.files).select(
        *records.STUDY_KIND_KEY,
        "column_name",
        F.row_number().over(first_seen_window).alias("position"),
        "n_files",
        F.col("source_id").alias("first_source_id"),
    )


def drop_empty_sources(spark: SparkSession, data: Data) -> DataFrame:
    """List each study's genomic files with their dimensions and whether a merge keeps them."""
    tables = Tables.open(spark, data)
    # Count lines per width so that one pass is enough, without knowing the header width up front.
    width = F.when(is_content("line"), count_cells("line")).alias("width")
    widths = tables.lines(*K.GENOMIC_KINDS).groupBy(*FILE_KEY, width)
    widths = widths.agg(F.min("line_no").alias("first_line"), F.count("*").alias("n"))
    width_stats = F.when(
        F.col("width").isNotNull(), F.struct("first_line", "width", "n")
    )
    files = widths.groupBy(*FILE_KEY).agg(
        F.sort_array(F.collect_list(width_stats)).alias("tallies")
    )
    n_columns = F.coalesce(F.get("tallies", 0)["width"], F.lit(0))
    valid_line_counts = F.filter("tallies", lambda stats: stats["width"] <= n_columns)[
        "n"
    ]
    n_rows = F.greatest(
        F.aggregate(valid_line_counts, F.expr("-1L"), lambda acc, x: acc + x), F.lit(0)
    )
    file_stats = files.withColumns({"n_columns": n_columns, "n_rows": n_rows})
    is_kept = (F.col("n_rows") > 0) & F.expr(records.HAS_MULTIPLE_COLUMNS)
    return file_stats.join(tables.projects(), "source_id").select(
        "study_id", *FILE_KEY, "n_columns", "n_rows", is_kept.alias("kept")
    )


def quarantine_ragged_rows(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Report lines whose cell count differs from their header's.

    Lines with too many cells are written to the table `<out>/quarantine`.
    """
    out = resolve_output_folder(spark, out)
    files = (
        Tables.open(spark, data)
        .files(*K.TABLE_KINDS)
        .where("has_short OR has_overlong")
    )
    is_overlong = F.col("n_cells") > F.col("n_columns")
    ragged_lines = files.measured_lines().where("n_cells != n_columns")
    ragged_lines = pin(
        ragged_lines.withColumn("line", F.when(is_overlong, F.col("line")))
    )
    quarantined_lines = (
        ragged_lines.where(is_overlong)
        .select(*FILE_KEY, "line_no", "line")
        .hint("rebalance")
    )
    store(quarantined_lines, f"{out}/quarantine")
    problem = F.when(is_overlong, "long").otherwise("short").alias("problem")
    return ragged_lines.select(*FILE_KEY, "line_no", "n_cells", "n_columns", problem)
