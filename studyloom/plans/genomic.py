"""Merged mutations, rearrangements, segments and copy-number matrices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.functions.kinds import MATRIX_KINDS, MUTATION_KINDS, RECORD_KINDS
from studyloom.operators import matrices, mutations, records, segments
from studyloom.operators.mutations import MUTATION_KEY, ROW_ORDER
from studyloom.operators.records import STUDY_KIND_KEY
from studyloom.runtime.joins import joining_in_place, measure
from studyloom.runtime.lineage import resolve_output_folder
from studyloom.runtime.ordering import with_row_number
from studyloom.runtime.parallel import run_concurrently
from studyloom.runtime.skew import key_weights
from studyloom.sinks.stored_table import store
from studyloom.sources.rows import (
    IS_VALID_ROW,
    RAW_RECORD_COLUMNS,
    with_cell_count,
    with_cells,
)
from studyloom.sources.tables import Data, Tables


def merge_records(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    fill: str | None = None,
    dedup_mutations: bool = False,
) -> DataFrame:
    """Union each study's mutation, fusion and structural-variant rows by column name.

    In `cells`, empty values stay empty, while columns missing from the source file are null or
    `fill`. The corresponding column names are written to the table `<out>/record_columns`.
    """
    columns_path = f"{resolve_output_folder(spark, out)}/record_columns"
    tables = Tables.open(spark, data)
    files = (
        tables.study_files(*RECORD_KINDS)
        .where(records.IS_CONTRIBUTING_FILE)
        .pinned(shape=True)
    )
    files = (
        mutations.flag_mutation_files(files, tables, RECORD_KINDS)
        if dedup_mutations
        else files
    )
    layouts = measure(records.get_merged_columns(files.files))

    def build_numbered_lines() -> DataFrame:
        lines = with_cell_count(
            mutations.merge_lines(files, layouts, dedup=dedup_mutations)
        )
        lines = lines.where(IS_VALID_ROW).select(
            *STUDY_KIND_KEY, *ROW_ORDER, "source_id", *RAW_RECORD_COLUMNS
        )
        weights = key_weights(files.files, STUDY_KIND_KEY, "n_lines")
        return with_row_number(lines, STUDY_KIND_KEY, ROW_ORDER, "row_no", weights)

    lines, _ = run_concurrently(
        spark, build_numbered_lines, lambda: store(layouts.frame, columns_path)
    )
    rows = with_cells(lines).select(
        *STUDY_KIND_KEY, "row_no", "source_id", "line_no", "cells"
    )
    if fill is None:
        return rows
    return rows.withColumn(
        "cells", F.transform("cells", lambda c: F.coalesce(c, F.lit(fill)))
    )


def merge_segments(spark: SparkSession, data: Data) -> DataFrame:
    """Union each study's copy-number segments as a typed table, keeping duplicates and overlaps."""
    files = (
        Tables.open(spark, data).study_files("seg").where(records.HAS_MULTIPLE_COLUMNS)
    )
    rows = segments.segment_rows(files, *segments.COLUMNS)
    return rows.select(
        "study_id", "source_id", "file_name", "line_no", *segments.COLUMNS
    )


def dedup_mutations(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Return the first mutation row per sample and variant in each study.

    Called and uncalled mutations are deduplicated separately. The full rows, including `names`
    and `cells`, are written to the table `<out>/kept_mutations`.
    """
    table_path = f"{resolve_output_folder(spark, out)}/kept_mutations"
    files = Tables.open(spark, data).study_files(*MUTATION_KINDS)
    columns = [*STUDY_KIND_KEY, *MUTATION_KEY, "gene", "source_id", "line_no", "n_rows"]
    full_rows = mutations.deduplicate_full_rows(files, "gene")
    with joining_in_place(spark):
        return store(full_rows.select(*columns, "names", "cells"), table_path).select(
            *columns
        )


def merge_matrices(
    spark: SparkSession,
    data: Data,
    annotation_columns: Sequence[str] = (matrices.ANNOTATION_COLUMN,),
) -> DataFrame:
    """Return each study's input matrix cells, with `used` flagging those in the merged matrix.

    `annotation_columns` are not samples and are excluded from the output.
    """
    files = matrices.get_study_matrices(Tables.open(spark, data), *MATRIX_KINDS)
    cells = matrices.flag_used_cells(files).where(
        ~F.col("sample_id").isin(*annotation_columns)
    )
    return cells.select(
        *STUDY_KIND_KEY,
        "source_rank",
        "source_id",
        "line_no",
        "gene",
        "sample_id",
        "value",
        "used",
    )


def fill_missing(
    spark: SparkSession, data: Data, annotation_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a dense gene-by-sample view of each study's matrices.

    Missing cells are set to NA and flagged as `filled`. As in the written matrices, every column
    except the `annotation_columns` is treated as a sample.
    """
    files = matrices.get_study_matrices(Tables.open(spark, data), *MATRIX_KINDS)
    lines = matrices.build_dense_gene_lines(
        files, matrices.get_retained_blocks(files, annotation_columns)
    )
    return matrices.with_values(lines).select(
        *STUDY_KIND_KEY, "gene", matrices.explode_values(), "filled"
    )
