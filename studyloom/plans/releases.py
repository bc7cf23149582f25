"""Diffs between consecutive releases of a merged study."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.functions import kinds as K
from studyloom.functions.text import null_as_empty
from studyloom.operators import clinical, descriptors, matrices
from studyloom.operators.mentions import sample_column
from studyloom.operators.records import HAS_MULTIPLE_COLUMNS, STUDY_KIND_KEY
from studyloom.runtime import settings
from studyloom.runtime.joins import lookup, union_by_name
from studyloom.runtime.lineage import resolve_output_folder
from studyloom.runtime.parallel import run_concurrently
from studyloom.sinks.stored_table import store
from studyloom.sources.tables import Data, Tables, is_at_or_after

# Study id prefixes that let both releases be merged in one pass as two separate studies.
_OLD, _NEW = "o", "n"

_ENTRY_KEY = (*STUDY_KIND_KEY, "entity_id", "item")
_ROW_KINDS = (*K.RECORD_KINDS, "seg")


def _original_study_id() -> Column:
    return F.substr("study_id", F.lit(2))


def _get_clinical_cells(tables: Tables) -> DataFrame:
    rows = clinical.deduplicate_entity_rows(
        clinical.get_study_entity_files(tables, K.ENTITIES)
    )
    return rows.select("study_id", "entity", "entity_id", clinical.explode_cells())


def _get_matrix_cells(tables: Tables) -> DataFrame:
    """Return matrix cells only for samples whose source file differs between the releases."""
    files = matrices.get_study_matrices(tables, *K.MATRIX_KINDS)
    columns = matrices.deduplicate_sample_columns(files).where(
        F.col("sample_id") != matrices.ANNOTATION_COLUMN
    )
    n_releases = F.count("*").over(
        Window.partitionBy(_original_study_id(), "kind", "sample_id", "source_id")
    )
    changed_columns = columns.withColumn("n_releases", n_releases).where(
        "n_releases = 1"
    )
    cells = matrices.get_first_gene_rows(files, changed_columns).select(
        *STUDY_KIND_KEY, "gene", matrices.explode_values()
    )
    return cells.select(*STUDY_KIND_KEY, "sample_id", "gene", "value")


def _get_row_counts(tables: Tables) -> DataFrame:
    files = tables.study_files(*_ROW_KINDS).where(HAS_MULTIPLE_COLUMNS)
    rows = files.columns(sample_id=sample_column(_ROW_KINDS))
    rows_by_sample = rows.groupBy(*STUDY_KIND_KEY, null_as_empty("sample_id"))
    return rows_by_sample.agg(F.lit("rows"), F.count("*").cast("string"))


def _get_memberships(tables: Tables) -> DataFrame:
    members = descriptors.explode_case_list_members(
        descriptors.get_study_fields(tables, *K.CASE_KINDS)
    )
    return members.select(*STUDY_KIND_KEY, "sample_id", F.lit("member"), F.lit("true"))


def _estimate_entry_count(tables: Tables) -> int:
    """Estimate the number of entries across both releases from header metadata."""
    kind = F.col("kind")
    n_cells = F.col("n_lines") * F.col("n_columns")
    # A matrix in both releases cancels out; a new one may replace as many cells as it adds.
    multiplier = F.when(F.col("study_id").startswith(_OLD), -2).otherwise(2)
    n_entries = F.when(kind.isin(*K.MATRIX_KINDS), multiplier * n_cells).otherwise(
        n_cells
    )
    files = tables.study_files(*K.TABLE_KINDS).files.where(~kind.isin(*_ROW_KINDS))
    return files.agg(F.sum(n_entries)).first()[0] or 0


def study_release_diff(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    since: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Return each study's entries added, removed or changed by sources added at or after `since`.

    An `item` is a clinical column, a matrix gene, `rows` for a sample's genomic row count, or
    `member` for case list membership. Studies without a new source are skipped. The changes are
    written, sorted by study, to the table `<out>/release_changes`.
    """
    out = resolve_output_folder(spark, out)
    tables = Tables.open(spark, data)
    sources = tables["study_sources"]
    is_new = is_at_or_after("added_at", since)
    updated_studies = sources.where(is_new).select("study_id").distinct()
    sources = lookup(
        sources,
        updated_studies,
        ["study_id"],
        spread_by=["source_rank"],
        how="left_semi",
    )
    releases = F.explode(F.when(is_new, F.lit([_NEW])).otherwise(F.lit([_OLD, _NEW])))
    sources = sources.withColumn("release", releases)
    sources = sources.withColumn("study_id", F.concat("release", "study_id"))
    release_tables = tables.using(study_sources=sources).with_headers(*K.TABLE_KINDS)
    readers = (
        _get_clinical_cells,
        _get_matrix_cells,
        _get_row_counts,
        _get_memberships,
    )
    entry_dfs = run_concurrently(
        spark, *(partial(reader, release_tables) for reader in readers)
    )
    entries = union_by_name(*(df.toDF(*_ENTRY_KEY, "value") for df in entry_dfs))
    # Lines explode into many entries. One range shuffle both pairs them and sorts the table.
    n_partitions = settings.estimate_partition_count(
        spark, _estimate_entry_count(release_tables)
    )

    old_value = F.col("old_value")
    new_value = F.col("new_value")
    is_old = F.col("is_old")
    change_type = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .otherwise("changed")
    )
    changes = (
        entries.withColumns(
            {
                "is_old": F.col("study_id").startswith(_OLD),
                "study_id": _original_study_id(),
            }
        )
        .repartitionByRange(n_partitions, *_ENTRY_KEY)
        .groupBy(*_ENTRY_KEY)
        .agg(
            F.max(F.when(is_old, F.col("value"))).alias("old_value"),
            F.max(F.when(~is_old, F.col("value"))).alias("new_value"),
        )
        .where(~old_value.eqNullSafe(new_value))
        .select(*_ENTRY_KEY, change_type.alias("change"), old_value, new_value)
    )
    return store(changes, f"{out}/release_changes", sort_key=_ENTRY_KEY)
