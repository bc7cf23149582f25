"""Merged clinical tables, their column definitions, and conflict and data quality reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.functions.kinds import ENTITIES
from studyloom.functions.text import NOT_AVAILABLE, is_boolean, has_value, is_number
from studyloom.operators import attributes, clinical
from studyloom.operators.attributes import ATTRIBUTE_KEY
from studyloom.operators.clinical import ENTITY_KEY, SAMPLE_KEY, get_cell, explode_cells
from studyloom.operators.synonyms import find_synonyms
from studyloom.runtime.joins import lookup, measure, union_by_name
from studyloom.runtime.lineage import pin
from studyloom.runtime.ordering import first_per_key
from studyloom.runtime.parallel import run_concurrently
from studyloom.sources.table_files import SOURCE_ORDER
from studyloom.sources.tables import PROJECT_ROLE, SHEET_ROLE, Data, Tables

_FULL_ROW_COLUMNS = ("source_id", "line_no", "names", "cells")


def split_supplemental(spark: SparkSession, data: Data) -> DataFrame:
    """Split each supplemental sheet row into a sample row and a patient row."""
    tables = Tables.open(spark, data)
    sheets = clinical.get_entity_files(
        tables.files("sheet"), ENTITIES, tables["attribute_dictionary"]
    )
    return sheets.records().select(
        "source_id", "file_name", "line_no", "entity", "names", "cells"
    )


def merge_supplemental(spark: SparkSession, data: Data) -> DataFrame:
    """Merge only the supplemental sheets of each study, into one row per sample and per patient."""
    tables = Tables.open(spark, data)
    sheets = tables.study_files("sheet")
    sheets = clinical.get_entity_files(sheets, ENTITIES, tables["attribute_dictionary"])
    return clinical.deduplicate_entity_rows(sheets).select(
        *ENTITY_KEY, *_FULL_ROW_COLUMNS
    )


def merge_samples(spark: SparkSession, data: Data) -> DataFrame:
    """Return each study's deduplicated samples, with the source and full row kept for each."""
    files = clinical.get_study_entity_files(Tables.open(spark, data), ["sample"])
    columns = {"patient_id": clinical.PATIENT_ID, "oncotree_code": clinical.TUMOR_CODE}
    samples = clinical.deduplicate_entity_rows(files, **columns)
    return samples.select(
        "study_id", F.col("entity_id").alias("sample_id"), *columns, *_FULL_ROW_COLUMNS
    )


def merge_patients(spark: SparkSession, data: Data) -> DataFrame:
    """Return each study's patients, deduplicated independently of its samples."""
    files = clinical.get_study_entity_files(Tables.open(spark, data), ["patient"])
    patients = clinical.deduplicate_entity_rows(files, sex=clinical.SEX)
    return patients.select(
        "study_id", F.col("entity_id").alias("patient_id"), "sex", *_FULL_ROW_COLUMNS
    )


def merge_attributes(spark: SparkSession, data: Data) -> DataFrame:
    """Return each clinical column's first definition per study, before dictionary overrides."""
    first_definitions = attributes.get_first_definitions(
        attributes.get_study_definitions(Tables.open(spark, data))
    )
    return first_definitions.select(*ATTRIBUTE_KEY, "source_id", "definition.*")


def override_attributes(spark: SparkSession, data: Data) -> DataFrame:
    """Return the merged clinical columns with their positions and final definitions."""
    layouts = attributes.resolve_definitions(Tables.open(spark, data))
    return layouts.select("study_id", "entity", F.posexplode("columns")).select(
        "study_id",
        "entity",
        "col.attribute",
        (F.col("pos") + 1).alias("position"),
        *(f"col.{field}" for field in (*attributes.FIELDS, "from_dictionary")),
    )


def attribute_conflicts(spark: SparkSession, data: Data) -> DataFrame:
    """Find clinical columns that a project defines differently from its merged study."""
    return attributes.find_definition_conflicts(Tables.open(spark, data)).drop(
        "file_name"
    )


def clinical_conflicts(spark: SparkSession, data: Data) -> DataFrame:
    """Return the values lost when deduplication keeps an earlier row with the same id."""
    files = clinical.get_study_entity_files(
        Tables.open(spark, data), ENTITIES
    ).with_layouts()
    lines = clinical.get_keyed_lines(files)
    duplicated_entities = first_per_key(
        lines, ENTITY_KEY, SOURCE_ORDER, n=F.count("*")
    ).where(F.col("n") > 1)
    kept_columns = (
        F.col("names").alias("kept_names"),
        F.col("cells").alias("kept_cells"),
    )
    kept_rows = files.whole_rows(duplicated_entities).select(*ENTITY_KEY, *kept_columns)
    candidate_lines = lookup(
        lines, kept_rows, ENTITY_KEY, spread_by=["source_id", "line_no"]
    )
    candidate_rows = files.whole_rows(candidate_lines)
    kept_value = get_cell(F.col("attribute"), "kept_names", "kept_cells")
    lost_value = F.col("value")
    return (
        candidate_rows.select("*", explode_cells())
        .where((lost_value != "") & ~lost_value.eqNullSafe(kept_value))
        .select(
            *ENTITY_KEY,
            "attribute",
            "source_rank",
            "source_id",
            "file_name",
            "line_no",
            kept_value.alias("kept_value"),
            lost_value.alias("lost_value"),
        )
    )


def attribute_completeness(spark: SparkSession, data: Data) -> DataFrame:
    """Profile the completeness and most frequent value of each merged clinical column."""
    merged_rows = clinical.deduplicate_entity_rows(
        clinical.get_study_entity_files(Tables.open(spark, data), ENTITIES)
    )
    # Append a sentinel cell with a null name to each row to get the row count in the same pass.
    rows_with_sentinel = merged_rows.withColumn(
        "names", F.array_append("names", F.lit(None).cast("string"))
    )
    cells = rows_with_sentinel.select("study_id", "entity", explode_cells())
    value_counts = cells.groupBy(*ATTRIBUTE_KEY, "value").count()
    value = F.col("value")
    count = F.col("count")
    is_filled = has_value("value")
    metrics = {
        "n_empty": F.sum(F.when(value == "", count).otherwise(0)),
        "n_na": F.sum(F.when(value == NOT_AVAILABLE, count).otherwise(0)),
        "n_filled": F.sum(F.when(is_filled, count).otherwise(0)),
        "n_distinct": F.count_if(is_filled),
        "top_value": F.min(F.when(is_filled, F.struct(-count, value)))["value"],
    }
    column_stats = value_counts.groupBy(*ATTRIBUTE_KEY).agg(
        F.sum(count).alias("n_present"),
        *(column.alias(name) for name, column in metrics.items()),
    )
    n_rows = F.max("n_present").over(Window.partitionBy("study_id", "entity"))
    n_missing = (n_rows - F.col("n_present")).alias("n_missing")
    profile = column_stats.select(
        *ATTRIBUTE_KEY, n_rows.alias("n_rows"), n_missing, *metrics
    )
    return profile.where(F.col("attribute").isNotNull())


def datatype_violations(spark: SparkSession, data: Data) -> DataFrame:
    """Find merged project values that violate their study's NUMBER or BOOLEAN datatypes."""
    tables = Tables.open(spark, data)
    typed_attributes = (
        attributes.resolve_definitions(tables, sheets=False)
        .select("study_id", "entity", F.inline("columns"))
        .where(F.col("datatype").isin("NUMBER", "BOOLEAN"))
    )
    files, datatypes = run_concurrently(
        spark,
        lambda: clinical.get_entity_files(tables.study_files(*ENTITIES), ENTITIES),
        lambda: measure(typed_attributes.select(*ATTRIBUTE_KEY, "datatype")),
    )
    cells = clinical.deduplicate_entity_rows(files).select(
        *ENTITY_KEY, "source_id", explode_cells()
    )
    is_valid = F.when(F.col("datatype") == "NUMBER", is_number("value")).otherwise(
        is_boolean("value")
    )
    return (
        lookup(
            cells.where(has_value("value")),
            datatypes,
            ATTRIBUTE_KEY,
            spread_by=["entity_id"],
        )
        .where(~is_valid)
        .select(*ENTITY_KEY, "attribute", "datatype", "value", "source_id")
    )


def source_contributions(spark: SparkSession, data: Data) -> DataFrame:
    """Count the samples provided by, kept from and unique to each source of a study."""
    tables = Tables.open(spark, data)
    source_key = ["is_sheet", "source_rank", "source_id"]
    candidates = (
        clinical.get_candidate_samples(tables).groupBy(*SAMPLE_KEY, *source_key).count()
    )
    candidate_counts = candidates.select(
        "study_id", *source_key, F.col("count").alias("n_offered")
    )
    kept_sources = candidates.groupBy(*SAMPLE_KEY).agg(
        F.min(F.struct(*source_key)).alias("winner"), F.count("*").alias("n_rivals")
    )
    contributions = union_by_name(
        tables.listings(),
        candidate_counts,
        kept_sources.select("study_id", "winner.*", "n_rivals"),
    )
    role = (
        F.when(F.col("is_sheet"), SHEET_ROLE)
        .otherwise(PROJECT_ROLE)
        .alias("source_role")
    )
    return contributions.groupBy("study_id", "source_rank", role, "source_id").agg(
        F.coalesce(F.sum("n_offered"), F.lit(0)).alias("n_rows"),
        F.count("n_offered").alias("n_samples"),
        F.count("n_rivals").alias("n_won"),
        F.count_if(F.col("n_rivals") == 1).alias("n_only"),
    )


def suggest_attribute_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Find pairs of columns in a merged clinical table that are likely synonyms.

    `attribute` could be renamed to the canonical or more common `suggested_attribute` in the same
    study. `reason` is `spelling` if the names differ only in case and punctuation, and `meaning`
    if definitions and values match. The three underlying scores range from 0 to 1.
    """
    tables = Tables.open(spark, data)
    definitions, rows = run_concurrently(
        spark,
        lambda: pin(
            attributes.get_candidate_definitions(tables).where("attribute IS NOT NULL")
        ),
        lambda: clinical.get_study_entity_files(tables, ENTITIES).records(),
    )
    pairs = find_synonyms(definitions, rows, tables["attribute_dictionary"])
    study_attributes = definitions.select(*ATTRIBUTE_KEY).distinct()
    rename_targets = study_attributes.withColumnRenamed(
        "attribute", "suggested_attribute"
    )
    matches = lookup(
        study_attributes, pairs, ["entity", "attribute"], spread_by=["study_id"]
    )
    return matches.join(rename_targets, rename_targets.columns, "left_semi").select(
        "study_id", *pairs.columns
    )
