"""Merge samples and patients, keeping the entire first row per study and id.

A supplemental sheet contains both entities. Each of its rows is emitted twice, once with the
sample columns and once with the patient columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.cells import column_index
from studyloom.functions.text import null_as_empty
from studyloom.runtime.joins import lookup
from studyloom.runtime.ordering import first_per_key
from studyloom.sources.table_files import SOURCE_ORDER, TableFiles
from studyloom.sources.tables import Tables

# Clinical columns that the merge logic depends on.
SAMPLE_ID = "SAMPLE_ID"
PATIENT_ID = "PATIENT_ID"
TUMOR_CODE = "ONCOTREE_CODE"
SEX = "SEX"

SAMPLE_KEY = ("study_id", "sample_id")
ENTITY_KEY = ("study_id", "entity", "entity_id")


def parse_sample_rows(files: TableFiles) -> DataFrame:
    """Parse sample files and sheets into rows of `sample_id`, `patient_id` and `oncotree_code`."""
    rows = files.columns(
        sample_id=SAMPLE_ID, patient_id=PATIENT_ID, oncotree_code=TUMOR_CODE
    )
    return rows.withColumn("sample_id", null_as_empty("sample_id")).drop("kind", "line")


def get_candidate_samples(tables: Tables) -> DataFrame:
    """Return the sample rows from every study's sources, before deduplication."""
    return parse_sample_rows(tables.study_files("sample", "sheet"))


def merged_samples(tables: Tables) -> DataFrame:
    """Return the first row per study and sample, for jobs that need only ids and tumour code."""
    return first_per_key(get_candidate_samples(tables), SAMPLE_KEY, SOURCE_ORDER)


def explode_entities(entities: Sequence[str]) -> Column:
    """Explode into one row for each of the `entities` that a file of this `kind` contributes to."""
    kind = F.col("kind")
    return F.explode(
        F.when(kind == "sheet", F.lit(list(entities))).otherwise(F.array(kind))
    )


def is_entity_attribute(attribute: Column, in_dictionary: Column) -> Column:
    """Return whether a file of this `kind` contributes the column to this `entity`."""
    is_sample_attribute = in_dictionary & (attribute != SEX)
    is_patient_attribute = attribute.isin(PATIENT_ID, SEX)
    matches_entity = F.when(F.col("entity") == "sample", is_sample_attribute).otherwise(
        is_patient_attribute
    )
    return (F.col("kind") != "sheet") | matches_entity


def get_cell(
    name: Column | str, names_col: str = "names", cells_col: str = "cells"
) -> Column:
    """Return a full row's value for the named column, or null if the row lacks that column."""
    return F.get(cells_col, column_index(names_col, name))


def get_entity_files(
    files: TableFiles, entities: Sequence[str], dictionary: DataFrame | None = None
) -> TableFiles:
    """Return each clinical file once per applicable `entity`, projected to that entity's columns.

    The dictionary determines which sheet columns describe samples; other files do not need it.
    """
    group_cols = [
        *files.key,
        *files.carried,
        "header_no",
        "n_columns",
        "n_lines",
        "entity",
    ]
    columns = files.files.withColumn("entity", explode_entities(entities)).select(
        *group_cols, "header", F.explode(F.arrays_zip("slots", "names")).alias("column")
    )
    attribute = F.col("column.names")
    in_dictionary = F.lit(False)
    if dictionary is not None:
        dictionary_attributes = dictionary.select(
            "attribute", F.lit(True).alias("agreed")
        )
        columns = columns.withColumn("attribute", attribute)
        columns = lookup(
            columns,
            dictionary_attributes,
            ["attribute"],
            spread_by=["source_id"],
            how="left",
        )
        in_dictionary = F.col("agreed").isNotNull()
    entity_columns = F.collect_list(
        F.when(is_entity_attribute(attribute, in_dictionary), F.col("column"))
    )
    projected = columns.groupBy(*group_cols).agg(
        F.any_value("header").alias("header"),
        F.sort_array(entity_columns)["slots"].alias("slots"),
        F.sort_array(entity_columns)["names"].alias("names"),
    )
    return files.with_files(projected, "entity").pinned()


def get_study_entity_files(tables: Tables, entities: Sequence[str]) -> TableFiles:
    """Apply `get_entity_files` to every study's projects and sheets."""
    dictionary = tables["attribute_dictionary"] if "sample" in entities else None
    return get_entity_files(
        tables.study_files(*entities, "sheet"), entities, dictionary
    )


def get_keyed_lines(files: TableFiles, **columns: str) -> DataFrame:
    """Return `entity_id`, the raw `line` and any extra `columns` per row of `get_entity_files`."""
    id_column = F.when(F.col("entity") == "sample", SAMPLE_ID).otherwise(PATIENT_ID)
    rows = files.columns(entity_id=id_column, **columns)
    return rows.withColumn("entity_id", null_as_empty("entity_id"))


def deduplicate_entity_lines(files: TableFiles, **columns: str) -> DataFrame:
    """Keep the first line per study, entity and id. Later rows never fill its missing values."""
    return first_per_key(get_keyed_lines(files, **columns), ENTITY_KEY, SOURCE_ORDER)


def deduplicate_entity_rows(files: TableFiles, **columns: str) -> DataFrame:
    """Return the result of `deduplicate_entity_lines` as full rows with `names` and `cells`."""
    files = files.with_layouts()
    return files.whole_rows(deduplicate_entity_lines(files, **columns))


def explode_cells() -> Column:
    """Explode a full row into one (`attribute`, `value`) row per cell."""
    return F.inline(F.arrays_zip("names", "cells")).alias("attribute", "value")
