"""Union by column name, for files whose rows pass through a merge uninterpreted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.cells import column_index
from studyloom.runtime.joins import Measured, lookup
from studyloom.runtime.ordering import first_per_key
from studyloom.sources.table_files import TableFiles

# A genomic file with no rows, or with a single column, contributes neither rows nor columns.
HAS_MULTIPLE_COLUMNS = "n_columns > 1"
IS_CONTRIBUTING_FILE = f"has_rows AND {HAS_MULTIPLE_COLUMNS}"

STUDY_KIND_KEY = ("study_id", "kind")
COLUMN_ORDER = ("source_rank", "file_name", "slot")


def get_first_seen_columns(files: DataFrame, *priority_columns: str) -> DataFrame:
    """Return each `column_name`'s first occurrence per study and kind, with its `n_files` count.

    `priority_columns` are sort columns of `files` that take precedence over the source order.
    """
    columns = files.select(
        *STUDY_KIND_KEY,
        *priority_columns,
        "source_rank",
        "file_name",
        "source_id",
        F.posexplode("names").alias("slot", "column_name"),
    )
    keys = [*STUDY_KIND_KEY, "column_name"]
    return first_per_key(
        columns, keys, [*priority_columns, *COLUMN_ORDER], n_files=F.count("*")
    )


def get_merged_columns(files: DataFrame) -> DataFrame:
    """Return the `columns` of the merged file for each study and kind.

    These are the column names of all contributing files in first-seen order. If no file
    contributes, fall back to the first file's header so that an empty result still has a schema.
    """
    first_seen = get_first_seen_columns(
        files.withColumn("idle", ~F.expr(IS_CONTRIBUTING_FILE)), "idle"
    )
    origin = F.struct("idle", "source_rank", "file_name").alias("origin")
    grouped = first_seen.groupBy(*STUDY_KIND_KEY).agg(
        F.sort_array(F.collect_list(F.struct(origin, "slot", "column_name"))).alias(
            "seen"
        )
    )
    first_origin = F.get("seen", 0)["origin"]
    retained_columns = F.filter(
        "seen", lambda c: ~c["origin"]["idle"] | (c["origin"] == first_origin)
    )
    return grouped.select(
        *STUDY_KIND_KEY, retained_columns["column_name"].alias("columns")
    )


def align_to_merged_schema(files: TableFiles, schemas: Measured) -> TableFiles:
    """Align each file's slots to the `columns` of its merged table, given in `schemas`."""
    join_keys = schemas.frame.drop("columns").columns
    joined = lookup(files.files, schemas, join_keys, spread_by=["source_id"])
    slots = F.transform(
        "columns", lambda name: F.get("slots", column_index("names", name))
    )
    return files.with_files(
        joined.withColumn("slots", slots).withColumn("names", F.col("columns"))
    )
