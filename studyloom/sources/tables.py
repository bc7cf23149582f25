"""Input tables for a merge and the derived views that most jobs start from."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.functions import kinds as K
from studyloom.functions.cells import is_content
from studyloom.runtime.joins import Measured, approx_max_fan_out, lookup, measure
from studyloom.runtime.lineage import create_empty_df, pin
from studyloom.runtime.parallel import run_concurrently
from studyloom.runtime.selection import SemiJoinFilter
from studyloom.sources.table_files import (
    FILE_KEY,
    LISTING_COLUMNS,
    TableFiles,
    parse_file_headers,
)

LINE_SCHEMA = "source_id bigint, file_name string, line_no bigint, line string"

# Maps each line table to the file kinds it contains.
LINE_TABLES = {
    "clinical_lines": K.ENTITIES,
    "sheet_lines": ("sheet",),
    "matrix_lines": K.MATRIX_KINDS,
    "mutation_lines": K.MUTATION_KINDS,
    "rearrangement_lines": ("fusions", "sv"),
    "segment_lines": ("seg",),
    "descriptor_lines": K.DESCRIPTOR_KINDS,
}

SCHEMAS = {
    "merge_requests": "study_id string, title string, description string",
    "study_sources": (
        "study_id string, source_rank bigint, source_role string, source_id bigint, "
        "added_at timestamp_ntz"
    ),
    "source_files": (
        "source_id bigint, file_name string, size_bytes bigint, modified_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    **dict.fromkeys(LINE_TABLES, LINE_SCHEMA),
    "tumor_types": "code string, name string, level int, parent string",
    "attribute_dictionary": (
        "attribute string, display_name string, description string, datatype string, priority int"
    ),
}

PROJECT_ROLE = "project"
SHEET_ROLE = "supplemental"


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can be either a single file or a directory that receives new files.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def with_roles(study_sources: DataFrame) -> DataFrame:
    """Filter to project and sheet sources and add an `is_sheet` flag."""
    role = F.col("source_role")
    valid_sources = study_sources.where(role.isin(PROJECT_ROLE, SHEET_ROLE))
    return valid_sources.withColumn("is_sheet", role == SHEET_ROLE)


def is_at_or_after(timestamp_col: str, cutoff: datetime) -> Column:
    """Check that a UTC timestamp is >= `cutoff` in any session time zone. Null yields false."""
    return F.coalesce(
        F.col(timestamp_col) >= F.to_timestamp_ntz(F.lit(cutoff.isoformat())),
        F.lit(False),
    )


@dataclass(frozen=True)
class Tables:
    """The input tables in `SCHEMAS`, loaded lazily by name."""

    spark: SparkSession
    load: Callable[[str], DataFrame]
    study_headers: Measured | None = None
    known_listings: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, data: "Data") -> "Tables":
        """Open the tables at `<data>/<name>.parquet`. A `Tables` instance is returned as is."""
        if isinstance(data, Tables):
            return data

        def load(name: str) -> DataFrame:
            return spark.read.schema(SCHEMAS[name]).parquet(f"{data}/{name}.parquet")

        return cls(spark, load)

    @classmethod
    def of(cls, spark: SparkSession, **dataframes: DataFrame) -> "Tables":
        """Create an instance from DataFrames, e.g. catalog tables. Omitted tables are empty."""
        return cls(spark, lambda name: create_empty_df(spark, SCHEMAS[name])).using(
            **dataframes
        )

    def using(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables replaced."""
        if unknown := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}")
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.load(name),
        )

    def with_lines(self, lines: DataFrame) -> "Tables":
        """Return a copy whose line tables all come from the ingested `lines`, split by `kind`."""
        line_tables = {
            table: lines.where(F.col("kind").isin(*kinds)).drop("kind")
            for table, kinds in LINE_TABLES.items()
        }
        return replace(self, load=self.using(**line_tables).load)

    def save(self, data_dir: str) -> None:
        """Write all tables to a directory that `open` can read. Fails if a table already exists."""
        for name, schema in SCHEMAS.items():
            self[name].to(StructType.fromDDL(schema)).write.parquet(
                f"{data_dir}/{name}.parquet"
            )

    def __getitem__(self, name: str) -> DataFrame:
        return self.load(name)

    def with_headers(self, *kinds: str, shape: bool = True) -> "Tables":
        """Precompute headers for `kinds` in one pass. The job must read only these file kinds."""
        tables = replace(self, known_listings=pin(self.listings()))
        return replace(
            tables, study_headers=tables.study_files(*kinds).pinned(shape=shape).headers
        )

    def for_sources(self, sources: DataFrame | Measured) -> "Tables":
        """Return a copy with the line tables filtered to the given `source_id` values."""
        source_filter = SemiJoinFilter(sources.select("source_id"))

        def load(name: str) -> DataFrame:
            df = self[name]
            return (
                source_filter.of(df, ["file_name", "line_no"])
                if name in LINE_TABLES
                else df
            )

        return replace(self, load=load)

    def for_studies(self, studies: DataFrame | Measured) -> "Tables":
        """Return a copy with requests and sources filtered to the given `study_id` values."""
        study_ids = studies.select("study_id")
        study_ids = study_ids if isinstance(study_ids, Measured) else measure(study_ids)

        def filter_by_study(df: DataFrame, spread_by: str) -> DataFrame:
            return lookup(
                df, study_ids, ["study_id"], spread_by=[spread_by], how="left_semi"
            )

        def filter_headers() -> Measured | None:
            if self.study_headers is None:
                return None
            return measure(
                filter_by_study(self.study_headers.frame, "source_rank"),
                fan_out=approx_max_fan_out(FILE_KEY),
            )

        requests, listings, headers = run_concurrently(
            self.spark,
            lambda: pin(filter_by_study(self["merge_requests"], "study_id")),
            lambda: pin(filter_by_study(self.listings(), "source_rank")),
            filter_headers,
        )

        def load(name: str) -> DataFrame:
            if name == "study_sources":
                return filter_by_study(self[name], "source_rank")
            return requests if name == "merge_requests" else self[name]

        return Tables(self.spark, load, headers, listings)

    def listings(self) -> DataFrame:
        """Return each study's projects and sheets, deduplicated by keeping the lowest rank."""
        if self.known_listings is not None:
            return self.known_listings
        sources = with_roles(self["study_sources"]).groupBy(
            "study_id", "source_id", "is_sheet"
        )
        return sources.agg(F.min("source_rank").alias("source_rank"))

    def projects(self) -> DataFrame:
        """Return the `study_id`, `source_id` and `source_rank` of each project listing."""
        return self.listings().where(~F.col("is_sheet")).drop("is_sheet")

    def lines(self, *kinds: str) -> DataFrame:
        """Return all lines from files of the given kinds, with a `kind` column."""
        file_name = F.col("file_name")
        dfs = []
        for table, table_kinds in LINE_TABLES.items():
            if selected_kinds := [kind for kind in table_kinds if kind in kinds]:
                kind = (
                    F.lit(selected_kinds[0])
                    if len(selected_kinds) == 1
                    else K.get_file_kind(file_name, selected_kinds)
                )
                lines = self[table].where(K.has_kind(file_name, selected_kinds))
                dfs.append(
                    lines.select(
                        kind.alias("kind"), "source_id", file_name, "line_no", "line"
                    )
                )
        return reduce(DataFrame.unionByName, dfs)

    def files(self, *kinds: str) -> TableFiles:
        """Return all table files of the given kinds, including those that no study lists."""
        lines = self.content_lines(*kinds)
        return TableFiles(lines, parse_file_headers(lines))

    def study_files(self, *kinds: str) -> TableFiles:
        """Return the table files of the given kinds, once per study that lists them."""
        if self.study_headers is None:
            return self.files(*kinds).in_studies(self.listings())
        headers = self.study_headers.where(F.col("kind").isin(*kinds))
        return TableFiles(self.content_lines(*kinds), headers, LISTING_COLUMNS)

    def content_lines(self, *kinds: str) -> DataFrame:
        """Return header and data lines, excluding blank lines and comments."""
        return self.lines(*kinds).where(is_content("line"))


# Input type of every job: a directory of Parquet tables or an existing `Tables` instance.
Data = str | Tables
