"""Streaming deduplication of mutation lines, with support for late-arriving headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.mutations import MUTATION_KEY, ROW_ORDER, parse_mutation_rows
from studyloom.operators.records import HAS_MULTIPLE_COLUMNS
from studyloom.runtime.joins import Measured, measure
from studyloom.runtime.ordering import first_per_key
from studyloom.runtime.parallel import run_concurrently
from studyloom.runtime.selection import SemiJoinFilter
from studyloom.sinks.stored_table import StoredTable
from studyloom.sources.rows import IS_VALID_ROW
from studyloom.sources.table_files import FILE_KEY, SHAPE_COLUMNS, TableFiles
from studyloom.sources.tables import Tables

_KEY_COLUMNS = ("study_id", *MUTATION_KEY)
_COLUMNS = (*_KEY_COLUMNS, "gene", "source_id", *ROW_ORDER)

# Each project has one mutation file, so `source_id` uniquely identifies the file.
_SOURCE_KEY = ["source_id"]
_LINE_KEY = ("source_id", "line_no")

# True if a file has no known header, or its first line in the batch precedes the assumed header.
_IS_HEADER_MISSING = "header_no IS NULL OR top < header_no"


class UnknownHeaderError(RuntimeError):
    """Raised when lines arrive for a file whose header is missing from the static table."""


def _read_headers(tables: Tables) -> DataFrame:
    return tables.files("mutations").files.drop(*SHAPE_COLUMNS)


def _build_mutation_rows(files: TableFiles, listings: DataFrame) -> DataFrame:
    study_files = files.where(HAS_MULTIPLE_COLUMNS).in_studies(listings)
    return parse_mutation_rows(study_files, *MUTATION_KEY, "gene").select(*_COLUMNS)


def _get_overlong_lines(files: TableFiles) -> DataFrame:
    return files.measured_lines().where(f"NOT {IS_VALID_ROW}")


class MutationTable:
    """Maintains the first row per study, sample and variant, and quarantines overlong lines.

    Headers are stored in a separate table. When a batch contains a new file or a line that precedes
    the stored header, the header is looked up in that project's static lines in `tables`. Studies
    that were parsed with an incorrect header are then rebuilt.
    """

    def __init__(self, tables: Tables, table: str, quarantine_path: str):
        self.tables, spark = tables, tables.spark
        self.kept = StoredTable(spark, table, sort_key=_KEY_COLUMNS)
        self.quarantine = StoredTable(spark, quarantine_path, sort_key=_LINE_KEY)
        self.headers = StoredTable(
            spark, f"{table}/_headers", _read_headers(tables).schema, _SOURCE_KEY
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a micro-batch of mutation lines. This operation is idempotent."""
        lines = self.tables.using(mutation_lines=batch_df).content_lines("mutations")
        min_line_numbers = measure(
            lines.groupBy(*FILE_KEY).agg(F.min("line_no").alias("top"))
        )
        source_filter = SemiJoinFilter(min_line_numbers.select(*_SOURCE_KEY))
        stored_headers = self.headers.read(source_filter).select(
            *_SOURCE_KEY, "header_no"
        )
        unresolved_files = min_line_numbers.frame.join(
            stored_headers, _SOURCE_KEY, "left"
        ).where(_IS_HEADER_MISSING)
        unresolved_files = measure(unresolved_files, n_misread=F.count("header_no"))
        if unresolved_files.n_rows:
            self._find_headers(unresolved_files)
        files = TableFiles(lines, self.headers.read(source_filter))
        listings = self._listings(source_filter)
        run_concurrently(
            self.tables.spark,
            lambda: self.kept.keep_first(
                _build_mutation_rows(files, listings), _KEY_COLUMNS, ROW_ORDER
            ),
            lambda: self.quarantine.keep_first(_get_overlong_lines(files), _LINE_KEY),
        )

    def _listings(self, key_filter: SemiJoinFilter) -> DataFrame:
        filtered_sources = key_filter.of(
            self.tables["study_sources"], spread_by=["study_id", "source_rank"]
        )
        return self.tables.using(study_sources=filtered_sources).listings()

    def _find_headers(self, unresolved_files: Measured) -> None:
        """Store these files' headers from the static table and rebuild any misparsed rows."""
        min_line_numbers = unresolved_files.frame.select(*FILE_KEY, "top")
        joined = min_line_numbers.join(
            _read_headers(self.tables.for_sources(unresolved_files)),
            list(FILE_KEY),
            "left",
        )
        first_unmatched_file = F.min(
            F.when(
                F.expr(_IS_HEADER_MISSING), F.concat_ws("/", "source_id", "file_name")
            )
        )
        joined = measure(joined, stray=first_unmatched_file)
        if joined.metrics["stray"]:
            raise UnknownHeaderError(f"No header for {joined.metrics['stray']}")
        resolved_headers = joined.frame.drop("top")
        misparsed_sources = unresolved_files.where("header_no IS NOT NULL").select(
            *_SOURCE_KEY
        )
        if unresolved_files.metrics["n_misread"]:
            self._rebuild(misparsed_sources, resolved_headers)
        # Write headers last, so that a failure before this point triggers the same rebuild on retry.
        self.headers.change(
            resolved_headers,
            misparsed_sources.frame if unresolved_files.metrics["n_misread"] else None,
        )

    def _rebuild(
        self, misparsed_sources: Measured, resolved_headers: DataFrame
    ) -> None:
        def read_static_files(
            sources: DataFrame | Measured, headers: DataFrame
        ) -> TableFiles:
            return TableFiles(
                self.tables.for_sources(sources).content_lines("mutations"), headers
            )

        study_filter = SemiJoinFilter(
            self._listings(SemiJoinFilter(misparsed_sources)).select("study_id")
        )
        listings = self._listings(study_filter)
        stored_headers = self.headers.read(
            SemiJoinFilter(listings.select(*_SOURCE_KEY))
        )
        headers = resolved_headers.unionByName(
            stored_headers.join(
                resolved_headers.select(*_SOURCE_KEY), _SOURCE_KEY, "left_anti"
            )
        )
        if self.kept.exists():
            deduplicated = first_per_key(
                _build_mutation_rows(read_static_files(listings, headers), listings),
                _KEY_COLUMNS,
                ROW_ORDER,
            )
            self.kept.change(
                deduplicated.select(*_COLUMNS),
                self.kept.read(study_filter).select(*_KEY_COLUMNS),
            )
        self.quarantine.change(
            _get_overlong_lines(read_static_files(misparsed_sources, resolved_headers)),
            replaces=misparsed_sources.frame,
        )
