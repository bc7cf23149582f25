"""Parse copy-number segments into typed intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.text import not_blank, number, whole_number
from studyloom.runtime.ordering import first_per_key
from studyloom.sources.table_files import TableFiles

# Maps output column names to segment file column names.
COLUMNS = {
    "sample_id": "ID",
    "chrom": "chrom",
    "loc_start": "loc.start",
    "loc_end": "loc.end",
    "num_mark": "num.mark",
    "seg_mean": "seg.mean",
}
INTERVAL_KEY = ("sample_id", "chrom", "loc_start", "loc_end")

_COLUMN_PARSERS = {
    "loc_start": whole_number,
    "loc_end": whole_number,
    "num_mark": whole_number,
    "seg_mean": number,
}


def segment_rows(files: TableFiles, *columns: str) -> DataFrame:
    """Parse the given `COLUMNS` from segment files. Invalid numeric values become null."""
    rows = files.columns(**{name: COLUMNS[name] for name in columns}).drop(
        "kind", "line"
    )
    return rows.withColumns(
        {
            name: _COLUMN_PARSERS[name](name)
            for name in columns
            if name in _COLUMN_PARSERS
        }
    )


def is_valid_interval() -> Column:
    """Return whether a segment has a sample, a chromosome and start <= end (both inclusive)."""
    return (
        not_blank("sample_id")
        & not_blank("chrom")
        & (F.col("loc_start") <= F.col("loc_end"))
    )


def get_measured_segments(files: TableFiles) -> DataFrame:
    """Return valid segments that have a `seg_mean`, keeping the first row per file and interval."""
    rows = segment_rows(files, *INTERVAL_KEY, "seg_mean")
    valid_rows = rows.where(is_valid_interval() & F.col("seg_mean").isNotNull())
    return first_per_key(
        valid_rows, [*INTERVAL_KEY, "source_id", "file_name"], ["line_no"]
    )


def normalize_chromosome(column: str) -> Column:
    """Strip the optional `chr` prefix so that both chromosome naming conventions match."""
    has_prefix = F.col(column).startswith("chr")
    return F.when(has_prefix, F.substr(F.col(column), F.lit(4))).otherwise(
        F.col(column)
    )
