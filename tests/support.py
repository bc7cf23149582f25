"""Test helpers for building input tables and directories and comparing results."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from studyloom.functions.kinds import FILE_NAMES
from studyloom.runtime import settings
from studyloom.sources.tables import LINE_TABLES, SCHEMAS
from studyloom.statements import with_shared_ctes

RowsByTable = dict[str, list[tuple]]

# Low thresholds that force small test inputs through the large-input code paths.
LOW_LIMITS_CONF = {
    settings.BROADCAST_BYTES_CONF: "0",
    settings.TASK_ROWS_CONF: "6",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of `table_name`."""
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: RowsByTable) -> str:
    """Write each input table to its own subdirectory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(
            data_dir / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def read_tables(data_dir: Path | str) -> RowsByTable:
    """Read each input table in `data_dir` as a list of tuples."""
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    return {
        name: [tuple(row.values()) for row in rows] for name, rows in tables.items()
    }


def get_table_name(file_name: str) -> str:
    """Return the name of the line table that stores the given project file."""
    if ".seg" in file_name:
        return "segment_lines"
    kind_by_name = {name: kind for kind, name in FILE_NAMES.items()}
    matches = (
        table
        for table, kinds in LINE_TABLES.items()
        if kind_by_name.get(file_name) in kinds
    )
    return next(matches, "descriptor_lines")


def build_project_tables(
    studies: Mapping[str, list[int]], files: Mapping[tuple[int, str], str]
) -> RowsByTable:
    """Build input tables for `studies` from project file contents, replacing `|` with tabs."""
    tables: RowsByTable = defaultdict(list)
    for study_id, source_ids in studies.items():
        tables["merge_requests"].append((study_id, None, None))
        for rank, source_id in enumerate(source_ids):
            tables["study_sources"].append((study_id, rank, "project", source_id, None))
    for (source_id, name), text in files.items():
        tables["source_files"].append(
            (source_id, name, len(text), None, datetime(2024, 1, 1))
        )
        for line_no, line in enumerate(text.replace("|", "\t").splitlines(), 1):
            tables[get_table_name(name)].append((source_id, name, line_no, line))
    return tables


def write_files(root: Path, files: Mapping[str, str]) -> None:
    """Write text files under `root`, replacing `|` with tabs."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.replace("|", "\t").encode())


def read_files(root: Path) -> dict[str, str]:
    """Read files under `root`, replacing tabs with `|` and skipping internal `_*` job paths."""
    paths = (path for path in root.rglob("*") if path.is_file())
    paths_by_name = {str(path.relative_to(root)): path for path in paths}
    visible = {
        name: path for name, path in paths_by_name.items() if not name.startswith("_")
    }
    return {
        name: path.read_bytes().decode().replace("\t", "|")
        for name, path in visible.items()
    }


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, with lists as tuples and floats at 12 significant digits."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in rows)


def run_statement(
    statement: str, data_dir: Path | str
) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def run_with_shared_ctes(query: str, data_dir: Path | str) -> list[tuple]:
    """Run a SELECT that references the shared CTEs and return its rows."""
    return run_statement(with_shared_ctes(query), data_dir)[1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of `df`."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_matches_statement(
    result_df: DataFrame, statement: str, data_dir: Path | str
) -> int:
    """Assert that `result_df` has the SQL statement's columns and rows; return the row count."""
    columns, rows = run_statement(statement, data_dir)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    assert {"surplus": actual - expected, "missing": expected - actual} == {
        "surplus": {},
        "missing": {},
    }
    return len(rows)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit, so they must not already be set."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
