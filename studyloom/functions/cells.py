"""Column expressions for parsing and serializing tab-separated lines.

A cell may contain tabs if it is fully enclosed in double quotes, with inner quotes escaped by
doubling. Any other double quote is literal. Quotes are rare, so the regex runs only on lines that
contain one.

Functions that take a column name are cached because nearly every job uses them, and building one
expression takes hundreds of JVM calls.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
QUOTE = '"'

# Possessive quantifiers prevent backtracking and stack overflows on very long cells.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL_AND_TAB = rf"({_QUOTED}|[^\t]*+)\t"


def is_comment(line: str) -> Column:
    """Check whether the line starts with `#`. A `#` anywhere else is literal text."""
    return F.col(line).startswith("#")


@cache
def is_content(line: str) -> Column:
    """Check whether the line is a header or data row, i.e. not a comment, empty or only tabs."""
    text = F.col(line)
    # Trimming copies the string, so only trim lines that start with a tab.
    trimmed = F.when(text.startswith(TAB), F.ltrim(line, F.lit(TAB))).otherwise(text)
    return ~is_comment(line) & (trimmed != "")


@cache
def has_quote(line: str) -> Column:
    """Check for a double quote, which means a cell may be quoted or need quoting."""
    return F.col(line).contains(QUOTE)


@cache
def _split_quoted_cells(line: str) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(TAB)), F.lit(_CELL_AND_TAB), 1)


@cache
def raw_cells(line: str) -> Column:
    """Split the line into cells without unquoting them. The whole expression supports codegen."""
    return F.when(has_quote(line), _split_quoted_cells(line)).otherwise(
        F.split(line, TAB)
    )


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted cell and unescape its inner quotes."""
    inner = F.substring(cell, 2, F.length(cell) - 2)
    is_quoted = cell.startswith(QUOTE) & cell.rlike(rf"\A{_QUOTED}\z")
    return F.when(
        is_quoted, F.replace(inner, F.lit(QUOTE * 2), F.lit(QUOTE))
    ).otherwise(cell)


@cache
def split_cells(line: str) -> Column:
    """Split the line into unquoted cell values."""
    unquoted = F.transform(_split_quoted_cells(line), unquote)
    return F.when(has_quote(line), unquoted).otherwise(F.split(line, TAB))


@cache
def first_cell(line: str) -> Column:
    """Return the first cell's value without splitting the rest of the line."""
    unquoted = unquote(F.regexp_extract(F.concat(line, F.lit(TAB)), _CELL_AND_TAB, 1))
    return F.when(F.col(line).startswith(QUOTE), unquoted).otherwise(
        F.substring_index(line, TAB, 1)
    )


@cache
def cell_at(line: str, slot: str) -> Column:
    """Return the cell at index `slot` (empty if missing), avoiding a full split where possible."""
    index = F.col(slot)
    padded = F.concat(line, F.repeat(F.lit(TAB), index))
    prefix = F.call_function("substring_index", padded, F.lit(TAB), index + 1)
    unquoted = unquote(F.get(_split_quoted_cells(line), index))
    cell = F.when(prefix.contains(QUOTE), unquoted).otherwise(
        F.substring_index(prefix, TAB, -1)
    )
    return F.coalesce(F.when(index >= 0, cell), F.lit(""))


@cache
def count_cells(line: str) -> Column:
    """Count the line's cells. If it has no quotes, count tabs instead of splitting."""
    n_tabs = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(TAB)))
    return F.when(has_quote(line), F.size(_split_quoted_cells(line))).otherwise(
        n_tabs + 1
    )


def column_index(header: str, name: Column | str) -> Column:
    """Return the first 0-based index of `name`, or -1 if absent (`get` returns null for -1)."""
    return F.array_position(header, name).cast("int") - 1


@cache
def first_slots(header: str) -> Column:
    """Return each column name's first index. Sort-based, since matrix headers can be very wide."""
    indices = F.sequence(F.lit(0), F.size(header) - 1)
    by_name = F.sort_array(
        F.arrays_zip(F.col(header).alias("name"), indices.alias("slot"))
    )
    prev_names = F.concat(F.array(F.lit(None).cast("string")), F.sort_array(header))
    duplicates = F.zip_with(
        by_name, prev_names, lambda c, name: F.when(c["name"] == name, c["slot"])
    )
    all_distinct = F.size(F.array_distinct(header)) == F.size(header)
    return F.when(all_distinct, indices).otherwise(F.array_except(indices, duplicates))


def _quote_if(condition: Column, cell: Column) -> Column:
    escaped = F.replace(cell, F.lit(QUOTE), F.lit(QUOTE * 2))
    return F.when(condition, F.concat(F.lit(QUOTE), escaped, F.lit(QUOTE))).otherwise(
        cell
    )


def quote_genomic(cell: Column) -> Column:
    """Quote a cell for a genomic file if it contains a tab or a double quote."""
    return _quote_if(cell.contains(TAB) | cell.contains(QUOTE), cell)


def quote_clinical(cell: Column) -> Column:
    """Quote a cell for a clinical file only if it might not round-trip otherwise."""
    return _quote_if(
        cell.contains(TAB) | cell.startswith(QUOTE) | cell.startswith("#"), cell
    )


def join_cells(cells: Column | str) -> Column:
    """Join cells into a tab-separated line, writing nulls as empty strings."""
    return F.array_join(cells, TAB, "")
