"""Parse raw lines into cells, given `n_columns` and the column indices (slots) to extract.

These transformations neither shuffle nor drop rows, so a job can defer them as long as needed. A
raw line is the most compact representation of a row, and the cheapest to sort or shuffle.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.cells import count_cells, has_quote, raw_cells, unquote

# A line with more cells than its header is malformed: its cells cannot be mapped to columns.
IS_VALID_ROW = "n_cells <= n_columns"

# Input columns required by `with_cells`.
RAW_RECORD_COLUMNS = ("line", "n_columns", "slots")


def _evaluate_once(**columns: Column) -> Column:
    """Wrap `columns` in a generator so that each is evaluated only once per row.

    Catalyst would otherwise inline the expressions into every downstream filter and split each
    line repeatedly. A generator acts as an optimization barrier.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )


def with_cell_count(lines: DataFrame) -> DataFrame:
    """Add `n_cells` without splitting the line."""
    return lines.select("*", _evaluate_once(n_cells=count_cells("line")))


@cache
def _padded_cell_columns() -> dict[str, Column]:
    n_missing = F.col("n_columns") - F.size("raw")
    padded = F.when(
        n_missing > 0, F.concat("raw", F.array_repeat(F.lit(""), n_missing))
    )
    return {"raw": padded.otherwise(F.col("raw")), "n_cells": F.size("raw")}


def _split_cells(lines: DataFrame) -> DataFrame:
    """Add `n_cells`, and the `raw` cells padded to the header's width."""
    return lines.select("*", _evaluate_once(raw=raw_cells("line"))).withColumns(
        _padded_cell_columns()
    )


@cache
def _cell_text(slot: str) -> Column:
    return unquote(F.get("raw", slot))


def with_columns(lines: DataFrame, slot_columns: Sequence[str]) -> DataFrame:
    """Replace the index in each of `slot_columns` with that cell's text, and add `n_cells`."""
    other_columns = [name for name in lines.columns if name not in slot_columns]
    cell_values = _evaluate_once(**{name: _cell_text(name) for name in slot_columns})
    return _split_cells(lines).select(*other_columns, "n_cells", cell_values)


@cache
def _cells_text() -> Column:
    selected = F.coalesce(F.transform("slots", lambda slot: F.get("raw", slot)), "raw")
    return F.when(has_quote("line"), F.transform(selected, unquote)).otherwise(selected)


def with_cells(lines: DataFrame) -> DataFrame:
    """Replace `slots` with the `cells` at those indices (all cells if null), and add `n_cells`."""
    return _split_cells(lines).withColumn("cells", _cells_text()).drop("raw", "slots")
