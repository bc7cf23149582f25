"""Key-based filtering of large tables, using predicate pushdown to avoid a full scan."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.runtime.joins import Measured, lookup, measure
from studyloom.runtime.skew import key_weights

# A key column with at most this many distinct values is also pushed down as an IN filter.
_MAX_IN_LIST_VALUES = 256
_N_IN_LIST_COLUMNS = 2


class SemiJoinFilter:
    """Semi-join against a set of keys, applied before any shuffle if the set is small."""

    def __init__(self, keys: DataFrame | Measured):
        self.keys = keys if isinstance(keys, Measured) else measure(keys.distinct())
        self.columns = self.keys.frame.columns

    def of(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Return the `rows` that match one of the keys."""
        rows = rows.where(self._scan_filter)
        on = self.columns
        weights = partial(key_weights, rows, on)
        matched = lookup(
            rows, self.keys, on, spread_by=spread_by, how="left_semi", weights=weights
        )
        return matched.select(*rows.columns)

    @cached_property
    def _scan_filter(self) -> Column:
        """Pushdown predicate implied by the join, which lets Parquet skip row groups and pages."""
        condition = F.lit(True)
        for name in self.columns[:_N_IN_LIST_COLUMNS]:
            values = (
                self.keys.frame.select(name).distinct().head(_MAX_IN_LIST_VALUES + 1)
            )
            if len(values) > _MAX_IN_LIST_VALUES:
                break
            condition &= F.col(name).isin([value for (value,) in values])
        return condition
