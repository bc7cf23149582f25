"""Read lines as tables, where each file has its own schema.

A single aggregation extracts each file's header. File-level metadata, such as column positions or
the studies that use a file, is computed on that small table and then attached to the lines in a
single join, so the query plan is the same for ten files as for ten million.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions import cells
from studyloom.runtime import settings
from studyloom.runtime.joins import Measured, approx_max_fan_out, lookup, measure
from studyloom.runtime.skew import collect_hot_keys, key_hash, key_weights
from studyloom.sources.bundles import bundle_lines
from studyloom.sources.rows import (
    IS_VALID_ROW,
    with_cell_count,
    with_cells,
    with_columns,
)

FILE_KEY = ("kind", "source_id", "file_name")
SHAPE_COLUMNS = ("has_rows", "has_short", "has_overlong")
LISTING_COLUMNS = ("study_id", "is_sheet", "source_rank")
_LAYOUT_COLUMNS = ("n_columns", "names", "slots")
_REORDERED_SLOTS_EXPR = "CASE WHEN slots != sequence(0, n_columns - 1) THEN slots END"

# When estimating cost, a line counts as one extra row per this many cells.
_CELLS_PER_ROW = 64

# Sort order within a study: projects before sheets, then listing order, file name and line number.
FILE_ORDER = ("is_sheet", "source_rank", "file_name")
SOURCE_ORDER = (*FILE_ORDER, "line_no")


@cache
def _header_columns() -> tuple[list[Column], list[Column]]:
    width = F.col("width")
    n_columns = cells.count_cells("header_line")
    aggregates = [
        F.min("line_no").alias("header_no"),
        F.min_by("line", "line_no").alias("header_line"),
        F.count("*").alias("n_lines"),
        F.max(width).alias("widest"),
        # The last line of minimum width is the header only if all other lines have too many cells.
        F.max(F.struct((-width).alias("minus_width"), "line_no")).alias("narrowest"),
    ]
    derived = [
        n_columns.alias("n_columns"),
        F.array_distinct("header").alias("names"),
        cells.first_slots("header").alias("slots"),
        (F.col("narrowest.line_no") != F.col("header_no")).alias("has_rows"),
        (-F.col("narrowest.minus_width") < n_columns).alias("has_short"),
        (F.col("widest") > n_columns).alias("has_overlong"),
    ]
    return aggregates, derived


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with a header. `lines` must exclude blank and comment lines.

    `header` holds all header cells, `names` the distinct names and `slots` their 0-based indices.
    `SHAPE_COLUMNS` describe the data lines after the header; a plan that does not use them skips
    counting cells.
    """
    aggregates, derived = _header_columns()
    return (
        lines.withColumn("width", cells.count_cells("line"))
        .groupBy("source_id", "file_name", "kind")
        .agg(*aggregates)
        .withColumn("header", cells.split_cells("header_line"))
        .select(*FILE_KEY, "header_no", "header", "n_lines", *derived)
    )


@dataclass(frozen=True)
class TableFiles:
    """A set of tabular files: their `lines`, and one `headers` row per reference to a file.

    `carried` lists the `headers` columns propagated to every output row, and `key` is the join key
    between lines and headers. After `by_study`, `studies` is the `study_id` predicate these files
    satisfy, and `n_tasks` is the partition count if their lines are partitioned by study.
    """

    lines: DataFrame
    headers: DataFrame | Measured
    carried: tuple[str, ...] = ()
    key: tuple[str, ...] = FILE_KEY
    studies: Column | None = None
    n_tasks: int = 0

    @property
    def files(self) -> DataFrame:
        """The headers as a DataFrame."""
        return (
            self.headers.frame if isinstance(self.headers, Measured) else self.headers
        )

    def with_files(
        self, files: DataFrame | Measured, *extra_columns: str
    ) -> "TableFiles":
        """Return a copy with `files` as its headers, also propagating `extra_columns` to rows."""
        return replace(self, headers=files, carried=(*self.carried, *extra_columns))

    def with_placement(self) -> "TableFiles":
        """Add a `placement` struct to every row, holding the columns that `raw_records` adds.

        A row can then be shuffled as a raw line, its most compact form, and parsed afterwards
        without another join to the headers.
        """
        placement = F.struct("n_columns", F.expr(_REORDERED_SLOTS_EXPR).alias("slots"))
        return self.with_files(
            self.files.withColumn("placement", placement), "placement"
        )

    def with_layouts(self) -> "TableFiles":
        """Add a `layout` column to every row, holding a hash of its file's column layout."""
        files = self.pinned()
        layout_json = F.to_json(F.struct(*_LAYOUT_COLUMNS))
        layout = F.substring(F.unhex(F.sha2(layout_json, 256)), 1, 16).alias("layout")
        return files.with_files(files.headers.select("*", layout), "layout")

    def whole_rows(self, lines: DataFrame) -> DataFrame:
        """Parse `lines` into `records` after they were read via `with_layouts` and shuffled.

        There are far fewer layouts than files, so this needs no further shuffle even when the
        headers table is too large to broadcast.
        """
        layouts = self.files.groupBy("layout", *_LAYOUT_COLUMNS).agg(
            F.min("header_no").alias("header_no"), F.sum("n_lines").alias("n_lines")
        )
        return TableFiles(lines, measure(layouts), key=("layout",)).records()

    def where(self, condition: Column | str) -> "TableFiles":
        """Filter the files by `condition`."""
        return self.with_files(self.headers.where(condition))

    def of_kinds(self, condition: Column) -> "TableFiles":
        """Filter the files by a `condition` on `kind`. Lines of other kinds are not scanned."""
        return replace(self.where(condition), lines=self.lines.where(condition))

    def pinned(self, *, shape: bool = False) -> "TableFiles":
        """Materialize the headers, for callers that reuse them.

        Setting `shape` also computes `SHAPE_COLUMNS`, which requires counting every line's cells.
        """
        if isinstance(self.headers, Measured):
            return self
        files = self.files if shape else self.files.drop(*SHAPE_COLUMNS)
        return self.with_files(measure(files, fan_out=approx_max_fan_out(self.key)))

    def in_studies(self, listings: DataFrame, *extra_columns: str) -> "TableFiles":
        """Join each file to every study that lists its source in the matching role."""
        files = self.files.withColumn("is_sheet", F.col("kind") == "sheet")
        return self.with_files(
            files.join(listings, ["source_id", "is_sheet"]),
            *LISTING_COLUMNS,
            *extra_columns,
        )

    def of_hot_studies(self) -> "TableFiles":
        """Filter to the files of hot studies, whose line count exceeds the per-task limit."""
        study_key = ["study_id"]
        return self.where(
            key_hash(study_key).isin(
                collect_hot_keys(key_weights(self.files, study_key, "n_lines"))
            )
        )

    def count_lines(self) -> int:
        """Return the total line count, counting a file once per reference."""
        return self.files.agg(F.sum("n_lines")).first()[0] or 0

    def by_study(
        self, *, dense: bool = False, in_bundles: bool = False
    ) -> list["TableFiles"]:
        """Return the files of regular studies, followed by those of hot (skewed) studies, if any.

        A regular study's raw lines go to a single partition. Under `joining_in_place`, no later
        per-study join, aggregation or sort reshuffles them, regardless of the number of headers.
        Lines of hot studies stay distributed across partitions. With `dense`, a study's cost is
        estimated as if each of its lines produced a row in each of its files. With `in_bundles`,
        the lines are grouped by `bundle_lines` before being repartitioned.
        """
        files = self.pinned()
        spark = self.lines.sparkSession
        study_key = ["study_id"]
        max_rows = settings.get_max_task_rows(spark)
        cost = F.sum(F.expr(f"n_lines * (1 + n_columns div {_CELLS_PER_ROW})"))
        cost = cost * F.count("*") if dense else cost
        # Treat a null `study_id` as hot, since it would match nothing in a join on study.
        weight = (
            F.when(F.isnull("study_id"), max_rows + 1).otherwise(cost).alias("weight")
        )
        weights = (
            files.files.groupBy(*study_key)
            .agg(weight)
            .withColumn("key_hash", key_hash(study_key))
        )
        weights = measure(
            weights, ordinary=F.sum(F.expr(f"if(weight > {max_rows}, 0, weight)"))
        )
        hot_hashes = collect_hot_keys(weights.frame)
        is_hot = key_hash(study_key).isin(hot_hashes)
        n_partitions = settings.estimate_partition_count(
            spark, weights.metrics["ordinary"] or 0
        )
        # With fewer partitions than the shuffle default, Spark would reshuffle the join inputs.
        n_partitions = max(n_partitions, settings.get_shuffle_partitions(spark))
        shuffle_input = (
            replace(files, lines=bundle_lines(files.lines)) if in_bundles else files
        )
        regular_files = shuffle_input._of_studies(~is_hot, n_partitions)
        if not hot_hashes:
            return [regular_files]
        hot_files = files._of_studies(is_hot)
        if in_bundles:
            # Range partitioning evaluates its input twice; this shuffle avoids a source rescan.
            hot_files = replace(
                hot_files,
                lines=bundle_lines(hot_files.lines).repartition(*self.key, "line_no"),
            )
        return [regular_files, hot_files]

    def _of_studies(self, study_filter: Column, n_partitions: int = 0) -> "TableFiles":
        subset = replace(
            self.where(study_filter), studies=study_filter, n_tasks=n_partitions
        )
        source_key = ["source_id"]
        source_refs = subset.files.select(
            [*source_key, "study_id"] if n_partitions else source_key
        ).distinct()
        line_counts = self.files.select(*self.key, "n_lines").distinct()
        weights = partial(key_weights, line_counts, source_key, "n_lines")
        lines = lookup(
            self.lines, source_refs, source_key, spread_by=["line_no"], weights=weights
        )
        return replace(subset, lines=subset.deal(lines) if n_partitions else lines)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by study into `n_tasks` partitions, co-partitioned with the lines."""
        return df.repartition(self.n_tasks, "study_id")

    def meet(
        self,
        df: DataFrame,
        table: DataFrame | Measured,
        on: Sequence[str],
        *,
        spread_by: Sequence[str],
        weights: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Join `df`, which holds rows of these files, to `table`.

        If the lines are partitioned by study, `table` is co-partitioned with them. Otherwise the
        join uses `lookup`.
        """
        table = table if self.studies is None else table.where(self.studies)
        if not self.n_tasks:
            return lookup(df, table, on, spread_by=spread_by, weights=weights)
        table = self.deal(table.frame if isinstance(table, Measured) else table)
        return df.join(
            table.hint("shuffle_hash"), list(dict.fromkeys((*on, "study_id")))
        )

    def body(self, *file_columns: Column | str) -> DataFrame:
        """Return the data lines after each header, with `n_columns` and `file_columns` added."""
        required_columns = dict.fromkeys(
            (*self.key, *self.carried, "header_no", "n_columns")
        )
        files = self.headers.select(*required_columns, *file_columns)
        joined_df = self.meet(
            self.lines, files, self.key, spread_by=["line_no"], weights=self._weights
        )
        return joined_df.where(F.col("line_no") > F.col("header_no")).drop("header_no")

    def _weights(self) -> DataFrame:
        if not isinstance(self.headers, Measured):
            return key_weights(self.lines, self.key)
        return key_weights(
            self.files.select(*self.key, "n_lines").distinct(), self.key, "n_lines"
        )

    def lines_per_value(self, value: Column, *file_columns: str) -> DataFrame:
        """Count the `body` lines per study, file and `value`, as `n_lines`.

        Each file is aggregated once, however many studies list it, and only the counts are joined
        to the studies.
        """
        headers = self.files.select(
            *self.key, "header_no", "n_columns", *file_columns
        ).distinct()
        lines = TableFiles(self.lines, headers, key=self.key).body(*file_columns)
        counts = lines.groupBy(*self.key, value.alias("value")).agg(
            F.count("*").alias("n_lines")
        )
        file_studies = self.files.select(*self.key, "study_id")
        return lookup(
            counts, file_studies, self.key, spread_by=["value"], weights=self._weights
        )

    def raw_columns(self, **names: Column | str) -> DataFrame:
        """Return the `body` with the index of each named column under its given alias."""
        return self.body(
            *(
                cells.column_index("header", name).alias(alias)
                for alias, name in names.items()
            )
        )

    def columns(self, **names: Column | str) -> DataFrame:
        """Return the valid rows with each named column extracted under its given alias.

        A cell is null if its file lacks the column and empty if its row is too short. A name
        may be an expression over file metadata, such as one that depends on `kind`.
        """
        return _filter_valid_rows(with_columns(self.raw_columns(**names), list(names)))

    def raw_records(self, *file_columns: str) -> DataFrame:
        """Return the `body` with each file's `slots`, or null if they select all its columns."""
        return self.body(F.expr(_REORDERED_SLOTS_EXPR).alias("slots"), *file_columns)

    def records(self) -> DataFrame:
        """Return the valid rows, fully parsed into column `names` and their matching `cells`."""
        return _filter_valid_rows(with_cells(self.raw_records("names")))

    def measured_lines(self) -> DataFrame:
        """Return the `body` with each line's cell count as `n_cells`."""
        return with_cell_count(self.body())

    def overlong_lines(self) -> DataFrame:
        """Return the malformed lines that have more cells than their header."""
        return self.where("has_overlong").measured_lines().where(f"NOT {IS_VALID_ROW}")


def _filter_valid_rows(lines: DataFrame) -> DataFrame:
    return lines.where(IS_VALID_ROW).drop("n_cells", "n_columns")
