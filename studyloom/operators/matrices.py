"""Align gene-by-sample matrices of any width.

Each sample's column comes from the first file that contains it, using the first row per gene in that
file. Samples are deduplicated from headers alone. Genes are deduplicated on raw lines, which are
split into cells after the last shuffle; samples are never pivoted into DataFrame columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.cells import first_cell, column_index
from studyloom.functions.text import NOT_AVAILABLE, number
from studyloom.operators.records import IS_CONTRIBUTING_FILE, STUDY_KIND_KEY
from studyloom.runtime.joins import Measured, lookup, measure, union_by_name
from studyloom.runtime.ordering import first_per_key
from studyloom.runtime.parallel import run_concurrently
from studyloom.runtime.skew import key_hash, key_weights, repartition_for_parallelism
from studyloom.sources.rows import IS_VALID_ROW, with_cells
from studyloom.sources.table_files import FILE_KEY, TableFiles
from studyloom.sources.tables import Tables

# The name of a merged matrix's first column, and an annotation column that files often add.
GENE_COLUMN = "Hugo_Symbol"
ANNOTATION_COLUMN = "Entrez_Gene_Id"

STUDY_FILE_KEY = ("study_id", *FILE_KEY)


def get_study_matrices(tables: Tables, *kinds: str) -> TableFiles:
    """Return each study's matrix files that have both rows and samples."""
    return tables.study_files(*kinds).where(IS_CONTRIBUTING_FILE).pinned()


def _drop_gene_column(array_column: str) -> Column:
    return F.slice(array_column, 2, F.size(array_column))


def get_sample_columns(files: TableFiles) -> DataFrame:
    """Return one row per file and sample column, with its `sample_id` and `slot`."""
    columns = F.inline(
        F.arrays_zip(_drop_gene_column("names"), _drop_gene_column("slots"))
    )
    return files.files.select(
        *files.key, *files.carried, columns.alias("sample_id", "slot")
    )


def deduplicate_sample_columns(files: TableFiles, **aggregates: Column) -> DataFrame:
    """Keep the first sample column by source rank for each study, kind and sample."""
    keys = [*STUDY_KIND_KEY, "sample_id"]
    return first_per_key(get_sample_columns(files), keys, ["source_rank"], **aggregates)


def group_columns_by_file(
    columns: DataFrame, *attributes: str, by: Sequence[str] = ()
) -> DataFrame:
    """Collect `slots`, `samples` and `attributes` into header-ordered arrays per file and `by`."""
    sorted_columns = F.sort_array(
        F.collect_list(F.struct("slot", "sample_id", *attributes))
    )
    return columns.groupBy(*STUDY_FILE_KEY, "source_rank", *by).agg(
        (F.max("slot") + 1).alias("n_columns"),
        sorted_columns["slot"].alias("slots"),
        sorted_columns["sample_id"].alias("samples"),
        *(sorted_columns[attribute].alias(attribute) for attribute in attributes),
    )


def parse_gene_rows(files: TableFiles) -> DataFrame:
    """Parse each matrix row into `gene`, `samples` and `values`."""
    parsed_columns = {"gene": F.get("cells", 0), "samples": _drop_gene_column("names")}
    rows = files.records().withColumns(
        parsed_columns | {"values": _drop_gene_column("cells")}
    )
    return rows.drop("line", "names", "cells")


def explode_values(*attributes: str) -> Column:
    """Explode a gene row into one row per cell, with `sample_id`, `value` and `attributes`."""
    return F.inline(F.arrays_zip("samples", "values", *attributes)).alias(
        "sample_id", "value", *attributes
    )


def parse_copy_number(column: str) -> Column:
    """Parse a cell as a number, or null if invalid. Nearly all cells are 0, which skips parsing."""
    return F.when(F.col(column) == "0", 0.0).otherwise(number(column))


def get_gene_lines(files: TableFiles) -> DataFrame:
    """Return the `gene` and raw `line` of each valid row in a study's files."""
    rows = files.measured_lines().where(IS_VALID_ROW)
    gene = first_cell("line").alias("gene")
    return rows.select(*STUDY_FILE_KEY, "source_rank", gene, "line_no", "line")


def get_columns_with_kept_source(files: TableFiles) -> DataFrame:
    """Return sample columns with `kept_source_id`, which is set if several files have the sample."""
    duplicates = deduplicate_sample_columns(files, n=F.count("*")).where(F.col("n") > 1)
    sample_key = [*STUDY_KIND_KEY, "sample_id"]
    retained_sources = duplicates.select(
        *sample_key, F.col("source_id").alias("kept_source_id")
    )
    return lookup(
        get_sample_columns(files),
        retained_sources,
        sample_key,
        spread_by=["source_id"],
        how="left",
    )


def flag_used_cells(files: TableFiles) -> DataFrame:
    """Return each cell's `gene`, `sample_id` and `value`, flagged `used` if in the merged matrix.

    Columns and rows are flagged before they are exploded, so individual cells are never shuffled.
    """

    def flag_used_columns() -> TableFiles:
        is_retained = F.coalesce("kept_source_id", "source_id") == F.col("source_id")
        flags = group_columns_by_file(
            get_columns_with_kept_source(files).withColumn("used", is_retained), "used"
        )
        headers = files.files.join(
            flags.select(*STUDY_FILE_KEY, "used"), list(STUDY_FILE_KEY)
        )
        return files.with_files(headers, "used").pinned()

    gene_key = [*STUDY_FILE_KEY, "gene"]
    genes = get_gene_lines(files).groupBy(*gene_key)
    genes = genes.agg(F.min("line_no").alias("first_line"), F.count("*").alias("n"))
    flagged_files, duplicate_genes = run_concurrently(
        files.lines.sparkSession,
        flag_used_columns,
        lambda: measure(genes.where(F.col("n") > 1)),
    )
    rows = lookup(
        parse_gene_rows(flagged_files),
        duplicate_genes,
        gene_key,
        spread_by=["line_no"],
        how="left",
    )
    cells = rows.select(
        *gene_key, "source_rank", "line_no", "first_line", explode_values("used")
    )
    is_first = F.coalesce("first_line", "line_no") == F.col("line_no")
    return cells.withColumn("used", F.col("used") & is_first).drop("first_line")


def with_values(lines: DataFrame) -> DataFrame:
    """Extract `values` from `line` using `slots`. If `line` is null, use NA and set `filled`."""
    na_values = F.array_repeat(F.lit(NOT_AVAILABLE), F.size("samples"))
    is_missing = F.col("line").isNull()
    new_columns = {
        "values": F.when(is_missing, na_values).otherwise(F.col("cells")),
        "filled": is_missing,
    }
    return with_cells(lines).withColumns(new_columns).drop("line", "cells")


def get_first_gene_rows(
    files: TableFiles, columns: DataFrame, *attributes: str
) -> DataFrame:
    """Return each file's first row per `gene`, with the `samples` and `values` of `columns`."""
    file_columns = measure(
        group_columns_by_file(columns, *attributes).drop("source_rank")
    )
    lines = lookup(
        get_gene_lines(files),
        file_columns,
        STUDY_FILE_KEY,
        spread_by=["line_no"],
        how="left_semi",
    )
    first_lines = first_per_key(lines, ["gene", *STUDY_FILE_KEY], ["line_no"])
    return with_values(
        lookup(first_lines, file_columns, STUDY_FILE_KEY, spread_by=["gene"])
    )


def get_retained_samples(
    files: TableFiles, annotation_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated sample columns, excluding annotation columns."""
    return deduplicate_sample_columns(files).where(
        ~F.col("sample_id").isin(*annotation_columns)
    )


def get_retained_blocks(
    files: TableFiles, annotation_columns: Sequence[str] = ()
) -> Measured:
    """Return the column blocks of the merged matrices: the retained samples, grouped by file."""
    return measure(
        group_columns_by_file(get_retained_samples(files, annotation_columns))
    )


def build_dense_gene_lines(files: TableFiles, retained_blocks: Measured) -> DataFrame:
    """Build the merged matrices, with one row per study, gene and retained column block.

    `line` is the gene's first line in the block's file, or null if the gene is missing from it.
    `gene_rank` and `gene_line` give first-seen gene order; `source_rank` orders a gene's blocks.
    """
    if files.n_tasks:
        return _densify_small_studies(files, retained_blocks)
    block_key = [*STUDY_FILE_KEY, "source_rank"]
    lines = get_gene_lines(files)
    genes = first_per_key(
        lines.select(*STUDY_KIND_KEY, "gene", "source_rank", "line_no"),
        ["gene", *STUDY_KIND_KEY],
        ["source_rank", "line_no"],
    ).withColumnsRenamed({"source_rank": "gene_rank", "line_no": "gene_line"})
    genes = repartition_for_parallelism(genes, "gene", *STUDY_KIND_KEY)
    grid = files.meet(
        genes, retained_blocks.select(*block_key), STUDY_KIND_KEY, spread_by=["gene"]
    )
    # A single aggregation selects each gene's first line and joins it to the gene-by-block grid.
    gene_blocks = (
        union_by_name(lines, grid)
        .groupBy(key_hash(["gene", *block_key]), "gene", *block_key)
        .agg(
            F.min_by("line", "line_no").alias("line"),
            F.min("gene_rank").alias("gene_rank"),
            F.min("gene_line").alias("gene_line"),
        )
    )

    def estimate_weights() -> DataFrame:
        """Estimate each block's row count from the longest file in its matrix."""
        gene_counts = files.files.groupBy(*STUDY_KIND_KEY).agg(
            F.max("n_lines").alias("n_genes")
        )
        block_sizes = lookup(
            retained_blocks.frame.select(*block_key),
            gene_counts,
            STUDY_KIND_KEY,
            spread_by=["source_id"],
        )
        return key_weights(block_sizes, block_key, "n_genes")

    return files.meet(
        gene_blocks,
        retained_blocks,
        block_key,
        spread_by=["gene"],
        weights=estimate_weights,
    )


def _densify_small_studies(files: TableFiles, retained_blocks: Measured) -> DataFrame:
    """Build dense gene lines for single-task studies, where a gene's lines fit in one row."""
    line_struct = F.struct("source_rank", "line_no", "source_id", "line")
    gene_key = ["gene", *STUDY_KIND_KEY]
    genes = get_gene_lines(files).groupBy(key_hash(gene_key), *gene_key)
    genes = genes.agg(F.sort_array(F.collect_list(line_struct)).alias("seen")).select(
        *gene_key,
        "seen",
        F.col("seen.source_id").alias("sources"),
        F.get("seen", 0)["source_rank"].alias("gene_rank"),
        F.get("seen", 0)["line_no"].alias("gene_line"),
    )
    grid = files.meet(genes, retained_blocks, STUDY_KIND_KEY, spread_by=["gene"])
    source_line = F.get("seen", column_index("sources", F.col("source_id")))
    return grid.withColumn("line", source_line["line"]).drop("seen", "sources")
