"""Parse mutation rows, deduplicate them by key, and cast them to typed columns for analysis."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.cells import TAB, quote_genomic
from studyloom.functions.kinds import MUTATION_KINDS
from studyloom.functions.text import (
    blank_as_null,
    not_blank,
    null_as_empty,
    whole_number,
)
from studyloom.operators.records import (
    IS_CONTRIBUTING_FILE,
    HAS_MULTIPLE_COLUMNS,
    STUDY_KIND_KEY,
    align_to_merged_schema,
)
from studyloom.runtime.joins import Measured, union_by_name
from studyloom.runtime.ordering import first_per_key
from studyloom.sources.rows import IS_VALID_ROW, with_columns
from studyloom.sources.table_files import TableFiles
from studyloom.sources.tables import Tables

# Maps output column names to Mutation Annotation Format (MAF) column names.
COLUMNS = {
    "gene": "Hugo_Symbol",
    "chromosome": "Chromosome",
    "start_position": "Start_Position",
    "end_position": "End_Position",
    "reference_allele": "Reference_Allele",
    "tumor_seq_allele2": "Tumor_Seq_Allele2",
    "sample_id": "Tumor_Sample_Barcode",
    "variant_classification": "Variant_Classification",
    "t_ref_count": "t_ref_count",
    "t_alt_count": "t_alt_count",
}
BUILD_COLUMN = "NCBI_Build"
SILENT = "Silent"

VARIANT_KEY = (
    "chromosome",
    "start_position",
    "end_position",
    "reference_allele",
    "tumor_seq_allele2",
)
MUTATION_KEY = ("sample_id", *VARIANT_KEY)

# A project has one file per mutation kind, so these columns fully determine the source order.
ROW_ORDER = ("source_rank", "line_no")


def parse_mutation_rows(
    files: TableFiles, *columns: str, with_line: bool = False
) -> DataFrame:
    """Parse the given `COLUMNS` from mutation files. Missing key values become empty strings."""
    rows = files.columns(**{name: COLUMNS[name] for name in columns})
    rows = rows if with_line else rows.drop("line")
    return rows.withColumns(
        {name: null_as_empty(name) for name in columns if name in MUTATION_KEY}
    )


def serialize_variant() -> Column:
    """Serialize the variant key to a string. Quoting prevents collisions between variants."""
    return F.concat_ws(TAB, *(quote_genomic(F.col(name)) for name in VARIANT_KEY))


def alters_gene() -> Column:
    """Return whether a row has a gene and is not silent. Unclassified rows count as non-silent."""
    return not_blank("gene") & ~F.col("variant_classification").eqNullSafe(SILENT)


def allele_fraction(ref_count: Column, alt_count: Column) -> Column:
    """Return the variant allele fraction, or null if either count is null or the total is 0."""
    return F.try_divide(alt_count, ref_count + alt_count)


def deduplicate_mutations(files: TableFiles, *columns: str) -> DataFrame:
    """Keep the first row per study, kind, sample and variant. `n_rows` counts the rows per key."""
    rows = parse_mutation_rows(
        files.where(HAS_MULTIPLE_COLUMNS), *MUTATION_KEY, *columns, with_line=True
    )
    return first_per_key(
        rows, [*STUDY_KIND_KEY, *MUTATION_KEY], ROW_ORDER, n_rows=F.count("*")
    )


def deduplicate_full_rows(files: TableFiles, *columns: str) -> DataFrame:
    """Deduplicate mutations and add `names` and `cells`. Best used within `joining_in_place`."""
    files = files.with_layouts()
    deduplicated = (
        deduplicate_mutations(subset, *columns) for subset in files.by_study()
    )
    return files.whole_rows(union_by_name(*deduplicated))


def flag_mutation_files(
    files: TableFiles, tables: Tables, kinds: Sequence[str]
) -> TableFiles:
    """Return the `files` of these `kinds` with an `is_mutation` flag on each line.

    Unlike `kind`, the flag is a literal per table, so filtering on it prunes the other table scans.
    """
    flagged_lines = [
        tables.content_lines(*group).withColumn("is_mutation", F.lit(is_mutation))
        for is_mutation, group in groupby(kinds, lambda kind: kind in MUTATION_KINDS)
    ]
    return replace(files, lines=union_by_name(*flagged_lines))


def _filter_by_mutation_flag(files: TableFiles, *, is_mutation: bool) -> TableFiles:
    """Filter the output of `flag_mutation_files` to either mutation or non-mutation files."""
    filtered_files = files.of_kinds(F.col("kind").isin(*MUTATION_KINDS) == is_mutation)
    lines = filtered_files.lines.where(F.col("is_mutation") == is_mutation)
    return replace(filtered_files, lines=lines.drop("is_mutation"))


def merge_lines(files: TableFiles, schemas: Measured, *, dedup: bool) -> DataFrame:
    """Return the `raw_records` of each study's files, aligned to their merged schema.

    With `dedup`, mutations are deduplicated and `files` must come from `flag_mutation_files`.
    """
    aligned = align_to_merged_schema(files.where(IS_CONTRIBUTING_FILE), schemas)
    if not dedup:
        return aligned.raw_records()
    # Drop the merged column names: they would be stored per file, and raw records do not need them.
    aligned = aligned.with_files(aligned.files.drop("names", "columns")).pinned()
    deduplicated = deduplicate_mutations(
        _filter_by_mutation_flag(aligned, is_mutation=True).with_placement()
    )
    deduplicated = deduplicated.select("*", "placement.*").drop("placement")
    return union_by_name(
        _filter_by_mutation_flag(aligned, is_mutation=False).raw_records(), deduplicated
    )


def validate_mutations(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns and set `reason` on invalid rows.

    `lines` must have the slots of all `COLUMNS`.
    """
    integer_columns = ("start_position", "end_position", "t_ref_count", "t_alt_count")
    typed = with_columns(lines, list(COLUMNS)).withColumns(
        {
            name: whole_number(name) if name in integer_columns else blank_as_null(name)
            for name in COLUMNS
        }
    )
    reason = F.when(~F.expr(IS_VALID_ROW), "more cells than columns")
    for name in MUTATION_KEY:
        error = "is not a whole number" if name in integer_columns else "is blank"
        reason = reason.when(F.col(name).isNull(), f"{COLUMNS[name]} {error}")
    reason = reason.when(
        F.col("start_position") > F.col("end_position"), "start is above end"
    )
    fraction = allele_fraction(F.col("t_ref_count"), F.col("t_alt_count"))
    return typed.withColumns({"allele_fraction": fraction, "reason": reason})
