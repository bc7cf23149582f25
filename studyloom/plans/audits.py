"""Data quality audits of merged studies: duplicates, conflicts and orphaned references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.functions import kinds as K
from studyloom.functions.text import (
    normalize_genome_build,
    has_value,
    not_blank,
    whole_number,
)
from studyloom.operators import clinical, intervals, matrices, records, segments
from studyloom.operators.clinical import SAMPLE_KEY
from studyloom.operators.descriptors import BUILD_KEY, get_study_fields
from studyloom.operators.mentions import sample_mentions
from studyloom.operators.mutations import (
    BUILD_COLUMN,
    MUTATION_KEY,
    ROW_ORDER,
    parse_mutation_rows,
)
from studyloom.operators.records import STUDY_KIND_KEY
from studyloom.runtime.joins import lookup, union_by_name
from studyloom.runtime.lineage import pin
from studyloom.runtime.ordering import first_per_key
from studyloom.runtime.parallel import run_concurrently
from studyloom.runtime.skew import key_weights
from studyloom.sources.table_files import TableFiles
from studyloom.sources.tables import Data, Tables


def duplicate_mutation_report(spark: SparkSession, data: Data) -> DataFrame:
    """Count the mutation rows that deduplication would keep and drop, per study and project.

    Dropped rows duplicate a row from the same project (`n_within`) or another one (`n_across`).
    `n_changed` counts those whose variant read count differs from the kept row's.
    """
    files = (
        Tables.open(spark, data)
        .study_files("mutations")
        .where(records.HAS_MULTIPLE_COLUMNS)
    )
    dedup_key = [*MUTATION_KEY, "study_id"]
    rows = parse_mutation_rows(files, *MUTATION_KEY, "t_alt_count").select(
        *dedup_key, *ROW_ORDER, "source_id", whole_number("t_alt_count").alias("reads")
    )
    first_rows = first_per_key(rows, dedup_key, ROW_ORDER, n=F.count("*")).where(
        F.col("n") > 1
    )
    kept_rows = first_rows.select(
        *dedup_key, F.struct("source_id", "line_no", "reads").alias("kept")
    )
    joined = lookup(rows, kept_rows, dedup_key, spread_by=ROW_ORDER, how="left")
    is_cross_project = F.col("kept.source_id") != F.col("source_id")
    n_within = F.count_if(
        ~is_cross_project & (F.col("kept.line_no") != F.col("line_no"))
    )
    return joined.groupBy("study_id", "source_id").agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - n_within - F.count_if(is_cross_project)).alias("n_kept"),
        n_within.alias("n_within"),
        F.count_if(is_cross_project).alias("n_across"),
        F.count_if(F.col("reads") != F.col("kept.reads")).alias("n_changed"),
    )


def matrix_discordance(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each later matrix column with the first, for samples found in multiple projects."""
    files = matrices.get_study_matrices(Tables.open(spark, data), *K.MATRIX_KINDS)
    matrix_sample_key = [*STUDY_KIND_KEY, "sample_id"]
    is_sample = F.col("sample_id") != matrices.ANNOTATION_COLUMN
    columns = (
        matrices.get_columns_with_kept_source(files)
        .where(is_sample)
        .dropna(subset="kept_source_id")
    )
    cells = matrices.get_first_gene_rows(files, columns, "kept_source_id").select(
        *STUDY_KIND_KEY, "source_id", "gene", matrices.explode_values("kept_source_id")
    )
    calls = pin(cells.where(has_value("value")))
    is_kept = F.expr("source_id = kept_source_id")
    kept_calls = calls.where(is_kept).select(
        *matrix_sample_key, "gene", F.col("value").alias("kept_value")
    )
    joined = lookup(
        calls.where(~is_kept),
        kept_calls,
        [*matrix_sample_key, "gene"],
        spread_by=["source_id"],
        how="left",
    )
    group_key = [*matrix_sample_key, "source_id", "kept_source_id"]
    return (
        union_by_name(joined, columns.where(~is_kept).select(*group_key))
        .groupBy(*group_key)
        .agg(
            F.count("kept_value").alias("n_compared"),
            F.count_if(F.col("value") != F.col("kept_value")).alias("n_different"),
            (F.count("value") - F.count("kept_value")).alias("n_lost"),
        )
    )


def segment_overlaps(spark: SparkSession, data: Data) -> DataFrame:
    """Find chromosomes where a sample's merged segments overlap, e.g. for a duplicated sample."""
    files = Tables.open(spark, data).study_files("seg").pinned()
    group_key = [*SAMPLE_KEY, "chrom"]

    def get_valid_intervals(segment_files: TableFiles) -> DataFrame:
        return segments.segment_rows(segment_files, *segments.INTERVAL_KEY).where(
            segments.is_valid_interval()
        )

    # Only large studies can contain hot keys, so skew detection avoids rescanning the others.
    weights = key_weights(get_valid_intervals(files.of_hot_studies()), group_key)
    summary = intervals.summarize_overlaps(
        get_valid_intervals(files), group_key, weights, files.count_lines()
    )
    return summary.where(F.col("n_overlapping") > 0)


def case_list_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Find samples that are in a merged case list without data, or have data but are unlisted."""
    kinds = ["sample", "sheet", "mutations", "cna", *K.CASE_KINDS]
    references = sample_mentions(Tables.open(spark, data), kinds).where(
        "is_backed AND sample_id != ''"
    )
    kind_flags = (F.max(F.col("kind") == kind).alias(kind) for kind in kinds)
    samples = references.groupBy(*SAMPLE_KEY).agg(*kind_flags)
    is_merged = F.col("sample") | F.col("sheet")
    has_data_by_case_type = {
        "all": is_merged,
        "cna": is_merged & F.col("cna"),
        "cnaseq": is_merged & F.col("cna") & F.col("mutations"),
        "sequenced": is_merged & F.col("mutations"),
    }
    checks = (
        F.struct(
            F.lit(case_type).alias("case_type"),
            F.col(f"cases_{case_type}").alias("listed"),
            has_data.alias("has_data"),
        )
        for case_type, has_data in has_data_by_case_type.items()
    )
    return (
        samples.select(*SAMPLE_KEY, F.inline(F.array(*checks)))
        .where(F.col("listed") != F.col("has_data"))
        .select("study_id", "case_type", "sample_id", "listed", "has_data")
    )


def orphan_sample_references(spark: SparkSession, data: Data) -> DataFrame:
    """Find sample ids in genomic files or case lists that are not in the study's sample table.

    `near_match` is a merged sample id that differs only in case and surrounding spaces.
    """
    tables = Tables.open(spark, data)
    references = sample_mentions(
        tables, ["sample", "sheet", *K.GENOMIC_KINDS, *K.CASE_KINDS]
    )
    kind = F.col("kind")
    is_annotation = kind.isin(*K.MATRIX_KINDS) & (
        F.col("sample_id") == matrices.ANNOTATION_COLUMN
    )
    sample_ids = pin(
        references.where(~is_annotation)
        .groupBy(*SAMPLE_KEY, kind)
        .agg(F.count_distinct("source_id").alias("n_sources"))
        .groupBy(*SAMPLE_KEY)
        .agg(
            F.max(kind.isin("sample", "sheet")).alias("is_merged"),
            F.collect_list(F.struct(kind, "n_sources")).alias("per_kind"),
        )
        .withColumn("loose_id", F.upper(F.trim("sample_id")))
    )
    normalized_key = ["study_id", "loose_id"]
    merged_ids = (
        sample_ids.where("is_merged")
        .groupBy(*normalized_key)
        .agg(F.min("sample_id").alias("near_match"))
    )
    orphans = sample_ids.where("NOT is_merged AND sample_id != ''")
    orphans = lookup(
        orphans, merged_ids, normalized_key, spread_by=["sample_id"], how="left"
    )
    return orphans.select(*SAMPLE_KEY, "near_match", F.inline("per_kind")).select(
        "study_id", "kind", "sample_id", "n_sources", "near_match"
    )


def patient_link_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Find patients that appear in only one of the merged sample and patient tables."""
    tables = Tables.open(spark, data).with_headers(*K.ENTITIES, "sheet", shape=False)
    samples = clinical.merged_samples(tables).select(*SAMPLE_KEY, "patient_id")
    patients = tables.study_files("patient", "sheet").columns(
        patient_id=clinical.PATIENT_ID
    )
    patient_counts = (
        union_by_name(samples, patients.select("study_id", "patient_id", "line_no"))
        .where(not_blank("patient_id"))
        .groupBy("study_id", "patient_id")
        .agg(
            F.count("sample_id").alias("n_samples"),
            F.count("line_no").alias("n_patient_rows"),
        )
    )
    problem = F.when(F.col("n_samples") == 0, "no_samples").otherwise("no_patient_row")
    unmatched = patient_counts.where("n_samples = 0 OR n_patient_rows = 0")
    return unmatched.select(
        "study_id", "patient_id", problem.alias("problem"), "n_samples"
    )


def repeated_record_report(spark: SparkSession, data: Data) -> DataFrame:
    """Count duplicate fusion, SV and segment rows per study, kind and project.

    These kinds are never deduplicated, so each duplicate inflates the merged study's counts. Rows
    are duplicates if their non-empty cells match, regardless of column order.
    """
    files = Tables.open(spark, data).study_files("fusions", "sv", "seg")
    non_empty_cells = F.filter(
        F.arrays_zip("names", "cells"), lambda cell: cell["cells"] != ""
    )
    content_hash = F.unhex(F.sha2(F.to_json(F.sort_array(non_empty_cells)), 256)).alias(
        "content"
    )
    rows = files.where(records.HAS_MULTIPLE_COLUMNS).records()
    project_key = [*STUDY_KIND_KEY, "source_id"]
    hash_counts = pin(rows.groupBy(content_hash, *project_key, "source_rank").count())
    first_occurrences = first_per_key(
        hash_counts.drop("count"), [*STUDY_KIND_KEY, "content"], ["source_rank"]
    )
    n_rows = F.sum("count")
    n_distinct = F.count("count")
    n_new = F.count_if(F.isnull("count"))
    return (
        union_by_name(hash_counts, first_occurrences)
        .groupBy(*project_key)
        .agg(
            n_rows.alias("n_rows"),
            n_new.alias("n_new"),
            (n_rows - n_distinct).alias("n_within"),
            (n_distinct - n_new).alias("n_across"),
        )
    )


def genome_build_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Report the genome builds declared in each study's mutation rows and segment descriptors.

    Positions from different builds are not comparable, but a merge silently concatenates them.
    `mixed` flags the rows of a study that has more than one build after normalizing build names.
    """
    tables = Tables.open(spark, data)
    rows, fields = run_concurrently(
        spark,
        lambda: tables.study_files(*K.MUTATION_KINDS).columns(value=BUILD_COLUMN),
        lambda: get_study_fields(tables, "seg_meta").where(F.col("key") == BUILD_KEY),
    )
    build = normalize_genome_build("value").alias("build")
    declared_builds = (
        union_by_name(rows, fields)
        .select(*STUDY_KIND_KEY, "source_id", build)
        .where(has_value("build"))
    )
    build_counts = pin(
        declared_builds.groupBy(*STUDY_KIND_KEY, "build").agg(
            F.count_distinct("source_id").alias("n_sources"),
            F.count("*").alias("n_claims"),
        )
    )
    studies = build_counts.groupBy("study_id").agg(
        (F.min("build") != F.max("build")).alias("mixed")
    )
    return lookup(build_counts, studies, ["study_id"], spread_by=["build"])
