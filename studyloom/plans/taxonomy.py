"""Tumour types of studies, sources and samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.functions.text import blank_as_null
from studyloom.operators import taxonomy
from studyloom.operators.taxonomy import (
    ROOT,
    SOURCE_KEY,
    ancestors_from_path,
    deepest_ancestor,
)
from studyloom.runtime.joins import lookup
from studyloom.sources.tables import Data, Tables
from studyloom.sources.vocabularies import read_taxonomy


def study_cancer_type(
    spark: SparkSession, data: Data, tumor_types: DataFrame | str | None = None
) -> DataFrame:
    """Return the most specific tumour type covering each study's merged samples, or `mixed`.

    `tumor_types` overrides the input taxonomy with a DataFrame, a Parquet table or a JSON array.
    """
    tables = Tables.open(spark, data)
    if tumor_types is not None:
        tables = tables.using(tumor_types=read_taxonomy(spark, tumor_types))
    labelled = taxonomy.infer_cancer_types(tables)
    return labelled.select(
        "study_id", "type_of_cancer", "n_samples", "n_codes", "n_unmatched"
    )


def resolve_codes(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve each merged sample's code in the taxonomy; unmatched codes fall back to the root."""
    samples, paths = taxonomy.get_resolved_samples(Tables.open(spark, data))
    raw_code = F.col("oncotree_code").alias("raw_code")
    return taxonomy.with_path(samples, paths, ["study_id", "sample_id"]).select(
        "study_id", "sample_id", raw_code, "code", "level", "matched"
    )


def ancestor_closure(spark: SparkSession, data: Data) -> DataFrame:
    """Return each tumour type's ancestors, including itself. Cycles are broken and logged."""
    paths = taxonomy.build_lineages(
        Tables.open(spark, data)["tumor_types"]
    ).frame.where("NOT implied")
    ancestors = paths.select(
        "code", F.posexplode(ancestors_from_path()).alias("distance", "node")
    )
    return ancestors.select("code", "node.ancestor", "distance", "node.ancestor_level")


def shared_ancestors(spark: SparkSession, data: Data) -> DataFrame:
    """Return the tumour types that are common ancestors of all merged samples in each study."""
    samples, paths = taxonomy.get_resolved_samples(Tables.open(spark, data))
    studies = taxonomy.find_common_ancestors(samples, paths, ["study_id"])
    return studies.select("study_id", F.inline("shared"), "n_codes")


def lowest_common_ancestor(spark: SparkSession, data: Data) -> DataFrame:
    """Return the deepest tumour type covering the merged samples of each study and source."""
    samples, paths = taxonomy.get_resolved_samples(Tables.open(spark, data))
    sources = taxonomy.find_common_ancestors(samples, paths, SOURCE_KEY)
    return sources.withColumn("node", deepest_ancestor("shared")).select(
        *SOURCE_KEY, "n_samples", "node.*"
    )


def cancer_type_without_source(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each study's label with and without each source, flagging sources that broaden it."""
    labels = taxonomy.compute_leave_one_out_labels(
        *taxonomy.get_resolved_samples(Tables.open(spark, data))
    )
    broadens = F.coalesce(
        F.col("type_without") != F.col("type_of_cancer"), F.lit(False)
    )
    return labels.withColumn("broadens", broadens)


def taxonomy_sample_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Roll up each study's merged sample and patient counts to every ancestor tumour type."""
    samples, paths = taxonomy.get_resolved_samples(Tables.open(spark, data))
    ancestors = taxonomy.with_path(samples, paths, ["study_id", "sample_id"]).select(
        "study_id",
        "patient_id",
        F.posexplode(ancestors_from_path()).alias("distance", "node"),
    )
    node = (
        F.col("node.ancestor").alias("code"),
        F.col("node.ancestor_level").alias("level"),
    )
    counts = ancestors.groupBy("study_id", *node).agg(
        F.count_if(F.col("distance") == 0).alias("n_direct"),
        F.count("*").alias("n_samples"),
        F.count_distinct(blank_as_null("patient_id")).alias("n_patients"),
    )
    n_merged = F.sum("n_direct").over(Window.partitionBy("study_id"))
    return counts.withColumn("share", F.col("n_samples") / n_merged)


def taxonomy_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Report taxonomy errors that would distort study labels. A valid taxonomy yields no rows."""
    tumor_types = Tables.open(spark, data)["tumor_types"]
    cycles = taxonomy.build_lineages(tumor_types).select("code", "in_cycle")
    nodes = taxonomy.build_nodes(tumor_types).where("NOT implied")
    code = F.col("code")
    is_root = F.col("parent").isNull()
    expected_level = F.when(is_root, 0).otherwise(
        F.col("parent_level").cast("bigint") + 1
    )
    checks = {
        "unknown_parent": ~is_root & F.col("parent_level").isNull(),
        "extra_root": is_root & (code != ROOT),
        "wrong_level": F.col("level") != expected_level,
        "cycle": F.col("in_cycle"),
        "not_upper_case": code != F.upper(code),
    }
    problems = F.array_compact(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    joined = lookup(nodes, cycles, ["code"], spread_by=["code"])
    return joined.select(code, F.explode(problems).alias("problem"))


def cross_study_samples(spark: SparkSession, data: Data) -> DataFrame:
    """Find samples merged into multiple studies and check patient and tumour type consistency."""
    samples, _ = taxonomy.get_resolved_samples(Tables.open(spark, data))
    counts = (
        samples.where(F.col("sample_id") != "")
        .groupBy("sample_id")
        .agg(
            F.count("*").alias("n_studies"),
            F.count_distinct("source_id").alias("n_sources"),
            F.count_distinct(blank_as_null("patient_id")).alias("n_patient_ids"),
            F.count_distinct("code").alias("n_codes"),
        )
    )
    is_consistent = (F.col("n_patient_ids") <= 1) & (F.col("n_codes") <= 1)
    return counts.where(F.col("n_studies") > 1).withColumn("consistent", is_consistent)
