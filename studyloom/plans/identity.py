"""Entity resolution beyond exact id matches (aliases, linked projects) and tissue prediction."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.functions.text import not_blank
from studyloom.operators import clinical, taxonomy
from studyloom.operators.classifier import accuracy, predict_leave_one_out
from studyloom.operators.clinical import SAMPLE_KEY
from studyloom.operators.graph import with_component
from studyloom.operators.mutations import (
    MUTATION_KEY,
    parse_mutation_rows,
    serialize_variant,
)
from studyloom.operators.similarity import find_similar_sets
from studyloom.runtime.joins import lookup, measure
from studyloom.runtime.lineage import resolve_output_folder, pin
from studyloom.runtime.parallel import run_concurrently
from studyloom.sinks.stored_table import store
from studyloom.sources.tables import Data, Tables


def similar_samples(
    spark: SparkSession, data: Data, min_similarity: float = 0.8, min_variants: int = 5
) -> DataFrame:
    """Find sample pairs with near-identical variants, which are likely the same specimen."""
    rows = parse_mutation_rows(
        Tables.open(spark, data).files("mutations"), *MUTATION_KEY
    )
    sample_variants = rows.where(not_blank("sample_id")).select(
        F.col("sample_id").alias("owner"), serialize_variant().alias("item")
    )
    pairs = find_similar_sets(
        sample_variants, Fraction(min_similarity).limit_denominator(), min_variants
    )
    return pairs.withColumnsRenamed({"owner_a": "sample_a", "owner_b": "sample_b"})


def linked_projects(spark: SparkSession, data: Data) -> DataFrame:
    """Group projects into connected components by shared sample or patient ids."""
    rows = clinical.parse_sample_rows(Tables.open(spark, data).files("sample"))
    ids = rows.unpivot(
        F.col("source_id").alias("node"), ["sample_id", "patient_id"], "role", "id"
    )
    # Scope blank ids to their own project so that they do not link projects.
    id_namespace = F.when(not_blank("id"), F.col("role")).otherwise(
        F.col("node").cast("string")
    )
    edges = pin(ids.withColumn("role", id_namespace).fillna("", ["id"]).distinct())
    projects = (
        with_component(edges, ["role", "id"]).select("node", "component").distinct()
    )
    groups = projects.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    project_groups = lookup(projects, groups, ["component"], spread_by=["node"])
    return project_groups.select(
        F.col("node").alias("source_id"), "group_id", "group_size"
    )


def patient_identity_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group patient ids connected by shared samples, which indicate aliases or labelling errors."""
    rows = clinical.parse_sample_rows(Tables.open(spark, data).files("sample", "sheet"))
    valid_rows = rows.where(not_blank("sample_id") & not_blank("patient_id"))
    edges = pin(
        valid_rows.select(F.col("patient_id").alias("node"), "sample_id").distinct()
    )
    component_edges = with_component(edges, ["sample_id"])
    groups = component_edges.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count_distinct("node").alias("n_patient_ids"),
        F.count_distinct("sample_id").alias("n_samples"),
    )
    patients = component_edges.select(
        F.col("node").alias("patient_id"), "component"
    ).distinct()
    return lookup(patients, groups, ["component"], spread_by=["patient_id"]).drop(
        "component"
    )


def predict_sample_tissue(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Predict the tissue of origin of each merged sample with mutations from its mutated genes.

    Each prediction leaves out the labels of its own sample id in every study, so samples with a
    `known_tissue` measure held-out accuracy, which is written to the table `<out>/tissue_accuracy`.
    """
    out = resolve_output_folder(spark, out)
    tables = Tables.open(spark, data)
    (samples, paths), rows = run_concurrently(
        spark,
        lambda: taxonomy.get_resolved_samples(tables),
        lambda: parse_mutation_rows(
            tables.study_files("mutations"), "sample_id", "gene"
        ),
    )
    samples = taxonomy.with_path(
        samples.where(not_blank("sample_id")), paths, SAMPLE_KEY
    )
    samples = samples.select(
        *SAMPLE_KEY, taxonomy.tissue_from_path().alias("known_tissue")
    )
    genes = rows.select(*SAMPLE_KEY, "gene").distinct()
    sample_genes = pin(lookup(genes, samples, SAMPLE_KEY, spread_by=["gene"]))

    example_id = F.col("sample_id").alias("example")
    labels = sample_genes.groupBy(example_id).agg(F.min("known_tissue").alias("label"))
    features = sample_genes.where(not_blank("gene")).select(
        example_id, F.col("gene").alias("feature")
    )
    predictions = measure(predict_leave_one_out(labels, features.distinct()))
    store(accuracy(predictions.frame), f"{out}/tissue_accuracy")

    predicted_tissues = predictions.select(
        F.col("example").alias("sample_id"),
        F.col("predicted").alias("predicted_tissue"),
    )
    target_samples = sample_genes.select(*SAMPLE_KEY, "known_tissue").distinct()
    classified_samples = lookup(
        target_samples, predicted_tissues, ["sample_id"], spread_by=["study_id"]
    )
    return classified_samples.select(*SAMPLE_KEY, "known_tissue", "predicted_tissue")
