"""The merged descriptors and case lists of each study, as tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.functions.cells import TAB
from studyloom.functions.kinds import CASE_KINDS, DESCRIPTOR_KINDS
from studyloom.functions.text import concat_distinct, null_as_empty
from studyloom.operators import descriptors
from studyloom.sources.tables import Data, Tables


def descriptor_value_sets(spark: SparkSession, data: Data) -> DataFrame:
    """Collect the distinct values of each descriptor key across a study's projects."""
    fields = descriptors.get_study_fields(Tables.open(spark, data), *DESCRIPTOR_KINDS)
    return fields.groupBy("study_id", "kind", "key").agg(
        F.sort_array(F.collect_set("value")).alias("value_set"),
        F.count_distinct("source_id").alias("n_sources"),
    )


def merge_study_meta(spark: SparkSession, data: Data) -> DataFrame:
    """Build each study's descriptor from its merge request, projects and merged samples."""
    tables = Tables.open(spark, data)
    return descriptors.build_study_descriptors(
        tables, descriptors.get_study_fields(tables, "study")
    )


def merge_segment_meta(spark: SparkSession, data: Data) -> DataFrame:
    """Merge the projects' segment descriptors into one per study."""
    tables = Tables.open(spark, data)
    fields = descriptors.get_study_fields(tables, "seg_meta")
    return descriptors.build_segment_descriptors(tables["merge_requests"], fields).drop(
        "kind"
    )


def union_case_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Return the members of each study's four case lists, with a project count per member."""
    members = descriptors.explode_case_list_members(
        descriptors.get_study_fields(Tables.open(spark, data), *CASE_KINDS)
    )
    return members.groupBy("study_id", "case_type", "sample_id").agg(
        F.count_distinct("source_id").alias("n_sources")
    )


def merge_case_lists(spark: SparkSession, data: Data) -> DataFrame:
    """Return each study's four case lists, one row per list, with labels and tab-separated members.

    Use `union_case_ids` for lists too large for a single value. The file writers never build the
    concatenated string.
    """
    tables = Tables.open(spark, data)
    fields = descriptors.get_study_fields(tables, *CASE_KINDS)
    members = (
        descriptors.get_distinct_members(fields)
        .groupBy("study_id", "case_type")
        .agg(
            concat_distinct("sample_id", TAB).alias("ids"),
            F.count("*").alias("n_members"),
        )
    )
    labels = descriptors.build_case_list_labels(tables["merge_requests"], fields)
    return labels.join(members, ["study_id", "case_type"], "left").select(
        "study_id",
        "case_type",
        "case_list_category",
        "stable_id",
        "case_list_name",
        "case_list_description",
        null_as_empty("ids").alias(descriptors.MEMBERS_KEY),
        F.coalesce("n_members", F.lit(0)).alias("n_members"),
    )


def profile_catalog(spark: SparkSession, data: Data) -> DataFrame:
    """Return the data profiles declared by each merged study."""
    return descriptors.build_profiles(Tables.open(spark, data))
