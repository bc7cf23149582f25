"""Parse descriptors and case lists (`key: value` files) and merge the distinct values per key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.kinds import (
    CASE_KINDS,
    FILE_NAMES,
    NAME_SUFFIXES,
    get_case_type,
)
from studyloom.functions.text import concat_distinct, null_as_empty
from studyloom.operators.clinical import merged_samples
from studyloom.operators.taxonomy import SampleLoader, infer_cancer_types
from studyloom.runtime.joins import lookup
from studyloom.runtime.skew import key_weights
from studyloom.sources.tables import Tables

# Descriptor keys whose values are merged across projects.
MEMBERS_KEY = "case_list_ids"
BUILD_KEY = "reference_genome_id"
CASE_LIST_LABELS = ("case_list_category", "case_list_name", "case_list_description")
SEGMENT_LABELS = ("datatype", "description", "genetic_alteration_type", BUILD_KEY)

# Maximum length, in characters, of a study's derived name and description.
LENGTH_LIMITS = {"name": 255, "description": 1000}

# The data profiles of a study, keyed by the kind of file that each describes.
PROFILE_FIELDS = (
    "datatype",
    "genetic_alteration_type",
    "stable_id",
    "profile_name",
    "profile_description",
    "show_profile_in_analysis_tab",
)
PROFILES = {
    "cna": (
        "DISCRETE",
        "COPY_NUMBER_ALTERATION",
        "cna",
        "Discrete Copy Number Data",
        "Discrete Copy Number Data",
        True,
    ),
    "fusions": ("FUSION", "FUSION", "fusion", "Fusions", "Fusion data", True),
    "sv": (
        "SV",
        "STRUCTURAL_VARIANT",
        "structural_variants",
        "Structural variants",
        "Structural variants data.",
        True,
    ),
    "mutations": (
        "MAF",
        "MUTATION_EXTENDED",
        "mutations",
        "Mutations",
        "Mutation data",
        True,
    ),
    "uncalled": (
        "MAF",
        "MUTATION_UNCALLED",
        "mutations_uncalled",
        "Mutations Uncalled",
        "Mutation data from whole exome sequencing. (Uncalled)",
        False,
    ),
    "sample": ("SAMPLE_ATTRIBUTES", "CLINICAL", None, None, None, None),
    "patient": ("PATIENT_ATTRIBUTES", "CLINICAL", None, None, None, None),
}


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t"))


def parse_fields(lines: DataFrame) -> DataFrame:
    """Parse each non-comment line that contains a colon into `key` and `value`.

    Values remain strings, so `007` does not become 7. Surrounding whitespace and one pair of
    enclosing quotes are stripped.
    """
    line = F.col("line")
    value = _trim_whitespace(F.substr(line, F.instr(line, ":") + 1))
    return (
        lines.where(line.contains(":") & ~line.startswith("#"))
        .withColumn("key", _trim_whitespace(F.substring_index(line, ":", 1)))
        .withColumn("value", F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2"))
        .drop("line")
    )


def get_study_fields(tables: Tables, *kinds: str) -> DataFrame:
    """Return the non-empty fields of these file kinds for each study that lists their project."""
    projects = tables.projects().select("source_id", "study_id")
    lines = tables.lines(*kinds)
    join_keys = ["source_id"]
    weights = partial(key_weights, lines, join_keys)
    study_lines = lookup(
        lines, projects, join_keys, spread_by=["file_name", "line_no"], weights=weights
    )
    return parse_fields(study_lines).where(F.col("value") != "")


def explode_case_list_members(case_list_fields: DataFrame) -> DataFrame:
    """Return a row with `case_type` and `sample_id` per case list entry, including duplicates."""
    case_lists = case_list_fields.where(
        F.col("kind").isin(*CASE_KINDS) & (F.col("key") == MEMBERS_KEY)
    )
    tokens = F.split(F.replace(F.col("value"), F.lit(","), F.lit("\t")), "\t")
    return (
        case_lists.withColumn("case_type", get_case_type(F.col("kind")))
        .withColumn("piece", F.explode(tokens))
        .withColumn("sample_id", F.trim("piece"))
        .where(F.col("sample_id") != "")
        .drop("key", "value", "piece")
    )


def get_distinct_members(case_list_fields: DataFrame) -> DataFrame:
    """Return the distinct case list members per study and `case_type`."""
    return (
        explode_case_list_members(case_list_fields)
        .select("study_id", "case_type", "sample_id")
        .distinct()
    )


def get_sequenced_samples(tables: Tables) -> DataFrame:
    """Return the distinct `study_id` and `sample_id` pairs in the sequenced case lists."""
    members = explode_case_list_members(get_study_fields(tables, "cases_sequenced"))
    return members.select("study_id", "sample_id").distinct()


def _with_labels(
    targets: DataFrame, study_fields: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a column per key to `targets`, concatenating its distinct values per study and kind."""
    key, value = F.col("key"), F.col("value")
    labels = (
        study_fields.where(key.isin(*keys))
        .groupBy("study_id", "kind")
        .agg(
            *(concat_distinct(F.when(key == name, value)).alias(name) for name in keys)
        )
    )
    joined = targets.join(labels, ["study_id", "kind"], "left")
    return joined.withColumns({name: null_as_empty(name) for name in keys})


def build_segment_descriptors(
    requests: DataFrame, study_fields: DataFrame
) -> DataFrame:
    """Build the segment descriptor for each request.

    Conflicting values are concatenated, even for genome builds.
    """
    data_file = F.concat("study_id", F.lit(NAME_SUFFIXES["seg"])).alias("data_filename")
    targets = requests.select("study_id", F.lit("seg_meta").alias("kind"), data_file)
    seg_fields = study_fields.where(F.col("kind") == "seg_meta")
    return _with_labels(targets, seg_fields, SEGMENT_LABELS)


def build_case_list_labels(requests: DataFrame, study_fields: DataFrame) -> DataFrame:
    """Build the metadata for each request's four case lists, excluding their members."""
    targets = requests.select(
        "study_id", F.explode(F.lit(list(CASE_KINDS))).alias("kind")
    )
    case_type = get_case_type(F.col("kind"))
    return _with_labels(targets, study_fields, CASE_LIST_LABELS).withColumns(
        {"case_type": case_type, "stable_id": F.concat_ws("_", "study_id", case_type)}
    )


def build_study_descriptors(
    tables: Tables,
    study_fields: DataFrame,
    sample_loader: SampleLoader = merged_samples,
) -> DataFrame:
    """Build the study descriptor for each request.

    Values set in the request take precedence, even if empty, and are never truncated.
    """
    values = study_fields.where("kind = 'study'").select(
        "study_id", "kind", "key", "value"
    )
    # A value and its separator take at least two characters, so later values are always truncated.
    # Dropping them in each task avoids sending a study with many projects to a single task.
    value_rank = F.dense_rank().over(
        Window.partitionBy("study_id", "key").orderBy("value")
    )
    leading_values = (
        values.where(F.col("key").isin(*LENGTH_LIMITS))
        .distinct()
        .withColumn("from_start", value_rank)
        .where(F.col("from_start") <= max(LENGTH_LIMITS.values()) // 2 + 1)
        .drop("from_start")
    )
    targets = infer_cancer_types(tables, sample_loader).withColumnRenamed(
        "description", "stated_description"
    )
    merged = _with_labels(
        targets.withColumn("kind", F.lit("study")),
        leading_values.unionByName(values.where(F.col("key") == "groups")),
        [*LENGTH_LIMITS, "groups"],
    )

    def override_or_truncate(override_column: str, key: str) -> Column:
        return F.coalesce(
            override_column, F.substring(key, 1, LENGTH_LIMITS[key])
        ).alias(key)

    return merged.select(
        "study_id",
        override_or_truncate("stated_description", "description"),
        override_or_truncate("title", "name"),
        "groups",
        F.col("study_id").alias("short_name"),
        "type_of_cancer",
    )


def build_profiles(tables: Tables) -> DataFrame:
    """Build each request's `PROFILES`, omitting uncalled mutations if it has no such file."""

    def build_profile_struct(kind: str, values: Sequence[object]) -> Column:
        data_file = FILE_NAMES[kind]
        file_names = {
            "meta_file": data_file.replace("data_", "meta_", 1),
            "data_filename": data_file,
        }
        entries = file_names | dict(zip(PROFILE_FIELDS, values, strict=True))
        return F.struct(*(F.lit(value).alias(name) for name, value in entries.items()))

    uncalled_counts = tables.study_files("uncalled").files.groupBy("study_id").count()
    requests = (
        tables["merge_requests"]
        .select("study_id")
        .join(uncalled_counts, "study_id", "left")
    )
    all_profiles = F.inline(
        F.array(
            *(build_profile_struct(kind, values) for kind, values in PROFILES.items())
        )
    )
    is_applicable = F.col("count").isNotNull() | (
        F.col("data_filename") != FILE_NAMES["uncalled"]
    )
    return requests.select("*", all_profiles).where(is_applicable).drop("count")
