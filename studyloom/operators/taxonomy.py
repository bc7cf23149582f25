"""Compute root paths and lowest common ancestors in the tumour taxonomy.

Samples are aggregated by code before being joined to paths, so the data collected per study or
source is bounded by the size of the taxonomy rather than the number of samples.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.operators.clinical import merged_samples
from studyloom.runtime.joins import Measured, lookup, measure
from studyloom.runtime.lineage import pin
from studyloom.runtime.ordering import first_per_key
from studyloom.runtime.parallel import run_concurrently
from studyloom.sources.tables import Tables

log = logging.getLogger(__name__)

# The fallback for unknown codes, and the label of a study whose only common ancestor is the root.
ROOT = "TISSUE"
MIXED = "mixed"

# The taxonomy level that holds tissues of origin.
TISSUE_LEVEL = 1

# Loads the merged samples. Callers that already have them can pass a loader to avoid recomputation.
SampleLoader = Callable[[Tables], DataFrame]

SOURCE_KEY = ("study_id", "source_rank", "source_id")

# Each pass multiplies the length of the known paths by this, so typical trees need one pass.
_JUMP_FACTOR = 8


def build_nodes(tumor_types: DataFrame) -> DataFrame:
    """Return each code with its `level`, resolved `parent` and, if known, `parent_level`.

    The root is added as an `implied` node if it is missing from the table.
    """
    nodes = tumor_types.select("code", "level", F.upper("parent").alias("parent"))
    parents = nodes.select(
        F.col("code").alias("parent"), F.col("level").alias("parent_level")
    )
    is_orphan = F.col("parent").isNotNull() & F.col("parent_level").isNull()
    resolved = nodes.join(parents, "parent", "left").withColumns(
        {
            "parent": F.when(is_orphan, ROOT).otherwise(F.col("parent")),
            "implied": F.lit(False),
        }
    )
    root = tumor_types.sparkSession.range(1, numPartitions=1).select(
        F.lit(ROOT).alias("code"), F.lit(0).alias("level"), F.lit(True).alias("implied")
    )
    all_nodes = resolved.unionByName(root, allowMissingColumns=True)
    return first_per_key(all_nodes, ["code"], ["implied"])


def _extend_paths(paths: Measured) -> DataFrame:
    """Extend each path by one pointer-jumping pass, truncating it at the first repeated code."""
    next_paths = paths.select(
        F.col("code").alias("next"), F.struct("path", "levels", "next").alias("onward")
    )
    extended = paths.frame
    hops = [f"leg_{index}" for index in range(1, _JUMP_FACTOR)]
    for hop in hops:
        extended = lookup(
            extended, next_paths, ["next"], spread_by=["code"], how="left"
        )
        extended = extended.withColumn("next", F.col("onward.next")).withColumnRenamed(
            "onward", hop
        )

    def concat_hops(field: str) -> Column:
        return F.flatten(
            F.array_compact(F.array(field, *(f"{hop}.{field}" for hop in hops)))
        )

    extended = extended.withColumns(
        {"walk": concat_hops("path"), "levels": concat_hops("levels")}
    )
    path = F.array_distinct("walk")
    code = F.col("code")
    revisits_start = F.array_contains(F.slice("walk", 2, F.size("walk")), code)
    closes_cycle = revisits_start | code.eqNullSafe(F.col("next"))
    return extended.select(
        "code",
        "level",
        "implied",
        "next",
        path.alias("path"),
        F.slice("levels", 1, F.size(path)).alias("levels"),
        (F.col("in_cycle") | closes_cycle).alias("in_cycle"),
    )


def build_lineages(tumor_types: DataFrame) -> Measured:
    """Build each code's `path` from itself to the root, with the stored `levels` along it.

    Paths grow by pointer jumping, so the number of passes is logarithmic in the depth. A path
    ends before it would repeat a code; codes on a cycle are marked `in_cycle` and a warning is
    logged.
    """
    paths = measure(
        build_nodes(tumor_types).select(
            "code",
            "level",
            "implied",
            F.col("parent").alias("next"),
            F.array("code").alias("path"),
            F.array("level").alias("levels"),
            F.lit(False).alias("in_cycle"),
        )
    )
    n_incomplete = F.count_if(~F.array_contains("path", F.col("next")))
    cycle_code = F.min(F.when(F.col("in_cycle"), F.col("code")))
    while True:
        paths = measure(
            _extend_paths(paths), n_open=n_incomplete, cycle_code=cycle_code
        )
        if not paths.metrics["n_open"]:
            break
    if paths.metrics["cycle_code"] is not None:
        log.warning("The taxonomy has a cycle through %s.", paths.metrics["cycle_code"])
    return paths


def resolve_sample_codes(samples: DataFrame, taxonomy: Measured) -> DataFrame:
    """Resolve `oncotree_code` to a taxonomy `code` (`ROOT` if unknown) and add a `matched` flag."""
    known_codes = taxonomy.select("code", (~F.col("implied")).alias("matched"))
    normalized = samples.withColumn("code", F.upper("oncotree_code"))
    joined = lookup(
        normalized,
        known_codes,
        ["code"],
        spread_by=["study_id", "sample_id"],
        how="left",
    )
    matched = F.coalesce("matched", F.lit(False))
    code = F.when(matched, F.col("code")).otherwise(ROOT)
    return joined.withColumns({"code": code, "matched": matched})


def get_resolved_samples(
    tables: Tables, load_samples: SampleLoader = merged_samples
) -> tuple[DataFrame, Measured]:
    """Return the merged samples with resolved codes, and the lineages used to resolve them."""
    samples, taxonomy = run_concurrently(
        tables.spark,
        lambda: load_samples(tables),
        lambda: build_lineages(tables["tumor_types"]),
    )
    return resolve_sample_codes(samples, taxonomy), taxonomy


def with_path(df: DataFrame, taxonomy: Measured, spread_by: Sequence[str]) -> DataFrame:
    """Add the `level`, `path` and `levels` of each row's resolved `code`."""
    paths = taxonomy.select("code", "level", "path", "levels")
    return lookup(df, paths, ["code"], spread_by=spread_by)


def tissue_from_path() -> Column:
    """Return the first code at `TISSUE_LEVEL` on a row's path, or null if there is none."""
    return F.get("path", F.array_position("levels", TISSUE_LEVEL).cast("int") - 1)


def ancestors_from_path() -> Column:
    """Return a row's path as an array of (`ancestor`, `ancestor_level`) structs."""
    pairs = F.arrays_zip("path", "levels")
    return pairs.cast("array<struct<ancestor: string, ancestor_level: int>>")


def find_common_ancestors(
    samples: DataFrame, taxonomy: Measured, group_key: Sequence[str]
) -> DataFrame:
    """Return the common ancestors (`shared`) of each group of resolved samples.

    The result also includes the counts `n_samples`, `n_codes` and `n_unmatched`.
    """
    code_counts = samples.groupBy(*group_key, "code").agg(
        F.count("*").alias("n_samples"),
        F.count_if(~F.col("matched")).alias("n_unmatched"),
    )
    groups = (
        with_path(code_counts, taxonomy, group_key)
        .groupBy(*group_key)
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.count("*").alias("n_codes"),
            F.sum("n_unmatched").alias("n_unmatched"),
            F.collect_list(ancestors_from_path()).alias("paths"),
        )
    )
    common_ancestors = F.aggregate("paths", F.get("paths", 0), F.array_intersect)
    return groups.withColumn("shared", common_ancestors).drop("paths")


def _depth_sort_key(node: Column) -> Column:
    """Wrap an ancestor struct in a key that sorts by level descending, then by code."""
    return F.struct(
        (-node["ancestor_level"].cast("bigint")).alias("height"), node.alias("node")
    )


def deepest_ancestor(candidates: Column | str) -> Column:
    """Return the deepest ancestor struct in `candidates`, or null if there are none."""
    return F.array_min(F.transform(candidates, _depth_sort_key))["node"]


def label(code: Column) -> Column:
    """Convert a common ancestor code to a study's cancer type; the root and null map to `MIXED`."""
    lowercase_code = F.lower(code)
    return F.when(lowercase_code != ROOT.lower(), lowercase_code).otherwise(MIXED)


def infer_cancer_types(
    tables: Tables, load_samples: SampleLoader = merged_samples
) -> DataFrame:
    """Return each merge request with `type_of_cancer`, `n_samples`, `n_codes` and `n_unmatched`."""
    studies = find_common_ancestors(
        *get_resolved_samples(tables, load_samples), ["study_id"]
    )
    requests = tables["merge_requests"].join(studies, "study_id", "left")
    labelled = requests.withColumn(
        "type_of_cancer", label(deepest_ancestor("shared")["ancestor"])
    )
    return labelled.drop("shared").fillna(0, ["n_samples", "n_codes", "n_unmatched"])


def _find_candidate_types(source_paths: DataFrame) -> DataFrame:
    """Return each study's candidate leave-one-out types and how many rows each fails to cover.

    A valid type lies on the path of every sample in the remaining sources. Two paths per study
    therefore contain all candidates: one from its first source and one from its last.
    """
    sort_key = F.struct("source_rank", "code")
    study_window = Window.partitionBy("study_id")
    coverage = (
        source_paths.withColumn("node", F.explode(ancestors_from_path()))
        .groupBy("study_id", "node")
        .agg(
            F.count("*").alias("n_covered"),
            F.count_if(F.col("node.ancestor") == F.col("code")).alias("n_direct"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    on_first_path = F.col("first") == F.min("first").over(study_window)
    on_last_path = F.col("last") == F.max("last").over(study_window)
    flagged = coverage.withColumns(
        {
            "n_all": F.sum("n_direct").over(study_window),
            "is_candidate": on_first_path | on_last_path,
        }
    )
    n_missed = (F.col("n_all") - F.col("n_covered")).alias("n_missed")
    return flagged.where("is_candidate").select("study_id", "node", "n_all", n_missed)


def compute_leave_one_out_labels(samples: DataFrame, taxonomy: Measured) -> DataFrame:
    """Return each study's label with (`type_of_cancer`) and without (`type_without`) each source.

    `samples` must have resolved codes. A type covers the remaining sources if all its uncovered
    rows come from the excluded source, so one count per candidate serves every source.
    """
    source_paths = with_path(
        pin(samples.select(*SOURCE_KEY, "code").distinct()), taxonomy, SOURCE_KEY
    )
    is_uncovered = ~F.array_contains("path", F.col("node.ancestor"))
    source_coverage = (
        lookup(
            source_paths,
            _find_candidate_types(source_paths),
            ["study_id"],
            spread_by=["source_id"],
        )
        .groupBy(*SOURCE_KEY, "node", "n_all", "n_missed")
        .agg(
            F.count("*").alias("n_own"), F.count_if(is_uncovered).alias("n_own_missed")
        )
    )

    def select_label(n_uncovered: Column) -> Column:
        deepest = F.min(
            F.when(F.col("n_missed") == n_uncovered, _depth_sort_key(F.col("node")))
        )
        return label(deepest["node"]["ancestor"])

    has_other_sources = F.max(F.col("n_own") < F.col("n_all"))
    return source_coverage.groupBy(*SOURCE_KEY).agg(
        select_label(F.lit(0)).alias("type_of_cancer"),
        F.when(has_other_sources, select_label(F.col("n_own_missed"))).alias(
            "type_without"
        ),
    )
