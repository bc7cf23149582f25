"""Per-project mutation sketches that can be unioned to estimate the size of any merged study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.mutations import MUTATION_KEY, VARIANT_KEY

# 2**15 HyperLogLog registers: a standard error of 0.6%, and at most 32 KiB per sketch.
LOG2_REGISTERS = 15

_SKETCH_KEYS = {
    "samples": ("sample_id",),
    "variants": VARIANT_KEY,
    "mutations": MUTATION_KEY,
}


def build_project_sketches(mutations: DataFrame) -> DataFrame:
    """Return `n_rows` and HLL sketches of `samples`, `variants` and `mutations` per `source_id`."""
    # Hashing first also counts empty strings, which the sketch would otherwise skip.
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*key), LOG2_REGISTERS).alias(name)
        for name, key in _SKETCH_KEYS.items()
    )
    return mutations.groupBy("source_id").agg(F.count("*").alias("n_rows"), *sketches)


def estimate_study_sizes(sketches: DataFrame, projects: DataFrame) -> DataFrame:
    """Estimate the size of each study by unioning its project sketches.

    `projects` must be unique on (`study_id`, `source_id`).
    """
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_KEYS
    )
    study_sketches = projects.join(sketches, "source_id")
    return study_sketches.groupBy("study_id").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )
