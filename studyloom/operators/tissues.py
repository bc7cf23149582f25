"""Partition merged studies into one folder per tissue before rendering.

Rows, matrix columns and case list members are routed by the sample or patient they reference.
Headers and descriptors are replicated to every tissue.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions import kinds as K
from studyloom.functions.text import not_blank
from studyloom.operators import taxonomy
from studyloom.operators.clinical import SAMPLE_KEY
from studyloom.operators.records import STUDY_KIND_KEY
from studyloom.operators.rendering import Folders
from studyloom.runtime.joins import lookup, measure, union_by_name
from studyloom.runtime.lineage import pin
from studyloom.runtime.parallel import run_concurrently
from studyloom.runtime.skew import key_weights
from studyloom.sources.table_files import TableFiles
from studyloom.sources.tables import Tables

_OWNER_KEY = ["study_id", "owner_is", "owner"]
_SAMPLE_KEY = ["study_id", "owner"]


class TissueFolders(Folders):
    """Output layout with one folder per tissue in a study, each with its own cancer type.

    A sample's tissue is the first tissue-level code on its path, falling back to the root.
    """

    key = ("tissue",)

    def __init__(self, tables: Tables):
        samples, paths = taxonomy.get_resolved_samples(tables)
        samples = taxonomy.with_path(
            samples.where(not_blank("sample_id")), paths, SAMPLE_KEY
        )
        tissue = F.coalesce(taxonomy.tissue_from_path(), F.lit(taxonomy.ROOT)).alias(
            "tissue"
        )
        samples = pin(
            samples.select(*SAMPLE_KEY, "patient_id", "code", "matched", tissue)
        )
        folder_key = ["study_id", "tissue"]
        common_ancestors = taxonomy.find_common_ancestors(samples, paths, folder_key)
        label = taxonomy.label(taxonomy.deepest_ancestor("shared")["ancestor"]).alias(
            "type_of_cancer"
        )
        owners = samples.unpivot(
            folder_key, ["sample_id", "patient_id"], "owner_is", "owner"
        )
        self._folders, self._owners = run_concurrently(
            tables.spark,
            lambda: measure(common_ancestors.select(*folder_key, label)),
            lambda: measure(owners.where(not_blank("owner")).distinct()),
        )
        self._samples = self._owners.where("owner_is = 'sample_id'").select(
            *_SAMPLE_KEY, "tissue"
        )
        self._strays: list[DataFrame] = []

    def to_all(self, df: DataFrame) -> DataFrame:
        df = df.drop("type_of_cancer")
        return lookup(df, self._folders, ["study_id"], spread_by=["study_id"])

    def to_owners(
        self, df: DataFrame, owner: Column, spread_by: str, *, count_strays: bool = True
    ) -> DataFrame:
        owner_type = F.when(F.col("kind") == "patient", "patient_id").otherwise(
            "sample_id"
        )
        keyed = df.withColumns({"owner_is": owner_type, "owner": owner})
        weights = partial(key_weights, keyed, _OWNER_KEY)
        joined = lookup(
            keyed,
            self._owners,
            _OWNER_KEY,
            spread_by=[spread_by],
            how="left",
            weights=weights,
        )
        if count_strays:
            unmatched = joined.where("tissue IS NULL")
            self._strays.append(unmatched.select(*STUDY_KIND_KEY, F.lit(1).alias("n")))
        return joined.where("tissue IS NOT NULL").select(*df.columns, "tissue")

    def to_samples(
        self, files: TableFiles, lines: DataFrame, sample: Column
    ) -> DataFrame:
        keyed = lines.withColumn("owner", sample)
        weights = partial(key_weights, keyed, _SAMPLE_KEY)
        joined = files.meet(
            keyed, self._samples, _SAMPLE_KEY, spread_by=["line_no"], weights=weights
        )
        return joined.select(*lines.columns, "tissue")

    def note_strays(
        self, files: TableFiles, sample: Column, *file_columns: str
    ) -> None:
        counts = files.lines_per_value(sample, *file_columns).withColumnRenamed(
            "value", "owner"
        )
        unmatched = lookup(
            counts, self._samples, _SAMPLE_KEY, spread_by=["source_id"], how="left_anti"
        )
        self._strays.append(
            unmatched.select(*STUDY_KIND_KEY, F.col("n_lines").alias("n"))
        )

    def unassigned(self) -> DataFrame:
        """Return the `n_rows` and `n_columns` without a tissue, per table file rendered so far."""
        kinds = (*K.ENTITIES, *K.GENOMIC_KINDS)
        kind = F.col("kind")
        file_name = K.merged_file_name(F.col("study_id"), kind, kinds).alias(
            "file_name"
        )
        is_column = kind.isin(*K.MATRIX_KINDS)
        unmatched = union_by_name(*self._strays)
        counts = (
            F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
            for name, condition in (("n_rows", ~is_column), ("n_columns", is_column))
        )
        return unmatched.groupBy("study_id", file_name).agg(*counts)
