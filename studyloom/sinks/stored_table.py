"""A versioned Parquet table with atomic, incremental commits.

Each write goes to a hidden staging directory that is then renamed to the next version:
`00000001-full`, `00000002-change` and so on. The table consists of the latest full snapshot plus
the deltas after it. A delta contains new rows and, optionally, keys whose earlier rows it replaces.
An interrupted job leaves only a staging directory, and a DataFrame stays pinned to the version it
was read from.

As deltas accumulate, the latest are compacted into one version such as `00000014-since-00000002`.
An older version is included only once later versions add up to its size, so small deltas do not
trigger a rewrite of a large table.

Concurrent writers are not supported. Versions before the latest snapshot are no longer read, and
are left for the owner's retention policy to remove.
"""

import uuid
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.runtime import storage
from studyloom.runtime.joins import lookup, measure
from studyloom.runtime.lineage import create_empty_df
from studyloom.runtime.ordering import first_per_key
from studyloom.runtime.selection import SemiJoinFilter
from studyloom.runtime.skew import key_weights

# Number of deltas that triggers compaction, which keeps reads cheap.
MAX_CHANGES = 12

# Table contents, as a single DataFrame or as several that are written sequentially.
Rows = DataFrame | Iterable[DataFrame]


class StoredTable:
    """A versioned table at `path`. Given a `schema`, it reads as empty before the first write.

    Given a `sort_key`, every version is range-partitioned and sorted by it, so reads that filter
    on its leading columns can skip non-matching row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        sort_key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = storage.validate_publish_path(spark, path)
        self.schema = schema
        self.sort_key = sort_key

    def versions(self) -> list[str]:
        """Return the version directories that make up the current table, oldest first."""
        active: list[str] = []
        for name in storage.list_folder_names(self.path):
            if name[0].isdigit():
                start_version = (
                    0
                    if name.endswith("-full")
                    else _parse_version_number(name.split("-since-")[-1])
                )
                active = [
                    *(v for v in active if _parse_version_number(v) < start_version),
                    name,
                ]
        return active

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def read(self, key_filter: SemiJoinFilter | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the keys in `key_filter`."""
        if versions := self.versions():
            return self._resolve(versions, key_filter)
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return create_empty_df(self.spark, self.schema)

    def write(self, rows: Rows, partition_by: Sequence[str] = ()) -> "StoredTable":
        """Overwrite the table with `rows`."""
        self._commit("full", rows, partition_by=partition_by)
        return self

    def change(self, rows: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
        """Delete existing rows matching `replaces`, then append `rows` and return them as stored.

        All changes to a table must use the same key columns in `replaces`.
        """
        if not self.exists():
            return self.write(rows).read()
        version = self._commit("change", rows, replaces)
        if len(self.versions()) > MAX_CHANGES:
            self._fold()
        return self._union([version], "rows", self.schema).drop("version")

    def keep_first(
        self, incoming_df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> None:
        """Upsert `incoming_df`, keeping per key the stored or incoming row first in `order_by`.

        The table is sorted by `keys`, and only stored rows matching the incoming keys are read.
        Without `order_by`, only new keys are inserted. The operation is idempotent: upserting the
        same rows again writes nothing, so it is safe to retry after a failure.
        """
        deduped = (
            first_per_key(incoming_df, keys, order_by)
            if order_by
            else incoming_df.dropDuplicates(list(keys))
        )
        deduped = deduped.select(*incoming_df.columns)
        self.schema, self.sort_key = deduped.schema, keys
        if not self.exists():
            self.write(deduped)
            return
        deduped = measure(deduped)
        sort_value = F.struct(*order_by, F.lit(0).alias("tie"))
        if not deduped.n_rows:
            return
        stored_df = self.read(SemiJoinFilter(deduped.select(*keys))).select(
            *keys, sort_value.alias("stored")
        )
        should_upsert = F.col("stored").isNull() | (sort_value < F.col("stored"))
        upserts = measure(
            deduped.frame.join(stored_df, list(keys), "left").where(should_upsert)
        )
        if upserts.n_rows:
            replaced_keys = upserts.frame.where(F.col("stored").isNotNull()).select(
                *keys
            )
            self.change(
                upserts.frame.select(*incoming_df.columns),
                replaced_keys if order_by else None,
            )

    def _resolve(
        self, versions: list[str], key_filter: SemiJoinFilter | None = None
    ) -> DataFrame:
        """Merge `versions` on read, dropping rows that a later version replaces."""

        def apply_key_filter(df: DataFrame) -> DataFrame:
            can_filter = key_filter is not None and set(key_filter.columns) <= set(
                df.columns
            )
            return key_filter.of(df, spread_by=df.columns) if can_filter else df

        rows = apply_key_filter(self._union(versions, "rows", self.schema))
        if (replaced_keys := self._replaced(versions)) is not None:
            keys = replaced_keys.drop("version").columns
            tombstones = (
                apply_key_filter(replaced_keys)
                .groupBy(*keys)
                .agg(F.max("version").alias("replaced_in"))
            )
            weights = partial(key_weights, rows, keys)
            joined_df = lookup(
                rows,
                tombstones,
                keys,
                spread_by=rows.columns,
                how="left",
                weights=weights,
            )
            rows = joined_df.where("replaced_in IS NULL OR replaced_in <= version")[
                rows.columns
            ]
        return rows.drop("version")

    def _replaced(self, versions: list[str]) -> DataFrame | None:
        tombstone_versions = [
            v for v in versions if storage.exists(f"{self.path}/{v}/replaces")
        ]
        return (
            self._union(tombstone_versions, "replaces", None)
            if tombstone_versions
            else None
        )

    def _union(
        self, versions: list[str], subdir: str, schema: StructType | str | None
    ) -> DataFrame:
        def read_version(version: str) -> DataFrame:
            reader = (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            )
            rows = reader.parquet(f"{self.path}/{version}/{subdir}")
            return rows.withColumn("version", F.lit(_parse_version_number(version)))

        return reduce(DataFrame.unionByName, map(read_version, versions))

    def _fold(self) -> None:
        versions = self.versions()
        sizes = [
            storage.get_folder_size(f"{self.path}/{version}") for version in versions
        ]
        eligible_indices = (
            i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
        )
        to_compact = versions[next(eligible_indices, -2) :]
        if to_compact == versions:
            self.write(self._resolve(to_compact))
        else:
            replaced_keys = self._replaced(to_compact)
            replaced_keys = (
                None
                if replaced_keys is None
                else replaced_keys.drop("version").distinct()
            )
            self._commit(
                f"since-{_parse_version_number(to_compact[0]):08d}",
                self._resolve(to_compact),
                replaced_keys,
            )

    def _commit(
        self,
        suffix: str,
        rows: Rows,
        replaces: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        version = f"{max(map(_parse_version_number, self.versions()), default=0) + 1:08d}-{suffix}"
        staging_dir = f"{self.path}/_pending-{uuid.uuid4().hex}"
        for df in [rows] if isinstance(rows, DataFrame) else rows:
            sorted_df = df.orderBy(*self.sort_key) if self.sort_key else df
            sorted_df.write.parquet(f"{staging_dir}/rows", "append", list(partition_by))
        if replaces is not None:
            replaces.write.parquet(f"{staging_dir}/replaces")
        storage.move(staging_dir, f"{self.path}/{version}")
        self.schema = df.schema
        return version


def _parse_version_number(version: str) -> int:
    return int(version.partition("-")[0])


def store(rows: DataFrame, path: str, sort_key: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    return StoredTable(rows.sparkSession, path, sort_key=sort_key).write(rows).read()
