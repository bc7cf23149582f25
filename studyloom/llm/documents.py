"""Helpers for document tables: deduplication, joins and filtering by id, and training samples."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.runtime.joins import lookup, measure
from studyloom.runtime.lineage import create_empty_df, pin_as_table

# The column known to be unique within the enclosing `keyed` block.
_KNOWN_KEY: ContextVar[str | None] = ContextVar("known_key", default=None)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", prefer: str = "text"
) -> DataFrame:
    """Return one row per non-null `key`.

    Keeps the row with the greatest `prefer` value, using the other columns to break ties. Only the
    keys are shuffled unless there are duplicates.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(F.col(key).alias("key")).count().where("count > 1")
    if key == _KNOWN_KEY.get() or not duplicate_keys.count():
        return df
    packed = df.select(key, prefer, F.struct("*").alias("row"))
    preferred_row = F.max_by("row", F.struct(prefer, F.col("row").cast("string")))
    return packed.groupBy(key).agg(preferred_row.alias("row")).select("row.*")


@contextmanager
def keyed(docs: DataFrame) -> Iterator[DataFrame]:
    """Yield `docs` deduplicated by id, and skip further duplicate-id checks within the block.

    Every table passed to an operator in the block, including labels, must be unique on `doc_id`.
    """
    docs = deduplicate_by_key(docs)
    token = _KNOWN_KEY.set("doc_id")
    try:
        yield docs
    finally:
        _KNOWN_KEY.reset(token)


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, deduplicated by id.

    Null text becomes empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    deduped = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text", *extra_columns)
    )
    return deduped.withColumn("text", text)


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and binary `text`, deduplicated by id. Null text becomes empty."""
    deduped = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    )
    return deduped.withColumn("text", F.coalesce("text", F.lit(b"")))


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`, unique on both sides. `docs` is not shuffled if `lookup_df` is small."""

    def no_hot_keys() -> DataFrame:
        return create_empty_df(docs.sparkSession, "key_hash long, weight long")

    measured = measure(lookup_df, pin_as_table)
    return lookup(
        docs, measured, ["doc_id"], spread_by=["doc_id"], how=how, weights=no_hot_keys
    )


def exclude_by_id(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate `docs` by id and drop the ids in `excluded`, preserving all columns."""
    packed = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    return join_by_id(packed, excluded.select("doc_id"), "left_anti").select("row.*")


def uniform_hash(key: str) -> Column:
    """Hash the column `key` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 52)) / (1 << 52)


def oversampling_fraction(sample_size: int, n_rows: int) -> float:
    """Return a `uniform_hash` cutoff that selects somewhat more than `sample_size` of `n_rows`.

    Sampling applies this filter first so that the task that ranks the rows receives only a few.
    """
    return (1.25 * sample_size + 32) / n_rows


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    counts: Mapping[object, int],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample `doc_id`, `label` and full `text`, up to `max_rows` and `max_bytes` per label.

    `labels` assigns a `label` to some ids in `docs`, and `counts` holds its row count per label.
    Rows are selected by a hash of the id, so the sample does not depend on partitioning.
    """
    fractions = [
        (label, oversampling_fraction(max_rows, count))
        for label, count in counts.items()
    ]
    schema = labels.select("label", F.lit(1.0).alias("chance")).schema
    candidates = (
        labels.select("doc_id", "label", uniform_hash("doc_id").alias("lot"))
        .join(
            F.broadcast(docs.sparkSession.createDataFrame(fractions, schema)), "label"
        )
        .where("lot < chance")
    )
    window = Window.partitionBy("label").orderBy("lot", "doc_id")
    sampled = candidates.withColumn("place", F.row_number().over(window)).where(
        f"place <= {max_rows}"
    )
    n_bytes = F.octet_length("text")
    return (
        join_by_id(docs.select("doc_id", "text"), sampled, "inner")
        .withColumn("filled", F.sum(F.when(n_bytes <= max_bytes, n_bytes)).over(window))
        .where(F.greatest("filled", n_bytes) <= max_bytes)
        .select("doc_id", "label", "text")
    )
