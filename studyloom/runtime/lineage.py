"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studyloom.runtime.settings import is_single_machine
from studyloom.runtime.storage import validate_publish_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Names of the tables materialized in the innermost `Scratch` scope.
_PINNED: ContextVar[list[str] | None] = ContextVar("pinned", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if folder is None:
            if not is_single_machine(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="studyloom-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return the job's output folder, by default a new one. Unsupported storage is rejected."""
    return validate_publish_path(spark, out or new_temp_path(spark))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that Catalyst recognizes as empty and prunes from plans."""
    return spark.createDataFrame([], schema).limit(0)


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly materialize `frame` as a reliable checkpoint, or as Parquet in a `Scratch` scope."""
    if _PINNED.get() is not None:
        return pin_as_table(frame)
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def pin_as_table(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet: more overhead than `pin`, better for large or reused results.

    Parquet is compressed and columnar. It also has accurate size statistics, whereas a checkpoint
    inherits its plan's estimate, which iterative joins inflate until query planning stalls.
    """
    spark = frame.sparkSession
    name = f"table-{uuid.uuid4().hex}"
    path = f"{get_shared_folder(spark)}/{name}"
    frame.write.parquet(path)
    if (pinned_names := _PINNED.get()) is not None:
        pinned_names.append(name)
    return spark.read.schema(frame.schema).parquet(path)


class Scratch:
    """Context manager that tracks intermediate tables so they can be deleted once superseded.

    Only tables created in this scope are tracked, so inputs and unrelated tables are never deleted.
    On exit, the remaining tables are transferred to the enclosing scope, if any.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._names = spark, []

    def __enter__(self) -> "Scratch":
        self._outer = _PINNED.set(self._names)
        return self

    def __exit__(self, *_: object) -> None:
        _PINNED.reset(self._outer)
        if (outer_names := _PINNED.get()) is not None:
            outer_names.extend(self._names)

    def keep_only(self, *frames: DataFrame) -> None:
        """Delete this scope's tables, except those that `frames` read from."""
        referenced = {
            file.split("/")[-2] for frame in frames for file in frame.inputFiles()
        }
        spark = self._spark
        for name in set(self._names) - referenced:
            path = spark._jvm.org.apache.hadoop.fs.Path(
                f"{get_shared_folder(spark)}/{name}"
            )
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            self._names.remove(name)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files when a query ends, not at the next garbage collection.

    Intended for steps that materialize their result, so the shuffle files are never read again.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)
