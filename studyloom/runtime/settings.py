"""Size limits, read from the session config so they can be tuned per cluster with `--conf`."""

import re

from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.studyloom.broadcastBytes"
TASK_ROWS_CONF = "spark.studyloom.taskRows"
PARTITION_ROWS_CONF = "spark.studyloom.shareRows"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, in bytes, or -1 if broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 << 20)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Keys above this limit are split."""
    return int(spark.conf.get(TASK_ROWS_CONF, "200000"))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost is not reflected in its input size.

    A cluster may not have all its executors yet, so its shuffle partition count is a lower bound.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_cores
        if is_single_machine(spark)
        else max(n_cores, get_shuffle_partitions(spark))
    )


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for sorting or grouping `n_rows` with bounded rows per task."""
    return max(
        get_parallelism(spark),
        -(-n_rows // int(spark.conf.get(PARTITION_ROWS_CONF, "250000"))),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
