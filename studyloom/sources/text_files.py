"""Read any number of text files, of any size, into numbered lines.

Small files are distributed to tasks as rows, read whole and split into lines. Only large files use
Spark's text source, which inspects every input path on the driver.

The text source provides each line's file, its split and an ID that increases within the split. A
running total over a file's splits converts the IDs to line numbers, so no task needs a whole file.
The first pass counts lines and stores one row per split. The second assigns line numbers on read.

Searches do not need line numbers, so they can scan files in one pass or read only the first lines.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.runtime import settings, storage
from studyloom.runtime.joins import Measured, lookup, measure, union_by_name
from studyloom.runtime.lineage import new_temp_path, pin_as_table
from studyloom.runtime.skew import key_weights, repartition_for_parallelism

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_SPLIT_KEY = ["uri", "split_start"]
_UNLISTED_FILE_MESSAGE = "was read, but is not among the files as they were listed."
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# Maximum size for a whole-file read, further capped by the session's split size.
_WHOLE_FILE_BYTES = 4 << 20

# Target bytes per task for whole-file reads, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 64 << 20
_OPENING_BYTES = 4 << 10

# Used to estimate line counts from file sizes, to detect hot keys without a counting pass.
_TYPICAL_LINE_BYTES = 64

# Spark skips names that start with an underscore or a dot, treats brackets as glob patterns and
# fails on colons. Handling of non-ASCII characters depends on each executor's locale.
_READABLE_PATH_PATTERN = (
    r"\A\w+:(?://[^/]*)?[\w /.,&%=+()@~-]*/(?![_.])[\w .,&%=+()@~-]+\z"
)


def read_lines(
    files: DataFrame, *, windows_text: bool = False, files_per_scan: int = 100_000
) -> DataFrame:
    """Materialize each DataFrame from `scan_lines` as a table and return their union."""
    scans = scan_lines(files, windows_text=windows_text, files_per_scan=files_per_scan)
    return union_by_name(*map(pin_as_table, scans))


def scan_lines(
    files: DataFrame, *, windows_text: bool = False, files_per_scan: int = 100_000
) -> Iterator[DataFrame]:
    """Yield DataFrames with `line_no` and `line` for every line of `files`.

    `files` must have `path` and `size_bytes`; its other columns are passed through. Lines are split
    on newlines only, and text is preserved except that invalid UTF-8 becomes U+FFFD. `windows_text`
    strips the carriage return before a newline and the file's byte order mark (BOM).

    The first scan covers all small files, and each later scan up to `files_per_scan` large files.
    Consume each scan before requesting the next. A file modified mid-scan raises an error.
    """
    spark = files.sparkSession
    passthrough_cols = files.drop("path", "size_bytes").columns
    small_files, files = _split_files_by_size(files)
    lines = _read_whole_files(_with_versions(small_files), drop_mark=windows_text)
    line = _strip_carriage_return(F.col("line")) if windows_text else F.col("line")
    yield lines.select(*passthrough_cols, "line_no", line.alias("line"))
    for paths in _batch_paths(files.frame, files_per_scan):
        with _fixed_split_size(spark):
            lines = _with_line_numbers(
                _scan_text(spark, paths), files.frame, windows_text
            )
            yield lines.select(*passthrough_cols, "line_no", "line")


def skim_lines(
    files: DataFrame, *, files_per_scan: int = 100_000
) -> Iterator[DataFrame]:
    """Scan like `scan_lines`, but in a single pass, with a null `line_no` and BOMs stripped."""
    spark = files.sparkSession
    passthrough_cols = files.drop("path", "size_bytes").columns
    small_files, files = _split_files_by_size(files)
    null_line_no = F.lit(None).cast("long").alias("line_no")
    yield _read_whole_files(small_files, drop_mark=True).select(
        *passthrough_cols, null_line_no, "line"
    )
    if not files.n_rows:
        return
    # These are the only characters in a readable path that the text source percent-encodes.
    encoded_path = F.expr("replace(replace(path, '%', '%25'), ' ', '%20')")
    listed_files = measure(
        files.frame.select(
            *passthrough_cols,
            "size_bytes",
            _normalize_hostless_uri(encoded_path).alias("uri"),
        )
    )

    def estimate_weights() -> DataFrame:
        n_lines = F.expr(f"size_bytes div {_TYPICAL_LINE_BYTES} + 1")
        return key_weights(
            listed_files.frame.withColumn("n_lines", n_lines), ["uri"], "n_lines"
        )

    unlisted_file_error = F.raise_error(
        F.concat("uri", F.lit(f" {_UNLISTED_FILE_MESSAGE}"))
    )
    line = F.when(F.isnull("size_bytes"), unlisted_file_error).otherwise(
        F.make_valid_utf8("value")
    )
    for paths in _batch_paths(files.frame, files_per_scan):
        lines = _scan_text(spark, paths).select(
            _normalize_hostless_uri(F.col("uri")).alias("uri"), "line_id", "value"
        )
        joined = lookup(
            lines,
            listed_files,
            ["uri"],
            spread_by=["line_id"],
            how="left",
            weights=estimate_weights,
        )
        yield joined.select(*passthrough_cols, null_line_no, line.alias("line"))


def read_first_lines(files: DataFrame, n_lines: Column) -> DataFrame:
    """Read only the first `n_lines` of each file, adding `line_no` and `line` to `files`."""
    first_lines = storage.first_lines

    def read(file: storage.Row) -> Iterator[storage.Row]:
        for line_no, line in enumerate(first_lines(file["path"], file["n_wanted"]), 1):
            yield {"line_no": line_no, "line": line}

    files_to_read = repartition_for_parallelism(
        files.where("size_bytes > 0").withColumn("n_wanted", n_lines), "path"
    )
    return storage.flat_map_rows(
        files_to_read, read, "line_no bigint, line string"
    ).drop("n_wanted")


def get_bytes_per_read(spark: SparkSession) -> int:
    """Return the maximum number of bytes to read from a file at once."""
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    return min(
        _WHOLE_FILE_BYTES,
        parse_byte_size(spark.conf.get("spark.sql.files.maxPartitionBytes")),
    )


def repartition_reads(
    reads: DataFrame, n_bytes: Column, *partition_cols: str
) -> DataFrame:
    """Repartition rows that each represent a read of `n_bytes`, targeting a fixed size per task."""
    measured = measure(reads, work=F.sum(n_bytes + _OPENING_BYTES))
    n_partitions = (measured.metrics["work"] or 0) // _TASK_BYTES
    return measured.frame.repartition(
        max(settings.get_parallelism(reads.sparkSession), n_partitions), *partition_cols
    )


def _split_files_by_size(files: DataFrame) -> tuple[DataFrame, Measured]:
    """Return small files to read whole and large files for the text source, omitting empty ones."""
    size = F.col("size_bytes")
    limit = get_bytes_per_read(files.sparkSession)
    return files.where(size.between(1, limit)), _stage_unreadable_files(
        files.where(size > limit)
    )


def _with_versions(files: DataFrame) -> DataFrame:
    version_of = storage.version_of
    return storage.flat_map_rows(
        files,
        lambda file: [{"file_version": version_of(file["path"])}],
        "file_version string",
    )


def _read_whole_files(files: DataFrame, *, drop_mark: bool) -> DataFrame:
    """Read small `files` into `line_no` and `line` rows without collecting paths to the driver."""
    read_whole = storage.read_whole
    bom = _BYTE_ORDER_MARK.encode() if drop_mark else b""

    def read(file: storage.Row) -> Iterator[storage.Row]:
        if data := read_whole(file["path"], file.get("file_version")).removeprefix(bom):
            yield {"content": data.removesuffix(b"\n")}

    repartitioned = repartition_reads(files, F.col("size_bytes"), "path")
    lines = F.split(F.make_valid_utf8(F.col("content").cast("string")), "\n")
    exploded = storage.flat_map_rows(repartitioned, read, "content binary").select(
        *files.columns, F.posexplode(lines).alias("line_no", "line")
    )
    return exploded.withColumn("line_no", F.col("line_no").cast("long") + 1)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _batch_paths(files: DataFrame, batch_size: int) -> Iterator[list[str]]:
    paths = (row.path for row in files.select("path").distinct().toLocalIterator())
    while batch := list(islice(paths, batch_size)):
        yield batch


@contextmanager
def _fixed_split_size(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across passes, even if executors are added or removed."""
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is not None:
        yield
        return
    parallelism = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    spark.conf.set(
        _MIN_PARTITIONS_CONF, parallelism or spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_CONF)


def _scan_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_id"),
        "value",
    )


def _with_line_numbers(
    lines: DataFrame, files: DataFrame, windows_text: bool
) -> DataFrame:
    splits = _split_offsets(lines).join(
        files.withColumn("path", _normalize_uri(F.col("path"))), "path", "left"
    )
    splits = measure(
        splits.drop("path"), stray=F.min(F.when(F.isnull("size_bytes"), F.col("uri")))
    )
    if unlisted_uri := splits.metrics["stray"]:
        raise ValueError(f"{unlisted_uri} {_UNLISTED_FILE_MESSAGE}")

    def compute_weights() -> DataFrame:
        return key_weights(splits.frame, _SPLIT_KEY, "n_lines")

    line_no = F.col("line_id") + F.col("to_line_no")
    line = F.make_valid_utf8("value")
    if windows_text:
        line = _strip_carriage_return(line)
    else:
        # The text source strips the BOM. Restore it if the file is larger than its lines combined.
        had_bom = (line_no == 1) & (F.col("size_bytes") > F.col("bytes_read"))
        line = F.when(had_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    is_in_counted_range = (F.col("last_id") - F.col("line_id")).between(
        0, F.col("n_lines") - 1
    )
    file_changed_error = F.raise_error(
        F.concat("uri", F.lit(" has changed since its lines were counted."))
    )
    joined = lookup(
        lines,
        splits,
        _SPLIT_KEY,
        spread_by=["line_id"],
        how="left",
        weights=compute_weights,
    )
    line_no = F.when(is_in_counted_range, line_no).otherwise(file_changed_error)
    return joined.withColumns({"line": line, "line_no": line_no})


def _stage_unreadable_files(files: DataFrame) -> Measured:
    """Replace each path Spark cannot read with that of a copy in a shared staging directory."""
    is_readable = F.col("path").rlike(_READABLE_PATH_PATTERN)
    files = measure(files, n_awkward=F.count_if(~is_readable))
    if not files.metrics["n_awkward"]:
        return files
    staging_dir = new_temp_path(files.frame.sparkSession)
    copy = storage.copy

    def stage_file(file: storage.Row) -> Iterator[storage.Row]:
        target = f"{staging_dir}/{uuid.uuid4().hex}"
        copy(file["path"], target)
        yield {"copy": target}

    staged_files = storage.flat_map_rows(
        repartition_for_parallelism(files.frame.where(~is_readable), "path"),
        stage_file,
        "copy string",
    )
    staged_files = staged_files.withColumn("path", F.col("copy")).drop("copy")
    return measure(files.frame.where(is_readable).unionByName(staged_files))


def _normalize_hostless_uri(uri: Column) -> Column:
    """Normalize a URI that has no host. Cheap enough to apply to every line."""
    return F.replace(uri, F.lit(":///"), F.lit(":/"))


def _normalize_uri(uri: Column) -> Column:
    return F.regexp_replace(uri, r"\A(\w+):/+", "$1:/")


def _split_offsets(lines: DataFrame) -> DataFrame:
    """Return each split's line ID to line number offset, with its file's `path` and `bytes_read`."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("n_lines"),
        F.max("line_id").alias("last_id"),
        F.sum(F.octet_length("value") + 1).alias("n_bytes"),
    )
    file_window = Window.partitionBy("uri")
    last_line_no = F.sum("n_lines").over(file_window.orderBy("split_start"))
    return splits.select(
        *_SPLIT_KEY,
        "n_lines",
        "last_id",
        _normalize_uri(F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))).alias(
            "path"
        ),
        F.sum("n_bytes").over(file_window).alias("bytes_read"),
        (last_line_no - F.col("last_id")).alias("to_line_no"),
    )
