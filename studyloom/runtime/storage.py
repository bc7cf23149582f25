"""File system operations that Spark's readers and writers lack: listing, naming and moving files.

Spark assigns directories or line ranges to tasks, and the tasks call these functions to process
them. Paths are URIs on any file system that Arrow supports.
"""

import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import groupby
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 4 << 20
_CHUNK_BYTES = 1 << 20
_HEAD_BYTES = 16 << 10

# Part file metadata. Each entry in `stretches` is a chunk of lines whose last newline is at `end`.
PART_FILE_SCHEMA = (
    "piece string, size_bytes bigint, n_lines bigint, "
    "stretches array<struct<start: bigint, first_line: bigint, end: bigint>>"
)

# File systems with atomic directory renames. Object stores copy file by file instead.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs")

Row = dict[str, Any]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, resolved the same way Spark would resolve it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def validate_publish_path(spark: SparkSession, path: str) -> str:
    """Return the qualified path, or raise `ValueError` if its file system lacks atomic renames."""
    scheme = spark._jvm.org.apache.hadoop.fs.Path(str(path)).toUri().getScheme()
    if (
        scheme or qualify_path(spark, path).partition(":")[0]
    ) not in _ATOMIC_RENAME_SCHEMES:
        raise ValueError(
            f"{path} cannot rename folders atomically; use HDFS or a shared mount."
        )
    return qualify_path(spark, path)


def is_mounted(uri: str) -> bool:
    """Return whether `uri` is on a mounted file system, which supports random-access writes."""
    return uri.startswith("file:")


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve `uri` to an Arrow file system and a path within it."""
    if is_mounted(uri):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, rest = uri.partition("://")
    authority, _, path = rest.partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"


def exists(uri: str) -> bool:
    """Return whether a file or directory exists at `uri`."""
    file_system, path = locate(uri)
    return file_system.get_file_info(path).type != fs.FileType.NotFound


def make_folder(uri: str) -> None:
    """Create a directory and any missing parents."""
    file_system, path = locate(uri)
    file_system.create_dir(path)


def move(source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent directories."""
    (file_system, source_path), target_path = locate(source), locate(target)[1]
    # The existence check is lock-free, whereas mkdir blocks other operations in the same parent.
    if not exists(posixpath.dirname(target)):
        file_system.create_dir(posixpath.dirname(target_path))
    file_system.move(source_path, target_path)


def copy(source: str, target: str) -> None:
    """Copy a file, creating the target's parent directories."""
    (source_fs, source_path), (target_fs, target_path) = locate(source), locate(target)
    target_fs.create_dir(posixpath.dirname(target_path))
    fs.copy_files(source_path, target_path, source_fs, target_fs)


def list_folder_names(uri: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `uri`; empty if it is missing."""
    file_system, path = locate(uri)
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    )


def list_files_recursive(uri: str) -> Iterator[Row]:
    """Yield metadata for the file at `uri` or every file under it; nothing if it is missing."""
    prefix, uri_path = re.fullmatch(r"(?s)(\w+:(?://[^/]*)?)(.*)", uri).groups()
    uri = prefix + posixpath.normpath(uri_path)
    file_system, path = locate(uri)
    root_info = file_system.get_file_info(path)
    if root_info.is_file:
        files = [(uri, root_info.base_name, root_info)]
    else:
        entries = file_system.get_file_info(fs.FileSelector(path, True, recursive=True))
        named_entries = (
            (posixpath.relpath(info.path, path), info)
            for info in entries
            if info.is_file
        )
        files = [(f"{uri}/{name}", name, info) for name, info in named_entries]
    for file_uri, name, entry in files:
        yield {
            "path": file_uri,
            "file_name": name,
            "size_bytes": entry.size,
            "mtime": entry.mtime,
        }


def get_folder_size(uri: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    return sum(file["size_bytes"] for file in list_files_recursive(uri))


class Workspace:
    """A uniquely named temporary directory for a single run, deleted on context exit."""

    def __init__(self, parent: str):
        self.name = uuid.uuid4().hex
        self.uri = f"{parent}/{self.name}"
        make_folder(self.uri)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        file_system, path = locate(self.uri)
        # A failed job's tasks may still be writing here; a cleanup error must not mask its failure.
        with suppress(OSError):
            file_system.delete_dir(path)


def _group_text_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Row, bytes]]:
    """Group consecutive rows by all columns but `text`; yield each key and its joined text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        file_keys = batch.drop_columns("text")
        run_ends = (
            pc.run_end_encode(column).run_ends.to_pylist()
            for column in file_keys.columns
        )
        ends = sorted(set().union(*run_ends))
        texts = pa.ListArray.from_arrays([0, *ends], batch["text"].cast(pa.binary()))
        run_keys = file_keys.take([0, *ends[:-1]])
        yield from zip(
            run_keys.to_pylist(), pc.binary_join(texts, b"").to_pylist(), strict=True
        )


def write_part_file(blocks: Iterable[bytes], uri: str) -> Row:
    """Write `blocks` to a part file and return its metadata as a `PART_FILE_SCHEMA` row."""
    file_system, path = locate(uri)
    size = 0
    n_lines = 0
    line_ranges = [{"start": 0, "first_line": 0, "end": 0}]
    chunks = (
        b[i : i + _CHUNK_BYTES] for b in blocks for i in range(0, len(b), _CHUNK_BYTES)
    )
    with file_system.open_output_stream(path) as stream:
        for chunk in chunks:
            stream.write(chunk)
            if (newline := chunk.rfind(b"\n")) >= 0:
                if size + newline - line_ranges[-1]["start"] > _CHUNK_BYTES and n_lines:
                    line_ranges.append(
                        {"start": line_ranges[-1]["end"] + 1, "first_line": n_lines}
                    )
                line_ranges[-1]["end"] = size + newline
            size, n_lines = size + len(chunk), n_lines + chunk.count(b"\n")
    line_ranges = line_ranges if n_lines else []
    return {
        "piece": uri,
        "size_bytes": size,
        "n_lines": n_lines,
        "stretches": line_ranges,
    }


def write_part_files(
    batches: Iterable[pa.RecordBatch], output_dir: str
) -> Iterator[Row]:
    """Write a task's sorted `text` as one part file per output file, and yield their metadata.

    Each task attempt writes to a unique directory, so a failed attempt cannot corrupt the output.
    """
    output_dir = f"{output_dir}/{uuid.uuid4().hex}"
    make_folder(output_dir)
    for part_no, (file_key, runs) in enumerate(
        groupby(_group_text_runs(batches), key=lambda run: run[0])
    ):
        yield file_key | write_part_file(
            (data for _, data in runs), f"{output_dir}/{part_no}"
        )


def read_blocks(uri: str, expected_size: int, start: int, end: int) -> Iterator[bytes]:
    """Yield bytes `[start, end)` in blocks. Raise `OSError` if the file size has changed."""
    file_system, path = locate(uri)
    with file_system.open_input_file(path) as stream:
        if stream.size() != expected_size:
            raise OSError(
                f"{uri} has changed: it has {stream.size()} bytes instead of {expected_size}."
            )
        for offset in range(start, end, _BUFFER_BYTES):
            yield stream.read_at(min(_BUFFER_BYTES, end - offset), offset)


def read_byte_range(uri: str, expected_size: int, start: int, end: int) -> bytes:
    """Return the output of `read_blocks` as a single bytes object."""
    return b"".join(read_blocks(uri, expected_size, start, end))


def _find_line_start(stream: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first position at or after `offset` that follows a newline, capped at `limit`."""
    for pos in range(offset - 1, limit - 1, _HEAD_BYTES):
        if (
            newline := stream.read_at(min(_HEAD_BYTES, limit - 1 - pos), pos).find(
                b"\n"
            )
        ) >= 0:
            return pos + newline + 1
    return limit


def read_whole_lines(
    uri: str, expected_size: int, start: int, end: int, n_header_lines: int
) -> bytes:
    """Read the complete lines that start within bytes `[start, end)`.

    The first `n_header_lines` lines are all treated as starting at offset 0. The file size must
    still match `expected_size`.
    """
    file_system, path = locate(uri)
    if start or end < expected_size:
        with file_system.open_input_file(path) as stream:
            header_end, end = 0, min(end, expected_size)
            if start and (start := _find_line_start(stream, start, end)) == end:
                return b""
            for _ in range(n_header_lines):
                header_end = _find_line_start(stream, header_end + 1, expected_size)
            start = start and max(start, header_end)
            end = max(_find_line_start(stream, end, expected_size), header_end)
    return read_byte_range(uri, expected_size, start, min(end, expected_size))


def version_of(uri: str) -> str:
    """Return a fingerprint of the file's size and modification time, for change detection."""
    file_system, path = locate(uri)
    entry = file_system.get_file_info(path)
    return f"{entry.size}@{entry.mtime_ns}"


def read_whole(uri: str, version: str | None = None) -> bytes:
    """Read a small file in full. If `version` is given, it must still match `version_of(uri)`."""
    file_system, path = locate(uri)
    with file_system.open_input_file(path) as stream:
        data = stream.read()
    if version is not None and version_of(uri) != version:
        raise OSError(f"{uri} has changed since its scan began.")
    return data


def first_lines(uri: str, n_lines: int) -> list[str]:
    """Return up to the first `n_lines` lines of a file, reading only the blocks needed."""
    file_system, path = locate(uri)
    head, n_newlines = bytearray(), 0
    with file_system.open_input_file(path) as stream:
        while n_newlines < n_lines and (block := stream.read(_HEAD_BYTES)):
            head += block
            n_newlines += block.count(b"\n")
    lines = head.removesuffix(b"\n").split(b"\n", n_lines)[:n_lines] if head else []
    return [line.decode(errors="replace") for line in lines]


def _open_at(uri: str, offset: int, size: int) -> BinaryIO | pa.NativeFile:
    file_system, path = locate(uri)
    file_system.create_dir(posixpath.dirname(path))
    if not is_mounted(uri):
        return file_system.open_output_stream(path, compression=None)
    stream = os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    stream.seek(offset)
    # A byte-range lock keeps caches coherent when network clients write to adjacent ranges.
    os.lockf(stream.fileno(), os.F_LOCK, max(size, 1))
    return stream


def copy_part_files(
    part_uris: Sequence[str], target: str, offset: int, size: int
) -> None:
    """Concatenate part files into `target`, starting at `offset`. The write is idempotent."""
    with _open_at(target, offset, size) as stream:
        for part_uri in part_uris:
            file_system, path = locate(part_uri)
            with file_system.open_input_stream(path) as source:
                while block := source.read(_BUFFER_BYTES):
                    stream.write(block)


def move_idempotent(source: str, target: str) -> None:
    """Rename `source` to `target`, unless a previous or concurrent task attempt already did."""
    try:
        move(source, target)
    except FileNotFoundError:
        if not exists(target):
            raise


def finalize_swap(backup: str, target: str, trash: str) -> None:
    """Move `backup` to `trash` if `target` exists; otherwise roll back by restoring it."""
    if exists(backup):
        move_idempotent(backup, trash if exists(target) else target)


def swap_into_place(staging: str, target: str, backup: str, trash: str) -> None:
    """Replace `target` with `staging`. If interrupted, retry or call `finalize_swap` to recover."""
    try:
        if exists(staging):
            if exists(target):
                move_idempotent(target, backup)
            move_idempotent(staging, target)
    finally:
        finalize_swap(backup, target, trash)


def _to_record_batches(
    rows: Iterable[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )
        if size >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_partitions(
    frame: DataFrame,
    work: Callable[[Iterable[pa.RecordBatch]], Iterable[Row]],
    schema: StructType,
) -> DataFrame:
    """Apply `work` to each partition and return the resulting rows as a DataFrame."""
    arrow_schema = to_arrow_schema(schema)
    return frame.mapInArrow(
        lambda batches: _to_record_batches(work(batches), arrow_schema), schema
    )


def flat_map_rows(
    frame: DataFrame, work: Callable[[Row], Iterable[Row]], result_ddl: str
) -> DataFrame:
    """Flat-map `work` over rows that each represent a directory or a file.

    Each output row is the input row plus the columns declared in the DDL string `result_ddl`.
    """

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from (row | result for result in work(row))

    return map_partitions(
        frame,
        process_partition,
        StructType([*frame.schema, *StructType.fromDDL(result_ddl)]),
    )
