"""Read and write a corpus as binary token ID files in document order.

Each task encodes a range of documents into a shard of compressed planes (see `plane_shards`). The
`manifest` Parquet table lists the shards and their corpus offsets. It is written last and includes
only files from successful task attempts, so losing an executor leaves at most an orphaned file.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm import tokens
from studyloom.llm.batches import Batches, Columns, map_batches, stretches, text_batches
from studyloom.llm.documents import select_texts
from studyloom.llm.plane_shards import ShardLayout, ShardReader, ShardWriter
from studyloom.llm.ranges import with_exclusive_prefix_sum
from studyloom.runtime import storage
from studyloom.runtime.lineage import pin_as_table

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_BATCH = 1 << 20
_DOC_ID_LIMITS = np.iinfo(np.int64)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    layout: ShardLayout | None = None,
) -> DataFrame:
    """Write each full text's token IDs followed by `end_id`, in ascending `doc_id` order.

    Returns the manifest. Null or empty text produces only `end_id`, long text spans multiple chunks,
    and empty input produces an empty manifest. Raises `FileExistsError` if a manifest already exists.
    Null document IDs and extra columns are ignored, and rows are deduplicated by ID.
    """
    spark = docs.sparkSession
    output_dir = storage.qualify_path(spark, output_dir)
    if storage.exists(f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files.")
    storage.make_folder(f"{output_dir}/shards")
    encoder_bc = tokens.broadcast_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        return _write_shard(
            batches, output_dir, encoder_bc.value, layout or ShardLayout()
        )

    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    shards = pin_as_table(map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA))
    manifest = with_exclusive_prefix_sum(
        shards, ["first_doc_id"], F.col("n_tokens"), "start"
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession,
    path: str,
    first_id: int = _DOC_ID_LIMITS.min,
    last_id: int = _DOC_ID_LIMITS.max,
) -> DataFrame:
    """Read documents `first_id` to `last_id` inclusive, decoding only the chunks containing them.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens`, and `ids` as
    little-endian unsigned 32-bit integers. A corrupt file raises an error.
    """
    path = storage.qualify_path(spark, path)
    shards = spark.read.parquet(f"{path}/manifest")
    shards = shards.where(
        (F.col("last_doc_id") >= first_id) & (F.col("first_doc_id") <= last_id)
    )

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{path}/{shard['file']}", shard["start"], first_id, last_id
            )

    return map_batches(
        shards.repartitionByRange(max(1, shards.count()), "start"),
        read_partition,
        _DOCUMENTS_SCHEMA,
    )


def _write_shard(
    batches: Batches, output_dir: str, encoder: tokens.Encoder, layout: ShardLayout
) -> Iterator[Columns]:
    batches = text_batches(batches, tokens.BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    shard_name = (
        f"shards/{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.planes"
    )
    file_system, path = storage.locate(f"{output_dir}/{shard_name}")
    with file_system.open_output_stream(path) as stream:
        writer = ShardWriter(stream, layout)
        for batch in chain([first_batch], batches):
            ids = encoder.encode(batch["text"])
            lengths = pc.binary_length(ids).to_numpy() // tokens.ID_TYPE.itemsize
            flat_ids = np.frombuffer(b"".join(ids.to_pylist()), tokens.ID_TYPE)
            writer.add(batch["doc_id"].to_numpy(), lengths, flat_ids)
        doc_ids, lengths = writer.finish().T
    yield [shard_name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [lengths.sum()]


def _read_shard(
    uri: str, shard_offset: int, first_id: int, last_id: int
) -> Iterator[Columns]:
    file_system, path = storage.locate(uri)
    with file_system.open_input_file(path) as file:
        reader = ShardReader(file)
        doc_indices = np.flatnonzero(
            (reader.doc_ids >= first_id) & (reader.doc_ids <= last_id)
        )
        for batch_slice in stretches(reader.lengths[doc_indices], _IDS_PER_BATCH):
            starts, lengths = (
                reader.starts[doc_indices[batch_slice]],
                reader.lengths[doc_indices[batch_slice]],
            )
            ids = list(map(reader.read, starts.tolist(), lengths.tolist()))
            yield reader.doc_ids[
                doc_indices[batch_slice]
            ], shard_offset + starts, lengths, ids
