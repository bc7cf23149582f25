"""Tests that token ids match the tokenizers library and round-trip through token files."""

import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from studyloom.llm.batches import map_batches
from studyloom.llm.plane_shards import ShardLayout, ShardReader, ShardWriter
from studyloom.llm.queries import END_ID, token_file_index, vocabulary_path
from studyloom.llm.token_files import read_token_files, write_token_files
from studyloom.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    plain_ids,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"aΣİe' \t\n\x0b\x1c\x85\xa0\u0301 .1😀\0",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(vocabulary_path().read_text(encoding="utf-8"), END_ID)


def serialize_shard(ids, layout):
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, layout)
    writer.add(np.array([5]), np.array([len(ids)]), ids)
    writer.finish()
    return stream.getvalue().to_pybytes()


@settings(database=None, deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.encode(pa.array(["skip", *texts])[1:]).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_case_and_punctuation_variants_match_reference_tokenizer(encoder):
    letters = [
        *map(chr, range(0x21, 0x180)),
        "J\u030c",
        "\u212a",
        "Σ",
        "\u1100\u1161",
        "'S",
    ]
    variants = product(
        ["", "Th", "İ", "<|ENDOFTEXT|"], letters, ["", ".", ",", "?!", ".e", "'s"]
    )
    texts = list(map("".join, variants))
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(plain_ids, texts))


@pytest.mark.parametrize(
    "change", ["keeps case", "parts accents", "keeps marks", "adds a word"]
)
def test_skips_fast_paths_unsupported_by_tokenizer(change):
    tokenizer = Tokenizer.from_file(str(vocabulary_path()))
    if change == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    elif change == "parts accents":
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.NFD(), normalizers.Lowercase()]
        )
    elif change == "keeps marks":
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    else:
        tokenizer.add_special_tokens(["zyx"])
    text = "Zyx, abzyxo. Voilà: the señora's Words!"
    ids = Encoder(tokenizer.to_str(), 9).encode(pa.array([text]))[0].as_py()
    assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text).ids, 9]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = vocabulary_path().with_name("byte_bpe_50k.json")
    text = "two  spaces\nand a line"
    ids = (
        Encoder(path.read_text(encoding="utf-8"), 9).encode(pa.array([text]))[0].as_py()
    )
    assert np.frombuffer(ids, "<u4").tolist() == [
        *Tokenizer.from_file(str(path)).encode(text).ids,
        9,
    ]


@settings(database=None, deadline=None)
@given(
    ids=st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=80),
    layout=st.builds(ShardLayout, st.integers(1, 20), st.sampled_from([1, 8])),
    data=st.data(),
)
def test_shard_reader_reads_arbitrary_ranges(ids, layout, data):
    ids = np.array(ids, "<u4")
    start = data.draw(st.integers(0, len(ids)))
    length = data.draw(st.integers(0, len(ids) - start))
    reader = ShardReader(pa.BufferReader(serialize_shard(ids, layout)))
    assert reader.read(start, length) == ids[start : start + length].tobytes()


def test_unused_bit_planes_take_no_space_and_corruption_is_detected():
    ids = np.random.default_rng(0).integers(0, 1 << 10, 80_000, np.uint32)
    content = serialize_shard(ids, ShardLayout(plane_bits=1))
    assert len(content) < 1.01 * len(ids) * 10 / 8
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(content[:-1]))
    # Flip one bit to simulate corruption.
    corrupted = content[:100] + bytes([content[100] ^ 1]) + content[101:]
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(corrupted)).read(0, 1)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_documents_round_trip_across_shards(
    spark, tmp_path, tight_limits, plane_bits
):
    texts = {doc_id: generate_text(doc_id, 30) for doc_id in range(40, -40, -3)} | {
        0: generate_text(0, 50_000)
    }
    docs_df = create_documents_df(spark, texts, odd=True)
    output_dir = str(tmp_path)
    manifest_df = write_token_files(
        docs_df, output_dir, vocabulary_path(), END_ID, ShardLayout(1001, plane_bits)
    )
    assert manifest_df.count() > 1
    ids_by_doc = {
        doc_id: plain_ids(text)
        for doc_id, text in sorted((texts | EDGE_CASE_TEXTS).items())
    }
    lengths = [len(ids) // 4 for ids in ids_by_doc.values()]
    expected = list(
        zip(
            ids_by_doc,
            accumulate([0, *lengths]),
            lengths,
            ids_by_doc.values(),
            strict=False,
        )
    )
    (tmp_path / "shards" / "left-by-a-failed-attempt.planes").write_bytes(
        b"half a shard"
    )
    assert sorted(map(tuple, read_token_files(spark, output_dir).collect())) == expected
    rows_in_range = sorted(
        map(tuple, read_token_files(spark, output_dir, -5, 20).collect())
    )
    assert rows_in_range == [row for row in expected if -5 <= row[0] <= 20]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, vocabulary_path(), END_ID)


def test_task_retries_are_idempotent(spark, tmp_path, monkeypatch):
    def flaky_map_batches(df, func, schema):
        def process_and_fail_once(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

        return map_batches(df, process_and_fail_once, schema)

    monkeypatch.setattr("studyloom.llm.token_files.map_batches", flaky_map_batches)
    texts = {doc_id: generate_text(doc_id, 30) for doc_id in range(20)}
    write_token_files(
        create_documents_df(spark, texts), str(tmp_path), vocabulary_path(), END_ID
    )
    rows = sorted(read_token_files(spark, str(tmp_path)).collect())
    assert [row.ids for row in rows] == list(map(plain_ids, texts.values()))


def test_uncached_words_encode_correctly_when_one_splits_into_pieces():
    texts = [
        generate_text(1, 2000),
        "İstanbul été 東京 don't x2 \xa0 ",
        generate_text(2, 2000),
    ]
    encoder = Encoder(vocabulary_path().read_text(encoding="utf-8"), END_ID)
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(plain_ids, texts))


def test_empty_input_writes_no_shards(spark, tmp_path):
    manifest_df = write_token_files(
        create_documents_df(spark, {}), str(tmp_path), vocabulary_path(), END_ID
    )
    assert manifest_df.count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_corpus_index_matches_reference_tokenizer(
    spark, sample_dir, sample_texts
):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = plain_ids(text)
        expected.append((doc_id, offset, len(ids) // 4, zlib.crc32(ids)))
        offset += len(ids) // 4
    assert sorted(map(tuple, token_file_index(spark, sample_dir).collect())) == expected
