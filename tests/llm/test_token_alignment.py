"""Test token alignment against a byte-level reference built from each library's full-text encoding."""

import hashlib
import json
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from studyloom.llm import queries
from studyloom.llm.token_alignment import (
    align_tokens,
    count_links,
    parse_groups,
    score_links,
    find_shared_boundaries,
)
from studyloom.llm.tokenizer_pair import TokenizerPair
from studyloom.runtime.lineage import pin_as_table
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

VOCABULARY_PATHS = [
    str(queries.vocabulary_path(name=name)) for name in queries.ALIGNED_VOCABULARIES
]

# Synthetic edge cases that the two tokenizers handle differently.
AWKWARD = [
    " ",
    "a ",
    "  two  spaces   and\n\n lines \r\n\t end  ",
    "it's don't 'll <|endoftext|> <s> </s> <unk> <0x41>",
    "日本語の テキスト　と 😀👍🏽 ﬁ é́ \x00\x7f\x85 x\xa0   y",
    "a mark \N{LOWER ONE EIGHTH BLOCK} that reads as a space",
    "1234567890" * 30,
    "x" + "=" * 5000,
    generate_text(1, 60_000),
]


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(VOCABULARY_PATHS[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=VOCABULARY_PATHS[1])


def plain_ids(text):
    """Return both tokenizers' IDs for the full text.

    The lists are empty if the text contains the SentencePiece space marker, the only character
    that does not round-trip.
    """
    if not text or "\N{LOWER ONE EIGHTH BLOCK}" in text:
        return [], []
    byte_tokenizer, sp_tokenizer = libraries()
    return byte_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, sp_tokenizer.encode(text)


def reference_alignment(text):
    """Compute alignment groups and links by mapping each byte to its token in both encodings."""
    (a_ids, b_ids), (byte_tokenizer, sp_tokenizer) = plain_ids(text), libraries()
    piece_bytes = (
        re.sub("^<0x..>$|▁", " ", sp_tokenizer.id_to_piece(n)).encode() for n in b_ids
    )
    byte_to_token_a = [
        index for index, n in enumerate(a_ids) for _ in byte_tokenizer.id_to_token(n)
    ]
    byte_to_token_b = [index for index, piece in enumerate(piece_bytes) for _ in piece]
    groups, links, previous = [], [], (-1, -1)
    for i, j in dict.fromkeys(zip(byte_to_token_a, byte_to_token_b, strict=True)):
        if i != previous[0] and j != previous[1]:
            groups.append(([], []))
        groups[-1][0].extend(a_ids[previous[0] + 1 : i + 1])
        groups[-1][1].extend(b_ids[previous[1] + 1 : j + 1])
        links.append((a_ids[i], b_ids[j]))
        previous = i, j
    return groups, links


def reference_rows(texts):
    alignments = {doc_id: reference_alignment(text) for doc_id, text in texts.items()}
    counts = Counter(pair for _, links in alignments.values() for pair in set(links))
    max_counts = {}
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(count, max_counts.get(a_id, 0))
    for doc_id, (groups, links) in sorted(alignments.items()):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


def test_finds_all_shared_boundaries_within_bounded_depth():
    rng = np.random.default_rng(0)
    for density in (0.01, 0.1, 0.5, 1.0):
        a, b = (
            np.flatnonzero(np.r_[True, rng.random(5000) < density, True]) for _ in "ab"
        )
        splits_by_depth = list(
            find_shared_boundaries(a, b, np.array([0]), np.array([len(a) - 1]))
        )
        actual = sorted(a[split] for splits in splits_by_depth for split in splits)
        assert actual == sorted(set(a) & set(b))[1:-1] and len(splits_by_depth) < 20
    odd = np.r_[0, 1 : 10**6 : 2, 10**6]
    even = np.r_[0 : 10**6 + 1 : 2]
    assert not list(
        find_shared_boundaries(odd, even, np.array([0]), np.array([len(odd) - 1]))
    )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(2)
    tokenizer_pair = TokenizerPair(*VOCABULARY_PATHS)
    fragments = [*"      \n\t\r\x0b\x1c\x85\xa0   　'.,;=1é语😀", "'s", "the", "In"]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4000)
        ]
        encoded = (
            id_lists.to_pylist()
            for id_lists in tokenizer_pair.encode(pa.array(["skipped", *texts])[1:])
        )
        assert list(zip(*encoded, strict=True)) == list(map(plain_ids, texts))


def test_vocabulary_with_multiword_tokens_uses_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(VOCABULARY_PATHS[0])
    tokenizer.add_tokens(["New York"])
    (tmp_path / "wider.json").write_text(json.dumps(json.loads(tokenizer.to_str())))
    a_ids, _ = TokenizerPair(tmp_path / "wider.json", VOCABULARY_PATHS[1]).encode(
        pa.array(["in New York now"])
    )
    assert a_ids.to_pylist() == [tokenizer.encode(" in New York now").ids]
    assert tokenizer.token_to_id("New York") in a_ids[0].as_py()


def test_query_matches_reference_alignment(spark, sample_texts, tmp_path):
    texts = {
        2000 + n: text for n, text in enumerate([*AWKWARD, *sample_texts.values()])
    }
    create_documents_df(spark, texts, odd=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.token_alignments(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert sorted(map(tuple, result_df.collect())) == list(
        reference_rows(texts | EDGE_CASE_TEXTS)
    )


@pytest.fixture(scope="module")
def small(spark):
    texts = dict(
        enumerate([*AWKWARD[:-1], "", *(generate_text(n, 40) for n in range(20))])
    )
    return texts, pin_as_table(
        align_tokens(
            create_documents_df(spark, texts), TokenizerPair(*VOCABULARY_PATHS)
        )
    )


def test_parsed_groups_and_link_counts_match_reference(small):
    texts, aligned_df = small
    groups = dict(aligned_df.select("doc_id", parse_groups("groups")).collect())
    assert groups == {
        doc_id: reference_alignment(text)[0] for doc_id, text in texts.items()
    }
    counts = {
        (row.a_id, row.b_id): row.n_docs for row in count_links(aligned_df).collect()
    }
    assert counts == Counter(
        pair for text in texts.values() for pair in set(reference_alignment(text)[1])
    )


@pytest.mark.parametrize("n_broadcast_pairs", [0, 25])
def test_rare_pairs_are_scored_via_shuffle(small, n_broadcast_pairs):
    texts, aligned_df = small
    scores = sorted(map(tuple, score_links(aligned_df, n_broadcast_pairs).collect()))
    assert scores == [(row[0], *row[5:7]) for row in reference_rows(texts)]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_input_without_tokens(spark, texts):
    aligned_df = align_tokens(
        create_documents_df(spark, texts), TokenizerPair(*VOCABULARY_PATHS)
    )
    assert sorted(score_links(aligned_df).collect()) == [
        (doc_id, 0, 0) for doc_id in texts
    ]
