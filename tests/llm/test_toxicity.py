"""Tests for the CRF against brute-force enumeration and the scorer on held-out documents."""

import random
import re
from itertools import groupby, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from studyloom.llm import crf, toxicity
from studyloom.llm.crf import Tagger, fit_tagger, forward_backward
from studyloom.llm.queries import toxicity_scores
from studyloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

# Insults made up for the test.
INSULTS = ["grubnax", "zlorb", "wuzzock"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("n_tokens", [1, 2, 5, 8, 11])
def test_forward_backward_matches_brute_force(n_tokens):
    rng = np.random.default_rng(n_tokens)
    scores = rng.normal(0, 3, n_tokens)
    transition = rng.normal(0, 2)
    is_start = np.append(True, rng.random(n_tokens - 1) < 0.25)
    tag_seqs = np.array(list(product([0, 1], repeat=n_tokens)))
    pair_counts = (tag_seqs[:, :-1] * tag_seqs[:, 1:]) @ ~is_start[1:]
    weights = np.exp(tag_seqs @ scores + transition * pair_counts)
    posterior = forward_backward(scores, transition, is_start)
    assert posterior.marginals == pytest.approx(weights @ tag_seqs / weights.sum())
    assert posterior.expected_pairs == pytest.approx(
        weights @ pair_counts / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_stable_on_long_sequence_with_extreme_scores():
    scores = np.repeat([500.0, -500.0], 100_000)
    marginals = forward_backward(scores, 9.0, np.arange(len(scores)) == 0).marginals
    assert marginals == pytest.approx(np.repeat([1.0, 0.0], 100_000), abs=1e-6)


def test_transition_weight_resolves_ambiguous_token():
    features = np.tile([1, 2, 1, 0, 0, 2, 0, 0], 50)[None]
    tags = np.tile([True] * 3 + [False] * 5, 50)
    is_start = np.arange(len(tags)) % 8 == 0
    tagger = fit_tagger(features, is_start, tags, penalty=0.1)
    assert tagger.transition > 0
    assert ((tagger.marginals(features, is_start) > 0.5) == tags).all()


def test_scores_and_spans_match_brute_force(spark):
    # The long words differ only in their middle character.
    long_word = "interminable{}interminable"
    weights = {
        "zlorb": 3,
        "mi": -1,
        "été": 0.5,
        long_word.format("a"): 4,
        long_word.format("b"): -2,
    }
    feature_ids = toxicity._tokenize(list(weights)).features[0]
    bias = -1.0
    transition = 1.5
    tagger = Tagger(
        feature_ids, np.array(list(weights.values()), np.float32), bias, transition
    )
    coefficients = np.array([-2, 1.5, 0.7])
    rng = random.Random(1)
    vocabulary = [*weights, "ZLORB", "other"]
    texts = {
        n: "".join(
            word + rng.choice([" ", "! 😀\n"])
            for word in rng.choices(vocabulary, k=n % 9)
        )
        for n in range(60)
    }
    rows = score_toxicity(
        create_documents_df(spark, texts), ToxicityModel(tagger, coefficients)
    ).collect()
    for row in rows:
        words = list(re.finditer(r"\w+", texts[row.doc_id]))
        scores = np.array([bias + weights.get(word[0].lower(), 0) for word in words])
        tag_seqs = np.array(list(product([0, 1], repeat=len(words))))
        seq_weights = np.exp(
            tag_seqs @ scores + transition * (tag_seqs[:, 1:] * tag_seqs[:, :-1]).sum(1)
        )
        marginals = seq_weights @ tag_seqs / seq_weights.sum()
        sum_squares = marginals @ marginals
        logit = coefficients @ [
            1,
            np.log1p(sum_squares),
            np.sqrt(100 * sum_squares / (100 + len(words))),
        ]
        runs = [
            list(run)
            for is_toxic, run in groupby(range(len(words)), (marginals > 0.5).item)
            if is_toxic
        ]
        assert row[1:4] == pytest.approx(
            (1 / (1 + np.exp(-logit)), len(words), marginals.sum())
        )
        assert row.spans == [
            (
                words[run[0]].start(),
                words[run[-1]].end(),
                pytest.approx(marginals[run].max()),
            )
            for run in runs
        ]
    assert len(rows) == len(texts) and len(set(feature_ids)) == len(weights)


def test_crf_trains_on_every_word_in_sample(spark, monkeypatch):
    word_counts = []

    def spy_fit_tagger(features, is_start, tags, penalty):
        word_counts.append(len(tags))
        return fit_tagger(features[:, :9], is_start[:9], tags[:9], penalty)

    monkeypatch.setattr(crf, "fit_tagger", spy_fit_tagger)
    docs_df = create_documents_df(
        spark, {n: generate_text(n, 30_000) for n in range(8)}
    )
    fit_toxicity(docs_df, table(spark, [(n, n % 2) for n in range(8)], LABELS_SCHEMA))
    assert word_counts == [240_000]


def test_small_training_set_fits_and_logs_warning(spark, data_root, caplog):
    labels_pdf = pq.read_table(data_root / "sf0.001" / "labels.parquet").to_pandas()
    scored_pdf = (
        toxicity_scores(spark, str(data_root / "sf0.001")).toPandas().merge(labels_pdf)
    )
    positive_rates = scored_pdf[~scored_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.5 and positive_rates[0] < 0.1
    assert "too few to tell cues from chance" in caplog.text


def test_learns_toxic_spans_from_document_labels(spark):
    rng, train_texts = random.Random(0), {}
    for doc_id in range(160):
        words = generate_text(doc_id, 40).split()
        for _ in range(2 * (doc_id % 4 == 0)):
            words.insert(rng.randrange(40), rng.choice(INSULTS))
        train_texts[doc_id] = " ".join(words)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in train_texts]
    # Near-duplicates of a toxic document must not cause a benign word to be learned as toxic.
    train_texts |= {
        doc_id: f"{train_texts[0]} quince {generate_text(doc_id, 2)}"
        for doc_id in range(200, 240)
    }
    labels += [(doc_id, 1) for doc_id in range(200, 240)]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (901, 0), (5000, 1)]
    model = fit_toxicity(
        create_documents_df(spark, train_texts, odd=True),
        with_conflicting_columns(table(spark, labels, LABELS_SCHEMA)),
    )
    texts = {
        1: "😀 kato, ZLORB grubnax! miren wuzzock",
        2: "zlorb mi",
        4: "quince mi",
        3: generate_text(500, 150_000),
    }
    result = {
        row.doc_id: row
        for row in score_toxicity(
            create_documents_df(spark, texts, odd=True), model
        ).collect()
    }
    assert result.keys() == texts.keys() | EDGE_CASE_TEXTS.keys()
    span_texts = {
        doc_id: [texts[doc_id][span.start : span.end] for span in row.spans]
        for doc_id, row in result.items()
        if row.spans
    }
    assert span_texts == {1: ["ZLORB grubnax", "wuzzock"], 2: ["zlorb"]}
    assert {doc_id for doc_id, row in result.items() if row.score >= 0.3} == {1, 2}
    assert all(0 <= row.score <= 1 for row in result.values())
    assert (result[3].n_words, result[901].n_words) == (150_000, 0)


def test_span_annotations_provide_word_level_labels(spark):
    train_texts = {
        n: f"{'utter zlorb ' * (n % 2)}{generate_text(n, 20)} utter {generate_text(-n, 5)}"
        for n in range(40)
    }
    labels = [
        (n, n % 2, [(0, 11), None, (None, 3)] if n % 2 else None) for n in train_texts
    ]
    labels = table(
        spark, labels, f"{LABELS_SCHEMA}, marked array<struct<start: int, end: int>>"
    )
    model = fit_toxicity(
        create_documents_df(spark, train_texts), labels, spans="marked"
    )
    (row,) = score_toxicity(
        create_documents_df(spark, {1: "mi utter kato du utter zlorb ve"}), model
    ).collect()
    assert [(span.start, span.end) for span in row.spans] == [(17, 28)]


def test_empty_training_set_yields_low_scores(spark):
    model = fit_toxicity(
        create_documents_df(spark, {}), table(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(create_documents_df(spark, {}), model).count() == 0
    assert (
        0
        < score_toxicity(create_documents_df(spark, {1: "zlorb"}), model).first().score
        < 0.3
    )


def test_precision_and_recall_on_held_out_documents(spark, sample_dir):
    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    scored_pdf = (
        toxicity_scores(spark, sample_dir)
        .where("held_out")
        .toPandas()
        .merge(labels_pdf)
    )
    true_positives = (scored_pdf.predicted * scored_pdf.toxic).sum()
    assert true_positives >= 0.85 * scored_pdf.toxic.sum() > 0
    assert true_positives >= 0.85 * scored_pdf.predicted.sum()
