"""Toxicity scoring and toxic span detection with a linear-chain conditional random field (CRF).

The CRF tags words. Its word-level training labels come either from annotated spans or, when only
document-level labels exist, from cues: words and affixes that distinguish toxic documents. Scoring
runs forward-backward over each full text: runs of likely toxic words become the toxic spans, and
logistic calibration maps the summed marginals to the document's score.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm import crf, letters
from studyloom.llm.batches import (
    Columns,
    run_start_mask,
    map_texts,
    stretches,
    true_runs,
)
from studyloom.llm.documents import (
    deduplicate_by_key,
    select_texts,
    sample_training_data,
)

log = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "doc_id long, score double, n_words long, expected_toxic_words double, "
    "spans array<struct<start: long, end: long, probability: double>>"
)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFIXES, _SUFFIXES = (3, 4, 5, 6, 7), (3, 4)

# The word and its affixes come first among a token's features; its two neighbours follow.
_N_WORD_FEATURES = 1 + len(_PREFIXES) + len(_SUFFIXES)

# A cue must be at least this many times as frequent in toxic documents as in clean ones.
_MIN_LIFT = 8

# Maximum false discovery rate for cues, estimated by permuting the labels.
_FALSE_CUE_RATE = 0.05
_N_SHUFFLES = 8

# If no cue is significant, select the strongest until they cover this fraction of the toxic texts.
_SEEDED_FRACTION = 0.75

# CRF regularization scales with the number of tagged words, so a cue with little support, which is
# most likely spurious, keeps a low weight at any sample size.
_PENALTY_PER_TAG = 2e-3
_CALIBRATION_PENALTY = 0.05

_CHUNK_CHARS = 256 << 10


@dataclass(frozen=True)
class _Words:
    """Flattened tokens of a batch of texts, with each token's text index, offsets and features."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the calibration weights that map its marginals to a document score."""

    tagger: crf.Tagger
    curve: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    sample_rows: int = 1500,
    sample_bytes: int = 6 << 20,
) -> ToxicityModel:
    """Train a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` as 0 or 1).

    `spans` optionally names a column of `labels` listing the `start` and exclusive `end` of each
    toxic span, which then provides the word labels. Training samples full texts, up to
    `sample_rows` and `sample_bytes` per class, and reweights them to the true class proportions.
    The CRF trains on every sampled word, except that a text which mostly repeats itself or earlier
    texts is treated as a duplicate and used only for score calibration.

    Null labels and labels without a document are ignored. Conflicting labels resolve to toxic.
    Without toxic examples, every text gets a low score. With too few to find significant cues, the
    strongest are used and a warning is logged. A warning is also logged if no word can be tagged.
    """
    docs = select_texts(docs)
    label = (F.col("toxic").cast("int") != 0).alias("label")
    span_cols = [F.col(spans).alias("spans")] if spans else []
    labels = labels.select(F.col("doc_id").cast("long"), label, *span_cols).dropna(
        subset="label"
    )
    labels = deduplicate_by_key(labels, prefer="label").join(
        docs, "doc_id", "left_semi"
    )
    counts = dict(labels.groupBy("label").count().collect())
    sample = sample_training_data(docs, labels, counts, sample_rows, sample_bytes)
    if spans:
        sample = sample.join(labels.drop("label"), "doc_id")
    rows = sorted(sample.collect(), key=lambda row: row.doc_id)
    return _fit_model(
        [row.text for row in rows],
        np.array([row.label for row in rows], bool),
        [row.spans for row in rows] if spans else None,
        counts.get(True, 0) / max(1, sum(counts.values())),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of every document in `docs`, without shuffling the texts.

    Returns `doc_id`, `score` (0 to 1), `n_words`, `expected_toxic_words` (the summed marginals)
    and `spans`: runs of words with a toxic probability above 0.5, each with `start` and exclusive
    `end` in code points and its maximum `probability`. A null or empty text has no words or spans
    and scores the same as a text with no toxic words. Identical texts get identical scores. Rows
    without an id and extra columns are ignored, rows are deduplicated by id, and empty input gives
    empty output. A very long text needs about forty times its size in task memory.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        select_texts(docs),
        lambda batch: _score_batch(batch, broadcast_model.value),
        _RESULT_SCHEMA,
    )


def _tokenize(texts: list[str]) -> _Words:
    codes, text_starts = letters.fold_texts(texts, letters.LETTERS_AND_DIGITS)
    starts, ends = (offsets.copy() for offsets in true_runs(codes != letters.SPACE))
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    is_text_start, affixes = run_start_mask(rows), []
    # Indices past either end of a word are clamped to the adjacent space.
    prefix = np.zeros(len(rows), np.uint32)
    suffix = np.ones(len(rows), np.uint32)
    for n in range(1, max(_PREFIXES) + 1):
        prefix = _mix_hash(prefix + codes[np.minimum(starts + (n - 1), ends)])
        affixes += [prefix] * (n in _PREFIXES)
    for n in range(1, max(_SUFFIXES) + 1):
        suffix = _mix_hash(
            suffix * _HASH_MULTIPLIER + codes[np.maximum(ends - n, starts - 1)]
        )
        affixes += [suffix] * (n in _SUFFIXES)
    word_hash = _mix_hash(
        _mix_hash(prefix + _hash_ranges(codes, starts + max(_PREFIXES), ends)) + suffix
    )
    prev_hash = _mix_hash(np.roll(word_hash, 1) * ~is_text_start + np.uint32(1))
    next_hash = _mix_hash(np.roll(word_hash * ~is_text_start, -1) + np.uint32(2))
    features = np.stack([word_hash, *affixes, prev_hash, next_hash])
    features >>= 32 - crf.FEATURE_HASH_BITS
    starts, ends = (
        (offsets - text_starts[rows]).astype(np.int32) for offsets in (starts, ends)
    )
    return _Words(rows, starts, ends, is_text_start, features)


def _tokenize_in_chunks(texts: list[str]) -> _Words:
    """Tokenize in chunks, as `_tokenize` peaks at several times the memory of its result."""
    columns = []
    for chunk in [*stretches(np.array(list(map(len, texts))), _CHUNK_CHARS)] or [
        slice(0, 0)
    ]:
        words = _tokenize(texts[chunk])
        columns.append(vars(replace(words, rows=words.rows + chunk.start)).values())
    return _Words(
        *(np.concatenate(arrays, axis=-1) for arrays in zip(*columns, strict=True))
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 15)) * _HASH_MULTIPLIER


def _hash_ranges(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all the codes in each range, regardless of its length. Empty ranges hash to 0."""
    sizes = np.maximum(ends - starts, 0)
    bounds = np.append(0, np.cumsum(sizes))
    offsets = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    terms = _mix_hash(
        _mix_hash(
            codes[np.repeat(starts, sizes) + offsets]
            + _mix_hash(offsets.astype(np.uint32))
        )
    )
    return np.diff(
        np.append(np.uint32(0), np.cumsum(_mix_hash(terms), dtype=np.uint32))[bounds]
    )


def _document_features(
    marginals: np.ndarray, rows: np.ndarray, n_texts: int
) -> np.ndarray:
    """Build per-text calibration features: intercept, toxic word count and toxic word density.

    Marginals are squared so that small probabilities do not accumulate over a long text.
    """
    soft_count = np.bincount(rows, marginals**2, n_texts)
    per_hundred_words = soft_count * 100 / (100 + np.bincount(rows, minlength=n_texts))
    return np.column_stack(
        [np.ones(n_texts), np.log1p(soft_count), np.sqrt(per_hundred_words)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _score_batch(batch: pa.RecordBatch, model: ToxicityModel) -> Columns:
    words = _tokenize(batch["text"].to_pylist())
    n_texts = batch.num_rows
    marginals = model.tagger.marginals(words.features, words.begins)
    toxic_indices = np.flatnonzero(marginals > 0.5)
    is_span_start = (
        run_start_mask(toxic_indices - np.arange(len(toxic_indices)))
        | words.begins[toxic_indices]
    )
    first = toxic_indices[is_span_start]
    last = toxic_indices[np.roll(is_span_start, -1)]
    max_probs = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_span_start)
    )
    bounds = (
        positions.astype(np.int64)
        for positions in (words.starts[first], words.ends[last])
    )
    spans = pa.StructArray.from_arrays(
        [*bounds, max_probs], ["start", "end", "probability"]
    )
    offsets = np.searchsorted(words.rows[first], np.arange(n_texts + 1)).astype(
        np.int32
    )
    return (
        batch["doc_id"],
        _sigmoid(_document_features(marginals, words.rows, n_texts) @ model.curve),
        np.bincount(words.rows, minlength=n_texts),
        np.bincount(words.rows, marginals, n_texts),
        pa.ListArray.from_arrays(offsets, spans),
    )


def _fit_model(
    texts: list[str], is_toxic: np.ndarray, spans: list | None, toxic_fraction: float
) -> ToxicityModel:
    words = _tokenize_in_chunks(texts)
    in_unique_text, in_unique_passage = _non_duplicate_masks(words)
    if spans is None:
        tags = _tags_from_documents(words, is_toxic, in_unique_text & in_unique_passage)
    else:
        tags = _tags_from_spans(words, spans)
    if is_toxic.any() and not tags[in_unique_text].any():
        log.warning(
            "No word of the %d toxic examples is tagged; nothing is learned.",
            is_toxic.sum(),
        )
    features = words.features[:, in_unique_text]
    is_text_start = words.begins[in_unique_text]
    tags = tags[in_unique_text]
    tagger = crf.fit_tagger(
        features, is_text_start, tags, _PENALTY_PER_TAG * (100 + tags.sum())
    )
    marginals = tagger.marginals(words.features, words.begins)
    doc_features = _document_features(marginals, words.rows, len(texts))
    return ToxicityModel(
        tagger, _fit_calibration_curve(doc_features, is_toxic, toxic_fraction)
    )


def _fit_calibration_curve(
    features: np.ndarray, is_toxic: np.ndarray, toxic_fraction: float
) -> np.ndarray:
    """Fit a logistic regression, weighting each class to its proportion of all labels."""
    priors = np.where(is_toxic, toxic_fraction, 1 - toxic_fraction)
    weights = (
        priors * len(is_toxic) / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    )
    # Add one empty text labelled clean, which determines the scores when there are no examples.
    features = np.vstack([features, np.eye(1, features.shape[1])])
    is_toxic, weights = np.append(is_toxic, False), np.append(weights, 1)

    def loss(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefs
        value = weights @ (np.logaddexp(0, logits) - logits * is_toxic)
        gradient = (weights * (_sigmoid(logits) - is_toxic)) @ features
        return (
            value + _CALIBRATION_PENALTY * coefs @ coefs / 2,
            gradient + _CALIBRATION_PENALTY * coefs,
        )

    return crf.minimize(loss, np.zeros(features.shape[1]))


def _tags_from_spans(words: _Words, spans: list) -> np.ndarray:
    """Tag the words that overlap an annotated span of their text."""
    tags = np.zeros(len(words.rows), bool)
    bounds = np.searchsorted(words.rows, np.arange(len(spans) + 1))
    for row, doc_spans in enumerate(spans):
        doc_slice = slice(bounds[row], bounds[row + 1])
        for span in filter(None, doc_spans or ()):
            if None not in (span["start"], span["end"]):
                first = np.searchsorted(
                    words.ends[doc_slice], span["start"], side="right"
                )
                tags[doc_slice][
                    first : np.searchsorted(words.starts[doc_slice], span["end"])
                ] = True
    return tags


def _first_occurrence_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each key."""
    is_first = np.zeros(len(keys), bool)
    is_first[np.unique(keys, return_index=True)[1]] = True
    return is_first


def _non_duplicate_masks(words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word masks that exclude duplicates of earlier texts and passages, respectively.

    Without this, every rare word of a heavily duplicated toxic document would look like a cue.
    """
    word_hash = words.features[0].astype(np.int64)
    bits = crf.FEATURE_HASH_BITS
    is_new_trigram = _first_occurrence_mask(
        (np.roll(word_hash, 2) << (63 - bits))
        ^ (np.roll(word_hash, 1) << bits)
        ^ word_hash
    )
    is_unique_text = 2 * np.bincount(words.rows, is_new_trigram) > np.bincount(
        words.rows
    )
    return is_unique_text[words.rows], is_new_trigram & np.roll(is_new_trigram, -2)


def _tags_from_documents(
    words: _Words, is_toxic: np.ndarray, unique_mask: np.ndarray
) -> np.ndarray:
    """Tag words in toxic documents that match a cue: a word or affix typical of such documents."""
    count_mask = unique_mask & _first_occurrence_mask(
        words.rows << crf.FEATURE_HASH_BITS | words.features[0]
    )
    word_features = words.features[:_N_WORD_FEATURES]
    rows = words.rows[count_mask]
    buckets, totals = np.unique(word_features[:, count_mask], return_counts=True)
    bucket_to_index = np.zeros(1 << crf.FEATURE_HASH_BITS, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    feature_indices = [bucket_to_index[hashes[count_mask]] for hashes in word_features]

    def score_features(labels: np.ndarray) -> np.ndarray:
        """Return each feature's log-likelihood ratio under `labels`; 0 if its lift is too low."""
        is_positive = labels[rows]
        prior = (is_positive.sum() + 1) / (len(is_positive) + 2)
        n_toxic = sum(
            np.bincount(indices[is_positive], minlength=len(buckets))
            for indices in feature_indices
        )
        high_lift = np.flatnonzero(
            n_toxic / prior >= _MIN_LIFT * (totals - n_toxic + 0.25) / (1 - prior)
        )
        n_toxic = n_toxic[high_lift]
        total = totals[high_lift]
        scores = np.zeros(len(buckets))
        n_clean = total - n_toxic
        scores[high_lift] = n_toxic * np.log(n_toxic / (total * prior))
        scores[high_lift] += n_clean * np.log(
            np.maximum(n_clean, 1) / (total * (1 - prior))
        )
        return scores

    rng = np.random.default_rng(0)
    observed = score_features(is_toxic)
    thresholds, n_at_threshold = np.unique(observed[observed > 0], return_counts=True)
    n_discoveries = np.cumsum(n_at_threshold[::-1])[::-1]
    n_expected_false = np.zeros(len(thresholds))
    for _ in range(_N_SHUFFLES):
        null_scores = np.sort(score_features(rng.permutation(is_toxic)))
        n_expected_false += (
            len(null_scores) - np.searchsorted(null_scores, thresholds)
        ) / _N_SHUFFLES
    min_score = thresholds[n_expected_false <= _FALSE_CUE_RATE * n_discoveries].min(
        initial=np.inf
    )
    if min_score == np.inf and len(thresholds):
        log.warning(
            "%d toxic examples are too few to tell cues from chance.", is_toxic.sum()
        )
        max_per_doc = np.zeros(len(is_toxic))
        np.maximum.at(
            max_per_doc,
            rows,
            np.max([observed[indices] for indices in feature_indices], axis=0),
        )
        min_score = np.quantile(
            max_per_doc[is_toxic & (max_per_doc > 0)],
            1 - _SEEDED_FRACTION,
            method="lower",
        )
    is_cue = np.zeros(1 << crf.FEATURE_HASH_BITS, bool)
    is_cue[buckets[observed >= min_score]] = True
    return is_toxic[words.rows] & np.any(
        [is_cue[hashes] for hashes in word_features], axis=0
    )
