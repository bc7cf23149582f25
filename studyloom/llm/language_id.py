"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character 1- to 3-grams.
Spherical k-means fits a few centroids per language to cover its scripts and registers, and a text
is assigned the language of the centroid with the highest cosine similarity. The prediction is
rejected if the similarity is far below that expected for texts of the same size and language.

Centroids are stored in a table and broadcast one size-bounded block at a time, so there is no limit
on the number of languages.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.llm import letters
from studyloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    map_texts,
    text_batches,
)
from studyloom.llm.documents import select_texts, sample_training_data
from studyloom.runtime.joins import Measured, measure, union_by_name
from studyloom.runtime.lineage import pin_as_table
from studyloom.runtime.ordering import first_per_key

UNDETERMINED = "und"

_CENTROIDS_SCHEMA = "language string, features array<int>, weights array<float>"
_NEAREST_CENTROID_SCHEMA = (
    "language string, similarity double, size double, usual double"
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_STEPS = 8
_MIN_FRACTION = 0.25

# Sparse vector: (feature indices, weights).
Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, a table of sparse `centroids`, and the expected similarity per language.

    `usual` maps each language to the mean cosine similarity of its texts by log feature count.
    `block_centroids` is the number of centroids per broadcast block.
    """

    idf: np.ndarray
    centroids: Measured
    usual: dict[str, np.ndarray]
    block_centroids: int

    @property
    def languages(self) -> list[str]:
        """The sorted list of languages the model was trained on."""
        return sorted(
            name for (name,) in self.centroids.frame[["language"]].distinct().collect()
        )


def fit_languages(
    docs: DataFrame,
    n_centroids: int = 4,
    feature_bits: int = 15,
    sample_rows: int = 1000,
    sample_bytes: int = 4 << 20,
    block_bytes: int = 32 << 20,
) -> LanguageModel:
    """Fit a model on the labelled (`doc_id`, `text`, `lang`) rows whose text contains a letter.

    Document frequencies and rejection thresholds are computed from all such rows. Centroids are
    fitted on a sample of whole texts, capped at `sample_rows` and `sample_bytes` per language. Each
    `block_bytes` of centroids (64 languages by default) requires one pass over the texts. Input
    rows are handled as in `identify_languages`. Empty input produces a model with no languages.
    """
    docs = select_texts(docs, "lang").select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    docs = docs.dropna(subset="label")
    idf = _compute_idf(docs, feature_bits)

    def fit_centroids(group: pa.Table) -> Columns:
        batches = text_batches(group.sort_by("doc_id").to_batches())
        vectors = [
            vec
            for batch in batches
            for vec in _tfidf_vectors(batch, idf)
            if len(vec[0])
        ]
        dense = _spherical_kmeans(vectors, n_centroids, len(idf))
        features = map(np.flatnonzero, dense)
        weights = (row[row != 0] for row in dense)
        return [group["label"][0].as_py()] * len(dense), list(features), list(weights)

    label_counts = dict(docs.groupBy("label").count().collect())
    sample = sample_training_data(docs, docs, label_counts, sample_rows, sample_bytes)
    centroids = measure(
        map_groups(sample, ["label"], fit_centroids, _CENTROIDS_SCHEMA), pin_as_table
    )
    model = LanguageModel(idf, centroids, {}, max(1, block_bytes // idf.nbytes))
    predictions = _assign_nearest_centroid(docs, model)
    size_buckets = predictions.where("label = language").groupBy(
        "label", F.floor("size")
    )
    expected = defaultdict(lambda: [(0.0, 0.0)])
    for label, _, *point in sorted(
        size_buckets.agg(F.avg("size"), F.avg("similarity")).collect()
    ):
        expected[label].append(tuple(point))
    return replace(
        model, usual={label: np.array(points).T for label, points in expected.items()}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, margin: float = 0.45
) -> DataFrame:
    """Predict each document's language from its full text, without shuffling the text.

    Returns `doc_id`, `language`, `similarity` (cosine similarity to the nearest centroid, 0 to 1)
    and `rejected`, which is true if the similarity is more than `margin` below the value expected
    for the text's size. Short texts are far from every centroid, so they are rejected only below a
    small fraction of their expected similarity.

    Ties between languages are broken alphabetically. A text that is null or has no letters is
    labelled `und` with similarity 0 and rejected. A model with no languages labels every text `und`
    and rejects only those without letters. Extra columns and rows with a null id are ignored, rows
    are deduplicated by id, and empty input returns an empty result. A very long text needs about
    50 times its size in task memory.
    """
    expected = F.col("usual")
    similarity = F.col("similarity")
    below_threshold = similarity < F.greatest(
        expected - margin, expected * _MIN_FRACTION
    )
    rejected = (below_threshold | (F.col("size") == 0)).alias("rejected")
    return _assign_nearest_centroid(select_texts(docs), model).select(
        "doc_id", "language", similarity, rejected
    )


def _assign_nearest_centroid(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with the `_NEAREST_CENTROID_SCHEMA` columns, searching all centroid blocks."""
    schema = StructType(
        [*docs.drop("text").schema, *StructType.fromDDL(_NEAREST_CENTROID_SCHEMA)]
    )
    n_blocks = -(-model.centroids.n_rows // model.block_centroids)

    def score_block(centroids: list[Row]) -> tuple[DataFrame, Broadcast]:
        block = docs.sparkSession.sparkContext.broadcast(
            _CentroidBlock(centroids, model)
        )
        return map_texts(docs, lambda batch: block.value.nearest(batch), schema), block

    if n_blocks <= 1:
        return score_block(model.centroids.frame.collect())[0]
    centroids = model.centroids.frame.toLocalIterator()
    results = []
    for _ in range(n_blocks):
        scored, block = score_block(list(islice(centroids, model.block_centroids)))
        results.append(
            pin_as_table(scored).withColumn("distance", -F.col("similarity"))
        )
        block.destroy()
    return first_per_key(
        union_by_name(*results), ["doc_id"], ["distance", "language"]
    ).drop("distance")


class _CentroidBlock:
    """A block of centroids stored as the columns of a dense matrix, sorted by language."""

    def __init__(self, centroids: list[Row], model: LanguageModel):
        centroids, self._idf = sorted(centroids), model.idf
        self._languages = [centroid.language for centroid in centroids]
        self._usual = [
            model.usual.get(name, np.zeros((2, 1))) for name in self._languages
        ]
        self._matrix = np.zeros((len(model.idf), len(centroids)), np.float32)
        for column, centroid in enumerate(centroids):
            self._matrix[centroid.features, column] = centroid.weights

    def nearest(self, batch: pa.RecordBatch) -> Columns:
        """Return all columns except `text`, followed by the `_NEAREST_CENTROID_SCHEMA` columns."""
        rows = [self._place(*vector) for vector in _tfidf_vectors(batch, self._idf)]
        return *batch.drop_columns("text").columns, *zip(*rows, strict=True)

    def _place(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[str, float, float, float]:
        log_size = float(np.log2(1 + len(features)))
        if not (log_size and self._languages):
            return UNDETERMINED, 0.0, log_size, 0.0
        similarities = weights @ self._matrix.take(features, axis=0)
        best = similarities.argmax()
        expected = float(np.interp(log_size, *self._usual[best]))
        return (
            self._languages[best],
            min(1.0, float(similarities[best])),
            log_size,
            expected,
        )


def _term_counts(batch: pa.RecordBatch, feature_bits: int) -> Iterator[Vector]:
    """Yield each text's features and counts. Each letter produces three n-grams within its word."""
    texts = [
        text if any(map(str.isalpha, text)) else ""
        for text in batch["text"].to_pylist()
    ]
    codes, starts = letters.fold_texts(texts, letters.LETTERS)
    unigrams = codes[1:-1] * _HASH_MULTIPLIER
    bigrams = ((unigrams ^ unigrams >> 15) + codes[2:]) * _HASH_MULTIPLIER
    trigrams = ((bigrams ^ bigrams >> 15) + codes[:-2]) * _HASH_MULTIPLIER
    is_letter = codes[1:-1] != letters.SPACE
    ngrams = np.stack(
        [h[is_letter] >> 32 - feature_bits for h in (unigrams, bigrams, trigrams)]
    )
    bounds = np.cumsum(np.append(False, codes != letters.SPACE), dtype=np.int32)[starts]
    for start, end in pairwise(bounds.tolist()):
        yield np.unique(ngrams[:, start:end], return_counts=True)


def _compute_idf(docs: DataFrame, feature_bits: int) -> np.ndarray:
    """Compute the smoothed IDF per feature. A trailing sentinel feature counts the documents."""
    n_features = 1 << feature_bits

    def count_doc_freqs(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_features + 1, np.int64)
        for batch in text_batches(batches):
            features = np.concatenate(
                [indices for indices, _ in _term_counts(batch, feature_bits)]
            )
            counts += np.append(
                np.bincount(features, minlength=n_features), batch.num_rows
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select("text"), count_doc_freqs, "feature int, n_texts long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    counts = np.zeros(n_features + 1)
    counts[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _tfidf_vectors(batch: pa.RecordBatch, idf: np.ndarray) -> Iterator[Vector]:
    for features, counts in _term_counts(batch, len(idf).bit_length() - 1):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        yield features, weights / np.sqrt(weights @ weights)


def _spherical_kmeans(
    vectors: list[Vector], n_centroids: int, n_features: int
) -> np.ndarray:
    """Return up to `n_centroids` unit-length centroids as rows. Initialisation is round-robin."""
    assignments = [i % n_centroids for i in range(len(vectors))]
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros((n_centroids, n_features), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
    return centroids
