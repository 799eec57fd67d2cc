"""Text quality scoring with k-nearest neighbours (k-NN) in a latent semantic space.

Each text is a bag of terms from several feature groups: words, bytes, character-class trigrams,
word-trigram repetition counts, and length. Terms are weighted by inverse document frequency (IDF)
and projected onto the top singular vectors of the labelled texts. The labelled vectors are
broadcast, and every text is compared with all of them.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tilth.llm.batches import map_texts
from tilth.llm.shingles import shingle_hashes, word_hashes

# Character classes by byte. Lowercase letters and all non-ASCII bytes are class 0.
_CHAR_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

_WORD_BUCKETS = 352
_MAGNITUDE_BUCKETS = 16
NUM_TERMS = _WORD_BUCKETS + 128 + 8**3 + 2 * _MAGNITUDE_BUCKETS

_TEXT_BATCH_SIZE = 64
_DEFAULT_SCORE = 0.5

# Votes are weighted by cosine similarity raised to this power. All texts are somewhat similar, so with
# plain cosine weights a rare type of text would be outvoted by dissimilar neighbours.
SHARPNESS = 8


@dataclass(frozen=True)
class KnnConfig:
    """k-NN settings: the maximum training set size, number of latent dimensions and number of neighbours.

    ``max_examples`` bounds the data collected (4 kB per example) and broadcast (8 bytes per dimension).
    If more texts are labelled, those with the lowest id hashes are sampled.
    """

    max_examples: int = 12_000
    dimensions: int = 64
    neighbours: int = 15

    def __post_init__(self):
        if min(self.max_examples, self.dimensions, self.neighbours) < 1:
            raise ValueError("max_examples, dimensions and neighbours must be positive")


class QualityModel(NamedTuple):
    """Fitted k-NN model: the projection from terms to the latent space, and the labelled unit vectors in it."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the similarity-weighted mean label of a text's nearest examples, from 0 to 1.

        The score depends only on the full text. A null text is treated as empty and scored like any
        very short text. If there are no examples, or none is similar, the score is 0.5.
        """
        broadcast_model = spark.sparkContext.broadcast(tuple(self))
        return map_texts(
            text, lambda: QualityModel(*broadcast_model.value).vote, "double"
        )

    def vote(self, texts: list[bytes]) -> np.ndarray:
        scores = np.full(len(texts), _DEFAULT_SCORE)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, _TEXT_BATCH_SIZE):
            batch = slice(start, start + _TEXT_BATCH_SIZE)
            similarities = (
                _l2_normalize(np.stack(term_vectors(texts[batch])) @ self.projection)
                @ self.examples.T
            )
            nearest = np.argpartition(similarities, -k, axis=1)[:, -k:]
            weights = (
                np.maximum(np.take_along_axis(similarities, nearest, axis=1), 0)
                ** SHARPNESS
            )
            total_weight = weights.sum(axis=1)
            np.divide(
                (weights * self.labels[nearest]).sum(axis=1),
                total_weight,
                out=scores[batch],
                where=total_weight > 0,
            )
        # Round for determinism: the last digits of a matrix product depend on a row's position in its batch.
        return scores.round(9)


def term_vectors(texts: list[bytes]) -> list[np.ndarray]:
    """Return each text's square-root term frequencies, scaled so every non-empty feature group has unit L2 norm."""
    words, offsets = word_hashes(texts)
    return [
        _term_vector(text, words[start:end])
        for text, (start, end) in zip(texts, pairwise(offsets), strict=True)
    ]


def _term_vector(text: bytes, words: np.ndarray) -> np.ndarray:
    char_classes = np.frombuffer(
        (b"\n" + text + b"\n").translate(_BYTE_TO_CHAR_CLASS), np.uint8
    ).astype(np.uint16)
    _, trigram_counts = np.unique(shingle_hashes(words, 3), return_counts=True)
    feature_groups = (
        np.bincount(
            (words % np.uint64(_WORD_BUCKETS)).astype(np.intp), minlength=_WORD_BUCKETS
        ),
        np.bincount(np.frombuffer(text, np.uint8), minlength=128)[:128],
        np.bincount(
            char_classes[:-2] * 64 + char_classes[1:-1] * 8 + char_classes[2:],
            minlength=8**3,
        ),
        np.bincount(
            np.minimum(np.log2(trigram_counts).astype(np.intp), _MAGNITUDE_BUCKETS - 1),
            trigram_counts,
            _MAGNITUDE_BUCKETS,
        ),
        np.exp(
            -(
                (
                    np.arange(_MAGNITUDE_BUCKETS)
                    - min(np.log2(1 + len(words)), _MAGNITUDE_BUCKETS)
                )
                ** 2
            )
            / 4
        ),
    )
    return np.sqrt(
        np.concatenate([counts / (counts.sum() or 1) for counts in feature_groups])
    ).astype(np.float32)


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> QualityModel:
    """Fit a quality model on the ``docs`` labelled 0 or 1 in ``labels (doc_id, quality)``.

    Null ids and other label values are ignored. Multiple labels for the same id or text are averaged.
    An id with several texts contributes one example, chosen deterministically.
    """
    labelled_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    labelled_df = labelled_df.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_df = labelled_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    terms = map_texts(
        col("text"),
        lambda: lambda texts: [vector.tobytes() for vector in term_vectors(texts)],
        "binary",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .select("doc_id", "label", terms.alias("terms"))
        .groupBy("doc_id", "label")
        .agg(F.min("terms").alias("terms"))
        .groupBy("terms")
        .agg(avg("label").alias("label"))
        .toArrow()
        .sort_by("terms")
    )
    matrix = np.frombuffer(b"".join(examples["terms"].to_pylist()), np.float32).reshape(
        -1, NUM_TERMS
    )
    projection = _latent_projection(matrix, config.dimensions)
    vectors = np.concatenate(
        [batch @ projection for batch in np.array_split(matrix, 16)]
    )
    return QualityModel(
        projection,
        _l2_normalize(vectors),
        examples["label"].to_numpy(),
        config.neighbours,
    )


def _latent_projection(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors of the IDF-weighted matrix, scaled by the IDF weights."""
    idf = 1 + np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)))
    gram = np.zeros((NUM_TERMS, NUM_TERMS))
    for batch in np.array_split(matrix, 16):
        weighted = batch * idf
        gram += weighted.T @ weighted
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues > 1e-9 * eigenvalues[-1])[::-1][
        :dimensions
    ]
    return idf[:, None] * eigenvectors[:, top_indices]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
