"""A text quality classifier based on which of two Zstandard dictionaries compresses a text better.

One dictionary is trained on text labelled good and one on text labelled bad. A text's margin is the difference
between its two compressed sizes divided by its length. A logistic regression, fitted on out-of-fold features,
converts the margin to a probability (Platt scaling). Overall space savings is a second feature, which separates
the two cases where neither dictionary helps: very short texts and highly repetitive ones.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    octet_length,
    xxhash64,
)

from seqrec.functions.batches import sigmoid
from seqrec.functions.randomness import DEFAULT_SEED, random_bits
from seqrec.llm.corpus import select_id_and_text, get_num_partitions, text_or_empty
from seqrec.runtime import create_local_df, materialize, materialize_measured
from seqrec.sources.files import read_json, write_json

DEFAULT_THRESHOLD = 0.3

_LEVEL = 3
_DICTIONARY_BYTES = 64 << 10
# Compress in chunks, since back-references in a long text would soon point to the text instead of the dictionary.
_CHUNK_BYTES = 512
_FOLDS = 4


def _split_chunks(text: bytes) -> list[bytes]:
    chunk_size = get_num_partitions(
        len(text), get_num_partitions(len(text), _CHUNK_BYTES)
    )
    return [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw texts if there are too few to train on."""
    chunks = [chunk for text in texts for chunk in _split_chunks(text)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=200, d=8, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(texts)[:_DICTIONARY_BYTES]


def _compute_features(
    texts: Iterable[bytes], bad_dict: bytes, good_dict: bytes
) -> np.ndarray:
    """Return each text's margin (positive if the good dictionary does better), space savings and intercept term."""
    compressors = [
        zstandard.ZstdCompressor(
            _LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        ).compress
        for dictionary in (bad_dict, good_dict)
    ]

    def compute_sizes(text: bytes) -> tuple[int, ...]:
        chunks = _split_chunks(text)
        return len(text), *(
            sum(len(compress(chunk)) for chunk in chunks) for compress in compressors
        )

    raw_size, bad_size, good_size = np.fromiter(
        map(compute_sizes, texts), (np.float64, 3)
    ).T
    bytes_saved = np.maximum(raw_size - (bad_size + good_size) / 2, 0)
    return np.column_stack(
        [
            *([bad_size - good_size, bytes_saved] / np.maximum(raw_size, 1)),
            np.ones(len(raw_size)),
        ]
    )


@dataclass(frozen=True)
class CompressionClassifier:
    """Two compression dictionaries of at most 64 KiB each and the coefficients that calibrate their margin."""

    bad: bytes
    good: bytes
    curve: list[float]

    def probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        return sigmoid(_compute_features(texts, self.bad, self.good) @ self.curve)

    def score(self) -> Column:
        """Return the probability that the full ``text`` is good. Null or empty text scores as too short to compress."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(text.as_py() for text in texts))

        return quality(text_or_empty().cast("binary"))

    def save(self, spark: SparkSession, path: str) -> None:
        encoded = [
            base64.b64encode(dictionary).decode()
            for dictionary in (self.bad, self.good)
        ]
        write_json(spark, path, {"dictionaries": encoded, "curve": self.curve})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CompressionClassifier:
        payload = read_json(spark, path)
        return cls(*map(base64.b64decode, payload["dictionaries"]), payload["curve"])


def _fit_calibration(
    features_by_class: Sequence[np.ndarray], class_sizes: Sequence[int]
) -> list[float]:
    """Fit logistic regression coefficients with damped Newton steps, reweighting each sample to its class size."""
    sample_sizes = [len(matrix) for matrix in features_by_class]
    features = np.concatenate(features_by_class)
    weights = np.repeat(np.divide(class_sizes, sample_sizes), sample_sizes) / sum(
        class_sizes
    )
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    targets = np.repeat(
        [1 / (sample_sizes[0] + 2), (sample_sizes[1] + 1) / (sample_sizes[1] + 2)],
        sample_sizes,
    )

    def log_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs, improvement = np.zeros(features.shape[1]), np.inf
    while improvement > 1e-12:
        probs = sigmoid(features @ coefs)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-12 * np.eye(len(coefs))
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        while (improvement := log_loss(coefs) - log_loss(coefs + step)) < 0:
            step /= 2
        coefs += step
    return coefs.tolist()


def fit_classifier(
    samples: Sequence[Sequence[bytes]], class_sizes: Sequence[int]
) -> CompressionClassifier:
    """Fit a classifier to samples of bad and good texts drawn from classes of the given sizes."""
    if not all(samples):
        return CompressionClassifier(
            b"", b"", [0.0, 0.0, math.log((class_sizes[1] + 1) / (class_sizes[0] + 1))]
        )
    out_of_fold_features: list[list[np.ndarray]] = [[], []]
    for fold in range(_FOLDS):
        train_samples = [
            [text for i, text in enumerate(texts) if i % _FOLDS != fold] or texts
            for texts in samples
        ]
        dictionaries = [_train_dictionary(texts) for texts in train_samples]
        for features, texts in zip(out_of_fold_features, samples):
            features.append(_compute_features(texts[fold::_FOLDS], *dictionaries))
    coefs = _fit_calibration(
        [np.concatenate(features) for features in out_of_fold_features], class_sizes
    )
    return CompressionClassifier(*map(_train_dictionary, samples), coefs)


def _sample_texts(
    texts: DataFrame, sampled_labels: DataFrame, rows: int, size: int
) -> list[list[bytes]]:
    """Collect distinct, untruncated texts for the sampled ids, up to ``rows`` texts and ``size`` bytes per class."""
    labelled = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("label", "text")
        .distinct()
    )
    labelled = materialize(
        labelled.withColumn("lot", xxhash64("label", "text")), "labelled"
    )
    samples = []
    for label in (0, 1):
        class_df = labelled.filter(col("label") == label)
        hashes = []
        remaining_bytes = size
        for row_hash, length in (
            class_df.select("lot", octet_length("text")).orderBy("lot").take(rows)
        ):
            if length <= remaining_bytes:
                hashes.append((row_hash,))
                remaining_bytes -= length
        sample_df = class_df.join(
            broadcast(create_local_df(texts.sparkSession, hashes, "lot bigint")), "lot"
        )
        sample_rows = sample_df.select("lot", col("text").cast("binary")).collect()
        samples.append([bytes(text) for _, text in sorted(sample_rows)])
    return samples


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4000,
    bytes_per_class: int = 16 << 20,
    seed: int = DEFAULT_SEED,
) -> CompressionClassifier:
    """Train a classifier on the texts whose ``doc_id`` has a ``label`` of 1 (good) or 0 (bad) in ``labels``.

    Training uses a seeded sample of untruncated texts, bounded by ``rows_per_class`` and ``bytes_per_class``.
    The class prior is computed over all labelled documents.

    Labels that are null, neither 0 nor 1, conflicting or without a matching document are ignored, as are
    null ids and other columns. Duplicate labels and texts count once. If a class has no text, every score
    is the smoothed fraction of good labels, which is 0.5 when there are no labels.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .withColumn("label", col("label").cast("int"))
    )
    class_filters = [col("label") == label for label in (0, 1)]
    valid_labels, class_sizes = materialize_measured(
        valid_labels, "labels", *map(count_if, class_filters)
    )
    sort_key = random_bits(seed, "quality sample", "doc_id")
    rows = [
        row
        for cond in class_filters
        for row in valid_labels.filter(cond).orderBy(sort_key).take(rows_per_class)
    ]
    sampled_labels = create_local_df(docs.sparkSession, rows, valid_labels.schema)
    return fit_classifier(
        _sample_texts(texts, sampled_labels, rows_per_class, bytes_per_class),
        class_sizes,
    )


def score_documents(
    docs: DataFrame, model: CompressionClassifier, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``), keeping duplicates and null ids."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: CompressionClassifier, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, with all their columns. Requires no shuffle."""
    return docs.filter(model.score() >= threshold)
