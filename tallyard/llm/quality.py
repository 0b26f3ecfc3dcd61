"""Document quality scoring with a pairwise preference model (Bradley and Terry, 1952).

Each document's strength is a linear function of its features, and the probability that one document is preferred to
another is the logistic function of their difference in strength. Strengths are only relative, so the keep/reject
threshold is calibrated after fitting, at a quantile of the strengths across the whole corpus.
"""

import math
import string
from dataclasses import dataclass, replace
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, xxhash64

from tallyard.llm.tasks import utf8, with_arrow_columns
from tallyard.llm.texts import Texts

KEEP_THRESHOLD = 0.7
PAIRS_PER_DOCUMENT = 4
L2_PENALTY = 1e-3

# Byte classes whose relative frequency in a text is used as a feature.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "exclamations": "!?",
    "commas": ",;:",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
WORD_FEATURES = (
    "log_words",
    "log_word_length",
    "short_words",
    "plain_words",
    "distinct_words",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)
FEATURE_COUNT = len(BYTE_CLASSES) + len(WORD_FEATURES)

_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_FEATURE_LIMIT = 4.0
_STRENGTH_LIMIT = 256
_BINS_PER_UNIT = 256
_NEWTON_STEPS = 25


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Weights for standardised features, the strength threshold for keeping a text, and the corpus fraction below it."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    reject_share: float = 0.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Return z-scores relative to the training sample, clipped so that no outlier feature dominates."""
        return np.clip(
            (features - self.centre) / self.scale, -_FEATURE_LIMIT, _FEATURE_LIMIT
        )

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Return the Bradley-Terry strength of each text. Blank texts get the minimum strength."""
        features = extract_text_features(texts)
        strengths = (self.standardised(features) * self.weights).sum(axis=1)
        return np.where(
            features.any(axis=1),
            strengths.clip(1 - _STRENGTH_LIMIT, _STRENGTH_LIMIT),
            -_STRENGTH_LIMIT,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples_per_label: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the model on document pairs in which label 1 is preferred to label 0, then calibrate the threshold.

    The weights are fitted on at most ``max_examples_per_label`` documents per label, sampled by a hash of the id.
    The threshold is the ``reject_share`` quantile of the strengths of all non-blank documents. By default it is the
    quantile that minimises misclassifications across all labelled documents.

    Labels are ignored if they are null, are neither 0 nor 1, conflict for the same id, or have no matching document.
    Duplicate labels count once. Unless both classes are present there are no pairs, and every non-blank text is kept.
    """
    texts = documents.select(
        col(id_column).alias("id"), utf8(text_column).alias("text")
    )
    valid_labels = (
        labels.filter(col(label_column).isin(0, 1))
        .groupBy(col(id_column).alias("id"))
        .agg(F.min(label_column).alias("label"), F.max(label_column).alias("highest"))
        .filter("id IS NOT NULL AND label = highest")
        .drop("highest")
    )
    model = _fit_weights(
        *_sample_training_features(texts, valid_labels, max_examples_per_label)
    )
    return _calibrate_threshold(model, texts, valid_labels, reject_share)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Append ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``KEEP_THRESHOLD``, otherwise 0).

    The score is the probability of being preferred to a fixed baseline, chosen so that a document at the model's
    threshold scores ``KEEP_THRESHOLD``. It depends only on the text, so identical texts get the same score. Null and
    blank texts score 0.
    """
    baseline_strength = model.threshold - math.log(
        KEEP_THRESHOLD / (1 - KEEP_THRESHOLD)
    )

    def score_batch(texts: pa.Array) -> tuple:
        probability = _logistic(model.strengths(texts) - baseline_strength)
        return probability, (probability >= KEEP_THRESHOLD).astype(np.int32)

    return with_arrow_columns(
        documents, "score double, predicted int", score_batch, utf8(text_column)
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text: square roots of the ``BYTE_CLASSES`` frequencies, then ``WORD_FEATURES``.

    Blank texts get a zero vector.
    """
    features = np.zeros((len(texts), FEATURE_COUNT))
    for row, text in zip(features, Texts.of(texts)):
        if words := text.lower().split():
            lines = list(filter(None, text.splitlines()))
            trigrams = set(zip(words, islice(words, 1, None), islice(words, 2, None)))
            word_lengths = np.fromiter(map(len, words), np.int64, len(words))
            row[:] = (
                *np.sqrt(
                    np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                    @ _BYTE_CLASS_MATRIX
                    / len(text)
                ),
                math.log1p(len(words)),
                math.log(word_lengths.sum() / len(words)),
                np.count_nonzero(word_lengths <= 3) / len(words),
                sum(map(bytes.isalpha, words)) / len(words),
                len(set(words)) / len(words),
                math.sqrt(sum(map(eq, words, islice(words, 1, None))) / len(words)),
                max(0, len(words) - 2 - len(trigrams)) / len(words),
                1 - len(set(lines)) / len(lines),
            )
    return features


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _sample_training_features(
    texts: DataFrame, labels: DataFrame, max_per_label: int
) -> list[np.ndarray]:
    """Return the positive and negative feature matrices, sampling up to ``max_per_label`` ids each in hash order."""
    matched = labels.join(texts.select("id"), "id", "left_semi").withColumn(
        "lot", xxhash64("id")
    )
    positives, negatives = (
        matched.filter(col("label") == label).orderBy("lot").limit(max_per_label)
        for label in (1, 0)
    )

    def extract_feature_lists(column: pa.Array) -> tuple:
        return (
            pa.FixedSizeListArray.from_arrays(
                extract_text_features(column).ravel(), FEATURE_COUNT
            ),
        )

    sample = texts.join(broadcast(positives.union(negatives)), "id")
    rows = with_arrow_columns(
        sample, "features array<double>", extract_feature_lists, col("text")
    ).select("lot", "features", "label")
    rows = rows.distinct().orderBy("lot", "features").limit(2 * max_per_label).toArrow()
    features = (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    return [
        features[(rows["label"].to_numpy() == label) & features.any(axis=1)]
        for label in (1, 0)
    ]


def _fit_weights(positives: np.ndarray, negatives: np.ndarray) -> QualityModel:
    """Minimise the pairwise logistic loss on positive-minus-negative feature differences using Newton's method."""
    weights = np.zeros(FEATURE_COUNT)
    if not len(positives) or not len(negatives):
        return QualityModel(np.zeros(FEATURE_COUNT), np.ones(FEATURE_COUNT), weights)
    features = np.vstack([positives, negatives])
    model = QualityModel(
        features.mean(axis=0), np.maximum(features.std(axis=0), 0.05), weights
    )
    pair_ids = np.arange(PAIRS_PER_DOCUMENT * len(features))
    shuffled_ids = np.random.default_rng(0).permutation(pair_ids)
    diffs = (
        model.standardised(positives)[pair_ids % len(positives)]
        - model.standardised(negatives)[shuffled_ids % len(negatives)]
    )
    for _ in range(_NEWTON_STEPS):
        residuals = _logistic(-diffs @ weights)
        gradient = L2_PENALTY * weights - residuals @ diffs / len(pair_ids)
        hessian = L2_PENALTY * np.eye(FEATURE_COUNT) + (
            diffs.T * (residuals * (1 - residuals))
        ) @ diffs / len(pair_ids)
        weights = weights - np.linalg.solve(hessian, gradient)
    return replace(model, weights=weights)


def _calibrate_threshold(
    model: QualityModel, texts: DataFrame, labels: DataFrame, reject_share: float | None
) -> QualityModel:
    """Select the threshold from a histogram of all strengths. The bin count is bounded regardless of corpus size."""
    histogram = (
        with_arrow_columns(
            texts,
            "strength double",
            lambda column: (model.strengths(column),),
            col("text"),
        )
        .filter(col("strength") > -_STRENGTH_LIMIT)
        .join(labels, "id", "left")
        .groupBy(F.round(col("strength") * _BINS_PER_UNIT).alias("step"))
        .agg(count("*"), count_if(col("label") == 1) - count_if(col("label") == 0))
        .toArrow()
        .sort_by("step")
    )
    if not len(histogram):
        return replace(model, threshold=-1.0)
    bins, doc_counts, net_positives = (
        column.to_numpy() for column in histogram.columns
    )
    padded_bins = np.r_[
        bins[0] - 2 * _BINS_PER_UNIT, bins, bins[-1] + 2 * _BINS_PER_UNIT
    ]
    thresholds = (padded_bins[:-1] + padded_bins[1:]) / 2 / _BINS_PER_UNIT
    reject_shares = np.r_[0, np.cumsum(doc_counts)] / doc_counts.sum()
    relative_errors = np.r_[0, np.cumsum(net_positives)]
    if not model.weights.any():
        best_idx = 0
    elif reject_share is None:
        minima = np.flatnonzero(relative_errors == relative_errors.min())
        best_idx = minima[
            np.argmin(
                np.abs(
                    thresholds[minima]
                    - (thresholds[minima[0]] + thresholds[minima[-1]]) / 2
                )
            )
        ]
    else:
        best_idx = np.argmin(np.abs(reject_shares - reject_share))
    return replace(
        model,
        threshold=float(thresholds[best_idx]),
        reject_share=float(reject_shares[best_idx]),
    )
