"""A text quality classifier: support vectors over naive Bayes features.

Texts are described by which n-grams of words and of word shapes they hold. Each indicator is
scaled by the log ratio of its smoothed frequencies in good and poor texts, and a linear
hinge-loss model is fitted to the scaled, unit-length vectors by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tidewatch.llm.features import DIMENSIONS, calibrate, grams, labelled_sample, linear_score, plain_words, word_shapes
from tidewatch.llm.words import split_words

# Labelled texts used for fitting, at most. Their features pass through the driver.
SAMPLE = 12_000


@dataclass
class QualityModel:
    weights: np.ndarray  # of an indicator, scaled by its ratio
    ratios: np.ndarray
    slope: float  # turns a margin into log odds
    intercept: float


def quality_features(texts: pa.Array) -> np.ndarray:
    """Words, and runs of up to three word shapes."""
    words = split_words(texts)
    owners, (plain,), shapes = words.owners(), plain_words(words), word_shapes(words)
    return np.concatenate([grams(plain, owners, (), 1), grams(shapes, owners, (), 2), grams(shapes, owners, (1,), 3),
                           grams(shapes, owners, (1, 2), 4)])


def fit(features: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit to texts given as distinct feature numbers with labels 0 and 1.

    Every fifth text is held back to turn margins into probabilities. With one class only, all
    scores are that class's smoothed share.
    """
    labels = np.asarray(labels)
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(DIMENSIONS), np.zeros(DIMENSIONS), 0.0, float(np.log(share / (1 - share))))
    back = np.arange(len(labels)) % 5 == 4
    seen = [np.bincount(np.concatenate([f for f, y, b in zip(features, labels, back, strict=True) if y == side and not b]
                                       or [np.zeros(0, np.int32)]), minlength=DIMENSIONS) + 1.0 for side in (0, 1)]
    ratios = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    lengths = np.array([max(np.sqrt(np.square(ratios[f]).sum()), 1e-9) for f in features])
    weights, bias, signs = np.zeros(DIMENSIONS), 0.0, 2.0 * labels - 1
    # The rarer class weighs as much as the other.
    costs = cost * len(labels) / (2 * np.bincount(labels, minlength=2)[labels])
    duals, rng = np.zeros(len(labels)), np.random.default_rng(5)
    for _ in range(passes):
        for i in rng.permutation(np.flatnonzero(~back)):
            found = features[i]
            scaled = ratios[found] / lengths[i]
            gradient = signs[i] * (weights[found] @ scaled + bias) - 1
            new = min(max(duals[i] - gradient / 2, 0), costs[i])  # each vector has length 1, and 1 more for the bias
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[found] += step * scaled
                bias += step
                duals[i] = new
    weights *= ratios
    margins = np.array([weights[f].sum() / length for f, length, b in zip(features, lengths, back, strict=True) if b]) + bias
    slope, intercept = calibrate(margins, labels[back])
    return QualityModel(weights, ratios, slope, intercept + slope * bias)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", most: int = SAMPLE) -> QualityModel:
    """Fit on at most ``most`` of the labelled documents for which ``usable`` holds."""
    return fit(*labelled_sample(docs, labels, label, usable, most, quality_features))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance that a whole text is good, from 0 to 1.

    Null and empty texts hold no n-grams and get the score of the model's bias.
    """
    return linear_score(text, model.weights * model.slope, model.intercept, quality_features, model.ratios.astype(np.float32))
