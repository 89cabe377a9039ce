"""A toxicity classifier: logistic regression over hashed word n-grams, fitted by FTRL-proximal.

Every weight has its own learning rate, and the L1 penalty leaves all but the telling n-grams at
zero, so the model is a short sparse vector that is cheap to broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tidewatch.llm.features import BITS, DIMENSIONS, calibrate, grams, labelled_sample, linear_score, plain_words
from tidewatch.llm.words import split_words

SAMPLE = 20_000
STEMS = (4, 5)  # letters of a word's start that stand for its inflected forms
BIAS = 0  # feature number that every text has


def toxicity_features(texts: pa.Array) -> np.ndarray:
    """Words, their stems, pairs of neighbours, and pairs with one word between them."""
    words = split_words(texts)
    owners, (plain, *stems) = words.owners(), plain_words(words, STEMS)
    every_text = (np.arange(len(texts), dtype=np.int64) << BITS) | BIAS
    return np.concatenate([every_text, grams(plain, owners, (), 11), grams(plain, owners, (1,), 12), grams(plain, owners, (2,), 13),
                           *(grams(stem, owners, (), 20 + letters) for stem, letters in zip(stems, STEMS, strict=True))])


def fit(features: list[np.ndarray], labels: np.ndarray, rate: float = 0.5, beta: float = 1.0, l1: float = 3.0, l2: float = 1.0,
        passes: int = 3) -> np.ndarray:
    """Weights by FTRL-proximal over the texts in the order given; each pass starts from the last.

    Every fifth text is held back to turn margins into probabilities.
    """
    labels = np.asarray(labels)
    gathered, squares = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)

    def current(found: np.ndarray | slice) -> np.ndarray:
        z = gathered[found]
        pull = np.where(found == BIAS, 0, l1) if isinstance(found, np.ndarray) else l1
        return np.where(np.abs(z) <= pull, 0, (np.sign(z) * pull - z) / ((beta + np.sqrt(squares[found])) / rate + l2))

    for _ in range(passes):
        for i in np.flatnonzero(np.arange(len(labels)) % 5 != 4):
            found, label = features[i], labels[i]
            weights = current(found)
            error = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
            grown = squares[found] + error * error
            gathered[found] += error - (np.sqrt(grown) - np.sqrt(squares[found])) / rate * weights
            squares[found] = grown
    weights = current(np.arange(DIMENSIONS))
    if len(np.unique(labels[4::5])) == 2:
        slope, intercept = calibrate(np.array([weights[f].sum() for f in features[4::5]]), labels[4::5])
        weights *= slope
        weights[BIAS] += intercept
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", most: int = SAMPLE) -> np.ndarray:
    """Fit on at most ``most`` of the labelled documents for which ``usable`` holds."""
    return fit(*labelled_sample(docs, labels, label, usable, most, toxicity_features))


def toxicity_score(text: Column, weights: np.ndarray) -> Column:
    """The chance that a whole text is toxic, from 0 to 1; null and empty texts get that of the bias."""
    return linear_score(text, weights, 0.0, toxicity_features)
