"""Toxicity of texts: sparse logistic regression over hashed words, word pairs and pairs with a gap."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridstar.llm.hashing import ngram_hashes
from gridstar.llm.hashing import text_blocks
from gridstar.llm.hashing import word_hashes
from gridstar.llm.training import collect_features
from gridstar.llm.training import score_texts

BITS = 20

# Letters, digits and all bytes beyond ASCII make words here, so punctuation doesn't hide one.
IS_TERM = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])


def _grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    for low, _, text, offsets in text_blocks(column):
        words, rows = word_hashes(text, offsets, IS_TERM)
        grams = [words, ngram_hashes(words, 2), ngram_hashes(words, 2, gaps=(0, 2))]
        yield low, rows, [(g >> np.uint64(64 - BITS)).astype(np.int32) for g in grams]


def ngram_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Distinct words, neighbouring pairs and pairs with one word between, hashed, of every text."""
    for low, rows, grams in _grams(column):
        for row, (first, last) in enumerate(zip(rows[:-1], rows[1:], strict=True), low):
            yield row, np.unique(np.concatenate([g[first : max(first, last - lost)] for g, lost in zip(grams, (0, 1, 2), strict=True)]))


@dataclass(frozen=True)
class ToxicityModel:
    """The few features that count, with their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.features] = self.weights
        margin = np.full(len(column), self.bias)
        for low, rows, grams in _grams(column):
            seen = []
            for gram, lost in zip(grams, (0, 1, 2), strict=True):
                at = np.flatnonzero(table[gram])
                row = np.searchsorted(rows, at, "right") - 1
                inside = at + lost < rows[row + 1]  # an n-gram never runs on into the next text
                seen.append(row[inside].astype(np.int64) << BITS | gram[at[inside]])
            found = np.unique(np.concatenate(seen))
            np.add.at(margin, low + (found >> BITS), table[found & ((1 << BITS) - 1)])
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_toxicity(
    texts: DataFrame, rate: float = 3.0, smoothing: float = 1.0, l1: float = 8.0, l2: float = 0.0, passes: int = 4, seed: int = 7
) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (1: toxic) of a bounded sample, by follow-the-regularised-leader steps.

    Every feature has its own learning rate, which falls as its gradients add
    up, and stays at zero until they exceed ``l1``.  Without rows the score is
    0.5 everywhere.
    """
    rows, label = collect_features(texts, ngram_features)
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    penalty = np.full(len(z), l1)
    penalty[-1] = 0  # the last weight is the bias

    def weights(at) -> np.ndarray:
        over = np.abs(z[at]) - penalty[at]
        return np.where(over > 0, -np.sign(z[at]) * over / ((smoothing + np.sqrt(n[at])) / rate + l2), 0.0)

    rng = np.random.default_rng(seed)
    rows = [np.append(r, 1 << BITS) for r in rows]
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-min(max(w.sum(), -30), 30))) - label[i]
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    final = weights(np.arange(len(z)))
    kept = np.flatnonzero(final[:-1])
    return ToxicityModel(kept.astype(np.int32), final[kept].astype(np.float32), float(final[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row; null texts count as empty."""
    return score_texts(docs, model.scores)
