"""Quality of texts: a linear classifier on n-gram indicators that are scaled by how well each tells the classes apart."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridstar.llm.hashing import hash_spans
from gridstar.llm.hashing import ngram_hashes
from gridstar.llm.hashing import text_blocks
from gridstar.llm.hashing import word_bounds
from gridstar.llm.hashing import word_hashes
from gridstar.llm.training import collect_features
from gridstar.llm.training import score_texts

BITS = 18
REPEATED = np.uint64(0x5851F42D4C957F2D)

# Bytes by kind: small letters and those beyond ASCII, capital letters, digits; every other byte is a kind of its own.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[ord("a") : ord("z") + 1] = ord("a")
SHAPE[128:] = ord("a")
SHAPE[ord("A") : ord("Z") + 1] = ord("A")
SHAPE[ord("0") : ord("9") + 1] = ord("0")


def ngram_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Words, and runs of one to three word shapes, of every text.

    A shape shows capitals, digits and punctuation but no lengths.  A word
    that repeats the one before it has a shape of its own.
    """
    for low, _, text, offsets in text_blocks(column):
        words, rows = word_hashes(text, offsets)
        kinds = SHAPE[text]
        keep = np.ones(len(text), dtype=bool)
        keep[1:] = kinds[1:] != kinds[:-1]
        keep[offsets[:-1][offsets[:-1] < len(text)]] = True
        moved = np.concatenate([[0], np.cumsum(keep)])
        start, end, _ = word_bounds(text, offsets)
        shapes = hash_spans(kinds[keep], moved[start], moved[end])
        repeated = np.append(False, words[1:] == words[:-1])[: len(words)]
        repeated[rows[:-1][rows[:-1] < len(words)]] = False  # the word before is another text's
        shapes[repeated] ^= REPEATED
        grams = [words] + [ngram_hashes(shapes, n) for n in (1, 2, 3)]
        grams = [(g >> np.uint64(64 - BITS)).astype(np.int32) for g in grams]
        for row, (first, last) in enumerate(zip(rows[:-1], rows[1:], strict=True), low):
            yield row, np.unique(np.concatenate([g[first : max(first, last - lost)] for g, lost in zip(grams, (0, 0, 1, 2), strict=True)]))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        margins = np.array([self.weights[found].sum(dtype=np.float64) for _, found in ngram_features(column)])
        return 1 / (1 + np.exp(-2 * np.clip(margins + self.bias, -30, 30)))


def fit_quality(texts: DataFrame, cost: float = 0.05, passes: int = 20, seed: int = 7) -> QualityModel:
    """Learn from ``text`` and ``label`` (1: good, 0: bad) of a bounded sample.

    Every n-gram indicator is scaled by the logarithm of the ratio of its
    shares in the two classes.  Dual coordinate descent then minimises the
    hinge loss, in which both classes weigh alike.  Without rows of both
    classes every text gets the share of good rows.
    """
    rows, label = collect_features(texts, ngram_features)
    good = label == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0 if len(good) == 0 else 5.0 * (1 if good.all() else -1))
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == side]), minlength=1 << BITS) + 1.0 for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    sign = np.where(good, 1.0, -1.0)
    most = cost * len(rows) / (2 * np.where(good, good.sum(), (~good).sum()))
    scale = [ratio[r] / max(1.0, np.sqrt(len(r))) for r in rows]  # long and short texts have alike norms
    norms = np.array([x @ x + 1 for x in scale])
    weights, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ scale[i] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), most[i])
            if (step := (new - alpha[i]) * sign[i]) != 0:
                weights[rows[i]] += step * scale[i]
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-3 * cost:
            break
    return QualityModel((weights * ratio).astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; null texts count as empty."""
    return score_texts(docs, model.scores)
