"""Features and fitted weights of the text classifiers against plain versions; all texts are made up for the test."""

import math
import random
import re

import numpy as np
import pyarrow as pa

from gridstar.llm import quality
from gridstar.llm import toxicity
from gridstar.llm.training import collect_features

TEXTS = ["One, two two Three", "three ONE one, 12 12 x9", None, "", "x9", "x9 X9 é! É", " \tone\ntwo  don't stop", "two two", "!!", "stop stop-gap don't"]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def grams(words, *steps):
    return {tuple(words[i + s] for s in steps) + (steps,) for i in range(len(words) - steps[-1])}


def quality_grams(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    kinds = ["".join("a" if c.islower() or c > "\x7f" else "A" if c.isupper() else "0" if c.isdigit() else c for c in w) for w in found]
    same = [i > 0 and lower(found[i]) == lower(found[i - 1]) for i in range(len(found))]
    shapes = [(re.sub(r"(?s)(.)\1+", r"\1", k), s) for k, s in zip(kinds, same, strict=True)]
    return {lower(w) for w in found} | grams(shapes, 0) | grams(shapes, 0, 1) | grams(shapes, 0, 1, 2)


def toxicity_grams(text):
    found = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text or ""))
    return grams(found, 0) | grams(found, 0, 1) | grams(found, 0, 2)


def test_features_equal_plain_ones():
    """Hashes say nothing by themselves, but texts must have as many, and as many in common, as plain features."""
    for features, plain in ((quality.ngram_features, quality_grams), (toxicity.ngram_features, toxicity_grams)):
        hashed = [set(found.tolist()) for _, found in features(pa.array(TEXTS))]
        wanted = [plain(t) for t in TEXTS]
        assert [[len(a & b) for b in hashed] for a in hashed] == [[len(a & b) for b in wanted] for a in wanted]


def labelled(spark):
    rng = random.Random(3)
    rows = [(" ".join(rng.choices("abcdefgh" if i % 3 else "efghijkl", k=12)), int(i % 3 == 0)) for i in range(60)]
    return spark.createDataFrame(rows, "text string, label int")


def test_quality_weights_minimise_the_hinge_loss(spark):
    texts, cost = labelled(spark), 0.05
    rows, label = collect_features(texts, quality.ngram_features)
    good, counts = label == 1, np.ones((2, 1 << quality.BITS))
    for row, side in zip(rows, label, strict=True):
        counts[side, row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    dense = np.zeros((len(rows), len(ratio) + 1))
    for i, row in enumerate(rows):
        dense[i, row], dense[i, -1] = ratio[row] / math.sqrt(len(row)), 1
    dense *= np.where(good, 1, -1)[:, None]
    products, most = dense @ dense.T, cost * len(rows) / 2 / np.where(good, good.sum(), (~good).sum())
    alpha, step = np.zeros(len(rows)), 1 / np.linalg.norm(products, 2)
    for _ in range(20_000):  # projected gradient steps on the whole dual problem
        alpha = np.clip(alpha + step * (1 - products @ alpha), 0, most)
    want = alpha @ dense
    model = quality.fit_quality(texts, cost, passes=2000)
    assert np.allclose(model.weights, want[:-1] * ratio, atol=0.01 * np.abs(want[:-1] * ratio).max())
    assert abs(model.bias - want[-1]) < 0.01


def test_toxicity_weights_equal_plain_steps(spark):
    texts, rate, smoothing, l1, l2 = labelled(spark), 1.5, 1.0, 0.5, 0.1
    rows, label = collect_features(texts, toxicity.ngram_features)
    z, n = {}, {}

    def weight(f):
        shrunk = max(0.0, abs(z.get(f, 0.0)) - (0 if f == "bias" else l1))
        return -math.copysign(shrunk, z.get(f, 0.0)) / ((smoothing + math.sqrt(n.get(f, 0.0))) / rate + l2)

    order = np.random.default_rng(7)
    for _ in range(2):
        for i in order.permutation(len(rows)):
            found = {f: weight(f) for f in [*rows[i].tolist(), "bias"]}
            slope = 1 / (1 + math.exp(-sum(found.values()))) - label[i]
            for f, w in found.items():
                before = n.get(f, 0.0)
                n[f] = before + slope**2
                z[f] = z.get(f, 0.0) + slope - (math.sqrt(n[f]) - math.sqrt(before)) / rate * w
    want = {f: weight(f) for f in z if f != "bias" and weight(f)}
    model = toxicity.fit_toxicity(texts, rate, smoothing, l1, l2, passes=2)
    assert dict(zip(model.features.tolist(), model.weights.tolist(), strict=True)).keys() == want.keys()
    assert all(math.isclose(w, want[f], rel_tol=1e-4, abs_tol=1e-6) for f, w in zip(model.features.tolist(), model.weights.tolist(), strict=True))
    assert math.isclose(model.bias, weight("bias"), rel_tol=1e-6)
