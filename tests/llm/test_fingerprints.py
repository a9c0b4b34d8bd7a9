"""Winnowing against its definition, and edits against the documents that follow."""

import hashlib
import random

import numpy as np

from gridstar.llm import fingerprints


def test_selection_equals_definition():
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab é𝒳", k=k)) for k in (1, 2, 5, 8, 9, 30, 200, 201)] + ["a" * 90]
    for text in texts:
        gram, window = min(5, len(text)), 7
        hashes = [int(fingerprints.winnow(text[i : i + gram], gram, 1)[0, 0]) for i in range(len(text) - gram + 1)]
        window = min(window, len(hashes))
        want = {max((-h, i) for i, h in enumerate(hashes) if at <= i < at + window)[1] for at in range(len(hashes) - window + 1)}
        assert fingerprints.winnow(text, 5, 7).tolist() == [[hashes[i], i] for i in sorted(want)]
    assert len(fingerprints.winnow("")) == 0


def test_shared_passage_is_always_found():
    rng = np.random.default_rng(0)
    letters = np.array(list("abcdefgh "))
    passage = "".join(rng.choice(letters, fingerprints.GRAM + fingerprints.WINDOW - 1))
    for size in (0, 10, 400):
        a, b = ("".join(rng.choice(letters, size)) + passage + "".join(rng.choice(letters, size)) for _ in range(2))
        assert set(fingerprints.winnow(a)[:, 0]) & set(fingerprints.winnow(b)[:, 0])


def test_next_documents_across_stretches(spark):
    rng = random.Random(9)
    rows = [(i * 7, "".join(rng.choices("abc é𝒳\n", k=rng.choice([0, 1, 5, 80, 300]))), "x") for i in range(120)]
    rows += [(None, "no id", "x"), (70, "again", "x"), (70, "again", "x"), (9, None, "x"), (1 << 60, "z" * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stretch string")
    ordered = sorted(((d, t or "") for d, t, _ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = []
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprints.as_text(fingerprints.winnow(edited))))
    for range_rows in (11, 10_000):
        got = fingerprints.compare_with_next(docs.repartition(4), range_rows).collect()
        assert sorted(((r.doc_id, r.n_chars, r.edited_sha256, r.edited_fingerprint) for r in got), key=str) == sorted(want, key=str)
        assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert fingerprints.compare_with_next(docs.limit(0)).count() == 0
