"""Targets against repeated resharing, and words taken against the targets."""

import re

from gridstar.llm.mixing import mix_sources
from gridstar.llm.mixing import mixed_documents


def reshared(sizes, weights, share, most):
    """Targets by sharing the excess of full sources again until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, set(names)
    while True:
        rest = share * sum(sizes.values()) - sum(full.values())
        level = {s: rest * weight[s] / sum(weight[t] for t in left) for s in left}
        over = [s for s in left if level[s] >= most * sizes[s]]
        if not over:
            return full | level
        for s in over:
            full[s] = most * sizes[s]
            left.discard(s)
        if not left:
            return full


def test_sources_meet_their_targets(spark):
    rows = [(i, f"é w{i} " * (i % 50), ("b", "a", "é", None, "big", "")[min(i % 7, 5) if i % 3 else 4], 1) for i in range(900)]
    rows += [(None, "one two", "a", 1), (5, "x y z", "b", 1), (5, "x y z", "b", 1), (6, None, "only empty", 1), (7, "long " * 90_000, "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    for options in ({}, {"weights": (1, 9), "share": 2.0}, {"share": 0.3}):
        got = mix_sources(docs.repartition(3), **options).collect()
        assert len(got) == len(rows)
        assert sorted(r.size for r in got) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _, _ in rows)
        sizes = {}
        for _, text, source, _ in rows:
            sizes[source] = sizes.get(source, 0) + len((text or "").split())
        wanted = reshared(sizes, options.get("weights", (5, 2, 1)), options.get("share", 1.5), 2.0)
        assert all(0 <= r.taken <= 2 * r.size for r in got)
        by_target = {}
        for r in got:
            by_target[r.source_size, r.target] = by_target.get((r.source_size, r.target), 0) + r.taken
        assert sorted({round(t, 6) for _, t in by_target}) == sorted({round(t, 6) for t in wanted.values()})
        assert all(abs(taken - target) < 1.001 for (_, target), taken in by_target.items())
        assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5), **options).collect()))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_mixed_documents_repeat_and_cut_texts(spark):
    rows = [(i, f"  é{i}  w\n" + "x " * (i % 9), "ab"[i % 3 == 0], i) for i in range(200)] + [(900, None, "a", 1), (901, " ", "a", 1), (None, "q r", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    words = {}
    for r in mixed_documents(docs).collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
        whole = next(t for d, t, _, _ in rows if d == r.doc_id)
        assert r.text == whole or whole.lstrip().startswith(r.text)
    assert words == {r.doc_id: r.taken for r in mix_sources(docs).collect() if r.taken}
