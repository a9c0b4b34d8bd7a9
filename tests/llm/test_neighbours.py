"""Nearest vectors against a full search."""

import numpy as np
from pyspark.sql import functions as F

from gridstar.llm import neighbours


def brute_force(rows, asked, count):
    rows = [(i, np.array(v, np.float64)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    found = {}
    for query_id, query in rows:
        if asked(query_id):
            scores = [(-float((v * query).sum()), i) for i, v in rows if i != query_id]
            found[query_id] = [i for _, i in sorted(scores)[:count]]
    return found


def search(spark, rows, count=20):
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<float>, score double").repartition(3)
    found = neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0"), count).orderBy("query_id", "rank").collect()
    out = {}
    for r in found:
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_with_odd_vectors_and_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "INDEX_ROWS", 700)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 60)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 32)).astype(np.float32)
    vectors[500:900] = vectors[500]  # a vector that many rows share: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 32), (5040, [float("nan")] * 32), (5060, [1.0, None] * 16), (5080, []), (None, rows[3][1])]
    got, want = search(spark, rows), brute_force(rows, lambda i: i % 20 == 0, 20)
    assert got.keys() == want.keys()
    assert got[500] == [*range(501, 521)]
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9


def test_vectors_meet_those_of_their_length(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=24 if i % 3 else 8).astype(np.float32).tolist()) for i in range(300)] + [(400, [1.0] * 40), (421, [1.0] * 50)]
    got, want = search(spark, rows), {}
    for dims in (8, 24):
        want |= brute_force([r for r in rows if len(r[1]) == dims], lambda i: i % 20 == 0, 20)
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9
    table, other = (spark.createDataFrame(r, "vec_id long, embedding array<float>") for r in (rows[:50], [(1, [1.0] * 5)]))
    assert neighbours.nearest_vectors(table, other).count() == 0


def test_recall_with_ids_sorted_by_cluster(spark):
    """The smallest ids form a tight group, which says nothing of how far apart others are."""
    rng = np.random.default_rng(5)
    near = rng.normal(size=64) + 0.3 * rng.normal(size=(400, 64))
    wide = rng.normal(size=(4, 1, 64)) + 0.6 * rng.normal(size=(4, 1000, 64))
    vectors = np.concatenate([near, *wide])
    rows = [(i, v.tolist()) for i, v in enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32))]
    got, want = search(spark, rows), brute_force(rows, lambda i: i % 20 == 0, 20)
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want if q >= 400]) >= 0.95


def test_few_rows_return_all_and_none_return_none(spark):
    rows = [(i, [float(i), 1.0, -1.0]) for i in range(0, 100, 10)]
    assert search(spark, rows) == brute_force(rows, lambda i: i % 20 == 0, 20)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(empty, empty).count() == 0


def test_index_returns_every_code_within_the_radius():
    codes = np.random.default_rng(2).integers(0, 1 << 16, size=(3000, 4)).astype(np.uint16)
    index = neighbours.MultiIndex(codes)
    for radius in (0, 3, 17, 26):
        near = np.flatnonzero(np.bitwise_count(codes ^ codes[7]).sum(axis=1) <= radius)
        assert index.within(codes[7], radius).tolist() == near.tolist()
