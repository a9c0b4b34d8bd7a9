"""Similar documents against a brute-force comparison of every pair."""

import random
import re

from gridstar.llm import ngram_join
from gridstar.llm.ngram_join import drop_similar
from gridstar.llm.ngram_join import similar_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows, percent=75):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            groups[find(i)] = min(groups.get(find(i), doc_id), doc_id)
    return sorted(
        ((d, len(s), groups.get(find(i)) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=str
    )


def made_up_rows():
    """Random words (made up for the test), edited copies at many distances, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ñandú"]
    passage = rng.choices(vocabulary, k=30)
    rows = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 7, 20, 60, 150]))
        if rng.random() < 0.4:
            base += passage
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t", "one", "ONE", "one two", "a b c", "w1 " * 3000, rows[0], rows[0].upper()]
    rng.shuffle(rows)
    return [*enumerate(rows, 10), (None, rows[3]), (12, rows[2]), (12, rows[2]), (None, None)]


def result(spark, rows, **options):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, size int, root string")
    return sorted((tuple(r) for r in similar_documents(docs.repartition(3), **options).collect()), key=str)


def test_links_equal_brute_force(spark):
    rows = made_up_rows()
    assert result(spark, rows) == brute_force(rows)


def test_groups_cut_in_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("gridstar.llm.ngram_join.TREE_SHINGLES", 300)
    rows = made_up_rows()
    assert result(spark, rows, percent=60) == brute_force(rows, 60)


def test_empty_table(spark):
    assert result(spark, []) == []


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, size int")
    groups = brute_force(rows)
    kept = sorted(r.doc_id for r in drop_similar(docs).collect() if r.doc_id is not None)
    assert kept == sorted({c for d, n, c in groups if c is not None and n} | {d for d, n, c in groups if d is not None and not n})


def test_phrases_of_many_texts_leave_unrelated_ones_apart(spark, monkeypatch):
    """Made-up texts of words of their own and a few phrases that many share."""
    compared = []
    mark_likely = ngram_join.mark_likely
    monkeypatch.setattr(ngram_join, "mark_likely", lambda df, keys, column: compared.append(keys) or mark_likely(df, keys, column))
    monkeypatch.setattr(ngram_join, "NEIGHBOURS", 2)
    monkeypatch.setattr(ngram_join, "COMMON_FROM", 1000)
    monkeypatch.setattr(ngram_join, "TREE_SHINGLES", 1000)
    rng = random.Random(3)
    phrases = [" ".join(f"p{i}x{j}" for j in range(5)) for i in range(30)]
    rows = []
    for i in range(200):
        parts = [*rng.sample(phrases, 5), *(" ".join(f"w{i}x{k}x{j}" for j in range(6)) for k in range(5))]
        rows.append((i, " ".join(rng.sample(parts, len(parts)))))
    rows += [(i + 1000, text + " end") for i, text in rows[::20]]
    assert result(spark, rows) == brute_force(rows)
    largest = compared[-1].groupBy("root").agg({"size": "sum"}).agg({"sum(size)": "max"}).first()[0]
    assert largest <= 1000
