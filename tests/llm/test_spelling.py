"""Spelling variants against a brute-force comparison of all words."""

import random
import re
from collections import Counter

import pytest

from gridstar.llm.spelling import group_variants
from gridstar.llm.spelling import near_words


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    lower = re.compile("[A-Z]")
    words = Counter(lower.sub(lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(rows)


def made_up_texts():
    """Random words and misspellings of them, invented for the test."""
    rng = random.Random(2)
    letters = "abcdeéÀ÷z"
    words = ["".join(rng.choices(letters, k=rng.randrange(4, 9))) for _ in range(60)] + ["hello", "Hallo", "HELLO", "hellos", "helo", "ehllo"]
    texts = []
    for _ in range(400):
        chosen = []
        for word in rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=30):
            at, kind = rng.randrange(len(word)), rng.randrange(12)
            edits = {0: word[:at] + word[at + 1 :], 1: word[:at] + rng.choice(letters) + word[at:], 2: word[:at] + rng.choice(letters) + word[at + 1 :]}
            chosen.append(edits.get(kind, word))
        texts.append(rng.choice([" ", ", ", "1"]).join(chosen))
    return [*texts, None, "", "ab cd", "longword" * 500, "longword" * 500, "longword" * 500, "ŵŵŵŵŵŵ " * 5]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(t, 1, "x") for t in made_up_texts()], "text string, n int, word string")


def test_variants_equal_brute_force(spark, docs):
    assert sorted(map(tuple, group_variants(docs).collect())) == brute_force(made_up_texts())


def test_blocks_cut_in_pieces_lose_no_pair(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("abc", k=rng.randrange(3, 6))) for _ in range(300)})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")
    found = sorted((r.word, r.near) for r in near_words(table, block_words=3).collect())
    assert found == sorted((a, b) for a in words for b in words if one_apart(a, b))


def test_no_join_gathers_the_vocabulary(spark, docs):
    words = spark.createDataFrame([("hello", 9), ("hallo", 3)], "word string, n bigint")
    for found in (near_words(words), group_variants(docs)):
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([(None,), ("",)], "text string")).collect() == []
