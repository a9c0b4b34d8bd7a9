"""Removal of repeated passages against a brute-force count of all windows."""

import random
import re
from collections import Counter

import pytest

from gridstar.llm import repeats


def brute_force(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = [[tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in split]
    seen = Counter(r for found in runs for r in found)
    out = []
    for words, found in zip(split, runs, strict=True):
        gone = {i + k for i, r in enumerate(found) if seen[r] > 1 for k in range(window)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_texts():
    """Random words (made up for the test) with passages of many lengths put in at random places, and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)] + ["É", "ñandú"]
    passages = [rng.choices(vocabulary, k=k) for k in (20, 34, 35, 36, 50, 90, 300)]
    texts = []
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(120))
        for _ in range(rng.choice([0, 1, 1, 3])):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    whole = " ".join(rng.choices(vocabulary, k=70))
    texts += [None, "", " \n ", "one", whole, whole, whole + "\n", "a " * 34, "b " * 35, "c " * 36, "d e " * 5000, "W1 " + texts[0]]
    return texts


@pytest.mark.parametrize("window, held", [(35, repeats.HELD), (35, 50), (21, 300)])
def test_removed_words_equal_brute_force(spark, monkeypatch, window, held):
    monkeypatch.setattr(repeats._Sightings.batches, "__defaults__", (held,))
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, positions string")
    found = sorted(tuple(r) for r in repeats.drop_repeats(docs.repartition(5), window).collect())
    assert found == [(i, *r) for i, r in enumerate(brute_force(texts, window))]


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x " + text), (None, None)], "doc_id long, text string")
    found = sorted((tuple(r) for r in repeats.drop_repeats(docs).collect()), key=str)
    assert found == [(1, 40, 40, ""), (1, 40, 40, ""), (None, 0, 0, ""), (None, 41, 40, "x")]


def test_part_of_a_text_that_has_copies(spark):
    words = [f"w{i}" for i in range(90)]
    texts = [" ".join(words), " ".join(words), "x " + " ".join(words[20:60]) + " y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, repeats.drop_repeats(docs).collect())) == [(0, 90, 90, ""), (1, 90, 90, ""), (2, 42, 40, "x y")]


def test_empty_table(spark):
    assert repeats.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_cover_has_a_common_step_for_any_two_positions():
    cover, period = set(repeats.COVER), repeats.PERIOD
    assert all(any((i + s) % period in cover and (j + s) % period in cover for s in range(period)) for i in range(period) for j in range(period))
