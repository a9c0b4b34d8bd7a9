"""Spelling variants: words one letter apart, found by comparing letter counts in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from gridstar.sinks.store import stored


LETTERS = "A-Za-zÀ-ÿ"
BLOCK_WORDS = 50_000  # words on each side of a task's comparison, about
TILE = 2_048  # words on each side of one matrix product

# Letters are dealt to these parts of the alphabet. Words one letter apart have equal numbers of letters in every part,
# but for one more in one of them, or one more in one and one fewer in another. A block has the words of equal numbers:
# its key adds up the weights of their letters' parts.
PART_WEIGHTS = np.array([1, 1 << 9, 1 << 18, 1 << 27, 1 << 36], np.int64)


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times or more in the texts: ``word`` and ``n``.

    A word is a run of letters up to U+00FF; A-Z count as a-z.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        starts = np.cumsum([0, *map(len, words)])[:-1]
        keys = np.add.reduceat(PART_WEIGHTS[points % len(PART_WEIGHTS)], starts) if words else np.empty(0, np.int64)
        yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"), "block": keys})


def _codes(words: list[str], width: int) -> np.ndarray:
    """Code points of each word in a row, followed by zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _letter_counts(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(codes), len(letters)), np.float32)
    row, column = np.nonzero(codes)
    np.add.at(counts, (row, np.searchsorted(letters, codes[row, column])), 1)
    return counts


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` differs from that of ``b`` by exactly one inserted, deleted or replaced code point."""
    a_size, b_size = np.count_nonzero(a, axis=1), np.count_nonzero(b, axis=1)
    swap = (a_size < b_size)[:, None]
    longer, shorter = np.where(swap, b, a), np.where(swap, a, b)
    differ = longer != shorter
    first = differ.argmax(axis=1)  # the words are equal up to here
    replaced = (a_size == b_size) & (differ.sum(axis=1) == 1)
    # Without that code point, the rest of the longer word must equal the rest of the shorter one.
    moved = np.append(longer[:, 1:], np.zeros((len(longer), 1), np.uint32), axis=1) != shorter
    rest = (moved & (np.arange(a.shape[1]) >= first[:, None])).any(axis=1)
    return replaced | ((np.abs(a_size - b_size) == 1) & ~rest)


def near_pairs(residents: list[str], visitors: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of a resident and a visitor that are one edit apart.

    One matrix product gives the squared distances between the letter counts
    of two tiles of words.  An inserted or deleted letter makes 1 and a
    replaced one 2; pairs at these distances are compared letter by letter.
    """
    width = max(map(len, residents + visitors), default=1)
    left, right = _codes(residents, width), _codes(visitors, width)
    letters = np.setdiff1d(np.union1d(left, right), [0])
    found = [np.empty((2, 0), np.int64)]
    for top in range(0, len(left), TILE):
        x = _letter_counts(left[top : top + TILE], letters)
        x = np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x), np.float32)])
        for side in range(0, len(right), TILE):
            y = _letter_counts(right[side : side + TILE], letters)
            y = np.column_stack([-2 * y, np.ones(len(y), np.float32), (y * y).sum(axis=1)])
            squared = x @ y.T
            i, j = np.nonzero((squared > 0.5) & (squared < 2.5))
            near = one_edit_apart(left[top + i], right[side + j])
            found.append(np.stack([top + i[near], side + j[near]]))
    return tuple(np.concatenate(found, axis=1))


def _near_words(group: pd.DataFrame) -> pd.DataFrame:
    residents, visitors = group[group["resident"]], group[~group["resident"]]
    i, j = near_pairs(residents["word"].tolist(), visitors["word"].tolist())
    a, b = residents.iloc[i], visitors.iloc[j]
    # Words of one block meet twice, once with either as the resident.
    once = (a["block"].to_numpy() != b["home"].to_numpy()) | (a["word"].to_numpy() < b["word"].to_numpy())
    a, b = a[once], b[once]
    both = [a["word"], b["word"]], [b["word"], a["word"]], [b["n"], a["n"]]
    return pd.DataFrame({c: pd.concat(x, ignore_index=True) for c, x in zip(("word", "near", "near_n"), both, strict=True)})


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every pair of ``words`` (``word`` and ``n``, distinct) that is one edit apart, both ways: ``word``, ``near`` and ``near_n``.

    Words are compared only between blocks whose numbers of letters in each
    part of the alphabet allow it.  A block of many words is cut in pieces,
    and so are its visitors, so no task holds more than about ``block_words``
    of either.
    """
    placed = stored(words.select("word", "n").mapInArrow(_block_keys, "word string, n bigint, block bigint"), "words")
    weights = PART_WEIGHTS.tolist()
    moves = [0, *weights, *[a - b for i, a in enumerate(weights) for b in weights[:i]]]
    visits = placed.select("word", "n", F.col("block").alias("home"), F.explode(F.array([F.col("block") + F.lit(m) for m in moves])).alias("block"))

    def pieces(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_words)).cast("int").alias(name))

    sizes = pieces(placed, "rows").join(pieces(visits, "columns").hint("merge"), "block")

    def dealt(rows: DataFrame, home: str, own: str, other: str, resident: bool) -> DataFrame:
        return rows.join(sizes.hint("merge"), "block").select(
            "word", "n", "block", F.col(home).alias("home"), F.lit(resident).alias("resident"),
            F.pmod(F.xxhash64("word"), F.col(own)).cast("int").alias(own[:-1]), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]),
        )

    meeting = dealt(placed, "block", "rows", "columns", True).unionByName(dealt(visits, "home", "columns", "rows", False))
    return meeting.groupBy("block", "row", "column").applyInPandas(_near_words, "word string, near string, near_n bigint")


def group_variants(docs: DataFrame, shortest: int = 5, least: int = 3, factor: int = 2) -> DataFrame:
    """Lead every word of the texts to the spelling that it is probably a variant of.

    ``docs`` needs ``text``; other columns are ignored and null texts have no
    words.  Returns one row for each word of :func:`count_words`: ``word``,
    ``form`` (its near word of largest count, the smallest of equals, if that
    one is ``factor`` times as frequent; else null), ``root`` (the end of the
    chain of forms, the word itself without one), ``n``, ``n_near`` (words one
    edit apart) and ``form_n``.
    """
    # The vocabulary grows with the texts, so none of these joins may gather it in one process.
    words = stored(count_words(docs, shortest, least), "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    is_form = -F.col("best.order") >= F.lit(factor) * F.col("n")
    forms = stored(
        words.join(near.hint("merge"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(_roots(forms).hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The end of the chain that starts at each word with a form.

    Every pass doubles the steps taken.  Counts at least double along a
    chain, so it is short.
    """
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(roots.join(following.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return roots
