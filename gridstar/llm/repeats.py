"""Passages that occur more than once in the texts, found through anchors at the positions of a difference cover."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.llm.hashing import hash_spans
from gridstar.llm.hashing import mix
from gridstar.llm.hashing import ngram_hashes
from gridstar.llm.hashing import text_blocks
from gridstar.llm.hashing import word_bounds
from gridstar.sinks.store import stored

# Of any two positions, some equal number of steps below the period takes both to positions whose remainders are in the
# cover. So two copies of a passage have an anchor at the same place within it, wherever they begin.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
HELD = 2_000_000  # hashes that a task compares with each other before they are shuffled
WHOLE = -1  # position that stands for a whole text


def _spread(row: np.ndarray, position: np.ndarray) -> np.ndarray:
    return mix(row.astype(np.uint64) + mix(position.astype(np.uint64)))


class _Sightings:
    """Rows of hash, text and position, in which a hash seen twice by the task goes to the shuffle only once.

    Its occurrences are ``known`` to be repeated and travel under a key of
    their own; one row without a text tells the other tasks of it.  So even a
    passage that most texts have sends each task few rows.
    """

    def __init__(self) -> None:
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.count = 0

    def add(self, hashes: np.ndarray, row: int, positions: np.ndarray) -> None:
        self.held.append((hashes, np.full(len(hashes), row, np.int64), positions.astype(np.int64)))
        self.count += len(hashes)

    def batches(self, least: int = HELD) -> Iterator[pa.RecordBatch]:
        if self.count < max(1, least):
            return
        key, row, position = (np.concatenate(x) for x in zip(*self.held, strict=True))
        self.held, self.count = [], 0
        order = np.argsort(key, kind="stable")
        key, row, position = key[order], row[order], position[order]
        same = key[1:] == key[:-1]
        known = np.append(False, same) | np.append(same, False)
        heard = key[known & ~np.append(False, same)]
        key[known] = _spread(row[known], position[known])
        nothing = pa.nulls(len(heard), pa.int64())
        yield _sighted(key, pa.array(row), pa.array(position), known)
        yield _sighted(heard, nothing, nothing, np.zeros(len(heard), bool))


def _sighted(key: np.ndarray, row: pa.Array, position: pa.Array, known: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"key": key.view(np.int64), "row": row, "position": position, "known": known})


def _whole(rows: list[int]) -> pa.RecordBatch:
    """Texts that occur more than once as they are, so each of their windows does."""
    row, position = np.array(rows, np.int64), np.full(len(rows), WHOLE)
    return _sighted(_spread(row, position), pa.array(row), pa.array(position), np.ones(len(rows), bool))


_SIGHTED = "key bigint, row bigint, position bigint, known boolean"


def _repeated(sightings: DataFrame) -> DataFrame:
    """The texts and positions among ``sightings`` whose hash was seen elsewhere, listed by text: ``row`` and ``positions``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the newest row may be repeated by the next batch
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks()
            key = table.column("key").to_numpy()
            same = key[1:] == key[:-1]
            again = np.append(False, same) | np.append(same, False) | table.column("known").to_numpy()
            # The last row waits; as it is compared once more then, it must not forget that it was repeated.
            last = pa.record_batch({c: table.column(c).chunk(0)[-1:] if c != "known" else pa.array(again[-1:]) for c in table.column_names})
            found = table.slice(0, len(table) - 1).select(["row", "position"]).filter(pa.array(again[:-1]))
            yield from found.to_batches()
        if last and last.column("known")[0].as_py():
            yield last.select(["row", "position"])

    ordered = sightings.repartition("key").sortWithinPartitions("key")
    found = ordered.mapInArrow(run, "row bigint, position bigint").where("row is not null")
    return found.groupBy("row").agg(F.collect_set("position").alias("positions"))


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of every text; words count as they are written."""
    for low, _, text, offsets in text_blocks(column):
        start, end, rows = word_bounds(text, offsets)
        words = hash_spans(text, start, end)
        for row, (first, last) in enumerate(zip(rows[:-1], rows[1:], strict=True), low):
            yield row, words[first:last]


def _anchors(window: int):
    """Hashes of the word runs at cover positions that are so short that every window has one wherever it begins."""
    size = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_with: dict[int, int | None] = {}
        sightings = _Sightings()
        for batch in batches:
            ids, contents, copies = batch.column("row").to_pylist(), batch.column("content").to_pylist(), []
            for at, words in _texts(batch.column("text")):
                if len(words) < window:
                    continue
                if contents[at] in first_with:
                    copies += [ids[at], first_with[contents[at]]]
                    first_with[contents[at]] = None
                    continue
                first_with[contents[at]] = ids[at]
                places = np.arange(len(words) - size + 1)
                places = places[np.isin(places % PERIOD, COVER)]
                sightings.add(ngram_hashes(words, size)[places], ids[at], places)
                yield from sightings.batches()
            yield _whole([row for row in copies if row is not None])
        yield from sightings.batches(0)

    return run


def _windows(window: int):
    """Hashes of the whole windows around repeated anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sightings = _Sightings()
        for batch in batches:
            ids, anchors, copies = batch.column("row").to_pylist(), batch.column("positions"), []
            for at, words in _texts(batch.column("text")):
                places = anchors[at].values.to_numpy()
                if places.min() == WHOLE:
                    copies.append(ids[at])
                    places = places[places != WHOLE]  # other texts may have a part of this one
                count = len(words) - window + 1
                change = np.zeros(count + 1, np.int64)  # windows from PERIOD - 1 words before an anchor up to it have it inside
                np.add.at(change, np.maximum(places - PERIOD + 1, 0), 1)
                np.add.at(change, np.minimum(places + 1, count), -1)
                starts = np.flatnonzero(np.cumsum(change)[:-1])
                sightings.add(ngram_hashes(words, window)[starts], ids[at], starts)
                yield from sightings.batches()
            yield _whole(copies)
        yield from sightings.batches(0)

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = batch.column("positions")
            for low, high, text, offsets in text_blocks(batch.column("text")):
                start, end, rows = word_bounds(text, offsets)
                change = np.zeros(len(start) + 1, np.int64)
                for row in range(low, high):
                    if not positions[row].is_valid:
                        continue
                    first, last = rows[row - low], rows[row - low + 1]
                    places = positions[row].values.to_numpy()
                    whole = places.min() == WHOLE
                    np.add.at(change, first if whole else first + places, 1)
                    np.add.at(change, last if whole else first + places + window, -1)
                kept = np.cumsum(change)[:-1] == 0
                text = text.copy()
                # Keep the bytes of the words and one byte of white space after each but the last of a text.
                left = np.flatnonzero(kept)
                owner = np.searchsorted(rows, left, "right") - 1
                followed = np.append(owner[1:] == owner[:-1], False)[: len(left)]
                text[end[left[followed]]] = 0x20
                edge = np.zeros(len(text) + 2, np.int8)
                edge[start[left]] += 1
                edge[end[left] + followed] -= 1
                inside = np.cumsum(edge, dtype=np.int8)[: len(text)].astype(bool)
                sizes = np.append(0, np.cumsum(inside))[offsets]
                words = np.diff(rows)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(low, high - low), "n_words": words,
                        "n_removed": words - np.bincount(owner, minlength=len(words)),
                        "kept": pa.LargeStringArray.from_buffers(high - low, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(text[inside])).cast(pa.string()),
                    }
                )

    return run


def drop_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also begins anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  White
    space ends words, and they count as they are written.  Returns a row for
    each input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces.  Null texts are empty, and both
    copies of a repeated row go.  Nothing is judged on what others lost.

    1. Every text gives hashes of shorter runs at the positions of a difference cover, a quarter of all. Two equal
       windows share one of them.
    2. Where such an anchor is repeated, the windows around it are hashed whole and compared in turn.
    3. The texts lose the words of repeated windows.
    """
    if window < PERIOD:
        raise ValueError(f"a window has {PERIOD} words at least")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    contents = texts.withColumn("content", F.xxhash64("text"))
    anchors = stored(_repeated(contents.mapInArrow(_anchors(window), _SIGHTED)), "anchors")
    # Both joins below use one shuffle of the texts.
    repeated = _repeated(texts.join(anchors, "row").mapInArrow(_windows(window), _SIGHTED))
    return texts.join(repeated, "row", "left").mapInArrow(_cut(window), "doc_id bigint, n_words bigint, n_removed bigint, kept string")
