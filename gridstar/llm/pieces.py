"""Text to subword pieces of a SentencePiece model and back, for many words at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.llm.hashing import mix

SPACE = 0x2581  # the character that stands for a space inside pieces
BLOCK_CHARS = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_PAIR_SLOTS = 20


class PieceModel:
    """Encoder and decoder with the vocabulary of a SentencePiece model of merged pairs with byte fallback.

    Merging pairs in order of rank gives a sequence in which every two
    neighbours, merged by themselves, would stay as they are, and no other
    sequence has that property.  So a Viterbi pass finds it: a piece may end
    at a position if it can follow the last piece of the text before it.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(len(model))]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(len(model))]
        self.byte_ids = np.zeros(256, np.int32)
        self.names, self.rank, self.output = names, {}, [b""] * len(model)
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
                self.output[i] = bytes([int(name[3:5], 16)])
            elif not special[i]:
                self.rank[name] = (-model.get_score(i), i)
                self.output[i] = name.replace(chr(SPACE), " ").encode()
        usable = [name for name in self.rank if self._merge(name) == [name]]  # the others never come out of merging
        self.longest = max(map(len, usable))
        keys = np.array([self._key(name) for name in usable], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([self.rank[name][1] for name in usable], np.int32)[order]
        self.may_be_key = np.zeros(1 << 20, bool)  # passes few spans that are no piece on to the search
        self.may_be_key[(self.keys >> np.uint64(44)).astype(np.int64)] = True
        # Pieces of words seen before, one word per slot; emptied when full.
        self.word_keys, self.word_at = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20, np.int64)
        self.word_pieces, self.words_end = np.zeros(1 << 23, np.int64), 0
        self.word_counts = np.zeros(1 << 20, np.int32)
        self.pair_keys = np.zeros(1 << _PAIR_SLOTS, np.uint64)
        self.pair_fits = np.zeros(1 << _PAIR_SLOTS, bool)

    def _key(self, name: str) -> int:
        """Polynomial hash in which the last character counts once."""
        key = 0
        for c in name:
            key = (key * _BASE + ord(c) + 1) % (1 << 64)
        return key

    def _merge(self, text: str) -> list[str]:
        """Join the neighbours of best rank, the leftmost of equals, until none are left to join."""
        parts = list(text)
        while True:
            ranks = [(self.rank[a + b][0], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not ranks:
                return parts
            _, i = min(ranks)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece can stand after another; answers are kept for the next words."""
        keys = (before.astype(np.uint64) << np.uint64(32)) | (piece.astype(np.uint64) + np.uint64(1))
        slots = (mix(keys) >> np.uint64(64 - _PAIR_SLOTS)).astype(np.int64)
        new = self.pair_keys[slots] != keys
        fits = self.pair_fits[slots]
        if new.any():
            unknown, back = np.unique(keys[new], return_inverse=True)
            answers = np.empty(len(unknown), bool)
            for i, key in enumerate(unknown.tolist()):
                a, b = self.names[key >> 32], self.names[(key & 0xFFFFFFFF) - 1]
                answers[i] = self._merge(a + b) == [a, b]
            fits[new] = answers[back]
            self.pair_keys[slots[new]], self.pair_fits[slots[new]] = keys[new], fits[new]
        return fits

    def _encode_equal(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length (a row of code points each), and the number of pieces of each word.

        A character that no piece has is -1 - its code point.
        """
        count, length = words.shape
        last = np.zeros((length + 1, count), np.int64)  # last piece of the text up to a position
        taken = np.zeros((length + 1, count), np.int16)  # and its length
        hashes = np.zeros((count, 0), np.uint64)
        for end in range(1, length + 1):
            # Hashes of the spans that end here, from the shortest to the longest piece.
            hashes = np.concatenate([np.zeros((count, 1), np.uint64), hashes[:, : self.longest - 1]], axis=1)
            code = words[:, end - 1].astype(np.uint64) + np.uint64(1)
            hashes = hashes * np.uint64(_BASE) + code[:, None]
            found = np.full(hashes.shape, -1, np.int32)
            likely = np.nonzero(self.may_be_key[(hashes >> np.uint64(44)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
            found[likely] = np.where(self.keys[at] == hashes[likely], self.ids[at], -1)
            last[end], taken[end] = -1 - words[:, end - 1].astype(np.int64), 1
            for size in range(min(end, self.longest), 0, -1):
                rows = np.flatnonzero((found[:, size - 1] >= 0) & (last[end] < 0))
                if not len(rows):
                    continue
                piece = found[rows, size - 1]
                if end > size:
                    before = last[end - size, rows]
                    fits = before < 0
                    fits[~fits] = self._may_follow(before[~fits], piece[~fits])
                    rows, piece = rows[fits], piece[fits]
                last[end, rows], taken[end, rows] = piece, size
        position, used = np.full(count, length), np.zeros(count, np.int64)
        pieces = np.zeros((count, length), np.int64)
        every = np.arange(count)
        while (open_ := position > 0).any():
            rows = every[open_]
            used[rows] += 1
            pieces[rows, length - used[rows]] = last[position[rows], rows]
            position[rows] -= taken[position[rows], rows]
        return pieces[np.arange(length) >= (length - used)[:, None]], used

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of every text; null and empty texts have none."""
        out: list[np.ndarray] = []
        low = 0
        while low < len(texts):
            high, chars = low, 0
            while high < len(texts) and (high == low or chars + len(texts[high] or "") <= BLOCK_CHARS):
                chars += len(texts[high] or "")
                high += 1
            out += self._encode_block(texts[low:high])
            low = high
        return out

    def _encode_block(self, texts: list[str | None]) -> list[np.ndarray]:
        spaced = [" " + t if t else "" for t in texts]  # the model puts a space before every text
        points = np.frombuffer("".join(spaced).encode("utf-32-le", "replace"), np.uint32).copy()
        if not len(points):
            return [np.empty(0, np.int32) for _ in texts]
        points[points == ord(" ")] = SPACE
        ends = np.cumsum([len(t) for t in spaced])
        # No piece has a space after another character, so each run of spaces begins a word of its own.
        space = points == SPACE
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[0] = True
        first[ends[:-1][ends[:-1] < len(points)]] = True
        start = np.flatnonzero(first)
        length = np.diff(np.append(start, len(points)))
        counts, flat_at = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        if self.words_end + len(points) > len(self.word_pieces):
            self.word_keys[:], self.words_end = 0, 0
            if len(points) > len(self.word_pieces):
                self.word_pieces = np.zeros(len(points), np.int64)
        for size in np.unique(length):
            rows = np.flatnonzero(length == size)
            words = points[start[rows][:, None] + np.arange(size)]
            key = np.zeros(len(rows), np.uint64)
            for column in words.T:
                key = (key ^ (key >> np.uint64(31))) * np.uint64(_BASE) + column
            keys, one, back = np.unique(mix(key + np.uint64(size)), return_index=True, return_inverse=True)
            slots = (keys >> np.uint64(44)).astype(np.int64)
            at, used = self.word_at[slots], self.word_counts[slots]
            if len(new := np.flatnonzero(self.word_keys[slots] != keys)):
                flat, used[new] = self._encode_equal(words[one[new]])
                at[new] = self.words_end + np.cumsum(used[new]) - used[new]
                self.word_pieces[self.words_end : self.words_end + len(flat)] = flat
                self.words_end += len(flat)
                self.word_keys[slots[new]], self.word_at[slots[new]], self.word_counts[slots[new]] = keys[new], at[new], used[new]
            flat_at[rows], counts[rows] = at[back], used[back]
        total = np.cumsum(counts)
        ids = self.word_pieces[np.repeat(flat_at - (total - counts), counts) + np.arange(total[-1])]
        cuts = np.append(0, total)[np.searchsorted(start, np.append(0, ends))]
        return [self._with_bytes(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        """Spell characters outside the vocabulary as bytes."""
        parts, done = [], 0
        for i in np.flatnonzero(ids < 0).tolist():
            parts += [ids[done:i], self.byte_ids[list(chr(-1 - ids[i]).encode())]]
            done = i + 1
        return np.concatenate([*parts, ids[done:]]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of piece ids, without the space that ``encode`` puts before it."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model at ``path``, or the file of that name that Spark has sent to this executor."""
    return PieceModel(path)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``pieces``, the piece ids of ``text``, and ``restored``, whether decoding gives the text back.

    Columns of these names are replaced.  Null and empty texts have no pieces.
    ``restored`` is null for null texts.  It is false only where a text has
    the space mark of the model itself, which decodes as a space.  The model
    file (about a megabyte) goes to every executor.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]
    kept = [c for c in docs.columns if c not in ("pieces", "restored")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(SparkFiles.get(name))
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                texts = part.column("text").to_pylist()
                ids = model.encode(texts)
                restored = [None if t is None else model.decode(i) == t for t, i in zip(texts, ids, strict=True)]
                offsets = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, pieces, pa.array(restored, pa.bool_())], [*part.schema.names, "pieces", "restored"])

    result = docs.select(*kept)
    schema = result.withColumns({"pieces": F.lit(None).cast("array<int>"), "restored": F.lit(None).cast("boolean")}).schema
    return result.mapInArrow(run, schema)


def decode_pieces(docs: DataFrame, model_path: str, column: str = "pieces") -> DataFrame:
    """``docs`` with ``decoded``, the text that the piece ids in ``column`` spell; null stays null."""
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    @F.pandas_udf("string")
    def decoded(pieces):
        model = load_model(SparkFiles.get(name))
        return pieces.map(lambda ids: None if ids is None else model.decode(np.asarray(ids, np.int64)))

    return docs.withColumn("decoded", decoded(column))
