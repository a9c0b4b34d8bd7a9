"""Tokens of two tokenizers over the same texts, aligned by the bytes that they cover."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from gridstar.sinks.store import stored


SLICE = 256  # rows handled at a time
SLICE_TOKENS = 100_000  # tokens aligned at a time, about, so that long texts take no more memory; a longer text is aligned alone
KNOWN_PAIRS = 500_000  # the most frequent id pairs, which every task knows (about 10 MB); links of other pairs are joined

# How the byte vocabulary's pre-tokenizer splits a text: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """Encoder and token bytes of a byte-level vocabulary; the names of special tokens are plain text to it."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Tokens are spelled with printable characters; the other bytes stand at 256 and on, in order.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    ranks = {bytes(map(byte_of.__getitem__, name)): i for name, i in vocabulary.items() if name not in special}
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    return tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), spelled


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """Encoder and piece bytes of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(len(model))]
    return model, [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.empty(0, np.int32)]), pa.int32()))


def _id_type(vocabulary: list[bytes]) -> np.dtype:
    return np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")


def _unpacked(batches: Iterator[pa.RecordBatch], a_bytes: list[bytes], b_bytes: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Some rows at a time with their ids as lists, copied, so that no more than one batch as it came is in memory."""
    for batch in batches:
        for low in range(0, len(batch), SLICE):
            row, doc_id, *packed = (batch.column(c).slice(low, SLICE).to_pylist() for c in ("row", "doc_id", "a_ids", "b_ids"))
            a_ids, b_ids = (_lists([np.frombuffer(x, _id_type(v)) for x in ids]) for ids, v in zip(packed, (a_bytes, b_bytes), strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(doc_id, pa.int64()), a_ids, b_ids], ["row", "doc_id", "a_ids", "b_ids"])
        del batch  # before the next one is read


def _files(docs: DataFrame, *paths: str) -> list[str]:
    """Send the vocabularies to all executors; returns the names they have there."""
    for path in paths:
        docs.sparkSession.sparkContext.addFile(path)
    return [path.rsplit("/", 1)[-1] for path in paths]


def encode_twice(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Token ids of every text under both vocabularies: ``row``, ``doc_id``, ``a_ids`` and ``b_ids``, stored.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Both
    encode the text with a space before it.  Null and empty texts have no
    tokens, nor has a text that either vocabulary spells differently (the
    pieces do, where a text has their own space mark).  ``row`` tells rows
    apart, as ids may repeat.  The ids of a text are packed in one binary
    value, two little-endian bytes each (four, if the vocabulary has more than
    65,536), which takes half the memory of an array on the way to Python.
    """
    byte_name, piece_name = _files(docs, byte_path, piece_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, a_bytes = byte_tokenizer(SparkFiles.get(byte_name))
        pieces, b_bytes = piece_tokenizer(SparkFiles.get(piece_name))
        for batch in batches:
            for low in range(0, len(batch), SLICE):
                part = batch.slice(low, SLICE)
                texts = [t or "" for t in part.column("text").to_pylist()]
                a_ids, b_ids = [], []
                for text, b in zip(texts, pieces.encode(texts, num_threads=1), strict=True):
                    a = encoder.encode_ordinary(" " + text) if text else []
                    spelled = b" " + text.encode() if text else b""
                    same = b"".join(map(a_bytes.__getitem__, a)) == spelled == b"".join(map(b_bytes.__getitem__, b))
                    a_ids.append(np.array(a if same else [], _id_type(a_bytes)).tobytes())
                    b_ids.append(np.array(b if same else [], _id_type(b_bytes)).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(a_ids, pa.binary()), pa.array(b_ids, pa.binary())], ["row", "doc_id", "a_ids", "b_ids"]
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return stored(rows.mapInArrow(run, "row bigint, doc_id bigint, a_ids binary, b_ids binary"), "tokens")


class Alignment:
    """How the tokens of some texts, laid end to end, lie over each other.

    ``a_over`` is, for each A token, the B token that has its last byte, and
    ``b_over`` the reverse.  ``a_group`` and ``b_group`` number the groups:
    the parts between offsets where tokens of both end.
    """

    def __init__(self, a_size: np.ndarray, b_size: np.ndarray) -> None:
        a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
        a_count, b_count = len(a_size), len(b_size)
        self.a_over = np.repeat(np.arange(b_count), b_size)[a_end - 1]
        self.b_over = np.repeat(np.arange(a_count), a_size)[b_end - 1]
        self.b_last = a_end[self.b_over] == b_end  # a token of A ends here too
        # Every token points to the one over it that reaches farthest right. Following the pointers, twice as far each
        # time, leads to the last token of its group.
        farthest = np.concatenate([a_count + self.a_over, np.where(self.b_last, a_count + np.arange(b_count), self.b_over)])
        while True:
            farther = farthest[farthest]
            if np.array_equal(farther, farthest):
                break
            farthest = farther
        number = np.cumsum(self.b_last) - 1  # groups are numbered by their last token
        self.a_group, self.b_group = number[farthest[:a_count] - a_count], number[farthest[a_count:] - a_count]
        self.groups = int(self.b_last.sum())

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of an A and a B token that share bytes: one ends where their shared bytes end."""
        inner = np.flatnonzero(~self.b_last)
        return np.append(np.arange(len(self.a_over)), self.b_over[inner]), np.append(self.a_over, inner)


def _slices(batches: Iterator[pa.RecordBatch], a_bytes: list[bytes], b_bytes: list[bytes]):
    """Some rows at a time: the rows, both lists of ids laid end to end with each row's offsets, and their alignment."""
    a_size, b_size = np.array([len(t) for t in a_bytes]), np.array([len(t) for t in b_bytes])
    for batch in batches:
        ends = np.cumsum(sum(pc.list_value_length(batch.column(c)).to_numpy() for c in ("a_ids", "b_ids")), dtype=np.int64)
        high = 0
        while high < len(batch):
            low, before = high, ends[high - 1] if high else 0
            high = max(low + 1, min(low + SLICE, int(np.searchsorted(ends, before + SLICE_TOKENS, "right"))))
            part = batch.slice(low, high - low)
            a, b = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("a_ids", "b_ids"))
            a_at, b_at = (np.append(0, np.cumsum(pc.list_value_length(part.column(c)).to_numpy())) for c in ("a_ids", "b_ids"))
            yield part, a, b, a_at, b_at, Alignment(a_size[a], b_size[b])


def _row_of(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[tokens]


def token_groups(tokens: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """The smallest groups of tokens that cover the same bytes under both vocabularies, for every row of ``encode_twice``.

    Returns ``row``, ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    (pairs of tokens that share bytes) and ``groups``: ``a1,a2|b1;a3|b2,b3``
    lists the ids in order.  Rows without tokens have zeros and an empty list.
    """
    byte_name, piece_name = _files(tokens, byte_path, piece_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_bytes, b_bytes = byte_tokenizer(SparkFiles.get(byte_name))[1], piece_tokenizer(SparkFiles.get(piece_name))[1]
        # An id with what follows it: another id of its side, the other side, or the next group.
        spelled = [f"{i}{end}" for names, ends in ((a_bytes, ",|"), (b_bytes, ",;")) for end in ends for i in range(len(names))]
        for part, a, b, a_at, b_at, found in _slices(_unpacked(batches, a_bytes, b_bytes), a_bytes, b_bytes):
            a_in, b_in = np.bincount(found.a_group, minlength=found.groups), np.bincount(found.b_group, minlength=found.groups)
            a_last = np.append(found.a_group[1:] != found.a_group[:-1], True)[: len(a)]
            order = np.empty(len(a) + len(b), np.int64)
            order[np.arange(len(a)) + (np.cumsum(b_in) - b_in)[found.a_group]] = a + a_last * len(a_bytes)
            order[np.arange(len(b)) + np.cumsum(a_in)[found.b_group]] = b + found.b_last * len(b_bytes) + 2 * len(a_bytes)
            texts = ["".join(map(spelled.__getitem__, order[low:high].tolist()))[:-1] for low, high in zip((a_at + b_at)[:-1], (a_at + b_at)[1:], strict=True)]
            n_a, n_b = np.diff(a_at), np.diff(b_at)
            groups = np.bincount(_row_of(np.flatnonzero(found.b_last), b_at), minlength=len(part))
            yield pa.record_batch(
                {"row": part.column("row"), "doc_id": part.column("doc_id"), "n_a": n_a, "n_b": n_b, "n_groups": groups,
                 "n_links": n_a + n_b - groups, "groups": pa.array(texts, pa.string())}
            )

    return tokens.mapInArrow(run, "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string")


def pair_counts(tokens: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How many links of all texts hold each pair of ids: ``a``, ``b``, ``links`` and ``best``, whether no other A id has more with this B id."""
    byte_name, piece_name = _files(tokens, byte_path, piece_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = byte_tokenizer(SparkFiles.get(byte_name))[1], piece_tokenizer(SparkFiles.get(piece_name))[1]
        for _, a, b, _, _, found in _slices(_unpacked(batches, *vocabularies), *vocabularies):
            i, j = found.links()
            pairs = pc.value_counts(pa.array(a[i] << 32 | b[j]))
            pair = pairs.field("values").to_numpy()
            yield pa.record_batch({"a": pair >> 32, "b": pair & 0xFFFFFFFF, "links": pairs.field("counts").to_numpy()})

    counts = tokens.mapInArrow(run, "a bigint, b bigint, links bigint").groupBy("a", "b").agg(F.sum("links").alias("links"))
    counts = stored(counts, "pair-counts")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


def link_strengths(tokens: DataFrame, byte_path: str, piece_path: str, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """How usual the links of every row are: ``row``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links to the A id that their B id is linked with
    most often in all texts, and ``count_sum`` adds up the corpus-wide count of
    every link's pair of ids.  Every task knows the ``known_pairs`` most
    frequent pairs, which have most links; links of the others are joined with
    their counts, so no frequent pair is ever shuffled.
    """
    byte_name, piece_name = _files(tokens, byte_path, piece_path)
    pairs = stored(pair_counts(tokens, byte_path, piece_path), "pairs")
    known = pairs.orderBy(F.desc("links"), "a", "b").limit(known_pairs).toPandas()
    keys = known["a"].to_numpy(np.int64) << 32 | known["b"].to_numpy(np.int64)
    order = np.argsort(keys)
    keys, links, best = keys[order], known["links"].to_numpy(np.int64)[order], known["best"].to_numpy(bool)[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = byte_tokenizer(SparkFiles.get(byte_name))[1], piece_tokenizer(SparkFiles.get(piece_name))[1]
        for part, a, b, a_at, _, found in _slices(_unpacked(batches, *vocabularies), *vocabularies):
            i, j = found.links()
            row = _row_of(i, a_at)
            pair = pa.array(a[i] << 32 | b[j]).dictionary_encode()
            distinct, which = pair.dictionary.to_numpy(), pair.indices.to_numpy()
            at = np.minimum(np.searchsorted(keys, distinct), max(0, len(keys) - 1))
            is_known = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
            count, top = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
            count[is_known], top[is_known] = links[at[is_known]], best[at[is_known]]
            n_best, count_sum = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
            np.add.at(n_best, row, top[which])
            np.add.at(count_sum, row, count[which])
            rest = np.flatnonzero(~is_known[which])
            rare, times = np.unique(np.stack([row[rest], distinct[which[rest]]]), axis=1, return_counts=True)
            rows = part.column("row").to_numpy()
            yield pa.record_batch(
                {"row": np.append(rows, rows[rare[0]]), "a": pa.array([None] * len(rows) + (rare[1] >> 32).tolist(), pa.int64()),
                 "b": pa.array([None] * len(rows) + (rare[1] & 0xFFFFFFFF).tolist(), pa.int64()),
                 "n_best": np.append(n_best, times), "count_sum": np.append(count_sum, times)}
            )

    parts = stored(tokens.mapInArrow(run, "row bigint, a bigint, b bigint, n_best bigint, count_sum bigint"), "link-strengths")
    rare = parts.where("a is not null").join(pairs, ["a", "b"]).select(
        "row", F.when(F.col("best"), F.col("n_best")).otherwise(0).alias("n_best"), (F.col("count_sum") * F.col("links")).alias("count_sum")
    )
    both = parts.where("a is null").select("row", "n_best", "count_sum").unionByName(rare)
    return both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
