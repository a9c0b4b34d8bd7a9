"""Document fingerprints by winnowing: a few k-gram hashes that any long enough shared passage has in common."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.llm.hashing import mix
from gridstar.llm.hashing import ngram_hashes

GRAM = 15
WINDOW = 50
RANGE_ROWS = 20_000  # documents in one stretch of ids, about
MOST_RANGES = 10_000  # tasks read their stretch as a stream, so it may grow with the table beyond that


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Selected k-grams as (hash, position) rows, in order of position.

    Of every ``window`` neighbouring k-grams the one with the smallest hash is
    selected, the rightmost one of equals.  Two texts that share a passage of
    ``window + gram - 1`` characters therefore share a selected hash, and the
    positions tell where.  A text shorter than one k-gram is a single one;
    an empty text has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return np.empty((0, 2), np.uint32)
    hashes = ngram_hashes(points, min(gram, len(points))) >> np.uint64(32)
    count = len(hashes)
    window = min(window, count)
    last = np.uint64((1 << 32) - 1)
    keys = np.full(-(-count // window) * window, ~np.uint64(0))  # padding that no minimum prefers
    keys[:count] = hashes << np.uint64(32) | (last - np.arange(count, dtype=np.uint64))
    # The minimum of any window is the least of a block's tail and the next block's head.
    blocks = keys.reshape(-1, window)
    heads = np.minimum.accumulate(blocks, axis=1).ravel()
    tails = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(tails[: count - window + 1], heads[window - 1 : count])
    chosen = least[np.flatnonzero(np.append(True, least[1:] != least[:-1]))]
    return np.stack([chosen >> np.uint64(32), last - (chosen & last)], axis=1).astype(np.uint32)


def as_text(fingerprint: np.ndarray) -> str:
    """Sixteen hex digits per selected k-gram: its hash, then its position."""
    return fingerprint.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of selected hashes that two fingerprints have in common (0 to 1); two empty ones are alike."""
    x, y = np.unique(a[:, 0]), np.unique(b[:, 0])
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    return 2 * len(np.intersect1d(x, y, assume_unique=True)) / (len(x) + len(y))


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # the row before, which still waits for its successor

    def compared(row, following) -> dict:
        stretch, _, doc_id, text, prints = row
        edited = spliced(text, following[3])
        edited_prints = winnow(edited)
        return {
            "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": as_text(prints), "edited_fingerprint": as_text(edited_prints),
            "near_edited": likeness(prints, edited_prints), "near_next": likeness(prints, following[4]),
        }

    for batch in batches:
        found = []
        for stretch, guest, doc_id, text in zip(*[batch.column(c).to_pylist() for c in ("stretch", "guest", "doc_id", "text")], strict=True):
            row = (stretch, guest, doc_id, text or "", winnow(text or ""))
            if held and not held[1] and held[0] == stretch:
                found.append(compared(held, row))
            held = row
        yield pa.RecordBatch.from_pylist(found, _COMPARED)


_COMPARED = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)


def compare_with_next(docs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Fingerprint every text and its edit, whose last half comes from the next document.

    ``docs`` needs ``doc_id`` and ``text``.  Documents follow one another by
    falling doc_id, those without an id last and equal ids by text; the first
    follows the last.  Null texts are empty.  Every input row gives a row.

    The ids are cut into stretches of about ``range_rows``.  Each stretch also
    gets a guest, the first document of the next one.  So every text moves
    once, in one sorted shuffle, and each task streams one stretch.
    """
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"))
    rows = ids.count()
    parts = min(MOST_RANGES, max(1, round(rows / range_rows)))
    cuts = sorted(set(ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    # Stretch 0 has the largest ids; rows without an id are in the last one.
    low = np.array(cuts, np.float64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            stretch = len(low) - np.searchsorted(low, doc_id, "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(stretch, pa.int32())], [*batch.schema.names, "stretch"])

    named = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    firsts = ids.mapInArrow(place, "doc_id bigint, stretch int").groupBy("stretch").agg(F.max("doc_id").alias("doc_id")).orderBy("stretch").collect()
    # The first document of each stretch also visits the stretch before; that of stretch 0 visits the last.
    guests = {tuple(row): firsts[i - 1]["stretch"] for i, row in enumerate(firsts)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in place(batches):
            at = [(i, guests[key]) for i, key in enumerate(zip(batch.column("stretch").to_pylist(), batch.column("doc_id").to_pylist(), strict=True)) if key in guests]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([False] * len(batch))], [*batch.schema.names, "guest"])
            if at:
                rows = batch.select(["doc_id", "text"]).take(pa.array([i for i, _ in at]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([s for _, s in at], pa.int32()), pa.array([True] * len(at))], ["doc_id", "text", "stretch", "guest"]
                )

    dealt = named.mapInArrow(deal, "doc_id bigint, text string, stretch int, guest boolean").repartitionById(len(cuts) + 1, F.col("stretch"))
    ordered = dealt.sortWithinPartitions("stretch", "guest", F.desc_nulls_last("doc_id"), "text")
    return ordered.mapInArrow(
        _compare,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
