"""Bounded samples of labelled documents, and their features, for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of a row and its sorted distinct feature numbers, for every text of a column.
Features = Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]]


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, max_rows: int, seed: int = 11) -> DataFrame:
    """About ``max_rows`` labelled texts, or all if there are fewer: ``text``, ``label``.

    Rows are chosen by a seeded hash of their id before any text is read, so
    only this bounded list of ids meets the documents.
    """
    known = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30))
    chosen = known.where(place < int(share * (1 << 30))).select("doc_id", F.col(column).cast("int").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def collect_features(texts: DataFrame, features: Features) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of a bounded sample, in an order that doesn't depend on the partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.astype(np.int32).tobytes() for _, row in features(batch.column("text"))]
            yield pa.record_batch({"found": pa.array(found, pa.binary()), "label": batch.column("label")})

    rows = texts.mapInArrow(run, "found binary, label int").toArrow()
    found = [np.frombuffer(x, np.int32) for x in rows.column("found").to_pylist()]
    label = rows.column("label").to_numpy()
    order = sorted(range(len(found)), key=lambda i: (crc32(found[i].tobytes()), len(found[i]), label[i]))
    return [found[i] for i in order], label[order]


def score_texts(docs: DataFrame, scores: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores(batch.column("text")), pa.float64())})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")
