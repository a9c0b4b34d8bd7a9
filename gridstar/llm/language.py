"""Language of texts, told by which language's sample compresses them best."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log1p

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_BYTES = 1 << 17  # text kept of each language
SAMPLE_PIECE = 1 << 11  # characters that are chosen together
PIECE = 1 << 13  # characters compressed at a time, so a long text can't lean on itself instead of the sample
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The words of a text in small letters; digits and punctuation say nothing of its language."""
    return NO_LETTERS.sub(" ", text or "").lower()


def language_samples(docs: DataFrame, sample_bytes: int = SAMPLE_BYTES, seed: int = 5) -> dict[str, bytes]:
    """A text sample of about ``sample_bytes`` for every language in ``lang`` that has a text with letters.

    ``docs`` needs ``text`` and ``lang``; rows with nulls are left out.  Whole
    texts take part, in pieces that begin with a letter, and copies of a piece
    count once.  Pieces are chosen by a seeded hash, with a chance that gives
    every language about the same amount, and so only a bounded part reaches
    the driver.  The first piece by that hash is always chosen, so no language
    goes without.
    """
    pieces = F.regexp_extract_all("text", F.lit(rf"(?s)\p{{L}}.{{0,{SAMPLE_PIECE - 1}}}+"), F.lit(0))
    usable = docs.where(F.col("lang").isNotNull()).select("lang", F.explode(pieces).alias("text"))
    placed = usable.withColumn("place", F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 62)))
    totals = (
        placed.select("lang", "place", F.octet_length("text").alias("bytes")).distinct()
        .groupBy("lang").agg(F.sum("bytes").alias("total"), F.min("place").alias("first"))
    )
    limit = F.greatest("first", (F.least(F.lit(1.0), 2.0 * sample_bytes / F.col("total")) * (1 << 62)).cast("bigint"))
    chosen = (
        placed.join(F.broadcast(totals.select("lang", limit.alias("limit"))), "lang").where("place <= limit")
        .select("lang", "text", "place").distinct().toArrow().to_pylist()
    )
    samples: dict[str, bytes] = {}
    for row in sorted(chosen, key=lambda r: (r["lang"], r["place"], r["text"])):
        if len(samples.setdefault(row["lang"], b"")) < sample_bytes:
            samples[row["lang"]] += letters(row["text"] + " ").encode()
    return {language: sample[:sample_bytes] for language, sample in samples.items()}


def trigrams(text: bytes) -> list[bytes]:
    return [text[i : i + 3] for i in range(len(text) - 2)]


class CompressionClassifier:
    """One compressor per language, each with that language's sample as its dictionary."""

    def __init__(self, samples: dict[str, bytes]) -> None:
        self.languages = sorted(samples)
        # Tables large enough to find every part of the sample again.
        how = zstandard.ZstdCompressionParameters.from_level(
            5, window_log=18, hash_log=17, chain_log=17, search_log=2, write_checksum=False, write_content_size=False, write_dict_id=False
        )
        self.compressors = []
        for language in self.languages:
            words = zstandard.ZstdCompressionDict(samples[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=how)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, compression_params=how))
        self.trigrams = [Counter(trigrams(samples[language])) for language in self.languages]

    def predict(self, text: str | None, least_margin: float = 0.0) -> tuple[str, float]:
        """Language and how much smaller than with the second best language the text becomes (0 to 1).

        Very short texts are stored as they are, so every language makes them
        equally small.  Among equals, the language whose sample has the text's
        trigrams most often is taken.  A margin below ``least_margin`` leaves
        the language open only where that margin is a whole byte or more.
        """
        text = letters(text)
        if not any(map(str.isalpha, text)) or not self.languages:  # signs like ½ are no letters
            return UNKNOWN, 0.0
        pieces = [text[i : i + PIECE].encode() for i in range(0, len(text), PIECE)]
        sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in self.compressors])
        equal = np.flatnonzero(sizes == sizes.min())
        best = int(equal[0])
        if len(equal) > 1:
            parts = trigrams(f" {text.strip()} ".encode())
            best = int(max(equal, key=lambda i: sum(log1p(self.trigrams[i][p]) for p in parts)))
        second = np.delete(sizes, best).min() if len(sizes) > 1 else sum(map(len, pieces))
        margin = float(max(0.0, 1 - sizes[best] / max(1, second)))
        is_open = margin < least_margin and second * least_margin >= 1
        return UNKNOWN if is_open else self.languages[best], margin


def identify_languages(docs: DataFrame, samples: dict[str, bytes], least_margin: float = 0.0) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; both replace columns of these names.

    ``lang_pred`` is ``und`` if the text is null or has no letter, or if the
    best language makes it less than ``least_margin`` smaller than the next.
    Texts too short for such a margin to show get their best language.
    ``score`` is the margin, from 0 to 1.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(samples)
        for batch in batches:
            found = [classifier.predict(t, least_margin) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([n for n, _ in found], pa.string()), pa.array([m for _, m in found], pa.float64())], [*batch.schema.names, "lang_pred", "score"]
            )

    result = docs.select(*kept)
    schema = result.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    return result.mapInArrow(run, schema)
