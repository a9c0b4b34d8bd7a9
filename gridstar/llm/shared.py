"""Helpers of several operators: columns that can't clash, and a filter for rows that a join would drop."""

from __future__ import annotations

from collections.abc import Callable
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apart_from_others(docs: DataFrame, needed: Sequence[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator`` while the columns of ``docs`` that it doesn't need have other names, so none can clash with its own."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in needed}
    return operator(docs.withColumnsRenamed(names)).withColumnsRenamed({new: old for old, new in names.items()})


WORDS = 1 << 19  # 64-bit words of a filter, which is never larger than that


def mark_likely(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``df`` with ``_likely``: false only if the bigint ``column`` is surely not in ``keys``.

    Every key sets one bit, so few others are likely while keys are below 30
    million.  The words of bits are broadcast, eight megabytes at most, so wide
    rows that a join would drop needn't be shuffled for it.
    """
    word, bit = F.pmod(F.shiftright(column, 6), F.lit(WORDS)), F.col(column).bitwiseAND(63).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bits = keys.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    likely = F.coalesce(F.col("_bits").bitwiseAND(one) != 0, F.lit(False))
    return df.join(F.broadcast(bits), word == F.col("_word"), "left").withColumn("_likely", likely).drop("_word", "_bits")
