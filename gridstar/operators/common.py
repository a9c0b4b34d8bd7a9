"""Small plan-building helpers used by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], largest: bool = True
) -> DataFrame:
    """Keep one row per key: the one with the greatest (or smallest) ``order`` tuple.

    Written as an aggregate (``max_by``/``min_by`` over a struct), so Spark
    combines map-side before the shuffle and a hot key never lands whole in one
    task, unlike ``row_number`` over a window.  ``order`` must be unique within
    a key for the result to be deterministic.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    record = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    chosen = F.max_by(record, ordering) if largest else F.min_by(record, ordering)
    out = df.groupBy(*keys).agg(chosen.alias("_pick"))
    return out.select(*[F.col(c) for c in keys], *[F.col(f"_pick.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def landed_rows(df: DataFrame) -> int:
    """How many rows the Parquet files behind ``df`` hold, from their footers; 0 if it reads none."""
    files = [unquote(f) for f in df.inputFiles() if f.endswith(".parquet")]
    return df.sparkSession.read.schema("season int").parquet(*files).count() if files else 0


def deal(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Bring rows of equal keys together, with about ``rows`` landed rows in a partition, however many there are.

    Without this, partitions grow with the feed where the session's number of
    shuffle partitions stays, until sorting one no longer fits a task's memory.
    Feeds too small to give every core so many are left to Spark.
    """
    parts = landed_rows(df) // rows
    return df.repartition(parts, *keys) if parts > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def align(df: DataFrame, schema) -> DataFrame:
    """Absent columns become typed nulls; columns are cast and ordered as ``schema``."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
