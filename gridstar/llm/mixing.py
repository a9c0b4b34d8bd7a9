"""How many words of each document a training mix takes, given weights of the sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridstar.llm.shared import apart_from_others
from gridstar.sinks.store import stored

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096  # seeded slices of a source, so that no task orders a whole source


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words that each source gives: ``source``, ``source_size``, ``target``.

    Water-filling in closed form.  A source is full at ``max_epochs`` times its
    size.  In order of size per weight the full sources come first, so running
    sums give the level at which the rest share what is left, by weight.  Only
    one row per source is ordered.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    )
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fuller = before.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))) / (
        F.sum("weight").over(before.rowsBetween(0, Window.unboundedFollowing))
    )
    sources = sources.withColumn("level", level).withColumn("open", F.col("most") > F.col("weight") * F.col("level"))
    shared = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "level"))).over(every)["level"]
    return sources.select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * shared, "most")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """Words to take of every document so that the sources meet their target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Sources in order of
    their names, null last, take the weights in turn and together give
    ``share`` times all words, none more than ``max_epochs`` times its own.
    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``taken`` for every row.

    Every document is taken as often as fits into its source's target whole.
    The rest of the target goes through the source in a seeded order: documents
    are taken once more until it is used up, and the last one in part.  So a
    source misses its target by less than one word, and a rerun takes the same.
    A null text has no words, and repeated rows count separately.
    """
    return _shares(docs, weights, share, max_epochs, seed).select("doc_id", "size", "source_size", "target", "taken")


def _shares(docs: DataFrame, weights: Sequence[float], share: float, max_epochs: float, seed: int) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    place = F.xxhash64(F.lit(seed), "doc_id", "source")
    sizes = stored(
        docs.select("doc_id", "source", F.xxhash64("doc_id", "source", "text").alias("row_key"), size.alias("size"), place.alias("place"), F.pmod(F.shiftright(place, 20), F.lit(SLICES)).cast("int").alias("slice")),
        "sizes",
    )
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # equal for null sources too
    slices = sizes.groupBy(key.alias("key"), "slice").agg(F.sum("size").alias("slice_size"))
    slices = slices.withColumn(
        "before", F.sum("slice_size").over(Window.partitionBy("key").orderBy("slice")) - F.col("slice_size")
    ).join(source_targets(sizes, weights, share, max_epochs).withColumn("key", key).drop("source"), "key")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    in_slice = Window.partitionBy("key", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.floor(F.col("target") - whole * F.col("source_size")) - F.col("before") - F.coalesce(F.sum("size").over(in_slice), F.lit(0))
    return sizes.withColumn("key", key).join(slices, ["key", "slice"]).select(
        "doc_id", "row_key", "size", "source_size", "target",
        (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("bigint").alias("taken"),
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """The training mix itself: ``docs`` with every document as often as ``mix_sources`` takes it.

    A document that is taken in part keeps its first words and the space
    between them.  Documents that the mix leaves out, and those without words,
    are dropped.  Equal rows share what they are given evenly.
    """
    return apart_from_others(docs, ["doc_id", "text", "source"], lambda renamed: _mixed(renamed, _shares(renamed, weights, share, max_epochs, seed)))


def _mixed(docs: DataFrame, shares: DataFrame) -> DataFrame:
    amounts = shares.groupBy(F.col("row_key").alias("_row_key")).agg(
        F.first("size").alias("_size"), F.floor(F.avg("taken")).cast("bigint").alias("_taken")
    ).where("_taken > 0")
    copies = F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("_taken") / F.col("_size")).cast("bigint"))
    taken = docs.withColumn("_row_key", F.xxhash64("doc_id", "source", "text")).join(amounts, "_row_key").withColumn("_copy", F.explode(copies))
    words = F.least("_size", F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    parts = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", -1)
    text = F.when(words < F.col("_size"), F.array_join(F.slice(parts, F.lit(1), words), "")).otherwise(F.col("text"))
    return taken.withColumn("text", text).select(*docs.columns)
