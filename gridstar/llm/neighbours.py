"""Nearest vectors by inner product, found through several indexes over parts of learned binary codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

PART_BITS = 64
CODE_BITS = 256  # short vectors are rotated several times for codes of this length
SAMPLE_ROWS = 10_000  # vectors that the codes are learned from
SAMPLE_QUERIES = 200  # vectors whose true neighbours in the whole table give the radius
INDEX_ROWS = 20_000  # vectors in one block of the index, about
QUERY_ROWS = 20_000  # queries that search a block together, about


@dataclass(frozen=True)
class BinaryCodes:
    """Signs of rotated vectors as parts of 64 bits, and the radius within which neighbours are sought."""

    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.rotation > 0, axis=1).view(np.uint64)


def learn_codes(sample: np.ndarray, turns: int = 30, seed: int = 3) -> BinaryCodes:
    """Rotate the sample so that signs lose little; every code is within the radius until that is learned."""
    rng = np.random.default_rng(seed)
    dims = sample.shape[1]
    bits = -(-dims // PART_BITS) * PART_BITS
    rotations = []
    for _ in range(-(-CODE_BITS // bits)):
        rotation = np.linalg.qr(rng.normal(size=(bits, bits)))[0][:dims]
        for _ in range(turns):
            signs = np.where(sample @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(sample.T @ signs, full_matrices=False)
            rotation = left @ right  # the rotation that brings the sample closest to its signs
        rotations.append(rotation)
    return BinaryCodes(np.hstack(rotations), bits * len(rotations))


def learn_radius(
    index: DataFrame, codes_of: dict[int, BinaryCodes], samples: dict[int, pd.DataFrame], neighbours: int, recall: float = 0.97, seed: int = 5
) -> dict[int, BinaryCodes]:
    """The codes with the radius that holds ``recall`` of the true neighbours of some sampled vectors.

    These neighbours come from one pass over the whole table.  They lie closer
    together the more rows there are, so a larger table is searched within a
    smaller radius.
    """
    queries = {dims: sample.sample(min(len(sample), SAMPLE_QUERIES), random_state=seed) for dims, sample in samples.items()}

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {}  # scores and code distances of the nearest rows so far, for each length
        for batch in batches:
            for dims, rows in batch.groupby("dims"):
                if dims not in queries:
                    continue
                asked, vectors = np.stack(queries[dims]["vector"].to_numpy()), np.stack(rows["vector"].to_numpy())
                scores = asked @ vectors.T
                scores[queries[dims]["vec_id"].to_numpy()[:, None] == rows["vec_id"].to_numpy()] = -np.inf
                top = np.argsort(-scores, axis=1)[:, :neighbours]
                apart = np.bitwise_count(codes_of[dims].encode(vectors)[top] ^ codes_of[dims].encode(asked)[:, None]).sum(axis=2)
                found = np.take_along_axis(scores, top, axis=1), apart
                if dims in best:
                    found = [np.hstack(pair) for pair in zip(best[dims], found, strict=True)]
                    top = np.argsort(-found[0], axis=1)[:, :neighbours]
                    found = [np.take_along_axis(x, top, axis=1) for x in found]
                best[dims] = found
        for dims, (scores, apart) in best.items():
            query = np.repeat(np.arange(len(scores)), scores.shape[1])
            found = pd.DataFrame({"dims": dims, "query": query, "score": scores.ravel(), "apart": apart.ravel()})
            yield found[found["score"] > -np.inf]

    rank = F.row_number().over(Window.partitionBy("dims", "query").orderBy(F.desc("score"), "apart"))
    met = index.mapInPandas(nearest, "dims int, query int, score double, apart int").withColumn("rank", rank).where(F.col("rank") <= neighbours)
    counts = met.groupBy("dims", "apart").count().toPandas().sort_values("apart")
    learned = dict(codes_of)
    for dims, group in counts.groupby("dims"):
        held = group["count"].cumsum() >= recall * group["count"].sum()
        learned[dims] = BinaryCodes(codes_of[dims].rotation, int(group["apart"][held].iloc[0]))
    return learned


class MultiIndex:
    """Rows of a block by the value of each part of their codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.tables = []
        for part in codes.T:
            rows = np.argsort(part, kind="stable")
            values, start = np.unique(part[rows], return_index=True)
            self.tables.append((rows, values, np.append(start, len(rows))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs in at most ``radius`` bits.

        Then some part differs in no more than its share of the radius: with
        ``radius = parts * share + rest``, one of the first ``rest + 1`` parts
        in ``share`` bits, or one of the others in one bit less.
        """
        share, rest = divmod(radius, len(self.tables))
        met = np.zeros(len(self.codes), dtype=bool)
        for i, (rows, values, start) in enumerate(self.tables):
            near = np.bitwise_count(values ^ code[i]) <= (share if i <= rest else share - 1)
            met[rows[np.repeat(near, np.diff(start))]] = True
        found = np.flatnonzero(met)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def best_of_block(codes_of: dict[int, BinaryCodes], neighbours: int):
    """The nearest rows of a block for each query of a block, all of one length; a query never finds its own id."""

    def run(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})]
        if len(index) and len(queries):
            ids, vectors = index["vec_id"].to_numpy(), np.stack(index["vector"].to_numpy()).astype(np.float64)
            codes = codes_of[vectors.shape[1]]
            rough, largest = vectors.astype(np.float32), np.abs(vectors).max()
            block = MultiIndex(codes.encode(vectors))
            asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            for query_id, query, code in zip(queries["vec_id"], asked, codes.encode(asked), strict=True):
                rows = block.within(code, codes.radius)
                if len(rows) <= neighbours:  # too few so near: all rows of the block compete
                    rows = np.arange(len(ids))
                rows = rows[ids[rows] != query_id]
                if len(rows) > neighbours:
                    scores = rough[rows] @ query.astype(np.float32)
                    slack = 1e-5 * np.abs(query).sum() * largest + 1e-30  # beyond any rounding
                    rows = rows[scores >= np.partition(scores, -neighbours)[-neighbours] - slack]
                scores = (vectors[rows] * query).sum(axis=1)
                best = np.lexsort((ids[rows], -scores))[:neighbours]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(found, ignore_index=True)

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` rows of largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables need ``vec_id`` and ``embedding``.  Ties go to the smaller
    vec_id.  Rows without an id take no part, nor do vectors that are null or
    zero, or hold nulls or non-finite numbers.  A query doesn't find rows with
    its own id, nor vectors of another length than its own.

    Every row is in the index, in blocks of about ``INDEX_ROWS`` of one length;
    blocks of queries search each of them, and only the best of a block leave
    it.  The codes of each length are learned from a sample of it,
    and their radius from the neighbours that some of its vectors have in the
    whole table.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        sound = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        return df.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(F.col("vec_id").cast("bigint").alias("vec_id"), x.alias("vector"), F.size(x).alias("dims"))

    index, asked = usable(vectors), usable(queries)
    rows = {r["dims"]: r["count"] for r in index.groupBy("dims").count().collect()}
    if not rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    def by_length(values: dict[int, int]) -> Column:
        return F.create_map(*[F.lit(x).cast("bigint") for pair in values.items() for x in pair])[F.col("dims").cast("bigint")]

    limit = by_length({dims: int(min(1.0, SAMPLE_ROWS / count) * (1 << 30)) for dims, count in rows.items()})
    drawn = index.where(F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(1 << 30)) < limit).orderBy("vec_id").toPandas()
    samples = dict(list(drawn.groupby("dims")))
    codes = {dims: learn_codes(np.stack(samples[dims]["vector"].to_numpy()) if dims in samples else np.zeros((1, dims))) for dims in rows}
    codes = learn_radius(index, codes, samples, neighbours)
    queries_of = {r["dims"]: r["count"] for r in asked.groupBy("dims").count().collect()}
    blocks = by_length({dims: -(-count // INDEX_ROWS) for dims, count in rows.items()})
    turns = by_length({dims: -(-queries_of.get(dims, 1) // QUERY_ROWS) for dims in rows})

    def dealt(df: DataFrame, own: str, count: Column, other: str, others: Column) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), count)).withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), others - 1)))

    best = (
        dealt(index, "block", blocks, "turn", turns).groupBy("dims", "block", "turn")
        .cogroup(dealt(asked, "turn", turns, "block", blocks).groupBy("dims", "block", "turn"))
        .applyInPandas(best_of_block(codes, neighbours), "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
