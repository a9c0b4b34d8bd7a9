"""Documents whose sets of word n-grams are similar, joined through prefix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.llm.hashing import mix
from gridstar.llm.hashing import shingle_sets
from gridstar.llm.shared import apart_from_others
from gridstar.llm.shared import mark_likely
from gridstar.operators.clusters import connected_components
from gridstar.sinks.store import stored

COMMON_IN = 4_000_000  # shingles that a task counts at a time to find common ones
COMMON_FROM = 3  # a shingle found in so many texts of one such count is common
COMMON_KEPT = 200_000  # common shingles that every task knows; the rest only makes the order less even
CROWDED_KEPT = 1_000_000  # the same for shingles that put unrelated sets in one group
NEIGHBOURS = 32  # sets sharing a shingle are compared with so many neighbours; farther ones are grouped unseen
TREE_SHINGLES = 1_000_000  # shingles in one prefix tree, about; larger groups are cut in blocks


class PrefixTree:
    """Sets as paths of one tree, with runs of single children kept as one node.

    All sets list their members in the same order, so sets that begin alike
    share nodes, and a search counts the overlap with a shared part once.
    ``label`` of a node is the component of all sets below it, or -1 if they
    are in several.
    """

    def __init__(self, percent: int, universe: int) -> None:
        self.percent = percent
        self.parts: list[np.ndarray] = [np.empty(0, np.int64)]
        self.children: list[dict[int, int]] = [{}]
        self.ends: list[int] = [-1]  # the set that ends in a node
        self.shortest: list[int] = [1 << 60]
        self.longest: list[int] = [0]
        self.label: list[int] = [-2]
        self.parent: list[int] = []
        self.marked = np.zeros(universe, dtype=bool)

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def add(self, members: np.ndarray) -> None:
        """Link a new set with one set of every component that has a similar one, then store it."""
        new = len(self.parent)
        self.parent.append(new)
        self.marked[members] = True
        self._link(new, len(members))
        self.marked[members] = False
        self._insert(new, members)

    def _component(self, node: int) -> int:
        """The component that all sets below a node are in, or -1."""
        if self.label[node] < 0:
            return -1
        return self.find(self.label[node])

    def _link(self, new: int, size: int) -> None:
        stack = [(0, 0, 0)]  # node, overlap and length of the path above it
        while stack:
            node, overlap, depth = stack.pop()
            own = self.find(new)
            if self._component(node) == own:
                continue
            part = self.parts[node]
            overlap += int(np.count_nonzero(self.marked[part]))
            depth += len(part)
            # The most similar set that may lie below has all of the remaining members and no others.
            length = min(max(size - overlap + depth, self.shortest[node]), self.longest[node])
            best = min(size, overlap + length - depth)
            if 100 * best < self.percent * (size + length - best):
                continue
            end = self.ends[node]
            if end >= 0 and 100 * overlap >= self.percent * (size + depth - overlap):
                self.parent[self.find(end)] = own
            follow = None
            for first, child in self.children[node].items():
                if self.marked[first]:
                    follow = child if follow is None else follow
                    if follow != child:
                        stack.append((child, overlap, depth))
                else:
                    stack.append((child, overlap, depth))
            if follow is not None:
                stack.append((follow, overlap, depth))  # visited first: the likeliest match

    def _insert(self, new: int, members: np.ndarray) -> None:
        node, at = 0, 0
        own = self.find(new)
        while True:
            self.shortest[node] = min(self.shortest[node], len(members))
            self.longest[node] = max(self.longest[node], len(members))
            if self.label[node] == -2:
                self.label[node] = own
            elif self._component(node) != own:
                self.label[node] = -1
            if at == len(members):
                if self.ends[node] >= 0:
                    self.parent[self.find(new)] = self.find(self.ends[node])
                self.ends[node] = new
                return
            child = self.children[node].get(int(members[at]))
            if child is None:
                self.children[node][int(members[at])] = self._node(members[at:], {}, new, len(members), len(members), own)
                return
            part = self.parts[child]
            rest = members[at : at + len(part)]
            same = part[: len(rest)] == rest
            shared = len(rest) if same.all() else int(np.argmin(same))
            if shared < len(part):
                tail = self._node(
                    part[shared:], self.children[child], self.ends[child], self.shortest[child], self.longest[child], self.label[child]
                )
                self.parts[child], self.children[child], self.ends[child] = part[:shared], {int(part[shared]): tail}, -1
            node, at = child, at + shared

    def _node(self, part: np.ndarray, children: dict[int, int], end: int, shortest: int, longest: int, label: int) -> int:
        for values, value in (
            (self.parts, part), (self.children, children), (self.ends, end),
            (self.shortest, shortest), (self.longest, longest), (self.label, label),
        ):
            values.append(value)
        return len(self.parts) - 1


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number of the first set that each set is linked with, directly or through others."""
    lengths = np.array([len(s) for s in sets])
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))  # common members first: more is shared
    ordered = [np.sort(x) for x in np.split(rank[member], np.cumsum(lengths)[:-1])]
    tree = PrefixTree(percent, len(count))
    for members in ordered:
        tree.add(members)
    roots = np.array([tree.find(i) for i in range(len(sets))])
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, roots, np.arange(len(sets)))
    return first[roots]


def _set_key(shingles: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each bin of shingles, telling an odd number from an even one; as many bins as shingles at least.

    A shingle that only one of two sets has flips one bit, so the sketches
    differ in no more bits than the sets differ in shingles.
    """
    bins = max(8, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(a: bytes, b: bytes, size_a: int, size_b: int, percent: int) -> bool:
    """False only if the sketches prove that the Jaccard similarity is below ``percent`` / 100."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    differ = int(np.bitwise_count(x ^ y).sum())
    return differ * (100 + percent) <= (size_a + size_b) * (100 - percent)


def _survey(n: int):
    """Per text: row key, set size, set key and sketch; per task: the shingles common in it, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        held = 0

        def common() -> pa.RecordBatch:
            shingle, count = np.unique(np.concatenate(gathered or [np.empty(0, np.uint64)]), return_counts=True)
            often = count >= COMMON_FROM
            return _rows(shingle=shingle[often].view(np.int64), texts=count[often])

        for batch in batches:
            size, key = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            sketch = [b""] * len(batch)
            for row, shingles in shingle_sets(batch.column("text"), n):
                if len(shingles):
                    size[row], key[row], sketch[row] = len(shingles), _set_key(shingles), parity_sketch(shingles)
                    gathered.append(shingles)
                    held += len(shingles)
                if held >= COMMON_IN:
                    yield common()
                    gathered, held = [], 0
            yield _rows(row_key=batch.column("row_key"), doc_id=batch.column("doc_id"), size=size, set_key=key, sketch=sketch)
        yield common()

    return run


_SURVEY = pa.schema([(c, pa.int64()) for c in ("row_key", "doc_id", "size", "set_key", "shingle", "texts")] + [("sketch", pa.binary())])


def _rows(**columns) -> pa.RecordBatch:
    length = len(next(iter(columns.values())))
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in _SURVEY], schema=_SURVEY
    )


def _prefixes(n: int, percent: int, common: np.ndarray):
    """The rarest shingles of each distinct set, enough that two similar sets share one of them.

    ``common`` lists common shingles, the most common last.
    """
    order = np.argsort(common)
    known = common[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found: list[tuple[int, int, np.ndarray]] = []
            for _, shingles in shingle_sets(batch.column("text"), n):
                size = len(shingles)
                if not size or (key := _set_key(shingles)) in seen:
                    continue
                seen.add(key)
                keep = size - -(-percent * size // 100) + 1
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    rank = np.where(known[at] == shingles, order[at] + 1, 0)
                    rare = shingles[rank == 0]
                    if len(rare) < keep:
                        rare = np.concatenate([rare, shingles[np.argsort(rank, kind="stable")[len(rare) : keep]]])
                    shingles = rare
                found.append((key, size, shingles[:keep]))
            counts = [len(x[2]) for x in found]
            yield pa.record_batch(
                {
                    "shingle": pa.array(np.concatenate([x[2] for x in found] or [np.empty(0, np.uint64)]).view(np.int64)),
                    "size": pa.array(np.repeat(np.array([x[1] for x in found], np.int32), counts)),
                    "set_key": pa.array(np.repeat(np.array([x[0] for x in found], np.int64), counts)),
                }
            )

    return run


def _meetings(percent: int):
    """Pairs of neighbours, in order of size, among the sets that share a shingle.

    Pairs beyond ``NEIGHBOURS`` apart aren't listed. Instead, the ``sure``
    pairs chain every set with all that lie so far from it.  A row without
    ``b`` names a shingle, in ``a``, whose sets were chained.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = [np.empty(0, np.int64)] * 3
        for batch in batches:
            new = [batch.column(c).to_numpy().astype(np.int64) for c in ("shingle", "size", "set_key")]
            shingle, size, key = columns = [np.concatenate(x) for x in zip(last, new, strict=True)]
            held, found = len(last[0]), [np.empty((0, 3), np.int64)]
            crowded = np.zeros(len(shingle), dtype=bool)
            crowded[NEIGHBOURS:] = shingle[NEIGHBOURS:] == shingle[:-NEIGHBOURS]
            for step in range(1, min(NEIGHBOURS, len(shingle) - 1) + 1):
                low, high = slice(None, -step), slice(step, None)
                near = (shingle[high] == shingle[low]) & (100 * size[low] >= percent * size[high]) & (key[high] != key[low])
                near[: max(0, held - step)] = False  # seen with the batch before
                if step > 1:  # the chain of sure pairs joins those already
                    near &= ~crowded[1 : len(crowded) - step + 1]
                sure = crowded[high] & (step in (1, NEIGHBOURS))
                found.append(np.stack([key[high], key[low], sure], axis=1)[near])
            pairs = np.unique(np.concatenate(found), axis=0)
            last = [x[-NEIGHBOURS:] for x in columns]
            chained = np.unique(shingle[crowded])
            yield pa.record_batch(
                {
                    "a": pa.array(np.append(pairs[:, 0], chained)),
                    "b": pa.array(np.append(pairs[:, 1], chained), mask=np.arange(len(pairs) + len(chained)) >= len(pairs)),
                    "sure": pa.array(np.append(pairs[:, 2], np.ones(len(chained), np.int64)).astype(bool)),
                }
            )

    return run


def _promising(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "size_a", "size_b")]
            keep = [may_be_similar(*pair, percent) for pair in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _tree_links(n: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key").sort_values("set_key")
        sets = [s for _, s in shingle_sets(pa.array(group["text"], pa.large_string()), n)]
        keys = group["set_key"].to_numpy()
        return pd.DataFrame({"a": keys, "b": keys[similar_sets(sets, percent)]})

    return run


def _candidates(texts: DataFrame, chosen: DataFrame, n: int, percent: int, common: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """Sets in groups that no link leaves, and the shingles whose sets were grouped unseen.

    ``chosen`` has one row with size and sketch for each distinct set.
    """
    meeting = stored(
        texts.select("text").mapInArrow(_prefixes(n, percent, common), "shingle bigint, size int, set_key bigint")
        .repartition("shingle").sortWithinPartitions("shingle", "size", "set_key")
        .mapInArrow(_meetings(percent), "a bigint, b bigint, sure boolean").groupBy("a", "b").agg(F.max("sure").alias("sure")),
        "meetings",
    )
    seen = meeting.where("not sure")
    for side in ("a", "b"):
        seen = seen.join(chosen.select(F.col("set_key").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    groups = connected_components(
        meeting.where("sure and b is not null").select("a", "b").unionByName(seen.mapInArrow(_promising(percent), "a bigint, b bigint"))
    )
    members = groups.join(chosen, groups["node"] == chosen["set_key"]).select("root", "set_key", "row_key", "size")
    return stored(members, "candidates"), meeting.where("b is null").select(F.col("a").alias("shingle"))


def _split_candidates(texts: DataFrame, chosen: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """Groups of sets that no link leaves, as small as shared shingles allow: ``root``, ``set_key``, ``row_key`` and ``size``.

    In a large table many shingles are in more than ``NEIGHBOURS`` unrelated
    sets, which chains most sets into one group.  Sets of groups too large for
    one tree are therefore grouped again, with those shingles last in order,
    for as long as that makes such groups much smaller.
    """
    members, crowded = _candidates(texts, chosen, n, percent, common)
    done, before = None, None
    while True:
        large = members.groupBy("root").agg(F.sum("size").alias("total")).where(F.col("total") > TREE_SHINGLES)
        held = large.agg(F.sum("total")).first()[0]
        if held is None or (before is not None and 2 * held > before):
            return members if done is None else done.unionByName(members)
        before = held
        small = members.join(large, "root", "left_anti")
        done = small if done is None else done.unionByName(small)
        again = stored(members.join(large, "root", "left_semi"), "large-candidates")
        found = crowded.limit(CROWDED_KEPT).toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)
        common = np.concatenate([np.setdiff1d(found, common), common])
        rows = mark_likely(texts, again, "row_key").where("_likely")
        members, crowded = _candidates(rows, chosen.join(again, "set_key", "left_semi"), n, percent, common)


def _classes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``row_key``, ``doc_id``, ``size`` of the set and ``class`` (null without shingles) of every row."""
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    survey = stored(
        texts.mapInArrow(_survey(n), "row_key bigint, doc_id bigint, size bigint, set_key bigint, shingle bigint, texts bigint, sketch binary"),
        "shingles",
    )
    rows = survey.where("row_key is not null").select("row_key", "doc_id", "size", "set_key")
    common = (
        survey.where("shingle is not null").groupBy("shingle").agg(F.sum("texts").alias("texts"))
        .orderBy(F.desc("texts"), "shingle").limit(COMMON_KEPT).toPandas()
    )
    common = common["shingle"].to_numpy(np.int64)[::-1].view(np.uint64)
    chosen = (
        survey.where("size > 0").groupBy("set_key")
        .agg(F.min_by(F.struct("row_key", "size", "sketch"), "row_key").alias("one")).select("set_key", "one.*")
    )
    members = _split_candidates(texts, chosen, n, percent, common)
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / F.lit(TREE_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "root").select(
        "root", "set_key", "row_key",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))).alias("pair"),
    )
    links = (
        mark_likely(texts, members, "row_key").where("_likely").join(placed, "row_key").groupBy("root", "pair").applyInPandas(_tree_links(n, percent), "a bigint, b bigint")
    )
    linked = connected_components(links)
    return rows.join(linked, rows["set_key"] == linked["node"], "left").select(
        "row_key", "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("root", "set_key")).alias("class")
    )


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of n-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row for each input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over links.  Null and empty
    texts have no shingles and stand alone, repeated rows stay, and a row
    without doc_id takes part, with a null component if no member has an id.

    1. One pass over the texts gives every set's size and key, and finds common shingles.
    2. Two similar sets share one of their first shingles in any fixed order. Rare ones come first, so unrelated texts
       seldom meet. Sketches part most of those that do; the others form candidate groups.
    3. Each group's texts are stored in a prefix tree, which finds the links. A group beyond ``TREE_SHINGLES`` is cut in
       blocks by key, and every pair of blocks gets a tree.

    Equal sets count as one throughout, so thousands of copies cost one.
    """
    labelled = _classes(docs, n, percent)
    smallest = labelled.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    return labelled.join(smallest, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"),
    )


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of similar ones: the one with the smallest doc_id.

    Documents without words all stay.  Of rows with equal id and text one
    stays.  All columns of ``docs`` are kept.
    """
    return apart_from_others(docs, ["doc_id", "text"], lambda renamed: _first_of_each(renamed, stored(_classes(renamed, n, percent), "classes")))


def _first_of_each(docs: DataFrame, rows: DataFrame) -> DataFrame:
    first = rows.where("class is not null").groupBy("class").agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("_row_key"))
    kept = first.select("_row_key").unionByName(rows.where("class is null").select(F.col("row_key").alias("_row_key")).distinct())
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")
