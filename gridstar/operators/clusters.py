"""Connected components, and the clusters of roster ids that share identity keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.columns import identity_key
from gridstar.sinks.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node``, ``root``.

    ``edges`` has two columns ``a`` and ``b`` of one type; loops and repeats are
    harmless.  Nodes that only have loops are left out, so callers keep them
    as their own root.  Alternates two steps until nothing changes: every node
    hands its larger neighbours to its smallest one, then its smaller ones.
    That takes about the logarithm of the longest chain, and every round works
    on minima that Spark combines before the shuffle.
    """
    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        )
        current = stored(small.select("e.*").where("a <> b").distinct(), "edges")


def identity_clusters(rosters: DataFrame) -> DataFrame:
    """One cluster per real player: ids joined through identity keys seen on the same roster row.

    Every id is linked to the smallest id of each of its keys, which joins the
    same ids as all pairs of a key would.  A cluster is named by its smallest
    id; an id without a key is a cluster of its own.
    """
    ids = rosters.where(F.col("player_id").isNotNull()).select("player_id").distinct()
    keys = stored(
        rosters.where(F.col("player_id").isNotNull() & F.col("player_name").isNotNull() & F.col("team").isNotNull())
        .select("player_id", identity_key("player_name", "team", "position").alias("k"))
        .distinct(),
        "identity-keys",
    )
    least = keys.groupBy("k").agg(F.min("player_id").alias("b"))
    found = connected_components(keys.join(least, "k").select(F.col("player_id").alias("a"), "b"))
    labels = ids.join(found, F.col("player_id") == F.col("node"), "left").select("player_id", F.coalesce("root", "player_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_ids"))
    key_counts = (
        keys.join(labels, "player_id").select("label", "k").distinct().groupBy("label")
        .agg(F.count(F.lit(1)).alias("cluster_keys"))
    )
    return (
        labels.join(sizes, "label")
        .join(key_counts, "label", "left")
        .select(
            "player_id",
            F.col("label").alias("cluster_id"),
            "cluster_ids",
            F.coalesce("cluster_keys", F.lit(0)).cast("bigint").alias("cluster_keys"),
        )
    )
