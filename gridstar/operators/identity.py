"""Player identity: the roster id resolver, the three-tier id fill, roster filters and snapshots."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar.functions.columns import identity_key, legacy_surrogate_id, strip, valid_player_id
from gridstar.operators.common import pick_per_key


def player_id_resolver(rosters: DataFrame) -> DataFrame:
    """Most frequent roster id per identity key; ties go to the smallest id by code point.

    Two aggregations with map-side combine: counts per ``(k, id)``, then the
    winner per ``k``.  Re-sent roster rows count again.
    """
    rows = rosters.where(
        F.col("player_id").isNotNull() & F.col("player_name").isNotNull() & F.col("team").isNotNull()
    ).select(identity_key("player_name", "team", "position").alias("k"), "player_id")
    per_id = rows.groupBy("k", "player_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("k").agg(
        F.min_by("player_id", F.struct((-F.col("n")).alias("neg_n"), F.col("player_id"))).alias("player_id"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
    )


def resolve_player_ids(attached: DataFrame, resolver: DataFrame) -> DataFrame:
    """Fill ``player_id``: the row's own valid id, else the roster id for its key, else a surrogate.

    Only lines without an id of their own are joined with the resolver, so the
    others are never shuffled for it.  Adds ``raw_player_id`` and ``tier``
    (own, roster, legacy).
    """
    valid = F.coalesce(valid_player_id("player_id"), F.lit(False))
    lines = attached.withColumn("raw_player_id", F.col("player_id"))
    keyed = lines.where(~valid).withColumn("k", identity_key("player_name", "team", "position"))
    joined = keyed.join(resolver.select("k", F.col("player_id").alias("roster_id")), "k", "left")
    tier = F.when(F.col("roster_id").isNotNull(), F.lit("roster")).otherwise(F.lit("legacy"))
    filled = F.coalesce(F.col("roster_id"), legacy_surrogate_id("player_name", "season", "week", "team", "opponent"))
    looked_up = joined.withColumns({"tier": tier, "player_id": filled}).drop("k", "roster_id")
    return lines.where(valid).withColumn("tier", F.lit("own")).unionByName(looked_up)


def roster_ids(rosters: DataFrame, roster_season: int) -> DataFrame:
    """Distinct non-null player ids on the roster of one season."""
    return (
        rosters.where((F.col("season") == roster_season) & F.col("player_id").isNotNull())
        .select("player_id")
        .distinct()
    )


def filter_current_roster(resolved: DataFrame, rosters: DataFrame, roster_season: int) -> DataFrame:
    """Semi-join: keep stat lines whose filled id is exactly on the chosen season's roster."""
    return resolved.join(roster_ids(rosters, roster_season), "player_id", "left_semi")


def latest_player_snapshot(resolved: DataFrame) -> DataFrame:
    """Each player's name, position and team on their latest stat line (season, week, landing order)."""
    rows = resolved.select(
        "player_id", "season", "week", "src_seq", "game_src_seq", "player_name", "position", "team"
    )
    latest = pick_per_key(rows, ["player_id"], ["season", "week", "src_seq", "game_src_seq"], largest=True)
    return latest.select(
        "player_id",
        F.coalesce("player_name", F.lit("Unknown")).alias("player_name"),
        F.col("position").alias("primary_position"),
        F.col("team").alias("last_team"),
    )


def roster_snapshot_last(rosters: DataFrame, roster_season: int) -> DataFrame:
    """Each current-roster player's last-landed roster row, nulls kept."""
    rows = rosters.where((F.col("season") == roster_season) & F.col("player_id").isNotNull()).select(
        "player_id", "src_seq", "player_name", "position", "team"
    )
    last = pick_per_key(rows, ["player_id"], ["src_seq"], largest=True)
    return last.select(
        "player_id", "player_name", F.col("position").alias("primary_position"), F.col("team").alias("last_team")
    )


def roster_snapshot_first(rosters: DataFrame) -> DataFrame:
    """Each player's first complete roster row (id, name and team present) over the given rows."""
    rows = rosters.where(
        F.col("player_id").isNotNull() & F.col("player_name").isNotNull() & F.col("team").isNotNull()
    ).select("player_id", "src_seq", "player_name", "position", "team")
    first = pick_per_key(rows, ["player_id"], ["src_seq"], largest=False)
    return first.select(
        "player_id", "player_name", F.col("position").alias("primary_position"), F.col("team").alias("last_team")
    )


def valid_trimmed_ids(weekly: DataFrame) -> DataFrame:
    """Stat lines with a valid id, the id trimmed."""
    return weekly.where(valid_player_id("player_id")).withColumn("player_id", strip("player_id"))


@F.pandas_udf(T.StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """A name in one Unicode form (NFC), in lower case and with single spaces; null if nothing is left."""
    plain = names.str.normalize("NFC").str.lower().str.split().str.join(" ")
    return plain.where(plain != "", None)


def link_prop_players(props: DataFrame, games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Roster id of every ``(game_id, player_name)`` in ``props``, among that season's players of the two teams.

    Returns ``player_id`` (the id on most roster rows of that name, the
    smallest of equals), ``candidates`` (distinct ids) and ``status``:
    ``matched``, ``ambiguous`` or ``unknown``.
    """
    named = rosters.where("player_id is not null").groupBy("season", "team", "player_name", "player_id").agg(F.count(F.lit(1)).alias("n"))
    known = named.select("season", "team", comparable_name("player_name").alias("name"), "player_id", "n").where("name is not null")
    sides = games.select("game_id", "season", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"))
    asked = props.select("game_id", "player_name").distinct().withColumn("name", comparable_name("player_name"))
    per_id = asked.join(sides, "game_id").join(known, ["season", "team", "name"]).groupBy("game_id", "player_name", "player_id").agg(F.sum("n").alias("n"))
    found = per_id.groupBy("game_id", "player_name").agg(
        F.min_by("player_id", F.struct(-F.col("n"), "player_id")).alias("player_id"), F.count(F.lit(1)).alias("candidates")
    )
    status = F.when(F.col("candidates").isNull(), F.lit("unknown")).when(F.col("candidates") == 1, F.lit("matched")).otherwise(F.lit("ambiguous"))
    return asked.join(found, ["game_id", "player_name"], "left").select(
        "game_id", "player_name", "player_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), status.alias("status")
    )
