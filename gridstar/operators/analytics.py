"""Reports over the player fact and the stat feed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

YARDS = ["passing_yards", "rushing_yards", "receiving_yards"]
FORM_ORDER = ["season", "week", "game_id", "time_slot", "team_abbr", "opponent_abbr", "position"]


def player_rolling_form(fact: DataFrame, window_rows: int = 4) -> DataFrame:
    """Each fact row with the mean of the player's previous ``window_rows`` rows (the row itself excluded).

    A player's fact rows are bounded by the games played, so the window
    partition per player stays small however large the stat feed grows.
    """
    w = Window.partitionBy("player_id").orderBy(*FORM_ORDER).rowsBetween(-window_rows, -1)
    return fact.select(
        "game_id", "season", "week", "team_abbr", "opponent_abbr", "time_slot", "player_id", "position",
        *[F.avg(f"{m}_avg").over(w).alias(f"form_{m}") for m in YARDS],
        F.count(F.lit(1)).over(w).cast("int").alias("prior_rows"),
    )


def _means(prefix_cols: dict[str, str]):
    return [F.avg(src).alias(dst) for dst, src in prefix_cols.items()]


OUTPUT = {
    "passing_yards": "passing_yards_avg",
    "rushing_yards": "rushing_yards_avg",
    "receiving_yards": "receiving_yards_avg",
    "touchdowns": "total_touchdowns_avg",
}


def player_slot_splits(fact: DataFrame) -> DataFrame:
    """Mean output per player, season and kickoff slot."""
    return fact.groupBy("player_id", "season", "time_slot").agg(
        F.count(F.lit(1)).alias("games"), *_means(OUTPUT)
    )


def player_opponent_splits(fact: DataFrame) -> DataFrame:
    """Mean output per player and opponent over all loaded seasons."""
    return fact.groupBy("player_id", "opponent_abbr").agg(F.count(F.lit(1)).alias("games"), *_means(OUTPUT))


def team_game_totals(fact: DataFrame) -> DataFrame:
    """Summed player output per team and game."""
    return fact.groupBy("game_id", "team_abbr").agg(
        F.count(F.lit(1)).alias("players"), *[F.sum(src).alias(dst) for dst, src in OUTPUT.items()]
    )


def player_season_summary(fact: DataFrame) -> DataFrame:
    """Season totals per player, with distinct games, teams and slots."""
    return fact.groupBy("player_id", "season").agg(
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("team_abbr").alias("teams"),
        F.count_distinct("time_slot").alias("slots"),
        *[F.sum(src).alias(dst) for dst, src in OUTPUT.items()],
    )


def season_leaders(fact: DataFrame, top: int = 10) -> DataFrame:
    """Top players per season in passing, rushing and receiving yards (ties by id).

    The ranking filter becomes a per-group limit that Spark applies before
    and after the shuffle, so only a few candidates per season move.
    """
    stacked = fact.select(
        "season",
        "player_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_avg").alias("v")) for m in YARDS])).alias(
            "s"
        ),
    ).select("season", "player_id", "s.measure", "s.v").where(F.col("v").isNotNull())
    totals = stacked.groupBy("season", "measure", "player_id").agg(F.sum("v").alias("total"))
    w = Window.partitionBy("season", "measure").orderBy(F.desc("total"), F.asc("player_id"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("season", "measure", F.col("rank").cast("int"), "player_id", "total")


def approx_distinct_players(weekly_valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct player ids per team and season."""
    return weekly_valid.groupBy("recent_team", "season").agg(
        F.approx_count_distinct("player_id", rsd).alias("players")
    )


def approx_stat_quantiles(attached: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of rushing and receiving yards per position and slot."""
    rows = attached.where(F.col("position").isNotNull())
    q = rows.groupBy("position", "time_slot").agg(
        F.count("receiving_yards").alias("n"),
        F.percentile_approx("rushing_yards", [0.5, 0.9], accuracy).alias("r"),
        F.percentile_approx("receiving_yards", [0.5, 0.9], accuracy).alias("c"),
    )
    return q.select(
        "position",
        "time_slot",
        "n",
        F.col("r")[0].alias("rushing_p50"),
        F.col("r")[1].alias("rushing_p90"),
        F.col("c")[0].alias("receiving_p50"),
        F.col("c")[1].alias("receiving_p90"),
    )


def name_variants(weekly_valid: DataFrame) -> DataFrame:
    """Players whose stat lines spell their name in several ways, and whether the spellings differ cosmetically.

    Spellings are counted per (id, name) first, so the later window over a
    player's spellings holds only a handful of rows.  Normalisation runs in
    an Arrow-batched pandas UDF on those distinct spellings only.
    """
    counts = weekly_valid.where(F.col("player_name").isNotNull()).groupBy("player_id", "player_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_id = Window.partitionBy("player_id")
    ranked = counts.withColumns(
        {
            "spellings": F.count(F.lit(1)).over(per_id),
            "pick": F.row_number().over(per_id.orderBy(F.desc("rows"), F.asc("player_name"))),
        }
    ).where(F.col("spellings") >= 2)

    @F.pandas_udf("string")
    def loose_name(names: pd.Series) -> pd.Series:
        """NFC-normalised, case-folded name with white-space runs collapsed and ends trimmed."""
        return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).casefold().split()))

    ranked = ranked.withColumn("loose", loose_name("player_name"))
    canon = ranked.where(F.col("pick") == 1).select("player_id", F.col("loose").alias("canon_loose"))
    return ranked.join(canon, "player_id", "inner").select(
        "player_id",
        "player_name",
        "rows",
        (F.col("pick") == 1).alias("canonical"),
        (F.col("loose") == F.col("canon_loose")).alias("cosmetic"),
    )
