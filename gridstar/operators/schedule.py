"""Schedule operators: game ids, kickoff slots, and the team-game unfold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar import schemas
from gridstar.functions.columns import TIME_SLOTS, game_id, kickoff, time_slot


def classify_kickoff_slots(schedule: DataFrame) -> DataFrame:
    """Each schedule row with its game id, kickoff, weekday, hour and broadcast slot.

    The feed's own ``game_id`` is ignored; the id is rebuilt from season, week,
    home and away.  Only the date column is read, so a bare date kicks off at
    hour 0.
    """
    ko = kickoff("game_date")
    return schedule.select(
        "src_seq",
        game_id("season", "week", "home_team", "away_team").alias("game_id"),
        "season",
        "week",
        ko.alias("kickoff"),
    ).withColumns(
        {"day_name": F.date_format("kickoff", "EEEE"), "kick_hour": F.hour("kickoff").cast("int")}
    ).withColumn("time_slot", time_slot("day_name", "kick_hour"))


def schedule_to_team_games(schedule: DataFrame) -> DataFrame:
    """Two rows per scheduled game, one per participating team, from a single scan."""
    ko = kickoff("game_date")
    sides = F.array(
        F.struct(F.lit(True).alias("is_home"), F.col("home_team").alias("team"), F.col("away_team").alias("opponent")),
        F.struct(F.lit(False).alias("is_home"), F.col("away_team").alias("team"), F.col("home_team").alias("opponent")),
    )
    games = schedule.select(
        "src_seq",
        "season",
        "week",
        game_id("season", "week", "home_team", "away_team").alias("game_id"),
        ko.alias("kickoff"),
        time_slot(F.date_format(ko, "EEEE"), F.hour(ko)).alias("time_slot"),
        F.explode(sides).alias("side"),
    )
    return games.select(
        "src_seq", "side.is_home", "season", "week", "side.team", "side.opponent", "game_id", "kickoff", "time_slot"
    )


def distinct_games(schedule: DataFrame) -> DataFrame:
    """One row per ``(season, week, home_team, away_team)`` with its game id; a game sent twice counts once."""
    return (
        schedule.select("season", "week", "home_team", "away_team")
        .distinct()
        .withColumn("game_id", game_id("season", "week", "home_team", "away_team"))
    )


def played_games(schedule: DataFrame) -> DataFrame:
    """Games with both scores, one per game id (the earliest landed row), with their slot."""
    from gridstar.operators.common import pick_per_key

    scored = schedule.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    ko = kickoff("game_date")
    rows = scored.select(
        "src_seq",
        game_id("season", "week", "home_team", "away_team").alias("game_id"),
        "season",
        "week",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        (F.col("location") if "location" in schedule.columns else F.lit("Home")).alias("location"),
        time_slot(F.date_format(ko, "EEEE"), F.hour(ko)).alias("time_slot"),
    ).where(F.col("game_id").isNotNull())
    return pick_per_key(rows, ["game_id"], ["src_seq"], largest=False)


def dim_timeslot(spark: SparkSession) -> DataFrame:
    """The six broadcast slots with their keys."""
    return spark.createDataFrame(TIME_SLOTS, schemas.DIM_TIMESLOT)
