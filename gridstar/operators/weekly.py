"""Weekly stat-line operators: conformance, schedule attachment, daily window, quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.columns import UNKNOWN_SLOT, nan_to_null
from gridstar.schemas import MEASURES

# Synonyms of the fixed weekly columns, in priority order (compared case-sensitively).
WEEKLY_SYNONYMS = {
    "team": ["team", "recent_team", "player_team"],
    "opponent": ["opponent", "opponent_team"],
    "player_name": ["player_name", "player_display_name", "player"],
}


def conform_weekly(raw: DataFrame) -> DataFrame:
    """Rename the first present synonym to ``team``, ``opponent`` and ``player_name``.

    A whole column is picked, never coalesced across rows.  A missing
    required column raises ``KeyError`` naming it.
    """
    present = raw.columns
    renames = {}
    for target, names in WEEKLY_SYNONYMS.items():
        src = next((n for n in names if n in present), None)
        if src is None:
            raise KeyError(f"weekly feed has no {target} column (tried {', '.join(names)})")
        if src != target:
            renames[src] = target
    return raw.withColumnsRenamed(renames) if renames else raw


def conform_all_weekly(files: Sequence[DataFrame]) -> DataFrame:
    """Files with different columns, each conformed by its own names, then put together."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(typed_weekly, files))


def typed_weekly(raw: DataFrame) -> DataFrame:
    """Conformed stat lines with typed keys and measures; NaN measures become null."""
    lines = conform_weekly(raw)
    whole = {c: F.col(c).cast("int") for c in ("season", "week")}
    return lines.withColumns(
        whole | {m: nan_to_null(F.col(m).cast("double")) for m in MEASURES if m in lines.columns}
    )


def total_touchdowns() -> F.Column:
    """Rushing plus receiving touchdowns, null or NaN counting as 0; passing touchdowns excluded."""
    def zero(c: str):
        return F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0))

    return zero("rushing_tds") + zero("receiving_tds")


def attach_schedule(weekly: DataFrame, team_games: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Join conformed stat lines to their team's scheduled game on ``(season, week, team)``.

    Exact comparison; a line matching two schedule rows (a game sent twice)
    yields two rows, one matching none drops, and lines in an ``Unknown`` slot
    drop.
    """
    games = team_games if keep_unknown else team_games.where(F.col("time_slot") != UNKNOWN_SLOT)
    games = games.select(
        F.col("src_seq").alias("game_src_seq"), "season", "week", "team", "game_id", "kickoff", "time_slot"
    )
    measures = [F.col(m) if m in weekly.columns else F.lit(None).cast("double").alias(m) for m in MEASURES]
    lines = weekly.select(
        "src_seq", "season", "week", "team", "opponent", "player_id", "player_name", "position", *measures
    )
    return lines.join(games, ["season", "week", "team"], "inner").withColumn("total_touchdowns", total_touchdowns())


def filter_recent_weeks(attached: DataFrame, weeks: int = 4) -> DataFrame:
    """Keep the last ``weeks`` week numbers of the latest season present.

    The latest season and week are computed first (a small aggregate job), so
    the window becomes literal predicates that push down into the scan.
    """
    top = attached.agg(F.max(F.struct("season", "week")).alias("top")).first()["top"]
    if top is None:
        return attached.where(F.lit(False))
    season, week = top["season"], top["week"]
    return attached.where((F.col("season") == season) & (F.col("week") >= week - weeks + 1))


def count_team_games(team_games: DataFrame) -> DataFrame:
    """Scheduled games per season, week and team, and how many of them have a known slot."""
    return team_games.groupBy("season", "week", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("time_slot") != UNKNOWN_SLOT).alias("known"),
    )


def validate_weekly(weekly: DataFrame, team_games: DataFrame) -> DataFrame:
    """Stat lines that can never reach the player fact, each with the first reason that excludes it.

    Reasons: ``no_game``, ``unknown_slot`` (every matching game is in an
    Unknown slot), ``null_name``, ``null_position``.  Null ids are not a
    reason, because ids are filled later.
    """
    joined = weekly.join(count_team_games(team_games), ["season", "week", "team"], "left")
    reason = (
        F.when(F.col("games").isNull(), F.lit("no_game"))
        .when(F.col("known") == 0, F.lit("unknown_slot"))
        .when(F.col("player_name").isNull(), F.lit("null_name"))
        .when(F.col("position").isNull(), F.lit("null_position"))
    )
    return joined.select(
        "src_seq", "season", "week", F.col("team").alias("recent_team"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())
