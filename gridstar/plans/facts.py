"""Jobs over the stat, schedule and roster feeds.

Each job takes a ``SparkSession`` and the folder the feeds landed in and
returns a lazy ``DataFrame``; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.operators import facts as facts_op
from gridstar.operators import identity as identity_op
from gridstar.operators import schedule as schedule_op
from gridstar.operators import weekly as weekly_op
from gridstar.sinks.store import stored
from gridstar.sources import feeds

DEFAULT_SEASONS = list(range(2016, 2027))
DEFAULT_ROSTER_SEASON = 2026


def _seasons(seasons: Sequence[int] | None) -> list[int]:
    return list(seasons) if seasons is not None else DEFAULT_SEASONS


def team_games(spark: SparkSession, root: str, seasons: Sequence[int] | None = None) -> DataFrame:
    return schedule_op.schedule_to_team_games(feeds.scan_schedule(spark, root, seasons))


def attached_lines(spark: SparkSession, root: str, seasons: Sequence[int] | None = None) -> DataFrame:
    weekly = weekly_op.conform_all_weekly(feeds.scan_weekly_raw(spark, root, seasons))
    return weekly_op.attach_schedule(weekly, team_games(spark, root, seasons))


def resolver(spark: SparkSession, root: str, seasons: Sequence[int] | None = None) -> DataFrame:
    return identity_op.player_id_resolver(feeds.scan_rosters(spark, root, seasons))


def resolved_lines(
    spark: SparkSession, root: str, seasons: Sequence[int] | None = None, lookup: DataFrame | None = None
) -> DataFrame:
    """Slotted stat lines with filled ids; the resolver covers all roster seasons."""
    lookup = resolver(spark, root) if lookup is None else lookup
    return identity_op.resolve_player_ids(attached_lines(spark, root, seasons), lookup)


def player_fact(spark: SparkSession, root: str, seasons: Sequence[int] | None = None) -> DataFrame:
    chosen = _seasons(seasons)
    return facts_op.build_player_fact(resolved_lines(spark, root, chosen), chosen)


def stored_player_fact(spark: SparkSession, root: str) -> DataFrame:
    """The player fact, built once and stored for jobs that read it several times."""
    return stored(player_fact(spark, root), "player-fact")


# ---- registered jobs ---------------------------------------------------------------------------


def scan_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly stat lines with the declared schema, NaN measures as null."""
    return feeds.scan_weekly(spark, root)


def scan_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Schedule rows as landed, with ``game_date`` taken from the date column the feed carries."""
    return feeds.scan_schedule(spark, root)


def scan_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Roster id, name, team, position and season of every roster row."""
    return feeds.scan_rosters(spark, root)


def scan_teams(spark: SparkSession, root: str) -> DataFrame:
    """Team codes and names as landed."""
    return feeds.scan_teams(spark, root)


def conform_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly feed with its team, opponent and name synonyms renamed to fixed names."""
    return weekly_op.conform_all_weekly(feeds.scan_weekly_raw(spark, root)).select(
        "src_seq", "team", "opponent", "player_name", "player_id", "season", "week"
    )


def classify_kickoff_slots(spark: SparkSession, root: str) -> DataFrame:
    """Every scheduled game with its id, kickoff, weekday, hour and broadcast slot."""
    return schedule_op.classify_kickoff_slots(feeds.scan_schedule(spark, root))


def schedule_to_team_games(spark: SparkSession, root: str) -> DataFrame:
    """One row per team per scheduled game."""
    return team_games(spark, root)


def attach_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Stat lines with their team's game and slot; no game or an Unknown slot drops the line."""
    return attached_lines(spark, root).select(
        "src_seq",
        "game_src_seq",
        "season",
        "week",
        "team",
        "opponent",
        "player_id",
        "player_name",
        "position",
        "game_id",
        "kickoff",
        "time_slot",
        "total_touchdowns",
    )


def filter_recent_weeks(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Daily-mode window over slotted stat lines: the last ``weeks`` week numbers of the latest season."""
    return weekly_op.filter_recent_weeks(attached_lines(spark, root), weeks).select(
        "src_seq", "game_src_seq", "season", "week", "game_id", "time_slot"
    )


def validate_weekly(spark: SparkSession, root: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Stat lines that never reach the fact, with the first reason."""
    weekly = weekly_op.conform_all_weekly(feeds.scan_weekly_raw(spark, root, seasons))
    games = team_games(spark, root, seasons)
    return weekly_op.validate_weekly(weekly, games)


def player_id_resolver(spark: SparkSession, root: str) -> DataFrame:
    """Identity key to most frequent roster id."""
    return resolver(spark, root)


def resolve_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """Filled player id and the tier that gave it, per slotted stat line."""
    return resolved_lines(spark, root).select("src_seq", "game_src_seq", "player_id", "tier")


def filter_current_roster(spark: SparkSession, root: str, roster_season: int = DEFAULT_ROSTER_SEASON) -> DataFrame:
    """Slotted stat lines of players on the chosen season's roster."""
    kept = identity_op.filter_current_roster(resolved_lines(spark, root), feeds.scan_rosters(spark, root), roster_season)
    return kept.select("src_seq", "game_src_seq", "player_id")


def latest_player_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension rows from each player's latest stat line."""
    return identity_op.latest_player_snapshot(resolved_lines(spark, root))


def roster_snapshot_last(spark: SparkSession, root: str, roster_season: int = DEFAULT_ROSTER_SEASON) -> DataFrame:
    """Player dimension rows from the current roster's last-landed rows."""
    return identity_op.roster_snapshot_last(feeds.scan_rosters(spark, root), roster_season)


def roster_snapshot_first(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension rows from each player's first complete roster row."""
    return identity_op.roster_snapshot_first(feeds.scan_rosters(spark, root))


def player_slot_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per game, slot and spelling averages before one spelling is chosen per key."""
    avg = facts_op.player_slot_averages(resolved_lines(spark, root, DEFAULT_SEASONS))
    return avg.select(
        *facts_op.GROUP_KEY,
        "passing_yards_avg",
        "rushing_yards_avg",
        "receiving_yards_avg",
        "total_touchdowns_avg",
        "lines",
    )


def build_player_fact(spark: SparkSession, root: str) -> DataFrame:
    """Per-game, per-slot player fact over seasons 2016-2026."""
    return player_fact(spark, root)


def build_roster_player_fact(
    spark: SparkSession, root: str, roster_season: int = DEFAULT_ROSTER_SEASON
) -> DataFrame:
    """Player fact restricted to players on the current season's roster."""
    rosters = feeds.scan_rosters(spark, root)
    fact = facts_op.build_player_fact(resolved_lines(spark, root, DEFAULT_SEASONS), DEFAULT_SEASONS, current_roster_only=True)
    # Players are picked among the averages: a player may send a large part of all lines, but has one row for each game.
    return identity_op.filter_current_roster(fact, rosters, roster_season).select(
        "game_id", "season", "week", "team_abbr", "opponent_abbr", "time_slot", "player_id", "player_name",
        "position", "passing_yards_avg", "rushing_yards_avg", "receiving_yards_avg", "total_touchdowns_avg",
        "current_roster_only",
    )


def downcast_fact_floats(spark: SparkSession, root: str) -> DataFrame:
    """The player fact with its averages narrowed to single precision after averaging."""
    fact = player_fact(spark, root).select(
        *facts_op.FACT_KEY, "passing_yards_avg", "rushing_yards_avg", "receiving_yards_avg", "total_touchdowns_avg"
    )
    return facts_op.downcast_floats(fact)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """One-row audit of a player-fact build: counts per stage and drops by reason.

    One pass counts the stat lines against the games of their team, another
    one folds the resolved lines to groups, then fact rows, then one row.
    """
    weekly = weekly_op.conform_all_weekly(feeds.scan_weekly_raw(spark, root, DEFAULT_SEASONS))
    per_team = weekly_op.count_team_games(team_games(spark, root, DEFAULT_SEASONS))
    lines = weekly.join(per_team, ["season", "week", "team"], "left").agg(
        F.count(F.lit(1)).alias("weekly_rows"),
        F.count_if(F.col("games").isNull()).alias("no_game"),
        F.sum(F.col("games") - F.col("known")).alias("unknown_slot"),
        F.sum("known").alias("kept_rows"),
    )
    return facts_op.audit_fact(resolved_lines(spark, root, DEFAULT_SEASONS), lines)
