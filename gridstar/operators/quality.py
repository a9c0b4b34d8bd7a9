"""Data-quality reports that combine the identity snapshots and the quarantines of the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.functions.columns import game_id, identity_key
from gridstar.operators.common import pick_per_key
from gridstar.schemas import FACT_KEY


def stale_player_teams(latest_snapshot: DataFrame, first_roster: DataFrame) -> DataFrame:
    """Players whose first roster row names a different team than their latest stat line.

    A full load writes the first roster row last, so for these players the
    stored dimension's ``last_team`` is stale.  Both inputs hold one row per
    player, so the join is one-to-one.
    """
    roster = first_roster.select("player_id", F.col("last_team").alias("roster_team"))
    latest = latest_snapshot.select("player_id", "player_name", F.col("last_team").alias("latest_team"))
    return latest.join(roster, "player_id", "inner").where(
        ~F.col("roster_team").eqNullSafe(F.col("latest_team"))
    )


def quarantine_summary(weekly_rejects: DataFrame, line_rejects: DataFrame, document_rejects: DataFrame) -> DataFrame:
    """Rows set aside per feed, reason and season.

    ``document_rejects`` carries the season of the game its event matched,
    or null when the event is unknown or unmatched.
    """
    parts = [
        weekly_rejects.select(F.lit("weekly_stats").alias("feed"), "reason", "season"),
        line_rejects.select(F.lit("game_lines").alias("feed"), "reason", "season"),
        document_rejects.select(F.lit("odds_payloads").alias("feed"), "reason", "season"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("feed", "reason", "season").agg(F.count(F.lit(1)).alias("rows"))


def surrogate_id_repairs(fact: DataFrame, resolver: DataFrame) -> DataFrame:
    """What the id backfill does to each repairable surrogate row.

    A row keyed by a ``legacy_`` id whose identity key now resolves gets the
    roster id.  It is ``replaced`` when it keeps its place under that id, and
    ``dropped`` when a row already holds the real id for the same table key
    or a smaller surrogate id wins the key.
    """
    lookup = resolver.select("k", F.col("player_id").alias("resolved_id"))
    is_legacy = F.col("player_id").startswith("legacy_")
    repaired = (
        fact.where(is_legacy)
        .withColumn("k", identity_key("player_name", "team_abbr", "position"))
        .join(lookup, "k", "inner")
        .select(*[c for c in FACT_KEY if c != "player_id"], "player_name",
                F.col("player_id").alias("legacy_id"), "resolved_id")
    )
    others = [c for c in FACT_KEY if c != "player_id"]
    contenders = repaired.select(
        *others, F.col("resolved_id").alias("player_id"), F.lit(True).alias("from_surrogate"),
        F.col("legacy_id").alias("old_id"),
    ).unionByName(
        fact.where(~is_legacy).select(*others, "player_id", F.lit(False).alias("from_surrogate"),
                                      F.col("player_id").alias("old_id"))
    )
    winners = pick_per_key(contenders, FACT_KEY, ["from_surrogate", "old_id"], largest=False).select(
        *others, F.col("player_id").alias("resolved_id"), F.col("old_id").alias("winner")
    )
    return repaired.join(winners, [*others, "resolved_id"], "left").select(
        *others, "player_name", "legacy_id", "resolved_id",
        F.when(F.col("winner") == F.col("legacy_id"), F.lit("replaced")).otherwise(F.lit("dropped")).alias("outcome"),
    )


def game_coverage(schedule: DataFrame, fact: DataFrame, lines: DataFrame, props: DataFrame, documents: DataFrame) -> DataFrame:
    """Every scheduled game with how much of each kind of data is stored for it, and the kinds it lacks.

    Each table is counted per game before it meets the schedule.  ``missing``
    lists ``stats`` (for played games only), ``lines`` and ``props``.
    """
    both_scores = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    games = (
        schedule.select(game_id("season", "week", "home_team", "away_team").alias("game_id"), "home_team", "away_team", both_scores.alias("scored"))
        .where("game_id is not null").groupBy("game_id", "home_team", "away_team").agg(F.max("scored").alias("played"))
    )
    teams = fact.groupBy("game_id", "team_abbr").agg(F.count_distinct("player_id").alias("players"))
    sides = games.join(teams, "game_id").groupBy("game_id").agg(
        *[F.sum(F.when(F.col("team_abbr") == F.col(f"{side}_team"), F.col("players"))).alias(f"{side}_players") for side in ("home", "away")]
    )
    counted = (
        games.join(sides, "game_id", "left")
        .join(lines.groupBy("game_id").agg(F.count_distinct("book").alias("line_books")), "game_id", "left")
        .join(props.groupBy("game_id").agg(F.count_distinct("book").alias("prop_books")), "game_id", "left")
        .join(documents.groupBy("game_id").agg(F.count(F.lit(1)).alias("odds_documents")), "game_id", "left")
    )
    counts = ["home_players", "away_players", "line_books", "prop_books", "odds_documents"]
    lacks = {
        "stats": F.col("played") & ((F.col("home_players") == 0) | (F.col("away_players") == 0)),
        "lines": F.col("line_books") == 0,
        "props": F.col("prop_books") == 0,
    }
    return counted.na.fill(0, counts).select(
        "game_id", "played", *counts, F.concat_ws(",", *[F.when(lack, F.lit(kind)) for kind, lack in lacks.items()]).alias("missing")
    )
