"""Report and model jobs over the player fact, the stat feed, rosters and stored prop lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.operators import analytics as analytics_op
from gridstar.operators import clusters as clusters_op
from gridstar.operators import facts as facts_op
from gridstar.operators import identity as identity_op
from gridstar.operators import models as models_op
from gridstar.operators import props as props_op
from gridstar.operators import quality as quality_op
from gridstar.plans import facts as facts_plan
from gridstar.plans import lines as lines_plan
from gridstar.plans import props as props_plan
from gridstar.sources import feeds


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return facts_plan.player_fact(spark, root)


def player_rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row with the player's mean over the four preceding fact rows."""
    return analytics_op.player_rolling_form(_fact(spark, root))


def player_slot_splits(spark: SparkSession, root: str) -> DataFrame:
    """Mean output per player, season and kickoff slot."""
    return analytics_op.player_slot_splits(_fact(spark, root))


def player_opponent_splits(spark: SparkSession, root: str) -> DataFrame:
    """Mean output per player and opponent."""
    return analytics_op.player_opponent_splits(_fact(spark, root))


def team_game_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed player output per team and game."""
    return analytics_op.team_game_totals(_fact(spark, root))


def player_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Season totals per player with distinct games, teams and slots."""
    return analytics_op.player_season_summary(_fact(spark, root))


def season_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top ten players per season in passing, rushing and receiving yards."""
    return analytics_op.season_leaders(_fact(spark, root))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct player ids per team and season in the stat feed."""
    return analytics_op.approx_distinct_players(identity_op.valid_trimmed_ids(feeds.scan_weekly(spark, root)))


def approx_stat_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of yards per position and kickoff slot."""
    return analytics_op.approx_stat_quantiles(facts_plan.attached_lines(spark, root))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Players whose stat lines spell their name several ways, flagged canonical and cosmetic."""
    return analytics_op.name_variants(identity_op.valid_trimmed_ids(feeds.scan_weekly(spark, root)))


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Roster ids grouped into one cluster per real player through shared identity keys."""
    return clusters_op.identity_clusters(feeds.scan_rosters(spark, root))


def _props_vs_results(spark: SparkSession, root: str, fact: DataFrame, keep_fact_key: bool = False) -> DataFrame:
    latest = props_op.latest_prop_lines(props_plan.stored_props(spark, root))
    return props_op.props_vs_results(latest, fact, keep_fact_key)


def props_vs_results(spark: SparkSession, root: str) -> DataFrame:
    """Latest prop lines settled against the player's averaged output in that game."""
    return _props_vs_results(spark, root, _fact(spark, root))


def prop_hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each player beats their prop lines, per market."""
    return props_op.prop_hit_rates(_props_vs_results(spark, root, _fact(spark, root)))


def prop_over_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance of going over each 2025-2026 prop line, learned on 2020-2024."""
    fact = facts_plan.stored_player_fact(spark, root)
    results = _props_vs_results(spark, root, fact, keep_fact_key=True).where(F.col("result") != "push")
    form = analytics_op.player_rolling_form(fact)
    key = ["game_id", "season", "week", "team_abbr", "opponent_abbr", "time_slot", "player_id", "position"]
    labelled = results.join(form, key, "left")
    return models_op.prop_over_model(labelled, range(2020, 2025), [2025, 2026])


def player_yards_projection(spark: SparkSession, root: str) -> DataFrame:
    """Projected yardage of every 2025-2026 fact row, learned from earlier seasons."""
    out, _ = models_op.player_yards_projection(_fact(spark, root))
    return out


def stale_player_teams(spark: SparkSession, root: str) -> DataFrame:
    """Players whose stored team (first roster row) differs from the team on their latest stat line."""
    return quality_op.stale_player_teams(
        facts_plan.latest_player_snapshot(spark, root), facts_plan.roster_snapshot_first(spark, root)
    ).select("player_id", "player_name", "roster_team", "latest_team")


def game_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every scheduled game with the statistics, lines and props stored for it, and what it lacks."""
    return quality_op.game_coverage(
        feeds.scan_schedule(spark, root), _fact(spark, root), lines_plan.stored_lines(spark, root), props_plan.stored_props(spark, root),
        props_plan.attach_odds_payloads(spark, root),
    )


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stat lines, game lines and odds documents that cannot be stored, counted per feed, reason and season."""
    documents = props_plan.parse_odds_payloads_quarantine(spark, root).join(
        props_plan.matched_events(spark, root).select("event_id", "season"), "event_id", "left"
    )
    return quality_op.quarantine_summary(
        facts_plan.validate_weekly(spark, root), lines_plan.validate_lines(spark, root), documents
    )


def surrogate_id_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate ids in a fact built without roster lookup, with the roster id each now resolves to and the outcome."""
    lookup = facts_plan.resolver(spark, root)
    fact = facts_op.build_player_fact(
        facts_plan.resolved_lines(spark, root, facts_plan.DEFAULT_SEASONS, lookup.where(F.lit(False))),
        facts_plan.DEFAULT_SEASONS,
    )
    return quality_op.surrogate_id_repairs(fact, lookup)
