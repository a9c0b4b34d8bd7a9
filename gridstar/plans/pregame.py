"""Jobs over what was known before each kickoff, and the names in the prop lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstar.operators import identity as identity_op
from gridstar.operators import pregame as pregame_op
from gridstar.operators import schedule as schedule_op
from gridstar.plans import facts as facts_plan
from gridstar.plans import lines as lines_plan
from gridstar.plans import props as props_plan
from gridstar.sinks.store import stored
from gridstar.sources import feeds


def kickoffs(spark: SparkSession, root: str) -> DataFrame:
    return pregame_op.kickoff_times(feeds.scan_schedule(spark, root))


def pregame_player_features(spark: SparkSession, root: str) -> DataFrame:
    """Training table for player forecasts: every player's game with what was known before its kickoff."""
    return _features(spark, root, facts_plan.stored_player_fact(spark, root))


def _features(spark: SparkSession, root: str, fact: DataFrame) -> DataFrame:
    return pregame_op.pregame_player_features(fact, kickoffs(spark, root), lines_plan.stored_lines(spark, root))


def prop_form_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Returns per season, market and book of betting player props on the player's form."""
    fact = facts_plan.stored_player_fact(spark, root)
    return pregame_op.prop_form_backtest(props_plan.stored_props(spark, root), fact, _features(spark, root, fact), kickoffs(spark, root))


def moneyline_arbitrage(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which the best moneylines on both teams together guaranteed a profit."""
    return pregame_op.moneyline_arbitrage(lines_plan.stored_lines(spark, root), kickoffs(spark, root))


def pregame_prop_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Every prop line on offer before kickoff with how often the player beat it earlier in the season."""
    # Stored, as both the links and the sheet read them and the documents are slow to parse.
    offers = stored(pregame_op.last_prop_offers(props_plan.stored_props(spark, root), kickoffs(spark, root)), "prop-offers")
    games = schedule_op.distinct_games(feeds.scan_schedule(spark, root))
    links = identity_op.link_prop_players(offers, games, feeds.scan_rosters(spark, root))
    return pregame_op.pregame_prop_sheet(offers, links, facts_plan.player_fact(spark, root))


def spread_rating_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Picks against the last spreads before kickoff by ratings from earlier games, and how they did."""
    played = schedule_op.played_games(feeds.scan_schedule(spark, root))
    return pregame_op.spread_rating_backtest(played, kickoffs(spark, root), lines_plan.stored_lines(spark, root))


def link_prop_players(spark: SparkSession, root: str) -> DataFrame:
    """The roster id of every player named in the stored prop lines of a game, or why there is none."""
    games = schedule_op.distinct_games(feeds.scan_schedule(spark, root))
    return identity_op.link_prop_players(props_plan.stored_props(spark, root), games, feeds.scan_rosters(spark, root))
