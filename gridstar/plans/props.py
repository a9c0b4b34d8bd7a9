"""Jobs over the odds event listing and the landed odds documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar import schemas
from gridstar.operators import odds as odds_op
from gridstar.operators import props as props_op
from gridstar.sinks import tables
from gridstar.sources import feeds


def aliases(spark: SparkSession, root: str) -> DataFrame:
    return odds_op.team_alias_table(spark, feeds.scan_teams(spark, root))


def events(spark: SparkSession, root: str) -> DataFrame:
    return feeds.read_odds_events(spark, root)


def resolved_events(spark: SparkSession, root: str) -> DataFrame:
    return odds_op.resolve_event_teams(events(spark, root), aliases(spark, root))


def matched_events(spark: SparkSession, root: str) -> DataFrame:
    return odds_op.match_events_to_games(resolved_events(spark, root), feeds.scan_schedule(spark, root))


def prop_lines(spark: SparkSession, root: str, books: Sequence[str] | None = odds_op.DEFAULT_PROP_BOOKS,
               markets: Sequence[str] | None = odds_op.DEFAULT_PROP_MARKETS, keep_positions: bool = False,
               payloads: DataFrame | None = None) -> DataFrame:
    payloads = feeds.scan_odds_payloads(spark, root) if payloads is None else payloads
    parsed = odds_op.parsed_from_payloads(payloads)
    return odds_op.build_prop_lines(parsed, matched_events(spark, root), books, markets, keep_positions)


def stored_props(spark: SparkSession, root: str) -> DataFrame:
    """The rows a load of every landed payload stores, computed lazily."""
    rows = prop_lines(spark, root, keep_positions=True).na.drop(subset=schemas.PROPS_REQUIRED)
    first = tables.first_prop_lines(rows)
    return first.select(*[f.name for f in schemas.PROP_LINES.fields])


# ---- registered jobs ---------------------------------------------------------------------------


def team_alias_table(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased team name to code, feed names first."""
    return aliases(spark, root)


def scan_odds_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed event listing with a typed UTC commence time."""
    return feeds.scan_odds_events(spark, root)


def resolve_event_teams(spark: SparkSession, root: str) -> DataFrame:
    """Events with team codes; unknown names drop."""
    return resolved_events(spark, root)


def match_events_to_games(spark: SparkSession, root: str) -> DataFrame:
    """Each event's scheduled game, in band of its start date when possible."""
    return matched_events(spark, root)


def unmatched_events(spark: SparkSession, root: str) -> DataFrame:
    """Events that cannot be tied to a game, with the reason."""
    return odds_op.unmatched_events(events(spark, root), resolved_events(spark, root), matched_events(spark, root))


def parse_odds_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Parsed odds documents; bad bodies are set aside (see ``parse_odds_payloads_quarantine``)."""
    good, _ = odds_op.parse_odds_payloads(feeds.scan_odds_payloads(spark, root))
    return good


def parse_odds_payloads_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Odds documents that cannot be used, with the reason."""
    _, bad = odds_op.parse_odds_payloads(feeds.scan_odds_payloads(spark, root))
    return bad


def attach_odds_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents of matched events with their game and a usability flag."""
    return odds_op.attach_odds_payloads(feeds.scan_odds_payloads(spark, root), matched_events(spark, root))


def flatten_odds(spark: SparkSession, root: str) -> DataFrame:
    """One row per outcome of every parsed document."""
    return odds_op.flatten_odds(parse_odds_payloads(spark, root))


def pivot_over_under(spark: SparkSession, root: str) -> DataFrame:
    """Over and under prices per player and point within each market of each bookmaker."""
    return odds_op.pivot_over_under(flatten_odds(spark, root))


def build_prop_lines(spark: SparkSession, root: str) -> DataFrame:
    """Player prop lines of matched events at the default books and markets."""
    return prop_lines(spark, root).select(*odds_op.PROP_COLUMNS, "match_kind")


def latest_prop_lines(spark: SparkSession, root: str) -> DataFrame:
    """Latest captured lines per player, market, book and game."""
    return props_op.latest_prop_lines(stored_props(spark, root))


def prop_line_movement(spark: SparkSession, root: str) -> DataFrame:
    """First-to-last capture move of each prop line at a book."""
    return props_op.prop_line_movement(stored_props(spark, root))


def prop_market_hold(spark: SparkSession, root: str) -> DataFrame:
    """Bookmaker margin on two-sided props, per book and market."""
    return props_op.prop_market_hold(stored_props(spark, root))


def best_prop_prices(spark: SparkSession, root: str) -> DataFrame:
    """Best over and under price across books for each latest prop line."""
    return props_op.best_prop_prices(props_op.latest_prop_lines(stored_props(spark, root)))


def approx_top_prop_players(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The players most often offered in stored prop lines."""
    return props_op.top_prop_players(stored_props(spark, root), k)
