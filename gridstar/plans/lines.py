"""Jobs over the sportsbook game-line feed and the played games of the schedule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar import schemas
from gridstar.operators import games as games_op
from gridstar.operators import lines as lines_op
from gridstar.operators import schedule as schedule_op
from gridstar.operators.common import pick_per_key
from gridstar.sources import feeds


def conformed_lines(spark: SparkSession, root: str, seasons: Sequence[int] | None = None) -> DataFrame:
    return lines_op.conform_all_lines(feeds.scan_lines_raw(spark, feeds.lines_landing(root), seasons))


def typed_lines(spark: SparkSession, root: str, seasons: Sequence[int] | None = None,
                books: Sequence[str] | None = lines_op.DEFAULT_BOOKS) -> DataFrame:
    """Typed, book-filtered line snapshots keeping ``src_seq``."""
    conformed = conformed_lines(spark, root, seasons)
    games = schedule_op.distinct_games(feeds.scan_schedule(spark, root, seasons))
    return lines_op.build_game_lines(conformed, games, books, keep_seq=True)


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rows a full load stores, computed lazily: per key the smallest landing sequence, null keys aside."""
    rows = typed_lines(spark, root).where(F.col("line_timestamp").isNotNull())
    return pick_per_key(rows, schemas.LINES_KEY, ["src_seq"], largest=False).drop("src_seq")


# ---- registered jobs ---------------------------------------------------------------------------


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Game-line snapshots as landed, numbers still text."""
    return feeds.scan_lines(spark, feeds.lines_landing(root))


def conform_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines feed mapped to the 13 target columns by synonym."""
    return conformed_lines(spark, root)


def normalize_books(spark: SparkSession, root: str) -> DataFrame:
    """Canonical book per raw provider spelling, with row counts."""
    return lines_op.normalize_books(conformed_lines(spark, root))


def build_game_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed line snapshots of scheduled games at the default books."""
    return typed_lines(spark, root).drop("src_seq")


def validate_lines(spark: SparkSession, root: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Line snapshots that cannot be stored, with the first reason."""
    conformed = conformed_lines(spark, root, seasons)
    games = schedule_op.distinct_games(feeds.scan_schedule(spark, root, seasons))
    return lines_op.validate_lines(conformed, games)


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values of built game lines that are incomplete or repeated."""
    return lines_op.check_keys(build_game_lines(spark, root))


def consensus_game_lines(spark: SparkSession, root: str) -> DataFrame:
    """Median closing spread and total across books' latest lines, per game."""
    return lines_op.consensus_game_lines(stored_lines(spark, root))


def book_line_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Range of books' latest spreads and totals, per game."""
    return lines_op.book_line_comparison(stored_lines(spark, root))


def game_line_movement(spark: SparkSession, root: str) -> DataFrame:
    """First-to-last snapshot move of each book's spread and total."""
    return lines_op.game_line_movement(stored_lines(spark, root))


def _played(spark: SparkSession, root: str) -> DataFrame:
    return schedule_op.played_games(feeds.scan_schedule(spark, root))


def spread_cover_results(spark: SparkSession, root: str) -> DataFrame:
    """Against-the-spread result of each played game versus the consensus closing spread."""
    return games_op.spread_cover_results(_played(spark, root), consensus_game_lines(spark, root))


def total_results(spark: SparkSession, root: str) -> DataFrame:
    """Over or under result of each played game versus the consensus closing total."""
    return games_op.total_results(_played(spark, root), consensus_game_lines(spark, root))


def favorite_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Favorite win rate by whole points of consensus spread."""
    return games_op.favorite_win_rates(_played(spark, root), consensus_game_lines(spark, root))


def book_spread_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error of each book's latest closing spread against final margins."""
    return games_op.book_spread_accuracy(_played(spark, root), stored_lines(spark, root))


def team_slot_records(spark: SparkSession, root: str) -> DataFrame:
    """Win, loss and tie record per team, season and kickoff slot."""
    return games_op.team_slot_records(_played(spark, root))


def team_power_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares team ratings per season with a home-field edge."""
    return games_op.team_power_ratings(_played(spark, root))
