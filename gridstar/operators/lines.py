"""Sportsbook game-line operators: conformance, typing, book filter, quarantine and line reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar import schemas
from gridstar.functions.columns import normalize_book, parse_decimal, parse_iso_utc, parse_rounded_int
from gridstar.operators.common import align, pick_per_key

# Target columns of the lines feed and their synonyms, in priority order (matched ignoring case).
LINES_SYNONYMS = {
    "season": ["season"],
    "week": ["week", "week_number"],
    "home_team": ["home_team", "team_home", "home"],
    "away_team": ["away_team", "team_away", "away"],
    "book": ["provider", "book", "sportsbook"],
    "spread_open": ["spread_open", "spreadline_open", "spread_opening"],
    "spread_close": ["spread_close", "spreadline_close", "spread_closing", "spread"],
    "total_open": ["total_open", "total_opening"],
    "total_close": ["total_close", "total_closing", "total"],
    "favorite_team": ["favorite", "favorite_team"],
    "home_moneyline": ["home_moneyline", "ml_home"],
    "away_moneyline": ["away_moneyline", "ml_away"],
    "line_timestamp": ["timestamp", "line_timestamp", "updated_at"],
}
DEFAULT_BOOKS = ["DraftKings", "FanDuel", "Fanatics"]


def conform_lines(raw: DataFrame) -> DataFrame:
    """Map the feed's columns to the 13 targets by case-insensitive synonym; missing targets are null."""
    by_lower = {}
    for c in raw.columns:
        by_lower.setdefault(c.lower(), c)
    out = [F.col("src_seq").cast("bigint").alias("src_seq")] if "src_seq" in raw.columns else [
        F.lit(None).cast("bigint").alias("src_seq")
    ]
    for target, names in LINES_SYNONYMS.items():
        src = next((by_lower[n] for n in names if n in by_lower), None)
        dtype = "int" if target in ("season", "week") else "string"
        out.append((F.col(src) if src else F.lit(None)).cast(dtype).alias(target))
    return raw.select(*out)


def conform_all_lines(files: Sequence[DataFrame]) -> DataFrame:
    """Files with different columns, each conformed by its own names, then put together."""
    return reduce(DataFrame.unionByName, map(conform_lines, files))


def normalize_books(conformed: DataFrame) -> DataFrame:
    """Canonical book name per distinct raw provider spelling, with its row count."""
    providers = conformed.select(F.col("book").alias("provider"))
    return providers.groupBy("provider").agg(F.count(F.lit(1)).alias("rows")).select(
        "provider", normalize_book("provider").alias("book"), "rows"
    )


def canonical_books(books: Sequence[str] | None) -> list[str]:
    """The allow-list canonicalised the same way as the feed (a driver-side list of a few names)."""
    from gridstar.functions.columns import BOOK_ALIASES

    out = []
    for b in books or []:
        s = b.strip()
        low = s.casefold()
        if low in BOOK_ALIASES:
            out.append(BOOK_ALIASES[low])
        elif "draft" in low and "king" in low:
            out.append("DraftKings")
        elif "fan" in low and "duel" in low:
            out.append("FanDuel")
        elif "fanatic" in low:
            out.append("Fanatics")
        else:
            out.append(s)
    return out


def typed_lines(conformed: DataFrame, games: DataFrame) -> DataFrame:
    """Conformed lines joined to their scheduled game, with canonical book and typed values.

    Keeps ``src_seq``.  ``games`` holds one row per (season, week, home, away)
    with its game id.
    """
    joined = conformed.join(games, ["season", "week", "home_team", "away_team"], "inner")
    return joined.select(
        "src_seq",
        "game_id",
        "season",
        "week",
        normalize_book("book").alias("book"),
        "home_team",
        "away_team",
        "favorite_team",
        parse_decimal("spread_open").alias("spread_open"),
        parse_decimal("spread_close").alias("spread_close"),
        parse_decimal("total_open").alias("total_open"),
        parse_decimal("total_close").alias("total_close"),
        parse_rounded_int("home_moneyline").alias("home_moneyline"),
        parse_rounded_int("away_moneyline").alias("away_moneyline"),
        F.lit(None).cast("string").alias("line_source"),
        parse_iso_utc("line_timestamp").alias("line_timestamp"),
    )


def filter_books(lines: DataFrame, books: Sequence[str] | None) -> DataFrame:
    """Keep allow-listed canonical books; an empty list keeps all."""
    wanted = canonical_books(books)
    return lines.where(F.col("book").isin(wanted)) if wanted else lines


def build_game_lines(
    conformed: DataFrame, games: DataFrame, books: Sequence[str] | None = DEFAULT_BOOKS, keep_seq: bool = False
) -> DataFrame:
    """Typed, game-matched, book-filtered line snapshots; repeated feed rows stay repeated."""
    out = filter_books(typed_lines(conformed, games), books)
    return out if keep_seq else align(out, schemas.GAME_LINES)


def validate_lines(conformed: DataFrame, games: DataFrame, books: Sequence[str] | None = DEFAULT_BOOKS) -> DataFrame:
    """Line snapshots that cannot be stored, with the first reason: no_game, other_book, bad_timestamp."""
    wanted = canonical_books(books)
    matched = conformed.join(
        games.select("season", "week", "home_team", "away_team").withColumn("_g", F.lit(True)),
        ["season", "week", "home_team", "away_team"],
        "left",
    )
    book_ok = normalize_book("book").isin(wanted) if wanted else F.lit(True)
    reason = (
        F.when(F.col("_g").isNull(), F.lit("no_game"))
        .when(~book_ok, F.lit("other_book"))
        .when(parse_iso_utc("line_timestamp").isNull(), F.lit("bad_timestamp"))
    )
    return matched.select("src_seq", "season", "week", F.col("book").alias("provider"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def check_keys(lines: DataFrame, key: Sequence[str] = schemas.LINES_KEY) -> DataFrame:
    """Key values with a null component (``null_key``) or on two or more rows (``duplicate``)."""
    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in key]) == 1
    counted = lines.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    problem = F.when(any_null, F.lit("null_key")).when(F.col("rows") >= 2, F.lit("duplicate"))
    return counted.select(*key, problem.alias("problem"), "rows").where(F.col("problem").isNotNull())


def latest_per_book(stored: DataFrame, require: str | None = None) -> DataFrame:
    """Each (game, book)'s row with the greatest line timestamp (optionally among rows with ``require`` set)."""
    rows = stored.where(F.col(require).isNotNull()) if require else stored
    rows = rows.where(F.col("line_timestamp").isNotNull())
    return pick_per_key(rows, ["game_id", "book"], ["line_timestamp"], largest=True)


def consensus_game_lines(stored: DataFrame) -> DataFrame:
    """Median across books of each book's latest closing spread and total, per game."""
    latest = latest_per_book(stored)
    return latest.groupBy("game_id").agg(
        F.first("season").alias("season"),
        F.first("week").alias("week"),
        F.median("spread_close").alias("consensus_spread"),
        F.median("total_close").alias("consensus_total"),
        F.count_distinct("book").alias("books"),
    )


def book_line_comparison(stored: DataFrame) -> DataFrame:
    """Spread and total ranges across books' latest lines, per game."""
    latest = latest_per_book(stored)
    return latest.groupBy("game_id").agg(
        F.count_distinct("book").alias("books"),
        F.min("spread_close").alias("min_spread"),
        F.max("spread_close").alias("max_spread"),
        F.min("total_close").alias("min_total"),
        F.max("total_close").alias("max_total"),
    ).select(
        "game_id",
        "books",
        "min_spread",
        "max_spread",
        (F.col("max_spread") - F.col("min_spread")).alias("spread_range"),
        "min_total",
        "max_total",
    )


def game_line_movement(stored: DataFrame) -> DataFrame:
    """First and last snapshot of each book's spread and total for a game, and the move between them."""
    rows = stored.where(F.col("line_timestamp").isNotNull())
    vals = F.struct("spread_close", "total_close")
    moved = rows.groupBy("game_id", "book").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by(vals, F.col("line_timestamp")).alias("first"),
        F.max_by(vals, F.col("line_timestamp")).alias("last"),
    )
    return moved.select(
        "game_id",
        "book",
        "snapshots",
        F.col("first.spread_close").alias("first_spread"),
        F.col("last.spread_close").alias("last_spread"),
        (F.col("last.spread_close") - F.col("first.spread_close")).alias("spread_move"),
        F.col("first.total_close").alias("first_total"),
        F.col("last.total_close").alias("last_total"),
        (F.col("last.total_close") - F.col("first.total_close")).alias("total_move"),
    )
