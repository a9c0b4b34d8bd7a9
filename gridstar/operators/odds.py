"""Odds-feed operators: team aliases, event-to-game matching, document parsing, flattening and pivoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar import schemas
from gridstar.functions.columns import game_id, kickoff, parse_commence, round_price, strip, utc_date
from gridstar.operators.common import deal, pick_per_key

# Fixed lower-case team names and the codes they stand for: 32 teams of the league the odds
# feed covered, with former names and city-only forms.  A name from the team feed wins over these.
FIXED_TEAM_ALIASES = {
    "arizona cardinals": "ARI", "atlanta falcons": "ATL", "baltimore ravens": "BAL", "buffalo bills": "BUF",
    "carolina panthers": "CAR", "chicago bears": "CHI", "cincinnati bengals": "CIN", "cleveland browns": "CLE",
    "dallas cowboys": "DAL", "denver broncos": "DEN", "detroit lions": "DET", "green bay packers": "GB",
    "houston texans": "HOU", "indianapolis colts": "IND", "jacksonville jaguars": "JAX", "kansas city chiefs": "KC",
    "las vegas raiders": "LV", "los angeles chargers": "LAC", "la chargers": "LAC", "los angeles rams": "LAR",
    "la rams": "LAR",
    "miami dolphins": "MIA", "minnesota vikings": "MIN", "new england patriots": "NE", "new orleans saints": "NO",
    "new york giants": "NYG", "new york jets": "NYJ", "philadelphia eagles": "PHI", "pittsburgh steelers": "PIT",
    "san francisco 49ers": "SF", "seattle seahawks": "SEA", "tampa bay buccaneers": "TB", "tennessee titans": "TEN",
    "washington commanders": "WAS", "washington football team": "WAS", "washington redskins": "WAS",
    "oakland raiders": "LV", "st. louis rams": "LAR", "san diego chargers": "LAC",
    "arizona": "ARI", "atlanta": "ATL", "baltimore": "BAL", "buffalo": "BUF", "carolina": "CAR", "chicago": "CHI",
    "cincinnati": "CIN", "cleveland": "CLE", "dallas": "DAL", "denver": "DEN", "detroit": "DET", "green bay": "GB",
    "houston": "HOU", "indianapolis": "IND", "jacksonville": "JAX", "kansas city": "KC", "las vegas": "LV",
    "los angeles": "LAR", "miami": "MIA", "minnesota": "MIN", "new england": "NE", "new orleans": "NO",
    "philadelphia": "PHI", "pittsburgh": "PIT", "san francisco": "SF", "seattle": "SEA", "tampa bay": "TB",
    "tennessee": "TEN", "washington": "WAS",
}

DOCUMENTS_TOGETHER = 4_000  # odds documents handled by one task, about: some 300 MB of its memory
DEFAULT_PROP_BOOKS = ["draftkings", "fanduel", "fanatics"]
DEFAULT_PROP_MARKETS = ["player_pass_yds", "player_rush_yds", "player_rec_yds", "player_receptions"]


def team_alias_table(spark: SparkSession, teams: DataFrame) -> DataFrame:
    """Lower-cased team name to code: feed names (last landed wins) over the fixed aliases."""
    feed = teams.where(F.col("team_abbr").isNotNull() & F.col("team_name").isNotNull()).select(
        F.lower(strip("team_name")).alias("alias"),
        F.upper(strip("team_abbr")).alias("team_abbr"),
        F.col("src_seq"),
    )
    feed = pick_per_key(feed, ["alias"], ["src_seq"], largest=True).select(
        "alias", "team_abbr", F.lit("feed").alias("origin")
    )
    fixed = spark.createDataFrame(
        [(k, v, "fixed") for k, v in FIXED_TEAM_ALIASES.items()], "alias string, team_abbr string, origin string"
    )
    return feed.unionByName(fixed.join(feed.select("alias"), "alias", "left_anti"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (repeated listings are identical copies)."""
    return events.dropDuplicates(["id"])


def resolve_event_teams(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Event team names translated to codes; events with an unknown name drop."""
    lookup = aliases.select("alias", "team_abbr")
    ev = distinct_events(events).select(
        F.col("id").alias("event_id"),
        parse_commence("commence_time").alias("commence_utc")
        if "commence_time" in events.columns
        else F.col("commence_utc"),
        F.lower(strip("home_team")).alias("home_alias"),
        F.lower(strip("away_team")).alias("away_alias"),
    )
    home = lookup.select(F.col("alias").alias("home_alias"), F.col("team_abbr").alias("home_abbr"))
    away = lookup.select(F.col("alias").alias("away_alias"), F.col("team_abbr").alias("away_abbr"))
    return ev.join(home, "home_alias", "inner").join(away, "away_alias", "inner").select(
        "event_id", "commence_utc", "home_abbr", "away_abbr"
    )


def match_events_to_games(resolved: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each event's scheduled game of the same pairing.

    In band means the UTC date of the start and the game date differ by at
    most two days.  The in-band candidate with the smallest landing sequence
    wins, else (also with no start time) the pairing's candidate with the
    smallest sequence in any season.  One equi-join on the pairing, then one
    aggregate per event; no per-event scans.
    """
    games = schedule.select(
        F.col("home_team").alias("home_abbr"),
        F.col("away_team").alias("away_abbr"),
        F.col("src_seq").alias("game_src_seq"),
        "season",
        "week",
        game_id("season", "week", "home_team", "away_team").alias("game_id"),
        F.to_date(kickoff("game_date")).alias("game_date"),
    )
    cand = resolved.join(games, ["home_abbr", "away_abbr"], "inner")
    in_band = F.coalesce(F.abs(F.datediff(utc_date("commence_utc"), F.col("game_date"))) <= 2, F.lit(False))
    cand = cand.withColumn("in_band", in_band)
    best = cand.groupBy("event_id").agg(
        F.min_by(
            F.struct("game_id", "season", "week", "game_src_seq", "in_band"),
            F.struct((~F.col("in_band")).alias("out_of_band"), F.col("game_src_seq")),
        ).alias("m")
    )
    return best.select(
        "event_id",
        "m.game_id",
        "m.season",
        "m.week",
        "m.game_src_seq",
        F.when(F.col("m.in_band"), F.lit("in_band")).otherwise(F.lit("fallback")).alias("match_kind"),
    )


def unmatched_events(events: DataFrame, resolved: DataFrame, matched: DataFrame) -> DataFrame:
    """Events that cannot be tied to a game: ``unknown_team`` or ``no_meeting``."""
    ev = distinct_events(events).select(F.col("id").alias("event_id"), "home_team", "away_team")
    known = resolved.select("event_id", F.lit(True).alias("_known"))
    return (
        ev.join(matched.select("event_id"), "event_id", "left_anti")
        .join(known, "event_id", "left")
        .select(
            "event_id",
            "home_team",
            "away_team",
            F.when(F.col("_known").isNull(), F.lit("unknown_team")).otherwise(F.lit("no_meeting")).alias("reason"),
        )
    )


def parse_documents(payloads: DataFrame) -> DataFrame:
    """Parse each body; adds ``doc`` and ``problem`` (null when usable).

    A truncated document parses to a struct of nulls, like one that has no
    bookmakers, so only those are tested for being JSON at all.
    """
    doc = F.from_json("body", schemas.ODDS_DOCUMENT, {"mode": "PERMISSIVE"})
    parsed = payloads.withColumn("doc", doc)
    looks_object = F.regexp_like(F.col("body"), F.lit(r"^\s*\{"))
    problem = F.when(~looks_object, F.lit("unparsable")).when(
        F.col("doc.bookmakers").isNull(), F.when(F.try_parse_json("body").isNull(), F.lit("unparsable")).otherwise(F.lit("no_bookmakers"))
    )
    return parsed.withColumn("problem", problem)


def parse_odds_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed documents and the quarantine of bodies that cannot be used.

    One row per distinct ``(event_id, ts)`` (repeated rows are copies).  Bad
    bodies never fail the job; they go to the quarantine with a reason.
    """
    parsed = parse_documents(deal(payloads, ["event_id", "ts"], DOCUMENTS_TOGETHER).dropDuplicates(["event_id", "ts"]))
    good = parsed.where(F.col("problem").isNull()).select("event_id", "ts", F.col("doc.bookmakers").alias("bookmakers"))
    bad = parsed.where(F.col("problem").isNotNull()).select("event_id", "ts", F.col("problem").alias("reason"))
    return good, bad


def body_ok(body: str = "body"):
    """True when the body parses as a JSON object holding a bookmakers array."""
    p = F.from_json(body, schemas.ODDS_DOCUMENT)
    return F.regexp_like(F.col(body), F.lit(r"^\s*\{")) & p.isNotNull() & p["bookmakers"].isNotNull()


def attach_odds_payloads(payloads: DataFrame, matched: DataFrame) -> DataFrame:
    """Distinct landed documents of matched events, with the game and a usability flag."""
    docs = payloads.dropDuplicates(["event_id", "ts"]).join(
        matched.select("event_id", "game_id", "season", "week"), "event_id", "inner"
    )
    return docs.select(
        "event_id",
        "ts",
        "game_id",
        "season",
        "week",
        body_ok().alias("body_ok"),
        F.octet_length("body").cast("bigint").alias("bytes"),
    )


def flatten_odds(parsed: DataFrame) -> DataFrame:
    """One row per outcome, with bookmaker, market and outcome positions in document order."""
    # Outer, then filtered: else Spark tests the array first, and parses the document once more for that.
    books = parsed.select("event_id", "ts", F.posexplode_outer("bookmakers").alias("book_pos", "bk")).where(
        F.col("book_pos").isNotNull()
    )
    markets = books.select(
        "event_id", "ts", "book_pos", F.col("bk.title").alias("title"),
        F.posexplode("bk.markets").alias("market_pos", "mk"),
    )
    outcomes = markets.select(
        "event_id", "ts", "book_pos", "title", "market_pos", F.col("mk.key").alias("market"),
        F.posexplode("mk.outcomes").alias("outcome_pos", "oc"),
    )
    return outcomes.select(
        "event_id",
        "ts",
        F.col("book_pos").cast("int"),
        "title",
        F.col("market_pos").cast("int"),
        "market",
        F.col("outcome_pos").cast("int"),
        F.col("oc.name").alias("name"),
        F.col("oc.description").alias("description"),
        F.col("oc.price").alias("price"),
        F.col("oc.point").alias("point"),
    )


def pivot_over_under(flat: DataFrame) -> DataFrame:
    """Fold a market's outcomes to one row per (player, point) with over and under prices.

    The side is a substring test on the lower-cased outcome name; the last
    outcome of a side (greatest position) gives its price, even a null one.
    Identical repeated documents fold to the same row.
    """
    player = F.coalesce(
        F.when(F.col("description") != "", F.col("description")),
        F.when(F.col("name") != "", F.col("name")),
        F.lit(""),
    )
    side = F.lower(F.col("name"))
    rows = flat.withColumns({"player_name": player, "line_value": F.col("point")})
    folded = rows.groupBy("event_id", "ts", "book_pos", "market_pos", "player_name", "line_value").agg(
        F.first("title").alias("title"),
        F.first("market").alias("market"),
        F.max_by("price", F.when(side.contains("over"), F.col("outcome_pos"))).alias("over_price"),
        F.max_by("price", F.when(side.contains("under"), F.col("outcome_pos"))).alias("under_price"),
    )
    return folded.select(
        "event_id",
        "ts",
        "book_pos",
        "market_pos",
        "title",
        "market",
        "player_name",
        "line_value",
        round_price("over_price").alias("over_odds"),
        round_price("under_price").alias("under_odds"),
    )


def build_prop_lines(
    parsed: DataFrame,
    matched: DataFrame,
    books: Sequence[str] | None = DEFAULT_PROP_BOOKS,
    markets: Sequence[str] | None = DEFAULT_PROP_MARKETS,
    keep_positions: bool = False,
) -> DataFrame:
    """Prop lines with over and under prices for matched events.

    Books and markets are filtered on the flattened outcomes before the fold.
    Only the outcomes left are shuffled, once by event, never whole documents.
    """
    flat = flatten_odds(parsed)
    if books:
        flat = flat.where(F.lower(strip("title")).isin([b.strip().lower() for b in books]))
    if markets:
        flat = flat.where(F.col("market").isin(list(markets)))
    folded = pivot_over_under(deal(flat, ["event_id"], DOCUMENTS_TOGETHER)).join(
        matched.select("event_id", "game_id", "season", "week", "match_kind"), "event_id", "inner"
    )
    out = folded.select(
        "game_id",
        "season",
        "week",
        (F.col("season") * 100 + F.col("week")).cast("int").alias("seasonweek"),
        strip("title").alias("book"),
        F.lit(None).cast("string").alias("player_id"),
        "player_name",
        "market",
        "line_value",
        "over_odds",
        "under_odds",
        "ts",
        "match_kind",
        *(["event_id", "book_pos", "market_pos"] if keep_positions else []),
    )
    return out


def parsed_from_payloads(payloads: DataFrame) -> DataFrame:
    """Bookmakers of every landed payload row, null for unusable ones (repeated rows are harmless downstream)."""
    is_object = F.regexp_like(F.col("body"), F.lit(r"^\s*\{"))
    bookmakers = F.when(is_object, F.from_json("body", schemas.ODDS_DOCUMENT)["bookmakers"])
    return payloads.select("event_id", "ts", bookmakers.alias("bookmakers"))


PROP_COLUMNS = [f.name for f in schemas.PROP_LINES.fields]


def prop_schema_with_match() -> T.StructType:
    return T.StructType(schemas.PROP_LINES.fields + [T.StructField("match_kind", T.StringType())])
