"""Hand-built cases for the semantics that matter: slots, ids, books, aliases, averaging, matching and folding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridstar import schemas
from gridstar.functions.columns import game_id, legacy_surrogate_id, parse_decimal, time_slot
from gridstar.operators import facts as facts_op
from gridstar.operators import identity as identity_op
from gridstar.operators import odds as odds_op
from gridstar.operators import weekly as weekly_op


def test_game_id_pads_and_puts_home_first(spark):
    df = spark.createDataFrame([(2024, 1, "KC", "LV"), (None, 1, "KC", "LV")], "s int, w int, h string, a string")
    got = [r.g for r in df.select(game_id("s", "w", "h", "a").alias("g")).collect()]
    assert got == ["2024_01_KC_LV", None]


@pytest.mark.parametrize(
    "day,hour,slot",
    [
        ("Sunday", 10, "Sunday Morning"), ("Sunday", 13, "Sunday Early Window"), ("Sunday", 16, "Sunday Late Window"),
        ("Sunday", 15, "Sunday Late Window"), ("Sunday", 21, "Sunday Night"), ("Monday", 20, "Monday"),
        ("Thursday", 20, "Thursday"), ("Wednesday", 12, "Unknown"), (None, None, "Unknown"), ("Sunday", 12, "Unknown"),
        ("Sunday", 14, "Unknown"), ("Sunday", 17, "Unknown"), ("Sunday", 18, "Unknown"), ("Thursday", None, "Unknown"),
        ("Sunday", 0, "Sunday Morning"),
    ],
)
def test_time_slot(spark, day, hour, slot):
    df = spark.createDataFrame([(day, hour)], "d string, h int")
    assert df.select(time_slot("d", "h").alias("s")).first().s == slot


def test_bare_date_kicks_off_at_midnight(spark):
    from gridstar.operators.schedule import classify_kickoff_slots

    rows = [(1, 2024, 1, "KC", "LV", "2024-09-08"), (2, 2024, 1, "A", "B", "TBD"), (3, 2024, 1, "C", "D", None),
            (4, 2019, 1, "E", "F", "2019-09-08 13:00")]
    sched = spark.createDataFrame(rows, "src_seq long, season int, week int, home_team string, away_team string, "
                                        "game_date string")
    got = {r.src_seq: (r.kick_hour, r.time_slot) for r in classify_kickoff_slots(sched).collect()}
    assert got == {1: (0, "Sunday Morning"), 2: (None, "Unknown"), 3: (None, "Unknown"), 4: (13, "Sunday Early Window")}


def test_numeric_text_bad_is_null(spark):
    df = spark.createDataFrame([("1",), ("x",)], "a string")
    assert [r.v for r in df.select(parse_decimal("a").alias("v")).collect()] == [1.0, None]


def test_legacy_surrogate_matches_known_value(spark):
    df = spark.createDataFrame([("Z. Nobody", 2024, 1, "KC", "LV")], "n string, s int, w int, t string, o string")
    assert df.select(legacy_surrogate_id("n", "s", "w", "t", "o").alias("i")).first().i == "legacy_05837c15464ecc16"


def test_fixed_aliases_fill_an_empty_team_feed(spark):
    aliases = odds_op.team_alias_table(spark, spark.createDataFrame([], schemas.TEAMS_OUT))
    got = {r.alias: r.team_abbr for r in aliases.collect()}
    assert got["los angeles rams"] == "LAR" and got["oakland raiders"] == "LV" and got["seattle"] == "SEA"
    assert "new york" not in got and len(got) == 68


def test_feed_alias_beats_fixed_alias(spark):
    teams = spark.createDataFrame([(1, "OAK", "Oakland Raiders"), (2, "oak ", " oakland raiders ")], schemas.TEAMS_OUT)
    got = {r.alias: (r.team_abbr, r.origin) for r in odds_op.team_alias_table(spark, teams).collect()}
    assert got["oakland raiders"] == ("OAK", "feed")


def test_two_rows_average_to_one(spark):
    base = ("gid1", 2024, 1, "KC", "LV", "Sunday Night", "1", "A", "QB")
    schema = ", ".join(f"{c} string" if c not in ("season", "week") else f"{c} int" for c in schemas.GROUP_KEY)
    rows = spark.createDataFrame([base + (200.0, 2.0, 1.0), base + (300.0, 4.0, 0.0)],
                                 schema + ", passing_yards double, passing_tds double, interceptions double")
    rows = rows.withColumns({m: F.lit(None).cast("double") for m in schemas.AVERAGED
                             if m not in ("passing_yards", "passing_tds", "interceptions")})
    fact = facts_op.build_player_fact(rows, [2024]).collect()
    assert len(fact) == 1
    r = fact[0]
    assert (r.passing_yards_avg, r.passing_tds_avg, r.interceptions_avg) == (250.0, 3.0, 0.5)
    assert r.season_range == "2024–2024" and r.games_played == 1 and r.current_roster_only is False
    assert r.def_interceptions_avg is None


def test_null_position_drops_and_greatest_spelling_wins(spark):
    schema = ", ".join(f"{c} string" if c not in ("season", "week") else f"{c} int" for c in schemas.GROUP_KEY)
    key = ("g", 2024, 1, "KC", "LV", "Sunday Night", "1")
    rows = spark.createDataFrame(
        [key + ("A", "QB", 10.0), key + ("B", "QB", 20.0), key + ("C", None, 30.0)],
        schema + ", passing_yards double",
    ).withColumns({m: F.lit(None).cast("double") for m in schemas.AVERAGED if m != "passing_yards"})
    fact = facts_op.build_player_fact(rows, [2024]).collect()
    assert [(r.player_name, r.passing_yards_avg) for r in fact] == [("B", 20.0)]


def test_resolver_picks_most_frequent_then_smallest(spark):
    def ids(*xs):
        return spark.createDataFrame([(i, x, "Pat Doe", "KC", "QB", 2024) for i, x in enumerate(xs)],
                                     "src_seq long, player_id string, player_name string, team string, "
                                     "position string, season int")

    assert identity_op.player_id_resolver(ids("b", "a", "b")).first().player_id == "b"
    assert identity_op.player_id_resolver(ids("b", "a", "b", "a", "c")).first().player_id == "a"


def test_three_id_tiers(spark):
    rows = [(1, 1, 2024, 1, "KC", "LV", " 00-1 ", "Pat Doe", "QB"), (2, 1, 2024, 1, "KC", "LV", "nan", " PAT DOE ", "QB"),
            (3, 1, 2024, 1, "KC", "LV", "nan", "Z. Nobody", "QB"), (4, 1, 2024, 1, "KC", "LV", None, None, "QB")]
    attached = spark.createDataFrame(rows, "src_seq long, game_src_seq long, season int, week int, team string, "
                                           "opponent string, player_id string, player_name string, position string")
    rosters = spark.createDataFrame([(1, "00-9", "Pat Doe", "KC", "QB", 2024)],
                                    "src_seq long, player_id string, player_name string, team string, "
                                    "position string, season int")
    got = {r.src_seq: (r.player_id, r.tier) for r in
           identity_op.resolve_player_ids(attached, identity_op.player_id_resolver(rosters)).collect()}
    assert got[1] == (" 00-1 ", "own")
    assert got[2] == ("00-9", "roster")
    assert got[3] == ("legacy_05837c15464ecc16", "legacy")
    assert got[4][1] == "legacy" and got[4][0].startswith("legacy_")


def test_missing_team_column_fails(spark):
    df = spark.createDataFrame([(1, "x", "y")], "src_seq long, opponent string, player_name string")
    with pytest.raises(KeyError, match="team"):
        weekly_op.conform_weekly(df)


def test_recent_weeks_count_week_numbers(spark):
    rows = [(2023, 18), (2024, 1), (2024, 2), (2024, 5), (2024, 6)]
    df = spark.createDataFrame(rows, "season int, week int")
    got = sorted((r.season, r.week) for r in weekly_op.filter_recent_weeks(df, 4).collect())
    assert got == [(2024, 5), (2024, 6)]


def test_event_matching_band_and_fallback(spark):
    sched = spark.createDataFrame(
        [(1, 2023, 1, "KC", "LV", "2023-09-10 13:00"), (2, 2024, 1, "KC", "LV", "2024-09-08 13:00")],
        "src_seq long, season int, week int, home_team string, away_team string, game_date string")
    utc = dt.timezone.utc
    events = spark.createDataFrame(
        [("e1", dt.datetime(2024, 9, 10, 17, tzinfo=utc), "KC", "LV"),
         ("e2", dt.datetime(2024, 9, 11, 17, tzinfo=utc), "KC", "LV"),
         ("e3", None, "KC", "LV"), ("e4", dt.datetime(2024, 9, 8, tzinfo=utc), "LV", "KC")],
        "event_id string, commence_utc timestamp, home_abbr string, away_abbr string")
    got = {r.event_id: (r.game_id, r.match_kind) for r in odds_op.match_events_to_games(events, sched).collect()}
    assert got == {"e1": ("2024_01_KC_LV", "in_band"), "e2": ("2023_01_KC_LV", "fallback"),
                   "e3": ("2023_01_KC_LV", "fallback")}


def test_over_under_fold(spark):
    def outcome(name, desc, price, point):
        return {"name": name, "description": desc, "price": price, "point": point}

    doc = [{"key": "dk", "title": "DraftKings", "markets": [{"key": "player_pass_yds", "outcomes": [
        outcome("Over", "Pat Doe", -110.0, 250.5), outcome("Under", "Pat Doe", -105.0, 250.5),
        outcome("Over", "Pat Doe", -120.0, 250.5), outcome("Yes", "Sam Roe", 150.0, None),
        outcome("Over", "", -112.5, 10.5)]}]}]
    ddl = "event_id string, ts timestamp, bookmakers " + schemas.ODDS_DOCUMENT["bookmakers"].dataType.simpleString()
    parsed = spark.createDataFrame([("e", dt.datetime(2024, 9, 8), doc)], ddl)
    got = {(r.player_name, r.line_value): (r.over_odds, r.under_odds)
           for r in odds_op.pivot_over_under(odds_op.flatten_odds(parsed)).collect()}
    assert got[("Pat Doe", 250.5)] == (-120, -105)
    assert got[("Sam Roe", None)] == (None, None)
    assert got[("Over", 10.5)] == (-113, None)


def test_prices_beyond_any_integer_are_null(spark):
    from gridstar.functions.columns import round_price

    prices = spark.createDataFrame([(1e40,), (-110.5,), (None,)], "price double")
    assert [r[0] for r in prices.select(round_price("price")).collect()] == [None, -111, None]
