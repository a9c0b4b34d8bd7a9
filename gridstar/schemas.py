"""Declared schemas of the landed feeds and of the star-schema tables."""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = [
    "passing_yards",
    "passing_tds",
    "interceptions",
    "attempts",
    "completions",
    "rushing_yards",
    "rushing_tds",
    "carries",
    "receptions",
    "receiving_yards",
    "receiving_tds",
    "sacks",
    "fumbles_recovered",
]
AVERAGED = MEASURES + ["total_touchdowns"]

WEEKLY = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("recent_team", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("opponent_team", T.StringType()),
    ]
    + [
        T.StructField(m, T.DoubleType())
        for m in [
            "completions",
            "attempts",
            "passing_yards",
            "passing_tds",
            "interceptions",
            "sacks",
            "carries",
            "rushing_yards",
            "rushing_tds",
            "receptions",
            "receiving_yards",
            "receiving_tds",
            "fumbles_recovered",
        ]
    ]
)

SCHEDULE_OUT = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("game_date", T.StringType()),
        T.StructField("gametime", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
    ]
)

ROSTER_OUT = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("season", T.IntegerType()),
    ]
)

TEAMS_OUT = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("team_abbr", T.StringType()),
        T.StructField("team_name", T.StringType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
    ]
    + [
        T.StructField(c, T.StringType())
        for c in [
            "home_team",
            "away_team",
            "provider",
            "spread_open",
            "spread_close",
            "total_open",
            "total_close",
            "favorite",
            "home_moneyline",
            "away_moneyline",
            "updated_at",
        ]
    ]
)

ODDS_EVENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("sport_key", T.StringType()),
        T.StructField("sport_title", T.StringType()),
        T.StructField("commence_time", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
    ]
)

ODDS_PAYLOADS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

OUTCOME = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("point", T.DoubleType()),
    ]
)
MARKET = T.StructType([T.StructField("key", T.StringType()), T.StructField("outcomes", T.ArrayType(OUTCOME))])
BOOKMAKER = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("markets", T.ArrayType(MARKET)),
    ]
)
ODDS_DOCUMENT = T.StructType([T.StructField("bookmakers", T.ArrayType(BOOKMAKER))])

FACT_KEY = ["game_id", "season", "week", "team_abbr", "opponent_abbr", "time_slot", "player_id", "position"]
GROUP_KEY = ["game_id", "season", "week", "team", "opponent", "time_slot", "player_id", "player_name", "position"]

FACT = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("team_abbr", T.StringType()),
        T.StructField("opponent_abbr", T.StringType()),
        T.StructField("time_slot", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("position", T.StringType()),
    ]
    + [
        T.StructField(f"{m}_avg", T.DoubleType())
        for m in [
            "passing_yards",
            "passing_tds",
            "interceptions",
            "attempts",
            "completions",
            "rushing_yards",
            "rushing_tds",
            "carries",
            "receptions",
            "receiving_yards",
            "receiving_tds",
            "sacks",
            "def_interceptions",
            "fumbles_recovered",
            "total_touchdowns",
        ]
    ]
    + [
        T.StructField("games_played", T.IntegerType()),
        T.StructField("season_range", T.StringType()),
        T.StructField("current_roster_only", T.BooleanType()),
    ]
)
STORED_FACT = T.StructType(FACT.fields + [T.StructField("load_ts", T.TimestampType())])

LINES_KEY = ["game_id", "book", "line_timestamp"]
GAME_LINES = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("book", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("favorite_team", T.StringType()),
        T.StructField("spread_open", T.DoubleType()),
        T.StructField("spread_close", T.DoubleType()),
        T.StructField("total_open", T.DoubleType()),
        T.StructField("total_close", T.DoubleType()),
        T.StructField("home_moneyline", T.IntegerType()),
        T.StructField("away_moneyline", T.IntegerType()),
        T.StructField("line_source", T.StringType()),
        T.StructField("line_timestamp", T.TimestampType()),
    ]
)
STORED_LINES = T.StructType(GAME_LINES.fields + [T.StructField("load_ts", T.TimestampType())])

PROPS_KEY = ["game_id", "book", "player_name", "market", "ts", "line_value"]
PROPS_REQUIRED = PROPS_KEY[:-1]  # only the line value may be null
PROP_LINES = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("seasonweek", T.IntegerType()),
        T.StructField("book", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("line_value", T.DoubleType()),
        T.StructField("over_odds", T.IntegerType()),
        T.StructField("under_odds", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
    ]
)
STORED_PROPS = T.StructType(PROP_LINES.fields + [T.StructField("load_ts", T.TimestampType())])

DIM_TEAM = T.StructType([T.StructField("team_abbr", T.StringType()), T.StructField("team_name", T.StringType())])
DIM_PLAYER = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("primary_position", T.StringType()),
        T.StructField("last_team", T.StringType()),
    ]
)
PLAYER_TEAMS = T.StructType(
    [DIM_PLAYER["player_id"], T.StructField("valid_from", T.IntegerType()), T.StructField("valid_to", T.IntegerType()), *DIM_PLAYER.fields[1:]]
)
DIM_TIMESLOT = T.StructType(
    [T.StructField("timeslot_key", T.ShortType()), T.StructField("time_slot", T.StringType())]
)
