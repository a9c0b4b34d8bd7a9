"""What was known before kickoff: player form, defences, market lines, and the bets that these would have led to."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstar.functions.columns import game_id, implied_probability, kickoff
from gridstar.operators.common import pick_per_key
from gridstar.operators.lines import DEFAULT_BOOKS, consensus_game_lines
from gridstar.operators.props import MARKET_MEASURE, PROP_GROUP, latest_prop_lines, props_vs_results
from gridstar.schemas import FACT_KEY

KICKOFF_ZONE = "America/New_York"
FORM_MEASURES = ["passing_yards", "rushing_yards", "receiving_yards", "receptions"]
ALLOWED_MEASURES = ["passing_yards", "rushing_yards", "receiving_yards"]
SAME_AS_LINE = 1e-9  # form this close to a line says nothing about it
LEAST_EDGE = 1e-6  # a margin this close to the spread picks no side


def kickoff_times(schedule: DataFrame) -> DataFrame:
    """The instant each game starts, from its date and New York wall-clock time: ``game_id`` and ``kickoff_utc``.

    A game sent twice counts as it landed first.  The instant is null if the
    date or the time can't be read.
    """
    text = F.concat(F.date_format(kickoff("game_date"), "yyyy-MM-dd"), F.lit(" "), F.col("gametime"), F.lit(f":00 {KICKOFF_ZONE}"))
    games = schedule.select(
        game_id("season", "week", "home_team", "away_team").alias("game_id"),
        "src_seq",
        F.when(F.col("gametime").rlike("^[0-9]{2}:[0-9]{2}$"), text.try_cast("timestamp")).alias("kickoff_utc"),
    )
    return pick_per_key(games.where("game_id is not null"), ["game_id"], ["src_seq"], largest=False).drop("src_seq")


def before_kickoff(rows: DataFrame, kickoffs: DataFrame, ts: str) -> DataFrame:
    """Rows of ``rows`` stamped before their game's kickoff, with ``kickoff_utc``; games without a known kickoff drop."""
    return rows.join(kickoffs, "game_id").where(F.col(ts) < F.col("kickoff_utc"))


def _earlier(*keys: str):
    """All rows of the same season with a smaller week."""
    return Window.partitionBy("season", *keys).orderBy("week").rangeBetween(Window.unboundedPreceding, -1)


def pregame_player_features(fact: DataFrame, kickoffs: DataFrame, lines: DataFrame) -> DataFrame:
    """One training row per fact row: its output as the label, and only what was known before the game.

    The player's form is the mean over their earlier rows.  A defence is rated
    by what all its opponents together made in each earlier game.  The market
    is the median of each book's last line before kickoff.  Both windows end
    a week before the row, so rows of the same week never see each other.
    """
    form = fact.withColumns({f"player_{m}": F.avg(f"{m}_avg").over(_earlier("player_id")) for m in FORM_MEASURES})
    games = fact.groupBy("season", "week", "opponent_abbr", "game_id").agg(*[F.sum(f"{m}_avg").alias(m) for m in ALLOWED_MEASURES])
    allowed = games.select(
        "season", "week", "opponent_abbr", *[F.avg(m).over(_earlier("opponent_abbr")).alias(f"allowed_{m}") for m in ALLOWED_MEASURES]
    ).dropDuplicates(["season", "week", "opponent_abbr"])
    market = consensus_game_lines(before_kickoff(lines, kickoffs, "line_timestamp")).select(
        "game_id", F.col("consensus_spread").alias("market_spread"), F.col("consensus_total").alias("market_total")
    )
    rows = form.join(allowed, ["season", "week", "opponent_abbr"]).join(kickoffs, "game_id", "left").join(market, "game_id", "left")
    return rows.select(
        *FACT_KEY,
        "kickoff_utc",
        *[f"player_{m}" for m in FORM_MEASURES],
        *[f"allowed_{m}" for m in ALLOWED_MEASURES],
        "market_spread",
        "market_total",
        *[f"{m}_avg" for m in FORM_MEASURES],
    )


def last_prop_offers(props: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Every line at the last capture before kickoff of each (game, book, player, market)."""
    return latest_prop_lines(before_kickoff(props.where("line_value is not null"), kickoffs, "ts").drop("kickoff_utc"))


def market_value(column: Callable[[str], Column]) -> Column:
    """The measure that a row's ``market`` is about, where ``column`` finds a fact measure by its name."""
    return F.coalesce(*[F.when(F.col("market") == market, column(measure)) for market, measure in MARKET_MEASURE.items()])


def pregame_prop_sheet(offers: DataFrame, links: DataFrame, fact: DataFrame) -> DataFrame:
    """Each offered line with how often its player was above and below that value earlier in the season.

    ``links`` gives the players' ids.  A player's season is a short list that
    is joined once; the weeks before the game are picked from it, so rows
    never multiply.  Players without an id or earlier games count 0.
    """
    measures = sorted(set(MARKET_MEASURE.values()))
    seasons = fact.groupBy("player_id", "season").agg(F.sort_array(F.collect_list(F.struct("week", *measures))).alias("played"))
    rows = offers.join(links.select("game_id", "player_name", "player_id"), ["game_id", "player_name"], "left").join(seasons, ["player_id", "season"], "left")
    earlier = F.transform(F.filter("played", lambda game: game["week"] < F.col("week")), lambda game: market_value(lambda m: game[m]))
    rows = rows.withColumn("values", F.coalesce(F.filter(earlier, lambda v: v.isNotNull()), F.array().cast("array<double>")))

    def number(values: Column | str) -> Column:
        return F.size(values).cast("bigint")

    total = F.aggregate("values", F.lit(0.0), lambda sum_, v: sum_ + v)
    return rows.select(
        *PROP_GROUP, "line_value", "over_odds", "under_odds", "ts", "player_id",
        number("values").alias("games"),
        number(F.filter("values", lambda v: v > F.col("line_value"))).alias("overs"),
        number(F.filter("values", lambda v: v < F.col("line_value"))).alias("unders"),
        F.when(F.size("values") > 0, total / F.size("values")).alias("average"),
    )


def prop_form_backtest(props: DataFrame, fact: DataFrame, features: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """What one unit on each prop would have returned, bet on the side of the line where the player's form lies.

    Bets are taken at a book's last lines before kickoff.  A line without form
    or without odds for that side is no bet.
    """
    settled = props_vs_results(last_prop_offers(props, kickoffs), fact, keep_fact_key=True)
    form = market_value(lambda measure: F.col(f"player_{measure.removesuffix('_avg')}"))
    rows = settled.join(features.select(*FACT_KEY, *[f"player_{m}" for m in FORM_MEASURES]), FACT_KEY)
    rows = rows.withColumn("edge", form - F.col("line_value")).where(F.abs("edge") > SAME_AS_LINE)
    side = F.when(F.col("edge") > 0, F.lit("over")).otherwise(F.lit("under"))
    bets = rows.withColumns({"side": side, "odds": F.when(F.col("edge") > 0, F.col("over_odds")).otherwise(F.col("under_odds"))})
    bets = bets.where(F.abs("odds") >= 100)
    won, push = F.col("result") == F.col("side"), F.col("result") == "push"
    pays = F.when(F.col("odds") > 0, F.col("odds") / 100).otherwise(F.lit(-100) / F.col("odds"))
    return (
        bets.groupBy("season", "market", "book")
        .agg(
            F.count(F.lit(1)).alias("bets"),
            F.count_if(won).alias("wins"),
            F.count_if(push).alias("pushes"),
            F.sum(F.when(won, 1 + pays).when(push, 1.0).otherwise(0.0)).alias("paid_out"),
        )
        .withColumn("return_rate", F.col("paid_out") / F.col("bets"))
    )


def predict_margins(season: pd.DataFrame) -> pd.DataFrame:
    """Home margins of one season's games, each predicted from the weeks before it; the first week has none.

    Ratings of the teams and a home edge are fitted by least squares with a
    unit penalty on each, so a team that hasn't played is rated 0.  The sums
    of squares grow week by week, and each week solves one small system.
    """
    teams = {team: i for i, team in enumerate(sorted({*season["home_team"], *season["away_team"]}))}
    squares, products = np.eye(len(teams) + 1), np.zeros(len(teams) + 1)
    found = []
    for number, (_, games) in enumerate(season.sort_values(["week", "game_id"]).groupby("week")):
        sides, row = np.zeros((len(games), len(teams) + 1)), np.arange(len(games))
        sides[row, games["home_team"].map(teams)] += 1
        sides[row, games["away_team"].map(teams)] -= 1
        sides[:, -1] = games["location"] != "Neutral"
        if number:
            found.append(pd.DataFrame({"game_id": games["game_id"], "predicted_margin": sides @ np.linalg.solve(squares, products)}))
        squares += sides.T @ sides
        products += sides.T @ games["margin"].to_numpy(float)
    return pd.concat(found) if found else pd.DataFrame({"game_id": [], "predicted_margin": []})


def spread_rating_backtest(played: DataFrame, kickoffs: DataFrame, lines: DataFrame) -> DataFrame:
    """Whether ratings from earlier weeks would have picked the side that covers the last spread before kickoff.

    ``played`` holds one row per game, so a group is one season's schedule.
    Games without a spread still rate their teams.
    """
    games = played.withColumn("margin", (F.col("home_score") - F.col("away_score")).cast("int"))
    predicted = games.select("season", "week", "game_id", "home_team", "away_team", "location", "margin").groupBy("season").applyInPandas(
        predict_margins, "game_id string, predicted_margin double"
    )
    market = consensus_game_lines(before_kickoff(lines, kickoffs, "line_timestamp")).select("game_id", F.col("consensus_spread").alias("market_spread"))
    edge, cover = F.col("predicted_margin") + F.col("market_spread"), F.col("margin") + F.col("market_spread")
    pick = F.when(edge > LEAST_EDGE, F.lit("home")).when(edge < -LEAST_EDGE, F.lit("away")).otherwise(F.lit("none"))
    right = F.col("pick") == F.when(cover > 0, F.lit("home")).otherwise(F.lit("away"))
    result = F.when(F.col("pick") != "none", F.when(cover == 0, F.lit("push")).when(right, F.lit("won")).otherwise(F.lit("lost")))
    rows = predicted.join(games.select("game_id", "margin"), "game_id").join(market.where("market_spread is not null"), "game_id")
    return rows.withColumn("pick", pick).select("game_id", "predicted_margin", "market_spread", "pick", "margin", result.alias("result"))


def moneyline_arbitrage(lines: DataFrame, kickoffs: DataFrame, books: Sequence[str] = DEFAULT_BOOKS) -> DataFrame:
    """Unbroken periods before kickoff in which backing both teams at the best odds among ``books`` made a sure profit.

    Each book's line holds until its next one, also if that offers nothing.
    One sorted pass per game keeps every book's line in force, so prices are
    never paired with each other.
    """
    rows = before_kickoff(lines.where(F.col("book").isin(list(books))), kickoffs, "line_timestamp")
    so_far = Window.partitionBy("game_id").orderBy("line_timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    offers = F.struct(*[F.when(F.abs(c) >= 100, F.col(c)).cast("bigint").alias(c) for c in ("home_moneyline", "away_moneyline")])
    in_force = rows.select(
        "game_id", "kickoff_utc", F.col("line_timestamp").alias("start_ts"),
        *[F.last(F.when(F.col("book") == book, offers), ignorenulls=True).over(so_far).alias(f"book_{i}") for i, book in enumerate(books)],
    ).dropDuplicates(["game_id", "start_ts"])

    def best(column: str):
        return F.array_max(F.array(*[F.col(f"book_{i}.{column}") for i in range(len(books))]))

    home, away = F.col("home"), F.col("away")
    # In whole numbers, as the sum of probabilities may miss 1 by a rounding error.
    profit = F.when((home > 0) & (away > 0), home * away > 10_000).otherwise(home + away > 0)
    in_order = Window.partitionBy("game_id").orderBy("start_ts")
    moments = in_force.withColumns({"home": best("home_moneyline"), "away": best("away_moneyline")}).select(
        "game_id", "start_ts",
        F.coalesce(F.lead("start_ts").over(in_order), "kickoff_utc").alias("end_ts"),
        F.coalesce(profit, F.lit(False)).alias("open"),
        (implied_probability(home) + implied_probability(away)).alias("cost"),
    )
    opens = F.col("open") & ~F.lag("open", 1, False).over(in_order)
    periods = moments.withColumn("opens", opens).withColumn("period", F.count_if("opens").over(in_order)).where("open")
    return periods.groupBy("game_id", "period").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.min("cost").alias("min_cost")
    ).drop("period")
