"""Reports over stored player prop lines, and props against results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstar.functions.columns import implied_probability, strip

PROP_GROUP = ["game_id", "book", "player_name", "market"]

# Prop market and the fact measure it is settled against.
MARKET_MEASURE = {
    "player_pass_yds": "passing_yards_avg",
    "player_rush_yds": "rushing_yards_avg",
    "player_rec_yds": "receiving_yards_avg",
    "player_receptions": "receptions_avg",
}


def latest_prop_lines(stored: DataFrame) -> DataFrame:
    """Every row at the latest capture of each (game, book, player, market).

    A group is one player's market at one book in one game, so it holds no
    more than the captures of that game.
    """
    latest = F.max("ts").over(Window.partitionBy(*PROP_GROUP))
    rows = stored.withColumn("_latest", latest).where("ts = _latest")
    return rows.select(*PROP_GROUP, "line_value", "over_odds", "under_odds", "ts", "season", "week")


def prop_line_movement(stored: DataFrame) -> DataFrame:
    """Opening and closing line (smallest value at the first and last capture) and the move."""
    rows = stored.where(F.col("line_value").isNotNull())
    out = rows.groupBy(*PROP_GROUP).agg(
        F.min(F.struct("ts", "line_value")).alias("first"),
        F.max(F.struct(F.col("ts"), (-F.col("line_value")).alias("neg"))).alias("last"),
        F.count_distinct("ts").alias("captures"),
    )
    return out.select(
        *PROP_GROUP,
        F.col("first.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
        F.col("first.line_value").alias("open_line"),
        (-F.col("last.neg")).alias("close_line"),
        ((-F.col("last.neg")) - F.col("first.line_value")).alias("move"),
        "captures",
    )


def prop_market_hold(stored: DataFrame) -> DataFrame:
    """Average, smallest and largest overround of two-sided props per book and market."""
    hold = implied_probability("over_odds") + implied_probability("under_odds") - 1
    rows = stored.where(F.col("over_odds").isNotNull() & F.col("under_odds").isNotNull()).withColumn("hold", hold)
    rows = rows.where(F.col("hold").isNotNull())
    return rows.groupBy("book", "market").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("hold").alias("avg_hold"),
        F.min("hold").alias("min_hold"),
        F.max("hold").alias("max_hold"),
    )


def best_prop_prices(latest: DataFrame) -> DataFrame:
    """Best over and under price across books per line; ties go to the smallest book name."""
    rows = latest.where(F.col("line_value").isNotNull())
    best_over = F.min(F.when(F.col("over_odds").isNotNull(), F.struct((-F.col("over_odds")).alias("p"), "book")))
    best_under = F.min(F.when(F.col("under_odds").isNotNull(), F.struct((-F.col("under_odds")).alias("p"), "book")))
    out = rows.groupBy("game_id", "player_name", "market", "line_value").agg(
        best_over.alias("o"), best_under.alias("u"), F.count_distinct("book").alias("books")
    )
    return out.select(
        "game_id",
        "player_name",
        "market",
        "line_value",
        (-F.col("o.p")).cast("int").alias("best_over"),
        F.col("o.book").alias("best_over_book"),
        (-F.col("u.p")).cast("int").alias("best_under"),
        F.col("u.book").alias("best_under_book"),
        "books",
    )


def top_prop_players(stored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most offered player names with their exact offer counts.

    Counting is an aggregate with map-side combine and the top ``k`` is a
    bounded take-ordered; exact counts meet any approximation bound.
    """
    counts = stored.groupBy("player_name").agg(F.count(F.lit(1)).alias("offers"))
    return counts.orderBy(F.desc("offers"), F.asc("player_name")).limit(k)


def props_vs_results(latest: DataFrame, fact: DataFrame, keep_fact_key: bool = False) -> DataFrame:
    """Each latest prop line joined to the player's averaged output in that game.

    Names match after trimming and lower-casing both sides; the market picks
    the measure.  Result is over, under or push.  The join is on game and
    name only, and the measure is chosen per joined row, so fact rows are
    never multiplied by the number of markets before the shuffle.
    """
    props = latest.where(F.col("line_value").isNotNull() & F.col("market").isin(list(MARKET_MEASURE))).withColumn(
        "name_key", F.lower(strip("player_name"))
    )
    fact_key = ["season", "week", "opponent_abbr", "time_slot", "position"]
    measures = sorted(set(MARKET_MEASURE.values()))
    facts = fact.select(
        "game_id",
        F.lower(strip("player_name")).alias("name_key"),
        "player_id",
        "team_abbr",
        *[F.col(c).alias(f"fact_{c}") for c in fact_key],
        *measures,
    )
    actual = None
    for market, measure in MARKET_MEASURE.items():
        pick = F.col(measure)
        actual = F.when(F.col("market") == market, pick) if actual is None else actual.when(
            F.col("market") == market, pick)
    joined = props.join(facts, ["game_id", "name_key"], "inner").withColumn("actual", actual).where(
        F.col("actual").isNotNull()
    )
    result = (
        F.when(F.col("actual") > F.col("line_value"), F.lit("over"))
        .when(F.col("actual") < F.col("line_value"), F.lit("under"))
        .otherwise(F.lit("push"))
    )
    return joined.select(
        "game_id", "book", "market", "player_name", "line_value", "player_id", "team_abbr", "actual",
        result.alias("result"), "over_odds", "under_odds",
        *([F.col(f"fact_{c}").alias(c) for c in fact_key] if keep_fact_key else []),
    )


def prop_hit_rates(results: DataFrame) -> DataFrame:
    """Overs, unders and pushes per player and market, with the over rate excluding pushes."""
    out = results.groupBy("player_id", "market").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("result") == "over").alias("overs"),
        F.count_if(F.col("result") == "under").alias("unders"),
        F.count_if(F.col("result") == "push").alias("pushes"),
    )
    decided = F.col("overs") + F.col("unders")
    return out.withColumn("over_rate", F.when(decided > 0, F.col("overs") / decided).cast("double"))
