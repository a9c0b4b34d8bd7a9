"""Results of played games: records, results against the lines, and least-squares team ratings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.operators.lines import latest_per_book


def _versus(played: DataFrame, consensus: DataFrame, column: str) -> DataFrame:
    lines = consensus.where(F.col(column).isNotNull()).select("game_id", column)
    return played.join(lines, "game_id", "inner")


def spread_cover_results(played: DataFrame, consensus: DataFrame) -> DataFrame:
    """Home margin plus the home-side consensus spread decides the cover."""
    g = _versus(played, consensus, "consensus_spread").withColumn(
        "margin", (F.col("home_score") - F.col("away_score")).cast("int")
    )
    edge = F.col("margin") + F.col("consensus_spread")
    cover = F.when(edge > 0, F.lit("home")).when(edge < 0, F.lit("away")).otherwise(F.lit("push"))
    return g.select("game_id", "season", "week", "home_team", "away_team", "margin", "consensus_spread",
                    cover.alias("cover"))


def total_results(played: DataFrame, consensus: DataFrame) -> DataFrame:
    """Combined points against the consensus closing total."""
    g = _versus(played, consensus, "consensus_total").withColumn(
        "points", (F.col("home_score") + F.col("away_score")).cast("int")
    )
    res = (
        F.when(F.col("points") > F.col("consensus_total"), F.lit("over"))
        .when(F.col("points") < F.col("consensus_total"), F.lit("under"))
        .otherwise(F.lit("push"))
    )
    return g.select("game_id", "season", "week", "points", "consensus_total", res.alias("result"))


def favorite_win_rates(played: DataFrame, consensus: DataFrame) -> DataFrame:
    """How often the consensus favorite wins, by whole points of spread (pick'em games left out)."""
    g = _versus(played, consensus, "consensus_spread").where(F.col("consensus_spread") != 0)
    fav_won = F.when(
        F.col("consensus_spread") < 0, F.col("home_score") > F.col("away_score")
    ).otherwise(F.col("away_score") > F.col("home_score"))
    out = g.groupBy(F.floor(F.abs("consensus_spread")).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(fav_won).alias("favorite_wins")
    )
    return out.select("bucket", "games", "favorite_wins",
                      (F.col("favorite_wins") / F.col("games")).cast("double").alias("win_rate"))


def book_spread_accuracy(played: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Mean absolute gap between each book's latest closing spread and the final margin."""
    latest = latest_per_book(stored_lines, require="spread_close").select("game_id", "book", "spread_close")
    g = latest.join(played.select("game_id", "home_score", "away_score"), "game_id", "inner")
    err = F.abs(F.col("home_score") - F.col("away_score") + F.col("spread_close"))
    return g.groupBy("book").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(err).alias("mean_abs_error"),
        F.count_if(err == 0).alias("covers_exact"),
    )


def team_slot_records(played: DataFrame) -> DataFrame:
    """Wins, losses and ties per team, season and slot; each game counts once for each side."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("pts"), F.col("away_score").alias("opp")),
        F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("pts"), F.col("home_score").alias("opp")),
    )
    rows = played.select("season", "time_slot", F.explode(sides).alias("s")).select(
        "s.team", "season", "time_slot", "s.pts", "s.opp"
    )
    return rows.groupBy("team", "season", "time_slot").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pts") > F.col("opp")).alias("wins"),
        F.count_if(F.col("pts") < F.col("opp")).alias("losses"),
        F.count_if(F.col("pts") == F.col("opp")).alias("ties"),
    )


EDGE = "\u0000edge"
RHS = "\u0000rhs"


def team_power_ratings(played: DataFrame) -> DataFrame:
    """Team ratings r and a home edge h minimising the squared error of each game's margin.

    The normal equations are accumulated by Spark (nine Gram entries and
    three right-hand-side entries per game, summed per season with map-side
    combine); only the small per-season systems are solved in pandas.
    """
    g = played.select(
        "season",
        F.col("home_team").alias("h"),
        F.col("away_team").alias("a"),
        (F.col("home_score") - F.col("away_score")).cast("double").alias("y"),
        F.when(F.col("location") == "Neutral", F.lit(0.0)).otherwise(F.lit(1.0)).alias("x"),
    )
    e = F.lit(EDGE)
    entries = F.array(
        F.struct(F.col("h").alias("i"), F.col("h").alias("j"), F.lit(1.0).alias("v"), F.lit(1).alias("n")),
        F.struct(F.col("a").alias("i"), F.col("a").alias("j"), F.lit(1.0).alias("v"), F.lit(1).alias("n")),
        F.struct(F.col("h").alias("i"), F.col("a").alias("j"), F.lit(-1.0).alias("v"), F.lit(0).alias("n")),
        F.struct(F.col("a").alias("i"), F.col("h").alias("j"), F.lit(-1.0).alias("v"), F.lit(0).alias("n")),
        F.struct(F.col("h").alias("i"), e.alias("j"), F.col("x").alias("v"), F.lit(0).alias("n")),
        F.struct(e.alias("i"), F.col("h").alias("j"), F.col("x").alias("v"), F.lit(0).alias("n")),
        F.struct(F.col("a").alias("i"), e.alias("j"), (-F.col("x")).alias("v"), F.lit(0).alias("n")),
        F.struct(e.alias("i"), F.col("a").alias("j"), (-F.col("x")).alias("v"), F.lit(0).alias("n")),
        F.struct(e.alias("i"), e.alias("j"), (F.col("x") * F.col("x")).alias("v"), F.lit(0).alias("n")),
        F.struct(F.col("h").alias("i"), F.lit(RHS).alias("j"), F.col("y").alias("v"), F.lit(0).alias("n")),
        F.struct(F.col("a").alias("i"), F.lit(RHS).alias("j"), (-F.col("y")).alias("v"), F.lit(0).alias("n")),
        F.struct(e.alias("i"), F.lit(RHS).alias("j"), (F.col("x") * F.col("y")).alias("v"), F.lit(0).alias("n")),
    )
    summed = (
        g.select("season", F.explode(entries).alias("t"))
        .select("season", "t.i", "t.j", "t.v", "t.n")
        .groupBy("season", "i", "j")
        .agg(F.sum("v").alias("v"), F.sum("n").alias("n"))
    )

    def _solve_season(pdf: pd.DataFrame) -> pd.DataFrame:
        """Least-squares ratings of one season from its normal-equation entries.

        The system is (teams + 1) square, so its size is bounded by the number of
        teams, not by the number of games.  The sum-to-zero constraint is added
        as a Lagrange row, which makes the solution unique on a connected season.
        """
        season = int(pdf["season"].iloc[0])
        gram = pdf[pdf["j"] != RHS]
        rhs = pdf[pdf["j"] == RHS]
        teams = sorted(set(gram["i"]) - {EDGE})
        names = teams + [EDGE]
        idx = {n: k for k, n in enumerate(names)}
        n = len(names)
        a = np.zeros((n + 1, n + 1))
        b = np.zeros(n + 1)
        for i, j, v in zip(gram["i"], gram["j"], gram["v"]):
            a[idx[i], idx[j]] += v
        for i, v in zip(rhs["i"], rhs["v"]):
            b[idx[i]] += v
        a[n, : len(teams)] = 1.0
        a[: len(teams), n] = 1.0
        sol = np.linalg.lstsq(a, b, rcond=None)[0]
        ratings = sol[: len(teams)]
        ratings = ratings - ratings.mean()
        games = dict(zip(gram.loc[gram["i"] == gram["j"], "i"], gram.loc[gram["i"] == gram["j"], "n"]))
        return pd.DataFrame(
            {
                "season": season,
                "team": teams,
                "rating": ratings,
                "home_edge": float(sol[len(teams)]),
                "games": [int(games.get(t, 0)) for t in teams],
            }
        )

    return summed.groupBy("season").applyInPandas(
        _solve_season, "season int, team string, rating double, home_edge double, games bigint"
    )
