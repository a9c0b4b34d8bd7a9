"""Features, bets and profits from before kickoff against plain Python over the same rows."""

import datetime as dt
import random
from statistics import mean, median

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridstar.operators import identity
from gridstar.operators import pregame
from gridstar.plans import facts
from gridstar.plans import lines
from gridstar.plans import pregame as plans
from gridstar.plans import props

KICKOFF = dt.datetime(2024, 9, 8, 17)


def plain(value):
    return None if pd.isna(value) else value


def average(values, fold=mean):
    values = [v for v in values if v is not None]
    return fold(values) if values else None


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory):
    """Fact, kickoffs and lines, stored so that each test reads the same rows."""
    folder = str(tmp_path_factory.mktemp("pregame"))
    made = {"fact": facts.build_player_fact(spark, odd), "kickoffs": plans.kickoffs(spark, odd), "lines": lines.stored_lines(spark, odd)}
    for name, df in made.items():
        df.write.parquet(f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in made}


def test_kickoff_is_new_york_time(spark):
    rows = [(1, "2024-09-08", "13:00"), (2, "2024-12-08", "13:00"), (3, "2019-09-08 09:00", "20:20"), (4, "TBD", "13:00"), (5, "2024-09-08", None),
            (6, "2024-09-08", "25:00"), (1, "2024-09-09", "13:00")]
    schedule = spark.createDataFrame([(i, 2024, w, "A", "B", d, t) for i, (w, d, t) in enumerate(rows)],
                                     "src_seq long, season int, week int, home_team string, away_team string, game_date string, gametime string")
    found = [r.kickoff_utc for r in pregame.kickoff_times(schedule).orderBy("game_id").collect()]
    assert found == [dt.datetime(2024, 9, 8, 17), dt.datetime(2024, 12, 8, 18), dt.datetime(2019, 9, 9, 0, 20), None, None, None]


def test_features_equal_plain_python(tables):
    found = pregame.pregame_player_features(tables["fact"], tables["kickoffs"], tables["lines"]).toPandas()
    fact = [{k: plain(v) for k, v in r.items()} for r in tables["fact"].toPandas().to_dict("records")]
    kickoffs = {r.game_id: r.kickoff_utc for r in tables["kickoffs"].collect()}
    odds = {}
    for r in tables["lines"].orderBy("line_timestamp").collect():
        if kickoffs.get(r.game_id) and r.line_timestamp < kickoffs[r.game_id]:
            odds.setdefault(r.game_id, {})[r.book] = r.spread_close
    assert len(found) == len(fact)
    for row in random.Random(1).sample(found.to_dict("records"), 150):
        earlier = [r for r in fact if r["season"] == row["season"] and r["week"] < row["week"]]
        form = average([r["receptions_avg"] for r in earlier if r["player_id"] == row["player_id"]])
        games = {}
        for r in earlier:
            if r["opponent_abbr"] == row["opponent_abbr"]:
                games.setdefault(r["game_id"], []).append(r["rushing_yards_avg"])
        allowed = average([average(g, sum) for g in games.values()])
        spread = average(odds.get(row["game_id"], {}).values(), median)
        for name, wanted in (("player_receptions", form), ("allowed_rushing_yards", allowed), ("market_spread", spread)):
            assert plain(row[name]) == (wanted if wanted is None else pytest.approx(wanted)), (name, row)
    assert found["market_spread"].notna().any() and found["player_receptions"].notna().any()


def test_later_rows_never_change_features(tables):
    labels = [f"{m}_avg" for m in pregame.FORM_MEASURES]
    kickoffs, week = tables["kickoffs"], 9

    def features(fact, lines_):
        rows = pregame.pregame_player_features(fact, kickoffs, lines_).where(F.col("week") <= week).drop(*labels)
        return sorted(map(repr, rows.collect()))

    later = F.col("week") >= week
    fact = tables["fact"].withColumns({c: F.when(later, F.col(c) * 7 + 1).otherwise(F.col(c)) for c in labels})
    stamped = tables["lines"].join(kickoffs, "game_id", "left")
    lines_ = stamped.withColumn("spread_close", F.when(F.col("line_timestamp") >= F.col("kickoff_utc"), 99.0).otherwise(F.col("spread_close")))
    assert features(fact, lines_.drop("kickoff_utc")) == features(tables["fact"], tables["lines"]) != []


def made_up_lines(games=25):
    """Random moneylines, invented for the test, with gaps, equal moments and odds that are no offer."""
    rng = random.Random(8)
    rows = []
    for game in range(games):
        for book in ("DraftKings", "FanDuel", "Fanatics"):
            for minute in rng.sample(range(-30, 5), rng.randrange(1, 9)):
                home, away = (rng.choice([None, 50, 100, -100, *(s * rng.randrange(100, 180) for s in (1, 1, 1, -1))]) for _ in range(2))
                rows.append((f"g{game}", book, KICKOFF + dt.timedelta(minutes=minute), home, away))
    return rows


def periods(rows, kickoffs):
    """The same by looking at every minute before kickoff."""
    def chance(odds):
        return 100 / (odds + 100) if odds > 0 else -odds / (100 - odds)

    out = []
    for game, start in kickoffs.items():
        if start is None:
            continue
        open_ = None
        for minute in range(-30, 1):
            now, force = KICKOFF + dt.timedelta(minutes=minute), {}
            for _, book, ts, home, away in sorted((r for r in rows if r[0] == game and r[2] <= now), key=lambda r: r[2]):
                force[book] = home, away
            sides = [[o for o in side if o is not None and abs(o) >= 100] for side in zip(*force.values())]
            cost = sum(min(map(chance, side)) for side in sides) if len(sides) == 2 and all(sides) and now < start else 2
            if cost < 1 - 1e-12:
                open_ = [open_[0] if open_ else now, min(cost, open_[1] if open_ else 2)]
            elif open_:
                out.append((game, open_[0], now, pytest.approx(open_[1])))
                open_ = None
    return sorted(out, key=lambda r: r[:2])


def test_arbitrage_equals_a_timeline(spark):
    rows = made_up_lines()
    kickoffs = {f"g{i}": KICKOFF if i else None for i in range(25)}
    table = spark.createDataFrame(rows, "game_id string, book string, line_timestamp timestamp, home_moneyline int, away_moneyline int")
    starts = spark.createDataFrame(list(kickoffs.items()), "game_id string, kickoff_utc timestamp")
    found = sorted(tuple(r) for r in pregame.moneyline_arbitrage(table, starts).collect())
    assert found == periods(rows, kickoffs) != []


def test_opposite_odds_are_no_profit(spark):
    rows = [("g", b, KICKOFF - dt.timedelta(hours=1), h, a) for b, h, a in (("DraftKings", 130, -150), ("FanDuel", 110, -130))]
    table = spark.createDataFrame(rows, "game_id string, book string, line_timestamp timestamp, home_moneyline int, away_moneyline int")
    assert pregame.moneyline_arbitrage(table, spark.createDataFrame([("g", KICKOFF)], "game_id string, kickoff_utc timestamp")).collect() == []


def test_prop_players_are_linked_by_name(spark):
    props_ = [("g", n) for n in ("José  Ruiz", "josé ruiz ", "Al Bo", "Al Bo", "Nobody", " ", "Cy Away")] + [("other", "Al Bo")]
    rosters = [(2024, "H", "JOSÉ\tRUIZ", "2"), (2024, "H", "José Ruiz", "1"), (2024, "A", "José Ruiz", "1"), (2024, "H", "Al Bo", "b"), (2024, "A", "Al Bo", "a"),
               (2023, "H", "Nobody", "3"), (2024, "X", "Nobody", "3"), (2024, "H", "Nobody", None), (2024, "A", "cy away", "4"), (2024, "H", None, "5"), (2024, "H", " ", "6")]
    found = identity.link_prop_players(
        spark.createDataFrame(props_, "game_id string, player_name string"),
        spark.createDataFrame([("g", 2024, "H", "A")], "game_id string, season int, home_team string, away_team string"),
        spark.createDataFrame(rosters, "season int, team string, player_name string, player_id string"),
    )
    assert sorted(map(tuple, found.collect())) == sorted([
        ("g", "José  Ruiz", "1", 2, "ambiguous"), ("g", "josé ruiz ", "1", 2, "ambiguous"), ("g", "Al Bo", "a", 2, "ambiguous"),
        ("g", "Nobody", None, 0, "unknown"), ("g", " ", None, 0, "unknown"), ("g", "Cy Away", "4", 1, "matched"), ("other", "Al Bo", None, 0, "unknown"),
    ])


def test_backtest_pays_as_computed_by_hand(spark):
    # Invented bets on one player whose form is 50 yards and who then makes 60.
    key = ("g", 2024, 5, "H", "A", "Monday", "p", "WR")
    measures = [f"{m}_avg" for m in pregame.FORM_MEASURES]
    fact = spark.createDataFrame([(*key, "Al Bo", None, None, 60.0, None)],
                                 "game_id string, season int, week int, team_abbr string, opponent_abbr string, time_slot string, player_id string, "
                                 "position string, player_name string, " + ", ".join(f"{m} double" for m in measures))
    features = fact.withColumns({f"player_{m}": F.lit(50.0 if m == "receiving_yards" else None).cast("double") for m in pregame.FORM_MEASURES})
    early, late, after = (KICKOFF + dt.timedelta(hours=h) for h in (-3, -1, 1))
    rows = [
        ("won, even odds", 40.5, 150, -200, late), ("won, odds against", 40.5, -200, 300, late), ("lost", 55.5, 100, 120, late), ("push", 60.0, -110, -110, late),
        ("no edge", 50.0, 100, 100, late), ("no odds", 40.5, None, 100, late), ("no offer", 40.5, 99, 100, late), ("older line", 40.5, 500, 500, early),
        ("older line", 45.5, 100, 100, late), ("after kickoff", 40.5, 900, 900, after),
    ]
    table = spark.createDataFrame([("g", 2024, 5, b, "al bo ", "player_rec_yds", *r) for b, *r in rows],
                                  "game_id string, season int, week int, book string, player_name string, market string, line_value double, over_odds int, under_odds int, ts timestamp")
    starts = spark.createDataFrame([("g", KICKOFF)], "game_id string, kickoff_utc timestamp")
    found = {r.book: (r.bets, r.wins, r.pushes, r.paid_out, r.return_rate) for r in pregame.prop_form_backtest(table, fact, features, starts).collect()}
    assert found == {"won, even odds": (1, 1, 0, 2.5, 2.5), "won, odds against": (1, 1, 0, 1.5, 1.5), "lost": (1, 0, 0, 0.0, 0.0), "push": (1, 0, 1, 1.0, 1.0),
                     "older line": (1, 1, 0, 2.0, 2.0)}


def test_jobs_run_over_the_feeds(spark, small):
    assert plans.prop_form_backtest(spark, small).count() > 0
    linked = plans.link_prop_players(spark, small)
    assert linked.count() == props.stored_props(spark, small).select("game_id", "player_name").distinct().count()


@pytest.mark.parametrize("job", [plans.pregame_player_features, plans.prop_form_backtest])
def test_fact_is_built_once(spark, small, job):
    assert "weekly_stats" not in job(spark, small)._jdf.queryExecution().optimizedPlan().toString()

