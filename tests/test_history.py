"""Team history, table changes, game coverage, prop sheets and rating backtests against plain Python over the same rows."""

from collections import defaultdict
from itertools import groupby
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridstar.operators import history
from gridstar.operators import identity
from gridstar.operators import pregame
from gridstar.operators import props as props_op
from gridstar.operators import quality
from gridstar.operators import schedule as schedule_op
from gridstar.plans import facts, lines, loads, props
from gridstar.plans import pregame as plans
from gridstar.schemas import FACT_KEY
from gridstar.sinks import tables as sinks
from gridstar.sources import feeds


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory):
    """What the jobs read, stored so that each test reads the same rows."""
    folder = str(tmp_path_factory.mktemp("history"))
    made = {
        "fact": facts.player_fact(spark, odd), "resolved": facts.resolved_lines(spark, odd), "kickoffs": plans.kickoffs(spark, odd),
        "lines": lines.stored_lines(spark, odd), "props": props.stored_props(spark, odd), "documents": props.attach_odds_payloads(spark, odd),
    }
    for name, df in made.items():
        df.write.parquet(f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in made}


def test_team_history_equals_plain_python(tables):
    weeks = {}
    for r in sorted(tables["resolved"].collect(), key=lambda r: (r.src_seq, r.game_src_seq)):
        weeks[r.player_id, r.season * 100 + r.week] = (r.player_name or "Unknown", r.position, r.team)
    wanted = []
    for player, rows in groupby(sorted(weeks.items(), key=lambda r: r[0]), key=lambda r: r[0][0]):
        periods = [list(p) for _, p in groupby(rows, key=lambda r: r[1][2])]
        starts = [p[0][0][1] for p in periods] + [None]
        wanted += [(player, a, b, *p[-1][1]) for p, a, b in zip(periods, starts, starts[1:])]
    found = history.player_team_history(tables["resolved"])
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == wanted
    latest = found.where("valid_to is null").drop("valid_from", "valid_to")
    assert sorted(map(repr, latest.collect())) == sorted(map(repr, identity.latest_player_snapshot(tables["resolved"]).collect()))


def test_return_to_a_team_starts_a_new_period(spark):
    rows = [(2023, 17, 1, "A"), (2024, 1, 2, "A"), (2024, 3, 3, "B"), (2024, 5, 5, "A"), (2024, 5, 4, "B"), (2024, 4, 9, "C")]
    table = spark.createDataFrame([("p", s, w, q, 0, None, None, t) for s, w, q, t in rows],
                                  "player_id string, season int, week int, src_seq long, game_src_seq long, player_name string, position string, team string")
    found = history.player_team_history(table).orderBy("valid_from").select("valid_from", "valid_to", "last_team").collect()
    assert list(map(tuple, found)) == [(202317, 202403, "A"), (202403, 202404, "B"), (202404, 202405, "C"), (202405, None, "A")]


def test_history_is_stored_once(spark, small, scratch):
    first = loads.player_team_history(spark, small, scratch)
    rows = sorted(map(repr, first.collect()))
    assert rows and sorted(map(repr, loads.player_team_history(spark, small, scratch).collect())) == rows


def test_changes_lead_to_the_target(spark, scratch):
    schema = "k string, n double, t string, flag boolean"
    old = spark.createDataFrame([("same", 1.0, None, True), ("rounded", 0.3, "a", None), ("number", 1.0, "a", None), ("gone", None, "x, \"y\"", False), ("to null", 1.0, "a", True),
                                 ("text", 1.0, "a", True)], schema)
    new = spark.createDataFrame([("same", 1.0, None, True), ("rounded", 0.1 + 0.2, "a", None), ("number", 1.00001, "a", None), ("new", None, " b\nc", True), ("to null", None, "a", True),
                                 ("text", 1.0, "a ", True)], schema)
    changes = sinks.publish_changes(old, new, ["k"], f"{scratch}/changes")
    assert sorted(map(tuple, changes.collect())) == [
        ("delete", "gone", None, "x, \"y\"", False), ("insert", "new", None, " b\nc", True), ("update", "number", 1.00001, "a", None),
        ("update", "text", 1.0, "a ", True), ("update", "to null", None, "a", True),
    ]
    updated = history.apply_changes(old, changes, ["k"])
    assert updated.count() == new.count() and history.table_changes(updated, new, ["k"]).isEmpty()
    assert history.table_changes(old.limit(0), new, ["k"]).count() == new.count()


def test_an_outdated_fact_is_brought_up_to_date(spark, odd, tables):
    fact = tables["fact"]
    published = fact.where("week <> 3").withColumn("attempts_avg", F.when(F.col("week") == 4, None).otherwise(F.col("attempts_avg")))
    changes = loads.publish_fact_changes(published, odd)
    assert changes.where("change = 'insert'").count() == fact.where("week = 3").count()
    assert changes.where("change = 'update'").count() == fact.where("week = 4 and attempts_avg is not null").count() > 0
    assert changes.where("change = 'delete'").isEmpty()


def test_a_repeated_key_in_the_published_fact_is_reported(odd, tables):
    stale = tables["fact"].withColumn("attempts_avg", F.lit(-1.0))
    with pytest.raises(ValueError, match="key occur twice"):
        loads.publish_fact_changes(stale.unionByName(stale), odd)


def test_coverage_equals_plain_counts(spark, odd, tables):
    schedule = feeds.scan_schedule(spark, odd)
    found = {r.game_id: r for r in quality.game_coverage(schedule, *[tables[n] for n in ("fact", "lines", "props", "documents")]).collect()}
    players, books, offers, documents = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(int)
    for r in tables["fact"].collect():
        players[r.game_id, r.team_abbr].add(r.player_id)
    for r in tables["lines"].collect():
        books[r.game_id].add(r.book)
    for r in tables["props"].collect():
        offers[r.game_id].add(r.book)
    for r in tables["documents"].collect():
        documents[r.game_id] += 1
    played = defaultdict(bool)
    for r in schedule.collect():
        played[f"{r.season}_{r.week:02}_{r.home_team}_{r.away_team}"] |= r.home_score is not None and r.away_score is not None
    assert set(found) == set(played)
    for game, is_played in played.items():
        home, away = (len(players[game, team]) for team in game.split("_")[2:])
        lacks = [("stats", is_played and not (home and away)), ("lines", not books[game]), ("props", not offers[game])]
        assert tuple(found[game]) == (game, is_played, home, away, len(books[game]), len(offers[game]), documents[game], ",".join(k for k, lack in lacks if lack))


def test_prop_sheet_equals_plain_python(spark, odd, tables):
    offers = pregame.last_prop_offers(tables["props"], tables["kickoffs"])
    games = schedule_op.distinct_games(feeds.scan_schedule(spark, odd))
    links = identity.link_prop_players(tables["props"], games, feeds.scan_rosters(spark, odd))
    found = pregame.pregame_prop_sheet(offers, links, tables["fact"]).collect()
    starts = {r.game_id: r.kickoff_utc for r in tables["kickoffs"].collect()}
    groups = defaultdict(list)
    for r in tables["props"].collect():
        if r.line_value is not None and starts.get(r.game_id) and r.ts < starts[r.game_id]:
            groups[r.game_id, r.book, r.player_name, r.market].append(r)
    last = [r for g in groups.values() for r in g if r.ts == max(x.ts for x in g)]
    ids = {(r.game_id, r.player_name): r.player_id for r in links.collect()}
    seasons = defaultdict(list)
    for r in tables["fact"].collect():
        seasons[r.player_id, r.season].append(r)
    wanted = {}
    for r in last:
        player = ids[r.game_id, r.player_name]
        values = [f[props_op.MARKET_MEASURE[r.market]] for f in seasons[player, r.season] if f.week < r.week] if r.market in props_op.MARKET_MEASURE else []
        values = [v for v in values if v is not None]
        wanted[r.game_id, r.book, r.player_name, r.market, r.line_value] = (
            r.over_odds, r.under_odds, r.ts, player, len(values), sum(v > r.line_value for v in values), sum(v < r.line_value for v in values),
            pytest.approx(mean(values)) if values else None,
        )
    assert len(found) == len(wanted) > 0 and any(r.games for r in found)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == wanted


def test_later_games_never_change_the_prop_sheet(spark, odd, tables):
    offers = pregame.last_prop_offers(tables["props"], tables["kickoffs"]).where("week <= 9")
    links = offers.join(tables["fact"].select("game_id", "player_name", "player_id"), ["game_id", "player_name"]).select("game_id", "player_name", "player_id").distinct()
    later = tables["fact"].withColumns({m: F.when(F.col("week") >= 9, F.col(m) * 7 + 1).otherwise(F.col(m)) for m in set(props_op.MARKET_MEASURE.values())})
    sheets = [sorted(map(repr, pregame.pregame_prop_sheet(offers.where("week = 9"), links, fact).collect())) for fact in (tables["fact"], later)]
    assert sheets[0] == sheets[1] != []


def test_rating_backtest_equals_one_fit_per_game(spark, odd, tables):
    played = schedule_op.played_games(feeds.scan_schedule(spark, odd))
    found = pregame.spread_rating_backtest(played, tables["kickoffs"], tables["lines"]).toPandas()
    games = played.toPandas().assign(margin=lambda g: g.home_score - g.away_score, edge=lambda g: (g.location != "Neutral") * 1.0)
    by_id = games.set_index("game_id")
    assert len(found) > 20
    for r in found.sample(20, random_state=2).itertuples():
        game = by_id.loc[r.game_id]
        earlier = games[(games.season == game.season) & (games.week < game.week)]
        teams = sorted({*games.home_team, *games.away_team})

        def row(g):
            return [(g.home_team == t) - (g.away_team == t) for t in teams] + [g.edge]

        # The penalty is the same as one more game for each unknown, with a margin of 0.
        rows = np.array([row(g) for g in earlier.itertuples()] + np.eye(len(teams) + 1).tolist(), float)
        fit = np.linalg.lstsq(rows, np.r_[earlier.margin, np.zeros(len(teams) + 1)], rcond=None)[0]
        predicted = float(np.dot(row(game), fit))
        assert r.predicted_margin == pytest.approx(predicted, abs=1e-8) and len(earlier)
        pick = "home" if predicted + r.market_spread > 1e-6 else "away" if predicted + r.market_spread < -1e-6 else "none"
        cover = game.margin + r.market_spread
        result = None if pick == "none" else "push" if cover == 0 else "won" if (pick == "home") == (cover > 0) else "lost"
        assert (r.pick, r.margin, None if pd.isna(r.result) else r.result) == (pick, game.margin, result)


def test_games_without_ratings_or_spreads(spark):
    played = spark.createDataFrame([(2024, w, f"g{i}", h, a, s, 0, "Home") for i, (w, h, a, s) in enumerate([(1, "A", "B", 7), (2, "A", "B", 7), (2, "C", "D", 3), (3, "A", "B", 7)])],
                                   "season int, week int, game_id string, home_team string, away_team string, home_score int, away_score int, location string")
    start = F.lit("2024-09-08 17:00:00").cast("timestamp")
    kickoffs = played.select("game_id", start.alias("kickoff_utc"))
    offered = played.where("game_id <> 'g3'").select("season", "week", "game_id", F.lit("DraftKings").alias("book"), (start - F.expr("interval 1 hour")).alias("line_timestamp"),
                                                    F.when(F.col("game_id") == "g2", 0.0).otherwise(-7.0).alias("spread_close"), F.lit(40.0).alias("total_close"))
    found = {r.game_id: tuple(r)[1:] for r in pregame.spread_rating_backtest(played, kickoffs, offered).collect()}
    # One game, won by 7 at home: A is rated 1.75, B -1.75, and the home edge is 1.75.
    assert found == {"g1": (pytest.approx(5.25), -7.0, "away", 7, "push"), "g2": (pytest.approx(1.75), 0.0, "home", 3, "won")}
    assert pregame.spread_rating_backtest(played.limit(0), kickoffs, offered).isEmpty()
