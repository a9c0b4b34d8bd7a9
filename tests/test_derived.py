"""Jobs whose result is not stated in SQL: checked against brute force, exact counts, bounds or held-out quality."""

import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridstar.operators import clusters
from gridstar.operators import models as models_op
from gridstar.plans import facts as fact_jobs
from gridstar.plans import lines as line_jobs
from gridstar.plans import reports
from tests.compare import duck


def _feed(root, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')").df()


def _key(name, team, pos):
    return f"{name.strip().lower()}|{team}|{'' if pos is None else pos}"


def _union_find_clusters(rosters: pd.DataFrame) -> dict:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    ids = set()
    edges = set()
    for r in rosters.itertuples():
        if r.player_id is None or pd.isna(r.player_id):
            continue
        ids.add(r.player_id)
        find(("id", r.player_id))
        if r.player_name is None or pd.isna(r.player_name) or r.team is None or pd.isna(r.team):
            continue
        pos = None if r.position is None or pd.isna(r.position) else r.position
        k = _key(r.player_name, r.team, pos)
        edges.add((r.player_id, k))
        union(("id", r.player_id), ("k", k))
    members = {}
    for i in ids:
        members.setdefault(find(("id", i)), []).append(i)
    keys = {}
    for i, k in edges:
        keys.setdefault(find(("id", i)), set()).add(k)
    out = {}
    for root, group in members.items():
        for i in group:
            out[i] = (min(group), len(group), len(keys.get(root, ())))
    return out


def test_identity_clusters_match_union_find(spark, odd):
    got = {r.player_id: (r.cluster_id, r.cluster_ids, r.cluster_keys)
           for r in reports.identity_clusters(spark, odd).collect()}
    assert got == _union_find_clusters(_feed(odd, "rosters"))


def test_long_chains_of_ids_take_few_rounds(spark, monkeypatch):
    """Each id shares a name with the next one, so the first and the last are 99 links apart."""
    rounds = []
    monkeypatch.setattr(clusters, "stored", lambda df, name, write=clusters.stored: rounds.append(name) or write(df, name))
    rows = [(f"p{i * 37 % 100:02}", f"Name {i + step}", "BUF", None) for i in range(100) for step in (0, 1)]
    rows += [("q1", None, "BUF", "QB"), ("q2", "Other", None, "QB"), (None, "Name 1", "BUF", None), ("q3", "Only", "BUF", "QB")]
    rosters = spark.createDataFrame(rows, "player_id string, player_name string, team string, position string")
    got = {r.player_id: (r.cluster_id, r.cluster_ids, r.cluster_keys) for r in clusters.identity_clusters(rosters).collect()}
    assert got == _union_find_clusters(rosters.toPandas())
    assert len(rounds) < 15
    assert clusters.identity_clusters(rosters.limit(0)).count() == 0


def test_power_ratings_match_direct_least_squares(spark, small):
    got = line_jobs.team_power_ratings(spark, small).toPandas()
    games = duck(small).execute("""
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY season, week, home_team, away_team ORDER BY src_seq) AS rn
            FROM schedules WHERE home_score IS NOT NULL AND away_score IS NOT NULL) WHERE rn = 1""").df()
    for season, g in games.groupby("season"):
        teams = sorted(set(g.home_team) | set(g.away_team))
        idx = {t: i for i, t in enumerate(teams)}
        x = np.zeros((len(g) + 1, len(teams) + 1))
        y = np.zeros(len(g) + 1)
        for row, r in enumerate(g.itertuples()):
            x[row, idx[r.home_team]] += 1
            x[row, idx[r.away_team]] -= 1
            x[row, -1] = 0.0 if r.location == "Neutral" else 1.0
            y[row] = r.home_score - r.away_score
        x[-1, : len(teams)] = 1.0
        sol = np.linalg.lstsq(x, y, rcond=None)[0]
        mine = got[got.season == season].set_index("team")
        for t in teams:
            assert abs(mine.loc[t, "rating"] - sol[idx[t]]) < 1e-6
        assert abs(mine["home_edge"].iloc[0] - sol[-1]) < 1e-6
    assert len(got) > 0


def test_approx_distinct_players_within_five_percent(spark, small):
    got = reports.approx_distinct_players(spark, small).toPandas()
    exact = duck(small).execute("""
        SELECT recent_team, season, count(DISTINCT trim(player_id)) AS n FROM weekly_stats
        WHERE player_id IS NOT NULL AND trim(player_id) NOT IN ('', 'None', 'nan') GROUP BY ALL""").df()
    merged = got.merge(exact, on=["recent_team", "season"], how="outer")
    assert merged["players"].notna().all() and merged["n"].notna().all()
    assert ((merged["players"] - merged["n"]).abs() <= 0.05 * merged["n"]).all()


def test_approx_quantiles_within_one_percent_of_rank(spark, odd):
    got = reports.approx_stat_quantiles(spark, odd).toPandas()
    rows = fact_jobs.attached_lines(spark, odd).where(F.col("position").isNotNull()).select(
        "position", "time_slot", "rushing_yards", "receiving_yards").toPandas()
    for r in got.itertuples():
        grp = rows[(rows.position == r.position) & (rows.time_slot == r.time_slot)]
        assert r.n == grp["receiving_yards"].notna().sum()
        for col, p50, p90 in (("rushing_yards", r.rushing_p50, r.rushing_p90),
                              ("receiving_yards", r.receiving_p50, r.receiving_p90)):
            vals = np.sort(grp[col].dropna().to_numpy())
            if len(vals) == 0:
                assert pd.isna(p50) and pd.isna(p90)
                continue
            for q, v in ((0.5, p50), (0.9, p90)):
                slack = max(1, int(np.ceil(0.01 * len(vals))))
                target = int(np.ceil(q * len(vals))) - 1
                lo, hi = max(0, target - slack), min(len(vals) - 1, target + slack)
                assert vals[lo] <= v <= vals[hi]


def test_yards_projection_beats_form_baseline(spark, request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    _, evaluation = models_op.player_yards_projection(fact_jobs.player_fact(spark, root))
    r = evaluation.agg(
        F.avg(F.abs(F.col("target") - F.col("projected_yards"))).alias("model"),
        F.avg(F.abs(F.col("target") - F.coalesce("form_target", F.lit(0.0)))).alias("form"),
    ).first()
    assert r.model <= r.form + 1.0


def test_prop_model_beats_training_rate(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = reports.prop_over_model(spark, root)
    results = reports.props_vs_results(spark, root).where(F.col("result") != "push").withColumn(
        "y", (F.col("result") == "over").cast("double"))
    fact = fact_jobs.player_fact(spark, root).select("game_id", "player_id", "season").distinct()
    labelled = results.join(fact, ["game_id", "player_id"])
    rate = labelled.where(F.col("season").between(2020, 2024)).agg(F.avg("y")).first()[0]
    key = ["game_id", "book", "market", "player_name", "line_value", "player_id"]
    test = labelled.where(F.col("season").isin(2025, 2026)).select(*key, "y").dropDuplicates(key)
    joined = scored.dropDuplicates(key).join(test, key)
    assert joined.count() > 0
    p = F.least(F.greatest(F.col("p_over"), F.lit(1e-12)), F.lit(1 - 1e-12))

    def log_loss(prob):
        return F.avg(-(F.col("y") * F.log(prob) + (1 - F.col("y")) * F.log(1 - prob)))

    r = joined.agg(log_loss(p).alias("model"), log_loss(F.lit(rate)).alias("base")).first()
    assert scored.where((F.col("p_over") < 0) | (F.col("p_over") > 1)).count() == 0
    assert r.model <= r.base + 0.01
