"""Loads through the stored star schema must hold exactly the rows their documented behaviour describes."""

from pyspark.sql import functions as F

from gridstar import schemas
from gridstar.operators import facts as facts_op
from gridstar.plans import facts as fact_jobs
from gridstar.plans import lines as line_jobs
from gridstar.plans import loads
from gridstar.plans import props as prop_jobs
from gridstar.plans import reports
from gridstar.sinks import tables


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


FACT_COLS = [f.name for f in schemas.FACT.fields]


def test_fact_load_replaces_chosen_seasons(spark, small):
    got = loads.load_fact_table(spark, small)
    full = fact_jobs.player_fact(spark, small).where(~F.col("season").isin(2025, 2026))
    recent = facts_op.build_player_fact(fact_jobs.resolved_lines(spark, small, [2025, 2026]), [2025, 2026])
    assert rows(got, FACT_COLS) == rows(full.unionByName(recent), FACT_COLS)
    assert got.where(F.col("season").isin(2025, 2026) & (F.col("season_range") != "2025–2026")).count() == 0


def test_line_and_prop_loads_equal_their_lazy_views(spark, small):
    line_cols = [f.name for f in schemas.GAME_LINES.fields]
    assert rows(loads.load_lines_table(spark, small), line_cols) == rows(line_jobs.stored_lines(spark, small), line_cols)
    prop_cols = [f.name for f in schemas.PROP_LINES.fields]
    assert rows(loads.load_prop_table(spark, small), prop_cols) == rows(prop_jobs.stored_props(spark, small), prop_cols)


def test_player_dimension_prefers_first_roster_rows(spark, small):
    got = loads.upsert_player_dimension(spark, small)
    first = fact_jobs.roster_snapshot_first(spark, small)
    latest = fact_jobs.latest_player_snapshot(spark, small)
    want = first.unionByName(latest.join(first.select("player_id"), "player_id", "left_anti"))
    cols = ["player_id", "player_name", "primary_position", "last_team"]
    assert rows(got, cols) == rows(want, cols)


def test_team_dimension_keeps_last_spelling(spark, small):
    got = {r.team_abbr: r.team_name for r in loads.upsert_team_dimension(spark, small).collect()}
    teams = spark.read.parquet(f"{small}/teams.parquet").where("team_abbr IS NOT NULL").collect()
    want = {}
    for r in sorted(teams, key=lambda r: r.src_seq):
        want[r.team_abbr] = r.team_name
    assert got == want


def test_replacing_seasons_with_nothing_keeps_other_counts(spark, small):
    got = {(r.table_name, r.season): r.rows for r in loads.replace_seasons(spark, small).collect()}
    assert not any(season in (2025, 2026) for _, season in got)
    fact = {r.season: r["count"] for r in fact_jobs.player_fact(spark, small).groupBy("season").count().collect()}
    assert {s: n for (t, s), n in got.items() if t == tables.FACT_TABLE} == {
        s: n for s, n in fact.items() if s not in (2025, 2026)}


def test_daily_load_keeps_history(spark, small, scratch):
    store = f"{scratch}/star"
    loads.run_full_load(spark, small, store)
    before = tables.StarSchema(spark, store).read(tables.FACT_TABLE).cache()
    top = before.agg(F.max("season").alias("s")).first().s
    loads.run_daily_load(spark, small, store, weeks=4)
    after = tables.StarSchema(spark, store).read(tables.FACT_TABLE)
    last_week = before.where(F.col("season") == top).agg(F.max("week")).first()[0]
    window_start = last_week - 3
    untouched = (F.col("season") != top) | (F.col("week") < window_start)
    assert rows(after.where(untouched), FACT_COLS) == rows(before.where(untouched), FACT_COLS)
    assert after.where(~untouched).count() > 0

    star = tables.StarSchema(spark, store)
    counts = reports.quarantine_summary(spark, small).groupBy("feed", "reason").agg(F.sum("rows").alias("n"))
    rejects = {"weekly_stats": fact_jobs.validate_weekly, "game_lines": line_jobs.validate_lines,
               "odds_payloads": prop_jobs.parse_odds_payloads_quarantine}
    for feed, job in rejects.items():
        stored = star.quarantine(feed, job(spark, small).schema).read().groupBy("reason").agg(F.count("*").alias("n"))
        assert rows(stored, ["reason", "n"]) == rows(counts.where(F.col("feed") == feed), ["reason", "n"])


def test_surrogate_repairs_agree_with_the_backfill(spark, small):
    repairs = reports.surrogate_id_repairs(spark, small).cache()
    after = loads.backfill_legacy_ids(spark, small)
    before = facts_op.build_player_fact(
        fact_jobs.resolved_lines(spark, small, fact_jobs.DEFAULT_SEASONS,
                                 fact_jobs.resolver(spark, small).where(F.lit(False))),
        fact_jobs.DEFAULT_SEASONS)
    dropped = repairs.where("outcome = 'dropped'").count()
    assert repairs.count() > 0
    assert after.count() == before.count() - dropped
    key = ["game_id", "season", "week", "team_abbr", "opponent_abbr", "time_slot", "position"]
    replaced = repairs.where("outcome = 'replaced'").select(*key, F.col("resolved_id").alias("player_id"))
    assert replaced.join(after, [*key, "player_id"], "left_anti").count() == 0
    assert after.where(F.col("player_id").isin([r.legacy_id for r in repairs.collect()])).count() == 0
