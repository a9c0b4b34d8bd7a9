"""Loads of the stored star schema: full and daily runs, and the table-maintenance jobs.

Jobs that take only ``(spark, root)`` write into a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and return the stored
result read back, so each run starts from an empty store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar import schemas
from gridstar.operators import facts as facts_op
from gridstar.operators import history as history_op
from gridstar.operators import identity as identity_op
from gridstar.operators import odds as odds_op
from gridstar.operators import schedule as schedule_op
from gridstar.operators import weekly as weekly_op
from gridstar.operators.common import pick_per_key
from gridstar.plans import facts as facts_plan
from gridstar.plans import lines as lines_plan
from gridstar.plans import props as props_plan
from gridstar.sinks import tables
from gridstar.sinks.store import StoredTable, stored, work_dir
from gridstar.sources import feeds

DEFAULT_SEASONS = facts_plan.DEFAULT_SEASONS


def _lines_feed_present(spark: SparkSession, root: str) -> bool:
    from pyspark.errors import AnalysisException

    for p in feeds.lines_landing(root):
        try:
            spark.read.parquet(p)
            return True
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in (err.getCondition() or "") and "does not exist" not in str(err):
                raise
    return False


def _counts(star: tables.StarSchema, names: Sequence[str]) -> DataFrame:
    parts = []
    for name in names:
        t = star.table(name)
        df = t.read()
        season = F.col("season") if "season" in df.columns else F.lit(None).cast("int")
        parts.append(
            df.groupBy(season.alias("season")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "season", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_rejects(star: tables.StarSchema, replace: bool, **rejects: DataFrame) -> None:
    """Store which rows of each feed no table can hold, with the reason: in place of the stored ones, or those that are new."""
    for feed, rows in rejects.items():
        table = star.quarantine(feed, rows.schema)
        if replace:
            table.overwrite(rows)
        else:
            tables.insert_if_absent(table, rows, rows.columns)


def run_full_load(spark: SparkSession, root: str, store: str | None = None,
                  seasons: Sequence[int] = DEFAULT_SEASONS, roster_only: bool = False,
                  roster_season: int = facts_plan.DEFAULT_ROSTER_SEASON, replace: bool = True,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """Build and load all six tables for the chosen seasons, replacing them, then repair surrogate ids.

    Returns stored row counts per table and season.
    """
    star = tables.StarSchema(spark, store or work_dir(spark, "star"))
    star.create()
    seasons = list(seasons)
    star.table(tables.SLOT_TABLE).overwrite(schedule_op.dim_timeslot(spark))
    teams = feeds.scan_teams(spark, root).where(F.col("team_abbr").isNotNull())
    tables.upsert_dimension(
        star.table(tables.TEAM_TABLE),
        pick_per_key(teams, ["team_abbr"], ["src_seq"], largest=True).select("team_abbr", "team_name"),
        ["team_abbr"],
    )
    rosters = feeds.scan_rosters(spark, root)
    lookup = identity_op.player_id_resolver(rosters)
    resolved = facts_plan.resolved_lines(spark, root, seasons, lookup)
    if roster_only:
        resolved = identity_op.filter_current_roster(resolved, rosters, roster_season)
    with tables.held(resolved) as lines:
        if roster_only:
            players = identity_op.roster_snapshot_last(rosters, roster_season)
        else:
            players = identity_op.latest_player_snapshot(lines)
        tables.upsert_dimension(star.table(tables.PLAYER_TABLE), players, ["player_id"],
                                star.quarantine(tables.PLAYER_TABLE, schemas.DIM_PLAYER))
        fact = facts_op.build_player_fact(lines, seasons, current_roster_only=roster_only)
        tables.load_fact(star, fact, seasons, replace=replace, run_ts=run_ts)
    if _lines_feed_present(spark, root):
        tables.load_lines(star, lines_plan.typed_lines(spark, root, seasons), seasons, replace=replace, run_ts=run_ts)
    tables.load_props(star, props_plan.prop_lines(spark, root, keep_positions=True), run_ts=run_ts)
    tables.backfill_legacy_ids(star, lookup)
    tables.upsert_dimension(
        star.table(tables.PLAYER_TABLE),
        identity_op.roster_snapshot_first(feeds.scan_rosters(spark, root, seasons)),
        ["player_id"],
    )
    store_rejects(
        star, replace=True, weekly_stats=facts_plan.validate_weekly(spark, root), game_lines=lines_plan.validate_lines(spark, root),
        odds_payloads=props_plan.parse_odds_payloads_quarantine(spark, root),
    )
    return _counts(star, [tables.TEAM_TABLE, tables.PLAYER_TABLE, tables.SLOT_TABLE, tables.LINES_TABLE,
                          tables.FACT_TABLE, tables.PROPS_TABLE])


def run_daily_load(spark: SparkSession, root: str, store: str | None = None, weeks: int = 4,
                   roster_only: bool = False, roster_season: int = facts_plan.DEFAULT_ROSTER_SEASON,
                   seasons: Sequence[int] = DEFAULT_SEASONS, run_ts: dt.datetime | None = None) -> DataFrame:
    """Reload only the last ``weeks`` week numbers of the latest season, keeping all other history.

    The window's fact rows are rebuilt, even if there are none now.  Lines and
    prop lines of the window's games are inserted where their key is absent,
    and only those games' odds documents are parsed.  Rows of the window that
    no table can hold join the stored rejects.
    Dimensions are upserted.  Surrogate ids of all seasons are repaired where
    the player has a roster id by now.  Tables stored by an older version gain
    their missing columns.  Without a store a full load is run first, so the
    daily run has history to keep.
    """
    if store is None:
        store = work_dir(spark, "star")
        run_full_load(spark, root, store, roster_only=roster_only, roster_season=roster_season, run_ts=run_ts)
    star = tables.StarSchema(spark, store)
    rosters = feeds.scan_rosters(spark, root)
    lookup = identity_op.player_id_resolver(rosters)
    recent = weekly_op.filter_recent_weeks(facts_plan.attached_lines(spark, root, seasons), weeks)
    window = recent.select("season", "week").distinct().collect()
    if not window:
        return _counts(star, [tables.FACT_TABLE])
    season, reloaded = window[0]["season"], [r["week"] for r in window]
    in_window = F.col("week").isin(reloaded)
    attached = facts_plan.attached_lines(spark, root, [season]).where(in_window)
    with tables.held(identity_op.resolve_player_ids(attached, lookup)) as resolved:
        players = identity_op.latest_player_snapshot(resolved)
        lines = resolved
        if roster_only:
            lines = identity_op.filter_current_roster(resolved, rosters, roster_season)
            players = identity_op.roster_snapshot_last(rosters, roster_season)
        tables.replace_fact_weeks(star, facts_op.build_player_fact(lines, seasons, current_roster_only=roster_only), season, reloaded, run_ts)
        tables.upsert_dimension(star.table(tables.PLAYER_TABLE), players, ["player_id"])
    tables.upsert_dimension(star.table(tables.TEAM_TABLE), team_dimension_rows(spark, root), ["team_abbr"])
    if _lines_feed_present(spark, root):
        tables.load_lines(star, lines_plan.typed_lines(spark, root, [season]).where(in_window), [season], replace=False, run_ts=run_ts)
    matched = props_plan.matched_events(spark, root).where((F.col("season") == season) & in_window)
    documents = feeds.scan_odds_payloads(spark, root).join(matched.select("event_id"), "event_id", "left_semi")
    tables.load_props(star, props_plan.prop_lines(spark, root, keep_positions=True, payloads=documents), run_ts=run_ts)
    tables.backfill_legacy_ids(star, lookup)
    store_rejects(
        star, replace=False, weekly_stats=facts_plan.validate_weekly(spark, root, [season]).where(in_window),
        game_lines=lines_plan.validate_lines(spark, root, [season]).where(in_window), odds_payloads=odds_op.parse_odds_payloads(documents)[1],
    )
    return _counts(star, [tables.LINES_TABLE, tables.FACT_TABLE, tables.PROPS_TABLE])


# ---- table jobs --------------------------------------------------------------------------------


def set_aside_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Stat lines that never reach the fact, stored with the first reason and read back."""
    return _stored_rejects(facts_plan.validate_weekly(spark, root), "weekly-rejects")


def set_aside_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line snapshots that cannot be stored as game lines, stored with the first reason and read back."""
    return _stored_rejects(lines_plan.validate_lines(spark, root), "line-rejects")


def parse_odds_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Parsed odds documents; those that cannot be used are stored with the reason."""
    _stored_rejects(props_plan.parse_odds_payloads_quarantine(spark, root), "document-rejects")
    return props_plan.parse_odds_payloads(spark, root)


def _stored_rejects(rows: DataFrame, name: str) -> DataFrame:
    table = StoredTable(rows.sparkSession, work_dir(rows.sparkSession, name), rows.schema, None)
    table.overwrite(rows)
    return table.read()


def load_fact_table(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Stored fact after a full load, then a replace of 2025-2026 with freshly built rows."""
    star = tables.StarSchema(spark, work_dir(spark, "fact"))
    star.create()
    lookup = facts_plan.resolver(spark, root)
    tables.load_fact(star, facts_op.build_player_fact(facts_plan.resolved_lines(spark, root, DEFAULT_SEASONS, lookup),
                                                      DEFAULT_SEASONS), DEFAULT_SEASONS, run_ts=run_ts)
    recent = [2025, 2026]
    tables.load_fact(star, facts_op.build_player_fact(facts_plan.resolved_lines(spark, root, recent, lookup), recent),
                     recent, run_ts=run_ts)
    return star.read(tables.FACT_TABLE)


def load_lines_table(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Stored game lines after loading every season: first landed row per key, null keys aside."""
    star = tables.StarSchema(spark, work_dir(spark, "lines"))
    star.create()
    if _lines_feed_present(spark, root):
        tables.load_lines(star, lines_plan.typed_lines(spark, root), None, run_ts=run_ts)
    return star.read(tables.LINES_TABLE)


def load_prop_table(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Stored prop lines of every landed payload, one row per key, earliest document position first."""
    star = tables.StarSchema(spark, work_dir(spark, "props"))
    star.create()
    tables.load_props(star, props_plan.prop_lines(spark, root, keep_positions=True), run_ts=run_ts)
    return star.read(tables.PROPS_TABLE)


def backfill_legacy_ids(spark: SparkSession, root: str) -> DataFrame:
    """Fact built without a resolver, stored, then surrogate ids repaired from the roster resolver."""
    star = tables.StarSchema(spark, work_dir(spark, "backfill"))
    star.create()
    lookup = facts_plan.resolver(spark, root)
    no_lookup = lookup.where(F.lit(False))
    fact = facts_op.build_player_fact(facts_plan.resolved_lines(spark, root, DEFAULT_SEASONS, no_lookup),
                                      DEFAULT_SEASONS)
    tables.load_fact(star, fact, DEFAULT_SEASONS)
    tables.backfill_legacy_ids(star, lookup)
    return star.read(tables.FACT_TABLE).select(
        "game_id", "season", "week", "team_abbr", "opponent_abbr", "time_slot", "player_id", "player_name",
        "position", "passing_yards_avg", "total_touchdowns_avg",
    )


def upsert_player_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension after stat snapshots, then first roster rows, are upserted into an empty store."""
    star = tables.StarSchema(spark, work_dir(spark, "players"))
    star.create()
    table = star.table(tables.PLAYER_TABLE)
    quarantine = star.quarantine(tables.PLAYER_TABLE, schemas.DIM_PLAYER)
    tables.upsert_dimension(table, facts_plan.latest_player_snapshot(spark, root), ["player_id"], quarantine)
    tables.upsert_dimension(table, facts_plan.roster_snapshot_first(spark, root), ["player_id"], quarantine)
    return table.read()


def player_team_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every player's teams over time, stored in place of the history that the store had."""
    table = tables.StarSchema(spark, store or work_dir(spark, "team-history")).table(tables.HISTORY_TABLE)
    table.overwrite(history_op.player_team_history(facts_plan.resolved_lines(spark, root)))
    return table.read()


def team_dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    teams = feeds.scan_teams(spark, root).where(F.col("team_abbr").isNotNull())
    return pick_per_key(teams, ["team_abbr"], ["src_seq"], largest=True).select("team_abbr", "team_name")


def upsert_team_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension: one name per code, the last landed spelling winning."""
    star = tables.StarSchema(spark, work_dir(spark, "teams"))
    star.create()
    table = star.table(tables.TEAM_TABLE)
    tables.upsert_dimension(table, team_dimension_rows(spark, root), ["team_abbr"])
    return table.read()


def replace_seasons(spark: SparkSession, root: str, seasons: Sequence[int] = (2025, 2026)) -> DataFrame:
    """Row counts per stored table and season after deleting the chosen seasons with nothing to replace them."""
    star = tables.StarSchema(spark, work_dir(spark, "replace"))
    star.create()
    lookup = facts_plan.resolver(spark, root)
    tables.load_fact(star, facts_op.build_player_fact(facts_plan.resolved_lines(spark, root, DEFAULT_SEASONS, lookup),
                                                      DEFAULT_SEASONS), DEFAULT_SEASONS)
    tables.load_lines(star, lines_plan.typed_lines(spark, root), None)
    tables.load_props(star, props_plan.prop_lines(spark, root, keep_positions=True))
    tables.replace_seasons(star, seasons)
    return _counts(star, [tables.FACT_TABLE, tables.LINES_TABLE, tables.PROPS_TABLE]).where(
        F.col("season").isNotNull()
    )


CLUSTERED_COLUMNS = ["game_id", "season", "week", "team_abbr", "opponent_abbr", "time_slot", "player_id", "position",
                     "player_name", "passing_yards_avg", "total_touchdowns_avg"]


def write_clustered(spark: SparkSession, root: str) -> DataFrame:
    """The player fact stored partitioned by season, clustered by week, read back."""
    path = work_dir(spark, "clustered")
    fact = facts_plan.player_fact(spark, root)
    tables.write_clustered(fact, path)
    return tables.read_clustered(spark, path, schemas.FACT).select(*CLUSTERED_COLUMNS)


PUBLISHED_COLUMNS = ["game_id", "season", "week", "team_abbr", "opponent_abbr", "time_slot", "player_id", "position",
                     "player_name", "passing_yards_avg", "current_roster_only"]


def publish_table(spark: SparkSession, root: str) -> DataFrame:
    """The player fact exported as bulk-load CSV (``\\N`` nulls, ``t``/``f`` booleans), read back."""
    path = work_dir(spark, "publish")
    fact = facts_plan.player_fact(spark, root)
    tables.publish_csv(fact, path)
    return tables.read_published(spark, path, schemas.FACT).select(*PUBLISHED_COLUMNS)


def publish_fact_changes(published: DataFrame, root: str) -> DataFrame:
    """Export only the rows by which a published player fact differs from the one the feeds give now.

    The changes are applied to the published rows, and the result is stored
    and compared again, so an export that would leave a difference fails.
    """
    spark = published.sparkSession
    target = stored(facts_plan.player_fact(spark, root), "fact-target")
    changes = tables.publish_changes(published, target, schemas.FACT_KEY, work_dir(spark, "fact-changes"))
    updated = stored(history_op.apply_changes(published, changes, schemas.FACT_KEY), "fact-updated")
    if updated.count() != target.count() or not history_op.table_changes(updated, target, schemas.FACT_KEY).isEmpty():
        raise ValueError("the exported changes don't lead to the current player fact; does a key occur twice in the published one?")
    return changes
