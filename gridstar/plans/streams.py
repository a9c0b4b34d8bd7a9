"""Streaming jobs run over the landing folder until they have caught up, with their stored result read back.

Each call uses a fresh store and checkpoint under the shared folder, so the
result reflects a stream that has consumed the whole landed feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstar import schemas
from gridstar.plans import facts as facts_plan
from gridstar.plans import props as props_plan
from gridstar.sinks.store import work_dir
from gridstar.sources import feeds
from gridstar.streaming import jobs


def stream_game_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored game lines after the lines stream caught up: first landed row per key."""
    base = work_dir(spark, "stream-lines")
    snapshots = jobs.stream_game_lines(spark, root, feeds.scan_schedule(spark, root), base, f"{base}/checkpoint")
    return jobs.first_lines(snapshots).select(
        "game_id", "season", "week", "book", "spread_open", "spread_close", "total_open", "total_close",
        "home_moneyline", "away_moneyline", "line_timestamp",
    )


def stream_latest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Live board of each book's latest line per game."""
    base = work_dir(spark, "stream-board")
    snapshots = jobs.stream_game_lines(spark, root, feeds.scan_schedule(spark, root), base, f"{base}/checkpoint")
    return jobs.newest_lines(snapshots).select(
        "game_id", "book", "line_timestamp", "spread_close", "total_close", "home_moneyline", "away_moneyline"
    )


def stream_player_fact(spark: SparkSession, root: str) -> DataFrame:
    """Player fact kept current by the stat-line stream."""
    base = work_dir(spark, "stream-fact")
    fact = jobs.stream_player_fact(
        spark, root, feeds.scan_schedule(spark, root), feeds.scan_rosters(spark, root), base, f"{base}/checkpoint",
        facts_plan.DEFAULT_SEASONS,
    )
    return fact.select(
        "game_id", "season", "week", "team_abbr", "opponent_abbr", "time_slot", "player_id", "position",
        "player_name", "passing_yards_avg", "rushing_yards_avg", "receiving_yards_avg", "total_touchdowns_avg",
    )


def stream_prop_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored prop lines after the odds-document stream caught up; those without a full key are stored apart."""
    base = work_dir(spark, "stream-props")
    documents = jobs.stream_prop_lines(spark, root, base, f"{base}/checkpoint")
    stored, lacking = jobs.prop_rows(documents, props_plan.matched_events(spark, root))
    lacking.write.parquet(f"{base}/keyless_prop_lines")
    return stored.select(*schemas.PROP_LINES.names)


def stream_line_activity_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly snapshot counts per book for the windows the watermark has closed."""
    base = work_dir(spark, "stream-activity")
    out = jobs.stream_line_activity_windows(spark, root, f"{base}/windows", f"{base}/checkpoint")
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, book string, snapshots bigint"
    ).parquet(out)
