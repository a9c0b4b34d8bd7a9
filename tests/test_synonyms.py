"""Feeds that name their columns in another known way must give the same tables."""

import pytest
from pyspark.sql import functions as F

from gridstar.plans import facts
from gridstar.plans import lines
from gridstar.streaming import jobs
from gridstar.sources import feeds

RENAMED = {
    "schedules": {},
    "rosters": {},
    "weekly_stats": {"recent_team": "team", "opponent_team": "opponent", "player_name": "player"},
    "game_lines": {"provider": "SportsBook", "home_team": "home", "favorite": "favorite_team", "updated_at": "timestamp"},
}


@pytest.fixture(scope="module")
def renamed(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("renamed"))
    for feed, names in RENAMED.items():
        spark.read.parquet(f"{odd}/{feed}.parquet").withColumnsRenamed(names).write.parquet(f"{folder}/{feed}.parquet")
    return folder


def counted(df):
    return sorted(map(repr, df.collect()))


def test_player_fact(spark, odd, renamed):
    def brief(folder):
        fact = facts.build_player_fact(spark, folder)
        return counted(fact.select("game_id", "team_abbr", "player_id", "player_name", F.round("passing_yards_avg", 6)))

    assert brief(renamed) == brief(odd) != []


def test_game_lines(spark, odd, renamed, scratch):
    expected = counted(lines.build_game_lines(spark, odd))
    assert counted(lines.build_game_lines(spark, renamed)) == expected != []
    schedule = feeds.scan_schedule(spark, renamed)
    streamed = jobs.stream_game_lines(spark, renamed, schedule, f"{scratch}/store", f"{scratch}/checkpoint")
    assert jobs.first_lines(streamed).count() == lines.stored_lines(spark, odd).count()


@pytest.fixture(scope="module")
def mixed(spark, odd, tmp_path_factory):
    """Feeds in which only the files of later seasons have other column names, in another order."""
    folder = str(tmp_path_factory.mktemp("mixed"))
    for feed, names in RENAMED.items():
        rows = spark.read.parquet(f"{odd}/{feed}.parquet")
        later = rows.where("season > 2020").withColumnsRenamed(names)
        for part in (rows.where("season <= 2020"), later.select(*reversed(later.columns))):
            part.repartition(2).write.mode("append").parquet(f"{folder}/{feed}.parquet")
    return folder


def test_files_are_conformed_by_their_own_names(spark, odd, mixed):
    def brief(folder):
        fact = facts.build_player_fact(spark, folder)
        return counted(fact.select("game_id", "team_abbr", "player_id", "player_name", F.round("passing_yards_avg", 6)))

    assert brief(mixed) == brief(odd)
    assert counted(lines.build_game_lines(spark, mixed)) == counted(lines.build_game_lines(spark, odd))
    assert counted(lines.normalize_books(spark, mixed)) == counted(lines.normalize_books(spark, odd))


def test_one_file_without_a_required_column_is_named(spark, odd, mixed, scratch):
    rows = spark.read.parquet(f"{odd}/weekly_stats.parquet")
    rows.limit(5).write.parquet(f"{scratch}/weekly_stats.parquet")
    rows.drop("opponent_team").limit(5).write.mode("append").parquet(f"{scratch}/weekly_stats.parquet")
    with pytest.raises(KeyError, match="opponent"):
        facts.conform_weekly(spark, scratch)


def test_streams_read_files_of_different_names(spark, odd, mixed, scratch):
    schedule, rosters = feeds.scan_schedule(spark, odd), feeds.scan_rosters(spark, odd)
    snapshots = jobs.stream_game_lines(spark, mixed, schedule, f"{scratch}/lines", f"{scratch}/a")
    columns = lines.stored_lines(spark, odd).columns
    assert counted(jobs.first_lines(snapshots).select(*columns)) == counted(lines.stored_lines(spark, odd))
    fact = jobs.stream_player_fact(spark, mixed, schedule, rosters, f"{scratch}/fact", f"{scratch}/b", facts.DEFAULT_SEASONS)
    key = ["game_id", "team_abbr", "player_id", "player_name", "time_slot"]
    assert counted(fact.select(*key)) == counted(facts.build_player_fact(spark, odd).select(*key))
