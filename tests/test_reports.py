import pytest

from gridstar.plans import facts as fact_jobs
from gridstar.plans import reports as jobs
from gridstar.plans import reports_sql as sql
from tests.compare import same_rows

CASES = [
    ("scan_weekly", fact_jobs.scan_weekly, sql.SCAN_WEEKLY_SQL),
    ("scan_schedule", fact_jobs.scan_schedule, sql.SCAN_SCHEDULE_SQL),
    ("scan_rosters", fact_jobs.scan_rosters, sql.SCAN_ROSTERS_SQL),
    ("scan_teams", fact_jobs.scan_teams, sql.SCAN_TEAMS_SQL),
    ("conform_weekly", fact_jobs.conform_weekly, sql.CONFORM_WEEKLY_SQL),
    ("filter_recent_weeks", fact_jobs.filter_recent_weeks, sql.FILTER_RECENT_WEEKS_SQL),
    ("validate_weekly", fact_jobs.validate_weekly, sql.VALIDATE_WEEKLY_SQL),
    ("filter_current_roster", fact_jobs.filter_current_roster, sql.FILTER_CURRENT_ROSTER_SQL),
    ("latest_player_snapshot", fact_jobs.latest_player_snapshot, sql.LATEST_PLAYER_SNAPSHOT_SQL),
    ("roster_snapshot_last", fact_jobs.roster_snapshot_last, sql.ROSTER_SNAPSHOT_LAST_SQL),
    ("roster_snapshot_first", fact_jobs.roster_snapshot_first, sql.ROSTER_SNAPSHOT_FIRST_SQL),
    ("build_roster_player_fact", fact_jobs.build_roster_player_fact, sql.BUILD_ROSTER_PLAYER_FACT_SQL),
    ("downcast_fact_floats", fact_jobs.downcast_fact_floats, sql.DOWNCAST_FACT_FLOATS_SQL),
    ("load_audit", fact_jobs.load_audit, sql.LOAD_AUDIT_SQL),
    ("player_rolling_form", jobs.player_rolling_form, sql.PLAYER_ROLLING_FORM_SQL),
    ("player_slot_splits", jobs.player_slot_splits, sql.PLAYER_SLOT_SPLITS_SQL),
    ("player_opponent_splits", jobs.player_opponent_splits, sql.PLAYER_OPPONENT_SPLITS_SQL),
    ("team_game_totals", jobs.team_game_totals, sql.TEAM_GAME_TOTALS_SQL),
    ("player_season_summary", jobs.player_season_summary, sql.PLAYER_SEASON_SUMMARY_SQL),
    ("season_leaders", jobs.season_leaders, sql.SEASON_LEADERS_SQL),
    ("name_variants", jobs.name_variants, sql.NAME_VARIANTS_SQL),
    ("stale_player_teams", jobs.stale_player_teams, sql.STALE_PLAYER_TEAMS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, query):
    root = request.getfixturevalue(which)
    same_rows(job(spark, root), query, root, rel=1e-6)


def test_quarantine_summary_adds_up(spark, odd):
    from gridstar.plans import lines as line_jobs
    from gridstar.plans import props as prop_jobs

    got = {(r.feed, r.reason, r.season): r.rows for r in jobs.quarantine_summary(spark, odd).collect()}
    weekly = fact_jobs.validate_weekly(spark, odd).count()
    lines = line_jobs.validate_lines(spark, odd).count()
    docs = prop_jobs.parse_odds_payloads_quarantine(spark, odd).count()
    total = {}
    for (feed, _, _), n in got.items():
        total[feed] = total.get(feed, 0) + n
    assert total == {"weekly_stats": weekly, "game_lines": lines, "odds_payloads": docs}
