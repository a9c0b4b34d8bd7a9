import pytest

from gridstar import schemas
from gridstar.operators import odds as odds_op
from gridstar.plans import props as jobs
from gridstar.plans import props_sql as sql
from gridstar.plans import reports
from tests.compare import same_rows

CASES = [
    ("team_alias_table", jobs.team_alias_table, sql.TEAM_ALIAS_TABLE_SQL),
    ("scan_odds_events", jobs.scan_odds_events, sql.SCAN_ODDS_EVENTS_SQL),
    ("resolve_event_teams", jobs.resolve_event_teams, sql.RESOLVE_EVENT_TEAMS_SQL),
    ("match_events_to_games", jobs.match_events_to_games, sql.MATCH_EVENTS_TO_GAMES_SQL),
    ("unmatched_events", jobs.unmatched_events, sql.UNMATCHED_EVENTS_SQL),
    ("attach_odds_payloads", jobs.attach_odds_payloads, sql.ATTACH_ODDS_PAYLOADS_SQL),
    ("flatten_odds", jobs.flatten_odds, sql.FLATTEN_ODDS_SQL),
    ("pivot_over_under", jobs.pivot_over_under, sql.PIVOT_OVER_UNDER_SQL),
    ("build_prop_lines", jobs.build_prop_lines, sql.BUILD_PROP_LINES_SQL),
    ("latest_prop_lines", jobs.latest_prop_lines, sql.LATEST_PROP_LINES_SQL),
    ("prop_line_movement", jobs.prop_line_movement, sql.PROP_LINE_MOVEMENT_SQL),
    ("prop_market_hold", jobs.prop_market_hold, sql.PROP_MARKET_HOLD_SQL),
    ("best_prop_prices", jobs.best_prop_prices, sql.BEST_PROP_PRICES_SQL),
    ("approx_top_prop_players", jobs.approx_top_prop_players, sql.APPROX_TOP_PROP_PLAYERS_SQL),
    ("props_vs_results", reports.props_vs_results, sql.PROPS_VS_RESULTS_SQL),
    ("prop_hit_rates", reports.prop_hit_rates, sql.PROP_HIT_RATES_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, query):
    root = request.getfixturevalue(which)
    same_rows(job(spark, root), query, root)


def test_each_document_is_parsed_once(spark, small):
    plan = jobs.build_prop_lines(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_documents_are_not_joined_before_they_are_flattened(spark):
    payloads = spark.createDataFrame([("e", None, "{}")], schemas.ODDS_PAYLOADS)
    matched = spark.createDataFrame([("e", "g", 2024, 1, "in_band")], "event_id string, game_id string, season int, week int, match_kind string")
    found = odds_op.build_prop_lines(odds_op.parsed_from_payloads(payloads), matched)
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()

