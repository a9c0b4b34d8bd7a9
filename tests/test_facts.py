import pytest

from gridstar import schemas
from gridstar.operators import facts as facts_op
from gridstar.plans import facts as jobs
from gridstar.plans import facts_sql as sql
from tests.compare import same_rows

CASES = [
    ("classify_kickoff_slots", jobs.classify_kickoff_slots, sql.CLASSIFY_KICKOFF_SLOTS_SQL),
    ("schedule_to_team_games", jobs.schedule_to_team_games, sql.SCHEDULE_TO_TEAM_GAMES_SQL),
    ("attach_schedule", jobs.attach_schedule, sql.ATTACH_SCHEDULE_SQL),
    ("player_id_resolver", jobs.player_id_resolver, sql.PLAYER_ID_RESOLVER_SQL),
    ("resolve_player_ids", jobs.resolve_player_ids, sql.RESOLVE_PLAYER_IDS_SQL),
    ("player_slot_averages", jobs.player_slot_averages, sql.PLAYER_SLOT_AVERAGES_SQL),
    ("build_player_fact", jobs.build_player_fact, sql.BUILD_PLAYER_FACT_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, query):
    root = request.getfixturevalue(which)
    same_rows(job(spark, root), query, root)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_shuffled_once_for_the_averages(spark):
    columns = ", ".join([f"{c} {'int' if c in ('season', 'week') else 'string'}" for c in schemas.GROUP_KEY] + [f"{m} double" for m in schemas.AVERAGED])
    key = ["g", 2024, 1, "KC", "SF", "Monday", "7"]
    lines = spark.createDataFrame([(*key, name, "QB", *[value] * 14) for name, value in (("A", 1.0), ("B", 2.0), ("B", 4.0))], columns)
    fact = facts_op.one_spelling_per_key(facts_op.player_slot_averages(lines))
    assert plan_of(fact).count("Exchange") == 1
    assert [(r.player_name, r.passing_yards_avg, r.lines) for r in fact.collect()] == [("B", 3.0, 2)]


def test_roster_players_are_picked_among_the_averages(spark, small):
    plan = plan_of(jobs.build_roster_player_fact(spark, small))
    assert plan.index("LeftSemi") < plan.index("Aggregate")
