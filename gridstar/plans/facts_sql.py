"""Reference SQL (DuckDB dialect) stating what the stat-line jobs return.

The statements read the landed feeds registered as views under their feed
names (``weekly_stats``, ``schedules``, ``rosters``, ...).  Tests run them
next to the Spark jobs and compare the results.
"""

# Unicode white space at either end, as Python's ``str.strip`` removes it.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]"


def strip_sql(x: str) -> str:
    """DuckDB expression removing Unicode white space at both ends of ``x``."""
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


SLOT_CASE = """CASE WHEN day_name IS NULL OR kick_hour IS NULL THEN 'Unknown'
        WHEN day_name = 'Thursday' THEN 'Thursday'
        WHEN day_name = 'Monday' THEN 'Monday'
        WHEN day_name = 'Sunday' AND kick_hour < 12 THEN 'Sunday Morning'
        WHEN day_name = 'Sunday' AND kick_hour = 13 THEN 'Sunday Early Window'
        WHEN day_name = 'Sunday' AND kick_hour IN (15, 16) THEN 'Sunday Late Window'
        WHEN day_name = 'Sunday' AND kick_hour >= 19 THEN 'Sunday Night'
        ELSE 'Unknown' END"""

CLASSIFIED_CTE = f"""
sched_k AS (
    SELECT *,
        CASE WHEN regexp_full_match(gameday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}})?')
             THEN try_cast(gameday AS TIMESTAMP) END AS kickoff,
        CASE WHEN season IS NULL OR week IS NULL OR home_team IS NULL OR away_team IS NULL THEN NULL
             ELSE printf('%04d_%02d_%s_%s', season, week, home_team, away_team) END AS gid
    FROM schedules
),
sched_d AS (
    SELECT *, dayname(kickoff) AS day_name, CAST(hour(kickoff) AS INTEGER) AS kick_hour FROM sched_k
),
classified AS (
    SELECT *, {SLOT_CASE} AS time_slot FROM sched_d
)"""

CLASSIFY_KICKOFF_SLOTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT src_seq, gid AS game_id, season, week, kickoff, day_name, kick_hour, time_slot FROM classified
"""

TEAM_GAMES_CTE = f"""{CLASSIFIED_CTE},
team_games AS (
    SELECT src_seq, TRUE AS is_home, season, week, home_team AS team, away_team AS opponent,
           gid AS game_id, kickoff, time_slot FROM classified
    UNION ALL
    SELECT src_seq, FALSE AS is_home, season, week, away_team AS team, home_team AS opponent,
           gid AS game_id, kickoff, time_slot FROM classified
)"""

SCHEDULE_TO_TEAM_GAMES_SQL = f"""
WITH {TEAM_GAMES_CTE}
SELECT * FROM team_games
"""


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


MEASURES = [
    "passing_yards", "passing_tds", "interceptions", "attempts", "completions", "rushing_yards", "rushing_tds",
    "carries", "receptions", "receiving_yards", "receiving_tds", "sacks", "fumbles_recovered",
]


def attached_cte(seasons: str = "") -> str:
    where = f"WHERE w.season IN ({seasons})" if seasons else ""
    measures = ",\n        ".join(f"{_nn('w.' + m)} AS {m}" for m in MEASURES)
    return f"""{TEAM_GAMES_CTE},
attached AS (
    SELECT w.src_seq, g.src_seq AS game_src_seq, w.season, w.week, w.recent_team AS team,
        w.opponent_team AS opponent, w.player_id, w.player_name, w.position, g.game_id, g.kickoff, g.time_slot,
        {measures},
        coalesce({_nn('w.rushing_tds')}, 0) + coalesce({_nn('w.receiving_tds')}, 0) AS total_touchdowns
    FROM weekly_stats w JOIN team_games g
      ON w.season = g.season AND w.week = g.week AND w.recent_team = g.team
    {where}
    {"AND" if where else "WHERE"} g.time_slot <> 'Unknown'
)"""


ATTACH_SCHEDULE_SQL = f"""
WITH {attached_cte()}
SELECT src_seq, game_src_seq, season, week, team, opponent, player_id, player_name, position, game_id, kickoff,
       time_slot, total_touchdowns FROM attached
"""

RESOLVER_CTE = f"""
roster_keys AS (
    SELECT lower({strip_sql('player_name')}) || '|' || team || '|' || coalesce(position, '') AS k, player_id
    FROM rosters WHERE player_id IS NOT NULL AND player_name IS NOT NULL AND team IS NOT NULL
),
key_counts AS (SELECT k, player_id, count(*) AS n FROM roster_keys GROUP BY k, player_id),
key_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, player_id) AS rn,
           sum(n) OVER (PARTITION BY k) AS rows, count(*) OVER (PARTITION BY k) AS distinct_ids
    FROM key_counts
),
resolver AS (SELECT k, player_id, rows, distinct_ids FROM key_ranked WHERE rn = 1)"""

PLAYER_ID_RESOLVER_SQL = f"""
WITH {RESOLVER_CTE}
SELECT k, player_id, CAST(rows AS BIGINT) AS rows, CAST(distinct_ids AS BIGINT) AS distinct_ids FROM resolver
"""


def resolved_cte(seasons: str = "") -> str:
    valid = f"(a.player_id IS NOT NULL AND {strip_sql('a.player_id')} NOT IN ('', 'None', 'nan'))"
    key = f"lower({strip_sql('coalesce(a.player_name, ' + chr(39) * 2 + ')')}) || '|' || a.team || '|' || coalesce(a.position, '')"
    legacy = (
        "'legacy_' || substr(sha1(coalesce(a.player_name, 'None') || '|' || CAST(a.season AS VARCHAR) || '|' || "
        "CAST(a.week AS VARCHAR) || '|' || a.team || '|' || a.opponent), 1, 16)"
    )
    return f"""{attached_cte(seasons)},
{RESOLVER_CTE},
resolved AS (
    SELECT a.* EXCLUDE (player_id), a.player_id AS raw_player_id,
        CASE WHEN {valid} THEN a.player_id WHEN r.player_id IS NOT NULL THEN r.player_id ELSE {legacy} END AS player_id,
        CASE WHEN {valid} THEN 'own' WHEN r.player_id IS NOT NULL THEN 'roster' ELSE 'legacy' END AS tier
    FROM attached a LEFT JOIN resolver r ON NOT {valid} AND r.k = {key}
)"""


RESOLVE_PLAYER_IDS_SQL = f"""
WITH {resolved_cte()}
SELECT src_seq, game_src_seq, player_id, tier FROM resolved
"""

ALL_SEASONS = ", ".join(str(s) for s in range(2016, 2027))


def fact_cte(seasons: str = ALL_SEASONS, season_range: str = "2016–2026", rows: str = "resolved",
             roster_only: bool = False) -> str:
    avgs = ",\n        ".join(f"sum({m}) / count({m}) AS {m}_avg" for m in MEASURES + ["total_touchdowns"])
    keys = "game_id, season, week, team, opponent, time_slot, player_id, player_name, position"
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in keys.split(", "))
    return f"""{resolved_cte(seasons)},
groups AS (
    SELECT {keys},
        {avgs},
        count(*) AS lines
    FROM {rows} WHERE {not_null}
    GROUP BY {keys}
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_id, season, week, team, opponent, time_slot, player_id, position
        ORDER BY player_name DESC) AS rn
    FROM groups
),
fact AS (
    SELECT game_id, season, week, team AS team_abbr, opponent AS opponent_abbr, time_slot, player_id, player_name,
        position, passing_yards_avg, passing_tds_avg, interceptions_avg, attempts_avg, completions_avg,
        rushing_yards_avg, rushing_tds_avg, carries_avg, receptions_avg, receiving_yards_avg, receiving_tds_avg,
        sacks_avg, CASE WHEN position = 'DEF' THEN interceptions_avg END AS def_interceptions_avg,
        fumbles_recovered_avg, total_touchdowns_avg, CAST(1 AS INTEGER) AS games_played,
        '{season_range}' AS season_range, {'TRUE' if roster_only else 'FALSE'} AS current_roster_only
    FROM ranked WHERE rn = 1
)"""


BUILD_PLAYER_FACT_SQL = f"""
WITH {fact_cte()}
SELECT * FROM fact
"""

PLAYER_SLOT_AVERAGES_SQL = f"""
WITH {fact_cte()}
SELECT game_id, season, week, team, opponent, time_slot, player_id, player_name, position, passing_yards_avg,
       rushing_yards_avg, receiving_yards_avg, total_touchdowns_avg, CAST(lines AS BIGINT) AS lines
FROM groups
"""
