"""Reference SQL (DuckDB dialect) for scans, identity snapshots, quarantines and reports over the player fact."""

from gridstar.plans.facts_sql import TEAM_GAMES_CTE, attached_cte, fact_cte, resolved_cte, strip_sql

SCAN_WEEKLY_SQL = f"""
SELECT src_seq, player_id, player_name, position, recent_team, season, week, season_type, opponent_team,
       {", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in [
           "completions", "attempts", "passing_yards", "passing_tds", "interceptions", "sacks", "carries",
           "rushing_yards", "rushing_tds", "receptions", "receiving_yards", "receiving_tds", "fumbles_recovered"])}
FROM weekly_stats
"""

SCAN_SCHEDULE_SQL = """
SELECT src_seq, game_id, season, game_type, week, gameday AS game_date, gametime, away_team, away_score, home_team, home_score, location
FROM schedules
"""

SCAN_ROSTERS_SQL = "SELECT src_seq, player_id, player_name, team, position, season FROM rosters"

SCAN_TEAMS_SQL = "SELECT src_seq, team_abbr, team_name FROM teams"

CONFORM_WEEKLY_SQL = """
SELECT src_seq, recent_team AS team, opponent_team AS opponent, player_name, player_id, season, week FROM weekly_stats
"""

FILTER_RECENT_WEEKS_SQL = f"""
WITH {attached_cte()},
top AS (SELECT max(season) AS s FROM attached),
top_week AS (SELECT max(week) AS w FROM attached, top WHERE season = s)
SELECT src_seq, game_src_seq, season, week, game_id, time_slot
FROM attached, top, top_week WHERE season = s AND week >= w - 4 + 1
"""

VALIDATE_WEEKLY_SQL = f"""
WITH {TEAM_GAMES_CTE},
per_team AS (
    SELECT season, week, team, count(*) AS games, count_if(time_slot <> 'Unknown') AS known
    FROM team_games GROUP BY season, week, team
),
checked AS (
    SELECT w.src_seq, w.season, w.week, w.recent_team,
        CASE WHEN p.games IS NULL THEN 'no_game' WHEN p.known = 0 THEN 'unknown_slot'
             WHEN w.player_name IS NULL THEN 'null_name' WHEN w.position IS NULL THEN 'null_position' END AS reason
    FROM weekly_stats w LEFT JOIN per_team p
      ON w.season = p.season AND w.week = p.week AND w.recent_team = p.team
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

FILTER_CURRENT_ROSTER_SQL = f"""
WITH {resolved_cte()}
SELECT src_seq, game_src_seq, player_id FROM resolved
WHERE player_id IN (SELECT player_id FROM rosters WHERE season = 2026 AND player_id IS NOT NULL)
"""

LATEST_PLAYER_SNAPSHOT_SQL = f"""
WITH {resolved_cte()}
SELECT player_id, coalesce(player_name, 'Unknown') AS player_name, position AS primary_position, team AS last_team
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY player_id ORDER BY season DESC, week DESC, src_seq DESC, game_src_seq DESC) AS rn
    FROM resolved
) WHERE rn = 1
"""

ROSTER_SNAPSHOT_LAST_SQL = """
SELECT player_id, player_name, position AS primary_position, team AS last_team FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY src_seq DESC) AS rn
    FROM rosters WHERE season = 2026 AND player_id IS NOT NULL
) WHERE rn = 1
"""

ROSTER_SNAPSHOT_FIRST_SQL = """
SELECT player_id, player_name, position AS primary_position, team AS last_team FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY src_seq) AS rn
    FROM rosters WHERE player_id IS NOT NULL AND player_name IS NOT NULL AND team IS NOT NULL
) WHERE rn = 1
"""

ROSTER_FACT_CTE = f"""{fact_cte(rows="roster_rows", roster_only=True)}"""

BUILD_ROSTER_PLAYER_FACT_SQL = f"""
WITH {ROSTER_FACT_CTE.replace("groups AS (", "roster_rows AS (SELECT * FROM resolved WHERE player_id IN (SELECT player_id FROM rosters WHERE season = 2026 AND player_id IS NOT NULL)),\ngroups AS (", 1)}
SELECT game_id, season, week, team_abbr, opponent_abbr, time_slot, player_id, player_name, position,
       passing_yards_avg, rushing_yards_avg, receiving_yards_avg, total_touchdowns_avg, current_roster_only
FROM fact
"""

DOWNCAST_FACT_FLOATS_SQL = f"""
WITH {fact_cte()}
SELECT game_id, season, week, team_abbr, opponent_abbr, time_slot, player_id, position,
       CAST(passing_yards_avg AS FLOAT) AS passing_yards_avg, CAST(rushing_yards_avg AS FLOAT) AS rushing_yards_avg,
       CAST(receiving_yards_avg AS FLOAT) AS receiving_yards_avg,
       CAST(total_touchdowns_avg AS FLOAT) AS total_touchdowns_avg
FROM fact
"""

PLAYER_ROLLING_FORM_SQL = f"""
WITH {fact_cte()}
SELECT game_id, season, week, team_abbr, opponent_abbr, time_slot, player_id, position,
       avg(passing_yards_avg) OVER w AS form_passing_yards, avg(rushing_yards_avg) OVER w AS form_rushing_yards,
       avg(receiving_yards_avg) OVER w AS form_receiving_yards, CAST(count(*) OVER w AS INTEGER) AS prior_rows
FROM fact
WINDOW w AS (PARTITION BY player_id ORDER BY season, week, game_id, time_slot, team_abbr, opponent_abbr, position
             ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""

_OUT = """avg(passing_yards_avg) AS passing_yards, avg(rushing_yards_avg) AS rushing_yards,
       avg(receiving_yards_avg) AS receiving_yards, avg(total_touchdowns_avg) AS touchdowns"""
_SUM = """sum(passing_yards_avg) AS passing_yards, sum(rushing_yards_avg) AS rushing_yards,
       sum(receiving_yards_avg) AS receiving_yards, sum(total_touchdowns_avg) AS touchdowns"""

PLAYER_SLOT_SPLITS_SQL = f"""
WITH {fact_cte()}
SELECT player_id, season, time_slot, count(*) AS games, {_OUT} FROM fact GROUP BY player_id, season, time_slot
"""

PLAYER_OPPONENT_SPLITS_SQL = f"""
WITH {fact_cte()}
SELECT player_id, opponent_abbr, count(*) AS games, {_OUT} FROM fact GROUP BY player_id, opponent_abbr
"""

TEAM_GAME_TOTALS_SQL = f"""
WITH {fact_cte()}
SELECT game_id, team_abbr, count(*) AS players, {_SUM} FROM fact GROUP BY game_id, team_abbr
"""

PLAYER_SEASON_SUMMARY_SQL = f"""
WITH {fact_cte()}
SELECT player_id, season, count(DISTINCT game_id) AS games, count(DISTINCT team_abbr) AS teams,
       count(DISTINCT time_slot) AS slots, {_SUM}
FROM fact GROUP BY player_id, season
"""

SEASON_LEADERS_SQL = f"""
WITH {fact_cte()},
stacked AS (
    SELECT season, player_id, 'passing_yards' AS measure, passing_yards_avg AS v FROM fact
    UNION ALL SELECT season, player_id, 'rushing_yards', rushing_yards_avg FROM fact
    UNION ALL SELECT season, player_id, 'receiving_yards', receiving_yards_avg FROM fact
),
totals AS (SELECT season, measure, player_id, sum(v) AS total FROM stacked WHERE v IS NOT NULL GROUP BY ALL),
leaders AS (
    SELECT *, row_number() OVER (PARTITION BY season, measure ORDER BY total DESC, player_id) AS rank FROM totals
)
SELECT season, measure, CAST(rank AS INTEGER) AS rank, player_id, total FROM leaders WHERE rank <= 10
"""

NAME_VARIANTS_SQL = f"""
WITH valid AS (
    SELECT {strip_sql('player_id')} AS player_id, player_name FROM weekly_stats
    WHERE player_id IS NOT NULL AND {strip_sql('player_id')} NOT IN ('', 'None', 'nan') AND player_name IS NOT NULL
),
counts AS (SELECT player_id, player_name, count(*) AS rows FROM valid GROUP BY ALL),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY player_id) AS spellings,
           row_number() OVER (PARTITION BY player_id ORDER BY rows DESC, player_name) AS pick,
           array_to_string(list_filter(string_split_regex(lower(nfc_normalize(player_name)), '\\s+'),
                                       lambda x: x <> ''), ' ') AS loose
    FROM counts
)
SELECT r.player_id, r.player_name, r.rows, r.pick = 1 AS canonical, r.loose = c.loose AS cosmetic
FROM ranked r JOIN ranked c ON r.player_id = c.player_id AND c.pick = 1
WHERE r.spellings >= 2
"""

LOAD_AUDIT_SQL = f"""
WITH {resolved_cte()},
matched_all AS (
    SELECT w.src_seq, g.time_slot FROM weekly_stats w JOIN team_games g
      ON w.season = g.season AND w.week = g.week AND w.recent_team = g.team
),
groups AS (
    SELECT game_id, season, week, team, opponent, time_slot, player_id, player_name, position, count(*) AS n
    FROM resolved
    WHERE game_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL AND team IS NOT NULL
      AND opponent IS NOT NULL AND time_slot IS NOT NULL AND player_id IS NOT NULL AND player_name IS NOT NULL
      AND position IS NOT NULL
    GROUP BY ALL
),
fact AS (
    SELECT DISTINCT game_id, season, week, team, opponent, time_slot, player_id, position FROM groups
)
SELECT
    (SELECT count(*) FROM weekly_stats) AS weekly_rows,
    (SELECT count(*) FROM weekly_stats w WHERE NOT EXISTS (
        SELECT 1 FROM team_games g WHERE w.season = g.season AND w.week = g.week AND w.recent_team = g.team))
        AS no_game,
    (SELECT count_if(time_slot = 'Unknown') FROM matched_all) AS unknown_slot,
    (SELECT count_if(time_slot <> 'Unknown') FROM matched_all) AS kept_rows,
    (SELECT count_if(tier = 'own') FROM resolved) AS ids_own,
    (SELECT count_if(tier = 'roster') FROM resolved) AS ids_roster,
    (SELECT count_if(tier = 'legacy') FROM resolved) AS ids_legacy,
    (SELECT count(*) FROM resolved WHERE game_id IS NULL OR season IS NULL OR week IS NULL OR team IS NULL
        OR opponent IS NULL OR time_slot IS NULL OR player_id IS NULL OR player_name IS NULL OR position IS NULL)
        AS null_key_rows,
    (SELECT count(*) FROM groups) AS groups,
    (SELECT count(*) FROM fact) AS fact_rows,
    (SELECT count(*) FROM groups) - (SELECT count(*) FROM fact) AS name_collisions,
    (SELECT count_if(player_id IS NULL) FROM fact) AS null_player_ids,
    (SELECT count(DISTINCT season) FROM fact) AS seasons,
    (SELECT count(DISTINCT team) FROM fact) AS teams
"""

STALE_PLAYER_TEAMS_SQL = f"""
WITH {resolved_cte()},
latest AS (
    SELECT player_id, coalesce(player_name, 'Unknown') AS player_name, team AS latest_team FROM (
        SELECT *, row_number() OVER (
            PARTITION BY player_id ORDER BY season DESC, week DESC, src_seq DESC, game_src_seq DESC) AS rn
        FROM resolved
    ) WHERE rn = 1
),
first_roster AS (
    SELECT player_id, team AS roster_team FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY src_seq) AS rn
        FROM rosters WHERE player_id IS NOT NULL AND player_name IS NOT NULL AND team IS NOT NULL
    ) WHERE rn = 1
)
SELECT l.player_id, l.player_name, f.roster_team, l.latest_team
FROM latest l JOIN first_roster f ON l.player_id = f.player_id
WHERE f.roster_team IS DISTINCT FROM l.latest_team
"""
