"""Reference SQL (DuckDB dialect) stating what the game-line and game-result jobs return."""

from gridstar.plans.facts_sql import CLASSIFIED_CTE, strip_sql

_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+]00:00)?'"


def dec(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DEC}) THEN TRY_CAST({x} AS DOUBLE) END"


def money(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DEC}) THEN TRY_CAST(round(TRY_CAST({x} AS DECIMAL(38,6)), 0) AS INTEGER) END"


def iso_utc(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, {_ISO}) "
            f"THEN TRY_CAST(regexp_replace({x}, '(Z|[+]00:00)$', '') AS TIMESTAMP) END")


def book(x: str) -> str:
    b = strip_sql(x)
    low = f"lower({b})"
    return f"""CASE WHEN {x} IS NULL THEN ''
        WHEN {low} IN ('draftkings', 'draft kings', 'dk') THEN 'DraftKings'
        WHEN {low} IN ('fanduel', 'fan duel', 'fd') THEN 'FanDuel'
        WHEN {low} IN ('fanatics', 'fanatics sportsbook', 'betfanatics') THEN 'Fanatics'
        WHEN contains({low}, 'draft') AND contains({low}, 'king') THEN 'DraftKings'
        WHEN contains({low}, 'fan') AND contains({low}, 'duel') THEN 'FanDuel'
        WHEN contains({low}, 'fanatic') THEN 'Fanatics'
        ELSE {b} END"""


NORMALIZE_BOOKS_SQL = f"""
SELECT provider, {book('provider')} AS book, count(*) AS rows FROM game_lines GROUP BY provider
"""

CONFORM_LINES_SQL = """
SELECT src_seq, season, week, home_team, away_team, provider AS book, spread_open, spread_close, total_open,
       total_close, favorite AS favorite_team, home_moneyline, away_moneyline, updated_at AS line_timestamp
FROM game_lines
"""

LINES_CTE = f"""
sched_games AS (
    SELECT DISTINCT season, week, home_team, away_team,
           printf('%04d_%02d_%s_%s', season, week, home_team, away_team) AS game_id
    FROM schedules
),
lines_typed AS (
    SELECT l.src_seq, g.game_id, l.season, l.week, {book('l.provider')} AS book, l.home_team, l.away_team,
        l.favorite AS favorite_team,
        {dec('l.spread_open')} AS spread_open, {dec('l.spread_close')} AS spread_close,
        {dec('l.total_open')} AS total_open, {dec('l.total_close')} AS total_close,
        {money('l.home_moneyline')} AS home_moneyline, {money('l.away_moneyline')} AS away_moneyline,
        CAST(NULL AS VARCHAR) AS line_source, {iso_utc('l.updated_at')} AS line_timestamp
    FROM game_lines l JOIN sched_games g
      ON l.season = g.season AND l.week = g.week AND l.home_team = g.home_team AND l.away_team = g.away_team
),
built AS (SELECT * FROM lines_typed WHERE book IN ('DraftKings', 'FanDuel', 'Fanatics')),
stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id, book, line_timestamp ORDER BY src_seq) AS rn
        FROM built WHERE line_timestamp IS NOT NULL
    ) WHERE rn = 1
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id, book ORDER BY line_timestamp DESC) AS rn FROM stored
    ) WHERE rn = 1
),
consensus AS (
    SELECT game_id, any_value(season) AS season, any_value(week) AS week,
           median(spread_close) AS consensus_spread, median(total_close) AS consensus_total,
           count(DISTINCT book) AS books
    FROM latest GROUP BY game_id
)"""

BUILD_GAME_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT * EXCLUDE (src_seq) FROM built
"""

VALIDATE_LINES_SQL = f"""
WITH sched_keys AS (SELECT DISTINCT season, week, home_team, away_team FROM schedules),
checked AS (
    SELECT l.src_seq, l.season, l.week, l.provider,
        CASE WHEN s.season IS NULL THEN 'no_game'
             WHEN {book('l.provider')} NOT IN ('DraftKings', 'FanDuel', 'Fanatics') THEN 'other_book'
             WHEN {iso_utc('l.updated_at')} IS NULL THEN 'bad_timestamp' END AS reason
    FROM game_lines l LEFT JOIN sched_keys s
      ON l.season = s.season AND l.week = s.week AND l.home_team = s.home_team AND l.away_team = s.away_team
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

CHECK_KEYS_SQL = f"""
WITH {LINES_CTE},
counted AS (SELECT game_id, book, line_timestamp, count(*) AS rows FROM built GROUP BY ALL)
SELECT game_id, book, line_timestamp,
       CASE WHEN game_id IS NULL OR book IS NULL OR line_timestamp IS NULL THEN 'null_key' ELSE 'duplicate' END
           AS problem, rows
FROM counted WHERE game_id IS NULL OR book IS NULL OR line_timestamp IS NULL OR rows >= 2
"""

CONSENSUS_GAME_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT game_id, season, week, consensus_spread, consensus_total, books FROM consensus
"""

BOOK_LINE_COMPARISON_SQL = f"""
WITH {LINES_CTE}
SELECT game_id, count(DISTINCT book) AS books, min(spread_close) AS min_spread, max(spread_close) AS max_spread,
       max(spread_close) - min(spread_close) AS spread_range, min(total_close) AS min_total,
       max(total_close) AS max_total
FROM latest GROUP BY game_id
"""

GAME_LINE_MOVEMENT_SQL = f"""
WITH {LINES_CTE},
ends AS (
    SELECT game_id, book, count(*) AS snapshots,
           arg_min(struct_pack(s := spread_close, t := total_close), line_timestamp) AS f,
           arg_max(struct_pack(s := spread_close, t := total_close), line_timestamp) AS l
    FROM stored GROUP BY game_id, book
)
SELECT game_id, book, snapshots, f.s AS first_spread, l.s AS last_spread, l.s - f.s AS spread_move,
       f.t AS first_total, l.t AS last_total, l.t - f.t AS total_move
FROM ends
"""

PLAYED_CTE = f"""{CLASSIFIED_CTE},
played AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT src_seq, gid AS game_id, season, week, home_team, away_team, home_score, away_score, location,
               time_slot, row_number() OVER (PARTITION BY gid ORDER BY src_seq) AS rn
        FROM classified WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND gid IS NOT NULL
    ) WHERE rn = 1
)"""

SPREAD_COVER_RESULTS_SQL = f"""
WITH {PLAYED_CTE}, {LINES_CTE}
SELECT p.game_id, p.season, p.week, p.home_team, p.away_team, CAST(p.home_score - p.away_score AS INTEGER) AS margin,
       c.consensus_spread,
       CASE WHEN p.home_score - p.away_score + c.consensus_spread > 0 THEN 'home'
            WHEN p.home_score - p.away_score + c.consensus_spread < 0 THEN 'away' ELSE 'push' END AS cover
FROM played p JOIN consensus c ON p.game_id = c.game_id WHERE c.consensus_spread IS NOT NULL
"""

TOTAL_RESULTS_SQL = f"""
WITH {PLAYED_CTE}, {LINES_CTE}
SELECT p.game_id, p.season, p.week, CAST(p.home_score + p.away_score AS INTEGER) AS points, c.consensus_total,
       CASE WHEN p.home_score + p.away_score > c.consensus_total THEN 'over'
            WHEN p.home_score + p.away_score < c.consensus_total THEN 'under' ELSE 'push' END AS result
FROM played p JOIN consensus c ON p.game_id = c.game_id WHERE c.consensus_total IS NOT NULL
"""

FAVORITE_WIN_RATES_SQL = f"""
WITH {PLAYED_CTE}, {LINES_CTE},
g AS (
    SELECT CAST(floor(abs(c.consensus_spread)) AS INTEGER) AS bucket,
           CASE WHEN c.consensus_spread < 0 THEN p.home_score > p.away_score ELSE p.away_score > p.home_score END
               AS fav_won
    FROM played p JOIN consensus c ON p.game_id = c.game_id
    WHERE c.consensus_spread IS NOT NULL AND c.consensus_spread <> 0
)
SELECT bucket, count(*) AS games, count_if(fav_won) AS favorite_wins,
       CAST(count_if(fav_won) AS DOUBLE) / count(*) AS win_rate
FROM g GROUP BY bucket
"""

BOOK_SPREAD_ACCURACY_SQL = f"""
WITH {PLAYED_CTE}, {LINES_CTE},
latest_spread AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id, book ORDER BY line_timestamp DESC) AS rn
        FROM stored WHERE spread_close IS NOT NULL
    ) WHERE rn = 1
),
e AS (
    SELECT l.book, abs(p.home_score - p.away_score + l.spread_close) AS err
    FROM latest_spread l JOIN played p ON l.game_id = p.game_id
)
SELECT book, count(*) AS games, avg(err) AS mean_abs_error, count_if(err = 0) AS covers_exact FROM e GROUP BY book
"""

TEAM_SLOT_RECORDS_SQL = f"""
WITH {PLAYED_CTE},
sides AS (
    SELECT home_team AS team, season, time_slot, home_score AS pts, away_score AS opp FROM played
    UNION ALL
    SELECT away_team AS team, season, time_slot, away_score AS pts, home_score AS opp FROM played
)
SELECT team, season, time_slot, count(*) AS games, count_if(pts > opp) AS wins, count_if(pts < opp) AS losses,
       count_if(pts = opp) AS ties
FROM sides GROUP BY team, season, time_slot
"""
