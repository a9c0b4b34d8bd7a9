"""Reference SQL (DuckDB dialect) stating what the odds and prop-line jobs return."""

from gridstar.operators.odds import FIXED_TEAM_ALIASES
from gridstar.plans.facts_sql import CLASSIFIED_CTE, fact_cte, strip_sql

_DOC = (
    '{"bookmakers":[{"key":"VARCHAR","title":"VARCHAR","markets":[{"key":"VARCHAR","outcomes":'
    '[{"name":"VARCHAR","description":"VARCHAR","price":"DOUBLE","point":"DOUBLE"}]}]}]}'
)
_COMMENCE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'"
_FIXED = ",\n        ".join(f"('{k}', '{v}')" for k, v in FIXED_TEAM_ALIASES.items())


def commence(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_COMMENCE}) THEN TRY_CAST({x} AS TIMESTAMPTZ) END"


BODY_OK = """(CASE WHEN json_valid(body)
    THEN coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.bookmakers') = 'ARRAY', FALSE)
    ELSE FALSE END)"""

ALIASES_CTE = f"""
feed_alias AS (
    SELECT lower({strip_sql('team_name')}) AS alias, upper({strip_sql('team_abbr')}) AS team_abbr, src_seq
    FROM teams WHERE team_abbr IS NOT NULL AND team_name IS NOT NULL
),
feed_best AS (
    SELECT alias, team_abbr, 'feed' AS origin FROM (
        SELECT *, row_number() OVER (PARTITION BY alias ORDER BY src_seq DESC) AS rn FROM feed_alias
    ) WHERE rn = 1
),
fixed_alias(alias, team_abbr) AS (VALUES
        {_FIXED}
),
aliases AS (
    SELECT alias, team_abbr, origin FROM feed_best
    UNION ALL
    SELECT alias, team_abbr, 'fixed' AS origin FROM fixed_alias WHERE alias NOT IN (SELECT alias FROM feed_best)
)"""

TEAM_ALIAS_TABLE_SQL = f"""
WITH {ALIASES_CTE}
SELECT * FROM aliases
"""

SCAN_ODDS_EVENTS_SQL = f"""
SELECT id, {commence('commence_time')} AS commence_utc, home_team, away_team, sport_key FROM odds_events
"""

MATCH_CTE = f"""{CLASSIFIED_CTE}, {ALIASES_CTE},
ev AS (SELECT DISTINCT id, commence_time, home_team, away_team FROM odds_events),
resolved_events AS (
    SELECT e.id AS event_id, {commence('e.commence_time')} AS commence_utc, h.team_abbr AS home_abbr,
           a.team_abbr AS away_abbr
    FROM ev e
    JOIN aliases h ON h.alias = lower({strip_sql('e.home_team')})
    JOIN aliases a ON a.alias = lower({strip_sql('e.away_team')})
),
candidates AS (
    SELECT r.event_id, c.gid AS game_id, c.season, c.week, c.src_seq AS game_src_seq,
        coalesce(abs(date_diff('day', CAST(r.commence_utc AS DATE), CAST(c.kickoff AS DATE))) <= 2, FALSE)
            AS in_band
    FROM resolved_events r JOIN classified c ON c.home_team = r.home_abbr AND c.away_team = r.away_abbr
),
matched AS (
    SELECT event_id, game_id, season, week, game_src_seq,
           CASE WHEN in_band THEN 'in_band' ELSE 'fallback' END AS match_kind
    FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY (NOT in_band), game_src_seq) AS rn
        FROM candidates
    ) WHERE rn = 1
)"""

RESOLVE_EVENT_TEAMS_SQL = f"""
WITH {MATCH_CTE}
SELECT * FROM resolved_events
"""

MATCH_EVENTS_TO_GAMES_SQL = f"""
WITH {MATCH_CTE}
SELECT * FROM matched
"""

UNMATCHED_EVENTS_SQL = f"""
WITH {MATCH_CTE}
SELECT e.id AS event_id, e.home_team, e.away_team,
       CASE WHEN e.id IN (SELECT event_id FROM resolved_events) THEN 'no_meeting' ELSE 'unknown_team' END AS reason
FROM ev e WHERE e.id NOT IN (SELECT event_id FROM matched)
"""

ATTACH_ODDS_PAYLOADS_SQL = f"""
WITH {MATCH_CTE},
docs AS (SELECT DISTINCT event_id, ts, body FROM odds_payloads)
SELECT d.event_id, d.ts, m.game_id, m.season, m.week, {BODY_OK} AS body_ok, CAST(strlen(d.body) AS BIGINT) AS bytes
FROM docs d JOIN matched m ON d.event_id = m.event_id
"""

FLAT_CTE = f"""
docs AS (SELECT DISTINCT event_id, ts, body FROM odds_payloads),
good AS (
    SELECT event_id, ts, from_json(body, '{_DOC}').bookmakers AS bookmakers FROM docs WHERE {BODY_OK}
),
books AS (
    SELECT event_id, ts, i - 1 AS book_pos, bookmakers[i] AS bk
    FROM (SELECT *, generate_subscripts(bookmakers, 1) AS i FROM good)
),
markets AS (
    SELECT event_id, ts, book_pos, bk.title AS title, j - 1 AS market_pos, bk.markets[j] AS mk
    FROM (SELECT *, generate_subscripts(bk.markets, 1) AS j FROM books)
),
flat AS (
    SELECT event_id, ts, CAST(book_pos AS INTEGER) AS book_pos, title, CAST(market_pos AS INTEGER) AS market_pos,
           mk.key AS market, CAST(k - 1 AS INTEGER) AS outcome_pos, mk.outcomes[k].name AS name,
           mk.outcomes[k].description AS description, mk.outcomes[k].price AS price, mk.outcomes[k].point AS point
    FROM (SELECT *, generate_subscripts(mk.outcomes, 1) AS k FROM markets)
)"""

FLATTEN_ODDS_SQL = f"""
WITH {FLAT_CTE}
SELECT * FROM flat
"""


def _fold(source: str) -> str:
    player = "coalesce(nullif(description, ''), nullif(name, ''), '')"
    price = "CAST(round(CAST({p} AS DECIMAL(38,6)), 0) AS INTEGER)"
    over = "max(CASE WHEN contains(lower(name), 'over') THEN struct_pack(p := outcome_pos, v := price) END).v"
    under = "max(CASE WHEN contains(lower(name), 'under') THEN struct_pack(p := outcome_pos, v := price) END).v"
    return f"""
    SELECT event_id, ts, book_pos, market_pos, any_value(title) AS title, any_value(market) AS market,
           {player} AS player_name, point AS line_value,
           {price.format(p=over)} AS over_odds, {price.format(p=under)} AS under_odds
    FROM {source}
    GROUP BY event_id, ts, book_pos, market_pos, {player}, point"""


PIVOT_OVER_UNDER_SQL = f"""
WITH {FLAT_CTE},
folded AS ({_fold('flat')})
SELECT * FROM folded
"""

PROPS_CTE = f"""{MATCH_CTE}, {FLAT_CTE},
kept AS (
    SELECT * FROM flat
    WHERE lower({strip_sql('title')}) IN ('draftkings', 'fanduel', 'fanatics')
      AND market IN ('player_pass_yds', 'player_rush_yds', 'player_rec_yds', 'player_receptions')
),
folded AS ({_fold('kept')}),
props AS (
    SELECT m.game_id, m.season, m.week, CAST(m.season * 100 + m.week AS INTEGER) AS seasonweek,
           {strip_sql('f.title')} AS book, CAST(NULL AS VARCHAR) AS player_id, f.player_name, f.market, f.line_value,
           f.over_odds, f.under_odds, f.ts, m.match_kind, f.event_id, f.book_pos, f.market_pos
    FROM folded f JOIN matched m ON f.event_id = m.event_id
),
stored_props AS (
    SELECT game_id, season, week, seasonweek, book, player_id, player_name, market, line_value, over_odds,
           under_odds, ts
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id, book, player_name, market, ts, line_value
            ORDER BY book_pos, market_pos, event_id) AS rn
        FROM props
        WHERE game_id IS NOT NULL AND book IS NOT NULL AND player_name IS NOT NULL AND market IS NOT NULL
          AND ts IS NOT NULL
    ) WHERE rn = 1
),
latest_props AS (
    SELECT game_id, book, player_name, market, line_value, over_odds, under_odds, ts, season, week
    FROM (
        SELECT *, max(ts) OVER (PARTITION BY game_id, book, player_name, market) AS top_ts FROM stored_props
    ) WHERE ts = top_ts
)"""

BUILD_PROP_LINES_SQL = f"""
WITH {PROPS_CTE}
SELECT game_id, season, week, seasonweek, book, player_id, player_name, market, line_value, over_odds, under_odds,
       ts, match_kind
FROM props
"""

LATEST_PROP_LINES_SQL = f"""
WITH {PROPS_CTE}
SELECT * FROM latest_props
"""

PROP_LINE_MOVEMENT_SQL = f"""
WITH {PROPS_CTE},
valued AS (SELECT * FROM stored_props WHERE line_value IS NOT NULL),
ends AS (
    SELECT game_id, book, player_name, market, min(ts) AS first_ts, max(ts) AS last_ts,
           count(DISTINCT ts) AS captures
    FROM valued GROUP BY ALL
),
lines AS (
    SELECT e.game_id, e.book, e.player_name, e.market, e.first_ts, e.last_ts,
           min(CASE WHEN v.ts = e.first_ts THEN v.line_value END) AS open_line,
           min(CASE WHEN v.ts = e.last_ts THEN v.line_value END) AS close_line, e.captures
    FROM ends e JOIN valued v USING (game_id, book, player_name, market)
    GROUP BY e.game_id, e.book, e.player_name, e.market, e.first_ts, e.last_ts, e.captures
)
SELECT game_id, book, player_name, market, first_ts, last_ts, open_line, close_line, close_line - open_line AS move,
       captures
FROM lines
"""


def _implied(o: str) -> str:
    return (f"CASE WHEN {o} >= 100 THEN 100.0 / ({o} + 100) WHEN {o} <= -100 THEN -{o} / (-{o} + 100.0) END")


PROP_MARKET_HOLD_SQL = f"""
WITH {PROPS_CTE},
h AS (
    SELECT book, market, {_implied('CAST(over_odds AS DOUBLE)')} + {_implied('CAST(under_odds AS DOUBLE)')} - 1
        AS hold
    FROM stored_props WHERE over_odds IS NOT NULL AND under_odds IS NOT NULL
)
SELECT book, market, count(*) AS pairs, avg(hold) AS avg_hold, min(hold) AS min_hold, max(hold) AS max_hold
FROM h WHERE hold IS NOT NULL GROUP BY book, market
"""

BEST_PROP_PRICES_SQL = f"""
WITH {PROPS_CTE},
valued AS (SELECT * FROM latest_props WHERE line_value IS NOT NULL),
best AS (
    SELECT game_id, player_name, market, line_value, max(over_odds) AS best_over, max(under_odds) AS best_under,
           count(DISTINCT book) AS books
    FROM valued GROUP BY ALL
)
SELECT b.game_id, b.player_name, b.market, b.line_value, b.best_over,
       min(CASE WHEN v.over_odds = b.best_over THEN v.book END) AS best_over_book, b.best_under,
       min(CASE WHEN v.under_odds = b.best_under THEN v.book END) AS best_under_book, b.books
FROM best b JOIN valued v USING (game_id, player_name, market, line_value)
GROUP BY b.game_id, b.player_name, b.market, b.line_value, b.best_over, b.best_under, b.books
"""

APPROX_TOP_PROP_PLAYERS_SQL = f"""
WITH {PROPS_CTE}
SELECT player_name, count(*) AS offers FROM stored_props GROUP BY player_name
ORDER BY offers DESC, player_name LIMIT 20
"""

_MEASURE = """CASE market WHEN 'player_pass_yds' THEN f.passing_yards_avg WHEN 'player_rush_yds' THEN f.rushing_yards_avg
        WHEN 'player_rec_yds' THEN f.receiving_yards_avg WHEN 'player_receptions' THEN f.receptions_avg END"""

RESULTS_CTE = f"""{fact_cte()}, {PROPS_CTE.replace(CLASSIFIED_CTE + ',', '', 1)},
settled AS (
    SELECT p.game_id, p.book, p.market, p.player_name, p.line_value, f.player_id, f.team_abbr,
           {_MEASURE} AS actual, p.over_odds, p.under_odds
    FROM latest_props p JOIN fact f
      ON p.game_id = f.game_id AND lower({strip_sql('p.player_name')}) = lower({strip_sql('f.player_name')})
    WHERE p.line_value IS NOT NULL
      AND p.market IN ('player_pass_yds', 'player_rush_yds', 'player_rec_yds', 'player_receptions')
),
results AS (
    SELECT game_id, book, market, player_name, line_value, player_id, team_abbr, actual,
           CASE WHEN actual > line_value THEN 'over' WHEN actual < line_value THEN 'under' ELSE 'push' END AS result,
           over_odds, under_odds
    FROM settled WHERE actual IS NOT NULL
)"""

PROPS_VS_RESULTS_SQL = f"""
WITH {RESULTS_CTE}
SELECT * FROM results
"""

PROP_HIT_RATES_SQL = f"""
WITH {RESULTS_CTE},
rates AS (
    SELECT player_id, market, count(*) AS lines, count_if(result = 'over') AS overs,
           count_if(result = 'under') AS unders, count_if(result = 'push') AS pushes
    FROM results GROUP BY player_id, market
)
SELECT *, CASE WHEN overs + unders > 0 THEN CAST(overs AS DOUBLE) / (overs + unders) END AS over_rate FROM rates
"""
