"""Column expressions shared by the jobs.

Every helper returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Broadcast time slots, in key order.
TIME_SLOTS = [
    (1, "Thursday"),
    (2, "Monday"),
    (3, "Sunday Morning"),
    (4, "Sunday Early Window"),
    (5, "Sunday Late Window"),
    (6, "Sunday Night"),
]
UNKNOWN_SLOT = "Unknown"

# Exact sportsbook spellings (case-folded) and the canonical book they name.
BOOK_ALIASES = {
    "draftkings": "DraftKings",
    "draft kings": "DraftKings",
    "dk": "DraftKings",
    "fanduel": "FanDuel",
    "fan duel": "FanDuel",
    "fd": "FanDuel",
    "fanatics": "Fanatics",
    "fanatics sportsbook": "Fanatics",
    "betfanatics": "Fanatics",
}

# Text that stands for a missing player id in the stat feed.
MISSING_ID_TEXT = ["", "None", "nan"]

_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_ISO_UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+]00:00)?$"
_COMMENCE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_GAMEDAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?$"


def col_or_null(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim keeps tabs)."""
    return F.regexp_replace(col_or_null(c), r"(?U)^\s+|\s+$", "")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null so that averages skip it."""
    c = col_or_null(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def game_id(season: str | Column, week: str | Column, home: str | Column, away: str | Column) -> Column:
    """``SSSS_WW_HOME_AWAY``; null when any part is null."""
    s, w, h, a = (col_or_null(x) for x in (season, week, home, away))
    return F.when(
        s.isNotNull() & w.isNotNull() & h.isNotNull() & a.isNotNull(),
        F.format_string("%04d_%02d_%s_%s", s, w, h, a),
    )


def kickoff(gameday: str | Column) -> Column:
    """Wall-clock kickoff from ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM``; anything else is null."""
    g = col_or_null(gameday)
    return F.when(g.rlike(_GAMEDAY_TEXT), g.try_cast("timestamp_ntz"))


def time_slot(day_name: str | Column, hour: str | Column) -> Column:
    """Broadcast window of a kickoff from its weekday name and hour."""
    d, h = col_or_null(day_name), col_or_null(hour)
    return (
        F.when(d.isNull() | h.isNull(), F.lit(UNKNOWN_SLOT))
        .when(d == "Thursday", F.lit("Thursday"))
        .when(d == "Monday", F.lit("Monday"))
        .when((d == "Sunday") & (h < 12), F.lit("Sunday Morning"))
        .when((d == "Sunday") & (h == 13), F.lit("Sunday Early Window"))
        .when((d == "Sunday") & h.isin(15, 16), F.lit("Sunday Late Window"))
        .when((d == "Sunday") & (h >= 19), F.lit("Sunday Night"))
        .otherwise(F.lit(UNKNOWN_SLOT))
    )


def valid_player_id(player_id: str | Column) -> Column:
    """True unless the id is null or, once trimmed, empty, ``None`` or ``nan``."""
    p = col_or_null(player_id)
    return p.isNotNull() & ~strip(p).isin(MISSING_ID_TEXT)


def identity_key(name: str | Column, team: str | Column, position: str | Column) -> Column:
    """``lower(trimmed name)|team|position``, a null name or position spelled as empty."""
    n, t, p = col_or_null(name), col_or_null(team), col_or_null(position)
    return F.concat(
        F.lower(strip(F.coalesce(n, F.lit("")))),
        F.lit("|"),
        t,
        F.lit("|"),
        F.coalesce(p, F.lit("")),
    )


def legacy_surrogate_id(name, season, week, team, opponent) -> Column:
    """``legacy_`` plus 16 hex digits of SHA-1 over the raw name, season, week, team and opponent."""
    parts = [F.coalesce(col_or_null(c).cast("string"), F.lit("None")) for c in (name, season, week, team, opponent)]
    basis = F.concat_ws("|", *parts)
    return F.concat(F.lit("legacy_"), F.substring(F.sha1(basis.cast("binary")), 1, 16))


def normalize_book(provider: str | Column) -> Column:
    """Canonical sportsbook name of a raw spelling; null gives the empty string."""
    raw = col_or_null(provider)
    b = strip(raw)
    low = F.lower(b)
    alias = F.create_map(*[F.lit(x) for kv in BOOK_ALIASES.items() for x in kv])
    return (
        F.when(raw.isNull(), F.lit(""))
        .otherwise(
            F.coalesce(
                F.try_element_at(alias, low),
                F.when(low.contains("draft") & low.contains("king"), F.lit("DraftKings"))
                .when(low.contains("fan") & low.contains("duel"), F.lit("FanDuel"))
                .when(low.contains("fanatic"), F.lit("Fanatics")),
                b,
            )
        )
    )


def parse_decimal(text: str | Column) -> Column:
    """Decimal text with an optional sign as DOUBLE; anything else (``PK``, ``n/a``, Unicode minus) is null."""
    t = col_or_null(text)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def parse_rounded_int(text: str | Column) -> Column:
    """Decimal text rounded half away from zero to INT."""
    t = col_or_null(text)
    return F.when(t.rlike(_DECIMAL_TEXT), F.round(t.try_cast("decimal(38,6)"), 0).try_cast("int"))


def round_price(price: str | Column) -> Column:
    """American odds as INT, rounded half away from zero."""
    return F.round(col_or_null(price).try_cast("decimal(38,6)"), 0).try_cast("int")


def parse_iso_utc(text: str | Column) -> Column:
    """ISO 8601 text (``T`` or space, optional fraction, optional ``Z``/``+00:00``) read as UTC."""
    t = col_or_null(text)
    zoned = F.when(t.rlike(r"(Z|[+]00:00)$"), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(_ISO_UTC_TEXT), zoned.try_cast("timestamp"))


def parse_commence(text: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` as a UTC instant; invalid dates give null, not an error."""
    t = col_or_null(text)
    return F.when(t.rlike(_COMMENCE_TEXT), t.try_cast("timestamp"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    days = F.floor(F.unix_seconds(col_or_null(ts)) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def implied_probability(odds: str | Column) -> Column:
    """Win probability implied by American odds; null between -100 and 100."""
    o = col_or_null(odds).cast("double")
    return F.when(o >= 100, F.lit(100.0) / (o + 100)).when(o <= -100, -o / (-o + 100))
