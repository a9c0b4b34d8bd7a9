"""Scans of the landed feeds.

Each feed lands as Parquet under one folder, one dataset per feed named
``<feed>.parquet``.  Scans declare their schema, prune to the chosen seasons
(the filter reaches the Parquet reader as a pushed filter) and never collect.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar import schemas
from gridstar.functions.columns import nan_to_null, parse_commence
from gridstar.operators.common import align


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _seasons(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    if seasons is None:
        return df
    return df.where(F.col("season").isin([int(s) for s in seasons]))


def _is_missing(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def scan_weekly(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Weekly player stat lines with the declared schema; NaN measures become null."""
    df = _seasons(spark.read.schema(schemas.WEEKLY).parquet(feed_path(root, "weekly_stats")), seasons)
    doubles = [f.name for f in schemas.WEEKLY.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def scan_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """The files of a dataset, those of equal columns together, as a provider may rename columns from one file to the next.

    Reading them all at once would take one file's names, and null for every
    value under another name.  The footers are read by several threads of the
    driver; no rows are.
    """
    whole = spark.read.parquet(path)
    files = [unquote(f) for f in whole.inputFiles()]
    if len(files) < 2:
        return [whole]
    with ThreadPoolExecutor(16) as pool:
        found = list(pool.map(lambda f: spark.read.parquet(f).schema, files))
    alike: dict[frozenset, list[int]] = {}
    for i, schema in enumerate(found):
        alike.setdefault(frozenset((f.name, f.dataType.simpleString()) for f in schema), []).append(i)
    if len(alike) == 1:
        return [whole]
    reader = spark.read.option("basePath", path)
    return [reader.schema(found[same[0]]).parquet(*[files[i] for i in same]) for same in alike.values()]


def scan_weekly_raw(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> list[DataFrame]:
    """Weekly feed with whatever columns it landed with, one table for each set of columns."""
    return [_seasons(df, seasons) for df in scan_by_schema(spark, feed_path(root, "weekly_stats"))]


def conform_schedule(raw: DataFrame) -> DataFrame:
    """``game_date`` from ``gameday``, else ``game_date``, else null, in the date column's place; other columns as landed.

    Time and scores that the feed lacks are null.
    """
    dated = next((c for c in ("gameday", "game_date") if c in raw.columns), None)
    columns = [F.col(c).cast("string").alias("game_date") if c == dated else F.col(c) for c in raw.columns if c == dated or c != "game_date"]
    absent = {"game_date": "string", "gametime": "string", "home_score": "int", "away_score": "int"}
    missing = [F.lit(None).cast(t).alias(c) for c, t in absent.items() if c not in raw.columns and (c != "game_date" or dated is None)]
    return raw.select(*columns, *missing).withColumns({c: F.col(c).cast("int") for c in ("season", "week")})


def scan_schedule(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Scheduled games of the chosen seasons; repeated games stay repeated."""
    return _seasons(conform_schedule(spark.read.parquet(feed_path(root, "schedules"))), seasons)


def scan_rosters(
    spark: SparkSession,
    root: str,
    seasons: Iterable[int] | None = None,
    columns: Sequence[str] = ("player_id", "player_name", "team", "position", "season"),
) -> DataFrame:
    """Chosen roster columns for the chosen seasons, nothing dropped."""
    df = _seasons(spark.read.parquet(feed_path(root, "rosters")), seasons)
    return df.select("src_seq", *columns)


def scan_teams(spark: SparkSession, root: str) -> DataFrame:
    """Team codes and names; a missing or unreadable team feed is an empty table."""
    try:
        df = spark.read.parquet(feed_path(root, "teams"))
        return df.select(
            F.col("src_seq").cast("bigint"), F.col("team_abbr").cast("string"), F.col("team_name").cast("string")
        )
    except Exception:
        return empty(spark, schemas.TEAMS_OUT)


def scan_lines(spark: SparkSession, roots: str | Sequence[str], seasons: Iterable[int] | None = None) -> DataFrame:
    """Game lines with the declared columns; those that the feed lacks are null."""
    return reduce(DataFrame.unionByName, [align(df, schemas.LINES) for df in scan_lines_raw(spark, roots, seasons)])


def scan_lines_raw(spark: SparkSession, roots: str | Sequence[str], seasons: Iterable[int] | None = None) -> list[DataFrame]:
    """Game lines from the first landing place that exists, one table for each set of columns that they landed with.

    ``roots`` are dataset paths tried in order.  None existing gives an empty
    table; one that exists but cannot be read raises.
    """
    paths = [roots] if isinstance(roots, str) else list(roots)
    for p in paths:
        try:
            return [_seasons(df, seasons) for df in scan_by_schema(spark, p)]
        except AnalysisException as err:
            if not _is_missing(err):
                raise
    return [empty(spark, schemas.LINES)]


def lines_landing(root: str) -> list[str]:
    """Landing places of the game-lines feed, in the order they are tried."""
    return [feed_path(root, "game_lines"), feed_path(root, "betting_lines")]


def read_odds_events(spark: SparkSession, root: str) -> DataFrame:
    """The event listing as landed; an absent listing is an empty table."""
    try:
        return spark.read.schema(schemas.ODDS_EVENTS).parquet(feed_path(root, "odds_events"))
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        return empty(spark, schemas.ODDS_EVENTS)


def scan_odds_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed event listing with a typed UTC commence time; absent listing gives an empty table."""
    return read_odds_events(spark, root).select(
        "id",
        parse_commence("commence_time").alias("commence_utc"),
        "home_team",
        "away_team",
        "sport_key",
    )


def scan_odds_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed odds documents ``(event_id, ts, body)``; absent landing gives an empty table."""
    try:
        return spark.read.schema(schemas.ODDS_PAYLOADS).parquet(feed_path(root, "odds_payloads"))
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        return empty(spark, schemas.ODDS_PAYLOADS)
