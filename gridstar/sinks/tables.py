"""Loads into the stored star schema, and file exports of its tables."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from functools import reduce
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar import schemas
from gridstar.functions.columns import identity_key
from gridstar.llm.shared import mark_likely
from gridstar.operators.common import landed_rows, pick_per_key
from gridstar.operators.history import table_changes
from gridstar.sinks.store import StoredTable, null_safe_anti

FACT_TABLE = "fact_player_timeslot"
LINES_TABLE = "dim_vegas_lines"
PROPS_TABLE = "fact_player_prop_lines"
TEAM_TABLE = "dim_team"
PLAYER_TABLE = "dim_player"
SLOT_TABLE = "dim_timeslot"
HISTORY_TABLE = "dim_player_team"

ROWS_TOGETHER = 500_000  # landed rows whose facts one task sorts, about


class StarSchema:
    """The six stored tables and the players' team history under one folder, plus quarantine tables for rows that cannot be stored."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> StoredTable:
        layout = {
            FACT_TABLE: (schemas.STORED_FACT, "season"),
            LINES_TABLE: (schemas.STORED_LINES, "season"),
            PROPS_TABLE: (schemas.STORED_PROPS, "season"),
            TEAM_TABLE: (schemas.DIM_TEAM, None),
            PLAYER_TABLE: (schemas.DIM_PLAYER, None),
            SLOT_TABLE: (schemas.DIM_TIMESLOT, None),
            HISTORY_TABLE: (schemas.PLAYER_TEAMS, None),
        }
        schema, part = layout[name]
        return StoredTable(self.spark, f"{self.root}/{name}", schema, part)

    def quarantine(self, name: str, schema) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/_quarantine/{name}", schema, "season" if "season" in schema.names else None)

    def create(self) -> None:
        """Create the six tables if absent."""
        for name in (TEAM_TABLE, PLAYER_TABLE, SLOT_TABLE, LINES_TABLE, FACT_TABLE, PROPS_TABLE):
            self.table(name).create()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()


def _stamp(df: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    ts = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    return df.withColumn("load_ts", ts)


@contextmanager
def held(df: DataFrame):
    """Keep ``df`` materialised (memory, spilling to disk) while it feeds several writes; lost blocks recompute."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def _null_key(key: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])


def set_aside_null_keys(df: DataFrame, key: Sequence[str], quarantine: StoredTable | None) -> DataFrame:
    """Rows with a null key column go to ``quarantine``, where each is stored once; the rest are returned."""
    if quarantine is not None:
        insert_if_absent(quarantine, df.where(_null_key(key)), [c for c in quarantine.schema.names if c != "load_ts"])
    return df.where(~_null_key(key))


def insert_if_absent(table: StoredTable, incoming: DataFrame, key: Sequence[str]) -> None:
    """Add incoming rows whose key is not stored (nulls compare equal); only the seasons among them are read."""
    parts = [r[0] for r in incoming.select(table.part).distinct().collect()] if table.part else None
    table.insert(null_safe_anti(incoming, table.read(parts), key))


def load_fact(schema_: StarSchema, fact: DataFrame, seasons: Sequence[int], replace: bool = True,
              run_ts: dt.datetime | None = None) -> None:
    """Load built fact rows: optionally replace the chosen seasons, then insert only absent keys.

    Null-key rows are set aside; repeated keys in the batch keep one row.
    """
    table = schema_.table(FACT_TABLE)
    with held(_stamp(fact, run_ts)) as staged:
        rows = set_aside_null_keys(staged, schemas.FACT_KEY, schema_.quarantine(FACT_TABLE, schemas.STORED_FACT))
        rows = pick_per_key(rows, schemas.FACT_KEY, ["player_name"], largest=True)
        if replace:
            # Rows of the replaced seasons cannot clash with stored rows of other seasons: season is in the key.
            table.replace_parts(rows, seasons)
        else:
            insert_if_absent(table, rows, schemas.FACT_KEY)


def replace_fact_weeks(schema_: StarSchema, fact: DataFrame, season: int, weeks: Sequence[int],
                       run_ts: dt.datetime | None = None) -> None:
    """Let built fact rows take the place of some weeks of a season; the season's other weeks stay as they are stored."""
    table = schema_.table(FACT_TABLE)
    kept = table.read([season]).where(~F.col("week").isin(list(weeks)))
    with held(_stamp(fact, run_ts)) as staged:
        rows = set_aside_null_keys(staged, schemas.FACT_KEY, schema_.quarantine(FACT_TABLE, schemas.STORED_FACT))
        table.replace_parts(kept.unionByName(rows), [season])


def load_lines(schema_: StarSchema, lines_with_seq: DataFrame, seasons: Sequence[int] | None, replace: bool = True,
               run_ts: dt.datetime | None = None) -> None:
    """Load typed game lines: per key the smallest landing sequence; stored keys win.

    With ``seasons`` of None, every season among the lines is replaced.
    """
    table = schema_.table(LINES_TABLE)
    with held(_stamp(lines_with_seq, run_ts)) as staged:
        rows = set_aside_null_keys(staged, schemas.LINES_KEY, schema_.quarantine(LINES_TABLE, schemas.STORED_LINES))
        rows = pick_per_key(rows, schemas.LINES_KEY, ["src_seq"], largest=False).drop("src_seq")
        if replace:
            chosen = [r[0] for r in staged.select("season").distinct().collect()] if seasons is None else seasons
            table.replace_parts(rows, chosen)
        else:
            insert_if_absent(table, rows, schemas.LINES_KEY)


def first_prop_lines(props_with_pos: DataFrame) -> DataFrame:
    """One row per key of the prop table: the first in document order (bookmaker, then market position)."""
    rows = pick_per_key(props_with_pos, schemas.PROPS_KEY, ["book_pos", "market_pos", "event_id"], largest=False)
    return rows.drop("book_pos", "market_pos", "event_id", "match_kind")


def load_props(schema_: StarSchema, props_with_pos: DataFrame, run_ts: dt.datetime | None = None) -> None:
    """Append prop lines whose key is new; earlier captures stay, stored rows are never replaced.

    Rows with a null key column other than the line value are set aside.
    """
    with held(_stamp(props_with_pos, run_ts)) as staged:
        rows = set_aside_null_keys(staged, schemas.PROPS_REQUIRED, schema_.quarantine(PROPS_TABLE, schemas.STORED_PROPS))
        insert_if_absent(schema_.table(PROPS_TABLE), first_prop_lines(rows), schemas.PROPS_KEY)


def upsert_dimension(table: StoredTable, incoming: DataFrame, key: Sequence[str],
                     quarantine: StoredTable | None = None) -> None:
    """Insert or overwrite by key, nulls included; stored keys absent from the input stay.

    ``incoming`` must hold one row per key.  Rows without a key are set aside.
    """
    with held(incoming) as staged:
        rows = set_aside_null_keys(staged, key, quarantine)
        stored = table.read()
        kept = stored.join(rows.select(*key), list(key), "left_anti")
        table.overwrite(kept.unionByName(rows.select(*stored.columns)))


def replace_seasons(schema_: StarSchema, seasons: Sequence[int],
                    tables: Sequence[str] = (FACT_TABLE, LINES_TABLE, PROPS_TABLE)) -> None:
    """Delete the chosen seasons from the stored fact, line and prop tables, even with nothing to replace them."""
    for name in tables:
        t = schema_.table(name)
        t.replace_parts(t.read().where(F.lit(False)), seasons)


def backfill_legacy_ids(schema_: StarSchema, resolver: DataFrame) -> list[int]:
    """Give surrogate ``legacy_`` ids the roster id their identity key now resolves to.

    Only seasons holding a repairable row are rewritten.  When the repaired
    id collides with a row already keyed by the real id, the real row stays;
    among several surrogate rows for one key the smallest old id wins.
    Returns the rewritten seasons.  The player dimension is left as is.
    """
    table = schema_.table(FACT_TABLE)
    fact = table.read()
    lookup = resolver.select("k", F.col("player_id").alias("resolved_id"))
    is_legacy = F.col("player_id").startswith("legacy_")
    candidates = fact.where(is_legacy).withColumn("k", identity_key("player_name", "team_abbr", "position"))
    touched = [r["season"] for r in candidates.join(lookup, "k", "left_semi").select("season").distinct().collect()]
    if not touched:
        return []
    table.replace_parts(repaired_ids(table.read(touched), lookup), touched)
    return touched


def repaired_ids(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fact rows with the ``resolved_id`` of their identity key ``k`` in place of surrogate ids.

    ``rows`` must hold one row per key.  Rows with real ids stay as they are,
    so only surrogate rows and the keys that they may collide with are shuffled.
    """
    is_legacy = F.col("player_id").startswith("legacy_")
    others = rows.where(F.coalesce(~is_legacy, F.lit(True)))
    repaired = (
        rows.where(is_legacy).withColumn("k", identity_key("player_name", "team_abbr", "position")).join(lookup, "k", "left")
        .withColumn("old_id", F.col("player_id"))
        .withColumn("player_id", F.coalesce("resolved_id", "player_id"))
        .withColumn("from_surrogate", F.col("resolved_id").isNotNull())
        .drop("k", "resolved_id")
    )
    best = pick_per_key(repaired, schemas.FACT_KEY, ["from_surrogate", "old_id"], largest=False).drop("old_id", "from_surrogate")
    key = F.xxhash64(*schemas.FACT_KEY).alias("_key")
    taken = mark_likely(others.select(*schemas.FACT_KEY, key), best.select(key), "_key").where("_likely")
    return others.unionByName(null_safe_anti(best, taken, schemas.FACT_KEY))


def write_clustered(df: DataFrame, path: str, sort_within: Sequence[str] = (
        "week", "team_abbr", "opponent_abbr", "time_slot", "player_id", "game_id")) -> None:
    """Write the fact partitioned by season, with each week's rows together and sorted for lookups.

    Range partitioning on (season, week, matchup, slot, player) gives files
    of bounded size whose rows of one week are contiguous; Parquet min/max
    statistics then serve lookups by week, matchup, slot, player and game.
    The number of ranges follows the rows that landed, so that sorting one fits
    a task's memory.
    """
    order = ["season", *sort_within]
    parts = landed_rows(df) // ROWS_TOGETHER
    dealt = df.repartitionByRange(parts, *order) if parts > df.sparkSession.sparkContext.defaultParallelism else df.repartitionByRange(*order)
    dealt.sortWithinPartitions(*order).write.partitionBy("season").parquet(path)


def read_clustered(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def publish_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV a SQL database bulk-loads: ``\\N`` for null, ``t``/``f`` for booleans.

    Text holding a comma, quote or line break is quoted, quotes doubled.
    White space around text is part of it.
    """
    out = df.select(
        *[
            F.when(F.col(f.name), F.lit("t")).when(~F.col(f.name), F.lit("f")).alias(f.name)
            if f.dataType.typeName() == "boolean"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    (
        out.write.option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\\N")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_published(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export written by :func:`publish_csv` back with the table's schema."""
    as_text = T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType) else f.dataType)
         for f in schema.fields]
    )
    raw = (
        spark.read.schema(as_text)
        .option("header", "false")
        .option("nullValue", "\\N")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return raw.select(
        *[
            (F.col(f.name) == "t").alias(f.name) if f.dataType.typeName() == "boolean" else F.col(f.name)
            for f in schema.fields
        ]
    )


def publish_changes(published: DataFrame, target: DataFrame, key: Sequence[str], path: str) -> DataFrame:
    """Export what turns the published table into ``target`` as bulk-load CSV under ``path``, and read it back.

    The first column tells whether a row is to be inserted, updated or deleted.
    """
    changes = table_changes(published, target, key)
    publish_csv(changes, path)
    return read_published(published.sparkSession, path, changes.schema)
