"""Continuous loads of newly landed feed files with Structured Streaming.

Every stream reads a landing folder with the file source, which picks up new
files and remembers them in a checkpoint folder; ``max_files`` bounds a
micro-batch.  It conforms each row by itself and appends it through Spark's
Parquet file sink, which writes every batch exactly once, however often the
job stops.  What needs several rows (the first per key, averages, the newest
line) is an aggregate over the appended rows, so late files and corrections
count without rewriting anything.  The activity windows keep state instead,
behind a watermark.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fnmatch import fnmatch
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar import schemas
from gridstar.functions.columns import normalize_book, parse_iso_utc
from gridstar.operators import facts as facts_op
from gridstar.operators import identity as identity_op
from gridstar.operators import lines as lines_op
from gridstar.operators import odds as odds_op
from gridstar.operators import schedule as schedule_op
from gridstar.operators import weekly as weekly_op
from gridstar.operators.common import pick_per_key
from gridstar.sinks import tables


def file_stream(spark: SparkSession, landing: str, pattern: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """New files of a feed, read with a declared schema.

    The feed is either the files under ``landing`` whose name matches
    ``pattern``, or all part files of the folder of that name.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_folder(spark, f"{landing}/{pattern}", schema):
        return reader.parquet(f"{landing}/{pattern}")
    return reader.option("pathGlobFilter", pattern).parquet(landing)


def _is_folder(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether the files read at ``path`` lie below it; false while nothing has landed."""
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except AnalysisException:
        return False
    leaf = path.rstrip("/").rpartition("/")[2]
    return bool(files) and not any(fnmatch(unquote(f.rpartition("/")[2]), leaf) for f in files)


def landed_schema(spark: SparkSession, landing: str, pattern: str, declared: T.StructType) -> T.StructType:
    """All columns that any landed file has, as a feed may name them its own way; ``declared`` while nothing has landed."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(f"{landing}/{pattern}").schema
    except AnalysisException:
        return declared


def one_name_each(raw: DataFrame, synonyms: Mapping[str, Sequence[str]], ignore_case: bool) -> DataFrame:
    """Fold the synonyms of a column into the first of them.

    A stream reads files of different names with the columns of all, so in
    each row only the name that its file has can hold a value.
    """
    for names in synonyms.values():
        present = [c for n in names for c in raw.columns if c == n or (ignore_case and c.lower() == n)]
        if len(present) > 1:
            raw = raw.withColumn(present[0], F.coalesce(*present)).drop(*present[1:])
    return raw


def append_landed(rows: DataFrame, path: str, checkpoint: str, part: str | None = "season") -> None:
    """Append what has landed since the last call to the Parquet dataset at ``path``; progress stays in ``checkpoint``.

    Both belong together: with a new checkpoint for an old dataset, the sink
    takes the first batches for ones that it has written, and skips them.
    """
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if part:
        writer = writer.partitionBy(part)
    writer.trigger(availableNow=True).start().awaitTermination()


def _conformed_lines(spark: SparkSession, landing: str, pattern: str, max_files: int | None) -> DataFrame:
    raw = file_stream(spark, landing, pattern, landed_schema(spark, landing, pattern, schemas.LINES), max_files)
    return lines_op.conform_lines(one_name_each(raw, lines_op.LINES_SYNONYMS, ignore_case=True))


# ---- game lines ---------------------------------------------------------------------------------

LINES_WITH_SEQ = T.StructType(schemas.STORED_LINES.fields + [T.StructField("src_seq", T.LongType())])


def stream_game_lines(spark: SparkSession, landing: str, schedule: DataFrame, store: str, checkpoint: str,
                      pattern: str = "game_lines.parquet", max_files: int | None = None,
                      books: Sequence[str] | None = lines_op.DEFAULT_BOOKS) -> DataFrame:
    """Append new line snapshots of scheduled games, typed; returns all that are stored.

    ``first_lines``, ``newest_lines`` and ``keyless_lines`` pick from them.
    """
    games = schedule_op.distinct_games(schedule)
    typed = lines_op.build_game_lines(_conformed_lines(spark, landing, pattern, max_files), games, books, keep_seq=True)
    path = f"{store}/{tables.LINES_TABLE}"
    append_landed(typed.withColumn("load_ts", F.current_timestamp()), path, checkpoint)
    return spark.read.schema(LINES_WITH_SEQ).parquet(path)


def first_lines(snapshots: DataFrame) -> DataFrame:
    """The game-line table: per key the snapshot that landed first, in whatever order the files came."""
    return pick_per_key(snapshots.na.drop(subset=schemas.LINES_KEY), schemas.LINES_KEY, ["src_seq"], largest=False)


def keyless_lines(snapshots: DataFrame) -> DataFrame:
    """Snapshots without a full key, which the game-line table can't hold."""
    return snapshots.where(reduce(Column.__or__, [F.col(c).isNull() for c in schemas.LINES_KEY]))


def newest_lines(snapshots: DataFrame) -> DataFrame:
    """The board: the latest snapshot of each game and book; an older one that lands late never replaces it."""
    return pick_per_key(snapshots.where("line_timestamp is not null"), ["game_id", "book"], ["line_timestamp", "src_seq"])


# ---- player fact --------------------------------------------------------------------------------

FACT_LINES = ["src_seq", *schemas.GROUP_KEY, *schemas.AVERAGED]


def stream_player_fact(spark: SparkSession, landing: str, schedule: DataFrame, rosters: DataFrame, store: str,
                       checkpoint: str, seasons: Sequence[int], pattern: str = "weekly_stats.parquet",
                       max_files: int | None = None) -> DataFrame:
    """Append new stat lines with their game, slot and player id; returns the player fact over all that are stored."""
    raw = file_stream(spark, landing, pattern, landed_schema(spark, landing, pattern, schemas.WEEKLY), max_files)
    weekly = weekly_op.typed_weekly(one_name_each(raw, weekly_op.WEEKLY_SYNONYMS, ignore_case=False))
    attached = weekly_op.attach_schedule(weekly.where(F.col("season").isin(list(seasons))), schedule_op.schedule_to_team_games(schedule))
    resolved = identity_op.resolve_player_ids(attached, identity_op.player_id_resolver(rosters)).select(*FACT_LINES)
    path = f"{store}/slotted_stat_lines"
    append_landed(resolved, path, checkpoint)
    return facts_op.build_player_fact(spark.read.schema(resolved.schema).parquet(path), seasons)


# ---- prop lines ---------------------------------------------------------------------------------

DOCUMENTS = T.StructType(
    [*[f for f in schemas.ODDS_PAYLOADS.fields if f.name != "body"], T.StructField("reason", T.StringType()), *schemas.ODDS_DOCUMENT.fields]
)


def stream_prop_lines(spark: SparkSession, landing: str, store: str, checkpoint: str, pattern: str = "odds_payloads.parquet",
                      max_files: int | None = None) -> DataFrame:
    """Parse newly landed odds documents and append them; returns all that are stored.

    Documents that cannot be used have a ``reason`` and no bookmakers.
    """
    landed = file_stream(spark, landing, pattern, schemas.ODDS_PAYLOADS, max_files)
    parsed = odds_op.parse_documents(landed).select("event_id", "ts", F.col("problem").alias("reason"), "doc.bookmakers")
    path = f"{store}/odds_documents"
    append_landed(parsed, path, checkpoint, part=None)
    return spark.read.schema(DOCUMENTS).parquet(path)


def prop_rows(documents: DataFrame, matched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The prop table over parsed documents of matched events, and the prop lines that lack a key column."""
    rows = odds_op.build_prop_lines(documents.where("reason is null"), matched, keep_positions=True)
    lacking = reduce(Column.__or__, [F.col(c).isNull() for c in schemas.PROPS_REQUIRED])
    return tables.first_prop_lines(rows.where(~lacking)), rows.where(lacking)


# ---- hourly activity windows in event time -----------------------------------------------------


def stream_line_activity_windows(spark: SparkSession, landing: str, output: str, checkpoint: str,
                                 lateness: str = "6 hours", pattern: str = "game_lines.parquet",
                                 max_files: int | None = None) -> str:
    """Hourly count of snapshots per canonical book in event time.

    A window is emitted once the watermark (latest event time minus
    ``lateness``) passes its end; snapshots later than that are dropped, as
    the allowance defines.
    """
    events = _conformed_lines(spark, landing, pattern, max_files).select(
        normalize_book("book").alias("book"), parse_iso_utc("line_timestamp").alias("event_time")
    ).where(F.col("event_time").isNotNull())
    counts = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "book")
        .agg(F.count(F.lit(1)).alias("snapshots"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "book", "snapshots")
    )
    append_landed(counts, output, checkpoint, part=None)
    return output
