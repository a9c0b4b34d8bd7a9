"""Streams fed a feed split into several files, stopped part-way and resumed, must equal the batch result."""

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridstar import schemas
from gridstar.operators.common import pick_per_key
from gridstar.plans import facts as fact_jobs
from gridstar.plans import lines as line_jobs
from gridstar.plans import props as prop_jobs
from gridstar.sinks import tables
from gridstar.sources import feeds
from gridstar.streaming import jobs


def land_in_pieces(root: str, feed: str, landing: str, pieces: int) -> list[str]:
    """Copy a feed into ``pieces`` files in landing order, each with a later modification time."""
    table = pq.read_table(os.path.join(root, f"{feed}.parquet"))
    order = "src_seq" if "src_seq" in table.column_names else None
    if order:
        table = table.sort_by(order)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(landing, f"{feed}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def hide(paths):
    for p in paths:
        os.rename(p, p + ".pending")


def reveal(paths, start):
    for i, p in enumerate(paths):
        os.rename(p + ".pending", p)
        os.utime(p, (start + i, start + i))


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def run_in_two_stops(paths, run):
    """Land the first half, run, land the rest, run again from the same checkpoint."""
    later = paths[len(paths) // 2:]
    hide(later)
    start = time.time() - 1000
    for i, p in enumerate(paths[: len(paths) // 2]):
        os.utime(p, (start + i, start + i))
    run()
    reveal(later, start + 100)
    return run()


def test_game_lines_stream_equals_batch(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = land_in_pieces(odd, "game_lines", landing, 4)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    schedule = feeds.scan_schedule(spark, odd)
    run_in_two_stops(paths, lambda: jobs.stream_game_lines(spark, landing, schedule, store, ckpt,
                                                           pattern="game_lines-*.parquet", max_files=1))
    path = os.path.join(store, tables.LINES_TABLE)

    def table():
        return jobs.first_lines(spark.read.schema(jobs.LINES_WITH_SEQ).parquet(path))

    cols = [f.name for f in schemas.GAME_LINES.fields]
    assert rows(table(), cols) == rows(line_jobs.stored_lines(spark, odd), cols)
    again = spark.read.parquet(path).count()
    jobs.stream_game_lines(spark, landing, schedule, store, ckpt, pattern="game_lines-*.parquet", max_files=1)
    assert spark.read.parquet(path).count() == again
    null_keys = line_jobs.typed_lines(spark, odd).where("line_timestamp is null").count()
    assert jobs.keyless_lines(spark.read.parquet(path)).count() == null_keys > 0


def test_game_lines_stream_ignores_landing_order(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = list(reversed(land_in_pieces(odd, "game_lines", landing, 3)))
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    schedule = feeds.scan_schedule(spark, odd)
    run_in_two_stops(paths, lambda: jobs.stream_game_lines(spark, landing, schedule, store, ckpt,
                                                           pattern="game_lines-*.parquet", max_files=1))
    cols = [f.name for f in schemas.GAME_LINES.fields]
    assert rows(jobs.first_lines(spark.read.parquet(os.path.join(store, tables.LINES_TABLE))), cols) == rows(line_jobs.stored_lines(spark, odd), cols)


def test_stream_reads_a_feed_that_lands_as_a_folder(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    spark.read.parquet(f"{odd}/game_lines.parquet").repartition(3).write.parquet(f"{landing}/game_lines.parquet")
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    jobs.stream_game_lines(spark, landing, feeds.scan_schedule(spark, odd), store, ckpt)
    cols = [f.name for f in schemas.GAME_LINES.fields]
    assert rows(jobs.first_lines(spark.read.parquet(os.path.join(store, tables.LINES_TABLE))), cols) == rows(line_jobs.stored_lines(spark, odd), cols)


def test_latest_lines_board_equals_batch(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = land_in_pieces(odd, "game_lines", landing, 3)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    schedule = feeds.scan_schedule(spark, odd)
    # Land newest snapshots first, so older ones arrive late and must not win.
    paths = list(reversed(paths))
    run_in_two_stops(paths, lambda: jobs.stream_game_lines(spark, landing, schedule, store, ckpt,
                                                           pattern="game_lines-*.parquet", max_files=1))
    board = jobs.newest_lines(spark.read.parquet(os.path.join(store, tables.LINES_TABLE)))
    typed = line_jobs.typed_lines(spark, odd).where(F.col("line_timestamp").isNotNull())
    want = pick_per_key(typed, ["game_id", "book"], ["line_timestamp", "src_seq"])
    cols = ["game_id", "book", "line_timestamp", "spread_close", "total_close", "home_moneyline", "away_moneyline"]
    assert rows(board, cols) == rows(want, cols)


def test_player_fact_stream_equals_batch(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = land_in_pieces(odd, "weekly_stats", landing, 4)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    seasons = fact_jobs.DEFAULT_SEASONS
    got = run_in_two_stops(paths, lambda: jobs.stream_player_fact(
        spark, landing, feeds.scan_schedule(spark, odd), feeds.scan_rosters(spark, odd), store, ckpt, seasons,
        pattern="weekly_stats-*.parquet", max_files=1))
    want = fact_jobs.player_fact(spark, odd)
    cols = [f.name for f in schemas.FACT.fields]
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            assert (x == y) or (isinstance(x, float) and abs(x - y) < 1e-9), (a, b)


def test_prop_stream_equals_batch_and_quarantines(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = land_in_pieces(odd, "odds_payloads", landing, 3)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    documents = run_in_two_stops(paths, lambda: jobs.stream_prop_lines(spark, landing, store, ckpt,
                                                                       pattern="odds_payloads-*.parquet", max_files=1))
    got, lacking = jobs.prop_rows(documents, prop_jobs.matched_events(spark, odd))
    cols = [f.name for f in schemas.PROP_LINES.fields]
    assert rows(got, cols) == rows(prop_jobs.stored_props(spark, odd), cols)
    built = prop_jobs.prop_lines(spark, odd, keep_positions=True)
    assert lacking.count() == built.count() - built.na.drop(subset=schemas.PROPS_REQUIRED).count()
    reasons = {r.reason for r in documents.where("reason is not null").select("reason").distinct().collect()}
    assert reasons and reasons <= {"unparsable", "no_bookmakers"}


def test_activity_windows_close_after_the_watermark(spark, odd, scratch):
    out, ckpt = os.path.join(scratch, "windows"), os.path.join(scratch, "ckpt")
    jobs.stream_line_activity_windows(spark, odd, out, ckpt, lateness="6 hours")
    windows = spark.read.parquet(out)
    assert windows.count() > 0
    assert windows.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    assert windows.groupBy("window_start", "book").count().where("count > 1").count() == 0
