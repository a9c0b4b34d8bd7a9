"""Stored-table semantics: upsert, insert-if-absent, season replacement, repair, evolution and exports."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar import schemas
from gridstar.sinks import tables
from gridstar.sinks.store import StoredTable

KV = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
SEASONAL = T.StructType([T.StructField("season", T.IntegerType()), T.StructField("k", T.IntegerType()),
                         T.StructField("v", T.StringType())])


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_overwrites_and_insert_if_absent_keeps(spark, scratch):
    up = StoredTable(spark, f"{scratch}/up", KV, None)
    up.create()
    up.overwrite(spark.createDataFrame([(1, "old")], KV))
    tables.upsert_dimension(up, spark.createDataFrame([(1, "new"), (2, "x")], KV), ["k"])
    assert rows(up.read(), "k", "v") == [(1, "new"), (2, "x")]

    ins = StoredTable(spark, f"{scratch}/ins", KV, None)
    ins.create()
    ins.overwrite(spark.createDataFrame([(1, "old")], KV))
    tables.insert_if_absent(ins, spark.createDataFrame([(1, "new"), (2, "x")], KV), ["k"])
    assert rows(ins.read(), "k", "v") == [(1, "old"), (2, "x")]
    tables.insert_if_absent(ins, spark.createDataFrame([(1, "new"), (2, "x")], KV), ["k"])
    assert rows(ins.read(), "k", "v") == [(1, "old"), (2, "x")]


def test_replacing_a_season_with_nothing_removes_it(spark, scratch):
    t = StoredTable(spark, f"{scratch}/s", SEASONAL, "season")
    t.create()
    t.overwrite(spark.createDataFrame([(2023, 1, "a"), (2024, 2, "b")], SEASONAL))
    t.replace_parts(spark.createDataFrame([], SEASONAL), [2024])
    assert rows(t.read(), "season", "k", "v") == [(2023, 1, "a")]


def test_null_safe_keys_do_not_duplicate(spark, scratch):
    schema = T.StructType([T.StructField("season", T.IntegerType()), T.StructField("k", T.StringType()),
                           T.StructField("x", T.DoubleType())])
    t = StoredTable(spark, f"{scratch}/n", schema, "season")
    t.create()
    batch = spark.createDataFrame([(2024, "a", None), (2024, "a", 1.5)], schema)
    tables.insert_if_absent(t, batch, ["k", "x"])
    tables.insert_if_absent(t, batch, ["k", "x"])
    assert t.read().count() == 2


def test_rows_of_an_older_version_gain_columns(spark, scratch):
    old = T.StructType([T.StructField("season", T.IntegerType()), T.StructField("k", T.IntegerType())])
    StoredTable(spark, f"{scratch}/e", old, "season").overwrite(spark.createDataFrame([(2023, 0), (2024, 1)], old))
    t = StoredTable(spark, f"{scratch}/e", SEASONAL, "season")
    t.insert(spark.createDataFrame([(2024, 2, "b")], SEASONAL))
    t.replace_parts(spark.createDataFrame([(2022, 3, "c")], SEASONAL), [2022])
    assert rows(t.read(), "season", "k", "v") == [(2022, 3, "c"), (2023, 0, None), (2024, 1, None), (2024, 2, "b")]
    assert rows(t.read([2022]), "k") == [(3,)]


def test_an_insert_reads_only_its_own_seasons(spark, scratch, monkeypatch):
    t = StoredTable(spark, f"{scratch}/i", SEASONAL, "season")
    t.overwrite(spark.createDataFrame([(2023, 1, "a"), (2024, 1, "a")], SEASONAL))
    asked = []
    read = StoredTable.read
    monkeypatch.setattr(StoredTable, "read", lambda self, parts=None: asked.append(parts) or read(self, parts))
    tables.insert_if_absent(t, spark.createDataFrame([(2024, 1, "b"), (2024, 2, "b")], SEASONAL), ["season", "k"])
    assert asked == [[2024]]
    assert rows(read(t), "season", "k", "v") == [(2023, 1, "a"), (2024, 1, "a"), (2024, 2, "b")]


def test_rejects_are_stored_once(spark, scratch):
    star = tables.StarSchema(spark, scratch)
    schema = T.StructType([*schemas.GAME_LINES.fields, T.StructField("src_seq", T.LongType())])
    row = {"game_id": "2024_01_A_B", "season": 2024, "book": "FanDuel", "src_seq": 1}
    lines = spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema)
    for _ in range(2):
        tables.load_lines(star, lines, None)
        assert star.quarantine(tables.LINES_TABLE, schemas.STORED_LINES).read().count() == 1
        assert star.read(tables.LINES_TABLE).count() == 0


def _fact_row(game, pid, name, pos="QB", season=2024):
    base = {f.name: None for f in schemas.STORED_FACT.fields}
    base.update(game_id=game, season=season, week=1, team_abbr="KC", opponent_abbr="LV", time_slot="Sunday Night",
                player_id=pid, player_name=name, position=pos, passing_yards_avg=1.0, games_played=1)
    return tuple(base[f.name] for f in schemas.STORED_FACT.fields)


def test_backfill_keeps_the_real_row_on_collision(spark, scratch):
    star = tables.StarSchema(spark, scratch)
    star.create()
    stored = spark.createDataFrame(
        [_fact_row("g1", "00-9", "Pat Doe"), _fact_row("g1", "legacy_aaa", "Pat Doe"),
         _fact_row("g2", "legacy_bbb", "Pat Doe"), _fact_row("g2", "legacy_ccc", "PAT DOE"),
         _fact_row("g3", "legacy_ddd", "Unknown Guy"), _fact_row("g4", "legacy_eee", "Pat Doe", season=2023)],
        schemas.STORED_FACT)
    star.table(tables.FACT_TABLE).overwrite(stored)
    resolver = spark.createDataFrame([("pat doe|KC|QB", "00-9")], "k string, player_id string")
    touched = tables.backfill_legacy_ids(star, resolver)
    assert sorted(touched) == [2023, 2024]
    got = rows(star.read(tables.FACT_TABLE), "game_id", "player_id", "player_name")
    assert got == [("g1", "00-9", "Pat Doe"), ("g2", "00-9", "Pat Doe"), ("g3", "legacy_ddd", "Unknown Guy"),
                   ("g4", "00-9", "Pat Doe")]


def test_id_repair_leaves_rows_with_real_ids_where_they_are(spark):
    facts = [_fact_row(f"g{i}", "00-9" if i % 4 else f"legacy_{i}", "Pat Doe") for i in range(40)] + [_fact_row("g1", "legacy_x", "Pat Doe")]
    placed = spark.createDataFrame(spark.sparkContext.parallelize(facts, 5), schemas.STORED_FACT)
    lookup = spark.createDataFrame([("pat doe|KC|QB", "00-9")], "k string, resolved_id string")
    part = F.spark_partition_id().alias("part")
    real = rows(placed.select("game_id", "player_id", part).where("player_id = '00-9'"), "game_id", "part")
    found = rows(tables.repaired_ids(placed, lookup).select("game_id", "player_id", part), "game_id", "player_id", "part")
    assert [(g, p) for g, _, p in found if int(g[1:]) % 4] == real
    assert len(found) == 40 and {i for _, i, _ in found} == {"00-9"}


def test_published_csv_round_trips(spark, scratch):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("x", T.DoubleType()),
                           T.StructField("flag", T.BooleanType()), T.StructField("ts", T.TimestampType())])
    data = [('a, "quoted" name', 1.5, True, dt.datetime(2024, 9, 8, 13, 0, 1, 250000)),
            ("line\nbreak", None, False, None), (None, -0.0, None, dt.datetime(2020, 1, 1)), ("", 2.0, True, None)]
    df = spark.createDataFrame(data, schema)
    path = f"{scratch}/csv"
    tables.publish_csv(df, path)
    text = "".join(p.read_text() for p in __import__("pathlib").Path(path).glob("part-*.csv"))
    assert "\\N" in text and ",t," in text and ",f," in text
    back = tables.read_published(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_clustered_layout_partitions_by_season(spark, scratch):
    df = spark.createDataFrame([(s, w, f"g{s}{w}") for s in (2023, 2024) for w in range(1, 6)],
                               "season int, week int, game_id string")
    df = df.withColumns({c: F.lit("x") for c in ("team_abbr", "opponent_abbr", "time_slot", "player_id")})
    path = f"{scratch}/clustered"
    tables.write_clustered(df, path)
    import pathlib

    assert sorted(p.name for p in pathlib.Path(path).glob("season=*")) == ["season=2023", "season=2024"]
    back = spark.read.parquet(path)
    assert back.count() == 10
    back.createOrReplaceTempView("clustered_fact")
    plan = spark.sql("EXPLAIN SELECT * FROM clustered_fact WHERE season = 2024").first()[0]
    pruned = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert pruned and "2024" in pruned[0]


def test_a_large_feed_is_clustered_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_TOGETHER", 50)
    spark.range(1_000).selectExpr("2024 as season", "cast(id as int) as week").write.parquet(f"{scratch}/landed")
    tables.write_clustered(spark.read.parquet(f"{scratch}/landed"), f"{scratch}/clustered", ["week"])
    files = spark.read.parquet(f"{scratch}/clustered").groupBy(F.input_file_name()).agg(F.count("*").alias("n"), (F.max("week") - F.min("week")).alias("span")).collect()
    assert len(files) == 20 and sum(f["n"] for f in files) == 1_000
    assert all(f["span"] == f["n"] - 1 for f in files)


def test_loads_keep_every_season_and_bring_old_tables_up_to_date(spark, scratch):
    old = T.StructType([f for f in schemas.STORED_LINES.fields if f.name != "favorite_team"])
    StoredTable(spark, f"{scratch}/{tables.LINES_TABLE}", old, "season").create()
    star = tables.StarSchema(spark, scratch)
    row = {"game_id": "2015_01_A_B", "season": 2015, "book": "FanDuel", "line_timestamp": dt.datetime(2015, 9, 1), "src_seq": 1}
    schema = T.StructType([*[f for f in schemas.GAME_LINES.fields], T.StructField("src_seq", T.LongType())])
    lines = spark.createDataFrame([{f.name: row.get(f.name) for f in schema.fields}], schema)
    tables.load_lines(star, lines, None)
    stored = star.read(tables.LINES_TABLE)
    assert [r.season for r in stored.collect()] == [2015]
    assert {f.name for f in schemas.STORED_LINES.fields} == set(stored.columns)


def test_published_text_keeps_its_white_space(spark, scratch):
    df = spark.createDataFrame([(" padded ", "\tx"), ("", None)], "a string, b string")
    tables.publish_csv(df, f"{scratch}/csv")
    back = tables.read_published(spark, f"{scratch}/csv", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
