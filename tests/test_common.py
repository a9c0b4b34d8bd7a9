"""How rows are dealt to tasks as feeds grow."""

from pyspark.sql import functions as F

from gridstar import schemas
from gridstar.operators import facts, odds
from gridstar.operators.common import deal


def most_together(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_partitions_hold_equally_many_rows_however_large_the_feed(spark, tmp_path):
    for rows in (1_000, 10_000):
        spark.range(rows).write.parquet(f"{tmp_path}/{rows} rows")
        dealt = deal(spark.read.parquet(f"{tmp_path}/{rows} rows"), ["id"], 100)
        assert dealt.rdd.getNumPartitions() == rows // 100
        assert dealt.count() == rows and most_together(dealt) < 200


def test_small_feeds_and_rows_without_files_are_left_to_spark(spark, tmp_path):
    spark.range(100).write.parquet(f"{tmp_path}/small")
    for rows in (spark.range(100), spark.read.parquet(f"{tmp_path}/small")):
        assert sorted(r["id"] for r in deal(rows, ["id"], 50).collect()) == list(range(100))


def test_stat_lines_of_a_large_feed_are_averaged_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(facts, "LINES_TOGETHER", 50)
    lines = spark.range(2_000).select(*[F.col("id").cast("string").alias(c) for c in schemas.GROUP_KEY], *[F.lit(1.0).alias(m) for m in schemas.AVERAGED])
    lines.write.parquet(f"{tmp_path}/lines")
    averages = facts.player_slot_averages(spark.read.parquet(f"{tmp_path}/lines"))
    assert averages.count() == 2_000 and most_together(averages) < 120


def test_documents_of_a_large_feed_are_parsed_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(odds, "DOCUMENTS_TOGETHER", 50)
    # Documents without offers, made up for the test.
    documents = spark.range(2_000).selectExpr("cast(id as string) as event_id", "timestamp '2025-01-01' as ts", """'{"bookmakers": []}' as body""")
    documents.write.parquet(f"{tmp_path}/documents")
    good, _ = odds.parse_odds_payloads(spark.read.parquet(f"{tmp_path}/documents"))
    assert good.count() == 2_000 and most_together(good) < 120
