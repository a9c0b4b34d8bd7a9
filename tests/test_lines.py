import pytest
from pyspark.sql import functions as F

from gridstar.functions.columns import normalize_book, parse_decimal, parse_iso_utc, parse_rounded_int
from gridstar.operators.lines import canonical_books
from gridstar.plans import lines as jobs
from gridstar.plans import lines_sql as sql
from tests.compare import same_rows

CASES = [
    ("normalize_books", jobs.normalize_books, sql.NORMALIZE_BOOKS_SQL),
    ("conform_lines", jobs.conform_lines, sql.CONFORM_LINES_SQL),
    ("build_game_lines", jobs.build_game_lines, sql.BUILD_GAME_LINES_SQL),
    ("validate_lines", jobs.validate_lines, sql.VALIDATE_LINES_SQL),
    ("check_keys", jobs.check_keys, sql.CHECK_KEYS_SQL),
    ("consensus_game_lines", jobs.consensus_game_lines, sql.CONSENSUS_GAME_LINES_SQL),
    ("book_line_comparison", jobs.book_line_comparison, sql.BOOK_LINE_COMPARISON_SQL),
    ("game_line_movement", jobs.game_line_movement, sql.GAME_LINE_MOVEMENT_SQL),
    ("spread_cover_results", jobs.spread_cover_results, sql.SPREAD_COVER_RESULTS_SQL),
    ("total_results", jobs.total_results, sql.TOTAL_RESULTS_SQL),
    ("favorite_win_rates", jobs.favorite_win_rates, sql.FAVORITE_WIN_RATES_SQL),
    ("book_spread_accuracy", jobs.book_spread_accuracy, sql.BOOK_SPREAD_ACCURACY_SQL),
    ("team_slot_records", jobs.team_slot_records, sql.TEAM_SLOT_RECORDS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, query):
    root = request.getfixturevalue(which)
    same_rows(job(spark, root), query, root)


def test_book_names(spark):
    rows = [("draft kings",), ("Fan duel",), ("Fanatics Sportsbook",), ("Other",), (" DK ",), ("BetFanatics NJ",),
            (None,), ("\tFanDuel Sportsbook ",)]
    got = spark.createDataFrame(rows, "b string").select(normalize_book("b").alias("n")).collect()
    assert [r.n for r in got] == ["DraftKings", "FanDuel", "Fanatics", "Other", "DraftKings", "Fanatics", "", "FanDuel"]
    assert canonical_books(["dk", "Fan Duel", "Fanatics NJ", "Other"]) == ["DraftKings", "FanDuel", "Fanatics", "Other"]


def test_number_and_time_parsing(spark):
    rows = [("-3.5", "-110.0", "2018-12-06T00:03:39Z"), ("+3.5", "+152", "2021-10-31 09:53:07"),
            ("PK", "n/a", "10/31/2021 09:53"), ("−3.5", "-110.5", "2018-10-26T16:17:58.322941+00:00"),
            ("", "110.5", "junk"), (None, None, None)]
    got = spark.createDataFrame(rows, "a string, m string, t string").select(
        parse_decimal("a").alias("a"), parse_rounded_int("m").alias("m"),
        F.date_format(parse_iso_utc("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"),
    ).collect()
    assert [r.a for r in got] == [-3.5, 3.5, None, None, None, None]
    assert [r.m for r in got] == [-110, 152, None, -111, 111, None]
    assert [r.t for r in got] == ["2018-12-06 00:03:39.000000", "2021-10-31 09:53:07.000000", None,
                                  "2018-10-26 16:17:58.322941", None, None]


def test_lines_feed_absent_gives_empty_table(spark, scratch):
    from gridstar.sources import feeds

    df = feeds.scan_lines(spark, [f"{scratch}/nothing.parquet", f"{scratch}/also_missing.parquet"])
    assert df.count() == 0
    assert "provider" in df.columns


def test_corrupt_lines_feed_fails(spark, scratch):
    from gridstar.sources import feeds

    bad = f"{scratch}/game_lines.parquet"
    with open(bad, "wb") as fh:
        fh.write(b"not a parquet file")  # made-up corrupt landing for the test
    with pytest.raises(Exception):
        feeds.scan_lines(spark, [bad]).count()
