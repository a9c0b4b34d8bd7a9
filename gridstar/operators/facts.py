"""Player fact: per-game, per-slot averages of a player's stat lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar.operators.common import align, deal
from gridstar.schemas import AVERAGED, FACT, FACT_KEY, GROUP_KEY

EN_DASH = "–"
LINES_TOGETHER = 200_000  # stat lines averaged by one task, about: some 250 MB of its memory


def season_range(seasons: Sequence[int]) -> str:
    """Smallest and largest chosen season joined by an en dash, e.g. ``2016–2026``."""
    return f"{min(seasons)}{EN_DASH}{max(seasons)}"


def player_slot_averages(resolved: DataFrame, measures: Sequence[str] = AVERAGED) -> DataFrame:
    """Average each player's lines per game, slot and spelling.

    Rows with a null in any of the nine group columns drop.  Averages skip
    nulls (NaN is null by then).  ``lines`` counts the rows in each group.
    Few lines share a group, so they are dealt by game and player before
    anything is summed: no task holds sums for all lines of a large file, and
    all spellings of a player in a game meet without another shuffle.
    """
    keyed = deal(resolved.na.drop(subset=GROUP_KEY), [c for c in GROUP_KEY if c != "player_name"], LINES_TOGETHER)
    return keyed.groupBy(*GROUP_KEY).agg(
        *[F.avg(m).alias(f"{m}_avg") for m in measures], F.count(F.lit(1)).alias("lines")
    )


def one_spelling_per_key(averages: DataFrame) -> DataFrame:
    """Per table key keep the group with the greatest ``player_name`` (names are unique within a key)."""
    renamed = averages.withColumnsRenamed({"team": "team_abbr", "opponent": "opponent_abbr"})
    others = [c for c in renamed.columns if c not in FACT_KEY and c != "player_name"]
    best = renamed.groupBy(*FACT_KEY).agg(
        F.max(F.struct(F.col("player_name"), *[F.col(c) for c in others])).alias("_best")
    )
    return best.select(*FACT_KEY, "_best.player_name", *[F.col(f"_best.{c}").alias(c) for c in others])


def build_player_fact(
    resolved: DataFrame, seasons: Sequence[int], current_roster_only: bool = False
) -> DataFrame:
    """Fact rows from id-filled, slotted stat lines, in the stored column order."""
    fact = one_spelling_per_key(player_slot_averages(resolved)).withColumns(
        {
            "def_interceptions_avg": F.when(F.col("position") == "DEF", F.col("interceptions_avg")),
            "games_played": F.lit(1).cast("int"),
            "season_range": F.lit(season_range(seasons)),
            "current_roster_only": F.lit(current_roster_only),
        }
    )
    return align(fact, FACT)


def audit_fact(resolved: DataFrame, counted: DataFrame) -> DataFrame:
    """One row of counts: those in the one-row ``counted``, then ids by tier, groups lost and fact rows."""
    tiers = ["own", "roster", "legacy"]
    groups = resolved.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("tier") == t).alias(f"ids_{t}") for t in tiers]
    )
    groups = groups.withColumn("complete", F.greatest(*[F.col(c).isNull().cast("int") for c in GROUP_KEY]) == 0)
    key = [c.removesuffix("_abbr") for c in FACT_KEY]
    rows = groups.groupBy(*key, "complete").agg(
        F.count(F.lit(1)).alias("names"), *[F.sum(c).alias(c) for c in ("lines", *(f"ids_{t}" for t in tiers))]
    )
    complete = F.col("complete")
    totals = rows.agg(
        *[F.sum(f"ids_{t}").alias(f"ids_{t}") for t in tiers],
        F.sum(F.when(~complete, F.col("lines"))).alias("null_key_rows"),
        F.sum(F.when(complete, F.col("names"))).alias("groups"),
        F.count_if(complete).alias("fact_rows"),
        F.sum(F.when(complete, F.col("names") - 1)).alias("name_collisions"),
        F.count_if(complete & F.col("player_id").isNull()).alias("null_player_ids"),
        F.count_distinct(F.when(complete, F.col("season"))).alias("seasons"),
        F.count_distinct(F.when(complete, F.col("team"))).alias("teams"),
    )
    both = counted.unionByName(totals, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in both.columns])


def downcast_floats(df: DataFrame) -> DataFrame:
    """Every DOUBLE column narrowed to FLOAT (nearest single-precision value); others unchanged."""
    return df.select(
        *[
            F.col(f.name).cast("float").alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
