"""How players' teams and published tables change over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar.operators.common import pick_per_key

SAME_NUMBER = 1e-9  # relative difference up to which two numbers count as equal


def player_team_history(resolved: DataFrame) -> DataFrame:
    """The periods each player spent with one team, from id-filled stat lines.

    A week counts as its last landed line says, so late lines fall into their
    own week.  A period lasts from its first week (``season * 100 + week``) until
    the player's next period; the latest has no end.  Weeks without lines don't end one.
    The windows run over one row per player and week, however many lines a
    player sends.
    """
    rows = resolved.select("player_id", "season", "week", "src_seq", "game_src_seq", "player_name", "position", "team")
    weeks = pick_per_key(rows, ["player_id", "season", "week"], ["src_seq", "game_src_seq"])
    weeks = weeks.withColumn("at", (F.col("season") * 100 + F.col("week")).cast("int"))
    in_order = Window.partitionBy("player_id").orderBy("at")
    moved = weeks.withColumn("moved", ~F.col("team").eqNullSafe(F.lag("team").over(in_order)) | F.lag("at").over(in_order).isNull())
    periods = moved.withColumn("period", F.count_if("moved").over(in_order)).groupBy("player_id", "period").agg(
        F.min("at").alias("valid_from"), F.max_by(F.struct("player_name", "position", "team"), "at").alias("last")
    )
    return periods.select(
        "player_id",
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy("player_id").orderBy("valid_from")).alias("valid_to"),
        F.coalesce("last.player_name", F.lit("Unknown")).alias("player_name"),
        F.col("last.position").alias("primary_position"),
        F.col("last.team").alias("last_team"),
    )


def _differs(field: T.StructField) -> Column:
    old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        apart = F.abs(old - new) > SAME_NUMBER * F.greatest(F.abs(old), F.abs(new))
        return F.coalesce(apart, old.isNull() != new.isNull())
    return ~old.eqNullSafe(new)


def table_changes(published: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows to insert, update or delete so that ``published`` becomes ``target``, named by ``change``.

    Both tables hold one row per ``key``, whose columns aren't null.  Deleted rows
    carry their published values, all others those of the target.  Numbers
    that differ by no more than rounding count as equal.
    """
    others = [f for f in target.schema.fields if f.name not in key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, F.struct(*[F.col(f.name) for f in others]).alias(name))

    differs = F.greatest(*[_differs(f) for f in others], F.lit(False))
    change = F.when(F.col("old").isNull(), F.lit("insert")).when(F.col("new").isNull(), F.lit("delete")).when(differs, F.lit("update"))
    both = side(published, "old").join(side(target, "new"), list(key), "full").withColumn("change", change)
    return both.where("change is not null").withColumn("row", F.coalesce("new", "old")).select(
        "change", *[F.col(c) if c in key else F.col(f"row.{c}") for c in target.columns]
    )


def apply_changes(published: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """``published`` after the changes that :func:`table_changes` found."""
    untouched = published.join(changes.select(*key), list(key), "left_anti").select(*published.columns)
    return untouched.unionByName(changes.where("change <> 'delete'").drop("change"))
