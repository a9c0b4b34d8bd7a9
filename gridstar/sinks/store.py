"""Stored tables as plain Parquet datasets, written and pruned by Spark's own partitioning.

A load only ever appends.  Its rows lie under ``season=<year>/load=<number>``,
and a season consists of the rows of its newest load, so nothing stored is
rewritten or deleted.  Columns that an older version did not write read as
null.  A single writer for each table is assumed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstar.operators.common import align


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    On a local master with no folder configured, a temporary folder is
    created and registered as the checkpoint folder; on a cluster the setting
    is required.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="gridstar-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/gridstar/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Cuts the lineage: a lost executor never repeats the work behind it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StoredTable:
    """One stored table; ``part`` names the column that loads replace by, or is null if they replace the whole table."""

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType, part: str | None = "season"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.part = part
        # A row that is ``blank`` only says that a load replaced its season, perhaps with nothing.
        self.stored = T.StructType([*schema.fields, T.StructField("blank", T.BooleanType()), T.StructField("load", T.LongType())])

    def newest_loads(self) -> dict[int | None, int]:
        """The number of each season's newest load, from the folder names; a table never written has none."""
        try:
            files = self.spark.read.schema(self.stored).parquet(self.base)
        except AnalysisException as err:
            if (err.getCondition() or "") == "PATH_NOT_FOUND" or "does not exist" in str(err):
                return {}
            raise
        part = F.col(self.part) if self.part else F.lit(None).cast("int")
        return {r["part"]: r["load"] for r in files.groupBy(part.alias("part")).agg(F.max("load").alias("load")).collect()}

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """The table's rows, optionally of some seasons only; other seasons' files aren't opened."""
        newest = {p: n for p, n in self.newest_loads().items() if parts is None or p in parts}
        if not newest:
            return self.spark.createDataFrame([], self.schema)

        def current(part: int | None, load: int) -> Column:
            return (F.col("load") == load) & (F.col(self.part).eqNullSafe(F.lit(part)) if self.part else F.lit(True))

        files = self.spark.read.schema(self.stored).parquet(self.base)
        rows = files.where(reduce(Column.__or__, [current(*x) for x in newest.items()])).where("blank is null")
        return rows.select(*self.schema.names)

    def _append(self, rows: DataFrame, load: Column, replaced: Sequence[int | None] = ()) -> None:
        rows = align(rows, self.schema).withColumns({"blank": F.lit(None).cast("boolean"), "load": load})
        if replaced:
            blank = self.spark.createDataFrame([(p,) for p in replaced], f"{self.part or 'part'} int").withColumns({"blank": F.lit(True), "load": load})
            rows = rows.unionByName(align(blank, self.stored))
        folders = [self.part, "load"] if self.part else ["load"]
        # Rebalancing gives a small season one file and splits a large one.
        rows.hint("rebalance", *[F.col(c) for c in folders]).write.mode("append").partitionBy(*folders).parquet(self.base)

    def create(self) -> None:
        """Write the table without rows if there is none yet."""
        if not self.newest_loads():
            self._append(self.spark.createDataFrame([], self.schema), F.lit(0), [None])

    def replace_parts(self, rows: DataFrame, parts: Sequence[int]) -> None:
        """Let ``rows`` take the place of the given seasons; a season without rows is empty from then on."""
        number = max(self.newest_loads().values(), default=-1) + 1
        self._append(rows.where(F.col(self.part).isin(list(parts))), F.lit(number), list(parts))

    def overwrite(self, rows: DataFrame) -> None:
        """Let ``rows`` take the place of the whole table."""
        newest = self.newest_loads()
        self._append(rows, F.lit(max(newest.values(), default=-1) + 1), list(newest) or [None])

    def insert(self, rows: DataFrame) -> None:
        """Add ``rows`` to what is stored."""
        newest = self.newest_loads()
        load = F.lit(max(newest.values(), default=0))
        for part, number in newest.items():
            if self.part:
                load = F.when(F.col(self.part).eqNullSafe(F.lit(part)), number).otherwise(load)
        self._append(rows, load.cast("bigint"))


def null_safe_anti(incoming: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Incoming rows whose key (nulls comparing equal) is not stored."""
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in key])
    cond = [incoming[c].eqNullSafe(s[f"_s_{c}"]) for c in key]
    return incoming.join(s, cond, "left_anti")
