"""Learned models: the chance of a prop going over, and next-game yardage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstar.functions.columns import implied_probability

# Market and the rolling-form column that tracks the same output.
MARKET_FORM = {
    "player_pass_yds": "form_passing_yards",
    "player_rush_yds": "form_rushing_yards",
    "player_rec_yds": "form_receiving_yards",
    "player_receptions": "form_receiving_yards",
}

# Position and the measure its yardage projection targets.
POSITION_TARGET = {
    "QB": "passing_yards_avg",
    "RB": "rushing_yards_avg",
    "WR": "receiving_yards_avg",
    "TE": "receiving_yards_avg",
}


def _pick(mapping: dict[str, str], by: str):
    expr = None
    for k, c in mapping.items():
        expr = (F.when(F.col(by) == k, F.col(c)) if expr is None else expr.when(F.col(by) == k, F.col(c)))
    return expr


def prop_features(labelled: DataFrame) -> DataFrame:
    """Numeric features of a prop row: the line, implied prices, and the player's form against the line."""
    form = _pick(MARKET_FORM, "market")
    return labelled.withColumns(
        {
            "form": form,
            "has_form": form.isNotNull().cast("double"),
            "p_over_price": F.coalesce(implied_probability("over_odds"), F.lit(0.5)),
            "p_under_price": F.coalesce(implied_probability("under_odds"), F.lit(0.5)),
            "gap": F.coalesce(form - F.col("line_value"), F.lit(0.0)),
            "rel_gap": F.coalesce((form - F.col("line_value")) / (F.abs(F.col("line_value")) + 1), F.lit(0.0)),
            "priors": F.coalesce(F.col("prior_rows"), F.lit(0)).cast("double"),
            "line": F.col("line_value").cast("double"),
        }
    )


def prop_over_model(
    labelled: DataFrame, train_seasons: Sequence[int], predict_seasons: Sequence[int], reg: float = 0.05
) -> DataFrame:
    """Logistic regression of over (1) versus under (0) on line, prices and form.

    ``labelled`` holds props-versus-results rows without pushes, joined to
    the rolling form of the matched fact row.  Training and scoring run as
    Spark ML stages, distributed over the rows.  The feature table is
    checkpointed first, so the optimizer's passes read materialised rows
    instead of recomputing the joins behind them.
    """
    rows = prop_features(labelled).withColumn("label", (F.col("result") == "over").cast("double")).checkpoint()
    indexer = StringIndexer(inputCol="market", outputCol="market_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["market_ix"], outputCols=["market_vec"], handleInvalid="keep")
    nums = VectorAssembler(
        inputCols=["line", "p_over_price", "p_under_price", "gap", "rel_gap", "has_form", "priors"],
        outputCol="nums",
    )
    scaler = StandardScaler(inputCol="nums", outputCol="nums_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["nums_scaled", "market_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0)
    model = Pipeline(stages=[indexer, onehot, nums, scaler, features, lr]).fit(
        rows.where(F.col("season").isin(list(train_seasons)))
    )
    scored = model.transform(rows.where(F.col("season").isin(list(predict_seasons))))
    return scored.select(
        "game_id", "book", "market", "player_name", "line_value", "player_id",
        vector_to_array("probability")[1].alias("p_over"),
    )


def yardage_history(fact: DataFrame) -> DataFrame:
    """Rows of positions with a yardage target, with features from all of the player's earlier rows and no later ones."""
    order = ["season", "week", "game_id", "time_slot", "team_abbr", "opponent_abbr", "position"]
    rows = fact.withColumn("target", _pick(POSITION_TARGET, "position"))
    by_player = Window.partitionBy("player_id").orderBy(*order)
    last4 = by_player.rowsBetween(-4, -1)
    last8 = by_player.rowsBetween(-8, -1)
    before = by_player.rowsBetween(Window.unboundedPreceding, -1)
    prev = by_player.rowsBetween(-1, -1)
    form = {}
    for m in ("passing_yards_avg", "rushing_yards_avg", "receiving_yards_avg"):
        form[m] = F.avg(m).over(last4)
    form_target = None
    for pos, m in POSITION_TARGET.items():
        form_target = (
            F.when(F.col("position") == pos, form[m]) if form_target is None
            else form_target.when(F.col("position") == pos, form[m])
        )

    def same_target(w):
        out = None
        for pos, m in POSITION_TARGET.items():
            e = F.avg(m).over(w)
            out = F.when(F.col("position") == pos, e) if out is None else out.when(F.col("position") == pos, e)
        return out

    def prev_target():
        out = None
        for pos, m in POSITION_TARGET.items():
            e = F.max(m).over(prev)
            out = F.when(F.col("position") == pos, e) if out is None else out.when(F.col("position") == pos, e)
        return out

    return rows.withColumns(
        {
            "prior_rows": F.count(F.lit(1)).over(last4),
            "prior_all": F.count(F.lit(1)).over(before),
            "form_target": form_target,
            "form8": same_target(last8),
            "career": same_target(before),
            "previous": prev_target(),
        }
    ).where(F.col("position").isin(list(POSITION_TARGET)))


def player_yards_projection(
    fact: DataFrame, train_until: int = 2024, predict_seasons: Sequence[int] = (2025, 2026)
) -> tuple[DataFrame, DataFrame]:
    """Linear model of next-game yardage from form, longer averages, slot and position.

    Returns the projections of the predicted seasons and the evaluation rows
    (target, projection and the form baseline) for quality checks.
    """
    hist = yardage_history(fact).where((F.col("prior_rows") >= 1) & F.col("target").isNotNull())
    filled = hist.withColumns(
        {
            "f_form": F.coalesce("form_target", F.lit(0.0)),
            "f_form8": F.coalesce("form8", "form_target", F.lit(0.0)),
            "f_career": F.coalesce("career", "form_target", F.lit(0.0)),
            "f_prev": F.coalesce("previous", "form_target", F.lit(0.0)),
            "f_has_form": F.col("form_target").isNotNull().cast("double"),
            "f_log_priors": F.log1p(F.col("prior_all").cast("double")),
        }
    ).checkpoint()
    slot = StringIndexer(inputCol="time_slot", outputCol="slot_ix", handleInvalid="keep")
    pos = StringIndexer(inputCol="position", outputCol="pos_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["slot_ix", "pos_ix"], outputCols=["slot_vec", "pos_vec"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["f_form", "f_form8", "f_career", "f_prev", "f_has_form", "f_log_priors", "slot_vec", "pos_vec"],
        outputCol="features",
    )
    reg = LinearRegression(featuresCol="features", labelCol="target", regParam=0.1, elasticNetParam=0.0)
    model = Pipeline(stages=[slot, pos, onehot, assemble, reg]).fit(filled.where(F.col("season") <= train_until))
    scored = model.transform(filled.where(F.col("season").isin(list(predict_seasons))))
    out = scored.select(
        "game_id", "season", "week", "team_abbr", "opponent_abbr", "time_slot", "player_id", "position",
        F.col("prediction").alias("projected_yards"),
    )
    evaluation = scored.select("target", F.col("prediction").alias("projected_yards"), "form_target")
    return out, evaluation
