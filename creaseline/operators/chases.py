"""The chance that a chase succeeds, from the state before each ball.

A logistic model learns from how earlier chases in the same state ended. The
states are few (balls and wickets left, runs needed), so the log is first summed
up to one weighted row per state and result, and the fits don't grow with it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.operators.ids import dense_ids
from creaseline.operators.matches import MAX_BALLS, MAX_WICKETS, match_results
from creaseline.session import cut_lineage

STATE = ["balls_left", "wickets_left", "runs_needed"]
# The spread of the runs still to come grows with the root of the balls left.
FEATURES = {"time": "sqrt(balls_left)", "wickets": "cast(wickets_left as double)", "demand": "runs_needed / sqrt(balls_left)"}
FOLDS = 5


def chase_states(chase: DataFrame) -> DataFrame:
    """The state before each ball of :func:`matches.chase_cutoff`, and whether the chase was won (a tie is not)."""
    won = match_results(chase).select("match_id", (F.col("winner") == 2).alias("won"))
    return chase.join(won, "match_id").select(
        "match_id", "line_no", (F.lit(MAX_BALLS + 1) - F.col("ball_no")).alias("balls_left"),
        (F.lit(MAX_WICKETS) - F.col("wickets_before")).alias("wickets_left"),
        (F.col("target") + 1 - F.col("runs_before")).alias("runs_needed"), "won")


def fit_win_model(counted: DataFrame) -> PipelineModel:
    """A model from states, ``won`` and ``balls`` (how often the state was met); it rates any table of states."""
    features = ", ".join(f"{sql} AS {name}" for name, sql in FEATURES.items())
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="label", weightCol="balls", probabilityCol="win_chances", family="binomial"),
    ]).fit(counted.withColumn("label", F.col("won").cast("double")))


def _chance(model: PipelineModel) -> Column:
    fitted = model.stages[-1]
    margin = F.lit(float(fitted.intercept))
    for weight, sql in zip(fitted.coefficients, FEATURES.values()):
        margin = margin + F.lit(float(weight)) * F.expr(sql)
    return 1 / (1 + F.exp(-margin))


def win_chances(states: DataFrame, folds: int = FOLDS) -> tuple[DataFrame, PipelineModel | None]:
    """Every state with ``win_chance``, and a model of all chases for matches still being played.

    Matches are dealt to folds in turn, and each fold is rated by a model of the
    others, so no match is rated by what it taught. A single match has no other
    to learn from: its chances are null. Without any chase there is no model.
    """
    states = cut_lineage(states)
    dealt = dense_ids(states, "match_id", "place").select("match_id", (F.col("place") % folds).cast("int").alias("fold"))
    states = states.join(dealt, "match_id")
    counted = cut_lineage(states.groupBy("fold", *STATE, "won").agg(F.count(F.lit(1)).cast("double").alias("balls")))
    present = sorted(r.fold for r in counted.select("fold").distinct().collect())
    if not present:
        return states.withColumn("win_chance", F.lit(None).cast("double")).drop("fold"), None
    rated = present if len(present) > 1 else []
    with ThreadPoolExecutor(max_workers=4) as pool:
        everything = pool.submit(fit_win_model, counted)
        models = list(pool.map(lambda fold: fit_win_model(counted.where(F.col("fold") != fold)), rated))
    chance = F.lit(None).cast("double")
    for fold, model in zip(rated, models):
        chance = F.when(F.col("fold") == fold, _chance(model)).otherwise(chance)
    return states.withColumn("win_chance", chance).drop("fold"), everything.result()
