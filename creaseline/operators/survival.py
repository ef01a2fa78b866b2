"""Survival of a batter through an innings and the predicted dismissal ball."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATTER_INNINGS = ["match_id", "innings", "batter"]
PAIR = ["batter", "bowler"]


def survival_curve(balls: DataFrame, pair_wicket: DataFrame, default_p: float | None = None) -> DataFrame:
    """Running product of ``1 - p_wicket`` over each batter's balls of an innings.

    ``pair_wicket`` holds (batter, bowler, p_wicket); it is an aggregate over
    pairs, joined by pair (AQE splits a skewed pair partition). ``default_p``
    stands in for pairs without an estimate.
    """
    p = F.col("p_wicket") if default_p is None else F.coalesce(F.col("p_wicket"), F.lit(float(default_p)))
    joined = (balls.join(pair_wicket.select(*PAIR, "p_wicket"), PAIR, "left")
              .withColumn("p_wicket", p))
    order = Window.partitionBy(*BATTER_INNINGS).orderBy("line_no")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("*", F.product(F.lit(1.0) - F.col("p_wicket")).over(running).alias("survival"),
                         F.row_number().over(order).alias("position"))


def predict_dismissal(curve: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per batter innings: balls faced, first ball with survival below ``threshold``,
    that ball's line, the survival after the last ball and whether the batter was out."""
    below = F.col("survival") < F.lit(threshold)
    first_below = F.min(F.when(below, F.struct("position", "line_no")))
    out = F.col("is_wicket") & (F.col("player_out") == F.col("batter"))
    return (curve.groupBy(*BATTER_INNINGS)
            .agg(F.count(F.lit(1)).alias("balls_faced"),
                 first_below["position"].alias("predicted_ball"),
                 first_below["line_no"].alias("predicted_line"),
                 F.max_by("survival", "position").alias("final_survival"),
                 F.coalesce(F.max(out), F.lit(False)).alias("actually_out")))
