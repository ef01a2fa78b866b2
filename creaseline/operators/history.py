"""Estimates as of many points in time, from one count of the log.

Each ball is counted once, under the first step (a run date or a year) that
knows it. Running sums per pair then give the counts as of every step, so the
number of steps adds rows to small tables, not passes over the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.outcomes import RUN_VALUES
from creaseline.operators import backoff as bo
from creaseline.operators.matchups import COUNT_COLUMNS, PAIR, counts_to_probs


def first_step(steps: list, known: Column) -> Column:
    """The first of ``steps`` for which ``known(step)`` holds; null without one."""
    return F.array_min(F.filter(F.array(*[F.lit(s) for s in steps]), known))


def counts_as_of(counts: DataFrame, step: str, steps: list) -> DataFrame:
    """Pair counts as of every step, from the first that knows a ball of the pair on.

    ``counts`` holds what each step adds per pair. A pair's window has at most
    one row per step.
    """
    by_pair = Window.partitionBy(*PAIR).orderBy(step)
    running = by_pair.rowsBetween(Window.unboundedPreceding, 0)
    until = F.lead(step).over(by_pair)
    held = counts.where(F.col(step).isNotNull()).select(
        *PAIR, F.col(step).alias("_from"), until.alias("_until"), *[F.sum(c).over(running).alias(c) for c in COUNT_COLUMNS])
    lasting = F.filter(F.array(*[F.lit(s) for s in steps]),
                       lambda s: (s >= F.col("_from")) & (F.col("_until").isNull() | (s < F.col("_until"))))
    return held.select(F.explode(lasting).alias(step), *PAIR, *COUNT_COLUMNS)


def estimates_as_of(counts: DataFrame, labels: DataFrame, step: str) -> tuple[DataFrame, DataFrame]:
    """Direct estimates of every step, and the cluster grid that each step's estimates give."""
    probs = counts_to_probs(counts, [step] + PAIR)
    return probs, bo.cluster_grid(probs, labels, [step])


def backtest(per_year: DataFrame, labels: DataFrame, years: list[int]) -> DataFrame:
    """Errors per (year, target, source) of predictions made from earlier years only.

    ``per_year`` holds the pair counts of each year. All balls of a pair in a
    year share one prediction, so sums of errors follow from the counts.
    """
    later = first_step(years, lambda y: y > F.col("year"))
    known = counts_as_of(per_year.withColumn("as_of", later), "as_of", years).withColumnRenamed("as_of", "year")
    probs, grid = estimates_as_of(known, labels, "year")
    direct = per_year.select("year", *PAIR).join(probs, ["year", *PAIR], "left")
    resolved = bo.seen_pairs_backoff(direct, labels, grid, ["year"]).drop("balls")
    balls = per_year.join(resolved, ["year", *PAIR])

    runs, scored, squares = F.lit(0.0), F.lit(0), F.lit(0.0)
    for r in RUN_VALUES:
        runs = runs + F.lit(float(r)) * F.col(f"p{r}")
        scored = scored + r * F.col(f"n{r}")
    for r in RUN_VALUES:
        squares = squares + F.col(f"n{r}") * (runs - r) * (runs - r)
    p, out = F.col("p_wicket"), F.col("wickets")
    targets = F.array(
        F.struct(F.lit("wicket").alias("target"), F.col("wicket_source").alias("source"), (p * F.col("balls")).alias("predicted"),
                 out.alias("actual"), (out * (1 - p) * (1 - p) + (F.col("balls") - out) * p * p).alias("squares")),
        F.struct(F.lit("runs").alias("target"), F.col("runs_source").alias("source"), (runs * F.col("balls")).alias("predicted"),
                 scored.cast("bigint").alias("actual"), squares.alias("squares")))
    return (balls.select("year", "balls", F.explode(targets).alias("t")).groupBy("year", "t.target", "t.source")
            .agg(F.sum("balls").alias("balls"), F.sum("t.predicted").alias("predicted"), F.sum("t.actual").alias("actual"),
                 (F.sum("t.squares") / F.sum("balls")).alias("mse")))
