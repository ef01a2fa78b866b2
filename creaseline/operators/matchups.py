"""Per-(batter, bowler) outcome counts and the estimates derived from them.

The pair aggregate is a hash aggregate with a map-side partial step, so a hot
pair or a bowler who bowls a large share of all balls costs one partial row per
map task, not one task holding all its balls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.numeric import cumulative, sampled_runs, uniform_from_key
from creaseline.functions.outcomes import RUN_VALUES, prob_cols

PAIR = ["batter", "bowler"]
COUNT_COLUMNS = [f"n{r}" for r in RUN_VALUES] + ["wickets", "balls"]
PROB_COLUMNS = prob_cols() + ["p_wicket"]

# Back-off thresholds: direct runs are trusted above 6 balls, the direct wicket
# rate above 4 balls.
RUNS_MIN_BALLS = 6
WICKET_MIN_BALLS = 4


def one_hot_runs(balls: DataFrame) -> DataFrame:
    """Add r0..r6: 1 where the ball's runs equal R, else 0 (the outcome vector)."""
    return balls.select("*", *[(F.col("runs") == r).cast("int").alias(f"r{r}") for r in RUN_VALUES])


def outcome_counts(balls: DataFrame, keys: list[str] = PAIR) -> DataFrame:
    """n0..n6, wickets and balls per key. A wicket ball also counts in its runs bucket."""
    aggs = ([F.count_if(F.col("runs") == r).alias(f"n{r}") for r in RUN_VALUES]
            + [F.count_if(F.col("is_wicket")).alias("wickets"), F.count(F.lit(1)).alias("balls")])
    return balls.groupBy(*keys).agg(*aggs)


def counts_to_probs(counts: DataFrame, keys: list[str] = PAIR, keep_counts: bool = False) -> DataFrame:
    """Shares of each run value and of wickets, unrounded, with the ball count."""
    probs = ([(F.col(f"n{r}") / F.col("balls")).alias(f"p{r}") for r in RUN_VALUES]
             + [(F.col("wickets") / F.col("balls")).alias("p_wicket")])
    counts_cols = [F.col(c) for c in COUNT_COLUMNS] if keep_counts else [F.col("balls")]
    if keep_counts:
        return counts.select(*keys, *counts_cols, *probs)
    return counts.select(*keys, *probs, *counts_cols)


def matchup_probs(balls: DataFrame, keys: list[str] = PAIR) -> DataFrame:
    """Direct estimate: outcome shares per pair (or per any key list)."""
    return counts_to_probs(outcome_counts(balls, keys), keys)


def flag_support(probs: DataFrame) -> DataFrame:
    """Whether each direct estimate has enough balls for runs and for wickets."""
    return probs.select(*PAIR, "balls",
                        (F.col("balls") > RUNS_MIN_BALLS).alias("runs_ok"),
                        (F.col("balls") > WICKET_MIN_BALLS).alias("wicket_ok"))


def support_histogram(probs: DataFrame) -> DataFrame:
    """Pairs and balls on each side of the two back-off thresholds."""
    bucket = (F.when(F.col("balls") <= WICKET_MIN_BALLS, F.lit(f"1-{WICKET_MIN_BALLS}"))
              .when(F.col("balls") <= RUNS_MIN_BALLS, F.lit(f"{WICKET_MIN_BALLS + 1}-{RUNS_MIN_BALLS}"))
              .otherwise(F.lit(f"{RUNS_MIN_BALLS + 1}+")))
    return (probs.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("balls").alias("balls")))


def run_cdf(probs: DataFrame) -> DataFrame:
    """c0..c6: prefix sums of p0..p6, added left to right."""
    cdf = cumulative([F.col(c) for c in prob_cols()])
    return probs.select(*PAIR, *[c.alias(f"c{r}") for r, c in zip(RUN_VALUES, cdf)])


def sample_outcome(balls: DataFrame, cdf: DataFrame, seed: int = 0) -> DataFrame:
    """One reproducible run draw per ball from its pair's CDF.

    The uniform number comes from the ball's key and the seed, so the draw does
    not depend on partitioning or retries.
    """
    u = uniform_from_key(seed, F.col("match_id"), F.col("line_no"))
    joined = balls.select("match_id", "line_no", *PAIR).join(cdf, PAIR, "left")
    cols = [F.col(f"c{r}") for r in RUN_VALUES]
    return (joined.withColumn("u", u)
            .select("match_id", "line_no", *PAIR, "u", sampled_runs(cols, F.col("u")).alias("sampled_runs")))


def expected_vs_actual(balls: DataFrame, probs: DataFrame) -> DataFrame:
    """Per innings, runs the direct estimates expect against runs scored."""
    expected = None
    for r in RUN_VALUES:
        term = F.lit(float(r)) * F.col(f"p{r}")
        expected = term if expected is None else expected + term
    per_ball = (balls.select("match_id", "innings", "runs", *PAIR)
                .join(probs.select(*PAIR, expected.alias("expected")), PAIR, "left"))
    return (per_ball.groupBy("match_id", "innings")
            .agg(F.count(F.lit(1)).alias("balls"), F.sum("expected").alias("expected_runs"),
                 F.sum("runs").cast("bigint").alias("actual_runs"))
            .withColumn("difference", F.col("actual_runs") - F.col("expected_runs")))


def player_features(balls: DataFrame) -> DataFrame:
    """Batting average and strike rate; bowling economy and balls per wicket.

    Every name seen as batter or bowler gets both a ``bat`` and a ``bowl`` row;
    a role without balls sits at (0, 0), as does any division by zero. Each ball
    is emitted under both roles (plus a zero row for the other role of each
    name), so one partially-combined aggregate yields every row without a join.
    """
    w = F.col("is_wicket").cast("int")
    r = F.col("runs")
    rows = F.explode(F.array(
        F.struct(F.lit("bat").alias("role"), F.col("batter").alias("player"), r.alias("r"), w.alias("w"), F.lit(1).alias("n")),
        F.struct(F.lit("bowl").alias("role"), F.col("bowler").alias("player"), r.alias("r"), w.alias("w"), F.lit(1).alias("n")),
        F.struct(F.lit("bat").alias("role"), F.col("bowler").alias("player"), F.lit(0).alias("r"), F.lit(0).alias("w"), F.lit(0).alias("n")),
        F.struct(F.lit("bowl").alias("role"), F.col("batter").alias("player"), F.lit(0).alias("r"), F.lit(0).alias("w"), F.lit(0).alias("n"))))
    totals = (balls.select(rows.alias("x")).select("x.*")
              .groupBy("role", "player")
              .agg(F.sum("r").cast("double").alias("r"), F.sum("w").cast("double").alias("w"),
                   F.sum("n").cast("double").alias("n")))
    bat = F.col("role") == "bat"

    def safe(num, den):
        return F.coalesce(F.try_divide(num, F.nullif(den, F.lit(0.0))), F.lit(0.0))

    f1 = F.when(bat, safe(F.col("r"), F.col("w"))).otherwise(safe(F.lit(6.0) * F.col("r"), F.col("n")))
    f2 = F.when(bat, safe(F.lit(100.0) * F.col("r"), F.col("n"))).otherwise(safe(F.col("n"), F.col("w")))
    return totals.select("role", "player", f1.alias("f1"), f2.alias("f2"))
