"""Direct matchup estimates and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.operators import deliveries as dv
from creaseline.operators import matches as mt
from creaseline.operators import matchups as mu
from creaseline.plans.common import csv_and_reload, output_root, sub
from creaseline.plans.ingest import VALID_BALLS_SQL, ball_log

_PROBS = ", ".join(
    [f"count(*) FILTER (WHERE runs = {r}) / count(*) AS p{r}" for r in range(7)]
    + ["count(*) FILTER (WHERE is_wicket) / count(*) AS p_wicket", "count(*) AS balls"])

# Direct matchup probabilities in plain SQL (DuckDB dialect).
DIRECT_PROBS_CTE = VALID_BALLS_SQL + f""",
probs AS (SELECT batter, bowler, {_PROBS} FROM valid GROUP BY batter, bowler)
"""

DIRECT_MATCHUP_PROBS_SQL = "WITH " + DIRECT_PROBS_CTE + "SELECT * FROM probs"

MATCHUP_COUNTS_SQL = "WITH " + VALID_BALLS_SQL + "SELECT batter, bowler, " + ", ".join(
    [f"count(*) FILTER (WHERE runs = {r}) AS n{r}" for r in range(7)]
    + ["count(*) FILTER (WHERE is_wicket) AS wickets", "count(*) AS balls"]) + " FROM valid GROUP BY batter, bowler"

FLAG_SUPPORT_SQL = "WITH " + DIRECT_PROBS_CTE + \
    "SELECT batter, bowler, balls, balls > 6 AS runs_ok, balls > 4 AS wicket_ok FROM probs"

SUPPORT_HISTOGRAM_SQL = "WITH " + DIRECT_PROBS_CTE + """
SELECT CASE WHEN balls <= 4 THEN '1-4' WHEN balls <= 6 THEN '5-6' ELSE '7+' END AS bucket,
       count(*) AS pairs, sum(balls) AS balls FROM probs GROUP BY 1"""

RUN_CDF_SQL = "WITH " + DIRECT_PROBS_CTE + """
SELECT batter, bowler, p0 AS c0, p0 + p1 AS c1, p0 + p1 + p2 AS c2, p0 + p1 + p2 + p3 AS c3,
       p0 + p1 + p2 + p3 + p4 AS c4, p0 + p1 + p2 + p3 + p4 + p5 AS c5,
       p0 + p1 + p2 + p3 + p4 + p5 + p6 AS c6 FROM probs"""

SAMPLE_OUTCOME_SQL = "WITH " + DIRECT_PROBS_CTE + """,
cdf AS (SELECT batter, bowler, p0 AS c0, p0 + p1 AS c1, p0 + p1 + p2 AS c2, p0 + p1 + p2 + p3 AS c3,
       p0 + p1 + p2 + p3 + p4 AS c4, p0 + p1 + p2 + p3 + p4 + p5 AS c5,
       p0 + p1 + p2 + p3 + p4 + p5 + p6 AS c6 FROM probs),
d AS (SELECT v.match_id, v.line_no, v.batter, v.bowler,
             CAST(('0x' || substr(md5(concat_ws(':', '0', CAST(v.match_id AS VARCHAR), CAST(v.line_no AS VARCHAR))), 1, 8)) AS BIGINT) / 4294967296e0 AS u,
             c.* EXCLUDE (batter, bowler)
      FROM valid v LEFT JOIN cdf c USING (batter, bowler))
SELECT match_id, line_no, batter, bowler, u,
       CASE WHEN c6 > 0 THEN CAST((c0 <= u * c6)::INT + (c1 <= u * c6)::INT + (c2 <= u * c6)::INT
            + (c3 <= u * c6)::INT + (c4 <= u * c6)::INT + (c5 <= u * c6)::INT + (c6 <= u * c6)::INT AS INT) END
         AS sampled_runs
FROM d"""

EXPECTED_VS_ACTUAL_RUNS_SQL = "WITH " + DIRECT_PROBS_CTE + """,
e AS (SELECT v.match_id, v.innings, v.runs,
             0 * p.p0 + 1 * p.p1 + 2 * p.p2 + 3 * p.p3 + 4 * p.p4 + 5 * p.p5 + 6 * p.p6 AS expected
      FROM valid v JOIN probs p USING (batter, bowler))
SELECT match_id, innings, count(*) AS balls, sum(expected) AS expected_runs, sum(runs) AS actual_runs,
       sum(runs) - sum(expected) AS difference
FROM e GROUP BY match_id, innings"""

SEASON_CTE = """
season_of AS (
  SELECT match_id, arg_min(trim(over_ball), line_no) AS season FROM ball_log
  WHERE lower(trim(kind)) = 'info' AND trim(innings) = 'season' GROUP BY match_id)
"""

SEASON_MATCHUP_PROBS_SQL = "WITH " + VALID_BALLS_SQL + "," + SEASON_CTE + f"""
SELECT s.season, batter, bowler, {_PROBS}
FROM valid v LEFT JOIN season_of s USING (match_id) GROUP BY s.season, batter, bowler"""

PAIR_FORM_TREND_SQL = "WITH " + VALID_BALLS_SQL + "," + SEASON_CTE + """,
years AS (
  SELECT match_id, TRY_CAST(regexp_extract(season, '^[0-9]+') AS INT) AS season FROM season_of),
ps AS (
  SELECT batter, bowler, s.season, count(*) AS balls,
         count(*) FILTER (WHERE is_wicket) AS wickets
  FROM valid v JOIN years s USING (match_id)
  WHERE s.season IS NOT NULL GROUP BY ALL),
w AS (
  SELECT *, sum(balls) OVER r AS window_balls, sum(wickets) OVER r AS window_wickets
  FROM ps WINDOW r AS (PARTITION BY batter, bowler ORDER BY season RANGE BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT batter, bowler, season, balls, wickets, window_balls, window_wickets,
       window_wickets / window_balls AS rolling_wicket_rate
FROM w"""

VENUE_CTE = """
venue_of AS (
  SELECT match_id, arg_min(trim(over_ball), line_no) AS venue FROM ball_log
  WHERE lower(trim(kind)) = 'info' AND trim(innings) = 'venue' GROUP BY match_id)
"""

VENUE_MATCHUP_PROBS_SQL = "WITH " + VALID_BALLS_SQL + "," + VENUE_CTE + f"""
SELECT s.venue, batter, bowler, {_PROBS}
FROM valid v LEFT JOIN venue_of s USING (match_id) GROUP BY s.venue, batter, bowler"""

DERIVE_PLAYER_FEATURES_SQL = "WITH " + VALID_BALLS_SQL + """,
d AS (SELECT batter, bowler, runs, CASE WHEN is_wicket THEN 1 ELSE 0 END AS w FROM valid),
u AS (
  SELECT 'bat' AS role, batter AS player, runs, w, 1 AS n FROM d
  UNION ALL SELECT 'bowl', bowler, runs, w, 1 FROM d
  UNION ALL SELECT 'bat', bowler, 0, 0, 0 FROM d
  UNION ALL SELECT 'bowl', batter, 0, 0, 0 FROM d),
t AS (SELECT role, player, CAST(sum(runs) AS DOUBLE) AS r, CAST(sum(w) AS DOUBLE) AS w,
             CAST(sum(n) AS DOUBLE) AS n FROM u GROUP BY role, player)
SELECT role, player,
       coalesce(CASE role WHEN 'bat' THEN r / nullif(w, 0) ELSE 6 * r / nullif(n, 0) END, 0) AS f1,
       coalesce(CASE role WHEN 'bat' THEN 100 * r / nullif(n, 0) ELSE n / nullif(w, 0) END, 0) AS f2
FROM t"""


# Delivery columns the pair estimates read.
PAIR_FIELDS = ["batter", "bowler", "runs", "is_wicket"]
# ... and the per-innings operators.
INNINGS_FIELDS = ["innings", "batter", "bowler", "runs", "is_wicket", "dismissal_kind", "player_out"]


def valid(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid balls of the ball log with just ``columns`` (default: all)."""
    return dv.valid_balls(ball_log(spark, tables_dir), with_received=False, columns=columns)


def direct_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mu.matchup_probs(valid(spark, tables_dir, PAIR_FIELDS))


def matchup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n0..n6, wickets and balls per (batter, bowler)."""
    return mu.outcome_counts(valid(spark, tables_dir, PAIR_FIELDS))


def direct_matchup_probs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-pair outcome shares from the ball log, written as headerless CSV."""
    root = output_root(spark, "direct_matchup_probs", out_dir)
    return csv_and_reload(direct_probs(spark, tables_dir), sub(root, "matchup_probs"))


def flag_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which direct estimates are trusted for runs (> 6 balls) and wickets (> 4 balls)."""
    return mu.flag_support(direct_probs(spark, tables_dir))


def support_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs and balls per back-off bucket."""
    return mu.support_histogram(direct_probs(spark, tables_dir))


def run_cdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative run distribution per pair."""
    return mu.run_cdf(direct_probs(spark, tables_dir))


def sample_outcome(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """A reproducible run draw for every valid ball from its pair's CDF."""
    balls = valid(spark, tables_dir, PAIR_FIELDS)
    return mu.sample_outcome(balls, mu.run_cdf(mu.matchup_probs(balls)), seed)


def expected_vs_actual_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected runs from the direct estimates against actual runs, per innings."""
    balls = valid(spark, tables_dir, PAIR_FIELDS + ["innings"])
    return mu.expected_vs_actual(balls, mu.matchup_probs(balls))


def season_matchup_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct matchup probabilities per (season, batter, bowler)."""
    raw = ball_log(spark, tables_dir)
    balls = mt.with_season(dv.valid_balls(raw, False, PAIR_FIELDS), mt.match_info(raw))
    return mu.matchup_probs(balls, ["season", "batter", "bowler"])


def pair_form_trend(spark: SparkSession, tables_dir: str, seasons: int = 3) -> DataFrame:
    """Per (batter, bowler, season): balls and wickets, and the wicket rate over
    the last ``seasons`` seasons up to this one, to see a matchup's form change.

    A season is the year that its label begins with, so 2019 and 2019/20 are one;
    balls of matches without such a label are left out. The rolling window is a range frame over the season
    year per pair, applied to the per-season aggregate (a few rows per pair).
    """
    raw = ball_log(spark, tables_dir)
    season = mt.match_info(raw).select(
        "match_id", F.regexp_extract("season", "^[0-9]+", 0).try_cast("int").alias("season"))
    balls = dv.valid_balls(raw, False, PAIR_FIELDS).join(season.where(F.col("season").isNotNull()), "match_id")
    per_season = balls.groupBy("batter", "bowler", "season").agg(
        F.count(F.lit(1)).alias("balls"), F.count_if(F.col("is_wicket")).alias("wickets"))
    w = Window.partitionBy("batter", "bowler").orderBy("season").rangeBetween(-(seasons - 1), 0)
    return (per_season
            .withColumn("window_balls", F.sum("balls").over(w))
            .withColumn("window_wickets", F.sum("wickets").over(w))
            .withColumn("rolling_wicket_rate", F.col("window_wickets") / F.col("window_balls"))
            .select("batter", "bowler", "season", "balls", "wickets", "window_balls", "window_wickets",
                    "rolling_wicket_rate"))


def venue_matchup_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct matchup probabilities per (venue, batter, bowler), for venue-aware
    estimates; a match without a venue record forms its own (null) group."""
    raw = ball_log(spark, tables_dir)
    info = mt.match_info(raw).select("match_id", "venue")
    balls = dv.valid_balls(raw, False, PAIR_FIELDS).join(info, "match_id", "left")
    return mu.matchup_probs(balls, ["venue", "batter", "bowler"])


def derive_player_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batting average / strike rate and bowling economy / balls per wicket per player."""
    return mu.player_features(valid(spark, tables_dir, PAIR_FIELDS))


def approx_distinct_opponents(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct bowlers faced per batter (mergeable HLL sketches).

    The sketch keeps an exact coupon list for small counts, so small answers
    are exact; at lg_config_k = 14 the relative standard error is about 0.8%.
    """
    return (valid(spark, tables_dir, ["batter", "bowler"]).groupBy("batter")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("bowler", lg_config_k)).alias("opponents")))


def approx_distinct_pairs_per_season(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Balls (exact) and approximate distinct (batter, bowler) pairs per season."""
    raw = ball_log(spark, tables_dir)
    balls = mt.with_season(dv.valid_balls(raw, False, ["batter", "bowler"]), mt.match_info(raw))
    pair_key = F.xxhash64("batter", "bowler")
    return (balls.groupBy("season")
            .agg(F.count(F.lit(1)).alias("balls"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(pair_key, lg_config_k)).alias("pairs")))


def approx_innings_total_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of innings runs per (season, innings)."""
    raw = ball_log(spark, tables_dir)
    totals = mt.innings_totals(dv.valid_balls(raw, False, ["innings", "runs", "is_wicket"]))
    with_season = totals.join(mt.match_info(raw).select("match_id", "season"), "match_id", "left")
    q = F.percentile_approx("runs", [0.5, 0.9], accuracy)
    return (with_season.groupBy("season", "innings")
            .agg(F.count(F.lit(1)).alias("innings_count"), q.alias("_q"))
            .select("season", "innings", "innings_count",
                    F.col("_q")[0].cast("bigint").alias("q50"), F.col("_q")[1].cast("bigint").alias("q90")))
