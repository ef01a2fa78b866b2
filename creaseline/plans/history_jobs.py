"""How estimates moved as logs arrived, and how well earlier years predict later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import backoff as bo
from creaseline.operators import deliveries as dv
from creaseline.operators import history as hs
from creaseline.operators import matches as mt
from creaseline.operators import matchups as mu
from creaseline.plans.cluster_jobs import LABELS_CTE, clean_labels
from creaseline.plans.ingest import VALID_BALLS_SQL, ball_log
from creaseline.plans.matchup_jobs import PAIR_FIELDS, valid
from creaseline.session import cut_lineage

_PS = [f"p{r}" for r in range(7)] + ["p_wicket"]

# Backed-off pair estimates per step in plain SQL (DuckDB dialect). ``seen`` holds every
# ball once per step that knows it, ``asked`` the pairs wanted per step.
STEPS_CTE = """
probs AS (
  SELECT step, batter, bowler, """ + ", ".join(f"count(*) FILTER (WHERE runs = {r}) / count(*) AS p{r}" for r in range(7)) + """,
         count(*) FILTER (WHERE is_wicket) / count(*) AS p_wicket, count(*) AS balls
  FROM seen GROUP BY ALL),
bat AS (SELECT player AS batter, cluster AS bat_cluster FROM labels WHERE role = 'bat'),
bowl AS (SELECT player AS bowler, cluster AS bowl_cluster FROM labels WHERE role = 'bowl'),
obs AS (
  SELECT step, bat_cluster, bowl_cluster, """ + ", ".join(f"floor(avg({c}) * 1e4 + 0.5 + 1e-7) / 1e4 AS {c}" for c in _PS) + """
  FROM probs JOIN bat USING (batter) JOIN bowl USING (bowler) GROUP BY ALL),
per_bat AS (SELECT step, bat_cluster, """ + ", ".join(f"avg({c}) AS {c}" for c in _PS) + """ FROM obs GROUP BY ALL),
cells AS (
  SELECT b.step, b.bat_cluster, w.bowl_cluster, """ + ", ".join(f"coalesce(o.{c}, b.{c}) AS g_{c}" for c in _PS) + """
  FROM per_bat b CROSS JOIN (SELECT DISTINCT bowl_cluster FROM bowl) w LEFT JOIN obs o
       ON o.step = b.step AND o.bat_cluster = b.bat_cluster AND o.bowl_cluster = w.bowl_cluster),
found AS (
  SELECT a.step, a.batter, a.bowler, coalesce(p.balls, 0) AS balls, """ + ", ".join(f"p.{c}, g_{c}" for c in _PS) + """,
         CASE WHEN p.balls > 6 THEN 'direct' WHEN c.step IS NOT NULL THEN 'cluster' ELSE 'none' END AS runs_source,
         CASE WHEN p.balls > 4 THEN 'direct' WHEN c.step IS NOT NULL THEN 'cluster' ELSE 'none' END AS wicket_source
  FROM asked a LEFT JOIN probs p USING (step, batter, bowler)
       LEFT JOIN (SELECT batter, min(bat_cluster) AS bat_cluster FROM bat GROUP BY ALL) bl USING (batter)
       LEFT JOIN (SELECT bowler, min(bowl_cluster) AS bowl_cluster FROM bowl GROUP BY ALL) wl USING (bowler)
       LEFT JOIN cells c ON c.step = a.step AND c.bat_cluster = bl.bat_cluster AND c.bowl_cluster = wl.bowl_cluster),
estimates AS (
  SELECT step, batter, bowler, """ + ", ".join(
    f"CASE {s}_source WHEN 'direct' THEN {c} WHEN 'cluster' THEN g_{c} END AS {c}"
    for c in _PS for s in [("wicket" if c == "p_wicket" else "runs")]) + """, balls, runs_source, wicket_source
  FROM found)
"""

PAIR_ESTIMATE_HISTORY_SQL = "WITH " + VALID_BALLS_SQL + "," + LABELS_CTE + """,
steps AS (
  SELECT CAST(unnest(generate_series(date_trunc('year', min(received_at)) + INTERVAL 1 YEAR,
                                     date_trunc('year', max(received_at)) + INTERVAL 1 YEAR, INTERVAL 1 YEAR)) AS DATE) AS step
  FROM valid),
seen AS (SELECT * FROM valid JOIN steps ON received_at < step),
asked AS (SELECT DISTINCT step, batter, bowler FROM seen),
""" + STEPS_CTE + "SELECT step AS run_date, * EXCLUDE (step) FROM estimates"

BACKTEST_ESTIMATES_SQL = "WITH " + VALID_BALLS_SQL + "," + LABELS_CTE + r""",
dates AS (
  SELECT match_id, year(try_strptime(arg_min(trim(over_ball), line_no), '%Y/%m/%d')) AS year
  FROM ball_log WHERE lower(trim(kind)) = 'info' AND trim(innings) = 'date' GROUP BY match_id),
dated AS (SELECT * FROM valid JOIN dates USING (match_id) WHERE year IS NOT NULL),
seen AS (SELECT s.year AS step, d.* FROM dated d JOIN (SELECT DISTINCT year FROM dated) s ON d.year < s.year),
asked AS (SELECT DISTINCT year AS step, batter, bowler FROM dated),
""" + STEPS_CTE + """,
per_ball AS (
  SELECT d.year, d.runs, CAST(d.is_wicket AS INT) AS out, wicket_source, runs_source, p_wicket,
         p1 + 2 * p2 + 3 * p3 + 4 * p4 + 5 * p5 + 6 * p6 AS p_runs
  FROM dated d JOIN estimates e ON e.step = d.year AND e.batter = d.batter AND e.bowler = d.bowler)
SELECT CAST(year AS INT) AS year, 'wicket' AS target, wicket_source AS source, count(*) AS balls, sum(p_wicket) AS predicted,
       CAST(sum(out) AS BIGINT) AS actual, avg((p_wicket - out) * (p_wicket - out)) AS mse
FROM per_ball GROUP BY ALL
UNION ALL
SELECT CAST(year AS INT), 'runs', runs_source, count(*), sum(p_runs), CAST(sum(runs) AS BIGINT), avg((p_runs - runs) * (p_runs - runs))
FROM per_ball GROUP BY ALL"""


def pair_estimate_history(spark: SparkSession, tables_dir: str, run_dates: list[dt.date] | None = None) -> DataFrame:
    """The backed-off estimate of every pair as of each run date, from the balls received before it.

    Run dates default to each 1 January (UTC) after the first ball up to the
    one after the last. Cluster labels carry no date and serve every run date.
    """
    balls = dv.valid_balls(ball_log(spark, tables_dir), columns=PAIR_FIELDS)
    if run_dates is None:
        known_from = F.make_date(F.year("received_at") + 1, F.lit(1), F.lit(1))
    else:
        known_from = hs.first_step(run_dates, lambda d: F.col("received_at") < d.cast("timestamp"))
    new = cut_lineage(mu.outcome_counts(balls.withColumn("run_date", known_from), ["run_date"] + mu.PAIR))
    if run_dates is None:
        first, last = new.agg(F.year(F.min("run_date")), F.year(F.max("run_date"))).first()
        run_dates = [dt.date(year, 1, 1) for year in range(first, last + 1)] if first else [dt.date(1970, 1, 1)]
    probs, grid = hs.estimates_as_of(cut_lineage(hs.counts_as_of(new, "run_date", run_dates)), clean_labels(spark, tables_dir),
                                     "run_date")
    return bo.seen_pairs_backoff(probs, clean_labels(spark, tables_dir), grid, ["run_date"])


def backtest_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, target (runs or wicket) and source: what earlier years predicted for the year's balls, and what happened."""
    dated = mt.match_info(ball_log(spark, tables_dir)).where(F.col("match_date").isNotNull()).select(
        "match_id", F.year("match_date").alias("year"))
    balls = valid(spark, tables_dir, PAIR_FIELDS).join(dated, "match_id")
    per_year = cut_lineage(mu.outcome_counts(balls, ["year"] + mu.PAIR))
    years = sorted(r.year for r in per_year.select("year").distinct().collect())
    return hs.backtest(per_year, clean_labels(spark, tables_dir), years or [0])
