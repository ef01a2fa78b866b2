"""Innings jobs: totals, running scores, limits, results, survival and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import chases as ch
from creaseline.operators import lineups as lu
from creaseline.operators import matches as mt
from creaseline.operators import matchups as mu
from creaseline.operators import survival as sv
from creaseline.plans.common import load, output_root, parquet_and_reload, sub
from creaseline.plans.ingest import VALID_BALLS_SQL
from creaseline.plans.matchup_jobs import DIRECT_PROBS_CTE, INNINGS_FIELDS, valid

INNINGS_TOTALS_SQL = "WITH " + VALID_BALLS_SQL + """
SELECT match_id, innings, sum(CASE WHEN is_wicket THEN 0 ELSE runs END) AS runs,
       count(*) FILTER (WHERE is_wicket) AS wickets, count(*) AS balls
FROM valid GROUP BY match_id, innings"""

_RUNNING = "OVER (PARTITION BY match_id, innings ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_BEFORE = "OVER (PARTITION BY match_id, innings ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

RUNNING_CTE = VALID_BALLS_SQL + f""",
scored AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY match_id, innings ORDER BY line_no) AS INT) AS ball_no,
         sum(CASE WHEN is_wicket THEN 0 ELSE runs END) {_RUNNING} AS total_runs,
         sum(CAST(is_wicket AS INT)) {_RUNNING} AS total_wickets
  FROM valid)
"""

RUNNING_SCORE_SQL = "WITH " + RUNNING_CTE + \
    "SELECT match_id, line_no, innings, ball_no, total_runs, total_wickets FROM scored"

CUTOFF_CTE = VALID_BALLS_SQL + f""",
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY match_id, innings ORDER BY line_no) AS INT) AS ball_no,
         CAST(coalesce(sum(CAST(is_wicket AS INT)) {_BEFORE}, 0) AS INT) AS wickets_before
  FROM valid),
kept AS (SELECT * FROM numbered WHERE ball_no <= 120 AND wickets_before < 10),
targeted AS (
  SELECT *, coalesce(sum(CASE WHEN innings = 1 AND NOT is_wicket THEN runs END) OVER (PARTITION BY match_id), 0) AS target,
         max(CASE WHEN innings = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY match_id) AS has_first
  FROM kept),
chase AS (
  SELECT *, coalesce(sum(CASE WHEN is_wicket THEN 0 ELSE runs END) {_BEFORE}, 0) AS runs_before
  FROM targeted WHERE innings = 2 AND has_first = 1
  QUALIFY runs_before <= target)
"""

INNINGS_CUTOFF_SQL = "WITH " + CUTOFF_CTE + \
    "SELECT match_id, line_no, innings, ball_no, wickets_before FROM kept"

CHASE_CUTOFF_SQL = "WITH " + CUTOFF_CTE + \
    "SELECT match_id, line_no, ball_no, runs_before, target FROM chase"

MATCH_RESULTS_SQL = "WITH " + CUTOFF_CTE + """,
r1 AS (SELECT match_id, sum(CASE WHEN is_wicket THEN 0 ELSE runs END) AS runs1 FROM kept WHERE innings = 1 GROUP BY 1),
r2 AS (SELECT match_id, sum(CASE WHEN is_wicket THEN 0 ELSE runs END) AS runs2 FROM chase GROUP BY 1)
SELECT match_id, runs1, runs2, CASE WHEN runs2 > runs1 THEN 2 ELSE 1 END AS winner, runs1 = runs2 AS is_tie
FROM r1 JOIN r2 USING (match_id)"""

DESCRIBE_DELIVERY_SQL = "WITH " + RUNNING_CTE + """
SELECT match_id, line_no,
       CAST(ball_no // 6 AS VARCHAR) || '.' || CAST(ball_no % 6 AS VARCHAR) AS over_label,
       CAST(total_runs AS VARCHAR) || '/' || CAST(total_wickets AS VARCHAR) AS score_label,
       CASE WHEN is_wicket THEN bowler || ' to ' || batter || ', OUT! ' || coalesce(dismissal_kind, 'out')
            ELSE bowler || ' to ' || batter || ', ' || CAST(runs AS VARCHAR) || CASE WHEN runs = 1 THEN ' run' ELSE ' runs' END
       END AS commentary
FROM scored"""

SURVIVAL_CTE = DIRECT_PROBS_CTE + """,
curve AS (
  SELECT v.match_id, v.line_no, v.innings, v.batter, v.bowler, p.p_wicket, v.is_wicket, v.player_out,
         product(1 - p.p_wicket) OVER (PARTITION BY v.match_id, v.innings, v.batter ORDER BY v.line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival,
         row_number() OVER (PARTITION BY v.match_id, v.innings, v.batter ORDER BY v.line_no) AS position
  FROM valid v JOIN probs p USING (batter, bowler))
"""

SURVIVAL_CURVE_SQL = "WITH " + SURVIVAL_CTE + \
    "SELECT match_id, line_no, innings, batter, bowler, p_wicket, survival FROM curve"

PREDICT_DISMISSAL_SQL = "WITH " + SURVIVAL_CTE + """
SELECT match_id, innings, batter, count(*) AS balls_faced,
       CAST(min(position) FILTER (WHERE survival < 0.5) AS INT) AS predicted_ball,
       CAST(arg_min(line_no, position) FILTER (WHERE survival < 0.5) AS INT) AS predicted_line,
       coalesce(bool_or(is_wicket AND player_out = batter), false) AS actually_out
FROM curve GROUP BY match_id, innings, batter"""

BOWLER_SPELLS_SQL = "WITH " + VALID_BALLS_SQL + """,
o AS (SELECT match_id, innings, bowler, over_no, count(*) AS balls, sum(runs) AS runs,
             count(*) FILTER (WHERE is_wicket) AS wickets
      FROM valid GROUP BY ALL),
st AS (SELECT *, CASE WHEN over_no - lag(over_no) OVER w <= 2 THEN 0 ELSE 1 END AS s
       FROM o WINDOW w AS (PARTITION BY match_id, innings, bowler ORDER BY over_no)),
sp AS (SELECT *, sum(s) OVER (PARTITION BY match_id, innings, bowler ORDER BY over_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM st),
ps AS (SELECT match_id, innings, bowler, spell, count(*) AS n, sum(balls) AS balls, sum(runs) AS runs,
              sum(wickets) AS wickets FROM sp GROUP BY ALL)
SELECT match_id, innings, bowler, sum(n) AS overs, sum(balls) AS balls, sum(runs) AS runs_conceded,
       sum(wickets) AS wickets, count(*) AS spells, max(n) AS longest_spell,
       6.0 * sum(runs) / sum(balls) AS economy
FROM ps GROUP BY match_id, innings, bowler"""

ATTACH_BOWLER_SQL = "WITH " + VALID_BALLS_SQL + """
SELECT v.match_id, v.line_no, v.innings, v.over_no, v.bowler,
       nullif(trim(l.bowling_plan[v.over_no + 1]), '') AS planned_bowler,
       CASE WHEN nullif(trim(l.bowling_plan[v.over_no + 1]), '') IS NOT NULL
            THEN v.bowler = trim(l.bowling_plan[v.over_no + 1]) END AS matches_plan
FROM valid v LEFT JOIN lineups l ON l.match_id = v.match_id AND l.innings = v.innings"""


BATTING_SCORECARDS_SQL = "WITH " + VALID_BALLS_SQL + """,
r AS (SELECT *, sum(CASE WHEN is_wicket THEN 0 ELSE runs END) OVER (PARTITION BY match_id, innings ORDER BY line_no) AS score FROM valid),
n AS (
  SELECT match_id, innings, batter AS player, line_no, 0 AS role, runs, NULL AS kind, NULL AS taker, NULL AS score FROM r
  UNION ALL SELECT match_id, innings, non_striker, line_no, 1, NULL, NULL, NULL, NULL FROM r WHERE non_striker IS NOT NULL
  UNION ALL SELECT match_id, innings, player_out, line_no, 2, NULL, dismissal_kind, CASE WHEN is_wicket THEN bowler END, score
            FROM r WHERE player_out IS NOT NULL),
c AS (
  SELECT match_id, innings, player, min(line_no * 3 + role) AS first, CAST(coalesce(sum(runs), 0) AS BIGINT) AS runs,
         count(runs) AS balls, count(*) FILTER (WHERE runs = 4) AS fours, count(*) FILTER (WHERE runs = 6) AS sixes,
         arg_max({'kind': kind, 'taker': taker, 'score': score}, line_no) FILTER (WHERE kind IS NOT NULL) AS o
  FROM n GROUP BY ALL)
SELECT match_id, innings, player, CAST(row_number() OVER (PARTITION BY match_id, innings ORDER BY first) AS INT) AS position,
       runs, balls, fours, sixes, CASE WHEN balls > 0 THEN 100.0 * runs / balls END AS strike_rate,
       o.kind AS how_out, o.taker AS out_bowler, CAST(o.score AS BIGINT) AS out_score
FROM c"""


def innings_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs (non-wicket balls), wickets and balls per innings, no cut-off."""
    return mt.innings_totals(valid(spark, tables_dir, ["innings", "runs", "is_wicket"]))


def running_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ball number and score after each ball of an innings."""
    return mt.running_score(valid(spark, tables_dir, ["innings", "runs", "is_wicket"])).select(
        "match_id", "line_no", "innings", "ball_no", "total_runs", "total_wickets")


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.innings_cutoff(valid(spark, tables_dir, ["innings", "runs", "is_wicket"]))


def innings_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balls of each innings up to the 120th ball or the 10th wicket."""
    return _kept(spark, tables_dir).select("match_id", "line_no", "innings", "ball_no", "wickets_before")


def chase_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-innings balls up to the one that passes the first-innings total."""
    return mt.chase_cutoff(_kept(spark, tables_dir)).select(
        "match_id", "line_no", "ball_no", "runs_before", "target")


def match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both totals under the innings limits, the winner and ties."""
    return mt.match_results(mt.chase_cutoff(_kept(spark, tables_dir)))


def chase_win_chances(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every ball of a chase, the chance that the chasing side wins, learned from other matches.

    A model of all chases is saved beside the result, for matches still being played.
    """
    root = output_root(spark, "chase_win_chances", out_dir)
    rated, model = ch.win_chances(ch.chase_states(mt.chase_cutoff(_kept(spark, tables_dir))))
    if model is not None:
        model.write().overwrite().save(sub(root, "model"))
    return parquet_and_reload(rated.select("match_id", "line_no", *ch.STATE, "win_chance", "won"), sub(root, "win_chances"))


def describe_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoreboard label and a commentary line per ball."""
    return mt.describe_delivery(mt.running_score(valid(spark, tables_dir, INNINGS_FIELDS)))


def _curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    balls = valid(spark, tables_dir, INNINGS_FIELDS)
    return sv.survival_curve(balls, mu.matchup_probs(balls))


def survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batter's chance of surviving each ball, from the direct wicket rates."""
    return _curve(spark, tables_dir).select(
        "match_id", "line_no", "innings", "batter", "bowler", "p_wicket", "survival")


def predict_dismissal(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """The ball on which each batter's survival first falls below ``threshold``."""
    return sv.predict_dismissal(_curve(spark, tables_dir), threshold).select(
        "match_id", "innings", "batter", "balls_faced", "predicted_ball", "predicted_line", "actually_out")


def bowler_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bowler innings: overs, balls, runs conceded, wickets, economy and spells."""
    return mt.bowler_spells(valid(spark, tables_dir, ["innings", "over_no", "bowler", "runs", "is_wicket"]))


def attach_bowler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned bowler of every ball and whether the actual bowler matches it."""
    return lu.attach_bowler(valid(spark, tables_dir, ["innings", "over_no", "bowler"]),
                            load(spark, tables_dir, "lineups"))


def batting_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batting card of every innings: runs, balls, boundaries and dismissal per player."""
    return mt.batting_scorecards(valid(spark, tables_dir))
