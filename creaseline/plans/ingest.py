"""Ingest jobs: raw ball log and raw log text -> validated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators import deliveries as dv
from creaseline.operators import matches as mt
from creaseline.operators import matchups as mu
from creaseline.plans.common import csv_and_reload, load, output_root, sub
from creaseline.sources.log_text import split_log_lines
from creaseline.sources.sinks import write_parquet

# Valid balls of the ball log in plain SQL (DuckDB dialect): the reference
# statement of the validation rules, used by the tests and shared by the other
# reference statements as a CTE.
VALID_BALLS_SQL = r"""
rec AS (
  SELECT * FROM ball_log WHERE lower(trim(kind)) = 'ball'
  QUALIFY row_number() OVER (PARTITION BY match_id, line_no ORDER BY received_at) = 1),
chk AS (
  SELECT *, trim(runs) AS r_, trim(batter, ' ''') AS b_, trim(bowler, ' ''') AS w_,
         trim(innings) AS i_, trim(over_ball) AS o_, lower(trim(dismissal_kind)) AS d_
  FROM rec),
valid AS (
  SELECT match_id, line_no, CAST(i_ AS INT) AS innings,
         CAST(split_part(o_, '.', 1) AS INT) AS over_no, CAST(split_part(o_, '.', 2) AS INT) AS ball_in_over,
         trim(team) AS team, b_ AS batter, nullif(trim(non_striker, ' '''), '') AS non_striker,
         w_ AS bowler, CAST(r_ AS INT) AS runs,
         CASE WHEN regexp_full_match(trim(extras), '[+-]?[0-9]+') THEN CAST(trim(extras) AS INT) END AS extras,
         nullif(d_, '') AS dismissal_kind,
         coalesce(d_ IN ('lbw', 'caught', 'caught and bowled', 'bowled', 'stumped', 'hit wicket',
                         'obstructing the field'), false) AS is_wicket,
         nullif(trim(player_out, ' '''), '') AS player_out,
         received_at
  FROM chk
  WHERE regexp_full_match(coalesce(r_, ''), '[0-6]') AND coalesce(b_, '') <> '' AND coalesce(w_, '') <> ''
    AND regexp_full_match(coalesce(i_, ''), '[+-]?[0-9]+')
    AND regexp_full_match(coalesce(o_, ''), '[0-9]+\.[0-9]+'))
"""

INGEST_DELIVERIES_SQL = "WITH " + VALID_BALLS_SQL + """
SELECT match_id, line_no, innings, over_no, ball_in_over, team, batter, non_striker, bowler, runs,
       extras, dismissal_kind, is_wicket, received_at FROM valid"""

BALL_LOG_QUALITY_SQL = r"""
WITH rec AS (
  SELECT * FROM ball_log WHERE lower(trim(kind)) = 'ball'
  QUALIFY row_number() OVER (PARTITION BY match_id, line_no ORDER BY received_at) = 1)
SELECT CASE
    WHEN NOT regexp_full_match(coalesce(trim(runs), ''), '[0-6]') THEN 'bad_runs'
    WHEN coalesce(trim(batter, ' '''), '') = '' THEN 'no_batter'
    WHEN coalesce(trim(bowler, ' '''), '') = '' THEN 'no_bowler'
    WHEN NOT regexp_full_match(coalesce(trim(innings), ''), '[+-]?[0-9]+') THEN 'bad_innings'
    WHEN NOT regexp_full_match(coalesce(trim(over_ball), ''), '[0-9]+\.[0-9]+') THEN 'bad_over_ball'
    ELSE 'valid' END AS reason,
  count(*) AS lines
FROM rec GROUP BY 1"""

MATCH_INFO_SQL = r"""
WITH info AS (
  SELECT match_id, line_no, trim(innings) AS key, trim(over_ball) AS value FROM ball_log
  WHERE lower(trim(kind)) = 'info'
  QUALIFY row_number() OVER (PARTITION BY match_id, line_no ORDER BY received_at) = 1),
teams AS (
  SELECT match_id, value, row_number() OVER (PARTITION BY match_id ORDER BY line_no) AS n
  FROM info WHERE key = 'team'),
firsts AS (
  SELECT match_id, key, arg_min(value, line_no) AS value FROM info GROUP BY match_id, key)
SELECT m.match_id,
  (SELECT value FROM teams t WHERE t.match_id = m.match_id AND n = 1) AS team1,
  (SELECT value FROM teams t WHERE t.match_id = m.match_id AND n = 2) AS team2,
  CAST(try_strptime(max(CASE WHEN key = 'date' THEN value END), '%Y/%m/%d') AS DATE) AS match_date,
  max(CASE WHEN key = 'season' THEN value END) AS season,
  max(CASE WHEN key = 'venue' THEN value END) AS venue,
  max(CASE WHEN key = 'city' THEN value END) AS city,
  max(CASE WHEN key = 'toss_winner' THEN value END) AS toss_winner,
  max(CASE WHEN key = 'toss_decision' THEN value END) AS toss_decision,
  max(CASE WHEN key = 'player_of_match' THEN value END) AS player_of_match
FROM (SELECT DISTINCT match_id FROM info) m LEFT JOIN firsts f USING (match_id)
GROUP BY m.match_id"""

LATE_LINE_REPORT_SQL = """
WITH l AS (
  SELECT match_id, line_no, min(received_at) AS received_at, count(*) AS copies
  FROM ball_log GROUP BY match_id, line_no),
f AS (SELECT *, min(received_at) OVER (PARTITION BY match_id) AS first_received FROM l)
SELECT match_id, count(*) AS lines, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (WHERE received_at > first_received + INTERVAL 12 HOURS) AS late_lines,
       count(*) FILTER (WHERE copies > 1) AS repeated_lines
FROM f GROUP BY match_id"""

# Raw log lines split into the eleven fields in plain SQL (DuckDB dialect): a
# field is either a double-quoted run (doubled quotes inside) or text up to the
# next comma; quotes are then removed and empty fields become null.
_FIELD = """(?:^|,)("(?:[^"]|"")*"|[^,]*)"""
LOG_FIELDS_CTE = f"""
raw_f AS (
  SELECT match_id, line_no, regexp_extract_all(regexp_replace(line, '\\r$', ''), '{_FIELD}', 1) AS f
  FROM log_lines),
unq AS (
  SELECT match_id, line_no,
         list_transform(f, lambda x: nullif(CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                            THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM raw_f),
log_fields AS (
  SELECT match_id, line_no, f[1] AS kind, f[2] AS innings, f[3] AS over_ball, f[4] AS team, f[5] AS batter,
         f[6] AS non_striker, f[7] AS bowler, f[8] AS runs, f[9] AS extras, f[10] AS dismissal_kind,
         f[11] AS player_out, NULL::TIMESTAMP AS received_at
  FROM unq)
"""

TEXT_VALID_SQL = LOG_FIELDS_CTE + "," + VALID_BALLS_SQL.replace("FROM ball_log WHERE", "FROM log_fields WHERE")

PARSE_LOG_FILES_SQL = "WITH " + TEXT_VALID_SQL + """
SELECT match_id, line_no, innings, over_no, ball_in_over, team, batter, non_striker, bowler, runs, extras,
       dismissal_kind, is_wicket FROM valid"""

DIRECT_MATCHUP_PROBS_FROM_TEXT_SQL = "WITH " + TEXT_VALID_SQL + ", probs AS (SELECT batter, bowler, " + ", ".join(
    [f"count(*) FILTER (WHERE runs = {r}) / count(*) AS p{r}" for r in range(7)]
    + ["count(*) FILTER (WHERE is_wicket) / count(*) AS p_wicket", "count(*) AS balls"]) + \
    " FROM valid GROUP BY batter, bowler) SELECT * FROM probs"

ARRIVALS_PER_HOUR_SQL = """
WITH l AS (
  SELECT match_id, line_no, min(received_at) AS received_at, min(lower(trim(kind))) AS kind
  FROM ball_log GROUP BY match_id, line_no)
SELECT date_trunc('hour', received_at) AS window_start,
       date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS lines, count(*) FILTER (WHERE kind = 'ball') AS ball_lines,
       count(DISTINCT match_id) AS matches
FROM l GROUP BY 1, 2"""


def ball_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "ball_log")


def write_ball_tables(raw: DataFrame, root: str, with_received: bool = True) -> None:
    """Write valid balls to ``root/deliveries`` and invalid ball records to ``root/quarantine``.

    Each table reads the log for itself. Records are checked before they are
    shuffled, so only the columns and rows that a table keeps are moved, and
    nothing is cached.
    """
    time = ["received_at"] if with_received else []
    write_parquet(dv.quarantine(raw, with_received), sub(root, "quarantine"))
    balls = dv.valid_balls(raw, with_received, dv.DELIVERY_COLUMNS).select(*dv.DELIVERY_COLUMNS, *time)
    write_parquet(balls.sortWithinPartitions("match_id", "line_no"), sub(root, "deliveries"))


def ingest_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and clean ball records into the deliveries table; quarantine the rest.

    Both outputs are written with overwrite semantics, so a rerun after a stop
    leaves the same tables. The result is served from the written table.
    """
    root = output_root(spark, "ingest_deliveries", out_dir)
    write_ball_tables(ball_log(spark, tables_dir), root)
    return spark.read.parquet(sub(root, "deliveries"))


def ball_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ball records counted by the first validation rule they fail."""
    return dv.quality_counts(ball_log(spark, tables_dir))


def match_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of match facts (teams, date, season, venue, toss, ...) per match."""
    return mt.match_info(ball_log(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str, lateness_hours: int = 12) -> DataFrame:
    """Per match, lines that arrived more than ``lateness_hours`` after its first line."""
    return mt.late_lines(ball_log(spark, tables_dir), lateness_hours)


def parsed_log_balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log text split into fields and validated (no arrival times in text logs)."""
    return split_log_lines(load(spark, tables_dir, "log_lines"))


def parse_log_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw comma-separated log lines into valid balls; quarantine the failures."""
    root = output_root(spark, "parse_log_files", out_dir)
    write_ball_tables(parsed_log_balls(spark, tables_dir), root, with_received=False)
    return spark.read.parquet(sub(root, "deliveries"))


def direct_matchup_probs_from_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The direct matchup job over raw log text, written as headerless CSV."""
    root = output_root(spark, "direct_matchup_probs_from_text", out_dir)
    balls = dv.valid_balls(parsed_log_balls(spark, tables_dir), with_received=False)
    return csv_and_reload(mu.matchup_probs(balls), sub(root, "matchup_probs"))

