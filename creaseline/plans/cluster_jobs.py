"""Cluster jobs: labels, k-means, the cluster grid and the cluster back-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.functions.numeric import round4
from creaseline.operators import backoff as bo
from creaseline.operators import clustering as cl
from creaseline.operators import lineups as lu
from creaseline.operators import matchups as mu
from creaseline.operators import survival as sv
from creaseline.plans.common import csv_and_reload, load, output_root, parquet_and_reload, sub
from creaseline.plans.ingest import VALID_BALLS_SQL
from creaseline.plans.matchup_jobs import DIRECT_PROBS_CTE, INNINGS_FIELDS, PAIR_FIELDS, valid
from creaseline.sources.sinks import label_line, write_parquet, write_text
from creaseline.sources.tuples import parse_label_lines

# Clean labels in plain SQL (DuckDB dialect).
LABELS_CTE = r"""
lab_t AS (SELECT role, trim(regexp_replace(line, '\r$', '')) AS t FROM player_labels),
lab_p AS (
  SELECT role, trim(regexp_extract(t, '^\( *''(.*)'' *, *([+-]?[0-9]+) *\)$', 1)) AS player,
         TRY_CAST(regexp_extract(t, '^\( *''(.*)'' *, *([+-]?[0-9]+) *\)$', 2) AS INT) AS cluster
  FROM lab_t WHERE regexp_full_match(t, '\( *''(.*)'' *, *([+-]?[0-9]+) *\)')),
labels AS (SELECT DISTINCT role, player, cluster FROM lab_p WHERE cluster IS NOT NULL AND player <> '')
"""

CLEAN_PLAYER_LABELS_SQL = "WITH " + LABELS_CTE + "SELECT role, player, cluster FROM labels"

POINTS_CTE = """
pts AS (
  SELECT role, trim(player) AS player, coalesce(f1, 0) AS f1, coalesce(f2, 0) AS f2 FROM player_stats
  QUALIFY row_number() OVER (PARTITION BY role, trim(player) ORDER BY coalesce(f1, 0), coalesce(f2, 0)) = 1),
cand AS (SELECT role, f1, f2, min(player) AS name FROM pts GROUP BY role, f1, f2),
seeds AS (
  SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY md5('0:' || name), f1, f2) AS INT) AS seed_key, f1, f2
  FROM cand QUALIFY seed_key <= 7)
"""

KMEANS_SEED_POINTS_SQL = "WITH " + POINTS_CTE + "SELECT role, seed_key, f1, f2 FROM seeds"

KMEANS_ONE_PASS_SQL = "WITH " + POINTS_CTE + """,
d AS (SELECT p.role, p.player, p.f1, p.f2, s.seed_key,
             sqrt((p.f1 - s.f1) * (p.f1 - s.f1) + (p.f2 - s.f2) * (p.f2 - s.f2)) AS dist
      FROM pts p JOIN seeds s USING (role)),
a AS (SELECT role, player, f1, f2, (array_agg(seed_key ORDER BY dist, seed_key))[1] AS seed_key
      FROM d GROUP BY role, player, f1, f2),
n AS (SELECT role, seed_key, floor(avg(f1) * 1e4 + 0.5 + 1e-7) / 1e4 AS new_f1,
             floor(avg(f2) * 1e4 + 0.5 + 1e-7) / 1e4 AS new_f2, count(*) AS members
      FROM a GROUP BY role, seed_key)
SELECT n.role, n.seed_key, s.f1 AS old_f1, s.f2 AS old_f2, new_f1, new_f2, members,
       (new_f1 <> s.f1 OR new_f2 <> s.f2) AS moved
FROM n JOIN seeds s USING (role, seed_key)"""

GRID_CTE = DIRECT_PROBS_CTE + "," + LABELS_CTE + """,
bat AS (SELECT player AS batter, cluster AS bat_cluster FROM labels WHERE role = 'bat'),
bowl AS (SELECT player AS bowler, cluster AS bowl_cluster FROM labels WHERE role = 'bowl'),
obs AS (
  SELECT bat_cluster, bowl_cluster,
""" + ",\n".join(f"    floor(avg({c}) * 1e4 + 0.5 + 1e-7) / 1e4 AS {c}"
                 for c in [f"p{r}" for r in range(7)] + ["p_wicket"]) + """,
    sum(balls) AS balls, false AS imputed
  FROM probs JOIN bat USING (batter) JOIN bowl USING (bowler) GROUP BY bat_cluster, bowl_cluster),
per_bat AS (
  SELECT bat_cluster, """ + ", ".join(f"avg({c}) AS {c}" for c in [f"p{r}" for r in range(7)] + ["p_wicket"]) + """,
         CAST(floor(avg(balls)) AS BIGINT) AS balls
  FROM obs GROUP BY bat_cluster),
grid AS (
  SELECT * FROM obs
  UNION ALL
  SELECT b1.bat_cluster, b2.bowl_cluster, """ + ", ".join(f"pb.{c}" for c in [f"p{r}" for r in range(7)] + ["p_wicket"]) + """,
         pb.balls, true AS imputed
  FROM (SELECT DISTINCT bat_cluster FROM bat) b1 CROSS JOIN (SELECT DISTINCT bowl_cluster FROM bowl) b2
       JOIN per_bat pb ON pb.bat_cluster = b1.bat_cluster
  WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.bat_cluster = b1.bat_cluster AND o.bowl_cluster = b2.bowl_cluster))
"""

CLUSTER_MATCHUP_PROBS_SQL = "WITH " + GRID_CTE + "SELECT * FROM grid"

LINEUP_PAIRS_CTE = """
lb AS (SELECT match_id, innings, nullif(trim(b.x, ' '''), '') AS batter, b.pos AS pos
       FROM lineups, unnest(batting_order) WITH ORDINALITY AS b(x, pos)),
lw AS (SELECT match_id, innings, nullif(trim(w.x, ' '''), '') AS bowler
       FROM lineups, unnest(bowling_plan) AS w(x)),
bats AS (SELECT match_id, innings, batter, CAST(min(pos) AS INT) AS batting_position
         FROM lb WHERE batter IS NOT NULL GROUP BY ALL),
bowls AS (SELECT match_id, innings, bowler, CAST(count(*) AS INT) AS overs_planned
          FROM lw WHERE bowler IS NOT NULL GROUP BY ALL),
lpairs AS (SELECT match_id, innings, batter, bowler, batting_position, overs_planned
           FROM bats JOIN bowls USING (match_id, innings))
"""

LINEUP_PAIRS_SQL = "WITH " + LINEUP_PAIRS_CTE + "SELECT * FROM lpairs"

BACKOFF_CLUSTER_CTE = GRID_CTE + "," + LINEUP_PAIRS_CTE + """,
bl AS (SELECT batter, min(bat_cluster) AS bat_cluster FROM bat GROUP BY batter),
wl AS (SELECT bowler, min(bowl_cluster) AS bowl_cluster FROM bowl GROUP BY bowler),
pp AS (SELECT DISTINCT batter, bowler FROM lpairs),
j AS (
  SELECT pp.batter, pp.bowler, coalesce(d.balls, 0) AS balls, d.p0, d.p1, d.p2, d.p3, d.p4, d.p5, d.p6, d.p_wicket,
         g.p0 AS g0, g.p1 AS g1, g.p2 AS g2, g.p3 AS g3, g.p4 AS g4, g.p5 AS g5, g.p6 AS g6, g.p_wicket AS gw,
         g.bat_cluster IS NOT NULL AS has_cell
  FROM pp LEFT JOIN probs d USING (batter, bowler)
       LEFT JOIN bl USING (batter) LEFT JOIN wl USING (bowler)
       LEFT JOIN grid g ON g.bat_cluster = bl.bat_cluster AND g.bowl_cluster = wl.bowl_cluster),
s AS (
  SELECT *, CASE WHEN balls > 6 THEN 'direct' WHEN has_cell THEN 'cluster' ELSE 'none' END AS runs_source,
            CASE WHEN balls > 4 THEN 'direct' WHEN has_cell THEN 'cluster' ELSE 'none' END AS wicket_source
  FROM j),
bc AS (
  SELECT batter, bowler, """ + ", ".join(
    f"CASE runs_source WHEN 'direct' THEN p{r} WHEN 'cluster' THEN g{r} END AS p{r}" for r in range(7)) + """,
    CASE wicket_source WHEN 'direct' THEN p_wicket WHEN 'cluster' THEN gw END AS p_wicket,
    balls, runs_source, wicket_source
  FROM s)
"""

BACKOFF_CLUSTER_SQL = "WITH " + BACKOFF_CLUSTER_CTE + "SELECT * FROM bc"

BACKOFF_COVERAGE_SQL = "WITH " + BACKOFF_CLUSTER_CTE + \
    "SELECT runs_source, wicket_source, count(*) AS pairs FROM bc GROUP BY ALL"

DISMISSAL_FORECAST_SQL = "WITH " + GRID_CTE + """,
bl AS (SELECT batter, min(bat_cluster) AS bat_cluster FROM bat GROUP BY batter),
wl AS (SELECT bowler, min(bowl_cluster) AS bowl_cluster FROM bowl GROUP BY bowler),
pw AS (
  SELECT d.batter, d.bowler,
         CASE WHEN d.balls > 4 THEN d.p_wicket WHEN g.bat_cluster IS NOT NULL THEN g.p_wicket ELSE 0 END AS pw
  FROM probs d LEFT JOIN bl USING (batter) LEFT JOIN wl USING (bowler)
       LEFT JOIN grid g ON g.bat_cluster = bl.bat_cluster AND g.bowl_cluster = wl.bowl_cluster),
c AS (
  SELECT v.match_id, v.innings, v.batter, v.line_no,
         product(1 - pw.pw) OVER (PARTITION BY v.match_id, v.innings, v.batter ORDER BY v.line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival,
         row_number() OVER (PARTITION BY v.match_id, v.innings, v.batter ORDER BY v.line_no) AS position
  FROM valid v JOIN pw USING (batter, bowler))
SELECT match_id, innings, batter, count(*) AS balls_faced,
       CAST(min(position) FILTER (WHERE survival < 0.5) AS INT) AS predicted_ball,
       arg_max(survival, position) AS final_survival
FROM c GROUP BY match_id, innings, batter"""

UNSEEN_LINEUP_PLAYERS_SQL = "WITH " + VALID_BALLS_SQL + "," + LABELS_CTE + """,
lp AS (
  SELECT DISTINCT 'bat' AS role, nullif(trim(x, ' '''), '') AS player FROM lineups, unnest(batting_order) AS t(x)
  UNION SELECT DISTINCT 'bowl', nullif(trim(x, ' '''), '') FROM lineups, unnest(bowling_plan) AS t(x)),
hist AS (SELECT DISTINCT 'bat' AS role, batter AS player FROM valid
         UNION SELECT DISTINCT 'bowl', bowler FROM valid),
f AS (
  SELECT lp.role, lp.player,
         EXISTS (SELECT 1 FROM hist h WHERE h.role = lp.role AND h.player = lp.player) AS has_history,
         EXISTS (SELECT 1 FROM labels l WHERE l.role = lp.role AND l.player = lp.player) AS has_label,
         EXISTS (SELECT 1 FROM player_ids i WHERE trim(i.player) = lp.player) AS has_id
  FROM lp WHERE lp.player IS NOT NULL)
SELECT * FROM f WHERE NOT (has_history AND has_label AND has_id)"""


LABEL_NEW_PLAYERS_SQL = "WITH " + LABELS_CTE + "," + POINTS_CTE.split("cand AS")[0].rstrip().rstrip(",") + """,
centres AS (
  SELECT l.role, l.cluster, floor(avg(p.f1) * 1e4 + 0.5 + 1e-7) / 1e4 AS c1, floor(avg(p.f2) * 1e4 + 0.5 + 1e-7) / 1e4 AS c2
  FROM labels l JOIN pts p USING (role, player) GROUP BY ALL),
new AS (SELECT * FROM pts p WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.role = p.role AND l.player = p.player))
SELECT role, player, cluster, false AS is_new FROM labels
UNION ALL
SELECT role, player, cluster, true FROM new JOIN centres USING (role)
QUALIFY row_number() OVER (PARTITION BY role, player ORDER BY sqrt((f1 - c1) * (f1 - c1) + (f2 - c2) * (f2 - c2)), cluster) = 1"""


def clean_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_label_lines(load(spark, tables_dir, "player_labels")).select(
        "role", "player", "cluster").distinct()


def clean_player_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``('NAME', LABEL)`` lines -> distinct (role, player, cluster), written as CSV."""
    root = output_root(spark, "clean_player_labels", out_dir)
    return csv_and_reload(clean_labels(spark, tables_dir), sub(root, "labels"))


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.player_points(load(spark, tables_dir, "player_stats"))


def kmeans_seed_points(spark: SparkSession, tables_dir: str, k: int = cl.K, seed: int = cl.SEED) -> DataFrame:
    """Seven distinct, reproducible starting centroids per role."""
    return cl.seed_points(points(spark, tables_dir), k, seed)


def kmeans_one_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One assignment and update pass from the seeds, showing which centroids moved."""
    pts = points(spark, tables_dir)
    return cl.one_pass(pts, cl.seed_points(pts))


def _cluster(pts: DataFrame, root: str) -> DataFrame:
    """Cluster the points; write the labels as text lines and the centroids, and serve the labels from a Parquet copy."""
    labels, cents, _ = cl.cluster_players(pts)
    out = parquet_and_reload(labels, sub(root, "labels"))
    write_text(out, label_line(F.col("player"), F.col("cluster")), sub(root, "label_lines"), partition_by=["role"])
    rows = [(role, c.key, c.f1, c.f2) for role, cs in cents.items() for c in cs]
    write_parquet(pts.sparkSession.createDataFrame(rows, "role string, cluster int, f1 double, f2 double"), sub(root, "centroids"))
    return out


def kmeans_seeded(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """k-means per role from the reproducible seeds, to convergence; labels written as tuple text."""
    return _cluster(points(spark, tables_dir), output_root(spark, "kmeans_seeded", out_dir))


def player_cluster_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster batters and bowlers by their two features (k = 7); write labels and centroids."""
    return _cluster(points(spark, tables_dir), output_root(spark, "player_cluster_labels", out_dir))


def choose_cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per role, how well 2 to 12 clusters fit the players, to choose their number."""
    return cl.compare_counts(points(spark, tables_dir))


def cluster_from_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features derived from the ball log, then k-means per role (k = 7)."""
    feats = mu.player_features(valid(spark, tables_dir, PAIR_FIELDS))
    return _cluster(feats, output_root(spark, "cluster_from_deliveries", out_dir))


def grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bo.cluster_grid(mu.matchup_probs(valid(spark, tables_dir, PAIR_FIELDS)), clean_labels(spark, tables_dir))


def cluster_matchup_probs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean probabilities per cluster pair with empty cells imputed, written as CSV."""
    root = output_root(spark, "cluster_matchup_probs", out_dir)
    return csv_and_reload(grid(spark, tables_dir), sub(root, "cluster_probs"))


def lineup_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batter and planned bowler that meet in a planned innings."""
    return lu.lineup_pairs(load(spark, tables_dir, "lineups"))


def _backoff_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    probs = mu.matchup_probs(valid(spark, tables_dir, PAIR_FIELDS))
    labels = clean_labels(spark, tables_dir)
    pairs = lineup_pairs(spark, tables_dir).select("batter", "bowler").distinct()
    return bo.backoff_cluster(pairs, probs, labels, bo.cluster_grid(probs, labels))


def backoff_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lineup matchup: direct estimate with enough history, else the cluster cell."""
    return _backoff_cluster(spark, tables_dir)


def backoff_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineup matchups per (runs source, wicket source)."""
    return bo.coverage(_backoff_cluster(spark, tables_dir))


def dismissal_forecast(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Predicted dismissal ball per batter innings, wicket rates backed off to clusters."""
    balls = valid(spark, tables_dir, INNINGS_FIELDS)
    probs = mu.matchup_probs(balls)
    labels = clean_labels(spark, tables_dir)
    resolved = bo.seen_pairs_backoff(probs, labels, bo.cluster_grid(probs, labels))
    curve = sv.survival_curve(balls, resolved.select("batter", "bowler", "p_wicket"), default_p=0.0)
    return sv.predict_dismissal(curve, threshold).select(
        "match_id", "innings", "batter", "balls_faced", "predicted_ball", "final_survival")


def unseen_lineup_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineup players lacking history, a cluster label or an id."""
    players = lu.lineup_players(load(spark, tables_dir, "lineups"))
    balls = valid(spark, tables_dir, ["batter", "bowler"])
    hist = (balls.select(F.lit("bat").alias("role"), F.col("batter").alias("player"))
            .unionByName(balls.select(F.lit("bowl").alias("role"), F.col("bowler").alias("player")))
            .distinct().withColumn("has_history", F.lit(True)))
    labelled = (clean_labels(spark, tables_dir).select("role", "player").distinct()
                .withColumn("has_label", F.lit(True)))
    ids = (load(spark, tables_dir, "player_ids").select(F.trim(F.col("player")).alias("player")).distinct()
           .withColumn("has_id", F.lit(True)))
    flags = (players.join(hist, ["role", "player"], "left").join(labelled, ["role", "player"], "left")
             .join(ids, "player", "left")
             .select("role", "player", *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                                         for c in ["has_history", "has_label", "has_id"]]))
    return flags.where(~(F.col("has_history") & F.col("has_label") & F.col("has_id")))


def label_new_players(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give players without a label that of the nearest cluster; known labels, and the clusters they form, stay.

    All labels are written as text lines per role.
    """
    root = output_root(spark, "label_new_players", out_dir)
    known, pts = clean_labels(spark, tables_dir), points(spark, tables_dir)
    centres = (pts.join(known, ["role", "player"]).groupBy("role", "cluster")
               .agg(round4(F.avg("f1")).alias("f1"), round4(F.avg("f2")).alias("f2")))
    new = cl.with_nearest(pts.join(known, ["role", "player"], "left_anti"), cl.collect_centroids(centres, "cluster"), "cluster")
    labels = known.withColumn("is_new", F.lit(False)).unionByName(
        new.where("cluster is not null").select("role", "player", "cluster", F.lit(True).alias("is_new")))
    out = parquet_and_reload(labels, sub(root, "labels"))
    write_text(out, label_line(F.col("player"), F.col("cluster")), sub(root, "label_lines"), partition_by=["role"])
    return out
