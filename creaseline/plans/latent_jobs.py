"""Latent jobs: id dictionaries, factor models and per-outcome score files."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import backoff as bo
from creaseline.operators import ids as idx
from creaseline.operators import latent as lt
from creaseline.operators import matchups as mu
from creaseline.plans.cluster_jobs import LINEUP_PAIRS_CTE, lineup_pairs
from creaseline.plans.common import csv_and_reload, load, output_root, packed_csv_and_reload, parquet_and_reload, sub
from creaseline.plans.matchup_jobs import DIRECT_PROBS_CTE, PAIR_FIELDS, valid
from creaseline.session import cut_lineage
from creaseline.sources.sinks import score_line, write_text
from creaseline.sources.tuples import SCORE_LINE, parse_score_lines

# Score lines parsed in plain SQL (DuckDB dialect); RE2 anchors with $.
_SQL_SCORE = SCORE_LINE.replace("\\z", "$").replace("'", "''")
SCORES_CTE = f"""
sc_t AS (SELECT outcome, trim(line) AS t FROM pair_scores),
sc_p AS (
  SELECT outcome, TRY_CAST(regexp_extract(t, '{_SQL_SCORE}', 1) AS BIGINT) AS batter_id,
         TRY_CAST(regexp_extract(t, '{_SQL_SCORE}', 2) AS BIGINT) AS bowler_id,
         TRY_CAST(regexp_extract(t, '{_SQL_SCORE}', 3) AS DOUBLE) AS score
  FROM sc_t WHERE regexp_matches(t, '{_SQL_SCORE}')),
scores AS (SELECT * FROM sc_p WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL AND score IS NOT NULL)
"""

SCAN_SCORE_TUPLES_SQL = "WITH " + SCORES_CTE + "SELECT outcome, batter_id, bowler_id, score FROM scores"

_OUT = [0, 1, 2, 3, 4, 5, 6, 7]
_SCOL = {o: (f"s{o}" if o < 7 else "s_wicket") for o in _OUT}
MERGED_CTE = SCORES_CTE + """,
per_o AS (SELECT batter_id, bowler_id, outcome, count(DISTINCT score) AS nd, min(score) AS score
          FROM scores WHERE outcome BETWEEN 0 AND 7 GROUP BY ALL),
st AS (
  SELECT batter_id, bowler_id,
         CASE WHEN count(*) < 8 THEN 'missing_outcome'
              WHEN max(nd) > 1 THEN 'conflicting'
              WHEN bool_or(NOT isfinite(score)) THEN 'non_finite' ELSE 'complete' END AS status,
""" + ",\n".join(f"         max(score) FILTER (WHERE outcome = {o}) AS {_SCOL[o]}" for o in _OUT) + """
  FROM per_o GROUP BY batter_id, bowler_id),
merged AS (SELECT batter_id, bowler_id, """ + ", ".join(_SCOL[o] for o in _OUT) + """
           FROM st WHERE status IN ('complete', 'non_finite')),
norm AS (
  SELECT batter_id, bowler_id, s0, s1, s2, s3, s4, s5, s6, s_wicket,
         least(s0, s1, s2, s3, s4, s5, s6) AS m,
         isfinite(s0) AND isfinite(s1) AND isfinite(s2) AND isfinite(s3) AND isfinite(s4)
           AND isfinite(s5) AND isfinite(s6) AS ok
  FROM merged),
latent AS (
  SELECT batter_id, bowler_id, """ + ",\n".join(
    f"CASE WHEN ok THEN CASE WHEN t = 0 THEN 0.0 ELSE (s{r} + abs(m)) / t END END AS p{r}" for r in range(7)) + """,
    CASE WHEN NOT isfinite(s_wicket) THEN NULL WHEN s_wicket < 0 THEN 0.0 WHEN s_wicket <= 0.5 THEN s_wicket
         ELSE s_wicket * pow(0.7, ceil(ln(0.5 / s_wicket) / ln(0.7))) END AS p_wicket
  FROM (SELECT *, (s0 + abs(m)) + (s1 + abs(m)) + (s2 + abs(m)) + (s3 + abs(m)) + (s4 + abs(m))
                  + (s5 + abs(m)) + (s6 + abs(m)) AS t FROM norm))
"""

MERGE_SCORES_SQL = "WITH " + MERGED_CTE + "SELECT * FROM merged"
NORMALIZED_LATENT_PROBS_SQL = "WITH " + MERGED_CTE + "SELECT * FROM latent"
LATENT_COVERAGE_SQL = "WITH " + MERGED_CTE + "SELECT status, count(*) AS pairs FROM st GROUP BY status"
TOP_MATCHUPS_SQL = "WITH " + MERGED_CTE + """
SELECT batter_id, CAST(row_number() OVER (PARTITION BY batter_id ORDER BY p_wicket DESC, bowler_id) AS INT) AS rank,
       bowler_id, p_wicket
FROM latent WHERE p_wicket IS NOT NULL QUALIFY rank <= 10"""

BACKOFF_LATENT_SQL = "WITH " + DIRECT_PROBS_CTE + "," + MERGED_CTE + "," + LINEUP_PAIRS_CTE + """,
ids AS (SELECT trim(player) AS player, min(player_id) AS player_id FROM player_ids GROUP BY 1),
pp AS (SELECT DISTINCT batter, bowler FROM lpairs),
j AS (
  SELECT pp.batter, pp.bowler, coalesce(d.balls, 0) AS balls, d.p0, d.p1, d.p2, d.p3, d.p4, d.p5, d.p6, d.p_wicket,
         l.p0 AS g0, l.p1 AS g1, l.p2 AS g2, l.p3 AS g3, l.p4 AS g4, l.p5 AS g5, l.p6 AS g6, l.p_wicket AS gw,
         l.batter_id IS NOT NULL AS has_latent
  FROM pp LEFT JOIN probs d USING (batter, bowler)
       LEFT JOIN ids bi ON bi.player = pp.batter LEFT JOIN ids wi ON wi.player = pp.bowler
       LEFT JOIN latent l ON l.batter_id = bi.player_id AND l.bowler_id = wi.player_id),
s AS (
  SELECT *, CASE WHEN balls > 6 THEN 'direct' WHEN has_latent THEN 'latent' ELSE 'none' END AS runs_source,
            CASE WHEN balls > 4 THEN 'direct' WHEN has_latent THEN 'latent' ELSE 'none' END AS wicket_source
  FROM j)
SELECT batter, bowler, """ + ", ".join(
    f"CASE runs_source WHEN 'direct' THEN p{r} WHEN 'latent' THEN g{r} END AS p{r}" for r in range(7)) + """,
    CASE wicket_source WHEN 'direct' THEN p_wicket WHEN 'latent' THEN gw END AS p_wicket,
    balls, runs_source, wicket_source
FROM s"""

DICT_CTE = """
dict AS (SELECT player, CAST(row_number() OVER (ORDER BY player) AS INT) AS id
         FROM (SELECT DISTINCT trim(player) AS player FROM player_stats))
"""

ENCODE_MATCHUPS_SQL = "WITH " + DIRECT_PROBS_CTE + "," + DICT_CTE + """
SELECT a.id AS batter_id, b.id AS bowler_id, p0, p1, p2, p3, p4, p5, p6, p_wicket, balls
FROM probs JOIN dict a ON a.player = probs.batter JOIN dict b ON b.player = probs.bowler"""

CANDIDATE_PAIRS_SQL = "WITH " + DICT_CTE + \
    "SELECT a.id AS batter_id, b.id AS bowler_id FROM dict a JOIN dict b ON a.id <> b.id"

PROJECT_RATINGS_SQL = "WITH " + DIRECT_PROBS_CTE + "," + DICT_CTE + """,
enc AS (SELECT a.id AS batter_id, b.id AS bowler_id, p0, p1, p2, p3, p4, p5, p6, p_wicket, balls
        FROM probs JOIN dict a ON a.player = probs.batter JOIN dict b ON b.player = probs.bowler)
""" + "\nUNION ALL\n".join(
    f"SELECT batter_id, bowler_id, {o} AS outcome, {'p' + str(o) if o < 7 else 'p_wicket'} AS rating, balls FROM enc"
    for o in _OUT)


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_score_lines(load(spark, tables_dir, "pair_scores"))


def scan_score_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``((A, B), S)`` score lines -> (outcome, batter_id, bowler_id, score)."""
    return scores(spark, tables_dir).select("outcome", "batter_id", "bowler_id", "score")


def merge_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight per-outcome scores of each pair side by side; incomplete pairs drop out."""
    return lt.merge_scores(scores(spark, tables_dir))


def latent_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lt.normalize(lt.merge_scores(scores(spark, tables_dir)))


def normalized_latent_probs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged score files normalised into run and wicket probabilities, written as CSV."""
    root = output_root(spark, "normalized_latent_probs", out_dir)
    return csv_and_reload(latent_probs(spark, tables_dir), sub(root, "latent_probs"))


def latent_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given latent pairs per status: complete, missing_outcome, conflicting, non_finite."""
    return lt.coverage(scores(spark, tables_dir))


def top_matchups(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per batter, the k bowlers with the highest latent wicket probability."""
    return lt.top_matchups(latent_probs(spark, tables_dir), k)


def backoff_latent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lineup matchup: direct estimate with enough history, else the latent one."""
    pairs = lineup_pairs(spark, tables_dir).select("batter", "bowler").distinct()
    probs = mu.matchup_probs(valid(spark, tables_dir, PAIR_FIELDS))
    return bo.backoff_latent(pairs, probs, load(spark, tables_dir, "player_ids"), latent_probs(spark, tables_dir))


def dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idx.player_dictionary(load(spark, tables_dir, "player_stats"))


def encoded(spark: SparkSession, tables_dir: str, dict_df: DataFrame | None = None) -> DataFrame:
    d = dict_df if dict_df is not None else dictionary(spark, tables_dir)
    return idx.encode_pairs(mu.matchup_probs(valid(spark, tables_dir, PAIR_FIELDS)), d)


def encode_matchups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense ids for every player; matchup probabilities re-keyed by id. Both written."""
    root = output_root(spark, "encode_matchups", out_dir)
    d = dictionary(spark, tables_dir)
    d.write.mode("overwrite").option("header", "false").csv(sub(root, "player_ids"))
    return csv_and_reload(encoded(spark, tables_dir, d), sub(root, "encoded_matchups"))


def candidate_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All ordered pairs of different dictionary ids, written as headerless CSV."""
    root = output_root(spark, "candidate_pairs", out_dir)
    d = dictionary(spark, tables_dir)
    return csv_and_reload(idx.candidate_pairs(d, d), sub(root, "candidate_pairs"))


def project_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating row per pair and outcome: the input of the factor models."""
    return lt.project_ratings(encoded(spark, tables_dir))


def ratings(spark: SparkSession, tables_dir: str, outcome: str | int | None = None) -> DataFrame:
    """Ratings of all eight outcomes (or of one), materialised once for the model fits."""
    r = lt.project_ratings(encoded(spark, tables_dir))
    if outcome is not None:
        r = _outcome_ratings(r, outcome)
    return cut_lineage(r)


def _outcome_ratings(all_ratings: DataFrame, outcome: str | int) -> DataFrame:
    return all_ratings.where(F.col("outcome") == lt.outcome_number(outcome))


def factor_scores_one_outcome(spark: SparkSession, tables_dir: str, outcome: str = "p_wicket",
                              out_dir: str | None = None) -> DataFrame:
    """Fit one outcome's rank-10 model and score every candidate pair it knows.

    Scores are written as ``((batter_id, bowler_id), score)`` lines sorted by
    batter_id, then bowler_id (a range-partitioned global sort).
    """
    root = output_root(spark, "factor_scores_one_outcome", out_dir)
    r = ratings(spark, tables_dir, outcome)
    model = lt.fit_factors(r)
    scored = lt.score_grid({"score": model})
    path = sub(root, "scores")
    scored.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    write_text(out.orderBy("batter_id", "bowler_id"),
               score_line(F.col("batter_id"), F.col("bowler_id"), F.col("score")), sub(root, "score_lines"))
    return out


def latent_matchup_probs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete the batter x bowler matrix for all eight outcomes and normalise.

    Eight models are fitted concurrently on one checkpointed ratings table,
    then every candidate pair is scored for all eight outcomes in one pass.
    """
    root = output_root(spark, "latent_matchup_probs", out_dir)
    all_r = ratings(spark, tables_dir)
    models = {lt.SCORE_COLUMN[outcome]: model for outcome, model in lt.fit_all(all_r).items()}
    probs = lt.normalize(lt.score_grid(models)).select("batter_id", "bowler_id", *bo.ALL_PROBS)
    return packed_csv_and_reload(probs, sub(root, "latent_probs"))


def prediction_mse(spark: SparkSession, tables_dir: str, outcome: str = "p_wicket") -> DataFrame:
    """Training-pair mean squared error of one outcome's factor model."""
    r = ratings(spark, tables_dir, outcome)
    return lt.mse(lt.fit_factors(r), r)


def persist_factor_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save a fitted model, load it back, and score every candidate pair with both."""
    root = output_root(spark, "persist_factor_model", out_dir)
    model = lt.fit_factors(ratings(spark, tables_dir, "p_wicket"))
    path = sub(root, "model")
    model.write().overwrite().save(path)
    return parquet_and_reload(lt.score_grid({"score": model, "score_loaded": ALSModel.load(path)}), sub(root, "scores"))


def tune_factor_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare settings of the wicket model on pairs it has not seen; fit the best to all ratings and save it."""
    root = output_root(spark, "tune_factor_model", out_dir)
    rated = ratings(spark, tables_dir, "p_wicket")
    compared = lt.compare_settings(rated)
    best = compared.where("chosen").first()
    if best is not None:
        lt.fit_factors(rated, rank=best.rank, reg_param=best.regularisation).write().overwrite().save(sub(root, "model"))
    return compared


def top_bowlers_from_model(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each batter, the k bowlers that the wicket model rates most likely to take the wicket."""
    return lt.top_from_model(lt.fit_factors(ratings(spark, tables_dir, "p_wicket")), k)


def extend_player_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New log players get ids after the largest existing id; existing ids never change."""
    root = output_root(spark, "extend_player_ids", out_dir)
    balls = valid(spark, tables_dir, ["batter", "bowler"])
    names = (balls.select(F.col("batter").alias("player"))
             .unionByName(balls.select(F.col("bowler").alias("player"))))
    extended = idx.extend_dictionary(load(spark, tables_dir, "player_ids"), names)
    return parquet_and_reload(extended.select("player", "player_id", "is_new"), sub(root, "player_ids"))


def backoff_accuracy(spark: SparkSession, tables_dir: str, min_balls: int = mu.RUNS_MIN_BALLS) -> DataFrame:
    """How far each fallback lands from well-supported direct estimates.

    Over pairs with more than ``min_balls`` balls (where the direct estimate
    is trusted for runs and wickets), the mean absolute gap of the cluster-cell
    and the latent estimate to the direct one, for the wicket rate and for
    expected runs per ball; one row per fallback source. Use it to choose the
    fallback and to watch it drift as new logs arrive.
    """
    from creaseline.plans.cluster_jobs import clean_labels

    probs = mu.matchup_probs(valid(spark, tables_dir, PAIR_FIELDS))
    trusted = probs.where(F.col("balls") > min_balls)
    labels = clean_labels(spark, tables_dir)
    by_cluster = bo.cluster_estimates(trusted, labels, bo.cluster_grid(probs, labels))
    by_latent = bo.latent_estimates(trusted, load(spark, tables_dir, "player_ids"), latent_probs(spark, tables_dir))
    return bo.accuracy(trusted, by_cluster, "cluster").unionByName(bo.accuracy(trusted, by_latent, "latent"))
