"""Non-SQL operators checked against brute force, laws and round trips."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.operators import clustering as cl
from creaseline.operators import ids as idx
from creaseline.plans import cluster_jobs, latent_jobs, matchup_jobs
from tests.helpers import tables_dir


def points_df(spark, pts, role="bat"):
    return spark.createDataFrame([(role, f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                 "role string, player string, f1 double, f2 double")


def test_nearest_prefers_lowest_key_on_ties(spark):
    pts = points_df(spark, [(1, 0)])
    cents = {"bat": [cl.Centroid(1, 0.0, 0.0), cl.Centroid(2, 2.0, 0.0)]}
    assert cl.with_nearest(pts, cents).first().seed_key == 1


def test_lloyd_converges_from_given_seeds(spark):
    pts = points_df(spark, [(0, 0), (0, 2), (10, 0), (10, 2)])
    seeds = {"bat": [cl.Centroid(1, 0.0, 0.0), cl.Centroid(2, 10.0, 0.0)]}
    final, passes = cl.lloyd(pts, seeds)
    assert sorted((c.f1, c.f2) for c in final["bat"]) == [(0.0, 1.0), (10.0, 1.0)]
    assert passes == 2


def brute_kmeans(points, seeds, max_iter=100):
    """Lloyd's iterations in plain Python, for comparison."""
    cents = dict(seeds)
    for _ in range(max_iter):
        groups = {}
        for x, y in points:
            best = min(cents, key=lambda k: (math.sqrt((x - cents[k][0]) ** 2 + (y - cents[k][1]) ** 2), k))
            groups.setdefault(best, []).append((x, y))
        new = {k: (math.floor(sum(p[0] for p in v) / len(v) * 1e4 + 0.5 + 1e-7) / 1e4,
                   math.floor(sum(p[1] for p in v) / len(v) * 1e4 + 0.5 + 1e-7) / 1e4) for k, v in groups.items()}
        if new == cents:
            break
        cents = new
    return cents


def test_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = [(float(round(x, 3)), float(round(y, 3))) for x, y in rng.normal(size=(60, 2)) * 10]
    pts += [(0.0, 0.0)] * 5
    df = cl.player_points(points_df(spark, pts))
    seeds = cl.collect_centroids(cl.seed_points(df, 4))
    final, _ = cl.lloyd(df, seeds)
    expected = brute_kmeans(pts, {c.key: (c.f1, c.f2) for c in seeds["bat"]})
    got = {c.key: (c.f1, c.f2) for c in final["bat"]}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k] == pytest.approx(expected[k], abs=1e-4)


def test_seeds_are_distinct_and_at_most_k(spark):
    df = cl.player_points(points_df(spark, [(0, 0)] * 5 + [(1, 1), (2, 2)]))
    seeds = cl.seed_points(df, 7).collect()
    assert len(seeds) == 3 and len({(s.f1, s.f2) for s in seeds}) == 3


def test_player_cluster_laws(spark, scratch):
    folder = tables_dir("sf0.001")
    labels = cluster_jobs.player_cluster_labels(spark, folder, out_dir=scratch).collect()
    pts = {(r.role, r.player): (r.f1, r.f2) for r in cluster_jobs.points(spark, folder).collect()}
    assert len(labels) == len(pts)
    by_role = {}
    for r in labels:
        by_role.setdefault(r.role, {})[r.cluster] = (r.centroid_f1, r.centroid_f2)
    for role, cents in by_role.items():
        assert len(cents) <= 7
        members = {}
        for r in labels:
            if r.role != role:
                continue
            x, y = pts[(role, r.player)]
            d = {k: math.dist((x, y), c) for k, c in cents.items()}
            assert d[r.cluster] == pytest.approx(min(d.values()))
            members.setdefault(r.cluster, []).append((x, y))
        for k, v in members.items():
            mean = (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v))
            assert cents[k] == pytest.approx(mean, abs=1e-4)
    lines = spark.read.text(os.path.join(scratch, "label_lines")).count()
    assert lines == len(labels)


def test_dense_ids_are_binary_order_ranks(spark):
    names = ["b", "a", "Z", "ä", "a b", "é", "b", "", "Ω", "zz"] * 3
    df = spark.createDataFrame([(n,) for n in names], "player string").repartition(5)
    got = {r.player: r.id for r in idx.dense_ids(df, "player", "id").collect()}
    expected = {n: i + 1 for i, n in enumerate(sorted(set(names), key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_extend_dictionary_keeps_ids(spark):
    existing = spark.createDataFrame([("A ", 10), ("B", 3)], "player string, player_id long")
    names = spark.createDataFrame([("A",), ("C",), ("D",), ("C",)], "player string")
    got = {r.player: (r.player_id, r.is_new) for r in idx.extend_dictionary(existing, names).collect()}
    assert got["A"] == (10, False) and got["B"] == (3, False)
    assert sorted(v[0] for k, v in got.items() if v[1]) == [11, 12]


def test_candidate_pairs(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert sorted(tuple(r) for r in idx.candidate_pairs(ids, ids).collect()) == \
        [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]


def test_persisted_model_scores_the_same(spark, scratch):
    persist = latent_jobs.persist_factor_model(spark, tables_dir("sf0.001"), out_dir=scratch).collect()
    assert persist and all(r.score == r.score_loaded for r in persist)


def test_latent_probability_laws(spark, scratch):
    rows = latent_jobs.latent_matchup_probs(spark, tables_dir("sf0.001"), out_dir=scratch).collect()
    assert rows
    for r in rows:
        ps = [r[f"p{i}"] for i in range(7)]
        assert all(p >= 0 for p in ps)
        assert sum(ps) == pytest.approx(1.0) or sum(ps) == 0
        assert 0 <= r.p_wicket <= 0.5


def test_prediction_mse_counts_every_rating(spark):
    """The model explains part of what tells pairs apart: its error is below 0.7 times the ratings' variance."""
    row = latent_jobs.prediction_mse(spark, tables_dir("sf0.001")).first()
    ratings = latent_jobs.encoded(spark, tables_dir("sf0.001")).agg(F.count("*").alias("n"), F.var_pop("p_wicket").alias("v")).first()
    assert row.pairs == ratings.n and 0 <= row.mse < 0.7 * ratings.v


def test_approximate_distinct_counts_within_bounds(spark):
    folder = tables_dir("sf0.01")
    balls = matchup_jobs.valid(spark, folder)
    exact = {r.batter: r.n for r in balls.groupBy("batter").agg(F.count_distinct("bowler").alias("n")).collect()}
    approx = {r.batter: r.opponents for r in matchup_jobs.approx_distinct_opponents(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n < 10 else abs(approx[k] - n) <= 0.05 * n
    seasons = {r.season: (r.balls, r.pairs) for r in matchup_jobs.approx_distinct_pairs_per_season(spark, folder).collect()}
    assert sum(b for b, _ in seasons.values()) == balls.count()


def test_approximate_quantiles_within_rank_bound(spark):
    folder = tables_dir("sf0.01")
    from creaseline.operators import matches as mt
    from creaseline.plans.ingest import ball_log

    raw = ball_log(spark, folder)
    totals = mt.innings_totals(matchup_jobs.valid(spark, folder)).join(
        mt.match_info(raw).select("match_id", "season"), "match_id", "left")
    groups = {}
    for r in totals.collect():
        groups.setdefault((r.season, r.innings), []).append(r.runs)
    for r in matchup_jobs.approx_innings_total_quantiles(spark, folder).collect():
        values = sorted(groups[(r.season, r.innings)])
        n = len(values)
        assert r.innings_count == n
        for q, got in [(0.5, r.q50), (0.9, r.q90)]:
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_backoff_accuracy_matches_brute_force(spark):
    folder = tables_dir("sf0.001")
    got = {r.source: r for r in latent_jobs.backoff_accuracy(spark, folder).collect()}
    probs = {(r.batter, r.bowler): r for r in matchup_jobs.direct_probs(spark, folder).collect() if r.balls > 6}
    labels = cluster_jobs.clean_labels(spark, folder)
    grid = {(r.bat_cluster, r.bowl_cluster): r for r in cluster_jobs.grid(spark, folder).collect()}
    bat, bowl = {}, {}
    for r in labels.collect():
        target = bat if r.role == "bat" else bowl
        target[r.player] = min(target.get(r.player, r.cluster), r.cluster)
    gaps = [abs(p.p_wicket - grid[(bat[b], bowl[w])].p_wicket) for (b, w), p in probs.items()
            if b in bat and w in bowl and (bat[b], bowl[w]) in grid]
    assert got["cluster"].pairs == len(gaps)
    if gaps:
        assert got["cluster"].mae_p_wicket == pytest.approx(sum(gaps) / len(gaps))
    assert set(got) == {"cluster", "latent"}


def test_ties_between_centroids_go_to_the_lowest_seed(spark):
    points = spark.createDataFrame([("bat", "a", 0.0, 0.0), ("bat", "b", 1.0, 0.0), ("bat", "c", 3.0, 0.0)],
                                   "role string, player string, f1 double, f2 double")
    final, _ = cl.lloyd(points, {"bat": [cl.Centroid(1, 2.0, 0.0), cl.Centroid(2, 0.0, 0.0)]})
    found = {r.player: (r.cluster, r.centroid_f1) for r in cl.assign_labels(points, final).collect()}
    assert found == {"a": (1, 0.0), "b": (2, 2.0), "c": (2, 2.0)}


def test_labels_of_names_with_line_breaks(spark, scratch):
    """Names made up for the test; written as text lines they would fall apart."""
    points = spark.createDataFrame([("bat", "A\nB", 1.0, 2.0), ("bat", "C'D", 3.0, 4.0)], "role string, player string, f1 double, f2 double")
    assert {r.player for r in cluster_jobs._cluster(points, scratch).collect()} == {"A\nB", "C'D"}
