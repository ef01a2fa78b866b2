"""Choosing and judging models: cluster counts, factor settings and chances in a chase."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from creaseline.operators import chases as ch
from creaseline.operators import clustering as cl
from creaseline.plans import innings_jobs, latent_jobs
from tests.helpers import tables_dir


def silhouette(points, labels):
    """The mean silhouette over squared distances, from all pairs of points."""
    if len(set(labels)) < 2:
        return None
    gaps = ((points[:, None] - points[None]) ** 2).sum(2)
    total = 0.0
    for i, own in enumerate(labels):
        if (labels == own).sum() > 1:
            a = gaps[i][labels == own].sum() / ((labels == own).sum() - 1)
            b = min(gaps[i][labels == other].mean() for other in set(labels) - {own})
            total += (b - a) / max(a, b)
    return total / len(points)


def test_cluster_counts_match_single_runs_and_all_pairs(spark):
    """One role with clouds, copies and a far player, one with two players, one with a single place."""
    rng = random.Random(3)
    rows = [("bat", f"p{i}", rng.gauss(20 * (i % 4), 2), rng.gauss(9 * (i % 3), 1)) for i in range(60)]
    rows += [("bat", f"same{i}", 5.0, 5.0) for i in range(6)] + [("bat", "far", 900.0, 0.1)]
    rows += [("bowl", "a", 1.0, 2.0), ("bowl", "b", 4.0, 6.0), ("keeper", "c", 0.1, 0.1), ("keeper", "d", 0.1, 0.1)]
    stats = spark.createDataFrame(rows + rows[:9], "role string, player string, f1 double, f2 double")
    points = cl.player_points(stats)
    got = {(r.role, r.k): r for r in cl.compare_counts(points).collect()}
    assert got.keys() == {(role, k) for role in ("bat", "bowl", "keeper") for k in range(2, 13)}
    for k in (2, 5, 12):
        labels = cl.cluster_players(points, k)[0].join(points, ["role", "player"]).toPandas()
        for role, own in labels.groupby("role"):
            at, row = own[["f1", "f2"]].to_numpy(), got[role, k]
            assert row.clusters == own.cluster.nunique()
            error = ((at - own[["centroid_f1", "centroid_f2"]].to_numpy()) ** 2).sum()
            assert row.within_error == pytest.approx(error, abs=1e-9)
            expected = silhouette(at, own.cluster.to_numpy())
            assert row.silhouette == (None if expected is None else pytest.approx(expected))


def test_cluster_counts_of_no_players(spark):
    assert cl.compare_counts(spark.createDataFrame([], "role string, player string, f1 double, f2 double")).count() == 0


def test_tuned_model_is_saved(spark, scratch):
    rows = latent_jobs.tune_factor_model(spark, tables_dir("sf0.001"), scratch).collect()
    best, = (r for r in rows if r.chosen)
    assert len(rows) == 9 and ALSModel.load(os.path.join(scratch, "model")).rank == best.rank


def test_win_chances_beat_the_average(spark, scratch):
    got = innings_jobs.chase_win_chances(spark, tables_dir("sf0.01"), scratch)
    error, spread, lowest, highest, rows = got.select("win_chance", F.col("won").cast("double").alias("won")).agg(
        F.avg((F.col("win_chance") - F.col("won")) ** 2), F.var_pop("won"), F.min("win_chance"), F.max("win_chance"), F.count("win_chance")).first()
    assert error < 0.8 * spread and 0 <= lowest <= highest <= 1
    assert rows == got.count() == innings_jobs.chase_cutoff(spark, tables_dir("sf0.01")).count()
    model = PipelineModel.load(os.path.join(scratch, "model"))
    live = spark.createDataFrame([(6, 5, 40), (60, 9, 30)], "balls_left int, wickets_left int, runs_needed long")
    lost, won = (r.win_chances[1] for r in model.transform(live).collect())
    assert lost < 0.2 and won > 0.8


def test_no_match_is_rated_by_its_own_result(spark):
    """Flipping one match's result must not move its own chances; a single match has none."""
    rng, schema = random.Random(1), "match_id long, line_no int, balls_left int, wickets_left int, runs_needed long, won boolean"
    rows = [(m, i, 120 - i, 10 - i // 15, 60 + 20 * (m % 5) - i + rng.randrange(9), m % 5 < 2) for m in range(12) for i in range(0, 90, 9)]
    flipped = [(*r[:-1], not r[-1]) if r[0] == 7 else r for r in rows]

    def chances(data):
        return {(r.match_id, r.line_no): r.win_chance for r in ch.win_chances(spark.createDataFrame(data, schema))[0].collect()}

    before, after = chances(rows), chances(flipped)
    assert all(before[k] == pytest.approx(after[k], abs=1e-9) for k in before if k[0] == 7)
    assert any(abs(before[k] - after[k]) > 1e-3 for k in before if k[0] != 7)
    assert set(chances(rows[:10]).values()) == {None}
    assert None not in chances(rows[:20]).values()
    assert chances([]) == {}
