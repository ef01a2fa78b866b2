"""Player clustering per role: reproducible seeds and Lloyd's k-means.

Points are players with two features. Each pass assigns every point to its
nearest centroid of its role (the k centroids of a role are array constants of
the plan), then averages each cluster with a partially
combined aggregate; only the k new centroids per role come back to the driver.
There is no join of points with centroids and no per-role task: a hot role or a crowded point costs one partial row per map
task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.numeric import round4
from creaseline.session import cut_lineage

K = 7
SEED = 0
MAX_ITER = 100
COUNTS = range(2, 13)


@dataclass(frozen=True)
class Centroid:
    key: int
    f1: float
    f2: float


Centroids = dict[str, list[Centroid]]


def player_points(stats: DataFrame) -> DataFrame:
    """One point per (role, player): name trimmed, a null feature as 0, repeats once."""
    cleaned = stats.select("role", F.trim(F.col("player")).alias("player"),
                           F.coalesce(F.col("f1"), F.lit(0.0)).alias("f1"),
                           F.coalesce(F.col("f2"), F.lit(0.0)).alias("f2"))
    return (cleaned.groupBy("role", "player").agg(F.min(F.struct("f1", "f2")).alias("p"))
            .select("role", "player", F.col("p.f1").alias("f1"), F.col("p.f2").alias("f2")))


def seed_points(points: DataFrame, k: int = K, seed: int = SEED) -> DataFrame:
    """Up to k distinct starting points per role, chosen reproducibly.

    Each distinct (f1, f2) is named by its smallest player; candidates are
    ordered by ``md5(seed ':' name)``, then f1, f2. The ``row_number <= k``
    filter becomes a window group limit that Spark also applies before the
    shuffle, so each role's candidates are cut to k per map task.
    """
    cand = points.groupBy("role", "f1", "f2").agg(F.min("player").alias("name"))
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("name")))
    w = Window.partitionBy("role").orderBy(order, F.col("f1"), F.col("f2"))
    return (cand.withColumn("seed_key", F.row_number().over(w)).where(F.col("seed_key") <= k)
            .select("role", "seed_key", "f1", "f2"))


def collect_centroids(df: DataFrame, key: str = "seed_key") -> Centroids:
    """Bring a k-per-role centroid table to the driver."""
    out: Centroids = {}
    for row in df.select("role", key, "f1", "f2").collect():
        out.setdefault(row["role"], []).append(Centroid(int(row[key]), float(row["f1"]), float(row["f2"])))
    for role in out:
        out[role].sort(key=lambda c: c.key)
    return out


def _role_arrays(centroids: Centroids) -> tuple[Column, Column, Column]:
    """(keys, f1s, f2s) array columns for the point's role, keys ascending.

    Each role's centroids become array literals; constant arrays are passed to
    generated code as objects, not inlined, so every pass reuses the same
    compiled code and no side table has to be broadcast.
    """
    keys = c1 = c2 = None
    for role, cs in centroids.items():
        cond = F.col("role") == F.lit(role)
        # one SQL text per array: a literal per number costs more driver time than the pass itself
        k, x, y = (F.expr(f"array({', '.join(values)})") for values in (
            [str(c.key) for c in cs], [f"double('{float(c.f1)!r}')" for c in cs], [f"double('{float(c.f2)!r}')" for c in cs]))
        keys = F.when(cond, k) if keys is None else keys.when(cond, k)
        c1 = F.when(cond, x) if c1 is None else c1.when(cond, x)
        c2 = F.when(cond, y) if c2 is None else c2.when(cond, y)
    return keys, c1, c2


def with_nearest(points: DataFrame, centroids: Centroids, out: str = "seed_key") -> DataFrame:
    """Add the key of the nearest centroid of the point's role (Euclidean, unscaled).

    The first minimum of the distance array wins and keys are ascending, so
    ties go to the lowest key; a role without centroids gives null.
    """
    if not centroids:
        return points.withColumn(out, F.lit(None).cast("int"))
    keys, c1, c2 = _role_arrays(centroids)
    f1, f2 = F.col("f1"), F.col("f2")
    staged = points.withColumn("_keys", keys).withColumn("_c1", c1).withColumn("_c2", c2)
    dists = F.transform(F.arrays_zip("_c1", "_c2"), lambda c: F.sqrt(
        (f1 - c["_c1"]) * (f1 - c["_c1"]) + (f2 - c["_c2"]) * (f2 - c["_c2"])))
    staged = staged.withColumn("_d", dists)
    pos = F.array_position(F.col("_d"), F.array_min(F.col("_d"))).cast("int")
    return staged.withColumn(out, F.try_element_at(F.col("_keys"), pos)).drop("_d", "_keys", "_c1", "_c2")


def update(points: DataFrame, centroids: Centroids) -> DataFrame:
    """One Lloyd pass: (role, seed_key, new_f1, new_f2, members); empty clusters vanish."""
    assigned = with_nearest(points, centroids).where(F.col("seed_key").isNotNull())
    return (assigned.groupBy("role", "seed_key")
            .agg(round4(F.avg("f1")).alias("new_f1"), round4(F.avg("f2")).alias("new_f2"),
                 F.count(F.lit(1)).alias("members")))


def one_pass(points: DataFrame, seeds: DataFrame) -> DataFrame:
    """A single pass from ``seeds`` with old and new position and whether it moved."""
    cents = collect_centroids(seeds)
    new = update(points, cents)
    old = seeds.select("role", "seed_key", F.col("f1").alias("old_f1"), F.col("f2").alias("old_f2"))
    return (new.join(old, ["role", "seed_key"])
            .select("role", "seed_key", "old_f1", "old_f2", "new_f1", "new_f2", "members",
                    ((F.col("new_f1") != F.col("old_f1")) | (F.col("new_f2") != F.col("old_f2"))).alias("moved")))


def lloyd(points: DataFrame, seeds: Centroids, max_iter: int = MAX_ITER) -> tuple[Centroids, int]:
    """Iterate passes until no centroid moves or vanishes, or ``max_iter`` passes."""
    cents = seeds
    passes = 0
    while passes < max_iter:
        rows = update(points, cents).collect()
        passes += 1
        new: Centroids = {}
        for r in rows:
            new.setdefault(r["role"], []).append(Centroid(int(r["seed_key"]), float(r["new_f1"]), float(r["new_f2"])))
        for role in new:
            new[role].sort(key=lambda c: c.key)
        moved = any(set(cents.get(role, [])) != set(new.get(role, [])) for role in set(cents) | set(new))
        cents = new
        if not moved:
            break
    return cents, passes


def _in_label_order(cs: list[Centroid]) -> list[Centroid]:
    return sorted(cs, key=lambda c: (c.f1, c.f2, c.key))


def label_centroids(cents: Centroids) -> Centroids:
    """Final labels 1..n per role, numbering centroids by (f1, f2) ascending."""
    return {role: [Centroid(i + 1, c.f1, c.f2) for i, c in enumerate(_in_label_order(cs))] for role, cs in cents.items()}


def assign_labels(points: DataFrame, final: Centroids) -> DataFrame:
    """(role, player, cluster, centroid_f1, centroid_f2) for every point.

    Points are assigned by seed key, as in the passes, so that ties fall the
    same way; the label only names the centroid found.
    """
    rows = [(role, c.key, i + 1, c.f1, c.f2) for role, cs in final.items() for i, c in enumerate(_in_label_order(cs))]
    table = points.sparkSession.createDataFrame(
        rows, "role string, seed_key int, cluster int, centroid_f1 double, centroid_f2 double")
    # k rows per role: a bounded lookup table, broadcast by construction
    return (with_nearest(points, final).join(F.broadcast(table), ["role", "seed_key"], "left")
            .select("role", "player", "cluster", "centroid_f1", "centroid_f2"))


def cluster_players(points: DataFrame, k: int = K, seed: int = SEED, max_iter: int = MAX_ITER):
    """k-means per role from reproducible seeds.

    Returns (labels frame, final centroids by role, passes run). The points are
    checkpointed once, so each pass re-reads materialised files rather than
    replaying the input plan.
    """
    points = cut_lineage(points).persist()
    seeds = collect_centroids(seed_points(points, k, seed))
    final, passes = lloyd(points, seeds, max_iter)
    points.unpersist()
    return assign_labels(points, final), label_centroids(final), passes


def compare_counts(points: DataFrame, counts: range = COUNTS, seed: int = SEED, max_iter: int = MAX_ITER) -> DataFrame:
    """How well each number of clusters fits: (role, k, clusters, within_error, silhouette).

    The numbers are clustered concurrently, as each pass is a short job of its
    own. Distances are squared. The mean squared distance from a point to a
    cluster follows from the cluster's mean and spread, so no two points are
    compared. A player alone in a cluster counts as 0; with a single cluster the
    silhouette is null.
    """
    points = cut_lineage(points)
    seeds = collect_centroids(seed_points(points, max(counts), seed))
    with ThreadPoolExecutor(max_workers=len(counts)) as pool:
        ends = list(pool.map(lambda k: lloyd(points, {role: found[:k] for role, found in seeds.items()}, max_iter)[0], counts))
    # from here on, one k of one role counts as a role of its own
    final = {f"{k} {role}": found for k, end in zip(counts, ends) for role, found in end.items()}
    runs = points.select(F.explode(F.array(*[F.lit(k) for k in counts])).alias("k"), F.col("role").alias("own_role"), "f1", "f2")
    runs = runs.withColumn("role", F.concat_ws(" ", "k", "own_role"))
    centroids = points.sparkSession.createDataFrame(
        [(role, c.key, c.f1, c.f2) for role, found in final.items() for c in found], "role string, seed_key int, c1 double, c2 double")
    placed = with_nearest(runs, final)
    sizes = placed.groupBy("role", "seed_key").agg(
        F.count(F.lit(1)).alias("n"), F.avg("f1").alias("m1"), F.avg("f2").alias("m2"),
        (F.var_pop("f1") + F.var_pop("f2")).alias("spread"))
    error = F.col("n") * ((F.col("m1") - F.col("c1")) ** 2 + (F.col("m2") - F.col("c2")) ** 2 + F.col("spread"))
    clusters = sizes.join(F.broadcast(centroids), ["role", "seed_key"]).groupBy("role").agg(
        F.count(F.lit(1)).cast("int").alias("clusters"), F.sum(error).alias("within_error"),
        F.collect_list(F.struct("seed_key", "n", "m1", "m2", "spread")).alias("found"))

    def distance(c: Column) -> Column:
        return (F.col("f1") - c["m1"]) ** 2 + (F.col("f2") - c["m2"]) ** 2 + c["spread"]

    own = F.filter("found", lambda c: c["seed_key"] == F.col("seed_key"))[0]
    others = F.array_min(F.transform(F.filter("found", lambda c: c["seed_key"] != F.col("seed_key")), distance))
    # at most max(counts) clusters per k and role: a bounded table, broadcast by construction
    measured = placed.join(F.broadcast(clusters), "role").withColumns({"own": own, "b": others}).withColumn(
        "a", F.when(F.col("own.n") > 1, distance(F.col("own")) * F.col("own.n") / (F.col("own.n") - 1)))
    fit = F.when(F.col("clusters") > 1, F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)))
    return measured.groupBy(F.col("own_role").alias("role"), "k").agg(
        F.first("clusters").alias("clusters"), F.first("within_error").alias("within_error"), F.avg(fit).alias("silhouette"))
