"""Exact nearest neighbours of players by their two features, without comparing all pairs.

Players at one point are looked up once. Points are dealt to square cells, and a
point is compared with those of its own cell and the eight around it. These
reach at least one cell's width in every direction, so neighbours within that
distance are final. Points that found too few go on with cells twice as wide.
The first width keeps even the fullest cell small, and a point only goes on
where few others are near, so crowded regions are settled in small cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.session import cut_lineage

POINT = ["role", "f1", "f2"]
CELL_POINTS = 64
MAX_HALVINGS = 40


def recorded_points(stats: DataFrame) -> DataFrame:
    """One point per (role, player) with a record: both features finite, and not both zero.

    Of a name with several points, the smallest by (f1, f2) stays.
    """
    given = [F.abs(F.col(c)) < float("inf") for c in ("f1", "f2")]
    return (stats.select("role", F.trim("player").alias("player"), "f1", "f2")
            .where(given[0] & given[1] & ((F.col("f1") != 0) | (F.col("f2") != 0)))
            .groupBy("role", "player").agg(F.min(F.struct("f1", "f2")).alias("p")).select("role", "player", "p.*"))


def _cell(side: Column | float, low: tuple[float, float]) -> list[Column]:
    return [F.floor((F.col(c) - x) / side) for c, x in zip(("f1", "f2"), low)]


def _first_width(places: DataFrame, low: tuple[float, float], extent: float) -> float:
    """The widest cell, by halving the whole extent, that holds few points wherever it lies."""
    level = F.explode(F.sequence(F.lit(0), F.lit(MAX_HALVINGS)))
    dealt = places.select(*POINT, level.alias("level")).withColumn("side", extent / F.pow(F.lit(2.0), "level"))
    x, y = _cell(F.col("side"), low)
    fullest = dealt.groupBy("level", "role", x, y).agg(F.count("*").alias("n")).groupBy("level").agg(F.max("n").alias("n"))
    fit = fullest.where(F.col("n") <= CELL_POINTS).agg(F.min("level")).first()[0]
    return extent / 2.0 ** (MAX_HALVINGS if fit is None else fit)


def _near(asking: DataFrame, names: DataFrame, low: tuple[float, float], side: float, k: int) -> DataFrame:
    """The k nearest players (distance, player) of each asking point within its cell and those around it."""
    x, y = _cell(side, low)
    around = F.explode(F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    asked = asking.select(*POINT, around.alias("cell"))
    found = names.select("role", F.struct(x.alias("x"), y.alias("y")).alias("cell"), F.col("f1").alias("g1"), F.col("f2").alias("g2"), "names")
    d1, d2 = F.col("f1") - F.col("g1"), F.col("f2") - F.col("g2")
    by_point = Window.partitionBy(*POINT).orderBy("distance", "player")
    return (asked.join(found, ["role", "cell"]).select(*POINT, F.sqrt(d1 * d1 + d2 * d2).alias("distance"), F.explode("names").alias("player"))
            .withColumn("n", F.row_number().over(by_point)).where(F.col("n") <= k)
            .groupBy(*POINT).agg(F.array_sort(F.collect_list(F.struct("distance", "player"))).alias("near")))


def nearest_players(points: DataFrame, k: int = 10) -> DataFrame:
    """role, player, rank, neighbour and distance of each player's k nearest others of the same role.

    Distances are Euclidean on the features as they are; equal ones are ordered
    by name. Players of a role with fewer than k others get all of them.
    """
    points = cut_lineage(points.select("role", "player", "f1", "f2"))
    # k + 1 names per point are enough for everyone: a player's own name drops out
    first = Window.partitionBy(*POINT).orderBy("player")
    names = cut_lineage(points.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                        .groupBy(*POINT).agg(F.collect_list("player").alias("names")))
    box = names.agg(F.min("f1"), F.min("f2"), F.max("f1"), F.max("f2")).first()
    low = (box[0] or 0.0, box[1] or 0.0)
    extent = max((box[2] or 0.0) - low[0], (box[3] or 0.0) - low[1]) * 1.001 or 1.0
    side, asking, settled = _first_width(names, low, extent), names.select(*POINT), None
    while True:
        near = cut_lineage(asking.join(_near(asking, names, low, side, k + 1), POINT, "left"))
        whole = side >= extent
        # a little less than the cell's width, for rounding when points are dealt to cells
        final = F.lit(True) if whole else F.coalesce(
            (F.size("near") > k) & (F.element_at("near", -1).distance < side * 0.999), F.lit(False))
        settled = near.where(final) if settled is None else settled.unionByName(near.where(final))
        asking = near.where(~final).select(*POINT)
        if whole or asking.isEmpty():
            break
        side *= 2
    others = F.slice(F.filter("near", lambda x: x.player != F.col("player")), 1, k)
    return (points.join(settled, POINT).select("role", "player", F.posexplode(others).alias("i", "x"))
            .select("role", "player", (F.col("i") + 1).alias("rank"), F.col("x.player").alias("neighbour"), "x.distance"))
