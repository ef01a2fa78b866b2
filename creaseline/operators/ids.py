"""Player id dictionaries: dense numbering, encoding and candidate grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.session import cut_lineage


def dense_ids(names: DataFrame, name_col: str = "player", id_col: str = "id", start: int = 0) -> DataFrame:
    """Number the distinct names ``start + 1 ..`` in ascending binary (UTF-8) order.

    Distributed: names are range-partitioned and sorted, each row takes its
    position inside its partition, and a per-partition offset (one row per
    partition, broadcast) turns positions into global ranks. The numbered rows
    are checkpointed before the offsets are computed, so both reads see the
    same partitioning. No task ever holds more than one range of names.
    """
    distinct = names.select(F.col(name_col)).where(F.col(name_col).isNotNull()).distinct()
    ordered = distinct.repartitionByRange(F.col(name_col)).sortWithinPartitions(name_col)
    tagged = cut_lineage(ordered.select(
        name_col, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")))
    # monotonically_increasing_id = (partition index << 33) + position in partition
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(name_col, (F.lit(start) + F.col("_start") + local + F.lit(1)).alias(id_col)))


def player_dictionary(stats: DataFrame) -> DataFrame:
    """(player, id): distinct trimmed names of both roles, numbered 1.. in binary order."""
    names = stats.select(F.trim(F.col("player")).alias("player"))
    return dense_ids(names, "player", "id").select("player", F.col("id").cast("int").alias("id"))


def encode_pairs(probs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace batter and bowler names with dictionary ids; unlisted players drop out."""
    bat = dictionary.select(F.col("player").alias("batter"), F.col("id").alias("batter_id"))
    bowl = dictionary.select(F.col("player").alias("bowler"), F.col("id").alias("bowler_id"))
    rest = [c for c in probs.columns if c not in ("batter", "bowler")]
    return probs.join(bat, "batter").join(bowl, "bowler").select("batter_id", "bowler_id", *rest)


def candidate_pairs(batter_ids: DataFrame, bowler_ids: DataFrame) -> DataFrame:
    """Every ordered (batter_id, bowler_id) of different ids: the scoring grid.

    The grid is the requested output, so its size is quadratic by definition;
    callers restrict each side to the ids they need before calling.
    """
    a = batter_ids.select(F.col("id").alias("batter_id")).distinct()
    b = bowler_ids.select(F.col("id").alias("bowler_id")).distinct()
    return a.join(b, F.col("batter_id") != F.col("bowler_id"))


def extend_dictionary(existing: DataFrame, names: DataFrame) -> DataFrame:
    """Add new names to an id dictionary without changing any existing id.

    New names (not already present, exact match) are numbered after the
    largest existing id, in binary order of the name.
    """
    current = existing.select(F.trim(F.col("player")).alias("player"), "player_id")
    top = current.agg(F.max("player_id")).first()[0] or 0
    new_names = names.select("player").distinct().join(current.select("player"), "player", "left_anti")
    added = dense_ids(new_names, "player", "player_id", start=int(top))
    return (current.withColumn("is_new", F.lit(False))
            .unionByName(added.withColumn("is_new", F.lit(True))))
