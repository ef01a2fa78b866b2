"""Text files read by path, with what their paths and line positions say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.session import cut_lineage


def read_lines(spark: SparkSession, path: str, part: str | None = None, part_type: str = "string") -> DataFrame:
    """Every line of the text files under ``path``, empty ones too; lines end at line feeds only.

    With ``part``, the files lie in folders named ``part=VALUE``, and the value
    becomes a column.
    """
    schema = "line string" + (f", {part} {part_type}" if part else "")
    return spark.read.schema(schema).option("lineSep", "\n").text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no (from 1) and line of every line under ``path``.

    Large files are read in several splits. A line's number is its place in its
    split, plus the lines of the file's earlier splits; only one row per split is
    needed for that, so no task has to see a whole file. The lines are
    checkpointed, so that places and sums rest on the same splits.
    """
    split = ["file", "split_start"]
    lines = cut_lineage(read_lines(spark, path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"), F.monotonically_increasing_id().alias("at"), "line"))
    earlier = Window.partitionBy("file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.min("at").alias("first"), F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    number = F.col("before") + F.col("at") - F.col("first") + 1
    return lines.join(splits, split).select("file_name", number.cast("int").alias("line_no"), "line")


def number_in_name(file_name: Column) -> Column:
    """The whole number that a file is named after, any ending aside; null for other names."""
    return F.regexp_extract(file_name, r"^([0-9]+)(\.[^.]*)?\z", 1).try_cast("bigint")
