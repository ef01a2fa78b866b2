"""Writers: headerless CSV, tuple text, and markers of finished work."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Headerless CSV in column order (the exchange format of the estimate tables)."""
    (df.write.mode(mode).option("header", "false").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("compression", compression).csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def label_line(player: Column, cluster: Column) -> Column:
    """``('NAME', LABEL)``, the form :func:`parse_label_lines` reads."""
    return F.format_string("('%s', %d)", player, cluster)


def score_line(batter_id: Column, bowler_id: Column, score: Column) -> Column:
    """``((A, B), S)``, the form :func:`parse_score_lines` reads."""
    return F.format_string("((%d, %d), %s)", batter_id, bowler_id, score.cast("string"))


def write_text(df: DataFrame, text: Column, path: str, mode: str = "overwrite",
               partition_by: list[str] | None = None) -> None:
    cols = [text.alias("value")] + [F.col(c) for c in (partition_by or [])]
    writer = df.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """A new one-line file that appears only when its text is complete."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    part, whole = hadoop.Path(f"{path}.part-{uuid.uuid4().hex[:12]}"), hadoop.Path(path)
    fs = whole.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(part, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(part, whole):
        raise OSError(f"cannot write {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The line of a marker file; None without the file."""
    if not path_exists(spark, path):
        return None
    java = spark.sparkContext._jvm.java.io
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return java.BufferedReader(java.InputStreamReader(stream)).readLine()
    finally:
        stream.close()
