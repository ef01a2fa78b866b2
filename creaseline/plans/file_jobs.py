"""Jobs that take their input as files by path: match logs, and the estimates of an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.plans.common import output_root, parquet_and_reload, sub
from creaseline.plans.ingest import write_ball_tables
from creaseline.sources.files import number_in_name, read_lines, read_numbered_lines
from creaseline.sources.log_text import split_log_lines
from creaseline.sources.tuples import parse_feature_lines, parse_label_lines, parse_score_lines


def ingest_match_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Read a folder of match logs, one text file per match named after it, into the deliveries table.

    Each line keeps its number in its file, rejected and empty lines counted.
    Ball records that fail validation go to the quarantine table beside the
    deliveries. Files not named by a number are no match logs.
    """
    root = output_root(spark, "ingest_match_files", out_dir)
    lines = read_numbered_lines(spark, path).select(number_in_name(F.col("file_name")).alias("match_id"), "line_no", "line")
    write_ball_tables(split_log_lines(lines.where("match_id is not null")), root, with_received=False)
    return spark.read.parquet(sub(root, "deliveries"))


def import_estimate_files(spark: SparkSession, labels: str, scores: str, features: str, out_dir: str | None = None) -> DataFrame:
    """Load label, score and feature files by path into clean tables; report how much of each was usable.

    The files lie in folders ``role=ROLE`` or ``outcome=NUMBER``. Per kind and
    part the report counts all lines, the valid ones, and the distinct rows that
    these give. The clean tables are written to ``out_dir``.
    """
    root = output_root(spark, "import_estimate_files", out_dir)
    kinds = [("labels", labels, "role", "string", parse_label_lines), ("scores", scores, "outcome", "int", parse_score_lines),
             ("features", features, "role", "string", parse_feature_lines)]
    report = None
    for kind, path, part, part_type, parse in kinds:
        lines = read_lines(spark, path, part, part_type)
        valid = parse(lines)
        clean = parquet_and_reload(valid.distinct(), sub(root, kind))
        counts = None
        for name, rows in (("lines", lines), ("valid_lines", valid), ("clean_rows", clean)):
            one = rows.groupBy(part).agg(F.count("*").alias(name))
            counts = one if counts is None else counts.join(one, part, "left")
        counts = counts.select(F.lit(kind).alias("kind"), F.col(part).cast("string").alias("part"), "lines",
                               F.coalesce("valid_lines", F.lit(0)).alias("valid_lines"),
                               F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"))
        report = counts if report is None else report.unionByName(counts)
    return report
