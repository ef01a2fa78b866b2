"""Helpers shared by the jobs: table loading, output folders, write-and-reload."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creaseline.session import read_table, work_dir
from creaseline.sources.sinks import write_csv, write_parquet


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def output_root(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Where a job writes: the given folder, else a new folder under the checkpoint dir."""
    return out_dir if out_dir else work_dir(spark, job)


def csv_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write headerless CSV for other tools; serve the result from a Parquet copy beside it.

    Parquet returns every name exactly, also with line breaks or blanks that
    CSV readers treat in their own ways.
    """
    out = parquet_and_reload(df, f"{path}_table")
    write_csv(out, path)
    return out


def packed_csv_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a large table of numbers once, as compressed headerless CSV, which returns every number exactly."""
    write_csv(df, path, compression="gzip")
    return df.sparkSession.read.schema(df.schema).csv(path)


def parquet_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    write_parquet(df, path, partition_by=partition_by)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)


def sub(root: str, name: str) -> str:
    return os.path.join(root, name)
