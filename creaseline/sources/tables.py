"""Declared schemas of the input tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# The eleven positional fields of a match-log record, in file order.
LOG_FIELDS = ["kind", "innings", "over_ball", "team", "batter", "non_striker", "bowler",
              "runs", "extras", "dismissal_kind", "player_out"]


def _strings(names):
    return [StructField(n, StringType()) for n in names]


BALL_LOG = StructType(
    [StructField("match_id", LongType()), StructField("line_no", IntegerType())]
    + _strings(LOG_FIELDS)
    + [StructField("received_at", TimestampType())])

LOG_LINES = StructType([StructField("match_id", LongType()), StructField("line_no", IntegerType()),
                        StructField("line", StringType())])

LINEUPS = StructType([StructField("match_id", LongType()), StructField("innings", IntegerType()),
                      StructField("batting_team", StringType()),
                      StructField("batting_order", ArrayType(StringType())),
                      StructField("bowling_plan", ArrayType(StringType()))])

PLAYER_STATS = StructType([StructField("player", StringType()), StructField("role", StringType()),
                           StructField("f1", DoubleType()), StructField("f2", DoubleType())])

PLAYER_IDS = StructType([StructField("player", StringType()), StructField("player_id", LongType())])

PLAYER_LABELS = StructType([StructField("role", StringType()), StructField("line", StringType())])

PAIR_SCORES = StructType([StructField("outcome", IntegerType()), StructField("line", StringType())])

SCHEMAS = {
    "ball_log": BALL_LOG,
    "log_lines": LOG_LINES,
    "lineups": LINEUPS,
    "player_stats": PLAYER_STATS,
    "player_ids": PLAYER_IDS,
    "player_labels": PLAYER_LABELS,
    "pair_scores": PAIR_SCORES,
}

# A log record's fields as a DDL string, for parsing raw text lines.
LOG_FIELDS_DDL = ", ".join(f"{n} STRING" for n in LOG_FIELDS)


def read_headerless_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headerless, positional CSV table (features, ids, labels, estimates) read
    with a declared schema; nothing is inferred."""
    return spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(path)
