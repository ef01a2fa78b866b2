"""Parsers for the tuple-text files that label and score jobs exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.sources.log_text import CSV_OPTIONS

# ('NAME', LABEL): blanks allowed around each part; the name runs from the
# first to the last single quote, so it may hold an apostrophe itself.
LABEL_LINE = r"^\( *'(.*)' *, *([+-]?[0-9]+) *\)\z"

# ((A, B), S): two integer ids and a score that may be signed, in exponent
# form, or nan / inf in any case.
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[nN][aA][nN]|-?[iI][nN][fF]"
SCORE_LINE = r"^\(\( *([+-]?[0-9]+) *, *([+-]?[0-9]+) *\) *, *(" + _NUMBER + r") *\)\z"


def parse_label_lines(labels: DataFrame, line_col: str = "line") -> DataFrame:
    """``('NAME', 3)`` lines -> (role columns..., player, cluster); invalid lines dropped.

    One trailing carriage return is removed and outer blanks trimmed. The
    player name is trimmed of blanks; case and Unicode are kept.
    """
    text = F.trim(F.regexp_replace(F.col(line_col), r"\r\z", ""))
    keep = [c for c in labels.columns if c != line_col]
    parsed = labels.select(
        *keep,
        F.when(text.rlike(LABEL_LINE), F.trim(F.regexp_extract(text, LABEL_LINE, 1))).alias("player"),
        F.when(text.rlike(LABEL_LINE),
               F.regexp_extract(text, LABEL_LINE, 2).try_cast("int")).alias("cluster"))
    return parsed.where(F.col("cluster").isNotNull() & (F.col("player") != ""))


def parse_score_number(text):
    """A score token -> double; nan, inf and -inf (any case) become the special values."""
    low = F.lower(text)
    return (F.when(low.rlike(r"^nan\z"), F.lit(float("nan")))
            .when(low.rlike(r"^-inf\z"), F.lit(float("-inf")))
            .when(low.rlike(r"^inf\z"), F.lit(float("inf")))
            .otherwise(text.try_cast("double")))


def parse_score_lines(scores: DataFrame, line_col: str = "line") -> DataFrame:
    """``((A, B), S)`` lines -> (other columns..., batter_id, bowler_id, score)."""
    text = F.trim(F.col(line_col))
    keep = [c for c in scores.columns if c != line_col]
    staged = scores.select(
        *keep,
        F.when(text.rlike(SCORE_LINE), F.regexp_extract(text, SCORE_LINE, 1)).alias("_a"),
        F.regexp_extract(text, SCORE_LINE, 2).alias("_b"),
        F.regexp_extract(text, SCORE_LINE, 3).alias("_score_text"))
    out = staged.select(
        *keep,
        F.col("_a").try_cast("bigint").alias("batter_id"),
        F.col("_b").try_cast("bigint").alias("bowler_id"),
        parse_score_number(F.col("_score_text")).alias("score"))
    return out.where(F.col("batter_id").isNotNull() & F.col("bowler_id").isNotNull()
                     & F.col("score").isNotNull())


# A feature: a decimal number, signed or in exponent form if need be.
FEATURE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_feature_lines(features: DataFrame, line_col: str = "line") -> DataFrame:
    """``player,f1,f2`` lines -> (other columns..., player, f1, f2); an empty feature is null.

    Lines without a player, or with a feature that is no finite number, are dropped.
    """
    keep = [c for c in features.columns if c != line_col]
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    fields = features.select(*keep, F.from_csv(text, "player STRING, f1 STRING, f2 STRING", CSV_OPTIONS).alias("_f"))
    out, valid = [F.trim("_f.player").alias("player")], F.coalesce(F.trim("_f.player"), F.lit("")) != ""
    for name in ("f1", "f2"):
        given = F.coalesce(F.col(f"_f.{name}"), F.lit(""))
        number = F.when(given.rlike(FEATURE), given.try_cast("double"))
        valid = valid & ((given == "") | F.coalesce(F.abs(number) < float("inf"), F.lit(False)))
        out.append(number.alias(name))
    return fields.where(valid).select(*keep, *out)
