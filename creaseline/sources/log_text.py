"""Raw match-log text lines -> the eleven positional record fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.sources.tables import LOG_FIELDS, LOG_FIELDS_DDL

# CSV dialect of the log files: comma separated, double quotes around fields
# that hold commas, a doubled quote inside stands for one quote, blanks kept.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def split_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each text line into the record fields with Spark's CSV parser.

    One trailing carriage return is removed first. Ragged records are fine:
    missing trailing fields, and empty fields, are null. Other columns of
    ``lines`` (such as match_id and line_no) are carried through.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    parsed = F.from_csv(text, LOG_FIELDS_DDL, CSV_OPTIONS)
    keep = [c for c in lines.columns if c != line_col]
    return (lines.select(*keep, parsed.alias("_f"))
            .select(*keep, *[F.nullif(F.col(f"_f.{n}"), F.lit("")).alias(n) for n in LOG_FIELDS]))
