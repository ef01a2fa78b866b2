"""Raw log records -> validated, de-duplicated deliveries.

A record is a ball when its kind, trimmed and lower-cased, is ``ball``. It is a
*valid* ball when its runs are one digit 0..6, its batter and bowler are
non-empty after stripping blanks and quotes, its innings is an integer and its
over is ``digits.digits``. Every other ball record is quarantined with the
first rule it fails. A line stored more than once counts once, at its earliest
arrival.

Partitioning: records are hash-partitioned by ``match_id`` before the
de-duplication, so the de-duplication, every per-innings window and every
per-match aggregate downstream reuse one exchange. A match is a few hundred
lines, so no partition key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.outcomes import is_wicket_kind
from creaseline.functions.text import clean_name, clean_optional_name, empty_as_null
from creaseline.sources.tables import LOG_FIELDS

KEYS = ["match_id", "line_no"]

IDS_PER_BUCKET = 256
MATCH_BUCKETS = 64

# Quality reasons, in the order the rules are checked.
REASONS = ["bad_runs", "no_batter", "no_bowler", "bad_innings", "bad_over_ball"]

DELIVERY_COLUMNS = ["match_id", "line_no", "innings", "over_no", "ball_in_over", "team", "batter",
                    "non_striker", "bowler", "runs", "extras", "dismissal_kind", "is_wicket"]

_INT = r"^[+-]?[0-9]+\z"
_OVER = r"^[0-9]+\.[0-9]+\z"


def record_kind(col: Column | str = "kind") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def validation_reason() -> Column:
    runs = F.trim(F.col("runs"))
    batter = clean_name("batter")
    bowler = clean_name("bowler")
    innings = F.trim(F.col("innings"))
    over = F.trim(F.col("over_ball"))
    return (F.when(~F.coalesce(runs.rlike(r"^[0-6]\z"), F.lit(False)), "bad_runs")
            .when(F.coalesce(batter, F.lit("")) == "", "no_batter")
            .when(F.coalesce(bowler, F.lit("")) == "", "no_bowler")
            .when(~F.coalesce(innings.rlike(_INT) & innings.try_cast("int").isNotNull(), F.lit(False)),
                  "bad_innings")
            .when(~F.coalesce(over.rlike(_OVER), F.lit(False)), "bad_over_ball")
            .otherwise("valid"))


def clean_fields() -> list[Column]:
    over = F.trim(F.col("over_ball"))
    extras = F.trim(F.col("extras"))
    kind = empty_as_null(F.lower(F.trim(F.col("dismissal_kind"))))
    return [
        F.trim(F.col("innings")).try_cast("int").alias("innings"),
        F.split_part(over, F.lit("."), F.lit(1)).try_cast("int").alias("over_no"),
        F.split_part(over, F.lit("."), F.lit(2)).try_cast("int").alias("ball_in_over"),
        F.trim(F.col("team")).alias("team"),
        clean_name("batter").alias("batter"),
        clean_optional_name("non_striker").alias("non_striker"),
        clean_name("bowler").alias("bowler"),
        F.trim(F.col("runs")).try_cast("int").alias("runs"),
        F.when(extras.rlike(_INT), extras.try_cast("int")).alias("extras"),
        kind.alias("dismissal_kind"),
        is_wicket_kind(kind).alias("is_wicket"),
        clean_optional_name("player_out").alias("player_out"),
    ]


def first_arrival(df: DataFrame, keys: list[str] = KEYS, time_col: str = "received_at") -> DataFrame:
    """One row per key, at its earliest ``time_col``.

    Rows sharing a key are copies, so grouping by the key and every other
    column keeps one row per key; only the arrival time is aggregated. This is
    a hash aggregate (no sort), combined map side, over just the columns the
    caller selected.
    """
    rest = [c for c in df.columns if c not in keys and c != time_col]
    if time_col not in df.columns:
        return df.distinct()
    return (df.groupBy(*keys, *rest).agg(F.min(time_col).alias(time_col))
            .select(*keys, time_col, *rest))


def by_match(df: DataFrame) -> DataFrame:
    """Hash-partition by match so per-match work downstream needs no new exchange.

    Log lines compress well, so a partition that is small on disk can be large
    in memory: partitions are not joined, and the session's full number is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "match_id")


def match_bucket() -> Column:
    """The bucket that stored lines of a match lie in: neighbouring ids share one, and however far ids spread, the buckets stay few."""
    return F.pmod(F.floor(F.col("match_id") / IDS_PER_BUCKET), F.lit(MATCH_BUCKETS))


def by_bucket(df: DataFrame) -> DataFrame:
    """Deal rows by match to tasks that each write one bucket; a bucket's matches lie in even shares."""
    shares = -(-int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // MATCH_BUCKETS)
    share = match_bucket() * shares + F.pmod(F.xxhash64("match_id"), F.lit(shares))
    return (df.select("*", match_bucket().alias("bucket"), F.coalesce(share, F.lit(0)).cast("int").alias("share"))
            .repartitionById(shares * MATCH_BUCKETS, "share"))


def _projected(raw: DataFrame, with_received: bool) -> DataFrame:
    balls = raw.where(record_kind("kind") == "ball")
    time = [F.col("received_at")] if with_received else []
    return balls.select(*KEYS, *time, validation_reason().alias("reason"), *clean_fields(),
                        *[F.col(c).alias(f"raw_{c}") for c in LOG_FIELDS])


def _dedupe(df: DataFrame) -> DataFrame:
    return first_arrival(by_match(df))


def ball_records(raw: DataFrame, with_received: bool = True) -> DataFrame:
    """Distinct ball records with their cleaned fields and validation ``reason``.

    ``raw`` has the positional log fields plus ``match_id`` and ``line_no``
    (and ``received_at`` when ``with_received``). Each (match_id, line_no) is
    kept once. Only the raw fields of ball records are shuffled; the cleaned
    ones are worked out afterwards.
    """
    time = ["received_at"] if with_received else []
    balls = raw.where(record_kind("kind") == "ball").select(*KEYS, *time, *LOG_FIELDS)
    return _projected(_dedupe(balls), with_received)


def checked_lines(lines: DataFrame) -> DataFrame:
    """:func:`ball_records` of lines that are known to be distinct, so nothing is shuffled."""
    return _projected(lines, True)


def valid_balls(raw: DataFrame, with_received: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Validated deliveries, one row per valid ball.

    ``columns`` picks the delivery columns a caller needs (default: all, plus
    ``player_out``); only those are read, shuffled and de-duplicated. Validity
    depends only on a record's own fields, so invalid records are dropped
    before the shuffle.
    """
    time = ["received_at"] if with_received else []
    wanted = columns if columns is not None else DELIVERY_COLUMNS[2:] + ["player_out"]
    wanted = [c for c in wanted if c not in KEYS and c != "received_at"]
    # a valid ball always names both players; stating it lets joins on the
    # names infer nothing new, so branches of one job share a single scan
    ok = (F.col("reason") == "valid") & F.col("batter").isNotNull() & F.col("bowler").isNotNull()
    valid = _projected(raw, with_received).where(ok).select(*KEYS, *time, *wanted)
    return _dedupe(valid)


def deliveries(raw: DataFrame) -> DataFrame:
    """The deliveries table in its published column order."""
    return valid_balls(raw).select(*DELIVERY_COLUMNS, "received_at")


def quarantine(raw: DataFrame, with_received: bool = True) -> DataFrame:
    """Invalid ball records, each once, with the first rule they fail and their raw fields."""
    time = ["received_at"] if with_received else []
    bad = _projected(raw, with_received).where(F.col("reason") != "valid").select(
        *KEYS, *time, "reason", *[f"raw_{c}" for c in LOG_FIELDS])
    return (_dedupe(bad)
            .select(*KEYS, "reason", *[F.col(f"raw_{c}").alias(c) for c in LOG_FIELDS], *time))


def accepted(records: DataFrame) -> DataFrame:
    """The deliveries among :func:`ball_records`."""
    time = [c for c in records.columns if c == "received_at"]
    return records.where(F.col("reason") == "valid").select(*DELIVERY_COLUMNS, *time)


def rejected(records: DataFrame) -> DataFrame:
    """The quarantined ones among :func:`ball_records`, with their raw fields."""
    time = [c for c in records.columns if c == "received_at"]
    return records.where(F.col("reason") != "valid").select(
        *KEYS, "reason", *[F.col(f"raw_{c}").alias(c) for c in LOG_FIELDS], *time)


def quality_counts(raw: DataFrame) -> DataFrame:
    """Distinct ball records per first failing rule (``valid`` when none fails)."""
    recs = _projected(raw, False).select(*KEYS, "reason")
    return _dedupe(recs).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
