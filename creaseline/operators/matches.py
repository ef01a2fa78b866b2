"""Per-match and per-innings operators: match facts, arrival lateness, running
scores, innings limits and results.

Every operator here groups or windows by ``match_id`` (optionally with the
innings). The deliveries arrive hash-partitioned by ``match_id``, which already
satisfies those distributions, so these steps add no exchange; a window's
partition is one innings, a few hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.operators.deliveries import KEYS, by_match, first_arrival, record_kind

INNINGS = ["match_id", "innings"]

# Limits of a 20-over innings.
MAX_BALLS = 120
MAX_WICKETS = 10

# Info keys that become match-fact columns (besides the two team records).
INFO_KEYS = ["season", "venue", "city", "toss_winner", "toss_decision", "player_of_match"]
DATE_FORMAT = "yyyy/MM/dd"


def _running(order: str = "line_no", end: int = 0):
    return (Window.partitionBy(*INNINGS).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, end))


def _non_wicket_runs():
    return F.when(~F.col("is_wicket"), F.col("runs")).otherwise(F.lit(0))


def match_info(raw: DataFrame) -> DataFrame:
    """One row of match facts per match that has info records.

    For an info record the key is in the ``innings`` field and the value in
    ``over_ball``. ``team1``/``team2`` are the first two team records by line;
    any other key takes the value of its lowest line.
    """
    info = raw.where(record_kind("kind") == "info").select(
        *KEYS, "received_at", F.trim(F.col("innings")).alias("key"), F.trim(F.col("over_ball")).alias("value"))
    info = first_arrival(by_match(info))
    # position of each team record among the match's team records, by line
    is_team = F.col("key") == "team"
    team_no = F.count(F.when(is_team, F.lit(1))).over(
        Window.partitionBy("match_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0))
    info = info.withColumn("_team_no", F.when(is_team, team_no))

    def first_value(cond):
        return F.min(F.when(cond, F.struct("line_no", "value")))["value"]

    aggs = [first_value((F.col("key") == "team") & (F.col("_team_no") == 1)).alias("team1"),
            first_value((F.col("key") == "team") & (F.col("_team_no") == 2)).alias("team2"),
            first_value(F.col("key") == "date").alias("_date")]
    aggs += [first_value(F.col("key") == k).alias(k) for k in INFO_KEYS]
    facts = info.groupBy("match_id").agg(*aggs)
    return facts.select("match_id", "team1", "team2",
                        F.try_to_date(F.col("_date"), DATE_FORMAT).alias("match_date"),
                        *INFO_KEYS)


def with_season(balls: DataFrame, info: DataFrame) -> DataFrame:
    """Attach each ball's season (null when the match has none)."""
    return balls.join(info.select("match_id", "season"), "match_id", "left")


def late_lines(raw: DataFrame, lateness_hours: int = 12) -> DataFrame:
    """Per match: distinct lines, first/last arrival, late lines and repeated lines."""
    lines = (by_match(raw.select(*KEYS, "received_at"))
             .groupBy(*KEYS).agg(F.min("received_at").alias("received_at"),
                                 F.count(F.lit(1)).alias("copies")))
    first = F.min("received_at").over(Window.partitionBy("match_id"))
    lines = lines.withColumn("first_received", first)
    late = F.col("received_at") > F.col("first_received") + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    return (lines.groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"), F.count_if(late).alias("late_lines"),
                 F.count_if(F.col("copies") > 1).alias("repeated_lines")))


def innings_totals(balls: DataFrame) -> DataFrame:
    """Runs (non-wicket balls only), wickets and balls per innings; no cut-off."""
    return (balls.groupBy(*INNINGS)
            .agg(F.sum(_non_wicket_runs()).cast("bigint").alias("runs"),
                 F.count_if(F.col("is_wicket")).alias("wickets"),
                 F.count(F.lit(1)).alias("balls")))


def running_score(balls: DataFrame) -> DataFrame:
    """Ball number and the score after each ball of its innings."""
    w = _running()
    return balls.select(
        "*",
        F.row_number().over(Window.partitionBy(*INNINGS).orderBy("line_no")).alias("ball_no"),
        F.sum(_non_wicket_runs()).over(w).cast("bigint").alias("total_runs"),
        F.sum(F.col("is_wicket").cast("int")).over(w).cast("bigint").alias("total_wickets"))


def batting_scorecards(balls: DataFrame) -> DataFrame:
    """The batting card: everyone named on an innings' balls, by first appearance, with runs, balls and dismissal.

    The dismissal is the player's last one; it names a bowler only if it is the
    bowler's wicket. Each ball counts for its striker, and lists its
    non-striker and the player out, in this order.
    """
    scored = running_score(balls)
    named = [F.struct(F.lit(i).alias("role"), F.col(c).alias("player")) for i, c in enumerate(["batter", "non_striker", "player_out"])]
    rows = scored.select("*", F.explode(F.array(*named)).alias("n")).where("n.player is not null")
    faced = F.col("n.role") == 0
    out = F.when((F.col("n.role") == 2) & F.col("dismissal_kind").isNotNull(), F.struct(
        "line_no", "dismissal_kind", F.when(F.col("is_wicket"), F.col("bowler")).alias("bowler"), "total_runs"))
    cards = rows.groupBy(*INNINGS, "n.player").agg(
        F.min(F.struct("line_no", "n.role")).alias("first"), F.sum(F.when(faced, F.col("runs")).otherwise(0)).alias("runs"),
        F.count_if(faced).alias("balls"), F.count_if(faced & (F.col("runs") == 4)).alias("fours"),
        F.count_if(faced & (F.col("runs") == 6)).alias("sixes"), F.max(out).alias("out"))
    position = F.row_number().over(Window.partitionBy(*INNINGS).orderBy("first"))
    return cards.select(*INNINGS, "player", position.alias("position"), "runs", "balls", "fours", "sixes",
                        F.try_divide(100.0 * F.col("runs"), "balls").alias("strike_rate"), F.col("out.dismissal_kind").alias("how_out"),
                        F.col("out.bowler").alias("out_bowler"), F.col("out.total_runs").alias("out_score"))


def innings_cutoff(balls: DataFrame, max_balls: int = MAX_BALLS, max_wickets: int = MAX_WICKETS) -> DataFrame:
    """Balls up to the ``max_balls``-th ball or the ball of the last wicket, inclusive."""
    before = F.coalesce(F.sum(F.col("is_wicket").cast("int")).over(_running(end=-1)), F.lit(0))
    numbered = balls.select(
        "*",
        F.row_number().over(Window.partitionBy(*INNINGS).orderBy("line_no")).alias("ball_no"),
        before.cast("int").alias("wickets_before"))
    return numbered.where((F.col("ball_no") <= max_balls) & (F.col("wickets_before") < max_wickets))


def chase_cutoff(kept: DataFrame) -> DataFrame:
    """Second-innings balls kept while the score before them is at most the target.

    ``kept`` is the output of :func:`innings_cutoff`. The first-innings total is
    a window over the match, so no join (and no exchange) is needed.
    """
    match = Window.partitionBy("match_id")
    first = F.col("innings") == 1
    target = F.sum(F.when(first, _non_wicket_runs())).over(match)
    has_first = F.max(first.cast("int")).over(match)
    scored = kept.select("*", F.coalesce(target, F.lit(0)).cast("bigint").alias("target"),
                         has_first.alias("_has_first"))
    second = scored.where((F.col("innings") == 2) & (F.col("_has_first") == 1))
    runs_before = F.coalesce(F.sum(_non_wicket_runs()).over(_running(end=-1)), F.lit(0)).cast("bigint")
    return (second.withColumn("runs_before", runs_before)
            .where(F.col("runs_before") <= F.col("target")))


def match_results(chase: DataFrame) -> DataFrame:
    """Both innings totals under the limits, the winner and whether it was a tie.

    ``chase`` is the output of :func:`chase_cutoff`: its ``target`` already is
    the first-innings total, so the result needs no second pass over the
    balls. A match appears when both innings have kept balls (the first chase
    ball always is kept).
    """
    return (chase.groupBy("match_id")
            .agg(F.max("target").alias("runs1"), F.sum(_non_wicket_runs()).cast("bigint").alias("runs2"))
            .select("match_id", "runs1", "runs2",
                    F.when(F.col("runs2") > F.col("runs1"), F.lit(2)).otherwise(F.lit(1)).alias("winner"),
                    (F.col("runs1") == F.col("runs2")).alias("is_tie")))


def describe_delivery(scored: DataFrame) -> DataFrame:
    """Over label (``overs.balls``), score label (``runs/wickets``) and commentary."""
    over_label = F.concat(F.floor(F.col("ball_no") / 6).cast("string"), F.lit("."),
                          (F.col("ball_no") % 6).cast("string"))
    score_label = F.concat(F.col("total_runs").cast("string"), F.lit("/"),
                           F.col("total_wickets").cast("string"))
    runs_word = F.when(F.col("runs") == 1, F.lit("run")).otherwise(F.lit("runs"))
    commentary = F.when(
        F.col("is_wicket"),
        F.format_string("%s to %s, OUT! %s", F.col("bowler"), F.col("batter"),
                        F.coalesce(F.col("dismissal_kind"), F.lit("out"))),
    ).otherwise(F.format_string("%s to %s, %d %s", F.col("bowler"), F.col("batter"),
                                F.col("runs"), runs_word))
    return scored.select("match_id", "line_no", over_label.alias("over_label"),
                         score_label.alias("score_label"), commentary.alias("commentary"))


# A bowler's next over more than this many overs later starts a new spell
# (bowlers alternate ends, so consecutive overs of one spell are two apart).
SPELL_GAP = 2


def bowler_spells(balls: DataFrame, gap: int = SPELL_GAP) -> DataFrame:
    """Per (match, innings, bowler): overs, balls, runs conceded off the bat, wickets,
    economy, number of spells and the overs of the longest spell.

    Gaps and islands over the bowler's distinct overs: a running count of
    spell starts numbers the spells. Every window is within one innings, so
    the match partitioning of the deliveries serves all of them.
    """
    keys = ["match_id", "innings", "bowler"]
    overs = balls.groupBy(*keys, "over_no").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("runs").cast("bigint").alias("runs"),
        F.count_if(F.col("is_wicket")).alias("wickets"))
    order = Window.partitionBy(*keys).orderBy("over_no")
    starts = overs.withColumn(
        "_start", F.when(F.col("over_no") - F.lag("over_no").over(order) <= gap, F.lit(0)).otherwise(F.lit(1)))
    spelled = starts.withColumn("_spell", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    per_spell = spelled.groupBy(*keys, "_spell").agg(
        F.count(F.lit(1)).alias("_overs"), F.sum("balls").alias("balls"), F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"))
    return (per_spell.groupBy(*keys)
            .agg(F.sum("_overs").cast("bigint").alias("overs"), F.sum("balls").cast("bigint").alias("balls"),
                 F.sum("runs").cast("bigint").alias("runs_conceded"), F.sum("wickets").cast("bigint").alias("wickets"),
                 F.count(F.lit(1)).alias("spells"), F.max("_overs").cast("bigint").alias("longest_spell"))
            .withColumn("economy", F.lit(6.0) * F.col("runs_conceded") / F.col("balls")))
