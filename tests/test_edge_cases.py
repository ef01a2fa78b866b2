"""Hand-built edge cases for the operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creaseline.functions.numeric import cumulative, damp_wicket, normalize_runs, round4, sampled_runs
from creaseline.operators import deliveries as dv
from creaseline.operators import matches as mt
from creaseline.operators import matchups as mu
from creaseline.operators import survival as sv
from creaseline.plans import matchup_jobs
from creaseline.sources.log_text import split_log_lines
from creaseline.sources.tables import BALL_LOG
from creaseline.sources.tuples import parse_label_lines, parse_score_lines

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def log(spark, rows):
    """Ball-log rows from (kind, innings, over_ball, batter, bowler, runs, dismissal[, player_out])."""
    out = []
    for i, r in enumerate(rows, start=1):
        kind, inn, ob, bat, bowl, runs, dis = r[:7]
        pout = r[7] if len(r) > 7 else None
        out.append((1, i, kind, inn, ob, "Reds", bat, "Nb", bowl, runs, "0", dis, pout, T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(out, BALL_LOG)


def balls_of(spark, specs, match_id=1, innings=1):
    """Valid deliveries from (runs, is_wicket[, batter, bowler]) in line order."""
    rows = []
    for i, s in enumerate(specs, start=1):
        runs, wk = s[0], s[1]
        bat = s[2] if len(s) > 2 else "A"
        bowl = s[3] if len(s) > 3 else "B"
        rows.append((match_id, i, innings, runs, wk, bat, bowl))
    return spark.createDataFrame(rows, "match_id long, line_no int, innings int, runs int, is_wicket boolean, "
                                       "batter string, bowler string")


def test_pair_probabilities(spark):
    raw = log(spark, [("ball", "1", "0.1", "Ash", "Cy", "0", None),
                      ("ball", "1", "0.2", "Ash", "Cy", "4", None),
                      ("ball", "1", "0.3", "Ash", "Cy", "0", "caught"),
                      ("ball", "1", "0.4", "Ash", "Cy", "1", "run out")])
    row = mu.matchup_probs(dv.valid_balls(raw)).collect()[0]
    assert (row.p0, row.p1, row.p4, row.p_wicket, row.balls) == (0.5, 0.25, 0.25, 0.25, 4)


def test_invalid_records_excluded_and_reasons(spark):
    raw = log(spark, [("info", "team", "Reds", None, None, None, None),
                      ("ball", "1", "0.1", "Ash", "Cy", "7", None),
                      ("ball", "1", "0.2", "Ash", "Cy", "x", None),
                      ("ball", "1", "0.3", " 'Ash' ", "Cy", " 4", " Caught "),
                      ("BALL", "1", "0.4", "Ash", None, "1", None),
                      ("ball", "one", "0.5", "Ash", "Cy", "1", None),
                      ("ball", "1", "5", "Ash", "Cy", "1", None),
                      ("ball", "1", "0.6", "''", "Cy", "1", None)])
    valid = dv.valid_balls(raw).collect()
    assert len(valid) == 1
    assert (valid[0].batter, valid[0].runs, valid[0].dismissal_kind, valid[0].is_wicket) == ("Ash", 4, "caught", True)
    reasons = {r.reason: r.lines for r in dv.quality_counts(raw).collect()}
    assert reasons == {"bad_runs": 2, "valid": 1, "no_bowler": 1, "bad_innings": 1, "bad_over_ball": 1,
                       "no_batter": 1}


def test_repeated_line_counts_once_with_earliest_arrival(spark):
    rows = [(1, 5, "ball", "1", "0.1", "Reds", "A", "N", "B", "1", "0", None, None, T0 + dt.timedelta(hours=2)),
            (1, 5, "ball", "1", "0.1", "Reds", "A", "N", "B", "1", "0", None, None, T0)]
    out = dv.deliveries(spark.createDataFrame(rows, BALL_LOG)).collect()
    assert len(out) == 1 and out[0].received_at == T0


def test_quoted_team_keeps_positions(spark):
    # a made-up log line with a quoted team name containing a comma, and a CRLF line end
    lines = spark.createDataFrame(
        [(1, 1, 'ball,1,0.1,"Kings, North",Ash,Bo,Cy,4,0,,\r'), (1, 2, "version,2.1"),
         (1, 3, 'ball,1,0.2,"Say ""hi""",Ash,Bo,Cy,2,1,caught,Ash'), (1, 4, "ball,1,0.3,Reds,Ash")],
        "match_id long, line_no int, line string")
    fields = {r.line_no: r for r in split_log_lines(lines).collect()}
    assert fields[1].team == "Kings, North" and fields[1].bowler == "Cy" and fields[1].runs == "4"
    assert fields[1].dismissal_kind is None
    assert fields[2].innings == "2.1" and fields[2].over_ball is None
    assert fields[3].team == 'Say "hi"' and fields[3].player_out == "Ash"
    balls = dv.valid_balls(split_log_lines(lines), with_received=False).collect()
    assert sorted(b.line_no for b in balls) == [1, 3]


def test_label_lines(spark):
    # made-up label lines, including dirt: CRLF, blanks, apostrophes, missing labels
    lines = spark.createDataFrame(
        [("bat", "('Ash', 3)\r"), ("bat", "( 'Bo O'Neil' , 7 )"), ("bat", "('Cy', )"), ("bat", ""),
         ("bowl", "('Ash', 3)"), ("bat", "('Ash', 3)"), ("bat", "  ('Dee ', 12)  ")],
        "role string, line string")
    got = sorted(tuple(r) for r in parse_label_lines(lines).distinct().collect())
    assert got == [("bat", "Ash", 3), ("bat", "Bo O'Neil", 7), ("bat", "Dee", 12), ("bowl", "Ash", 3)]


def test_score_lines(spark):
    lines = spark.createDataFrame(
        [(0, "((1, 2), -1.5e-05)"), (1, "((1,2),0.3)"), (2, "((1, 2), nan)"), (3, "((1, 2), -INF)"),
         (4, "((1, 2), )"), (5, "((1, 2), 1e400x)"), (6, " ((10, 20), 4) ")],
        "outcome int, line string")
    got = {r.outcome: r.score for r in parse_score_lines(lines).collect()}
    assert got[0] == -1.5e-05 and got[1] == 0.3 and got[2] != got[2] and got[3] == float("-inf")
    assert got[6] == 4.0 and 4 not in got and 5 not in got


def test_normalize_runs(spark):
    def norm(values):
        df = spark.createDataFrame([tuple(float(v) for v in values)], ", ".join(f"s{i} double" for i in range(7)))
        return list(df.select(*normalize_runs([F.col(f"s{i}") for i in range(7)])).first())

    assert norm([-1, 0, 1, -1, -1, -1, 0]) == pytest.approx([0, 0.25, 0.5, 0, 0, 0, 0.25])
    assert norm([0.4] + [0.1] * 6) == pytest.approx([5 / 17] + [2 / 17] * 6)
    assert norm([-0.2] * 7) == [0.0] * 7
    assert norm([float("nan")] + [0.1] * 6) == [None] * 7


def test_damp_wicket(spark):
    df = spark.createDataFrame([(v,) for v in [-0.1, 0.5, 0.51, 1.0, float("inf"), 5e6]], "w double")
    got = [r[0] for r in df.select(damp_wicket(F.col("w"))).collect()]
    assert got[:4] == pytest.approx([0.0, 0.5, 0.357, 0.49])
    assert got[4] is None and 0.35 < got[5] <= 0.5


def test_sampled_runs(spark):
    df = spark.createDataFrame([(u,) for u in [0.0, 0.25, 0.74, 0.75]], "u double")
    cdf = [F.lit(v) for v in [0.25, 0.5, 0.75, 0.75, 1.0, 1.0, 1.0]]
    assert [r[0] for r in df.select(sampled_runs(cdf, F.col("u"))).collect()] == [0, 1, 2, 4]
    zero = [F.lit(0.0)] * 7
    assert df.select(sampled_runs(zero, F.col("u"))).first()[0] is None


def test_round4_and_cumulative(spark):
    df = spark.createDataFrame([(0.12345, 1.0, 2.0)], "x double, a double, b double")
    r = df.select(round4(F.col("x")), *cumulative([F.col("a"), F.col("b")])).first()
    assert tuple(r) == (0.1235, 1.0, 3.0)


def test_survival_and_dismissal(spark):
    balls = balls_of(spark, [(0, False, "A", "B1"), (0, False, "A", "B2"), (0, True, "A", "B3")])
    pw = spark.createDataFrame([("A", "B1", 0.5), ("A", "B2", 0.0), ("A", "B3", 0.25)],
                               "batter string, bowler string, p_wicket double")
    curve = sv.survival_curve(balls.withColumn("player_out", F.lit("A")), pw)
    assert [r.survival for r in curve.orderBy("line_no").collect()] == [0.5, 0.5, 0.375]
    pred = sv.predict_dismissal(curve).first()
    assert (pred.balls_faced, pred.predicted_ball, pred.predicted_line, pred.actually_out) == (3, 3, 3, True)


def test_tenth_wicket_ball_kept(spark):
    specs = [(1, i in range(48, 57)) for i in range(1, 57)] + [(1, True)] + [(4, False)] * 5
    kept = mt.innings_cutoff(balls_of(spark, specs)).collect()
    assert max(r.ball_no for r in kept) == 57


def test_ball_limit(spark):
    kept = mt.innings_cutoff(balls_of(spark, [(1, False)] * 130)).collect()
    assert len(kept) == 120


def test_chase_and_result(spark):
    first = balls_of(spark, [(6, False), (4, False)], innings=1)
    second = balls_of(spark, [(6, False), (4, False), (1, False), (2, False)], innings=2) \
        .withColumn("line_no", F.col("line_no") + 10)
    kept = mt.innings_cutoff(first.unionByName(second))
    chase = mt.chase_cutoff(kept).collect()
    assert len(chase) == 3 and all(r.target == 10 for r in chase)
    tie_first = balls_of(spark, [(6, False)] * 25, innings=1)
    tie_second = balls_of(spark, [(6, False)] * 25, innings=2).withColumn("line_no", F.col("line_no") + 100)
    kept = mt.innings_cutoff(tie_first.unionByName(tie_second))
    res = mt.match_results(mt.chase_cutoff(kept)).first()
    assert (res.runs1, res.runs2, res.winner, res.is_tie) == (150, 150, 1, True)


def test_second_innings_without_first_is_dropped(spark):
    kept = mt.innings_cutoff(balls_of(spark, [(1, False)] * 3, innings=2))
    assert mt.chase_cutoff(kept).count() == 0


def test_over_labels(spark):
    scored = spark.createDataFrame(
        [(1, n, n, 5, 1, "A", "B", 1, False, None) for n in [1, 6, 7, 120]],
        "match_id long, line_no int, ball_no int, total_runs long, total_wickets long, batter string, "
        "bowler string, runs int, is_wicket boolean, dismissal_kind string")
    got = [r.over_label for r in mt.describe_delivery(scored).orderBy("line_no").collect()]
    assert got == ["0.1", "1.0", "1.1", "20.0"]


def test_one_hot_runs(spark):
    balls = spark.createDataFrame([(0,), (4,), (6,)], "runs int")
    got = [tuple(r)[1:] for r in mu.one_hot_runs(balls).collect()]
    assert got == [(1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 1, 0, 0), (0, 0, 0, 0, 0, 0, 1)]


def test_headerless_csv_round_trip(spark, scratch):
    from creaseline.sources.sinks import write_csv
    from creaseline.sources.tables import read_headerless_csv

    df = spark.createDataFrame([("Ash", 1, 0.1 + 0.2), ("Bo, Jr", 2, 1e-7)], "player string, id int, x double")
    write_csv(df, scratch + "/t")
    back = read_headerless_csv(spark, scratch + "/t", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_bowler_spells(spark):
    # overs 0, 2, 4 form one spell; 9 and 11 a second; runs 1 per ball, one wicket
    rows = [(1, i, 1, o, "W", 1, i == 3) for i, o in enumerate([0, 0, 2, 4, 9, 11], start=1)]
    balls = spark.createDataFrame(rows, "match_id long, line_no int, innings int, over_no int, bowler string, "
                                        "runs int, is_wicket boolean")
    r = mt.bowler_spells(balls).first()
    assert (r.overs, r.balls, r.runs_conceded, r.wickets, r.spells, r.longest_spell) == (5, 6, 6, 1, 2, 3)
    assert r.economy == 6.0


def test_pair_form_reads_seasons_over_two_years(spark, tmp_path):
    seasons = ["2017", "2018/19", "2019/20", "2021", "autumn"]
    whole = None
    for match, season in enumerate(seasons, start=1):
        one = log(spark, [("info", "season", season, None, None, None, None),
                          ("ball", "1", "0.1", "A", "B", "1", ""),
                          ("ball", "1", "0.2", "A", "B", "0", "bowled", "A")]).withColumn("match_id", F.lit(match).cast("long"))
        whole = one if whole is None else whole.unionByName(one)
    whole.write.parquet(str(tmp_path / "ball_log.parquet"))
    got = matchup_jobs.pair_form_trend(spark, str(tmp_path)).orderBy("season").collect()
    assert [tuple(r) for r in got] == [
        ("A", "B", 2017, 2, 1, 2, 1, 0.5), ("A", "B", 2018, 2, 1, 4, 2, 0.5),
        ("A", "B", 2019, 2, 1, 6, 3, 0.5), ("A", "B", 2021, 2, 1, 4, 2, 0.5)]
