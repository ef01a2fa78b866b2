"""Player ranking, nearest players, estimates over time and files by path, on small rows made up for the tests."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from creaseline.operators import neighbours as nb
from creaseline.plans import file_jobs, history_jobs, matchup_jobs
from tests.helpers import assert_same_rows, rows_of, tables_dir


def solve_page_rank(links):
    """The exact scores of all nodes, from the linear equations."""
    nodes = sorted({n for link in links for n in link[:2]})
    place = {n: i for i, n in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in links:
        weights[place[target], place[source]] += weight
    out = weights.sum(0)
    weights = np.where(out > 0, weights / np.where(out > 0, out, 1), 1 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weights, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores))


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_players_by_brute_force(spark, k):
    """A crowded point, a dense cloud, far players and one role with too few players."""
    rng = random.Random(k)
    points = [("bat", f"same{i}", 3.0, 3.0) for i in range(15)]
    points += [("bat", f"near{i}", 3 + rng.random() / 1000, 3 + rng.random() / 1000) for i in range(150)]
    points += [("bat", f"far{i}", float(rng.randrange(90)), float(rng.randrange(9))) for i in range(40)]
    points += [("bowl", "a", 1.0, 1.0), ("bowl", "é", 2.0, 1.0), ("bowl", "z", 0.0, 1.0)]
    odd = [("bat", "none", 0.0, 0.0), ("bat", "null", None, 1.0), ("bat", "nan", float("nan"), 1.0), ("bat", " same0 ", 3.0, 3.0)]
    stats = spark.createDataFrame(points + odd, "role string, player string, f1 double, f2 double")
    expected = []
    for role, player, x, y in points:
        others = sorted((((x - a) * (x - a) + (y - b) * (y - b)) ** 0.5, p) for r, p, a, b in points if r == role and p != player)
        expected += [(role, player, i + 1, p, d) for i, (d, p) in enumerate(others[:k])]
    assert_same_rows(rows_of(nb.nearest_players(nb.recorded_points(stats), k)), expected)


def test_last_run_date_gives_the_whole_log(spark):
    folder = tables_dir("sf0.001")
    dates = [dt.date(2019, 7, 1), dt.date(2100, 1, 1)]
    rows = history_jobs.pair_estimate_history(spark, folder, dates).collect()
    balls = {d: {(r.batter, r.bowler): r.balls for r in rows if r.run_date == d} for d in dates}
    whole = {(r.batter, r.bowler): r.balls for r in matchup_jobs.direct_probs(spark, folder).collect()}
    assert balls[dates[1]] == whole
    assert 0 < len(balls[dates[0]]) < len(whole) and all(n <= whole[p] for p, n in balls[dates[0]].items())


def test_first_year_has_no_estimates(spark):
    rows = history_jobs.backtest_estimates(spark, tables_dir("sf0.001")).collect()
    first = [r for r in rows if r.year == min(r.year for r in rows)]
    assert {r.source for r in first} == {"none"} and all(r.mse is None for r in first)
    assert {r.source for r in rows} > {"none"}


def ball(over, runs, end="\n"):
    return f'ball,1,{over},"Reds, The",A,B,C,{runs},0,,{end}'


def test_match_files_keep_line_numbers(spark, scratch):
    """Made-up logs: empty lines, carriage returns, a lone one inside a line, no last line feed, and files of many splits."""
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    logs = {"7.txt": "version,2\n\n" + ball("0.1", 4, "\r\n") + ball("0.2", "x") + ball("0.3", 1, ""),
            "8.txt": "", "9": "\n\r\n", "10.csv": "".join(ball(f"{i}.1", i % 7) for i in range(3000)), "notes.txt": ball("0.1", 1)}
    for name, text in logs.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = file_jobs.ingest_match_files(spark, folder, os.path.join(scratch, "out")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((r.match_id, r.line_no, r.over_no, r.runs, r.team) for r in rows)
    expected = [(7, 3, 0, 4, "Reds, The"), (7, 5, 0, 1, "Reds, The")] + [(10, i + 1, i, i % 7, "Reds, The") for i in range(3000)]
    assert got == expected
    bad = spark.read.parquet(os.path.join(scratch, "out", "quarantine")).collect()
    assert [(r.match_id, r.line_no, r.reason) for r in bad] == [(7, 4, "bad_runs")]


def test_estimate_files_report(spark, scratch):
    """Made-up files with empty, repeated and damaged lines."""
    files = {"labels/role=bat": "('A', 1)\r\n('A', 1)\n\n('B')\n(' A', 2)\n",
             "scores/outcome=7": "((1, 2), 0.5)\n((1, 2), 5e-1)\n((1, 2), nan)\n((1, 2), NaN)\n((1), 2)\n",
             "features/role=bowl": 'A,1,2\n A ,1.0,2e0\n"B, C",,\n,1,2\nD,nan,1\nE,1d,1\n\n'}
    for name, text in files.items():
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part.txt"), "w", newline="") as f:
            f.write(text)
    out = os.path.join(scratch, "out")
    report = file_jobs.import_estimate_files(spark, *(os.path.join(scratch, k) for k in ("labels", "scores", "features")), out_dir=out)
    assert sorted(rows_of(report)) == [("features", "bowl", 7, 3, 2), ("labels", "bat", 5, 3, 2), ("scores", "7", 5, 4, 2)]
    players = spark.read.parquet(os.path.join(out, "features")).select("role", "player", "f1", "f2")
    assert_same_rows(rows_of(players), [("bowl", "A", 1.0, 2.0), ("bowl", "B, C", None, None)])
