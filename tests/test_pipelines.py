"""Streaming, resumable refresh and incremental upsert against their batch results."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from creaseline.operators import deliveries as dv
from creaseline.plans import ingest, latent_jobs, matchup_jobs
from creaseline.session import read_table
from creaseline.sources.tables import BALL_LOG
from tests.helpers import assert_same_rows, rows_of, tables_dir

T0 = dt.datetime(2021, 5, 1, 10, 0, 0)


def line(match_id, line_no, minutes, kind="ball", innings="1", over="0.1", bat="A", bowl="B", runs="1", dis=None):
    return (match_id, line_no, kind, innings, over, "Reds", bat, "N", bowl, runs, "0", dis, None,
            T0 + dt.timedelta(minutes=minutes))


def write_file(spark, folder, name, rows):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, BALL_LOG).coalesce(1).write.parquet(path)
    for f in sorted(os.listdir(path)):
        if f.endswith(".parquet"):
            os.link(os.path.join(path, f), os.path.join(folder, "..", "arrivals", f"{name}-{f}"))


def test_distant_match_ids_share_few_buckets(spark):
    ids = spark.range(2000).select((F.col("id") * 1_000_003).alias("match_id"))
    assert ids.select(dv.match_bucket()).distinct().count() <= 64


def test_match_partitions_are_not_joined(spark):
    log = spark.createDataFrame([line(m, 1, 0, bat="A", bowl="B", runs="1") for m in range(40)], BALL_LOG)
    assert dv.valid_balls(log).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ball_tables_move_only_what_they_keep(spark, scratch, monkeypatch):
    """Records are checked before the shuffle, and no copy of them is cached."""
    plans, write = {}, ingest.write_parquet

    def watched(rows, path):
        plans[os.path.basename(path)] = rows._jdf.queryExecution().optimizedPlan().toString()
        write(rows, path)

    monkeypatch.setattr(ingest, "write_parquet", watched)
    log = spark.createDataFrame([line(1, 1, 5), line(1, 1, 0), line(1, 2, 1, runs="x"), line(1, 3, 2, kind="info")], BALL_LOG)
    ingest.write_ball_tables(log, scratch)
    assert not any("InMemoryRelation" in plan for plan in plans.values()) and "raw_" not in plans["deliveries"]
    assert [(r.line_no, r.received_at) for r in spark.read.parquet(os.path.join(scratch, "deliveries")).collect()] == [(1, T0)]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(os.path.join(scratch, "quarantine")).collect()] == [(2, "bad_runs")]


def test_parse_log_files_split_matches_reader(spark):
    folder = tables_dir("sf0.001")
    from creaseline.plans import ingest

    balls = ingest.parse_log_files(spark, folder)
    probs = ingest.direct_matchup_probs_from_text(spark, folder)
    assert balls.count() == probs.agg(F.sum("balls")).first()[0]
    assert balls.select("match_id", "line_no").distinct().count() == balls.count()


def test_partitioning_does_not_change_results(spark):
    folder = tables_dir("sf0.001")
    base = rows_of(matchup_jobs.direct_probs(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = rows_of(matchup_jobs.direct_probs(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(again, base, label="repartitioned")


def test_extend_player_ids_laws(spark, scratch):
    folder = tables_dir("sf0.001")
    out = {r.player: r for r in latent_jobs.extend_player_ids(spark, folder, out_dir=scratch).collect()}
    existing = {r.player.strip(" "): r.player_id for r in read_table(spark, folder, "player_ids").collect()}
    balls = matchup_jobs.valid(spark, folder, ["batter", "bowler"]).collect()
    names = {b.batter for b in balls} | {b.bowler for b in balls}
    assert set(out) == set(existing) | names
    assert all(out[p].player_id == i and not out[p].is_new for p, i in existing.items())
    new_ids = [r.player_id for r in out.values() if r.is_new]
    assert len(set(new_ids)) == len(new_ids) and all(i > max(existing.values()) for i in new_ids)


def test_factor_score_lines_are_sorted(spark, scratch):
    from creaseline.sources.tuples import parse_score_lines

    scores = latent_jobs.factor_scores_one_outcome(spark, tables_dir("sf0.001"), out_dir=scratch)
    files = sorted(f for f in os.listdir(os.path.join(scratch, "score_lines")) if f.startswith("part-"))
    lines = []
    for f in files:
        with open(os.path.join(scratch, "score_lines", f)) as fh:
            lines += [ln.rstrip("\n") for ln in fh]
    keys = []
    for ln in lines:
        a, b = ln[2:ln.index(")")].split(", ")
        keys.append((int(a), int(b)))
    assert keys == sorted(keys) and len(keys) == scores.count()
    parsed = parse_score_lines(spark.createDataFrame([(0, ln) for ln in lines], "outcome int, line string"))
    back = {(r.batter_id, r.bowler_id): r.score for r in parsed.collect()}
    assert back == {(r.batter_id, r.bowler_id): r.score for r in scores.collect()}


def test_names_come_back_exactly(spark, scratch):
    from creaseline.plans.common import csv_and_reload

    # Names made up to hold what CSV files treat specially.
    names = [("\tTab", 1), ("two\nlines", 2), ('a "quoted" name', 3), ("back\\slash", 4), (" blank ", 5)]
    out = csv_and_reload(spark.createDataFrame(names, "player string, n int"), os.path.join(scratch, "names"))
    assert sorted(rows_of(out)) == sorted(names)


def test_numbers_come_back_exactly_from_one_packed_copy(spark, scratch):
    from creaseline.plans.common import packed_csv_and_reload

    rows = [(1, 0.1 + 0.2, 5e-324), (2, 1 / 3, None), (3, -0.0, 1.7976931348623157e308)]
    out = packed_csv_and_reload(spark.createDataFrame(rows, "id int, a double, b double"), os.path.join(scratch, "numbers"))
    assert sorted(rows_of(out)) == rows and os.listdir(scratch) == ["numbers"]
    assert all(name.endswith(".csv.gz") for name in os.listdir(os.path.join(scratch, "numbers")) if name.startswith("part-"))
