"""Finds words that repeat periodically (runs) and collapses them to one period.

A run's period is a Lyndon word under one of two opposite orders of the words,
and the longest one that starts where it stands. The first phase of Baier's
suffix sorter groups suffixes by just these words, so it is run once per order
and its group lengths are read as Lyndon arrays; the suffixes themselves are
never sorted. Each Lyndon root is then extended to both sides by its longest
common extensions into a run.

A text is handled in one task, in time that grows in proportion to its length
(common extensions take a logarithmic factor for the roots that repeat).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from creaseline.llm.arrays import BYTE_VALUES, Rolling, chunks, flat, ranges, word_spans

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Groups are taken from the highest to the lowest. Each member points to the
    nearest earlier place of a lower group; places that several members of one
    group point to follow on from each other, so their own group's word grows
    by that many copies, and they move to a new group just above their old one.
    """
    _, first, sizes = np.unique(symbols, return_inverse=True, return_counts=True)
    places, ends, kinds = np.argsort(first, kind="stable").tolist(), np.cumsum(sizes).tolist(), len(sizes)
    members = [places[a:b] for a, b in zip([0, *ends], ends)]
    group, length = first.tolist(), [1] * kinds
    below, above = list(range(-1, kinds - 1)), [*range(1, kinds), -1][:kinds]
    nearest, done = [-1] * len(group), bytearray(len(group))
    current = kinds - 1
    while current >= 0:
        pointed: dict[tuple[int, int], list[int]] = {}
        target, copies = -1, 0
        for place in members[current]:
            if group[place] != current:
                continue
            at = place - 1
            while at >= 0 and done[at]:
                at = nearest[at]
            nearest[place], done[place] = at, 1
            if at == target:
                copies += 1
                continue
            if target >= 0:
                pointed.setdefault((copies, group[target]), []).append(target)
            target, copies = at, 1
        if target >= 0:
            pointed.setdefault((copies, group[target]), []).append(target)
        for (copies, old), moved in sorted(pointed.items(), reverse=True):
            new, up = len(length), above[old]
            length.append(length[old] + copies * length[current])
            members.append(moved)
            below.append(old)
            above.append(up)
            above[old] = new
            below[up] = new
            for place in moved:
                group[place] = new
        members[current] = []
        current = below[current]
    return np.array(length, np.int64)[group] if group else np.zeros(0, np.int64)


def _common(rolling: Rolling, a: np.ndarray, b: np.ndarray, most: np.ndarray, ahead: bool) -> np.ndarray:
    """How many symbols agree from a and b on, or just before them; at most ``most``."""
    same = np.zeros(len(a), np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step:
        longer = np.minimum(same + step, most)
        if ahead:
            equal = rolling.of(a + same, a + longer) == rolling.of(b + same, b + longer)
        else:
            equal = rolling.of(a - longer, a - same) == rolling.of(b - longer, b - same)
        same = np.where(equal, longer, same)
        step >>= 1
    return same


def find_runs(symbols: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """(start, length, period) of every run of at least these sizes, ordered by start and period."""
    rolling, n, found = Rolling(symbols), len(symbols), []
    for order in (symbols, ~symbols):
        period = lyndon_lengths(order)
        start = np.flatnonzero(np.arange(n) + 2 * period <= n)
        # two roots in a row start every run of three periods or more
        start = start[period[start] == period[start + period[start]]]
        period = period[start]
        right = _common(rolling, start, start + period, n - start - period, ahead=True)
        left = _common(rolling, start, start + period, start, ahead=False)
        length = left + period + right
        fits = (length >= min_length) & (length >= min_exponent * period)
        found.append(np.stack([start - left, length, period], axis=1)[fits])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _texts_that_repeat(rolling: Rolling, first: np.ndarray, window: int) -> np.ndarray:
    """Rows in which some window of this many words starts twice; no other text can hold a run."""
    windows = np.maximum(0, np.diff(first) - window + 1)
    if not windows.any():
        return np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(windows)), windows)
    hashes = rolling.all(window)[ranges(first[:-1], windows)]
    order = np.lexsort((hashes, row))
    twice = (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1])
    return np.unique(row[order][1:][twice])


def _collapse(text: str, min_length: int, min_exponent: int, symbols: np.ndarray | None) -> dict:
    words = text.encode().split()
    if symbols is None:
        return {"runs": [], "collapsed": b" ".join(words).decode()}
    runs = find_runs(symbols, min_length, min_exponent)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return {"runs": [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()],
            "collapsed": b" ".join([words[i] for i in kept.tolist()]).decode()}


def with_runs(docs: DataFrame, text: str = "text", min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """All rows and columns, with each text's runs and the text with every run cut to its first period.

    ``runs`` holds start, length and period of every stretch of words that
    repeats with its smallest period, can't be extended, and has at least
    ``min_length`` words and ``min_exponent`` periods (three or more).
    ``collapsed`` holds the words that no run contains after its first period,
    joined by one space. Words are separated by blanks and ASCII control space.
    A null text has no words. Existing columns of these names are replaced;
    repeated rows stay, and an empty table gives an empty one.
    """
    if min_exponent < 3:
        raise ValueError("runs of fewer than three periods are not searched")
    overlap = max(1, min_length - min_length // min_exponent)
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), F.coalesce(docs[text], F.lit("")).alias("text"))
    schema = StructType([rows.schema["row"], StructField("runs", RUNS), StructField("collapsed", StringType())])
    run_type = to_arrow_type(RUNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = flat(part.column("text"))
                starts, ends, first = word_spans(data, offsets)
                words = Rolling(BYTE_VALUES[data]).of(starts, ends)
                repeats = set(_texts_that_repeat(Rolling(words), first, overlap).tolist())
                found = [_collapse(t.as_py(), min_length, min_exponent, words[first[i]:first[i + 1]] if i in repeats else None)
                         for i, t in enumerate(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array([f["runs"] for f in found], run_type),
                     pa.array([f["collapsed"] for f in found], pa.string())], ["row", "runs", "collapsed"])

    return rows.mapInArrow(run, schema).select("row.*", "runs", "collapsed")
