"""Content-defined blocks: a sparse, exact index of every window of a corpus.

The anchor of a window is the smallest hash among its short runs, so equal
windows have equal anchors wherever they stand. Consecutive windows with one
anchor form a block. Two texts that share a window share its anchor; two texts
that share a longer passage mostly share whole blocks, and only blocks at the
passage's edges need a look at single windows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.arrays import Rolling, ranges, sliding_min

BLOCK_SCHEMA = "key long, doc_id long, start int, n int, anchor long, block long"
LAST_ID = (1 << 63) - 1
HOT_KEYS = 1000


def keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """key, doc_id and text. Rows equal in id and text share a key; a null id counts as the largest."""
    return docs.select(
        F.xxhash64(F.col(doc_id), F.col(text)).alias("key"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))


def text_blocks(rolling: Rolling, offsets: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Row, start in the row, number of windows, anchor and hash of every block."""
    runs = rolling.all(anchor)
    lowest = sliding_min(runs, window - anchor + 1)
    windows = np.maximum(0, np.diff(offsets) - window + 1)
    starts, row = ranges(offsets[:-1], windows), np.repeat(np.arange(len(windows)), windows)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchors = lowest[starts]
    new = np.ones(len(starts), bool)
    # A window that begins with its anchor is its block's last, also where the next has an equal anchor.
    new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | (runs[starts[:-1]] == anchors[:-1])
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(starts)))
    start, row = starts[first], row[first]
    block = rolling.of(start, start + sizes + window - 1)
    return row, start - offsets[row], sizes, anchors[first].view(np.int64), block.view(np.int64)


def spans_by_text(spans: DataFrame, *more: Column) -> DataFrame:
    """All spans (start, n, ...) of a text in one array; a text's length bounds it."""
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "n", *more)).alias("spans"))


def join_counted(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Inner join of rows (with key and start) and keys, which holds each ``key`` once with its ``copies`` in rows.

    A key with over a thousandth of all copies is hot. There are fewer than a
    thousand such keys, so they are broadcast, and their rows are spread over
    all tasks instead of meeting in one.
    """
    found = F.struct(*[c for c in keys.columns if c not in (key, "copies")])
    limit = (keys.agg(F.sum("copies")).first()[0] or 0) / HOT_KEYS
    hot = keys.where(F.col("copies") > limit).select(key, found.alias("_hot"))
    rest = keys.where(F.col("copies") <= limit).select(F.col(key).alias("_at"), found.alias("_rest"))
    spread = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_at", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(F.xxhash64("key", "start")))
    return (spread.join(rest, "_at", "left").withColumn("_found", F.coalesce("_hot", "_rest"))
            .where("_found is not null").select(*rows.columns, "_found.*"))
