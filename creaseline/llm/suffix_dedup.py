"""Removes byte strings that occur more than once in a corpus, with merged Burrows-Wheeler transforms.

Blocks of windows (see ``blocks``) that occur twice as a whole are repeats at
once. The distinct blocks around one anchor are the shards of a small suffix
index: their Burrows-Wheeler transforms are merged by refining the interleave
of their suffixes one symbol at a time, which brings suffixes with a common
prefix of the window's length next to each other without comparing suffixes.
Around a crowded anchor, one of a phrase that stands in ever new surroundings,
windows are looked up by their hashes instead, so that the work grows with the
number of blocks and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.arrays import BYTE_VALUES, Rolling, chunks, covered, flat, ranges
from creaseline.llm.blocks import BLOCK_SCHEMA, LAST_ID, join_counted, keyed, spans_by_text, text_blocks
from creaseline.session import cut_lineage, read_table

ANCHOR_BYTES = 48
#: Small groups are merged together up to this size, at which symbols of eight bytes have codes of 16 bits.
READY_BYTES = 48_000
#: A larger group of one anchor is merged part by part, each pair of parts together.
MERGE_BYTES = 1 << 18
#: An anchor with more distinct blocks is crowded.
CROWD = 512


def _blocks(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = flat(part.column("text"))
                row, start, n, anchor, block = text_blocks(Rolling(BYTE_VALUES[data]), offsets, window,
                                                           min(ANCHOR_BYTES, window))
                key, doc_id = (np.asarray(part.column(c))[row] for c in ("key", "doc_id"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(doc_id), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                     pa.array(anchor), pa.array(block)], ["key", "doc_id", "start", "n", "anchor", "block"])
    return run


def _shards(window: int):
    """The bytes of each listed block; around a crowded anchor (null), the hash of each window in its place, without bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                out: dict[str, list] = {c: [] for c in ("key", "start", "anchor", "shard")}
                for key, text, spans in zip(*(part.column(c).to_pylist() for c in ("key", "text", "spans"))):
                    data = text.encode()
                    for s in spans:
                        starts, anchors = [s["start"]], [s["anchor"]]
                        shards = [data[s["start"]:s["start"] + s["n"] + window - 1]]
                        if s["anchor"] is None:
                            hashes = Rolling(BYTE_VALUES[np.frombuffer(shards[0], np.uint8)]).all(window)
                            starts, anchors = range(s["start"], s["start"] + s["n"]), hashes.view(np.int64).tolist()
                            shards = [None] * s["n"]
                        out["key"] += [key] * len(shards)
                        out["start"] += starts
                        out["anchor"] += anchors
                        out["shard"] += shards
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["key"], pa.int64()), pa.array(out["start"], pa.int32()),
                     pa.array(out["anchor"], pa.int64()), pa.array(out["shard"], pa.binary())], list(out))
    return run


def _symbols(data: np.ndarray, most: int) -> tuple[np.ndarray, int]:
    """The widest symbol of up to ``most`` bytes that ends before each place, as an ordered 16-bit code."""
    codes, width = np.roll(data, 1).astype(np.uint64), 1
    found = codes.astype(np.uint16)
    while 2 * width <= min(most, 8):
        codes = np.roll(codes, width) << np.uint64(8 * width) | codes
        values, numbers = np.unique(codes, return_inverse=True)
        if len(values) > 1 << 16:
            break
        found, width = numbers.astype(np.uint16), 2 * width
    return found, width


def merge_transforms(shards: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and offset of every window that begins at two or more places of the shards.

    ``order`` is the interleave of all shards' suffixes; the symbols before them
    are the merged transform. A stable distribution by these symbols refines an
    interleave that is right for r bytes to one that is right for a symbol more.
    """
    data = np.frombuffer(b"\xff".join(shards) + b"\xff", np.uint8)
    order, done = np.arange(len(data), dtype=np.int32), 0
    while done < window:
        before, width = _symbols(data, window - done)
        for _ in range((window - done) // width):
            order = order[np.argsort(before[order], kind="stable")] - np.int32(width)
            order[order < 0] += len(data)
            done += width
    sizes = np.array([len(s) + 1 for s in shards])
    first = np.cumsum(sizes) - sizes
    whole = np.zeros(len(data), bool)
    whole[ranges(first, np.maximum(0, sizes - window))] = True
    order = order[whole[order]]
    prefix = Rolling(BYTE_VALUES[data]).of(order, order + window)
    same = prefix[1:] == prefix[:-1]
    found = order[np.append(same, False) | np.append(False, same)]
    shard = np.searchsorted(first, found, side="right") - 1
    return shard, found - first[shard]


def _merge(window: int):
    def merged(rows: list[tuple]) -> pa.RecordBatch:
        if rows[0][3] is None:  # windows with one hash
            shard, at = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        else:
            shard, at = merge_transforms([r[3] for r in rows], window)
        key, start = (np.array([r[i] for r in rows], np.int64)[shard] for i in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array((start + at).astype(np.int32)), pa.array(np.ones(len(at), np.int32))],
            ["key", "start", "n"])

    def parts(rows: list[tuple]) -> list[list[tuple]]:
        number = np.cumsum([len(r[3]) for r in rows]) // MERGE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(rows)]
        return [rows[a:b] for a, b in zip(cuts, cuts[1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple] = []  # whole groups
        group: list[tuple] = []  # shards of the newest anchor
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "start", "anchor", "shard"))):
                if group and row[2] != group[-1][2]:
                    if group[0][3] is None:
                        if len(group) > 1:
                            yield merged(group)
                    elif sum(len(r[3]) for r in group) > 2 * MERGE_BYTES:
                        pieces = parts(group)
                        for i, piece in enumerate(pieces):
                            for other in pieces[i + 1:]:
                                yield merged(piece + other)
                    elif len(group) > 1:
                        ready += group
                        size += sum(len(r[3]) for r in group)
                    group = []
                    if size > READY_BYTES:
                        yield merged(ready)
                        ready, size = [], 0
                group.append(row)
        if group and group[0][3] is None:
            if len(group) > 1:
                yield merged(group)
            group = []
        pieces = parts(group) if group else []
        for i, piece in enumerate(pieces):
            for other in pieces[i + 1:] or ([[]] if len(pieces) == 1 else []):
                yield merged(piece + other)
        if ready:
            yield merged(ready)
    return run


def repeated_strings(texts: DataFrame, window: int) -> DataFrame:
    """key, start, n: the n windows from byte start on also begin elsewhere in the corpus."""
    blocks = texts.mapInArrow(_blocks(window), BLOCK_SCHEMA)
    shared = cut_lineage(blocks.groupBy("anchor").agg(F.count("*").alias("copies"),
                                                      (F.min("block") != F.max("block")).alias("edges"))
                         .where("copies > 1").select("anchor", "edges", "copies"))
    known = cut_lineage(join_counted(blocks, shared, "anchor"))
    first = cut_lineage(known.groupBy("block").agg(F.min(F.struct("key", "start", "n", "anchor", "edges")).alias("first"),
                                                   F.count("*").alias("copies")))
    whole = join_counted(known.select("key", "start", "n", "block"), first.where("copies > 1").select("block", "copies"),
                         "block").select("key", "start", "n")
    distinct = first.where("first.edges").select("first.*")
    crowded = distinct.groupBy("anchor").agg(F.count("*").alias("blocks")).where(F.col("blocks") > CROWD)
    edges = spans_by_text(distinct.join(crowded, "anchor", "left"), F.when(F.col("blocks").isNull(), F.col("anchor")).alias("anchor"))
    shards = (texts.join(edges, "key")
              .mapInArrow(_shards(window), "key long, start int, anchor long, shard binary"))
    merged = (shards.repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_merge(window), "key long, start int, n int"))
    return whole.unionByName(merged)


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                out: dict[str, list] = {c: [] for c in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
                for doc_id, text, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                    data = np.frombuffer(text.encode(), np.uint8)
                    drop = covered(len(data), spans, window)
                    out["doc_id"].append(None if doc_id == LAST_ID else doc_id)
                    out["n_bytes"].append(len(data))
                    out["n_removed"].append(int(drop.sum()))
                    out["n_spans"].append(int((drop & ~np.append(False, drop[:-1])).sum()) if len(drop) else 0)
                    out["kept"].append(data[~drop].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, pa.binary() if c == "kept" else pa.int64()) for c, v in out.items()], list(out))
    return run


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            window: int = 200) -> DataFrame:
    """Each document without the bytes of strings of ``window`` bytes that begin at two or more places.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept (the other bytes; a cut may fall inside a character). Every copy goes,
    the first one too, also within one document; repeated rows are copies of
    each other. Null texts are empty, other columns are not read, and an empty
    table gives an empty result.
    """
    texts = keyed(docs, doc_id, text)
    spans = spans_by_text(repeated_strings(texts, window))
    # Both joins take the same columns of the texts, so that these are shuffled once.
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes repeated 200-byte strings cover, in how many runs, and a digest of the rest."""
    cut = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
