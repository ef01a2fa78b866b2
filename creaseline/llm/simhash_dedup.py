"""Near duplicates by SimHash fingerprints, with pivot distance tables.

Equal fingerprints are merged first. Fingerprints within the allowed distance
agree in several of a few bit blocks, so each is dealt to one bucket per choice
of blocks. Within a bucket, a table holds every fingerprint's Hamming distance
to fixed pivot fingerprints: two fingerprints can only be close if all their
coordinates are. Survivors are verified, and a bucket reports links that connect
what is connected in it, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.session import cut_lineage, read_table

PIVOTS = np.random.default_rng(11).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Majority of the XXH64 bits (seed 42) of all word shingles; zero without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        digits = hashes[part:part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(digits, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every row; null texts have no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _bucket_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints connected within the bucket."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    left = np.arange(len(values))
    links, queue = [], []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        x = queue.pop()
        near = left
        for pivot in range(len(PIVOTS)):  # the largest coordinate difference bounds the distance from below
            if not len(near):
                break
            near = near[np.abs(table[near, pivot] - table[x, pivot]) <= distance]
        near = near[np.bitwise_count(values[near] ^ values[x]) <= distance]
        if len(near):
            links += [(int(values[x]), int(values[y])) for y in near]
            queue += near.tolist()
            left = left[~np.isin(left, near, assume_unique=True)]
    return links


def links(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Links a, b that connect all distinct fingerprints within ``distance`` bits of each other."""
    total = distinct.count()
    blocks = next(b for b in range(distance + 2, 33)
                  if (b - distance) * 64 // b >= min(32, max(16, total.bit_length())))
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - distance)):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long")), F.lit(number)))
    dealt = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_bucket = rest_value = np.zeros(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                bucket = np.append(rest_bucket, np.asarray(batch.column(0)))
                value = np.append(rest_value, np.asarray(batch.column(1)))
                cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            else:
                bucket, value, cut = rest_bucket, rest_value, len(rest_bucket)
            rest_bucket, rest_value = bucket[cut:], value[cut:]
            first = np.flatnonzero(np.append(True, bucket[1:cut] != bucket[:max(0, cut - 1)])) if cut else []
            sizes = np.diff(np.append(first, cut))
            found = []
            for a, n in zip(np.asarray(first)[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                found += _bucket_links(value[a:a + n].view(np.uint64), distance)
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (dealt.select("bucket", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "a long, b long").distinct())


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def components(edges: DataFrame) -> DataFrame:
    """node, root for all nodes of the edges a, b: the smallest node that each is connected with.

    Every round links each node's larger neighbours, then its smaller ones,
    to the smallest node in reach; the number of rounds grows with the
    logarithm of a component's size. Each round is written to the checkpoint folder.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"))
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
                 .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = cut_lineage(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    component_id is the smallest doc_id reachable over links. Null, empty and
    blank texts share fingerprint zero. A null id never names a group that has
    another id. Repeated rows stay. Other columns are not read.
    """
    marked = cut_lineage(fingerprints(docs, doc_id, text, shingle))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low")))
    roots = components(links(distinct, distance))
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = placed.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row, with all columns, of each group of near duplicates: the one with the smallest id.

    A null id counts as the largest. Rows that share an id are told apart by
    their texts; of rows equal in both one stays.
    """
    rows = docs.withColumn("_key", F.xxhash64(doc_id, text))
    groups = near_duplicate_groups(rows, "_key", text, shingle, distance).select(
        F.col("doc_id").alias("_key"), F.col("component_id").alias("_group")).dropDuplicates(["_key"])
    ranked = rows.select("_key", F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col("_key").alias("key")).alias("_rank"))
    kept = ranked.join(groups, "_key").groupBy("_group").agg(F.min("_rank")["key"].alias("_key"))
    return rows.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates that it belongs to."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
