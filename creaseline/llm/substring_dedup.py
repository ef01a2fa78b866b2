"""Removes passages that an earlier document already holds, by relative Lempel-Ziv factoring.

The reference is the whole corpus, cut into content-defined blocks
(see ``blocks``) and indexed by hash. Every document is factored from left to
right against all reference blocks at once by a join: a factor copies blocks
from the earliest document that holds them. At factor boundaries, where no
whole block matches, single windows are looked up, so that a repeated passage
is found to the word. Work and shuffles grow with the corpus, not with the
number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creaseline.llm.arrays import Rolling, BYTE_VALUES, chunks, covered, flat, ranges, word_spans
from creaseline.llm.blocks import BLOCK_SCHEMA, LAST_ID, join_counted, keyed, spans_by_text, text_blocks
from creaseline.session import cut_lineage, read_table

ANCHOR_WORDS = 10


def _word_hashes(batch: pa.RecordBatch) -> tuple[Rolling, np.ndarray]:
    data, offsets = flat(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    return Rolling(Rolling(BYTE_VALUES[data]).of(starts, ends)), first


def _blocks(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rolling, first = _word_hashes(part)
                row, start, n, anchor, block = text_blocks(rolling, first, window, min(ANCHOR_WORDS, window))
                key, doc_id = (np.asarray(part.column(c))[row] for c in ("key", "doc_id"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(doc_id), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                     pa.array(anchor), pa.array(block)], ["key", "doc_id", "start", "n", "anchor", "block"])
    return run


def _windows(window: int):
    """Hashes of the single windows inside the listed blocks of each text; ``block`` is passed on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rolling, first = _word_hashes(part)
                spans = part.column("spans")
                sizes = np.diff(np.asarray(spans.offsets))
                row, flat_spans = np.repeat(np.arange(len(sizes)), sizes), spans.flatten()
                start, n = (np.asarray(flat_spans.field(i)).astype(np.int64) for i in (0, 1))
                at, owner = ranges(start, n), np.repeat(row, n)
                place = at + first[owner]
                block = flat_spans.field(2).take(pa.array(np.repeat(np.arange(len(n)), n)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.asarray(part.column("key"))[owner]), pa.array(np.asarray(part.column("doc_id"))[owner]),
                     pa.array(at.astype(np.int32)), pa.array(rolling.of(place, place + window).view(np.int64)), block],
                    ["key", "doc_id", "start", "hash", "block"])
    return run


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """key, start, n, source: n windows from word start on also begin in the earlier document source."""
    blocks = texts.mapInArrow(_blocks(window), BLOCK_SCHEMA)
    shared = cut_lineage(blocks.groupBy("anchor")
                         .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("copies"),
                              (F.min("block") != F.max("block")).alias("edges"))
                         .where("low < high").select("anchor", "edges", "copies"))
    known = cut_lineage(join_counted(blocks, shared, "anchor"))
    first = cut_lineage(known.groupBy("block").agg(
        F.min(F.struct("doc_id", "key", "start", "n", "edges")).alias("first"),
        F.max(F.struct(F.bitwise_not("doc_id"), "key", "start")).alias("own"),  # the last place under the smallest id
        F.max("doc_id").alias("last"), F.count("*").alias("copies")))
    sources = first.where("first.doc_id < last").select("block", F.col("first.doc_id").alias("source"), "copies")
    copied = (join_counted(known.select("key", "doc_id", "start", "n", "block"), sources, "block")
              .where("source < doc_id").select("key", "start", "n", "source"))
    again = F.expr("if(own.key != first.key or own.start != first.start, block, null)")
    edges = spans_by_text(first.where("first.edges").select("first.*", again.alias("block")), F.col("block"))
    windows = (texts.join(edges, "key")
               .mapInArrow(_windows(window), "key long, doc_id long, start int, hash long, block long"))
    earlier = cut_lineage(windows.withColumn("source", F.min("doc_id").over(Window.partitionBy("hash")))
                          .where("source < doc_id").select("key", "start", "source", "block"))
    # Windows are looked up in a block's first place only; what is found there holds in its other places under that id.
    found = cut_lineage(earlier.where("block is not null").groupBy("block")
                        .agg(F.collect_set(F.struct("start", "source")).alias("matches"))
                        .join(first.select("block", "copies", "first.doc_id", "first.start"), "block")
                        .withColumnsRenamed({"doc_id": "first_id", "start": "first_start"}))
    carried = (join_counted(known.select("key", "doc_id", "start", "block"), found, "block").where("doc_id = first_id")
               .select("key", F.col("start").alias("place"), "first_start", F.explode("matches").alias("match"))
               .select("key", F.expr("place + match.start - first_start").alias("start"), "match.source"))
    single = earlier.select("key", "start", "source").unionByName(carried)
    return copied.unionByName(single.select("key", "start", F.lit(1).alias("n"), "source"))


def _factors(spans: list[dict], window: int) -> list[dict]:
    """Greedy left-to-right factors (start, length, source) from block and window matches of one text."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: (s["start"], -s["n"], s["source"])):
        end, last = s["start"] + s["n"] + window - 1, out[-1] if out else None
        if last and s["source"] == last["source"] and s["start"] <= last["start"] + last["length"] - window + 1:
            last["length"] = max(last["length"], end - last["start"])
        elif not last or end > last["start"] + last["length"]:
            out.append({"start": s["start"], "length": end - s["start"], "source": s["source"]})
    return out


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                            ("kept_text", pa.string()), ("factors", pa.list_(pa.struct(
                                [("start", pa.int32()), ("length", pa.int32()), ("source", pa.int64())])))])
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                for doc_id, text, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                    words = text.encode().split()
                    drop = covered(len(words), spans, window)
                    kept = [words[i] for i in np.flatnonzero(~drop)] if spans else words
                    rows.append({"doc_id": None if doc_id == LAST_ID else doc_id, "n_words": len(words), "n_removed": int(drop.sum()),
                                 "kept_text": b" ".join(kept).decode(), "factors": _factors(spans or [], window)})
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             window: int = 50) -> DataFrame:
    """Each document without the words of windows that begin in a document with a smaller id.

    Returns doc_id, n_words, n_removed, kept_text (kept words joined by one
    space) and factors (start, length, source): the passages copied from
    earlier documents. Null and empty texts have no words. Repeated rows with
    one id don't shorten each other; a null id counts as the largest. Other
    columns are not read. An empty table gives an empty result.
    """
    texts = keyed(docs, doc_id, text)
    spans = spans_by_text(repeated_spans(texts, window), F.col("source"))
    # Both joins take the same columns of the texts, so that these are shuffled once.
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_text string, "
                      "factors array<struct<start:int,length:int,source:long>>")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words 50-word passages of earlier documents cover, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
