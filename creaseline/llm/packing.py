"""Packs tokenised documents into sequences of fixed length by the sum-of-squares rule.

A piece goes where the squared counts of open sequences per remaining gap
become smallest in sum. That keeps gaps of many sizes on offer, so later pieces
find one that they fill. Pieces are dealt evenly into shards of a fixed mean size, which are packed
apart; what a shard leaves open is a few sequences, whatever the corpus holds.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.arrays import CHUNK_BYTES, chunks, ranges
from creaseline.session import cut_lineage, read_table

SHARD_PIECES = 30_000
CACHED_WORDS = 1_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 0
#: Letters that the tokenizer turns into a letter and a combining mark, which may join the mark behind it.
MARKED_LETTERS = (r"\x{130}\x{958}-\x{95F}\x{9DC}-\x{9DD}\x{9DF}\x{A33}\x{A36}\x{A59}-\x{A5B}\x{A5E}\x{B5C}-\x{B5D}\x{F43}\x{F4D}"
                  r"\x{F52}\x{F57}\x{F5C}\x{F69}\x{FB1D}\x{FB1F}\x{FB2A}-\x{FB36}\x{FB38}-\x{FB3C}\x{FB3E}\x{FB40}-\x{FB41}\x{FB43}-\x{FB44}\x{FB46}-\x{FB4E}")
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64())])


class WordTokens:
    """Token ids of texts through a cache of their words.

    The tokenizer drops white space and never joins a letter with the mark
    behind it, so a text's ids are those of its parts in a row. That does not
    hold for texts with a special token, nor with a combining mark on a capital:
    the tokenizer composes characters before it lower-cases them. These texts
    are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([r"[A-Z]\pM", *special])
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, words: list[str]) -> np.ndarray:
        if len(self.place) > CACHED_WORDS:
            self.clear()
        known = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(known < 0)
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            self.tokenizer.encode_special_tokens = True  # lower-casing must not make one
            coded = [c.ids for c in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.tokenizer.encode_special_tokens = False
            known[missing] = np.arange(len(self.place), len(self.place) + len(new))
            self.place.update(zip(new, known[missing].tolist()))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), np.uint32))
            self.first = np.append(self.first, self.first[-1] + np.cumsum([len(c) for c in coded]))
        return known

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids after each other and the offsets of each text's."""
        whole = pc.fill_null(pc.match_substring_regex(texts, self.whole), False)
        ids, ends = self._encode_words(pc.if_else(whole, "", texts))
        rows = np.flatnonzero(np.asarray(whole))
        if not len(rows):
            return ids, ends
        each = np.split(ids, ends[1:-1])
        for i in rows.tolist():
            each[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(each), np.append(0, np.cumsum([len(e) for e in each]))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")),
                                           rf"([^\PL{MARKED_LETTERS}])([.,!|#*&%$])", r"\1 \2")
        split = pc.ascii_split_whitespace(parts)
        words = split.flatten().dictionary_encode()
        known = self._look_up(words.dictionary.to_pylist())[np.asarray(words.indices)] if len(words) else np.zeros(0, int)
        sizes = self.first[known + 1] - self.first[known]
        ends = np.append(0, np.cumsum(sizes))
        return self.ids[ranges(self.first[known], sizes)], ends[np.asarray(split.offsets) - split.offsets[0].as_py()]


_TOKENS: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 length: int = 2048, ids: bool = True) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and, on request, ids of every document's pieces.

    A document's ids end with END_OF_TEXT; only documents longer than
    ``length`` are cut. Null and empty texts give a piece of one id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _TOKENS:  # kept by the worker process for its next tasks
            _TOKENS[tokenizer] = WordTokens(tokenizer)
        for batch in batches:
            for part in chunks(batch, "text", 3 * CHUNK_BYTES):
                found, ends = _TOKENS[tokenizer].encode(part.column("text"))
                rows, own_ids = [], []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                    whole = np.append(found[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(whole), length)):
                        own = whole[start:start + length]
                        rows.append((doc, piece, start, len(own), zlib.crc32(own)))
                        if ids:
                            own_ids.append(own.view(np.int32))
                columns = [pa.array(values, kind.type) for values, kind in zip(zip(*rows), PIECES)]
                if ids:
                    columns.append(pa.array(own_ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, [*PIECES.names, "ids"][:len(columns)])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed longest first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Change of the sum, halved: one gap loses a sequence, the gap left over gains one.
        change = np.where(count[size:] > 0, count[:capacity + 1 - size] - count[size:] + 1, len(lengths) + 2)
        change[0] = -count[size] if count[size] else len(lengths) + 2
        best = int(np.argmin(change))
        if size == capacity or count[capacity - size] < change[best]:
            number, gap, made = made, capacity, made + 1
        else:
            gap = size + best
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with their sequence_id and offset; sequences are filled from 0 without gaps."""
    pieces = cut_lineage(pieces)
    shards = max(1, round(pieces.count() / SHARD_PIECES))

    def run(table: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(np.asarray(table.column("length")), capacity)
        shard = np.asarray(table.column("shard"))
        return (table.drop_columns(["shard"]).append_column("sequence_id", pa.array(shard * (1 << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    # Rows of the checkpointed pieces are numbered, so that shards are even however often an id or a text repeats.
    return (pieces.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
            .groupBy("shard").applyInArrow(run, schema))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, ids: bool = True) -> DataFrame:
    """Pieces of all documents, with their ids on request, placed into sequences of at most ``length`` ids.

    Repeated rows are packed each for itself, other columns are not read, and
    an empty table gives no pieces.
    """
    return pack(token_pieces(docs, tokenizer, length=length, ids=ids), length)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, tables_dir, "documents"), path, ids=False)
