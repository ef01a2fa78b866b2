"""Language of every document from per-word scores and a Viterbi path with a switching penalty.

The script of a word's first letter narrows its candidate languages. Words
score by their letter trigrams in each language; the best path over a text's
words pays for every switch, so that mixed texts fall into spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.arrays import WHITE_SPACE, chunks, flat, word_spans
from creaseline.llm.labelled import held_out, training_sample
from creaseline.session import cut_lineage, read_table

TABLE_BITS = 17
TRAINING_ROWS = 12_000
SWITCH_PENALTY = 12.0
UNDETERMINED = "und"

#: UTF-8 lead bytes by script: Latin 1, Greek 2, Cyrillic 3, Hebrew 4, Arabic 5, South Asian 6, East Asian 7, Hangul 8.
SCRIPTS = np.zeros(256, np.int8)
for _first, _last, _script in ((0x41, 0x5A, 1), (0x61, 0x7A, 1), (0xC3, 0xC9, 1), (0xCD, 0xCF, 2), (0xD0, 0xD4, 3),
                               (0xD6, 0xD7, 4), (0xD8, 0xDB, 5), (0xE0, 0xE0, 6), (0xE3, 0xE9, 7), (0xEA, 0xED, 8)):
    SCRIPTS[_first:_last + 1] = _script
NO_LETTERS = WHITE_SPACE | ((np.arange(256) < 128) & (SCRIPTS == 0))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _trigrams(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Trigram code from every byte on, word starts and ends, first words of rows and scripts of words."""
    data, offsets = flat(column)
    starts, ends, first = word_spans(data, offsets, NO_LETTERS)
    data = np.where(NO_LETTERS[data], np.uint8(32), LOWER[data]).astype(np.uint32)
    data = np.concatenate([[32], data, [32, 32]]).astype(np.uint32)  # byte i of the text is i + 1 here
    code = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    code = (code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)
    return code, starts, ends, first, SCRIPTS[data[starts + 1]]


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # log-probability of a trigram, by its code and language
    scripts: np.ndarray  # whether a language uses a script

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of all words by language, sizes of the words and first words of the rows."""
        code, starts, ends, first, script = _trigrams(column)
        total = np.zeros((len(code) + 1, len(self.languages)), np.float64)
        np.cumsum(self.scores[code], axis=0, out=total[1:])
        scores = total[ends] - total[starts]
        return np.where(self.scripts[script], scores, scores.min(initial=0.0) - 50), ends - starts, first


def best_paths(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language number of every word on its row's best path; all rows advance together."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(steps), side="left")  # rows with more than that many words
    stay = np.zeros(scores.shape, bool)
    jump = np.zeros(len(scores), np.int8)
    label = np.zeros(len(scores), np.int8)
    value = np.zeros((len(begin), scores.shape[1]))
    for t in range(steps):
        at, v = begin[:alive[t]] + t, value[:alive[t]]
        top = v.max(axis=1, keepdims=True) - penalty
        stay[at], jump[at] = v >= top, v.argmax(axis=1)
        value[:alive[t]] = np.maximum(v, top) + scores[at]
    now = value.argmax(axis=1).astype(np.int8)
    for t in range(steps - 1, -1, -1):
        at, current = begin[:alive[t]] + t, now[:alive[t]]
        label[at] = current
        now[:alive[t]] = np.where(stay[at, current], current, jump[at])
    return label


def learn_languages(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Trigram scores from doc_id, text and lang of about ``rows`` rows at most; held-out rows are never used."""
    sample = cut_lineage(training_sample(labelled.where("lang is not null and text is not null"), rows)
                         .select("text", "lang"))
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << TABLE_BITS
        grams, scripts = np.zeros((len(languages), size), np.int64), np.zeros((len(languages), 9), np.int64)
        for batch in batches:
            for number, language in enumerate(languages):
                own = batch.filter(pc.equal(batch.column("lang"), language))
                for part in chunks(own, "text"):
                    code, starts, ends, _, script = _trigrams(part.column("text"))
                    inside = np.zeros(len(code) + 1, np.int8)
                    inside[starts] += 1
                    inside[ends] -= 1
                    grams[number] += np.bincount(code[np.cumsum(inside[:-1]) > 0], minlength=size)
                    scripts[number] += np.bincount(script, minlength=9)
        every = np.concatenate([grams, scripts], axis=1)
        language, code = np.nonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(language.astype(np.int32)), pa.array(code.astype(np.int32)),
                                          pa.array(every[language, code])], ["language", "code", "n"])

    counts = (sample.repartition(12).mapInArrow(count, "language int, code int, n long")
              .groupBy("language", "code").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((len(languages), (1 << TABLE_BITS) + 9))
    table[counts.language, counts.code] = counts.n
    grams, scripts = table[:, :1 << TABLE_BITS] + 0.05, table[:, 1 << TABLE_BITS:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).T
    used = scripts > 0.01 * scripts.sum(axis=1, keepdims=True)
    return Model(languages, np.ascontiguousarray(scores, np.float32), used.T)


def language_spans(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text",
                   penalty: float = SWITCH_PENALTY) -> DataFrame:
    """doc_id, lang_pred, score and spans (first word, number of words, language) of every row.

    lang_pred covers most letters; score is its share of them. Texts that are
    null or without a letter are ``und`` with score 0. Repeated rows stay, and
    other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32()), ("lang", pa.string())]))
        for batch in batches:
            for part in chunks(batch, "text"):
                column = part.column("text")
                scores, sizes, first = model.words(column)
                label = best_paths(scores, first, penalty)
                row = np.repeat(np.arange(len(column)), np.diff(first))
                letters = np.zeros((len(column), len(model.languages)))
                np.add.at(letters, (row, label), sizes)
                known = np.asarray(pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(False), bool)
                share = letters.max(axis=1, initial=0) / np.maximum(1, letters.sum(axis=1))
                names = [model.languages[i] if ok and model.languages else UNDETERMINED
                         for i, ok in zip(letters.argmax(axis=1) if model.languages else known, known)]
                new = np.ones(len(label), bool)
                new[1:] = (label[1:] != label[:-1]) | (row[1:] != row[:-1])
                cut = np.flatnonzero(new)
                length = np.diff(np.append(cut, len(label)))
                spans = pa.StructArray.from_arrays(
                    [pa.array((cut - first[row[cut]]).astype(np.int32)), pa.array(length.astype(np.int32)),
                     pa.array(np.array(model.languages, object)[label[cut]], pa.string())], fields=list(kind.value_type))
                offsets = np.searchsorted(row[cut], np.arange(len(column) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0)),
                     pa.ListArray.from_arrays(pa.array(offsets), spans, type=kind)],
                    ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<start:int,n:int,lang:string>>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_spans(docs, learn_languages(docs.select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
