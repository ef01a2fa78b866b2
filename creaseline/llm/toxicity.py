"""Toxicity scores from a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: look-alike letters and digits that stand for letters
become plain ones. The lexicon holds word beginnings that mark toxic texts in
the labelled rows, each with its log-odds as weight; whole words that begin
alike but mark clean texts are exceptions. The summed weight, for itself and by
text length, is turned into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.labelled import held_out, training_sample
from creaseline.session import cut_lineage, read_table

#: Cyrillic and Greek letters that look like Latin ones, full-width forms, and digits and signs used for letters.
FOLD = str.maketrans("авекмнорстухіјѕαβεικνορτυχ013457@$", "abekmhopctyxijsabeikvoptuxoieasta" + "s") | {
    0xFF41 + i: 97 + i for i in range(26)}
PREFIX_LENGTHS = range(4, 11)
TRAINING_ROWS = 12_000
LEXICON_TERMS = 4_000
THRESHOLD = 0.3
_SPACE = re.compile(r"\s+")


def folded(text: str) -> str:
    """Lower case, look-alikes replaced, words separated and surrounded by one space."""
    return " " + _SPACE.sub(" ", text.lower().translate(FOLD)) + " "


@dataclass
class Lexicon:
    """Weights of word beginnings, exceptions (whole words that never count) and the calibration."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    calibration: tuple[float, ...] = (-4.0, 2.0, 1.0)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(" " + term, (len(term), weight))
        for word in self.exceptions:
            found.add_word(" " + word + " ", (len(word) + 1, None))
        if len(found):
            found.make_automaton()
        return found

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def features(self, text: str | None) -> tuple[float, float]:
        """Logarithms of the summed weight and of its share by length; each word counts its largest weight."""
        plain, best, excused = folded(text or ""), {}, set()
        if len(self.automaton):
            for end, (length, weight) in self.automaton.iter(plain):
                start = end - length
                if weight is None:
                    excused.add(start)
                elif weight > best.get(start, 0.0):
                    best[start] = weight
        total = sum(w for start, w in best.items() if start not in excused)
        return float(np.log1p(total)), float(np.log1p(1000 * total / len(plain)))

    def score(self, text: str | None) -> float:
        bias, *slopes = self.calibration
        return float(1 / (1 + np.exp(-(bias + np.dot(slopes, self.features(text))))))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(folded(text or "").split())
            counts[toxic].update({w[:n] for w in words for n in PREFIX_LENGTHS if len(w) >= n} | {w + " " for w in words})
    terms = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
        ["term", "clean", "toxic"])


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small penalty."""
    x, w = np.column_stack([np.ones(len(features)), features]), np.zeros(features.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (toxic - p) - 0.1 * w)
    return tuple(w.tolist())


def learn_lexicon(labelled: DataFrame, rows: int = TRAINING_ROWS, terms: int = LEXICON_TERMS) -> Lexicon:
    """A lexicon from doc_id, text and toxic (0 or 1) of about ``rows`` rows at most.

    Held-out rows are never used. The first half of the sample gives the terms,
    all of it the calibration. Without labelled rows the lexicon is empty.
    """
    sample = cut_lineage(training_sample(labelled.where("toxic is not null"), rows)
                         .select("text", F.col("toxic").cast("int").alias("toxic"),
                                 (F.xxhash64("doc_id", F.lit(2)) % 2 == 0).alias("terms")))
    sizes = dict(sample.where("terms").groupBy("toxic").count().collect())
    n_clean, n_toxic = sizes.get(0, 0) + 1, sizes.get(1, 0) + 1
    odds = F.log(((F.col("toxic") + 0.5) / n_toxic) / ((F.col("clean") + 0.5) / n_clean))
    counted = (sample.where("terms").repartition(12).mapInArrow(_count_terms, "term string, clean long, toxic long")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .withColumn("weight", odds))
    marks = counted.where("toxic >= 4 and weight > 2.5 and term not like '% '").orderBy(F.desc(F.col("weight") * F.col("toxic")), "term")
    weights = {r.term: r.weight for r in marks.limit(terms).collect()}
    clean = counted.where("clean >= 5 and weight < 0 and term like '% '").orderBy(F.desc("clean"), "term")
    exceptions = {r.term.strip() for r in clean.limit(20 * terms).collect()
                  if any(r.term[:n] in weights for n in PREFIX_LENGTHS)}
    lexicon = Lexicon(weights, exceptions)
    scored = sample.select("text", "toxic").mapInArrow(_features(lexicon), "a double, b double, toxic int").toPandas()
    if scored.toxic.nunique() == 2:
        lexicon.calibration = _calibrate(scored[["a", "b"]].to_numpy(), scored.toxic.to_numpy())
    return lexicon


def _features(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([lexicon.features(t.as_py()) for t in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column("toxic")],
                                             ["a", "b", "toxic"])
    return run


def with_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with a score from 0 to 1; null texts score as empty ones.

    A column already named like the score is replaced.
    """
    @F.pandas_udf("double")
    def rate(texts):
        return texts.map(lexicon.score, na_action=None).astype("float64")

    return docs.withColumn(score, rate(F.col(text)))


def learn_from_tables(spark: SparkSession, tables_dir: str) -> Lexicon:
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    chosen = training_sample(labels.select("doc_id", "toxic").where("toxic is not null"), TRAINING_ROWS)
    # The sample has a fixed size, so it may be sent to every executor.
    return learn_lexicon(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_toxicity(docs, learn_from_tables(spark, tables_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
