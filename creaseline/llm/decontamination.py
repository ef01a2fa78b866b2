"""Finds benchmark passages in documents through a positional inverted index.

Each benchmark window is looked up by its rarest words in the corpus. Their
postings (document, place, words around the place) are shifted by the word's
place in the window, so that postings of one occurrence meet at one start, and
the phrase is then compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.blocks import keyed
from creaseline.llm.licenses import NOT_WORD
from creaseline.session import cut_lineage, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Up to so many windows, a few dozen MB, are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 100_000


def exact_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with only A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), "")


def benchmark_windows(items: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """window (array of words) and items (ids): every run of ``length`` words, or a shorter item's words."""
    words = items.select(F.col(item_id).cast("string").alias("item"), exact_words(F.col(text)).alias("words"))
    windows = words.where("size(words) > 0").select("item", F.explode(F.expr(
        f"transform(sequence(1, greatest(1, size(words) - {length - 1})), i -> slice(words, i, {length}))")).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_WINDOWS else df


def _surrounded(postings: DataFrame, length: int) -> DataFrame:
    """Postings with the words around their place, from number ``from`` on, instead of all words."""
    return (postings.withColumn("from", F.expr(f"greatest(place - {length - 1}, 0)"))
            .withColumn("around", F.expr(f"slice(words, `from` + 1, {2 * length - 1})")).drop("words"))


def phrase_matches(texts: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """key, start, n and items of every occurrence of a window in the keyed texts."""
    windows = cut_lineage(windows)
    count = windows.count()
    terms = windows.select(F.explode("window").alias("term")).distinct()
    tokens = texts.select("key", exact_words(F.col("text")).alias("words"))
    holders = (tokens.select(F.explode("words").alias("term")).join(_small(terms, count * length // 4), "term")
               .groupBy("term").agg(F.count("*").alias("places")))
    places = cut_lineage(holders)
    listed = (windows.withColumn("id", F.xxhash64("window")).select("id", "window", "items", F.posexplode("window").alias("at", "term"))
              .join(places, "term", "left"))
    rarest = cut_lineage(listed.groupBy("id").agg(
        F.first("window").alias("window"), F.first("items").alias("items"),
        F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "at", "term")).alias("rare"))
        .where("rare.places > 0").select("window", "items", F.col("rare.at").alias("at"), F.col("rare.term").alias("term")))
    postings = tokens.select("key", "words", F.posexplode("words").alias("place", "term"))
    # A broadcast join needs the words around a place only where it matches; a shuffle carries them instead of whole texts.
    met = (_surrounded(postings.join(F.broadcast(rarest), "term"), length) if count <= BROADCAST_WINDOWS
           else _surrounded(postings, length).join(rarest, "term")).withColumn("start", F.expr("place - at"))
    same = F.expr("start >= 0 and slice(around, greatest(start - `from`, 0) + 1, size(window)) = window")
    return met.where(same).select("key", "start", F.size("window").alias("n"), "items")


def benchmark_hits(docs: DataFrame, items: DataFrame, length: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """key, spans (start, n) and items per text that holds a window of ``length`` words of an item.

    ``key`` is the one of ``blocks.keyed``. Null texts and items have no words.
    """
    matches = phrase_matches(keyed(docs, doc_id, text), benchmark_windows(items, item_id, item_text, length), length)
    return (matches.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias("spans"),
                                       F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def without_benchmark(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """The rows of ``docs`` (all columns) whose text holds no window of any item."""
    hits = benchmark_hits(docs, items, length).select(F.col("key").alias("_key"))
    return docs.join(hits, F.xxhash64(docs.doc_id, docs.text) == F.col("_key"), "left_anti")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words inside benchmark passages of ten words, and the items they come from."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    sized = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce(
        F.regexp_count("text", F.lit("[^\\x00-/:-@\\[-`{-\\x7F]+")), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.expr("""coalesce(aggregate(spans, named_struct('n', 0L, 'end', 0L), (a, x) -> named_struct(
        'n', a.n + greatest(x.start + x.n - greatest(x.start, a.end), 0), 'end', greatest(a.end, x.start + x.n)), a -> a.n), 0L)""")
    return sized.join(benchmark_hits(docs, items), "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
