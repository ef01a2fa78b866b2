"""Quality rules whose limits adapt to each language and source.

Every text's features come from array functions within its row. Mergeable
quantile sketches of the features per language and source give fences around
the usual values; small groups take the merged sketch of their language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.session import cut_lineage, read_table

#: Feature, least spread that its fence allows for, and whether low values are suspect too.
FEATURES = {
    "symbol_rate": ("n_symbols / n_words", 0.05, False),
    "word_length": ("word_chars / n_words", 0.5, True),
    "dup_line_share": ("greatest(n_dup_lines - 1, 0) / n_lines", 0.1, False),
    "repeat_share": ("n_repeat_words / n_words", 0.1, False),
}
FENCE = 3.0
LEAST_GROUP = 100


def text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    A repeated three-word window is told by a hash of at least 40 bits and its
    place in one long, so that sorting longs brings equal windows together.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = docs.withColumn("_words", F.array_remove(F.split(whole, "[ \\t-\\r]+"), ""))
    sized = (words.withColumn("n_words", F.size("_words").cast("long"))
             .withColumn("_bits", F.expr("cast(ceil(log2(n_words + 1)) as int)")))
    keys = sized.withColumn("_keys", F.expr("""
        if(n_words < 3, array(), sort_array(transform(sequence(0L, n_words - 3), i ->
            shiftleft(xxhash64(_words[int(i)], _words[int(i) + 1], _words[int(i) + 2]), _bits) | i)))"""))
    twice = keys.withColumn("_twice", F.expr("""
        filter(_keys, (x, i) -> (i > 0 and shiftright(_keys[greatest(i - 1, 0)], _bits) = shiftright(x, _bits))
            or (i < size(_keys) - 1 and shiftright(_keys[least(i + 1, size(_keys) - 1)], _bits) = shiftright(x, _bits)))"""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return (twice.withColumn("n_repeat_words", F.expr("""
                aggregate(sort_array(transform(_twice, x -> x & (shiftleft(1L, _bits) - 1))),
                    named_struct('n', 0L, 'end', 0L),
                    (a, x) -> named_struct('n', a.n + x + 3 - greatest(x, a.end), 'end', x + 3), a -> a.n)"""))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", "")).cast("long"))
            .withColumn("_lines", lines)
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .drop("_words", "_bits", "_keys", "_twice", "_lines"))


def _fences(sketches: dict[str, str]) -> list:
    """Lower and upper limit of each feature from its sketch."""
    out = []
    for name, (_, spread, low) in FEATURES.items():
        q1, q3 = (F.kll_sketch_get_quantile_double(sketches[name], F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE * F.greatest(q3 - q1, F.lit(spread))
        out += [(q1 - reach if low else F.lit(float("-inf"))).alias(f"{name}_low"), (q3 + reach).alias(f"{name}_high")]
    return out


def adaptive_verdicts(features: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Adds ``usual``: whether all features lie within the fences of the row's language and source.

    Null languages and sources are groups of their own. Only texts of 50 words
    or more shape the fences, and texts without a word are not usual.
    """
    rated = features.withColumns({name: F.expr(f"{rule.replace('/', '/ nullif(')}, 0)")
                                  for name, (rule, _, _) in FEATURES.items()})
    groups = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source)]
    rated = rated.withColumn("_lang", groups[0]).withColumn("_source", groups[1])
    sketched = cut_lineage(rated.where("n_words >= 50").groupBy("_lang", "_source").agg(
        F.count("*").alias("_rows"), *[F.kll_sketch_agg_double(F.coalesce(name, F.lit(0.0))).alias(name) for name in FEATURES]))
    by_lang = sketched.groupBy("_lang").agg(*[F.kll_merge_agg_double(name).alias(f"{name}_all") for name in FEATURES])
    chosen = sketched.join(by_lang, "_lang").select("_lang", "_source", *[
        F.when(F.col("_rows") >= LEAST_GROUP, F.col(n)).otherwise(F.col(f"{n}_all")).alias(n) for n in FEATURES])
    limits = chosen.select("_lang", "_source", *_fences({n: n for n in FEATURES}))
    inside = [F.coalesce(F.col(n).between(F.col(f"{n}_low"), F.col(f"{n}_high")), F.lit(False)) for n in FEATURES]
    usual = inside[0]
    for one in inside[1:]:
        usual = usual & one
    return rated.join(limits, ["_lang", "_source"], "left").withColumn("usual", usual).select(*features.columns, "usual")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's features, whether fixed rules reject it, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    features = cut_lineage(text_features(docs).drop("text"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return adaptive_verdicts(features).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("usual")).alias("kept"))
