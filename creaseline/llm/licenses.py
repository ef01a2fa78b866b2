"""Finds licences through a positional index of licence words.

Known licence notices are kept as templates, whose words and places form an
index. Of each document, the licence words that the fewest documents hold are
looked up there: every place gives the template it may belong to and where that
would start. Places that agree in template and start are counted together, and a
template counts as found where enough of them agree and its key phrases stand
near their places. So a notice is also found after a few words have changed.
Short phrases that decide a licence by themselves must stand word for word.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.session import cut_lineage, read_table

#: Phrases that decide a licence, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Phrases for finer or further labels.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "general public license version 3": "gpl-3",
    "general public license version 2": "gpl-2",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "all rights reserved": "proprietary",
}
#: Words of well-known notices by label, and the phrases that each must hold.
TEMPLATES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction",
            ["free of charge", "without restriction"]),
    "apache-2": ("licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                 "with the license you may obtain a copy of the license at", ["apache license", "in compliance with"]),
    "gpl": ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation", ["general public license", "free software foundation"]),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", ["source and binary forms", "following conditions"]),
    "mpl": ("this source code form is subject to the terms of the mozilla public license if a copy of the mpl was not "
            "distributed with this file you can obtain one at", ["mozilla public license"]),
    "cc-by": ("this work is licensed under a creative commons attribution international license to view a copy of this "
              "license visit", ["creative commons attribution"]),
}
#: Shorter template words are too common to be indexed.
MIN_LETTERS = 5
#: How many of a document's rarest licence words are looked up.
RAREST = 12
#: How many words must agree on where a template starts.
MIN_AGREEING = 3
#: How far, in words, a key phrase may have moved, to within a factor of two.
SLACK = 16
NOT_WORD = "[\\x00-/:-`{-\\x7F]+"


def ascii_words(text: Column) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters; only A-Z change case.

    The two other characters whose lower case is an ASCII letter are kept apart.
    """
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.array_remove(F.split(F.lower(plain), NOT_WORD), "")


def _positional_index(docs: DataFrame, vocabulary: list[str], text: str) -> DataFrame:
    """row, doc_id, n_words and postings (word, at) of the vocabulary's words, in the order of the text."""
    listed = ", ".join(f"'{w}'" for w in vocabulary)
    return cut_lineage(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", ascii_words(F.col(text)).alias("words"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("at", F.expr(f"if(n_words = 0, array(), filter(sequence(0, int(n_words) - 1), i -> words[i] in ({listed})))"))
        .select("row", "doc_id", "n_words", F.expr("transform(at, i -> named_struct('word', words[i], 'at', i))").alias("postings")))


def _phrase_starts(phrase: str) -> str:
    """Word numbers at which a phrase starts. All its words are indexed, so they follow each other in the postings too."""
    here = " and ".join(f"get(postings, i + {k}).word = '{w}' and get(postings, i + {k}).at = p.at + {k}"
                        for k, w in enumerate(phrase.split()))
    return f"transform(filter(transform(postings, (p, i) -> if({here}, p.at, null)), x -> x is not null), x -> bigint(x))"


def _template_starts(index: DataFrame, rarest_first: list[str]) -> DataFrame:
    """row, label, start and share: where words of a template agree that it starts, and what share of its words do."""
    rows = [(w, label, at) for label, (text, _) in TEMPLATES.items() for at, w in enumerate(text.split()) if len(w) >= MIN_LETTERS]
    templates = index.sparkSession.createDataFrame(rows, "word string, label string, place int")
    sizes = templates.groupBy("label").agg(F.count("*").alias("size"))
    order = F.array(*[F.lit(w) for w in rarest_first])
    looked_up = index.withColumn("rare", F.slice(F.array_intersect(order, F.col("postings.word")), 1, RAREST)).select(
        "row", F.explode(F.filter("postings", lambda p: F.array_contains("rare", p.word))).alias("p")).select("row", "p.*")
    # the templates are a fixed list of a few hundred places
    agreeing = (looked_up.join(F.broadcast(templates), "word").groupBy("row", "label", (F.col("at") - F.col("place")).alias("start"))
                .agg(F.count("*").alias("n")).where(F.col("n") >= MIN_AGREEING))
    return agreeing.join(F.broadcast(sizes), "label").select(
        "row", "label", "start", F.least(F.lit(1.0), F.col("n") / F.least("size", F.lit(RAREST))).alias("share"))


def _verified(label: str) -> str:
    """Whether all key phrases of a template stand near their places after one of its starts."""
    text, keys = TEMPLATES[label]
    near = f"transform(filter(found, f -> f.label = '{label}'), f -> bigint(floor(f.start / {SLACK})))"
    for key in keys:
        place = text[:text.index(key)].count(" ")
        bands = f"transform({_phrase_starts(key)}, s -> bigint(floor((s - {place}) / {SLACK})))"
        near = f"array_intersect({near}, flatten(transform({bands}, b -> array(b - 1, b, b + 1))))"
    return f"size({near}) > 0"


def licence_places(docs: DataFrame, phrases: dict[str, str], text: str = "text") -> DataFrame:
    """doc_id, n_words, places (label, phrase, start), notices and score of every row.

    places lists every place of every phrase, notices the labels of the known
    notices found, reworded ones included. score is 1 where a whole phrase or
    notice stands, else the largest share of a notice's looked-up words found in
    place. Null texts have no words; repeated rows stay; an empty table gives an
    empty one. Time grows in proportion to a text's length.
    """
    keys = [key for _, required in TEMPLATES.values() for key in required]
    indexed = {w for t, _ in TEMPLATES.values() for w in t.split() if len(w) >= MIN_LETTERS}
    index = _positional_index(docs, sorted(indexed | {w for p in [*phrases, *keys] for w in p.split()}), text)
    holders = dict(index.select(F.explode(F.array_distinct("postings.word")).alias("word")).groupBy("word").count().collect())
    total = index.count()
    weight = {w: log((total + 1) / (holders.get(w, 0) + 1)) for w in indexed}  # inverse document frequency
    starts = _template_starts(index, sorted(indexed, key=lambda w: (-weight[w], w)))
    found = starts.groupBy("row").agg(F.collect_list(F.struct("label", "start")).alias("found"), F.max("share").alias("share"))

    places = ", ".join(f"transform({_phrase_starts(p)}, s -> named_struct('label', '{label}', 'phrase', '{p}', 'start', s))"
                       for p, label in phrases.items())
    notices = ", ".join(f"if({_verified(label)}, '{label}', null)" for label in TEMPLATES)
    marked = index.join(found, "row", "left").select(
        "doc_id", "n_words", "share", F.expr(f"if(size(postings) < 2, array(), concat({places}))").alias("places"),
        F.expr(f"if(found is null, array(), array_compact(array({notices})))").alias("notices"))
    whole = (F.size("places") > 0) | (F.size("notices") > 0)
    return marked.select("doc_id", "n_words", "places", "notices",
                         F.when(whole, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence phrases: how many, first and last place, and labels."""
    found = licence_places(read_table(spark, tables_dir, "documents"), BASE_PHRASES | MORE_PHRASES)
    base = F.filter("places", lambda x: x.phrase.isin(*BASE_PHRASES))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"), joined(F.concat("places.label", "notices")).alias("labels"), "score")
