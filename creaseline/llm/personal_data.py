"""Finds personal data: wide generators propose spans, boosted trees choose among them.

Spans of the fixed kinds that pass their checks always count. Further spans,
number groups and long codes of any form, are judged by boosted trees over
their format and the text around them. The trees learn from candidates whose
class the checks or a preceding name tell, and a threshold is set on rows kept
back so that accepted spans reach the wanted precision.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creaseline.llm.blocks import keyed
from creaseline.session import cut_lineage, read_table

# The loops are possessive over single characters, so that they need no stack for long runs, and start at a run's
# beginning or where the last match ended.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = (f"(?:\\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++\\.[A-Za-z0-9-]"
         "(?:(?!\\.(?:[^A-Za-z0-9-]|\\z))[A-Za-z0-9.-])*+")
IP = "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++"
CARD = "(?<![0-9])[0-9](?:(?![ -](?:[^0-9]|\\z))[0-9 -])++"
PHONE = "\\+[0-9][ ().0-9-]+[0-9]"
#: Digit groups and unbroken codes of letters and digits, whatever they are.
NUMBER = ("(?<![0-9A-Za-z])(?=[0-9]++(?![A-Za-z]))[0-9]"
          "(?:[0-9]|[ ./-](?=[0-9]++(?![A-Za-z]))){6,}+")
CODE = "(?<![0-9A-Za-z_-])(?=[A-Za-z_-]*+[0-9])[0-9A-Za-z_-]{16,}+"
#: Numbers inside a longer run of digit groups: one group, or a card in its printed groups. A match takes one
#: group only, so that overlapping cards are all found; the first capture is the span.
GROUP = "(?<![0-9A-Za-z])(?=([0-9]{7,}+)(?![A-Za-z]))(?:(?<=[0-9][ ./-])[0-9]++|[0-9]++(?=[ ./-][0-9]))"
_PRINTED = "(?<![0-9A-Za-z])(?=(%s)(?![0-9A-Za-z]))[0-9]{4}"
PRINTED = _PRINTED % "[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
PRINTED_LONG = _PRINTED % "[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{3}"

#: Kinds in the order in which spans at one place are listed, what a text must hold, and their pattern.
KINDS = {
    "email": ("@", EMAIL),
    "ip": (".", IP),
    "card": ("", CARD),
    "phone": ("+", PHONE),
    "number": ("", NUMBER),
    "code": ("", CODE),
}
#: Further patterns whose spans are of kind number.
PARTS = {"group": GROUP, "printed": PRINTED, "printed_long": PRINTED_LONG}
BASE_KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes() -> Column:
    """Whether a span of a fixed kind is valid."""
    luhn = F.expr("""aggregate(transform(split(reverse(digits), ''), (d, i) ->
        if(i % 2 = 0, coalesce(try_cast(d as int), 0), coalesce(try_cast(d as int), 0) * 2 - if(try_cast(d as int) > 4, 9, 0))),
        0, (a, x) -> a + x) % 10 = 0""")
    size = F.length("digits")
    return (F.when(F.col("kind") == "email", True)
            .when(F.col("kind") == "ip", F.expr("forall(split(found, '[.]'), x -> coalesce(try_cast(x as int) <= 255, false))"))
            .when(F.col("kind").isin("card", *PARTS), F.when(size.between(14, 19), luhn).otherwise(False))
            .when(F.col("kind") == "phone", size.between(10, 15))
            .otherwise(False))


def candidates(texts: DataFrame) -> DataFrame:
    """key, kind, start, end (code points), found, before, after and valid of every proposed span.

    Parts of longer numbers are numbers too; one that passes as a card is valid.
    """
    each = []
    for kind, (needs, pattern) in (KINDS | {k: ("", p) for k, p in PARTS.items()}).items():
        wanted = F.col("text").contains(needs) if needs else F.col("text").rlike("[0-9]")
        matched = texts.where(wanted).select(
            "key", F.regexp_extract_all("text", F.lit(pattern), F.lit(int(kind in PARTS))).alias("matches"), "text").where("size(matches) > 0")
        gaps = matched.select("key", "matches", F.split("text", pattern, -1).alias("gaps"))
        each.append(gaps.select("key", F.lit(kind).alias("kind"), "gaps", F.posexplode("matches").alias("i", "found")).select(
            "key", "kind", "i", "found", F.expr("length(gaps[i])").alias("gap"),
            F.expr("right(gaps[i], 24)").alias("before"), F.expr("left(gaps[i + 1], 12)").alias("after")))
    every = each[0]
    for one in each[1:]:
        every = every.unionByName(one)
    part = F.col("kind").isin(*PARTS)
    taken = F.length(F.when(part, F.regexp_extract("found", "^[0-9]+", 0)).otherwise(F.col("found")))
    starts = F.sum(F.col("gap") + taken).over(
        Window.partitionBy("key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)) - taken
    return (every.dropDuplicates(["key", "kind", "i"]).withColumn("start", starts)
            .withColumn("end", F.col("start") + F.length("found")).withColumn("digits", _digits(F.col("found")))
            .withColumn("valid", _passes()).where(~F.col("kind").startswith("printed") | F.col("valid"))
            .withColumn("kind", F.when(part, "number").otherwise(F.col("kind"))).select("key", "kind", "start", "end", "found", "before", "after", "digits", "valid"))


def _features(spans: DataFrame) -> tuple[DataFrame, list[str]]:
    """Format and context as numbers."""
    size = F.length("found")
    columns = {
        "f_length": size.cast("double"),
        "f_digits": F.length("digits") / size,
        "f_marks": F.length(F.regexp_replace("found", "[0-9A-Za-z]", "")) / size,
        "f_upper": F.length(F.regexp_replace("found", "[^A-Z]", "")) / size,
        "f_distinct": F.size(F.array_distinct(F.split("found", ""))) / size,
        "f_hex": F.col("found").rlike("^[0-9a-fA-F]+$").cast("double"),
        "f_changes": F.regexp_count("found", F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")) / size,
        "f_quoted": F.col("before").rlike("[\"'=:] ?$").cast("double"),
        "f_named": F.col("before").rlike("[A-Za-z_]{3,} ?[=:] ?[\"']?$").cast("double"),
        "f_plus": F.col("before").rlike("[+(] ?$").cast("double"),
        "f_closed": F.col("after").rlike("^[\"',;)]").cast("double"),
    }
    return spans.withColumns({n: F.coalesce(c, F.lit(0.0)) for n, c in columns.items()}), list(columns)


def judged(spans: DataFrame, precision: float = PRECISION) -> DataFrame:
    """The spans with ``chosen``: valid ones, and further ones that the trees accept.

    Training takes every candidate: two thirds fit the trees, the others set the
    threshold. Positive are valid spans and
    codes behind a name for a secret; negative are other candidates. With one
    class only, or none that reaches the precision, only valid spans are chosen.
    """
    rated, names = _features(spans)
    secret = F.lower("before").rlike("(token|secret|password|passwd|api.?key|private.?key) ?[=:] ?[\"']?$")
    labelled = rated.withColumn("label", (F.col("valid") | ((F.col("kind") == "code") & secret)).cast("double"))
    known = cut_lineage(labelled.select("label", *names, (F.xxhash64("key") % 3 == 0).alias("kept_back")))
    if known.where("not kept_back").select("label").distinct().count() < 2:
        return spans.withColumn("chosen", F.col("valid"))
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=8, maxDepth=3, seed=5)
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), trees]).fit(known.where("not kept_back"))
    chance = vector_to_array("probability")[1]
    steps = (model.transform(known.where("kept_back")).groupBy(F.floor(chance * 50).alias("step"))
             .agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("step")).collect())
    threshold, right, total = None, 0.0, 0
    for s in steps:  # at most 51 rows
        right, total = right + s["right"], total + s["all"]
        if right >= precision * total:
            threshold = s["step"] / 50
    accepted = F.lit(False) if threshold is None else (chance >= threshold) & ~F.col("kind").isin(*BASE_KINDS)
    return model.transform(rated).withColumn("chosen", F.col("valid") | accepted).select(*spans.columns, "chosen")


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """key and spans (start, rank, kind, end; in order) of every text with personal data.

    ``key`` is the one of ``blocks.keyed``. Null texts are empty, and repeated
    rows share their spans.
    """
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    found = judged(cut_lineage(candidates(keyed(docs, doc_id, text)))).where("chosen")
    return found.groupBy("key").agg(F.array_sort(F.collect_set(
        F.struct("start", rank[F.col("kind")].alias("rank"), "kind", "end"))).alias("spans"))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with each chosen span replaced by its kind in angle brackets.

    Overlapping spans become one, named for the first.
    """
    spans = personal_spans(docs, text=text).withColumnsRenamed({"key": "_key", "spans": "_spans"})
    merged = F.expr(f"""concat_ws('', aggregate(_spans, named_struct('parts', cast(array() as array<string>), 'end', 0L),
        (a, x) -> if(x.start < a.end, named_struct('parts', a.parts, 'end', greatest(a.end, x.end)), named_struct(
            'parts', concat(a.parts, array(substring(`{text}`, int(a.end) + 1, int(x.start - a.end)), concat('<', x.kind, '>'))),
            'end', x.end)),
        a -> concat(a.parts, array(substring(`{text}`, int(a.end) + 1)))))""")
    return (docs.join(spans, F.xxhash64(docs.doc_id, docs[text]) == F.col("_key"), "left")
            .withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(merged)).select(*docs.columns))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts of the fixed kinds, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    base = F.filter(F.coalesce("spans", F.expr("cast(array() as array<struct<start:bigint,rank:int,kind:string,end:bigint>>)")),
                    lambda s: s["rank"] < len(BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in BASE_KINDS]
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key")).join(personal_spans(docs), "key", "left")
            .withColumn("base", base).select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                                             F.coalesce(listed(F.col("spans")), F.lit("")).alias("spans")))
