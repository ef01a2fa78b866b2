"""Each text operator against a plain version of its definition, over small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from creaseline.llm import (decontamination, language_id, licenses, packing, personal_data, quality, simhash_dedup,
                            substring_dedup, suffix_dedup, toxicity)
from creaseline.llm.blocks import join_counted, keyed

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, spans string"
WORDS = "time river stone of the and light under green paper glass seven quiet market bridge".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def odd_texts() -> list[str | None]:
    shared = prose(1, 70)
    return [None, "", " \n\t ", "one", prose(2, 300), prose(2, 300), prose(3, 40) + " " + shared + " " + prose(4, 30),
            shared + "\n" + prose(5, 90), prose(6, 20) + " " + shared, "ha " * 400, "ha " * 260 + "ho", "x" * 1000,
            "é ñ ü 中文 " * 60, prose(2, 299) + " end", prose(7, 6000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 1, 5, "x") for i, t in enumerate(odd_texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, empty):
    first, expected = {}, {}
    for i, t in enumerate(odd_texts()):
        w = words(t)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for i, t in enumerate(odd_texts()):
        w = words(t)
        drop = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        expected[i] = (len(w), len(drop), " ".join(x for k, x in enumerate(w) if k not in drop))
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected
    factors = next(r.factors for r in got if r.doc_id == 5)
    assert [(f.start, f.length, f.source) for f in factors] == [(0, 300, 4)]
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_repeated_sections_lose_an_earlier_passage_in_every_place(spark):
    passage = prose(21, 60)
    section = prose(22, 30) + " " + passage + " " + prose(23, 70)
    texts = [(1, prose(24, 50) + " " + passage + " " + prose(25, 50)), (2, " ".join([section] * 4)),
             (None, section[40:] + " " + section[40:]), (None, "so " + section * 2)]
    first, expected = {}, []
    rows = [(i if i else 99, words(t)) for i, t in texts]
    for i, w in rows:
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for i, w in rows:
        drop = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        expected.append(" ".join(x for k, x in enumerate(w) if k not in drop))
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r.kept_text for r in got) == sorted(expected)
    assert next(r.n_removed for r in got if r.doc_id == 2) >= 4 * 60


def test_join_with_hot_and_rare_keys_equals_an_inner_join(spark):
    rows = spark.range(4000).selectExpr("id as key", "cast(id % 7 as int) as start", "if(id % 3 = 0, 0, id) as hash")
    keys = rows.groupBy("hash").count().where("hash % 5 = 0").selectExpr("hash", "hash * 2 as source", "count as copies")
    got = join_counted(rows, keys, "hash")
    assert got.columns == ["key", "start", "hash", "source"]
    expected = [(i, i % 7, h, 2 * h) for i in range(4000) for h in [0 if i % 3 == 0 else i] if h % 5 == 0]
    assert sorted(map(tuple, got.collect())) == expected
    assert join_counted(rows, keys.limit(0), "hash").count() == 0


def test_repeated_strings(docs, empty):
    data = [(t or "").encode() for t in odd_texts()]
    places = Counter(b[k:k + 200] for b in data for k in range(len(b) - 199))
    expected = {}
    for i, b in enumerate(data):
        drop = bytearray(len(b))
        for k in range(len(b) - 199):
            if places[b[k:k + 200]] > 1:
                drop[k:k + 200] = b"\1" * 200
        expected[i] = (len(b), sum(drop), len(re.findall(b"\1+", bytes(drop))), bytes(x for x, y in zip(b, drop) if not y))
    got = suffix_dedup.remove_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


def test_large_anchor_groups_merge_in_parts(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MERGE_BYTES", 600)
    shards = [prose(s, 10)[:50] + "A" * 60 + prose(s % 3, 30)[:100] for s in range(12)]
    batch = pa.RecordBatch.from_pydict(
        {"key": list(range(12)), "start": [0] * 12, "anchor": [1] * 12, "shard": [s.encode() for s in shards]})
    found = {(k, s) for out in suffix_dedup._merge(80)(iter([batch])) for k, s in zip(out["key"].to_pylist(), out["start"].to_pylist())}
    places = Counter(s[k:k + 80] for s in shards for k in range(len(s) - 79))
    assert found == {(i, k) for i, s in enumerate(shards) for k in range(len(s) - 79) if places[s[k:k + 80]] > 1}


def test_crowded_anchors_repeat_the_same_strings(docs, monkeypatch):
    def kept():
        return {r.doc_id: (r.n_removed, bytes(r.kept)) for r in suffix_dedup.remove_repeated_strings(docs).collect()}

    merged = kept()
    monkeypatch.setattr(suffix_dedup, "CROWD", 0)
    assert kept() == merged


def test_near_duplicates(docs, empty):
    def mark(text):
        w = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(t) for t in odd_texts()]
    root = list(range(len(marks)))
    for _ in marks:
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= 4:
                    root[i] = root[j] = min(root[i], root[j])
    got = simhash_dedup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{m:016x}", root[i]) for i, m in enumerate(marks)}
    kept = simhash_dedup.first_of_groups(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root)
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0


def test_each_group_keeps_one_row_where_ids_are_null_or_shared(spark):
    a, b, c, d = (prose(s, 200) for s in (31, 32, 33, 34))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (None, c), (9, d), (None, None), (None, "")]
    kept = simhash_dedup.first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 5 and {(None, a), (None, b), (7, c), (7, d)} < {tuple(r) for r in kept}


def test_chain_of_links_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in simhash_dedup.components(edges).collect()}
    assert {roots.get(i, i) for i in range(41)} == {0} and roots[101] == 100


def test_text_features(docs, empty):
    got = {r.doc_id: r for r in quality.text_features(docs).collect()}
    for i, t in enumerate(odd_texts()):
        w = words(t)
        three = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if three[tuple(w[k:k + 3])] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated)), i
    assert quality.adaptive_verdicts(quality.text_features(empty)).count() == 0
    assert quality.adaptive_verdicts(quality.text_features(docs)).count() == len(odd_texts())


def test_licence_notices(spark):
    """Notices count as a whole, with words changed or added, and only with their key phrases."""
    mit = licenses.TEMPLATES["mit"][0]
    changed = mit.replace("to any person", "without any further conditions to each person").replace("deal in", "use").title()
    rows = [mit, "Some words before. " + changed + " and after", "software " * 400 + mit, mit.replace("free of charge", "for money"),
            " ".join(reversed(mit.split())), "a person with permission to use the documentation", None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [(r.notices, r.score) for r in sorted(licenses.licence_places(docs, licenses.BASE_PHRASES).collect())]
    assert [n for n, _ in got] == [["mit"]] * 3 + [[]] * 4
    assert [s for _, s in got[:3]] == [1.0] * 3 and 0.5 < got[3][1] < 1 and got[4][1] < 0.5 and got[5][1] == got[6][1] == 0


def test_licence_phrases_of_a_long_text(spark):
    """A phrase repeated 200,000 times takes seconds, as the time grows with the text's length alone."""
    docs = spark.createDataFrame([(1, "cc by " * 200_000)], "doc_id long, text string")
    row = licenses.licence_places(docs, licenses.BASE_PHRASES).first()
    assert len(row.places) == 200_000 and row.places[-1].start == 399_998


def test_licence_places(spark, empty):
    rows = [(1, "Under the GNU  General-Public License, version 3. mit MIT license"), (2, None), (3, "general public license gnu"),
            (4, "CC BY-NC 4.0 and cc-by")]
    phrases = licenses.BASE_PHRASES | licenses.MORE_PHRASES
    got = {r.doc_id: r for r in licenses.licence_places(spark.createDataFrame(rows, "doc_id long, text string"), phrases).collect()}
    assert sorted((p.label, p.start) for p in got[1].places) == [("gpl", 2), ("gpl-3", 3), ("mit", 9)]
    assert got[2].places == [] and got[2].score == 0 and got[3].places == [] and 0 < got[3].score <= 1
    assert sorted((p.label, p.start) for p in got[4].places) == [("cc-by", 0), ("cc-by", 6), ("cc-by-nc", 0)]
    assert licenses.licence_places(empty, phrases).count() == 0


@pytest.mark.parametrize("broadcast_windows", [100_000, 0])
def test_benchmark_phrases_by_either_join(spark, monkeypatch, broadcast_windows):
    """Windows are found word for word, also where all tables are joined by shuffles."""
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    words = [f"w{i}" for i in range(14)]
    rows = [words, words[:6] + ["new"] + words[7:], words[::-1], words[:3], ["other", "text"]]
    texts = spark.createDataFrame([(i, "before " * i + " ".join(w)) for i, w in enumerate(rows)], "key long, text string")
    items = spark.createDataFrame([("a", " ".join(words)), ("b", "other text"), (None, None)], "item_id string, text string")
    windows = decontamination.benchmark_windows(items, "item_id", "text", 10)
    found = {(r.key, r.start, r.n) for r in decontamination.phrase_matches(texts, windows, 10).collect()}
    assert found == {(0, i, 10) for i in range(5)} | {(4, 4, 2)}


def test_benchmark_passages(spark, docs, empty):
    passage = " ".join(odd_texts()[4].split()[20:34])
    items = spark.createDataFrame([("a", passage.upper()), ("b", None), ("c", "quite another text"), ("c", "")],
                                  "item_id string, text string")
    hits = {tuple(r["items"]): [(s.start, s.n) for s in r.spans] for r in decontamination.benchmark_hits(docs, items).collect()}
    assert hits[("a",)] == [(20 + i, 10) for i in range(5)]
    clean = decontamination.without_benchmark(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(15)) - {4, 5, 13}
    assert decontamination.benchmark_hits(empty, items).count() == 0


def test_all_candidates_train_the_trees(spark, monkeypatch):
    """Made-up codes, half of them valid."""
    spans = spark.range(24_000).selectExpr(
        "id as key", "'code' as kind", "0L as start", "20L as end", "lpad(id, 20, 'a1') as found", "'' as before", "'' as after",
        "cast(id as string) as digits", "id % 2 = 0 as valid")
    seen = []

    def fit(self, rows):
        seen.append(rows.count())
        raise InterruptedError

    monkeypatch.setattr(personal_data.Pipeline, "fit", fit)
    with pytest.raises(InterruptedError):
        personal_data.judged(spans)
    assert seen == [spans.where(F.xxhash64("key") % 3 != 0).count()]


def test_personal_data(spark, docs, empty):
    # Addresses and numbers are made up for this test.
    text = "é write a.b@c.example.org, call +1 (555) 010-2030 or 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 end"
    rows = spark.createDataFrame([(1, text, 7), (1, text, 7), (2, None, 8), (3, "1 2 " * 9000, 9)], "doc_id long, text string, spans int")
    found = personal_data.redacted(rows).orderBy("doc_id").collect()
    assert found[0].text == "é write <email>, call <phone> or 10.0.0.256 <ip> card <card> end" == found[1].text
    assert found[2].text is None and found[3].text == "1 2 " * 9000 and found[0].spans == 7
    assert personal_data.redacted(empty).count() == 0


def test_long_runs_are_proposed_whole_and_in_parts(spark):
    # Card numbers and the secret are made up for this test.
    plain, printed, secret = "4111111111111111", "5500 0000 0000 0004", "k7" * 400
    texts = {1: f"é {plain} 4012888888881881 ü", 2: f"pay 12 {printed} 4111-1111-1111-1111 9 now", 3: f"token={secret};",
             4: "1 2 " * 9000 + "3x"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.found, r.valid) for r in personal_data.candidates(keyed(rows, "doc_id", "text")).collect()}
    assert {(n, True) for n in (plain, "4012888888881881", printed, "4111-1111-1111-1111")} | {(secret, False)} <= found
    assert ("1 2 " * 9000).strip() in {f for f, _ in found}
    clean = {r.doc_id: r.text for r in personal_data.redacted(rows).collect()}
    assert not re.search("[0-9]{4}", clean[1] + clean[2]) and clean[1].startswith("é <") and clean[1].endswith("> ü")


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer, ids = Tokenizer.from_file(path), {}
    rows = packing.pack_documents(docs, path, length=512).orderBy("doc_id", "piece").collect()
    for r in rows:
        assert r.length == len(r.ids) <= 512 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(odd_texts())}
    placed = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert placed.get(r.sequence_id, 0) == r.offset
        placed[r.sequence_id] = r.offset + r.length
    assert max(placed.values()) <= 512 and len(placed) <= sum(placed.values()) // 512 + 2
    assert packing.pack_documents(empty, path).count() == 0


def test_special_tokens_and_combining_marks_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = ["one two", "one <|endoftext|> two", None, "J\u030c is A\u0323\u030a.", "<|ENDOFTEXT|> e\u0301", "\u0130. \u0958,", "<|startoftext|>"]
    ids, ends = packing.WordTokens(path).encode(pa.array(texts))
    whole = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [
        whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_toxicity(spark, empty):
    # The insults stand for any word that only toxic rows hold.
    rows = [(i, prose(i, 60) + (" you total dimwit" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = [(1, prose(900, 60) + " D1MWIT", 0.5), (2, prose(901, 60), 0.5), (3, None, 0.5), (4, "", None)]
    scored = toxicity.with_toxicity(spark.createDataFrame(tests, "doc_id long, text string, score double"), lexicon)
    got = {r.doc_id: r.score for r in scored.collect()}
    assert got[1] > 0.5 > 0.1 > got[2] and got[3] == got[4] < 0.3
    lexicon = toxicity.Lexicon(lexicon.weights, {"dimwitted"})
    assert lexicon.features("a dimwitted plan")[0] == 0 < lexicon.features("a dimwit")[0]
    assert toxicity.with_toxicity(empty, toxicity.learn_lexicon(empty.withColumn("toxic", F.lit(1)))).count() == 0


def test_language_spans(spark, empty):
    other = "zug über schön licht straße kühl zwölf wörter mühe".split()
    rows = [(i, prose(i, 50) if i % 2 else " ".join(random.Random(i).choices(other, k=50)), "en" if i % 2 else "de") for i in range(200)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = prose(999, 40) + " " + " ".join(other * 3)
    tests = spark.createDataFrame([(1, mixed), (2, None), (3, "12 !"), (4, "Licht"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.language_spans(tests, model).collect()}
    assert [(s.start, s.n, s.lang) for s in got[1].spans] == [(0, 40, "en"), (40, 27, "de")]
    assert [got[i].lang_pred for i in (2, 3, 5)] == ["und"] * 3 and got[2].score == 0
    assert language_id.language_spans(empty, model).count() == 0


def test_packing_spreads_rows_without_ids(spark, monkeypatch):
    """Equal rows without an id fill all shards alike."""
    monkeypatch.setattr(packing, "SHARD_PIECES", 500)
    pieces = spark.createDataFrame([(None, 0, 700)] * 5000, "doc_id long, piece int, length long")
    placed = packing.pack(pieces).collect()
    shards = Counter(r.sequence_id >> 32 for r in placed)
    assert len(placed) == 5000 and len(shards) == 10 and max(shards.values()) < 700
