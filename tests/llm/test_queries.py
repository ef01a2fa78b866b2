"""The document queries against plain Python versions of what they return, over whole input tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from creaseline.llm import (decontamination, language_id, licenses, packing, personal_data, quality, simhash_dedup,
                            substring_dedup, suffix_dedup, toxicity)
from tests.helpers import tables_dir

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = tables_dir(request.param)
    if not os.path.exists(os.path.join(path, "documents.parquet")):
        pytest.skip(f"no documents in {request.param}")
    return path


@pytest.fixture(scope="module")
def docs(folder):
    return table(folder, "documents")


def assert_rows(df, expected: list[tuple]):
    got, expected = Counter(tuple(r) for r in df.collect()), Counter(expected)
    assert not got - expected and not expected - got, (
        f"unexpected {list((got - expected).elements())[:3]}; missing {list((expected - got).elements())[:3]}")


def order(doc_id):
    return float("inf") if doc_id is None else doc_id


def covered(size: int, starts, length: int) -> np.ndarray:
    drop = np.zeros(size, bool)
    for s in starts:
        drop[s:s + length] = True
    return drop


def test_repeated_passages(spark, folder, docs):
    first: dict[tuple, float] = {}
    texts = [(d["doc_id"], SPACED.findall(d["text"] or "")) for d in docs]
    for doc_id, w in texts:
        for k in range(len(w) - 49):
            key = tuple(w[k:k + 50])
            first[key] = min(first.get(key, float("inf")), order(doc_id))
    expected = []
    for doc_id, w in texts:
        drop = covered(len(w), [k for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < order(doc_id)], 50)
        expected.append((doc_id, len(w), int(drop.sum()), sha(" ".join(x for x, d in zip(w, drop) if not d))))
    assert_rows(substring_dedup.repeated_passages(spark, folder), expected)


def test_repeated_byte_strings(spark, folder, docs):
    texts = [(d["doc_id"], (d["text"] or "").encode()) for d in docs]
    places = Counter(hash(b[k:k + 200]) for _, b in texts for k in range(len(b) - 199))
    expected = []
    for doc_id, b in texts:
        drop = covered(len(b), [k for k in range(len(b) - 199) if places[hash(b[k:k + 200])] > 1], 200)
        runs = int((drop & ~np.append(False, drop[:-1])).sum()) if len(b) else 0
        expected.append((doc_id, len(b), int(drop.sum()), runs, sha(np.frombuffer(b, np.uint8)[~drop].tobytes())))
    assert_rows(suffix_dedup.repeated_byte_strings(spark, folder), expected)


def test_quality_features(spark, folder, docs):
    expected = []
    for d in docs:
        text = d["text"] or ""
        w = SPACED.findall(text)
        three = Counter(zip(w, w[1:], w[2:]))
        repeated = int(covered(len(w), [k for k in range(len(w) - 2) if three[tuple(w[k:k + 3])] > 1], 3).sum())
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        expected.append((d["doc_id"], len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), repeated, len(w) < 50 or 100 * repeated > 50 * len(w)))
    found = quality.quality_verdicts(spark, folder)
    assert found.where("base_failed and kept").count() == 0
    assert_rows(found.drop("kept"), expected)


def test_licence_labels(spark, folder, docs):
    expected = []
    for d in docs:
        w = PLAIN.findall((d["text"] or "").translate(LOWER))
        hits = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(w))
                if w[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in hits]
        expected.append((d["doc_id"], len(w), len(hits), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in hits}))))
    found = licenses.licence_labels(spark, folder)
    assert_rows(found.drop("labels", "score"), expected)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
               for r in found.collect())


def test_benchmark_contamination(spark, folder, docs):
    windows = defaultdict(set)
    for item in table(folder, "benchmark"):
        w = PLAIN.findall((item["text"] or "").translate(LOWER))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(item["item_id"])
    sizes = {len(w) for w in windows}
    expected = []
    for d in docs:
        w = PLAIN.findall((d["text"] or "").translate(LOWER))
        hit, items = np.zeros(len(w), bool), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit[k:k + n] = True
                    items |= windows[tuple(w[k:k + n])]
        items = sorted(str(i) for i in items if i is not None)
        expected.append((d["doc_id"], len(w), int(hit.sum()), len(items), sha(",".join(items)), bool(hit.any())))
    assert_rows(decontamination.benchmark_contamination(spark, folder), expected)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, folder, docs):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15),
    }
    expected, base = [], {}
    for d in docs:
        found = []
        for rank, (kind, (pattern, valid)) in enumerate(kinds.items()):
            found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, d["text"] or "")
                      if valid(m.group(), re.sub("[^0-9]", "", m.group()))]
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        expected.append((d["doc_id"], *(sum(f[2] == k for f in found) for k in kinds), sha(",".join(spans))))
        base.setdefault(d["doc_id"], []).append(set(spans))
    found = personal_data.personal_data(spark, folder)
    assert_rows(found.drop("spans"), expected)
    assert all(any(b <= set(r.spans.split(",")) for b in base[r.doc_id] if b) or not all(base[r.doc_id])
               for r in found.collect())


def test_near_duplicates(spark, folder, docs):
    def mark(text):
        w = SPACED.findall((text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=int)
        return int("".join("1" if 2 * b > len(hashes) else "0" for b in bits), 2)

    marks = np.array([mark(d["text"]) for d in docs], np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks) <= 4
    low = np.array([order(d["doc_id"]) for d in docs])
    while True:
        lower = np.where(near, low, np.inf).min(axis=1)
        if (lower == low).all():
            break
        low = lower
    expected = [(d["doc_id"], f"{int(m):016x}", None if np.isinf(c) else int(c)) for d, m, c in zip(docs, marks, low)]
    assert_rows(simhash_dedup.near_duplicates(spark, folder), expected)


def test_packed_sequences(spark, folder, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    expected = []
    for d in docs:
        ids = np.array([*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(d["doc_id"], i, s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes()))
                     for i, s in enumerate(range(0, len(ids), 2048))]
    found = packing.packed_sequences(spark, folder)
    assert_rows(found.drop("sequence_id", "offset"), expected)
    filled: dict[int, int] = {}
    for r in found.orderBy("sequence_id", "offset").collect():
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048 and len(filled) <= 1.02 * sum(filled.values()) / 2048 + 1


def is_held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_models_on_held_out_rows(spark):
    folder = tables_dir("sf0.1")
    langs = {d["doc_id"]: d["lang"] for d in table(folder, "documents") if d["text"] and d["lang"]}
    found = {r.doc_id: r for r in language_id.document_languages(spark, folder).collect()}
    assert all(r.held_out == is_held_out(i) and 0 <= r.score <= 1 for i, r in found.items())
    tested = [i for i in langs if found[i].held_out and found[i].lang_pred != language_id.UNDETERMINED]
    assert np.mean([found[i].lang_pred == langs[i] for i in tested]) > 0.95

    toxic = {r["doc_id"]: r["toxic"] for r in table(folder, "labels") if r["toxic"] is not None}
    scored = {r.doc_id: r for r in toxicity.toxicity_scores(spark, folder).collect()}
    tested = [i for i in toxic if i in scored and scored[i].held_out]
    good, bad = ([scored[i].score for i in tested if toxic[i] == k] for k in (0, 1))
    assert np.mean([b > g for b in bad for g in good]) > 0.9
    assert np.mean([scored[i].predicted == toxic[i] for i in tested]) > 0.9
