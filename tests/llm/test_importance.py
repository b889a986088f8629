from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from ledgerloom.llm.importance import draw_like, join_checksums, last_of_first
from tests.llm.texts import ODD, sentence, table

BUCKETS = 10_000


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def expected(docs, target, percent):
    corpus = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    S, T = sum(corpus.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    out, rows = [], []
    for i, text in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * S / ((corpus[b] + 1) * T))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((i, len(found), weight, score))
        if n_words >= 20:
            rows.append((-score, i is None, i or 0))
    drawn = sorted(rows)[: len(rows) * percent // 100]
    return out, [(i, -score) for score, _, i in drawn]


def test_checksums_of_parts():
    parts = [(b"", b"a"), (b"ab", b"c" * 5000), (b"x" * 99, b""), ("é".encode(), b" z")]
    crc = lambda i: np.array([zlib.crc32(part[i]) for part in parts], dtype=np.uint32)
    joined = join_checksums(crc(0), crc(1), np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_draw_matches_brute_force(spark):
    draw = random.Random(5)
    target = [sentence(draw, 30) for _ in range(20)]
    texts = [(i, sentence(draw, draw.randint(1, 60)).replace("a", draw.choice(["A", "é", "-", "7"]))) for i in range(300)]
    texts += [(i, f"{sentence(draw, 15)}, {draw.choice(target)}") for i in range(300, 320)]
    texts += [(i, "word" * 30 + " word" * 30) for i in (501, 500)] + [(600, texts[0][1])] * 3 + ODD
    docs, wanted = table(spark, texts), table(spark, [(0, text) for text in [*target, None]])
    for percent in (5, 40, 100):
        rows, drawn = expected(texts, target, percent)
        found = draw_like(docs, wanted, percent).collect()
        assert sorted(((r.doc_id, r.n_features, r.weight, r.score) for r in found), key=repr) == sorted(rows, key=repr)
        ranked = sorted((r for r in found if r.rank), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(drawn) + 1))
        assert [(r.doc_id or 0, r.score) for r in ranked] == drawn
    assert {i for i, _ in expected(texts, target, 5)[1]} <= set(range(300, 320))


def test_no_documents_and_no_target(spark):
    docs = table(spark, ODD)
    assert draw_like(docs.limit(0), docs).count() == 0
    assert draw_like(docs, docs.limit(0)).where("rank is null").count() == len(ODD)


def test_cutoff_counts_exactly(spark):
    draw = random.Random(6)
    rows = [(draw.choice([-(10**12), 3, 4, 10**9]), draw.randint(0, 5), i) for i in range(200)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    for n in (1, 2, 57, 120, 199, 200):
        last = last_of_first(df, ["a", "b", "c"], n)
        assert sum(list(row[: len(last)]) <= last for row in rows) == n
