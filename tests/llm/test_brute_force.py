"""Passage removal and packing against plain versions of their rules; toxicity on texts it hasn't learnt from."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.queries import toxicity_scores
from ledgerloom.llm.substring_dedup import WINDOW, remove_repeated_passages
from ledgerloom.llm.tokens import default_tokenizer
from tests.llm.texts import sentence, table
from tests.llm.test_words_and_tokens import corpus, encoded


def without_repeats(texts: dict[int, str], shortest: int = 24, gap: int = 5) -> dict[int, list[str]]:
    """The words that stay if each run of twelve counts as repeated wherever it isn't the first, and long enough parts go."""
    first: dict[tuple, tuple[int, int]] = {}
    stay = {}
    for doc, text in sorted(texts.items()):
        words = text.split()
        folded, spans = text.lower().split(), []
        for at in range(len(words) - WINDOW + 1):
            kept = first.setdefault(tuple(folded[at : at + WINDOW]), (doc, at))
            if kept[0] != doc or at >= kept[1] + WINDOW:
                if spans and at - spans[-1][1] < gap:
                    spans[-1][1] = at + WINDOW
                else:
                    spans.append([at, at + WINDOW])
        gone = {i for a, b in spans if b - a >= shortest for i in range(a, b)}
        stay[doc] = [word for i, word in enumerate(words) if i not in gone]
    return stay


def test_repeated_passages_match_brute_force(spark):
    draw = random.Random(12)
    passages = [sentence(draw, n) for n in (11, 12, 20, 23, 24, 25, 36, 51, 60, 70)]
    texts = {}
    for doc in range(120):
        parts = [sentence(draw, draw.randint(60, 150))]
        for passage in draw.sample(passages, draw.randint(0, 2)):
            copied = passage.upper() if draw.random() < 0.3 else passage
            parts += [copied, sentence(draw, draw.choice([1, 4, 5, 90]))]
        texts[doc] = " ".join([*parts, sentence(draw, 150)])
    texts[200] = " ".join([passages[7], sentence(draw, 200), passages[7]])  # repeats itself
    found = remove_repeated_passages(table(spark, list(texts.items()))).collect()
    expected = without_repeats(texts)
    assert {row.doc_id: row.text.split() for row in found} == expected
    assert sum(len(words) for words in expected.values()) < sum(len(text.split()) for text in texts.values())


def test_packed_pieces_hold_each_document_once(spark):
    docs = corpus(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = docs.collect()
    pieces: dict[int, list] = {}
    for row in pack_documents(docs, default_tokenizer(), capacity=64).collect():
        pieces.setdefault(row.doc_id, []).append((row.piece, row.start, row.length, row.ids_crc32))
    assert len(pieces) == len(rows)
    for row, ids in zip(rows, encoded([row.text for row in rows])):
        ids = np.array([*ids, 0], dtype="<u4")
        cut = [ids[at : at + 64] for at in range(0, len(ids), 64)]
        assert sorted(pieces[row.doc_id]) == [(i, 64 * i, len(part), zlib.crc32(part)) for i, part in enumerate(cut)]


def test_toxicity_of_held_out_texts(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{data}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    scored = toxicity_scores(spark, data).where("held_out").join(labels, "doc_id")
    found = {(row.toxic, row.predicted): row.n for row in scored.groupBy("toxic", "predicted").agg(F.count("*").alias("n")).collect()}
    assert found[1, 1] >= 0.7 * (found[1, 1] + found.get((1, 0), 0))
    assert found.get((0, 1), 0) <= 0.01 * found[0, 0]
