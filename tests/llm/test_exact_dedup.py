from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerloom.llm.exact_dedup import IDENTIFIERS, MOST, chunks, group_equal_texts
from tests.llm.texts import ODD, sentence, table


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def made_up(draw):
    rows = []
    for i in range(60):
        text = ". ".join(sentence(draw, draw.randint(1, 40)) for _ in range(draw.randint(1, 40)))
        rows.append((i, text))
        rows += [(100 * i + 1000 + k, text.replace(" ", draw.choice(["\n", " \t", "  "]))) for k in range(draw.choice([0, 0, 1, 5]))]
        rows.append((100 * i + 1099, text[:-1] + "X"))
    return [*rows, *ODD, (None, "no id"), (7777, "a b"), (7778, "a b"), (7779, " a b")]


def test_equal_texts_are_grouped(spark):
    docs = table(spark, made_up(random.Random(1)))
    found = group_equal_texts(docs).collect()
    rows = [(row.doc_id, row.text) for row in docs.collect()]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == expected(rows)
    kept = [row for row in found if row.kept]
    assert len(kept) == len({row.text_sha256 for row in found}) == len({row.text_sha256 for row in kept})
    assert all(row.doc_id == row.keep_id for row in kept)


def test_identifiers_that_clash_are_replaced(spark):
    rows = made_up(random.Random(2))
    clashing = [lambda chunk: F.substring(F.md5(chunk), 1, 1), IDENTIFIERS[-1]]
    found = group_equal_texts(table(spark, rows), clashing).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == expected(rows)


def test_chunks_are_the_text_and_follow_its_content(spark):
    draw = random.Random(3)
    text = ". ".join(sentence(draw, 12) for _ in range(300))
    texts = [(1, text), (2, "One more sentence before it. " + text), (3, "x" * 3 * MOST), (4, ""), (5, "中。" * 900 + "\U0001f600" * 9000)]
    found = {r.doc_id: r for r in table(spark, texts).select("doc_id", "text", chunks(F.col("text")).alias("chunks")).collect()}
    assert all("".join(row.chunks) == row.text for row in found.values())
    assert max(len(chunk) for row in found.values() for chunk in row.chunks) <= MOST
    assert len(set(found[1].chunks) & set(found[2].chunks)) > 0.5 * len(found[1].chunks)


def test_no_documents(spark):
    assert group_equal_texts(table(spark, ODD).limit(0)).count() == 0
