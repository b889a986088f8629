"""Searches of written token files find what the plain ids hold."""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.token_index import WaveletMatrix, write_token_index
from ledgerloom.llm.token_search import count_token, find_token, read_tokens
from ledgerloom.llm.tokens import default_tokenizer
from tests.llm.test_words_and_tokens import corpus, encoded


def test_places_match_the_plain_sequence():
    ids = np.random.default_rng(2).integers(0, 40, 30_000).astype(np.uint32)
    ids[4_000:12_000] = 7  # whole blocks of one id
    for length in (0, 1, 511, 512, 513, len(ids)):
        matrix = WaveletMatrix.build(ids[:length], 6)
        for token in (0, 7, 39, 63):
            expected = np.flatnonzero(ids[:length] == token)
            assert matrix.places(token).tolist() == expected.tolist()
            assert matrix.places(token, 3, 9).tolist() == expected[3:9].tolist()


def test_searches_over_shards(spark, scratch):
    docs = corpus(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    write_token_index(docs, f"{scratch}/index", default_tokenizer(), shard_tokens=500)
    rows = docs.collect()
    plain = {row.doc_id: [*ids, 1] for row, ids in zip(rows, encoded([row.text for row in rows]))}
    tokens = [token for ids in plain.values() for token in ids]
    for token in (1, max(set(tokens) - {1}, key=tokens.count), tokens[0], 48_000):
        places = sorted((doc, at) for doc, ids in plain.items() for at, each in enumerate(ids) if each == token)
        assert sorted(map(tuple, find_token(spark, f"{scratch}/index", token).collect())) == places
        counts = {doc: ids.count(token) for doc, ids in plain.items() if token in ids}
        assert {row.doc_id: row.n for row in count_token(spark, f"{scratch}/index", token).collect()} == counts
    some = sorted(plain)[::3]
    assert {row.doc_id: row.ids for row in read_tokens(spark, f"{scratch}/index", [*some, -5]).collect()} == {doc: plain[doc] for doc in some}
    assert {row.doc_id: row.ids for row in read_tokens(spark, f"{scratch}/index", some, 2, 5).collect()} == {doc: plain[doc][2:5] for doc in some}
