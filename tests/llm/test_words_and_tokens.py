from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerloom.llm.length_histogram import length_histogram
from ledgerloom.llm.packing import LengthPlan, pack_documents
from ledgerloom.llm.token_index import WaveletMatrix, read_token_index, write_token_index
from ledgerloom.llm.tokens import WordEncoder, default_tokenizer
from ledgerloom.llm.words import shingles, split_words
from tests.llm.texts import ODD, sentence, table

PIECES = list("aAbzZ09 '\n\t.,!?|*<>-éÉ́ß² \x1c中") + ["'s", "'LL", "<|endoftext|>", " the "]


def random_texts(n: int) -> list[str]:
    draw = random.Random(1)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 30))) for _ in range(n)]


def corpus(spark):
    draw = random.Random(2)
    texts = [(i, sentence(draw, draw.randint(1, 60))) for i in range(60)] + [(70, sentence(draw, 900))]
    return table(spark, texts + ODD)


def encoded(texts):
    library = Tokenizer.from_file(default_tokenizer())
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_words_match_the_pattern():
    texts = [*random_texts(300), None, "", "w" * 200]
    words = split_words(pa.array(texts), fold_case=True)
    found = [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end)]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in lower]
    assert [found[a:b] for a, b in zip(words.first, words.first[1:])] == expected
    assert len(set(words.hash.tolist())) == len(set(found))


def test_shingles_of_short_texts_are_their_whole_sequence():
    words = split_words(pa.array(["a b c d", "a b", "", "a b c"]))
    hashes, begins = shingles(words.hash, words.first, 3)
    assert np.diff(begins).tolist() == [2, 1, 0, 1]
    assert hashes[0] == hashes[3] != hashes[2]


def test_encoder_equals_the_library():
    texts = random_texts(2000)
    ids, begins = WordEncoder(default_tokenizer()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == encoded(texts)


def test_length_histogram(spark):
    docs = corpus(spark)
    lengths = np.array([len(ids) for ids in encoded([row.text for row in docs.collect()])])
    rows = length_histogram(docs, default_tokenizer()).collect()
    assert sorted(row.n_tokens for row in rows) == sorted(set(lengths.tolist()))
    for row in rows:
        fits = lengths <= row.n_tokens
        assert (row.n_docs, row.n_longer) == ((lengths == row.n_tokens).sum(), (~fits).sum())
        assert row.tokens_within == lengths[fits].sum()
        assert row.tokens_truncated == np.minimum(lengths, row.n_tokens).sum()
        assert abs(row.share_within - fits.mean()) < 1e-12
    assert length_histogram(docs.limit(0), default_tokenizer()).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(spark):
    docs = corpus(spark)
    rows = pack_documents(docs, default_tokenizer(), capacity=64).collect()
    assert sum(row.length for row in rows) == sum(len(ids) + 1 for ids in encoded([row.text for row in docs.collect()]))
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    long = sorted((row.piece, row.start, row.length) for row in rows if row.doc_id == 70)
    assert all(start == 64 * piece and (length == 64 or piece == len(long) - 1) for piece, start, length in long)
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_exact_fillings_come_first():
    plan = LengthPlan({10: 1, 7: 2, 3: 1, 2: 1, 1: 1, 5: 4}, 10)
    assert plan.sequences == 5  # 10, 7+3, 7+2+1, 5+5, 5+5
    assert LengthPlan({6: 3}, 10).sequences == 3
    assert LengthPlan({}, 10).sequences == 0


def test_wavelet_matrix_answers_like_the_plain_sequence():
    ids = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint32)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 17, 39, 63):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 500, 2001) == ((places >= 500) & (places < 2001)).sum()
        assert [matrix.select(token, n) for n in range(len(places))] == places.tolist()


def test_token_index_round_trip(spark, scratch):
    import zlib

    docs = corpus(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    write_token_index(docs, f"{scratch}/index", default_tokenizer(), shard_tokens=500)
    before = 0
    read = {row.doc_id: row for row in read_token_index(spark, f"{scratch}/index").collect()}
    ordered = sorted(docs.collect(), key=lambda row: row.doc_id)
    assert len(read) == len(ordered)
    for row, ids in zip(ordered, encoded([row.text for row in ordered])):
        ids = np.array([*ids, 1], dtype="<u4")
        assert read[row.doc_id][1:] == (before, len(ids), zlib.crc32(ids))
        before += len(ids)
