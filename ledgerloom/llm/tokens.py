"""Token ids of whole text batches, each distinct word encoded once.

Made for tokenizers whose tokens never span white space, nor a letter and a
punctuation mark beside it, such as word-end BPE vocabularies: the ids of a
text are then those of its words and marks in order. The tokenizers library
encodes what a worker process hasn't met lately; the rest comes from a cache of
bounded size.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.words import split_words

_KNOWN_WORDS = 1_500_000  # about 60 MB
_ENCODED_AT_ONCE = 10_000

# Text is cut between a letter and a mark. Apostrophes stay with what is around them: 's is one token.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[97:123] = 1
_KIND[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2


def default_tokenizer() -> str:
    """The vocabulary file used where none is named, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _spans(size: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The positions begin, begin + 1 ... of every span, one span after the other."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())


class WordEncoder:
    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._words = np.zeros(0, dtype=np.uint64)  # hashes of known words, in order
        self._size, self._begin = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
        self._ids = np.zeros(0, dtype=np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts as one array, and where each text's begin. Nulls are empty."""
        special = pc.any(pc.match_substring(texts, "<|")).as_py()  # such tokens have marks and case of their own
        words = split_words(texts, fold_case=not special, kinds=None if special else _KIND)
        code, distinct = pd.factorize(words.hash)
        example = np.empty(len(distinct), dtype=np.int64)
        example[code[::-1]] = np.arange(len(code))[::-1]
        at = np.searchsorted(self._words, distinct)
        known = self._words[np.minimum(at, len(self._words) - 1)] == distinct if len(self._words) else np.zeros(len(distinct), bool)
        if not known.all():
            if len(self._words) + (~known).sum() > _KNOWN_WORDS:
                self._forget()
                known[:] = False
            new = example[~known]
            self._learn(distinct[~known], words.data, words.start[new], words.end[new])
            at = np.searchsorted(self._words, distinct)
        size, begin = self._size[at].astype(np.int64)[code], self._begin[at].astype(np.int64)[code]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self._ids[_spans(size, begin)], ends[words.first]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        text = data.tobytes()
        words = [text[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        sizes, parts = [], [self._ids]
        for i in range(0, len(words), _ENCODED_AT_ONCE):
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(words[i : i + _ENCODED_AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))
            parts.append(np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(sizes[-1].sum())))
        size = np.concatenate(sizes)
        begin = len(self._ids) + np.cumsum(size) - size
        self._ids = np.concatenate(parts)
        order = np.argsort(hashes)
        at = np.searchsorted(self._words, hashes[order])
        self._words = np.insert(self._words, at, hashes[order])
        self._size, self._begin = np.insert(self._size, at, size[order]), np.insert(self._begin, at, begin[order])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(path)


def append_id(ids: np.ndarray, begins: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after each text's ids."""
    return np.insert(ids, begins[1:], end_id), begins + np.arange(len(begins))
