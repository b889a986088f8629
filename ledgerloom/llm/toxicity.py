"""Score documents for insults, also misspelt ones.

A gap-weighted subsequence kernel compares words by the characters they have in
the same order, near each other but not necessarily adjacent, so an inserted or
replaced character costs little. Nyström features, the similarities to a few
landmark words, make a linear support vector machine of it. It learns which
words labelled texts are toxic for; a document's score follows from its worst
two words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import mix, slices, split_words

TRAINING_TEXTS = 2500  # of each label at most; the classifier is fitted on the driver
_LANDMARKS = (160, 64)  # toxic and other words
_NEGATIVES = 12_000
_FEATURES = 1024  # hashed subsequences of three characters
_SPAN = 5  # characters from the first to the last of them at most, less one
_DECAY = 0.6  # for each character left out between them
_SHARPNESS = 3  # power of the kernel; keeps words that merely share an ending apart
_BATCH = 2048
_KNOWN_WORDS = 400_000  # scores kept by a worker process


def plain(word: str) -> str:
    """A word without case and punctuation; of marks alone, the marks."""
    return "".join(filter(str.isalnum, word.lower())) or word


def subsequences(words: list[str]) -> np.ndarray:
    """A row per word, of length 1: its subsequences of three characters, hashed, with its ends as characters."""
    texts = [f"\x02{word}\x03" for word in words]
    length = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    characters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    row, end = np.repeat(np.arange(len(texts)), length), np.repeat(np.cumsum(length), length)
    cells, weights = [], []
    for second, third in combinations(range(1, _SPAN + 1), 2):
        first = np.flatnonzero(np.arange(len(row)) + third < end)
        triple = characters[first] << np.uint64(42) | characters[first + second] << np.uint64(21) | characters[first + third]
        cells.append(row[first] * _FEATURES + (mix(triple) % np.uint64(_FEATURES)).astype(np.int64))
        weights.append(np.full(len(first), _DECAY ** (third - 2)))
    table = np.bincount(np.concatenate(cells), np.concatenate(weights), len(texts) * _FEATURES)
    table = table.reshape(-1, _FEATURES).astype(np.float32)
    return table / np.maximum(np.sqrt(np.einsum("ij,ij->i", table, table)), 1e-9)[:, None]


def support_vectors(features: np.ndarray, sign: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    plane = np.zeros(features.shape[1])
    for _ in range(30):
        margin = sign * (features @ plane)
        active = margin < 1
        x, w = features[active], weight[active]
        hessian = penalty * np.eye(len(plane)) + (x * w[:, None]).T @ x
        after = np.linalg.solve(hessian, x.T @ (w * sign[active]))
        if np.allclose(after, plane, atol=1e-6):
            break
        plane = after
    return plane


class ToxicityModel:
    """Fitted on texts given as sets of words, with their labels."""

    def __init__(self, texts: list[set[str]], toxic: list[bool]) -> None:
        self.landmarks = None
        self.slope, self.offset = 0.0, -10.0  # without examples nothing is toxic
        positive, negative = self._examples(texts, toxic)
        if not positive or not negative:
            return
        chosen = positive[: _LANDMARKS[0]] + negative[: _LANDMARKS[1]]
        self.landmarks = subsequences(chosen).T.copy()
        values, vectors = np.linalg.eigh(self._kernel(subsequences(chosen)).astype(float))
        root = vectors / np.sqrt(np.maximum(values, 1e-4)) @ vectors.T  # inverse root: similarities become coordinates
        words = positive + negative
        near = np.concatenate([self._kernel(subsequences(words[i : i + _BATCH])) for i in range(0, len(words), _BATCH)])
        features = np.column_stack([near @ root, np.ones(len(words))])
        sign = np.where(np.arange(len(words)) < len(positive), 1.0, -1.0)
        weight = np.where(sign > 0, 1 / len(positive), 1 / len(negative))
        plane = support_vectors(features, sign, weight)
        self.plane, self.bias = (root @ plane[:-1]).astype(np.float32), float(plane[-1])
        self._calibrate(texts, np.array(toxic))

    @staticmethod
    def _examples(texts: list[set[str]], toxic: list[bool]) -> tuple[list[str], list[str]]:
        """Words that best explain why texts are toxic, and words of other texts; frequent ones first."""
        bad, fine = (Counter(w for words, is_toxic in zip(texts, toxic) if is_toxic == of for w in words) for of in (True, False))
        n_bad, n_fine = sum(toxic), len(toxic) - sum(toxic)
        ratio = {w: (n + 0.5) / (n_bad + 1) * (n_fine + 1) / (fine[w] + 0.5) for w, n in bad.items()}
        worth = {w: bad[w] * np.log(r) for w, r in ratio.items() if r > 5 and fine[w] * 20 <= bad[w]}
        witnesses: Counter[str] = Counter()
        for words, is_toxic in zip(texts, toxic):
            if is_toxic:
                witnesses.update(sorted(worth.keys() & words, key=lambda w: (-worth[w], w))[:2])
        positive = sorted(witnesses, key=lambda w: (-witnesses[w], w))
        others = sorted(fine, key=lambda w: (-fine[w], w))
        rare = others[_NEGATIVES // 2 :]  # half the frequent ones, half spread over the rest
        spread = rare[:: max(1, len(rare) // (_NEGATIVES // 2))]
        return positive, others[: _NEGATIVES // 2] + spread

    def _kernel(self, features: np.ndarray) -> np.ndarray:
        return (features @ self.landmarks) ** _SHARPNESS

    def word_margins(self, words: list[str]) -> np.ndarray:
        """How far on the toxic side each word lies."""
        if self.landmarks is None or not words:
            return np.full(len(words), -1.0)
        parts = (words[i : i + _BATCH] for i in range(0, len(words), _BATCH))
        return np.concatenate([self._kernel(subsequences(part)) @ self.plane + self.bias for part in parts])

    def _calibrate(self, texts: list[set[str]], toxic: np.ndarray) -> None:
        """Turn the sum of the two highest margins into a probability, by logistic regression."""
        vocabulary = sorted(set().union(*texts))
        margin = dict(zip(vocabulary, self.word_margins(vocabulary)))
        total = np.array([sum(sorted([-1.0, -1.0, *(margin[w] for w in words)])[-2:]) for words in texts])
        x, plane = np.column_stack([total, np.ones(len(total))]), np.zeros(2)
        target = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ plane, -30, 30)))
            hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(2)
            plane = plane + np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * plane)
        self.slope, self.offset = map(float, plane)

    def probability(self, top_two: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * top_two + self.offset, -30, 30)))


class _Scorer:
    """Scores batches of texts; each worker process keeps the margins of words it has seen."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.known, self.margins = np.zeros(0, dtype=np.uint64), np.zeros(0)

    def score(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, fold_case=True)
        distinct, example, code = np.unique(words.hash, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), dtype=bool)
        margin = np.empty(len(distinct))
        if len(self.known):
            margin[~new] = self.margins[at[~new]]
        data = words.data.tobytes()
        spans = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist())
        margin[new] = self.model.word_margins([plain(data[a:b].decode("utf-8", "replace")) for a, b in spans])
        if len(self.known) + new.sum() > _KNOWN_WORDS:
            self.known, self.margins = distinct, margin
        else:
            known = np.concatenate([self.known, distinct[new]])
            order = np.argsort(known)
            self.known, self.margins = known[order], np.concatenate([self.margins, margin[new]])[order]
        return self.model.probability(self._top_two(words.hash, code, margin, words.first))

    @staticmethod
    def _top_two(hashes: np.ndarray, code: np.ndarray, margin: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The highest margins of two different words of each row, added; -1 stands for a missing word."""
        filled = np.flatnonzero(np.diff(first))
        out = np.full(len(first) - 1, -2.0)
        if len(filled):
            each = np.maximum(margin[code], -1.0)
            highest = np.maximum.reduceat(each, first[filled])
            row = np.repeat(np.arange(len(filled)), np.diff(first)[filled])
            best = np.where(each == highest[row], code, -1)
            best = np.maximum.reduceat(best, first[filled])
            rest = np.where(code == best[row], -1.0, each)
            out[filled] = highest + np.maximum.reduceat(rest, first[filled])
        return out


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers, about ``most_texts`` of each label at most.

    The sample is drawn by a hash of ``doc_id`` from the labels alone. So few ids are broadcast to
    the texts, which needn't move. Rows without a text, label or id are left out; an id with
    several labels is toxic if one of them says so.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    counts = {row["toxic"]: row["n"] for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic"), most_texts / max(1, counts.get(True, 0))).otherwise(most_texts / max(1, counts.get(False, 0)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [sorted({plain(word) for word in text.split()}) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"words": pa.array(words, pa.list_(pa.string())), "toxic": batch.column("toxic")})

    sample = texts.select("text", "toxic").mapInArrow(distinct_words, "words array<string>, toxic boolean")
    rows = sorted(sample.toLocalIterator(), key=lambda row: row["words"])
    return ToxicityModel([set(row["words"]) for row in rows], [row["toxic"] for row in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to a struct ``row`` of all columns.

    Every word of every text counts. Null and empty texts get the lowest score.
    Keeping the columns in a struct lets them have any names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred landmark words
    scorers: dict[int, _Scorer] = {}

    def score(texts: pa.Array) -> pa.Array:
        scorer = scorers.setdefault(0, _Scorer(shared.value)) if not scorers else scorers[0]
        out = np.zeros(len(texts))
        at = 0
        for part in slices(iter([pa.record_batch({"text": texts})])):
            out[at : at + part.num_rows] = scorer.score(part.column(0))
            at += part.num_rows
        return pa.array(out)

    scored = docs.select(F.struct("*").alias("row"), F.arrow_udf(score, "double")("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
