"""Toxicity scores of documents by a recurrent network that reads all of each text in overlapping windows.

Each word has two inputs: how far its occurrences in the labelled texts point to
toxic ones, and the same for the character sequences in it, taking the one that
says most.  The second works for words that training never saw.  A
bidirectional gated recurrent network with attention pooling scores windows of
words, and a document is scored by its most toxic window and the average of its
most toxic few.

The tables of words and character sequences come from the same labelled texts
as the network.  So that it doesn't learn to trust what only fits its own
texts, each part of them is read with tables of the other parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefuse.llm import gated_network as net
from tablefuse.llm.arrow_text import pieces, plain_words

WINDOW, STRIDE = 32, 16
#: Windows of a document whose average counts beside the highest; a word lies in two windows.
TOP_WINDOWS = 4
GRAMS = (4, 5)
#: Labelled texts of each class that the model is fitted on, at most.
SAMPLE_ROWS = 2000
#: Parts that the labelled texts are dealt into for training.
FOLDS = 4
#: A share counts as if this many more texts of the usual share had been seen.
_PRIOR = 3.0
_REMEMBERED_WORDS = 300_000
_WINDOWS_AT_ONCE = 4096


def _grams(word: bytes) -> list[bytes]:
    marked = b"<" + word + b">"
    return [marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1)]


def _evidence(toxic: float, seen: float, usual: float) -> float:
    """Log odds of a toxic share, against the usual share."""
    share = (toxic + _PRIOR * usual) / (seen + _PRIOR)
    return float(np.log(share / (1 - share)) - np.log(usual / (1 - usual)))


@dataclass(frozen=True)
class Tables:
    """Evidence of words and of character sequences."""

    words: dict[bytes, float]
    grams: dict[bytes, float]

    @classmethod
    def of(cls, texts: list[list[bytes]], labels: np.ndarray) -> Tables:
        # a word counts once for each word that follows it, so copies of a text count little
        counts: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])
        seen: set[tuple[bytes, bytes, int]] = set()
        for words, label in zip(texts, labels.tolist(), strict=True):
            for pair in zip(words, [*words[1:], b""], strict=False):
                if (*pair, label) not in seen:
                    seen.add((*pair, label))
                    counts[pair[0]][label] += 1
        usual = min(0.9, max(0.01, sum(c[1] for c in counts.values()) / max(1, len(seen))))
        by_gram: dict[bytes, list[float]] = defaultdict(lambda: [0.0, 0])
        for word, (clean, toxic) in counts.items():
            for gram in set(_grams(word)):
                of = by_gram[gram]
                of[0] += toxic / (clean + toxic)
                of[1] += 1
        typical = min(0.9, max(0.01, sum(t / (c + t) for c, t in counts.values()) / max(1, len(counts))))
        return cls({w: e for w, (c, t) in counts.items() if abs(e := _evidence(t, c + t, usual)) > 0.5},
                   {g: e for g, (t, n) in by_gram.items() if n > 2 and (e := _evidence(t, n, typical)) > 0.5})

    def features(self, words: list[bytes]) -> np.ndarray:
        known, grams, none = self.words.get, self.grams.get, repeat(0.0)
        return np.array([(known(w, 0.0), max(map(grams, _grams(w), none), default=0.0)) for w in words], np.float32).reshape(-1, 2) / 3


def _once(windows: np.ndarray) -> np.ndarray:
    """Windows with a 0 for each word that stood earlier in the same window: a word says no more by being repeated."""
    order = np.argsort(windows, axis=1, kind="stable")
    ranked = np.take_along_axis(windows, order, axis=1)
    ranked[:, 1:][ranked[:, 1:] == ranked[:, :-1]] = 0
    out = np.empty_like(windows)
    np.put_along_axis(out, order, ranked, axis=1)
    return out


class _Reader(dict):
    """Numbers words as they come, and keeps their features; number 0 is the padding behind a text."""

    def __init__(self, tables: Tables) -> None:
        super().__init__()
        self.tables, self.new = tables, []
        self.rows = np.zeros((1, 2), np.float32)

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self) + 1
        return number

    def windows(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all windows of all texts, and where each text's windows begin; each text has one at least."""
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
            self.rows = self.rows[:1]
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = np.r_[np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum())), 0]
        self.rows = np.concatenate([self.rows, self.tables.features(self.new)])
        self.new = []
        per_text = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
        firsts = np.cumsum(per_text) - per_text
        begins = np.cumsum(counts) - counts
        starts = np.repeat(begins, per_text) + STRIDE * (np.arange(per_text.sum()) - np.repeat(firsts, per_text))
        places = starts[:, None] + np.arange(WINDOW)
        inside = places < np.repeat(begins + counts, per_text)[:, None]
        return _once(numbers[np.where(inside, places, len(numbers) - 1)]), firsts


@dataclass(frozen=True)
class ToxicityModel:
    tables: Tables
    network: net.Parameters
    scale: np.ndarray  # of what _summed returns, and a constant

    def scorer(self) -> Callable[[list[bytes]], np.ndarray]:
        """A function that scores texts (0 to 1) and remembers the words it has seen."""
        reader = _Reader(self.tables)

        def score(texts: list[bytes]) -> np.ndarray:
            return _logistic(_summed(self.network, reader, [plain_words(t) for t in texts]) @ self.scale)

        return score


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summed(network: net.Parameters, reader: _Reader, texts: list[list[bytes]]) -> np.ndarray:
    """For each text the highest logit of its windows, the average of the few highest, and 1."""
    windows, firsts = reader.windows(texts)
    found = np.concatenate([net.logits(network, reader.rows[windows[i:i + _WINDOWS_AT_ONCE]]) for i in range(0, len(windows), _WINDOWS_AT_ONCE)])
    counts = np.diff(np.r_[firsts, len(windows)])
    text = np.repeat(np.arange(len(texts)), counts)
    ranked = found[np.lexsort((-found, text))]
    few = np.where(np.arange(len(found)) - firsts[text] < TOP_WINDOWS, ranked, 0)
    return np.stack([ranked[firsts], np.add.reduceat(few, firsts) / np.minimum(counts, TOP_WINDOWS), np.ones(len(texts))], axis=1).astype(np.float64)


def _examples(tables: Tables, texts: list[list[bytes]], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From each text the window with the most evidence, and from clean ones also their first."""
    reader = _Reader(tables)
    windows, firsts = reader.windows(texts)
    features = reader.rows[windows]
    evidence = np.maximum(features, 0).sum(axis=(1, 2))
    top = np.array([a + evidence[a:b].argmax() for a, b in zip(firsts, [*firsts[1:], len(windows)], strict=True)])
    pick = np.r_[top, firsts[labels == 0]]
    return features[pick], np.r_[labels, np.zeros((labels == 0).sum(), int)]


def fitted(texts: list[bytes], labels: np.ndarray, clean_weight: float = 1.0) -> ToxicityModel:
    """Fit tables, network and scale on labelled texts (1: toxic).

    ``clean_weight`` is the number of clean texts that each one here stands for,
    if toxic ones stand for one.  The scale is fitted on scores that networks
    trained on one half gave to the other.
    """
    order = np.random.default_rng(1).permutation(len(texts))
    words, labels = [plain_words(texts[i]) for i in order], np.asarray(labels)[order].astype(int)
    fold = np.arange(len(words)) % FOLDS
    read = []
    for k in range(min(FOLDS, len(words))):
        own, others = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
        read.append((Tables.of([words[i] for i in others], labels[others]), [words[i] for i in own], labels[own]))
    examples = [_examples(*x) for x in read]

    def network(folds: list[int]) -> net.Parameters:
        return net.trained(*(np.concatenate(x) for x in zip(*(examples[k] for k in folds), strict=True)))

    summed: dict[int, np.ndarray] = {}
    for half in (0, 1):
        other = network([k for k in range(len(read)) if k % 2 != half])
        summed |= {k: _summed(other, _Reader(tables), some) for k, (tables, some, _) in enumerate(read) if k % 2 == half}
    scale = _calibrated(np.concatenate([summed[k] for k in range(len(read))]), np.concatenate([y for *_, y in read]), clean_weight)
    return ToxicityModel(Tables.of(words, labels), network(list(range(len(read)))), scale)


def _calibrated(x: np.ndarray, labels: np.ndarray, clean_weight: float) -> np.ndarray:
    """Weights that turn columns into log odds: logistic regression by Newton's method, with a weak prior."""
    weight = np.where(labels == 1, 1.0, clean_weight)
    usual = np.full(x.shape[1], 0.3)
    usual[-1] = 0
    w = usual.copy()
    for _ in range(50):
        p = _logistic(x @ w)
        slope = x.T @ (weight * (p - labels)) + (w - usual)
        w = w - np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope), -1, 1)
    return w


def trained(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
            sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """A model fitted on at most ``sample_rows`` labelled texts of each class; None if a class has none.

    ``labels`` has ids with 0 or 1; other labels are left out.
    """
    wanted = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("id is not null").distinct()
    sizes = {r["label"]: r["count"] for r in wanted.filter("label in (0, 1)").groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    drawn = [wanted.filter(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(sample_rows) for y in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn[0].unionByName(drawn[1])), "id")
    table = rows.select("text", "label", F.xxhash64("id", "text").alias("order")).toArrow().sort_by("order")
    label = table["label"].to_numpy()
    if len(np.unique(label)) < 2:  # a class has no text
        return None
    stands_for = [max(1, sizes[y] / sample_rows) for y in (0, 1)]
    return fitted([(t or "").encode() for t in table["text"].to_pylist()], label, stands_for[0] / stands_for[1])


def scored(docs: DataFrame, model: ToxicityModel | None, keep: list[str], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and its score, from 0 to 1.

    Null texts are scored like empty ones.  Without a model all scores are 0.
    """
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias(score_col))
    rows = docs.select(*keep, F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            for part, texts in pieces(batch, "_text"):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(score(texts))], [*keep, score_col])

    return rows.mapInArrow(run, T.StructType([*(docs.schema[c] for c in keep), T.StructField(score_col, T.DoubleType())]))


def without_toxic(docs: DataFrame, model: ToxicityModel | None, reject_at: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``reject_at``."""
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            for part, texts in pieces(batch, text_col):
                yield part.filter(pa.array(score(texts) < reject_at))

    return docs.mapInArrow(run, docs.schema)
