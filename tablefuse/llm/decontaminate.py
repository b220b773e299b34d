"""Finding passages of a benchmark in documents, by SimHash windows of the items' own sizes.

The texts are compared as word shingles.  For each size that benchmark items
have, windows of that many words get a SimHash fingerprint.  A multi-index
finds all items of that size whose fingerprints lie within ``RADIUS`` bits: the
64 bits are cut into two blocks, and two fingerprints that differ in more bits
than ``BLOCK_BITS`` allows in both blocks are further apart than the radius.
About one in 70 unrelated items passes this.  Each item found is then compared
exactly, by the weighted Jaccard similarity of the shingles, where a shingle
weighs as often as it occurs.

Only windows that can pass that last comparison are fingerprinted: with a
similarity of s, a share of at least s of a window's shingles must occur in
the benchmark.  An item shorter than a shingle is one shingle of its own
length, so it is looked up as a whole.

A benchmark of one portion goes to all tasks.  A larger one stays in Spark: one
scan of the documents keeps those that can hold any item, by a bitmap of all
shingles that has the same size for every benchmark, and only these meet the
portions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefuse.llm.arrow_text import pieces, plain_words, run_starts, word_numbers
from tablefuse.llm.simhash_dedup import majority_bits
from tablefuse.sources.workspace import ensure_checkpoint_dir

#: At similarity 0.8 two fingerprints differ in 10 bits on average, in more than 18 about once in 1000.
RADIUS = 18
#: Bits in which near fingerprints may differ in the lower or the upper half; one more in both would exceed the radius.
BLOCK_BITS = (9, 8)
PORTION_ITEMS, PORTION_CHARS = 10_000, 20_000_000
#: Characters of documents that meet a portion in one task.
GROUP_CHARS = 20_000_000
#: Bits of the bitmap of a large benchmark's shingles (16 MB).
MAP_BITS = 1 << 27
#: Shingles of windows that are fingerprinted at a time.
_GATHERED = 1 << 20
#: Pairs of windows and items whose blocks are compared at a time.
_COMPARED = 1 << 22
_REMEMBERED_WORDS = 300_000


def _blocks(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return prints.astype(np.uint32), (prints >> np.uint64(32)).astype(np.uint32)


def _mixed(codes: np.ndarray, numbers: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on, from the codes of their numbers."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(size):
        out = (out ^ codes[numbers[starts + i]]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class _Portion:
    """Part of a benchmark, ready to search texts for its items."""

    def __init__(self, items: list[tuple[int | None, bytes]], shingle: int, least: float) -> None:
        self.shingle, self.least = shingle, least
        items = [(i, words) for i, text in items if (words := plain_words(text))]
        self.ids = [i for i, _ in items]
        self.sizes = np.array([len(w) for _, w in items], np.int64)
        self.vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for _, words in items for w in words), 1)}
        self.codes = np.random.default_rng(0).integers(1, 1 << 63, len(self.vocabulary) + 1, np.uint64)
        each = [self._shingles(np.array([self.vocabulary[w] for w in words])) for _, words in items]
        self.parts = [np.unique(x, return_counts=True) for x in each]
        self.known = np.unique(np.concatenate(each)) if each else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 20, bool)  # by the last bits of a hash, to rule out most at once
        self.maybe[self.known & np.uint64(len(self.maybe) - 1)] = True
        counts = np.array([len(x) for x in each], np.int64)
        self.prints = majority_bits(np.concatenate(each), np.cumsum(counts) - counts, counts) if each else self.known
        self.of_size = {int(n): np.flatnonzero(self.sizes == n) for n in np.unique(self.sizes) if n >= shingle}
        #: Items shorter than a shingle, by their size and the hash of all their words.
        self.short: dict[int, dict[int, list[int]]] = {}
        for item in np.flatnonzero(self.sizes < shingle).tolist():
            self.short.setdefault(int(self.sizes[item]), {}).setdefault(int(each[item][0]), []).append(item)
        self.fewest = min((int(np.ceil(least * self._runs(n))) for n in self.of_size), default=0)

    def _runs(self, words: int) -> int:
        return max(1, words - self.shingle + 1)

    def _is_known(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes are of shingles in the benchmark."""
        out = self.maybe[hashes & np.uint64(len(self.maybe) - 1)]
        rest = hashes[out]
        at = np.minimum(np.searchsorted(self.known, rest), len(self.known) - 1)
        out[out] = self.known[at] == rest if len(self.known) else False
        return out

    def _shingles(self, numbers: np.ndarray) -> np.ndarray:
        """Hashes of a text's shingles; of all its words if they are fewer."""
        size = min(self.shingle, len(numbers))
        return _mixed(self.codes, numbers, np.arange(len(numbers) - size + 1), size)

    def _known_runs(self, numbers: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and hash of each run of ``size`` words within one text that is a shingle of the benchmark."""
        known, n = numbers > 0, max(0, len(numbers) - size + 1)
        starts = np.flatnonzero(reduce(np.logical_and, (known[i:i + n] for i in range(size))))
        hashes = _mixed(self.codes, numbers, starts, size)
        found = self._is_known(hashes)
        starts, hashes = starts[found], hashes[found]
        text = np.searchsorted(ends, starts, side="right")
        whole = starts + size <= ends[text]
        return text[whole], starts[whole], hashes[whole]

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, similarity, first word) of each item found, at its most similar place."""
        numbers, counts = word_numbers(texts, self.vocabulary)
        ends = np.cumsum(counts)
        begins = ends - counts
        for size, items in self.short.items():
            first: dict[tuple[int, int], int] = {}
            for text, at, value in zip(*(x.tolist() for x in self._known_runs(numbers, ends, size)), strict=True):
                first.setdefault((text, value), at)
            yield from ((text, item, 1.0, at - int(begins[text])) for (text, value), at in first.items() for item in items.get(value, ()))
        hits = np.bincount(self._known_runs(numbers, ends, self.shingle)[0], minlength=len(texts))
        for t in np.flatnonzero(hits >= max(1, self.fewest)):
            best: dict[int, tuple[float, int]] = {}
            own = numbers[begins[t]:begins[t] + counts[t]]
            for item, similarity, at in self._windows(own):
                if similarity > best.get(item, (0.0, 0))[0]:
                    best[item] = similarity, at
            yield from ((int(t), item, *found) for item, found in sorted(best.items()))

    def _windows(self, numbers: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """(item, similarity, first word) of all windows of one text that are similar enough to an item."""
        shingles = self._shingles(numbers)
        seen = np.r_[0, np.cumsum(self._is_known(shingles) & (numbers[:len(shingles)] > 0))]
        waiting: list[tuple[int, np.ndarray, np.ndarray]] = []  # words, first word and shingles of windows
        gathered = 0
        for words in self.of_size:
            size = min(self._runs(words), len(shingles))
            at = np.flatnonzero(seen[size:] - seen[:-size] >= self.least * self._runs(words))
            step = max(1, _GATHERED // size)
            for k in range(0, len(at), step):
                some = at[k:k + step]
                waiting.append((words, some, shingles[some[:, None] + np.arange(size)]))
                gathered += some.size * size
                if gathered >= _GATHERED:
                    yield from self._matches(waiting)
                    waiting, gathered = [], 0
        if waiting:
            yield from self._matches(waiting)

    def _matches(self, waiting: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, float, int]]:
        sizes = np.concatenate([np.full(len(w), w.shape[1]) for *_, w in waiting])
        prints = majority_bits(np.concatenate([w.ravel() for *_, w in waiting]), np.cumsum(sizes) - sizes, sizes)
        for words, at, windows in waiting:
            own, prints = prints[:len(at)], prints[len(at):]
            for w, item in zip(*self._near(own, words), strict=True):
                if (similarity := self._similarity(windows[w], item)) >= self.least:
                    yield int(item), similarity, int(at[w])

    def _near(self, prints: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item of so many words) within the radius: those near in some block, compared over all bits."""
        items = self.of_size[words]
        indexed = _blocks(self.prints[items])
        step = max(1, _COMPARED // len(items))
        near: list[tuple[np.ndarray, np.ndarray]] = []
        for k in range(0, len(prints), step):
            found = reduce(np.logical_or, (np.bitwise_count(own[:, None] ^ others) <= most
                                           for own, others, most in zip(_blocks(prints[k:k + step]), indexed, BLOCK_BITS, strict=True)))
            w, i = np.nonzero(found)
            near.append((w + k, i))
        w, i = (np.concatenate(x) for x in zip(*near, strict=True)) if near else np.zeros((2, 0), np.int64)
        close = np.bitwise_count(prints[w] ^ self.prints[items[i]]) <= RADIUS
        return w[close], items[i[close]]

    def _similarity(self, window: np.ndarray, item: int) -> float:
        values, counts = self.parts[item]
        own, own_counts = np.unique(window, return_counts=True)
        _, a, b = np.intersect1d(values, own, assume_unique=True, return_indices=True)
        shared = int(np.minimum(counts[a], own_counts[b]).sum())
        return shared / (int(counts.sum()) + len(window) - shared)


class _WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        self[word] = out = xxhash.xxh3_64_intdigest(word)
        return out

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words of all texts, one after another, and each text's count."""
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        words = [plain_words(t) for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.uint64, int(counts.sum())), counts


def _places(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The bits of the bitmap for the runs of ``size`` words from each start on."""
    return (_mixed(hashes, np.arange(len(hashes)), starts, size) >> np.uint64(20)).astype(np.int64) % MAP_BITS


class _Screen:
    """Tells which texts can hold an item of a benchmark of any size; it never misses one."""

    def __init__(self, benchmark: DataFrame, shingle: int, least: float) -> None:
        """``benchmark`` has the column ``item_text``."""
        self.shingle, self.least = shingle, least

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes_of = _WordHashes()
            for batch in batches:
                for _, texts in pieces(batch, "item_text"):
                    hashes, counts = hashes_of.of(texts)
                    sizes, ends = np.unique(counts[counts > 0]), np.cumsum(counts)
                    own = np.minimum(counts, shingle)  # items shorter than a shingle count as a whole
                    places = [np.zeros(0, np.int64)]
                    for size in range(1, shingle + 1):
                        starts = run_starts(counts, size)
                        places.append(_places(hashes, starts[own[np.searchsorted(ends, starts, side="right")] == size], size))
                    places = np.unique(np.concatenate(places))
                    masks = np.left_shift(np.int64(1), places % 64)
                    # sizes go along as negative places
                    yield pa.RecordBatch.from_arrays([pa.array(np.r_[places // 64, -sizes]), pa.array(np.r_[masks, np.zeros(len(sizes), np.int64)])], ["place", "mask"])

        table = benchmark.select("item_text").mapInArrow(run, "place bigint, mask bigint").groupBy("place").agg(F.bit_or("mask").alias("mask")).toArrow()
        place, mask = (table[c].to_numpy() for c in ("place", "mask"))
        self.sizes = np.sort(-place[place < 0]).tolist()
        self.map = np.zeros(MAP_BITS // 64, np.int64)
        self.map[place[place >= 0]] = mask[place >= 0]

    def _known(self, hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        places = _places(hashes, starts, size)
        return (self.map[places // 64] >> (places % 64) & 1).astype(bool)

    def can_hold(self, texts: list[bytes], hashes_of: _WordHashes) -> np.ndarray:
        hashes, counts = hashes_of.of(texts)
        ends = np.cumsum(counts)
        out = np.zeros(len(texts), bool)
        for size in (n for n in self.sizes if n < self.shingle):
            starts = run_starts(counts, size)
            out[np.searchsorted(ends, starts[self._known(hashes, starts, size)], side="right")] = True
        runs = np.array([n - self.shingle + 1 for n in self.sizes if n >= self.shingle], np.int64)
        if not len(runs):
            return out
        starts = run_starts(counts, self.shingle)
        seen = np.r_[0, np.cumsum(self._known(hashes, starts, self.shingle))]
        lasts = np.cumsum(np.maximum(counts - self.shingle + 1, 0))
        firsts = np.r_[0, lasts[:-1]]
        for t in np.flatnonzero(~out & (seen[lasts] - seen[firsts] >= max(1, self.least * runs[0]))):
            own = seen[firsts[t]:lasts[t] + 1]
            out[t] = any((own[size:] - own[:-size]).max() >= self.least * n for n in runs.tolist() for size in [min(n, len(own) - 1)])
        return out

    def split(self, docs: DataFrame, text_col: str, wanted: bool) -> DataFrame:
        """The rows of ``docs`` that can hold an item, or the others."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes_of = _WordHashes()
            for batch in batches:
                for part, texts in pieces(batch, text_col):
                    yield part.filter(pa.array(self.can_hold(texts, hashes_of) == wanted))

        return docs.mapInArrow(run, docs.schema)


def _texts_of(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    return benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("item_text")).filter("item_text is not null")


def _portions_of(items: DataFrame) -> int:
    """The number of portions that a benchmark fills."""
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.length("item_text")), F.lit(0)).alias("chars")).first()
    return max(1, -(-size["items"] // PORTION_ITEMS), -(-size["chars"] // PORTION_CHARS))


def _portion(items: pa.Table, shingle: int, least: float) -> _Portion:
    return _Portion([(i, t.encode()) for i, t in zip(items["item"].to_pylist(), items["item_text"].to_pylist(), strict=True)], shingle, least)


def _found(portion: _Portion, batch: pa.RecordBatch, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """What the texts of a batch hold; its first column has their ids."""
    for part, texts in pieces(batch, "text"):
        if found := list(portion.search(texts)):
            text, item, similarity, first = (list(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), pa.array([portion.ids[i] for i in item], schema.field(1).type), pa.array(similarity, pa.float64()),
                                              pa.array(first, pa.int64()), pa.array(portion.sizes[item])], schema=schema)


def _schemas(rows: DataFrame, items: DataFrame, id_col: str, item_col: str) -> tuple[T.StructType, pa.Schema]:
    """Spark's and Arrow's schema of what is found."""
    schema = T.StructType([T.StructField(id_col, rows.schema["id"].dataType), T.StructField(item_col, items.schema["item"].dataType),
                           T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())])
    return schema, rows.sparkSession.createDataFrame([], schema).toArrow().schema


def _found_in_groups(rows: DataFrame, items: DataFrame, portions: int, shingle: int, least: float, id_col: str, item_col: str) -> DataFrame:
    """What the texts of ``rows`` (id, text) hold: groups of them meet portions of the items, each pair in a task of its own."""
    schema, arrow = _schemas(rows, items, id_col, item_col)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    items = items.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    groups = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS

    def dealt(table: DataFrame, by: str, n: int, other: str, m: int) -> DataFrame:
        return table.withColumn(by, F.pmod(F.xxhash64("row"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<bigint>")))

    def run(texts: pa.Table, some: pa.Table) -> pa.Table:
        portion = _portion(some, shingle, least)
        return pa.Table.from_batches([out for batch in texts.to_batches() for out in _found(portion, batch, arrow)], arrow)

    keys = ["group", "portion"]
    return (dealt(rows, "group", groups, "portion", portions).groupBy(*keys)
            .cogroup(dealt(items, "portion", portions, "group", groups).groupBy(*keys)).applyInArrow(run, schema))


def passages(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least_similarity: float = 0.8, id_col: str = "doc_id",
             text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(``id_col``, ``item_col``, similarity, first_word, n_words) for each benchmark item that a row of ``docs`` holds.

    Words are runs of letters and digits, in lower case.  An item counts as
    held if some window of its size (or a shorter text as a whole) is at least
    ``least_similarity`` similar; its most similar place is returned.  Null and
    wordless texts and items match nothing.
    """
    rows, items = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), _texts_of(benchmark, item_col, item_text_col)
    portions = _portions_of(items)
    if portions > 1:
        ensure_checkpoint_dir(docs.sparkSession)
        screen = _Screen(items, shingle, least_similarity)
        return _found_in_groups(screen.split(rows, "text", True), items, portions, shingle, least_similarity, id_col, item_col)
    schema, arrow = _schemas(rows, items, id_col, item_col)
    portion = _portion(items.toArrow(), shingle, least_similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _found(portion, batch, arrow)

    return rows.mapInArrow(run, schema)


def without_passages(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least_similarity: float = 0.8, text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, as ``passages`` finds them."""
    items = _texts_of(benchmark, item_col, item_text_col)
    portions = _portions_of(items)
    if portions > 1:
        ensure_checkpoint_dir(docs.sparkSession)
        screen = _Screen(items, shingle, least_similarity)
        doubtful = screen.split(docs, text_col, True).select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")).checkpoint()
        rows = doubtful.select(F.col("number").alias("id"), F.col("doc")[text_col].alias("text"))
        held = _found_in_groups(rows, items, portions, shingle, least_similarity, "number", "item")
        return screen.split(docs, text_col, False).unionByName(doubtful.join(held.select("number").distinct(), "number", "left_anti").select("doc.*"))
    portion = _portion(items.toArrow(), shingle, least_similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, text_col):
                keep = np.ones(len(texts), bool)
                keep[[t for t, *_ in portion.search(texts)]] = False
                yield part.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)
