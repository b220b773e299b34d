"""Exact ranked retrieval: the best documents for every query text, by search in sparse ball trees.

A document is a sparse vector over terms, saturated by term frequency and text
length; a query weighs its terms by rarity; the score is their inner product,
in whole numbers.  Each task builds trees over its documents.  A node has the
centroid of its documents, the radius that reaches all of them, and for each
term how far the largest value lies above the centroid.  Both give an upper
bound for the score of every document below the node, and the lower one holds.
The search opens the nodes with the highest bounds first, drops subtrees whose
bound is below the scores already found, and scores documents exactly at the
leaves.  Bounds are rounded up by more than floating-point numbers can err.

Queries go to the tasks in portions of bounded size; more queries than one
portion holds take more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefuse.llm.arrow_text import pieces, plain_words, word_numbers
from tablefuse.llm.best_lists import BestLists
from tablefuse.sources.workspace import ensure_checkpoint_dir

#: Characters of query text that go to the tasks at once.
PORTION_CHARS = 20_000_000
#: Documents in a leaf, and documents and vector entries in a tree, at most (one document may have more entries).
LEAF_DOCS, TREE_DOCS, TREE_ENTRIES = 16, 16_384, 2_000_000
#: Nodes that the search opens at a time, and directions that the documents are projected on to split them.
_OPENED, _DIRECTIONS = 32, 16
#: Rounding errors of a bound are below this share of it.
_SLACK = 1e-9


class _Rows:
    """A sparse matrix: for each row the terms it has, with one or more values each."""

    def __init__(self, ends: np.ndarray, terms: np.ndarray, *values: np.ndarray) -> None:
        self.starts, self.counts = np.r_[0, ends[:-1]], np.diff(ends, prepend=0)
        self.terms, self.values = terms, values

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of some rows are, row after row, and where each row begins among them.  No row is empty."""
        counts = self.counts[rows]
        begins = np.cumsum(counts) - counts
        return np.repeat(self.starts[rows] - begins, counts) + np.arange(counts.sum()), begins

    def products(self, rows: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """For each kind of value, the inner product of each row with ``weights``."""
        at, begins = self.entries(rows)
        own = weights[self.terms[at]]
        return [np.add.reduceat(own * v[at], begins) for v in self.values]


class BallTree:
    """A balanced tree over documents that have at least one term each.

    ``ends``, ``terms`` and ``values`` hold the documents' vectors one after
    another.  Nodes are numbered from the root, 1; those below node i are 2 i and
    2 i + 1, and all leaves are equally deep.
    """

    def __init__(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray) -> None:
        docs = _Rows(ends, terms, values)
        scale = np.sqrt(weights)
        self.depth = int(np.ceil(np.log2(max(1, len(ids) / LEAF_DOCS))))
        order, self.cuts = self._ordered(docs, scale)
        at, begins = docs.entries(order)
        self.ids, terms, values = ids[order], terms[at], values[at]
        self.docs = _Rows(np.r_[begins[1:], len(at)], terms, values)
        self._summarise(scale, len(weights))

    def _ordered(self, docs: _Rows, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in leaf order, so that similar ones lie together, and where each leaf begins and ends."""
        ways = np.random.default_rng(0).normal(size=(_DIRECTIONS, len(scale))) * scale
        every = np.arange(len(docs.counts))
        places = np.stack([docs.products(every, way)[0] for way in ways], axis=1)
        leaves = [every]
        for _ in range(self.depth):
            halves = []
            for leaf in leaves:
                own = places[leaf]
                far = own[((own - own[0]) ** 2).sum(axis=1).argmax()]
                other = own[((own - far) ** 2).sum(axis=1).argmax()]
                leaf = leaf[np.argsort(own @ (far - other), kind="stable")]
                halves += [leaf[:len(leaf) // 2], leaf[len(leaf) // 2:]]
            leaves = halves
        return np.concatenate(leaves), np.cumsum([0, *map(len, leaves)])

    def _summarise(self, scale: np.ndarray, n_terms: int) -> None:
        """Centroids, radii and the largest value of each term, from the leaves up to the root."""
        terms, values = self.docs.terms, self.docs.values[0]
        begins, counts = self.docs.starts, self.docs.counts
        scaled = values * scale[terms]
        squares = np.add.reduceat(scaled ** 2, begins)
        leaf = np.repeat(np.arange(len(self.cuts) - 1), np.diff(self.cuts))  # of each document
        keys, top, total = np.repeat(leaf, counts) * n_terms + terms, values, values
        entry = np.arange(len(keys))  # where the node above each document's term has that term
        levels = []
        self.radius = np.zeros(2 << self.depth)
        for depth in range(self.depth, -1, -1):
            keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
            order = np.argsort(inverse, kind="stable")
            runs = np.searchsorted(inverse[order], np.arange(len(keys)))
            top, total = np.maximum.reduceat(top[order], runs), np.add.reduceat(total[order], runs)
            entry = inverse[entry]
            node = keys // n_terms
            edges = self.cuts[::1 << (self.depth - depth)]
            centroid = total / np.diff(edges)[node]
            length = np.bincount(node, (centroid * scale[keys % n_terms]) ** 2, 1 << depth)
            to_centre = squares - 2 * np.add.reduceat(scaled * (centroid[entry] * scale[terms]), begins)
            spread = np.maximum.reduceat(to_centre, edges[:-1]) + length
            # the difference of two near numbers errs by a share of the numbers, not of the difference
            self.radius[1 << depth:2 << depth] = np.sqrt(np.maximum(spread, 0) + _SLACK * (length + np.maximum.reduceat(squares, edges[:-1])))
            levels.append((node + (1 << depth), keys % n_terms, top, centroid))
            keys = (node >> 1) * n_terms + keys % n_terms
        node, of, top, centroid = (np.concatenate(x) for x in zip(*reversed(levels), strict=True))
        self.nodes = _Rows(np.cumsum(np.bincount(node)), of, top, centroid)

    def search(self, weights: np.ndarray, item: int, best: BestLists) -> None:
        """Enter this tree's documents into the item's list.  ``weights`` are whole numbers, 0 for terms that the item lacks."""
        length = np.sqrt(float(weights.sum()))
        nodes, bounds = np.array([1]), np.array([np.inf])
        while len(nodes):
            worth = bounds >= best.least[item]
            nodes, bounds = nodes[worth], bounds[worth]
            order = np.argsort(-bounds)
            opened, nodes, bounds = nodes[order[:_OPENED]], nodes[order[_OPENED:]], bounds[order[_OPENED:]]
            if not len(opened):
                return
            leaves = opened[opened >> self.depth > 0] - (1 << self.depth)
            if len(leaves):
                docs = np.concatenate([np.arange(*self.cuts[x:x + 2]) for x in leaves])
                scores = self.docs.products(docs, weights)[0]
                enters = (scores > 0) & (scores >= best.least[item])
                if enters.any():
                    best.offer(np.full(enters.sum(), item), scores[enters], self.ids[docs[enters]])
            below = opened[opened >> self.depth == 0]
            if len(below):
                below = np.r_[2 * below, 2 * below + 1]
                top, centre = self.nodes.products(below, weights)
                bound = np.minimum(top, centre + length * self.radius[below]) * (1 + _SLACK) + 1
                nodes, bounds = np.r_[nodes, below], np.r_[bounds, bound]


def _portions(queries: DataFrame, item: str, text: str) -> Iterator[list[tuple[object, bytes]]]:
    items: list[tuple[object, bytes]] = []
    chars = 0
    for row in queries.select(F.col(item).alias("i"), F.col(text).alias("t")).filter("t is not null").distinct().toLocalIterator():
        if items and chars + len(row["t"]) > PORTION_CHARS:
            yield items
            items, chars = [], 0
        items.append((row["i"], row["t"].encode(errors="replace")))
        chars += len(row["t"])
    yield items


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, times): a text's number of terms with repeats, and which terms of the vocabulary it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                numbers, counts = word_numbers(texts, vocabulary)
                keys = np.repeat(np.arange(len(texts)), counts) * (len(vocabulary) + 1) + numbers
                keys, times = np.unique(keys[numbers > 0], return_counts=True)
                text, term = np.divmod(keys, len(vocabulary) + 1)
                ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(counts), pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["id", "n", "terms", "times"])

    return docs.mapInArrow(run, "id bigint, n bigint, terms array<int>, times array<int>")


def _trees(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[BallTree]:
    """Trees over all documents of a partition that have a term and an id."""
    waiting: list[pa.RecordBatch] = []

    def grown() -> BallTree:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        terms, times = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        counts = rows["terms"].combine_chunks().value_lengths().to_numpy()
        saturation = 100 - 90 + 90 * rows["n"].to_numpy() * n_docs // n_terms
        return BallTree(rows["id"].to_numpy(), np.cumsum(counts), terms, 1_000_000_000 * times // (1000 * times + 8 * np.repeat(saturation, counts)), weights)

    n_rows = n_entries = 0
    for batch in batches:
        batch = batch.filter(pc.and_(pc.greater(pc.list_value_length(batch["terms"]), 0), batch["id"].is_valid()))
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            waiting.append(part)
            n_rows, n_entries = n_rows + part.num_rows, n_entries + len(part["terms"].flatten())
            if n_rows >= TREE_DOCS or n_entries >= TREE_ENTRIES:
                yield grown()
                waiting, n_rows, n_entries = [], 0, 0
    if waiting:
        yield grown()


def _ranked(docs: DataFrame, items: list[tuple[object, bytes]], k: int) -> DataFrame:
    """(item, id, score): each task's ``k`` best documents for each of the items, given by number."""
    words = [list(dict.fromkeys(plain_words(text))) for _, text in items]
    vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for own in words for w in own), 1)}
    terms = [np.array([vocabulary[w] for w in own], np.int64) for own in words]
    counted = _counted(docs, vocabulary).checkpoint()
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary) + 1, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # no more rows than terms in the portion
        holding[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, own = BestLists(len(items), k), np.zeros_like(weights)
        for tree in _trees(batches, weights, n_docs, n_terms):
            for item, wanted in enumerate(terms):
                own[wanted] = weights[wanted]
                tree.search(own, item, best)
                own[wanted] = 0
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.filled()], ["item", "id", "score"])

    return counted.mapInArrow(run, "item bigint, id bigint, score bigint")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(``item_col``, rank, ``id_col``, score): for each row of ``queries`` the ``k`` documents with the highest scores above 0.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  A term of a query adds its rarity (1000 times the logarithm of the
    share of documents without it, rounded down) times its saturated frequency
    in the document.  Equal scores rank by ascending id.  Null, empty and
    termless texts match nothing.  Documents without an id count for the
    rarities but are not returned; repeated documents rank one after another;
    equal rows of ``queries`` count once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    item_type = queries.schema[item_col].dataType

    def named(items: list[tuple[object, bytes]]) -> DataFrame:
        found = _ranked(rows, items, k)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
        names = docs.sparkSession.createDataFrame(
            [(n, i) for n, (i, _) in enumerate(items)], T.StructType([T.StructField("item", T.LongType()), T.StructField(item_col, item_type)]))
        return (found.withColumn("rank", rank).filter(F.col("rank") <= k).join(F.broadcast(names), "item")
                .select(item_col, "rank", F.col("id").alias(id_col), "score"))

    return reduce(DataFrame.unionByName, map(named, _portions(queries, item_col, item_text_col)))
