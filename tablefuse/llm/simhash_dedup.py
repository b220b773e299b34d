"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other are linked.

A fingerprint has 64 bits; bit i is set if it is set in over half of the
hashes of the document's word shingles, repeats included.  Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form components.

The links come from a self-join of a binary trie over the distinct
fingerprints.  Pairs of trie nodes are traversed together from the root; a
pair that takes different branches has spent one bit of its error budget, and
a pair over the budget is dropped with everything below it.

To share the work out, the tries are cut at the top.  Two fingerprints within
``max_bits`` bits agree exactly on at least one of ``max_bits + 1`` blocks of
bits, so each fingerprint goes into one trie for each block, with that block
first, and the subtries below the blocks are joined independently.  Where a
subtrie holds too many fingerprints (large groups of near copies), its
remaining bits are cut into blocks in the same way, again without losing a
pair, until all are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefuse.llm.arrow_text import gathered, pieces
from tablefuse.llm.forest import roots
from tablefuse.operators.components import connected_components
from tablefuse.sources.workspace import ensure_checkpoint_dir

HASH_SEED = 42
#: Fingerprints that the join of one subtrie takes at most; larger ones are cut further.
SUBTRIE_ROWS = 4096
#: Fingerprints whose subtries one task traverses at a time.
TRAVERSED_ROWS = 1 << 16

_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of each run of ``size`` words (of all words if there are fewer; nothing without words)."""
    words = text.lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    digest = xxhash.xxh64_intdigest
    return [digest(b" ".join(x), HASH_SEED) for x in zip(*(words[i:] for i in range(size)), strict=False)]


def majority_bits(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of hashes, the 64-bit word of the bits that over half of them have; 0 for an empty run.

    Bits are counted eight at a time in the bytes of one word, over at most 255 hashes, so no byte overflows.
    """
    out = np.zeros(len(starts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    parts = -(-counts[full] // 255)
    owner = np.repeat(np.arange(len(full)), parts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    cuts = starts[full][owner] + 255 * within
    first = np.cumsum(parts) - parts
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        by_byte = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        ones = np.add.reduceat(by_byte, first, axis=0)
        set_bits = (2 * ones > counts[full][:, None]).astype(np.uint64)
        for byte in range(8):
            out[full] |= set_bits[:, byte] << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, simhash bigint) for every row; the fingerprint of null or wordless texts is 0."""
    return _fingerprinted(docs.select(F.col(id_col).alias("kept"), F.col(text_col).alias("text")), shingle).withColumnRenamed("kept", id_col)


def _fingerprinted(docs: DataFrame, shingle: int) -> DataFrame:
    """(kept, text) to (kept, simhash)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, "text"):
                each = [np.array(shingle_hashes(t, shingle), np.uint64) for t in texts]
                counts = np.array([len(x) for x in each], np.int64)
                prints = majority_bits(np.concatenate(each), np.cumsum(counts) - counts, counts)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(prints.view(np.int64))], ["kept", "simhash"])

    return docs.mapInArrow(run, T.StructType([docs.schema["kept"], T.StructField("simhash", T.LongType())]))


def block_masks(free: int, blocks: int) -> list[int]:
    """The set bits of ``free`` cut into ``blocks`` runs of about equal size."""
    bits = [i for i in range(64) if free >> i & 1]
    cuts = [len(bits) * i // blocks for i in range(blocks + 1)]
    return [sum(1 << i for i in bits[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def trie_links(prints: np.ndarray, fixed: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of distinct fingerprints that agree on the bits ``fixed`` and differ in at most ``max_bits`` others.

    The trie is the sorted array of the fingerprints, with the bits of
    ``fixed`` first: a node is a range of the array, and a pair of nodes is
    followed down to its children level by level.
    """
    order = [i for i in range(63, -1, -1) if fixed >> i & 1] + [i for i in range(63, -1, -1) if not fixed >> i & 1]
    keys = np.zeros(len(prints), np.uint64)
    for i in order:
        keys = keys << np.uint64(1) | prints >> np.uint64(i) & np.uint64(1)
    by_key = np.argsort(keys)
    keys, prints = keys[by_key], prints[by_key]
    depth = fixed.bit_count()
    top = keys >> np.uint64(64 - depth) if depth else np.zeros(len(keys), np.uint64)
    lo = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    hi = np.r_[lo[1:], len(keys)]
    lo, hi = lo[hi - lo > 1], hi[hi - lo > 1]
    found = []
    piece = np.cumsum(hi - lo) // TRAVERSED_ROWS
    for k in np.unique(piece):
        found.append(_descend(keys, lo[piece == k], hi[piece == k], depth, max_bits))
    if not found:
        return prints[:0], prints[:0]
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return prints[a], prints[b]


def _descend(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow the pairs (node, same node) of the given ranges to the leaves."""
    a0, a1, b0, b1, spent = lo, hi, lo, hi, np.zeros(len(lo), np.int8)
    for level in range(depth, 64):
        zeros = np.r_[0, np.cumsum((keys >> np.uint64(63 - level) & np.uint64(1)) == 0)]
        a, b = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0]  # where the branch of ones begins
        other = a0 != b0  # a node paired with itself has its crossing pair only once
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in (
            (a0, a, a0, a[other]), (a, a1, a, a1[other]), (b0, b, b, b0[other]), (b, b1, b1, b[other]),
            (spent, spent, spent + 1, spent[other] + 1)))
        keep = (a1 > a0) & (b1 > b0) & (spent <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, spent = a0[keep], a1[keep], b0[keep], b1[keep], spent[keep]
    return a0, b0


def fingerprint_links(prints: DataFrame, max_bits: int = 2, subtrie_rows: int = SUBTRIE_ROWS) -> DataFrame:
    """(src, dst) links that join all fingerprints within ``max_bits`` bits into the right components.

    ``prints`` has distinct non-null values in its column ``simhash``.  Each task
    returns a spanning forest of the links that it finds.
    """
    blocks = max_bits + 1
    masks = [0]
    ready: list[DataFrame] = []
    rows = prints.select("simhash", F.lit(0).cast("bigint").alias("mask"))
    while True:
        # the next blocks of each mask, cut from the bits that it leaves free
        deeper = {m: [m | x for x in block_masks(~m & (1 << 64) - 1, blocks)] for m in masks}
        masks = sorted({x for xs in deeper.values() for x in xs})
        next_masks = F.create_map(*(F.lit(y) for m, xs in deeper.items() for y in (_signed(m), [_signed(x) for x in xs]))
                                  ).cast("map<bigint,array<bigint>>")
        rows = (rows.select("simhash", F.explode(next_masks[F.col("mask")]).alias("mask"))
                .withColumn("branch", F.col("simhash").bitwiseAND(F.col("mask"))))
        if min(64 - m.bit_count() for m in masks) <= 6:  # at most 64 fingerprints can share what is left
            ready.append(rows)
            break
        large = (rows.groupBy("mask", "branch").agg(F.count("*").alias("n"))
                 .filter(F.col("n") > subtrie_rows).select("mask", "branch").checkpoint())
        if large.isEmpty():
            ready.append(rows)
            break
        ready.append(rows.join(large, ["mask", "branch"], "left_anti").select(rows.columns))
        rows = rows.join(large, ["mask", "branch"], "left_semi").select("simhash", "mask").checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gathered(batches)
        if table is None:
            return
        values = table["simhash"].to_numpy().view(np.uint64)
        fixed = table["mask"].to_numpy()
        for m in np.unique(fixed):
            a, b = trie_links(values[fixed == m], int(m) & (1 << 64) - 1, max_bits)
            nodes, at = np.unique(np.concatenate([a, b]).view(np.int64), return_inverse=True)
            root = roots(at[:len(a)], at[len(a):], len(nodes))
            below = root != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[below]), pa.array(nodes[root[below]])], ["src", "dst"])

    return (reduce(DataFrame.unionByName, ready).repartition("mask", "branch")
            .mapInArrow(run, "src bigint, dst bigint"))


def _grouped(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """(``id_col``, simhash, group, component_id): ``group`` tells components apart that have the same smallest id."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min(id_col).alias("first_id")).checkpoint()
    groups = connected_components(distinct, fingerprint_links(distinct, max_bits), node="simhash", label="group")
    named = groups.join(distinct, "simhash")
    names = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(names, "group").select("simhash", "group", "component_id"), "simhash", "left")


def simhash_components(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(``id_col``, simhash, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links.  Null
    and wordless texts share fingerprint 0 and are linked like others.  Rows
    with a null id are linked too, but never name a component; it is null if
    all its ids are.  Repeated rows stay repeated.
    """
    return _grouped(docs, shingle, max_bits, id_col, text_col).select(id_col, "simhash", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each component: the one whose id names it.

    Of a component's rows that share that id, one stays; unrelated rows with one
    id all stay.  Rows with a null id are kept, since
    no id tells which copy they are.
    """
    parts = _grouped(docs, shingle, max_bits, id_col, text_col).checkpoint()
    repeated = parts.groupBy(id_col).agg(F.count("*").alias("n")).filter(f"n > 1 and `{id_col}` is not null").select(id_col).checkpoint()
    copies = parts.filter(F.col(id_col) != F.col("component_id")).select(id_col)
    if repeated.isEmpty():
        return docs.join(copies, id_col, "left_anti").select(docs.columns)
    # an id on several rows doesn't tell which of them is the copy; their fingerprints do
    same_id = docs.join(repeated, id_col, "left_semi").select(F.struct(*docs.columns).alias("kept"), F.col(text_col).alias("text"))
    named = parts.filter(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_id"), F.col("simhash").alias("_simhash"), F.col("group").alias("_group")).distinct()
    found = _fingerprinted(same_id, shingle)
    once = (found.join(named, (found["simhash"] == named["_simhash"]) & (found["kept"][id_col] == named["_id"]), "inner")
            .dropDuplicates(["_id", "_group"]).select("kept.*"))
    return docs.join(copies.unionByName(repeated), id_col, "left_anti").select(docs.columns).unionByName(once)
