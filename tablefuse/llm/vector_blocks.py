"""Holding every vector of a query set against all vectors of a table, in blocks.

Queries are dealt into blocks that fit into a task, vectors into shards.  Each
pair of a block and a shard is one piece of work: the task keeps the block and
lets the shard stream past it, so its memory does not depend on the shard's
size or on how alike the vectors are.  Vectors of different lengths never meet.

Components are whole numbers, ``floor(scale * x)``, and all scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries that a task holds, and vectors of a shard at most.
BLOCK_QUERIES, SHARD_VECTORS = 32_768, 2_000_000
#: Pieces of work for each core of the cluster.
_PIECES = 3
#: Vectors that are compared at a time; the first ones in small groups, so that the lists fill up soon.
_FIRST, _MOST = 128, 4096


def sound_vectors(vectors: DataFrame, id_col: str, vec_col: str, *others: str) -> DataFrame:
    """(id, vector, ``others``) of the rows that take part: with an id and no null or non-finite component."""
    v = F.col(vec_col)
    whole = F.size(v) > 0
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(id_col).isNotNull() & v.isNotNull() & whole & sound).select(
        F.col(id_col).cast("bigint").alias("id"), v.alias("vector"), *others)


def one_per_id(queries: DataFrame) -> DataFrame:
    """One row for each id: of several, the one with the smallest vector."""
    rest = [c for c in queries.columns if c != "id"]
    return queries.groupBy("id").agg(F.min(F.struct(*rest)).alias("q")).select("id", *(F.col("q")[c].alias(c) for c in rest))


def whole_numbers(vectors: pa.Array, scale: float) -> np.ndarray:
    """A row of ``floor(scale * x)`` for each vector; all have one length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).reshape(len(vectors), -1)


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which all inner products of rows of ``a`` and ``b`` are exact."""
    most = float(np.abs(a).max(axis=0, initial=0) @ np.abs(b).max(axis=0, initial=0))
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.longdouble


def as_scores(products: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers; those beyond their range become the nearest one."""
    if products.dtype != np.longdouble:
        return products.astype(np.int64)
    edge = np.longdouble(2**63 - 2)
    return np.clip(products, -edge, edge).astype(np.int64)


def against_all(queries: DataFrame, vectors: DataFrame, search: Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.RecordBatch]],
                schema: str, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """Run ``search(block, parts of a shard)`` for all pairs of blocks and shards.

    ``queries`` and ``vectors`` have columns id and vector, and may have others.
    """
    spark = queries.sparkSession
    blocks = max(1, -(-queries.count() // block_queries))
    shards = max(1, -(-_PIECES * spark.sparkContext.defaultParallelism // blocks), -(-vectors.count() // SHARD_VECTORS))

    def dealt(rows: DataFrame, role: int, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (rows.withColumn("role", F.lit(role)).withColumn("length", F.size("vector"))
                .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    key = ["length", "block", "shard"]
    met = (dealt(queries, 0, "block", blocks, "shard", shards)
           .unionByName(dealt(vectors, 1, "shard", shards, "block", blocks), allowMissingColumns=True)
           .repartition(blocks * shards, *key).sortWithinPartitions(*key, "role"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, piece in groupby(_runs(batches, key), key=lambda r: r[0]):
            held: list[pa.RecordBatch] = []
            for role, parts in groupby(piece, key=lambda r: r[1]):
                if role == 0:
                    held = [part for *_, part in parts]
                elif held:
                    yield from search(pa.Table.from_batches(held), _portions(part for *_, part in parts))

    return met.mapInArrow(run, schema)


def _runs(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[tuple[int, ...], int, pa.RecordBatch]]:
    """The rows of a sorted partition, cut where key or role change."""
    for batch in batches:
        if batch.num_rows:
            tags = np.stack([batch[c].to_numpy() for c in (*key, "role")])
            cuts = np.flatnonzero((tags[:, 1:] != tags[:, :-1]).any(axis=0)) + 1
            for start, stop in zip(np.r_[0, cuts].tolist(), np.r_[cuts, batch.num_rows].tolist(), strict=True):
                yield tuple(tags[:-1, start].tolist()), int(tags[-1, start]), batch.slice(start, stop - start)


def _portions(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    size = _FIRST
    for part in parts:
        at = 0
        while at < part.num_rows:
            yield pa.Table.from_batches([part.slice(at, size)])
            at, size = at + size, min(2 * size, _MOST)
