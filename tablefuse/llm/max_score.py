"""The exact top k of every query vector by integer inner product, by MaxScore.

A component of a vector is a term, and what it adds to a score has an upper
limit among the vectors compared.  For each query the terms are sorted by that
limit.  The last ones, whose limits together stay below the score needed to
enter the query's list, are not essential: no vector gets in by them alone.
The lists of the essential terms are traversed for all vectors; the others are
looked up a few at a time, only for vectors that can still get in.  Each task
keeps a list for its block of queries and its shard of the vectors; Spark
merges the lists of all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefuse.llm.best_lists import BestLists
from tablefuse.llm.vector_blocks import BLOCK_QUERIES, against_all, as_scores, exact_type, one_per_id, sound_vectors, whole_numbers

#: Terms looked up at a time once the essential ones are done.
_PROBED = 8


def _entrants(queries: np.ndarray, needed: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, vectors, scores) of all vectors that score at least what each query's list needs."""
    kind = exact_type(queries, vectors)
    if kind is np.longdouble:
        queries, vectors = queries.astype(kind), vectors.astype(kind)
    lists = np.ascontiguousarray(vectors.T, dtype=kind)  # for each term, what every vector has of it
    limits = np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0))
    order = np.argsort(-limits, axis=1)
    # after the first j terms in a query's order, the others add at most rest[:, j]
    rest = np.cumsum(np.take_along_axis(limits, order, axis=1)[:, ::-1], axis=1)[:, ::-1]
    rest = np.c_[rest, np.zeros(len(queries))]
    essential = np.minimum((rest >= needed[:, None]).sum(axis=1), len(lists))
    for q, terms in enumerate(order):
        weights = queries[q, terms].astype(kind)
        done = int(essential[q])
        scores = weights[:done] @ lists[terms[:done]]
        alive = np.flatnonzero(scores + rest[q, done] >= needed[q])
        scores = scores[alive]
        while done < len(terms) and len(alive):
            some = slice(done, done + _PROBED)
            scores = scores + weights[some] @ lists[terms[some, None], alive]
            done = min(done + _PROBED, len(terms))
            kept = scores + rest[q, done] >= needed[q]
            alive, scores = alive[kept], scores[kept]
        if len(alive):
            yield q, alive, as_scores(scores)


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: float = 64, id_col: str = "vec_id",
                vec_col: str = "embedding", block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, ``id_col``, score): the ``k`` rows of ``vectors`` with the highest scores for each row of ``queries``.

    The score is the inner product of the components ``floor(scale * x)``; equal
    scores rank by ascending id.  A query never finds rows with its own id.
    Vectors of another length, null or empty vectors, those with null or
    non-finite components and rows without an id take no part.  Of several
    queries with one id, the one with the smallest vector counts; repeated rows
    of ``vectors`` rank one after another.  Scores beyond 64 bits become the
    nearest number of that size.
    """

    def search(block: pa.Table, shard: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        ids, wanted = block["id"].to_numpy(), whole_numbers(block["vector"].combine_chunks(), scale)
        best = BestLists(len(ids), k)
        for part in shard:
            passing = part["id"].to_numpy()
            found = list(_entrants(wanted, best.least, whole_numbers(part["vector"].combine_chunks(), scale)))
            if found:
                query = np.repeat([q for q, *_ in found], [len(v) for _, v, _ in found])
                vector, scores = np.concatenate([v for _, v, _ in found]), np.concatenate([s for *_, s in found])
                other = ids[query] != passing[vector]
                best.offer(query[other], scores[other], passing[vector[other]])
        query, vector, scores = best.filled()
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vector), pa.array(scores)], ["query_id", "id", "score"])

    found = against_all(one_per_id(sound_vectors(queries, id_col, vec_col)), sound_vectors(vectors, id_col, vec_col),
                        search, "query_id bigint, id bigint, score bigint", block_queries)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
