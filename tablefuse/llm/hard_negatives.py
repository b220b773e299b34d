"""Hard negatives for contrastive training, by slots between the positives' limits.

A negative suits a pair of anchor and positive if its score lies in a window
below the positive's score.  The windows of an anchor's positives overlap, so
searching each would do most of the work several times.  Instead their upper
limits, in descending order, cut the scores into disjoint slots: a window holds
the slots from its own limit downwards.  Every score falls into one slot, tasks
keep the best few of each slot, Spark combines these, and one merge from the
lowest slot upwards answers all windows; each then ends at its lower limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefuse.llm.best_lists import BestLists
from tablefuse.llm.vector_blocks import BLOCK_QUERIES, against_all, as_scores, exact_type, one_per_id, sound_vectors, whole_numbers
from tablefuse.sources.workspace import ensure_checkpoint_dir

#: Anchors that are compared with a portion of vectors at a time.
_ANCHORS = 512


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Exact scores of all vectors, for some anchors (from the given one on) at a time."""
    kind = exact_type(anchors, vectors)
    across = vectors.astype(kind).T
    for at in range(0, len(anchors), _ANCHORS):
        yield at, as_scores(anchors[at:at + _ANCHORS].astype(kind) @ across)


def _first_in(groups: list[str], k: int) -> Column:
    """True for the k highest scores of each group, equal ones by ascending id."""
    return F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), "id")) <= k


def positives(anchors: DataFrame, vectors: DataFrame, k: int, scale: float, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(anchor_id, id, score): for each anchor the ``k`` best other rows of its label.  Columns: id, vector, label."""

    def search(block: pa.Table, shard: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        ids, labels, wanted = block["id"].to_numpy(), block["label"].to_numpy(), whole_numbers(block["vector"].combine_chunks(), scale)
        best = BestLists(len(ids), k)
        for part in shard:
            passing, own = part["id"].to_numpy(), part["label"].to_numpy()
            for at, scores in _scores(wanted, whole_numbers(part["vector"].combine_chunks(), scale)):
                some = slice(at, at + len(scores))
                a, v = np.nonzero((labels[some, None] == own) & (ids[some, None] != passing) & (scores >= best.least[some, None]))
                best.offer(a + at, scores[a, v], passing[v])
        a, vector, scores = best.filled()
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(vector), pa.array(scores)], ["anchor_id", "id", "score"])

    found = against_all(anchors, vectors, search, "anchor_id bigint, id bigint, score bigint", block_queries)
    return found.withColumn("first", _first_in(["anchor_id"], k)).filter("first").drop("first")


def _slots(anchors: DataFrame, vectors: DataFrame, k: int, scale: float, block_queries: int) -> DataFrame:
    """(anchor_id, slot, id, score): the ``k`` best rows of other labels in each slot of each anchor.

    ``anchors`` has columns uppers (descending; slot i reaches from limit i down
    to limit i + 1) and lowest, below which no score is of use.
    """

    def search(block: pa.Table, shard: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        ids, labels, wanted = block["id"].to_numpy(), block["label"].to_numpy(), whole_numbers(block["vector"].combine_chunks(), scale)
        limits = block["uppers"].to_pylist()
        slots = max(map(len, limits))
        uppers = np.array([x + [np.iinfo(np.int64).min] * (slots - len(x)) for x in limits], np.int64)
        lowest = block["lowest"].to_numpy()
        best = BestLists(len(ids) * slots, k)
        for part in shard:
            passing, own = part["id"].to_numpy(), part["label"].to_numpy()
            for at, scores in _scores(wanted, whole_numbers(part["vector"].combine_chunks(), scale)):
                some = slice(at, at + len(scores))
                fits = (labels[some, None] != own) & (scores <= uppers[some, :1]) & (scores >= lowest[some, None])
                a, v = np.nonzero(fits)
                score = scores[a, v]
                slot = (a + at) * slots + (uppers[a + at] >= score[:, None]).sum(axis=1) - 1
                enters = score >= best.least[slot]
                best.offer(slot[enters], score[enters], passing[v[enters]])
        place, vector, scores = best.filled()
        yield pa.RecordBatch.from_arrays([pa.array(ids[place // slots]), pa.array((place % slots).astype(np.int32)), pa.array(vector), pa.array(scores)],
                                         ["anchor_id", "slot", "id", "score"])

    found = against_all(anchors, vectors, search, "anchor_id bigint, slot int, id bigint, score bigint", block_queries)
    return found.withColumn("first", _first_in(["anchor_id", "slot"], k)).filter("first").drop("first")


def hard_negatives(anchors: DataFrame, vectors: DataFrame, n_positives: int = 5, k: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256,
                   id_col: str = "vec_id", vec_col: str = "embedding", label_col: str = "label", block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows ``anchors`` of ``vectors``.

    The score of two rows is the inner product of ``floor(scale * x)``; higher
    scores come first, equal ones by ascending id.  An anchor's positives are
    its first ``n_positives`` other rows of the same label.  Its negatives for
    a positive are the first ``k`` rows of other labels whose score is between
    ``window[0]`` and ``window[1]`` percent of the positive's.  Rows with a null
    id, label or vector, an empty vector, or a null or non-finite component take
    no part, and vectors of different lengths never meet.  Of several anchors
    with one id, the one with the smallest vector counts.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    def sound(rows: DataFrame) -> DataFrame:
        return sound_vectors(rows, id_col, vec_col, F.col(label_col).cast("bigint").alias("label")).filter("label is not null")

    anchors, vectors = one_per_id(sound(anchors)), sound(vectors)
    low, high = window
    pairs = positives(anchors, vectors, n_positives, scale, block_queries).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        # whole numbers n with low * score <= 100 * n <= high * score
        F.expr(f"-floor(-{low} * cast(score as decimal(38, 0)) / 100)").cast("bigint").alias("lower"),
        F.expr(f"floor({high} * cast(score as decimal(38, 0)) / 100)").cast("bigint").alias("upper")).filter("lower <= upper").checkpoint()
    limits = pairs.groupBy("anchor_id").agg(F.sort_array(F.collect_set("upper"), asc=False).alias("uppers"), F.min("lower").alias("lowest"))
    slots = _slots(anchors.join(limits, anchors["id"] == limits["anchor_id"]).drop("anchor_id"), vectors, k, scale, block_queries)

    # from the lowest slot upwards, the best k of all slots so far answer each window
    found = slots.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", (-F.col("score")).alias("minus"), "id")).alias("found"))
    asked = pairs.join(limits.select("anchor_id", "uppers"), "anchor_id").join(found, "anchor_id")
    slot = F.array_position("uppers", F.col("upper")).cast("int") - 1
    reached = F.filter("found", lambda x: x["slot"] >= slot)
    best = F.slice(F.array_sort(F.transform(reached, lambda x: F.struct(x["minus"], x["id"]))), 1, k)
    return (asked.select("anchor_id", "positive_id", "positive_score", "lower", F.posexplode(best).alias("place", "n"))
            .filter(-F.col("n.minus") >= F.col("lower"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("negative_id"),
                    "positive_score", (-F.col("n.minus")).alias("negative_score")))
