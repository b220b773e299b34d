"""Totals, orderings, top-k and shares over grouped tables.

All functions take column names, so they work for any grouping.  Orderings
that need a global position (``ordered_positions``, ``top_k``) run over
already-aggregated groups; ``top_k`` first keeps k rows with a
``TakeOrderedAndProject`` (a per-partition heap, no full sort), so only k
rows ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefuse.sources.workspace import ensure_checkpoint_dir


def group_sum(df: DataFrame, keys: Sequence[str], value: str, total: str = "total",
              rows: str | None = None) -> DataFrame:
    """Sum ``value`` per ``keys`` (NULLs skipped, NULL when all are NULL); optional row count."""
    aggs = [F.sum(value).alias(total)]
    if rows:
        aggs.append(F.count(F.lit(1)).alias(rows))
    return df.groupBy(*keys).agg(*aggs)


def desc_order(total: str, keys: Sequence[str]) -> list[Column]:
    """Largest total first, NULL totals last, ties by keys ascending with NULL keys last."""
    return [F.col(total).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(groups: DataFrame, keys: Sequence[str], total: str, k: int,
          position: str | None = None) -> DataFrame:
    """The ``k`` groups with the largest totals, in ranking order, with an optional 1-based position."""
    order = desc_order(total, keys)
    top = groups.orderBy(*order).limit(k)
    if position:
        top = top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return top


def ordered_positions(groups: DataFrame, keys: Sequence[str], total: str,
                      position: str = "position") -> DataFrame:
    """Number every group 1, 2, ... by ``desc_order``.

    A global window moves all groups into one task, so use it only on
    aggregated tables whose group count is bounded (e.g. countries from a lookup).
    """
    return groups.withColumn(position, F.row_number().over(Window.orderBy(*desc_order(total, keys))))


def share_of_total(groups: DataFrame, total: str, share: str = "share_pct",
                   within: Sequence[str] = ()) -> DataFrame:
    """Add ``share`` = 100 * total / sum of totals (per ``within`` partition when given).

    NULL when the denominator is zero or NULL.  The denominator is a window
    sum over the aggregated groups.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    denom = F.sum(total).over(w)
    return groups.withColumn(
        share, F.when(denom != 0, F.col(total).cast("double") * 100.0 / denom.cast("double")))


def rank_within(df: DataFrame, partition: Sequence[str], value: str, out: str) -> DataFrame:
    """Dense rank of ``value`` descending within ``partition``; NULL values get a NULL rank.

    A dense rank depends only on the distinct values of a partition, so the
    window runs over distinct (partition, value) pairs and the rank is joined
    back.  A partition with a huge number of rows but few distinct values,
    such as a very large file of small counts, then never sits in one task.
    The rows are read twice, so they are checkpointed rather than computed twice.
    The distinct values may be nearly as many as the rows, and far larger than
    the compressed files from which Spark estimates their size, so the join
    shuffles them instead of gathering them for a broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    distinct = df.select(*partition, value).filter(F.col(value).isNotNull()).distinct()
    ranked = distinct.withColumn(
        out, F.dense_rank().over(Window.partitionBy(*partition).orderBy(F.col(value).desc())))
    return df.join(ranked.hint("merge"), [*partition, value], "left").select(*df.columns, out)
