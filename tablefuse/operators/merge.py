"""Keyed corrections: pick the correction in force per key and overlay it.

The merge is update-only: rows of the base table are never inserted or
deleted, a matching key replaces the value column, everything else passes
through.  Both steps are plain aggregations and equi-joins, so they
partition by key and survive skew: the per-key winner is a partial
aggregation, and the overlay is a left outer join that AQE may turn into a
broadcast when the winners turn out small, or split when a key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are largest.

    ``order`` is compared lexicographically (e.g. ``submitted_at`` then
    ``update_id``), so ties resolve deterministically when the last order
    column is unique.  Exact copies of a row give the same winner, so
    repeated rows need no separate de-duplication.  The result has ``keys``
    followed by ``carry``.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in carry]),
                      F.struct(*[F.col(c) for c in order]))
    return (rows.groupBy(*keys).agg(picked.alias("_win"))
            .select(*keys, *[F.col("_win")[c].alias(c) for c in carry]))


def apply_updates(base: DataFrame, updates: DataFrame, keys: Sequence[str], value: str,
                  new_value: str, flag: str | None = None,
                  keep_original: str | None = None) -> DataFrame:
    """Overlay ``updates[new_value]`` onto ``base[value]`` where ``keys`` match.

    ``updates`` must hold at most one row per key (``latest_per_key`` gives
    that).  Keys compare with SQL equality, so a NULL key part matches
    nothing.  ``flag`` names an optional boolean column that is true where an
    update applied, even with an equal value; ``keep_original`` an optional
    column with the value before the update.  Columns and row count of
    ``base`` are kept.
    """
    u = updates.select(*[F.col(k).alias("_u_" + k) for k in keys],
                       F.col(new_value).alias("_u_value"), F.lit(True).alias("_u_hit"))
    cond = None
    for k in keys:
        c = base[k] == u["_u_" + k]
        cond = c if cond is None else cond & c
    joined = base.join(u, cond, "left")
    hit = F.col("_u_hit").isNotNull()
    extra = []
    if keep_original:
        extra.append(F.col(value).alias(keep_original))
    if flag:
        extra.append(hit.alias(flag))
    out = [F.when(hit, F.col("_u_value")).otherwise(F.col(value)).alias(value) if c == value
           else F.col(c) for c in base.columns]
    return joined.select(*out, *extra)
