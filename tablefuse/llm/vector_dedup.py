"""All pairs of vectors within a cosine distance, by an exact metric range join.

The angle between vectors is a metric, so the triangle inequality tells which
pairs cannot be close.  Pivots (a sample of the vectors) split the space into
cells; each vector lives in the cell of its nearest pivot.  A vector is also
copied to each earlier cell that could hold a partner of it: one whose
covering radius it comes within reach of, and whose pivot is at most two radii
further from it than its own.  Cells then join on their own.  Vectors of each
length have pivots and cells of their own, and never meet those of another.

Equal vectors are joined once, with their number as weight.  A cell with many
vectors is cut into parts; each part is held by one task while the rest of the
cell streams past it, so no task holds a whole cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefuse.llm.forest import roots
from tablefuse.operators.components import connected_components
from tablefuse.sources.workspace import ensure_checkpoint_dir

#: Vectors that a cell holds on average, and that a task holds at most while others stream past.
CELL_ROWS = 8192
#: Most pivots for vectors of one length; they are sent to every task.
MOST_PIVOTS = 1024
_STREAMED_ROWS = 512
#: Radians by which rounding may blur an angle; only the choice of cells uses it.
_SLACK = 1e-6


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very small or large values stay finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch for each length of their vectors."""
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    for n in (found := np.unique(lengths)):
        yield int(n), batch if len(found) == 1 else batch.filter(pa.array(lengths == n))


def _angles(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ pivots.T, -1, 1))


def usable(vectors: DataFrame, vec_col: str) -> DataFrame:
    """Rows whose vector has a direction: no null or non-finite component, not all zero."""
    v = F.col(vec_col)
    return vectors.filter(
        v.isNotNull() & (F.size(v) > 0) & F.exists(v, lambda x: x != 0)
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def close_pairs(nodes: DataFrame, least_cosine: float, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links among ``nodes`` (node bigint, vector array, copies bigint; distinct vectors).

    Returns two kinds of rows (src, dst, n).  With ``dst`` null, ``n`` vectors
    (copies counted) are linked with ``src``; sum them over all rows of a node.
    With ``n`` null, ``src`` and ``dst`` are connected; these rows form a
    spanning forest of the links found by each task.
    """
    spark = nodes.sparkSession
    reach = math.acos(least_cosine) + _SLACK
    length = F.size("vector").alias("length")
    lengths = nodes.groupBy(length).agg(F.least(F.lit(MOST_PIVOTS), F.ceil(F.count("*") / cell_rows)).alias("pivots"))
    # by hash, the vectors of a length fall into as many groups as it gets pivots; one of each group is a pivot
    drawn = (nodes.select("node", length, F.xxhash64("vector").alias("hash")).join(F.broadcast(lengths), "length")
             .groupBy("length", F.pmod("hash", "pivots")).agg(F.min("node").alias("node")).select("node"))
    sample = nodes.join(F.broadcast(drawn), "node").select("vector").toArrow().combine_chunks()
    if not sample.num_rows:
        return spark.createDataFrame([], "src bigint, dst bigint, n bigint")
    n_pivots = 0
    pivots: dict[int, tuple[slice, np.ndarray]] = {}  # for each length: its cells and their pivots
    for n, some in _by_length(sample.to_batches()[0]):
        pivots[n] = slice(n_pivots, n_pivots + some.num_rows), _matrix(some["vector"])
        n_pivots += some.num_rows

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for n, batch in _by_length(whole):
                cells, own_pivots = pivots[n]
                angles = _angles(_matrix(batch["vector"]), own_pivots)
                cell = angles.argmin(axis=1) + cells.start
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(angles.min(axis=1))],
                                                 [*batch.schema.names, "cell", "angle"])

    vector_type = nodes.schema["vector"].dataType.simpleString()
    housed = nodes.select("node", "vector", "copies").mapInArrow(
        home, f"node bigint, vector {vector_type}, copies bigint, cell int, angle double").checkpoint()
    radius, parts = np.full(n_pivots, -np.inf), np.zeros(n_pivots, np.int64)
    for row in housed.groupBy("cell").agg(F.max("angle").alias("radius"), F.count("*").alias("n")).collect():  # a row for each pivot
        radius[row["cell"]], parts[row["cell"]] = row["radius"], -(-row["n"] // cell_rows)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each part of a cell that a vector has to meet; it is held by its own part (role 0)."""
        for n, whole in (x for batch in batches for x in _by_length(batch)):
            cells, own_pivots = pivots[n]
            for at in range(0, whole.num_rows, _STREAMED_ROWS):
                batch = whole.slice(at, _STREAMED_ROWS)
                angles, cell = _angles(_matrix(batch["vector"]), own_pivots), batch["cell"].to_numpy()
                own = batch["angle"].to_numpy()[:, None]
                visits = (angles <= radius[cells] + reach) & (angles <= own + 2 * reach) & (np.arange(cells.start, cells.stop) < cell[:, None])
                visits[np.arange(len(cell)), cell - cells.start] = True
                row, to = np.nonzero(visits)
                to += cells.start
                times = parts[to]
                part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, to = np.repeat(row, times), np.repeat(to, times)
                own_part = np.where(to == cell[row], batch["node"].to_numpy()[row] % parts[to], parts[to])
                keep = part <= own_part  # two parts of a cell meet once; visitors meet all parts
                row, to, part, own_part = row[keep], to[keep], part[keep], own_part[keep]
                role = part != own_part
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to.astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(role.astype(np.int32)),
                     *(batch[c].take(pa.array(row)) for c in ("node", "copies", "vector"))],
                    ["cell", "part", "role", "node", "copies", "vector"])

    dealt = (housed.mapInArrow(spread, f"cell int, part int, role int, node bigint, copies bigint, vector {vector_type}")
             .repartition("cell", "part").sortWithinPartitions("cell", "part", "role"))
    return dealt.mapInArrow(lambda batches: _join_parts(batches, least_cosine), "src bigint, dst bigint, n bigint")


def _join_parts(batches: Iterator[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """Join each part's held vectors with each other and with those that stream past; rows come sorted by part and role."""
    key, waiting, held = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        tags = np.stack([batch[c].to_numpy() for c in ("cell", "part", "role")])
        cuts = np.flatnonzero((tags[:, 1:] != tags[:, :-1]).any(axis=0)) + 1
        for start, stop in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows], strict=True):
            run = batch.slice(start, stop - start)
            if key != tuple(tags[:2, start]):
                if waiting:
                    yield from _Held(waiting, least_cosine).inner()
                key, waiting, held = tuple(tags[:2, start]), [], None
            if tags[2, start] == 0:
                waiting.append(run)
                continue
            if waiting:
                held, waiting = _Held(waiting, least_cosine), []
                yield from held.inner()
            if held:
                yield from held.outer(run)
    if waiting:
        yield from _Held(waiting, least_cosine).inner()


class _Held:
    """The vectors of one part of a cell."""

    def __init__(self, runs: list[pa.RecordBatch], least_cosine: float) -> None:
        table = pa.Table.from_batches(runs).combine_chunks()
        self.nodes, self.copies = table["node"].to_numpy(), table["copies"].to_numpy()
        self.units = _matrix(table["vector"].combine_chunks())
        self.least = least_cosine

    def inner(self) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.nodes), _STREAMED_ROWS):
            stop = min(at + _STREAMED_ROWS, len(self.nodes))
            near = self.units[:stop] @ self.units[at:stop].T >= self.least
            near &= np.arange(stop)[:, None] < np.arange(at, stop)  # each pair once
            yield from self._found(near, self.nodes[at:stop], self.copies[at:stop])

    def outer(self, run: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nodes, copies, units = run["node"].to_numpy(), run["copies"].to_numpy(), _matrix(run["vector"])
        for at in range(0, len(nodes), _STREAMED_ROWS):
            part = slice(at, at + _STREAMED_ROWS)
            yield from self._found(self.units @ units[part].T >= self.least, nodes[part], copies[part])

    def _found(self, near: np.ndarray, nodes: np.ndarray, copies: np.ndarray) -> Iterator[pa.RecordBatch]:
        a, b = np.nonzero(near)
        if not len(a):
            return
        held, passing = self.nodes[:len(near)], nodes
        n_held = np.bincount(a, weights=copies[b], minlength=len(held)).astype(np.int64)
        n_passing = np.bincount(b, weights=self.copies[a], minlength=len(passing)).astype(np.int64)
        ids, at = np.unique(np.r_[held, passing], return_inverse=True)
        root = roots(at[a], at[len(held) + b], len(ids))
        src = np.r_[held[n_held > 0], passing[n_passing > 0]]
        linked = np.flatnonzero(root != np.arange(len(ids)))
        nothing = lambda n: pa.nulls(n, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(src), nothing(len(src)), pa.array(np.r_[n_held[n_held > 0], n_passing[n_passing > 0]])], ["src", "dst", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), nothing(len(linked))], ["src", "dst", "n"])


def vector_components(vectors: DataFrame, least_cosine: float = 0.9, id_col: str = "vec_id",
                      vec_col: str = "embedding", cell_rows: int = CELL_ROWS) -> DataFrame:
    """(``id_col``, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``least_cosine``.  ``n_links`` counts the other rows linked with a row,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the rows that carry it.  Vectors of different lengths are never linked, and
    those that are null, empty, zero or with null or non-finite components link
    with nothing.  Null ids are linked but never name a component that has
    another id; such rows are not kept.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vector"))
    sound = usable(rows, "vector")
    nodes = (sound.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    pairs = close_pairs(nodes, least_cosine, cell_rows).checkpoint()
    degrees = pairs.filter("dst is null").groupBy("src").agg(F.sum("n").alias("n"))
    groups = connected_components(nodes, pairs.filter("dst is not null"), label="group")
    named = nodes.join(groups, "node")
    names = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = (named.join(names, "group").join(degrees, F.col("node") == F.col("src"), "left")
             .select("vector", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(found, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
