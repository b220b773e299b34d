"""The range join against all pairs in double precision, on made-up vectors."""

import numpy as np
import pytest

from tablefuse.llm.vector_dedup import vector_components


def slow(rows, least):
    """[(id, n_links, component)] over all pairs."""
    ok = [v is not None and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    units = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if o else None for (_, v), o in zip(rows, ok, strict=True)]
    near = [[a is not None and b is not None and i != j and len(a) == len(b) and a @ b >= least for j, b in enumerate(units)] for i, a in enumerate(units)]
    comp = list(range(len(rows)))
    for i, row in enumerate(near):
        for j in np.flatnonzero(row):
            comp = [comp[j] if c == comp[i] else c for c in comp]
    ids = [min((r[0] for r, c in zip(rows, comp, strict=True) if c == comp[i] and r[0] is not None), default=None) for i in range(len(rows))]
    return [(r[0], sum(n), c) for r, n, c in zip(rows, near, ids, strict=True)]


@pytest.mark.parametrize("cell_rows", [8192, 40, 7])
def test_links_and_components_match_all_pairs(spark, cell_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = [c + rng.normal(size=8) * s for c in centres for s in (0, 0, .1, .2, .3, .4, .5, .6)]
    vectors += list(centres[0] + rng.normal(size=(60, 8)) * .05) + list(rng.normal(size=(60, 8)))
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(500, None), (501, []), (502, [0.0] * 8), (503, [float("nan")] + [1.0] * 7), (504, [float("inf")] + [1.0] * 7),
             (505, [None] + [1.0] * 7), (506, [1.0, 2.0]), (3, rows[9][1]), (3, rows[3][1]), (None, rows[20][1]), (None, None),
             (507, [4 * x for x in rows[0][1]])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, node string")
    got = sorted(((r.vec_id, r.n_links, r.component_id) for r in vector_components(df, 0.9, cell_rows=cell_rows).collect()), key=str)
    assert got == sorted(slow(rows, 0.9), key=str)


@pytest.mark.parametrize("cell_rows", [8192, 7])
def test_vectors_of_every_length_are_linked(spark, cell_rows):
    rng = np.random.default_rng(5)
    vectors = [c + rng.normal(size=n) * s for n, k in ((8, 12), (5, 11), (3, 2), (1, 2)) for c in rng.normal(size=(k, n)) for s in (0, 0, .1, .2, .4)]
    rows = [(int(i), [float(np.float32(x)) for x in vectors[i]]) for i in rng.permutation(len(vectors))]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in vector_components(df, 0.9, cell_rows=cell_rows).collect())
    assert got == sorted(slow(rows, 0.9)) and all(n for i, n, _ in got if i % 5 < 2)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_components(df).collect() == []
