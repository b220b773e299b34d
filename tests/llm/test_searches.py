"""Each exact search against plain Python over all pairs, on made-up rows."""

from collections import Counter
from math import floor, isfinite, log

import numpy as np
import pytest

from tablefuse.llm import ball_tree, vector_blocks
from tablefuse.llm.arrow_text import plain_words
from tablefuse.llm.ball_tree import ranked_documents
from tablefuse.llm.best_lists import BestLists
from tablefuse.llm.hard_negatives import hard_negatives
from tablefuse.llm.max_score import top_vectors

VECTORS = "vec_id bigint, embedding array<double>, label int, query_id string"


def test_best_lists_keep_the_first_of_each_group():
    best = BestLists(3, 2)
    best.offer(np.array([0, 0, 0, 2]), np.array([5, 7, 7, -1]), np.array([1, 9, 3, 4]))
    best.offer(np.array([0, 2]), np.array([7, -1]), np.array([5, 2]))
    assert list(zip(*(x.tolist() for x in best.filled()), strict=True)) == [(0, 3, 7), (0, 5, 7), (2, 2, -1), (2, 4, -1)]


def made_up_vectors(seed, n=400, dims=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, dims)) * .2
    rows = [(i, (centres[i % 8] + rng.normal(size=dims) * .1).tolist(), int(rng.integers(4)), "x") for i in range(n)]
    rows += [(n + i, rows[40][1], 1 + i % 2, "x") for i in range(60)]  # copies of one vector
    odd = [None, [], [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] * dims, [1.0, 2.0], [1.5, 2.0], [0.0] * dims]
    rows += [(1000 + 20 * i, v, 1, None) for i, v in enumerate(odd)]
    return rows + [(None, [0.1] * dims, 1, "x"), (2000, [0.3] * dims, None, "x"), rows[3]]


def whole(vector, scale):
    return vector and all(x is not None and isfinite(x) for x in vector) and [floor(scale * x) for x in vector]


def first(query, rows, scale):
    """(score, id) of all rows of the query's length, best first."""
    mine = whole(query, scale)
    found = [(sum(a * b for a, b in zip(mine, other, strict=True)), r[0]) for r in rows
             if r[0] is not None and (other := whole(r[1], scale)) and len(other) == len(mine)]
    return sorted(found, key=lambda x: (-x[0], x[1]))


@pytest.mark.parametrize("block", [32_768, 5])
def test_top_vectors_match_all_pairs(spark, block):
    rows = made_up_vectors(1)
    df = spark.createDataFrame(rows, VECTORS)
    got = [tuple(r) for r in top_vectors(df.filter("vec_id % 20 = 0"), df, k=7, block_queries=block).collect()]
    expected = [(q[0], rank, i, s) for q in rows if q[0] is not None and q[0] % 20 == 0 and whole(q[1], 64)
                for rank, (s, i) in enumerate([x for x in first(q[1], rows, 64) if x[1] != q[0]][:7], 1)]
    assert sorted(got) == sorted(expected) and len(expected) > 100


def test_scores_of_very_large_components_are_exact(spark):
    big = float(2**29 + 1)
    df = spark.createDataFrame([(0, [big, 1.0]), (1, [big, 2.0]), (2, [big, 1.0]), (3, [1e300, 1.0])], "vec_id bigint, embedding array<double>")
    got = [tuple(r) for r in top_vectors(df.filter("vec_id = 0"), df, k=3, scale=1).collect()]
    assert got == [(0, 1, 3, 2**63 - 2), (0, 2, 1, (2**29 + 1)**2 + 2), (0, 3, 2, (2**29 + 1)**2 + 1)]


@pytest.mark.parametrize("block", [32_768, 3])
def test_hard_negatives_match_all_pairs(spark, block):
    rows = made_up_vectors(2)
    df = spark.createDataFrame(rows, VECTORS)
    got = [tuple(r) for r in hard_negatives(df.filter("vec_id % 10 = 0"), df, n_positives=3, k=4, block_queries=block).collect()]
    labelled = [r for r in rows if r[2] is not None]
    expected = []
    for anchor in labelled:
        if anchor[0] is None or anchor[0] % 10 or not whole(anchor[1], 256):
            continue
        alike = first(anchor[1], [r for r in labelled if r[2] == anchor[2] and r[0] != anchor[0]], 256)[:3]
        others = first(anchor[1], [r for r in labelled if r[2] != anchor[2]], 256)
        for score, positive in alike:
            fitting = [(s, i) for s, i in others if 30 * score <= 100 * s <= 90 * score][:4]
            expected += [(anchor[0], positive, rank, i, score, s) for rank, (s, i) in enumerate(fitting, 1)]
    assert sorted(got) == sorted(expected) and len(expected) > 50


def slow_ranking(docs, items, k):
    counts = [(i, Counter(plain_words((t or "").encode()))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in dict.fromkeys(items):
        wanted = set(plain_words((text or "").encode()))
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            if i is not None and (s := sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted & set(c))) > 0:
                scores.append((-s, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize(("tree", "portion"), [(16_384, 20_000_000), (60, 200)])
def test_ranked_documents_match_all_pairs(spark, monkeypatch, tree, portion):
    monkeypatch.setattr(ball_tree, "TREE_DOCS", tree)
    monkeypatch.setattr(ball_tree, "PORTION_CHARS", portion)
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(120)] + ["Ünï", "X9"]
    chance = 1 / np.arange(1, len(words) + 1)

    def text(n):
        return " ".join(rng.choice(words, n, p=chance / chance.sum()))

    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(600)]
    docs += [(700 + i, docs[5][1]) for i in range(40)] + [(900, None), (901, ""), (902, "?! -"), (903, "W1;w1 w2,W3" * 900), (None, "w50 w51"), docs[9]]
    items = [(i, text(12)) for i in range(25)] + [(30, docs[5][1]), (31, None), (32, ""), (33, "nowhere"), (None, "w7 w7 w80"), (30, docs[5][1]), (30, "w90 X9")]
    got = ranked_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, item string"),
                           spark.createDataFrame([(*x, 1) for x in items], "item_id bigint, text string, rank int"), k=8)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(slow_ranking(docs, items, 8), key=str)


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], VECTORS)
    assert top_vectors(vectors, vectors).collect() == []
    assert hard_negatives(vectors, vectors).collect() == []
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_documents(docs, items).collect() == []
    assert ranked_documents(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).collect() == []


def test_a_vector_meets_every_block(spark):
    df = spark.createDataFrame([(i, [float(i)]) for i in range(50)], "id bigint, vector array<double>")

    def pairs(block, shard):
        for part in shard:
            a, b = np.meshgrid(block["id"].to_numpy(), part["id"].to_numpy())
            yield vector_blocks.pa.RecordBatch.from_arrays([a.ravel(), b.ravel()], ["a", "b"])

    met = vector_blocks.against_all(df, df, pairs, "a bigint, b bigint", block_queries=7)
    assert sorted(map(tuple, met.collect())) == [(a, b) for a in range(50) for b in range(50)]
