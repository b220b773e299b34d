"""The mix against plain Python sums, on invented documents."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefuse.llm import mixing
from tablefuse.llm.words import count_words, split_words

ROWS = ([(i, " ".join(f"w{j}" for j in range(i % 50)), "abcd"[min(i % 7, 3)]) for i in range(400)]
        + [(400, None, "a"), (401, "x \t\r\ny", None), (402, " ", None), (None, "one two", "b"), (5, "w0 w1 w2 w3 w4", "d"), (5, "w0 w1 w2 w3 w4", "d")])
MIX = mixing.Mix(block_words=64, shard_blocks=8)


def docs(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, source string, size string")


def test_targets():
    assert mixing.targets([100, 100, 100], mixing.Mix()) == [200, 250 / 3, 500 / 3]
    assert sum(mixing.targets([5, 1000, 30, 0, 7], mixing.Mix())) == pytest.approx(1563)


def test_sources_meet_their_targets(spark):
    rows = mixing.draw(docs(spark), ["doc_id", "source"], MIX).collect()
    assert len(rows) == len(ROWS)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        words = sum(p.words for p in r.pieces)
        assert words <= 2 * r.size
        sizes[r.doc.source] += r.size
        taken[r.doc.source] += words
        target[r.doc.source] = r.target
    names = ["a", "b", "c", "d", None]
    assert [target[n] for n in names] == mixing.targets([sizes[n] for n in names], MIX)
    assert all(abs(taken[n] - target[n]) <= 1 for n in names)
    again = mixing.draw(docs(spark).repartition(3), ["doc_id", "source"], MIX).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_rows_hold_what_was_drawn(spark):
    out = mixing.mixed(docs(spark), MIX)
    assert out.columns == ["doc_id", "text", "source", "size", "mix_shard"]
    words = defaultdict(int)
    for r in out.collect():
        words[r.source] += len(r.text.split())
    drawn = mixing.draw(docs(spark), ["source"], MIX).select("doc.source", F.expr("aggregate(pieces, 0L, (a, x) -> a + x.words)").alias("n"))
    assert dict(words) == {r.source: r.n for r in drawn.groupBy("source").agg(F.sum("n").alias("n")).collect() if r.n}


def test_an_earlier_mix_can_be_mixed_again(spark):
    once = mixing.mixed(docs(spark), MIX)
    again = mixing.mixed(once, MIX)
    assert again.columns == once.columns and again.count() > 0


def test_splitting_tree_keeps_quotas():
    quotas = np.array([100, 7, 0, 45])
    source = np.repeat(np.arange(4), quotas)
    block = np.concatenate([np.arange(q) for q in quotas])
    shard = mixing.shard_of(source, block, quotas, 11, 3)
    sizes = np.bincount(shard, minlength=11)
    assert sizes.max() - sizes.min() <= 3 and sizes.sum() == 152
    assert (mixing.shard_of(source[::-1], block[::-1], quotas, 11, 3)[::-1] == shard).all()


def test_word_counts(spark):
    texts = [None, "", " ", "a", " a  b\n", "\x0b\x0ca\r\nb c", "a b   c\x1cd"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", count_words(F.col("t")).alias("n"), split_words(F.col("t")).alias("w")).orderBy("i").collect()
    want = [(t or "").encode().split() for t in texts]
    assert [r.n for r in rows] == [len(w) for w in want]
    assert [[x.encode() for x in r.w] for r in rows] == want


def test_empty_tables(spark):
    assert mixing.draw(docs(spark, []), ["doc_id"], MIX).collect() == []
    assert mixing.mixed(docs(spark, [(1, None, None), (2, "", "a")]), MIX).collect() == []
