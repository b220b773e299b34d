"""Held-out accuracy of the rules, and their Spark form against plain Python, on invented texts."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tablefuse.llm import quality_rules as qr


def invented(n, seed):
    """Good texts are varied prose; bad ones shout, repeat a word or are full of symbols."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ta", "ri", "mo", "ne", "su", "la", "ki"], k=rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 300))]
        kind = rng.choice(["good"] * 5 + ["loud", "same", "odd"])
        if kind == "loud":
            words = [w.upper() + "!!" for w in words]
        elif kind == "same":
            words = [rng.choice(words[:5]) for _ in words]
        elif kind == "odd":
            words = [w + rng.choice(["###", "$$$", " |"]) for w in words]
        rows.append((i, " ".join(words), int(kind == "good")))
    return rows


def test_held_out_accuracy(spark):
    rows = invented(900, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 600] + [(None, 1), (700, None)], "doc_id bigint, quality int")
    rules = qr.trained(docs, labels)
    assert 2 < len(rules.rules) < 80
    got = {r.doc_id: r.score for r in qr.scored(docs, rules).collect()}
    right = [(got[i] >= 0.5) == q for i, _, q in rows[600:]]
    assert np.mean(right) > 0.95


def test_compiled_rules_match_plain_python(spark):
    rules = qr.QualityRules(0.5, (((("words", True, 3.0), ("capitals", False, 0.2)), 1.5), ((("symbols", True, 0.1),), -2.0)))
    texts = ["a b c d", "A B C D", "a b", "a#b$ c d e", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    measured = {r.doc_id: r for r in df.select("doc_id", *(c.alias(n) for n, c in qr.statistics(F.col("text")).items())).collect()}
    for r in qr.scored(df, rules).collect():
        m = measured[r.doc_id]
        odds = 0.5 + 1.5 * (m.words > 3 and m.capitals <= 0.2) - 2 * (m.symbols > 0.1)
        assert math.isclose(r.score, 1 / (1 + math.exp(-odds)))
    assert measured[1].capitals == 4 / 7 and measured[3].symbols == 2 / 10 and measured[5] == (5, *measured[4][1:])


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, None), (None, ""), (1, "x " * 60_000)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r.score for r in qr.scored(df, qr.trained(df, none)).collect()] == [0.5] * 3
    one = qr.trained(df, spark.createDataFrame([(1, 1)], none.schema))
    assert all(r.score > 0.5 for r in qr.scored(df, one).collect()) and qr.scored(df.limit(0), one).collect() == []
