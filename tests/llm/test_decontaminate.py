"""Benchmark passages against an all-windows search, on invented texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tablefuse.llm import decontaminate as dc


def words_of(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def slow(docs, items):
    """{(doc, item): best similarity} over all windows of each item's size."""
    out = {}
    for d, text in docs:
        w = words_of(text)
        for i, item in items:
            b = words_of(item)
            if len(b) >= 5 and not shingles(w).keys() & shingles(b).keys() or not w or not b:
                continue
            for at in range(max(1, len(w) - len(b) + 1)):
                a, c = shingles(w[at:at + len(b)]), shingles(b)
                s = (a & c).total() / (a | c).total()
                if s >= 0.8 and s > out.get((d, i), 0):
                    out[d, i] = s
    return out


def invented():
    rng = random.Random(4)
    vocab = [f"{a}{b}" for a in ("ba", "ko", "é") for b in "aeioubcdfg"]
    text = lambda n: " ".join(rng.choices(vocab, k=n))
    items = [(i, text(rng.randint(6, 60))) for i in range(40)] + [(40, None), (41, ""), (42, "two words"), (43, "a b c d e"), (44, "x y " * 20)]
    docs = [(i, text(rng.randint(1, 120))) for i in range(60)]
    for i in range(60, 130):
        item = rng.choice(items[:40])[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            item[rng.randrange(len(item))] = "changed"
        item = item[rng.choice([0, 0, 1, 3]):]
        docs.append((i, text(rng.randint(0, 80)) + "\n" + ", ".join(item).upper().replace("É", "é") + ". " + text(rng.randint(0, 80))))
    return docs + [(130, None), (131, ""), (132, "Two words!"), (133, "a b c d e f"), (134, "x y " * 40), (None, items[3][1]), (5, items[4][1]), (5, items[4][1])], items


@pytest.mark.parametrize("portion", [10_000, 20])
def test_passages_match_all_windows(spark, monkeypatch, portion):
    monkeypatch.setattr(dc, "PORTION_ITEMS", portion)  # 20: the items stay in Spark
    monkeypatch.setattr(dc, "GROUP_CHARS", 20_000)
    docs, items = invented()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in dc.passages(df, bench).collect()}
    want = slow(docs, items)
    assert len(want) > 40 and {k: round(v, 9) for k, v in got.items()} == {k: round(v, 9) for k, v in want.items()}
    held = {row for row, _ in slow([(row, t) for row, (_, t) in enumerate(docs)], items)}
    clean = dc.without_passages(df, bench)
    assert clean.columns == df.columns
    assert sorted(((r.doc_id, r.text or "") for r in clean.collect()), key=str) == sorted(((d, t or "") for row, (d, t) in enumerate(docs) if row not in held), key=str)


@pytest.mark.parametrize("portion", [10_000, 2])
def test_items_shorter_than_a_shingle_are_found_inside_longer_texts(spark, monkeypatch, portion):
    monkeypatch.setattr(dc, "PORTION_ITEMS", portion)
    items = [(1, "two words"), (2, "Two, words"), (3, "lone"), (4, "one two three four"), (5, "a longer item of seven words here")]
    docs = [(1, "here are two words inside a text, and two words again"), (2, "it ends with two"), (3, "words begin this one text"), (4, "two other words are apart here"),
            (5, "so one two three four it is"), (6, "one two three is not enough of it"), (7, "lone"), (8, "the last of these words is lone")]
    df, bench = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1), spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): (r.similarity, r.first_word, r.n_words) for r in dc.passages(df, bench).collect()}
    assert got == {(1, 1): (1.0, 2, 2), (1, 2): (1.0, 2, 2), (5, 4): (1.0, 1, 4), (7, 3): (1.0, 0, 1), (8, 3): (1.0, 6, 1)}
    assert {k: v[0] for k, v in got.items()} == slow(docs, items)
    assert sorted(r.doc_id for r in dc.without_passages(df, bench).collect()) == [2, 3, 4, 6]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id bigint, text string")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert dc.passages(docs, bench).collect() == [] and dc.without_passages(docs, bench).count() == 1
    assert dc.passages(docs.limit(0), bench).collect() == []


def test_blocks_lose_no_near_fingerprint_and_rule_out_most_others():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 2000, np.uint64) * np.uint64(2) + rng.integers(0, 2, 2000, np.uint64)
    near = prints.copy()
    for i, value in enumerate(near):
        for bit in rng.permutation(64)[:dc.RADIUS]:
            value ^= np.uint64(1) << np.uint64(bit)
        near[i] = value

    def candidates(a, b):
        return np.logical_or(*(np.bitwise_count(x ^ y) <= most for x, y, most in zip(dc._blocks(a), dc._blocks(b), dc.BLOCK_BITS)))

    assert (np.bitwise_count(prints ^ near) == dc.RADIUS).all() and candidates(prints, near).all()
    assert candidates(prints[:, None], prints[None]).mean() < 0.05
