"""Fingerprints, trie join and components against brute force, on invented texts."""

import random

import numpy as np
import pytest
import xxhash

from tablefuse.llm import simhash_dedup as sd


def slow_fingerprint(text):
    out, words, w = "", [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [w] if w else []
            w = ""
        else:
            w += c.lower() if c.isascii() else c
    runs = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)) if hashes else 0


def slow_components(rows):
    """Fingerprints, smallest ids reachable and numbers of the components of all rows, over all pairs."""
    prints = [slow_fingerprint(t) for _, t in rows]
    comp = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                old, new = comp[i], comp[j]
                comp = [new if c == old else c for c in comp]
    return prints, [min((rows[j][0] for j in range(len(rows)) if comp[j] == comp[i] and rows[j][0] is not None), default=None)
                    for i in range(len(rows))], comp


def invented_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(25)]
    rows = [(i, t) for i, t in enumerate(base)]
    for i in range(25, 90):
        t = rng.choice(base).split()
        t[rng.randrange(len(t))] = rng.choice(words)
        rows.append((i, " ".join(t)))
    return rows + [(90, None), (91, ""), (92, " \n\t"), (93, "One  two"), (94, "one\ttwo"), (95, "é É x y z"),
                   (3, base[3]), (3, base[4]), (None, base[0]), (None, "alone here now"), (96, base[0].upper())]


def test_components_match_all_pairs(spark):
    rows = invented_rows()
    prints, comps, _ = slow_components(rows)
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, simhash string")
    got = sorted(((r.doc_id, r.simhash % (1 << 64), r.component_id) for r in sd.simhash_components(df).collect()), key=str)
    assert got == sorted(((r[0], p, c) for r, p, c in zip(rows, prints, comps, strict=True)), key=str)


@pytest.mark.parametrize("limit", [4096, 8])
def test_links_lose_no_pair_when_subtries_are_cut(spark, limit):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(0, 1 << 62))
    near = {centre ^ sum(1 << int(b) for b in rng.choice(12, rng.integers(0, 7), replace=False)) for _ in range(300)}
    prints = sorted(near | {int(x) for x in rng.integers(0, 1 << 63, 200)})
    df = spark.createDataFrame([(p,) for p in prints], "simhash bigint")
    links = [(r.src, r.dst) for r in sd.fingerprint_links(df, 2, subtrie_rows=limit).collect()]
    at = {p: i for i, p in enumerate(prints)}
    pairs = [(i, j) for i, a in enumerate(prints) for j in range(i) if (a ^ prints[j]).bit_count() <= 2]
    whole = sd.roots(np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs]), len(prints))
    mine = sd.roots(np.array([at[a] for a, _ in links]), np.array([at[b] for _, b in links]), len(prints))
    assert (whole == mine).all()


def test_trie_finds_every_pair():
    rng = np.random.default_rng(2)
    prints = np.unique(rng.integers(0, 1 << 9, 150).astype(np.uint64) << np.uint64(40))
    a, b = sd.trie_links(prints, 0b11 << 62, 2)
    want = {frozenset((int(x), int(y))) for x in prints for y in prints if 0 < (int(x) ^ int(y)).bit_count() <= 2}
    got = [frozenset((int(x), int(y))) for x, y in zip(a, b, strict=True)]
    assert set(got) == want and len(got) == len(want)


def test_one_document_of_each_group_stays(spark):
    rows = invented_rows()
    _, names, comps = slow_components(rows)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, component_id string")
    kept = sd.drop_near_copies(df)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(name for name, _ in set(zip(names, comps, strict=True)) if name is not None)
    assert ids.count(None) == 2


def test_unrelated_documents_that_share_an_id_all_stay(spark):
    texts = ["one two three four five", "six seven eight nine ten", "six seven eight nine ten", "a b c d e f"]
    df = spark.createDataFrame([(5, texts[0]), (5, texts[1]), (5, texts[2]), (9, texts[0]), (9, texts[3])], "doc_id bigint, text string")
    assert sorted(map(tuple, sd.drop_near_copies(df).collect())) == sorted([(5, texts[0]), (5, texts[1]), (9, texts[3])])


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert sd.simhash_components(df).collect() == []
    assert sd.drop_near_copies(df).collect() == []
