"""The network's gradients, and held-out accuracy on invented texts with made-up insults."""

import random

import numpy as np
import pytest

from tablefuse.llm import gated_network as net
from tablefuse.llm import toxicity as tx


def invented(n, seed):
    """Toxic texts have a few words that begin with ``grax`` or ``vomp``, at any place; most such words are new to each text."""
    rng = random.Random(seed)
    parts = ["ta", "ri", "mo", "ne", "su", "la", "ki", "do", "vu", "pe"]
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    texts, labels = [], []
    for _ in range(n):
        words, toxic = [word() for _ in range(rng.randint(5, 400))], rng.random() < 0.3
        for _ in range(rng.randint(2, 5) if toxic else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(["grax", "vomp"]) + word())
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, np.array(labels)


@pytest.fixture(scope="module")
def model():
    texts, labels = invented(500, 1)
    return tx.fitted([t.encode() for t in texts], labels)


def test_gradients():
    rng = np.random.default_rng(0)
    p = net.new_parameters(2, 3)
    x, y, w = rng.normal(size=(5, 7, 2)), np.array([0, 1, 1, 0, 1]), rng.random(5)
    _, grads = net.gradients(p, x, y, w)
    for name, values in p.items():
        for at in np.ndindex(values.shape):
            kept = values[at]
            losses = []
            for step in (1e-5, -1e-5):
                values[at] = kept + step
                losses.append(net.gradients(p, x, y, w)[0])
            values[at] = kept
            assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6), name


def test_held_out_accuracy(spark, model):
    texts, labels = invented(300, 2)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    got = {r.doc_id: r.toxicity for r in tx.scored(df, model, ["doc_id"], score_col="toxicity").collect()}
    found = np.array([got[i] >= 0.7 for i in range(300)])
    assert found[labels == 1].mean() > 0.9 and found[labels == 0].mean() < 0.03
    assert tx.without_toxic(df, model).count() == (~found).sum()


def test_every_place_of_a_long_text_is_read(model):
    clean = ["tari"] * 5000
    score = model.scorer()
    assert score([" ".join(clean).encode()])[0] < 0.3
    for at in (0, 17, 2500, 4990):
        assert score([" ".join(clean[:at] + ["graxta", "mone", "vompri", "graxsu"] + clean[at:]).encode()])[0] > 0.7
    reader = tx._Reader(model.tables)
    windows, firsts = reader.windows([[b"%d" % i for i in range(n)] for n in (0, 1, 32, 33, 100)])
    assert firsts.tolist() == [0, 1, 2, 3, 5] and len(set(windows.ravel().tolist())) == 1 + 100


def test_repeating_a_word_adds_nothing(model):
    reader = tx._Reader(model.tables)
    windows, _ = reader.windows([[b"mone", b"tari", b"mone", b"mone"], [b"tari"] * 40])
    assert windows[0, :4].tolist() == [1, 2, 0, 0] and windows[1].tolist() == [2] + [0] * 31
    once, often = model.scorer()([b"mone tari riki", b"mone tari riki" + b" riki" * 20])
    assert abs(once - often) < 0.2


def test_odd_rows(spark, model):
    df = spark.createDataFrame([(1, None), (None, ""), (1, None), (2, "\x00!?")], "doc_id int, text string")
    rows = tx.scored(df, model, ["doc_id"]).collect()
    assert len(rows) == 4 and len({r.score for r in rows}) == 1 and 0 <= rows[0].score < 0.5
    assert tx.scored(df.limit(0), model, ["doc_id"]).collect() == [] and tx.without_toxic(df, None).count() == 4


def test_training_rows(spark):
    texts, labels = invented(60, 3)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "x"), (61, None)], "doc_id int, text string")
    marks = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels)] + [(None, 1), (61, 0), (2, None), (5, int(labels[5]))], "doc_id int, toxic int")
    assert tx.trained(docs, marks) is not None
    assert tx.trained(docs, marks.filter("toxic = 0")) is None
