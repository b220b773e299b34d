"""License scans against plain Python searches, on invented texts."""

import random
import re

import pytest

from tablefuse.llm import licenses
from tablefuse.llm.licenses import NOTICES, PHRASES, License, scanned

WORD = r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def slow(text, phrases):
    """Number of words and [(start, label)] of all phrases, by trying every word."""
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    split = [(p.label, re.findall(WORD, p.text.lower())) for p in phrases]
    return len(words), sorted((i, label) for i in range(len(words)) for label, p in split if words[i:i + len(p)] == p)


def test_exact_phrases_match_a_search(spark):
    rng = random.Random(6)
    parts = ["under the", "MIT", "license", "apache", "License, Version", "2", "cc", "by-nc", "CC BY", "nc", "word", "É", "under the MIT license", "\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)] + [None, "", "cc by", "cc-by-nc cc by nc", "cc by nc " * 3000]
    df = spark.createDataFrame([(i % 200, t, "x") for i, t in enumerate(texts)] + [(None, "CC BY NC", "x")], "doc_id bigint, text string, row string")
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_words, sorted((s.first_word, s.label) for s in r.spans if s.exact), r.exact_labels)
                 for r in scanned(df, PHRASES).collect())
    want = [(i % 200, *slow(t, PHRASES)) for i, t in enumerate(texts)] + [(-1, *slow("CC BY NC", PHRASES))]
    assert got == sorted((i, n, found, ",".join(sorted({x for _, x in found}))) for i, n, found in want)


@pytest.mark.parametrize("copied", [licenses.COPIED_RUNS, 0])
def test_changed_notices_are_found(spark, monkeypatch, copied):
    monkeypatch.setattr(licenses, "COPIED_RUNS", copied)
    notice = NOTICES[0].text.split()
    changed = notice[:20] + ["really"] + notice[20:50] + notice[51:]
    rows = [(1, "intro " * 30 + " ".join(changed) + " end"), (2, " ".join(notice[:25])), (3, " ".join(reversed(notice))), (4, "Licensed under the GNU General Public License, version 3.")]
    got = {r.doc_id: r for r in scanned(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[i].labels for i in (1, 2, 3, 4)] == ["mit", "", "", "gpl-3"]
    assert got[1].spans[0].first_word == 30 and 0.8 <= got[1].score < 1 and 0 < got[2].score < 0.8 and got[3].score < 0.1 and got[4].score == 1


def test_empty_table(spark):
    assert scanned(spark.createDataFrame([], "doc_id bigint, text string"), (License("x", "a b c"),)).collect() == []
