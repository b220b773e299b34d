"""What the queries over the standard tables return, against plain Python on every row."""

import hashlib
import re
import zlib

import pytest
from test_simhash_dedup import slow_fingerprint

from tablefuse.llm import queries
from tablefuse.llm.secret_scan import KINDS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_fingerprints(spark, folder, texts):
    got = {r.doc_id: r.fingerprint for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert got == {i: f"{slow_fingerprint(t):016x}" for i, t in texts.items()}


@pytest.mark.parametrize("name", ["toxic_documents", "document_quality"])
def test_a_third_of_the_documents_is_held_out(spark, folder, texts, name):
    got = getattr(queries, name)(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r.score <= 1 for r in got)


def test_license_phrases(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = {r.doc_id: r for r in queries.document_licenses(spark, folder).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        at = [(n, label) for p, label in phrases.items() for n in range(len(words)) if words[n:n + len(p.split())] == p.split()]
        starts = [n for n, _ in at]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == (
            len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in at})))


def test_mixed_words_come_with_their_shards(spark, folder, texts):
    rows = queries.mixed_documents(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(t.encode().split()) for i, t in texts.items()}
    for r in rows:
        assert r.taken <= 2 * r["size"] and (r.taken > 0) == bool(r.shards)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), abs=10)
