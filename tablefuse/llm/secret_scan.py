"""Finding credentials in texts: by patterns, and by formats learned from what the patterns find.

Patterns find assignments to names such as ``password``, cloud access keys and
long hexadecimal strings.  Their finds are labelled examples, from which a
probabilistic automaton is inferred for the format of each kind.  All other long
tokens of the texts are candidates: one that a format explains much better than
the automaton of ordinary tokens does is reported as kind ``format``, such as a
credential that stands alone.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefuse.llm.arrow_text import pieces
from tablefuse.llm.string_formats import Format

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LEAST_VALUE, LEAST_ACCESS = 6, 20

#: Examples that the format of each kind is learned from, at most.
EXAMPLES = 400
LEAST_EXAMPLES = 10
#: By how much a character must be likelier in a format than in ordinary tokens, on average, as a logarithm.
LEAST_GAIN = 0.7


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    value: int  # where the credential itself begins


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start, then by kind."""
    found = []
    if "=" in text or ":" in text:
        found += [Span(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [Span(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, spans: list[Span]) -> list[tuple[int, str]]:
    """Long tokens that lie in none of the spans."""
    found = [(m.start(), m[0]) for m in _TOKEN.finditer(text)]
    if not spans:
        return found
    out, k, reached = [], 0, 0
    for start, token in found:
        while k < len(spans) and spans[k].start < start + len(token):
            reached = max(reached, spans[k].end)
            k += 1
        if reached <= start:
            out.append((start, token))
    return out


class Formats:
    """Automata of credentials and of ordinary tokens; finds nothing more than the patterns if either is missing."""

    def __init__(self, examples: dict[int, list[str]], ordinary: list[str]) -> None:
        self.known = [Format(x) for x in examples.values() if len(x) >= LEAST_EXAMPLES]
        self.ordinary = Format(ordinary) if len(ordinary) >= LEAST_EXAMPLES else None
        self._scores: dict[str, bool] = {}

    def fits(self, token: str) -> bool:
        if not self.known or self.ordinary is None:
            return False
        if (known := self._scores.get(token)) is None:
            known = max(f.likelihood(token) for f in self.known) - self.ordinary.likelihood(token) >= LEAST_GAIN
            if len(self._scores) < 100_000:
                self._scores[token] = known
        return known

    def spans(self, text: str) -> list[Span]:
        found = pattern_spans(text)
        return sorted(found + [Span(at, 3, at + len(token), at) for at, token in candidates(text, found) if self.fits(token)])


def _decoded(text: bytes) -> str:
    """A text as Python has it; bytes that aren't UTF-8 become U+FFFD."""
    return text.decode(errors="replace")


def _order(example: tuple[int, str]) -> tuple[int, str]:
    """Puts examples in an order that has nothing to do with what they are."""
    return xxhash.xxh64_intdigest(example[1].encode()) >> 1, example[1]


def learned_formats(docs: DataFrame, text_col: str = "text", examples: int = EXAMPLES) -> Formats:
    """Formats of the credentials in ``docs``, from up to ``examples`` of each kind among all its texts.

    The examples are those with the smallest hashes, so each task passes on no more than these.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    most = [examples, examples, examples, 5 * examples]

    def first(found: set[tuple[int, str]]) -> set[tuple[int, str]]:
        kinds = [[x for x in found if x[0] == kind] for kind in range(len(most))]
        return {x for own, n in zip(kinds, most, strict=True) for x in (heapq.nsmallest(n, own, key=_order) if len(own) > n else own)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, str]] = set()
        for batch in batches:
            for _, some in pieces(batch, "text"):
                for text in map(_decoded, some):
                    spans = pattern_spans(text)
                    found |= {(s.kind, text[s.value:s.end]) for s in spans} | {(3, token) for _, token in candidates(text, spans)}
                if len(found) > 4 * sum(most):
                    found = first(found)
        rows = [(kind, *_order((kind, value))) for kind, value in first(found)]
        yield pa.RecordBatch.from_pylist([dict(zip(("kind", "hash", "value"), r, strict=True)) for r in rows],
                                         pa.schema([("kind", pa.int32()), ("hash", pa.int64()), ("value", pa.string())]))

    found = texts.mapInArrow(run, "kind int, hash bigint, value string").distinct().checkpoint()
    drawn = {kind: [r["value"] for r in found.filter(F.col("kind") == kind).orderBy("hash", "value").limit(n).collect()] for kind, n in enumerate(most)}
    return Formats({k: v for k, v in drawn.items() if k < 3}, drawn[3])


def found_secrets(docs: DataFrame, formats: Formats, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, spans) for every row of ``docs``.

    A span has its kind, start and end in code points, and where the credential
    itself begins; spans go by start, then by kind in the order of ``KINDS``.
    Null texts have none.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), *(T.StructField(c, T.IntegerType()) for c in ("start", "end", "value"))])
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int32())]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                found = [[(KINDS[s.kind], s.start, s.end, s.value) for s in formats.spans(_decoded(t))] for t in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([[dict(zip(("kind", "start", "end", "value"), s, strict=True)) for s in x] for x in found], span_type)],
                                                 ["id", "spans"])

    return rows.mapInArrow(run, T.StructType([rows.schema["id"], T.StructField("spans", T.ArrayType(span))])).withColumnRenamed("id", id_col)


def redacted_text(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with each credential replaced; the name in front of an assigned one stays."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: s.value):
        if s.value >= at:
            out += [text[at:s.value], mark]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def redacted(docs: DataFrame, formats: Formats, text_col: str = "text") -> DataFrame:
    """``docs`` with the credentials in its texts replaced, and invalid UTF-8 too; null texts stay null."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, text_col):
                column = part.column(place)
                new = [None if missing else redacted_text(t := _decoded(x), formats.spans(t)) for x, missing in zip(texts, column.is_null().to_pylist(), strict=True)]
                yield part.set_column(place, part.schema.field(place), pa.array(new, column.type))

    return docs.mapInArrow(run, docs.schema)
