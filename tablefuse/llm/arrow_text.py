"""Reading text columns from Arrow batches inside Spark tasks, in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task unpacks into Python objects at once.  A single longer text is a piece of its own.
PIECE_BYTES = 1 << 21


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text; null texts come as b""."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start), [x or b"" for x in texts.slice(start, stop - start).to_pylist()]
        start = stop


def gathered(batches: Iterable[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a partition as one table; None if there are none.  Only for partitions of bounded size."""
    kept = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(kept) if kept else None


#: Maps A-Z to a-z and every other ASCII character but digits and letters to a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII digits, ASCII letters (in lower case) and non-ASCII characters."""
    return text.translate(_PLAIN).split()


def word_numbers(texts: list[bytes], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The number of every plain word of all texts, one after another (0: not in the vocabulary), and each text's count."""
    words = [plain_words(t) for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    return np.fromiter(map(vocabulary.get, chain.from_iterable(words), repeat(0)), np.int64, int(counts.sum())), counts


def run_starts(counts: np.ndarray, size: int) -> np.ndarray:
    """Where each run of ``size`` words within one text begins, for texts that lie one after another."""
    runs = np.maximum(counts - size + 1, 0)
    return np.repeat(np.cumsum(counts) - counts - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
