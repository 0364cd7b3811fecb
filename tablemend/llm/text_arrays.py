"""Words, shingles and hashes of whole texts as numpy arrays, inside Spark tasks.

A word is a maximal run of bytes other than space and the controls 0x09 to 0x0D.
Texts come as the UTF-8 bytes of a string column; a NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches into runs of rows with about ``limit`` bytes of text.

    A row is never cut, so a longer text makes a run of its own.
    """
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            texts = [value or b"" for value in part.column(column).cast(pa.binary()).to_pylist()]
            start = size = 0
            for i, text in enumerate(texts):
                if i > start and size + len(text) > limit:
                    yield part.slice(start, i - start), texts[start:i]
                    start, size = i, 0
                size += len(text)
            yield part.slice(start), texts[start:]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def to_planes(values: np.ndarray) -> bytes:
    """An array's bytes, all first ones and so on, so that a shuffle compresses sorted or small
    numbers well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(packed: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if lower:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD6E8FEB86659FD93
    steps = [np.full(length, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    for s in steps:
        s[0] = 1
    return np.cumprod(steps[0]), np.cumprod(steps[1])


class SpanHasher:
    """64-bit hashes of any spans of a byte buffer, each in constant time."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        size = 1 << max(20, len(data).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_codes(lower)[data] * powers[:len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts]
                   + (ends - starts).astype(np.uint64))


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined bytes, each word's start and end in them, and each text's first word number.

    The last array has one more entry than there are texts: the number of words.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~WHITESPACE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    return data, starts, ends, first


def word_hashes(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts in order, and each text's first word number.

    Texts are hashed a few at a time, so that memory follows the words and not the bytes.
    """
    hashes, firsts, start, size = [], [np.zeros(1, np.int64)], 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size > SLICE_BYTES or i == len(texts):
            data, starts, ends, first = word_spans(texts[start:i])
            hashes.append(SpanHasher(data, lower).spans(starts, ends))
            firsts.append(first[1:] + firsts[-1][-1])
            start, size = i, 0
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.concatenate(firsts)


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; runs may cross texts, so cut them per text."""
    count = max(0, len(words) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = out * _ODD + words[k:k + count]
    return mix(out)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's sorted distinct word shingles as hashes.

    A text with fewer than ``width`` words has its whole word sequence as one shingle,
    and one without words an empty set.
    """
    words, first = word_hashes(texts)
    runs = combine(words, width)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            part = np.sort(runs[a:b - width + 1])
            keep = np.ones(len(part), bool)
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            out.append(part[keep])
        elif b > a:
            out.append(combine(words[a:b], int(b - a)) ^ np.uint64(b - a))
        else:
            out.append(words[:0])
    return out


def map_texts(docs: DataFrame, carried: list[str], function: Callable, schema: str,
              text: str = "text") -> DataFrame:
    """Add columns that ``function`` derives from runs of whole texts.

    ``function`` takes a list of texts as bytes and returns one sequence for each column of
    ``schema``. The result has the ``carried`` columns, but for those that ``schema`` names
    anew, and then the new ones.
    """
    new = StructType.fromDDL(schema)
    carried = [c for c in carried if c not in new.names]
    # Texts that are carried anyway go to the task once.
    own = [] if text in carried else [F.col(text).cast("binary").alias("_text")]
    docs = docs.select(*[F.col(f"`{c}`") for c in carried], *own)
    read, kept = "_text" if own else text, len(carried)
    out = StructType(list(docs.schema)[:kept] + list(new))
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, read):
            made = [pa.array(values, kind) for values, kind in zip(function(texts), types)]
            yield pa.record_batch([*rows.columns[:kept], *made], out.names)
    return docs.mapInArrow(run, out)
