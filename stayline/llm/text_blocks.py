"""Vectorised access to the texts of Arrow batches.

A task receives its documents as Arrow batches. ``text_blocks`` cuts a batch
into blocks of a few megabytes that expose the UTF-8 bytes of many texts as one
NumPy array, so splitting into words, hashing and counting run over whole
blocks instead of one text at a time. Null texts read as empty, and a text
longer than a block forms a block of its own: texts are never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 2 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def byte_class(separators: bytes) -> np.ndarray:
    """A table of 256 flags: true for bytes that belong to a word."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: Letters, digits and every non-ASCII character form words.
ALPHANUMERIC = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                                 *range(0x7B, 0x80)]))
#: Everything but white space forms words.
NOT_SPACE = byte_class(b" \t\n\v\f\r")

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash factor and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            grown = []
            for factor in (_FACTOR, _INVERSE):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                grown.append(np.multiply.accumulate(steps))
            self.up, self.down = grown
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class TextBlock:
    """The lower-cased (A-Z only) UTF-8 bytes of consecutive texts."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        self.raw = raw
        self.offsets = offsets
        self.rows = len(offsets) - 1
        self.data = _LOWER[raw]

    def words(self, word_bytes: np.ndarray) -> "Words":
        inside = word_bytes[self.data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        first = self.offsets[:-1]
        before[first[first < len(before)]] = False  # texts never share a word
        starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1:] = False
        after[:-1] = inside[1:]
        last = self.offsets[1:] - 1
        after[last[last >= 0]] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return Words(self, starts, ends)


class Words:
    """Where the words of a block start and end, and the text each belongs to.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray):
        self.block, self.starts, self.ends = block, starts, ends
        self.bounds = np.searchsorted(starts, block.offsets)
        self.counts = np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.block.rows), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        data = self.block.data
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        up, down = _POWERS.upto(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def shingle_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and the text of each.

    A text with fewer words than that gives one shingle of all its words; one
    without words gives none.
    """
    n, bounds = len(hashes), words.bounds
    rows = words.rows()
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        # shingles that would pass the end of a short text use what is there
        total[:n - k] = total[:n - k] * _FACTOR + hashes[k:] if k else hashes.copy()
    left = bounds[1:][rows] - np.arange(n)
    whole = left >= size
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    out, of = mix(total[whole]), rows[whole]
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for j, r in enumerate(short):
            value = np.uint64(0)
            with np.errstate(over="ignore"):
                for h in hashes[bounds[r]:bounds[r + 1]]:
                    value = value * _FACTOR + h
            extra[j] = value
        out, of = np.concatenate([out, mix(extra)]), np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        out, of = out[order], of[order]
    return out, of


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Yield the first row and the block of consecutive texts, at most
    ``limit`` bytes each unless a single text is longer."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        stop = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        stop = min(n, max(stop, first + 1))
        cut = offsets[first:stop + 1]
        yield first, TextBlock(data[cut[0]:cut[-1]], cut - cut[0])
        first = stop


def carried(docs: DataFrame, *added: str) -> tuple[list[str], str]:
    """Names of the columns that pass through an operator, and their schema.

    That is all but the text and the columns the operator adds: an input column
    of the same name, in any case, is replaced.
    """
    fields = [f for f in docs.schema.fields if f.name.lower() not in {"text", *added}]
    return [f"`{f.name}`" for f in fields], "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)


def map_blocks(df: DataFrame, text: str, function: Callable[[TextBlock], dict], schema: str,
               limit: int = BLOCK_BYTES) -> DataFrame:
    """Add columns computed from whole blocks of texts.

    ``function`` returns one array per added column with a value per text. The
    other columns of ``df`` pass through; the text itself does not. ``schema``
    lists all output columns.
    """
    def run(batches):
        for batch in batches:
            texts = batch.column(text)
            kept = {name: batch.column(name) for name in batch.schema.names if name != text}
            for first, block in text_blocks(texts, limit):
                columns = {name: column.slice(first, block.rows) for name, column in kept.items()}
                columns |= {name: value if isinstance(value, pa.Array) else pa.array(value)
                            for name, value in function(block).items()}
                yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)
