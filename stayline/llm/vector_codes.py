"""Compress vectors to short codes with one codebook per part of a vector.

Components become whole numbers, ``floor(scale * x)``, and a vector is cut into equal
parts. Each part position has a codebook, and a part's code is the index of its nearest
entry. The codebooks are fitted by rounds of assigning the parts and averaging
them (Lloyd's method). Most entries settle early, so a part whose entry stayed
where it was compares only the entries that moved with its stored distance;
all other parts compare every entry. Distances are exact whole numbers and the lower
index wins ties, so both ways choose the same entry.

Vectors that are null or hold a null, NaN or infinite component are dropped. Rows
with a null id are coded, but open a codebook only when others run out. Repeated rows are coded
each, and count as often as they occur. An empty table gives no row. Vectors of
different lengths, of a length that the parts do not divide, or with components so large that
a distance would exceed 64 bits fail with a message.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayline.llm.storage import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
_ADDED = ("values", "code", "distances")


@dataclass
class Codebooks:
    """``entries[part, index]`` is an entry; ``moved`` marks those the last round changed."""

    entries: np.ndarray
    moved: np.ndarray


def _nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the lowest of equally near ones, and its squared distance."""
    apart = np.zeros((len(values), len(entries)), dtype=np.int64)
    for k in range(values.shape[1]):
        step = values[:, k, None] - entries[None, :, k]
        apart += step * step
    index = apart.argmin(axis=1)
    return index, apart[np.arange(len(values)), index]


def assign(values: np.ndarray, books: Codebooks, codes: np.ndarray | None = None,
           distances: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Code and squared distance of ``values[row, part, component]``.

    ``codes`` and ``distances`` are those of the round before, if there was one.
    """
    rows, parts = values.shape[:2]
    new_codes, new_distances = np.zeros((rows, parts), dtype=np.int64), np.zeros((rows, parts), dtype=np.int64)
    for part in range(parts):
        entries, moved = books.entries[part], np.flatnonzero(books.moved[part])
        settled = np.zeros(rows, dtype=bool) if codes is None else ~books.moved[part][codes[:, part]]
        rest = np.flatnonzero(~settled)
        if len(rest):
            new_codes[rest, part], new_distances[rest, part] = _nearest(values[rest, part], entries)
        settled = np.flatnonzero(settled)
        if not len(settled):
            continue
        code, distance = codes[settled, part], distances[settled, part]
        if len(moved):
            other, apart = _nearest(values[settled, part], entries[moved])
            other = moved[other]
            nearer = (apart < distance) | (apart == distance) & (other < code)
            code, distance = np.where(nearer, other, code), np.where(nearer, apart, distance)
        new_codes[settled, part], new_distances[settled, part] = code, distance
    return new_codes, new_distances


def _one_length(lengths: set[int]) -> int:
    if len(lengths) > 1:
        raise ValueError(f"vectors of {' and '.join(map(str, sorted(lengths)))} components in one table")
    return lengths.pop()


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    _one_length({width, *pc.unique(column.value_lengths()).to_pylist()})
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _checked(values: np.ndarray) -> np.ndarray:
    """``values``, whose squared distances must fit 64 bits."""
    if len(values) and np.abs(values).max() > math.isqrt((1 << 63) // max(1, values.shape[1])) // 2:
        raise ValueError("a component is too large for exact distances in 64 bits")
    return values


def _lists(values: np.ndarray) -> pa.Array:
    size = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * size, pa.int32()), pa.array(values.ravel()))


def _assigned(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with the codes and distances of their parts, as lists."""
    parts, _, size = books.entries.shape

    def run(batches):
        for batch in batches:
            values = _checked(_matrix(batch.column("values"), parts * size)).reshape(-1, parts, size)
            before = [_matrix(batch.column(c), parts) if c in batch.schema.names else None for c in _ADDED[1:]]
            codes, distances = assign(values, books, *before)
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {"code": _lists(codes), "distances": _lists(distances)})

    lists = [T.StructField(c, T.ArrayType(T.LongType())) for c in _ADDED[1:]]
    kept = [f for f in rows.schema.fields if f.name not in _ADDED[1:]]
    return rows.select(*[f"`{f.name}`" for f in kept], *[c for c in _ADDED[1:] if c in rows.columns]).mapInArrow(
        run, T.StructType([*kept, *lists]))


def _averaged(coded: DataFrame, books: Codebooks) -> Codebooks:
    """Move each entry to the floored mean of its parts; unused entries stay.

    Tasks send one sum per entry and batch, and the driver gets one per entry.
    """
    parts, count, size = books.entries.shape

    def sums(batches):
        for batch in batches:
            values = _matrix(batch.column("values"), parts * size).reshape(-1, size)
            slot = (_matrix(batch.column("code"), parts) + np.arange(parts) * count).ravel()
            total = np.zeros((parts * count, size), dtype=np.int64)
            np.add.at(total, slot, values)
            used = np.bincount(slot, minlength=parts * count)
            some = np.flatnonzero(used)
            yield pa.RecordBatch.from_pydict({"slot": pa.array(some), "used": pa.array(used[some]), "total": _lists(total[some])})

    found = (coded.select("values", "code").mapInArrow(sums, "slot bigint, used bigint, total array<bigint>")
             .groupBy("slot").agg(F.sum("used"), *[F.sum(F.col("total")[k]) for k in range(size)]).collect())
    entries = books.entries.reshape(parts * count, size).copy()
    for slot, used, *total in found:
        entries[slot] = np.array(total, dtype=np.int64) // used
    entries = entries.reshape(books.entries.shape)
    return Codebooks(entries, (entries != books.entries).any(axis=2))


def compress_vectors(vectors: DataFrame, id_column: str, vector_column: str, parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, Codebooks]:
    """Replace the vector by ``code``, one index per part, and ``error``, its
    squared distance from the coded vector; also returns the codebooks.

    The codebooks start from the ``entries`` rows with the smallest ids. All other
    columns pass through, but for those named like an added one.
    """
    kept = [c for c in vectors.columns if c.lower() not in {vector_column.lower(), "error", *_ADDED}]
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = vectors.where(F.col(vector_column).isNotNull() & finite).select(*[f"`{c}`" for c in kept], whole.alias("values"))
    first = rows.orderBy(F.col(id_column).asc_nulls_last(), "values").limit(entries).select("values").collect()
    if not first:
        empty = Codebooks(np.zeros((parts, 0, 0), dtype=np.int64), np.zeros((parts, 0), dtype=bool))
        return rows.select(*[f"`{c}`" for c in kept], F.array().cast("array<bigint>").alias("code"),
                           F.lit(0).cast("bigint").alias("error")), empty
    width = _one_length({len(row["values"]) for row in first})
    if width % parts:
        raise ValueError(f"{parts} equal parts do not fit {width} components")
    opened = np.array([row["values"] for row in first], dtype=np.int64).reshape(len(first), parts, width // parts)
    books = Codebooks(np.ascontiguousarray(opened.transpose(1, 0, 2)), np.ones((parts, len(first)), dtype=bool))
    for number in range(rounds):
        rows = stored(_assigned(rows, books), f"codes-{number}")
        books = _averaged(rows, books)
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, x: total + x)
    return _assigned(rows, books).select(*[f"`{c}`" for c in kept], "code", error.alias("error")), books


def with_error_by(coded: DataFrame, group: str) -> DataFrame:
    """Add ``group_error``, the error summed over the rows with an equal ``group``.

    Nulls form a group. Groups with a thousandth of all rows or more, of which there
    are a thousand at most, are sent to their rows; the others are joined.
    """
    rows = stored(coded, "coded")
    same = F.col(group).eqNullSafe(F.col("_group"))
    sums = stored(rows.groupBy(F.col(group).alias("_group")).agg(
        F.sum("error").alias("group_error"), F.count("*").alias("_rows")), "errors")
    common = F.col("_rows") * 1_000 >= rows.count()
    large, small = F.broadcast(sums.where(common)), sums.where(~common)
    return (rows.join(large, same).unionByName(rows.join(large, same, "left_anti").join(small, same))
            .drop("_group", "_rows"))
