"""Text quality from a generalised additive model with pairwise interactions.

Ten figures describe the shape of a text: its length, words, letters, symbols,
repetition and lines. The model keeps one lookup table per figure and a few
tables for pairs of figures. Boosting learns them in cycles: each step fits a
tree with two or three leaves to one figure and adds it to that figure's table.
Scoring a text takes ten binary searches and a sum of table entries.

Null texts read as empty texts; both get the score learned for zero words.
Texts are scored whole at any length, and repeated rows score alike. Without
labelled rows every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayline.llm.text_blocks import ALPHANUMERIC, TextBlock, carried, map_blocks, text_blocks

SAMPLE_ROWS = 20_000
FEATURES = ("words", "word_length", "upper_share", "symbol_share", "stop_share", "digit_share",
            "repeat_share", "distinct_share", "line_length", "repeated_line_share")
_COARSE = 8


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(characters, dtype=np.uint8)] = True
    return table


_UPPER = _flags(bytes(range(0x41, 0x5B)))
_LETTER = _flags(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_DIGIT = _flags(b"0123456789")
_STOP = _flags(b".,;:?'")
_SYMBOL = _flags(b"!\"#$%&()*+-/<=>@[\\]^_`{|}~")
_LINE_WORDS = ALPHANUMERIC.copy()
_LINE_WORDS[:] = True
_LINE_WORDS[0x0A] = False


def text_figures(block: TextBlock) -> np.ndarray:
    """One row per text, one column per name in ``FEATURES``."""
    offsets = block.offsets

    def total(flags: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(flags)
        return np.diff(np.searchsorted(at, offsets)).astype(float)

    def share(part, whole):
        return part / np.maximum(whole, 1)

    def distinct(words, hashes):
        keys = np.unique(words.rows().astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
        return np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=block.rows)

    words = block.words(ALPHANUMERIC)
    hashes, rows, count = words.hashes(), words.rows(), words.counts.astype(float)
    size = np.diff(offsets).astype(float)
    letters = total(_LETTER[block.raw])
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
    lines = block.words(_LINE_WORDS)
    return np.stack([
        np.log1p(count),
        share(np.bincount(rows, words.ends - words.starts, minlength=block.rows), count),
        share(total(_UPPER[block.raw]), letters),
        share(total(_SYMBOL[block.raw]), size),
        share(total(_STOP[block.raw]), size),
        share(total(_DIGIT[block.raw]), size),
        share(np.bincount(rows[same], minlength=block.rows), count),
        share(distinct(words, hashes), count),
        np.log1p(share(size, lines.counts)),
        1 - share(distinct(lines, lines.hashes()), lines.counts) * (lines.counts > 0) - (lines.counts == 0),
    ], axis=1)


@dataclass
class QualityModel:
    """Bin edges and a table per figure; ``pairs`` maps two figures to a table
    over their coarse bins."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    bias: float = 0.0

    def predict(self, figures: np.ndarray) -> np.ndarray:
        total = np.full(len(figures), self.bias)
        for f, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, figures[:, f], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], figures[:, a], side="right"),
                           np.searchsorted(self.coarse[b], figures[:, b], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3, ridge: float = 1.0):
    """Values per bin of the best tree with up to ``leaves`` leaves."""
    cuts, value = [0, len(gradient)], np.zeros(len(gradient))
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a < 2:
                continue
            g, h = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
            gain = (g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge)
                    - g[-1] ** 2 / (h[-1] + ridge))
            k = int(gain.argmax())
            best = max(best, (float(gain[k]), a + k + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    for a, b in zip(cuts, cuts[1:]):
        value[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + ridge)
    return value


def _quadrants(gradient: np.ndarray, weight: np.ndarray, ridge: float = 1.0):
    """Best split of a two-way table into four quadrants: gain and values."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    i, j = slice(1, -1), slice(1, -1)
    parts = []
    for x in (g, h):
        corner, top, left, whole = x[i, j], x[i, -1:], x[-1:, j], x[-1, -1]
        parts.append((corner, top - corner, left - corner, whole - top - left + corner))
    gain = sum(a * a / (b + ridge) for a, b in zip(*parts))
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    value = np.zeros_like(gradient)
    cells = ((slice(None, a + 1), slice(None, b + 1)), (slice(None, a + 1), slice(b + 1, None)),
             (slice(a + 1, None), slice(None, b + 1)), (slice(a + 1, None), slice(b + 1, None)))
    for cell, x, y in zip(cells, *parts):
        value[cell] = x[a, b] / (y[a, b] + ridge)
    return float(gain.max()), value


def fit_quality_model(labelled: DataFrame, cycles: int = 120, rate: float = 0.15, bins: int = 48,
                      interactions: int = 5) -> QualityModel:
    """Learn from a bounded sample ``labelled(doc_id, text, label)``.

    The driver receives ten numbers per sampled row.
    """
    def figures(block: TextBlock) -> dict:
        values = text_figures(block)
        return {"figures": pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES))
                .cast(pa.list_(pa.float64()))}

    table = map_blocks(labelled.select("doc_id", "label", "text"), "text", figures,
                       "doc_id bigint, label int, figures array<double>").toArrow().sort_by("doc_id")
    y = table["label"].to_numpy().astype(float)
    x = (table["figures"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
         if len(y) else np.zeros((0, len(FEATURES))))

    def cut(values, n):
        return np.unique(np.quantile(values, np.arange(1, n) / n)) if len(values) else np.zeros(0)

    edges = [cut(column, bins) for column in x.T]
    coarse = [cut(column, _COARSE) for column in x.T]
    model = QualityModel(edges, [np.zeros(len(e) + 1) for e in edges], coarse)
    if not len(y):
        return model
    model.bias = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    total = np.full(len(y), model.bias)

    def residual():
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return y - p, p * (1 - p)

    at = [np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T)]
    for _ in range(cycles):
        for f, table in enumerate(model.tables):
            g, h = residual()
            step = rate * _shallow_tree(np.bincount(at[f], g, len(table)), np.bincount(at[f], h, len(table)))
            table += step
            total += step[at[f]]

    rough = [np.searchsorted(e, column, side="right") for e, column in zip(coarse, x.T)]

    def crossed(a, b, values):
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        return np.bincount(rough[a] * shape[1] + rough[b], values, shape[0] * shape[1]).reshape(shape)

    g, h = residual()
    usable = [pair for pair in combinations(range(len(FEATURES)), 2) if all(len(coarse[f]) for f in pair)]
    gains = {pair: _quadrants(crossed(*pair, g), crossed(*pair, h))[0] for pair in usable}
    for pair in sorted(gains, key=gains.get, reverse=True)[:interactions]:
        model.pairs[pair] = np.zeros((len(coarse[pair[0]]) + 1, len(coarse[pair[1]]) + 1))
    for _ in range(cycles // 4):
        for (a, b), table in model.pairs.items():
            g, h = residual()
            step = rate * _quadrants(crossed(a, b, g), crossed(a, b, h))[1]
            table += step
            total += step[rough[a], rough[b]]
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``score`` for every row of ``docs(doc_id, text, ...)``; the text is dropped."""
    kept, fields = carried(docs, "score")
    return map_blocks(docs.select(*kept, "text"), "text", lambda block: {"score": model.predict(text_figures(block))},
                      fields + "score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    def judge(batches):
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                yield batch.slice(first, block.rows).filter(pa.array(model.predict(text_figures(block)) >= least))

    return docs.mapInArrow(judge, docs.schema)
