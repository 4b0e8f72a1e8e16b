"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and word beginnings, hashed to 32 bits; the
beginnings cover inflected and compound forms. The machine adds a weight per
term and, for every pair of terms, the inner product of their factors. Pairs
such as an insult next to the mention of a group thus raise a score that neither
word would raise by itself. The linear weights follow the regularised leader
with an elastic net, which leaves most terms at zero. Only terms with a weight
receive factors.

Null texts and texts without known terms get the score of the bias alone.
Repeated words count once, repeated rows score alike, and without labelled rows
every score is 0.5 of an untrained machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayline.llm.text_blocks import ALPHANUMERIC, TextBlock, Words, carried, map_blocks

SAMPLE_ROWS = 12_000
FACTORS = 6
_FILTER_BITS = 20
_BEGINNINGS = (4, 6)


@dataclass
class ToxicityModel:
    """Sorted 32-bit ``terms`` with a weight and a row of factors each."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word, and of its first bytes where it is longer."""
    words = block.words(ALPHANUMERIC)
    rows, found = [words.rows()], [words.hashes()]
    for size in _BEGINNINGS:
        longer = words.ends - words.starts > size
        cut = Words(block, words.starts[longer], words.starts[longer] + size)
        rows.append(rows[0][longer])
        found.append(cut.hashes() ^ np.uint64(size << 32))
    return np.concatenate(rows), np.concatenate(found) >> np.uint64(32)


def fit_toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample ``labelled(doc_id, text, label)``.

    The driver receives the sampled rows' distinct terms.
    """
    def terms(block: TextBlock) -> dict:
        rows, found = _terms(block)
        keys = np.unique(rows.astype(np.uint64) << np.uint64(32) | found)
        ends = np.searchsorted(keys >> np.uint64(32), np.arange(block.rows + 1)).astype(np.int32)
        return {"terms": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.astype(np.uint32).astype(np.int64)))}

    table = map_blocks(labelled.select("doc_id", "label", "text"), "text", terms,
                       "doc_id bigint, label int, terms array<bigint>").toArrow().sort_by("doc_id")
    y = table["label"].to_numpy().astype(float)
    lists = table["terms"].combine_chunks()
    ends = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(int)
    flat = lists.flatten().to_numpy() if len(lists) else np.zeros(0, np.int64)
    return learn(flat, ends, y)


def learn(flat: np.ndarray, ends: np.ndarray, y: np.ndarray, epochs: int = 6, min_documents: int = 4,
          alpha: float = 0.6, l1: float = 3.0, l2: float = 1e-3, seed: int = 11) -> ToxicityModel:
    """Fit the machine to texts ``i`` with terms ``flat[ends[i]:ends[i + 1]]``.

    Terms found in fewer than ``min_documents`` texts carry no weight.
    """
    vocabulary, position, frequency = np.unique(flat, return_inverse=True, return_counts=True)
    frequent = frequency >= min_documents

    random = np.random.default_rng(seed)
    size = len(vocabulary)
    z, n = np.zeros(size), np.zeros(size)
    v, v_seen = random.normal(0, 0.05, (size, FACTORS)), np.full((size, FACTORS), 1e-2)
    bias = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))) if len(y) else 0.0

    def weights(at):
        scale = (1.0 + np.sqrt(n[at])) / alpha + l2
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / scale)

    examples = [p[frequent[p]] for p in (position[a:b] for a, b in zip(ends, ends[1:]))]
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            active = at[w != 0]
            total = v[active].sum(axis=0)
            pairs = 0.5 * float((total * total - (v[active] ** 2).sum(axis=0)).sum())
            g = 1 / (1 + np.exp(-np.clip(bias + w.sum() + pairs, -30, 30))) - y[i]
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
            if len(active) > 1:
                slope = g * (total - v[active]) + l2 * v[active]
                v_seen[active] += slope * slope
                v[active] -= 0.05 * slope / np.sqrt(v_seen[active])
            bias -= 0.01 * g
    final = np.where(frequent, weights(slice(None)), 0.0) if size else z
    kept = np.flatnonzero(final)
    return ToxicityModel(vocabulary[kept].astype(np.uint64), final[kept], v[kept], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``score`` for every row of ``docs(doc_id, text, ...)``; the text is dropped."""
    kept, fields = carried(docs, "score")
    low = np.uint64((1 << _FILTER_BITS) - 1)
    maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
    maybe[(model.terms & low).astype(np.int64)] = True

    def score(block: TextBlock) -> dict:
        rows, terms = _terms(block)
        hit = maybe[(terms & low).astype(np.int64)]
        terms, rows = terms[hit], rows[hit]
        at = np.searchsorted(model.terms, terms)
        known = at < len(model.terms)
        known[known] = model.terms[at[known]] == terms[known]
        keys = np.unique(rows[known] * max(1, len(model.terms)) + at[known])
        rows, at = np.divmod(keys, max(1, len(model.terms)))
        total = model.bias + np.bincount(rows, model.weights[at], minlength=block.rows)
        for factor in model.factors.T:
            x = factor[at]
            total += 0.5 * (np.bincount(rows, x, minlength=block.rows) ** 2
                            - np.bincount(rows, x * x, minlength=block.rows))
        return {"score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))}

    return map_blocks(docs.select(*kept, "text"), "text", score, fields + "score double")
