"""Find benchmark items inside documents.

A SimHash of every five-word window of a document is compared with the fingerprints
of the items. An item is represented by its heaviest windows, which together weigh
more than a similar copy may lack; wherever a copy was edited, it thus keeps one of
them. A multi-index over four 16-bit blocks guarantees
that every fingerprint within a distance of three bits is found. The candidates
are then verified: a passage around the window must reach the wanted weighted
Jaccard similarity of five-word shingles, each weighted by its length in letters.
The passage may start and end anywhere, since inserted or deleted words make a copy
longer or shorter than the item.

Documents are scanned whole. Items of fewer than five words identify nothing and
are not searched; neither are null items, and null texts hold none. Items with
equal texts are reported each. A document that repeats an item is reported once
for it, with the best match.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.text_blocks import ALPHANUMERIC, mix, text_blocks

SHINGLE = 5
SIMILARITY = 0.8
ITEMS_AT_ONCE = 50_000
_RADIUS = 3
_BLOCKS = 4
_WORDS_AT_ONCE = 8_192
_BITS = np.array([bin(i).count("1") for i in range(1 << 16)], dtype=np.uint8)


def window_fingerprints(hashes: np.ndarray) -> np.ndarray:
    """SimHash of each run of ``SHINGLE`` words."""
    if len(hashes) < SHINGLE:
        return np.zeros(0, dtype=np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8)).reshape(-1, 64)
    size = len(hashes) - SHINGLE + 1
    ones = bits[:size].copy()
    for k in range(1, SHINGLE):
        ones += bits[k:k + size]
    return np.packbits(ones > SHINGLE // 2, axis=1).view(np.uint64).ravel()


def _shingles(hashes: np.ndarray) -> np.ndarray:
    """A hash of each run of ``SHINGLE`` words."""
    size = max(0, len(hashes) - SHINGLE + 1)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(SHINGLE):
        out = mix(out + hashes[k:k + size])
    return out


def _weights(letters: np.ndarray) -> np.ndarray:
    """The length of each run of ``SHINGLE`` words, without what separates them."""
    sums = np.concatenate([[0], np.cumsum(letters)])
    return sums[SHINGLE:] - sums[:-SHINGLE]


class ItemIndex:
    """Fingerprints of benchmark items by 16-bit block, for one ``similarity``."""

    def __init__(self, items: pa.Table, similarity: float = SIMILARITY):
        self.ids = items["item_id"].to_pylist()
        self.similarity = similarity
        self.words: list[np.ndarray] = []
        weights: list[np.ndarray] = []
        for _, block in text_blocks(items["text"].combine_chunks()):
            words = block.words(ALPHANUMERIC)
            hashes, letters = words.hashes(), words.ends - words.starts
            self.words += [hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
            weights += [_weights(letters[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]
        self.shingles, self.totals = [], []
        prints, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for number, item in enumerate(self.words):
            shingles, first, times = np.unique(_shingles(item), return_index=True, return_counts=True)
            heavy = weights[number][first] * times
            self.shingles.append((shingles, times))
            self.totals.append(int(heavy.sum()))
            heaviest = np.argsort(-heavy, kind="stable")
            lacking = (1 - similarity) * self.totals[-1] + 1e-6
            enough = np.searchsorted(np.cumsum(heavy[heaviest]), lacking, side="right") + 1
            prints.append(window_fingerprints(item)[first[heaviest[:enough]]])
            owners.append(np.full(len(prints[-1]), number))
        self.prints, self.owners = np.concatenate(prints), np.concatenate(owners)
        parts = self.prints.view(np.uint16).reshape(-1, _BLOCKS)
        self.blocks = []
        for k in range(_BLOCKS):
            order = np.argsort(parts[:, k], kind="stable")
            self.blocks.append((order, np.searchsorted(parts[order, k], np.arange((1 << 16) + 1))))

    def best_passage(self, item: int, words: np.ndarray, letters: np.ndarray) -> tuple[float, int]:
        """The highest similarity of a run of ``words`` to an item, and its first word.

        The similarity is 0 if no run reaches the wanted one.
        """
        similarity = self.similarity
        (shingles, times), total = self.shingles[item], self.totals[item]
        found, weights = _shingles(words), _weights(letters)
        which = np.searchsorted(shingles, found)
        which[which == len(shingles)] = 0
        places = np.flatnonzero(shingles[which] == found)
        # a repeated shingle counts as often as the item has it: the next occurrence
        # counts only in passages that start after the first of these
        order = places[np.argsort(which[places], kind="stable")]
        earlier = np.arange(len(order)) - times[which[order]]
        before = order[np.maximum(earlier, 0)]
        excess = (earlier >= 0) & (which[before] == which[order])
        after = np.full(len(found), len(found))
        after[order] = np.where(excess, before, -1)

        length = np.concatenate([[0], np.cumsum(weights)])
        common = np.concatenate([[0], np.cumsum(np.where(after < len(found), weights, 0))])
        # a similar passage weighs at most total / similarity and shares total * similarity
        ends = np.searchsorted(length, length[places] + total / similarity + 1e-6, side="right") - 1
        enough = common[ends] - common[places] >= total * similarity - 1e-6
        best = (0.0, 0)
        for start, end in zip(places[enough].tolist(), ends[enough].tolist()):
            shared = np.cumsum(np.where(after[start:end] < start, weights[start:end], 0))
            values = shared / (total + length[start + 1:end + 1] - length[start] - shared)
            value = float(values.max())
            if value >= similarity - 1e-9 and value > best[0]:
                best = (value, start)
            if value >= 1.0:
                break
        return best

    def near(self, prints: np.ndarray):
        """``(window, item)`` for all entries within the radius."""
        parts = prints.view(np.uint16).reshape(-1, _BLOCKS)
        for k, (order, edges) in enumerate(self.blocks):
            low, high = edges[parts[:, k]], edges[parts[:, k].astype(np.int64) + 1]
            at = np.flatnonzero(high > low)
            if not len(at):
                continue
            count = high[at] - low[at]
            window = np.repeat(at, count)
            within = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
            entry = order[low[window] + within]
            apart = (prints[window] ^ self.prints[entry]).view(np.uint16).reshape(-1, _BLOCKS)
            close = _BITS[apart].sum(axis=1) <= _RADIUS
            yield window[close], self.owners[entry[close]]

    def search(self, hashes: np.ndarray, letters: np.ndarray, bounds: np.ndarray) -> dict:
        """Best ``(similarity, first word)`` by text and item."""
        candidates = set()
        for start in range(0, len(hashes), _WORDS_AT_ONCE):
            prints = window_fingerprints(hashes[start:start + _WORDS_AT_ONCE + SHINGLE - 1])
            for window, item in self.near(prints):
                row = np.searchsorted(bounds, window + start, side="right") - 1
                whole = window + start + SHINGLE <= bounds[row + 1]  # not across two texts
                candidates.update(zip(row[whole].tolist(), item[whole].tolist(), (window + start)[whole].tolist()))
        around: dict[tuple[int, int], list[list[int]]] = {}
        for row, item, at in sorted(candidates):
            # no shingle weighs less than its number of words
            reach = int(self.totals[item] / self.similarity / SHINGLE) + SHINGLE
            low, high = max(at - reach, int(bounds[row])), min(at + reach, int(bounds[row + 1]))
            places = around.setdefault((row, item), [])
            if places and low <= places[-1][1]:
                places[-1][1] = high
            else:
                places.append([low, high])
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for (row, item), places in around.items():
            for low, high in places:
                value, at = self.best_passage(item, hashes[low:high], letters[low:high])
                if value > best.get((row, item), (0.0,))[0]:
                    best[row, item] = (value, low + at - int(bounds[row]))
        return best


def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY,
               items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Which documents contain which items of ``items(item_id, text)``.

    Returns ``doc_id, item_id, similarity, first_word, n_words``. The items are
    sent to the documents in blocks of about ``items_at_once``, one scan each.
    """
    items = items.select("item_id", "text").filter("text IS NOT NULL")
    blocks = max(1, math.ceil(items.count() / items_at_once))
    found = None
    for number in range(blocks):
        index = ItemIndex(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
                          .orderBy("item_id", "text").toArrow(), similarity)

        def search(batches, index=index):
            for batch in batches:
                for first, block in text_blocks(batch.column("text")):
                    words = block.words(ALPHANUMERIC)
                    best = index.search(words.hashes(), words.ends - words.starts, words.bounds)
                    rows = [row for row, _ in best]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column("doc_id").take(pa.array([first + r for r in rows], pa.int64())),
                        "item_id": pa.array([index.ids[i] for _, i in best], pa.int64()),
                        "similarity": pa.array([v for v, _ in best.values()], pa.float64()),
                        "first_word": pa.array([at for _, at in best.values()], pa.int64()),
                        "n_words": pa.array([len(index.words[i]) for _, i in best], pa.int64())})

        part = docs.select("doc_id", "text").mapInArrow(
            search, "doc_id bigint, item_id bigint, similarity double, first_word bigint, n_words bigint")
        found = part if found is None else found.unionByName(part)
    return found


def without_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose id holds none of the items."""
    hits = find_items(docs, items, **options).select(F.col("doc_id").alias("hit ")).distinct()
    return docs.join(hits, F.col("doc_id").eqNullSafe(F.col("hit ")), "left_anti")
