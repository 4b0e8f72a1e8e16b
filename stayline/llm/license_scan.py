"""Find licence notices with ordered signature rules.

Every rule names a keyword. One pass per keyword over a block of texts finds the
texts that contain it, and only there the rule's regular expression runs. Rules
apply in order of priority. A finding inside the span of one that was accepted
before it is dropped, so "MIT license" within a longer notice counts once.

Null texts read as empty and have no findings. Texts are scanned whole, and
repeated rows give the same findings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayline.llm.license_rules import Rule
from stayline.llm.text_blocks import ALPHANUMERIC, TextBlock, carried, map_blocks

FINDING = "struct<label:string,first_word:bigint,last_word:bigint,confidence:double,phrase:boolean>"


def _texts_with(block: TextBlock, data: bytes, keyword: bytes) -> np.ndarray:
    """The texts of a block in which ``keyword`` occurs."""
    found, at = [], data.find(keyword)
    while at >= 0:
        row = int(np.searchsorted(block.offsets, at, side="right")) - 1
        found.append(row)
        at = data.find(keyword, max(at + 1, int(block.offsets[row + 1]) - len(keyword) + 1))
    return np.unique(np.array(found, dtype=np.int64))


def _outermost(spans: list[tuple[int, int, int]]) -> list[int]:
    """Positions of ``(priority, start, end)`` spans not contained in another of
    at least their priority; of equal spans the first stays."""
    kept: list[int] = []
    starts, reach = np.zeros(0, np.int64), np.zeros(0, np.int64)
    accepted: list[tuple[int, int]] = []
    for level in sorted({p for p, _, _ in spans}, reverse=True):
        limit = -1
        for start, negative, i in sorted((s, -e, i) for i, (p, s, e) in enumerate(spans) if p == level):
            end = -negative
            before = int(np.searchsorted(starts, start, side="right"))
            if end <= limit or before and reach[before - 1] >= end:
                continue
            limit = max(limit, end)
            kept.append(i)
            accepted.append((start, end))
        accepted.sort()
        starts = np.array([s for s, _ in accepted])
        reach = np.maximum.accumulate([e for _, e in accepted])
    return sorted(kept)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``n_words`` and ``findings`` to ``docs(doc_id, text, ...)``.

    A finding has a label, its first and last word (counted from 0), the rule's
    confidence, and whether it is a phrase. The text itself is dropped.
    """
    kept, fields = carried(docs, "n_words", "findings")
    compiled = None

    def scan(block: TextBlock) -> dict:
        nonlocal compiled
        if compiled is None:
            compiled = [(rule, rule.compiled()) for rule in rules]
        words, data = block.words(ALPHANUMERIC), block.data.tobytes()
        gates = {k: _texts_with(block, data, k.encode()) for k in {rule.keyword for rule in rules}}
        hits: dict[int, list] = {}
        for rule, pattern in compiled:
            for row in gates[rule.keyword]:
                text = data[block.offsets[row]:block.offsets[row + 1]]
                for match in pattern.finditer(text):
                    hits.setdefault(int(row), []).append((rule, *match.span()))
        ends, out = np.zeros(block.rows + 1, dtype=np.int32), []
        for row in sorted(hits):
            found = hits[row]
            plain = [h for h in found if not h[0].phrase]
            stay = [plain[i] for i in _outermost([(r.priority, s, e) for r, s, e in plain])]
            stay += [h for h in found if h[0].phrase]
            starts = words.starts[words.bounds[row]:words.bounds[row + 1]] - block.offsets[row]
            for rule, start, end in sorted(stay, key=lambda h: h[1:]):
                out.append({"label": rule.label, "first_word": int(np.searchsorted(starts, start)),
                            "last_word": int(np.searchsorted(starts, end)) - 1,
                            "confidence": rule.confidence, "phrase": rule.phrase})
            ends[row + 1] = len(stay)
        kind = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                          ("confidence", pa.float64()), ("phrase", pa.bool_())])
        return {"n_words": pa.array(words.counts),
                "findings": pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)),
                                                     pa.array(out, type=kind))}

    return map_blocks(docs.select(*kept, "text"), "text", scan,
                      f"{fields}n_words bigint, findings array<{FINDING}>")
