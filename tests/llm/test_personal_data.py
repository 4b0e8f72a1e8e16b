"""Personal data: plain patterns, other ways of writing, and texts without any.

All addresses and numbers are made up for the tests.
"""

import hashlib
import random
import re

import pytest

from stayline.llm.personal_data import KINDS, LABELS, find_personal_data, fit_tagger, plain_entries, viterbi
from stayline.llm.personal_examples import labelled_lines
from stayline.llm.queries import document_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _by_pattern(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((match.start(), KINDS.index(kind), match.end()))
    return sorted(spans)


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(spark.createDataFrame([(line,) for line in labelled_lines()] + [(None,), (" ",)], "text string"))


def test_plain_entries_match_the_patterns():
    rng = random.Random(7)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "23", "4000000000000002", "255", "256", "0", "(", ")", "é", "_", "@x.y", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert plain_entries(text) == _by_pattern(text), text


def test_best_labels_match_all_sequences():
    import itertools

    import numpy as np
    rng = np.random.default_rng(1)
    scores, steps = rng.normal(size=(5, 4, 3)), rng.normal(size=(3, 3))
    for row, labels in zip(scores, viterbi(scores, steps)):
        value = lambda way: sum(row[t, k] for t, k in enumerate(way)) + sum(steps[a, b] for a, b in zip(way, way[1:]))
        assert tuple(labels) == max(itertools.product(range(3), repeat=4), key=value)
    assert LABELS == 9


def test_other_ways_of_writing(docs_of, tagger):
    texts = {
        "write to sam_poe (at) example.com today": ("email", "sam_poe (at) example.com"),
        "Büro: (431) 555-0188, open daily": ("phone", "(431) 555-0188"),
        "é 😀 call 431-555-0188.": ("phone", "431-555-0188"),
        "paid with 5500.0000.0000.0004 last week": ("card", "5500.0000.0000.0004"),
        "host 203[.]0[.]113[.]9 is down": ("ip", "203[.]0[.]113[.]9"),
    }
    rows = find_personal_data(docs_of(list(texts)), tagger).orderBy("doc_id").collect()
    found = [[(f.kind, text[f.start:f.end]) for f in row.findings] for text, row in zip(texts, rows)]
    assert found == [[entry] for entry in texts.values()] and not any(f.plain for row in rows for f in row.findings)


def test_clean_and_odd_texts(docs_of, tagger, odd_texts):
    clean = ["published in 2011, version 7.2, for 19.99", "token = \"77dbebab91ab85687d33eeaaf9ac699e1188f9aa\"", "at 10:30 on 2023-05-06",
             "about 5 of 12 rows, 3 4 5", "card 4000.0000.0000.0003", "date rate gate", "under CC BY-NC 4.0. And so on", "1 " * 50_000]
    rows = find_personal_data(docs_of(clean + odd_texts, "Findings int, note string"), tagger).collect()
    assert [r.doc_id for r in rows if r.findings] == [] and rows[0].note == "x"
    assert find_personal_data(docs_of([]), tagger).isEmpty()


def test_digests_of_documents(spark, scratch_dir, docs_of):
    texts = ["é +1 (431) 555-0188 or a.b@example.com", None, "10.0.0.1"]
    docs_of(texts).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = document_personal_data(spark, scratch_dir).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [(1, 0, 0, 1), (0, 0, 0, 0), (0, 1, 0, 0)]
    for row, text in zip(rows, texts):
        spans = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in _by_pattern(text or ""))
        assert (row.spans, row.base_sha256) == (spans, hashlib.sha256(spans.encode()).hexdigest())
