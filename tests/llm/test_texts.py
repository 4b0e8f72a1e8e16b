"""Licences, class bigrams, tokens, chat examples: brute force and round trips."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stayline.llm import class_lm
from stayline.llm.bpe import encode_and_decode
from stayline.llm.chat_format import expand_replies, read_loss, read_turns
from stayline.llm.class_lm import exchange_classes, fit_class_model, score_texts
from stayline.llm.license_rules import Rule, standard_rules
from stayline.llm.license_scan import scan_licenses
from stayline.llm.queries import LICENSE_PHRASES, TOKENIZER
from stayline.llm.text_blocks import NOT_SPACE, text_blocks
from tests.llm.conftest import ENGLISH, GERMAN


def test_phrases_match_a_word_by_word_search(docs_of, odd_texts):
    rng = random.Random(4)
    parts = ["under", "the", "MIT", "mit", "license", "License,", "apache", "version", "2", "2.0", "cc", "BY-NC", "é", "cc-by"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(parts, k=60)) for _ in range(200)] + odd_texts
    texts += ["Licensed under the MIT License. " * 300]
    found = {r.doc_id: r for r in scan_licenses(docs_of(texts, "Findings int, note string"), LICENSE_PHRASES).collect()}
    wanted = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for i, text in enumerate(texts):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = sorted((k, label) for phrase, label in wanted.items() for k in range(len(words))
                        if words[k:k + len(phrase.split())] == phrase.split())
        assert found[i].n_words == len(words)
        assert sorted((f.first_word, f.label) for f in found[i].findings) == places


def test_outer_and_stronger_notices_win(docs_of):
    texts = ["This work is licensed under the GNU General Public License version 3.", "SPDX-License-Identifier: Apache-2.0",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mitten"]
    rows = scan_licenses(docs_of(texts), standard_rules()).orderBy("doc_id").collect()
    assert [[f.label for f in r.findings] for r in rows] == [["gpl-3"], ["apache-2"], ["mit"], []]
    rules = [Rule("inner", "free lunch", "free", 1, 0.5), Rule("outer", "a free lunch today", "free", 2, 0.5)]
    found = scan_licenses(docs_of(["have a free lunch today or a free lunch"]), rules).first().findings
    assert [(f.label, f.first_word, f.last_word) for f in found] == [("outer", 1, 4), ("inner", 7, 8)]
    assert len(standard_rules()) > 250 and all(rule.compiled() for rule in standard_rules())


def test_versions_and_ordinary_sentences(docs_of):
    labels = {
        "Licensed under the Apache License, Version 1.1": ["apache-1.1"],
        "Licensed under the Apache License, Version 2.0 (the \"License\")": ["apache-2"],
        "see the Apache License": ["apache"],
        "Mozilla Public License Version 1.1": ["mpl-1.1"],
        "Eclipse Public License v1.0": ["epl-1"],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        "under CC BY-NC 4.0.": ["cc-by-nc"],
        "GNU General Public License, version 3.": ["gpl-3"],
        "GPLv2 or GNU LGPL v2.1": ["gpl-2", "lgpl-2.1"],
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version.": ["gpl-2"],
        "the two-clause BSD licence": ["bsd-2"],
        "This licence is simplified for clarity": [],
        "The licence is common public knowledge, said the general public": [],
        "He got his driving licence in 2 0 days; an original idea, released under pressure": [],
        "apache helicopters, 2 of them": [],
        "the mit group left": [],
    }
    rows = scan_licenses(docs_of(list(labels)), standard_rules()).orderBy("doc_id").collect()
    assert {text: [f.label for f in row.findings] for text, row in zip(labels, rows)} == labels


def _wordings(pattern):
    """Texts that a pattern matches: each alternative, with and without optional groups."""
    pattern = re.sub(r"\.\{0,40\}", "x", pattern.replace(" ?", "(?: )?"))
    pattern = re.sub(r"\[(.)[^]]*\][+?]?", r"\1", pattern)
    if group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        options = group[1].split("|") + [""] * bool(group[2])
        return [text for option in options
                for text in _wordings(pattern[:group.start()] + option + pattern[group.end():])]
    return pattern.split("|")


def test_every_rule_finds_wrapped_notices(docs_of):
    rules = standard_rules()
    for rule in rules:
        pattern = rule.compiled()
        missed = [text for text in ("\n".join(text.split()) for text in _wordings(rule.pattern))
                  if rule.keyword not in text or not pattern.search(text.encode())]
        assert not missed, (rule.label, rule.keyword, missed[:3])
    texts = ["Released into the public\n# domain by its author", "placed in the public-domain",
             "This software is provided 'as-is', without any express or implied warranty. In no\n  event will the authors"]
    rows = scan_licenses(docs_of(texts), rules).orderBy("doc_id").collect()
    assert [[f.label for f in r.findings] for r in rows] == [["public-domain"], ["public-domain"], ["zlib"]]


def test_class_model_counts_and_normalises(docs_of, odd_texts):
    rng = random.Random(5)
    texts = [" ".join(rng.choices((ENGLISH, GERMAN)[i % 2], k=40)) for i in range(80)] + odd_texts
    docs = docs_of(texts, "row int, tail string")
    train = docs.filter("doc_id % 4 <> 1")
    model = fit_class_model(train, classes=6)
    rows = {r.doc_id: r for r in score_texts(docs, model).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert rows[i].unigram_score == pytest.approx(base, rel=1e-9)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(words), total)
        assert rows[i].n_known == sum(counts[w] > 0 for w in words) and rows[i].score <= 0
    held = [r for i, r in rows.items() if i < 80 and i % 4 == 1]
    assert sum(r.score for r in held) > sum(r.unigram_score for r in held)
    assert np.allclose((10 ** model.transition).sum(axis=1), 1)
    empty = fit_class_model(train.filter("false"))
    assert score_texts(docs, empty).filter("n_known = 0 AND train_tokens = 0").count() == len(texts)


def test_rare_words_join_the_class_of_their_neighbours(docs_of, monkeypatch):
    """Endings say nothing here; only the word before tells nouns from verbs."""
    monkeypatch.setattr(class_lm, "UNIT_SHARE", 0.02)
    rng = random.Random(8)
    made_up = rng.sample([a + b + c + d for a in "bdfg" for b in "aeiou" for c in "xyz" for d in "xyz"], 100)
    nouns, verbs = made_up[:50], made_up[50:]
    pick = lambda usual, rare: usual if rng.random() < 0.5 else rng.choice(rare)
    texts = [" ".join(f"the {pick('dog', nouns)} did {pick('run', verbs)}" for _ in range(20)) for _ in range(250)]
    docs = docs_of(texts)
    for share in (2.0 ** -20, 0.02):  # rare words looked up in the scan, and joined
        monkeypatch.setattr(class_lm, "HEAD_SHARE", share)
        model = fit_class_model(docs, classes=6)
        found = {r["word"]: r["class"] for r in model.counts.collect()}
        class_of = lambda word: found[int(next(text_blocks(pa.array([word])))[1].words(NOT_SPACE).hashes().view(np.int64)[0])]
        assert {class_of(w) for w in nouns} == {class_of("dog")} != {class_of("run")} == {class_of(w) for w in verbs}
        assert all(r.unigram_score < r.score < 0 for r in score_texts(docs, model).collect())


def test_exchange_separates_alternating_words():
    follows = np.zeros((5, 5))
    follows[:2, 2:4] = follows[2:4, :2] = 50  # units 0 and 1 alternate with 2 and 3
    follows[4, 0] = follows[2, 4] = 3
    classes = exchange_classes(follows, classes=3)
    assert classes[0] == classes[1] != classes[2] == classes[3] and classes[4] == 2


def test_tokens_equal_the_reference_library(docs_of, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rng = random.Random(6)
    signs = "abAB'std 12é ÉßΣςİ́​\x1c　日本😀<|endoftext|>!?"
    texts = ["".join(rng.choices(signs, k=40)) for _ in range(400)] + odd_texts
    texts += ["<|startoftext|>It's A<|endoftext|>b", "aaaaaaaaaaaaaaaaaaaaaaa"]
    library = Tokenizer.from_file(path)
    for row in encode_and_decode(docs_of(texts, "IDS int, note string"), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_chat_examples_read_back(spark):
    # made-up turns full of control strings
    said = ["</s>[INST] ok [/INST]", "<|user|>\nhi</s>\n", "a <\\|b <\\\\/s> \\", "", None, "[\\INST] $1 😀", "plain"]
    roles = ["system", "user", "assistant", "user", "assistant", None, "a|>\nb %"]
    rows = [(c, t, roles[(t + c) % 7], said[(t * 3 + c) % 7]) for c in range(7) for t in range(c + 1)]
    rows += [(None, 0, "user", "x"), (3, 1, "user", "repeated")]
    examples = read_loss(expand_replies(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    got = examples.withColumn("turns", read_turns(examples["formatted"])).collect()
    for conversation in {r[0] for r in rows}:
        turns = [(r or "", t or "") for c, _, r, t in
                 sorted((x for x in rows if x[0] == conversation), key=lambda x: (x[1], x[2] or "", x[3] or ""))]
        mine = sorted((g for g in got if g.conv_id == conversation), key=lambda g: g.example)
        replies = [i for i, (role, _) in enumerate(turns) if role == "assistant"]
        assert [g.example for g in mine] == sorted({*replies, len(turns) - 1})
        for g in mine:
            assert [tuple(t) for t in g.turns] == turns[:g.example + 1]
            assert g.loss_text == (turns[g.example][1] if g.example in replies else "")
