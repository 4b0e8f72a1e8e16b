"""Aligned tokens against sets of ends and all overlapping pairs."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from stayline.llm.bpe import byte_characters
from stayline.llm.queries import ALIGNED_TOKENIZERS, document_alignments
from stayline.llm.token_alignment import align_tokens, count_links, shared_cuts


def _tokens(texts):
    """Ids and bytes of the tokens that both libraries make of each text."""
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS)
    first, second = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    value = {character: byte for byte, character in enumerate(byte_characters())}
    for text in texts:
        a, b = [], []
        if text:
            a = [(i, bytes(value[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        if any(b"".join(token for _, token in side) != (" " + (text or "")).encode() for side in (a, b)):
            a = b = []
        yield a, b


def _aligned(a, b):
    """Groups as text, and all overlapping pairs of ids."""
    spans = [[(i, end - len(token), end) for (i, token), end in zip(side, np.cumsum([len(t) for _, t in side]).tolist())]
             for side in (a, b)]
    cuts = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in spans)
              for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for i, start, end in spans[0] for j, low, high in spans[1] if start < high and low < end]
    return groups, links


def test_alignment_matches_all_pairs(spark, docs_of):
    rng = random.Random(3)
    signs = ["the ", "walk", "ing ", "é", "ß", "日本", "😀", "  ", "\n", "\t", "12", "345", "<|endoftext|>", "<s>", "'ll", "x", "▁", "ı̇", "\u0000"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(250)] + [None, "", " ", "one", "one"]
    texts += ["a" * 3_000, "word " * 500, " " * 2_000]
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]
    aligned = align_tokens(docs_of(texts, "n_A int, note string"), *files)
    wanted = [(a, b, *_aligned(a, b)) for a, b in _tokens(texts)]
    found = {r.doc_id: r for r in aligned.collect()}
    for i, (a, b, groups, links) in enumerate(wanted):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links)), texts[i]
        assert r.groups == ";".join(groups) and Counter({(p.a, p.b): p.n for p in r.pairs}) == Counter(links)
    total = Counter(pair for *_, links in wanted for pair in links)
    highest = {}
    for (_, j), n in total.items():
        highest[j] = max(n, highest.get(j, 0))
    for at_once in (1_000_000, 40):  # all pairs at once, and in blocks
        for r in count_links(aligned, at_once).collect():
            links = wanted[r.doc_id][3]
            assert r.n_best == sum(total[pair] == highest[pair[1]] for pair in links)
            assert r.count_sum == sum(total[pair] for pair in links) and r.note == "x"
    assert count_links(align_tokens(docs_of(texts).where("false"), *files)).isEmpty()


def test_cuts_far_from_the_middle():
    rng = random.Random(4)
    for _ in range(400):
        length = rng.randrange(2, 300)
        # sparse cuts in long intervals, at any place
        shared = set(rng.sample(range(1, length), min(length - 1, rng.randrange(3)))) | {length}
        sides = [sorted(shared | set(x for x in range(1, length) if x % 2 == k and rng.random() < 0.9)) for k in (0, 1)]
        texts = [np.array([0, 0, len(side)]) for side in sides]  # an empty text comes first
        cuts = shared_cuts(*(np.array(side) for side in sides), *texts)
        common = set(sides[0]) & set(sides[1])
        assert [{end for end, cut in zip(side, marks) if cut} for side, marks in zip(sides, cuts)] == [common, common]


def test_long_blanks_are_encoded(docs_of):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]
    assert align_tokens(docs_of([" " * 1_000_000 + "a", "x" * 300_000]), *files).where("n_links > 0").count() == 2


def test_digests_of_documents(spark, scratch_dir, docs_of):
    texts = ["walking the dog", None, "Straße 12"]
    docs_of(texts).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in document_alignments(spark, scratch_dir).collect()}
    for i, (a, b) in enumerate(_tokens(texts)):
        groups = ";".join(_aligned(a, b)[0])
        assert rows[i].groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if a else "")
    assert tuple(rows[1])[1:] == (0, 0, 0, 0, 0, 0, "")
