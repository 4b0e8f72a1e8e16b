"""Block functions over thousands of tiny texts, against word-by-word versions."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from stayline.llm.decontamination import SHINGLE, ItemIndex
from stayline.llm.near_duplicates import join_similar
from stayline.llm.text_blocks import ALPHANUMERIC, shingle_hashes, text_blocks


def _shingles(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_shingles_of_tiny_blocks():
    rng = random.Random(1)
    names = {}  # the hash of each shingle, in whatever block it stood
    for _ in range(3_000):
        texts = [" ".join(rng.choices("abc", k=rng.choice([0, 1, 2, 3, 5, 7]))) for _ in range(rng.randrange(1, 4))]
        for _, block in text_blocks(pa.array(texts)):
            words = block.words(ALPHANUMERIC)
            found, of = shingle_hashes(words, words.hashes(), 5)
            for i, text in enumerate(texts):
                hashes = found[of == i].tolist()
                assert Counter(hashes).total() == _shingles(text).total()
                order = [tuple(text.split()[k:k + 5]) for k in range(len(hashes))]
                assert all(names.setdefault(shingle, value) == value for shingle, value in zip(order, hashes))
    assert len(set(names.values())) == len(names)


def _similarity(item, passage):
    """Weighted Jaccard similarity of the five-word shingles, repeats included."""
    a, b = (Counter(tuple(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)) for words in (item, passage))
    weigh = lambda shingles: sum(n * sum(map(len, words)) for words, n in shingles.items())
    return weigh(a & b) / weigh(a | b)


def test_leaks_match_a_search_of_all_passages():
    rng = random.Random(2)
    some = ["a", "of", "bird", "window", "thunderstorms", "x"]
    for case in range(300):
        vocabulary = some[:1 + case % 6]  # down to one word, which every shingle repeats
        item = rng.choices(vocabulary, k=rng.randrange(5, 26))
        copy = item[:]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randrange(2)] = rng.choices([*vocabulary, "q", "interruption"], k=rng.randrange(2))
        text = rng.choices([*vocabulary, "y"], k=rng.randrange(4)) + copy + rng.choices(vocabulary, k=rng.randrange(3))
        best = max((_similarity(item, text[i:j]) for i in range(len(text)) for j in range(i + SHINGLE, len(text) + 1)),
                   default=0)
        index = ItemIndex(pa.table({"item_id": [3], "text": [" ".join(item)]}))
        (_, block), = text_blocks(pa.array([" ".join(text)]))
        words = block.words(ALPHANUMERIC)
        found = index.search(words.hashes(), words.ends - words.starts, words.bounds)
        assert found.get((0, 0), (0.0,))[0] == pytest.approx(best if best >= 0.8 else 0), (item, text)


def test_rows_without_an_id_keep_their_links(spark, docs_of):
    words = [f"w{i}" for i in range(60)]
    near = " ".join(["other", *words[1:]])
    docs = docs_of([" ".join(words), "one", "two words"]).unionByName(
        spark.createDataFrame([(None, near)], "doc_id bigint, text string"))
    found = {r.doc_id: (r.class_id, r.class_size, r.n_links) for r in join_similar(docs).collect()}
    assert found == {0: (0, 2, 1), None: (0, 2, 1), 1: (1, 1, 0), 2: (2, 1, 0)}
