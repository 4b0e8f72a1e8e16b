"""Exact and near duplicates and benchmark leaks against brute force."""

import random
import re

from pyspark.sql import functions as F

from stayline.llm.components import connected_components
from stayline.llm.decontamination import find_items, without_items
from stayline.llm.exact_dedup import deduplicate, keep_one_of_each
from stayline.llm.near_duplicates import join_similar, keep_one_of_each_class
from tests.llm.conftest import ENGLISH


def test_exact_copies(docs_of, odd_texts):
    texts = ["a", "b", "a", "A", "a "] + odd_texts
    docs = docs_of(texts).unionByName(docs_of(["a"]))  # document 0 twice
    # a digest of the length alone makes different texts clash
    for digest in (None, lambda text: F.length(text).cast("string")):
        rows = (deduplicate(docs) if digest is None else deduplicate(docs, digest)).collect()
        assert len(rows) == len(texts) + 1
        for row in rows:
            same = [i for i, t in enumerate(texts) if (t or "") == (texts[row.doc_id] or "")]
            assert (row.keep_id, row.kept) == (max(same), row.doc_id == max(same))
            assert row.group_size == len(same) + (0 in same)
    kept = keep_one_of_each(docs.withColumn("digest", F.lit("x")))
    assert kept.count() == len({t or "" for t in texts}) and kept.columns == ["doc_id", "text", "digest"]
    assert keep_one_of_each(docs_of(["b"]).unionByName(docs_of(["b"]))).count() == 1
    assert deduplicate(docs.filter("false")).isEmpty()


def _shingles(text):
    words = re.findall(r"[0-9a-z]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_all_pairs(docs_of, odd_texts):
    rng = random.Random(8)
    texts = [" ".join(f"{rng.choice(ENGLISH)}{rng.randrange(50)}" for _ in range(120)) for _ in range(60)]
    for base in texts[:12]:  # copies with up to five changed words
        for edits in range(6):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
            texts.append(" ".join(words))
    texts += ["short text", "short, text"] + [t for t in odd_texts if t is None or t.isascii()]
    sets = [_shingles(t) for t in texts]
    links = [{j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)}
             for i, a in enumerate(sets)]
    rows = {r.doc_id: r for r in join_similar(docs_of(texts)).collect()}
    assert len(rows) == len(texts)
    for i in range(len(texts)):
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - reached
            reached |= new
        assert (rows[i].class_id, rows[i].class_size, rows[i].n_links) == (min(reached), len(reached), len(links[i]))
    kept = keep_one_of_each_class(docs_of(texts, "class_id int, note string"))
    assert kept.count() == len({r.class_id for r in rows.values()}) and "class_id" in kept.columns


def test_near_copies_of_one_text_fill_several_blocks(docs_of, monkeypatch):
    monkeypatch.setattr("stayline.llm.near_duplicates.TEXTS_PER_BLOCK", 8)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(0, 100, 3)]
    sets = [_shingles(t) for t in texts]
    rows = join_similar(docs_of(texts)).collect()
    assert {r.class_id for r in rows} == {0}
    assert all(r.n_links == sum(len(sets[r.doc_id] & s) >= 0.8 * len(sets[r.doc_id] | s) for s in sets) - 1 for r in rows)


def test_components_of_a_path_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_leaks_are_found_where_they_stand(spark, docs_of, odd_texts):
    rng = random.Random(9)
    word = lambda: f"{rng.choice(ENGLISH)}{rng.randrange(300)}"
    items = [" ".join(word() for _ in range(n)) for n in (5, 9, 15, 31, 60, 130)]
    texts, placed = [], set()
    for i in range(60):
        words = [word() for _ in range(rng.randrange(300))]
        if i % 2:
            item = i // 2 % len(items)
            part = items[item].upper().split()
            if len(part) > 50:
                part[len(part) // 2] = "edited"
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
            placed.add((i, item, at))
        texts.append(", ".join(words))
    table = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "one")], "item_id bigint, text string")
    docs = docs_of(texts + odd_texts, "item_id int, similarity string")
    for at_once in (50_000, 4):  # all items at once, and in blocks
        found = find_items(docs, table, items_at_once=at_once).collect()
        assert {(r.doc_id, r.item_id, r.first_word) for r in found} == placed
    assert all((r.similarity == 1) == (r.n_words < 50) for r in found)
    assert without_items(docs, table).count() == docs.count() - len(placed)
    assert without_items(docs, table.filter("false")).count() == docs.count()


def test_long_items_are_found_through_scattered_edits(spark, docs_of):
    rng = random.Random(4)
    items = [[f"{rng.choice(ENGLISH)}{rng.randrange(900)}" for _ in range(n)] for n in (100, 150, 250, 400) for _ in range(10)]
    texts = []
    for item in items:
        words, edits = item[:], len(item) // 50
        for k in range(edits):
            words[(k + 1) * len(item) // (edits + 1)] = "edited"
        texts.append(" ".join(["before", *words, "after"]))
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id bigint, text string")
    found = find_items(docs_of(texts), table).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(i, i, 1) for i in range(len(items))}


def test_leaks_with_inserted_or_deleted_words_are_measured_whole(spark, docs_of):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(n)] for n in (46, 60, 60)]
    copies = [items[0][:23] + [word()] + items[0][23:], items[1][:30] + [word() for _ in range(3)] + items[1][30:],
              items[2][:30] + items[2][33:]]
    texts = [" ".join([word() for _ in range(20)] + copy + [word() for _ in range(20)]) for copy in copies]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id bigint, text string")
    found = find_items(docs_of(texts), table).collect()
    # shared shingles by all shingles of the copy and the item
    assert {(r.doc_id, r.item_id, r.first_word, round(r.similarity, 9)) for r in found} == {
        (i, i, 20, round(value, 9)) for i, value in enumerate([38 / 47, 52 / 63, 49 / 60])}


def test_short_items_are_found_wherever_they_were_edited(spark, docs_of):
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    edits = {59: (0, 36), 70: (0, 35, 69), 79: (0, 39, 78)}  # each leaves a similarity above 0.8
    items = [[word() for _ in range(n)] for n in edits for _ in range(60)]
    copies = [[word() if k in edits[len(item)] else w for k, w in enumerate(item)] for item in items]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id bigint, text string")
    found = find_items(docs_of([" ".join(copy) for copy in copies]), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(len(items))}
