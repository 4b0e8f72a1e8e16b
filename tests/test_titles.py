"""Nearest titles against a comparison with every catalog title."""

import random

from stayline.operators.titles import closest_titles


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_titles_match_all_pairs(spark):
    rng = random.Random(9)
    signs = "ab é😀"
    made = lambda most: "".join(rng.choices(signs, k=rng.randrange(1, most)))
    titles = [made(12) for _ in range(120)] + [" Abba ", "ABBA", None, "", "  "]
    typed = {made(12) for _ in range(150)} | {"a", "abba", "far away from everything"}
    for title in titles[:60]:  # up to three edits of a title
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(title) + 1)
            title = title[:at] + rng.choice(["", "a", "é"]) + title[at + rng.randrange(2):]
        typed.add(title)
    entries = spark.createDataFrame(list(enumerate(titles)), "entry_id bigint, title string")
    for most in (2, 1):
        found = closest_titles(spark.createDataFrame([(t,) for t in typed] * 2 + [(None,)], "typed_title string"), entries, most).collect()
        assert len(found) == len(typed)
        plain = [(i, t, t.lower().strip(" ")) for i, t in enumerate(titles) if t and t.strip(" ")]
        for r in found:
            distance, item, title = min((_distance(r.typed_title, p), i, t) for i, t, p in plain)
            assert (r.distance, r.item_id, r.title) == ((distance, item, title) if distance <= most else (None, None, None)), r
