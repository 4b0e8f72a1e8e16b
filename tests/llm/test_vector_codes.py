"""Vector codes against the same rounds in plain Python."""

import random

import numpy as np
import pytest

from stayline.llm.vector_codes import Codebooks, assign, compress_vectors, with_error_by

SCHEMA = "vec_id bigint, embedding array<float>, label int, Code string"


def _by_hand(rows, parts, entries, rounds, scale=256):
    """Codes, errors and codebooks of ``(vec_id, vector)``, comparing every entry each time."""
    whole = [(i, [int(np.floor(np.float64(np.float32(x)) * scale)) for x in v]) for i, v in rows]
    size = len(whole[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for _, v in whole]
    first = sorted(range(len(whole)), key=lambda k: whole[k])[:entries]
    books = [[cut[k][p] for k in first] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for number in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda e: (apart(c[p], books[p][e]), e)) for p in range(parts)] for c in cut]
        if number == rounds:
            break
        for p in range(parts):
            for e in range(len(books[p])):
                members = [c[p] for c, code in zip(cut, codes) if code[p] == e]
                if members:
                    books[p][e] = [sum(x) // len(members) for x in zip(*members)]
    return codes, [sum(apart(c[p], books[p][code[p]]) for p in range(parts)) for c, code in zip(cut, codes)], books


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_codes_equal_the_plain_method(spark, rounds):
    rng = random.Random(rounds)
    # few distinct components, so that entries tie, stay and are left unused
    rows = [(i, [rng.choice([-0.5, -0.01, 0.0, 0.3, 0.31]) for _ in range(8)], rng.choice([1, 2, None]), "x") for i in range(300)]
    rows += [rows[5], rows[5]]
    odd = [(900, None, 1, None), (901, [0.1] * 7 + [None], 1, None), (902, [float("nan")] * 8, 1, None),
           (903, [float("-inf")] * 8, None, None)]
    rng.shuffle(rows)
    coded, books = compress_vectors(spark.createDataFrame(rows + odd, SCHEMA), "vec_id", "embedding", 4, 10, rounds)
    codes, errors, by_hand = _by_hand([(r[0], r[1]) for r in rows], 4, 10, rounds)
    assert books.entries.tolist() == by_hand
    found = with_error_by(coded, "label").collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == sorted(
        (r[0], code, error) for r, code, error in zip(rows, codes, errors))
    for label in (1, 2, None):
        total = sum(error for r, error in zip(rows, errors) if r[2] == label)
        assert {r.group_error for r in found if r.label == label} == {total}


def test_settled_parts_compare_only_moved_entries():
    values = np.array([[[0]], [[10]], [[4]]])
    before = Codebooks(np.array([[[0], [10], [100]]]), np.ones((1, 3), dtype=bool))
    codes, distances = assign(values, before)
    assert codes.ravel().tolist() == [0, 1, 0] and distances.ravel().tolist() == [0, 0, 16]
    # the last entry moves beside the third value; a wrong stored distance shows that the first is not measured again
    after = Codebooks(np.array([[[0], [10], [8]]]), np.array([[False, False, True]]))
    codes, distances = assign(values, after, codes, np.array([[0], [0], [17]]))
    assert codes.ravel().tolist() == [0, 1, 2] and distances.ravel().tolist() == [0, 0, 16]


def test_odd_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 16, 1, "x")], SCHEMA)
    assert compress_vectors(table.where("false"), "vec_id", "embedding")[0].isEmpty()
    assert compress_vectors(table, "vec_id", "embedding")[0].first()["code"] == [0] * 16
    with pytest.raises(Exception, match="components in one table"):
        longer = spark.createDataFrame([(2, [0.5] * 32, 1, "x")], SCHEMA)
        compress_vectors(table.union(longer), "vec_id", "embedding")
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(table, "vec_id", "embedding", parts=5)
    with pytest.raises(Exception, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e12] * 16, 1, "x")], SCHEMA), "vec_id", "embedding")
