"""Survival curves and the log-rank test, on worked examples and against a plain loop."""

import math
import random

import pytest

from stayline.operators.survival import chi_square_tail, duration_counts, log_rank_test, survival_curve
from stayline.plans import sessions

SCHEMA = "tier string, days bigint, ended int"


def test_curve_of_a_worked_example(spark):
    # durations 2, 3, 3+, 5, 8+ where + marks those still going; the second group all ends
    rows = [("a", 2, 1), ("a", 3, 1), ("a", 3, 0), ("a", 5, 1), ("a", 8, 0), ("b", 1, 1), ("b", 4, 1)]
    curve = survival_curve(duration_counts(spark.createDataFrame(rows, SCHEMA), "tier", "days", "ended"), "tier", "days")
    found = {(r.tier, r.days): r for r in curve.collect()}
    assert {k: (r.at_risk, r.lapsed, r.censored) for k, r in found.items()} == {
        ("a", 2): (5, 1, 0), ("a", 3): (4, 1, 1), ("a", 5): (2, 1, 0), ("a", 8): (1, 0, 1), ("b", 1): (2, 1, 0), ("b", 4): (1, 1, 0)}
    assert [found["a", d].survival for d in (2, 3, 5, 8)] == pytest.approx([0.8, 0.6, 0.3, 0.3])
    spread = 1.96 * math.sqrt(1 / 20 + 1 / 12)
    assert (found["a", 3].lower, found["a", 3].upper) == pytest.approx((0.6 * (1 - spread), min(1, 0.6 * (1 + spread))))
    last = found["b", 4]
    assert (last.survival, last.lower, last.upper) == (0, 0, 0)


def _log_rank_of_two(rows):
    """The statistic of two groups, duration by duration."""
    names = sorted({r[0] for r in rows})
    difference = variance = 0
    for t in sorted({days for _, days, ended in rows if ended}):
        risk = [r for r in rows if r[1] >= t]
        n, n1 = len(risk), sum(r[0] == names[0] for r in risk)
        d, d1 = (sum(r[1] == t and r[2] for r in group) for group in (risk, [r for r in risk if r[0] == names[0]]))
        difference += d1 - d * n1 / n
        variance += d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1) if n > 1 else 0
    return difference ** 2 / variance


def test_log_rank_equals_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [(tier, min(int(rng.expovariate(rate)), 12), int(rng.random() < 0.8)) for tier, rate in (("a", 0.2), ("b", 0.4))
            for _ in range(60)]
    found = log_rank_test(spark.createDataFrame(rows + [(None, 3, 1)], SCHEMA), "tier", "days", "ended").collect()
    wanted = _log_rank_of_two(rows)
    assert [r.chi_square for r in found] == pytest.approx([wanted, wanted])
    assert found[0].p_value == pytest.approx(math.erfc(math.sqrt(wanted / 2)), abs=1e-6)
    assert sum(r.expected_lapsed for r in found) == pytest.approx(sum(r[2] for r in rows))
    assert [r.players for r in found] == [60, 60]


def test_three_groups_and_undefined_statistics(spark):
    rng = random.Random(5)
    rows = [(tier, rng.randrange(9), 1) for tier in "abc" for _ in range(40)]
    test = lambda rows: log_rank_test(spark.createDataFrame(rows, SCHEMA), "tier", "days", "ended").collect()
    three = test(rows)
    # naming the groups otherwise changes nothing, and equal groups do not differ
    assert test([("z" if r[0] == "a" else r[0], *r[1:]) for r in rows])[0].chi_square == pytest.approx(three[0].chi_square)
    same = test([(tier, days, 1) for tier in "abc" for days in range(30)])
    assert same[0].chi_square == pytest.approx(0, abs=1e-9) and same[0].p_value == 1
    assert test([("a", 1, 1), ("a", 2, 0)])[0].chi_square is None
    assert test([("a", 1, 0), ("b", 5, 1)])[0].p_value is None
    assert test([]) == []


def test_tail_of_the_chi_square_distribution():
    # upper 5% points from the usual tables
    for degrees, point in {1: 3.841, 2: 5.991, 3: 7.815, 4: 9.488, 7: 14.067}.items():
        assert chi_square_tail(point, degrees) == pytest.approx(0.05, abs=2e-5)


def test_tiers_of_players(spark, tables):
    curve = sessions.player_lapse_survival(spark, tables).where("tier <> 'All'").collect()
    found = {r.tier: r for r in sessions.tier_lapse_test(spark, tables).collect()}
    assert {tier: r.lapsed for tier, r in found.items()} == {
        tier: sum(r.lapsed for r in curve if r.tier == tier) for tier in {r.tier for r in curve}}
    assert sum(r.expected_lapsed for r in found.values()) == pytest.approx(sum(r.lapsed for r in found.values()))
