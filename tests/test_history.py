"""Releases in force and sequences of games, against plain searches."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import pytest

from stayline.operators.history import frequent_sequences, release_dates, state_at_event
from stayline.plans import sessions


def test_the_latest_earlier_state_counts(spark):
    rng = random.Random(2)
    begin = dt.datetime(2024, 1, 1)
    moment = lambda: begin + dt.timedelta(hours=rng.choice([0, 6, 12]), days=rng.randrange(40))
    events = [(i, moment()) for i in range(500)]
    states = [(i, moment() + dt.timedelta(days=5) if i % 5 else None) for i in range(30)]
    found = state_at_event(spark.createDataFrame(events, "e bigint, at timestamp_ntz"), "at",
                           spark.createDataFrame(states, "s bigint, since timestamp_ntz"), "s", "since").collect()
    assert len(found) == len(events)
    for r in found:
        earlier = [(since, s) for s, since in states if since and since <= r["at"]]
        assert (r["since"], r["s"]) == max(earlier, default=(None, None))
    none = spark.createDataFrame([(1, None)], "s bigint, since timestamp_ntz")
    assert state_at_event(spark.createDataFrame(events, "e bigint, at timestamp_ntz"), "at", none, "s", "since").where("s IS NULL").count() == 500


def test_dates_of_releases(spark):
    texts = ['{"lastUpdate": "2024-02-29"}', '{"lastUpdate": "2024/03/01"}', '{"lastUpdate": "2024-02-30"}', "{}", "no json",
             '{"lastUpdate": "2024-03/01"}']
    rows = release_dates(spark.createDataFrame(list(enumerate(texts)), "release_id bigint, envelope string")).collect()
    assert [str(r.released_on) for r in rows] == ["2024-02-29", "2024-03-01", "None", "None", "None", "None"]


def _supported(histories, owners, least):
    """All supported sequences, each grown from a shorter one that is supported."""
    def support(sequence):
        return sum(all(x in h for x in sequence) and all(h[a] < h[b] for a, b in zip(sequence, sequence[1:]))
                   for h in histories.values())
    games = {game for h in histories.values() for game in h}
    found, longer = {}, list(permutations(sorted(games), 2))
    while longer:
        counts = {s: support(s) for s in longer}
        kept = {s: n for s, n in counts.items() if n >= least}
        found |= kept
        longer = [(*s, g) for s in kept for g in sorted(games) if g not in s]
    return {s: (n, n / owners) for s, n in found.items()}


@pytest.mark.parametrize("min_share", [0.0, 0.1, 0.35])
def test_sequences_match_a_plain_search(spark, min_share):
    rng = random.Random(4)
    games = ["a", "b,", "c", "D", "d"]
    histories = {u: {g: rng.randrange(6) for g in rng.sample(games, rng.randrange(1, 5))} for u in range(40)}
    histories[99] = {g: i for i, g in enumerate(games + [f"g{i}" for i in range(300)])}  # a very active player
    rows = [(u, g, t) for u, h in histories.items() for g, t in h.items()]
    found = frequent_sequences(spark.createDataFrame(rows, "u bigint, g string, t int"), "u", "g", "t", min_share).collect()
    least = max(2, next(n for n in range(100) if n / len(histories) >= min_share))
    small = {u: {g: t for g, t in h.items() if g in games} for u, h in histories.items()}
    assert {tuple(r["items"]): (r.owners, r.share) for r in found} == _supported(small, len(histories), least)


def test_game_sequences_of_the_log(spark, tables):
    rows = sessions.frequent_game_sequences(spark, tables).collect()
    players = Counter({tuple(r.games): r.players for r in rows})
    assert players and all(players[s[:i] + s[i + 1:]] >= n for s, n in players.items() if len(s) > 2 for i in range(len(s)))
