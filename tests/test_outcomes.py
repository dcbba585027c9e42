"""The strike replay against a plain replay in Python. Strikes and combatants are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from lodestar.operators.replay import falls_in_order
from lodestar.session import write_table

T0 = dt.datetime(2026, 1, 1)


def played(combatants: list[tuple], strikes: list[tuple]) -> tuple[set[tuple], set[int]]:
    """End states and rejected strikes, from (id, hp, alive) and (strike, attacker, target, amount, time)."""
    hp, alive = {c: h for c, h, _ in combatants}, {c: a for c, _, a in combatants}
    fell, taken, rejected = {}, dict.fromkeys(hp, 0), set()
    for strike, attacker, target, amount, _ in sorted(set(strikes), key=lambda s: (s[4], s[0])):
        if not (alive.get(attacker) and alive.get(target)):
            rejected.add(strike)
        elif amount is not None and amount > 0:
            taken[target] += amount
            if hp[target] is not None:
                hp[target] = max(0, hp[target] - amount)
                if hp[target] == 0:
                    alive[target], fell[target] = False, strike
    return {(c, hp[c], alive[c], fell.get(c), taken[c]) for c in hp}, rejected


def chain(n: int) -> list[tuple]:
    """Each one strikes the next, who is dead by then if the one before it was not."""
    return [(i, i, i + 1, 10) for i in range(n)]


@pytest.mark.parametrize("replayed, n", [(500_000, 3000), (0, 4)])
def test_chains_of_falls(spark, replayed, n):
    balances = spark.range(n + 1).select("id", F.lit(10).alias("balance"))
    falls = falls_in_order(balances, spark.createDataFrame(chain(n), "at long, src long, dst long, amount int"), replayed)
    assert {tuple(r) for r in falls.collect()} == {(i + 1, i) for i in range(0, n, 2)}


def test_limits_alone_give_the_same_falls(spark):
    rng = random.Random(9)
    balances = spark.createDataFrame([(i, rng.choice([10, 40])) for i in range(20)], "id long, balance int")
    events = spark.createDataFrame([(i, rng.randrange(20), rng.randrange(20), rng.randrange(1, 12)) for i in range(150)], "at long, src long, dst long, amount int")
    by_rounds, by_replay = (sorted(map(tuple, falls_in_order(balances, events, n).collect())) for n in (0, 1000))
    assert by_rounds == by_replay and len(by_replay) > 5


def test_accounts_that_outlast_their_events_are_left_out(spark, monkeypatch):
    written = []
    monkeypatch.setattr("lodestar.operators.replay.write_table", lambda df, name: written.append((name, t := write_table(df, name))) or t)
    balances = spark.createDataFrame([(1, 5), (2, 100), (3, None), (4, 0)], "id long, balance int")
    events = spark.createDataFrame([(1, 2, 1, 5), (2, 1, 2, 99), (3, 2, 3, 9), (4, 2, 4, 1), (5, 9, 1, 5)], "at long, src long, dst long, amount int")
    assert {tuple(r) for r in falls_in_order(balances, events).collect()} == {(1, 1), (4, 4)}
    assert {r["dst"] for r in written[0][1].collect()} == {1, 4}


def test_small_groups_need_no_limits(spark, monkeypatch):
    written = []
    monkeypatch.setattr("lodestar.operators.replay.write_table", lambda df, name: written.append(name) or write_table(df, name))
    balances = spark.range(5).select("id", F.lit(10).alias("balance"))
    assert falls_in_order(balances, spark.createDataFrame(chain(4), "at long, src long, dst long, amount int")).count() == 2
    assert written.count("replay-events") == 1 and "replay-limits" not in written


@pytest.mark.parametrize("replayed", [500_000, 0])
def test_unknown_and_repeated_accounts(spark, replayed):
    """Events without a known side don't count; those on an account listed twice count twice."""
    balances = spark.createDataFrame([(1, 50), (2, 10), (2, 10), (3, 10), (None, 5)], "id long, balance int")
    events = spark.createDataFrame([(1, None, 3, 10), (2, 1, None, 10), (3, 9, 3, 10), (4, 1, 2, 5), (5, 1, 2, 5), (6, 1, 3, None), (7, 2, 3, 10)],
                                   "at long, src long, dst long, amount int")
    assert {tuple(r) for r in falls_in_order(balances, events, replayed).collect()} == {(2, 4)}
