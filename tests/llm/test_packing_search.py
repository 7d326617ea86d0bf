"""The search for a packing goes on for as long as it saves sequences."""

from __future__ import annotations

import random

from riskframe.llm import packing


def test_islands_evolve_while_sequences_are_saved(monkeypatch):
    lengths, calls = [10] * 10, []

    def every_third_saves_one(mother, father, lengths, capacity, rng):
        calls.append(1)
        best = min(mother, father, key=len)
        return [best[0] + best[1], *best[2:]] if len(calls) % 3 == 0 else list(best)

    monkeypatch.setattr(packing, "crossover", every_third_saves_one)
    alone = [[i] for i in range(10)]
    found = packing.evolve([list(alone), list(alone)], lengths, 20, 4, random.Random(1))
    assert len(found[0]) == 5 and len(calls) == 15


def test_islands_rest_without_gain(monkeypatch):
    monkeypatch.setattr(packing, "crossover", lambda mother, *rest: list(mother))
    alone = [[i] for i in range(10)]
    assert len(packing.evolve([list(alone), list(alone)], [10] * 10, 20, 4, random.Random(1))[0]) == 10
