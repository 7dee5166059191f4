"""The search for fewer sequences, against trying every packing."""

import random

import numpy as np
import pytest

from stockpulse.llm import packing


def histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1).astype(np.int64)


def fewest(lengths, capacity):
    lengths = sorted(lengths, reverse=True)

    def fits(i, rooms, seen):
        if i == len(lengths) or (i, rooms) in seen:
            return i == len(lengths)
        seen.add((i, rooms))
        smaller = (tuple(sorted([*rooms[:k], room - lengths[i], *rooms[k + 1 :]])) for k, room in enumerate(rooms) if room >= lengths[i])
        return any(fits(i + 1, rest, seen) for rest in smaller)

    return next(n for n in range(len(lengths) + 1) if fits(0, (capacity,) * n, set()))


def check(lengths, capacity, fillings):
    assert sorted(n for f in fillings for n in f.lengths * f.times) == sorted(lengths)
    assert all(sum(f.lengths) <= capacity for f in fillings)
    return sum(f.times for f in fillings)


def test_search_beats_best_fit():
    lengths = [10, 9, 8, 8, 7, 6, 5, 5]
    counts = histogram(lengths, 20)
    assert check(lengths, 20, packing.best_fit(counts, 20)) == 4
    assert check(lengths, 20, packing.plan_fillings(counts, 20)) == 3


@pytest.mark.parametrize("capacity", [10, 20, 37])
def test_small_cases_take_the_fewest_sequences(capacity):
    r = random.Random(capacity)
    for _ in range(150):
        low, high = r.choice([(1, capacity), (capacity // 5, capacity // 2 + 1)])
        lengths = [r.randint(low, high) for _ in range(r.randint(0, 12))]
        assert check(lengths, capacity, packing.plan_fillings(histogram(lengths, capacity), capacity)) == fewest(lengths, capacity)


def test_search_stops_at_its_bound():
    lengths = np.random.default_rng(0).integers(600, 1100, 20_000).tolist()
    counts = histogram(lengths, 2048)
    found = check(lengths, 2048, packing.plan_fillings(counts, 2048, steps=50))
    assert found <= check(lengths, 2048, packing.best_fit(counts, 2048))
