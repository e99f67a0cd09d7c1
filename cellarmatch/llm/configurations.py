"""Fit pieces of known lengths into as few fixed-size sequences as possible.

This is bin packing over a histogram, so its cost depends on the capacity and
not on the number of pieces. A *configuration* is a multiset of lengths that fit
one sequence together. The linear program asks how often to use each
configuration so that every length is covered with the fewest sequences in all.
It has far too many columns to write down. Multiplicative weights solve it
without doing so: every length has a price, knapsack dynamic programming finds
the most valuable configurations at these prices, they are used for a share of
what is left, and the prices of lengths that lag behind grow. Rounding down
leaves a few pieces for each configuration, which best fit places.
"""

from __future__ import annotations

import math

import numpy as np

ROUNDS = 20       # price updates
STEP = 0.4        # share of the remaining pieces that a configuration may take at once
LEARNING = 0.1    # how strongly prices react to uncovered shares
WORTHWHILE = 0.02  # a further solution must add this share of the sequences so far

Configuration = tuple[int, ...]


def price_table(prices: np.ndarray, capacity: int) -> list[int]:
    """Unbounded knapsack: for every room 0..capacity the length to put next
    in the most valuable filling, or 0 if nothing fits.

    Lengths without a positive price are not used.
    """
    lengths = np.flatnonzero(prices > 0)
    worth, value = np.zeros(capacity + 1), prices[lengths]
    following = [0] * (capacity + 1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    for room, n in enumerate(fitting):
        if n:
            total = value[:n] + worth[room - lengths[:n]]
            best = n - 1 - int(total[::-1].argmax())  # of equal values the longest piece
            if total[best] > worth[room - 1]:
                worth[room], following[room] = total[best], int(lengths[best])
            else:  # one unit stays empty
                worth[room], following[room] = worth[room - 1], following[room - 1]
    return following


def _filling(following: list[int], room: int) -> list[int]:
    lengths = []
    while following[room]:
        lengths.append(following[room])
        room -= lengths[-1]
    return lengths


def fractional(counts: np.ndarray, capacity: int) -> dict[Configuration, float]:
    """How often to use each configuration, by multiplicative weights."""
    left = counts.astype(float)
    weights = np.ones(capacity + 1)
    used: dict[Configuration, float] = {}
    for _ in range(ROUNDS):
        open_lengths = np.flatnonzero(left >= 1)
        if not len(open_lengths):
            break
        prices = np.zeros(capacity + 1)
        prices[open_lengths] = open_lengths / capacity * weights[open_lengths]
        following = price_table(prices, capacity)
        for length in open_lengths[::-1].tolist():
            filling = (length, *_filling(following, capacity - length))
            if sum(filling) < capacity:
                continue  # worth less than the best; its pieces wait for better prices
            need = {x: filling.count(x) for x in filling}
            times = STEP * min(left[x] / n for x, n in need.items())
            if times > 0:
                used[filling] = used.get(filling, 0.0) + times
                for x, n in need.items():
                    left[x] -= n * times
        share = left[open_lengths] / counts[open_lengths]
        weights[open_lengths] *= np.exp(LEARNING * (share - share.mean()))
    return used


def best_fit(counts: np.ndarray, capacity: int) -> dict[Configuration, int]:
    """Place pieces from long to short, each where the least room remains.

    Sequences with equal content are handled together, so many pieces of one
    length cost no more than one.
    """
    open_by_room: dict[int, list[list]] = {}
    rooms = np.zeros(capacity + 1, dtype=bool)

    def put(room: int, content: Configuration, times: int) -> None:
        open_by_room.setdefault(room, []).append([content, times])
        rooms[room] = True

    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            fits = rooms[length:].argmax() + length
            if rooms[fits]:
                content, times = open_by_room[fits].pop()
                rooms[fits] = bool(open_by_room[fits])
                per = min(fits // length, n)
                take = min(times, n // per)
                put(fits - per * length, content + (length,) * per, take)
                if times > take:
                    put(fits, content, times - take)
            else:
                per = min(capacity // length, n)
                take = n // per
                put(capacity - per * length, (length,) * per, take)
            n -= per * take
    packed: dict[Configuration, int] = {}
    for group in open_by_room.values():
        for content, times in group:
            packed[content] = packed.get(content, 0) + times
    return packed


def pack(counts: np.ndarray, capacity: int) -> dict[Configuration, int]:
    """Configurations and how many sequences use each; ``counts[n]`` pieces of
    length ``n`` are all placed.

    The program is solved, rounded down and solved again for what is left, until
    a solution adds little. Best fit places the rest. With few pieces of each length
    rounding can lose more than the program gains; then best fit places all.
    """
    plan: dict[Configuration, int] = {}
    left = counts.astype(np.int64).copy()
    while True:
        whole = {f: math.floor(t + 1e-9) for f, t in fractional(left, capacity).items() if t >= 1}
        for filling, times in whole.items():
            plan[filling] = plan.get(filling, 0) + times
            np.subtract.at(left, list(filling), times)
        if sum(whole.values()) <= WORTHWHILE * sum(plan.values()):
            break
    for filling, times in best_fit(left, capacity).items():
        plan[filling] = plan.get(filling, 0) + times
    return min(plan, best_fit(counts, capacity), key=lambda p: sum(p.values()))
