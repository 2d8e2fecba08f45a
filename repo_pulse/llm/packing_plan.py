"""Which piece lengths go together in a sequence: the configuration linear program.

A configuration is a multiset of lengths that fits one sequence. The program asks for the
fewest sequences whose configurations cover every length as often as it occurs. Its input is
the histogram of lengths, so its cost depends on the capacity and not on the number of pieces.

Multiplicative weights solve it: every length class has a price that falls as the class gets
covered; each step prices out the best configuration with a knapsack over the classes and uses
it for a share of the demand. The fractional answer is rounded down. Classes are coarser than
lengths, so only the larger slots of a configuration take the longest pieces of their classes;
the smallest ones are chosen by best fit to the exact room left, and so are the pieces that
rounding leaves over.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

CLASSES = 256
SHARE = 0.25
STEPS = 3000
FITTED_SLOTS = 2


def _best_configuration(prices: np.ndarray, room: int) -> np.ndarray:
    """Classes (size in units = index + 1) of the most valuable set that fits ``room``."""
    value = np.zeros(room + 1)
    last = np.zeros(room + 1, dtype=np.int64)
    for r in range(1, room + 1):
        options = value[r - 1::-1][:len(prices)] + prices[:r]
        last[r] = options.argmax()
        value[r] = options[last[r]]
    chosen = np.zeros(len(prices), dtype=np.int64)
    while room > 0 and value[room] > 0:
        chosen[last[room]] += 1
        room -= last[room] + 1
    return np.where(prices > 0, chosen, 0)


def fractional_cover(demand: np.ndarray, steps: int = STEPS,
                     share: float = SHARE) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often each is used, by multiplicative weights.

    ``demand[i]`` pieces take ``i + 1`` of ``len(demand)`` units each.
    """
    wanted = demand > 0
    covered = np.zeros(len(demand))
    used: dict[bytes, float] = {}
    for _ in range(steps):
        if not wanted.any() or covered[wanted].min() >= 1:
            break
        prices = np.where(wanted & (covered < 1), np.exp(-covered / share), 0) \
            / np.maximum(demand, 1)
        chosen = _best_configuration(prices, len(demand))
        held = chosen > 0
        times = (share * demand[held] / chosen[held]).min()
        covered[held] += times * chosen[held] / demand[held]
        used[chosen.tobytes()] = used.get(chosen.tobytes(), 0.0) + times
    return [(np.frombuffer(k, np.int64), v) for k, v in used.items()]


class _Stock:
    """Pieces left per length, with the longest one up to a limit."""

    def __init__(self, counts: np.ndarray):
        self.left = {int(n): int(counts[n]) for n in np.flatnonzero(counts)}
        self.lengths = sorted(self.left)

    def longest(self, limit: int, taken: dict[int, int]) -> int:
        """Longest length up to ``limit`` of which more is left than ``taken``; 0 if none."""
        at = bisect_right(self.lengths, limit) - 1
        while at >= 0 and self.left[self.lengths[at]] <= taken.get(self.lengths[at], 0):
            at -= 1
        return self.lengths[at] if at >= 0 else 0

    def take(self, taken: dict[int, int], most: int) -> int:
        """Use up ``taken`` as often as the stock and ``most`` allow; return how often."""
        times = min([most, *(self.left[n] // k for n, k in taken.items())])
        for n, k in taken.items():
            self.left[n] -= k * times
            if not self.left[n]:
                del self.left[n]
                self.lengths.remove(n)
        return times


def _fill(stock: _Stock, slots: list[tuple[int, int]], capacity: int) -> dict[int, int]:
    """One sequence: a piece for each slot (shortest and longest length), then best fit."""
    taken: dict[int, int] = {}
    room = capacity
    for low, high in slots:
        length = stock.longest(min(high, room), taken)
        if length >= low:
            taken[length] = taken.get(length, 0) + 1
            room -= length
    while length := stock.longest(room, taken):
        taken[length] = taken.get(length, 0) + 1
        room -= length
    return taken


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Sequences as (pieces per length, number of such sequences), covering ``counts``.

    ``counts[n]`` is the number of pieces of length ``n`` (1 to ``capacity``).
    """
    stock, plan = _Stock(counts), []
    width = -(-capacity // CLASSES)
    classes = capacity // width
    size = np.minimum(-(-np.arange(1, capacity + 1) // width), classes)
    demand = np.bincount(size - 1, weights=counts[1:capacity + 1], minlength=classes)
    cover = sorted(fractional_cover(demand), key=lambda c: -int(np.flatnonzero(c[0]).max()))
    for chosen, times in cover:
        slots = [(int(i) * width + 1, (int(i) + 1) * width)
                 for i in np.flatnonzero(chosen)[::-1] for _ in range(chosen[i])]
        slots = slots[:max(1, len(slots) - FITTED_SLOTS)]
        whole = int(times)
        while whole and stock.lengths:
            taken = _fill(stock, slots, capacity)
            done = stock.take(taken, whole)
            plan.append((taken, done))
            whole -= done
    while stock.lengths:
        taken = _fill(stock, [], capacity)
        plan.append((taken, stock.take(taken, max(stock.left.values()))))
    return plan
