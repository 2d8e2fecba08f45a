"""Cheapest edits that make the roles of a conversation legal, by iterative-deepening A*.

A legal conversation is empty, or an optional system message followed by pairs of user and
assistant. Each message is deleted, kept or given another role, and messages may be inserted before
it. The search tries edits depth-first in ASCII order within a cost bound and raises the bound to the
least cost that exceeded it. What a state has failed with is remembered, across bounds and entries,
as a lower bound on its cost. The first path found is the cheapest, and the first of equals in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

# States: nothing said yet, or the role of the last message.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
         (USER, "a"): ASSISTANT}
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# What may still be missing after the last message: nothing, or the inserts that complete a pair.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
FORCED = "x"


def code(role: str, forced: bool, truncated: bool) -> str:
    """One letter per message: ``x`` if it must go, else its role's initial (``-`` for roles that
    no conversation has), as a capital if the text is truncated."""
    if forced:
        return FORCED
    initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
    return {"s": "S", "u": "U", "a": "A", "-": "_"}[initial] if truncated else initial


def next_spoken(state: int) -> str:
    """The role that an inserted or changed message takes."""
    return "assistant" if state == USER else "user"


def _moves(codes: str, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits in ASCII order with their cost, the next message and the next state."""
    yield "D", DELETE, i + 1, state
    spoken = AFTER[state, next_spoken(state)[0]]
    yield "I", INSERT, i, spoken
    if codes[i] != FORCED:
        extra = TRUNCATED if codes[i] in "SUA_" else 0
        kept = AFTER.get((state, codes[i].lower()))
        if kept is not None:
            yield "K", extra, i + 1, kept
        yield "R", REROLE + extra, i + 1, spoken


def _cheapest(codes: str, last: int) -> Iterator[tuple[int, str] | None]:
    """For each state before the messages: cost and edits that lead to state ``last`` after them."""
    ahead = [0]
    for letter in reversed(codes):
        ahead.append(ahead[-1] + (2 if letter in "xSUA_" else 1 if letter == "-" else 0))
    ahead.reverse()
    # Once a message is there, no later state is START; after a user or assistant, none is SYSTEM.
    dead = {state for state in STATES if last in (START, SYSTEM) and state > last}
    failed: dict[tuple[int, int], float] = {}

    def least(i: int, state: int) -> float:
        if state in dead or i == len(codes) and state != last:
            return inf
        return failed.get((i, state), ahead[i])

    def search(i: int, state: int, budget: float) -> str | None:
        if i == len(codes):
            return ""
        above = inf
        for edit, cost, j, after in _moves(codes, i, state):
            if cost + least(j, after) <= budget:
                found = search(j, after, budget - cost)
                if found is not None:
                    return edit + found
            above = min(above, cost + least(j, after))
        failed[i, state] = above
        return None

    for state in STATES:
        bound, found = least(0, state), None
        while found is None and bound < inf:
            found = search(0, state, bound)
            if found is None:
                bound = least(0, state)
        yield None if found is None else (int(bound), found)


@lru_cache(maxsize=50_000)
def cheapest_edits(codes: str) -> list[list[tuple[int, str] | None]]:
    """Cost and edits for each state before the messages and each one after them."""
    return [list(row) for row in zip(*(_cheapest(codes, last) for last in STATES))]
