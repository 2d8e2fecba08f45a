"""Pairs of words that differ by one edit, by composing finite-state machines.

A word list becomes a minimal acyclic acceptor. Composing it with a transducer that copies symbols,
makes one edit and copies the rest, and then with the acceptor of the other words, accepts exactly
the wanted pairs. The composition is walked, not built: a state is a pair of acceptor states, and
dead ends are left as soon as the two acceptors have no symbol in common.
"""

from __future__ import annotations

from collections.abc import Iterator


class Acceptor:
    """Minimal acyclic acceptor of distinct words in ascending order."""

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        known: dict[tuple, int] = {}
        path: list[tuple[list[bool], dict[str, int]]] = [([False], {})]
        labels: list[str] = []

        def close(depth: int) -> None:
            """Fix all states on the path below ``depth``; equal ones become one state."""
            while len(path) > depth:
                (final,), arcs = path.pop()
                key = (final, *arcs.items())
                state = known.setdefault(key, len(self.arcs))
                if state == len(self.arcs):
                    self.final.append(final)
                    self.arcs.append(arcs)
                if labels:
                    path[-1][1][labels.pop()] = state
                else:
                    self.start = state

        last = ""
        for word in words:
            shared = 0
            while shared < len(last) and last[shared] == word[shared]:
                shared += 1
            close(shared + 1)
            for symbol in word[shared:]:
                labels.append(symbol)
                path.append(([False], {}))
            path[-1][0][0] = True
            last = word
        close(0)


def _spell(end: tuple | None) -> str:
    """The symbols of a linked path, last one first in the links."""
    symbols = []
    while end:
        end, symbol = end
        symbols.append(symbol)
    return "".join(reversed(symbols))


def _common(a: Acceptor, p: int, b: Acceptor, q: int) -> Iterator[str]:
    """Words that ``a`` accepts from state ``p`` and ``b`` from state ``q``."""
    stack = [(p, q, None)]
    while stack:
        p, q, read = stack.pop()
        if a.final[p] and b.final[q]:
            yield _spell(read)
        others = b.arcs[q]
        for symbol, after in a.arcs[p].items():
            if symbol in others:
                stack.append((after, others[symbol], (read, symbol)))


def replaced_pairs(words: Acceptor) -> Iterator[tuple[str, str]]:
    """Pairs of accepted words that differ in one symbol, each pair once."""
    stack = [(words.start, None)]
    while stack:
        state, read = stack.pop()
        arcs = list(words.arcs[state].items())
        for i, (symbol, after) in enumerate(arcs):
            stack.append((after, (read, symbol)))
            for other, state_after in arcs[i + 1:]:
                for rest in _common(words, after, words, state_after):
                    start = _spell(read)
                    yield start + symbol + rest, start + other + rest


def deleted_pairs(longer: Acceptor, shorter: Acceptor, follows: str = "") -> Iterator[tuple[str, str]]:
    """Pairs of a word in ``longer`` and one in ``shorter`` that lacks one of its symbols, each pair once.

    Of equal symbols in a row, the last counts as the deleted one. ``follows`` is the symbol that comes
    after all words, if they are parts of longer ones.
    """
    stack = [(longer.start, shorter.start, None)]
    while stack:
        p, q, read = stack.pop()
        for symbol, after in longer.arcs[p].items():
            for rest in _common(longer, after, shorter, q):
                if (rest or follows)[:1] != symbol:
                    start = _spell(read)
                    yield start + symbol + rest, start + rest
            if symbol in shorter.arcs[q]:
                stack.append((after, shorter.arcs[q][symbol], (read, symbol)))
