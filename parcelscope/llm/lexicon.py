"""A weighted lexicon that also recognises inflected and misspelled terms.

The terms form a trie. Levenshtein automata over it accept words with one edit, and the
intersection of both is made deterministic as words are read: each step is one lookup, and
most words end after a few letters.
"""

from __future__ import annotations

END = " "
LEAST_LENGTH = 5  # letters of a term that may be misspelled
MISSPELLED = 0.5  # share of a term's weight that a misspelling gets


class Lexicon:
    """``terms`` maps whole words, which end in a blank, and stems, which don't, to weights.

    A stem stands for all words that start with it. ``known`` words are never matched, however
    near to a term: ``closer`` isn't a misspelled ``loser``."""

    def __init__(self, terms: dict[str, float], known: set[str] = frozenset()):
        self.known = known
        self._children: list[dict[str, int]] = [{}]
        self._weight: list[float] = [0.0]
        self._depth: list[int] = [0]
        for term, weight in terms.items():
            node = 0
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._weight.append(0.0)
                    self._depth.append(self._depth[node] + 1)
                node = self._children[node][letter]
            self._weight[node] = max(self._weight[node], weight)
        # A state: (trie node, edits) pairs that the letters so far may have led to, and the
        # greatest weight of a stem among them.
        self._states: dict[tuple[frozenset, float], int] = {}
        self._contents: list[tuple[frozenset, float]] = []
        self._steps: list[dict[str, int]] = []
        self._value: list[float] = []
        self._number(self._closed({(0, 0)}), 0.0)

    def _closed(self, pairs: set[tuple[int, int]]) -> frozenset:
        """``pairs`` and those that a left-out letter leads to, without an edit where there is a way without."""
        missing = {(child, 1) for node, edits in pairs if not edits for letter, child in self._children[node].items() if letter != END}
        return frozenset(x for x in pairs | missing if not (x[1] and (x[0], 0) in pairs))

    def _number(self, pairs: frozenset, stem: float) -> int:
        if not pairs and not stem:
            return -1
        if (pairs, stem) not in self._states:
            self._states[pairs, stem] = len(self._contents)
            self._contents.append((pairs, stem))
            self._steps.append({})
            ends = [self._weight[self._children[node][END]] * (MISSPELLED if edits else 1) for node, edits in pairs
                    if END in self._children[node] and (not edits or self._depth[node] >= LEAST_LENGTH)]
            self._value.append(max([stem, *ends]))
        return self._states[pairs, stem]

    def _next(self, state: int, letter: str) -> int:
        pairs, stem = self._contents[state]
        after = set()
        for node, edits in pairs:
            if letter in self._children[node]:
                after.add((self._children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for x, child in self._children[node].items() if x != END)
        closed = self._closed(after)
        self._steps[state][letter] = self._number(closed, max([stem, *[self._weight[n] for n, edits in closed if not edits]]))
        return self._steps[state][letter]

    def weight(self, word: str) -> float:
        """The greatest weight of the terms that ``word`` may be, in lower case; 0 if there are none."""
        state = 0
        for letter in word:
            step = self._steps[state].get(letter)
            state = self._next(state, letter) if step is None else step
            if state < 0:
                return 0.0
        value = self._value[state]
        return 0.0 if value and word in self.known else value
