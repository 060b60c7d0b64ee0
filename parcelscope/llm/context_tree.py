"""Context-tree weighting over bytes: the model itself, on numpy arrays.

Each byte is coded as eight binary decisions. A node of the tree is a context of 0 to
``DEPTH`` bytes together with the bits of the present byte decided so far; it estimates the
next bit from its training counts by the Krichevsky-Trofimov rule. A node's estimate is
mixed with that of the longer contexts below it, weighted by how well either coded the
training data. Where a longer context was not seen, the mixture ends at the last one seen.
The probabilities of the 256 bytes that may follow a context always sum to one.

A gram is a context and its next byte in one 64-bit number, the newest byte lowest.
"""

from __future__ import annotations

import numpy as np

DEPTH = 5
OUTSIDE = 0xFF  # stands before and after a text; UTF-8 never has it
SHARED = 1  # contexts of up to so many bytes are few, however many texts there are
NO_GRAM = np.uint64(2**64 - 1)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gram at each byte and at the end of each text, and the offsets of each text's."""
    lengths = np.diff(offsets)
    line = np.full(len(data) + (DEPTH + 1) * len(lengths), OUTSIDE, np.uint8)
    text = np.repeat(np.arange(len(lengths)), lengths)
    line[np.arange(len(data)) + DEPTH + (DEPTH + 1) * text] = data
    codes = np.zeros(len(line), np.uint64)
    for back in range(DEPTH, -1, -1):
        codes <<= np.uint64(8)
        codes[back:] |= line[:len(line) - back]
    inside = np.ones(len(line), bool)
    starts = offsets[:-1] + (DEPTH + 1) * np.arange(len(lengths))
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return codes[inside], offsets + np.arange(len(offsets))


def shorter(codes: np.ndarray, depth: int) -> np.ndarray:
    """Grams with their contexts cut to ``depth`` bytes."""
    return codes & np.uint64((1 << 8 * (depth + 1)) - 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0, by Stirling's series after a shift by 6."""
    y = x + 6
    return ((y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3)
            - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)))


def _coded(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the probability that the estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - 1.1447298858494002


def _weighed(bit: int, codes: list[np.ndarray], counts: list[np.ndarray], beneath: np.ndarray | None = None) -> tuple:
    """The tree's nodes with ``bit`` bits of the present byte decided. For each depth: the
    node of each gram, how often 0 and 1 followed at each node, its place among the nodes of
    the depth above and the weight of its own estimate; last, ``beneath`` and its nodes.

    ``beneath`` is ln of the probability that the longer contexts give to what each node of
    depth ``SHARED`` saw. It is summed over the grams at hand unless given."""
    first, of, zeros, ones = [], [], [], []
    for grams_, n in zip(codes, counts, strict=True):
        node = grams_ >> np.uint64(8 - bit)
        new = np.concatenate([[True], node[1:] != node[:-1]]) if len(node) else np.zeros(0, bool)
        start = np.flatnonzero(new)
        one = np.where((grams_ >> np.uint64(7 - bit)) & np.uint64(1) == 1, n, 0).astype(float)
        first.append(node[start])
        of.append(np.cumsum(new) - 1)
        ones.append(np.add.reduceat(one, start) if len(start) else np.zeros(0))
        zeros.append((np.add.reduceat(n.astype(float), start) if len(start) else np.zeros(0)) - ones[-1])
    parent = [None] + [np.searchsorted(first[d - 1], shorter(first[d] << np.uint64(8 - bit), d - 1) >> np.uint64(8 - bit))
                       for d in range(1, len(first))]
    # From the longest contexts up: a node's own code against that of its children.
    own = [np.ones(len(x)) for x in first]
    whole = _coded(zeros[-1], ones[-1])
    for d in range(len(first) - 2, -1, -1):
        alone, below = _coded(zeros[d], ones[d]), np.bincount(parent[d + 1], whole, len(first[d]))
        if d == SHARED:
            below = beneath = below if beneath is None else beneath
        both = np.logaddexp(alone, below)
        own[d], whole = np.exp(alone - both), both - np.log(2)
    return of, zeros, ones, parent, own, first[SHARED], beneath


def by_depth(codes: np.ndarray, counts: np.ndarray, depth: int = DEPTH) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Sorted grams of contexts of 0 to ``depth`` bytes with their counts, from any grams of ``depth``."""
    found_codes, found_counts = [], []
    for d in range(depth, -1, -1):
        codes = shorter(codes, d)
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
        start = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, int)
        codes, counts = codes[start], np.add.reduceat(counts, start) if len(start) else counts
        found_codes.insert(0, codes)
        found_counts.insert(0, counts)
    return found_codes, found_counts


def evidence(codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each bit, nodes of depth ``SHARED`` and what these grams add to their ``beneath``."""
    tree = by_depth(codes, counts)
    return [_weighed(bit, *tree)[-2:] for bit in range(8)]


class ContextTree:
    """``codes[d]``: the sorted grams of contexts of d bytes, ``counts[d]``: how often each
    was seen. Every gram's shorter forms are there too.

    With ``beneath``, one array for each bit, the grams of more than ``SHARED`` context bytes
    may be those of some contexts only: all that end in the same ``SHARED + 1`` bytes. The
    tree then knows these contexts as the whole tree would."""

    def __init__(self, codes: list[np.ndarray], counts: list[np.ndarray], beneath: list[np.ndarray] | None = None):
        self.codes = codes
        # chances[d][i, k]: probability that bit k of a byte is 1, at the node of gram i.
        self.chances = [np.full((len(c), 8), 0.5, np.float32) for c in codes]
        for bit in range(8):
            of, zeros, ones, parent, own, *_ = _weighed(bit, codes, counts, beneath and beneath[bit])
            mixed, rest = np.zeros(len(own[0])), np.ones(len(own[0]))
            for d in range(len(codes)):
                estimate = (ones[d] + 0.5) / (zeros[d] + ones[d] + 1)
                if d:
                    mixed, rest = mixed[parent[d]], rest[parent[d]]
                self.chances[d][:, bit] = (mixed + rest * estimate)[of[d]]
                mixed, rest = mixed + rest * own[d] * estimate, rest * (1 - own[d])

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 of each gram's last byte's probability in its context: bit by bit, each at the
        node of the longest context seen with the bits before."""
        total = np.zeros(len(codes))
        for bit in range(8):
            chance, open_ = np.full(len(codes), 0.5), np.ones(len(codes), bool)
            for d in range(len(self.codes) - 1, -1, -1):
                if not len(self.codes[d]) or not open_.any():
                    continue
                node = shorter(codes[open_], d) >> np.uint64(8 - bit)
                at = np.minimum(np.searchsorted(self.codes[d], node << np.uint64(8 - bit)), len(self.codes[d]) - 1)
                seen = self.codes[d][at] >> np.uint64(8 - bit) == node
                here = np.flatnonzero(open_)[seen]
                chance[here] = self.chances[d][at[seen], bit]
                open_[here] = False
            one = (codes >> np.uint64(7 - bit)) & np.uint64(1) == 1
            total += np.log10(np.where(one, chance, 1 - chance))
        return total


class GramTable:
    """A hash table of grams and their values; a number of free places ends each search."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(codes) * 2).bit_length())
        size = 1 << self.bits
        self.keys, self.values = np.full(size, NO_GRAM), np.zeros(size, np.float32)
        place, left = self._place(codes), np.arange(len(codes))
        while len(left):
            free = self.keys[place[left]] == NO_GRAM
            self.keys[place[left[free]]] = codes[left[free]]  # of several for one place, the last stays
            done = self.keys[place[left]] == codes[left]
            self.values[place[left[done]]] = values[left[done]]
            left = left[~done]
            place[left] = (place[left] + 1) & (size - 1)

    def _place(self, codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each gram's value, 0 for those that the table lacks, and whether it has them."""
        place = self._place(codes)
        key = self.keys[place]
        out, known = self.values[place].astype(float), key == codes
        left = np.flatnonzero(~known)
        out[left] = 0
        place, key = place[left], key[left]
        while len(left := left[more := key != NO_GRAM]):
            place = (place[more] + 1) & (len(self.keys) - 1)
            key = self.keys[place]
            hit = key == codes[left]
            out[left[hit]], known[left[hit]] = self.values[place[hit]], True
            left, place, key = left[~hit], place[~hit], key[~hit]
        return out, known
