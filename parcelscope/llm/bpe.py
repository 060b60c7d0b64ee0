"""Byte-level BPE encoding and decoding by speculation and verification.

A greedy longest match proposes the tokens of a word. A sequence of tokens is what BPE
merging gives exactly if each adjacent pair is: if merging the bytes of the two tokens
gives the two again. All pairs of a batch's new words are tested at once; only the words
with a failing pair are merged exactly, merge by merge. Results are kept per word.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE; its special tokens are
recognised in the text as that library does by default.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from parcelscope.llm.texts import pieces, strings

# The split pattern of byte-level BPE vocabularies of this kind.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
KEPT_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such vocabularies: the byte's own
    where Latin-1 prints it, else the next free one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printed)]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Encoder and decoder of one vocabulary. Words met are kept, ``KEPT_WORDS`` at most."""

    def __init__(self, vocabulary: str):
        told = json.loads(vocabulary)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.ids = {as_bytes(k): v for k, v in told["model"]["vocab"].items() if k not in self.special}
        self.tokens = {v: k for k, v in self.ids.items()} | {v: k.encode() for k, v in self.special.items()}
        merges = [x.split(" ") if isinstance(x, str) else x for x in told["model"]["merges"]]
        # A merge's place in the list ranks it; ``made``: the place at which each token arises.
        size = max(self.tokens) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made = np.full(size, -1)
        self.ranks = {}
        for rank, (a, b) in enumerate(merges):
            a, b = as_bytes(a), as_bytes(b)
            self.ranks[a, b] = rank
            if self.made[token := self.ids[a + b]] < 0:
                self.made[token], self.left[token], self.right[token] = rank, self.ids[a], self.ids[b]
        pairs = np.array([(self.ids[a] * size + self.ids[b], rank) for (a, b), rank in self.ranks.items()], np.int64)
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.size, self.pair_keys, self.pair_ranks = size, pairs[:, 0], pairs[:, 1]
        # A token that its own bytes do not merge into is never proposed.
        self.proposed = {k: v for k, v in self.ids.items() if len(k) == 1 or self.merged(k) == [v]}
        # Lengths of the tokens that start with the same two bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.proposed:
            lengths.setdefault(token[:2], set()).add(len(token))
        self.lengths = {k: sorted(v, reverse=True) for k, v in lengths.items()}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, tuple[int, str, bytes]] = {}

    def merged(self, word: bytes) -> list[int]:
        """Exact merging: the pair of the lowest rank first, leftmost first.

        Pairs wait in a heap. A merge leaves its right part empty and offers the pairs that it
        makes, so a long word costs little more for each of its bytes than a short one."""
        end = len(word)
        parts = [word[i:i + 1] for i in range(end)]
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        waiting = [(rank, i) for i in range(end - 1) if (rank := self.ranks.get((parts[i], parts[i + 1]))) is not None]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            if j == end or self.ranks.get((parts[i], parts[j])) != rank:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = parts[i] + parts[j], b"", after[j]
            if after[i] < end:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < end and (rank := self.ranks.get((parts[left], parts[after[left]]))) is not None:
                    heappush(waiting, (rank, left))
        return [self.ids[x] for x in parts if x]

    def proposal(self, word: bytes) -> list[int]:
        out, at, end = [], 0, len(word)
        while at < end:
            for size in self.lengths.get(word[at:at + 2], ()):
                if (token := self.proposed.get(word[at:at + size])) is not None:
                    break
            else:
                size, token = 1, self.proposed[word[at:at + 1]]
            out.append(token)
            at += size
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of each pair of tokens gives the two tokens again.

        Undoes the merges of both tokens, latest first. The two parts that then meet at the
        border would have been merged there if that merge comes before those undone."""
        a, b = a.copy(), b.copy()
        fine = np.ones(len(a), bool)
        # The merges that took the present border parts away, on either side.
        gone_a, gone_b = np.full(len(a), len(self.ranks)), np.full(len(a), len(self.ranks))
        left = np.arange(len(a))
        while len(left):
            x, y = a[left], b[left]
            key = x * self.size + y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], len(self.ranks))
            # On a tie in time the leftmost of equal merges goes first, which is that of the left token.
            clash = (rank < gone_a[left]) & (rank <= gone_b[left]) & (rank < len(self.ranks))
            fine[left[clash]] = False
            undo_a = self.made[x] >= self.made[y]
            open_ = ~clash & ((self.made[x] >= 0) | (self.made[y] >= 0))
            one, two = left[open_ & undo_a], left[open_ & ~undo_a]
            gone_a[one] = self.made[a[one]]
            a[one] = self.right[a[one]]
            gone_b[two] = self.made[b[two]]
            b[two] = self.left[b[two]]
            left = left[open_]
        return fine

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not met so far."""
        words = list(words)
        raw = [x.encode() for x in words]
        tokens = [self.proposal(x) for x in raw]
        flat = np.fromiter((t for x in tokens for t in x), np.int64)
        word = np.repeat(np.arange(len(words)), [len(x) for x in tokens])
        if len(flat) > 1:
            inner = word[1:] == word[:-1]
            wrong = ~self.compatible(flat[:-1][inner], flat[1:][inner])
            for i in np.unique(word[1:][inner][wrong]).tolist():
                tokens[i] = self.merged(raw[i])
        for text, ids in zip(words, tokens, strict=True):
            self.known[text] = (len(ids), ",".join(map(str, ids)), b"".join(map(self.tokens.__getitem__, ids)))

    def split(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order."""
        if self.splitter is None or not any(x in text for x in self.special):
            return WORDS.findall(text)
        return [w for i, part in enumerate(self.splitter.split(text)) for w in ([part] if i % 2 else WORDS.findall(part))]

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, bytes]]:
        """For each text: the number of ids, the ids joined by commas, the decoded bytes."""
        words = [self.split(x) for x in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = set().union(*words) - self.known.keys()
        for x in new & self.special.keys():
            self.known[x] = (1, str(self.special[x]), x.encode())
        self.learn(sorted(new - self.special.keys()))
        for own in words:
            counts, ids, decoded = zip(*map(self.known.__getitem__, own), strict=True) if own else ((), (), ())
            yield sum(counts), ",".join(ids), b"".join(decoded)


_LOADED: dict[str, BytePairs] = {}


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file, on the driver's disk or, with a scheme, anywhere that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0] if "://" in path else Path(path).read_text(encoding="utf-8")


def encode_documents(documents: DataFrame, vocabulary: str, digests: bool = False) -> DataFrame:
    """Encode each text and decode it again.

    ``vocabulary`` is the content of a vocabulary file. Returns for every row of
    ``documents (doc_id, text)``: ``doc_id``, ``n_tokens``, ``ids`` (array of int) and
    ``decoded``; with ``digests``, instead of the last two their SHA-256 in lower-case hex
    (of the decimal ids joined by commas; of the decoded text in UTF-8). A null text counts
    as an empty one, which has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    name = hashlib.sha256(vocabulary.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _LOADED:
            _LOADED[name] = BytePairs(shared.value)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in pieces(batches):
            counts, ids, texts = zip(*_LOADED[name].encode(strings(batch)), strict=True)
            if digests:
                columns = [pa.array([digest(x.encode()) for x in ids]), pa.array([digest(x) for x in texts])]
            else:
                columns = [pa.array([[int(i) for i in x.split(",") if i] for x in ids], pa.list_(pa.int32())),
                           pa.array([x.decode(errors="replace") for x in texts])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), *columns],
                ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])])

    rows = documents.select("doc_id", "text")
    last = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens bigint, {last}")
