"""Find secrets in texts: credentials by their form, and other strings by their entropy.

Known forms are assignments to a password-like name, access keys and long hexadecimal
strings. Besides, every run of 20 or more letters, digits and ``+/_-=`` that mixes letters
with digits is a candidate: a window slides over it while character counts and their
entropy are kept up to date, and the windows that look random for their character class
mark a span. An allow-list suppresses candidates that are known to be harmless: identifiers
with dashes in fixed places, numbers with separators, file paths and repeated patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelscope.llm.texts import pieces, strings


class Span(NamedTuple):
    kind: str
    start: int
    end: int


KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
# Each match of the last two is a whole run, so the least length can stand in the pattern.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Least entropy, in bits a character, at which a window of a class looks random.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.4),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
)
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUID
    re.compile(r"[0-9+/_=-]+"),  # numbers, dates, rules
    re.compile(r"/?([A-Za-z]+[0-9]{0,4}[/_=-]+)+[A-Za-z]*[0-9]{0,4}"),  # paths and names of words
    re.compile(r"(.{1,8})\1{2,}.{0,8}"),  # repeated patterns
)

_TERM = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]
_LEVEL = log2(WINDOW)


def random_span(text: str, least: float) -> tuple[int, int] | None:
    """Start and end of what the windows with an entropy of ``least`` bits or more cover."""
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0  # total: sum of n * log2(n) over the counts n
    for i, new in enumerate(text):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        if i >= WINDOW - 1:
            if _LEVEL - total / WINDOW >= least:
                first, last = (i - WINDOW + 1 if first is None else first), i + 1
            old = text[i - WINDOW + 1]
            n = counts[old]
            counts[old] = n - 1
            total += _TERM[n - 1] - _TERM[n]
    return None if first is None else (first, last)


def _random_part(text: str, start: int, end: int) -> tuple[int, int] | None:
    """Start and end of what looks random in a candidate."""
    word = text[start:end]
    if len(word) < WINDOW or not (any(c.isdigit() for c in word) and any(c.isalpha() for c in word)) or any(
            x.fullmatch(word) for x in ALLOWED):
        return None
    span = random_span(word, next(least for form, least in CLASSES if form.fullmatch(word)))
    return span and (start + span[0], start + span[1])


def _mixed(word: str) -> bool:
    return any(c.isdigit() for c in word) or not (word.islower() or word.isupper())


def _rests(text: str, start: int, end: int, known: list[Span]) -> Iterator[tuple[int, int]]:
    """What of a candidate belongs to a secret although the ``known`` spans in it leave it out: parts
    that look random, and letters and digits that go on right before or after a key or hexadecimal
    string. What stands before an assignment isn't part of it."""
    at, last = start, None
    for span in [*known, None]:
        upto = end if span is None else max(span.start, at)
        if upto > at and (span is None or span.kind != "assign"):
            found = [_random_part(text, at, upto)]
            if last and last.kind != "assign":
                found.append((at, _RUN.match(text, at, upto).end()))
            if span:
                found.append((upto - _RUN.match(text[at:upto][::-1]).end(), upto))
            found = [x for x in found if x and x[0] < x[1] and (x is found[0] or _mixed(text[x[0]:x[1]]))]
            if found:
                yield min(x[0] for x in found), max(x[1] for x in found)
        if span and span.end > at:
            at, last = span.end, span


_RUN = re.compile(r"[A-Za-z0-9]*")


def find_secrets(text: str) -> list[Span]:
    """All spans of one text by start, then kind; positions count code points. Spans of one
    kind don't overlap. Of a candidate that known forms cover in part, only the rest is told."""
    found = [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    known, first = sorted(found, key=lambda x: x.start), 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while first < len(known) and known[first].end <= start:
            first += 1
        inside = []
        for i in range(first, len(known)):
            if known[i].start >= end:
                break
            if known[i].end > start:
                inside.append(known[i])
        spans = _rests(text, start, end, inside) if inside else filter(None, [_random_part(text, start, end)])
        found += [Span("entropy", *x) for x in spans]
    return sorted(found, key=lambda x: (x.start, KINDS.index(x.kind)))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``documents (doc_id, text)``; a span is
    ``(kind, start, end)`` in code points, end exclusive. Null and empty texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in pieces(batches):
            spans = [[x._asdict() for x in find_secrets(t)] for t in strings(batch)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, "
                                "spans array<struct<kind string, start bigint, end bigint>>")


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mask`` and ``n_chars``, where
    there is one, counted anew. Rows stay, null texts too, and so do texts without a secret."""
    def clean(text: str | None) -> str | None:
        if not text or not (spans := find_secrets(text)):
            return text
        out, at = [], 0
        for span in spans:
            if span.start >= at:
                out += [text[at:span.start], mask]
            at = max(at, span.end)
        return "".join([*out, text[at:]])

    counted = "n_chars" in documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            old = batch["text"].to_pylist()
            new = [clean(x) for x in old]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array(new, pa.string())
            if counted:
                sizes = zip(old, new, batch["n_chars"].to_pylist(), strict=True)
                columns["n_chars"] = pa.array([n if a is b else len(b) for a, b, n in sizes], batch["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return documents.mapInArrow(run, documents.schema)
