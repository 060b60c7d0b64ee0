"""Lempel-Ziv phrase fingerprints: how much of one text's material compresses another.

A text is parsed into dictionary phrases as LZ78 compression does: each phrase is the
shortest string from the present position on that is not in the text's dictionary yet, and
joins it. Texts that share passages share phrases. The fingerprint keeps the smallest
hashes of the phrase set, from which the overlap of two sets is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelscope.llm.texts import pieces, strings, word_hashes

SIGNATURE = 64


def phrases(text: str) -> set[str]:
    """Dictionary phrases of a text. What is left at its end is a phrase met before."""
    known: set[str] = set()
    phrase = ""
    for letter in text:
        phrase += letter
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


def fingerprint(text: str) -> str:
    """The ``SIGNATURE`` smallest distinct 32-bit hashes of the phrases, ascending, eight hex
    digits each; fewer for a text of few phrases, and none for an empty text. A-Z count as a-z."""
    if not text:
        return ""
    # All phrases side by side, as words: a zero byte parts them, and white space within
    # a phrase gives way to bytes that UTF-8 never has.
    joined = "\x00".join(phrases(text)).encode("utf-8", "surrogatepass").translate(_SOLID)
    hashes, _ = word_hashes(np.frombuffer(joined, np.uint8), np.array([0, len(joined)]))
    least = np.unique(hashes >> np.uint64(32))[:SIGNATURE]
    return least.astype(">u4").tobytes().hex()


_SOLID = bytes.maketrans(bytes([0, 9, 10, 11, 12, 13, 32]), bytes([32, 0xF8, 0xF9, 0xFA, 0xFB, 0xFC, 0xFD]))


def likeness(one: str, other: str) -> float:
    """Estimated share of common phrases in the union of two texts' phrases, 0 to 1: the share
    of common hashes among the ``SIGNATURE`` smallest of both. Two empty texts are alike."""
    if one == other:
        return 1.0
    a, b = ({x[i:i + 8] for i in range(0, len(x), 8)} for x in (one, other))
    least = sorted(a | b)[:SIGNATURE]
    return sum(x in a and x in b for x in least) / len(least)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``documents (doc_id, text)``. A null text
    counts as an empty one; equal texts have equal fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(fingerprint, strings(batch)), pa.string())], ["doc_id", "fingerprint"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, fingerprint string")


def compare_texts(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``rows`` with fingerprints in place of texts: ``fingerprint`` for the column ``text``, and for
    each column in ``others`` its own (``<name>_fingerprint``) and their likeness (``<name>_likeness``).
    Null texts count as empty ones. A text met again in the next row isn't parsed again."""
    kept = [x for x in rows.columns if x not in (text, *others)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = lru_cache(maxsize=len(others) + 1)(fingerprint)
        for batch in pieces(batches, text):
            found = [[once(x) for x in row] for row in zip(*[strings(batch, x) for x in (text, *others)], strict=True)]
            own, *rest = zip(*found, strict=True)
            columns = {**{x: batch[x] for x in kept}, "fingerprint": pa.array(own, pa.string())}
            for name, prints in zip(others, rest, strict=True):
                columns[f"{name}_fingerprint"] = pa.array(prints, pa.string())
                columns[f"{name}_likeness"] = pa.array(map(likeness, own, prints), pa.float64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join([*[f"{x} {kinds[x]}" for x in kept], "fingerprint string", *[
        f"{x}_fingerprint string, {x}_likeness double" for x in others]]))
