"""Whole texts as numpy arrays inside tasks: batches, word hashes, shingles and scratch tables.

Texts travel as Arrow batches. A batch is cut into pieces of a few megabytes, so the
arrays a task holds do not depend on the batch or the table; a single longer text makes a
piece of its own. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.settings import job_dir

PIECE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# One fixed random 64-bit value per byte; A-Z share those of a-z.
_CODE = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def fold(doc_id: Column, parts: int) -> Column:
    """crc32 of an id's decimal text, modulo ``parts``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(-1))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder once and read it back."""
    path = job_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return batch[column].fill_null("").to_pylist()


def raw_bytes(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch as one UTF-8 byte array, and the offsets of each text in it."""
    texts = batch[column].cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case; all others stay."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values (the splitmix64 finaliser)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES + (PIECE_BYTES >> 1))
        factors = np.full((2, size), _BASE, np.uint64)
        factors[1] = pow(_BASE, -1, 2**64)
        factors[:, 0] = 1
        _POWERS[:] = list(np.cumprod(factors, axis=1, dtype=np.uint64))
    return _POWERS[0], _POWERS[1]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words ``[^\\x20\\x09-\\x0D]+`` with A-Z lowered, in text order,
    and the offsets of each text's words among them.

    Each word's hash is a difference of prefix sums of a polynomial over its bytes, so the
    work is a few passes over the bytes, whatever the words are.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    edge = np.ones(n + 1, bool)
    edge[1:n] = _SPACE[data[:-1]]
    edge[offsets] = True
    inside = ~_SPACE[data]
    starts = np.flatnonzero(edge[:n] & inside)
    stop = np.ones(n, bool)
    stop[:-1] = _SPACE[data[1:]]
    stop[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(stop & inside) + 1
    power, inverse = _powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODE[data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, repeats included, and their offsets.
    A text with fewer words has one run of all its words; one without words has none."""
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(out[-1]) - out[text] + offsets[text]
    last = offsets[text + 1]
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        here = first + k < last
        total += np.where(here, padded[first + k] * np.uint64(2 * k + 3), np.uint64(k + 1))
        total = mix(total)
    return total, out


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of equal values of ``key`` in a sorted stream of batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)
