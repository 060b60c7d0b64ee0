"""Fill-in-the-middle training texts: a middle part moves to the end, behind markers.

A text is cut at two places into prefix, middle and suffix. In the form ``psm`` it becomes
``<P>prefix<S>suffix<M>middle``, in the form ``spm`` ``<S>suffix<P>prefix<M>middle``, and some
texts stay ``plain``. Texts are kept as compressed frames (:mod:`parcelscope.llm.frames`): moving
a part decompresses only the frames that a cut goes through, and digests read frame after frame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelscope.llm.frames import Frame, cut, find, length, pack, unpack
from parcelscope.llm.texts import pieces, strings

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAMES = "array<struct<end: bigint, data: binary>>"


def choices(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers drawn from a document's id: two for the cuts, two for the form."""
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(drawn[i:i + 4]) for i in range(0, 16, 4)]


def rearrange(text: list[Frame], drawn: list[int], plain_percent: int, spm_percent: int,
              ) -> tuple[str, int | None, int | None, list[Frame]]:
    """Form, lengths of prefix and middle (null if plain) and frames of the new text."""
    n = length(text)
    if not n or drawn[2] % 100 >= 100 - plain_percent or any(find(text, x) >= 0 for x in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", None, None, text
    first, second = sorted(x % (n + 1) for x in drawn[:2])
    prefix, suffix = [PREFIX, *cut(text, 0, first)], [SUFFIX, *cut(text, second, n)]
    form = "spm" if drawn[3] % 100 < spm_percent else "psm"
    moved = suffix + prefix if form == "spm" else prefix + suffix
    return form, first, second - first, pack([*moved, MIDDLE, *cut(text, first, second)])


def restore(text: list[Frame], form: str) -> list[Frame]:
    """The text that :func:`rearrange` gave this form."""
    if form == "plain":
        return text
    second, third, size = find(text, PREFIX if form == "spm" else SUFFIX), find(text, MIDDLE), len(MIDDLE)
    one, other = cut(text, size, second), cut(text, second + size, third)
    prefix, suffix = (other, one) if form == "spm" else (one, other)
    return pack([*prefix, *cut(text, third + size, length(text)), *suffix])


def digest(text: Iterable[Frame]) -> str:
    """SHA-256 of a text in UTF-8, in lower-case hexadecimal."""
    out = sha256()
    for frame in text:
        out.update(unpack(frame))
    return out.hexdigest()


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, frames)`` for every row of ``documents (doc_id,
    text)``: the number of code points, the form, and the new text as compressed frames.

    ``plain_percent`` of the texts stay as they are, as do empty and null ones and those that
    hold a marker; of the others ``spm_percent`` start with the suffix. Cuts and form depend
    only on ``seed`` and doc_id, so equal rows give equal results; null ids count as one id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [pack([x]) for x in strings(batch)]
            new = [rearrange(text, choices(doc_id, seed), plain_percent, spm_percent)
                   for doc_id, text in zip(batch["doc_id"].to_pylist(), texts, strict=True)]
            form, prefix, middle, frames = zip(*new, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(length, texts), pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array([[x._asdict() for x in y] for y in frames], _FRAMES)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n bigint, form string, prefix_chars bigint, "
                                f"middle_chars bigint, frames {FRAMES}")


_FRAMES = pa.list_(pa.struct([("end", pa.int64()), ("data", pa.binary())]))


def text_digests(transformed: DataFrame) -> DataFrame:
    """The rows of :func:`fill_in_middle` with ``output_sha256``, the digest of the new text, and
    ``restored_sha256``, that of the text rebuilt from it, in place of ``frames``."""
    names = [x for x in transformed.columns if x != "frames"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [[Frame(x["end"], x["data"]) for x in y] for y in batch["frames"].to_pylist()]
            restored = [digest(restore(*x)) for x in zip(texts, batch["form"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*[batch[x] for x in names], pa.array(map(digest, texts), pa.string()), pa.array(restored, pa.string())],
                [*names, "output_sha256", "restored_sha256"])

    kinds = dict(transformed.dtypes)
    return transformed.mapInArrow(run, ", ".join(f"{x} {kinds[x]}" for x in names)
                                  + ", output_sha256 string, restored_sha256 string")
