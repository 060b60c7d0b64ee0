"""Long texts as seekable compressed frames.

A text is stored as independent Zstandard frames, each with the number of units (code
points) up to its end. A part of the text is found by these counts: frames inside it are
taken over as they are, and only those where it starts or ends are decompressed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import zstandard

UNITS = 1 << 16


class Frame(NamedTuple):
    end: int  # units of the text up to the end of this frame
    data: bytes


_packer = zstandard.ZstdCompressor(level=1)
_reader = zstandard.ZstdDecompressor()


def unpack(frame: Frame) -> bytes:
    """A frame's text in UTF-8."""
    return _reader.decompress(frame.data)


def _text(frame: Frame) -> str:
    return unpack(frame).decode("utf-8", "surrogatepass")


def pack(parts: Iterable[str | tuple[int, bytes]]) -> list[Frame]:
    """Frames of a text given in parts: plain ones, or ``(units, data)`` of whole frames."""
    out: list[Frame] = []
    held: list[str] = []

    def add(units: int, data: bytes) -> None:
        out.append(Frame((out[-1].end if out else 0) + units, data))

    def flush() -> None:
        text = "".join(held)
        held.clear()
        for i in range(0, len(text), UNITS):
            part = text[i:i + UNITS]
            add(len(part), _packer.compress(part.encode("utf-8", "surrogatepass")))

    for part in parts:
        if isinstance(part, str):
            held.append(part)
        else:
            flush()
            add(*part)
    flush()
    return out


def length(frames: list[Frame]) -> int:
    return frames[-1].end if frames else 0


def cut(frames: list[Frame], start: int, end: int) -> Iterator[str | tuple[int, bytes]]:
    """The units from ``start`` to before ``end``, as parts for :func:`pack`."""
    ends = [frame.end for frame in frames]
    for i in range(bisect_right(ends, start), len(frames)):
        first = ends[i - 1] if i else 0
        if first >= end:
            return
        if start <= first and ends[i] <= end:
            yield ends[i] - first, frames[i].data
        else:
            yield _text(frames[i])[max(start - first, 0):end - first]


def find(frames: list[Frame], mark: str) -> int:
    """Where ``mark`` first occurs, in units, or -1; one frame is decompressed at a time."""
    tail, at = "", 0
    for frame in frames:
        text = tail + _text(frame)
        if (here := text.find(mark)) >= 0:
            return at - len(tail) + here
        at = frame.end
        tail = text[max(len(text) - len(mark) + 1, 0):]
    return -1
