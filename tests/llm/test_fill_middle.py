"""Seekable frames and the fill-in-the-middle form against plain string operations."""

import random
from hashlib import sha256

import pytest

from parcelscope.llm import frames
from parcelscope.llm.fill_middle import fill_in_middle, text_digests


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _read(packed):
    return "".join(frames.unpack(x).decode() for x in packed)


@pytest.fixture
def short_frames(monkeypatch):
    monkeypatch.setattr(frames, "UNITS", 5)


def test_any_part_of_a_framed_text_can_be_cut_and_found(short_frames):
    text = "héllo <P> wörld 𝄞𝄞 and more"
    packed = frames.pack([text])
    assert len(packed) == -(-len(text) // 5) and frames.length(packed) == len(text) and _read(packed) == text
    for start in range(len(text) + 1):
        for end in range(start, len(text) + 1):
            part = frames.pack(frames.cut(packed, start, end))
            assert _read(part) == text[start:end] and frames.length(part) == end - start
    assert [frames.find(packed, x) for x in ("<P>", "𝄞 a", "more", "<S>")] == [text.find(x) for x in ("<P>", "𝄞 a", "more", "<S>")]


def test_frames_inside_a_part_are_taken_over_as_they_are(short_frames):
    packed = frames.pack(["abcdefghijklmnopqrstuvwxyz"])
    assert [x.data for x in packed[1:4]] == [x.data for x in frames.pack(frames.cut(packed, 3, 21)) if frames.unpack(x) in
                                             (b"fghij", b"klmno", b"pqrst")]


def _plainly(doc_id, text):
    """The same form by string operations."""
    text, n = text or "", len(text or "")
    drawn = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    if not n or h[2] % 100 >= 90 or any(x in text for x in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_every_text_equals_the_plain_form_and_is_restored(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abc <>PSM\né𝄞", k=rng.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "<", "<<S", "a <M> b", "long 𝄞 text " * 40_000]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)] + [(None, "no id", "x", "y"), (5, texts[5], "x", "y")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, form string, n string").coalesce(3)
    new = fill_in_middle(table)
    got = sorted(text_digests(new).collect(), key=str)
    want = []
    for doc_id, text, *_ in rows:
        *facts, output = _plainly(doc_id, text)
        want.append((doc_id, *facts, _digest(output), _digest(text or "")))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert text_digests(fill_in_middle(table.limit(0))).collect() == []
