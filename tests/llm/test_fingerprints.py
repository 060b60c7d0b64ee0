"""Likeness against the true overlap of phrases, and documents next to the one that follows."""

import random

import pytest

from parcelscope.llm.fingerprints import compare_texts, fingerprint, likeness, phrases
from parcelscope.llm.neighbours import with_next


def test_likeness_estimates_the_overlap_of_phrases():
    rng = random.Random(7)
    for lengths in ((80, 1500), (1500, 1500), (60, 60)):
        true, found = [], []
        for _ in range(200):
            # Letters of its own for each pair, or the same few phrases would decide about all pairs.
            letters = [chr(rng.randrange(0x4E00, 0x9000)) for _ in range(8)]
            a = "".join(rng.choices(letters, k=lengths[0]))
            b = a[:rng.randrange(len(a))] + "".join(rng.choices(letters, k=lengths[1]))
            one, other = phrases(a), phrases(b)
            true.append(len(one & other) / len(one | other))
            found.append(likeness(fingerprint(a), fingerprint(b)))
        assert sum(found) / 200 == pytest.approx(sum(true) / 200, abs=0.015)


@pytest.mark.parametrize("n", [0, 1, 2, 500])
def test_next_document_in_order_of_id(spark, n):
    rng = random.Random(n)
    rows = [(i * 3, f"text {i} " + "x" * rng.randrange(50)) for i in range(n)]
    if n > 2:
        rows += [(30, "b"), (30, "a"), (30, "a"), (None, "none"), (None, None), (7, None)]
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    want = [(i, text or "", after or "") for (i, text), (_, after) in zip(order, order[1:] + order[:1], strict=True)]
    shuffled = rng.sample(rows, len(rows))
    got = with_next(spark.createDataFrame(shuffled, "doc_id bigint, text string").repartition(5)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_compared_columns_and_null_texts(spark):
    rows = spark.createDataFrame([(1, "some text", "some text", None), (2, None, "", "other")], "n int, a string, b string, c string")
    got = compare_texts(rows, "a", ["b", "c"]).orderBy("n").collect()
    assert [tuple(r) for r in got] == [
        (1, fingerprint("some text"), fingerprint("some text"), 1.0, "", 0.0), (2, "", "", 1.0, fingerprint("other"), 0.0)]
