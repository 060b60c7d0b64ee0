"""Benchmark items planted in texts, against a plain search of every stretch of every text."""

import random
import re

from parcelscope.llm.decontaminate import find_leaks

COMMON = ["the", "of", "and", "to", "in", "is"]


def _in_order(item, text):
    """Length of the longest common subsequence, by the textbook table."""
    row = [0] * (len(text) + 1)
    for word in item:
        last = row
        row = [0]
        for j, other in enumerate(text):
            row.append(last[j] + 1 if word == other else max(last[j + 1], row[j]))
    return row[-1]


def _contained(item, text, step=4):
    """Whether a stretch of the text has four fifths of the item, or half of it and its answer."""
    words, answer = item.lower().split(), re.split(r"(?<=[.!?])\s+", item.lower())[-1].split()
    text = text.lower().split()
    size = 24 + 2 * len(words)
    for start in range(0, max(len(text) - size, 0) + 1, step):
        part = text[start:start + size]
        share = _in_order(words, part) / len(words)
        if share >= 0.8 or share >= 0.5 and _in_order(answer, part) >= 0.8 * len(answer):
            return True
    return False


def _frames(spark, docs, items):
    return spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")


def test_nearly_all_paraphrases_of_a_plain_search_are_found(spark):
    rng = random.Random(12)
    rare = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    text = lambda n: " ".join(rng.choice(COMMON if rng.random() < 0.4 else rare) for _ in range(n))
    # Short items, items of about a window, and items of several windows.
    items = [(i, f"{text(rng.choice([5, 12, 25, 70]))}. {text(5)}") for i in range(40)]
    docs = []
    for i, item in items:
        for share in (0, 0.25, 0.4):
            words = item.split()
            words[:-5] = [rng.choice(rare) if rng.random() < share else w for w in words[:-5]]
            docs.append((len(docs), " ".join([text(rng.randint(5, 60)), *words, text(40)])))
    want = {(d, i) for d, x in docs for i, item in [items[d // 3]] if _contained(item, x)}
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(*_frames(spark, docs, items)).collect()}
    assert {(d, i) for d, i in want if d % 3 == 0} <= found  # word for word
    assert len(want) > 90 and len(found & want) >= 0.95 * len(want)
    assert all(_contained(items[i][1], docs[d][1], 1) for d, i in found - want)


def test_texts_with_only_the_common_words_of_an_item_are_clean(spark):
    rng = random.Random(13)
    rare = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(4000)]
    item = [w for i in range(20) for w in (COMMON[i % 6], rare[i])]
    other = [w for i in range(20) for w in (COMMON[i % 6], rare[100 + i])]
    item, other = " ".join(item) + ". the and of", " ".join(other) + ". the and of"
    fill = lambda n: " ".join(rng.choice(COMMON if rng.random() < 0.5 else rare[200:]) for _ in range(n))
    docs = [(1, f"{fill(50)} {item} {fill(50)}"), (2, f"{fill(50)} {other} {fill(50)}"), *((i, fill(300)) for i in range(3, 30))]
    assert _contained(item, docs[1][1])
    assert [r["doc_id"] for r in find_leaks(*_frames(spark, docs, [(0, item)])).collect()] == [1]


def test_long_items_are_found_in_blocks(spark):
    rng = random.Random(14)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))
    items = [(i, text(1500)) for i in range(50)]  # 600 KB, more than a block
    docs = [(i, f"{text(30)} {item} {text(30)}") for i, item in items[:3]] + [(9, text(2000))]
    found = find_leaks(*_frames(spark, docs, items)).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (2, 2)]
