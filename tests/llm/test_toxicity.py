"""Toxicity scores: the automaton against edit distances, and scores of made-up texts."""

import random

import pytest

from parcelscope.llm.lexicon import END, LEAST_LENGTH, MISSPELLED, Lexicon
from parcelscope.llm.toxicity import fit_toxicity, labelled_sample, quotation, score_toxicity


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_lexicon_equals_edit_distances():
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("abc", k=n))
    terms = {word(rng.randint(2, 8)) + rng.choice(["", END]): rng.randint(1, 9) / 1.0 for _ in range(25)}
    known = {word(5) for _ in range(20)}
    lexicon = Lexicon(terms, known)
    for _ in range(4000):
        text = word(rng.randint(0, 10)) + rng.choice(["", "z", "é"])
        want = 0.0
        for term, weight in terms.items():
            whole = term.rstrip(END)
            if text == whole or (term == whole and text.startswith(whole)):
                want = max(want, weight)
            elif term != whole and len(whole) >= LEAST_LENGTH and _distance(text, whole) == 1:
                want = max(want, weight * MISSPELLED)
        assert lexicon.weight(text) == (0.0 if text in known else want), text


def test_quotations_count_less_than_abuse():
    def share(text):
        at = text.index("blorp")
        return quotation(text, at, at + 5)

    assert share("you blorp, go away") == 1.0
    assert share("what a blorp") == 1.0
    assert share("the word blorp is old") < 1.0
    assert share('he called them a "blorp" in court') < share("he called them blorp") < 1.0


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts, a fifth of them with made-up terms of abuse, some inflected."""
    rng = random.Random(8)
    common = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(600):
        words = rng.choices(common, k=rng.randint(5, 80))
        if i % 5 == 0:
            for _ in range(rng.randint(1, 4)):
                words.insert(rng.randrange(len(words)), rng.choice(["blorpish", "wretchix", "zumf" + rng.choice(common)]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_held_out_texts_misspellings_and_quotations(spark, texts):
    model = fit_toxicity(texts.where("doc_id % 3 != 0"))
    held = score_toxicity(texts.where("doc_id % 3 = 0"), model).join(texts, "doc_id").collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in held) >= 0.97 * len(held)
    new = ["you are a blorpich, a wretchi", "go away zumfling", 'the witness quoted the word "blorpish" from a letter',
           "nothing of note", None, "", "x " * 100_000 + "blorpish"]
    rows = spark.createDataFrame([(i, x, 0.5) for i, x in enumerate(new)] + [(None, "you blorpish", 0.5)],
                                 "doc_id bigint, text string, score double")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(rows, model).collect()}
    assert min(got[0], got[1], got[None]) >= 0.5 > max(got[2], got[3], got[6])
    assert got[3] == got[4] == got[5]


def test_labels_of_one_kind_or_none_give_equal_scores(spark, texts):
    for rows in (texts.where("toxic = 0"), texts.limit(0)):
        scores = {r["score"] for r in score_toxicity(texts, fit_toxicity(rows)).collect()}
        assert len(scores) == 1 and 0 <= scores.pop() <= 0.5


def test_sample_of_labels_is_bounded_and_takes_the_higher_of_two(spark, texts):
    labels = texts.select("doc_id", "toxic").union(spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id bigint, toxic int"))
    assert labelled_sample(texts, labels).count() == 600
    assert 100 < labelled_sample(texts, labels, size=200).count() < 300
    text = texts.where("doc_id = 1").first()["text"]
    assert [r["toxic"] for r in labelled_sample(texts, labels).collect() if r["text"] == text] == [1]
