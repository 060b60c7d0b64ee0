"""Toxicity scores from a learned lexicon, misspellings and context.

Labelled texts teach which words and stems occur mostly in toxic texts. A document's words
are matched with this lexicon, misspelled ones too. What surrounds a match decides how much
it counts: quotation marks and words of reporting speak for a quotation, addressing somebody
for abuse. A logistic regression turns the sum of all matches into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.lexicon import END, Lexicon
from parcelscope.llm.texts import pieces, stored, strings

WORD = re.compile(r"[^\W_]+")
STEM = 4  # least letters of a stem
CONTEXT = 60  # characters looked at on each side of a match
QUOTES = re.compile("[\"“”„«»]")
# Words of reporting and of address, in English, German, French and Spanish.
REPORTING = frozenset("""
said says called calls wrote writes quoted quote word term insult comment
sagte nannte schrieb zitat wort beleidigung
dit appelé écrit mot insulte citation
dijo llamó escribió palabra insulto cita
""".split())
ADDRESS = frozenset("you your youre du dich dein ihr tu toi ton vous votre tú usted ustedes vosotros".split())

LEAST_DOCUMENTS = 3  # toxic texts that a term must occur in
LEAST_RATIO = 4.0  # how many times more often toxic texts hold a term than others
LEAST_EVIDENCE = 20.0  # log-likelihood ratio that sets a term apart from chance
TERMS = 20_000  # the strongest candidates for terms that the lexicon is made from


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    weights: np.ndarray  # of the bias and :func:`features`


def quotation(text: str, start: int, end: int) -> float:
    """The share of its weight that a match keeps: 1 for abuse, less the more its surroundings
    look like a quotation. ``text`` is in lower case."""
    before, after = text[max(start - CONTEXT, 0):start], text[end:end + CONTEXT]
    around = {*WORD.findall(before), *WORD.findall(after)}
    quoted = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after) is not None
    signs = 2 * quoted + (not around.isdisjoint(REPORTING)) - (not around.isdisjoint(ADDRESS))
    return 0.4 ** max(signs, 0)


def features(text: str, lexicon: Lexicon) -> tuple[float, float, float]:
    """Logarithms of the weight of all matches, of their number of different words and of their
    weight per hundred words."""
    text = text.lower()
    words = WORD.findall(text)
    found = {word: weight for word in set(words) if (weight := lexicon.weight(word))}
    if not found:
        return 0.0, 0.0, 0.0
    kept = Counter()
    for match in WORD.finditer(text):
        if match[0] in found:
            kept[match[0]] += quotation(text, *match.span())
    total = sum(found[word] * share for word, share in kept.items())
    different = sum(min(share, 1.0) for share in kept.values())
    return tuple(np.log1p([total, different, 100 * total / (len(words) + 20)]).tolist())


def _evidence(labelled: DataFrame) -> DataFrame:
    """``(term, toxic, clean)``: for words and their stems, how many toxic and other texts hold
    each word, added up over the words of a stem."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Counter()
            for text, toxic in zip(strings(batch), batch["toxic"].to_pylist(), strict=True):
                words.update((word, toxic) for word in set(WORD.findall(text.lower())))
            terms = Counter()
            for (word, toxic), n in words.items():
                for end in range(STEM, len(word) + 1):
                    terms[word[:end], toxic] += n
                terms[word + END, toxic] += n
            keys, counts = zip(*terms.items(), strict=True) if terms else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in keys], pa.string()), pa.array([x[1] for x in keys], pa.int32()),
                                              pa.array(counts, pa.int64())], ["term", "toxic", "n"])

    counted = labelled.mapInArrow(count, "term string, toxic int, n bigint")
    return counted.groupBy("term").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
                                       F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))


def _terms(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """The lexicon's terms from candidates with their toxic texts and weights.

    A stem goes if one longer term has nine tenths of its texts (``tra`` if ``trash`` does), and
    so does a term that a shorter remaining one covers."""
    longer = Counter()
    for term, (toxic, _) in found.items():
        longer[term[:-1]] = max(longer[term[:-1]], toxic)
    out: dict[str, float] = {}
    for term in sorted(found, key=len):
        toxic, weight = found[term]
        if longer[term] < 0.9 * toxic and not any(term[:end] in out for end in range(STEM, len(term))):
            out[term] = weight
    return out


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``labelled (text, toxic)``, whose labels are 0 or 1 and not null.

    The lexicon and a table with three numbers for each text come to the driver, so give at most
    some ten thousand texts (see :func:`labelled_sample`). Without texts of both kinds there is
    no lexicon, and all texts get the same score."""
    labelled = stored(labelled.select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    sizes = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic_texts, clean_texts = (x or 0 for x in sizes)

    table = stored(_evidence(labelled), "evidence")
    toxic, clean, share = F.col("toxic"), F.col("clean"), toxic_texts / max(toxic_texts + clean_texts, 1)
    weight = F.log((toxic + 0.5) / (toxic_texts + 1) / ((clean + 0.5) / (clean_texts + 1)))
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    evidence = 2 * (part(toxic, (toxic + clean) * share) + part(clean, (toxic + clean) * (1 - share)))
    rated = table.withColumn("weight", weight).withColumn("evidence", evidence)
    telling = F.col("weight") >= float(np.log(LEAST_RATIO))
    terms = (rated.where(telling & (toxic >= LEAST_DOCUMENTS) & (F.col("evidence") >= LEAST_EVIDENCE))
             .orderBy(F.desc("evidence"), "term").limit(TERMS).collect()) if toxic_texts and clean_texts else []
    lexicon = Lexicon(_terms({r["term"]: (r["toxic"], r["weight"]) for r in terms}))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [x[:-1] for x in batch["term"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([x for x in words if lexicon.weight(x)], pa.string())], ["word"])

    usual = rated.where(F.col("term").endswith(END) & (clean > 1) & ~telling).select("term")
    lexicon.known = {r["word"] for r in usual.mapInArrow(near, "word string").collect()}
    rows = labelled.select("toxic", "text").mapInArrow(_described(lexicon, "toxic"), "toxic int, " + _SCHEMA).collect()
    return ToxicityModel(lexicon, _logistic(np.array([r[1:] for r in rows]).reshape(-1, 3), np.array([r[0] for r in rows], float)))


_SCHEMA = "total double, different double, density double"


def _described(lexicon: Lexicon, key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            columns = zip(*[features(text, lexicon) for text in strings(batch)], strict=True)
            yield pa.RecordBatch.from_arrays([batch[key], *map(pa.array, columns)], [key, "total", "different", "density"])

    return run


def _logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Weights of the bias and each column by Newton's method, with a small ridge penalty."""
    rows = np.column_stack([np.ones(len(rows)), rows])
    ridge = np.array([1e-3, *[penalty] * (rows.shape[1] - 1)])
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-rows @ weights))
        curve = rows.T @ (rows * (p * (1 - p))[:, None]) + np.diag(ridge)
        weights += np.linalg.solve(curve, rows.T @ (labels - p) - ridge * weights)
    return weights


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int = 20_000) -> DataFrame:
    """``(text, toxic)`` of about ``size`` documents with a label at most, picked by a hash of doc_id.

    ``labels (doc_id, toxic)`` may repeat an id; the higher label wins. Null ids and labels are left out."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(size / max(known.count(), 1), 1.0)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents (doc_id, text)``, from 0 to 1: how likely
    the text is toxic. Null and empty texts get the score of a text without any match."""
    rows = documents.select("doc_id", "text")
    found = rows.mapInArrow(_described(model.lexicon, "doc_id"), f"doc_id {dict(rows.dtypes)['doc_id']}, " + _SCHEMA)
    bias, *weights = model.weights.tolist()
    sum_ = sum((F.col(x) * w for x, w in zip(("total", "different", "density"), weights, strict=True)), F.lit(bias))
    return found.select("doc_id", (1 / (1 + F.exp(-sum_))).alias("score"))
