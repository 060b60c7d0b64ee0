"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of its letter pairs and triples, hashed into a fixed number
of places and normalised. Each language has several centroids, found by clustering its
training vectors by cosine, so that unlike kinds of text need not share one. A text takes
the language of the nearest centroid; one that lies too far from all is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.texts import mix, pieces, strings

PLACES = 1 << 13
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``centroids``: one normalised row each, of language ``languages[owner[i]]``.
    ``least``: cosine to the nearest centroid below which a text is rejected."""

    languages: list[str]
    owner: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    least: float


def gram_counts(texts: list[str]) -> Iterator[np.ndarray | None]:
    """Counts of each text's letter pairs and triples by place; None without any letter.
    Letters are lowered; whatever else stands between them counts as one blank."""
    joined = "\n".join(["", *(x.replace("\n", " ") for x in texts), ""]).lower()
    # Lowering may lengthen a text, so texts are told apart by their line breaks.
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    known, back = np.unique(code, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in known])[back]
    border = np.flatnonzero(code == 10)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first blank after a word stays
    keep[border] = True
    code = np.where(letter, code, 32).astype(np.uint64)[keep]
    ends = np.cumsum(keep)[border] - 1
    two = code[:-2] * np.uint64(0x1FFFFF) + code[1:-1]
    hashed = np.stack([mix(two), mix(two * np.uint64(0x3FFFFFFF) + code[2:] + np.uint64(7))]) if len(code) > 2 else np.zeros((2, 0), np.uint64)
    places = (hashed & np.uint64(PLACES - 1)).astype(np.int64)
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        if end - start < 2:
            yield None
        else:
            yield np.bincount(places[:, start:end - 1].ravel(), minlength=PLACES)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF rows, with the logarithm of the counts."""
    rows = np.log1p(counts.astype(np.float32)) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def _cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from the rows farthest from those chosen so far."""
    chosen = [rows.sum(0)]
    for _ in range(min(k, len(rows)) - 1):
        chosen.append(rows[np.argmin((rows @ np.stack(chosen).T / np.linalg.norm(chosen, axis=1)).max(1))])
    centres = np.stack(chosen)
    for _ in range(rounds):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        near = (rows @ centres.T).argmax(1)
        centres = np.stack([rows[near == i].sum(0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)


def fit_languages(labelled: DataFrame, per_language: int = 400, clusters: int = 3,
                  least: float = 0.04) -> LanguageModel:
    """Learn from ``labelled (doc_id, text, lang)``.

    The model is fitted on a sample of about ``per_language`` texts of each language, taken
    by a hash of doc_id; only their n-gram counts reach the driver. Rows without a language
    or a letter teach nothing.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))]) if sizes else None
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [(lang, c) for lang, c in zip(batch["lang"].to_pylist(), gram_counts(strings(batch)), strict=True) if c is not None]
            places = [np.flatnonzero(c) for _, c in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()), pa.array(places, pa.list_(pa.int32())),
                 pa.array([c[p] for (_, c), p in zip(found, places, strict=True)], pa.list_(pa.int32()))],
                ["lang", "places", "counts"])

    rows = labelled.where(chance < F.element_at(shares, F.col("lang"))).mapInArrow(
        run, "lang string, places array<int>, counts array<int>").toPandas() if sizes else None
    languages = sorted(rows["lang"].unique()) if rows is not None else []
    if not languages:
        return LanguageModel([], np.zeros(0, int), np.zeros((0, PLACES), np.float32), np.zeros(PLACES, np.float32), least)
    counts = np.zeros((len(rows), PLACES), np.float32)
    for row, places, values in zip(counts, rows["places"], rows["counts"], strict=True):
        row[places] = values
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32)
    told, owner = [], []
    for i, lang in enumerate(languages):
        centres = _cluster(vectors(counts[(rows["lang"] == lang).to_numpy()], idf), clusters)
        told.append(centres)
        owner += [i] * len(centres)
    return LanguageModel(languages, np.array(owner), np.concatenate(told).astype(np.float32), idf, least)


def _nearest(texts: list[str], model: LanguageModel) -> tuple[list[str], list[float], list[bool]]:
    """Of each text: the language, the cosine to its nearest centroid and whether it is rejected."""
    found, scores = [], []
    for counts in gram_counts(texts):
        near = None
        if counts is not None and len(model.languages):
            near = model.centroids @ vectors(counts, model.idf)
        found.append(UNKNOWN if near is None else model.languages[model.owner[near.argmax()]])
        scores.append(0.0 if near is None else float(np.clip(near.max(), 0, 1)))
    return found, scores, [x == UNKNOWN or s < model.least for x, s in zip(found, scores, strict=True)]


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to every row of ``documents``.

    ``lang_pred`` is the nearest language, ``und`` for a text that is null or has no letter.
    ``lang_score`` is the cosine to its nearest centroid, 0 to 1. Texts of an unknown
    language and those farther than ``model.least`` are rejected. Columns of these names in
    ``documents`` are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("lang_pred", "lang_score", "lang_rejected")]
    documents = documents.select(*kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found, scores, rejected = _nearest(strings(batch), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores), pa.array(rejected)],
                                             [*batch.schema.names, "lang_pred", "lang_score", "lang_rejected"])

    extra = "lang_pred string, lang_score double, lang_rejected boolean"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{columns}, {extra}")


def in_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``documents`` that :func:`identify_languages` doesn't reject, all columns kept
    as they are, whatever their names. Null texts and texts without a letter go."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            _, _, rejected = _nearest(strings(batch), shared.value)
            yield batch.filter(pc.invert(pa.array(rejected, pa.bool_())))

    return documents.mapInArrow(run, documents.schema)
