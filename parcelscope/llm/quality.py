"""Quality scores: a kernel classifier over document statistics.

Each text is described by a few statistics (shares of character classes, word lengths,
repetition). Random Fourier features turn them into a space where a linear score stands for
a Gaussian kernel. Ridge regression on the labels is solved from normal equations that are
summed over partitions, and an isotonic fit turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.texts import pieces, raw_bytes, stored, word_hashes

STATISTICS = ("log_words", "word_bytes", "upper", "digits", "marks", "symbols", "lines", "distinct_words",
              "top_word", "repeated_pairs", "bars", "exclamations", "entropy", "distinct_lines")
FEATURES = 256
LEVELS = 1000  # steps of the raw score that calibration tells apart


def statistics(batch: pa.RecordBatch) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a batch; zeros for an empty text."""
    data, at = raw_bytes(batch)
    words, ends = word_hashes(data, at)
    out = np.zeros((batch.num_rows, len(STATISTICS)))
    for i in range(batch.num_rows):
        raw, own = data[at[i]:at[i + 1]], words[ends[i]:ends[i + 1]]
        if not len(own):
            continue
        counts = np.bincount(raw, minlength=256)
        _, times = np.unique(own, return_counts=True)
        pairs = own[1:] * np.uint64(3) + own[:-1]
        lines = [x for x in raw.tobytes().split(b"\n") if x.strip()]
        size, chance = len(raw), counts[counts > 0] / len(raw)
        out[i] = (
            np.log1p(len(own)), size / len(own), counts[65:91].sum() / size, counts[48:58].sum() / size,
            counts[[33, 39, 44, 46, 58, 59, 63]].sum() / size, counts[[35, 36, 37, 38, 42, 43, 60, 61, 62, 64, 94, 95, 126]].sum() / size,
            len(lines) / len(own), len(times) / len(own), times.max() / len(own),
            1 - len(np.unique(pairs)) / max(1, len(pairs)), counts[124] / len(own), counts[33] / len(own),
            -(chance * np.log2(chance)).sum(), len(set(lines)) / max(1, len(lines)))
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores, ascending
    chances: np.ndarray  # their calibrated probabilities, never falling

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.concatenate([waves, np.ones((len(rows), 1))], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = self.features(rows) @ self.weights
        return np.interp(raw, self.steps, self.chances) if len(self.steps) else np.full(len(rows), 0.5)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never-falling sequence nearest to ``values`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u = pools[-1]
            pools[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["stats"].flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))


def document_statistics(documents: DataFrame) -> DataFrame:
    """``(doc_id, stats)`` for every row of ``documents (doc_id, text)``, in the shared folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = statistics(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()),
                                                           pa.array(rows.ravel()))], ["doc_id", "stats"])

    rows = documents.select("doc_id", "text")
    return stored(rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, stats array<double>"), "text-statistics")


def fit_quality(labelled: DataFrame, ridge: float = 1e-3, width: float = 2.0, seed: int = 5) -> QualityModel:
    """Learn from all rows of ``labelled (stats, quality)``; rows without a label teach nothing.

    ``width`` is the kernel's, in standard deviations. Without labelled rows the model gives
    every text 0.5."""
    labelled = labelled.where("quality is not null").select("stats", F.col("quality").cast("double").alias("quality"))
    size = len(STATISTICS)
    sums = labelled.agg(F.count("*"), *[f(F.col("stats")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    random = np.random.default_rng(seed)
    model = QualityModel(np.array([x or 0.0 for x in sums[1::2]]), np.array([x or 1.0 for x in sums[2::2]]),
                         random.normal(0, 1 / width / np.sqrt(size) * 2, (size, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(0), np.zeros(0))
    if not sums[0]:
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves = model.features(_matrix(batch))
            total += waves.T @ np.column_stack([waves, batch["quality"].to_numpy()])
        if total.any():
            place = np.repeat(np.arange(FEATURES + 1), FEATURES + 2), np.tile(np.arange(FEATURES + 2), FEATURES + 1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, place), pa.array(total.ravel())], ["i", "j", "v"])

    found = (labelled.mapInArrow(equations, "i bigint, j bigint, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
             .orderBy("i", "j").toPandas()["v"].to_numpy().reshape(FEATURES + 1, FEATURES + 2))
    model.weights = np.linalg.solve(found[:, :-1] + ridge * sums[0] * np.eye(FEATURES + 1) / FEATURES, found[:, -1])

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(model.features(_matrix(batch)) @ model.weights, -1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(raw * LEVELS).astype(np.int64)), batch["quality"]], ["level", "quality"])

    steps = (labelled.mapInArrow(levels, "level bigint, quality double").groupBy("level")
             .agg(F.avg("quality").alias("mean"), F.count("*").alias("n")).orderBy("level").toPandas())
    model.steps = steps["level"].to_numpy() / LEVELS
    # One imagined label of either kind at every level keeps lone rows from certainty.
    n = steps["n"].to_numpy()
    model.chances = isotonic((steps["mean"].to_numpy() * n + 0.01) / (n + 0.02), n.astype(float))
    return model


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``described (doc_id, stats)``; a score is the
    estimated probability of a good text, 0 to 1, and the same for all empty texts."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.clip(shared.value.score(_matrix(batch)), 0, 1))],
                                                 ["doc_id", "score"])

    return described.select("doc_id", "stats").mapInArrow(run, f"doc_id {dict(described.dtypes)['doc_id']}, score double")
