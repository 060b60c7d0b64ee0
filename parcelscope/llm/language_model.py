"""Score texts with a context-tree model of the corpus, next to a word-frequency baseline.

Training counts every word and every run of six bytes of the training texts with one
distributed aggregation. The tree of all runs is never in one place: runs are dealt out by
the end of their context, and each task builds the branches of its contexts. What branches
share, the contexts of up to one byte, is summed up first and given to every task.

Both scores are exact. A task looks up the most frequent words and runs, ``capacity`` at
most of each, by itself and leaves the others to a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.context_tree import (
    SHARED, ContextTree, GramTable, by_depth, evidence, grams, shorter)
from parcelscope.llm.texts import lowered, pieces, raw_bytes, sorted_groups, stored, word_hashes
from parcelscope.settings import shuffle_partitions

WORD, RUN = 0, 1  # kinds of counts
END = 1  # stands for the end of a text among the words' hashes
HELD = 1 << 21  # distinct counts that a task holds before it hands them on
BRANCH = 1 << 18  # runs that a task gathers, in whole contexts, before it builds their branches


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.concatenate([c for c, _ in parts])
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], np.concatenate([n for _, n in parts])[order]
    start = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[start], np.add.reduceat(counts, start)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def told(parts: dict) -> Iterator[pa.RecordBatch]:
        if not parts[WORD]:
            return
        for kind, part in parts.items():
            codes, counts = _merged(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(codes), kind, np.int8)), pa.array(codes.view(np.int64)), pa.array(counts)],
                ["kind", "code", "n"])

    parts: dict = {WORD: [], RUN: []}
    for batch in pieces(batches):
        data, offsets = raw_bytes(batch)
        ends = (np.array([END], np.uint64), np.array([batch.num_rows]))
        parts[WORD] += [np.unique(word_hashes(data, offsets)[0], return_counts=True), ends]
        parts[RUN].append(np.unique(grams(lowered(data), offsets)[0], return_counts=True))
        if sum(len(c) for c, _ in parts[RUN]) > HELD or sum(len(c) for c, _ in parts[WORD]) > HELD:
            parts = {kind: [_merged(x)] for kind, x in parts.items()}
            if max(len(x[0][0]) for x in parts.values()) > HELD // 2:
                yield from told(parts)
                parts = {WORD: [], RUN: []}
    yield from told(parts)


def _frequent(counts: DataFrame, capacity: int) -> DataFrame:
    """The rows of the most frequent codes, as many whole classes of equal size as fit."""
    level = F.floor(F.log2("n") * 8)
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    least, total = float("inf"), 0
    for level_, size in sizes:
        if (total := total + size) > capacity:
            break
        least = level_
    return counts.where(level >= F.lit(float(least)))


def _by_context(runs: DataFrame) -> DataFrame:
    """Runs of bytes with those whose contexts end alike in one task, next to each other."""
    end = F.shiftright("code", 8).bitwiseAND((1 << 8 * (SHARED + 1)) - 1)
    return (runs.withColumn("context", end).repartition(shuffle_partitions(runs.sparkSession), "context")
            .sortWithinPartitions("context"))


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and counts of about ``BRANCH`` runs at a time, all with the same end of context together."""
    held: list[pa.Table] = []
    size = 0
    for group in sorted_groups(batches, "context"):
        held.append(group)
        if (size := size + len(group)) > BRANCH:
            yield _columns(held)
            held, size = [], 0
    if held:
        yield _columns(held)


def _columns(tables: list[pa.Table]) -> tuple[np.ndarray, np.ndarray]:
    table = pa.concat_tables(tables)
    return table["code"].to_numpy().view(np.uint64), table["n"].to_numpy()


def _shared_part(runs: DataFrame) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Grams and counts of the contexts that all branches share, and what the branches tell of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, counts in _branches(batches):
            found = evidence(codes, counts)
            found.append(_merged([(shorter(codes, SHARED), counts)]))
            for bit, (nodes, values) in enumerate(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(nodes), bit, np.int8)), pa.array(nodes.view(np.int64)), pa.array(values.astype(float))],
                    ["bit", "node", "value"])

    found = (_by_context(runs).mapInArrow(run, "bit byte, node bigint, value double")
             .groupBy("bit", "node").agg(F.sum("value").alias("value")).toPandas().sort_values(["bit", "node"]))
    whole = found[found["bit"] == 8]
    codes, counts = by_depth(whole["node"].to_numpy().view(np.uint64), whole["value"].to_numpy(), SHARED)
    return codes, counts, [found.loc[found["bit"] == bit, "value"].to_numpy() for bit in range(8)]


def _chances(runs: DataFrame, asked: DataFrame, shared) -> DataFrame:
    """``(code, chance)``: log10 of the last byte's probability for each ``asked (code)``, seen in training or not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_codes, top_counts, beneath = shared.value
        for codes, counts in _branches(batches):
            wanted, seen = codes[counts == 0], counts > 0
            if len(wanted):
                own_codes, own_counts = by_depth(codes[seen], counts[seen])
                tree = ContextTree(top_codes + own_codes[SHARED + 1:], top_counts + own_counts[SHARED + 1:], beneath)
                yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(tree.log10(wanted))], ["code", "chance"])

    both = runs.select("code", "n").union(asked.select("code", F.lit(0).cast("bigint")))
    return _by_context(both).mapInArrow(run, "code bigint, chance double")


def _sorted(found: pd.DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    codes = found["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], found[value].to_numpy()[order]


def score_texts(documents: DataFrame, training: DataFrame, capacity: int = 400_000) -> DataFrame:
    """Score ``documents (doc_id, text)`` with a model of ``training (text)``.

    Returns for every row: ``doc_id``; ``n_tokens``, words plus one end; ``n_known``, those
    seen in training; ``train_tokens``; ``base_score``, the sum over tokens of
    log10((c + 0.5) / (N + 0.5 * (V + 1))) for a token's count c among N training tokens, V
    distinct ones; and ``score``, log10 of the probability that the context tree gives to
    the text's bytes and its end. A-Z are lowered for both. A null text counts as an empty
    one, whose only token is the end. Without training texts every byte has probability 1/256.
    ``capacity`` changes what tasks hold, not the scores.
    """
    spark = documents.sparkSession
    counts = stored(training.select("text").mapInArrow(_count, "kind byte, code bigint, n bigint")
                    .groupBy("kind", "code").agg(F.sum("n").alias("n")), "corpus-counts")
    words, runs = (counts.where(F.col("kind") == kind).select("code", "n") for kind in (WORD, RUN))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tree = spark.sparkContext.broadcast(_shared_part(runs))
    often = GramTable(*_sorted(_chances(runs, _frequent(runs, capacity), tree).toPandas(), "chance"))
    shared = spark.sparkContext.broadcast((often, *_sorted(_frequent(words, capacity).toPandas(), "n")))
    whole = total + 0.5 * (distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, known, times = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in pieces(batches):
            data, offsets = raw_bytes(batch)
            codes, at = grams(lowered(data), offsets)
            chance, found = often.find(codes)
            score = np.add.reduceat(chance, at[:-1])
            runs = np.concatenate([[0], np.cumsum(~found)])[at]
            words, ends = word_hashes(data, offsets)
            words = np.insert(words, ends[1:], np.uint64(END))
            ends = ends + np.arange(len(ends))
            spot = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
            hit = known[spot] == words if len(known) else np.zeros(len(words), bool)
            base = np.zeros(len(words))
            base[hit] = np.log10((times[spot[hit]] + 0.5) / whole)
            rest = np.concatenate([[0], np.cumsum(~hit)])[ends]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), batch["doc_id"], pa.array(np.diff(ends)),
                 pa.array(np.add.reduceat(hit.astype(np.int64), ends[:-1])), pa.array(np.add.reduceat(base, ends[:-1])),
                 pa.array(score), pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(words[~hit].view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pa.array(codes[~found].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rest", "runs"])
            row += batch.num_rows

    texts = documents.select("doc_id", "text")
    scored = stored(texts.mapInArrow(run, f"row bigint, doc_id {dict(texts.dtypes)['doc_id']}, n_tokens bigint, n_known bigint, "
                                          "base_score double, score double, rest array<bigint>, runs array<bigint>"), "text-scores")
    times, none = F.coalesce("n", F.lit(0)), F.lit(0.0)
    rare_words = (scored.select("row", F.explode("rest").alias("code")).join(words, "code", "left")
                  .select("row", F.log10((times + 0.5) / F.lit(whole)).alias("base"), F.col("n").isNotNull().cast("int").alias("known"),
                          none.alias("chance")))
    left = scored.select("row", F.explode("runs").alias("code"))
    rare_runs = (left.join(_chances(runs, left.select("code").distinct(), tree), "code")
                 .select("row", none.alias("base"), F.lit(0).alias("known"), "chance"))
    rare = (rare_words.union(rare_runs).groupBy("row")
            .agg(F.sum("base").alias("rare_base"), F.sum("known").alias("rare_known"), F.sum("chance").alias("rare_chance")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_chance", none)).alias("score"))
