"""Exact Jaccard self-join of documents on their sets of word n-grams.

Two documents link when ``100 * |A & B| >= percent * |A | B|``. Linked sets differ in at
most H elements, H following from their sizes, so if the universe of n-grams is dealt by
hash into segments, some segment of the two sets must agree (pigeonhole). Sets are indexed
by their segments, by size band:

* An agreeing segment needs an equal signature. A segment with a *one-deletion
  neighbourhood* also meets sets that differ there by one element; it counts twice
  towards the H + 1 that the pigeonhole asks for, and so allows fewer, fuller segments.
* How many segments get neighbourhoods is chosen per band by cost: signatures to shuffle
  against chance meetings, which grow with the number of documents.

Documents with equal sets are one node from the start. Sets that meet in a segment are
first compared by parity sketches, which never overstate a difference; what remains forms
coarse groups that hold every link. Each group is then verified on the n-grams themselves,
in blocks of bounded size. Tasks count all links, but hand on only those that join something
new, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.texts import (mix, pieces, raw_bytes, shingle_hashes, sorted_groups,
                                   stored, word_hashes)
from parcelscope.operators.components import connected_components
from parcelscope.operators.frames import small
from parcelscope.settings import shuffle_partitions

BAND_RATIO = 1.35
BLOCK_ROWS = 1024
GRAMS_AT_ONCE = 2_000_000  # n-grams of a block that are compared in one step
COLUMNS = 4096
LEAST_BITS = 512


def max_difference(total: int, percent: int) -> int:
    """Most elements in which two linked sets of ``total`` elements together can differ."""
    return total * (100 - percent) // (100 + percent)


@cache
def band_start(band: int) -> int:
    """Smallest set size of a band; bands grow by ``BAND_RATIO``."""
    return 1 if band <= 0 else max(band_start(band - 1) + 1, int(band_start(band - 1) * BAND_RATIO))


@cache
def allocation(band: int, percent: int, documents: int) -> tuple[int, int]:
    """``(segments, neighbourhoods)`` of a band: the cheapest choice that keeps
    ``segments + neighbourhoods > H``. A chance meeting is expected where a segment is
    empty (or has one element, with a neighbourhood) in several documents of the band."""
    low, high = band_start(band), band_start(band + 1) - 1
    need = max_difference(high + high * 100 // percent, percent) + 1
    size, peers = (low + high) / 2, documents / 10

    def cost(deletions: int) -> float:
        segments = need - deletions
        mean = size / segments
        chance = (segments - deletions) * math.exp(-2 * mean) + deletions * (math.exp(-mean) * (1 + mean)) ** 2
        return segments + deletions * mean + 0.02 * peers * chance

    options = sorted({round(need // 2 * x / 8) for x in range(9)})
    best = min(options, key=cost)
    return need - best, best


def _signatures(grams: np.ndarray, percent: int, documents: int) -> np.ndarray:
    """Index keys of one set in all size bands where a linked set can meet it."""
    size, found = len(grams), []
    band = 0
    while band_start(band + 1) <= size:
        band += 1
    while band >= 0 and size * percent <= 100 * (band_start(band + 1) - 1):
        segments, deletions = allocation(band, percent, documents)
        place = ((grams >> np.uint64(33)) % np.uint64(segments)).astype(np.int64)
        value = mix(grams + np.uint64(band + 1))
        order = np.argsort(place, kind="stable")
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value[order], dtype=np.uint64)])
        ends = np.searchsorted(place[order], np.arange(segments + 1))
        content = sums[ends[1:]] - sums[ends[:-1]]
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
        found.append(mix(content + salt))
        if deletions:
            near = place < deletions
            found.append(mix(content[place[near]] - value[near] + salt[place[near]]))
        band -= 1
    return np.unique(np.concatenate(found)).view(np.int64)


def _sketch(grams: np.ndarray) -> bytes:
    """Parity of the set's elements in each of a number of bins: two sketches differ in no
    more bits than the sets differ in elements. Larger sets get more bins, so that unlike
    sets stay well apart; halves can be laid over each other to meet a smaller sketch."""
    bits = LEAST_BITS
    while len(grams) > 1.37 * bits:
        bits *= 2
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _folded(sketches: list[bytes]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Sizes of the sketches, and for each size those at least as large, brought down to it."""
    sizes = np.array([len(x) for x in sketches])
    folded = {}
    for size in np.unique(sizes).tolist():
        rows = np.zeros((len(sketches), size // 8), np.uint64)
        for i in np.flatnonzero(sizes >= size):
            rows[i] = np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, size // 8))
        folded[size] = rows
    return sizes, folded


def _sets(batch: pa.RecordBatch, gram: int) -> Iterator[np.ndarray]:
    runs, at = shingle_hashes(*word_hashes(*raw_bytes(batch)), gram)
    for start, end in zip(at[:-1], at[1:], strict=True):
        yield np.unique(runs[start:end])


def _node(grams: np.ndarray) -> int:
    """The set's identity: equal sets have equal nodes."""
    if not len(grams):
        return 0
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64)], np.uint64) + np.uint64(len(grams))).view(np.int64)[0])


def _index(documents: int, gram: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in pieces(batches):
            nodes, sizes, keys, sketches = [], [], [], []
            for grams in _sets(batch, gram):
                node = _node(grams)
                nodes.append(node)
                sizes.append(len(grams))
                first = len(grams) > 0 and node not in seen
                keys.append(_signatures(grams, percent, documents) if first else None)
                sketches.append(_sketch(grams) if first else None)
                if len(seen) < 1_000_000:  # copies met again in a task need no second entry
                    seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "row", "node", "n_shingles", "keys", "sketch"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (key, node), those whose key another node has as well."""
    last: tuple[int, int] | None = None  # the newest entry, not yet known to be shared
    told = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch["key"].to_numpy()
        nodes = batch["node"].to_numpy()
        if last is not None:
            keys, nodes = np.concatenate([[last[0]], keys]), np.concatenate([[last[1]], nodes])
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes = keys[new], nodes[new]
        same = keys[1:] == keys[:-1]
        shared = np.zeros(len(keys), bool)
        shared[1:] |= same
        shared[:-1] |= same
        if last is not None and told:
            shared[0] = False  # handed on with the batch before
        last = (int(keys[-1]), int(nodes[-1]))
        told = bool(len(keys) > 1 and shared[-1]) or bool(len(keys) == 1 and told)
        if shared.any():
            yield pa.RecordBatch.from_arrays([pa.array(keys[shared]), pa.array(nodes[shared])], ["key", "node"])


def _forest(n: int, closer, linked) -> list[tuple[int, int]]:
    """Links that join ``n`` items into their components. ``closer(i, rest)`` gives the
    members of ``rest`` worth a comparison with ``i``, best first; ``linked(i, j)`` decides."""
    label = np.arange(n)
    found = []
    for i in range(n - 1):
        rest = np.arange(i + 1, n)
        rest = closer(i, rest[label[i + 1:] != label[i]])
        while len(rest):
            j, rest = int(rest[0]), rest[1:]
            if linked(i, j):
                found.append((i, j))
                label[label == label[j]] = label[i]
                rest = rest[label[rest] != label[i]]
    return found


def _close(sizes: np.ndarray, sketches: list[bytes], percent: int):
    """Whether sizes and sketches leave a link possible."""
    widths, folded = _folded(sketches)

    def closer(i: int, rest: np.ndarray) -> np.ndarray:
        low, high = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
        rest = rest[100 * low >= percent * high]
        width = np.minimum(widths[i], widths[rest])
        apart = np.zeros(len(rest), np.int64)
        for size in np.unique(width).tolist():
            rows = folded[size]
            apart[width == size] = np.bitwise_count(rows[rest[width == size]] ^ rows[i]).sum(1, dtype=np.int64)
        fits = apart <= (sizes[rest] + sizes[i]) * (100 - percent) // (100 + percent)
        return rest[fits][np.argsort(apart[fits], kind="stable")]

    return closer


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sorted sets have in common.

    The universe is taken in ranges of hashes. In each, elements of several sets are columns of a
    0/1 matrix whose product with itself counts the meetings."""
    n, total = len(sets), sum(map(len, sets))
    common = np.zeros((n, n), np.float32)
    edges = np.linspace(0, 2.0**64, total // GRAMS_AT_ONCE + 2)[1:-1].astype(np.uint64)
    cuts = np.array([[0, *np.searchsorted(x, edges), len(x)] for x in sets])
    for k in range(len(edges) + 1):
        parts = [x[a:b] for x, a, b in zip(sets, cuts[:, k], cuts[:, k + 1], strict=True)]
        grams, owner = np.concatenate(parts), np.repeat(np.arange(n), [len(x) for x in parts])
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], owner[order]
        column = np.cumsum(np.r_[True, grams[1:] != grams[:-1]][:len(grams)]) - 1
        held = np.bincount(column)
        common += np.count_nonzero(held == n)
        several = (held > 1) & (held < n)
        owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
        for start in range(0, np.count_nonzero(several), COLUMNS):
            here = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            matrix = np.zeros((n, COLUMNS), np.float32)
            matrix[owner[here], column[here] - start] = 1
            common += matrix @ matrix.T
    return common


def _coarse(percent: int):
    """Links between sets that share a key and that their sketches don't tell apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "key"):
            nodes = group["node"].to_numpy()
            closer = _close(group["n_shingles"].to_numpy(), group["sketch"].to_pylist(), percent)
            if found := _forest(len(nodes), closer, lambda i, j: True):
                ends = nodes[np.array(found)]
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return run


def _verified(percent: int):
    """Links within one block, or between two blocks, of a coarse group, on whole sets: rows
    ``(a, b)`` that join the components, and rows ``(a, null, links)`` that count for a node the
    documents that it links to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            nodes, copies, block = (group[x].to_numpy() for x in ("node", "copies", "block"))
            sets = [np.frombuffer(x, np.uint64) for x in group["grams"].to_pylist()]
            sizes, common = np.array([len(x) for x in sets], np.float64), _common(sets)
            linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
            linked &= ~np.eye(len(nodes), dtype=bool) if block.min() == block.max() else block[:, None] != block
            partners = linked @ copies
            some = np.flatnonzero(partners)
            if len(some):
                found = _forest(len(nodes), lambda i, rest, linked=linked: rest[linked[i, rest]], lambda i, j: True)
                first, second = np.array(found).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[np.r_[first, some]]), pa.array([*nodes[second].tolist(), *[None] * len(some)], pa.int64()),
                     pa.array([*[None] * len(found), *partners[some].tolist()], pa.int64())], ["a", "b", "links"])

    return run


def _members(gram: int):
    """The sets of the texts that have the expected node, sorted and whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = list(_sets(batch, gram))
            own = pa.array([_node(x) for x in sets], pa.int64())
            batch = batch.append_column("grams", pa.array([x.tobytes() for x in sets], pa.binary()))
            keep = np.asarray(own) == batch["node"].to_numpy()
            yield batch.filter(pa.array(keep)).select(["node", "coarse", "copies", "grams"])

    return run


def ngram_jaccard_groups(documents: DataFrame, gram: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``gram``-word runs are similar, directly or in chains.

    Returns one row per row of ``documents (doc_id, text)``: ``doc_id``, ``n_shingles``
    (set size), ``component_id`` (smallest doc_id of the group) and ``n_links`` (rows that this one
    links to directly). Words are ``[^\\x20\\x09-\\x0D]+`` with A-Z lowered; a text with fewer than
    ``gram`` words has one run of all of them. Null, empty and blank texts have an empty set
    and stay alone. Repeated rows each keep a row and link to each other, and rows without a
    doc_id are linked like any other. Other columns are ignored.
    """
    spark = documents.sparkSession
    # What a text is found again by; a node check sorts out rows that share it.
    row = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("row")
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), row, "text")
    index = stored(rows.mapInArrow(
        _index(rows.count(), gram, percent),
        "doc_id bigint, row bigint, node bigint, n_shingles bigint, keys array<bigint>, sketch binary"), "ngram-index")
    parts = shuffle_partitions(spark)

    keys = index.where("keys is not null").select(F.explode("keys").alias("key"), "node")
    shared = (keys.repartition(parts, "key").sortWithinPartitions("key", "node")
              .mapInArrow(_repeated, "key bigint, node bigint"))
    nodes = (index.where("sketch is not null").groupBy("node")
             .agg(F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch")))
    coarse = connected_components(
        shared.join(nodes, "node").repartition(parts, "key").sortWithinPartitions("key")
        .mapInArrow(_coarse(percent), "a bigint, b bigint"))

    equal = index.where("n_shingles > 0").groupBy("node").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    chosen = coarse.withColumnRenamed("component", "coarse").join(equal.select("node", "row", "copies"), "node")
    members = stored(rows.join(chosen, "row").mapInArrow(_members(gram), "node bigint, coarse bigint, copies bigint, grams binary")
                     .dropDuplicates(["node"]), "ngram-sets")
    blocks = (members.groupBy("coarse").agg(F.count("*").alias("n"))
              .select("coarse", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    dealt = (members.join(blocks, "coarse")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .withColumn("task", F.xxhash64("coarse", F.least("block", "other"), F.greatest("block", "other"))))
    links = stored(dealt.select("task", "block", "node", "copies", "grams").repartition(parts, "task")
                   .sortWithinPartitions("task", "node").mapInArrow(_verified(percent), "a bigint, b bigint, links bigint"), "ngram-links")

    groups = connected_components(links.where("b is not null").select("a", "b"))
    partners = links.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = stored(equal.join(groups, "node", "left").join(partners, "node", "left")
                    .where("copies > 1 or component is not null")
                    .select("node", F.coalesce("component", "node").alias("component"), "first",
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "ngram-nodes")
    first = small(stored(linked.groupBy("component").agg(F.min("first").alias("component_id")), "ngram-groups"))
    named = small(stored(linked.join(first, "component").select("node", "component_id", "n_links"), "ngram-named"))
    return index.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each_group(documents: DataFrame, gram: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row left of each group of :func:`ngram_jaccard_groups`, that of
    the smallest doc_id. Exact repeats of a row go too; rows without a doc_id stay."""
    groups = ngram_jaccard_groups(documents, gram, percent)
    dropped = (groups.where("doc_id is not null").groupBy("doc_id")
               .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first")).where("not first").select("doc_id"))
    digest = "_" * (1 + max(map(len, documents.columns)))  # longer than any column's name, so a new one
    return (documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
            .withColumn(digest, F.xxhash64("text")).dropDuplicates(["doc_id", digest]).drop(digest))
