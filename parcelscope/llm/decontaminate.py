"""Find documents that contain benchmark items, word for word or paraphrased.

Benchmark items are cut into passages and turned into TF-IDF vectors, weighted by how often
the corpus uses each word. A randomised SVD, with its products summed over partitions, gives
a latent space of few dimensions. Every document is then read in overlapping windows, and the
items near a window in the latent space are its candidates. An index of the items' rarer words
only saves work: it leaves out pairs that cannot pass the last test, whatever their cosine. For
candidates the longest common subsequence
of words with the whole item decides, together with a look for the item's answer (its last
sentence) where the overlap alone leaves doubt.

Benchmarks are handled in blocks of bounded size, so what tasks hold does not grow.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.texts import pieces, raw_bytes, word_hashes

WINDOW, STEP = 24, 12
DIMENSIONS = 64
BLOCK_ITEMS, BLOCK_BYTES = 1000, 1 << 19
ITEM_BYTES = 1 << 17  # of items that are multiplied in one go
PRODUCTS = 1 << 16  # of windows and passages at once
NEAR = 0.5  # least cosine of a candidate whose item fills a window; paraphrases of half an item mostly have it
MET = 1 << 20  # meetings of a text's words with items that are looked at in one go
SURE, LIKELY = 0.8, 0.5  # least overlap without and with the answer


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one big-integer step per word of ``text``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_ = full
    for word in text.tolist():
        if taken := open_ & places.get(word, 0):
            open_ = ((open_ + taken) | (open_ - taken)) & full
    return len(item) - open_.bit_count()


def _hashes(texts: list[str]) -> list[np.ndarray]:
    words, at = word_hashes(*raw_bytes(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])))
    return [words[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def _starts(size: int) -> np.ndarray:
    """Starts of windows that cover ``size`` words; the last one reaches the end."""
    return np.append(np.arange(0, max(size - WINDOW, 0), STEP), max(size - WINDOW, 0))


@dataclass
class Benchmark:
    """One block of items: their words, the vocabulary with its weights and latent vectors."""

    ids: pa.Array
    items: list[np.ndarray]
    sizes: np.ndarray
    answers: list[np.ndarray]
    words: np.ndarray
    latent: np.ndarray
    passages: np.ndarray
    first: np.ndarray  # where each item's passages start, and the end of the last
    least: np.ndarray  # how many of its indexed words a text must have to hold half of the item
    posted: np.ndarray  # items by indexed word
    post: np.ndarray  # where each word's items start and end in ``posted``

    def near(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, window's start, item)`` of all windows whose surroundings may hold an item."""
        spot = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[spot] == words
        row = np.append(np.where(known, spot, len(self.words)), len(self.words))
        latent = np.vstack([self.latent, np.zeros((1, self.latent.shape[1]), np.float32)])
        met = np.concatenate([[0], np.cumsum(np.where(known, self.post[spot + 1] - self.post[spot], 0))])[at]
        cuts = np.flatnonzero(np.diff(met[:-1] // MET, prepend=-1))
        for low, high in zip(cuts, [*cuts[1:], len(at) - 1], strict=True):
            text, start, item = self._able(row, at, low, high)
            for part in np.array_split(np.arange(len(text)), len(text) // 4096 + 1):
                place = start[part][:, None] + np.arange(WINDOW)
                place = np.where(place < at[text[part] + 1][:, None], place, len(words))
                vector = latent[row[place]].sum(1)
                vector /= np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1e-9)
                # Beside an item shorter than the window, other words turn the vector away.
                least = NEAR * np.sqrt(np.minimum(self.sizes[item[part]], WINDOW) / WINDOW)
                part = part[self._likeness(vector, item[part]) >= least]
                yield from zip(text[part].tolist(), start[part].tolist(), item[part].tolist(), strict=True)

    def _likeness(self, vectors: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Cosine of each window to the nearest passage of the item beside it."""
        times = self.first[item + 1] - self.first[item]
        ends = np.cumsum(times)
        out = np.empty(len(item), np.float32)
        cuts = np.flatnonzero(np.diff((ends - times) // PRODUCTS, prepend=-1))
        for low, high in zip(cuts, [*cuts[1:], len(item)][:len(cuts)], strict=True):
            own = times[low:high]
            begin = np.cumsum(own) - own
            nth = np.arange(own.sum()) - np.repeat(begin, own)
            passages = self.passages[np.repeat(self.first[item[low:high]], own) + nth]
            out[low:high] = np.maximum.reduceat(np.einsum("ij,ij->i", np.repeat(vectors[low:high], own, axis=0), passages), begin)
        return out

    def _able(self, row: np.ndarray, at: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for texts ``low`` to ``high``, told by the number of indexed words alone."""
        place = np.arange(at[low], at[high])
        place = place[row[place] < len(self.words)]
        begin = self.post[row[place]]
        times = self.post[row[place] + 1] - begin
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        item, place = self.posted[np.repeat(begin, times) + nth], np.repeat(place, times)
        order = np.argsort(item, kind="stable")
        item, place = item[order], place[order]
        # From each word on, the place where enough of the item's words are together.
        last = np.arange(len(item)) + self.least[item] - 1
        here = np.flatnonzero(last < len(item))
        here = here[item[last[here]] == item[here]]
        item, place, last = item[here], place[here], place[last[here]]
        text = np.searchsorted(at, place, "right") - 1
        size = self.sizes[item]
        fits = (last < at[text + 1]) & (last - place < WINDOW + 2 * size)
        item, place, last, text, size = item[fits], place[fits], last[fits], text[fits], size[fits]
        # Windows with all of these words at most an item's length away.
        length = at[text + 1] - at[text]
        top = np.maximum(-(-(length - WINDOW) // STEP), 0)
        from_ = np.minimum(np.maximum(-(-(last - at[text] - WINDOW - size + 1) // STEP), 0), top)
        to = np.minimum((place - at[text] + size) // STEP + 1, top)
        times = np.maximum(to - from_ + 1, 0)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        text, item, length = np.repeat(text, times), np.repeat(item, times), np.repeat(length, times)
        start = at[text] + np.maximum(np.minimum((np.repeat(from_, times) + nth) * STEP, length - WINDOW), 0)
        _, one = np.unique(start * len(self.items) + item, return_index=True)
        return text[one], start[one], item[one]

    def found(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, float, bool]]:
        """``(text, item, overlap, answer seen)`` of all items that a text contains."""
        best: dict[tuple[int, int], tuple[float, bool]] = {}
        for text, start, i in sorted(set(self.near(words, at))):
            item = self.items[i]
            around = words[max(at[text], start - len(item)):min(at[text + 1], start + WINDOW + len(item))]
            overlap = common_words(item, around) / len(item)
            if overlap < LIKELY:
                continue
            answer = common_words(self.answers[i], around) >= SURE * len(self.answers[i])
            if answer or overlap >= SURE:
                best[text, i] = max(best.get((text, i), (0.0, False)), (overlap, answer))
        for (text, i), (overlap, answer) in best.items():
            yield text, i, overlap, answer


def _indexed(items: list[np.ndarray], words: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``least``, ``posted`` and ``post`` of a benchmark. A text that holds ``need`` words of an
    item lacks the others only, so it has ``least`` at least of any ``size - need + least``."""
    least, places, owner = [], [], []
    for i, item in enumerate(items):
        need = math.ceil(LIKELY * len(item))
        least.append((need + 1) // 2)
        place = np.searchsorted(words, item)
        place = np.unique(place[np.argsort(-weight[place], kind="stable")][:len(item) - need + least[-1]])
        places.append(place)
        owner.append(np.full(len(place), i))
    place = np.concatenate(places)
    return (np.array(least), np.concatenate(owner)[np.argsort(place, kind="stable")],
            np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(words)))]))


def _word_counts(documents: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """How often the documents use each of the sorted ``words``, and all their words' number."""
    shared = documents.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(len(known) + 1, np.int64)
        for batch in pieces(batches):
            own, _ = _words(batch)
            spot = np.minimum(np.searchsorted(known, own), len(known) - 1)
            counts[:-1] += np.bincount(spot[known[spot] == own], minlength=len(known))
            counts[-1] += len(own)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["place", "n"])

    found = documents.select("text").mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(words) + 1, np.int64)
    counts[found["place"]] = found["n"]
    return counts[:-1], int(counts[-1])


def _passages(items: list[np.ndarray], words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The items' passages one after another, as places in ``words``; where each passage
    starts among them, and where each item's passages start, with the end of the last."""
    parts, first = [], [0]
    for item in items:
        place = np.searchsorted(words, item)
        parts += [place[start:start + WINDOW] for start in _starts(len(item))]
        first.append(len(parts))
    sizes = np.array([len(x) for x in parts])
    return np.concatenate(parts), np.cumsum(sizes) - sizes, np.array(first)


def _latent_words(benchmark: DataFrame, words: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix, one row per word: two rounds
    of products with a thin matrix, each summed over the partitions of the benchmark."""
    size = min(DIMENSIONS, len(words))
    columns = [f"v{k}" for k in range(size)]
    basis = np.random.default_rng(3).normal(size=(len(words), size)).astype(np.float32)
    for _ in range(2):
        shared = benchmark.sparkSession.sparkContext.broadcast((words, weight, basis))

        def product(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            words, weight, basis = shared.value
            weighted, total = basis * weight[:, None], np.zeros(basis.shape)
            for batch in pieces(batches, size=ITEM_BYTES):
                if items := [x for x in _hashes(batch["text"].to_pylist()) if len(x)]:
                    place, start, _ = _passages(items, words)
                    rows = np.add.reduceat(weighted[place], start)
                    rows = np.repeat(rows, np.diff(start, append=len(place)), axis=0)
                    order = np.argsort(place, kind="stable")
                    used, begin = np.unique(place[order], return_index=True)
                    total[used] += np.add.reduceat(rows[order], begin) * weight[used, None]
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["place", *columns])

        parts = benchmark.select("text").mapInArrow(product, ", ".join(["place bigint", *(f"{c} double" for c in columns)]))
        found = parts.groupBy("place").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
        summed = np.zeros((len(words), size))
        summed[found["place"].to_numpy()] = np.stack([found[c].to_numpy() for c in columns], axis=1)
        basis = np.linalg.qr(summed)[0].astype(np.float32)
    return basis


def _prepare(documents: DataFrame, benchmark: DataFrame) -> Benchmark | None:
    table = benchmark.select("item_id", "text").toArrow()  # a block, bounded in items and bytes
    texts = table["text"].to_pylist()
    items = _hashes(texts)
    use = [i for i, x in enumerate(items) if len(x)]
    if not use:
        return None
    answers = _hashes([re.split(r"(?<=[.!?])\s+", texts[i].strip())[-1] for i in use])
    items = [items[i] for i in use]
    words = np.unique(np.concatenate(items))
    counts, total = _word_counts(documents, words)
    weight = np.log((total + 2) / (counts + 1)).astype(np.float32)
    latent = _latent_words(benchmark, words, weight)
    latent *= weight[:, None]
    place, start, first = _passages(items, words)
    passages = np.concatenate([np.add.reduceat(latent[place[start[i]:end]], start[i:i + 1024] - start[i])
                               for i in range(0, len(start), 1024)
                               for end in [start[i + 1024] if i + 1024 < len(start) else len(place)]])
    passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
    return Benchmark(table["item_id"].combine_chunks().take(pa.array(use)), items, np.array([len(x) for x in items]), answers, words,
                     latent, passages, first, *_indexed(items, words, weight))


def _blocks(documents: DataFrame, benchmark: DataFrame) -> Iterator[Benchmark]:
    benchmark = benchmark.where("text is not null").select("item_id", F.lower("text").alias("text"))
    items, size = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-items // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    for i in range(blocks):
        block = _prepare(documents, benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i))
        if block is not None:
            yield block


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lower = pc.utf8_lower(batch["text"])
    return word_hashes(*raw_bytes(pa.RecordBatch.from_arrays([lower], ["text"])))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, overlap, answer)`` for each row of ``documents (doc_id, text)`` and
    each item of ``benchmark (item_id, text)`` that it contains, whatever the case.

    ``overlap`` is the share of the item's words that the document has in order, near each
    other; ``answer`` says whether the item's last sentence is there. A text that shares only an
    item's common words doesn't contain it. Null, empty and blank texts and items match nothing;
    repeated rows are told each. Items of a word or two match by chance: leave them out.
    """
    texts = documents.select("doc_id", "text")
    kinds = (f"doc_id {dict(texts.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, "
             "overlap double, answer boolean")
    found = documents.sparkSession.createDataFrame([], kinds)
    for block in _blocks(texts, benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in pieces(batches):
                if hits := list(block.found(*_words(batch))):
                    text, item, overlap, answer = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(text)), block.ids.take(pa.array(item)), pa.array(overlap), pa.array(answer)],
                        ["doc_id", "item_id", "overlap", "answer"])

        found = found.union(texts.mapInArrow(run, kinds))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no item of ``benchmark``, all columns kept."""
    for block in _blocks(documents, benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[text for text, *_ in shared.value.found(*_words(batch))]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
