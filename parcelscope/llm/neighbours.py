"""Each document next to the one that follows it in the order of doc_id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.texts import pieces
from parcelscope.settings import shuffle_partitions

_NO_ID = -(1 << 62)  # in place of a null doc_id


def _placed(bounds: list[int], leads: list[int] | None = None):
    """The number of the range that an id lies in; with ``leads``, the smallest ids of the ranges,
    twice that number, plus one for such an id."""
    def place(ids: pd.Series) -> pd.Series:
        part = np.searchsorted(bounds, ids.to_numpy())
        return pd.Series(part if leads is None else 2 * part + (np.asarray(leads)[part] == ids.to_numpy()))

    return F.pandas_udf(place, "int")


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row but the copied one with the text of the row after it."""
    held: pa.RecordBatch | None = None
    for batch in pieces(batches):
        texts = batch["text"].fill_null("")
        copied = batch["copied"].to_numpy(zero_copy_only=False)
        end = int(np.argmax(copied)) + 1 if copied.any() else len(texts)
        rows = pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"]).slice(0, end)
        both = pa.Table.from_batches([rows] if held is None else [held, rows]).combine_chunks().to_batches()[0]
        if len(both) > 1:
            yield pa.RecordBatch.from_arrays([both["doc_id"][:-1], both["text"][:-1], both["text"][1:]],
                                             ["doc_id", "text", "next_text"])
        if copied.any():
            return
        held = both.slice(len(both) - 1)


def with_next(documents: DataFrame) -> DataFrame:
    """``(doc_id, text, next_text)`` for every row of ``documents (doc_id, text)``: the text of the next
    row by ascending doc_id, of the first one for the last.

    Rows of equal doc_id are ordered by text, and those without one come first. Null texts become
    empty. Texts are shuffled once: tasks take ranges of ids, and the first row of each range goes
    to the range before it as well."""
    parts = shuffle_partitions(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id"))
    ids = rows.select("id")
    last = ids.agg(F.max("id")).first()[0]
    found = ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts) if last is not None else []
    # Each bound is the greatest id of a range, so that no range is empty.
    bounds = sorted({int(x) for x in found if x < last})
    leads = [r[0] for r in ids.groupBy(_placed(bounds)("id").alias("part")).agg(F.min("id").alias("id")).orderBy("part").select("id").collect()]
    place: Column = _placed(bounds, leads)("id")
    part = F.col("place").bitwiseAND(F.lit(-2)) / 2
    to = F.array(F.struct(part.cast("int").alias("to"), F.lit(False).alias("copied")),
                 F.struct(F.pmod(part - 1, F.lit(max(len(leads), 1))).cast("int").alias("to"), F.lit(True).alias("copied")))
    return (rows.withColumn("place", place)
            .select("doc_id", "id", "text", F.inline(F.when(F.col("place") % 2 == 1, to).otherwise(F.slice(to, 1, 1))))
            .repartitionById(parts, F.col("to")).sortWithinPartitions("copied", "id", "text")
            .select("doc_id", "text", "copied").mapInArrow(_followed, "doc_id bigint, text string, next_text string"))
