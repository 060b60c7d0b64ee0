"""Column profile of a table, computed from value counts in one pass.

The table is unpivoted to ``(column, value)`` pairs (plus one whole-row marker used
for the duplicate-row count) and reduced to value counts; hot values collapse in the
map-side partial aggregation.  Every statistic is then an aggregate over the value
counts of one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_MARKER = "\u0000row"


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, empty-after-trim, distinct non-null values,
    min/max by code point, most frequent value (ties to the smallest) and its count,
    min/max/mean character length, and the table's duplicate-row count."""
    cols = df.columns
    pairs = [F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                      F.col(f"`{c}`").cast("string").alias("value"))
             for i, c in enumerate(cols)]
    whole_row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]))
    pairs.append(F.struct(F.lit(len(cols)).alias("pos"), F.lit(_ROW_MARKER).alias("column_name"),
                          whole_row.alias("value")))
    long = df.select(F.inline(F.array(*pairs)))
    counts = long.groupBy("pos", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    v, n = F.col("value"), F.col("n")
    present = v.isNotNull()
    length = F.char_length(v)
    top = F.min(F.when(present, F.struct((-n).alias("neg_n"), v.alias("value"))))
    per_col = counts.groupBy("pos", "column_name").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~present, n)), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.trim(v) == "", n)), F.lit(0)).cast("bigint").alias("empty"),
        F.count(v).cast("bigint").alias("distinct_values"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        top.alias("top"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
        (F.sum(F.when(present, length * n)) / F.sum(F.when(present, n))).alias("mean_length"))
    # The window spans one row per column of the table.
    everything = Window.partitionBy()
    marker = F.col("column_name") == _ROW_MARKER
    dup = F.max(F.when(marker, F.col("rows") - F.col("distinct_values"))).over(everything)
    return (per_col.withColumn("duplicate_rows", dup.cast("bigint"))
            .where(~marker).orderBy("pos")
            .select("column_name", "rows", "nulls", "empty", "distinct_values", "min_value",
                    "max_value", F.col("top.value").alias("top_value"),
                    (-F.col("top.neg_n")).cast("bigint").alias("top_count"),
                    "min_length", "max_length", "mean_length", "duplicate_rows"))
