"""How strongly columns go with each other, numbers and categories alike."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.operators.frames import small, stored
from parcelscope.settings import shuffle_partitions

SPEARMAN, CRAMERS_V, CORRELATION_RATIO = "spearman", "cramers_v", "correlation_ratio"
PAIR = ["column_a", "column_b"]


def _pairs(rows: DataFrame, pairs: list[tuple[str, str]], kinds: tuple[str, str]) -> DataFrame:
    """``(column_a, column_b, a, b)``: the values of each pair of columns in each row that has both."""
    cases = [F.struct(F.lit(min(x)).alias("column_a"), F.lit(max(x)).alias("column_b"),
                      F.col(x[0]).cast(kinds[0]).alias("a"), F.col(x[1]).cast(kinds[1]).alias("b")) for x in pairs]
    return rows.select(F.inline(F.array(*cases))).where("a is not null and b is not null")


def _mean_ranks(counts: DataFrame) -> DataFrame:
    """``counts (column_a, column_b, side, value, n)`` with the mean rank of each value's rows. Values
    are placed in ranges, and what earlier ranges hold is added, so no task sorts a whole column."""
    group = [*PAIR, "side"]
    placed = stored(counts.repartitionByRange(shuffle_partitions(counts.sparkSession), *group, "value")
                    .withColumn("part", F.spark_partition_id()), "values")
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = placed.groupBy(*group, "part").agg(F.sum("n").alias("held")).select(
        *group, "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part", *group).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("upto", F.sum("n").over(within)).join(small(stored(earlier, "earlier")), [*group, "part"])
            .select(*group, "value", (F.col("earlier") + F.col("upto") - (F.col("n") - 1) / 2).alias("rank")))


def _spearman(values: DataFrame) -> DataFrame:
    counts = stored(values.groupBy(*PAIR, "a", "b").agg(F.count("*").alias("n")), "number-pairs")
    sides = counts.select(*PAIR, "n", F.inline(F.array(*[F.struct(F.lit(x).alias("side"), F.col(x).alias("value")) for x in "ab"])))
    ranks = stored(_mean_ranks(sides.groupBy(*PAIR, "side", "value").agg(F.sum("n").alias("n"))), "ranks")
    ranked = counts
    for x in "ab":
        ranked = ranked.join(small(ranks.where(F.col("side") == x).select(*PAIR, F.col("value").alias(x), F.col("rank").alias(f"rank_{x}"))),
                             [*PAIR, x])
    # Ranks are centred on the mean of all, (n + 1) / 2, before they are multiplied.
    middle = small(stored(counts.groupBy(*PAIR).agg(F.sum("n").alias("orders")), "pair-sizes"))
    a, b = (F.col(f"rank_{x}") - (F.col("orders") + 1) / 2 for x in "ab")
    total = lambda x: F.sum(F.col("n") * x)
    return ranked.join(middle, PAIR).groupBy(*PAIR, "orders").agg(
        F.try_divide(total(a * b), F.sqrt(total(a * a) * total(b * b))).alias("association"))


def _cramers_v(values: DataFrame) -> DataFrame:
    counts = stored(values.groupBy(*PAIR, "a", "b").agg(F.count("*").alias("n")), "category-pairs")
    side = lambda x: small(stored(counts.groupBy(*PAIR, x).agg(F.sum("n").alias(f"n_{x}")), "category-sums"))
    sides = {x: side(x) for x in "ab"}
    sizes = sides["a"].groupBy(*PAIR).agg(F.count("*").alias("different_a")).join(
        sides["b"].groupBy(*PAIR).agg(F.count("*").alias("different_b")), PAIR)
    spread = (counts.join(sides["a"], [*PAIR, "a"]).join(sides["b"], [*PAIR, "b"]).groupBy(*PAIR)
              .agg(F.sum("n").alias("orders"), (F.sum(F.col("n") * F.col("n") / F.col("n_a") / F.col("n_b")) - 1).alias("spread")))
    return spread.join(sizes, PAIR).select(*PAIR, "orders", F.sqrt(F.try_divide(
        F.greatest("spread", F.lit(0.0)), F.least("different_a", "different_b") - 1)).alias("association"))


def _correlation_ratio(values: DataFrame) -> DataFrame:
    groups = stored(values.groupBy(*PAIR, "a").agg(F.count("*").alias("n"), F.avg("b").alias("mean"), F.var_pop("b").alias("inside"),
                                                      F.min("b").alias("least"), F.max("b").alias("most")), "groups")
    varied = (F.count("*") > 1) & (F.min("least") < F.max("most"))
    means = groups.groupBy(*PAIR).agg(F.sum("n").alias("orders"), varied.alias("varied"),
                                      (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("middle"))
    between, inside = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("middle"), 2)), F.sum(F.col("n") * F.col("inside"))
    return groups.join(means, PAIR).groupBy(*PAIR, "orders", "varied").agg(
        F.sqrt(F.try_divide(between, between + inside)).alias("ratio")).select(
        *PAIR, "orders", F.when(F.col("varied"), F.col("ratio")).alias("association"))


def column_associations(rows: DataFrame, numbers: list[str], categories: list[str]) -> DataFrame:
    """``(column_a, column_b, measure, orders, association)`` for each two of the columns, by name.

    ``orders`` counts the rows that have both values; only they matter. Two numbers are compared by
    Spearman's rank correlation with mean ranks for ties, two categories by Cramer's V, and a number
    with a category by the correlation ratio, the root of the share of the number's variance that
    lies between the categories. ``association`` is null if either has fewer than two different values.

    Rows are counted per pair of values first, so frequent values cost little.
    """
    rows = stored(rows.select(*numbers, *categories), "columns")
    pairs = {SPEARMAN: list(combinations(numbers, 2)), CRAMERS_V: list(combinations(categories, 2)),
             CORRELATION_RATIO: [(c, n) for c in categories for n in numbers]}
    # The values a and b follow the names where both columns are of one kind.
    named = {kind: [tuple(sorted(x)) if kind != CORRELATION_RATIO else x for x in found] for kind, found in pairs.items()}
    found = (_spearman(_pairs(rows, named[SPEARMAN], ("double", "double")))
             .union(_cramers_v(_pairs(rows, named[CRAMERS_V], ("string", "string"))))
             .union(_correlation_ratio(_pairs(rows, named[CORRELATION_RATIO], ("string", "double")))))
    every = rows.sparkSession.createDataFrame([(min(x), max(x), kind) for kind, all_ in named.items() for x in all_],
                                              "column_a string, column_b string, measure string")
    return every.join(found, PAIR, "left").select(*PAIR, "measure", F.coalesce("orders", F.lit(0)).alias("orders"), "association")
