"""Which columns of a table determine others, and how many rows break the rule."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.frames import stored
from parcelscope.settings import shuffle_partitions


#: Candidates are first counted over about one row in so many, which settles most of them.
PART = 16

Candidate = tuple[tuple[int, ...], int]


def counted(hashed: DataFrame, candidates: list[Candidate], part: int = 1, spread: bool = False) -> dict[Candidate, tuple[int, int]]:
    """Distinct values and exceptions of each candidate ``(determinant, dependent)``, by column positions.

    With ``part``, only over all rows of one determinant value in ``part``, which show exceptions in small
    groups, and one row in ``part`` of the others, which show those in large groups. A candidate without
    such rows is left out.

    ``spread`` tells that no determinant has a value with many rows. Then rows go to their determinant's
    value once, with 32 bits of each dependent, which are only compared within that value's rows.
    """
    if not candidates:
        return {}
    wanted: dict[tuple[int, ...], list[int]] = {}
    for of, to in candidates:
        wanted.setdefault(of, []).append(to)
    # Columns that a determinant of fewer than two lacks are null for all rows.
    determinants = F.array(*[F.struct(*[F.lit(x).cast("int").alias(name) for name, x in
                                        zip(("determinant", "first", "second"), (i, *of, None, None))],
                                      F.array(*map(F.lit, to)).alias("to")) for i, (of, to) in enumerate(wanted.items())])
    rows = hashed.select("values", F.inline(determinants)).withColumn(
        "of", F.xxhash64(F.get("values", F.col("first")), F.get("values", F.col("second"))))
    if part > 1:
        rows = rows.where((F.pmod("of", F.lit(part)) == 0) | (F.pmod(F.xxhash64("values"), F.lit(part)) == 0))
    value = lambda i: F.hash(F.get("values", i)) if spread else F.get("values", i)
    rows = rows.select("determinant", "of", F.transform("to", value).alias("dependents"))
    if spread:
        rows = rows.repartition("determinant", "of")
    counts = (rows.select("determinant", "of", F.posexplode("dependents").alias("place", "value"))
              .groupBy("determinant", "of", "place", "value").agg(F.count("*").alias("n")))
    groups = counts.groupBy("determinant", "of", "place").agg((F.sum("n") - F.max("n")).alias("exceptions"))
    sums = groups.groupBy("determinant", "place").agg(F.count("*"), F.sum("exceptions")).collect()
    found = list(wanted.items())
    return {(found[i][0], found[i][1][place]): x for i, place, *x in sums}


def column_dependencies(table: DataFrame, percent: int = 1) -> list[tuple[tuple[str, ...], str, int, int]]:
    """``(determinant, dependent, distinct_values, exceptions)`` of each dependency that holds.

    A determinant is a set of no, one or two columns. ``exceptions`` is the fewest rows to remove so
    that rows equal in the determinant are equal in the dependent; at most ``percent`` of the rows
    may be. Dependencies that already hold for a smaller set are left out. Null equals null.

    The search goes by the size of the determinant and only tries what a smaller one doesn't
    decide, all candidates of one size in one job. Exceptions among some of the rows are exceptions of
    the table too, so a candidate with too many of them in a part can't hold; only the others are
    counted over all rows. Values are compared by 64-bit hashes, so that text isn't shuffled: two values
    of a column with a hundred million are one with a chance of 1 in 4,000.
    """
    names = table.columns
    hashed = stored(table.select(F.array(*[F.xxhash64(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in names]).alias("values")),
                    "hashed")
    rows = hashed.count()
    if not rows:
        return []

    holds = lambda exceptions: exceptions * 100 <= percent * rows
    columns, found, unique = range(len(names)), {}, set()
    for size in range(3):
        decided = lambda of, to: any((x, to) in found for k in range(size) for x in combinations(of, k))
        candidates = [(of, to) for of in combinations(columns, size) for to in columns if to not in of and not decided(of, to)]
        # A column without repeats determines all others.
        known = {(of, to): (rows, 0) for of, to in candidates if unique.intersection(of)}
        results, left = known, [x for x in candidates if x not in known]
        if not size:  # the exact counts also tell how many rows the most frequent value of a column has
            results = counted(hashed, left)
            most = {to: rows - exceptions for (_, to), (_, exceptions) in results.items()}
            unique = {to for to, n in most.items() if n == 1}
        else:
            # Rows of one value stay in one task, so they must be no more than a task gets on average.
            share = rows * len({of for of, _ in left}) / shuffle_partitions(table.sparkSession)
            rare = lambda of: min(most[x] for x in of) <= share
            for spread in (True, False):
                some = [x for x in left if rare(x[0]) == spread]
                seen = counted(hashed, some, PART, spread)
                results |= counted(hashed, [x for x in some if x not in seen or holds(seen[x][1])], spread=spread)
        found |= {case: x for case, x in results.items() if holds(x[1])}
    return [(tuple(names[i] for i in of), names[to], *x) for (of, to), x in found.items()]
