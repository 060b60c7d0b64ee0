"""Guards that stop a job when a key or a grain assumption does not hold.

Spark plans lazily and prunes unused columns, so a check hidden in an unused column
never fires.  Each guard here is its own small aggregate job that runs before the
join it protects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyNotUniqueError(ValueError):
    """A column expected to be a key repeats a value."""


class GrainError(AssertionError):
    """A join changed the number of rows or repeated the key."""


def key_repeats(df: DataFrame, key: str) -> DataFrame:
    """One row per key value (null counts as a value) that occurs more than once."""
    return df.groupBy(F.col(key)).count().where(F.col("count") > 1)


def key_is_unique(df: DataFrame, key: str) -> bool:
    """True when no value of ``key`` repeats; two nulls repeat each other."""
    return key_repeats(df, key).isEmpty()


def assert_unique_key(df: DataFrame, key: str, what: str) -> None:
    """Raise :class:`KeyNotUniqueError` naming a few repeated values."""
    sample = key_repeats(df, key).limit(5).collect()
    if sample:
        shown = ", ".join(f"{r[0]!r} x{r['count']}" for r in sample)
        raise KeyNotUniqueError(f"{what}: {key} is not unique ({shown} ...)")


def assert_unique_keys(checks) -> None:
    """Check several ``(df, key, what)`` keys in one job; raise naming every repeat found."""
    frames = [key_repeats(df, key).select(F.lit(what).alias("what"), F.lit(key).alias("key"),
                                          F.col(key).cast("string").alias("value"), "count")
              for df, key, what in checks]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    sample = stacked.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['what']}.{r['key']}={r['value']!r} x{r['count']}" for r in sample)
        raise KeyNotUniqueError(f"key not unique: {shown} ...")


def checked_left_join(left: DataFrame, right: DataFrame, key: str, validate: str,
                      left_name: str = "left", right_name: str = "right",
                      right_unique: bool = False, null_safe: bool = True) -> DataFrame:
    """Left join on ``key`` after checking cardinality over each *whole* side.

    ``validate`` is ``one_to_one`` (both sides unique) or ``many_to_one`` (right unique).
    Keys compare null-safely, so a null key on the left finds a null key on the right.
    ``right_unique=True`` skips the right-side check for a right side that was just
    grouped by ``key`` (unique by construction).  All checks run as one job.
    ``null_safe=False`` joins on plain equality, for a left key that is never null;
    a side already partitioned by ``key`` (an aggregate) is then joined without
    shuffling it again.
    """
    if validate not in ("one_to_one", "many_to_one"):
        raise ValueError(f"unsupported validate={validate!r}")
    checks = []
    if validate == "one_to_one":
        checks.append((left, key, left_name))
    if not right_unique:
        checks.append((right, key, right_name))
    if checks:
        assert_unique_keys(checks)
    if not null_safe:
        return left.join(right, key, "left")
    r = right.withColumnRenamed(key, "__rkey")
    joined = left.join(r, left[key].eqNullSafe(r["__rkey"]), "left")
    return joined.drop("__rkey")


def grain_report(spark, cohort: DataFrame, base: DataFrame, key: str = "order_id") -> DataFrame:
    """One row: cohort rows, base rows, distinct keys in the base and whether all agree.

    Both sides are stacked and counted in a single aggregate job.
    """
    stacked = (cohort.select(F.lit(True).alias("__c"), F.col(key).alias("__k"))
               .unionByName(base.select(F.lit(False).alias("__c"), F.col(key).alias("__k"))))
    b = stacked.agg(
        F.count_if(F.col("__c")).alias("cohort_rows"),
        F.count_if(~F.col("__c")).alias("base_rows"),
        F.count_distinct(F.when(~F.col("__c"), F.col("__k"))).alias("distinct_orders")).first()
    ok = b["cohort_rows"] == b["base_rows"] == b["distinct_orders"]
    return spark.createDataFrame(
        [(b["cohort_rows"], b["base_rows"], b["distinct_orders"], ok)],
        "cohort_rows bigint, base_rows bigint, distinct_orders bigint, grain_ok boolean")


def assert_grain(report: DataFrame) -> DataFrame:
    """Raise :class:`GrainError` when the report's ``grain_ok`` is false; return the report."""
    row = report.first()
    if row is None or not row["grain_ok"]:
        raise GrainError(f"analysis base grain broken: {row.asDict() if row else None}")
    return report
