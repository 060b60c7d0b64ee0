"""Table contracts and their validation as Spark jobs.

A contract names a table's columns with a type, nullability, uniqueness and value
rules.  :func:`validate_frame` returns one row per (input row, broken rule):

* the column set is strict: a missing declared column gives one ``column_in_dataframe``
  row, an undeclared column one ``column_in_schema`` row, and rules of a missing
  column are skipped;
* a value that cannot be converted to the declared type gives ``coerce_dtype(...)``
  and skips the value rules; nulls (and NaN in float columns) pass value rules;
* all row rules are evaluated in **one** projection over one scan: each rule yields an
  optional struct, the non-null structs are exploded with ``inline``; no shuffle;
* uniqueness aggregates the key (partial, map-side) and semi-joins repeated values
  back, reporting every row of a repeated value.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILURE_COLUMNS = ("column_name", "check_name", "failure_case")


@dataclass(frozen=True)
class Rule:
    """A value rule; ``check_name`` prints the bound as declared."""

    check_name: str
    kind: str
    value: object

    def broken(self, c: Column) -> Column:
        if self.kind == "ge":
            return c < F.lit(self.value)
        if self.kind == "gt":
            return c <= F.lit(self.value)
        if self.kind == "le":
            return c > F.lit(self.value)
        if self.kind == "isin":
            return ~c.isin(list(self.value))
        if self.kind == "str_length":
            lo, hi = self.value
            return ~F.char_length(c).between(lo, hi)
        raise ValueError(self.kind)


def ge(x) -> Rule:
    return Rule(f"greater_than_or_equal_to({x!r})", "ge", x)


def gt(x) -> Rule:
    return Rule(f"greater_than({x!r})", "gt", x)


def le(x) -> Rule:
    return Rule(f"less_than_or_equal_to({x!r})", "le", x)


def isin(values) -> Rule:
    return Rule("isin", "isin", tuple(values))


def str_length(lo: int, hi: int) -> Rule:
    return Rule(f"str_length({lo}, {hi})", "str_length", (lo, hi))


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str = "string"          # string | long | double
    nullable: bool = False
    unique: bool = False
    rules: tuple = ()


@dataclass(frozen=True)
class Contract:
    table: str
    fields: tuple
    # Columns that identify a failing row in the report (the whole row when the
    # table has no key).
    key_columns: tuple = field(default=())

    @property
    def names(self) -> tuple:
        return tuple(f.name for f in self.fields)

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)


_SPARK_TYPES = {"string": "string", "long": "bigint", "double": "double"}
_DTYPE_NAMES = {"string": "str", "long": "int64", "double": "float64"}


def _coerce(df: DataFrame, f: Field) -> tuple[Column, Column | None]:
    """(coerced value, conversion-failed flag or None when no conversion is needed)."""
    raw = F.col(f"`{f.name}`")
    actual = dict(df.dtypes)[f.name]
    target = _SPARK_TYPES[f.dtype]
    if f.dtype == "double":
        as_double = raw if actual == "double" else raw.try_cast("double")
        value = F.when(~F.isnan(as_double), as_double)
        failed = None if actual in ("double", "float", "bigint", "int", "smallint", "tinyint") \
            else raw.isNotNull() & as_double.isNull()
        return value, failed
    if f.dtype == "long":
        if actual in ("bigint", "int", "smallint", "tinyint"):
            return raw.cast("bigint"), None
        # Text or float input: whole-valued numbers such as '1.0' are integers.
        as_double = raw.try_cast("double")
        whole = (as_double == F.floor(as_double)) & ~F.isnan(as_double)
        value = F.when(whole, as_double.try_cast("bigint"))
        return value, raw.isNotNull() & value.isNull()
    if actual == target:
        return raw, None
    return raw.cast("string"), None


def _is_missing(df: DataFrame, f: Field) -> Column:
    raw = F.col(f"`{f.name}`")
    if dict(df.dtypes)[f.name] in ("double", "float"):
        return raw.isNull() | F.isnan(raw)
    return raw.isNull()


def _failure(name: str, check: str, case: Column | None) -> Column:
    return F.struct(F.lit(name).alias("column_name"), F.lit(check).alias("check_name"),
                    (case.cast("string") if case is not None
                     else F.lit(None).cast("string")).alias("failure_case"))


def _key_select(df: DataFrame, contract: Contract, coerced: dict) -> list[Column]:
    cols = []
    for k in contract.key_columns:
        f = contract.field(k)
        if k in coerced:
            cols.append(coerced[k].cast(_SPARK_TYPES[f.dtype]).alias(k))
        else:
            cols.append(F.lit(None).cast(_SPARK_TYPES[f.dtype]).alias(k))
    return cols


def validate_frame(df: DataFrame, contract: Contract) -> DataFrame:
    """Every failure of ``df`` against ``contract``: ``(*key_columns, column_name,
    check_name, failure_case)``; an empty frame with that schema when clean."""
    spark = df.sparkSession
    present = [f for f in contract.fields if f.name in df.columns]
    coerced, failed = {}, {}
    for f in present:
        coerced[f.name], failed[f.name] = _coerce(df, f)

    checks = []
    for f in present:
        if failed[f.name] is not None:
            checks.append(F.when(failed[f.name], _failure(
                f.name, f"coerce_dtype('{_DTYPE_NAMES[f.dtype]}')", F.col(f"`{f.name}`"))))
        if not f.nullable:
            checks.append(F.when(_is_missing(df, f), _failure(f.name, "not_nullable", None)))
        for rule in f.rules:
            v = coerced[f.name]
            checks.append(F.when(v.isNotNull() & rule.broken(v), _failure(f.name, rule.check_name, v)))

    keys = _key_select(df, contract, coerced)
    key_names = list(contract.key_columns)
    schema_cols = [*key_names, *FAILURE_COLUMNS]

    frames = []
    if checks:
        found = F.array_compact(F.array(*checks))
        row_failures = (df.select(*keys, found.alias("__f"))
                        .where(F.size("__f") > 0)
                        .select(*key_names, F.inline("__f")))
        frames.append(row_failures)

    for f in present:
        if not f.unique:
            continue
        v = coerced[f.name]
        values = df.select(*keys, v.alias("__v")).where(F.col("__v").isNotNull())
        repeated = (values.groupBy("__v").count().where(F.col("count") > 1).select("__v"))
        dup_rows = values.join(repeated, "__v", "left_semi")
        frames.append(dup_rows.select(
            *key_names, F.lit(f.name).alias("column_name"),
            F.lit("field_uniqueness").alias("check_name"),
            F.col("__v").cast("string").alias("failure_case")))

    table_level = []
    for name in contract.names:
        if name not in df.columns:
            table_level.append((name, "column_in_dataframe", name))
    for name in df.columns:
        if name not in contract.names:
            table_level.append((name, "column_in_schema", name))
    if table_level:
        key_types = {k: _SPARK_TYPES[contract.field(k).dtype] for k in key_names}
        ddl = ", ".join([f"`{k}` {key_types[k]}" for k in key_names]
                        + ["column_name string", "check_name string", "failure_case string"])
        frames.append(spark.createDataFrame(
            [tuple([None] * len(key_names)) + t for t in table_level], ddl))

    if not frames:
        key_types = {k: _SPARK_TYPES[contract.field(k).dtype] for k in key_names}
        ddl = ", ".join([f"`{k}` {key_types[k]}" for k in key_names]
                        + ["column_name string", "check_name string", "failure_case string"])
        return spark.createDataFrame([], ddl)
    return reduce(DataFrame.unionByName, frames).select(*schema_cols)


def coerce_frame(df: DataFrame, contract: Contract) -> DataFrame:
    """The declared columns converted to their declared types (NaN becomes null)."""
    cols = []
    for f in contract.fields:
        value, _ = _coerce(df, f)
        cols.append(value.cast(_SPARK_TYPES[f.dtype]).alias(f.name))
    return df.select(*cols)


class ContractViolation(ValueError):
    """Raised by :func:`enforce_contract`; ``failures`` holds every failure (lazy)."""

    def __init__(self, table: str, failures: DataFrame, sample: list):
        self.table = table
        self.failures = failures
        shown = "; ".join(
            f"{r['column_name']}:{r['check_name']}:{r['failure_case']}" for r in sample)
        super().__init__(f"{table} breaks its contract: {shown}")


def enforce_contract(df: DataFrame, contract: Contract, sample_size: int = 20) -> DataFrame:
    """Return ``df`` coerced to the contract, or raise :class:`ContractViolation`.

    All failures are evaluated (not just the first), persisted once so that the
    exception's frame and the message agree, and attached to the exception.
    """
    failures = validate_frame(df, contract).persist()
    sample = failures.limit(sample_size).collect()
    if sample:
        raise ContractViolation(contract.table, failures, sample)
    failures.unpersist()
    return coerce_frame(df, contract)


def failures_with_table(failures: DataFrame, contract: Contract) -> DataFrame:
    """Catalogue-wide failure shape: table, row key as JSON text, column, check, value."""
    keys = list(contract.key_columns)
    row_key = (F.to_json(F.struct(*keys)) if keys else F.lit(None).cast("string"))
    return failures.select(
        F.lit(contract.table).alias("table_name"), row_key.alias("row_key"), *FAILURE_COLUMNS)


def failure_summary(failures: DataFrame) -> DataFrame:
    """Occurrences per (table, column, check), null groups kept, largest first."""
    keys = ["table_name", "column_name", "check_name"]
    return (failures.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .orderBy(F.desc("occurrences"), *[F.asc_nulls_first(k) for k in keys]))


def inject_faults(df: DataFrame, key: str, changes: dict) -> DataFrame:
    """Overwrite chosen cells, addressed by key: ``{key_value: {column: new_value}}``.

    Used to show that a contract catches a bad status or a copied key.
    """
    changed = {c: F.col(c) for cells in changes.values() for c in cells}
    for k, cells in changes.items():
        for c, value in cells.items():
            changed[c] = F.when(F.col(key) == F.lit(k), F.lit(value)).otherwise(changed[c])
    return df.withColumns({c: expr.cast(dict(df.dtypes)[c]) for c, expr in changed.items()})
