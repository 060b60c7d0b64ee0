"""Logistic regression as an explanation: odds ratios of factors, all others held equal."""

from __future__ import annotations

from math import exp

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ODDS_SCHEMA = "factor string, level string, orders bigint, odds_ratio double"


def odds_ratios(rows: DataFrame, label: str, numbers: list[str], categories: list[str], penalty: float) -> DataFrame:
    """``(factor, level, orders, odds_ratio)`` of each factor's effect on the 0/1 column ``label``.

    ``numbers`` count in standard deviations, with an empty ``level``; constant ones are left out.
    Each value of ``categories`` (text) is a level of its own. None may be null. The weights
    minimise the mean log-loss plus ``penalty`` times the sum of their squares, which makes
    them unique though every category lists all its levels; the intercept is free. Without rows
    of both labels there are no ratios.

    ``rows`` are read once for each step of the solver, so store them first. The number of
    levels must suit a model that each task holds whole.
    """
    spark = rows.sparkSession
    facts = rows.agg(F.count("*").alias("n"), F.min(label).alias("least"), F.max(label).alias("most"),
                     *[f(c).alias(f"{f.__name__}_{c}") for c in numbers for f in (F.mean, F.stddev_pop)]).first()
    if not facts["n"] or facts["least"] == facts["most"]:
        return spark.createDataFrame([], ODDS_SCHEMA)
    spread = {c: facts[f"stddev_pop_{c}"] for c in numbers if facts[f"stddev_pop_{c}"] > 0}
    scaled = rows.select(F.col(label).cast("double").alias("label"), *categories,
                         *[((F.col(c) - facts[f"mean_{c}"]) / sd).alias(c) for c, sd in spread.items()])

    index = StringIndexer(inputCols=categories, outputCols=[f"{c}_index" for c in categories],
                          stringOrderType="alphabetAsc").fit(scaled)
    indexed = index.transform(scaled)
    flags = OneHotEncoder(inputCols=[f"{c}_index" for c in categories], outputCols=[f"{c}_flags" for c in categories],
                          dropLast=False).fit(indexed)
    features = VectorAssembler(inputCols=[*spread, *[f"{c}_flags" for c in categories]], outputCol="features")
    # The library halves its penalty; its own scaling would change what is penalised.
    model = LogisticRegression(regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-10).fit(
        features.transform(flags.transform(indexed)).select("label", "features"))

    names = [(c, "") for c in spread] + [(c, x) for c, levels in zip(categories, index.labelsArray, strict=True) for x in levels]
    ratios = spark.createDataFrame([(*name, exp(w)) for name, w in zip(names, model.coefficients.toArray().tolist(), strict=True)],
                                   "factor string, level string, odds_ratio double")
    held = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("level")) for c in categories])))
    counts = held.groupBy("factor", "level").agg(F.count("*").alias("orders"))
    return ratios.join(counts, ["factor", "level"], "left").select(
        "factor", "level", F.coalesce("orders", F.lit(facts["n"])).alias("orders"), "odds_ratio")
