"""Survival estimates: how likely something has happened by a time, with open cases counted fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def arrival_curve(cases: DataFrame, group: str, time: str, happened: str) -> DataFrame:
    """``(group, time, at_risk, happened, share)`` for each time at which something happened.

    ``cases`` have a whole ``time`` and the boolean ``happened``; a case in which nothing has
    happened so far was watched for that long.  ``at_risk`` counts the group's cases that lasted
    at least that long, and ``share`` is one minus the Kaplan-Meier estimate.  Cases are
    counted per group and time first, so windows only see one row for each time.
    """
    counted = cases.groupBy(group, time).agg(F.count("*").alias("cases"), F.count_if(happened).alias(happened))
    from_here_on = Window.partitionBy(group).orderBy(F.desc(time))
    so_far = Window.partitionBy(group).orderBy(time)
    return (counted.withColumn("at_risk", F.sum("cases").over(from_here_on)).where(F.col(happened) > 0)
            .withColumn("share", 1 - F.product(1 - F.col(happened) / F.col("at_risk")).over(so_far))
            .select(group, time, "at_risk", happened, "share"))
