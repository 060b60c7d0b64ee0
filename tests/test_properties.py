"""Property checks with generated rows."""

import math
import os
import tempfile

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelscope.functions.numbers import round_half_even
from parcelscope.operators.guards import checked_left_join
from parcelscope.operators.rates import rate_table

SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["SP", "RJ", "MG", None]), st.integers(0, 1)), min_size=1, max_size=60)


@SLOW
@given(rows=rows_strategy)
def test_rate_table_matches_direct_count(spark, rows):
    df = spark.createDataFrame(rows, "state string, is_late int").repartition(3)
    got = {r["state"]: (r["orders"], r["late"], r["late_pct"])
           for r in rate_table(df, "state").collect()}
    want = {}
    for state, late in rows:
        n, k = want.get(state, (0, 0))
        want[state] = (n + 1, k + late)
    assert set(got) == set(want)
    for state, (n, k) in want.items():
        assert got[state][:2] == (n, k)
        assert got[state][2] == float(np.round(k * 100.0 / n, 2))


@SLOW
@given(left=st.lists(st.sampled_from(["a", "b", "c", None]), min_size=1, max_size=30),
       right=st.lists(st.sampled_from(["a", "b", "d"]), unique=True, max_size=3))
def test_checked_join_keeps_every_left_row(spark, left, right):
    l_df = spark.createDataFrame([(k, i) for i, k in enumerate(left)], "k string, i int")
    r_df = spark.createDataFrame([(k, k.upper()) for k in right], "k string, v string")
    out = checked_left_join(l_df, r_df, "k", "many_to_one")
    assert out.count() == len(left)


@SLOW
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=40))
def test_round_half_even_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    for g, v in zip(got, values):
        assert math.isclose(g, float(np.round(v, 2)), rel_tol=0, abs_tol=0) or g == float(np.round(v, 2))


def test_command_line_writes_a_job_result(spark, sf0001):
    from parcelscope.__main__ import main

    out = os.path.join(tempfile.mkdtemp(), "result")
    assert main(["late_rate_by_month", sf0001, out]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["purchase_month", "orders", "late", "late_pct"]
    assert back.count() >= 1


def test_command_line_lists_every_job(capsys):
    from parcelscope.__main__ import main
    from parcelscope.jobs import JOBS

    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert listed == sorted(JOBS)
