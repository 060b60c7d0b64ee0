"""Column dependencies against direct counts for every candidate."""

import random
from itertools import combinations

from parcelscope.operators import dependencies
from parcelscope.operators.dependencies import column_dependencies
from parcelscope.plans.patterns import column_dependencies as catalogue_dependencies
from parcelscope.sources.tables import CATALOG_TABLES
from tests.conftest import duck_for


def _counted(con, table, names):
    """All dependencies with up to two determining columns and at most 1 % of exceptions, by SQL."""
    rows = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
    found = {}
    for size in range(3):
        for of in combinations(names, size):
            for to in names:
                if to in of or any((x, to) in found for k in range(size) for x in combinations(of, k)):
                    continue
                key = ", ".join(of) or "1"
                distinct, kept = con.execute(f"""SELECT count(*), sum(n) FROM (SELECT max(n) AS n FROM (
                    SELECT {", ".join(f"{c} AS k{i}" for i, c in enumerate(of)) or "1 AS k0"}, {to} AS v, count(*) AS n
                    FROM {table} GROUP BY {key if of else "k0"}, {to}) GROUP BY {", ".join(f"k{i}" for i in range(max(size, 1)))})""").fetchone()
                if (rows - kept) * 100 <= rows:
                    found[of, to] = (distinct, rows - kept)
    return {(table, ", ".join(of), to, *x) for (of, to), x in found.items()} if rows else set()


def test_dependencies_of_the_catalogue_equal_direct_counts(spark, sf0001):
    con = duck_for(sf0001)
    want = set()
    for table in CATALOG_TABLES:
        want |= _counted(con, table, [x[0] for x in con.execute(f"SELECT * FROM {table} LIMIT 0").description])
    assert {tuple(r) for r in catalogue_dependencies(spark, sf0001).collect()} == want


def test_planted_dependencies_and_their_exceptions(spark):
    # c follows from a and b together, d from a but for two rows, e is nearly constant.
    rows = [(i % 7, i % 11, (i % 7) * (i % 11), (i % 7) ** 2 if i not in (3, 50) else -1, None if i else 1, i) for i in range(770)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int, id int").repartition(5)
    found = {x[:2]: x[2:] for x in column_dependencies(table)}
    assert found[("a", "b"), "c"] == (77, 0) and found[("a",), "d"] == (7, 2) and found[(), "e"] == (1, 1)
    assert found[("id",), "a"] == (770, 0) and (("a", "id"), "b") not in found and (("a",), "c") not in found
    assert column_dependencies(table.limit(0)) == []


def test_only_what_part_of_the_rows_leaves_open_is_counted_in_full(spark, monkeypatch):
    rng, whole, counted = random.Random(3), [], dependencies.counted

    def noted(hashed, candidates, part=1, spread=False):
        found = counted(hashed, candidates, part, spread)
        if part == 1:
            whole.extend(x for x in candidates if x[0])
            assert found == counted(hashed, candidates, part, not spread) or () in {of for of, _ in candidates}
        return found

    monkeypatch.setattr(dependencies, "counted", noted)
    rows = [(a, rng.randrange(40), rng.randrange(40), -a) for a in (rng.randrange(40) for _ in range(3000))]
    found = column_dependencies(spark.createDataFrame(rows, "a int, b int, c int, d int"))
    assert sorted(x[:2] for x in found) == [(("a",), "d"), (("d",), "a")]
    assert sorted(whole) == [((0,), 3), ((3,), 0)]  # of 12 single and 8 double candidates
