"""Density clusters and frequent sets against plain versions of their definitions."""

import itertools
import math
import random
from collections import Counter

import pytest

from parcelscope.operators.baskets import frequent_sets
from parcelscope.operators.density import EARTH_KM, density_clusters
from parcelscope.plans import patterns as P
from parcelscope.plans.audit import zip_prefix_centroids
from tests.compare import rows_equal
from tests.conftest import duck_for


def _km(a, b):
    lat, lng, lat2, lng2 = map(math.radians, (*a, *b))
    across = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lng2 - lng) / 2) ** 2
    return 2 * EARTH_KM * math.asin(math.sqrt(min(across, 1.0)))


def _clusters(points, km, least):
    """Neighbours and cluster of each point, by all distances."""
    near = {i: {j: d for j, b in points.items() if (d := _km(a, b)) <= km} for i, a in points.items()}
    cores = {i for i, x in near.items() if len(x) >= least}
    cluster = {}
    for first in sorted(cores):
        reached = [] if first in cluster else [first]
        while reached:
            i = reached.pop()
            if i not in cluster:
                cluster[i] = first
                reached += [j for j in near[i] if j in cores]
    for i in points.keys() - cores:
        found = [(d, j) for j, d in near[i].items() if j in cores]
        cluster[i] = cluster[min(found)[1]] if found else None
    return sorted((i, len(near[i]), cluster[i]) for i in points)


@pytest.mark.parametrize("center", [(-23.0, -46.0), (0.0, 0.0), (65.0, 20.0)])
def test_clusters_equal_those_by_all_distances(spark, center):
    rng = random.Random(1)
    spots = [(center[0] + rng.uniform(-1, 1), center[1] + rng.uniform(-1, 1)) for _ in range(12)]
    points = {}
    for i in range(400):
        spot, spread = rng.choice(spots), rng.choice([0.02, 0.1, 0.4])
        points[i] = (spot[0] + rng.gauss(0, spread), spot[1] + rng.gauss(0, spread))
    rows = [(i, *x) for i, x in points.items()]
    got = density_clusters(spark.createDataFrame(rows, "id bigint, lat double, lng double"), 10.0, 5).collect()
    assert sorted(map(tuple, got)) == _clusters(points, 10.0, 5)


def test_clusters_of_no_and_of_lonely_points(spark):
    ddl = "id bigint, lat double, lng double"
    assert density_clusters(spark.createDataFrame([], ddl), 10.0, 5).collect() == []
    got = density_clusters(spark.createDataFrame([(1, 0.0, 0.0), (2, 9.0, 0.0)], ddl), 10.0, 2).collect()
    assert sorted(map(tuple, got)) == [(1, 1, None), (2, 1, None)]


def test_delivery_areas_of_the_catalogue(spark, sf001):
    places = {r["geolocation_zip_code_prefix"]: (r["lat"], r["lng"]) for r in zip_prefix_centroids(spark, sf001).collect()}
    assert sorted(map(tuple, P.delivery_areas(spark, sf001).collect())) == _clusters(places, P.AREA_KM, P.CORE_NEIGHBOURS)


def test_category_pairs_equal_their_sql(spark, sf001):
    rows = [r for r in P.category_baskets(spark, sf001).collect() if r["categories"].count(" + ") == 1]
    ok, why = rows_equal(rows, duck_for(sf001).execute(P.CATEGORY_BASKETS_SQL).fetchall())
    assert ok, why


def test_frequent_sets_equal_direct_counts(spark):
    rng = random.Random(2)
    baskets = [rng.sample("abcdefg", rng.choice([2, 2, 3, 5])) for _ in range(700)]
    baskets += [["x", "y"]] * 8 + [["x", "z"]] * 7  # 1 % of 715 baskets is 7.15
    count = Counter(x for b in baskets for k in range(1, 6) for x in itertools.combinations(sorted(b), k))
    want = [(list(x), n, n / len(baskets) / math.prod(count[i,] / len(baskets) for i in x))
            for x, n in count.items() if len(x) > 1 and n * 100 >= len(baskets)]
    got = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "held array<string>"), "held", 1).collect()
    assert sorted((r["items"], r["baskets"], round(r["lift"], 9)) for r in got) == sorted((x, n, round(v, 9)) for x, n, v in want)
    assert frequent_sets(spark.createDataFrame([], "held array<string>"), "held", 1).collect() == []
