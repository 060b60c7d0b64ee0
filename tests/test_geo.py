"""Outlier trimming against a direct per-prefix loop written here."""

import random

import pytest

from parcelscope.operators.geo import trim_outliers


def _brute(points, dev):
    out = {}
    by = {}
    for row in set(points):
        by.setdefault(row[0], []).append(row)
    for prefix, rows in by.items():
        kept = rows
        rounds = 0
        while True:
            rounds += 1
            lat = sum(r[1] for r in kept) / len(kept)
            lng = sum(r[2] for r in kept) / len(kept)
            near = [r for r in kept if abs(r[1] - lat) <= dev and abs(r[2] - lng) <= dev]
            if not near or len(near) == len(kept):
                out[prefix] = (len(kept), rounds, lat, lng)
                break
            kept = near
    return out


def test_trim_matches_direct_loop(spark):
    rng = random.Random(11)
    rows = []
    for prefix in range(1000, 1030):
        base_lat, base_lng = rng.uniform(-30, 0), rng.uniform(-70, -40)
        for _ in range(rng.randint(1, 25)):
            far = rng.random() < 0.2
            rows.append((prefix, round(base_lat + rng.uniform(-1, 1) + (rng.choice([-9, 9]) if far else 0), 4),
                         round(base_lng + rng.uniform(-1, 1), 4), f"city{rng.randint(0, 2)}", "SP"))
    rows += rows[:20]                        # exact repeats count once
    rows.append((2000, -10.0, -50.0, "x", "SP"))
    rows.append((2000, -18.0, -50.0, "y", "SP"))   # two far apart points: nothing dropped
    geo = spark.createDataFrame(rows, "geolocation_zip_code_prefix bigint, geolocation_lat double, "
                                      "geolocation_lng double, geolocation_city string, "
                                      "geolocation_state string")
    got = {r[0]: (r[1], r[2], r[3], r[4]) for r in trim_outliers(geo, 3.0).collect()}
    want = _brute(rows, 3.0)
    assert set(got) == set(want)
    for k, (n, rounds, lat, lng) in want.items():
        assert got[k][0] == n and got[k][1] == rounds
        assert got[k][2] == pytest.approx(lat) and got[k][3] == pytest.approx(lng)
