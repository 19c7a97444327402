"""Dense areas against a plain comparison of all points.  The points are made up for the test."""

import math
import random

import pytest

from nearmark.operators.density import dense_areas

DEGREE_M = 6372800.0 * math.pi / 180


def distance(p, q):
    a = math.sin(math.radians(q[1] - p[1]) / 2) ** 2 + math.cos(math.radians(p[1])) * math.cos(math.radians(q[1])) * math.sin(math.radians(q[2] - p[2]) / 2) ** 2
    return 2 * 6372800.0 * math.asin(math.sqrt(a))


def plain_areas(points, near_m=200.0, least=3):
    usable = [p for p in points if p[1] is not None and p[2] is not None]
    near = {p[0]: [(d, q[0]) for q in usable if (d := distance(p, q)) < near_m] for p in usable}
    cores, area = {i for i in near if len(near[i]) >= least}, {}
    for first in sorted(cores):
        waiting = [] if first in area else [first]
        while waiting:
            i = waiting.pop()
            if i not in area:
                area[i] = first
                waiting += [j for _, j in near[i] if j in cores]
    beside = {i: min((d, j) for d, j in near[i] if j in cores) for i in near if i not in cores and any(j in cores for _, j in near[i])}
    return sorted([(i, a, True) for i, a in area.items()] + [(i, area[j], False) for i, (_, j) in beside.items()])


def at(i, north, east):
    return i, 37 + north / DEGREE_M, 127 + east / DEGREE_M / math.cos(math.radians(37))


def crowd(rng, n, width):
    return [at(i, rng.uniform(0, width), rng.uniform(0, width)) for i in range(n)]


def two_crowds(gap):
    """Two full strips whose closest points are ``gap`` metres apart, so that one point of each can't settle it."""
    rng = random.Random(5)
    west = [(rng.uniform(0, 100), -rng.uniform(0, 90)) for _ in range(150)] + [(50, 0)]
    east = [(rng.uniform(0, 100), gap + rng.uniform(1, 90)) for _ in range(150)] + [(50, gap)]
    return [at(i, *p) for i, p in enumerate(west + east)]


CASES = {
    "scattered": crowd(random.Random(1), 300, 4_000),
    "crowded": crowd(random.Random(2), 400, 700),
    "a third at one point": crowd(random.Random(3), 200, 5_000) + [at(1_000 + i, 900, 900) for i in range(100)],
    "just linked": two_crowds(199.9),
    "just apart": two_crowds(200.1),
    "unusable": [(1, None, 127.0), (2, 37.0, None), at(3, 0, 0), at(4, 0, 0)],
}


@pytest.mark.parametrize("name", CASES)
def test_areas_equal_those_of_a_plain_comparison(spark, name):
    points = CASES[name]
    found = dense_areas(spark.createDataFrame(points, "point_id long, lat double, lon double"))
    assert sorted(map(tuple, found.collect())) == plain_areas(points)


def test_crowds_just_apart_stay_two_areas():
    assert len({area for _, area, _ in plain_areas(CASES["just apart"])}) == 2
    assert len({area for _, area, _ in plain_areas(CASES["just linked"])}) == 1
