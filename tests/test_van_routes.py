"""Van routes against every possible order, and against every reversed run and moved stop."""

import random
from datetime import date
from itertools import permutations
from math import asin, cos, radians, sin, sqrt

import pytest

from builders import sources
from conftest import data_dir
from salesmart.functions.periods import DateWindow
from salesmart.plans import van_routes


def km(a, b):
    half = sin(radians(b[0] - a[0]) / 2) ** 2 + cos(radians(a[0])) * cos(radians(b[0])) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * asin(sqrt(min(1, half)))


def length(route):
    return sum(map(km, route, route[1:]))


def places(rng, n):
    """Some stops share a place."""
    spots = [(rng.uniform(31, 32), rng.uniform(74, 75)) for _ in range(max(1, n * 3 // 4))]
    return [rng.choice(spots) for _ in range(n)]


def planned(stops):
    order, legs = van_routes.short_route([a for a, _ in stops], [o for _, o in stops])
    route = [stops[i] for i in order]
    assert sorted(order) == list(range(len(stops)))
    assert list(legs) == pytest.approx([0, *map(km, route, route[1:])], abs=1e-6)
    return route


def test_few_stops_take_the_shortest_order():
    rng = random.Random(1)
    for n in [1, 2, 3, 4, 5, 6, 7, 7]:
        stops = places(rng, n)
        assert length(planned(stops)) == pytest.approx(min(map(length, permutations(stops))), abs=1e-6)


@pytest.mark.parametrize("n", [9, 10, 15, 30])
def test_no_small_change_shortens_a_long_route(n):
    route = planned(places(random.Random(n), n))
    best = length(route) - 1e-6
    for i in range(n):
        rest = route[:i] + route[i + 1 :]
        assert all(length(rest[:j] + [route[i]] + rest[j:]) >= best for j in range(n))
        assert all(length(route[:i] + route[i:j][::-1] + route[j:]) >= best for j in range(i + 2, n + 1))


def test_only_stops_at_a_known_place_are_planned(spark):
    row = {"van_id": 1, "delivery_date": date(2024, 1, 1), "latitude": 1, "longitude": 1}
    odd = [{"van_id": None}, {"delivery_date": None}, {"status": "CANCELLED "}, {"latitude": None}, {"latitude": 91}, {"latitude": 0, "longitude": 0}]
    good = [{}, {"status": "Pending"}, {"longitude": 3}, {"longitude": 2}, {"van_id": 2}]
    src = sources(spark, invoice_headers=[{"invoice_id": i, **row, **change} for i, change in enumerate(good + odd)])
    got = {r.invoice_id: (r.van_id, r.stop_number) for r in van_routes.van_route_plan(src, DateWindow(date(2023, 1, 1), date(2024, 1, 1))).collect()}
    assert got == {0: (1, 1), 1: (1, 2), 3: (1, 3), 2: (1, 4), 4: (2, 1)}


def test_stops_are_numbered_without_gaps(spark):
    plan = van_routes.run_van_route_plan(spark, data_dir("sf0.01"))
    days = plan.groupBy("van_id", "delivery_date").agg({"stop_number": "max", "*": "count"}).toDF("van", "day", "last", "stops")
    assert days.count() > 1000 and days.where("last <> stops").isEmpty()
    assert plan.where("(stop_number = 1) AND leg_km <> 0").isEmpty()
