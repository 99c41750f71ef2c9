"""Places, visits and stock age against SQL and step-by-step simulations."""

import random
from collections import Counter, defaultdict, deque
from datetime import date, datetime, timedelta
from math import log

import pytest

from builders import sources
from conftest import assert_same_bag, data_dir, duck
from salesmart.functions.columns import is_settled
from salesmart.plans import change_points, stock_age, territory, territory_sql
from salesmart.sources.tables import SourceTables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, scale):
    con = duck(data_dir(scale))
    assert_same_bag(territory.run_nearest_outlets(spark, data_dir(scale)), con, territory_sql.NEAREST_OUTLETS_SQL)
    assert_same_bag(territory.run_visit_plausibility(spark, data_dir(scale)), con, territory_sql.VISIT_PLAUSIBILITY_SQL)


def test_neighbours_across_the_date_line_and_at_one_place(spark):
    places = {1: (0, 179.9), 2: (0, -179.9), 3: (0, 179.0), 4: (89.9, 0), 5: (89.9, 180), 6: (-60, 10), 20: (0, 0), 21: (95, 3)}
    places |= {i: (10, 10) for i in range(7, 16)}
    src = sources(
        spark, outlets=[{"customer_id": i} for i in places],
        invoice_headers=[{"invoice_id": i, "customer_id": i, "latitude": a, "longitude": o} for i, (a, o) in places.items()],
    )
    near = defaultdict(list)
    for r in territory.nearest_outlets(src, 3).orderBy("customer_id", "rank").collect():
        near[r.customer_id].append(r.neighbour_id)
    assert set(near) == set(range(1, 16)) and all(len(n) == 3 for n in near.values())
    assert near[1][:2] == [2, 3] and near[2][:2] == [1, 3] and near[4][0] == 5
    assert near[7] == [8, 9, 10] and near[15] == [7, 8, 9] and near[6] == [7, 8, 9]


def walk(deliveries, returns):
    """Takes pieces one at a time from the front of a queue."""
    out, queues, todo = Counter(), defaultdict(deque), sorted(deliveries, key=lambda d: (d[2], d[3]))
    for customer, product, day, line, pieces in sorted(returns, key=lambda r: (r[2], r[3])):
        while todo and todo[0][2] <= day:
            c, p, on, batch, n = todo.pop(0)
            queues[c, p].extend([(batch, on)] * n)
        for _ in range(pieces):
            batch, on = queues[customer, product].popleft() if queues[customer, product] else (None, None)
            out[line, batch, on and (day - on).days] += 1
    return {(line, batch, n, days) for (line, batch, days), n in out.items()}


def test_returned_pieces_come_first_in_first_out(spark):
    rng, start = random.Random(3), date(2024, 1, 1)
    day = lambda: start + timedelta(days=rng.randrange(20))
    sold = [(rng.randrange(2), rng.randrange(2), day(), i, rng.randrange(1, 6)) for i in range(60)]
    back = [(rng.randrange(2), rng.randrange(2), day(), i, rng.randrange(1, 9)) for i in range(50)]
    odd = [(None, 1, day(), 90, 3), (1, None, day(), 91, 2), (1, 1, None, 92, 4)]
    src = sources(
        spark,
        invoice_headers=[{"invoice_id": i, "customer_id": c, "delivery_date": d, "status": "settled "} for c, _, d, i, _ in sold],
        invoice_lines=[{"line_id": i, "invoice_id": i} for *_, i, _ in sold],
        invoice_batches=[{"batch_id": i, "line_id": i, "product_id": p, "pieces_delivered": n} for _, p, _, i, n in sold],
        return_headers=[{"invoice_id": i, "customer_id": c, "invoice_date": d} for c, _, d, i, _ in back + odd],
        return_lines=[{"line_id": i, "invoice_id": i, "product_id": p, "pieces_delivered": n} for _, p, _, i, n in back + odd],
    )
    got = [tuple(r[c] for c in ("line_id", "batch_id", "pieces", "days_in_trade")) for r in stock_age.returned_stock_age(src).collect()]
    want = walk(sold, back) | {(i, None, n, None) for *_, i, n in odd}
    assert len(got) == len(want) and set(got) == want


def test_every_returned_piece_is_accounted_for(spark):
    src = SourceTables(spark, data_dir("sf0.01"))
    got = stock_age.returned_stock_age(src).groupBy("line_id").sum("pieces").collect()
    lines = src.return_lines.where("pieces_delivered > 0").join(src.return_headers, "invoice_id").select("line_id", "pieces_delivered").collect()
    assert dict(map(tuple, got)) == dict(map(tuple, lines))


def cheapest_cut(values):
    """Tries every way to cut a short series."""
    n = len(values)
    step = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0
    found = []
    for bits in range(1 << (n - 1)):
        cuts = [0, *(i for i in range(1, n) if bits >> (i - 1) & 1)]
        runs = [values[a:b] for a, b in zip(cuts, [*cuts[1:], n])]
        cost = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) + 2 * step * log(n) for r in runs)
        found.append((round(cost, 7), len(cuts), cuts))
    return min(found)[2]


def test_levels_are_cut_at_the_least_cost():
    rng = random.Random(9)
    cases = [[5.0], [3.0, 3.0, 3.0], [0.0, 9.0], [1.0, 5.0, 1.0, 5.0], [2.0] * 5 + [80.0] * 5]
    cases += [[rng.choice([10, 12, 50]) + rng.randrange(3) + 0.0 for _ in range(rng.randrange(2, 10))] for _ in range(200)]
    for values in cases:
        runs = change_points.level_runs(values)
        assert [a for a, _, _ in runs] == cheapest_cut(values), values
        assert all(level == pytest.approx(sum(values[a : b + 1]) / (b + 1 - a)) for a, b, level in runs)


def test_change_points_cover_every_month(spark):
    location = data_dir("sf0.001")
    rows = change_points.run_sales_change_points(spark, location).collect()
    months = {(d.year, d.month) for d in (r.first_month for r in rows)} and defaultdict(list)
    for r in rows:
        months[r.product_id, r.measure].append(r)
    products = {p for p, _ in months}
    assert {(p, "pieces") for p in products} <= set(months)
    con = duck(location)
    query = """SELECT product_id, sum(pieces_delivered) FROM invoice_batches JOIN invoice_lines USING (line_id) JOIN invoice_headers USING (invoice_id)
               WHERE lower(rtrim(status)) = 'settled' AND delivery_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""
    length = lambda r: (r.last_month.year - r.first_month.year) * 12 + r.last_month.month - r.first_month.month + 1
    for product, pieces in con.execute(query).fetchall():
        assert sum(r.level * length(r) for r in months[product, "pieces"]) == pytest.approx(float(pieces or 0), abs=1e-6)
