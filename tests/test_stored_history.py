"""Stored summaries and histories: right after repeated, partial and changed loads."""

import tempfile

import pytest
from conftest import data_dir, duck, duck_rows
from salesmart.plans import reach, reach_sql

SCHEMA = "dimension string, member_id bigint, title string"


def test_outlet_reach_is_near_the_exact_count(spark):
    location = data_dir("sf0.01")
    key = lambda r: (r["distribution_id"], r["range_end"], r["range_days"])
    want = {key(r): r["customer_count"] for r in duck_rows(duck(location), reach_sql.EXACT_OUTLET_REACH_SQL)}
    got = {key(r): r["customer_count_approx"] for r in reach.run_outlet_reach(spark, location).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) and (n or not got[k]) for k, n in want.items())
