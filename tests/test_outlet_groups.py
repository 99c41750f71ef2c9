"""Duplicate-shop groups against a brute-force union of the same links."""

import re

from conftest import data_dir
from salesmart.plans.outlets import duplicate_outlet_groups
from salesmart.sources.tables import SourceTables


def _brute_force(outlets, headers):
    parent = {o.customer_id: o.customer_id for o in outlets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for o in outlets:
        if o.outlet_name is not None and o.distribution_id is not None:
            name = re.sub(r"\s+", " ", o.outlet_name.lower()).strip(" ")
            by_key.setdefault(("n", o.distribution_id, name), []).append(o.customer_id)
    for h in headers:
        if h.customer_id in parent and h.latitude is not None and h.longitude is not None:
            if not (h.latitude == 0 and h.longitude == 0):
                by_key.setdefault(("g", round(h.latitude, 4), round(h.longitude, 4)), []).append(h.customer_id)
    for members in by_key.values():
        for m in members[1:]:
            link(members[0], m)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}


def test_groups_match_brute_force(spark):
    for scale in ("sf0.01", "odd"):
        src = SourceTables(spark, data_dir(scale))
        outlets = src.outlets.select("customer_id", "distribution_id", "outlet_name").collect()
        headers = src.invoice_headers.select("customer_id", "latitude", "longitude").collect()
        want = _brute_force(outlets, headers)
        got = {r.customer_id: (r.group_id, r.group_size) for r in duplicate_outlet_groups(src).collect()}
        assert got == want, scale
