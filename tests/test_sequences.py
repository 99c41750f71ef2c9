"""Purchase sequences against a search that walks every outlet's purchases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from builders import sources
from salesmart.functions.periods import DateWindow
from salesmart.plans.sequences import purchase_sequences


def walk(bought, gap, share):
    """All sequences that each outlet follows, one purchase at a time."""
    followers = Counter()
    for days in bought.values():
        seen, todo = set(), {((p,), d) for d, p in days}
        done = set()
        while todo:
            products, day = at = todo.pop()
            seen.add(products)
            done.add(at)
            todo |= {(products + (p,), d) for d, p in days if day < d <= day + gap} - done
        followers.update(seen)
    kept = {s: n for s, n in followers.items() if n / len(bought) >= share}
    return {s: (n, n / len(bought), n / kept[s[:-1]]) for s, n in kept.items() if len(s) > 1}


@pytest.mark.parametrize("seed,share", [(1, 0.3), (2, 0.5), (3, 0.05)])
def test_sequences_are_those_that_enough_outlets_follow(spark, seed, share):
    rng, start = random.Random(seed), date(2024, 1, 1)
    rows = [(rng.randrange(12), rng.randrange(4), rng.randrange(60)) for _ in range(80)]
    src = sources(
        spark,
        invoice_headers=[{"invoice_id": i, "customer_id": c, "delivery_date": start + timedelta(days=d), "status": "Settled"} for i, (c, _, d) in enumerate(rows)],
        invoice_lines=[{"line_id": i, "invoice_id": i} for i in range(len(rows))],
        invoice_batches=[{"batch_id": i, "line_id": i, "product_id": p} for i, (_, p, _) in enumerate(rows)],
    )
    bought = defaultdict(set)
    for c, p, d in rows:
        bought[c].add((d, p))
    found = purchase_sequences(src, DateWindow(start, start + timedelta(days=99)), 9, share).collect()
    got = {tuple(r.products): (r.outlets, r.share, r.confidence) for r in found}
    want = walk(bought, 9, share)
    assert len(found) == len(got) and got.keys() == want.keys() and any(len(s) > 2 for s in want) == any(len(s) > 2 for s in got)
    assert all(got[s] == pytest.approx(want[s]) for s in want)


def test_no_purchases(spark):
    assert purchase_sequences(sources(spark), DateWindow(date(2024, 1, 1), date(2024, 1, 2))).count() == 0
