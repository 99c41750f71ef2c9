"""Recommendations against what outlets then bought, and on outlets with plain tastes."""

from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from builders import sources
from conftest import data_dir
from salesmart.plans.recommendations import outlet_recommendations, yearly_purchases
from salesmart.plans.tracing import settled_batches
from salesmart.sources.tables import SourceTables


def test_as_many_hits_as_by_popularity(spark):
    src, as_of = SourceTables(spark, data_dir("sf0.1")), date(2024, 9, 1)
    later = settled_batches(src, "product_id", "pieces_delivered").where("pieces_delivered > 0")
    later = later.where(F.col("delivery_date").between(as_of, as_of + timedelta(days=59)))
    bought = {(r[0], r[1]) for r in later.select("customer_id", "product_id").distinct().collect()}
    own, buyers = defaultdict(set), Counter()
    for r in yearly_purchases(src, as_of).collect():
        own[r.customer_id].add(r.product_id)
        buyers[r.product_id] += 1
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    plain = sum((c, p) in bought for c, had in own.items() for p in [p for p in popular if p not in had][:10])
    got = outlet_recommendations(src, as_of).collect()
    assert all(r.product_id not in own[r.customer_id] for r in got)
    assert plain >= 200 and sum((r.customer_id, r.product_id) in bought for r in got) >= 0.85 * plain


def test_tastes_decide_before_popularity(spark):
    # 40 outlets buy even products and 20 buy odd ones; each lacks one of its kind.
    rows = [(c, p) for c in range(60) for p in range(20) if p % 2 == (c >= 40) and p // 2 != c % 10]
    day = date(2024, 5, 1)
    src = sources(
        spark, outlets=[{"customer_id": c} for c in range(60)], products=[{"product_id": p} for p in range(20)],
        invoice_headers=[{"invoice_id": i, "customer_id": c, "delivery_date": day, "status": "Settled"} for i, (c, _) in enumerate(rows)],
        invoice_lines=[{"line_id": i, "invoice_id": i} for i in range(len(rows))],
        invoice_batches=[{"batch_id": i, "line_id": i, "product_id": p, "pieces_delivered": 1} for i, (_, p) in enumerate(rows)],
    )
    first = {r.customer_id: r.product_id for r in outlet_recommendations(src, date(2024, 6, 1), 3).where("rank = 1").collect()}
    assert first == {c: c % 10 * 2 + (c >= 40) for c in range(60)}
    assert outlet_recommendations(src, date(2020, 1, 1)).count() == 0
