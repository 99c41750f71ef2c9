"""Reports over a few rows whose results are worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from builders import DIMENSIONS, item, sources, worked_example
from salesmart.functions.periods import DateWindow, whole_month
from salesmart.plans.documents import late_arrivals
from salesmart.plans.outlets import new_vs_lost_outlets
from salesmart.plans.quality import clean_batches, quarantine_bad_rows
from salesmart.plans.reports import cross_grain_reconciliation, discount_loss_report, hierarchy_rollup


def test_clean_and_quarantined_batches_are_all_batches(spark):
    batches = [
        {"batch_id": 1, "line_id": 10, **item(101, 5, 50)},
        {"batch_id": 2, "line_id": None, **item(101, 5, 50)},
        {"batch_id": 3, "line_id": 99, **item(999, 5, 50)},
        {"batch_id": 4, "line_id": 11, **item(999, 5, 50)},
        {"batch_id": 5, "line_id": 10, **item(999, None, None)},
        {"batch_id": 6, "line_id": 10, **(item(101, 5, 50) | {"product_id": None})},
        {"batch_id": 7, "line_id": 12, **item(101, 5, 50)},
    ]
    src = sources(
        spark,
        invoice_batches=batches,
        invoice_lines=[{"line_id": 10, "invoice_id": 1}, {"line_id": 11, "invoice_id": 77}, {"line_id": 12, "invoice_id": None}],
        invoice_headers=[{"invoice_id": 1}],
        products=[{"product_id": 101}],
    )
    reasons = {r.batch_id: r.reason for r in quarantine_bad_rows(src).collect()}
    assert reasons == {
        2: "orphan_batch", 3: "orphan_batch", 4: "orphan_line", 5: "unknown_product", 6: "unknown_product", 7: "orphan_line",
    }
    clean, given = clean_batches(src), src.invoice_batches
    assert clean.select(*given.columns).collect() == given.where("batch_id = 1").collect()


def test_an_invoice_is_late_after_the_first_of_the_next_month(spark):
    day = date(2024, 2, 29)
    uploads = {
        1: (day, datetime(2024, 3, 1, 23, 59), "Settled"),
        2: (day, datetime(2024, 3, 2), "SETTLED  "),
        3: (day, None, "Pending"),
        4: (date(2024, 2, 1), datetime(2024, 1, 5), None),
        5: (None, None, "Settled"),
        6: (date(2023, 12, 5), datetime(2024, 1, 2), "Settled"),
    }
    headers = [{"invoice_id": i, "delivery_date": d, "synced_at": t, "status": s} for i, (d, t, s) in uploads.items()]
    lines = [{"line_id": i, "invoice_id": i % 4 + 1, "net_amount": n} for i, n in enumerate([1, 20, 300, 4000, 50000, None])]
    rows = late_arrivals(sources(spark, invoice_headers=headers, invoice_lines=lines)).collect()
    # Invoice 2 has lines of 20 and NULL, invoice 3 one of 300; the late one of December has no lines.
    assert sorted(tuple(r) for r in rows) == [(2023, 12, 1, 1, 1, 0), (2024, 2, 4, 2, 1, 320)]


def test_outlets_come_go_and_return(spark):
    visits = [(11, 1), (12, 1), (12, 1), (11, 2), (13, 2), (12, 4)]
    headers = [
        {"invoice_id": i, "distribution_id": 1, "customer_id": c, "delivery_date": date(2024, m, 9), "status": "settled"}
        for i, (c, m) in enumerate(visits)
    ]
    headers.append({**headers[0], "invoice_id": 90, "customer_id": 14, "status": "Cancelled"})
    rows = new_vs_lost_outlets(sources(spark, invoice_headers=headers)).orderBy("month").collect()
    found = [(r.month, r.active_outlets, r.new_outlets, r.returning_outlets, r.lost_outlets) for r in rows]
    assert found == [(1, 2, 2, 0, 0), (2, 2, 1, 0, 1), (3, 0, 0, 0, 2), (4, 1, 0, 1, 0)]


def test_lost_discount_by_cause(spark):
    """Line 1004 has no pieces; of line 1003's 10, a tenth falls to a batch too small to report."""
    rows = discount_loss_report(worked_example(spark), whole_month(2024, 3)).collect()
    assert {(r.month, r.cause): r.amount for r in rows} == {
        (3, "untagged"): 99, (3, "other_tag"): 8, (3, "zero_pieces"): 6, (3, "not_reportable"): 1,
    }


def test_rollup_counts_shared_repeated_and_missing_invoice_codes(spark):
    """A code that two customers share counts once, a missing code not at all, and its amounts still count."""
    day = date(2024, 3, 5)
    sold = [(1, 11, "A", 101), (2, 12, "A", 102), (3, 12, None, 102), (4, 12, "B", 101), (4, 12, "B", 102)]
    head = {"distribution_id": 1, "order_booker_id": 1, "delivery_date": day, "invoice_date": day, "status": "Settled"}
    src = sources(
        spark,
        invoice_headers=[{**head, "invoice_id": i, "customer_id": c, "invoice_code": code} for i, c, code in sorted({s[:3] for s in sold}, key=lambda s: s[0])],
        invoice_lines=[{"line_id": n, "invoice_id": s[0], "net_amount": 10} for n, s in enumerate(sold)],
        invoice_batches=[{"batch_id": n, "line_id": n, **item(s[3], 12, 10)} for n, s in enumerate(sold)],
        **DIMENSIONS,
    )
    rows = hierarchy_rollup(src, DateWindow(day, day)).collect()
    got = {(r.hierarchy, r.depth, r.label2 if r.hierarchy == "product" else None): (int(r.total_net_amount), r.invoice_count, r.customer_count) for r in rows}
    whole = (50, 2, 2)
    assert got == {
        ("all", 0, None): whole,
        **{("region", d, None): whole for d in (1, 2, 3, 4)},
        **{("channel", d, None): whole for d in (1, 2)},
        ("product", 1, None): whole,
        **{("product", d, "Alpha"): (20, 2, 2) for d in (2, 3)},
        **{("product", d, "Beta"): (30, 2, 1) for d in (2, 3)},
    }


def test_reconciliation_with_missing_and_repeated_rows(spark):
    """Rows without an order booker are missing from three facts only; equal rows all count."""
    day = date(2024, 3, 5)
    head = {"distribution_id": 1, "customer_id": 11, "delivery_date": day, "invoice_date": day, "status": "Settled"}
    src = sources(
        spark,
        invoice_headers=[{**head, "invoice_id": 1, "order_booker_id": 1}, {**head, "invoice_id": 2, "order_booker_id": None}],
        invoice_lines=[{"line_id": n, "invoice_id": n, "net_amount": 10} for n in (1, 2)],
        invoice_batches=[{"batch_id": n, "line_id": line, **item(101, 12, 10)} for n, line in ((1, 1), (1, 1), (2, 2))],
        **DIMENSIONS,
    )
    rows = cross_grain_reconciliation(src, DateWindow(day, day), datetime(2024, 3, 6)).collect()
    got = {r.measure: tuple(int(v) for v in (r.overall, r.brand, r.sku, r.segment, r.staging)) for r in rows}
    assert got["total_net_amount"] == (20, 20, 20, 30, 30)
    assert got["cases"] == (2, 2, 2, 3, 3)
