"""Pairs of products on a few baskets worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from salesmart.functions.periods import whole_month
from salesmart.plans.baskets import basket_pairs
from salesmart.sources.tables import SourceTables


def test_repeated_products_count_once_per_basket(spark):
    # Invoices 1 to 4 are settled, 5 is not; product 10 repeats on invoice 1 and product 12 is on one basket only.
    baskets = {1: [10, 10, 11, 12], 2: [10, 11], 3: [10], 4: [11, None], 5: [10, 11]}
    heads = [(i, "Settled " if i < 5 else "Pending", date(2024, 3, i)) for i in baskets]
    lines = [(i, i) for i in baskets]
    items = [(i, p) for i, products in baskets.items() for p in products]
    src = SourceTables.from_frames(spark, {
        "invoice_headers": spark.createDataFrame(heads, "invoice_id bigint, status string, delivery_date date"),
        "invoice_lines": spark.createDataFrame(lines, "line_id bigint, invoice_id bigint"),
        "invoice_batches": spark.createDataFrame(items, "line_id bigint, product_id bigint"),
    })
    rows = basket_pairs(src, whole_month(2024, 3), min_invoices=2).collect()
    assert [tuple(r) for r in rows] == [(10, 11, 2, 0.5, pytest.approx(2 / 3), pytest.approx(2 / 3), pytest.approx(0.5 / (0.75 * 0.75)))]
    assert len(basket_pairs(src, whole_month(2024, 3), min_invoices=1).collect()) == 3
    assert basket_pairs(src, whole_month(2023, 3)).collect() == []
