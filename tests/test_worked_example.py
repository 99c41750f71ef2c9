"""A hand-worked month: exact staging rows and fact rows."""

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import DIMENSIONS, item, sources, worked_example
from salesmart.functions.periods import month_to_date
from salesmart.operators.facts import GRAINS, build_fact
from salesmart.operators.staging import build_staging, reportable_rows

WIN = month_to_date(date(2024, 3, 16))
LOADED = datetime(2024, 3, 16)


def test_window_is_month_to_date():
    assert WIN.start == date(2024, 3, 1) and WIN.end == date(2024, 3, 15)
    assert month_to_date(date(2024, 3, 1)) == (date(2024, 2, 1), date(2024, 2, 29))
    assert month_to_date(date(2024, 1, 1)) == (date(2023, 12, 1), date(2023, 12, 31))


def test_staging_rows(spark):
    src = worked_example(spark)
    rows = build_staging(src, WIN).collect()
    got = sorted(
        (
            r.pieces_delivered,
            r.net_amount,
            r.total_bill_discount,
            r.other_discount,
            r.rental_discount,
            r.wholesale_discount,
            r.free_sku_quantity,
            r.discount_value,
            r.fmr_amount,
            r.discount_reversal,
            r.txn_type,
        )
        for r in rows
    )
    want = sorted(
        [
            (30, D(300), D(36), D(5), D(30), D(5), D("1.5"), D(7), D(0), D(0), "Sales"),
            (10, D(100), D(12), D(0), D(10), D(0), D("0.5"), D(7), D(0), D(0), "Sales"),
            (9, D(90), D(9), D(0), D(9), D(0), D(0), D(0), D(0), D(0), "Sales"),
            (1, D("0.5"), D(1), D(0), D(1), D(0), D(0), D(0), D(0), D(0), "Sales"),
            (0, D(20), D(0), D(0), D(0), D(0), D(0), D(0), D(0), D(0), "Sales"),
            (5, D(50), D(0), D(0), D(0), D(0), D(0), D(0), D(0), D(0), "Sales"),
            (-14, D(-140), D(-14), D(0), D(-14), D(0), D(0), D(0), D(3), D(0), "Return"),
            (-4, D(-40), D(0), D(0), D(0), D(0), D(0), D(0), D(0), D(2), "Return"),
        ]
    )
    assert got == want


def test_returns_take_their_own_date_and_settled_status(spark):
    rows = build_staging(worked_example(spark), WIN).where(F.col("txn_type") == "Return").collect()
    assert {(r.delivery_date, r.status, r.order_start_time, r.latitude) for r in rows} == {
        (date(2024, 3, 8), "Settled", None, None),
        (date(2024, 3, 9), "Settled", None, None),
    }


def test_reportable_rows_drop_small_batches_and_unsettled(spark):
    rows = reportable_rows(build_staging(worked_example(spark), WIN)).collect()
    assert sorted(float(r.net_amount) for r in rows) == [-140, -40, 20, 90, 100, 300]


def _fact(spark, name):
    return build_fact(worked_example(spark), GRAINS[name], WIN, LOADED).collect()


def test_a_sale_and_its_full_return_sum_to_zero(spark):
    from builders import DIMENSIONS, item, sources
    from salesmart.operators.staging import NEGATED_BATCH_COLUMNS

    header = {"invoice_id": 1, "distribution_id": 1, "customer_id": 11, "invoice_date": date(2024, 3, 5),
              "order_booker_id": 1, "invoice_code": "INV1"}
    batches = [item(101, 30, 300, gst_value=12, further_tax_value=None), item(102, 7, 70, trade_offer_amount=None)]
    line = {"trade_offer_percentage_value": 5, "discount_value": 3, "net_amount": 370}
    promos = [("line_id", 10, 1, 40, 2), ("line_id", 10, 3, 8, 0), ("batch_id", 100, 2, 5, 1)]

    def promo(doc, key, ident, pid, amount, free):
        return {"doc_type": doc, key: ident, "promotion_id": pid, "total_discount": amount, "free_sku_quantity": free}

    src = sources(
        spark,
        invoice_headers=[{**header, "delivery_date": date(2024, 3, 5), "status": "Settled"}],
        invoice_lines=[{"line_id": 10, "invoice_id": 1, **line}],
        invoice_batches=[{"batch_id": 100 + i, "line_id": 10, **b} for i, b in enumerate(batches)],
        return_headers=[{**header, "invoice_id": 9, "invoice_code": "RET9", "sale_invoice_id": 1}],
        return_lines=[{"line_id": 10, "invoice_id": 9, "trade_offer_percentage_value": 5, "discount_value": 3, **item(101, 37, 370)}],
        return_batches=[{"batch_id": 100 + i, "line_id": 10, **b} for i, b in enumerate(batches)],
        promo_applications=[promo("sale", *p) for p in promos] + [promo("return", *p) for p in promos],
        **DIMENSIONS,
    )
    rows = build_staging(src, WIN)
    totals = rows.agg(*[F.sum(c).alias(c) for c in NEGATED_BATCH_COLUMNS]).first()
    assert rows.count() == 4
    assert all(totals[c] in (0, None) for c in NEGATED_BATCH_COLUMNS), totals


def test_batch_promotions_with_repeated_shared_and_missing_ids(spark):
    """A batch gets its own promotions in full: twice if it is stored twice, and none of a return's under the same id."""
    day = date(2024, 3, 5)
    doc = {"invoice_id": 1, "distribution_id": 1, "customer_id": 11, "invoice_date": day}
    src = sources(
        spark,
        invoice_headers=[{**doc, "delivery_date": day, "status": "Settled"}],
        invoice_lines=[{"line_id": 7, "invoice_id": 1, "net_amount": 50}],
        invoice_batches=[
            {"batch_id": 1, "line_id": 7, **item(101, 2, 20)},
            {"batch_id": 1, "line_id": 7, **item(101, 2, 20)},
            {"batch_id": None, "line_id": 7, **item(101, 1, 10)},
            {"batch_id": 2, "line_id": None, **item(101, 9, 90)},
        ],
        return_headers=[{**doc, "sale_invoice_id": 1}],
        return_lines=[{"line_id": 7, "invoice_id": 1, **item(101, 3, 30)}],
        return_batches=[{"batch_id": 1, "line_id": 7, **item(101, 3, 30)}],
        promo_applications=[
            {"doc_type": "sale", "batch_id": 1, "promotion_id": 1, "total_discount": 4, "free_sku_quantity": 1},
            {"doc_type": "sale", "batch_id": 1, "promotion_id": 1, "total_discount": 4, "free_sku_quantity": 1},
            {"doc_type": "sale", "batch_id": 2, "promotion_id": 1, "total_discount": 90},
            {"doc_type": "sale", "promotion_id": 1, "total_discount": 70},
            {"doc_type": "return", "batch_id": 1, "promotion_id": 2, "total_discount": 5},
        ],
        promotions=DIMENSIONS["promotions"],
    )
    rows = build_staging(src, WIN)
    got = [(r.txn_type, r.pieces_delivered, r.other_discount, r.free_sku_quantity, r.rental_discount, r.wholesale_discount) for r in rows.collect()]
    assert sorted(got) == [
        ("Return", -3, D(-5), D(0), D(0), D(-5)),
        ("Sales", 1, D(0), D(0), D(0), D(0)),
        ("Sales", 2, D(8), D(2), D(8), D(0)),
        ("Sales", 2, D(8), D(2), D(8), D(0)),
    ]
