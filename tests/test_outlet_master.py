"""Master records of shops against SQL, and the choice of their names by hand."""

from datetime import date

import pytest

from builders import sources
from conftest import assert_same_bag, data_dir, duck
from salesmart.plans import outlet_master
from salesmart.plans.outlet_master_sql import SHOP_RECORDS_SQL
from salesmart.plans.outlets import duplicate_outlet_groups
from salesmart.sources.tables import SourceTables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records_match_reference_sql(spark, scale):
    con, location = duck(data_dir(scale)), data_dir(scale)
    groups = duplicate_outlet_groups(SourceTables(spark, location)).toPandas()
    con.register("duplicate_groups", groups)
    shops = outlet_master.run_outlet_master(spark, location)
    assert_same_bag(shops, con, SHOP_RECORDS_SQL)
    assert shops.groupBy().sum("registrations").first()[0] == con.execute("SELECT count(*) FROM outlets").fetchone()[0]


def test_values_come_from_the_registration_delivered_to_last(spark, tmp_path):
    shop = {"distribution_id": 1}
    outlets = [
        {"customer_id": 3, "outlet_name": "Corner  Shop", "channel": " ", "sub_channel": "Old", "opened_date": date(2021, 1, 1), **shop},
        {"customer_id": 2, "outlet_name": "corner shop ", "channel": "Retail", "opened_date": date(2020, 1, 1), **shop},
        {"customer_id": 5, "outlet_name": "CORNER SHOP", "channel": "Wholesale", "sub_channel": "\t", **shop},
        {"customer_id": 9, "outlet_name": None},
    ]
    sold = [(1, 3, date(2024, 2, 1), "settled "), (2, 5, date(2024, 1, 1), "Settled"), (3, 2, date(2024, 3, 1), "Pending"), (4, 2, None, "Settled")]
    src = sources(
        spark, outlets=outlets,
        invoice_headers=[{"invoice_id": i, "customer_id": c, "delivery_date": d, "status": s} for i, c, d, s in sold],
        invoice_lines=[{"line_id": 1, "invoice_id": 1, "net_amount": 5}, {"line_id": 2, "invoice_id": 2, "net_amount": None}, {"line_id": 3, "invoice_id": 3, "net_amount": 8}],
    )
    got = {r.master_id: tuple(r)[1:] for r in outlet_master.publish_outlet_master(src, str(tmp_path / "one")).collect()}
    assert got == {
        2: (3, "Corner  Shop", "Wholesale", "Old", date(2020, 1, 1), 2, 5),
        9: (1, None, None, None, None, 0, 0),
    }
    ids = spark.read.parquet(str(tmp_path / "one" / "outlet_ids")).collect()
    assert sorted(map(tuple, ids)) == [(2, 2), (3, 2), (5, 2), (9, 9)]
