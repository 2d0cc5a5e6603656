"""Sales counted once, product pairs and stored results, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

import golden
import pytest
from tallyhouse.plans import analytics, jobs

DAYS = [dt.date(2023, 1, d) for d in (1, 2, 3)]


def facts(spark, rows):
    """Each row: order id, product key, load date and ship mode."""
    full = [(o, 20230101, None, 1, p, 1, m, 2, Decimal("5.00"), None, Decimal("1.00"), d) for o, p, d, m in rows]
    return spark.createDataFrame(full, "order_id string, order_date_key int, ship_date_key int, customer_key long, "
                                       "product_key long, geo_key long, ship_mode string, quantity int, sales decimal(12,2), "
                                       "discount decimal(5,2), profit decimal(12,2), _load_date date")


def test_copies_of_a_sale_count_once(spark):
    rows = [("A", 1, DAYS[2], "Van"), ("A", 1, DAYS[0], "Van"), ("A", 1, DAYS[0], "Van"), ("A", 1, DAYS[1], "van"),
            ("A", 1, DAYS[1], None), ("A", 1, DAYS[2], None)]
    found = analytics.deduplicated_sales(facts(spark, rows)).collect()
    assert {(r.ship_mode, r.first_load_date, r.copies) for r in found} == {
        ("Van", DAYS[0], 3), ("van", DAYS[1], 1), (None, DAYS[1], 2)}
    assert len(found) == 3


def test_products_of_one_order_are_paired(spark):
    # Orders: A has P1 and P2 (P1 twice), B has P1, P2 and P3, C has P3, D has P1; a line without an order id is no basket.
    rows = [(o, p, DAYS[0], "Van") for o, p in [("A", 1), ("A", 1), ("A", 2), ("B", 1), ("B", 2), ("B", 3), ("C", 3), ("D", 1),
                                                ("", 1), ("", 2)]]
    products = spark.createDataFrame([(1, "P1"), (2, "P2"), (3, "P3"), (4, "P4")], "product_key long, product_id string")
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in analytics.bought_together(facts(spark, rows), products).collect()}
    assert found == {("P1", "P2"): (2, 3, 2, pytest.approx(8 / 6)), ("P1", "P3"): (1, 3, 2, pytest.approx(4 / 6)),
                     ("P2", "P3"): (1, 2, 2, pytest.approx(1.0))}
    assert analytics.bought_together(facts(spark, rows).limit(0), products).count() == 0


def test_failed_staging_leaves_the_staged_table(spark, tmp_path):
    def feed(name, lines):
        folder = str(tmp_path / name)
        spark.createDataFrame(golden.order_rows(lines=lines), golden.ORDER_SCHEMA).write.parquet(f"{folder}/order_feed.parquet")
        for table, schema in {"customer_feed": golden.CUSTOMER_SCHEMA, "prior_customer_dim": golden.PRIOR_CUSTOMER_SCHEMA,
                              "prior_product_dim": golden.PRIOR_PRODUCT_SCHEMA}.items():
            spark.createDataFrame([], schema).write.parquet(f"{folder}/{table}.parquet")
        return folder

    assert jobs.stage_orders(spark, feed("good", golden.ORDERS)).count() == 5
    # A quantity that is no whole number, made up to fail the batch.
    with pytest.raises(Exception):
        jobs.stage_orders(spark, feed("bad", [golden.ORDERS[0].replace(",2,0.10,", ",1.5,0.10,")])).count()
    assert spark.table("staged_orders").count() == 5
