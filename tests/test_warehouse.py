import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

import golden
from tallyhouse.plans.warehouse import BatchFailed, Warehouse, backfill, batch_rerun, daily_load


def _facts(wh):
    return sorted(tuple(r) for r in wh.facts().collect())


def _three_days(spark):
    orders = (golden.order_rows("20230228", golden.ORDERS[:3]) + golden.order_rows("20230301", golden.ORDERS[3:])
              + golden.order_rows("20230302", golden.ORDERS[1:2]))
    customers = golden.customer_rows("20230228", golden.CUSTOMERS[:1]) + golden.customer_rows(
        "20230301", golden.CUSTOMERS[1:]) + golden.customer_rows("20230302", [("CUST-0001", "Ada Reed", "Trade")])
    return golden.feeds(spark, orders=orders, customers=customers)


def test_resume_after_stop_equals_one_run(spark):
    feeds = _three_days(spark)
    whole = backfill(spark, feeds, tempfile.mkdtemp(prefix="wh-"))
    root = tempfile.mkdtemp(prefix="wh-")
    backfill(spark, feeds, root, chunk_days=1, stop_after=1)
    part = Warehouse(spark, root)
    assert part.load_log().count() < whole.load_log().count()
    resumed = backfill(spark, feeds, root, chunk_days=1)
    assert _facts(resumed) == _facts(whole)
    for name in ("dim_customer", "dim_product", "dim_geography", "dim_date"):
        assert sorted(map(tuple, resumed.table(name).collect())) == sorted(map(tuple, whole.table(name).collect()))


def test_a_stop_before_the_log_rows_leaves_no_trace(spark, monkeypatch):
    names = ("fact_sales", "dim_customer", "dim_product", "dim_geography", "dim_date", "quality_gate", "orphans",
             "customer_changes", "product_changes")

    def content(wh):
        return {n: sorted(map(str, wh.table(n).collect())) for n in names}

    def stopped(job, *args):
        with monkeypatch.context() as m:
            m.setattr(Warehouse, "_record", lambda *_: (_ for _ in ()).throw(InterruptedError()))
            with pytest.raises(InterruptedError):
                job(*args)

    feeds, root = golden.feeds(spark), tempfile.mkdtemp(prefix="wh-")
    stopped(backfill, spark, feeds, root)
    assert Warehouse(spark, root).facts().count() == 0
    wh = backfill(spark, feeds, root)
    once = content(wh)
    assert {n: len(once[n]) for n in ("fact_sales", "orphans", "quality_gate", "dim_customer")} == {
        "fact_sales": 4, "orphans": 1, "quality_gate": 3, "dim_customer": 3}
    stopped(batch_rerun, spark, feeds, root, dt.date(2023, 2, 28), feeds.order_feed.limit(1))
    assert content(wh) == once


def test_rerun_replaces_only_its_date(spark):
    day = "20230228"
    nxt = golden.order_rows("20230301", golden.ORDERS[:2])
    feeds = golden.feeds(spark, orders=golden.order_rows(day) + nxt)
    root = tempfile.mkdtemp(prefix="wh-")
    wh = backfill(spark, feeds, root)
    before = _facts(wh)
    assert len(before) == 6
    once = sorted(tuple(r) for r in batch_rerun(spark, feeds, root, dt.date(2023, 3, 1)).collect())
    twice = sorted(tuple(r) for r in batch_rerun(spark, feeds, root, dt.date(2023, 3, 1)).collect())
    assert once == twice == before
    keys = sorted(r.customer_key for r in wh.table("dim_customer").collect())
    empty = feeds.order_feed.limit(0)
    after = batch_rerun(spark, feeds, root, dt.date(2023, 3, 1), order_lines=empty)
    assert after.count() == 4
    assert after.filter(F.col("_load_date") == F.lit(dt.date(2023, 3, 1))).count() == 0
    assert sorted(r.customer_key for r in wh.table("dim_customer").collect()) == keys


def test_failed_daily_load_changes_nothing(spark):
    feeds = golden.feeds(spark)
    root = tempfile.mkdtemp(prefix="wh-")
    backfill(spark, feeds, root)
    wh = Warehouse(spark, root)
    before = _facts(wh)
    bad = list(golden.order_rows("20230302", golden.ORDERS[:1])[0])
    bad[9] = "-1.00"
    feeds2 = golden.feeds(spark, orders=golden.order_rows() + [tuple(bad)])
    try:
        daily_load(spark, feeds2, root, dt.date(2023, 3, 2))
        raise AssertionError("the load should have failed")
    except BatchFailed as e:
        assert e.reasons == ["negative_sales"]
    assert _facts(wh) == before
