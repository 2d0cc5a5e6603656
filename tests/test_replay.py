import datetime as dt

import pandas as pd
import pytest

import brute_force as bf
import golden
from tallyhouse.plans import replay
from tallyhouse.sources.feeds import read_feeds

TABLES = ["order_feed", "customer_feed", "prior_customer_dim", "prior_product_dim"]


def _run(feeds):
    st = replay.initial_state(feeds.prior_customer_dim, feeds.prior_product_dim)
    return replay.run(feeds.order_feed, feeds.customer_feed, st,
                      replay.batch_dates(feeds.order_feed, feeds.customer_feed))


def _frame(df, key):
    return df.astype(str).sort_values(key).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_one_by_one_loading(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    expect = bf.replay(*(pd.read_parquet(f"{path}/{t}.parquet") for t in TABLES))
    out = _run(read_feeds(spark, path))
    log = out.load_log.toPandas()
    log["reasons"] = log["reasons"].map(list)
    assert _frame(log, "batch_date").equals(_frame(expect["load_log"], "batch_date"))
    for name, key in (("dim_customer", "customer_id"), ("dim_product", "product_id"), ("dim_geography", "geo_key")):
        got = getattr(out, name).toPandas()
        assert _frame(got, key).equals(_frame(expect[name][got.columns], key)), name
    assert sorted(out.dim_date.toPandas().full_date) == expect["days"]
    facts = out.facts.toPandas()
    assert facts.sale_key.is_unique
    cols = [c for c in facts.columns if c != "sale_key"]
    assert _frame(facts[cols], cols).equals(_frame(expect["facts"][cols], cols))
    orphans = out.orphans.toPandas()
    assert _frame(orphans[["source_file", "line_no"]], ["source_file", "line_no"]).equals(
        _frame(expect["orphans"][["source_file", "line_no"]], ["source_file", "line_no"]))


def test_failure_rules_and_keys_across_dates(spark):
    o = golden.order_rows("20230228")
    # Next day: a negative sale by a customer registered only on that day, and a new product.
    bad = list(o[0])
    bad[1], bad[5], bad[9], bad[14] = "CUST-0004", "PROD-0009", "-5.00", "2"
    nxt = [tuple(bad[:17]) + ("orders_20230301_s001.csv", 1, golden.LANDED)]
    c = golden.customer_rows() + [("CUST-0004", "Di Fox", "Private", "customers_20230301_s001.csv", 1, golden.LANDED)]
    # A third day whose only customer row conflicts with itself.
    c += [("CUST-0005", "Ed Kay", "Private", "customers_20230302_s001.csv", 1, golden.LANDED),
          ("CUST-0005", "Ed Kay", "Retail", "customers_20230302_s001.csv", 2, golden.LANDED)]
    out = _run(golden.feeds(spark, orders=o + nxt, customers=c))
    log = {r.batch_date: (r.loaded, list(r.reasons)) for r in out.load_log.collect()}
    assert log[dt.date(2023, 2, 28)] == (True, [])
    assert log[dt.date(2023, 3, 1)] == (False, ["negative_sales"])
    assert log[dt.date(2023, 3, 2)] == (False, ["customer_conflict"])
    ids = {r.customer_id for r in out.dim_customer.collect()}
    assert ids == {"CUST-0001", "CUST-0002", "CUST-0003"}
    assert sorted(r.customer_key for r in out.dim_customer.collect()) == [1, 2, 3]


def test_batch_dates_are_read_once_for_the_whole_replay(spark):
    feeds = golden.feeds(spark)
    parsed = spark.sparkContext.accumulator(0)
    dates = replay.batch_dates(feeds.order_feed, feeds.customer_feed)

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    n = dates.count()
    out = replay.run(feeds.order_feed, feeds.customer_feed, replay.initial_state(feeds.prior_customer_dim, feeds.prior_product_dim),
                     dates.mapInArrow(counted, "batch_date date"))
    assert out.load_log.count() == n
    assert out.facts.count() > 0
    assert parsed.value == n


def test_finding_batch_dates_reads_the_order_lines_once(spark):
    feeds = golden.feeds(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    dates = replay.batch_dates(feeds.order_feed.mapInArrow(counted, feeds.order_feed.schema), feeds.customer_feed)
    assert dates.count() == dates.distinct().count() == 1
    assert read.value == feeds.order_feed.count()


def steps(df):
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        found.append(node.nodeName())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_lines_stay_in_place_when_keys_are_few(spark):
    out = _run(golden.feeds(spark))
    # Without these settings Spark's own guess of a tiny table's size would decide.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for lines in (out.facts, out.orphans):
            found = steps(lines.select("*"))
            assert "BroadcastHashJoin" in found
            assert "SortMergeJoin" not in found
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_lines_are_not_sorted_for_keys_when_these_are_many(spark, monkeypatch):
    few = _run(golden.feeds(spark))
    monkeypatch.setattr(replay, "LOOKUP_ROWS", 2)
    many = _run(golden.feeds(spark))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = steps(many.facts.select("*"))
        assert "ShuffledHashJoin" in found
        assert "SortMergeJoin" not in found
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, many.facts.collect())) == sorted(map(tuple, few.facts.collect()))
