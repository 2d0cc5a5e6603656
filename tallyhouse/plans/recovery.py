"""Load order lines that the batches left out, once nothing is wrong with them any more.

A line is left out when another line makes its batch date fail, or when its customer is registered
later.  Each such line becomes a fact of its own batch date, recorded by source file and line number,
so that it is never added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import expressions as X
from tallyhouse.operators import rules
from tallyhouse.operators.calendar import calendar_rows, date_spine
from tallyhouse.plans import profiles, replay
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import checkpoint_root
from tallyhouse.sources.feeds import Feeds

LINE = ["source_file", "line_no"]


def lost_lines(wh: Warehouse, feeds: Feeds) -> DataFrame:
    """Order lines without a fact that a strict load would take by themselves, with the ``cause`` of their loss.

    Their customer must be known from the earlier dimension or any valid customer row, whatever its date.
    """
    lines = rules.order_lines(feeds.order_feed)
    failed = wh.load_log().where("NOT loaded").select("batch_date", F.lit("failed_batch").alias("cause"))
    late = wh.table("orphans").select(*LINE, F.lit("late_customer").alias("cause"))
    # Written first: Spark's optimizer would expand the rules once for every set of columns they read.
    checkpoint_root(wh.spark)
    lost = lines.join(failed, "batch_date").unionByName(lines.join(late, LINE)).checkpoint()

    valid = lost.where(~rules.order_bad_value() & ~rules.order_bad_date() & (X.parsed_money("sales") >= 0))
    conflicts = profiles.batch_key_conflicts(feeds.order_feed, feeds.customer_feed).where("entity = 'product'")
    valid = valid.join(conflicts.select("batch_date", F.col("id").alias("product_id")), ["batch_date", "product_id"], "left_anti")
    known = feeds.prior_customer_dim.select("customer_id").unionByName(good_customer_rows(feeds).select("customer_id")).distinct()
    valid = valid.join(known, "customer_id", "left_semi")
    if wh.exists("late_lines"):
        added = wh.spark.read.parquet(wh.path("late_lines")).join(
            wh.visible().withColumnRenamed("_load_date", "batch_date"), ["attempt", "batch_date"], "left_semi")
        valid = valid.join(added.select(*LINE), LINE, "left_anti")
    return valid


def good_customer_rows(feeds: Feeds) -> DataFrame:
    """Customer rows that a strict load takes."""
    return rules.customer_rows(feeds.customer_feed).join(
        profiles.customer_row_quarantine(feeds.customer_feed).select(*LINE), LINE, "left_anti")


def recover_lost_lines(wh: Warehouse, feeds: Feeds) -> DataFrame:
    """Add the facts of all lost lines, and members that they lack; returns the lines added, none when run again.

    Facts and members that exist keep all their values.
    """
    lines = lost_lines(wh, feeds).checkpoint()
    customers, products, places, days = (wh.table(n) for n in ("dim_customer", "dim_product", "dim_geography", "dim_date"))

    rows = good_customer_rows(feeds).join(lines.select("customer_id").distinct(), "customer_id", "left_semi")
    rows = rows.join(customers.select("customer_id"), "customer_id", "left_anti")
    customers = replay.merge_members(
        customers, rows.select("batch_date", "customer_id", "customer_name", "segment").distinct(), "customer_id",
        ["customer_name", "segment"], "customer_key").checkpoint()
    described = ["product_name", "category", "sub_category"]
    new = lines.join(products.select("product_id"), "product_id", "left_anti").select("batch_date", "product_id", *described).distinct()
    products = replay.merge_members(products, new, "product_id", described, "product_key").checkpoint()
    places = replay.insert_places(places, lines).checkpoint()
    ordered, shipped = X.lenient_date("order_date"), X.lenient_date("ship_date")
    spans = lines.groupBy("batch_date").agg(F.min(F.least(ordered, shipped)).alias("lo"), F.max(F.greatest(ordered, shipped)).alias("hi"))
    days = days.unionByName(calendar_rows(date_spine(spans)).join(days.select("date_key"), "date_key", "left_anti"))

    keyed = lines.join(customers.select("customer_id", "customer_key"), "customer_id").join(
        products.select("product_id", "product_key"), "product_id").join(
        places.select("city", "state", "country", "geo_key"), ["city", "state", "country"])
    # Counted over all lines of a date, as its first load did, so that no key is given twice.
    keyed = keyed.join(replay.file_offsets(rules.order_lines(feeds.order_feed)), ["batch_date", "source_file"])
    facts = replay.fact_rows(keyed.withColumn("_loaded_at", X.load_timestamp("batch_date")))
    report = lines.select(
        *LINE, "batch_date", "cause", "order_id", "customer_id", "product_id", ordered.alias("order_date"),
        *rules.typed_order_columns()).select(
        *LINE, "batch_date", "cause", "order_id", "customer_id", "product_id", "order_date", "quantity", "sales", "discount", "profit")
    if not lines.take(1):
        return report
    return wh.add(facts, {"dim_customer": customers, "dim_product": products, "dim_geography": places, "dim_date": days}, report)
